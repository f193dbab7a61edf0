"""Data-quality monitoring and customer reports.

Quality reports work from the judged feeds (one row per distinct source row
with its ordered failures); customer reports work from the snapshots and the
mart. Every aggregation is partial on the map side, so hot keys, hot files
and hot values are reduced before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import strip
from tidemark.operators import presets
from tidemark.operators.mart import completed_years, as_date, calendar_age
from tidemark.operators.validate import FAILURES, failure_records
from tidemark.plans.mart import DEFAULT_AS_OF, mart_frame
from tidemark.plans.stage import snapshots, valid_feeds
from tidemark.plans.validation import (
    clientes_failure_records,
    clientes_valid_standard,
    enderecos_failure_records,
    judge_feeds_at,
)
from tidemark.sources import feeds

DAY = "data_processamento"


def _judged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return judge_feeds_at(spark, data_dir)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clientes_failure_records(spark, data_dir).unionByName(enderecos_failure_records(spark, data_dir))


def rejections_by_reason_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejection records and distinct rejected rows per day, entity, field
    and reason."""
    return _records(spark, data_dir).groupBy(DAY, "entidade", "campo", "motivo").agg(
        F.count("*").alias("registros"),
        F.count_distinct("arquivo", "linha").alias("linhas"),
    )


def rejection_rate_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each delivered file's distinct rows rejected, per entity."""
    judged_c, judged_e = _judged(spark, data_dir)
    out = []
    for entity, judged in (("clientes", judged_c), ("enderecos", judged_e)):
        counted = judged.groupBy("arquivo", DAY).agg(
            F.count("*").alias("linhas"), F.count_if(F.size(FAILURES) > 0).alias("rejeitadas")
        )
        out.append(counted.select(
            F.lit(entity).alias("entidade"), "arquivo", DAY, "linhas", "rejeitadas",
            (F.col("rejeitadas") / F.col("linhas")).alias("taxa"),
        ))
    return out[0].unionByName(out[1])


def field_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and required field: distinct rows, rows blank in it and rows
    failing any other rule on it.

    Each check names one (field, reason) pair and the non-required checks
    name distinct fields, so a row has at most one blank record and at most
    one other record per field: counting records counts rows.
    """
    judged_c, judged_e = _judged(spark, data_dir)
    out = []
    for entity, judged, fields in (
        ("clientes", judged_c, presets.CLIENTES_REQUIRED),
        ("enderecos", judged_e, presets.ENDERECOS_REQUIRED),
    ):
        total = judged.groupBy(F.lit(entity).alias("entidade")).agg(F.count("*").alias("total"))
        records = failure_records(judged, entity).groupBy("campo").agg(
            F.count_if(F.col("motivo") == presets.REQUIRED).alias("em_branco"),
            F.count_if(F.col("motivo") != presets.REQUIRED).alias("invalidos"),
        )
        # The required fields form a fixed list; broadcast it as the row set.
        wanted = spark.createDataFrame([(entity, f) for f in fields], "entidade string, campo string")
        per_field = F.broadcast(wanted).join(records, "campo", "left").join(F.broadcast(total), "entidade", "left")
        out.append(per_field.select(
            "entidade", "campo", "total",
            F.coalesce("em_branco", F.lit(0)).cast("bigint").alias("em_branco"),
            F.coalesce("invalidos", F.lit(0)).cast("bigint").alias("invalidos"),
        ))
    return out[0].unionByName(out[1])


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and day: input rows, distinct source rows, and source rows
    that repeat an earlier row of the same file under a new row number."""
    out = []
    for entity in ("clientes", "enderecos"):
        raw = feeds.read_feed(spark, feeds.table_path(data_dir, entity), entity)
        content = [c for c in raw.columns if c != "linha_arquivo"]
        totals = raw.groupBy(DAY).agg(F.count("*").alias("linhas"))
        distinct_rows = feeds.distinct_source_rows(raw)
        # Rows equal in every column but the row number form one group; all
        # but the first row of a group were re-sent.
        groups = distinct_rows.groupBy(*content).agg(F.count("*").alias("_n"))
        resent = groups.groupBy(DAY).agg(
            F.sum(F.col("_n")).alias("distintas"), F.sum(F.col("_n") - 1).alias("reenviadas")
        )
        out.append(
            totals.join(resent, DAY, "left").select(
                F.lit(entity).alias("entidade"), DAY, "linhas",
                F.coalesce("distintas", F.lit(0)).cast("bigint").alias("distintas"),
                F.coalesce("reenviadas", F.lit(0)).cast("bigint").alias("reenviadas"),
            )
        )
    return out[0].unionByName(out[1])


def rejection_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose rejection rate jumps above the previous 14 calendar days'
    mean plus three population standard deviations (and plus 0.01), judged
    only when at least 7 of those days have data."""
    judged_c, judged_e = _judged(spark, data_dir)
    rates = None
    for entity, judged in (("clientes", judged_c), ("enderecos", judged_e)):
        r = judged.groupBy(DAY).agg(
            (F.count_if(F.size(FAILURES) > 0) / F.count("*")).alias("taxa")
        ).select(F.lit(entity).alias("entidade"), DAY, "taxa")
        rates = r if rates is None else rates.unionByName(r)
    # One row per entity and day: the window sees a calendar, not the feed.
    w = Window.partitionBy("entidade").orderBy(F.unix_date(DAY)).rangeBetween(-14, -1)
    stats = rates.select(
        "entidade", DAY, "taxa",
        F.count("taxa").over(w).alias("_n"),
        F.avg("taxa").over(w).alias("media"),
        F.stddev_pop("taxa").over(w).alias("desvio"),
    ).where(F.col("_n") >= 7)
    anomalo = (F.col("taxa") > F.col("media") + 3 * F.col("desvio")) & (F.col("taxa") > F.col("media") + 0.01)
    return stats.select("entidade", DAY, "taxa", "media", "desvio", anomalo.alias("anomalo"))


def top_customers_by_events(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most valid change events (ties to the
    smaller key). The top-k runs per partition before a single small merge."""
    counts = clientes_valid_standard(spark, data_dir).groupBy("id_cliente").agg(F.count("*").alias("eventos"))
    top = counts.orderBy(F.col("eventos").desc(), F.col("id_cliente").asc()).limit(n)
    w = Window.orderBy(F.col("eventos").desc(), F.col("id_cliente").asc())
    return top.select(F.row_number().over(w).alias("posicao"), "id_cliente", "eventos")


def _email_key(column: str = "email"):
    return F.lower(strip(column))


def _shared(snapshot: DataFrame, key, name: str) -> DataFrame:
    grouped = snapshot.where(key.isNotNull()).groupBy(key.alias(name)).agg(
        F.count("*").alias("clientes"), F.array_sort(F.collect_list("id_cliente")).alias("ids")
    )
    return grouped.where(F.col("clientes") >= 2)


def shared_cpf_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxpayer numbers carried by at least two current customers."""
    snap_c, _ = snapshots(spark, data_dir)
    return _shared(snap_c, F.col("cpf"), "cpf")


def shared_email_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail keys (stripped, lower-cased) carried by at least two current customers."""
    snap_c, _ = snapshots(spark, data_dir)
    return _shared(snap_c, _email_key(), "email_chave")


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers and active ones per e-mail domain."""
    snap_c, _ = snapshots(spark, data_dir)
    dominio = F.substring_index(_email_key(), "@", -1)
    return snap_c.groupBy(dominio.alias("dominio")).agg(
        F.count("*").alias("clientes"), F.count_if(F.col("status") == "ativo").alias("ativos")
    )


def active_customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose latest valid version is active."""
    snap_c, _ = snapshots(spark, data_dir)
    return snap_c.where(F.col("status") == "ativo").select(
        "id_cliente", "nome", "email", "cpf", "data_nascimento", "data_evento", DAY
    )


def mart_age_completed_years(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Calendar-year age and completed years for every active customer."""
    at = as_date(as_of)
    active = active_customers_current(spark, data_dir)
    return active.select(
        "id_cliente", "data_nascimento",
        calendar_age(F.col("data_nascimento"), at).alias("idade"),
        completed_years(F.col("data_nascimento"), at).alias("idade_completa"),
    )


def customers_without_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers that no current address names as owner."""
    return mart_frame(spark, data_dir).where(F.col("id_endereco").isNull()).select(
        "id_cliente", "nome", "email", "data_evento"
    )


def active_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers and their current addresses per state."""
    return mart_frame(spark, data_dir).groupBy("estado").agg(
        F.count_distinct("id_cliente").alias("clientes"), F.count("id_endereco").alias("enderecos")
    )


def age_band(idade):
    return (
        F.when(idade < 18, "0-17").when(idade < 30, "18-29").when(idade < 45, "30-44")
        .when(idade < 60, "45-59").when(idade.isNotNull(), "60+")
    )


def age_bands_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per state and age band."""
    mart = mart_frame(spark, data_dir)
    return mart.groupBy("estado", age_band(F.col("idade")).alias("faixa")).agg(
        F.count_distinct("id_cliente").alias("clientes")
    )


def raw_versions_join_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the left join of every valid customer version to every valid
    address version of the same customer, counted without building it: per
    customer key, customer rows times the larger of 1 and its address rows."""
    valid_c, valid_e = valid_feeds(spark, data_dir)
    c = valid_c.groupBy("id_cliente").agg(F.count("*").alias("_c"))
    a = valid_e.groupBy("id_cliente").agg(F.count("*").alias("_a"))
    joined = c.join(a, "id_cliente", "left")
    return joined.agg(
        F.coalesce(F.sum(F.col("_c") * F.greatest(F.lit(1), F.coalesce("_a", F.lit(0)))), F.lit(0))
        .cast("bigint").alias("linhas")
    )


def raw_versions_join_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows, in key and source order, of the raw left join of
    valid customer versions to valid address versions.

    Every customer row yields at least one joined row, so only the first
    ``n`` customer rows can appear, and each of them with at most its first
    ``n`` addresses: both sides are cut to that bound before joining, and the
    full join, whose size multiplies versions, is never built.
    """
    valid_c, valid_e = valid_feeds(spark, data_dir)
    order_c = [F.col("id_cliente").asc_nulls_last(), F.col("arquivo").asc_nulls_last(), F.col("linha_arquivo").asc_nulls_last()]
    first_c = valid_c.orderBy(*order_c).limit(n).select("id_cliente", "arquivo", "linha_arquivo", "status", "data_evento")
    addresses = valid_e.select(
        "id_cliente", "id_endereco", F.col("arquivo").alias("arquivo_endereco"),
        F.col("linha_arquivo").alias("linha_arquivo_endereco"), "cep", "estado",
        F.col("data_evento").alias("data_evento_endereco"),
    ).join(F.broadcast(first_c.select("id_cliente").distinct()), "id_cliente", "left_semi")
    w = Window.partitionBy("id_cliente").orderBy(
        F.col("arquivo_endereco").asc_nulls_last(), F.col("linha_arquivo_endereco").asc_nulls_last()
    )
    first_a = addresses.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
    joined = F.broadcast(first_c).join(first_a, "id_cliente", "left")
    return joined.orderBy(
        *order_c, F.col("arquivo_endereco").asc_nulls_last(), F.col("linha_arquivo_endereco").asc_nulls_last()
    ).limit(n).select(
        "id_cliente", "arquivo", "linha_arquivo", "status", "data_evento", "id_endereco", "arquivo_endereco",
        "linha_arquivo_endereco", "cep", "estado", "data_evento_endereco",
    )
