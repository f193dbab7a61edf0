"""History reports over all valid versions: type 2 dimensions, status
transitions, owner changes, late events, as-of snapshots and changes.

Versions of a key are ordered by event time, then processing day, file and
row, all ascending, which is the reverse of the snapshot tie order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import presets
from tidemark.operators.latest import latest_per_key
from tidemark.operators.sequence import with_last_known, with_neighbours
from tidemark.operators.validate import passing
from tidemark.plans.stage import valid_feeds
from tidemark.plans.validation import clientes_valid_standard, customer_keys_of, judged_clientes, valid_clientes_of
from tidemark.sources import feeds
from tidemark.workspace import stored

ORDER = ["data_evento", "data_processamento", "arquivo", "linha_arquivo"]
DAY = "data_processamento"

CUSTOMER_TRACKED = ["nome", "email", "cpf", "data_nascimento", "status"]
ADDRESS_TRACKED = ["id_cliente", "cep", "logradouro", "numero", "bairro", "cidade", "estado"]


def wall_seconds(column: str) -> Column:
    """Seconds since 1970 of a zoneless timestamp, read as wall-clock time
    (no time zone, so no daylight-saving jumps)."""
    c = F.col(column)
    return (
        F.unix_date(F.to_date(c)).cast("bigint") * 86400
        + F.hour(c) * 3600 + F.minute(c) * 60 + F.floor(F.second(c))
    )


def _same_as_previous(tracked: list[str]) -> Column:
    same = F.col("_prev").isNotNull()
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    return same


def scd2(valid: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """Versioned history: drop rows whose tracked values repeat the previous
    row's (null equal to null), then number the kept rows and give each the
    validity interval up to the next kept row's event time."""
    payload = [*tracked, *ORDER]
    with_prev = with_neighbours(valid, key, ORDER, payload)
    kept = with_prev.where(~_same_as_previous(tracked)).drop("_prev")
    numbered = with_neighbours(kept, key, ORDER, ["data_evento"], want_next=True, want_position=True)
    return numbered.select(
        key,
        F.col("_position").alias("versao"),
        *tracked,
        F.col("data_evento").alias("valido_de"),
        F.col("_next.data_evento").alias("valido_ate"),
        F.col("_next").isNull().alias("atual"),
    )


def clientes_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 customer history with validity intervals."""
    return scd2(clientes_valid_standard(spark, data_dir), "id_cliente", CUSTOMER_TRACKED)


def enderecos_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 address history with validity intervals, owner changes included."""
    _, valid_e = valid_feeds(spark, data_dir)
    return scd2(valid_e, "id_endereco", ADDRESS_TRACKED)


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes between consecutive valid versions of each customer."""
    valid = clientes_valid_standard(spark, data_dir)
    pairs = with_neighbours(valid, "id_cliente", ORDER, ["status"])
    changes = pairs.where(F.col("_prev").isNotNull() & ~F.col("status").eqNullSafe(F.col("_prev.status")))
    return changes.groupBy(F.col("_prev.status").alias("de"), F.col("status").alias("para")).agg(
        F.count("*").alias("transicoes"), F.count_distinct("id_cliente").alias("clientes")
    )


def address_owner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses whose valid history names more than one owner."""
    _, valid_e = valid_feeds(spark, data_dir)
    ordering = F.struct(*[F.col(c) for c in ORDER])
    pairs = with_neighbours(valid_e, "id_endereco", ORDER, ["id_cliente"])
    changed = (F.col("_prev").isNotNull() & ~F.col("id_cliente").eqNullSafe(F.col("_prev.id_cliente"))).cast("int")
    summary = pairs.groupBy("id_endereco").agg(
        F.count_distinct("id_cliente").alias("proprietarios"),
        F.min_by("id_cliente", ordering).alias("primeiro"),
        F.max_by("id_cliente", ordering).alias("atual"),
        F.sum(changed).cast("bigint").alias("mudancas"),
    )
    return summary.where(F.col("proprietarios") >= 2)


def changes_on_closed_accounts(valid_c: DataFrame, valid_e: DataFrame) -> DataFrame:
    """Address rows whose owner's latest customer event up to then left it inactive or suspended.

    Both histories are put in one order, where an address event follows the customer
    events of its time, and each address takes the last customer event before it."""
    customers = valid_c.select("id_cliente", *ORDER, F.lit(0).alias("_kind"), F.struct("status", "data_evento").alias("_owner"))
    addresses = valid_e.select("id_cliente", *ORDER, F.lit(1).alias("_kind"), "id_endereco")
    events = customers.unionByName(addresses, allowMissingColumns=True)
    known = with_last_known(events, "id_cliente", ["data_evento", "_kind", *ORDER[1:]], "_owner").where("_kind = 1")
    return known.where(F.col("_known.status").isin("inativo", "suspenso")).select(
        "arquivo", "linha_arquivo", "id_endereco", "id_cliente", "data_evento", F.col("_known.status").alias("status"),
        F.col("_known.data_evento").alias("evento_cliente"))


def address_changes_on_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address changes made while the owner's account was closed: misuse, or a reactivation
    that was missed."""
    return changes_on_closed_accounts(*valid_feeds(spark, data_dir))


def late_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and day: valid events, those that arrived after a newer
    event of the same key had been delivered on an earlier day, and the
    largest gap in whole hours.

    Rows are first reduced to the newest event per (key, day); the running
    maximum over earlier days is a window per key over those per-day rows
    only, so a hot key contributes one row per day to it.

    Each feed is judged once: the few columns of its valid events that count here
    are stored, and the owners of addresses are looked up among them.
    """
    valid_c = stored(valid_clientes_of(judged_clientes(spark, data_dir)).select("id_cliente", DAY, "data_evento"), "valid-events")
    judged_e = presets.judge_enderecos(feeds.enderecos(spark, data_dir), customer_keys_of(valid_c))
    valid_e = stored(passing(judged_e, ["id_endereco", DAY, "data_evento"]), "valid-events")
    out = None
    for entity, df, key in (("clientes", valid_c, "id_cliente"), ("enderecos", valid_e, "id_endereco")):
        per_day = df.groupBy(key, DAY).agg(F.max("data_evento").alias("_day_max"))
        w = Window.partitionBy(key).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
        before = per_day.withColumn("_before", F.max("_day_max").over(w)).select(key, DAY, "_before")
        rows = df.select(key, DAY, "data_evento").join(before, [key, DAY], "inner")
        late = F.col("_before") > F.col("data_evento")
        gap_hours = F.floor((wall_seconds("_before") - wall_seconds("data_evento")) / F.lit(3600))
        counted = rows.groupBy(DAY).agg(
            F.count("*").alias("eventos"),
            F.count_if(late).alias("atrasados"),
            F.max(F.when(late, gap_hours)).cast("bigint").alias("max_atraso_horas"),
        ).select(F.lit(entity).alias("entidade"), DAY, "eventos", "atrasados", "max_atraso_horas")
        out = counted if out is None else out.unionByName(counted)
    return out


AS_OF_COLUMNS = [
    "id_cliente", "arquivo", "linha_arquivo", "nome", "email", "cpf", "data_nascimento", "status",
    "data_evento", "data_processamento",
]


def snapshot_as_of(valid_clientes: DataFrame, day: dt.date | str) -> DataFrame:
    """The customer snapshot as it stood at the end of ``day``: only rows
    delivered on or before it compete, whatever their event time."""
    day = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    return latest_per_key(valid_clientes.where(F.col(DAY) <= F.lit(day)), "id_cliente").select(*AS_OF_COLUMNS)


def clientes_as_of_day(spark: SparkSession, data_dir: str, day: dt.date | str = "2026-02-15") -> DataFrame:
    """Customer snapshot at the end of a processing day."""
    return snapshot_as_of(clientes_valid_standard(spark, data_dir), day)


def stage_changes_between_days(
    spark: SparkSession, data_dir: str, d1: dt.date | str = "2026-02-15", d2: dt.date | str = "2026-03-15"
) -> DataFrame:
    """Customers new or changed in the snapshot between two processing days."""
    valid = clientes_valid_standard(spark, data_dir)
    compared = ["nome", "email", "cpf", "data_nascimento", "status", "data_evento"]
    old = snapshot_as_of(valid, d1).select("id_cliente", *[F.col(c).alias(f"_old_{c}") for c in compared],
                                           F.lit(True).alias("_existed"))
    new = snapshot_as_of(valid, d2).select("id_cliente", *compared)
    joined = new.join(old, "id_cliente", "left")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    tipo = F.when(F.col("_existed").isNull(), F.lit("novo")).when(~same, F.lit("alterado"))
    return joined.withColumn("tipo", tipo).where(F.col("tipo").isNotNull()).select(
        "id_cliente", "tipo", *compared[:5], "data_evento"
    )
