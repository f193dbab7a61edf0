"""Validation reports: valid typed rows, rejection records, quarantined rows,
value-level owner checks and the basic and compact profiles.

A batch is one processing day (``data_processamento``). Exact repeats of a
source row (same ``arquivo`` and ``linha_arquivo``) are judged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import normalize_status, parse_date_prefix, parse_datetime, parse_key
from tidemark.functions import rules
from tidemark.operators import presets
from tidemark.operators.validate import FAILURES, annotate, failing_rows, failure_records, passing
from tidemark.sources import feeds
from tidemark.sources.feeds import CLIENTES_COLUMNS, ENDERECOS_COLUMNS

DAY = "data_processamento"


# Frame-level building blocks ------------------------------------------------


def valid_clientes_of(judged_clientes: DataFrame) -> DataFrame:
    return passing(judged_clientes, CLIENTES_COLUMNS)


def customer_keys_of(valid_clientes: DataFrame) -> DataFrame:
    """Distinct (day, id_cliente) of valid customer rows, whatever the status."""
    return valid_clientes.select(DAY, "id_cliente").distinct()


def customer_keys(clientes_rows: DataFrame) -> DataFrame:
    """Distinct (day, id_cliente) of valid customer rows.

    Validity does not depend on repeats, so the raw feed can be used as it
    is: rows are judged, filtered and reduced to keys with a partial
    aggregate, and only the keys are shuffled."""
    judged = presets.judge_clientes(clientes_rows)
    return judged.where(F.size(FAILURES) == 0).select(DAY, F.col("_typed_id_cliente").alias("id_cliente")).distinct()


def judge_feeds(clientes_rows: DataFrame, enderecos_rows: DataFrame,
                clientes_for_keys: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Judge both feeds under the standard rules; owners are checked against
    the valid customers of the same processing day.

    ``clientes_for_keys``: the customer rows to take the owner keys from, by
    default ``clientes_rows``; pass the raw feed to skip its row distinct."""
    judged_c = presets.judge_clientes(clientes_rows)
    keys = customer_keys(clientes_rows if clientes_for_keys is None else clientes_for_keys)
    judged_e = presets.judge_enderecos(enderecos_rows, keys)
    return judged_c, judged_e


def raw_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_feed(spark, feeds.table_path(data_dir, "clientes"), "clientes")


def judge_feeds_at(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Judge both feeds of ``data_dir``."""
    return judge_feeds(
        feeds.clientes(spark, data_dir), feeds.enderecos(spark, data_dir), raw_clientes(spark, data_dir)
    )


def judged_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer source rows with their failures."""
    return presets.judge_clientes(feeds.clientes(spark, data_dir))


def judged_enderecos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct address source rows with their failures."""
    _, judged_e = judge_feeds_at(spark, data_dir)
    return judged_e


# Exact repeats of a source row fail the same checks, so reports made only of
# failures judge the raw rows and take the distinct of their output: that
# shuffles the failures (a small share of the feed) instead of every row.


def raw_enderecos(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_feed(spark, feeds.table_path(data_dir, "enderecos"), "enderecos")


def judged_raw_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows, repeats included, with their failures."""
    return presets.judge_clientes(raw_clientes(spark, data_dir))


def judged_raw_enderecos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address rows, repeats included, with their failures."""
    return presets.judge_enderecos(raw_enderecos(spark, data_dir), customer_keys(raw_clientes(spark, data_dir)))


def clientes_failure_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_records(judged_raw_clientes(spark, data_dir), "clientes").distinct()


def enderecos_failure_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_records(judged_raw_enderecos(spark, data_dir), "enderecos").distinct()


# Reports ---------------------------------------------------------------------


def clientes_valid_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows passing every standard check, typed and normalised."""
    return valid_clientes_of(judged_clientes(spark, data_dir))


def clientes_rejections_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per failed standard check on a customer row."""
    return clientes_failure_records(spark, data_dir)


def clientes_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rejected customer row whole, with its ordered fields and reasons."""
    return failing_rows(judged_raw_clientes(spark, data_dir), CLIENTES_COLUMNS).distinct()


def valid_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the distinct customer keys with at least one valid row."""
    return customer_keys(raw_clientes(spark, data_dir))


def enderecos_valid_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address rows passing every standard check, owner included."""
    return passing(judged_enderecos(spark, data_dir), ENDERECOS_COLUMNS)


def enderecos_rejections_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per failed standard check on an address row."""
    return enderecos_failure_records(spark, data_dir)


def enderecos_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rejected address row whole, with its ordered fields and reasons."""
    return failing_rows(judged_raw_enderecos(spark, data_dir), ENDERECOS_COLUMNS).distinct()


def _addresses_with_owner_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = valid_customer_keys(spark, data_dir)
    return presets.with_owner_lookup(feeds.enderecos(spark, data_dir), keys, [DAY])


def orphan_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address rows whose owner is not a valid customer of the same day,
    including null and non-integer owners."""
    return _addresses_with_owner_lookup(spark, data_dir).where(F.col(presets.OWNER_KNOWN).isNull()).select(
        "arquivo", "linha_arquivo", "id_cliente", F.col(presets.OWNER_KEY).alias("id_cliente_int"), DAY
    )


def addresses_with_known_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address rows whose owner is a valid customer of the same day."""
    return _addresses_with_owner_lookup(spark, data_dir).where(F.col(presets.OWNER_KNOWN)).select(
        "arquivo", "linha_arquivo", F.col(presets.OWNER_KEY).alias("id_cliente"), DAY
    )


def enderecos_owner_check_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address rows whose owner was not a valid customer on or before the
    address's day.

    A customer is known from its first day with a valid row onwards, so the
    parent set is one row per customer (its first valid day): an equi-join
    plus a date comparison, never a range join over days.
    """
    first_day = (
        clientes_valid_standard(spark, data_dir)
        .groupBy("id_cliente")
        .agg(F.min(DAY).alias("_first_day"))
        .withColumnRenamed("id_cliente", "_owner")
    )
    addresses = feeds.enderecos(spark, data_dir).withColumn("_owner", parse_key("id_cliente"))
    joined = addresses.join(first_day, "_owner", "left")
    return joined.where(F.col("_first_day").isNull() | (F.col("_first_day") > F.col(DAY))).select(
        "arquivo", "linha_arquivo", "id_cliente", DAY
    )


def clientes_typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer row (repeats kept) conformed to the typed schema, with
    null wherever a value cannot be read. Never drops a row or raises."""
    raw = feeds.read_feed(spark, feeds.table_path(data_dir, "clientes"), "clientes")
    status = normalize_status("status")
    return raw.select(
        "arquivo",
        "linha_arquivo",
        parse_key("id_cliente").alias("id_cliente"),
        "nome",
        "email",
        "cpf",
        parse_date_prefix("data_nascimento").alias("data_nascimento"),
        F.when(rules.status_ok("status"), status).alias("status"),
        parse_datetime("data_evento").alias("data_evento"),
        "canal",
        DAY,
    )


def clientes_rejections_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic-profile failures on customer rows; rows count from 0."""
    judged = annotate(raw_clientes(spark, data_dir), presets.clientes_basic_checks())
    return failure_records(judged, "clientes", row_number=F.col("linha_arquivo") - 1).distinct()


def enderecos_rejections_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address rows whose postal code is not exactly NNNNN-NNN; rows count from 0."""
    judged = annotate(raw_enderecos(spark, data_dir), presets.enderecos_basic_checks())
    return failure_records(judged, "enderecos", row_number=F.col("linha_arquivo") - 1).distinct()


def compact_address_failures(addresses: DataFrame, customers: DataFrame) -> DataFrame:
    """Each failing address once with its ordered compact reasons.

    Owners are compared as exact text with every customer key text of any
    batch, valid or not.
    """
    parents = customers.select(F.col("id_cliente").alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    joined = addresses.join(parents, addresses["id_cliente"] == parents["_parent"], "left")
    erros = presets.compact_reasons(F.col("_parent"))
    return (
        joined.select("arquivo", "linha_arquivo", "id_endereco", erros.alias("erros"))
        .where(F.size("erros") > 0)
    )


def enderecos_rejections_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact address report: key text and the ordered list of reasons."""
    customers = feeds.read_feed(spark, feeds.table_path(data_dir, "clientes"), "clientes")
    return compact_address_failures(feeds.enderecos(spark, data_dir), customers)
