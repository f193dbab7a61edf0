"""Ingestion jobs: feeds to the raw layer, rejection logs and run summaries.

All days are judged in one distributed plan; the day is a partition column of
every output, so one run writes any number of days and a rerun of a day
replaces exactly that day (dynamic partition overwrite).
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import presets
from tidemark.operators.validate import FAILURES, annotate, failure_records, passing
from tidemark.plans.validation import customer_keys_of
from tidemark.sources import feeds, layers
from tidemark.sources.feeds import CLIENTES_COLUMNS, ENDERECOS_COLUMNS
from tidemark.workspace import new_run_dir

log = logging.getLogger(__name__)

DAY = "data_processamento"
SUMMARY_COLUMNS = ["data_processamento", "clientes_rows", "enderecos_rows", "clientes_errors", "enderecos_errors"]

SUMMARY_SCHEMA = T.StructType([T.StructField(c, T.DateType() if c == DAY else T.LongType()) for c in SUMMARY_COLUMNS])


#: A day with more valid rows than this is written by several tasks.
ROWS_AT_ONCE = 250_000


def summary_of(found_c: DataFrame, found_e: DataFrame) -> DataFrame:
    """Per day: valid rows and rejection records (not rejected rows) per entity."""
    joined = found_c.toDF(DAY, "clientes_rows", "clientes_errors").join(found_e.toDF(DAY, "enderecos_rows", "enderecos_errors"), DAY, "full")
    return joined.select(
        DAY,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in SUMMARY_COLUMNS[1:]],
    )


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The per-day summary as stored, also when no day has been written yet."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(layers.layer_path(root, "summary")).select(*SUMMARY_COLUMNS)


def _clear_days(spark: SparkSession, root: str, judged_days: DataFrame, days: Iterable[dt.date]) -> None:
    """Empty what an earlier run left behind: raw partitions of judged days without
    a valid row, logs of judged days without a failure, and everything of ``days``
    that have no rows any more."""
    found = {r[DAY]: r for r in read_summary(spark, root).join(judged_days.distinct(), DAY, "left_semi").collect()}  # one row for each day
    gone = sorted(set(days) - set(found))

    def without(count: str) -> list[str]:
        return [f"{DAY}={d.isoformat()}" for d in [*gone, *(d for d, r in found.items() if r[count] == 0)]]

    record = T.StructType([f for f in layers.REJECTION_SCHEMA if f.name not in ("entidade", DAY)])
    logs = [f"entidade={entity}/{folder}" for entity in layers.RAW_SCHEMAS for folder in without(f"{entity}_errors")]
    layers.empty_day_partitions(spark, layers.layer_path(root, "logs"), logs, record, "json")
    for entity, schema in layers.RAW_SCHEMAS.items():
        row = T.StructType([f for f in schema if f.name != DAY])
        layers.empty_day_partitions(spark, layers.layer_path(root, "raw", entity), without(f"{entity}_rows"), row)
    counts = T.StructType([f for f in SUMMARY_SCHEMA if f.name != DAY])
    layers.empty_day_partitions(spark, layers.layer_path(root, "summary"), [f"{DAY}={d.isoformat()}" for d in gone], counts)


def _write_valid(judged: DataFrame, columns: list[str], path: str) -> DataFrame:
    """Write each valid source row once, replacing the days that have any; those days as stored.

    One shuffle does for removing repeats and for gathering the rows of a day. Source rows that
    differ only in how a value is written stay apart, so such texts are compared as well."""
    days = {r[DAY]: r["n"] for r in judged.where(F.size(FAILURES) == 0).groupBy(DAY).agg(F.count("*").alias("n")).collect()}  # one row for each day
    large = [F.lit(x) for day, n in days.items() if day and n > ROWS_AT_ONCE for x in (day, n // ROWS_AT_ONCE + 1)]
    parts = F.coalesce(F.try_element_at(F.create_map(*large), F.col(DAY)), F.lit(1)) if large else F.lit(1)
    texts = {
        f"_text_{c}": F.when(~F.col(c).eqNullSafe(F.col(f"_typed_{c}").cast("string")), F.col(c)) for c in columns if f"_typed_{c}" in judged.columns
    }
    # Neighbouring rows of a file go the same way: they compress well together.
    part = F.pmod(F.xxhash64("arquivo", F.floor(F.col("linha_arquivo") / 1000)), parts)
    rows = passing(judged.withColumns(texts), [*columns, *texts]).withColumn("_part", part)
    once = feeds.distinct_source_rows(rows.repartition(DAY, "_part")).select(*(F.col(f"`{c}`") for c in columns))
    layers.replace_day_partitions(once.sortWithinPartitions(DAY, "arquivo", "linha_arquivo"), path, gather=False)
    stored = judged.sparkSession.read.schema(T.StructType([T.StructField(DAY, T.DateType())])).parquet(path)
    return stored.where(F.col(DAY).isin([d for d in days if d]) | (F.col(DAY).isNull() & F.lit(None in days)))


def _found(stored: DataFrame, failed: DataFrame) -> DataFrame:
    """Per day: valid rows and rejection records."""
    rows = stored.select(DAY, F.lit(1).alias("rows"), F.lit(0).alias("errors")).unionAll(failed.select(DAY, F.lit(0), F.size(FAILURES)))
    return rows.groupBy(DAY).agg(F.sum("rows"), F.sum("errors"))


def ingest_standard(
    clientes_rows: DataFrame,
    enderecos_rows: DataFrame,
    root: str,
    days: Iterable[dt.date] = (),
) -> DataFrame:
    """Judge both feeds, write valid rows to ``root/raw`` with all their columns,
    also those the schema doesn't declare, records to
    ``root/logs`` and the per-day summary to ``root/summary``; return the
    summary as read back from storage.

    Exact repeats of a source row count once. Each day the inputs hold is replaced; of
    ``days`` also those that they have no rows for. The judged frames are persisted once and
    feed the valid rows, the logs, the owner keys and the counts.
    """
    spark = clientes_rows.sparkSession
    judged_c = presets.judge_clientes(clientes_rows).persist(StorageLevel.MEMORY_AND_DISK)
    judged_e = presets.judge_enderecos(enderecos_rows, customer_keys_of(passing(judged_c, CLIENTES_COLUMNS))).persist(StorageLevel.MEMORY_AND_DISK)
    failed = {}
    try:
        stored = {}
        for entity, judged, rows, declared in (("clientes", judged_c, clientes_rows, CLIENTES_COLUMNS), ("enderecos", judged_e, enderecos_rows, ENDERECOS_COLUMNS)):
            columns = [*declared, *feeds.extra_columns(rows, entity)]
            stored[entity] = _write_valid(judged, columns, layers.layer_path(root, "raw", entity))
            broken = judged.where(F.size(FAILURES) > 0).select(*(F.col(f"`{c}`") for c in columns), FAILURES)
            failed[entity] = feeds.distinct_source_rows(broken).persist(StorageLevel.MEMORY_AND_DISK)
        records = failure_records(failed["clientes"], "clientes").unionByName(failure_records(failed["enderecos"], "enderecos"))
        layers.write_rejection_log(records, layers.layer_path(root, "logs"))
        layers.replace_day_partitions(summary_of(*(_found(stored[entity], failed[entity]) for entity in stored)), layers.layer_path(root, "summary"))
        _clear_days(spark, root, judged_c.select(DAY).unionAll(judged_e.select(DAY)), days)
    finally:
        for frame in (judged_c, judged_e, *failed.values()):
            frame.unpersist()
    return read_summary(spark, root)


def raw_ingestion_daily(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily standard ingestion of both feeds into the lake at ``root`` (a fresh
    one by default); per-day counts of valid rows and rejection records per entity."""
    root = root or new_run_dir(spark, "lake")
    return ingest_standard(feeds.delivered(spark, data_dir, "clientes"), feeds.delivered(spark, data_dir, "enderecos"), root)


def ingest_basic(clientes_rows: DataFrame, enderecos_rows: DataFrame, root: str) -> DataFrame:
    """Basic-profile ingestion: exact-text checks, records appended to the
    logs, valid rows (as text) replacing their day under ``root/raw_basic``.
    Returns valid and total distinct rows per day and entity."""
    spark = clientes_rows.sparkSession
    outputs = []
    for entity, rows, checks in (
        ("clientes", clientes_rows, presets.clientes_basic_checks()),
        ("enderecos", enderecos_rows, presets.enderecos_basic_checks()),
    ):
        judged = annotate(rows, checks).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            records = failure_records(judged, entity, row_number=F.col("linha_arquivo") - 1)
            layers.write_rejection_log(records, layers.layer_path(root, "logs_basic"), append=True)
            valid = judged.where(F.size(FAILURES) == 0).drop(FAILURES)
            layers.replace_day_partitions(valid, layers.layer_path(root, "raw_basic", entity))
            counts = judged.groupBy(DAY).agg(
                F.lit(entity).alias("entidade"),
                F.count_if(F.size(FAILURES) == 0).alias("validos"),
                F.count("*").alias("total"),
            )
            path = layers.layer_path(root, "summary_basic", entity)
            layers.write_table(counts, path)
            outputs.append(spark.read.parquet(path))
        finally:
            judged.unpersist()
    return outputs[0].unionByName(outputs[1]).select(DAY, "entidade", "validos", "total")


def raw_ingestion_basic(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily basic-profile ingestion into the lake at ``root`` (a fresh one by
    default), whose logs grow with every run; valid and total rows per day and
    entity."""
    root = root or new_run_dir(spark, "lake-basic")
    return ingest_basic(feeds.clientes(spark, data_dir), feeds.enderecos(spark, data_dir), root)
