"""Incremental stage maintenance: each processing day is merged by itself.

The latest version of a key over all days is the latest of its latest versions within
each day. So merging a day only reads that day's raw partition and never the snapshot,
and a late, repeated or corrected day is merged like any other.

Layout under the lake root:

* ``stage_days/<entity>/data_processamento=YYYY-MM-DD/``: the latest version of each
  key among the valid rows of that day, with its update time.
* ``stage_merges/``: a marker per merge, numbered, set when both entities are written.
  A stopped run merges the days without one.
* ``stage_base/<entity>/merge=N/``: the snapshot after merge N, written by
  ``compact_stage`` now and then so that readers need not go through all days;
  ``stage_compacted/`` has its markers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.latest import latest_per_key
from tidemark.plans import ingestion
from tidemark.plans.stage import SNAPSHOTS
from tidemark.sources import feeds, layers, markers
from tidemark.workspace import new_run_dir

DAY = "data_processamento"
STAGE_SCHEMAS = {
    entity: T.StructType([*schema.fields, T.StructField("data_atualizacao", T.TimestampType())]) for entity, schema in layers.RAW_SCHEMAS.items()
}


def merges(spark: SparkSession, root: str) -> list[tuple[int, dt.date]]:
    """(number, day) of every merge, in their order."""
    return markers.steps(spark, layers.layer_path(root, "stage_merges"))


def raw_days(spark: SparkSession, root: str) -> list[dt.date]:
    """Processing days present in the raw layer, from its per-day summary."""
    return sorted(r[0] for r in ingestion.read_summary(spark, root).select(DAY).distinct().collect())


def merge_days(spark: SparkSession, root: str, days: Sequence[dt.date], stamp: Column | None = None) -> None:
    """Merge the raw partitions of ``days`` into the stage, all in one pass, whether or
    not they have been merged before."""
    done = merges(spark, root)
    for entity, (key, columns, _) in SNAPSHOTS.items():
        raw = layers.read_raw(spark, layers.layer_path(root, "raw", entity), entity).where(F.col(DAY).isin(list(days)))
        latest = latest_per_key(raw, [DAY, key]).withColumn("data_atualizacao", F.current_timestamp() if stamp is None else stamp)
        path = layers.layer_path(root, "stage_days", entity)
        layers.replace_day_partitions(latest.select(*columns), path)
        again = sorted(set(days) & {day for _, day in done})
        if again:
            left = {r[0] for r in raw.select(DAY).distinct().collect()}
            empty = latest.select(*columns).drop(DAY).schema
            layers.empty_day_partitions(spark, path, [f"{DAY}={d.isoformat()}" for d in again if d not in left], empty)
    for number, day in enumerate(sorted(days), done[-1][0] + 1 if done else 1):
        markers.add_step(spark, layers.layer_path(root, "stage_merges"), number, day)


def merge_new_days(spark: SparkSession, root: str) -> list[dt.date]:
    """Merge every raw day that has not been merged, older ones included."""
    done = {day for _, day in merges(spark, root)}
    todo = [d for d in raw_days(spark, root) if d not in done]
    if todo:
        merge_days(spark, root, todo)
    return todo


def day_versions(spark: SparkSession, root: str, entity: str, days: Sequence[dt.date]) -> DataFrame:
    """The latest version of each key within each of the merged ``days``."""
    path = layers.layer_path(root, "stage_days", entity)
    if not markers.exists(spark, path):
        return spark.createDataFrame([], STAGE_SCHEMAS[entity])
    return spark.read.schema(STAGE_SCHEMAS[entity]).parquet(path).where(F.col(DAY).isin(list(days)))


def versions(spark: SparkSession, root: str, entity: str, until: int) -> DataFrame:
    """Rows among which each key's latest version after merge ``until`` is: those of
    the newest base that still holds, and of the days merged since."""
    done = merges(spark, root)
    base = max((
        n for n, _ in markers.steps(spark, layers.layer_path(root, "stage_compacted"))
        # A base holds until a day in it is merged again.
        if n <= until and not {d for m, d in done if m > n} & {d for m, d in done if m <= n}
    ), default=0)
    days = sorted({d for n, d in done if base < n <= until})
    found = [day_versions(spark, root, entity, days)]
    if base:
        found.append(spark.read.schema(STAGE_SCHEMAS[entity]).parquet(layers.layer_path(root, "stage_base", entity, f"merge={base}")))
    return reduce(DataFrame.unionByName, found).select(*SNAPSHOTS[entity][1])


def snapshot_after(spark: SparkSession, root: str, entity: str, merge: int, keys: DataFrame | None = None) -> DataFrame:
    """The snapshot after a merge, of all keys or of those given."""
    key = SNAPSHOTS[entity][0]
    rows = versions(spark, root, entity, merge)
    return latest_per_key(rows if keys is None else rows.join(keys, key, "left_semi"), key)


def current_snapshot(spark: SparkSession, root: str, entity: str) -> DataFrame:
    return snapshot_after(spark, root, entity, max((n for n, _ in merges(spark, root)), default=0))


def compact_stage(spark: SparkSession, root: str) -> None:
    """Write both current snapshots whole, as the base for later merges."""
    done = merges(spark, root)
    number, day = done[-1]
    if number not in {n for n, _ in markers.steps(spark, layers.layer_path(root, "stage_compacted"))}:
        for entity in SNAPSHOTS:
            layers.write_table(current_snapshot(spark, root, entity), layers.layer_path(root, "stage_base", entity, f"merge={number}"))
        markers.add_step(spark, layers.layer_path(root, "stage_compacted"), number, day)


def prepared_lake(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Ingest the feeds into the lake at ``root``, a fresh one by default."""
    root = root or new_run_dir(spark, "lake-incremental")
    ingestion.ingest_standard(*feeds.source_rows(spark, data_dir), root)
    return root


def stage_incremental_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the feeds, merge the raw layer day by day into both snapshots
    and return the customer snapshot after the last day. With the ``root`` of an
    earlier run it goes on with the days that run did not merge."""
    root = prepared_lake(spark, data_dir, root)
    merge_new_days(spark, root)
    return current_snapshot(spark, root, "clientes")
