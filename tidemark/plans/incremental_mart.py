"""Keeps the mart current by writing, after each merged day, only the rows of
customers which that day affected.

Layout under the lake root, with the numbers of the stage merges:

* ``mart_changes/merge=N/``: the mart rows after merge N of every customer affected since
  the refresh before. One that left the mart has a single row there, without a status.
* ``mart_base/merge=N/``: the whole mart after merge N, written by ``compact_mart`` so
  that readers need not go through all changes, and after a day was merged again.
* ``mart_merges/`` and ``mart_compacted/``: a marker for each such folder, set
  once its rows are complete. A stopped run resumes after the last marked merge.

A customer's current rows are those of the latest merge that has any.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.mart import STATE_MART_COLUMNS, build_mart
from tidemark.plans.incremental import day_versions, merge_new_days, merges, prepared_lake, snapshot_after, versions
from tidemark.plans.mart import DEFAULT_AS_OF, STATE_MART_SCHEMA
from tidemark.sources import layers, markers
from tidemark.workspace import stored


def _folder(root: str, area: str, merge: int) -> str:
    return layers.layer_path(root, area, f"merge={merge}")


def affected_customers(spark: SparkSession, root: str, new: Sequence[tuple[int, dt.date]]) -> DataFrame:
    """Customers whose snapshot row comes from one of the ``new`` merges, or who are or
    were named by an address whose row does. Only keys with a row in those days are
    looked up in the snapshots."""
    (first, _), (last, _), days = new[0], new[-1], [day for _, day in new]
    ids = []
    for entity, key in (("clientes", "id_cliente"), ("enderecos", "id_endereco")):
        keys = day_versions(spark, root, entity, days).select(key).distinct()
        changed = snapshot_after(spark, root, entity, last, keys).where(F.col("data_processamento").isin(days))
        ids.append(changed.select("id_cliente"))
    ids.append(snapshot_after(spark, root, "enderecos", first - 1, changed.select("id_endereco")).select("id_cliente"))
    return reduce(DataFrame.unionAll, ids).where(F.col("id_cliente").isNotNull()).distinct()


def refresh_mart(spark: SparkSession, root: str, new: Sequence[tuple[int, dt.date]], as_of: dt.date | str = DEFAULT_AS_OF) -> None:
    """Write the mart rows of the customers that successive merges (number, day) of new
    days affected. Refreshing again writes the same rows."""
    last, day = new[-1]
    affected = stored(affected_customers(spark, root, new), "affected-customers")
    named = versions(spark, root, "enderecos", last).join(affected, "id_cliente", "left_semi").select("id_endereco").distinct()
    addresses = snapshot_after(spark, root, "enderecos", last, named).join(affected, "id_cliente", "left_semi")
    rebuilt = build_mart(snapshot_after(spark, root, "clientes", last, affected), addresses, as_of).select(*STATE_MART_COLUMNS)
    layers.write_table(affected.join(rebuilt, "id_cliente", "left"), _folder(root, "mart_changes", last))
    markers.add_step(spark, layers.layer_path(root, "mart_merges"), last, day)


def current_mart(spark: SparkSession, root: str) -> DataFrame:
    """The mart after the last refreshed merge."""
    base = [n for n, _ in markers.steps(spark, layers.layer_path(root, "mart_compacted"))][-1:]
    changes = [n for n, _ in markers.steps(spark, layers.layer_path(root, "mart_merges")) if not base or n > base[0]]
    schema = T.StructType([*STATE_MART_SCHEMA.fields, T.StructField("merge", T.LongType())])
    found = [
        spark.read.schema(schema).option("basePath", layers.layer_path(root, area)).parquet(*(_folder(root, area, n) for n in numbers))
        for area, numbers in (("mart_base", base), ("mart_changes", changes)) if numbers
    ]
    rows = reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)
    latest = rows.groupBy("id_cliente").agg(F.max("merge").alias("merge"))
    return rows.join(latest, ["id_cliente", "merge"]).where(F.col("status").isNotNull()).select(*STATE_MART_COLUMNS)


def _write_base(spark: SparkSession, root: str, mart: DataFrame, merge: int, day: dt.date) -> None:
    layers.write_table(mart.select(*STATE_MART_COLUMNS), _folder(root, "mart_base", merge))
    markers.add_step(spark, layers.layer_path(root, "mart_compacted"), merge, day)


def compact_mart(spark: SparkSession, root: str) -> None:
    """Write the current mart whole, as the base for later changes."""
    done = markers.steps(spark, layers.layer_path(root, "mart_merges"))
    if done and done[-1] not in markers.steps(spark, layers.layer_path(root, "mart_compacted")):
        _write_base(spark, root, current_mart(spark, root), *done[-1])


def refresh_merges(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, at_once: int = 30) -> list[dt.date]:
    """Bring the mart up to the last stage merge. A lake that is fed daily has one new
    merge; of a backlog, ``at_once`` merges are refreshed together. A day merged again
    may have lost rows that are known no more, so the whole mart is built anew then."""
    done = merges(spark, root)
    last = max((n for n, _ in markers.steps(spark, layers.layer_path(root, "mart_merges"))), default=0)
    again = max((n for n, day in done if n > last and day in {d for m, d in done if m < n}), default=0)
    if again:
        last, day = done[-1]
        _write_base(spark, root, build_mart(*(snapshot_after(spark, root, entity, last) for entity in ("clientes", "enderecos")), as_of), last, day)
        markers.add_step(spark, layers.layer_path(root, "mart_merges"), last, day)
        return [day]
    todo = [(n, day) for n, day in done if n > last]
    for i in range(0, len(todo), at_once):
        refresh_mart(spark, root, todo[i : i + at_once], as_of)
    return [day for _, day in todo]


def mart_incremental_refresh(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Merge the raw layer day by day, refresh the mart for the affected customers
    and return the mart after the last day. With the ``root`` of an earlier run it
    goes on after that run's last merge."""
    root = prepared_lake(spark, data_dir, root)
    merge_new_days(spark, root)
    refresh_merges(spark, root, as_of)
    return current_mart(spark, root)
