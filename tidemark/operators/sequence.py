"""Neighbours in a per-key ordered history, without a hot-key bottleneck.

A window partitioned only by the key sends every row of a key to one task,
so a key holding a third of all rows would serialise the job. Here the whole history
is dealt by ranges of key and order, so a key of any size, even with most of its rows
in one instant, is spread over as many ranges as it fills. The window runs per key and
range; the neighbours across the edges of ranges and the running position come from a
small summary of each key and range, whose window per key only sees one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workspace import stored


def _in_ranges(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    # Written once, so that all uses see the same ranges.
    return stored(df.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()), "ranges")


def with_neighbours(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    payload: Sequence[str],
    want_next: bool = False,
    want_position: bool = False,
) -> DataFrame:
    """Add ``_prev`` (struct of ``payload`` of the previous row of the same
    key, null for the first), optionally ``_next`` and ``_position`` (from 1)."""
    row = F.struct(*[F.col(c) for c in payload])
    ordering = F.struct(*[F.col(c) for c in order])
    w = Window.partitionBy(key, "_range").orderBy(*order)
    ranges = _in_ranges(df, key, order)
    out = ranges.withColumn("_prev_in", F.lag(row).over(w))
    if want_next:
        out = out.withColumn("_next_in", F.lead(row).over(w))
    if want_position:
        out = out.withColumn("_pos_in", F.row_number().over(w))

    aggs = [F.max_by(row, ordering).alias("_last")]
    if want_next:
        aggs.append(F.min_by(row, ordering).alias("_first"))
    if want_position:
        aggs.append(F.count("*").alias("_n"))
    summary = out.groupBy(key, "_range").agg(*aggs)
    wk = Window.partitionBy(key).orderBy("_range")
    edges = summary.withColumn("_carry_prev", F.lag("_last").over(wk))
    keep = [key, "_range", "_carry_prev"]
    if want_next:
        edges = edges.withColumn("_carry_next", F.lead("_first").over(wk))
        keep.append("_carry_next")
    if want_position:
        edges = edges.withColumn(
            "_offset", F.coalesce(F.sum("_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        )
        keep.append("_offset")

    out = out.join(edges.select(*keep), [key, "_range"], "inner")
    out = out.withColumn("_prev", F.coalesce(F.col("_prev_in"), F.col("_carry_prev")))
    drop = ["_prev_in", "_carry_prev", "_range"]
    if want_next:
        out = out.withColumn("_next", F.coalesce(F.col("_next_in"), F.col("_carry_next")))
        drop += ["_next_in", "_carry_next"]
    if want_position:
        out = out.withColumn("_position", (F.col("_pos_in") + F.col("_offset")).cast("int"))
        drop += ["_pos_in", "_offset"]
    return out.drop(*drop)



def with_last_known(df: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """Add ``_known``: the last ``value`` that isn't null, of this row or those before it
    in the same key."""
    ranges = _in_ranges(df, key, order)
    in_range = Window.partitionBy(key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    last = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    edges = ranges.groupBy(key, "_range").agg(last.alias("_last")).select(key, "_range", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    out = ranges.withColumn("_in", F.last(value, ignorenulls=True).over(in_range)).join(edges, [key, "_range"])
    return out.withColumn("_known", F.coalesce("_in", "_carried")).drop("_in", "_carried", "_range")
