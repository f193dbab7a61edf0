"""Workbooks that arrive for days a lake has already processed.

Only the days that the workbooks touch are judged again: the feeds' rows of those days
together with the workbooks' own, so an address that was rejected is admitted when its
owner comes in a workbook of its day. Logs, snapshots and mart follow as for corrected days.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import refresh, workbooks
from tidemark.plans.corrections import correct_days
from tidemark.plans.mart import DEFAULT_AS_OF
from tidemark.sources import feeds, layers, markers
from tidemark.sources.workbook import read_deliveries
from tidemark.workspace import new_run_dir

DAY = "data_processamento"
ROW = ["entidade", DAY, "arquivo", "linha_arquivo"]


def _raw_keys(spark: SparkSession, root: str, days: list[dt.date]) -> DataFrame:
    """Which source rows the raw layer holds for ``days``."""
    held = (
        layers.read_raw(spark, layers.layer_path(root, "raw", entity), entity).where(F.col(DAY).isin(days)).select(F.lit(entity).alias("entidade"), *ROW[1:])
        for entity in feeds.SCHEMAS
    )
    return reduce(DataFrame.unionAll, held)


def add_late_workbooks(spark: SparkSession, root: str, clientes_rows: DataFrame, enderecos_rows: DataFrame, deliveries: DataFrame,
                       name: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Add workbooks to the lake at ``root``, which was built from the given feeds, and return what each
    changed day holds now: rows it held before (``antes``), rows of these workbooks (``novas``) and
    rows that were rejected before (``readmitidas``).

    ``name`` tells this run from others; give it again to finish a stopped run. Workbooks
    that an earlier run has added are skipped."""
    folder = layers.layer_path(root, "late", name)
    workbooks.land_new_workbooks(deliveries, clientes_rows, enderecos_rows, root, name)
    days = workbooks.days_touched(spark, root, name)
    if "before" not in markers.marked_names(spark, folder):
        layers.write_table(_raw_keys(spark, root, days), f"{folder}/before")
        markers.mark_name(spark, folder, "before")
    if days:
        rows = workbooks.with_landed_rows(clientes_rows, enderecos_rows, root, name, days)
        correct_days(spark, root, *rows, days, f"late-{name}", as_of)
    workbooks.finish_run(spark, root, name)

    added = layers.read_table(spark, layers.layer_path(root, "received", f"run={name}")).select("arquivo", F.lit(True).alias("_added")).distinct()
    before = layers.read_table(spark, f"{folder}/before").withColumn("_before", F.lit(True))
    now = _raw_keys(spark, root, days).withColumn("_now", F.lit(True))
    both = before.join(now, ROW, "full").join(added, "arquivo", "left")
    kept, new = F.col("_now").isNotNull(), F.col("_added").isNotNull()
    counts = both.groupBy("entidade", DAY).agg(
        F.count_if(kept & ~new & F.col("_before").isNotNull()).alias("antes"),
        F.count_if(kept & new).alias("novas"),
        F.count_if(kept & ~new & F.col("_before").isNull()).alias("readmitidas"),
        F.count_if(~kept).alias("_gone"),
    )
    return counts.where("novas + readmitidas + _gone > 0").drop("_gone")


def lake_late_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake from the feeds, then add all delivered workbooks to its processed days."""
    root = new_run_dir(spark, "lake-late")
    rows = [feeds.delivered(spark, data_dir, entity) for entity in feeds.SCHEMAS]
    refresh.run_full_refresh(spark, *rows, root)
    return add_late_workbooks(spark, root, *rows, read_deliveries(spark, feeds.table_path(data_dir, "planilhas")), "workbooks")
