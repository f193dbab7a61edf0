"""Whole-lake jobs: full refresh, publishing a day, reading drifted history."""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.mart import build_mart
from tidemark.plans import ingestion, workbooks
from tidemark.plans.mart import DEFAULT_AS_OF, read_mart_by_state, write_mart_by_state
from tidemark.plans.stage import STAGE_CLIENTES_COLUMNS, STAGE_ENDERECOS_COLUMNS, rebuild_stage
from tidemark.plans.validation import clientes_valid_standard, enderecos_valid_standard
from tidemark.sources import feeds, layers
from tidemark.sources.feeds import CLIENTES_COLUMNS, ENDERECOS_COLUMNS, with_columns_of
from tidemark.sources.workbook import read_deliveries
from tidemark.workspace import new_run_dir, stored

log = logging.getLogger(__name__)
DAY = "data_processamento"


def run_full_refresh(spark: SparkSession, clientes_rows: DataFrame, enderecos_rows: DataFrame, root: str,
                     as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Ingest every day, rebuild both snapshots from the whole raw layer,
    rebuild the state-partitioned mart, log the run summary, return the mart.

    Every write replaces what an earlier run wrote (day partitions or whole
    tables), so running it twice leaves the same tables."""
    summary = ingestion.ingest_standard(clientes_rows, enderecos_rows, root)
    for row in summary.orderBy(DAY).collect():
        log.info(json.dumps({"step": "raw", **{k: str(v) for k, v in row.asDict().items()}}))
    rebuild_stage(spark, root)
    snap_c = layers.read_table(spark, layers.layer_path(root, "stage", "clientes")).select(*STAGE_CLIENTES_COLUMNS)
    snap_e = layers.read_table(spark, layers.layer_path(root, "stage", "enderecos")).select(*STAGE_ENDERECOS_COLUMNS)
    mart_path = layers.layer_path(root, "mart")
    write_mart_by_state(build_mart(snap_c, snap_e, as_of), mart_path)
    return read_mart_by_state(spark, mart_path)


def full_refresh(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Full refresh of a fresh lake from the feeds; returns the mart."""
    root = new_run_dir(spark, "lake-full")
    return run_full_refresh(spark, *(feeds.delivered(spark, data_dir, entity) for entity in ("clientes", "enderecos")), root, as_of)


def run_full_refresh_all(spark: SparkSession, clientes_rows: DataFrame, enderecos_rows: DataFrame, deliveries: DataFrame, root: str,
                         as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Like ``run_full_refresh`` over the landed feeds and the delivered workbooks together:
    a day is one batch whichever way its rows came."""
    run_id = uuid.uuid4().hex[:12]
    workbooks.land_new_workbooks(deliveries, clientes_rows, enderecos_rows, root, run_id)
    mart = run_full_refresh(spark, *workbooks.with_landed_rows(clientes_rows, enderecos_rows, root, run_id), root, as_of)
    workbooks.finish_run(spark, root, run_id)
    return mart


def full_refresh_all_deliveries(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Full refresh of a fresh lake from the feeds and all workbooks; returns the mart."""
    rows = (feeds.delivered(spark, data_dir, entity) for entity in feeds.SCHEMAS)
    deliveries = read_deliveries(spark, feeds.table_path(data_dir, "planilhas"))
    return run_full_refresh_all(spark, *rows, deliveries, new_run_dir(spark, "lake-all"), as_of)


def publish_day(spark: SparkSession, source_root: str, target_root: str, day: dt.date | str) -> None:
    """Copy one processing day of both raw tables to another location, keeping
    the partition layout and replacing only that day there. The day filter on
    the partition column prunes the read to that day's folder."""
    day = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    for entity in ("clientes", "enderecos"):
        rows = layers.read_raw(spark, layers.layer_path(source_root, "raw", entity), entity).where(F.col(DAY) == F.lit(day))
        layers.replace_day_partitions(rows, layers.layer_path(target_root, "raw", entity))


def raw_partition_publish(spark: SparkSession, data_dir: str, day: dt.date | str = "2026-02-15") -> DataFrame:
    """Ingest the feeds, publish one day to a second location and return the
    customer rows readable there."""
    source = new_run_dir(spark, "lake")
    ingestion.ingest_standard(*feeds.source_rows(spark, data_dir), source)
    target = new_run_dir(spark, "published")
    publish_day(spark, source, target, day)
    return layers.read_raw(spark, layers.layer_path(target, "raw", "clientes"), "clientes").select(*CLIENTES_COLUMNS)


def write_history_as_delivered(valid_rows: DataFrame, path: str, optional: str = "canal") -> None:
    """Write valid history partitioned by day, leaving ``optional``
    out of the files of days where no row carries it (the deliveries that
    did not have that column yet)."""
    valid_rows = stored(valid_rows, "valid-history")
    carried = valid_rows.groupBy(DAY).agg(F.count(optional).alias("_n"))
    with_column = valid_rows.join(carried.where(F.col("_n") > 0).select(DAY), DAY, "left_semi")
    without = valid_rows.join(carried.where(F.col("_n") == 0).select(DAY), DAY, "left_semi").drop(optional)
    layers.replace_day_partitions(without, path)
    layers.replace_day_partitions(with_column, path)


def read_merged_history(spark: SparkSession, path: str) -> DataFrame:
    """Read every day partition with the union of their columns."""
    return spark.read.option("mergeSchema", True).parquet(path)


def raw_history_merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid customer history as delivered (with and without
    ``canal``) and read it back with merged columns."""
    path = layers.layer_path(new_run_dir(spark, "history"), "raw", "clientes")
    write_history_as_delivered(clientes_valid_standard(spark, data_dir), path)
    return with_columns_of(read_merged_history(spark, path), CLIENTES_COLUMNS).select(*CLIENTES_COLUMNS)


def enderecos_history_merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid address history as delivered (with and without
    ``complemento``) and read it back with merged columns."""
    path = layers.layer_path(new_run_dir(spark, "history"), "raw", "enderecos")
    write_history_as_delivered(enderecos_valid_standard(spark, data_dir), path, "complemento")
    return with_columns_of(read_merged_history(spark, path), ENDERECOS_COLUMNS).select(*ENDERECOS_COLUMNS)
