"""Streaming ingestion of the feeds into the lake.

Both feeds are read as file streams with their declared all-text schemas and
handled by one query. Every micro-batch (``foreachBatch``):

1. lands its rows under ``landed/<entity>/batch=<id>/`` (overwritten if the
   batch is replayed, so a replay never duplicates);
2. re-judges every day the batch touched, from all rows landed for those
   days, so an address is checked against every valid customer of its day
   even when the customer's file arrived later; raw partitions, rejection
   logs, the per-day summary and the rejection counts of those days are
   replaced;
3. upserts the valid rows of those days into new versions of both snapshots
   (``stage_versions/<entity>/batch=<id>/``) with the snapshot tie order, so
   a late event is never dropped and only wins when it is newer;
4. counts the active customers and addresses per state in the new snapshots.

A marker per finished batch (``batches/<id>.done``) names the current
versions; the stream's checkpoint makes a restart resume after the last
committed batch. Re-delivered files bring rows already landed, which the
ingestion counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.latest import VERSION_ORDER, latest_per_key
from tidemark.operators.mart import build_mart
from tidemark.plans import ingestion
from tidemark.plans.stage import STAGE_CLIENTES_COLUMNS, STAGE_ENDERECOS_COLUMNS
from tidemark.sources import feeds, layers, markers

DAY = "data_processamento"
KEYS = {"clientes": "id_cliente", "enderecos": "id_endereco"}
STAGE_COLUMNS = {"clientes": STAGE_CLIENTES_COLUMNS, "enderecos": STAGE_ENDERECOS_COLUMNS}
FEED_COLUMNS = {"clientes": feeds.CLIENTES_COLUMNS, "enderecos": feeds.ENDERECOS_COLUMNS}


def merge_snapshot(previous: DataFrame | None, new_rows: DataFrame, key: str, stamp: Column) -> DataFrame:
    """Latest version per key over the previous snapshot and a day's valid
    rows. A tie between identical source rows keeps the stored row, with its
    update time; any other winner is stamped with ``stamp``."""
    fresh = new_rows.withColumn("data_atualizacao", F.lit(None).cast("timestamp")).withColumn("_stored", F.lit(0))
    if previous is None:
        union = fresh
    else:
        union = previous.withColumn("_stored", F.lit(1)).unionByName(fresh)
    winners = latest_per_key(union, key, [*VERSION_ORDER, "_stored"])
    return winners.withColumn(
        "data_atualizacao", F.when(F.col("_stored") == 1, F.col("data_atualizacao")).otherwise(stamp)
    ).drop("_stored")


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds from ``landing/clientes`` and ``landing/enderecos`` as one
    stream, tagged with ``entidade``. Files are taken in arrival order."""
    streams = []
    for entity in ("clientes", "enderecos"):
        # A stream needs its schema before it starts; columns that come up later are read from the next start on.
        path = layers.layer_path(landing, entity)
        arrived = not spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select("path").isEmpty()
        found = spark.read.option("mergeSchema", True).parquet(path) if arrived else spark.createDataFrame([], feeds.SCHEMAS[entity])
        more = [found.schema[c] for c in feeds.extra_columns(found, entity)]
        reader = spark.readStream.schema(T.StructType([*feeds.SCHEMAS[entity], *more]))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(feeds.packed(reader.parquet(path), entity).withColumn("entidade", F.lit(entity)))
    return streams[0].unionByName(streams[1], allowMissingColumns=True)


def _batch_marks(spark: SparkSession, root: str) -> list[int]:
    fs_days = markers.marked_names(spark, layers.layer_path(root, "batches"))
    return sorted(int(n) for n in fs_days)


def _latest_version(spark: SparkSession, root: str, before: int) -> int | None:
    done = [b for b in _batch_marks(spark, root) if b < before]
    return done[-1] if done else None


def _landed(spark: SparkSession, root: str, entity: str, days: list[dt.date]) -> DataFrame:
    base = layers.layer_path(root, "landed", entity)
    rows = spark.read.schema(T.StructType([*feeds.SCHEMAS[entity], T.StructField(feeds.OTHERS, T.StringType())])).option("basePath", base).parquet(base)
    return feeds.unpacked(rows.where(F.col(DAY).isin(days)).select(*FEED_COLUMNS[entity], feeds.OTHERS), entity)


def process_batch(root: str, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    found = []
    for entity in ("clientes", "enderecos"):
        landed = layers.layer_path(root, "landed", entity, f"batch={batch_id}")
        batch.where(F.col("entidade") == entity).select(*FEED_COLUMNS[entity], feeds.OTHERS).write.mode("overwrite").partitionBy(DAY).parquet(landed)
        found.append(spark.read.schema(T.StructType([T.StructField(DAY, T.DateType())])).parquet(landed))
    # The days one batch touches are few (files arrive by day). As a list of
    # values they prune the day folders that each step reads. The landed folders
    # tell them; the batch itself would read all its files again.
    days = sorted(r[0] for r in found[0].unionAll(found[1]).distinct().collect())
    if not days:
        markers.mark_name(spark, layers.layer_path(root, "batches"), str(batch_id))
        return

    ingestion.ingest_standard(_landed(spark, root, "clientes", days), _landed(spark, root, "enderecos", days), root)
    update_rejection_counts(spark, root, days)

    previous = _latest_version(spark, root, batch_id)
    new_versions = {}
    for entity, key in KEYS.items():
        raw = layers.read_raw(spark, layers.layer_path(root, "raw", entity), entity).where(F.col(DAY).isin(days))
        prior = None
        if previous is not None:
            prior = spark.read.parquet(layers.layer_path(root, "stage_versions", entity, f"batch={previous}"))
        merged = merge_snapshot(prior, raw, key, F.current_timestamp()).select(*STAGE_COLUMNS[entity])
        path = layers.layer_path(root, "stage_versions", entity, f"batch={batch_id}")
        layers.write_table(merged, path)
        new_versions[entity] = spark.read.parquet(path)

    update_state_counts(spark, root, batch_id, new_versions)
    markers.mark_name(spark, layers.layer_path(root, "batches"), str(batch_id))


def update_rejection_counts(spark: SparkSession, root: str, days: list[dt.date]) -> None:
    """Replace the per-day rejection counts of ``days`` from their logs."""
    logs = layers.read_rejection_log(spark, layers.layer_path(root, "logs")).where(F.col(DAY).isin(days))
    counts = logs.groupBy(DAY, "entidade", "motivo").agg(F.count("*").alias("registros"))
    path = layers.layer_path(root, "rejection_counts")
    layers.replace_day_partitions(counts, path)
    left = {r[0] for r in counts.select(DAY).distinct().collect()}
    layers.empty_day_partitions(spark, path, [f"{DAY}={d.isoformat()}" for d in days if d not in left], counts.drop(DAY).schema)


def update_state_counts(spark: SparkSession, root: str, batch_id: int, snapshots: dict[str, DataFrame],
                        as_of: dt.date | str = "2026-04-01") -> None:
    """Count the active customers and their addresses per state from the new snapshots. That
    joins four narrow columns once; telling first whom the batch affected would compare the
    snapshots with the previous ones and then join both pairs."""
    counts = build_mart(snapshots["clientes"], snapshots["enderecos"], as_of).groupBy("estado").agg(
        F.count_distinct("id_cliente").alias("clientes"), F.count("id_endereco").alias("enderecos")
    )
    layers.write_table(counts, layers.layer_path(root, "state_counts", f"batch={batch_id}"))


def run_feed_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Consume every file available under ``landing`` and stop; calling it
    again later consumes only files that arrived since."""
    query = (
        feed_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: process_batch(root, df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_batch(spark: SparkSession, root: str) -> int:
    return _batch_marks(spark, root)[-1]


def current_snapshot(spark: SparkSession, root: str, entity: str) -> DataFrame:
    return spark.read.parquet(
        layers.layer_path(root, "stage_versions", entity, f"batch={current_batch(spark, root)}")
    ).select(*STAGE_COLUMNS[entity])


def current_state_counts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(layers.layer_path(root, "state_counts", f"batch={current_batch(spark, root)}"))


def summary(spark: SparkSession, root: str) -> DataFrame:
    return ingestion.read_summary(spark, root)


def rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(layers.layer_path(root, "rejection_counts")).select(
        DAY, "entidade", "motivo", "registros"
    )
