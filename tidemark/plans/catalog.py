"""The lake's tables in one named database, for analysts who query in SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.mart import STATE_MART_SCHEMA, register_table
from tidemark.plans.refresh import run_full_refresh
from tidemark.sources import feeds, layers
from tidemark.workspace import new_run_dir


def register_lake(spark: SparkSession, root: str, database: str) -> dict[str, str | None]:
    """Register the raw, stage and mart tables of the lake at ``root`` in
    ``database``, replacing earlier registrations; returns each table's name
    with its partition column."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    tables = {}
    for entity, schema in layers.RAW_SCHEMAS.items():
        tables[f"raw_{entity}"] = (layers.layer_path(root, "raw", entity), schema, layers.DAY)
        stage = layers.layer_path(root, "stage", entity)
        tables[f"stage_{entity}"] = (stage, layers.read_table(spark, stage).schema, None)
    tables["clientes"] = (layers.layer_path(root, "mart"), STATE_MART_SCHEMA, "estado")
    for name, (path, schema, partition) in tables.items():
        register_table(spark, path, f"`{database}`.`{name}`", schema, partition)
    return {name: partition for name, (_, _, partition) in tables.items()}


def lake_database_catalog(spark: SparkSession, data_dir: str, database: str = "tidemark") -> DataFrame:
    """Refresh a whole lake, register its tables in ``database`` and list each
    with its rows and its partitions (0 for an unpartitioned table)."""
    root = new_run_dir(spark, "lake-catalog")
    run_full_refresh(spark, *feeds.source_rows(spark, data_dir), root)
    listed = []
    for name, partition in register_lake(spark, root, database).items():
        # Rows without a value share one partition, which a distinct count leaves out.
        partitions = F.count_distinct(partition) + F.coalesce(F.max(F.isnull(partition).cast("long")), F.lit(0)) if partition else F.lit(0)
        listed.append(spark.sql(f"SELECT * FROM `{database}`.`{name}`").agg(
            F.lit(name).alias("tabela"), F.count("*").alias("linhas"), partitions.cast("long").alias("particoes")))
    return reduce(DataFrame.unionByName, listed)
