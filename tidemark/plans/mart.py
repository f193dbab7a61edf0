"""Mart jobs: build, partition by state, register in the catalog, export.

The reports default ``as_of`` to 2026-04-01, the day after the last
processing day of the sample history, so that ages are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.operators.mart import MART_COLUMNS, STATE_MART_COLUMNS, build_mart
from tidemark.plans.stage import snapshots
from tidemark.sources import layers
from tidemark.workspace import materialize, new_run_dir

DEFAULT_AS_OF = "2026-04-01"


def mart_frame(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The mart computed from the feeds. The snapshots (one row per key,
    much smaller than the feeds) are materialized once in the checkpoint
    folder, because the mart reads each of them in two branches."""
    snap_c, snap_e = snapshots(spark, data_dir)
    return build_mart(materialize(snap_c), materialize(snap_e), as_of).select(*MART_COLUMNS)


def mart_build(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Build the mart, overwrite it as Parquet and return it as stored."""
    path = layers.layer_path(new_run_dir(spark, "mart"), "mart")
    layers.write_table(mart_frame(spark, data_dir, as_of), path)
    return layers.read_table(spark, path).select(*MART_COLUMNS)


STATE_MART_SCHEMA = T.StructType([
    T.StructField("id_cliente", T.LongType()),
    T.StructField("id_endereco", T.LongType()),
    T.StructField("nome", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("cpf", T.StringType()),
    T.StructField("data_nascimento", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("cep", T.StringType()),
    T.StructField("logradouro", T.StringType()),
    T.StructField("numero", T.StringType()),
    T.StructField("bairro", T.StringType()),
    T.StructField("cidade", T.StringType()),
    T.StructField("idade", T.IntegerType()),
    T.StructField("estado", T.StringType()),
])


def write_mart_by_state(mart: DataFrame, path: str) -> None:
    """Overwrite the mart with one folder per state (missing states go to the
    default partition). The rebalance hint lets adaptive execution split a
    state holding a large share of rows over several writers and merge small
    ones, instead of one task per state."""
    (
        mart.select(*STATE_MART_COLUMNS)
        .hint("rebalance", "estado")
        .write.mode("overwrite")
        .partitionBy("estado")
        .parquet(path)
    )


def read_mart_by_state(spark: SparkSession, path: str) -> DataFrame:
    """Read the state-partitioned mart; filters on estado prune folders."""
    return spark.read.schema(STATE_MART_SCHEMA).parquet(path).select(*STATE_MART_COLUMNS)


def mart_build_by_state(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Write the mart partitioned by state and read it back whole."""
    path = layers.layer_path(new_run_dir(spark, "mart-by-state"), "mart")
    write_mart_by_state(mart_frame(spark, data_dir, as_of), path)
    return read_mart_by_state(spark, path)


def register_table(spark: SparkSession, path: str, name: str = "mart_clientes", schema: T.StructType = STATE_MART_SCHEMA,
                   partition: str | None = "estado") -> str:
    """Register a Parquet folder as the external catalog table ``name`` and
    discover its partitions, so it is never read as empty. An earlier external
    table of that name is replaced, its files stay; a managed one raises."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table or a view; it is not replaced")
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitioned = f"PARTITIONED BY ({partition})" if partition else ""
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {partitioned} LOCATION '{location}'")
    if partition:
        spark.catalog.recoverPartitions(name)
    return name


CSV_OPTIONS = {
    "header": "true",
    # A value may hold line breaks and quotes; both sides must agree on them.
    "multiLine": "true",
    "escape": "\"",
    # The CSV writer trims values unless told not to; padded text must
    # survive the export as it is.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(spark: SparkSession, query: str, path: str) -> None:
    """Run ``query`` and write every row of its result as CSV with a header.
    A failing query raises before anything is written."""
    spark.sql(query).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def mart_catalog_export(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Register the state-partitioned mart, select all of it in SQL, export
    it as CSV and return the export read back as text."""
    root = new_run_dir(spark, "mart-export")
    mart_path = layers.layer_path(root, "mart")
    write_mart_by_state(mart_frame(spark, data_dir, as_of), mart_path)
    name = register_table(spark, mart_path)
    csv_path = layers.layer_path(root, "export")
    export_csv(spark, f"SELECT {', '.join(STATE_MART_COLUMNS)} FROM {name}", csv_path)
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in STATE_MART_COLUMNS])
    return spark.read.options(**CSV_OPTIONS).schema(text_schema).csv(csv_path)
