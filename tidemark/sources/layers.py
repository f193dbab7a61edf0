"""The lake layers: raw history, rejection logs, stage snapshots, marts.

Layout under a root folder (any Hadoop file system URI):

* ``raw/<entity>/data_processamento=YYYY-MM-DD/`` valid typed rows, Parquet;
* ``logs/entidade=<entity>/data_processamento=YYYY-MM-DD/`` rejection
  records, JSON lines;
* ``stage/<entity>/`` one row per key;
* ``mart/`` the customer mart.

Day partitions are replaced with dynamic partition overwrite: only the days
present in the written frame change, a rerun of a day replaces exactly that
day, and an empty frame leaves every partition as it was.

Partitioned writes go through a ``rebalance`` hint on the partition columns:
with adaptive execution the rows of each day are gathered into few files,
small days share a task and a very large day is split over several tasks,
instead of every task writing a small file for every day it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources import markers

DAY = "data_processamento"

RAW_SCHEMAS = {
    "clientes": T.StructType([
        T.StructField("arquivo", T.StringType()),
        T.StructField("linha_arquivo", T.LongType()),
        T.StructField("id_cliente", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("cpf", T.StringType()),
        T.StructField("data_nascimento", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("data_evento", T.TimestampNTZType()),
        T.StructField("canal", T.StringType()),
        T.StructField(DAY, T.DateType()),
    ]),
    "enderecos": T.StructType([
        T.StructField("arquivo", T.StringType()),
        T.StructField("linha_arquivo", T.LongType()),
        T.StructField("id_endereco", T.LongType()),
        T.StructField("id_cliente", T.LongType()),
        T.StructField("cep", T.StringType()),
        T.StructField("logradouro", T.StringType()),
        T.StructField("numero", T.StringType()),
        T.StructField("bairro", T.StringType()),
        T.StructField("cidade", T.StringType()),
        T.StructField("estado", T.StringType()),
        T.StructField("data_evento", T.TimestampNTZType()),
        T.StructField("complemento", T.StringType()),
        T.StructField(DAY, T.DateType()),
    ]),
}

REJECTION_SCHEMA = T.StructType([
    T.StructField("arquivo", T.StringType()),
    T.StructField("linha", T.LongType()),
    T.StructField("campo", T.StringType()),
    T.StructField("valor", T.StringType()),
    T.StructField("motivo", T.StringType()),
    T.StructField("entidade", T.StringType()),
    T.StructField(DAY, T.DateType()),
])


#: Tables are written once and read often, so they are packed closer than by default.
WRITER_OPTIONS = {"parquet": {"compression": "zstd"}}


def layer_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def replace_day_partitions(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = (DAY,),
                           gather: bool = True) -> None:
    """Write ``df`` partitioned by day, replacing only the days it contains. Without
    ``gather`` its rows are written where they are, for frames that hold each day in few partitions."""
    (
        (df.hint("rebalance", *partition_by) if gather else df).write.format(fmt).options(**WRITER_OPTIONS.get(fmt, {}))
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )


def append_day_partitions(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = (DAY,)) -> None:
    """Append ``df`` partitioned by day; a rerun adds its rows again."""
    df.hint("rebalance", *partition_by).write.format(fmt).mode("append").partitionBy(*partition_by).save(path)


def empty_day_partitions(spark: SparkSession, path: str, folders: list[str], schema: T.StructType, fmt: str = "parquet") -> None:
    """Replace the given day folders below ``path`` by empty ones where they
    exist. Dynamic overwrite leaves a day alone when it has no rows any more."""
    for folder in folders:
        if markers.exists(spark, layer_path(path, folder)):
            spark.createDataFrame([], schema).write.format(fmt).mode("overwrite").save(layer_path(path, folder))


def write_rejection_log(records: DataFrame, path: str, append: bool = False) -> None:
    """Rejection records as UTF-8 JSON lines, one folder per entity and day.

    Null values are written as explicit JSON nulls. By default a day's log is
    replaced; with ``append`` records accumulate over reruns.
    """
    writer = (
        records.select("arquivo", "linha", "campo", "valor", "motivo", "entidade", DAY)
        .hint("rebalance", "entidade", DAY)
        .write.format("json")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .partitionBy("entidade", DAY)
    )
    if append:
        writer.mode("append").save(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)


def read_rejection_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REJECTION_SCHEMA).json(path)


def read_raw(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read a raw layer with its typed schema; the day comes from the folders."""
    return spark.read.schema(RAW_SCHEMAS[entity]).parquet(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole table (snapshots and marts)."""
    df.write.format(fmt).options(**WRITER_OPTIONS.get(fmt, {})).mode("overwrite").save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
