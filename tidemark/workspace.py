"""Where jobs put intermediate tables and checkpoints.

On a cluster this must be shared storage, so it is read from the session's
``spark.checkpoint.dir`` (or a checkpoint directory set on the context). A
session without one uses its warehouse folder. A fresh sub-folder is taken for
every run, so runs never collide and nothing has to be cleared before a run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, or one in its warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work").rstrip("/")


def ensure_context_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the session's checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return a frame
    reading it, so several consumers do not each recompute its lineage.
    Reliable checkpoints survive the loss of the executors that made them."""
    ensure_context_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Like ``materialize``, but as compressed Parquet: later steps read only
    the columns they use. For tables of millions of rows."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
