"""Cheap estimates for dashboards: distinct customers, age quantiles and
frequent offending values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.mart import mart_frame
from tidemark.plans.validation import clientes_failure_records, clientes_valid_standard

DAY = "data_processamento"


def approx_distinct_customers_daily(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct customers with a valid change per day, from HLL sketches.

    With ``lg_config_k`` 14 the relative standard error is about 0.8 %, and
    small days are counted exactly (the sketch keeps a list of hashes until
    it fills). Sketches are mergeable, so per-day sketches can be stored and
    rolled up to weeks or months without rereading rows.
    """
    valid = clientes_valid_standard(spark, data_dir)
    return valid.groupBy(DAY).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id_cliente", lg_config_k)).alias("clientes_aprox")
    )


def approx_age_quantiles_by_state(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile age of active customers' mart rows per
    state; the rank error is at most one in ``accuracy`` rows."""
    mart = mart_frame(spark, data_dir).where(F.col("estado").isNotNull() & F.col("idade").isNotNull())
    q = F.percentile_approx("idade", [0.5, 0.9], accuracy)
    return mart.groupBy("estado").agg(F.count("*").alias("linhas"), q.alias("_q")).select(
        "estado", "linhas", F.col("_q")[0].cast("int").alias("mediana"), F.col("_q")[1].cast("int").alias("p90")
    )


def approx_frequent_rejected_values(spark: SparkSession, data_dir: str, share: float = 0.0075) -> DataFrame:
    """Offending values holding at least ``share`` of their field's customer
    rejection records.

    Counts per (field, value) are exact: a grouped count with map-side
    partial aggregation costs about as much as a sketch here and has no error.
    """
    records = clientes_failure_records(spark, data_dir)
    counts = records.groupBy("campo", "valor").agg(F.count("*").alias("registros_aprox"))
    totals = records.groupBy("campo").agg(F.count("*").alias("_n"))
    return counts.join(F.broadcast(totals), "campo").where(
        F.col("registros_aprox") >= F.lit(share) * F.col("_n")
    ).select("campo", "valor", "registros_aprox")
