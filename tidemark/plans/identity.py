"""Identity groups: customers linked, directly or through others, by a
shared taxpayer number or e-mail key (stripped, lower-cased)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import strip
from tidemark.operators.components import connected_components
from tidemark.plans.stage import snapshots
from tidemark.plans.validation import clientes_valid_standard


def identity_tokens(customers: DataFrame) -> DataFrame:
    """(node, token) pairs: one token per CPF text and one per e-mail key."""
    cpf = customers.select(F.col("id_cliente").alias("node"), F.concat(F.lit("cpf:"), F.col("cpf")).alias("token"))
    email = customers.select(
        F.col("id_cliente").alias("node"), F.concat(F.lit("email:"), F.lower(strip("email"))).alias("token")
    )
    return cpf.unionAll(email)


def _groups(customers: DataFrame) -> DataFrame:
    comps = connected_components(identity_tokens(customers))
    return comps.select(
        F.col("node").alias("id_cliente"), F.col("component").alias("grupo"), F.col("size").alias("tamanho")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of current customers linked by shared CPF or e-mail."""
    snap_c, _ = snapshots(spark, data_dir)
    return _groups(snap_c)


def customer_identity_clusters_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of customers linked by any CPF or e-mail of any valid version."""
    return _groups(clientes_valid_standard(spark, data_dir))
