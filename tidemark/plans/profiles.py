"""Value profiles: for every distinct text of a field, how the rules read it.

Each profile first counts rows per distinct text (a hash aggregate with
partial aggregation, so a value repeated in a third of all rows collapses on
the map side), then evaluates the rules once per distinct text. Null is one
value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import rules
from tidemark.functions.parse import (
    normalize_cep,
    normalize_status,
    normalize_uf,
    parse_date_prefix,
    parse_datetime,
    parse_key,
)
from tidemark.sources import feeds


def _feed(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    return feeds.read_feed(spark, feeds.table_path(data_dir, entity), entity)


def _counted(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("linhas"))


def cep_values_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    counted = _counted(_feed(spark, data_dir, "enderecos"), "cep")
    return counted.select(
        "cep",
        normalize_cep("cep").alias("cep_normalizado"),
        rules.cep_ok("cep").alias("valido_padrao"),
        rules.cep_basic_ok("cep").alias("valido_basico"),
        "linhas",
    )


def status_values_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    counted = _counted(_feed(spark, data_dir, "clientes"), "status")
    return counted.select(
        "status",
        normalize_status("status").alias("status_normalizado"),
        rules.status_ok("status").alias("valido_padrao"),
        rules.status_basic_ok("status").alias("valido_basico"),
        "linhas",
    )


def uf_values_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    counted = _counted(_feed(spark, data_dir, "enderecos"), "estado")
    return counted.select(
        "estado", normalize_uf("estado").alias("uf"), rules.uf_ok("estado").alias("valido"), "linhas"
    )


def birth_date_values_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    counted = _counted(_feed(spark, data_dir, "clientes"), "data_nascimento")
    return counted.select(
        "data_nascimento",
        parse_date_prefix("data_nascimento").alias("data_padrao"),
        rules.date_basic_ok("data_nascimento").alias("valido_basico"),
        "linhas",
    )


def event_time_values_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    both = _feed(spark, data_dir, "clientes").select("data_evento").unionAll(
        _feed(spark, data_dir, "enderecos").select("data_evento")
    )
    counted = _counted(both, "data_evento")
    return counted.select("data_evento", parse_datetime("data_evento").alias("data_evento_ts"), "linhas")


def key_values_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _feed(spark, data_dir, "clientes").select("id_cliente", F.lit(1).alias("c"), F.lit(0).alias("e"))
    e = _feed(spark, data_dir, "enderecos").select("id_cliente", F.lit(0).alias("c"), F.lit(1).alias("e"))
    counted = c.unionAll(e).groupBy("id_cliente").agg(
        F.sum("c").cast("bigint").alias("linhas_clientes"), F.sum("e").cast("bigint").alias("linhas_enderecos")
    )
    return counted.select(
        "id_cliente", parse_key("id_cliente").alias("id_cliente_int"), "linhas_clientes", "linhas_enderecos"
    )


def email_values_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    counted = _counted(_feed(spark, data_dir, "clientes"), "email")
    return counted.select(
        "email",
        rules.email_ok("email").alias("valido_padrao"),
        rules.email_basic_ok("email").alias("valido_basico"),
        "linhas",
    )


def cpf_values_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    counted = _counted(_feed(spark, data_dir, "clientes"), "cpf")
    return counted.select("cpf", rules.cpf_ok("cpf").alias("valido"), "linhas")
