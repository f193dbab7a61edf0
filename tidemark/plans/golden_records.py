"""One record for each person: the best known value of every field among its registrations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.rules import email_ok
from tidemark.functions.text import full_match, strip
from tidemark.plans.linkage import ID, duplicate_customer_clusters
from tidemark.sources.feeds import table_path

CONTACTS = ("email", "telefone")
ADDRESS = ("endereco", "cidade", "estado")


def _text(c: str) -> Column:
    return F.when(strip(c) != "", strip(c))


def _birth_date() -> Column:
    """A real date in either spelling, but not the placeholder; null for all else."""
    text = strip("data_nascimento")
    turned = F.when(full_match(text, r"[0-9]{2}/[0-9]{2}/[0-9]{4}"), F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)))
    iso = F.when(full_match(text, r"[0-9]{4}-[0-9]{2}-[0-9]{2}"), text).otherwise(turned)
    return F.when((iso != "1900-01-01") & ~iso.startswith("0000"), iso.try_cast("date"))


def _most_frequent(values: DataFrame, column: str) -> DataFrame:
    """Per person the value that most registrations have, ties to the one registered last."""
    counts = values.where(F.col(column).isNotNull()).groupBy("pessoa", column).agg(F.count("*").alias("_n"), F.max("_since").alias("_last"))
    return counts.groupBy("pessoa").agg(F.max_by(column, F.struct("_n", "_last")).alias(column))


def golden_records(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge registrations by the ``pessoa`` that ``groups`` gives each. Name and birth date are the
    most frequent ones; contacts and the address, as a whole, come from the last
    registration that has them. Blank and placeholder values don't count."""
    usable = {"email": email_ok("email"), "telefone": F.col("telefone").rlike("[1-9]")}
    values = rows.join(groups.select(ID, "pessoa").distinct(), ID).select(
        "pessoa", ID, F.struct("criado_em", ID).alias("_since"), _text("nome").alias("nome"), _birth_date().alias("data_nascimento"),
        *(F.when(usable[c], _text(c)).alias(c) for c in CONTACTS), F.when(_text("endereco").isNotNull(), F.struct(*(_text(c).alias(c) for c in ADDRESS))).alias("_address"))
    last = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_since"))).alias(c)
    merged = values.groupBy("pessoa").agg(F.array_sort(F.collect_set(ID)).alias("cadastros"), *map(last, CONTACTS), last("_address"))
    for column in ("nome", "data_nascimento"):
        merged = merged.join(_most_frequent(values, column), "pessoa", "left")
    return merged.select("pessoa", "cadastros", "nome", "data_nascimento", *CONTACTS, *(F.col(f"_address.{c}").alias(c) for c in ADDRESS))


def person_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged record for each person registered at the counters."""
    return golden_records(spark.read.parquet(table_path(data_dir, "cadastros")), duplicate_customer_clusters(spark, data_dir))
