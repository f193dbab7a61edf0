"""Erasing inactive customers, with their addresses, from every layer of a lake.

The keys to erase are written down first, since the snapshots that tell them are
themselves rewritten. Each table then loses the rows of those keys. Rejection records
name only the source row they report, so its key is looked up in the feeds. When all
tables are done the list of keys is emptied. The mart holds no inactive customers.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_key
from tidemark.plans import refresh
from tidemark.plans.rewrites import COUNTS, StoredTable, take_out
from tidemark.sources import feeds, layers, markers
from tidemark.workspace import new_run_dir

KEYS = "coluna string, chave bigint"


def _inactive(spark: SparkSession, root: str, cutoff: dt.datetime | str) -> DataFrame:
    """(coluna, chave): customers who became inactive before ``cutoff`` and still are,
    and the addresses whose current owner is one of them."""
    clientes, enderecos = (layers.read_table(spark, layers.layer_path(root, "stage", entity)) for entity in ("clientes", "enderecos"))
    since = F.col("data_evento") < F.lit(cutoff).cast("timestamp_ntz")
    customers = clientes.where((F.col("status") == "inativo") & since).select("id_cliente")
    owned = enderecos.join(customers, "id_cliente", "left_semi").select("id_endereco")
    return customers.select(F.lit("id_cliente").alias("coluna"), F.col("id_cliente").alias("chave")).unionAll(owned.select(F.lit("id_endereco"), "id_endereco"))


def _of(keys: DataFrame, column: str) -> DataFrame:
    return keys.where(F.col("coluna") == column).select(F.col("chave").alias(column))


def _key_columns(rows: DataFrame) -> list[str]:
    return [c for c in ("id_cliente", "id_endereco") if c in rows.columns]


def _without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows that name none of the keys."""
    return reduce(lambda left, column: left.join(_of(keys, column), column, "left_anti"), _key_columns(rows), rows).select(*rows.columns)


def _unreported(records: DataFrame, source_rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Records whose source row names none of the keys."""
    rows = source_rows.select("arquivo", F.col("linha_arquivo").alias("linha"), *(parse_key(F.col(c)).alias(c) for c in _key_columns(source_rows)))
    named = [rows.join(_of(keys, c), c, "left_semi").select("arquivo", "linha") for c in _key_columns(rows)]
    return records.join(reduce(DataFrame.unionAll, named), ["arquivo", "linha"], "left_anti").select(*records.columns)


def erase_inactive(spark: SparkSession, root: str, source_rows: dict[str, DataFrame], cutoff: dt.datetime | str, name: str) -> DataFrame:
    """Erase who has been inactive since before ``cutoff`` from the lake at ``root``;
    (tabela, removidas, restantes) for each table. ``source_rows``: the feeds that the
    rejection logs report on, by entity. ``name`` tells this erasure from others; give
    it again to finish a stopped one."""
    work = layers.layer_path(root, "erasures", name)
    if "keys" not in markers.marked_names(spark, work):
        layers.write_table(_inactive(spark, root, cutoff), f"{work}/keys")
        markers.mark_name(spark, work, "keys")
    keys = spark.read.schema(KEYS).parquet(f"{work}/keys")
    counts = []
    for entity, rows in source_rows.items():
        log = StoredTable(f"rejeicoes_{entity}", layers.layer_path(root, "logs"), log_of=entity)
        raw = StoredTable(f"raw_{entity}", layers.layer_path(root, "raw", entity))
        stage = StoredTable(f"stage_{entity}", layers.layer_path(root, "stage", entity), by_day=False)
        counts.append(take_out(spark, work, log, lambda records: _unreported(records, rows, keys)))
        counts += [take_out(spark, work, table, lambda stored: _without(stored, keys)) for table in (raw, stage)]
        counts.append(spark.createDataFrame([(t.name, None, 0, 0) for t in (log, raw, stage)], COUNTS))  # also tables without rows
    layers.write_table(spark.createDataFrame([], KEYS), f"{work}/keys")
    return reduce(DataFrame.unionByName, counts).groupBy("tabela").agg(F.sum("removidas").alias("removidas"), F.sum("restantes").alias("restantes"))


def erase_inactive_customers(spark: SparkSession, data_dir: str, cutoff: dt.datetime | str = "2026-03-01 00:00:00") -> DataFrame:
    """Build a lake from the feeds, erase who has been inactive since before ``cutoff``
    and count what was removed."""
    root = new_run_dir(spark, "lake-erased")
    rows = dict(zip(feeds.SCHEMAS, feeds.source_rows(spark, data_dir)))
    refresh.run_full_refresh(spark, rows["clientes"], rows["enderecos"], root)
    return erase_inactive(spark, root, rows, cutoff, "inactive")
