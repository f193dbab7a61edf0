"""A raw layer that every run appends to, and its compaction.

Appending never replaces what is there, so two runs for one day store its rows twice.
Compaction leaves each source row once and rewrites only the days that need it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.rewrites import StoredTable, take_out
from tidemark.sources import layers

DAY = layers.DAY
SOURCE_ROW = [DAY, "arquivo", "linha_arquivo"]


def append_run(valid_clientes: DataFrame, valid_enderecos: DataFrame, root: str) -> None:
    """Add a run's valid rows, of any days, to the raw layer."""
    for entity, rows in (("clientes", valid_clientes), ("enderecos", valid_enderecos)):
        layers.append_day_partitions(rows, layers.layer_path(root, "raw", entity))


def compact_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Leave each source row once in the raw layer. Returns for each entity and day how
    many rows were stored before and after. ``name`` tells this compaction from others;
    give it again to finish a stopped one."""
    work = layers.layer_path(root, "compactions", name)
    counts = [
        take_out(spark, work, StoredTable(entity, layers.layer_path(root, "raw", entity)), lambda rows: rows.dropDuplicates(SOURCE_ROW))
        for entity in layers.RAW_SCHEMAS
    ]
    return reduce(DataFrame.unionByName, counts).selectExpr(
        "tabela as entidade", f"dia as {DAY}", "removidas + restantes as linhas_antes", "restantes as linhas_depois"
    )
