"""Corrected deliveries of days that a lake has already processed.

The corrected days replace their raw partitions, rejection logs and summary. A
snapshot row may then have lost the version it came from, so for every key that has
or had a row in those days the latest version is looked up again in the whole raw
history; all other snapshot rows are taken over as they are. The mart follows.

Progress is kept under ``corrections/<name>/`` in the lake: the report of changed keys,
then a marker when it is complete and one when all layers are. The snapshots stay
as they were until the report is complete, so a run that was stopped before starts
again from the same state, and one stopped later only finishes the layers. Running a
finished correction again changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.mart import build_mart
from tidemark.plans import ingestion
from tidemark.plans.mart import DEFAULT_AS_OF, write_mart_by_state
from tidemark.plans.stage import SNAPSHOTS, rebuild_stage
from tidemark.sources import layers, markers
from tidemark.workspace import stored

DAY = "data_processamento"
#: What happened to a key: its row is gone, another version took its place, or it is new.
GONE, REPLACED, NEW = "removido", "revertido", "incluido"


def _corrected_snapshot(old: DataFrame, raw: DataFrame, entity: str, days: Sequence[dt.date]) -> DataFrame:
    """The snapshot after ``days`` changed in the raw history. Rows that stay the same
    keep their update time."""
    key, columns, build = SNAPSHOTS[entity]
    of_days = F.col(DAY).isin(list(days))
    touched = old.where(of_days).select(key).unionAll(raw.where(of_days).select(key)).distinct()
    again = build(raw.join(touched, key, "left_semi"), F.current_timestamp())
    values = F.struct(*[c for c in columns if c != "data_atualizacao"])
    before = old.join(touched, key, "left_semi").select(key, values.alias("_row"), F.col("data_atualizacao").alias("_since"))
    again = again.withColumn("_new", values).join(before, key, "left").withColumn(
        "data_atualizacao", F.when(F.col("_new").eqNullSafe(F.col("_row")), F.col("_since")).otherwise(F.col("data_atualizacao"))
    )
    return old.join(touched, key, "left_anti").select(*columns).unionByName(again.select(*columns))


def _changes(old: DataFrame, new: DataFrame, entity: str) -> DataFrame:
    """(entidade, chave, efeito, arquivo, linha_arquivo, data_evento) of the keys whose
    snapshot row comes from another source row than before."""
    key = SNAPSHOTS[entity][0]
    source = F.struct("arquivo", "linha_arquivo", "data_evento")
    both = old.select(key, source.alias("was")).join(new.select(key, source.alias("now")), key, "full")
    moved = ~(F.col("was.arquivo").eqNullSafe(F.col("now.arquivo")) & F.col("was.linha_arquivo").eqNullSafe(F.col("now.linha_arquivo")))
    effect = F.when(F.col("now").isNull(), GONE).when(F.col("was").isNull(), NEW).otherwise(REPLACED)
    return both.where(moved).select(F.lit(entity).alias("entidade"), F.col(key).alias("chave"), effect.alias("efeito"), "now.*")


def correct_days(spark: SparkSession, root: str, clientes_rows: DataFrame, enderecos_rows: DataFrame, days: Sequence[dt.date],
                 name: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Replace ``days`` in the lake at ``root`` by the given source rows, all of which
    belong to them, and return what changed in the snapshots. ``name`` tells this
    correction from others; give it again to finish a stopped run."""
    folder = layers.layer_path(root, "corrections", name)
    report = f"{folder}/changes"
    done = markers.marked_names(spark, folder)
    paths = {entity: layers.layer_path(root, "stage", entity) for entity in SNAPSHOTS}
    if "changes" not in done:
        ingestion.ingest_standard(clientes_rows, enderecos_rows, root, days)
        corrected, changes = {}, []
        for entity, path in paths.items():
            old = layers.read_table(spark, path)
            raw = layers.read_raw(spark, layers.layer_path(root, "raw", entity), entity)
            corrected[entity] = stored(_corrected_snapshot(old, raw, entity, days), f"corrected-{entity}")
            changes.append(_changes(old, corrected[entity], entity))
        layers.write_table(reduce(DataFrame.unionByName, changes), report)
        markers.mark_name(spark, folder, "changes")
        for entity, path in paths.items():
            layers.write_table(corrected[entity], path)
    elif "layers" not in done:
        rebuild_stage(spark, root)  # a snapshot may be half written
    if "layers" not in done:
        mart = build_mart(*(layers.read_table(spark, paths[entity]).select(*SNAPSHOTS[entity][1]) for entity in SNAPSHOTS), as_of)
        write_mart_by_state(mart, layers.layer_path(root, "mart"))
        markers.mark_name(spark, folder, "layers")
    return layers.read_table(spark, report)
