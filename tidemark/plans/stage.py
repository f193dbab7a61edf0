"""Stage snapshots: the latest valid version of every customer and address.

``rebuild_stage`` rereads the whole raw history and replaces both snapshots;
the report functions build the snapshots straight from the feeds when only
the result is wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.latest import snapshot
from tidemark.plans import ingestion
from tidemark.plans.validation import judge_feeds, judge_feeds_at, raw_clientes, valid_clientes_of
from tidemark.operators.validate import passing
from tidemark.sources import feeds, layers
from tidemark.sources.feeds import ENDERECOS_COLUMNS, read_feed, table_path
from tidemark.workspace import new_run_dir

STAGE_CLIENTES_COLUMNS = [
    "id_cliente", "arquivo", "linha_arquivo", "nome", "email", "cpf", "data_nascimento", "status",
    "data_evento", "canal", "data_processamento", "data_atualizacao",
]
STAGE_ENDERECOS_COLUMNS = [
    "id_endereco", "arquivo", "linha_arquivo", "id_cliente", "cep", "logradouro", "numero", "bairro", "cidade",
    "estado", "data_evento", "complemento", "data_processamento", "data_atualizacao",
]


def customer_snapshot(valid_clientes: DataFrame, updated_at: Column | None = None) -> DataFrame:
    return snapshot(valid_clientes, "id_cliente", updated_at).select(*STAGE_CLIENTES_COLUMNS)


def address_snapshot(valid_enderecos: DataFrame, updated_at: Column | None = None) -> DataFrame:
    return snapshot(valid_enderecos, "id_endereco", updated_at).select(*STAGE_ENDERECOS_COLUMNS)


#: Entity -> key, snapshot columns, and how to build its snapshot.
SNAPSHOTS = {
    "clientes": ("id_cliente", STAGE_CLIENTES_COLUMNS, customer_snapshot),
    "enderecos": ("id_endereco", STAGE_ENDERECOS_COLUMNS, address_snapshot),
}


def valid_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid typed customer and address rows of every day."""
    judged_c, judged_e = judge_feeds_at(spark, data_dir)
    return valid_clientes_of(judged_c), passing(judged_e, ENDERECOS_COLUMNS)


def snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Customer and address snapshots computed from the feeds, not stored.
    Repeated source rows don't change the latest version of a key, so they are
    not removed first, which would shuffle every column of every row."""
    rows = raw_clientes(spark, data_dir)
    judged_c, judged_e = judge_feeds(rows, read_feed(spark, table_path(data_dir, "enderecos"), "enderecos"), rows)
    valid_c, valid_e = valid_clientes_of(judged_c), passing(judged_e, ENDERECOS_COLUMNS)
    return customer_snapshot(valid_c), address_snapshot(valid_e)


def rebuild_stage(spark: SparkSession, root: str, updated_at: Column | None = None, fmt: str = "parquet") -> None:
    """Replace ``root/stage/clientes`` and ``root/stage/enderecos`` with the
    latest version per key over the whole raw history under ``root/raw``."""
    stamp = F.current_timestamp() if updated_at is None else updated_at
    for entity, build in (("clientes", customer_snapshot), ("enderecos", address_snapshot)):
        raw = layers.read_raw(spark, layers.layer_path(root, "raw", entity), entity)
        layers.write_table(build(raw, stamp), layers.layer_path(root, "stage", entity), fmt)


def _rebuilt(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    root = new_run_dir(spark, "lake")
    ingestion.ingest_standard(*feeds.source_rows(spark, data_dir), root)
    rebuild_stage(spark, root)
    columns = STAGE_CLIENTES_COLUMNS if entity == "clientes" else STAGE_ENDERECOS_COLUMNS
    return layers.read_table(spark, layers.layer_path(root, "stage", entity)).select(*columns)


def stage_rebuild_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feeds, rebuild the stage from the whole raw history and
    return the customer snapshot as stored."""
    return _rebuilt(spark, data_dir, "clientes")


def stage_rebuild_enderecos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feeds, rebuild the stage from the whole raw history and
    return the address snapshot as stored."""
    return _rebuilt(spark, data_dir, "enderecos")
