"""Corrected days leave a lake as if it had been built from the corrected feeds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.lakes import FIRST, history, layers_of
from tidemark.plans import corrections, refresh
from tidemark.sources import layers
from tidemark.workspace import new_run_dir

DAYS = [FIRST + dt.timedelta(days=d) for d in (2, 3, 5)]
IN_DAYS = f"data_processamento in ({', '.join(f"date'{d}'" for d in DAYS)})"
NOT_LAST = f"data_processamento <> date'{DAYS[-1]}'"


@pytest.fixture(scope="module")
def feeds_before_and_after(spark):
    """The third to fifth corrected day: fewer customers, some changed, and one day
    that has no rows at all any more."""
    clientes, enderecos = history(spark, 3)
    kept = clientes.where(f"not ({IN_DAYS} and canal <=> 'importacao')").where(NOT_LAST)
    kept = kept.withColumn("nome", F.expr(f"if({IN_DAYS} and linha_arquivo = 2, 'Bia', nome)"))
    return (clientes, enderecos), (kept, enderecos.where(NOT_LAST))


def snapshot_sources(spark, root):
    return {(e, r[0]): (r.arquivo, r.linha_arquivo) for e, key in (("clientes", "id_cliente"), ("enderecos", "id_endereco"))
            for r in layers.read_table(spark, layers.layer_path(root, "stage", e)).select(key, "arquivo", "linha_arquivo").collect()}


@pytest.mark.parametrize("stop_at", [None, "ingest", "publish", "mart"])
def test_corrected_lake_equals_full_refresh(spark, feeds_before_and_after, monkeypatch, stop_at):
    old, new = feeds_before_and_after
    root, fresh = new_run_dir(spark, "test-corrected"), new_run_dir(spark, "test-fresh")
    refresh.run_full_refresh(spark, *old, root)
    refresh.run_full_refresh(spark, *new, fresh)
    before, after = snapshot_sources(spark, root), snapshot_sources(spark, fresh)
    again = lambda: corrections.correct_days(spark, root, *(df.where(IN_DAYS) for df in new), DAYS, "fix")

    if stop_at:
        def stop(*args, **kwargs):
            raise KeyboardInterrupt

        with monkeypatch.context() as patch:
            if stop_at == "ingest":
                patch.setattr(corrections, "_changes", stop)
            elif stop_at == "publish":
                patch.setattr(corrections.markers, "mark_name", lambda s, folder, name, real=corrections.markers.mark_name: (real(s, folder, name), stop()))
            else:
                patch.setattr(corrections, "write_mart_by_state", stop)
            with pytest.raises(KeyboardInterrupt):
                again()

    changes = {(r.entidade, r.chave): (r.efeito, r.arquivo, r.linha_arquivo) for r in again().collect()}
    assert layers_of(spark, root) == layers_of(spark, fresh)
    expected = {k: ("revertido", *after[k]) if k in after else ("removido", None, None) for k in before if before[k] != after.get(k)}
    expected |= {k: ("incluido", *after[k]) for k in after if k not in before}
    assert changes == expected and {"revertido"} <= {c[0] for c in changes.values()}
    stamps = layers.read_table(spark, layers.layer_path(root, "stage", "clientes")).select("data_atualizacao").collect()
    assert again().count() == len(changes)
    assert stamps == layers.read_table(spark, layers.layer_path(root, "stage", "clientes")).select("data_atualizacao").collect()
