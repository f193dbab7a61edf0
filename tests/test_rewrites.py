"""Erasing customers and compacting the raw layer, also when stopped midway."""

import glob

import pyarrow.parquet as pq
import pytest

from tests.lakes import history, layers_of, rows_of
from tidemark.functions.parse import parse_key
from tidemark.plans import compaction, erasure, refresh, rewrites, stage, validation
from tidemark.operators.validate import passing
from tidemark.sources import feeds, layers
from tidemark.workspace import new_run_dir

CUTOFF = "2026-01-10 00:00:00"


def stop_once(monkeypatch, where, job):
    """Run ``job`` until it first replaces a table, and stop right before or after."""
    def replace(table, rows, days, real=rewrites.StoredTable.replace):
        if where == "after":
            real(table, rows, days)
        elif where == "emptied":  # the worst moment: old files gone, new ones not there yet
            real(table, rows.limit(0), days)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(rewrites.StoredTable, "replace", replace)
        with pytest.raises(KeyboardInterrupt):
            job()


@pytest.mark.parametrize("stop", [None, "before", "emptied", "after"])
def test_no_trace_of_erased_customers(spark, monkeypatch, stop):
    clientes, enderecos = history(spark, 5, rows=40, customers=25)
    source, root = {"clientes": clientes, "enderecos": enderecos}, new_run_dir(spark, "test-erase")
    refresh.run_full_refresh(spark, clientes, enderecos, root)
    before = layers_of(spark, root)
    table = lambda *path: layers.read_table(spark, layers.layer_path(root, *path)).collect()
    gone = {r.id_cliente for r in table("stage", "clientes") if r.status == "inativo" and str(r.data_evento) < CUTOFF}
    moved = {r.id_endereco for r in table("stage", "enderecos") if r.id_cliente in gone}
    named = lambda r: r.id_cliente in gone or ("id_endereco" in r and r.id_endereco in moved)
    want = {}
    for entity, rows in source.items():
        key = {c: parse_key(rows[c]).alias(c) for c in ("id_cliente", "id_endereco") if c in rows.columns}
        lines = {(r.arquivo, r.linha_arquivo) for r in rows.select("arquivo", "linha_arquivo", *key.values()).collect() if named(r)}
        log = layers.read_rejection_log(spark, layers.layer_path(root, "logs")).where(f"entidade = '{entity}'").collect()
        want[f"rejeicoes_{entity}"] = [(r.arquivo, r.linha) in lines for r in log]
        want |= {f"{area}_{entity}": [named(r) for r in table(area, entity)] for area in ("raw", "stage")}

    erase = lambda name="a": erasure.erase_inactive(spark, root, source, CUTOFF, name)
    if stop:
        stop_once(monkeypatch, stop, erase)
    found = {r.tabela: (r.removidas, r.restantes) for r in erase().collect()}
    assert found == {name: (sum(rows), len(rows) - sum(rows)) for name, rows in want.items()} and min(r for r, _ in found.values()) > 0
    for path in glob.glob(f"{root}/**/*.parquet", recursive=True):
        stored = pq.ParquetFile(path).read()
        for column, keys in (("id_cliente", gone), ("id_endereco", moved), ("chave", gone)):
            assert column not in stored.column_names or not keys & set(stored[column].to_pylist()), path
    after = layers_of(spark, root)
    assert after["mart"] == before["mart"]
    stage.rebuild_stage(spark, root)
    assert layers_of(spark, root) == after
    assert {(r.removidas, r.restantes) for r in erase("b").collect()} == {(0, left) for _, left in found.values()}


@pytest.mark.parametrize("stop", [None, "before", "emptied", "after"])
def test_compaction_leaves_each_source_row_once(spark, monkeypatch, stop):
    judged_c, judged_e = validation.judge_feeds(*history(spark, 6))
    valid = passing(judged_c, feeds.CLIENTES_COLUMNS), passing(judged_e, feeds.ENDERECOS_COLUMNS)
    root, once = new_run_dir(spark, "test-append"), [rows_of(v) for v in valid]
    compaction.append_run(*valid, root)
    compaction.append_run(*(v.where("day(data_processamento) in (6, 8)") for v in valid), root)
    files = {p for p in glob.glob(f"{root}/raw/*/*/*.parquet") if "01-06" not in p and "01-08" not in p}
    compact = lambda name="a": {tuple(r) for r in compaction.compact_raw(spark, root, name).collect()}
    if stop:
        stop_once(monkeypatch, stop, compact)
    counts = compact()
    raw = [layers.read_raw(spark, layers.layer_path(root, "raw", e), e).select(*v.columns) for e, v in zip(("clientes", "enderecos"), valid)]
    assert [rows_of(r) for r in raw] == once and files <= set(glob.glob(f"{root}/raw/*/*/*.parquet"))
    assert len(counts) == 12 and all(before == after * (2 if day.day in (6, 8) else 1) for _, day, before, after in counts)
    assert compact("b") == {(entity, day, after, after) for entity, day, _, after in counts}
