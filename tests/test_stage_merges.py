"""Stage merges in any order, with late, repeated and corrected days, equal a rebuild."""

import pytest

from tests.lakes import history, rows_of
from tidemark.operators.mart import STATE_MART_COLUMNS, build_mart
from tidemark.plans import incremental, incremental_mart, ingestion, stage
from tidemark.sources import layers
from tidemark.workspace import new_run_dir


def assert_current(spark, root):
    stage.rebuild_stage(spark, root)
    rebuilt = [layers.read_table(spark, layers.layer_path(root, "stage", entity)) for entity in ("clientes", "enderecos")]
    merged = [incremental.current_snapshot(spark, root, entity) for entity in ("clientes", "enderecos")]
    assert [rows_of(m) for m in merged] == [rows_of(r) for r in rebuilt]
    assert rows_of(incremental_mart.current_mart(spark, root)) == rows_of(build_mart(*rebuilt, "2026-04-01").select(*STATE_MART_COLUMNS))


def test_late_and_corrected_days_reach_stage_and_mart(spark):
    clientes, enderecos = history(spark, 8)
    root = new_run_dir(spark, "test-merges")
    late = "data_processamento = date'2026-01-06'"
    ingestion.ingest_standard(clientes.where(f"not {late}"), enderecos.where(f"not {late}"), root)
    days = incremental.raw_days(spark, root)
    assert incremental.merge_new_days(spark, root) == days and incremental.merge_new_days(spark, root) == []
    incremental_mart.refresh_merges(spark, root)
    incremental.compact_stage(spark, root)
    assert_current(spark, root)

    ingestion.ingest_standard(clientes.where(late), enderecos.where(late), root)
    assert [str(d) for d in incremental.merge_new_days(spark, root)] == ["2026-01-06"]
    incremental_mart.refresh_merges(spark, root)
    assert_current(spark, root)

    fixed = "data_processamento in (date'2026-01-08', date'2026-01-10')"
    ingestion.ingest_standard(clientes.where(f"{fixed} and linha_arquivo < 5 and day(data_processamento) = 8"), enderecos.where(f"{fixed} and linha_arquivo > 9 and day(data_processamento) = 8"), root, [days[2], days[4]])
    incremental.merge_days(spark, root, [days[2], days[4]])
    incremental_mart.refresh_merges(spark, root)
    assert_current(spark, root)
    incremental.compact_stage(spark, root)
    incremental_mart.compact_mart(spark, root)
    assert_current(spark, root)


def test_a_merge_reads_no_snapshot(spark, monkeypatch):
    root = new_run_dir(spark, "test-merge-reads")
    ingestion.ingest_standard(*history(spark, 9, days=3), root)
    days = incremental.raw_days(spark, root)
    incremental.merge_days(spark, root, days[:2])
    monkeypatch.setattr(incremental, "versions", lambda *args: pytest.fail("read a snapshot"))
    incremental.merge_days(spark, root, days[2:])


def test_an_empty_lake_has_an_empty_snapshot(spark):
    root = new_run_dir(spark, "test-empty-lake")
    clientes, enderecos = (df.where("false") for df in history(spark, 1, days=1))
    assert ingestion.ingest_standard(clientes, enderecos, root).count() == 0
    assert incremental.merge_new_days(spark, root) == [] and incremental.current_snapshot(spark, root, "clientes").count() == 0
    assert incremental_mart.refresh_merges(spark, root) == [] and incremental_mart.current_mart(spark, root).count() == 0
