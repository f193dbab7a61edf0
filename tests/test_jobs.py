"""Jobs that write: reruns change nothing, day partitions are replaced
alone, publishing is idempotent, the state mart prunes, the export equals
the mart, and the incremental mart equals the full build."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators.mart import STATE_MART_COLUMNS, build_mart
from tidemark.plans import catalog, incremental, incremental_mart, ingestion, mart, refresh, stage, validation
from tidemark.sources import feeds, layers
from tidemark.workspace import new_run_dir


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ingestion_rerun_changes_nothing(spark, sf0001):
    root = new_run_dir(spark, "test-lake")
    c, e = feeds.clientes(spark, sf0001), feeds.enderecos(spark, sf0001)
    first = rows_of(ingestion.ingest_standard(c, e, root))
    raw1 = rows_of(layers.read_raw(spark, layers.layer_path(root, "raw", "clientes"), "clientes"))
    logs1 = rows_of(layers.read_rejection_log(spark, layers.layer_path(root, "logs")))
    second = rows_of(ingestion.ingest_standard(c, e, root))
    assert first == second
    assert raw1 == rows_of(layers.read_raw(spark, layers.layer_path(root, "raw", "clientes"), "clientes"))
    assert logs1 == rows_of(layers.read_rejection_log(spark, layers.layer_path(root, "logs")))


def test_rerunning_one_day_leaves_other_days(spark, sf0001):
    root = new_run_dir(spark, "test-lake")
    c, e = feeds.clientes(spark, sf0001), feeds.enderecos(spark, sf0001)
    ingestion.ingest_standard(c, e, root)
    raw = layers.read_raw(spark, layers.layer_path(root, "raw", "clientes"), "clientes")
    before = rows_of(raw)
    day = dt.date(2026, 2, 15)
    one_day = ingestion.ingest_standard(c.where(F.col("data_processamento") == day),
                                        e.where(F.col("data_processamento") == day), root)
    assert rows_of(layers.read_raw(spark, layers.layer_path(root, "raw", "clientes"), "clientes")) == before
    assert one_day.count() == 90  # the summary keeps every day written so far


def test_publish_twice_gives_same_rows(spark, sf0001):
    source = new_run_dir(spark, "test-src")
    ingestion.ingest_standard(feeds.clientes(spark, sf0001), feeds.enderecos(spark, sf0001), source)
    target = new_run_dir(spark, "test-dst")
    refresh.publish_day(spark, source, target, "2026-02-15")
    once = rows_of(layers.read_raw(spark, layers.layer_path(target, "raw", "clientes"), "clientes"))
    refresh.publish_day(spark, source, target, "2026-02-15")
    refresh.publish_day(spark, source, target, "2026-02-16")
    again = layers.read_raw(spark, layers.layer_path(target, "raw", "clientes"), "clientes")
    assert rows_of(again.where(F.col("data_processamento") == dt.date(2026, 2, 15))) == once
    expected = layers.read_raw(spark, layers.layer_path(source, "raw", "clientes"), "clientes").where(
        F.col("data_processamento") == dt.date(2026, 2, 15)
    )
    assert once == rows_of(expected)


def test_state_mart_prunes_and_export_matches(spark, sf0001):
    by_state = mart.mart_build_by_state(spark, sf0001)
    expected = mart.mart_frame(spark, sf0001).select(*STATE_MART_COLUMNS)
    assert rows_of(by_state) == rows_of(expected)
    sp = by_state.where(F.col("estado") == "SP")
    plan = sp._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(estado" in plan and "= SP)" in plan
    assert rows_of(sp) == rows_of(expected.where(F.col("estado") == "SP"))
    exported = mart.mart_catalog_export(spark, sf0001)
    as_text = expected.select(*[F.col(c).cast("string").alias(c) for c in STATE_MART_COLUMNS])
    assert rows_of(exported) == rows_of(as_text)


def test_stopped_incremental_mart_resumes_and_equals_full_build(spark, sf0001):
    root = new_run_dir(spark, "test-lake")
    first_days = F.col("data_processamento") <= dt.date(2026, 1, 10)
    ingestion.ingest_standard(feeds.clientes(spark, sf0001).where(first_days), feeds.enderecos(spark, sf0001).where(first_days), root)
    days = incremental.raw_days(spark, root)
    incremental.merge_days(spark, root, days[:3])
    for number, day in enumerate(days[:2], 1):  # stopped after merging the third day
        incremental_mart.refresh_mart(spark, root, [(number, day)])
    incremental_mart.compact_mart(spark, root)
    assert incremental.merge_new_days(spark, root) == days[3:]
    assert incremental_mart.refresh_merges(spark, root) == days[2:]
    snapshots = [incremental.current_snapshot(spark, root, entity) for entity in ("clientes", "enderecos")]
    expected = rows_of(build_mart(*snapshots, mart.DEFAULT_AS_OF).select(*STATE_MART_COLUMNS))
    assert expected and rows_of(incremental_mart.current_mart(spark, root)) == expected
    assert incremental_mart.refresh_merges(spark, root) == []
    incremental_mart.compact_mart(spark, root)
    assert rows_of(incremental_mart.current_mart(spark, root)) == expected


def test_lake_is_registered_once_under_its_names(spark, sf0001):
    got = rows_of(catalog.lake_database_catalog(spark, sf0001, "test_lake"))
    valid_c, valid_e = stage.valid_feeds(spark, sf0001)
    built = mart.mart_frame(spark, sf0001)

    def partitions(rows, column):
        return rows.select(column).distinct().count()

    assert got == sorted([
        ("raw_clientes", valid_c.count(), partitions(valid_c, "data_processamento")),
        ("raw_enderecos", valid_e.count(), partitions(valid_e, "data_processamento")),
        ("stage_clientes", valid_c.select("id_cliente").distinct().count(), 0),
        ("stage_enderecos", valid_e.select("id_endereco").distinct().count(), 0),
        ("clientes", built.count(), partitions(built, "estado")),
    ], key=repr)
    assert rows_of(catalog.lake_database_catalog(spark, sf0001, "test_lake")) == got
    assert len(spark.catalog.listTables("test_lake")) == 5


def test_address_history_keeps_values_through_drifted_columns(spark, sf0001):
    got = refresh.enderecos_history_merged_schema(spark, sf0001)
    assert rows_of(got) == rows_of(validation.enderecos_valid_standard(spark, sf0001).select(*got.columns))


def test_append_adds_and_replace_does_not(spark):
    root = new_run_dir(spark, "test-append")
    rows = spark.createDataFrame([(1, dt.date(2026, 1, 1)), (2, dt.date(2026, 1, 2))], "v int, data_processamento date")
    layers.append_day_partitions(rows, root)
    layers.append_day_partitions(rows, root)
    assert spark.read.parquet(root).count() == 4
    layers.replace_day_partitions(rows.where("v = 1"), root)
    got = sorted((r.v, r.data_processamento) for r in spark.read.parquet(root).collect())
    assert got == [(1, dt.date(2026, 1, 1)), (2, dt.date(2026, 1, 2)), (2, dt.date(2026, 1, 2))]
    # An empty frame changes nothing.
    layers.replace_day_partitions(rows.where("v = 3"), root)
    assert spark.read.parquet(root).count() == 3
