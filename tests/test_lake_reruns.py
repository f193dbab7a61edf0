"""Reruns, replays and corrected days over a lasting lake. All rows are made up
for the tests."""

import datetime as dt

from pyspark.sql import functions as F
from tidemark.plans import ingestion, mart
from tidemark.sources import feeds, layers
from tidemark.streaming.lake import current_state_counts, process_batch, rejection_counts, run_feed_stream, update_rejection_counts
from tidemark.workspace import new_run_dir

DAY = dt.date(2026, 1, 12)


def customer(number, key="7", email="a@example.com"):
    return (f"in/{DAY}/a.xlsx", number, key, "Ana", email, "000.000.007-00", "1990-01-01", "ativo", f"{DAY} 08:00:00", None, DAY)


def address(number, owner="7"):
    return (f"in/{DAY}/a.xlsx", number, "1", owner, "01310-100", "Rua A", "1", "Centro", "Cidade", "SP", f"{DAY} 08:00:00", None, DAY)


def ingest(spark, root, customers, addresses):
    return ingestion.ingest_standard(
        spark.createDataFrame(customers, feeds.CLIENTES_SCHEMA), spark.createDataFrame(addresses, feeds.ENDERECOS_SCHEMA), root).collect()


def test_corrected_day_leaves_no_old_rejection(spark):
    root = new_run_dir(spark, "test-lake")
    ingest(spark, root, [customer(1, email="broken")], [address(1)])
    update_rejection_counts(spark, root, [DAY])
    log = layers.layer_path(root, "logs")
    assert layers.read_rejection_log(spark, log).count() == 2 and rejection_counts(spark, root).count() == 2
    [summary] = ingest(spark, root, [customer(1)], [address(1)])
    update_rejection_counts(spark, root, [DAY])
    assert (summary.clientes_errors, summary.enderecos_errors) == (0, 0)
    assert layers.read_rejection_log(spark, log).count() == 0 and rejection_counts(spark, root).count() == 0


def test_unknown_columns_reach_the_raw_layer(spark, tmp_path):
    for entity, rows, schema in (("clientes", [customer(1)], feeds.CLIENTES_SCHEMA), ("enderecos", [address(1)], feeds.ENDERECOS_SCHEMA)):
        spark.createDataFrame(rows, schema).drop("canal").withColumn("novo campo", F.lit(5)).write.parquet(str(tmp_path / f"{entity}.parquet"))
    root = new_run_dir(spark, "test-extra")
    ingestion.raw_ingestion_daily(spark, str(tmp_path), root)
    for entity in ("clientes", "enderecos"):
        [row] = spark.read.parquet(layers.layer_path(root, "raw", entity)).collect()
        assert row["novo campo"] == "5"


def test_unknown_streamed_columns_reach_the_raw_layer(spark, tmp_path):
    for entity, rows, schema in (("clientes", [customer(1)], feeds.CLIENTES_SCHEMA), ("enderecos", [address(1)], feeds.ENDERECOS_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "landing" / entity))
        spark.createDataFrame([(*rows[0][:1], 2, *rows[0][2:])], schema).withColumn("novo campo", F.lit(5)).write.mode("append").parquet(str(tmp_path / "landing" / entity))
    root = new_run_dir(spark, "test-extra-stream")
    run_feed_stream(spark, str(tmp_path / "landing"), root, str(tmp_path / "checkpoint"))
    for entity in ("clientes", "enderecos"):
        rows = spark.read.parquet(layers.layer_path(root, "raw", entity)).collect()
        assert sorted((r.linha_arquivo, r["novo campo"]) for r in rows) == [(1, None), (2, "5")]


def test_basic_log_grows_with_each_run(spark, tmp_path):
    spark.createDataFrame([customer(1, email="broken"), customer(2)], feeds.CLIENTES_SCHEMA).write.parquet(str(tmp_path / "clientes.parquet"))
    spark.createDataFrame([address(1)], feeds.ENDERECOS_SCHEMA).write.parquet(str(tmp_path / "enderecos.parquet"))
    root = new_run_dir(spark, "test-basic")
    for runs in (1, 2):
        counts = {r.entidade: (r.validos, r.total) for r in ingestion.raw_ingestion_basic(spark, str(tmp_path), root).collect()}
        assert counts == {"clientes": (1, 2), "enderecos": (1, 1)}
        assert layers.read_rejection_log(spark, layers.layer_path(root, "logs_basic")).count() == runs


def test_export_keeps_line_breaks_and_quotes(spark, tmp_path):
    values = ['two\nlines', 'a "quoted", word', "back\\slash", " padded "]
    spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").createOrReplaceTempView("made_up_values")
    mart.export_csv(spark, "SELECT * FROM made_up_values", str(tmp_path / "out"))
    rows = spark.read.options(**mart.CSV_OPTIONS).schema("i int, v string").csv(str(tmp_path / "out")).collect()
    assert [r.v for r in sorted(rows)] == values


def test_repeated_source_rows_count_once(spark, monkeypatch):
    monkeypatch.setattr(ingestion, "ROWS_AT_ONCE", 2)  # several tasks write the day
    root = new_run_dir(spark, "test-lake")
    shouted = (*customer(5)[:7], "ATIVO", *customer(5)[8:])  # another row, though it reads the same once typed
    customers = [*(customer(n) for n in (1, 2, 3, 4000, 5)), shouted, customer(6, email="broken")]
    [summary] = ingest(spark, root, customers * 3, [address(1), address(2, owner="8")] * 2)
    assert tuple(summary) == (DAY, 6, 1, 1, 1)
    assert layers.read_raw(spark, layers.layer_path(root, "raw", "clientes"), "clientes").count() == 6
    assert layers.read_rejection_log(spark, layers.layer_path(root, "logs")).count() == 2


def test_state_counts_come_from_the_snapshots(spark):
    def batch(customers, addresses):
        parts = zip(feeds.SCHEMAS.items(), (customers, addresses))
        clientes, enderecos = (feeds.packed(spark.createDataFrame(rows, schema), entity).withColumn("entidade", F.lit(entity)) for (entity, schema), rows in parts)
        return clientes.unionByName(enderecos, allowMissingColumns=True)

    root = new_run_dir(spark, "test-batch")
    process_batch(root, batch([customer(1)], [address(1)]), 0)
    wrong = spark.createDataFrame([("SP", 5, 5)], "estado string, clientes long, enderecos long")  # made up for this test
    layers.write_table(wrong, layers.layer_path(root, "state_counts", "batch=0"))
    process_batch(root, batch([customer(2, key="8")], []), 1)
    assert {tuple(r) for r in current_state_counts(spark, root).collect()} == {("SP", 1, 1), (None, 1, 0)}


def test_lake_tables_are_packed_closely(spark):
    root = new_run_dir(spark, "test-lake")
    ingest(spark, root, [customer(1)], [address(1)])
    [name] = spark.read.parquet(layers.layer_path(root, "raw", "clientes")).inputFiles()
    assert name.endswith(".zstd.parquet")
