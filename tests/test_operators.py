"""Operators against brute-force versions on small generated inputs."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import presets
from tidemark.operators.components import connected_components
from tidemark.operators.latest import latest_per_key
from tidemark.operators.sequence import with_neighbours
from tidemark.sources import feeds


def history_rows(seed=7, keys=30, hot_rows=400):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 1, 1, 8)
    rows = []
    n = 0
    for k in range(keys):
        count = hot_rows if k == 0 else rnd.randint(1, 12)
        for _ in range(count):
            n += 1
            # Coarse times force ties; the later columns break them.
            event = base + dt.timedelta(hours=rnd.randint(0, 72))
            day = dt.date(2026, 1, 1) + dt.timedelta(days=rnd.randint(0, 5))
            rows.append((k, event, day, f"f{rnd.randint(0, 3)}", n, rnd.choice(["ativo", "inativo", "suspenso"])))
    return rows


SCHEMA = "key long, data_evento timestamp_ntz, data_processamento date, arquivo string, linha_arquivo long, status string"
ORDER = ["data_evento", "data_processamento", "arquivo", "linha_arquivo"]


def test_neighbours_equal_plain_window(spark):
    df = spark.createDataFrame(history_rows(), SCHEMA)
    got = with_neighbours(df, "key", ORDER, ["status", "linha_arquivo"], want_next=True, want_position=True)
    w = Window.partitionBy("key").orderBy(*ORDER)
    row = F.struct("status", "linha_arquivo")
    expected = df.select(
        "linha_arquivo", F.lag(row).over(w).alias("p"), F.lead(row).over(w).alias("n"), F.row_number().over(w).alias("i")
    )
    a = {r.linha_arquivo: (r._prev, r._next, r._position) for r in got.collect()}
    b = {r.linha_arquivo: (r.p, r.n, r.i) for r in expected.collect()}
    assert a == b


def test_a_busy_instant_is_spread_over_tasks(spark):
    busy = spark.range(40_000).selectExpr("7L key", "timestamp_ntz'2026-01-01 08:00:00' data_evento", "date'2026-01-01' data_processamento", "'f' arquivo", "id linha_arquivo", "'ativo' status")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if the rows filled many tasks
    try:
        got = with_neighbours(busy, "key", ORDER, ["linha_arquivo"]).withColumn("task", F.spark_partition_id())
        rows = got.select("linha_arquivo", "_prev.linha_arquivo", "task").toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows.columns = ["row", "previous", "task"]
    rows = rows.sort_values("row")
    assert rows.previous.isna().sum() == 1 and (rows.previous[1:] == rows.row[1:] - 1).all()
    assert rows.task.value_counts().max() < 30_000


def test_latest_per_key_breaks_ties(spark):
    rows = history_rows(seed=3, keys=10, hot_rows=50)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.key: r.linha_arquivo for r in latest_per_key(df, "key").collect()}
    expected = {}
    for r in rows:
        best = expected.get(r[0])
        if best is None or (r[1], r[2], r[3], r[4]) > (best[1], best[2], best[3], best[4]):
            expected[r[0]] = r
    assert got == {k: v[4] for k, v in expected.items()}


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_token = {}
    for node, token in edges:
        find(node)
        by_token.setdefault(token, []).append(node)
    for nodes in by_token.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_components_equal_union_find(spark):
    rnd = random.Random(11)
    edges = []
    for node in range(200):
        for _ in range(rnd.randint(0, 2)):
            edges.append((node, f"t{rnd.randint(0, 150)}"))
    # A long chain, linked only end to end, needs many rounds.
    edges += [(1000 + i, f"chain{i}") for i in range(40)] + [(1000 + i + 1, f"chain{i}") for i in range(40)]
    # A hot token shared by many nodes, and nulls, which link nothing.
    edges += [(n, "hot") for n in range(2000, 2300)] + [(5000, None), (5001, None)]
    df = spark.createDataFrame(edges, "node long, token string")
    got = {r.node: (r.component, r.size) for r in connected_components(df).collect()}
    assert got == union_find([(n, t) for n, t in edges if t is not None])


@pytest.mark.parametrize("entity", ["clientes", "enderecos"])
def test_judging_does_not_parse_values_again(spark, entity):
    rows = spark.range(3).select(*(F.col("id").cast(f.dataType if f.name == "linha_arquivo" else "string").alias(f.name) for f in feeds.SCHEMAS[entity]))
    keys = rows.select("data_processamento", F.col("linha_arquivo").alias("id_cliente"))
    judged = presets.judge_clientes(rows) if entity == "clientes" else presets.judge_enderecos(rows, keys)
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    judging, _, parsing = plan.partition("AS _failures")
    assert "as timestamp_ntz" not in judging and "as timestamp_ntz" in parsing
