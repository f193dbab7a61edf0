"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

import datetime as dt
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str, tables=("clientes", "enderecos", "cadastros", "revisoes")):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def as_bag(rows):
    out = {}
    for r in rows:
        r = tuple(_norm(v) for v in r)
        out[r] = out.get(r, 0) + 1
    return out


def assert_same_rows(df, data_dir: str, sql: str, columns=None):
    cols, expected = duckdb_rows(data_dir, sql)
    columns = list(columns or cols)
    idx = [cols.index(c) for c in columns]
    expected = [tuple(row[i] for i in idx) for row in expected]
    got = spark_rows(df, columns)
    bag_got, bag_exp = as_bag(got), as_bag(expected)
    missing = {k: v for k, v in bag_exp.items() if bag_got.get(k) != v}
    extra = {k: v for k, v in bag_got.items() if bag_exp.get(k) != v}
    assert not missing and not extra, (
        f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
