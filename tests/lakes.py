"""Whole lakes as sets of rows, to compare what jobs leave behind. The feeds are
small random histories made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from tidemark.plans.mart import read_mart_by_state
from tidemark.sources import feeds, layers

FIRST = dt.date(2026, 1, 5)


def history(spark, seed, days=6, customers=12, rows=14, arquivo="a.xlsx"):
    """Customer and address rows of some days: late events, ties, broken values and
    owners that are missing that day."""
    rng = random.Random(seed)
    clientes, enderecos = [], []
    for d in range(days):
        day = FIRST + dt.timedelta(days=d)
        name = f"in/{day}/{arquivo}"
        when = lambda: f"{day - dt.timedelta(days=rng.choice([0, 0, 0, 1, 3]))} 0{rng.choice([8, 8, 9])}:00:00"
        for i in range(1, rows + 1):
            key = rng.randint(1, customers)
            clientes.append((name, i, str(key), f"Ana {d}", rng.choice(["a@example.com"] * 6 + ["broken"]), f"000.000.{key:03}-00", "1990-01-01",
                             rng.choice(["ativo", "ativo", "inativo", "SUSPENSO"]), when(), rng.choice([None, "loja", "importacao"]), day))
            enderecos.append((name, i, str(rng.randint(1, customers)), str(rng.choice([key, rng.randint(1, customers)])), rng.choice(["01310-100"] * 6 + ["1"]),
                              "Rua A", "1", "Centro", "Cidade", rng.choice(["SP", "RJ", "MG"]), when(), None, day))
    return spark.createDataFrame(clientes, feeds.CLIENTES_SCHEMA), spark.createDataFrame(enderecos, feeds.ENDERECOS_SCHEMA)


def rows_of(df):
    """Rows in any order, update times left out."""
    return sorted(map(repr, map(tuple, df.drop("data_atualizacao", "data_atualizacao_endereco").collect())))


def layers_of(spark, root):
    """Every layer that a full refresh writes, as sorted rows."""
    found = {"mart": read_mart_by_state(spark, layers.layer_path(root, "mart")), "logs": layers.read_rejection_log(spark, layers.layer_path(root, "logs")),
             "summary": layers.read_table(spark, layers.layer_path(root, "summary"))}
    for entity in ("clientes", "enderecos"):
        found[f"raw {entity}"] = layers.read_raw(spark, layers.layer_path(root, "raw", entity), entity)
        found[f"stage {entity}"] = layers.read_table(spark, layers.layer_path(root, "stage", entity))
    return {name: rows_of(df) for name, df in found.items()}
