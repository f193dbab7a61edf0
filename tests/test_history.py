"""History reports against pandas brute force on the smallest sample, and
the incremental merge against the full rebuild."""

import pandas as pd

from tidemark.plans import history, incremental, stage
from tidemark.plans.history import CUSTOMER_TRACKED, ORDER
from tidemark.plans.validation import clientes_valid_standard


def valid_pandas(spark, data_dir):
    return clientes_valid_standard(spark, data_dir).toPandas()


def _value(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if hasattr(v, "year") and not isinstance(v, int):
        return pd.Timestamp(v)
    return v


def normalised(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


def test_scd2_equals_brute_force(spark, sf0001):
    valid = valid_pandas(spark, sf0001).sort_values(["id_cliente", *ORDER])
    expected = []
    for key, group in valid.groupby("id_cliente", sort=True):
        kept = []
        for _, row in group.iterrows():
            values = tuple(None if pd.isna(row[c]) else row[c] for c in CUSTOMER_TRACKED)
            if not kept or kept[-1][0] != values:
                kept.append((values, row["data_evento"]))
        for i, (values, start) in enumerate(kept):
            end = kept[i + 1][1] if i + 1 < len(kept) else None
            expected.append((key, i + 1, *values, start, end, i + 1 == len(kept)))
    got = [
        (r.id_cliente, r.versao, r.nome, r.email, r.cpf, r.data_nascimento, r.status, r.valido_de, r.valido_ate, r.atual)
        for r in history.clientes_history_scd2(spark, sf0001).collect()
    ]
    assert normalised(got) == normalised(expected)


def test_late_events_equal_brute_force(spark, sf0001):
    valid = valid_pandas(spark, sf0001)
    rows = []
    for day, group in valid.groupby("data_processamento"):
        late = 0
        worst = None
        for _, r in group.iterrows():
            earlier = valid[(valid.id_cliente == r.id_cliente) & (valid.data_processamento < day)]
            newer = earlier[earlier.data_evento > r.data_evento]
            if len(newer):
                late += 1
                gap = int((newer.data_evento.max() - r.data_evento).total_seconds() // 3600)
                worst = gap if worst is None else max(worst, gap)
        rows.append((day, len(group), late, worst))
    got = {
        (r.data_processamento, r.eventos, r.atrasados, r.max_atraso_horas)
        for r in history.late_event_counts(spark, sf0001).where("entidade = 'clientes'").collect()
    }
    assert got == set(rows)


def test_incremental_merge_equals_rebuild(spark, sf0001):
    columns = [c for c in stage.STAGE_CLIENTES_COLUMNS if c != "data_atualizacao"]
    merged = incremental.stage_incremental_merge(spark, sf0001).select(*columns).collect()
    rebuilt = stage.stage_rebuild_clientes(spark, sf0001).select(*columns).collect()
    assert sorted(map(tuple, merged), key=repr) == sorted(map(tuple, rebuilt), key=repr)


def test_late_events_are_counted_from_feeds_judged_once(spark, tmp_path):
    import datetime as dt

    from tidemark.sources import feeds as sources

    def customer(number, day, event):  # made-up rows
        return (f"in/{day}/a.xlsx", number, "7", "Ana", "a@example.com", "000.000.007-00", "1990-01-01", "ativo", event, None, day)

    def address(number, day, event, owner="7"):
        return (f"in/{day}/a.xlsx", number, "1", owner, "01310-100", "Rua A", "1", "Centro", "Cidade", "SP", event, None, day)

    first, second = dt.date(2026, 1, 12), dt.date(2026, 1, 13)
    customers = [customer(1, first, f"{first} 12:00:00"), customer(1, second, f"{first} 08:30:00"), customer(1, second, f"{first} 08:30:00")]
    addresses = [address(1, first, f"{first} 12:00:00"), address(1, second, f"{first} 11:00:00"), address(2, second, f"{first} 01:00:00", "8")]
    for entity, rows in (("clientes", customers), ("enderecos", addresses)):
        spark.createDataFrame(rows, sources.SCHEMAS[entity]).write.parquet(str(tmp_path / f"{entity}.parquet"))
    counts = history.late_event_counts(spark, str(tmp_path))
    assert not [f for f in counts.inputFiles() if str(tmp_path) in f]  # only the stored events are read more than once
    assert sorted(map(tuple, counts.collect())) == [
        ("clientes", first, 1, 0, None), ("clientes", second, 1, 1, 3), ("enderecos", first, 1, 0, None), ("enderecos", second, 1, 1, 1)]
