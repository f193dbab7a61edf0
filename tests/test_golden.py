import datetime as dt


from tests import golden
from tidemark.operators.latest import snapshot
from tidemark.operators.mart import build_mart
from tidemark.operators.validate import failure_records, passing
from tidemark.plans.validation import judge_feeds, valid_clientes_of
from tidemark.sources.feeds import ENDERECOS_COLUMNS


def test_recorded_rejections_in_order(spark):
    c, e = golden.frames(spark)
    judged_c, judged_e = judge_feeds(c, e)
    records = failure_records(judged_c, "clientes").unionByName(failure_records(judged_e, "enderecos"))
    got = [
        (r.linha, r.entidade, r.campo, r.valor, r.motivo)
        for r in records.collect()
    ]
    # One row's records keep check order; rows are sorted by entity and line.
    got.sort(key=lambda t: (t[1], t[0]))
    expected = sorted(golden.EXPECTED_REJECTIONS, key=lambda t: (t[1], t[0]))
    assert got == expected


def test_downstream_counts_and_mart(spark):
    c, e = golden.frames(spark)
    judged_c, judged_e = judge_feeds(c, e)
    valid_c = valid_clientes_of(judged_c)
    valid_e = passing(judged_e, ENDERECOS_COLUMNS)
    assert valid_c.count() == 9
    assert valid_e.count() == 10
    snap_c = snapshot(valid_c, "id_cliente")
    snap_e = snapshot(valid_e, "id_endereco")
    assert snap_c.count() == 5
    assert snap_e.count() == 7
    mart = build_mart(snap_c, snap_e, dt.date(2026, 3, 23))
    got = sorted(
        (tuple(r) for r in mart.select("id_cliente", "email", "id_endereco", "cep", "estado", "idade").collect()),
        key=lambda t: (t[0], t[2] or 0),
    )
    assert got == golden.EXPECTED_MART
