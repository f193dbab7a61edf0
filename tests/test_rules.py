"""Rule vectors for the standard and basic profiles, including edge cases:
padding, Unicode white space, non-ASCII digits, impossible dates, nulls."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions import rules
from tidemark.functions.parse import (
    normalize_cep,
    normalize_status,
    normalize_uf,
    parse_date_prefix,
    parse_date_whole,
    parse_datetime,
    parse_key,
)
from tidemark.functions.text import blank, strip


def evaluate(spark, expr, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


CASES = [
    # (rule, inputs, expected outputs)
    (rules.cpf_ok, ["123.456.789-10", "12345678910", "000.000.000-00", " 123.456.789-10", "１２３.456.789-10", None],
     [True, False, True, False, False, False]),
    (rules.email_ok, ["teste@email.com", "testeemail.com", "a@b@c.d", "@.", "a@b.", "a b@c.d", "a.b@c",
                      "  x@y.z\t", "a@.b", "a@b.c\n", None],
     [True, False, False, False, False, True, False, True, False, True, False]),
    (rules.email_basic_ok, ["teste@email.com", "a@b@c.d", "@.", "a@b.", "a b@c.d", "a.b@c", None],
     [True, True, True, True, True, False, False]),
    (rules.cep_basic_ok, ["12345-678", "12345678", " 01310-100", "01310-100 ", None], [True, False, False, False, False]),
    (rules.status_ok, ["ativo", " ATIVO\t", "Suspenso", "pendente", " inativo　", "", None],
     [True, True, True, False, True, False, False]),
    (rules.status_basic_ok, ["ativo", " ATIVO\t", "pendente", None], [True, False, False, False]),
    (rules.uf_ok, ["SP", " zz ", "SPP", "S", "São Paulo", "Á1", None], [True, True, False, False, False, False, False]),
    (rules.date_basic_ok, ["2026-03-18", "18/03/2026", "2024-1-5", "2024-01-05 10:00:00", "2024", "2024-02-30",
                           "0000-01-01", None],
     [True, False, True, False, False, False, False, False]),
    (blank, [None, "", "  ", "\t  ", "x", " x "], [True, True, True, True, False, False]),
]


@pytest.mark.parametrize("rule,inputs,expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_rule_vectors(spark, rule, inputs, expected):
    assert evaluate(spark, rule, inputs) == expected


def test_normalisers(spark):
    assert evaluate(spark, normalize_cep, ["01310100", " 01310-100 ", "1310100", "12345678.0", "01310-1000", None]) == [
        "01310-100", "01310-100", None, None, None, None,
    ]
    assert evaluate(spark, normalize_status, [" ATIVO\t", None]) == ["ativo", None]
    assert evaluate(spark, normalize_uf, [" zz ", None]) == ["ZZ", None]
    assert evaluate(spark, strip, ["　a b ", None]) == ["a b", None]


def test_dates_and_times(spark):
    assert evaluate(spark, parse_date_prefix, [
        "2024-1-5", "2024-01-05 10:00:00", "2024-01-05x", "01/01/1990", "2024", "1990-02-30", " 1990-01-01",
        "0000-01-01", "2000-02-29", None,
    ]) == [
        dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None,
        dt.date(2000, 2, 29), None,
    ]
    assert evaluate(spark, parse_date_whole, ["2024-01-05x", "2024-1-5"]) == [None, dt.date(2024, 1, 5)]
    ts = dt.datetime
    assert evaluate(spark, parse_datetime, [
        "2024-1-5 1:2:3", " 2024-01-05  01:02:03 ", "2024-01-10", "2024-01-10T10:00:00", "2024-01-10 10:00:00.5",
        "2024-01-10 24:00:00", "2024-01-10 10:00:60", "2024-01-10  10:00:00", "2024-01-10 10:00:00 x", None,
    ]) == [
        ts(2024, 1, 5, 1, 2, 3), ts(2024, 1, 5, 1, 2, 3), None, None, None, None, None, ts(2024, 1, 10, 10, 0, 0),
        None, None,
    ]


def test_event_times_ignore_session_time_zone(spark):
    # 2018-11-04 00:30 does not exist in São Paulo local time; a zoneless
    # reading must keep it.
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = evaluate(spark, parse_datetime, ["2018-11-04 00:30:00"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2018, 11, 4, 0, 30, 0)]


def test_keys(spark):
    assert evaluate(spark, parse_key, [
        "0012", " 12 ", "+7", "-1", "7.0", "x", "", "1e3", "9223372036854775807", "9223372036854775808", "١٢", None,
    ]) == [12, 12, 7, -1, None, None, None, None, 9223372036854775807, None, None, None]
