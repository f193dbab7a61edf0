"""The best known values of a person's registrations, which are made up for the test."""

import datetime as dt

from tests.test_linkage import ROW
from tidemark.plans.golden_records import golden_records


def test_best_known_values(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [
        (1, "Ana Lima", "1990-12-31", "old@x.test", "11 5555", "Rua A, 1", "Rio", "RJ", day(1)),
        (2, " Ana Lima ", "31/12/1990", "ana@x.test", "(00) 00000-0000", " ", "Natal", "RN", day(3)),
        (3, "ANA LIMA", "1900-01-01", "none", None, "Rua B, 2", None, "SP", day(2)),
        (4, "Bia", "1991-02-30", None, "0", None, "Rio", "RJ", day(1)),
        (6, "Bea", "1991-02-03", " b@x.test", " 12", None, None, None, day(1)),
        (5, "Bia Reis", "1991-03-02", "a@x.test", "11", "", None, None, day(1)),
        (7, None, "0000-01-01", " ", "", None, None, None, None),
    ]
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4), (7, 7)], "id_cadastro long, pessoa long")
    got = {r.pessoa: tuple(r)[1:] for r in golden_records(spark.createDataFrame(rows, ROW), groups).collect()}
    assert got == {
        1: ([1, 2, 3], "Ana Lima", dt.date(1990, 12, 31), "ana@x.test", "11 5555", "Rua B, 2", None, "SP"),
        4: ([4, 5, 6], "Bea", dt.date(1991, 2, 3), "b@x.test", "12", None, None, None),
        7: ([7], *[None] * 7),
    }
