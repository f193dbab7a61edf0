"""Movements of active customers, foreseen departures and address changes on closed
accounts, against snapshots built day by day. Simulated customers are made up for the test."""

import datetime as dt
import random

import pytest

from tests.compare import assert_same_rows
from tidemark.plans import history, movements, movements_sql

CASES = [
    (movements.active_customer_movements_daily, movements_sql.ACTIVE_CUSTOMER_MOVEMENTS_DAILY),
    (movements.deactivation_risk_scores_holdout, movements_sql.DEACTIVATIONS_HOLDOUT),
    (history.address_changes_on_closed_accounts, movements_sql.ADDRESS_CHANGES_ON_CLOSED_ACCOUNTS),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder, query, statement):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), data_dir, statement)


def test_departures_are_foreseen_better_than_by_their_share(spark):
    rng, start, first = random.Random(3), dt.date(2026, 1, 1), dt.date(2026, 2, 15)
    rows = []
    for customer in range(2000):
        rate = rng.gammavariate(1.0, 0.1)
        rows += [(customer, start + dt.timedelta(days=d), rng.choice(["ativo"] * 3 + ["inativo"])) for d in range(90) if rng.random() < rate]
    valid = spark.createDataFrame([(c, d, s, dt.datetime(d.year, d.month, d.day), "a", 1) for c, d, s in rows],
                                  "id_cliente long, data_processamento date, status string, data_evento timestamp_ntz, arquivo string, linha_arquivo long")
    ends = movements.day_ends(valid)
    report = movements.leaving_report(ends, first, first + dt.timedelta(days=2)).orderBy("dia").collect()
    assert len(report) == 3
    for day in report:
        assert day.ativos > 500 and abs(day.risco_medio - day.taxa) < 0.05 and day.brier < 0.95 * day.taxa * (1 - day.taxa)
    # What comes later changes outcomes, but no risk.
    known = movements.leaving_report(movements.day_ends(valid.where(valid.data_processamento <= first)), first, first).collect()
    assert known[0].risco_medio == pytest.approx(report[0].risco_medio) and known[0].sairam == 0


def test_no_customers_at_all(spark):
    nothing = spark.createDataFrame([], "id_cliente long, data_processamento date, status string, data_evento timestamp_ntz, arquivo string, linha_arquivo long")
    day = dt.date(2026, 2, 15)
    assert [tuple(r) for r in movements.leaving_report(movements.day_ends(nothing), day, day).collect()] == [(day, 0, 0, None, None, None)]
