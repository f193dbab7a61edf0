"""The risk model equals a brute-force naive Bayes over the same examples,
and its scores are probabilities."""

import math

from pyspark.sql import functions as F

from tidemark.plans import risk


def test_fit_matches_brute_force(spark):
    rows = [("app", "18-29", "1", "0", 1), ("app", "30-44", "1", "1", 0), ("site", "18-29", "0", "1", 0),
            ("site", "60+", "2-3", "0", 1), ("loja", "18-29", "1", "2+", 0), ("app", "18-29", "0", "1", 0)]
    examples = spark.createDataFrame(rows, "canal string, faixa string, historico string, enderecos string, label int")
    pos, neg, table = risk.fit(examples)
    assert (pos, neg) == (2, 4)
    got = {(r.feature, r.value): r.llr for r in table.collect()}
    for i, f in enumerate(risk.FEATURES):
        values = {r[i] for r in rows}
        for v in values:
            p = sum(1 for r in rows if r[i] == v and r[4] == 1)
            n = sum(1 for r in rows if r[i] == v and r[4] == 0)
            expected = math.log((p + 1) / (pos + len(values))) - math.log((n + 1) / (neg + len(values)))
            assert math.isclose(got[(f, v)], expected, rel_tol=1e-9)


def test_scores_are_probabilities_for_active_customers(spark, sf0001):
    scores = risk.deactivation_risk_scores(spark, sf0001)
    bounds = scores.agg(F.min("risco"), F.max("risco"), F.count("*"), F.count_distinct("id_cliente")).first()
    assert 0.0 < bounds[0] <= bounds[1] < 1.0
    assert bounds[2] == bounds[3]
