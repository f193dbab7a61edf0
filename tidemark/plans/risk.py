"""Deactivation risk: how likely an active customer's next change makes it
inactive or suspended, learned from the status history.

Training examples are consecutive valid versions of a customer while it is
active: the label is whether the next version is inactive or suspended. A
naive Bayes model with add-one smoothing is fitted from grouped counts of
(feature, value, label); the fitted tables hold one row per feature value and
are joined to the customers by value, broadcast when adaptive execution sees
they are small. Versions without a following version are not used for
training.

Features, all known at the time of a version:

* ``canal``: channel of the change (``desconhecido`` when missing);
* ``faixa``: age band at the event time;
* ``historico``: number of earlier valid versions, banded.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.sequence import with_neighbours
from tidemark.plans.history import ORDER
from tidemark.plans.reports import age_band
from tidemark.plans.stage import valid_feeds

FEATURES = ["canal", "faixa", "historico"]


def _history_band(n: Column) -> Column:
    return F.when(n <= 0, "0").when(n == 1, "1").when(n <= 3, "2-3").when(n <= 7, "4-7").otherwise("8+")


def _features(versions: DataFrame) -> DataFrame:
    age = (F.year("data_evento") - F.year("data_nascimento")).cast("int")
    return versions.select(
        "*",
        F.coalesce(F.lower(F.col("canal")), F.lit("desconhecido")).alias("_canal"),
        age_band(age).alias("faixa"),
        _history_band(F.col("_position") - 1).alias("historico"),
    )


def fit(examples: DataFrame) -> tuple[int, int, DataFrame]:
    """Return the positive and negative example counts and, per feature
    value, the smoothed log-likelihood ratio of the positive label."""
    totals = examples.agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    ).first()
    pos_total, neg_total = int(totals["pos"]), int(totals["neg"])
    stacked = examples.select(
        "label",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])).alias("fv"),
    ).select("label", "fv.feature", "fv.value")
    counts = stacked.groupBy("feature", "value").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    levels = counts.groupBy("feature").agg(F.count("*").alias("levels"))
    likelihoods = counts.join(levels, "feature").select(
        "feature", "value",
        (F.log((F.col("pos") + 1) / (F.lit(pos_total) + F.col("levels")))
         - F.log((F.col("neg") + 1) / (F.lit(neg_total) + F.col("levels")))).alias("llr"),
    )
    return pos_total, neg_total, likelihoods


def deactivation_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk, between 0 and 1, that each active customer's next change makes
    it inactive or suspended, with the features behind it."""
    valid_c, _ = valid_feeds(spark, data_dir)
    versions = with_neighbours(valid_c, "id_cliente", ORDER, ["status"], want_next=True, want_position=True)
    featured = _features(versions).withColumn("canal", F.col("_canal"))
    examples = featured.where((F.col("status") == "ativo") & F.col("_next").isNotNull()).select(
        *FEATURES, F.when(F.col("_next.status").isin("inativo", "suspenso"), 1).otherwise(0).alias("label")
    )
    pos_total, neg_total, likelihoods = fit(examples)

    # The latest version of each customer is its snapshot row; score the
    # active ones with the features of that version.
    scored = featured.where(F.col("_next").isNull() & (F.col("status") == "ativo")).select("id_cliente", *FEATURES)
    for f in FEATURES:
        table = likelihoods.where(F.col("feature") == f).select(F.col("value").alias(f), F.col("llr").alias(f"_llr_{f}"))
        scored = scored.join(table, f, "left")
    logit = F.lit(float(np.log((pos_total + 1) / (neg_total + 1))))
    for f in FEATURES:
        logit = logit + F.coalesce(F.col(f"_llr_{f}"), F.lit(0.0))
    return scored.select("id_cliente", (1 / (1 + F.exp(-logit))).alias("risco"), *FEATURES)
