"""How customers' statuses move from day to day: daily movements of the active ones, and
how well those who leave within a month can be foreseen.

Both start from a short history: for each customer and each day that delivered
something about it, the version that counts at the end of that day. A customer has at most one
such row a day, however many events it sends.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.latest import VERSION_ORDER
from tidemark.plans.validation import judged_raw_clientes, raw_clientes, valid_clientes_of

DAY = "data_processamento"
ACTIVE, LEFT = "ativo", ("inativo", "suspenso")


def day_ends(valid_clientes: DataFrame) -> DataFrame:
    """(id_cliente, dia, status, antes, ate, versao): the status at the end of each day with
    valid rows of the customer, the status before, the next such day, and a count from 1.
    A late event that loses to a newer one leaves the status as it was. Repeated rows don't matter."""
    version = F.max(F.struct(*VERSION_ORDER, "status"))
    of_day = valid_clientes.where(F.col(DAY).isNotNull()).groupBy("id_cliente", F.col(DAY).alias("dia")).agg(version.alias("_version"))
    by_day = Window.partitionBy("id_cliente").orderBy("dia")
    ends = of_day.withColumn("status", F.max("_version").over(by_day.rowsBetween(Window.unboundedPreceding, 0))["status"])
    return ends.select("id_cliente", "dia", "status", F.lag("status").over(by_day).alias("antes"), F.lead("dia").over(by_day).alias("ate"),
                       F.row_number().over(by_day).alias("versao"))


def _calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("dia"))


def movements(ends: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per day of ``calendar``: active customers at its end, and how many are new, became
    active again or were lost since the day before."""
    active, was_active = F.col("status") == ACTIVE, F.coalesce(F.col("antes") == ACTIVE, F.lit(False))
    changes = ends.groupBy("dia").agg(
        F.count_if(active & F.col("antes").isNull()).alias("novos"),
        F.count_if(active & F.col("antes").isNotNull() & ~was_active).alias("ativados"),
        F.count_if(~active & was_active).alias("perdidos"),
    )
    counts = calendar.join(changes, "dia", "left").fillna(0)
    # One row for each day: a window over all of them stays small.
    so_far = Window.orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("dia", F.sum(F.col("novos") + F.col("ativados") - F.col("perdidos")).over(so_far).alias("ativos"), "novos", "ativados", "perdidos")


def active_customer_movements_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers at the end of each date of the feed, with those won and lost."""
    days = raw_clientes(spark, data_dir).agg(F.min(DAY).alias("first"), F.max(DAY).alias("last"))
    calendar = days.select(F.explode(F.sequence("first", "last")).alias("dia"))
    return movements(day_ends(valid_clientes_of(judged_raw_clientes(spark, data_dir))), calendar)


@dataclasses.dataclass(frozen=True)
class LeavingModel:
    """Customers change at rates of their own, which are gamma distributed (``shape``,
    ``days``), and each change of an active one makes it leave with probability ``leaves``."""

    start: dt.date
    shape: float
    days: float
    leaves: float

    def risk(self, day: Column, changes: Column, horizon: int) -> Column:
        """Probability to leave within ``horizon`` days of ``day``, after so many changes."""
        seen = self.days + F.datediff(day, F.lit(self.start)) + 1
        return 1 - F.pow(seen / (seen + horizon * self.leaves), changes + self.shape)


def fit_leaving(ends: DataFrame, until: dt.date) -> LeavingModel:
    """Learn the model from the days before ``until``.

    Given the changes in the first half of that time, those expected in the second half
    lie on a line, whose slope and height give the distribution of rates. A day with
    changes counts once, so an integration account doesn't outweigh the others."""
    past = ends.where(F.col("dia") < F.lit(until))
    was_active = F.col("antes") == ACTIVE
    total = past.agg(F.min("dia").alias("start"), F.count_if(was_active).alias("changes"),
                     F.count_if(was_active & F.col("status").isin(*LEFT)).alias("left")).first()
    start = total["start"] or until
    leaves = (total["left"] + 1) / (total["changes"] + 2)
    length = max((until - start).days, 2)
    first, second = length // 2, length - length // 2
    half = F.col("dia") < F.lit(start + dt.timedelta(days=first))
    halves = past.groupBy("id_cliente").agg(F.count_if(half).alias("x"), F.count_if(~half).alias("y")).where("x > 0")
    line = halves.agg(F.covar_samp("x", "y").alias("xy"), F.var_samp("x").alias("xx"), F.avg("x").alias("x"), F.avg("y").alias("y")).first()
    if line["x"] is None:
        return LeavingModel(start, 1.0, 1.0, leaves)
    slope = line["xy"] / line["xx"] if line["xx"] else 0.0
    # At the lower end all customers share one rate, at the upper end only their own past counts.
    slope = min(max(slope, 1e-6), second / (first + 1))
    height = max(line["y"] - slope * line["x"], 0.0)
    return LeavingModel(start, height / slope, second / slope - first, leaves)


def leaving_report(ends: DataFrame, first: dt.date, last: dt.date, horizon: int = 30) -> DataFrame:
    """Per day from ``first`` to ``last``: active customers, those who leave within ``horizon`` days
    and their share, the mean risk that a model learned before ``first`` gives, and its Brier score."""
    model = fit_leaving(ends, first)
    backwards = Window.partitionBy("id_cliente").orderBy(F.col("dia").desc()).rowsBetween(Window.unboundedPreceding, -1)
    states = ends.withColumn("leaves", F.min(F.when(F.col("status").isin(*LEFT), F.col("dia"))).over(backwards))
    until = F.least(F.date_sub("ate", 1), F.lit(last))  # skips null
    active = states.where((F.col("status") == ACTIVE) & (F.col("dia") <= F.lit(last)) & (F.col("ate").isNull() | (F.col("ate") > F.lit(first))))
    on_day = active.select("leaves", "versao", F.explode(F.sequence(F.greatest("dia", F.lit(first)), until)).alias("dia"))
    judged = on_day.select("dia", F.coalesce(F.col("leaves") <= F.date_add("dia", horizon), F.lit(False)).cast("int").alias("left"),
                           model.risk(F.col("dia"), F.col("versao"), horizon).alias("risk"))
    found = judged.groupBy("dia").agg(F.count("*").alias("ativos"), F.sum("left").alias("sairam"), F.avg("left").alias("taxa"),
                                      F.avg("risk").alias("risco_medio"), F.avg(F.pow(F.col("risk") - F.col("left"), 2)).alias("brier"))
    return _calendar(ends.sparkSession, first, last).join(found, "dia", "left").fillna(0, ["ativos", "sairam"])


def deactivation_risk_scores_holdout(spark: SparkSession, data_dir: str, first: str = "2026-02-15", last: str = "2026-03-01") -> DataFrame:
    """How many active customers leave within 30 days, and how well that is foreseen, on days
    that the model hasn't seen."""
    ends = day_ends(valid_clientes_of(judged_raw_clientes(spark, data_dir)))
    return leaving_report(ends, dt.date.fromisoformat(first), dt.date.fromisoformat(last))
