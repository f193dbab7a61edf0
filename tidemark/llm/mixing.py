"""Mixing sources to target weights with exact block quotas.

Each source gets a share of the mixture by weight, at most ``limit`` times its
own size; what a small source cannot give is shared among the others. A
source's documents are put in a random order and their words counted off into
blocks, going round again where the target exceeds the source. The quota of
blocks is thus exact; only a source's last document is cut to meet its target.

The blocks are dealt to output shards by a splitting tree: a node's shards are
halved, and a multivariate hypergeometric draw says how many blocks of each
source go left. Every shard so gets a random mix with exact totals, as if all
blocks had been shuffled together, but no step handles more than one count for
each source. Each task works out the tree for itself from the seed. A source's
blocks take their shards in permuted order, and inside a shard rows are ordered
by a hash.

Sizes are words. Texts that are null or empty have size 0 and are drawn, free
of charge, where their place falls inside the target. A null source is a source
of its own, the last one. Rows that repeat a doc_id count once. The sources of a
mixture are few, as each has a weight: more than ``MAX_SOURCES`` raise an error.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import word_count
from tidemark.workspace import stored

MAX_SOURCES = 100_000
#: Documents of one source that are put in order together.
SLOT = 2_000


def share_targets(sizes: list[int], weights: list[float], limit: float) -> list[float]:
    """Targets that add up to all sizes, by weight, none above limit * size."""
    open_, targets, left = set(range(len(sizes))), [0.0] * len(sizes), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        over = {i for i in open_ if left * weights[i] / total > limit * sizes[i]}
        for i in over or open_:
            targets[i] = float(limit * sizes[i]) if over else left * weights[i] / total
        if not over:
            break
        left -= sum(targets[i] for i in over)
        open_ -= over
    return targets


def shard_of(quotas: np.ndarray, shards: int, seed: int, source: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The shard of the rank-th block of each source, by the splitting tree."""
    out, total = np.zeros(len(rank), np.int64), int(quotas.sum())
    open_nodes = [(0, shards, quotas, np.arange(len(rank)), rank)]
    while open_nodes:
        low, high, counts, rows, place = open_nodes.pop()
        if high - low == 1 or not len(rows):
            out[rows] = low
            continue
        middle = (low + high) // 2
        blocks = total * middle // shards - total * low // shards
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(counts, blocks, method="marginals")
        goes_left = place < left[source[rows]]
        open_nodes.append((low, middle, left, rows[goes_left], place[goes_left]))
        rest = ~goes_left
        open_nodes.append((middle, high, counts - left, rows[rest], (place - left[source[rows]])[rest]))
    return out


def _with_starts(sizes: DataFrame, docs: int, seed: int) -> DataFrame:
    """Adds ``start``: the words before each document in its source's random
    order. Documents are ordered within slots of bounded size, then the slots."""
    sizes = sizes.withColumn("_random", F.xxhash64("doc_id", F.lit(seed)))
    sizes = sizes.withColumn("_slot", F.pmod("_random", F.lit(math.ceil(docs / SLOT) or 1)))
    slots = sizes.groupBy("k", "_slot").agg(F.sum("size").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("k").orderBy("_slot")) - F.col("_n")
    inside = Window.partitionBy("k", "_slot").orderBy("_random", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    slots = slots.select(F.col("k").alias("_k"), F.col("_slot").alias("_s"), before.alias("_before"))
    return (
        sizes.withColumn("start", F.sum("size").over(inside) - F.col("size"))
        .join(slots, (F.col("k") == F.col("_k")) & (F.col("_slot") == F.col("_s")))
        .withColumn("start", F.col("start") + F.col("_before")).drop("_k", "_s", "_slot", "_random", "_before")
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), limit: int = 3, block_words: int = 10_000,
        shard_words: int = 50_000_000, seed: int = 7) -> DataFrame:
    """Every document with the copies of it that the mixture takes:
    (doc_id, size, source_size, target, copies), copies being an array of
    (words, shard, place): the words taken (all but for a source's last
    document), the output shard, and the order within it. ``weights`` repeat
    over the sources in code-point order."""
    spark = docs.sparkSession
    sizes = docs.groupBy(F.col("doc_id")).agg(F.max(F.struct(word_count(F.col("text")).alias("size"), "source")).alias("d"))
    sizes = stored(sizes.select("doc_id", "d.size", "d.source"), "document-sizes")
    found = sizes.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("docs")).limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    found.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    n = [r.n for r in found]
    targets = share_targets(n, [weights[i % len(weights)] for i in range(len(n))], limit)
    words = [round(t) for t in targets]
    quotas = np.array([-(-w // block_words) for w in words], np.int64)
    shards = math.ceil(sum(words) / shard_words) or 1
    steps = [next(s for s in range(int(q * 0.618) + 1, 2 * int(q) + 3) if math.gcd(s, int(q)) == 1) if q else 1 for q in quotas]
    table = spark.createDataFrame(
        [(i, r.source, n[i], targets[i], words[i], int(quotas[i]), steps[i]) for i, r in enumerate(found)],
        "k long, _source string, source_size long, target double, _words long, _quota long, _step long",
    )

    @F.pandas_udf("long")
    def shard(source: pd.Series, rank: pd.Series) -> pd.Series:
        return pd.Series(shard_of(quotas, shards, seed, source.to_numpy(), rank.to_numpy()))

    known = sizes.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    placed = _with_starts(known, max((r.docs for r in found), default=0), seed)

    def at(turn: Column) -> Column:
        return turn * F.col("source_size") + F.col("start")

    turns = F.filter(F.sequence(F.lit(0), F.lit(limit)), lambda turn: at(turn) < F.col("_words"))
    drawn = placed.withColumn("_turn", F.explode_outer(turns)).withColumn("_at", at(F.col("_turn")))
    # A step without a common divisor visits every block of the source once.
    rank = F.pmod(F.floor(F.col("_at") / block_words) * F.col("_step"), F.greatest("_quota", F.lit(1)))
    copy = F.struct(
        F.least("size", F.col("_words") - F.col("_at")).alias("words"),
        shard("k", F.coalesce(rank, F.lit(0))).alias("shard"), F.xxhash64("doc_id", "_turn", F.lit(seed + 1)).alias("place"),
    )
    return drawn.withColumn("_copy", copy).groupBy("doc_id", "size", "source_size", "target").agg(
        F.collect_list(F.when(F.col("_turn").isNotNull(), F.col("_copy"))).alias("copies")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, repeated as often as it takes
    them, in shard order. Texts stay whole: a cut document counts if at least
    half of it was taken."""
    plan = mix(docs, **options)
    copies = plan.select(F.col("doc_id").alias("_id"), "size", F.explode("copies").alias("_copy"))
    copies = copies.where(2 * F.col("_copy.words") >= F.col("size")).drop("size")
    joined = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")).join(copies, F.col("_row.doc_id") == F.col("_id"))
    ordered = joined.repartitionByRange("_copy.shard", "_copy.place").sortWithinPartitions("_copy.shard", "_copy.place")
    return ordered.select("_row.*")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture takes whose sources weigh 5, 2
    and 1 in turn, and the shards they go to."""
    plan = mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, copy: total + copy["words"])
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.sort_array("copies.shard").alias("shards"))
