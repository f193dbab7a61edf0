"""Near-duplicate embeddings by randomised-rotation binary codes.

After a random rotation a unit vector is kept as the signs of its components
and one correction factor, its inner product with its own code. Code times
other vector over that factor is an unbiased estimate of their cosine, with a
known spread (Gao and Long, "RaBitQ"). Only pairs whose confidence bound reaches
the threshold are worked out exactly, in double precision.

To meet at all, two vectors must share a cell: the signs of a few components
under further rotations. The number of cells grows with the largest label, and
the number of tries so that a pair right at the threshold shares a cell with
probability ``RECALL``, at any size. A pair that shares several cells counts in
the first one. Equal vectors are merged beforehand and counted by number, and a
cell of more than ``BLOCK`` different vectors is split into pairs of blocks, so
no group of copies or near copies lands in one task. Each cell reports sums and
one link per vector, not its pairs.

Vectors link only if their labels are equal and not null. Null vectors and those
that are zero or hold nulls or non-finite components link with nothing, nor do
vectors of different length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.runs import shared_runs
from tidemark.operators.components import component_labels
from tidemark.workspace import stored

RECALL = 0.9999
BLOCK = 4_000
#: Spreads of the estimate that still count as possible: misses 1 pair in 30,000.
CONFIDENCE = 4.0


@lru_cache(maxsize=64)
def rotation(size: int, which: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng([size, which]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def cells(unit: np.ndarray, bits: int, tries: int) -> np.ndarray:
    """(rows, tries): the cell of each unit vector in each try."""
    size = unit.shape[1]
    rotations = -(-bits * tries // size)
    signs = np.hstack([unit @ rotation(size, 1 + k).T > 0 for k in range(rotations)])[:, : bits * tries]
    return signs.reshape(len(unit), tries, bits) @ (1 << np.arange(bits, dtype=np.int64))


def links(vectors: np.ndarray, threshold: float, rows: slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) with cosine of at least ``threshold``, i out of ``rows``."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    size = vectors.shape[1]
    turned = unit @ rotation(size, 0).T
    codes = np.where(turned > 0, 1.0, -1.0) / math.sqrt(size)
    factor = (codes * turned).sum(axis=1)
    spread = np.sqrt(np.maximum(1 - factor**2, 0) / max(size - 1, 1)) / factor
    reach = (threshold - CONFIDENCE * spread) * factor
    for s in range(rows.start, rows.stop, 500):
        part = slice(s, min(s + 500, rows.stop))
        i, j = np.nonzero(codes[part] @ turned.T >= reach[part, None])
        i += s
        exact = np.concatenate([np.einsum("ij,ij->i", unit[i[k : k + 100_000]], unit[j[k : k + 100_000]]) for k in range(0, len(i), 100_000)] or [np.zeros(0)])
        near = (exact >= threshold) & (i != j)
        yield i[near], j[near]


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id) of every row of (vec_id, embedding, label)."""
    usable = F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding").cast("array<double>")).alias("embedding"), F.xxhash64("label").alias("label"))
    usable_rows = rows.where("embedding is not null")
    distinct = stored(usable_rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("n")), "vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    bits = max(1, round(math.log2(largest / 8))) if largest > 16 else 1
    met = (1 - math.acos(threshold) / math.pi) ** bits
    tries = math.ceil(math.log(1 - RECALL) / math.log(1 - met))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(2).to_pylist()
            lengths = np.array([len(v) for v in values])
            for size in np.unique(lengths):
                of_size = np.flatnonzero(lengths == size)
                x = np.array([values[i] for i in of_size])
                cell = cells(x / np.linalg.norm(x, axis=1, keepdims=True), bits, tries)
                part = batch.take(pa.array(of_size))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell.tolist(), pa.list_(pa.int64()))], ["node", "n", "embedding", "label", "cells"])

    coded = distinct.select("node", "n", "embedding", "label").mapInArrow(dealt, "node long, n long, embedding array<double>, label long, cells array<long>")
    coded = stored(coded, "vector-cells").select("*", F.posexplode("cells").alias("try", "cell"), F.size("embedding").alias("size"))
    key = ["label", "size", "try", "cell"]
    large = coded.groupBy(*key).count().where(F.col("count") > BLOCK).select(*key, F.ceil(F.col("count") / BLOCK).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1)).cast("int")
    coded = coded.join(large, key, "left").withColumn("block", F.pmod(F.hash("node"), blocks))
    coded = coded.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    coded = coded.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        x, met_in = np.stack(rows["embedding"].to_numpy()), np.stack(rows["cells"].to_numpy())
        node, n, block = (rows[c].to_numpy() for c in ("node", "n", "block"))
        this, count, to = int(rows["try"].iloc[0]), np.zeros(len(rows), np.int64), node.copy()
        apart = rows["low"].iloc[0] != rows["high"].iloc[0]
        for i, j in links(x, threshold, slice(0, len(rows))):
            new = ~(met_in[i, :this] == met_in[j, :this]).any(axis=1)
            if apart:
                new &= block[i] != block[j]
            np.add.at(count, i[new], n[j[new]])
            np.minimum.at(to, i, node[j])
        some = (count > 0) | (to != node)
        return pd.DataFrame({"node": node[some], "links": count[some], "to": to[some]})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(linked, shared_runs(frames, [*key, "low", "high"]))

    order = [*key, "low", "high"]
    found = stored(coded.select("node", "n", "embedding", "cells", "block", *order).repartition(*order).sortWithinPartitions(*order)
                   .mapInPandas(run, "node long, links long, to long"), "vector-links")
    counts = found.groupBy(F.col("node").alias("_n")).agg(F.sum("links").alias("links"))
    labels = component_labels(found, "node", "to").withColumnRenamed("node", "_c")
    groups = distinct.join(counts, F.col("node") == F.col("_n"), "left").join(labels, F.col("node") == F.col("_c"), "left").select(
        "label", "embedding", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return rows.join(groups, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding at cosine 0.98, and whether it
    stays: the smallest vec_id of its component does."""
    found = near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
