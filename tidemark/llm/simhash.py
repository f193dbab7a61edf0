"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has a bit for each position that is set in over half
the XXH64 hashes of its word shingles. Documents are linked when their
fingerprints differ in at most ``max_distance`` bits.

Equal fingerprints are merged first, so a group of copies of any size counts
once. The distinct fingerprints are then dealt to shards such that all pairs
within the radius meet in one: cut into ``max_distance + 2`` blocks of bits,
such a pair agrees on two blocks at least, so there is a shard for each value
of each two blocks. Inside a shard a BK-tree files each fingerprint under its
integer Hamming distance to the parent, and a search follows only the edges
within the radius. A shard reports one link per member, not all its pairs.

Documents without words (null, empty or blank texts) have the fingerprint zero
and are linked like any others. Rows that repeat a doc_id share one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.runs import shared_runs
from tidemark.operators.components import component_labels
from tidemark.workspace import stored

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text. A-Z are lower-cased; words are what stands
    between ASCII white space; fewer words than a shingle hash as a whole."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 100_000):
        part = hashes[start : start + 100_000]
        # Sums of at most 255 bits fit in a byte, which adds up fastest.
        part = np.concatenate([part, np.zeros(-len(part) % 255, "<u8")])
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 255, 8), axis=2, bitorder="little")
        ones += bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def bk_tree_groups(codes: np.ndarray, radius: int) -> np.ndarray:
    """For each of these distinct codes the index of its group's first member;
    groups are what links within ``radius`` bits connect."""
    parent = np.arange(len(codes))

    def roots(at: np.ndarray) -> np.ndarray:
        found = parent[at]
        while (parent[found] != found).any():
            found = parent[found]
        parent[at] = found
        return found

    # Each entry: the codes of a subtree, and the codes whose search reaches it.
    open_edges = [(parent.copy(), parent.copy())]
    while open_edges:
        tree, asking = open_edges.pop()
        node, below = tree[0], tree[1:]
        distance = np.bitwise_count(codes[asking] ^ codes[node]).astype(np.int64)
        linked = asking[distance <= radius]
        if len(linked) > 1 or len(linked) == 1 and linked[0] != node:
            found = np.unique(roots(np.append(linked, node)))
            parent[found] = found[0]
        edge = np.bitwise_count(codes[below] ^ codes[node])
        for d in np.unique(edge):
            reach = asking[np.abs(distance - int(d)) <= radius]
            if len(reach):
                open_edges.append((below[edge == d], reach))
    return roots(np.arange(len(codes)))


def near_links(codes: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) between the nodes of (node, fingerprint) rows with distinct
    fingerprints. They connect exactly what all pairs within the distance would."""
    parts = max_distance + 2
    edges = [BITS * i // parts for i in range(parts + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    both = np.array([x | y for x, y in combinations(masks, 2)], np.uint64).view(np.int64)
    dealt = codes.select(
        "node", "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(int(m))) for m in both))).alias("which", "shared"),
    )

    def groups(rows: pd.DataFrame) -> pd.DataFrame:
        first = bk_tree_groups(rows["fingerprint"].to_numpy().view(np.uint64), max_distance)
        nodes = rows["node"].to_numpy()
        return pd.DataFrame({"a": nodes, "b": nodes[first]})[nodes != nodes[first]]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(groups, shared_runs(frames, ["which", "shared"]))

    return (
        dealt.repartition("which", "shared").sortWithinPartitions("which", "shared")
        .mapInPandas(run, "a long, b long")
    )


def simhash_components(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint as 16 lowercase hex digits, component_id) of every
    row; component_id is the smallest doc_id that links lead to."""
    found = stored(fingerprints(docs, shingle), "fingerprints")
    groups = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-groups")
    labels = component_labels(near_links(groups, max_distance))
    groups = groups.join(labels, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return found.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs``, unchanged, whose doc_id is the smallest of its component."""
    kept = simhash_components(docs, shingle, max_distance).where("doc_id = component_id")
    return docs.join(kept.select(F.col("doc_id").alias("_kept")).distinct(), F.col("doc_id") == F.col("_kept"), "left_semi")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: three-word
    shingles, links at two or fewer differing bits."""
    return simhash_components(spark.read.parquet(f"{data_dir}/documents.parquet"), 3, 2)
