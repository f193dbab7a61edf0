"""Choosing documents that resemble a target distribution, by importance resampling.

Texts are described by hashed runs of one to three words. A document's weight is
the sum, over its runs, of how much more common their buckets are in the target
texts than in the corpus. Adding Gumbel noise to the weights and taking the
highest sums draws documents without replacement in proportion to exp(weight).

The hash of a run is its CRC-32, and no run is ever hashed by itself. The words,
one space before each, are scanned once for running checksums. A CRC is linear over GF(2):
with P and Q the running checksums before and after a run of n bytes,

    crc(run) = Q xor shift(P, n)

where ``shift`` appends n zero bytes: what stood before the run cancels out.

Null and empty texts have no words, weight 0, and are never drawn. Rows that
repeat are weighed and drawn like others. An empty target makes rare runs weigh most.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.wordstream import byte_table, in_parts, word_stream
from tidemark.workspace import stored

#: Words are runs of ASCII letters and digits and of anything beyond ASCII.
_TABLE = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
BUCKETS, LONGEST = 10_000, 3


#: What each byte adds to a checksum when the next byte is shifted in.
_EFFECT = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)


class ZeroBytes:
    """Checksums as if zero bytes followed: a linear map, kept as a table for each
    digit of the number of bytes in base 64 and each byte of the checksum."""

    def __init__(self) -> None:
        one = (np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32)[:, None])).astype(np.uint32)
        self._unit = one
        self._levels = [self._powers(lambda c: (c >> 8) ^ _EFFECT[c & 255])]

    def _powers(self, step) -> np.ndarray:
        tables = [self._unit]
        for _ in range(63):
            tables.append(step(tables[-1]))
        return np.stack(tables)

    @staticmethod
    def _applied(table: np.ndarray, digit: np.ndarray | int, crc: np.ndarray) -> np.ndarray:
        return table[digit, 0, crc & 255] ^ table[digit, 1, crc >> 8 & 255] ^ table[digit, 2, crc >> 16 & 255] ^ table[digit, 3, crc >> 24]

    def after(self, crc: np.ndarray, n: np.ndarray) -> np.ndarray:
        level = 0
        while True:
            crc = self._applied(self._levels[level], n & 63, crc)
            n, level = n >> 6, level + 1
            if not n.any():
                return crc
            if level == len(self._levels):
                last = self._levels[-1]
                self._levels.append(self._powers(lambda c: self._applied(last, 1, self._applied(last, 63, c))))


def run_checksums(texts: pa.Array, zeros: ZeroBytes, longest: int = LONGEST) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the index of the text that holds
    each run, and the CRC-32 of its words joined by single spaces."""
    stream = word_stream(texts, _TABLE)
    n = len(stream.lengths)
    ends = np.cumsum(stream.lengths + 1)
    spaced = np.full(ends[-1] if n else 0, ord(" "), np.uint8)
    inside = np.ones(len(spaced), bool)
    inside[ends - stream.lengths - 1] = False
    spaced[inside] = stream.text
    chunks = pa.BinaryArray.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(spaced)])
    running = np.fromiter(accumulate(chunks.to_pylist(), lambda crc, word: zlib.crc32(word, crc), initial=0), np.uint32, n + 1)
    # A word starts after the space that follows the word before it.
    inverted = ~running[:-1]
    starts = ~((inverted >> 8) ^ _EFFECT[(inverted ^ ord(" ")) & 255])
    for size in range(1, longest + 1):
        first = np.arange(max(n - size + 1, 0))
        first = first[stream.row[first] == stream.row[first + size - 1]]
        length = ends[first + size - 1] - (ends[first] - stream.lengths[first])
        yield stream.row[first], running[first + size] ^ zeros.after(starts[first], length)


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket. Tasks add up their own
    texts, so the shuffle and the result have a fixed size for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zeros, total = ZeroBytes(), np.zeros(buckets, np.int64)
        for batch in in_parts(batches, "text"):
            for _, crc in run_checksums(batch.column(0), zeros):
                total += np.bincount(crc % buckets, minlength=buckets)
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of smoothed shares, rounded down."""
    s, t, k = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([
        math.floor(1000 * math.log((float(b + 1) * (s + k)) / (float(a + 1) * (t + k)))) for a, b in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """The doc_id of every row with n_words, n_features and weight."""
    buckets = len(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zeros = ZeroBytes()
        for batch in in_parts(batches, "text"):
            rows, sizes, weight = batch.num_rows, [], np.zeros(batch.num_rows, np.int64)
            for row, crc in run_checksums(batch.column("text"), zeros):
                sizes.append(np.bincount(row, minlength=rows))
                sums = np.concatenate(([0], np.cumsum(gains[crc % buckets])))
                ends = np.cumsum(sizes[-1])
                weight += sums[ends] - sums[ends - sizes[-1]]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes[0]), pa.array(sum(sizes)), pa.array(weight)],
                                  ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel variable, rounded down, that depends on seed and
    doc_id alone, so that a rerun or a lost task draws the same documents."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0)))).cast("long")


def drawn(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """``scored`` (with n_words, score and doc_id) with rank, counted from 1: the
    highest scores among rows of at least ``min_words``, as many as ``percent`` of
    those rows; null for all others. Ties go to the smaller doc_id.

    Rows are dealt by ranges of score, each range is numbered by itself, and the
    sizes of the ranges before it are added, so no task sees all rows."""
    order = [F.desc("score"), F.asc("doc_id")]
    fit = stored(scored.where(F.col("n_words") >= min_words).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = fit.groupBy("_range").agg(F.count("*").alias("n"))
    every = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sizes = sizes.select("_range", (F.sum("n").over(Window.orderBy("_range")) - F.col("n")).alias("_before"), F.floor(F.sum("n").over(every) * percent / 100).alias("_take"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = fit.join(F.broadcast(sizes), "_range").withColumn("rank", F.when(place <= F.col("_take"), place).cast("long"))
    rest = scored.where(~F.coalesce(F.col("n_words") >= min_words, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*rest.columns).unionAll(rest)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Weigh every row of ``docs`` (doc_id, text) by its likeness to the texts of
    ``target`` and draw ``percent`` of those with enough words. Returns doc_id,
    n_words, n_features, weight, score and rank, null if not drawn."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = weighed(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    return drawn(stored(scored, "weighed"), percent, min_words)


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a twentieth of the documents by their likeness to the benchmark texts."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
