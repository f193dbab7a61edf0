"""Exact token statistics for every context limit, from one length histogram.

Documents are encoded once and counted by length. All questions about a context
limit L then have exact answers from sums over the longer documents:

* total tokens, and documents longer than L;
* tokens left when every document is cut at L;
* any quantile of document length.

The histogram has a row for each length that occurs, so it stays small however
many documents there are. Null and empty texts have length 0 (plus ``extra``).
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.encoding import tokenizer_file, word_encoder


def length_histogram(docs: DataFrame, tokenizer: str, extra: int = 0) -> DataFrame:
    """(length, n_docs): documents by encoded length. ``extra``: tokens added to
    each document, such as an end mark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                ids = encoder.ids(batch.column(0).slice(i, 1000).to_pylist())
                lengths, counts = np.unique([len(x) // 4 + extra for x in ids], return_counts=True)
                yield pa.record_batch([pa.array(lengths, pa.int64()), pa.array(counts, pa.int64())], ["length", "n"])

    return docs.select("text").mapInArrow(run, "length long, n long").groupBy("length").agg(F.sum("n").alias("n_docs"))


def limit_table(histogram: DataFrame) -> DataFrame:
    """For each occurring length L: n_docs of that length, docs_longer,
    tokens_longer (all their tokens), truncated_tokens (all documents cut at L),
    total_tokens, and share_within (documents of at most L tokens)."""
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("length") * F.col("n_docs")
    total = F.sum(tokens).over(everything)
    docs_longer = F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    tokens_longer = F.coalesce(F.sum(tokens).over(longer), F.lit(0))
    return histogram.select(
        "length", "n_docs", docs_longer.alias("docs_longer"), tokens_longer.alias("tokens_longer"),
        (total - tokens_longer + F.col("length") * docs_longer).alias("truncated_tokens"),
        total.alias("total_tokens"),
        (1 - docs_longer / F.sum("n_docs").over(everything)).alias("share_within"),
    )


def truncated_total(limits: DataFrame, limit: int) -> DataFrame:
    """One row: tokens left when every document is cut at ``limit``, which need
    not be a length that occurs. Null for an empty table."""
    cut = F.sum(F.least("length", F.lit(limit)) * F.col("n_docs"))
    return limits.agg(cut.alias("truncated_tokens"))


def length_quantile(limits: DataFrame, share: float) -> DataFrame:
    """One row: the smallest length that at least ``share`` of documents don't exceed."""
    return limits.where(F.col("share_within") >= share).agg(F.min("length").alias("length"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The limit table of all documents under a byte-level vocabulary."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return limit_table(length_histogram(docs, tokenizer_file("byte_bpe_50k.json")))
