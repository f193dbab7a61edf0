"""Quality rules: text statistics and lines that many documents of a host share.

Lines are normalised (lower case, digits as 0, white space collapsed), hashed
with their host and counted by the distinct texts that hold them, so exact
copies of one document count once. Lines above the limit are boilerplate: a
document is depleted, and rejected, when they make up most of its words.

Everything is column expressions. Texts are read once; the hashed lines travel
without them. A null text has no words and fails the base rules. A null host is
a host of its own. Rows that repeat a doc_id share their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import SPACE, let, word_count, words
from tidemark.workspace import stored

SYMBOLS = "#*$%&|<>"


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words stand in a window of ``width`` words that occurs twice or
    more in the text, its first occurrence included."""

    def covered(places: Column) -> Column:
        # Up to the next repeated window, or a whole window.
        new = F.transform(places, lambda a, i: F.least(F.get(places, i + 1) - a, F.lit(width)))
        return F.aggregate(new, F.lit(0), lambda n, x: n + x)

    def repeats(windows: Column) -> Column:
        def places(ordered: Column) -> Column:
            def again(x: Column, i: Column) -> Column:
                return x["h"].eqNullSafe(F.get(ordered, i - 1)["h"]) | x["h"].eqNullSafe(F.get(ordered, i + 1)["h"])

            return F.sort_array(F.transform(F.filter(ordered, again), lambda x: x["i"]))

        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(let(ordered, places), covered))

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - width)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(width))))

    return let(tokens, lambda w: F.when(F.size(w) > width, let(hashed(w), repeats)).otherwise(F.lit(0))).cast("long")


def text_statistics(docs: DataFrame, host: str = "source") -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, text_hash, lines) of every row; lines: (key, n) for each line
    with a word, key being the hash of host and normalised line."""
    text = F.coalesce(F.col("text"), F.lit(""))
    with_words = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, SPACE, "")) > 0)
    normal = lambda line: F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]", "0"), SPACE, " "))
    found = docs.select(
        "doc_id", F.col(host).alias("host"), words(text).alias("w"), with_words.alias("l"), F.xxhash64(text).alias("text_hash"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
    )
    n, repeated = F.col("n_words"), F.col("n_repeat_words")
    return found.select(
        "doc_id", F.size("w").cast("long").alias("n_words"), F.length(F.array_join("w", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("w")).alias("n_repeat_words"), "text_hash",
        F.transform("l", lambda x: F.struct(F.xxhash64("host", normal(x)).alias("key"), word_count(x).alias("n"))).alias("lines"),
    ).withColumn("base_failed", (n < 50) | (100 * repeated > 50 * n))


def judge(docs: DataFrame, host: str = "source", max_documents: int = 50, min_share_left: float = 0.3) -> DataFrame:
    """The statistics of every row with words_left (after lines found in over
    ``max_documents`` different texts of a host are removed) and kept: false if
    the base rules fail or less than ``min_share_left`` of the words is left."""
    found = stored(text_statistics(docs, host), "text-statistics")
    lines = found.select("doc_id", "text_hash", F.explode("lines").alias("line")).select("doc_id", "text_hash", "line.*")
    common = lines.groupBy("key").agg(F.count_distinct("text_hash").alias("d")).where(F.col("d") > max_documents).select("key")
    removed = lines.join(common, "key", "left_semi").groupBy("doc_id", "text_hash").agg(F.sum("n").alias("_removed"))
    copies = found.groupBy("doc_id", "text_hash").agg(F.count("*").alias("_rows"))
    removed = removed.join(copies, ["doc_id", "text_hash"]).select("doc_id", "text_hash", (F.col("_removed") / F.col("_rows")).cast("long").alias("_removed"))
    left = F.col("n_words") - F.coalesce("_removed", F.lit(0))
    return found.drop("lines").join(removed, ["doc_id", "text_hash"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (left >= min_share_left * F.col("n_words"))).alias("kept"), left.alias("words_left"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document; its host is its source."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
