"""Collocations: word sequences that stand together more often than chance.

Texts are cut into pieces at punctuation and pieces into words. A phrase of 2 to 5
words that occurs often enough is cut into two parts at each place; its score is a
thousand times its count, times all words, over the product of both parts' counts,
at the place where that is lowest. Phrases that never stand outside one longer
phrase are left out. All of it happens for each language by itself.

Counting goes from short to long: every part of a frequent phrase is frequent, so
runs of three and more words are only counted where each pair of neighbours may be.
A bitmap of fixed size tells that. Its false alarms cost time, but
never change a count.

Counts are then kept as two streams, sorted by the beginnings and by the ends of the
phrases. Merging each with the counts in the same order gives a phrase the counts of
its first parts and of its last parts, and tells the longer phrases on either side.
Both are sort-merge joins; no hash table of counts is built.

Null texts hold no words; a null language is ``und``. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.wordstream import WordStream, byte_table, in_parts, word_stream
from tidemark.workspace import stored

LONGEST = 5
UNKNOWN = "und"
#: Bits of the map of frequent word pairs: 16 MB wherever it is sent.
MAP_BITS = 1 << 27
_TABLE = byte_table(b" \t", b".,;:!?\n\v\f\r")
_COUNTS = "lang string, size int, phrase string, n long"


def _pair_bits(langs: np.ndarray, first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    """The place in the map of pairs given by the hashes of language and words."""
    with np.errstate(over="ignore"):
        mixed = (langs * np.uint64(3) + first) * np.uint64(0x9E3779B97F4A7C15) + second
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(20)) % np.uint64(bits)


def _hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def pair_map(pairs: DataFrame, bits: int = MAP_BITS) -> np.ndarray:
    """A map with the bit of each pair (lang, phrase) set, put together by Spark
    from 64-bit slots, so that the driver gets at most ``bits / 64`` rows."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = pc.split_pattern(batch.column(1), " ")
            at = _pair_bits(_hashes(batch.column(0)), _hashes(pc.list_element(parts, 0)), _hashes(pc.list_element(parts, 1)), bits)
            masks = np.uint64(1) << (at & np.uint64(63))
            yield pa.record_batch([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(masks.view(np.int64))], ["slot", "mask"])

    slots = pairs.select("lang", "phrase").mapInArrow(places, "slot long, mask long").groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    found = np.zeros(bits // 64, np.int64)
    found[slots["slot"].to_numpy()] = slots["mask"].to_numpy()
    return found.view(np.uint64)


class _Runs:
    """Runs of words within pieces, numbered so that equal runs of one language
    have one number."""

    def __init__(self, stream: WordStream, langs: pa.Array):
        self.langs, self.words = langs.dictionary_encode(), stream.array().dictionary_encode()
        self.lang = self.langs.indices.to_numpy()[stream.row].astype(np.int64)
        self.word = self.words.indices.to_numpy().astype(np.int64)
        self.piece, self.span = stream.piece, len(self.words.dictionary) + 1
        self.at = np.arange(len(self.word))
        self.key = self.lang * self.span + self.word

    def counted(self, size: int) -> pa.RecordBatch:
        """(lang, size, phrase, n) of the current runs, of ``size`` words each."""
        _, first, number, n = np.unique(self.key, return_index=True, return_inverse=True, return_counts=True)
        self.key, start = number, self.at[first]
        words = [self.words.dictionary.take(pa.array(self.word[start + k])) for k in range(size)]
        phrase = pc.binary_join_element_wise(*words, " ") if size > 1 else words[0]
        lang = self.langs.dictionary.take(pa.array(self.lang[start]))
        return pa.record_batch([lang, pa.array(np.full(len(n), size, np.int32)), phrase, pa.array(n)], ["lang", "size", "phrase", "n"])

    def lengthen(self, size: int, linked: np.ndarray | None) -> None:
        """Go on from runs of ``size`` words to those with one word more, in the same
        piece, whose last two words are ``linked``."""
        last = self.at + size
        fits = last < len(self.word)
        fits[fits] = self.piece[self.at[fits]] == self.piece[last[fits]]
        if linked is not None:
            fits[fits] = linked[last[fits] - 1]
        self.at = self.at[fits]
        self.key = self.key[fits] * self.span + self.word[self.at + size]

    def linked(self, pairs: np.ndarray) -> np.ndarray:
        """Whether the map holds each word with the one after it."""
        langs, words = _hashes(self.langs.dictionary), _hashes(self.words.dictionary)
        at = _pair_bits(langs[self.lang[:-1]], words[self.word[:-1]], words[self.word[1:]], len(pairs) * 64)
        return np.append(pairs[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1), 0).astype(bool)


def count_phrases(docs: DataFrame, sizes: range, pairs: np.ndarray | None = None) -> DataFrame:
    """(lang, size, phrase, n): all runs of so many words. With a map of ``pairs``,
    only runs whose neighbours are all in it."""
    shared = None if pairs is None else docs.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "text", 2 << 20):
            stream = word_stream(batch.column("text"), _TABLE)
            if not len(stream.row):
                continue
            runs = _Runs(stream, batch.column("lang"))
            linked = None if shared is None else runs.linked(shared.value)
            for size in range(1, sizes.stop):
                if size in sizes:
                    counts = runs.counted(size)
                    yield from (counts.slice(i, 50_000) for i in range(0, counts.num_rows, 50_000))
                if size + 1 < sizes.stop:
                    runs.lengthen(size, linked)

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    return texts.mapInArrow(run, _COUNTS).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int, map_bits: int = MAP_BITS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``LONGEST`` words that occur ``least`` times or more,
    (lang, size, phrase, n), and the number of words of each language, (lang, words)."""
    short = count_phrases(docs, range(1, 3)).withColumn("frequent", F.col("n") >= least)
    rare = F.when(~F.col("frequent") & (F.col("size") == 1), F.col("n"))
    # Rare phrases are only needed for the number of words.
    kept = F.when(F.col("frequent"), F.col("phrase"))
    short = short.where("frequent or size = 1").groupBy("lang", "size", kept.alias("phrase")).agg(F.sum(F.coalesce(rare, "n")).alias("n"))
    short = stored(short, "short-phrases")
    words = short.where("size = 1").groupBy("lang").agg(F.sum("n").alias("words"))
    short = short.where("phrase is not null")
    long = count_phrases(docs, range(3, LONGEST + 1), pair_map(short.where("size = 2"), map_bits)).where(F.col("n") >= least)
    return stored(short.unionByName(long), "frequent-phrases"), words


def _score(n: Column, words: Column, left: Column, right: Column) -> Column:
    """floor(1000 n words / (left right)) in whole numbers of up to 38 digits."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", 1000 * (wide(n) * wide(words)), wide(left) * wide(right))


def _part(words: Column) -> Column:
    """The first words of the phrase, or for a negative number its last ones."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, map_bits: int = MAP_BITS) -> DataFrame:
    """The ``top`` phrases of each language by score, then count, then phrase: lang,
    rank, phrase, a (its count), l and r (counts of its parts), n (words of the
    language) and score. Of places with equal scores, the first counts."""
    counts, words = frequent_phrases(docs, least, map_bits)
    some = counts.where("size > 1")
    at = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cut = some.select("lang", "phrase", "size", "n", at.alias("k"))
    first = _part(F.col("k"))
    rest = _part(F.col("k") - F.col("size"))
    # By beginnings and by ends, each merged with the counts in the same order.
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")).hint("merge")
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")).hint("merge")
    parts = cut.withColumn("first", first).join(firsts, ["lang", "first"]).withColumn("rest", rest).join(rests, ["lang", "rest"])
    scored = parts.join(F.broadcast(words), "lang").withColumn("score", _score(F.col("n"), F.col("words"), F.col("l"), F.col("r")))
    lowest = scored.groupBy("lang", "phrase", F.col("n").alias("a"), F.col("words").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = some.where("size > 2")
    ends = F.explode(F.array(_part(F.col("size") - 1), _part(1 - F.col("size"))))
    extended = longer.select("lang", ends.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("extended")).hint("merge")
    free = lowest.join(extended, ["lang", "phrase"], "left").where("extended is null or extended < a")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return free.withColumn("rank", place.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of all documents, for each language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
