"""Packing documents into training sequences by hierarchical best fit.

Each task packs the documents it reads, longest first, each into the fullest
sequence that still has room. Sequences that are nearly full are done. The
underfull ones become items themselves: they are merged into fewer, larger
groups and packed again, until one group is left or a round saves nothing. Only
(sequence, fill) rows travel between rounds, at most ``GROUP`` to a task, so no
task ever holds the corpus.

A document is its ids and an end mark; only those longer than a sequence are
cut, into pieces of full length and a rest. Null and empty texts are one end
mark. Repeated rows are packed one by one, and an empty table gives no rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.encoding import tokenizer_file, word_encoder
from tidemark.workspace import stored

GROUP = 200_000
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, bin long, offset long, fill long"


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For items of 1 to ``capacity``: the bin of each, its offset there, and
    the fill of each bin."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    fills: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a bin has room r
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = chosen, fills[chosen]
        fills[chosen] += size
        if room > size:
            by_room.setdefault(room - size, []).append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets, np.array(fills, np.int64)


def _packed_locally(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        next_bin = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.ids(part.column(1).to_pylist())):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(cut) // 4, zlib.crc32(cut)))
            if rows:
                columns = list(zip(*rows))
                bins, offsets, fills = best_fit(np.array(columns[3], np.int64), capacity)
                columns += [bins + next_bin, offsets, fills[bins]]
                next_bin += len(fills)
                kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 6]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], [x.split()[0] for x in _PIECES.split(", ")]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECES)


def _merged(bins: DataFrame, capacity: int, groups: int, salt: int) -> DataFrame:
    """Underfull bins packed as items: (bin, into, shift, fill), fill being that
    of the new bin, which keeps the name of the first one in it."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bin", ignore_index=True)
        new, shift, fills = best_fit(rows["fill"].to_numpy(), capacity)
        names = np.zeros(len(fills), np.int64)
        names[new[shift == 0]] = rows["bin"].to_numpy()[shift == 0]
        return pd.DataFrame({"bin": rows["bin"], "into": names[new], "shift": shift, "fill": fills[new]})

    group = F.pmod(F.xxhash64("bin", F.lit(salt)), F.lit(groups))
    return bins.groupBy(group.alias("g")).applyInPandas(run, "bin long, into long, shift long, fill long")


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, slack: int = 4) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset): where each
    piece of each document goes. Sequences with at most ``slack`` free places
    count as full."""
    pieces = stored(_packed_locally(docs, tokenizer, end_id, capacity), "packed-pieces")
    underfull = F.col("fill") < capacity - slack
    items = pieces.where((F.col("offset") == 0) & underfull).select("bin", "fill")
    placed = None
    count, salt = items.count(), 0
    while count > 1:
        groups = math.ceil(count / GROUP)
        moved = stored(_merged(items, capacity, groups, salt), "packed-bins")
        step = moved.select(F.col("bin").alias("into"), F.col("into").alias("_next"), F.col("shift").alias("_more"))
        placed = moved.select("bin", "into", "shift") if placed is None else stored(
            placed.join(step, "into", "left").select(
                "bin", F.coalesce("_next", "into").alias("into"), (F.col("shift") + F.coalesce("_more", F.lit(0))).alias("shift")
            ), "packed-places")
        items = moved.where((F.col("shift") == 0) & underfull).select("bin", "fill")
        left, before, salt = items.count(), count, salt + 1
        count = 0 if groups == 1 or left > 0.99 * before else left
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    if placed is None:
        return pieces.select(*columns, F.col("bin").alias("sequence_id"), "offset")
    return pieces.join(placed, "bin", "left").select(
        *columns, F.coalesce("into", "bin").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")
    )


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)
