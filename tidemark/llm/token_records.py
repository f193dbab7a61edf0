"""Token ids of a corpus in files of length-delimited binary records.

A record holds one document's ids and is framed so that a torn or damaged file
is noticed:

    uint64  length of the body
    uint32  masked CRC-32 of those 8 bytes
    body:   int64 doc_id, uint8 bytes for each id (2 or 4), the ids
    uint32  masked CRC-32 of the body
    0x0A    end of the record

All numbers are little-endian. The mask rotates a checksum right by 15 bits and
adds a constant, so that records which themselves hold framed records keep
useful checksums. Records stand in ascending doc_id order, within a file and
from file to file. Beside them lies an offset index in Parquet: for every
record its file, byte offset and size, its number of ids, and how many ids stand
before it in that file. With it a loader that reads in random order can seek to
any record.

Spark writes the files through its own committer, so a lost executor leaves
neither half nor repeated records, and any store Spark reaches will do. A null
text counts as empty: its record holds only the end id. Repeated rows give
repeated records.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.encoding import tokenizer_file, word_encoder
from tidemark.workspace import new_run_dir

_HEAD = struct.Struct("<QI")
_BODY = struct.Struct("<qB")
_SUM = struct.Struct("<I")
END = b"\n"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int, ids: np.ndarray, width: int) -> bytes:
    """One record. Raises ValueError if an id needs more than ``width`` bytes."""
    if ids.size and int(ids.max()) >> (8 * width):
        raise ValueError(f"id {ids.max()} doesn't fit into {width} bytes")
    body = _BODY.pack(doc_id, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(body))
    return length + _SUM.pack(masked_crc(length)) + body + _SUM.pack(masked_crc(body))


def read_at(data: bytes, offset: int) -> tuple[int, np.ndarray, int]:
    """The doc_id and ids of the record at ``offset``, and where the next one
    starts. Raises ValueError if a checksum fails or the record is cut off."""
    if len(data) < offset + _HEAD.size:
        raise ValueError(f"record at {offset} is cut off")
    length, check = _HEAD.unpack_from(data, offset)
    if masked_crc(data[offset : offset + 8]) != check:
        raise ValueError(f"damaged length at {offset}")
    start = offset + _HEAD.size
    body = data[start : start + length]
    if len(data) < start + length + _SUM.size + 1 or masked_crc(body) != _SUM.unpack_from(data, start + length)[0]:
        raise ValueError(f"damaged record at {offset}")
    doc_id, width = _BODY.unpack_from(body)
    return doc_id, np.frombuffer(body, f"<u{width}", offset=_BODY.size).astype("<u4"), start + length + _SUM.size + 1


def write_records(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_bytes: int = 2) -> None:
    """Encode every text, append ``end_id`` and write records and index below
    ``path``. ``id_bytes``: 2 for up to 65,536 different ids, else 4."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                encoded = encoder.ids(part.column(1).to_pylist())
                yield pa.record_batch([pa.array([
                    frame(d, np.frombuffer(ids + end, "<u4"), id_bytes)
                    for d, ids in zip(part.column(0).to_pylist(), encoded)
                ], pa.binary())], ["record"])

    # Texts are put in order before they are encoded: finding the ranges reads only doc_id.
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "record binary").select(F.col("record").cast("string")).write.text(f"{path}/records", lineSep="\n")
    _scan(docs.sparkSession, path, with_ids=False).drop("ids").write.parquet(f"{path}/index")


def _scan(spark: SparkSession, path: str, with_ids: bool) -> DataFrame:
    """All records with their place; ``start`` counts from the file's start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, offset, start, rows = content.as_py(), 0, 0, []
                while offset < len(data):
                    doc_id, ids, after = read_at(data, offset)
                    rows.append((doc_id, file, offset, after - offset, start, len(ids), ids.tobytes() if with_ids else None))
                    offset, start = after, start + len(ids)
                    if len(rows) == 2000 or offset >= len(data):
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW)], _NAMES)
                        rows = []

    files = spark.read.format("binaryFile").load(f"{path}/records")
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return files.where("length > 0").select(name.alias("file"), "content").mapInArrow(
        run, "doc_id long, file string, offset long, size long, start long, n_tokens long, ids binary"
    )


_NAMES = ["doc_id", "file", "offset", "size", "start", "n_tokens", "ids"]
_ARROW = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def _file_starts(records: DataFrame) -> DataFrame:
    """(file, before): the ids in all earlier files. One row for each file, which
    is small enough to send everywhere."""
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    return records.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", (F.sum("n").over(Window.orderBy(number, "file")) - F.col("n")).alias("before")
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all records; every checksum is tested.
    ids: unsigned 32-bit little-endian integers."""
    before = _file_starts(spark.read.parquet(f"{path}/index"))
    return _scan(spark, path, with_ids=True).join(F.broadcast(before), "file").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids"
    )


def document_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read the files back and return
    where each document's ids start, how many there are and their CRC-32."""
    path = new_run_dir(spark, "token-records")
    write_records(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_records(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
