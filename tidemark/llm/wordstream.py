"""Words of many texts at once, as NumPy arrays, for tasks that work on word numbers.

A 256-byte table says what each byte of the UTF-8 text becomes: a byte of a word,
``GAP`` between words, or ``BREAK``, which also ends a piece of text. As only ASCII
bytes separate words, no character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GAP, BREAK = b" \n"


def byte_table(gaps: bytes, breaks: bytes = b"") -> bytes:
    """Lower-cases A-Z and maps the given bytes to ``GAP`` and ``BREAK``."""
    table = bytearray(bytes(range(256)).lower())
    for value, members in ((GAP, gaps), (BREAK, breaks)):
        for b in members:
            table[b] = value
    return bytes(table)


@dataclass
class WordStream:
    text: np.ndarray  #: bytes of all words, with nothing between them
    lengths: np.ndarray  #: bytes of each word
    row: np.ndarray  #: index of the text that holds each word
    piece: np.ndarray  #: number of the piece that holds each word

    def array(self) -> pa.Array:
        """The words as an Arrow array of text."""
        offsets = np.concatenate(([0], np.cumsum(self.lengths))).astype(np.int32)
        return pa.StringArray.from_buffers(len(self.lengths), pa.py_buffer(offsets), pa.py_buffer(self.text))


def word_stream(texts: pa.Array, table: bytes) -> WordStream:
    """All words of ``texts``, an array of strings whose nulls hold no word."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]
    data, offsets = np.frombuffer(bytes(data).translate(table), np.uint8), offsets - offsets[0]
    inside = (data != GAP) & (data != BREAK)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    starts = np.flatnonzero(first)
    row = np.searchsorted(offsets, starts, "right") - 1
    piece = np.searchsorted(np.flatnonzero(data == BREAK), starts) + row
    return WordStream(data[inside], np.flatnonzero(last) + 1 - starts, row, piece)


def in_parts(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 24 << 20) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that the texts of each hold at most ``max_bytes``; a
    longer text stands alone."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end
