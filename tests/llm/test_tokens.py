"""Encoding, packing, counts and records against the tokenizer itself."""

import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import ODD, prose, table
from tidemark.llm import packing, token_counts, token_records
from tidemark.llm.encoding import WordEncoder, tokenizer_file

SPECIAL = ["a <|endoftext|> b", "x<|endoftext|>y, z <|endoftext|>", "<|endoftext|>", "a  <|endoftext|>  b\n<|startoftext|> c", "e <|endoftext|> <|endoftext|>"]
TEXTS = [*ODD, *SPECIAL, *(prose(n, n) for n in (3, 40, 900, 6000)), prose(40, 40)]


def plain_ids(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_equals_whole_text(name):
    encoder = WordEncoder(tokenizer_file(name))
    for _ in range(2):
        got = [np.frombuffer(x, np.uint32).tolist() for x in encoder.ids(TEXTS)]
        assert got == plain_ids(name, TEXTS)


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_packing(spark):
    ids = [x + [1] for x in plain_ids("word_bpe_49k.json", TEXTS)]
    rows = packing.pack(table(spark, TEXTS).repartition(3), tokenizer_file("word_bpe_49k.json"), 1, capacity=512).collect()
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == {
        (i + 10, k, s, len(x[s : s + 512]), crc(x[s : s + 512])) for i, x in enumerate(ids) for k, s in enumerate(range(0, len(x), 512))}
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 512
    assert len(sequences) <= -(-sum(map(len, ids)) // 512) + 1
    assert packing.pack(table(spark, TEXTS).limit(0), tokenizer_file("word_bpe_49k.json"), 1).count() == 0


def test_best_fit_takes_the_fullest_bin():
    bins, offsets, fills = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert fills.tolist() == [10, 10] and bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]


def test_counts(spark):
    lengths = [len(x) for x in plain_ids("byte_bpe_50k.json", TEXTS)]
    limits = token_counts.limit_table(token_counts.length_histogram(table(spark, TEXTS), tokenizer_file("byte_bpe_50k.json")))
    for r in limits.collect():
        assert r.n_docs == lengths.count(r.length) and r.total_tokens == sum(lengths)
        assert r.docs_longer == sum(x > r.length for x in lengths)
        assert r.truncated_tokens == sum(min(x, r.length) for x in lengths)
    assert token_counts.truncated_total(limits, 100).first()[0] == sum(min(x, 100) for x in lengths)
    assert token_counts.length_quantile(limits, 0.5).first()[0] == sorted(lengths)[(len(lengths) - 1) // 2]


def test_records_round_trip(spark, tmp_path):
    path, ids = str(tmp_path / "records"), [x + [2] for x in plain_ids("byte_bpe_50k.json", TEXTS)]
    token_records.write_records(table(spark, TEXTS).repartition(4), path, tokenizer_file("byte_bpe_50k.json"), 2)
    rows = sorted(token_records.read_records(spark, path).collect())
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == [
        (i + 10, sum(map(len, ids[:i])), x) for i, x in enumerate(ids)]
    for r in spark.read.parquet(f"{path}/index").collect():
        data = (tmp_path / "records/records" / r.file).read_bytes()
        doc_id, found, after = token_records.read_at(data, r.offset)
        assert (doc_id, found.tolist(), after - r.offset) == (r.doc_id, ids[r.doc_id - 10], r["size"])
    # Deliberately corrupted for the test.
    with pytest.raises(ValueError):
        token_records.read_at(data[: r.offset + 14] + b"?" + data[r.offset + 15 :], r.offset)
    with pytest.raises(ValueError):
        token_records.read_at(data[:-3], r.offset if after == len(data) else 0) and token_records.read_at(data[:5], 0)


def test_ids_too_large_for_their_width_are_refused():
    assert token_records.read_at(token_records.frame(3, np.array([65_535], np.uint32), 2) + token_records.END, 0)[1].tolist() == [65_535]
    with pytest.raises(ValueError):
        token_records.frame(3, np.array([1, 65_536], np.uint32), 2)
