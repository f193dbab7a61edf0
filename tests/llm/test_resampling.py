"""Importance resampling against a plain version that hashes every run itself."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.texts import ODD, prose, table
from tidemark.llm import resampling


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def by_hand(texts, target, percent):
    bucket = lambda run: zlib.crc32(run.encode()) % 10_000
    found = {i + 10: runs(t) for i, t in enumerate(texts)}
    s = Counter(bucket(r) for _, rs in found.values() for r in rs)
    t = Counter(bucket(r) for x in target for r in runs(x)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000))))
    rows = {}
    for i, (n, rs) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(r)) for r in rs)
        rows[i] = [n, len(rs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i, r in rows.items() if r[0] >= 20), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(fit[: percent * len(fit) // 100], 1):
        rows[i][4] = rank
    return rows


TEXTS = [*ODD, *(prose(5 + 3 * i, i) for i in range(40)), *[prose(30, 7)] * 3, "İ ſ K AbC-dEf_g9", ("x" * 5_000 + " ") * 3]


def test_weights_and_draw_equal_the_plain_version(spark):
    target = [prose(60, 3), "été 12", None]
    got = resampling.resample(table(spark, TEXTS), table(spark, target), percent=30).collect()
    want = by_hand(TEXTS, target, 30)
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in got} == want and len(got) == len(want)
    assert sum(r["rank"] is not None for r in got) > 5


def test_checksums_of_long_runs_cancel_what_stood_before():
    texts = pa.array(["a" * 300_000 + " b", "c", "", None, "d e f g"])
    found = [x for _, crc in resampling.run_checksums(texts, resampling.ZeroBytes()) for x in crc.tolist()]
    assert Counter(found) == Counter(zlib.crc32(r.encode()) for t in texts.to_pylist() for r in runs(t)[1])


def test_target_like_documents_come_first(spark):
    legal = "the party of the first part shall indemnify the party of the second part against all claims and losses and costs"
    texts = [prose(40, i) for i in range(90)] + [f"{legal} {prose(3, i)}" for i in range(10)]
    rows = resampling.resample(table(spark, texts), table(spark, [legal] * 5), percent=10).where("rank is not null").collect()
    assert {r.doc_id for r in rows} == set(range(100, 110))


def test_empty_tables_and_null_ids(spark):
    empty = table(spark, ["a"]).where("false")
    assert resampling.resample(empty, empty).count() == 0
    rows = resampling.resample(spark.sql("select cast(null as bigint) doc_id, 'a b' text, 1 score, 2 weight"), empty).collect()
    assert [(r.doc_id, r.n_features, r["rank"]) for r in rows] == [(None, 3, None)]


def test_parts_hold_every_row_once():
    from tidemark.llm.wordstream import in_parts

    batch = pa.record_batch([pa.array(["a" * n for n in (5, 0, 30, 4, 4, 4)] + [None])], ["text"])
    parts = [p.column(0).to_pylist() for p in in_parts([batch], "text", 10)]
    assert sum(parts, []) == batch.column(0).to_pylist() and max(len(p) for p in parts) > 1
    assert np.all([sum(len(t or "") for t in p) <= 10 or len(p) == 1 for p in parts])
