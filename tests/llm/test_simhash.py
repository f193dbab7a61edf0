"""Fingerprints and components against a brute-force version."""

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tidemark.llm import simhash

WORDS = "the quick brown fox jumps over a lazy dog while seven grey cats sleep near old barn doors".split()


def made_up_texts():
    """Texts invented for the test: copies, near copies, odd and empty rows."""
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(WORDS, 300)) for _ in range(6)]
    near = [text.rsplit(" ", n)[0] for text in base for n in (1, 2, 3, 5)]
    return [*base, *near, base[0], base[0].upper(), None, "", " \t\n", "one", "one two", "Ä Ö\x0bÜ ß", "é" * 20_000]


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_matches_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i + 10, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_components(docs).collect()}
    codes = [by_hand(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, x in enumerate(codes):
            component[i] = min(component[j] for j, y in enumerate(codes) if (x ^ y).bit_count() <= 2)
    assert got == {i + 10: (f"{x:016x}", component[i] + 10) for i, x in enumerate(codes)}
    assert len(set(component)) < len(set(codes))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c + 10 for c in component}


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_tree_finds_all_groups(radius):
    rng = np.random.default_rng(radius)
    flips = rng.integers(0, 64, (400, 3), dtype=np.uint64)
    codes = np.unique(rng.choice(rng.integers(0, 2**63, 9, dtype=np.uint64), 400) ^ (np.uint64(1) << flips).sum(axis=1, dtype=np.uint64))
    first = simhash.bk_tree_groups(codes, radius)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= radius
    label = np.arange(len(codes))
    for _ in codes:
        label = np.where(near, label[None, :], len(codes)).min(axis=1)
    assert (first == label).all()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.simhash_components(docs).count() == 0
