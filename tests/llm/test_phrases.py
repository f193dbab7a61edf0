"""Collocations against a plain version that counts every phrase."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import ODD, prose
from tidemark.llm import phrases


def by_hand(rows, least, top):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts.update((lang, *w[i : i + n]) for n in range(1, 6) for i in range(len(w) - n + 1))
    candidates = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    covered = {
        (p[0], *p[i:j]) for p, a in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
        if j - i < len(p) - 1 and 100 * a >= 100 * candidates[(p[0], *p[i:j])]
    }
    found = {}
    for (lang, *p), a in candidates.items():
        if (lang, *p) not in covered:
            cuts = [(counts[(lang, *p[:k])], counts[(lang, *p[k:])]) for k in range(1, len(p))]
            l, r = min(cuts, key=lambda c: 1000 * a * words[lang] // (c[0] * c[1]))
            found.setdefault(lang, []).append((" ".join(p), a, l, r, words[lang], 1000 * a * words[lang] // (l * r)))
    best = {lang: sorted(x, key=lambda r: (-r[5], -r[1], r[0].encode()))[:top] for lang, x in found.items()}
    return [(lang, i, *r) for lang in sorted(best) for i, r in enumerate(best[lang], 1)]


def texts():
    fixed = ["New York City", "as far as we know", "à la carte", "to to to to to", "and so on, and so", "x\ty  z"]
    rng = np.random.default_rng(5)
    mixed = lambda i: " ".join(rng.choice([*fixed, "a", "b", "to", "à", "so. Far", prose(1, i % 7)], 40))
    return [(["en", "de", None, "und"][i % 4], mixed(i)) for i in range(60)] + [("en", t) for t in ODD] + [("de", None)] + [("fr", "only once here")]


@pytest.mark.parametrize("least, top, map_bits", [(5, 2000, phrases.MAP_BITS), (9, 7, phrases.MAP_BITS), (4, 30, 64)])
def test_phrases_equal_the_plain_version(spark, least, top, map_bits):
    rows = texts()
    docs = spark.createDataFrame([(i, lang, t, 1, 2) for i, (lang, t) in enumerate(rows)], "doc_id long, lang string, text string, n int, phrase int")
    got = sorted(tuple(r) for r in phrases.collocations(docs.repartition(5), least, top, map_bits).collect())
    assert got == by_hand(rows, least, top) and len(got) > 15


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 2**54 + 1, 2**57 + 7, 2**54 + 3, 2**54 + 9
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long").select(phrases._score(*map(phrases.F.col, "anlr")).alias("s"))
    assert row.first().s == 1000 * a * n // (l * r)


def test_empty_table_and_texts_without_words(spark):
    docs = spark.createDataFrame([("en", None), ("en", " \t"), (None, ".")], "lang string, text string")
    assert phrases.collocations(docs).count() == 0 and phrases.collocations(docs.where("false")).count() == 0
