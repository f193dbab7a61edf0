"""Texts made up for the tests of the corpus operators, odd ones included."""

import numpy as np

VOCABULARY = [a + b for a in "ba ke li mo nu pra sto tri ve zu".split() for b in "ra ne lis mon tur gel pa si do ka".split()]


def prose(words: int, seed: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, words))


ODD = [None, "", " \t\n", "x", "a  b   c \n d\n\n e\t f ", "a \nb", "\x1c x\x0by\x0c", "é é ́x Ünï", "it's 'll 12 3,4.", "<|endoftext|> y", "w" * 30_000]


def table(spark, texts, **more):
    """documents rows with ids from 10 and one column too many."""
    rows = [(i + 10, t, "en", more.get("sources", ["s"] * len(texts))[i], len(t or ""), "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string")
