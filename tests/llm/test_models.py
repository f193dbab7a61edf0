"""Toxicity on held-out texts, embeddings and passages against brute force."""

import numpy as np

from tests.llm.texts import ODD, prose, table
from tidemark.llm import embeddings, toxicity


def test_toxicity_learns_and_tolerates_inserted_characters(spark):
    # "grumblefrotz" and "snarkwaddle" stand for insults in these made-up texts.
    insults = ["grumblefrotz", "snarkwaddle"]
    texts = [prose(40, i) + (f" {insults[i % 2]} {insults[i % 2]}" if i % 4 < 2 else "") for i in range(200)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i + 10, int(i % 4 < 2)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    asked = [prose(80, 999), prose(30, 998) + " grum.blefrotz", prose(30, 997) + " s n a r k w a d d l e", *ODD]
    scores = {r.doc_id: r.score for r in toxicity.score(table(spark, asked), model).collect()}
    assert scores[10] < 0.3 and scores[11] > 0.3 and scores[12] > 0.3
    assert all(0 <= s < 0.3 for i, s in scores.items() if i > 12)
    assert toxicity.train(docs, labels.where("toxic = 0")) is None
    assert toxicity.score(docs, None).agg({"score": "max"}).first()[0] == 0


def test_kernel_equals_word_by_word():
    marks = ["idiot", "trash", "worthless"]
    words = ["idiot", "id.iot", "idiots", "trasch", "less", "", "xy", "worth-less-ness", "ththth"]
    want = np.array([[toxicity.similarity(w, m) for m in marks] for w in words])
    assert np.allclose(toxicity.LandmarkKernel(marks)(words), np.where(want >= toxicity.FLOOR, want, 0), atol=1e-6)


def test_embeddings(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 30)
    rng = np.random.default_rng(0)
    centre = np.repeat(rng.standard_normal((5, 32)), 40, axis=0)
    x = np.float32(centre + rng.standard_normal(centre.shape) * rng.choice([0.02, 0.1, 0.14], (200, 1)))
    x[7] = x[3]
    label = [i % 2 if i % 50 else None for i in range(200)]
    odd = [None, [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0, 0.0]]
    rows = [(i, x[i].tolist(), label[i]) for i in range(200)] + [(200 + i, v, 0) for i, v in enumerate(odd)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & np.array([[a == b and a is not None for b in label] for a in label])
    np.fill_diagonal(near, True)
    component = np.arange(200)
    for _ in range(200):
        component = np.where(near, component[None, :], 999).min(axis=1)
    want = {i: (int(near[i].sum()) - 1, int(component[i])) for i in range(200)} | {200 + i: (0, 200 + i) for i in range(len(odd))}
    wrong = [i for i in want if want[i] != got[i]]
    assert len(got) == len(want) and len(wrong) <= 2, [(want[i], got[i]) for i in wrong]
