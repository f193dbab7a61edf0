"""Toxicity scores from a subsequence string-kernel support vector machine.

The gap-weighted subsequence kernel (Lodhi et al., "Text Classification using
String Kernels") compares words by the letter sequences they share, gaps
allowed at a price, so "id.i-ot" stays close to "idiot" and so do other endings
of a stem. Runs of single characters ("i d i o t") count as one more word.

Landmarks are words that set labelled toxic texts apart, none too like another.
A sentence is described by its closest word to each landmark, a text by its
closest sentence; Nyström's method turns these kernel values into features, on
which a linear support vector machine with squared hinge loss is trained. Its
margins are made into probabilities by logistic calibration (Platt scaling).

The model is fitted on at most ``PER_LABEL`` texts of each label, chosen by a
hash. Scoring reads every whole text. Null and empty texts are scored like a
text without any word near a landmark. Without labelled texts of both kinds
every score is 0. Rows that repeat a doc_id are scored one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import words
from tidemark.workspace import stored

PER_LABEL = 5_000
LANDMARKS = 48
LENGTH, DECAY = 3, 0.7
#: Longer words are read in overlapping pieces of this many characters.
WIDTH = 24
#: Kernel values below this say nothing and count as 0.
FLOOR = 0.25
KNOWN = 500_000
_ENDS = ".,;:!?\"'()[]{}<>|*-_"
_SPELLED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")


@lru_cache(maxsize=WIDTH + 1)
def _places(length: int) -> tuple[np.ndarray, np.ndarray]:
    """All places of LENGTH characters in a word, and the weight of each: DECAY
    to the power of the characters it spans."""
    at = np.array(list(combinations(range(length), LENGTH)), np.int64).reshape(-1, LENGTH)
    return at, (DECAY ** (at[:, -1] - at[:, 0] + 1)).astype(np.float32)


def _subsequences(word: str) -> dict[tuple[str, ...], float]:
    """The word's subsequences with their weights: its features in the kernel."""
    found: dict[tuple[str, ...], float] = {}
    for key, weight in zip(combinations(word, LENGTH), _places(len(word))[1].tolist()):
        found[key] = found.get(key, 0.0) + weight
    return found


def similarity(a: str, b: str) -> float:
    """The kernel of two words of at most WIDTH characters, 1 for equal ones and
    0 if either is shorter than a subsequence."""
    x, y = _subsequences(a), _subsequences(b)
    norm = sum(v * v for v in x.values()) * sum(v * v for v in y.values())
    return sum(v * y.get(k, 0.0) for k, v in x.items()) / norm**0.5 if norm else 0.0


class LandmarkKernel:
    """Kernel values of many words with all landmarks at once."""

    def __init__(self, landmarks: list[str]):
        features = [_subsequences(m) for m in landmarks]
        letters = sorted({c for m in landmarks for c in m})
        self._base = len(letters) + 1  # 0 stands for all other characters
        self._letter = np.zeros(0x10000, np.int64)
        number = {c: i + 1 for i, c in enumerate(letters)}
        for c, i in number.items():
            self._letter[min(ord(c), 0xFFFF)] = i
        self._row = np.zeros(self._base**LENGTH, np.int32)
        rows = [np.zeros(len(landmarks), np.float32)]
        for key in sorted(set().union(*features)):
            place = 0
            for c in key:
                place = place * self._base + number[c]
            self._row[place] = len(rows)
            rows.append(np.array([f.get(key, 0.0) for f in features], np.float32))
        self._weights = np.array(rows)
        self._weights /= np.sqrt([sum(v * v for v in f.values()) for f in features])

    def __call__(self, words: list[str]) -> np.ndarray:
        """(words, landmarks) of ``similarity``, values below FLOOR as 0."""
        out = np.zeros((len(words), self._weights.shape[1]), np.float32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in range(LENGTH, WIDTH + 1):
            same = np.flatnonzero(lengths == length)
            at, weights = _places(length)
            for s in range(0, len(same), max(1, 2_000_000 // len(at))):
                rows = same[s : s + max(1, 2_000_000 // len(at))]
                codes = np.array([words[i] for i in rows], f"<U{length}").view("<u4").reshape(-1, length)
                letters = self._letter[np.minimum(codes, 0xFFFF)]
                key = letters[:, at[:, 0]]
                for k in range(1, LENGTH):
                    key = key * self._base + letters[:, at[:, k]]
                found = self._row[key]
                word, place = np.nonzero(found)
                if not len(word):
                    continue
                starts = np.flatnonzero(np.diff(word, prepend=-1))
                product = np.add.reduceat(self._weights[found[word, place]] * weights[place, None], starts)
                # Repeated subsequences only raise a word's own norm.
                close = product.max(axis=1) >= FLOOR * np.sqrt((weights**2).sum())
                for i, values in zip(rows[word[starts[close]]], product[close]):
                    own = sum(v * v for v in _subsequences(words[i]).values()) ** 0.5
                    out[i] = np.where(values >= FLOOR * own, values / own, 0)
        return out


@dataclass
class TextFeatures:
    """Closeness of texts to each landmark; remembers the words it has met."""

    landmarks: list[str]

    def __post_init__(self):
        self._kernel = LandmarkKernel(self.landmarks)
        self._known: dict[str, int] = {}
        self._near: list[np.ndarray] = []

    def __reduce__(self):
        return TextFeatures, (self.landmarks,)

    def of_words(self, texts: list[str]) -> np.ndarray:
        """(words, landmarks): kernel values, for a long word those of its closest piece."""
        step = WIDTH // 2
        pieces = [(i, w[s : s + WIDTH]) for i, w in enumerate(texts) for s in range(0, max(1, len(w) - step), step)]
        values = self._kernel([p for _, p in pieces])
        return np.maximum.reduceat(values, np.flatnonzero(np.diff([i for i, _ in pieces], prepend=-1)))

    def of_texts(self, texts: list[str | None]) -> np.ndarray:
        split = []
        for text in texts:
            lower = (text or "").lower()
            split.append(lower.split() + [run.replace(" ", "") for run in _SPELLED.findall(lower)])
        if not self._near or len(self._known) > KNOWN:
            self._known, self._near = {}, [np.zeros(len(self.landmarks), np.float32)]
        new = list(set().union(*split).difference(self._known))
        for s in range(0, len(new), 50_000):
            part = new[s : s + 50_000]
            values = self.of_words([w.strip(_ENDS) for w in part])
            close = np.flatnonzero(values.any(axis=1))
            self._known.update(dict.fromkeys(part, 0))
            self._known.update((part[i], len(self._near) + k) for k, i in enumerate(close))
            self._near.extend(values[close])
        found = (set(map(self._known.__getitem__, w)) for w in split)
        return np.array([np.max([self._near[i] for i in f], axis=0) if f else self._near[0] for f in found])


def fit_margin(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Linear support vector machine (squared hinge loss, labels -1 and 1) by
    Newton steps; the last column of ``x`` is the constant."""
    w, cost = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active] * weight[active, None]
        after = np.linalg.solve(cost + a.T @ x[active], a.T @ y[active])
        if np.allclose(after, w, atol=1e-7):
            break
        w = after
    return w


def calibrate(margin: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """(slope, shift) of the logistic curve through the labels, with Platt's
    slightly softened targets."""
    n = np.array([weight[label == 0].sum(), weight[label == 1].sum()])
    goal = np.where(label == 1, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    x, w = np.column_stack([margin, np.ones(len(margin))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w += np.clip(np.linalg.solve(hessian, x.T @ (weight * (goal - p)) - 1e-3 * w), -2, 2)
    return w


@dataclass
class ToxicityModel:
    features: TextFeatures
    weights: np.ndarray  # one for each landmark, after Nyström's map, and the constant
    slope: float
    shift: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        margin = self.features.of_texts(texts) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def _pick_landmarks(sample: DataFrame) -> list[str]:
    """Words that toxic texts have far more often than others, none like another."""
    ends = re.escape(_ENDS)
    one = F.transform(words(F.lower("text")), lambda w: F.regexp_replace(w, rf"^[{ends}]+|[{ends}]+$", ""))
    counts = sample.select("toxic", F.explode(F.array_distinct(one)).alias("w")).where(F.length("w").between(LENGTH, WIDTH // 2)).groupBy("w").agg(
        F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    n = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    odds = F.log((F.col("bad") + 0.5) * n[1] / ((F.col("good") + 0.5) * n[0]))
    best = counts.where("bad > 2").select("w", (odds * F.sqrt("bad")).alias("s")).where("s > 0").orderBy(F.desc("s"), "w").limit(10 * LANDMARKS)
    chosen: list[str] = []
    for word in (r.w for r in best.collect()):
        if len(chosen) < LANDMARKS and all(similarity(word, c) < 0.7 for c in chosen):
            chosen.append(word)
    return chosen


def train(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> ToxicityModel | None:
    """Fit on rows of ``labels`` (doc_id, toxic) and their texts; None without
    texts of both kinds or without a word that tells them apart."""
    known = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    shares = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(shares) < 2:
        return None
    picked = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("_id"), "_id").limit(per_label) for t in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), F.col("doc_id") == F.col("_id"))
    sample = stored(sample.select("toxic", "text"), "toxicity-sample")
    if sample.select("toxic").distinct().count() < 2 or not (landmarks := _pick_landmarks(sample)):
        return None
    features = TextFeatures(landmarks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = features.of_texts(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(found.tolist(), pa.list_(pa.float32()))], ["toxic", "x"])

    rows = sample.mapInArrow(run, "toxic int, x array<float>").orderBy("toxic", "x").toPandas()
    label, x = rows["toxic"].to_numpy(), np.array(rows["x"].tolist(), float)
    # Both labels keep the weight they have among all labelled rows.
    weight = np.array([shares[t] / (label == t).sum() for t in (0, 1)])[label]
    weight *= len(label) / weight.sum()
    values, vectors = np.linalg.eigh([[similarity(a, b) for b in landmarks] for a in landmarks])
    nystrom = vectors * np.maximum(values, 1e-3) ** -0.5 @ vectors.T
    w = fit_margin(np.column_stack([x @ nystrom, np.ones(len(x))]), 2.0 * label - 1, weight)
    w = np.append(nystrom @ w[:-1], w[-1])
    slope, shift = calibrate(x @ w[:-1] + w[-1], label, weight)
    return ToxicityModel(features, w, slope, shift)


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score) of every row."""
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                yield pa.record_batch([part.column(0), pa.array(model.scores(part.column(1).to_pylist()), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def held_out():
    """A quarter of all documents, by a checksum of their id; never trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, unchanged, that score below ``threshold``."""
    bad = score(docs, train(docs, labels.where(~held_out()))).where(F.col("score") >= threshold)
    return docs.join(bad.select(F.col("doc_id").alias("_bad")), F.col("doc_id") == F.col("_bad"), "left_anti")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of those not held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score(docs, train(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
