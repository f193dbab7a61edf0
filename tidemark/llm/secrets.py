"""Finding secrets: credentials in known forms, and strings too random to be text.

Patterns find passwords and tokens that are assigned to a name, access keys, and long
hexadecimal numbers. Other keys are told by a battery of randomness tests. Each long
run of letters, digits and ``+/_=-`` outside of those is taken as written in the
smallest encoding that has all its characters, and tested for

* uniformity: chi-squared over groups of symbols, more groups for longer strings;
* runs: how often symbols of the lower and upper half of the alphabet alternate;
* serial correlation of neighbouring symbols.

Fisher's method joins the three to one probability that random symbols look as
uneven. Random strings get any value, text hardly ever a high one, but short text
more often than long text. So all other text of the corpus, cut into
pieces of several lengths with blanks left out, goes through the same battery.
Within its range of lengths, a string's level is compared with those of the text,
and the Benjamini-Hochberg procedure over all different strings of the corpus keeps the
expected share of text among the findings below ``false_share``.

In a corpus with little text, nothing can stand out from it, and only the patterns
find anything. Null texts count as empty. Repeated rows have the same spans each.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.wordstream import in_parts
from tidemark.workspace import stored

#: Kind -> pattern and the fewest characters of its last group, or of the match.
PATTERNS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24),
}
RANDOM = "random"
_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Encodings from the smallest alphabet to the largest, in the order of their values.
ENCODINGS = {
    "base16": _DIGITS + "abcdef",
    "base16 upper": _DIGITS + "ABCDEF",
    "base32": _LOWER.upper() + "234567",
    "base36": _DIGITS + _LOWER,
    "base36 upper": _DIGITS + _LOWER.upper(),
    "base62": _DIGITS + _LOWER.upper() + _LOWER,
    "base64": _LOWER.upper() + _LOWER + _DIGITS + "+/",
    "base64 url": _LOWER.upper() + _LOWER + _DIGITS + "-_",
}
#: Shortest strings of each range of lengths; shorter ones are not tested.
LENGTHS = np.array([20, 24, 32, 48, 80])
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_NOT_TEXT = bytes(b for b in range(256) if not (b < 128 and chr(b).isalnum()))
_MIXED = re.compile(r"(?=.*[0-9].*[A-Za-z]|.*[A-Za-z].*[0-9]|.*[a-z].*[A-Z]|.*[A-Z].*[a-z])", re.S)
#: Levels are tenths of the powers of ten by which randomness is unlikely.
LEVELS, DOUBTFUL = 200, 20

_SETS = [frozenset(a) for a in ENCODINGS.values()]
_SYMBOLS = np.array([len(a) for a in ENCODINGS.values()])
_VALUES = np.full((len(ENCODINGS), 256), -1, np.int16)
for _i, _alphabet in enumerate(ENCODINGS.values()):
    _VALUES[_i, list(_alphabet.encode())] = np.arange(len(_alphabet))
_erfc = np.frompyfunc(math.erfc, 1, 1)


def _two_sided(z: np.ndarray) -> np.ndarray:
    return _erfc(np.abs(z) / math.sqrt(2)).astype(float)


def encoding_of(value: str) -> int | None:
    """The number of the smallest encoding of a string, None if there is none or its
    letters are of one case and without digits, as in words."""
    value = value.rstrip("=")
    if not _MIXED.match(value):
        return None
    return next((i for i, alphabet in enumerate(_SETS) if alphabet.issuperset(value)), None)


def levels(data: np.ndarray, lengths: np.ndarray, encoding: np.ndarray) -> np.ndarray:
    """How unlikely random symbols look as uneven as each string: 0 for not at all,
    10 for one in ten, and so on up to ``LEVELS``. ``data`` holds the strings' bytes
    one after another, each with at least 2."""
    n, ends = lengths.astype(float), np.cumsum(lengths)
    starts, of = ends - lengths, np.repeat(np.arange(len(lengths)), lengths)
    add = lambda x: np.add.reduceat(x, starts)
    value, size = _VALUES[encoding[of], data].astype(np.int64), _SYMBOLS[encoding]

    groups = np.clip(lengths // 4, 2, np.minimum(size, 16))
    group = value * groups[of] // size[of]
    counts = np.bincount(of * 16 + group, minlength=16 * len(lengths)).reshape(-1, 16)
    edges = -(-np.arange(17)[None, :] * size[:, None] // groups[:, None])
    share = np.clip(np.diff(np.minimum(edges, size[:, None]), axis=1), 0, None) / size[:, None]
    chi = np.where(share > 0, counts**2 / np.where(share > 0, share, 1), 0).sum(axis=1) / n - n
    spread = 2 / (9 * (groups - 1))
    uniform = _erfc((np.cbrt(np.maximum(chi, 0) / (groups - 1)) - 1 + spread) / np.sqrt(2 * spread)).astype(float) / 2

    within = np.ones(len(data), bool)
    within[starts] = False
    high = value * 2 >= size[of]
    ups = add(high.astype(float))
    changes = add((high != np.roll(high, 1)) & within).astype(float)
    expected = 2 * ups * (n - ups) / n
    deviation = np.sqrt(np.maximum(expected * (expected - 1) / (n - 1), 0.25))
    runs = _two_sided((changes - expected) / deviation)

    centred = value - (add(value.astype(float)) / n)[of]
    squares = np.maximum(add(centred**2), 1e-9)
    serial = _two_sided((add(centred * np.roll(centred, 1) * within) / squares + 1 / n) * np.sqrt(n))

    half = -sum(np.log(np.maximum(p, 1e-99)) for p in (uniform, runs, serial))
    joint = (half - np.log1p(half + half**2 / 2)) / math.log(10)
    return np.minimum(10 * np.maximum(joint, 0), LEVELS).astype(np.int64)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the patterns, by start, then kind as listed."""
    found = []
    for order, (kind, (pattern, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if len(m[m.lastindex or 0]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _candidates(text: str, taken: list[tuple[int, int, str]]) -> tuple[list[tuple[int, int, int, str]], str]:
    """(start, end, encoding, value) of the strings to test, and the rest of the text."""
    found, rest, at = [], [], 0
    for m in _CANDIDATE.finditer(text):
        encoding = encoding_of(m[0])
        if encoding is not None:
            rest.append(text[at : m.start()])
            at = m.end()
            if all(end <= m.start() or m.end() <= start for start, end, _ in taken):
                found.append((m.start(), m.end(), encoding, m[0].rstrip("=")))
    return found, "".join([*rest, text[at:]]) if rest else text


def _text_levels(texts: list[str]) -> np.ndarray:
    """Strings of ordinary text by range of lengths and level. All of the text is used."""
    data = np.frombuffer("".join(texts).encode("utf-8", "ignore").translate(None, _NOT_TEXT), np.uint8)
    lengths = np.tile(LENGTHS, len(data) // LENGTHS.sum())
    counts = np.zeros((len(LENGTHS), LEVELS + 1), np.int64)
    for i in range(0, len(lengths), 20_000):
        some = lengths[i : i + 20_000]
        start = i // len(LENGTHS) * LENGTHS.sum()
        found = levels(data[start : start + some.sum()], some, np.full(len(some), list(ENCODINGS).index("base62")))
        np.add.at(counts, (np.arange(len(some)) % len(LENGTHS), found), 1)
    return counts


_SPAN = "array<struct<start:int,end:int,kind:string>>"
_TESTED = "array<struct<start:int,end:int,length:int,level:int,value:long>>"
_TEXT = "array<struct<length:int,level:int,n:long>>"


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, base, tested, text) of every row: spans of the patterns, and tested
    strings with their range of lengths, level and hash. One more row for each part
    of a task has only ``text``: how much ordinary text it has of each level."""
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    strings = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("length", pa.int32()), ("level", pa.int32()), ("value", pa.int64())]))
    tally = pa.list_(pa.struct([("length", pa.int32()), ("level", pa.int32()), ("n", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "text", 8 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [pattern_spans(t) for t in texts]
            found, rest = zip(*map(_candidates, texts, base))
            flat = [c for cs in found for c in cs]
            lengths = np.array([len(c[3]) for c in flat], np.int64)
            level = levels(np.frombuffer("".join(c[3] for c in flat).encode(), np.uint8), lengths, np.array([c[2] for c in flat])) if flat else []
            group = np.maximum(np.searchsorted(LENGTHS, lengths, "right") - 1, 0)
            values = pd.util.hash_array(np.array([c[3] for c in flat], object), categorize=False).view(np.int64) if flat else []
            made = iter([dict(start=c[0], end=c[1], length=g, level=v, value=h) for c, g, v, h in zip(flat, group, level, values)])
            tested = [[next(made) for _ in cs] for cs in found]
            named = [[dict(start=s, end=e, kind=k) for s, e, k in b] for b in base]
            counts = _text_levels(list(rest))
            seen = [dict(length=i, level=j, n=counts[i, j]) for i, j in zip(*np.nonzero(counts))]
            ids, n = batch.column("doc_id"), batch.num_rows
            yield pa.RecordBatch.from_arrays([ids, pa.array(named, spans), pa.array(tested, strings), pa.nulls(n, tally)], _NAMES)
            yield pa.RecordBatch.from_arrays([pa.nulls(1, ids.type), pa.nulls(1, spans), pa.nulls(1, strings), pa.array([seen], tally)], _NAMES)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, base {_SPAN}, tested {_TESTED}, text {_TEXT}")


_NAMES = ["doc_id", "base", "tested", "text"]


def highest_levels(strings: np.ndarray, text: np.ndarray, false_share: float) -> np.ndarray:
    """For each range of lengths the highest level to report, -1 for none, from the
    numbers of different strings and of pieces of text by range and level."""
    chance = (1 + np.cumsum(text, axis=1)) / (1 + text.sum(axis=1, keepdims=True))
    ordered = np.argsort(chance, axis=None, kind="stable")
    reported = np.cumsum(strings.ravel()[ordered])
    passes = np.flatnonzero(chance.ravel()[ordered] * strings.sum() <= false_share * reported)
    cut = chance.ravel()[ordered[passes[-1]]] if len(passes) else 0
    return np.minimum((chance <= cut).sum(axis=1) - 1, DOUBTFUL)


def _table(rows: list, shape: tuple[int, int] = (len(LENGTHS), LEVELS + 1)) -> np.ndarray:
    counts = np.zeros(shape, np.int64)
    for length, level, n in rows:
        counts[length, level] = n
    return counts


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """(doc_id, base, added) for every row: spans (start, end, kind) of the patterns
    and of strings told by their randomness. Places count code points from 0."""
    found = stored(scan(docs), "secrets")
    strings = found.select(F.explode("tested").alias("s")).select("s.value", "s.length", "s.level").distinct().groupBy("length", "level").agg(F.count("*"))
    text = found.select(F.explode("text").alias("t")).groupBy("t.length", "t.level").agg(F.sum("t.n"))
    # Both have at most one row for each range of lengths and level.
    highest = highest_levels(_table(strings.collect()), _table(text.collect()), false_share)
    limits = F.array(*map(F.lit, highest.tolist()))
    random = F.filter("tested", lambda s: s["level"] <= F.get(limits, s["length"]))
    added = F.transform(random, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(RANDOM).alias("kind")))
    return found.where("text is null").select("doc_id", "base", added.alias("added"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document. ``spans`` lists
    kind:start:end of all spans by start, ``base_sha256`` is the digest of such a list
    of the pattern spans alone."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    order = {kind: i for i, kind in enumerate([*PATTERNS, RANDOM])}

    def before(a: Column, b: Column) -> Column:
        place = lambda s: F.element_at(F.create_map(*(F.lit(x) for pair in order.items() for x in pair)), s["kind"])
        return F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(place(a) - place(b))).cast("int")

    spans = F.array_sort(F.concat("base", "added"), before)
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(spans).alias("spans"))
