"""Finding and removing personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers (Luhn) and telephone
numbers. Removing those is not always enough: a name that the corpus only ever
shows with one telephone number still says whose text it is. So each term of a
text with a finding gets a disclosure score, the pointwise mutual information of
term and entity over the information of the entity itself:

    log(N * n(c, t) / (n(c) * n(t))) / log(N / n(c))

with document counts over the whole corpus: N documents, n(c) with the entity,
n(t) with the term, n(c, t) with both, the term outside of all findings. 1 means
that the term determines the entity. Terms above one threshold are generalised to a
placeholder, above a higher one removed, wherever they stand in any text. A term is
a run of letters and digits. It must share two texts with the entity that are no
near copies of each other, as those share all their rare words: copies are told by
the smallest hashes of their runs of three words.

Everything is column expressions. Null texts count as empty and stay null.
Rows that repeat a doc_id share their added spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import let, matches, words
from tidemark.workspace import stored

#: Hash functions for near copies, and how many smallest hashes two copies share.
HASHES, COPY = 16, 5
_LOCAL = "[A-Za-z0-9._%+-]"
#: Kind -> pattern. Possessive repeats and the checks for a fresh start find the
#: same text as plain ones, but in time linear in its length.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_IN_TERM = r"[\p{L}\p{M}\p{N}]"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": F.regexp_like(value, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def base_spans(text: Column) -> Column:
    """Array of (kind, start, end, value) of all patterns, by kind, then start."""
    def of(kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))

    return F.concat(*map(of, PATTERNS))


def _replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """The text with a label for each span; spans are in order of their start."""
    def step(state: Column, s: Column) -> Column:
        shown = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), label(s))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] < state["at"], state["out"]).otherwise(shown).alias("out")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def _terms(text: Column) -> Column:
    """The different terms of a text, as written."""
    return F.array_remove(F.array_distinct(F.split(text, f"[^{_IN_TERM[1:-1]}]+")), "")


def _hashed(terms: Column) -> Column:
    return F.array_distinct(F.transform(terms, lambda t: F.xxhash64(F.lower(t))))


def _sketch(text: Column) -> Column:
    """The smallest hash of all runs of three words by each hash function."""
    def hashed(w: Column) -> Column:
        return F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    return let(let(words(text), hashed), lambda h: F.array(*(F.array_min(F.transform(h, lambda x: F.xxhash64(x, F.lit(k)))) for k in range(HASHES))))


def _disclosing_terms(docs: DataFrame, found: DataFrame, generalise_at: float, remove_at: float) -> DataFrame:
    """(term, kind): the hash of each term that discloses an entity."""
    n = float(max(found.count(), 2))
    held = found.select("doc_id", "sketch", F.explode("entities").alias("entity")).dropDuplicates(["doc_id", "entity"])
    entities = held.groupBy("entity").agg(F.count("*").alias("n_c")).where((F.col("n_c") > 1) & (F.col("n_c") < n))
    # No more common term can reach the lower score, even if it is in all texts with the entity.
    most = 1.001 * n ** (1 - generalise_at) * F.col("n_c") ** generalise_at
    held = stored(held.join(entities, "entity").withColumn("most", most), "shared-entities")

    frequency = docs.where("text is not null").select(F.explode(_hashed(_terms(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("n_t"))
    terms = found.join(held.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", F.explode("terms").alias("term"))
    terms = terms.join(frequency.where("n_t > 1"), "term")
    together = stored(terms.join(held, "doc_id").where("n_t <= most").drop("most"), "shared-terms")
    pairs = together.groupBy("entity", "term", "n_c", "n_t").agg(
        F.count_distinct("doc_id").alias("n_ct"), F.min(F.struct("doc_id", "sketch"))["sketch"].alias("first"))
    score = F.log(n * F.col("n_ct") / (F.col("n_c") * F.col("n_t"))) / F.log(n / F.col("n_c"))
    kind = F.when(score >= remove_at, "removed").when(score >= generalise_at, "generalised")
    pairs = pairs.select("entity", "term", "first", kind.alias("kind")).where("kind is not null")
    alike = F.size(F.filter(F.zip_with("sketch", "first", lambda x, y: x == y), lambda same: same))
    return together.select("entity", "term", "sketch").join(pairs, ["entity", "term"]).where(alike < COPY).groupBy("term").agg(F.max("kind").alias("kind"))


def _occurrences(docs: DataFrame, disclosing: DataFrame) -> DataFrame:
    """(doc_id, added): the places (kind, start, end) of the terms in all texts."""
    written = docs.select("doc_id", F.explode(_terms(F.col("text"))).alias("written"))
    holding = written.join(disclosing, F.xxhash64(F.lower("written")) == F.col("term")).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set("written").alias("all"), F.collect_set(F.when(F.col("kind") == "removed", F.col("written"))).alias("removed"))
    texts = docs.select("doc_id", "text").join(stored(holding, "disclosed-texts"), F.col("doc_id") == F.col("_id"))
    pattern = F.concat(F.lit(f"(?<!{_IN_TERM})(?:"), F.array_join("all", "|"), F.lit(f")(?!{_IN_TERM})"))
    places = F.transform(matches(F.col("text"), pattern), lambda m: F.struct(
        F.when(F.array_contains("removed", m["value"]), "removed").otherwise("generalised").alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return texts.select("doc_id", places.alias("added")).groupBy("doc_id").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("added")))).alias("added"))


def find_spans(docs: DataFrame, generalise_at: float = 0.8, remove_at: float = 0.95) -> DataFrame:
    """(doc_id, base, added) for every row: arrays of (kind, start, end), ``base``
    from the patterns and ``added`` the terms that disclose an entity."""
    text = F.coalesce(F.col("text"), F.lit(""))

    spans = docs.select("doc_id", text.alias("text"), base_spans(text).alias("base"))
    places = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    in_order = F.sort_array(F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    outside = _replaced(F.col("text"), in_order, lambda s: F.lit(" "))
    some = F.size("base") > 0
    found = stored(spans.select(
        "doc_id", F.when(some, F.transform("base", lambda s: F.xxhash64(s["kind"], s["value"]))).alias("entities"),
        F.when(some, _hashed(_terms(outside))).alias("terms"), F.when(some, _sketch(outside)).alias("sketch"), places.alias("places"),
    ).withColumnRenamed("places", "base"), "personal-data")
    disclosing = stored(_disclosing_terms(docs, found, generalise_at, remove_at), "disclosing-terms")

    def apart(s: Column) -> Column:
        return ~F.exists("base", lambda b: (s["start"] < b["end"]) & (b["start"] < s["end"]))

    return found.select("doc_id", "base").join(_occurrences(docs, disclosing), "doc_id", "left").withColumn(
        "added", F.filter(F.coalesce("added", F.array().cast("array<struct<kind:string,start:int,end:int>>")), apart)
    )


def sanitise(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with every span in ``text`` replaced by its kind in
    angle brackets, or by nothing for removed terms; other columns are unchanged,
    except that ``n_chars``, if there, is the new length."""
    spans = find_spans(docs).select(F.col("doc_id").alias("_id"), F.sort_array(F.transform(
        F.concat("base", "added"), lambda s: F.struct(s["start"], s["end"], s["kind"])
    )).alias("_spans")).where(F.size("_spans") > 0).dropDuplicates(["_id"])
    text = F.col("text")
    clean = _replaced(text, F.col("_spans"), lambda s: F.when(s["kind"] == "removed", "").otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">"))))
    joined = docs.join(spans, F.col("doc_id") == F.col("_id"), "left")
    joined = joined.withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(clean)).drop("_id", "_spans")
    return joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else joined


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document. ``spans`` lists
    kind:start:end of all spans, ``base_sha256`` is the digest of such a list of
    the pattern spans alone."""
    found = find_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, PATTERNS)
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.concat("base", "added")).alias("spans"))
