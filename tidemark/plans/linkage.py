"""Finding registrations of the same person without a common key.

1. ``registrations``: names, dates, e-mails, telephones and addresses in one spelling,
   with placeholders removed.
2. ``candidate_pairs``: registrations that share a value, such as a telephone number,
   form a block. Within a block, sorted by name, each is compared with the next few. A
   hot block is first split by name, so no task gets a large group and work grows in
   proportion to the rows.
3. ``same_person``: how well a pair's fields agree is a pattern of a few levels. An
   expectation-maximisation over the counts of all patterns learns, with no labels, how
   often each level occurs among pairs of one person, of relatives and of strangers.
4. Pairs that are likely enough link registrations; connected ones are one person.
"""

from __future__ import annotations

import json
import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import strip
from tidemark.operators.components import component_labels
from tidemark.sources.feeds import table_path
from tidemark.workspace import stored

log = logging.getLogger(__name__)

ID = "id_cadastro"
ACCENTED, PLAIN = "áàâãäéèêëíìîïóòôõöúùûüçñ", "aaaaaeeeeiiiiooooouuuucn"
STREETS = {"r.": "rua", "av.": "avenida", "al.": "alameda", "tv.": "travessa", "pc.": "praca", "est.": "estrada", "rod.": "rodovia", "lgo.": "largo"}
#: Values that stand for a missing one.
NO_NAME, NO_BIRTH, NO_CONTACT = "consumidor final", "1900-01-01", r"^(nao ?tem\b|sem\b|s/e$)"
#: A value is common if at least one registration in so many has it.
COMMON = 500
#: Blocks above this size are split; each row is compared with so many neighbours.
HOT, NEIGHBOURS = 50, 12


def _plain(c: str) -> Column:
    text = F.translate(F.lower(F.regexp_replace(strip(F.col(c)), r"\s+", " ")), ACCENTED, PLAIN)
    return F.when(text != "", text)


def registrations(rows: DataFrame) -> DataFrame:
    """(id_cadastro, given, middle, surname, birth, email, phone, address) in one
    spelling; null where missing."""
    name = F.regexp_replace(_plain("nome"), r"^([^,]+), ?(.+)$", "$2 $1")
    words = F.split(F.when(name != NO_NAME, name), " ")
    text = strip(F.col("data_nascimento"))
    birth = F.coalesce(F.regexp_extract(text, r"^\d{4}-\d\d-\d\d$", 0), F.lit(""))
    birth = F.when(birth != "", birth).otherwise(F.regexp_replace(F.when(text.rlike(r"^\d\d/\d\d/\d{4}$"), text), r"^(..)/(..)/(....)$", "$3-$2-$1"))
    digits = F.regexp_replace(F.regexp_replace("telefone", "[^0-9]", ""), "^55(?=[0-9]{10,11}$)", "")
    contact = lambda c: F.when(~_plain(c).rlike(NO_CONTACT), _plain(c))
    street = contact("endereco")
    for short, long in STREETS.items():
        street = F.regexp_replace(street, f"^{short[:-1]}\\. ?", f"{long} ")
    return rows.select(
        ID, F.get(words, F.lit(0)).alias("given"), F.when(F.size(words) > 2, F.array_join(F.slice(words, 2, F.greatest(F.size(words) - 2, F.lit(0))), " ")).alias("middle"),
        F.when(F.size(words) > 1, F.element_at(words, -1)).alias("surname"), F.when(birth != NO_BIRTH, birth).alias("birth"),
        F.regexp_replace(F.when(F.col("email").contains("@"), contact("email")), r"^loja\.", "").alias("email"),
        F.when(digits.rlike("[1-9]") & (F.length(digits) >= 8), digits).alias("phone"), street.alias("address"),
    )


def _blocks() -> dict[str, Column]:
    initial = F.substring("middle", 1, 1)
    day = F.array_join(F.array_sort(F.split(F.substring("birth", 6, 5), "-")), "-")
    both = lambda *parts: F.when(F.greatest(*(p.isNull().cast("int") for p in parts)) == 0, F.concat_ws("|", *parts))
    return {
        "email": F.col("email"), "phone": F.col("phone"), "address": F.col("address"),
        "birth": both(F.substring("birth", 1, 4), day, F.substring("given", 1, 1)), "day": both(day, F.col("given"), F.col("surname")),
        "name": both(F.col("given"), initial, F.col("surname")),
    }


def candidate_pairs(people: DataFrame) -> DataFrame:
    """(a, b): pairs of registrations, as structs of all their fields, that share a
    block and stand close to each other in it. A pair may come from several blocks."""
    shared = F.array(*(F.when(value.isNotNull(), F.concat(F.lit(f"{name}:"), value)) for name, value in _blocks().items()))
    rows = people.select(F.struct(*people.columns).alias("a"), F.explode(F.array_compact(shared)).alias("block"))
    sizes = rows.groupBy("block").agg(F.count("*").alias("rows")).where("rows > 1")
    split = F.when(F.col("rows") > HOT, F.concat_ws("|", "block", "a.given", F.substring("a.middle", 1, 1), "a.surname")).otherwise(F.col("block"))
    near = Window.partitionBy("split").orderBy("a.given", "a.surname", "a.middle", f"a.{ID}").rowsBetween(1, NEIGHBOURS)
    following = rows.join(sizes, "block").withColumn("split", split).select("a", F.collect_list("a").over(near).alias("next"))
    return following.select("a", F.explode("next").alias("b"))


def _alike(a: Column, b: Column) -> Column:
    """Spelled almost the same."""
    return F.levenshtein(a, b, 2).between(0, F.when(F.least(F.length(a), F.length(b)) >= 6, 2).otherwise(1))


def _levels(common: dict[str, list[str]]) -> dict[str, Column]:
    """How well each field of a pair agrees, as a small number; 0 if either lacks it."""
    both = lambda f: (F.col(f"a.{f}"), F.col(f"b.{f}"))

    def graded(field: str, *levels: Column) -> Column:
        a, b = both(field)
        level = F.when(a.isNull() | b.isNull(), 0)
        for i, holds in enumerate(levels, 2):
            level = level.when(holds, i)
        return level.otherwise(1)

    (g, h), (m, n), (s, t), (x, y) = map(both, ("given", "middle", "surname", "birth"))
    initial = (F.length(F.regexp_replace(m, r"\.", "")) == 1) | (F.length(F.regexp_replace(n, r"\.", "")) == 1)
    parts = lambda c: F.array_sort(F.split(F.substring(c, 6, 5), "-"))
    year = lambda c: F.substring(c, 1, 4).cast("int")
    swapped = (year(x) == year(y)) & (parts(x) == parts(y))
    year_off = (F.abs(year(x) - year(y)) <= 1) & (F.substring(x, 6, 5) == F.substring(y, 6, 5))
    return {
        "given": graded("given", (g == h) & ~g.isin(common["given"]), g == h, _alike(g, h)),
        "middle": graded("middle", m == n, initial & (F.substring(m, 1, 1) == F.substring(n, 1, 1)), _alike(m, n)),
        "surname": graded("surname", (s == t) & ~s.isin(common["surname"]), s == t, _alike(s, t)),
        "birth": graded("birth", x == y, swapped | year_off),
        **{f: graded(f, F.col(f"a.{f}") == F.col(f"b.{f}")) for f in ("email", "phone", "address")},
    }


#: What kinds of pairs usually agree on: one person, relatives, and strangers with the
#: same name. Learning starts from these and finds how often each level really occurs.
KINDS = {
    "person": {"given", "middle", "surname", "birth", "email", "phone", "address"},
    "relatives": {"surname", "email", "phone", "address"},
    "strangers": {"given", "surname"},
}


def same_person(patterns: np.ndarray, counts: np.ndarray, fields: list[str], rounds: int = 300) -> np.ndarray:
    """How likely each pattern (a column of levels for each field) is one person, learned
    from how often the patterns occur. Missing fields, of level 0, tell nothing."""
    def shares(weights: np.ndarray) -> np.ndarray:
        return np.append(1.0, weights[1:] / weights[1:].sum())

    top = patterns.max(axis=0, initial=2)
    counts = counts / counts.sum()
    levels = [
        [shares(np.where((np.arange(top[f] + 1) > 1) == (field in agreeing), 4.0, 1.0)) for f, field in enumerate(fields)]
        for agreeing in KINDS.values()
    ]
    kinds = np.full(len(KINDS), 1 / len(KINDS))
    for _ in range(rounds):
        fit = np.stack([np.log(k) + sum(np.log(x[f])[patterns[:, f]] for f in range(len(fields))) for k, x in zip(kinds, levels)])
        of_kind = np.exp(fit - fit.max(axis=0))
        of_kind /= of_kind.sum(axis=0)
        kinds = np.maximum((of_kind * counts).sum(axis=1), 1e-9)
        levels = [[shares(np.bincount(patterns[:, f], r * counts, top[f] + 1) + 1e-6) for f in range(len(fields))] for r in of_kind]
    return of_kind[0]


def linked_pairs(people: DataFrame, likely: float = 0.7) -> DataFrame:
    """(a, b): registrations that are likely one person."""
    spark, total = people.sparkSession, people.count()
    # At most COMMON values can be that common.
    common = {f: [r[0] for r in people.groupBy(f).count().where(F.col(f).isNotNull() & (F.col("count") * COMMON >= total)).collect()] for f in ("given", "surname")}
    levels = _levels(common)
    ids = [F.least(f"a.{ID}", f"b.{ID}").alias("a"), F.greatest(f"a.{ID}", f"b.{ID}").alias("b")]
    pairs = stored(candidate_pairs(people).select(*ids, *(c.alias(f) for f, c in levels.items())).distinct(), "compared-pairs")
    # One row for each pattern, of which there are some thousands at most.
    counts = pairs.groupBy(*levels).count().orderBy(*levels).toPandas()
    if not len(counts):
        return pairs.select("a", "b")
    patterns = counts[list(levels)].to_numpy(int)
    found = patterns[same_person(patterns, counts["count"].to_numpy(float), list(levels)) >= likely]
    accepted = spark.createDataFrame([tuple(map(int, p)) for p in found], ", ".join(f"{f} int" for f in levels))
    return pairs.join(F.broadcast(accepted), list(levels), "left_semi").select("a", "b")


def persons(rows: DataFrame) -> DataFrame:
    """(id_cadastro, pessoa, tamanho): for every registration the smallest key among
    those of the same person, and how many there are."""
    labels = component_labels(linked_pairs(stored(registrations(rows), "registrations")))
    found = rows.select(ID).join(labels.withColumnRenamed("node", ID), ID, "left").select(ID, F.coalesce("component", ID).alias("pessoa"))
    found = stored(found, "persons")
    return found.join(found.groupBy("pessoa").agg(F.count("*").alias("tamanho")), "pessoa").select(ID, "pessoa", "tamanho")


def labelled_pairs(reviews: DataFrame, rows: DataFrame) -> DataFrame:
    """(id_menor, id_maior, mesma_pessoa, revisoes, unanime): what the latest clear
    review says of each pair of existing registrations."""
    verdict = F.lower(strip("veredito"))
    ids = rows.select(ID).distinct()
    clear = reviews.where(verdict.isin("mesma pessoa", "pessoas diferentes") & (F.col("id_cadastro_a") != F.col("id_cadastro_b")))
    for side in ("id_cadastro_a", "id_cadastro_b"):
        clear = clear.join(ids.withColumnRenamed(ID, side), side, "left_semi")
    same = verdict == "mesma pessoa"
    return clear.groupBy(F.least("id_cadastro_a", "id_cadastro_b").alias("id_menor"), F.greatest("id_cadastro_a", "id_cadastro_b").alias("id_maior")).agg(
        F.max_by(same, F.struct("revisado_em", "id_revisao")).alias("mesma_pessoa"), F.count("*").alias("revisoes"), (F.min(same) == F.max(same)).alias("unanime"))


def linkage_quality(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row: labelled pairs, and precision and recall of placing them together."""
    a, b = (found.select(F.col(ID).alias(side), F.col("pessoa").alias(f"p_{side}")) for side in ("id_menor", "id_maior"))
    together = F.col("p_id_menor") == F.col("p_id_maior")
    right = F.count_if(together & F.col("mesma_pessoa"))
    return labelled.join(a, "id_menor").join(b, "id_maior").agg(
        F.count("*").alias("pares"), F.try_divide(right, F.count_if(together)).alias("precisao"), F.try_divide(right, F.count_if("mesma_pessoa")).alias("revocacao"))


def duplicate_customer_pairs_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label for each pair of registrations that clerks have reviewed."""
    return labelled_pairs(*(spark.read.parquet(table_path(data_dir, name)) for name in ("revisoes", "cadastros")))


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all counter registrations by person; precision and recall on the reviewed
    pairs are logged."""
    found = stored(persons(spark.read.parquet(table_path(data_dir, "cadastros"))), "registered-persons")
    quality = linkage_quality(found, duplicate_customer_pairs_labelled(spark, data_dir)).first()
    log.info(json.dumps({"step": "persons", **quality.asDict()}))
    return found
