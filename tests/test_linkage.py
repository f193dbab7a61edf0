"""Grouping registrations by person: invented people, and the clerks' reviews."""

import datetime as dt
import random

import pytest

from tidemark.plans import linkage, reports_sql

ROW = "id_cadastro long, nome string, data_nascimento string, email string, telefone string, endereco string, cidade string, estado string, criado_em timestamp"


def row(key, name, birth=None, email=None, phone=None, address=None):
    return (key, name, birth, email, phone, address, "Cidade", "SP", dt.datetime(2026, 1, 1))


def test_values_in_one_spelling(spark):
    rows = [row(1, "Souza,  Ana Clára", "31/12/1990", " Loja.ANA@x.test ", "+55 (11) 98888-7777", "R. São João, 5"), row(2, " Consumidor final", "1900-01-01", "naotem@x.test", "(00) 00000-0000", "s/e"), row(3, None)]
    got = [tuple(r) for r in linkage.registrations(spark.createDataFrame(rows, ROW)).orderBy("id_cadastro").collect()]
    assert got == [(1, "ana", "clara", "souza", "1990-12-31", "ana@x.test", "11988887777", "rua sao joao, 5"), (2, *[None] * 7), (3, *[None] * 7)]


def invented_people(count):
    """Each person once or up to three times, with typical faults; every fourth has a
    relative with the same surname, address and telephone."""
    rng, rows, truth = random.Random(4), [], {}
    word = lambda: "".join(rng.choice(["ba", "ke", "li", "mo", "nu", "ra", "sto", "tri"]) for _ in range(3)).title()
    surnames = [word() for _ in range(count // 6)]
    for person in range(count):
        relative = person % 4 == 3
        surname, phone, address = (surname, phone, address) if relative else (rng.choice(surnames), f"(11) 9{rng.randrange(10**4, 10**5)}-{rng.randrange(1000, 10**4)}", f"Rua {word()}, {rng.randrange(3000)}")
        given, middle, birth = word(), word(), f"{rng.randrange(1940, 2005)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}"
        for copy in range(rng.choice([1, 1, 2, 3])):
            name = rng.choice([f"{given} {middle} {surname}", f"{given} {middle[0]}. {surname}", f"{surname}, {given} {middle}".upper(), f"{given[:-1]} {middle} {surname}"]) if copy else f"{given} {middle} {surname}"
            lost = lambda value: rng.choice([value, value, value, None])
            key = rng.randrange(10**9) * 1000 + len(rows)
            truth[key] = person
            rows.append(row(key, name, rng.choice([birth, birth, "1900-01-01"]), lost(f"{given}{person}@x.test".lower()), lost(phone), lost(address)))
    return rows, truth


def test_people_are_found_whatever_the_row_order(spark):
    rows, truth = invented_people(700)
    found = {r.id_cadastro: r for r in linkage.persons(spark.createDataFrame(rows, ROW)).collect()}
    assert set(found) == set(truth)
    groups, people = {}, {}
    for key, r in found.items():
        groups.setdefault(r.pessoa, set()).add(key)
        people.setdefault(truth[key], set()).add(key)
    assert all(min(g) == p and {found[k].tamanho for k in g} == {len(g)} for p, g in groups.items())
    pairs = lambda sets: {(a, b) for s in sets.values() for a in s for b in s if a < b}
    right = len(pairs(groups) & pairs(people))
    assert right / len(pairs(groups)) > 0.95 and right / len(pairs(people)) > 0.9
    shuffled = spark.createDataFrame(rows[::-1], ROW).repartition(7)
    assert {r.id_cadastro: r for r in linkage.persons(shuffled).collect()} == found


def test_hot_blocks_are_split(spark):
    rows = [row(i, f"{'Ana Bia Caio Davi'.split()[i % 4]} X{i % 50} Silva", phone="11 98888-7777") for i in range(2_000)]
    pairs = linkage.candidate_pairs(linkage.registrations(spark.createDataFrame(rows, ROW)))
    assert 0 < pairs.count() <= 2 * 2_000 * linkage.NEIGHBOURS


def test_no_registrations(spark):
    assert linkage.persons(spark.createDataFrame([], ROW)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_labels_equal_sql(spark, data_root, folder):
    import duckdb

    path, db = f"{data_root}/{folder}", duckdb.connect()
    for name in ("cadastros", "revisoes"):
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}/{name}.parquet'")
    want = db.execute(reports_sql.DUPLICATE_CUSTOMER_PAIRS_LABELLED).fetchall()
    assert want and sorted(map(tuple, linkage.duplicate_customer_pairs_labelled(spark, path).collect())) == sorted(want)
