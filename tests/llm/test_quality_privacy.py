"""Text statistics and personal data against plain Python versions."""

import hashlib
import re
from collections import Counter

from tests.llm.texts import ODD, prose, table
from tidemark.llm import privacy, quality


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_statistics_and_verdict(spark):
    common = "\n".join(prose(9, s) for s in range(8))
    texts = [*ODD, "a b c a b c a b c", "a b c d a b c", "x\ny\nx\nx \n\n", "# a | b <c>", prose(300, 1), "a b " * 60,
             *(common + f"\n{prose(5, 100 + i)}" for i in range(6)), *(common + "\n" + prose(200, 200 + i) for i in range(2))]
    rows = {r.doc_id: r for r in quality.judge(table(spark, texts), max_documents=5).collect()}
    for i, text in enumerate(texts):
        r, want = rows[i + 10], by_hand(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    last = [rows[i + 10].kept for i in range(len(texts) - 8, len(texts))]
    assert last == [False] * 6 + [True] * 2 and rows[10 + len(ODD) + 4].kept


#: Invented personal data in the shapes that must and must not be found.
PERSONAL = [
    "mail a.b+c@ex-a.co.uk. or x@y, a@b.c_d@e.f.g", "ip 10.0.0.255 and 1.2.3.256, 1.2.3.4.5.6.7.8 0010.1.1.1",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111", "call +1 (980) 555-6268. or +12 3 or +49 30 1234567890123456",
    "é́😀 +1 980 555 6268", "a" * 20_000 + "@", "1" * 20_000, "+1" + "-" * 5_000,
]


def base(text):
    found = []
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(d := re.sub(r"\D", "", v)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(re.sub(r"\D", "", v)) <= 15),
    }
    for kind, (pattern, valid) in checks.items():
        if len(text or "") < 10_000:
            found += [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if valid(m[0])]
    return found


def test_base_spans(spark):
    texts = [*ODD, *PERSONAL]
    for r in privacy.find_spans(table(spark, texts)).collect():
        want = base(texts[r.doc_id - 10])
        assert [f"{s.kind}:{s.start}:{s.end}" for s in r.base] == want
        assert hashlib.sha256(",".join(want).encode()).hexdigest()


def test_terms_that_give_an_entity_away(spark):
    # Made up: one name always stands beside one number, in different texts.
    texts = [f"{prose(20 + i, i)} Zebulon +1 980 555 6268 {prose(9, 50 + i)}" for i in range(4)] + [prose(60, 90 + i) for i in range(60)] + [None]
    docs = table(spark, texts)
    clean = privacy.sanitise(docs)
    assert clean.columns == docs.columns
    rows = {r.doc_id: r for r in clean.collect()}
    assert len(rows) == len(texts) and rows[10 + 64].text is None
    for i in range(4):
        assert "Zebulon" not in rows[10 + i].text and "980" not in rows[10 + i].text and "<phone>" in rows[10 + i].text
        assert rows[10 + i].n_chars == len(rows[10 + i].text)
    assert all(rows[10 + i].text == texts[i] for i in range(4, 64))


def test_disclosing_terms_go_from_all_texts(spark):
    # Made up: a short name and a customer code, far from the one number they belong to.
    known = [f"Bo K77X {prose(40 + i, i)} +1 980 555 6268 {prose(40, 50 + i)} bo." for i in range(5)]
    alone = f"{prose(30, 80)} Bo {prose(30, 81)}"
    others = [prose(60, 90 + i) + " Bob 6268" for i in range(200)]
    rows = {r.doc_id: r.text for r in privacy.sanitise(table(spark, [*known, alone, *others])).collect()}
    assert not any(re.search(r"\b(bo|k77x)\b", rows[10 + i].lower()) for i in range(6))
    assert all(rows[16 + i] == text for i, text in enumerate(others))


def test_rare_words_of_near_copies_stay(spark):
    # Made up: two versions of one text with a number, edited beside it.
    words = [*prose(90, 1).split(), "Quorvik", *prose(90, 2).split()]
    copies = [" ".join([*words[:60], edit, "+1 980 555 6268", *words[60:]]) for edit in ("call", "ring")]
    rows = {r.doc_id: r.text for r in privacy.sanitise(table(spark, [*copies, *(prose(60, 90 + i) for i in range(60))])).collect()}
    assert [rows[10 + i] for i in range(2)] == [c.replace("+1 980 555 6268", "<phone>") for c in copies]
