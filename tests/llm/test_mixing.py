import numpy as np

from tests.llm.texts import ODD, prose, table
from tidemark.llm import mixing


def test_targets_reshare_what_small_sources_cannot_give():
    assert mixing.share_targets([10, 10, 80], [5, 2, 1], 3) == [30.0, 30.0, 40.0]
    assert mixing.share_targets([100, 100, 100], [5, 2, 1], 3) == [187.5, 75.0, 37.5]
    assert mixing.share_targets([0, 7], [5, 1], 3) == [0.0, 7.0]
    assert mixing.share_targets([0], [1], 3) == [0.0] and mixing.share_targets([], [], 3) == []


def test_tree_deals_exact_quotas():
    quotas = np.array([50, 0, 7, 943])
    source = np.repeat(np.arange(4), quotas)
    rank = np.concatenate([np.arange(q) for q in quotas])
    shard = mixing.shard_of(quotas, 10, 3, source, rank)
    assert np.bincount(shard).tolist() == [100] * 10
    assert len({tuple(np.bincount(shard[source == s], minlength=10)) for s in (0, 2)}) == 2
    assert (mixing.shard_of(quotas, 10, 3, source[::7], rank[::7]) == shard[::7]).all()


def test_mixture_meets_its_targets(spark):
    texts = [*ODD, *(prose(30 + n, n) for n in range(120))]
    sources = [["big", "mid", "small", None][0 if i % 10 else i // 10 % 4] for i in range(len(texts))]
    docs = table(spark, texts, sources=sources)
    rows = mixing.mix(docs, block_words=50, shard_words=1000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(10, 10 + len(texts)))
    by = {}
    for r in rows:
        taken = [c.words for c in r.copies]
        assert len(taken) <= 3 and sum(taken) <= 3 * r.size
        key = sources[r.doc_id - 10]
        size, target, n, whole = by.get(key, (0, 0, 0, r.source_size))
        by[key] = (size + r.size, r.target, n + sum(taken), whole)
    assert all(size == whole and abs(n - target) <= 1 for size, target, n, whole in by.values())
    assert {c.shard for r in rows for c in r.copies} == set(range(-(-sum(v[2] for v in by.values()) // 1000)))
    again = mixing.mix(docs.repartition(5), block_words=50, shard_words=1000).collect()
    plan = lambda found: {r.doc_id: sorted(r.copies) for r in found}
    assert plan(again) == plan(rows)
    mixed = mixing.mixed_documents(docs, block_words=50, shard_words=1000)
    assert mixed.columns == docs.columns and mixed.count() >= len(texts) // 2
    assert mixing.mix(docs.limit(0)).count() == 0
