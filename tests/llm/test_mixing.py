from __future__ import annotations

import re
from collections import defaultdict

import pytest

from leaklens.llm.mixing import mixture


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Reshare by weight until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    rest, full, out = share * sum(sizes.values()), set(), {}
    while True:
        free = [s for s in order if s not in full]
        left = rest - sum(most * sizes[s] for s in full)
        out = {s: most * sizes[s] if s in full else left * weight[s] / sum(weight[x] for x in free) for s in order}
        above = {s for s in free if out[s] > most * sizes[s] + 1e-9}
        if not above:
            return out
        full |= above


def check(rows, texts, sources):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    total = defaultdict(int)
    for i, s in sources.items():
        total[s] += size[i]
    want, taken = targets(total), defaultdict(int)
    assert len(rows) == len(texts)
    for r in rows:
        s = sources[r.doc_id]
        words = sum(c.words for c in r.copies)
        assert (r.size, r.source_size) == (size[r.doc_id], total[s])
        assert r.target == pytest.approx(want[s])
        assert words <= 2 * r.size
        taken[s] += words
    for s in want:
        assert taken[s] == pytest.approx(want[s], abs=0.51)


def test_targets_are_met_for_odd_sources(make_docs):
    texts = ["w " * n for n in (5, 0, 700, 30, 30, 4, 9000, 1)] + [None, " one word "]
    sources = ["b", "b", "é", "a", "a", None, "z", "", "", None]
    docs = make_docs(texts, sources=sources)
    first = mixture(docs, block_words=64).collect()
    check(first, dict(enumerate(texts)), dict(enumerate(sources)))
    assert sorted(first) == sorted(mixture(docs.repartition(5), block_words=64).collect())


def test_shards_share_every_source(make_docs):
    docs = make_docs(["w " * 50] * 1200, sources=["big"] * 900 + ["small"] * 300)
    words = defaultdict(lambda: defaultdict(int))
    for r in mixture(docs, levels=2, block_words=100).collect():
        for c in r.copies:
            words[c.shard]["big" if r.doc_id < 900 else "small"] += c.words
    assert set(words) == {0, 1, 2, 3}
    sizes = [sum(w.values()) for w in words.values()]
    assert max(sizes) - min(sizes) <= 500
    assert all(w["small"] > 0.3 * sum(x["small"] for x in words.values()) / 4 for w in words.values())


def test_empty_tables(make_docs):
    assert mixture(make_docs([])).count() == 0
    assert [r.copies for r in mixture(make_docs([None, ""])).collect()] == [[], []]


def test_stored_documents(spark, data_root, stored_texts):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    check(mixture(docs).collect(), stored_texts, {r.doc_id: r.source for r in docs.collect()})
