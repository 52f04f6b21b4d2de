from __future__ import annotations

import re

import numpy as np
import pytest

from leaklens.llm import similar_texts as module
from leaklens.llm.components import components
from leaklens.llm.queries import similar_documents
from leaklens.llm.similar_texts import similar_texts, sketch_groups


def expected(texts, words=4, percent=85):
    sets = {}
    for i, t in texts.items():
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if x]
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in texts}
    ids = sorted(texts)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def edited_copies(n, seed, words=120, most=12):
    """Texts with some words replaced, so that many pairs lie near the limit and links form chains."""
    draw = np.random.default_rng(seed)
    base = [f"w{i}" for i in draw.integers(0, 5000, words)]
    out = []
    for _ in range(n):
        own = list(base)
        for at in draw.integers(0, words, draw.integers(0, most)):
            own[at] = f"x{draw.integers(0, 40)}"
        out.append(" ".join(own))
    return out


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_groups_match_all_pairs(make_docs, words, percent):
    texts = edited_copies(120, 1) + edited_copies(60, 2, words=30, most=3) + edited_copies(40, 3, words=700, most=40)
    texts += [None, "", " \n", "one", "One", "one two", "a b c d", "A  b\tc d", "a b c e", "x " * 30_000, "x " * 20_000 + "y"]
    assert found(similar_texts(make_docs(texts), words, percent)) == expected(dict(enumerate(texts)), words, percent)


def test_large_groups_are_compared_in_blocks(make_docs, monkeypatch):
    texts = edited_copies(90, 4)
    monkeypatch.setattr(module, "COMPARED", 1500)
    assert found(similar_texts(make_docs(texts), 4, 85)) == expected(dict(enumerate(texts)))


def test_sketch_keys_are_shuffled_once(spark, capsys):
    chunks = spark.createDataFrame([(1, 7), (1, 5), (1, 5), (2, 7), (3, 8), (3, 8), (4, 9), (4, 7)], "key bigint, node bigint")
    groups = sketch_groups(chunks)
    assert sorted(map(tuple, groups.collect())) == [(5, 5), (5, 7), (7, 7), (7, 9)]
    capsys.readouterr()
    sketch_groups(chunks).explain()
    assert capsys.readouterr().out.count("hashpartitioning(key") == 1


def test_empty_table_and_repeated_rows(make_docs):
    assert similar_texts(make_docs([])).count() == 0
    assert similar_texts(make_docs(["a b c d e f"] * 3, ids=[5, 5, 3])).collect().count((5, 2, 3)) == 2


def test_components_of_chains_and_stars(spark):
    draw = np.random.default_rng(7)
    names = draw.integers(-(2**62), 2**62, 900).tolist()
    links = [(names[i], names[i + 1]) for i in range(499)] + [(names[500], names[i]) for i in range(501, 800)]
    links += [(names[800], names[801]), (names[801], names[802]), (names[802], names[800]), (names[803], names[803])]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert len(roots) == 803
    for part in (names[:500], names[500:800], names[800:803]):
        assert len({roots[n] for n in part}) == 1
    assert len(set(roots.values())) == 3


def test_stored_documents(spark, data_root, stored_texts):
    assert found(similar_documents(spark, f"{data_root}/sf0.001")) == expected(stored_texts)
