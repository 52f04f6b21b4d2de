from __future__ import annotations

import hashlib
import zlib

import pytest

from leaklens.llm import manifest as module
from leaklens.llm.queries import manifest_proofs

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def levels(nodes, width):
    """All levels of a tree, from the leaves up."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + width]) for i in range(0, len(out[-1]), width)])
    return out


def climb(tree, at, folded, width):
    """(siblings on the way up, the root that follows from ``folded``)."""
    siblings = []
    for level in tree[:-1]:
        run = level[at - at % width : at - at % width + width]
        run_at, at = at % width, at // width
        siblings += run[:run_at] + run[run_at + 1 :]
        folded = digest(*run[:run_at], folded, *run[run_at + 1 :])
    return siblings, folded


def expected(rows, width):
    """Every row's proof, worked out on whole trees."""
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r["source"] == source), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        trees[source] = own, levels([leaf(r) for r in own], width)
    top = levels([trees[s][1][-1][0] for s in sources], width)
    out = []
    for k, source in enumerate(sources):
        own, tree = trees[source]
        for i, row in enumerate(own):
            claim = dict(row)
            if row["text"] and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 and row["doc_id"] is not None:
                claim["text"] = "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"])
            below, folded = climb(tree, i, leaf(claim), width)
            above, folded = climb(top, k, folded, width)
            root = top[-1][0]
            out.append((row["doc_id"], leaf(row), tree[-1][0], root, digest(*below, *above), folded, folded == root))
    return sorted(out, key=str)


def found(spark, tmp_path, docs, width=16):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = [r.asDict() for r in docs.select(*FIELDS).collect()]
    return sorted((tuple(r) for r in manifest_proofs(spark.read.parquet(str(tmp_path / 'documents.parquet')), width).collect()), key=str), rows


@pytest.mark.parametrize("width", [2, 16])
def test_equals_whole_trees(spark, make_docs, tmp_path, monkeypatch, width):
    # Odd rows on purpose: null and repeated ids, null and empty texts, a large source, many small ones.
    texts = [None, "", "Ab", "É a", "LONG " * 20_000, *(f"Text {i}" for i in range(300))]
    sources = [None, "", "é", "z", *["hot"] * 200, *(f"s{i % 40}" for i in range(101))]
    ids = [None, 5, 5, *range(100, 402)]
    monkeypatch.setattr(module, "PROVED", 50)
    got, rows = found(spark, tmp_path, make_docs(texts, sources=sources, ids=ids), width)
    assert got == expected(rows, width)
    assert {True, False} == {r[-1] for r in got}


def test_one_row_and_none(spark, make_docs, tmp_path):
    got, rows = found(spark, tmp_path / "one", make_docs(["A b"], ids=[3]))
    assert got == expected(rows, 16)
    assert got[0][1] == got[0][2] == got[0][3]
    assert found(spark, tmp_path / "none", make_docs([]))[0] == []


def test_many_sources_are_joined_by_shuffle(spark, make_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "BROADCAST_ROWS", 0)
    got, rows = found(spark, tmp_path, make_docs([f"T{i}" for i in range(60)], sources=[f"s{i % 20}" for i in range(60)]))
    assert got == expected(rows, 16)
