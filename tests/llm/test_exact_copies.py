from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from leaklens.llm import exact_copies as module
from leaklens.llm.exact_copies import exact_copies
from leaklens.llm.queries import document_copies

LONG = "word " * 50_000
TEXTS = [None, "", " ", "a b", "a\n\tb", "a  b", "a b", " a b", LONG + "x", LONG + "y", LONG + "x", "a b", "\x0b", "c"]


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected(texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[normal(t)].append(i)
    return {i: (min(groups[normal(t)]), len(groups[normal(t)]), i == min(groups[normal(t)])) for i, t in texts.items()}


def found(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in df.collect()}


def test_copies_of_odd_texts(make_docs, monkeypatch):
    docs = make_docs(TEXTS)
    want = expected(dict(enumerate(TEXTS)))
    assert found(exact_copies(docs, F.lit(1))) == want
    monkeypatch.setattr(module, "BROADCAST_ROWS", 0)
    assert found(exact_copies(docs, F.lit(1))) == want


def test_carries_whole_rows_with_clashing_names(make_docs):
    docs = make_docs(["a", "a", "b"])
    rows = exact_copies(docs, F.struct("*")).where("kept").select("carried.*")
    assert rows.columns == docs.columns
    assert sorted(r.doc_id for r in rows.collect()) == [0, 2]


def test_empty_table_null_and_repeated_ids(make_docs):
    assert exact_copies(make_docs([]), F.lit(1)).count() == 0
    got = exact_copies(make_docs(["a", "a", "a", "a"], ids=[None, 5, 5, 7]), F.lit(1)).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 1, True), (5, 5, 3, True), (5, 5, 3, True), (7, 5, 3, False),
    ]


def test_stored_documents(spark, data_root, stored_texts):
    rows = document_copies(spark, f"{data_root}/sf0.001").collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected(stored_texts)
    for r in rows:
        assert r.text_sha256 == hashlib.sha256(normal(stored_texts[r.doc_id]).encode()).hexdigest()
