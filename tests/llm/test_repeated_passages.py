from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from leaklens.llm.queries import distinct_passages
from leaklens.llm.repeated_passages import OFTEN, SuffixLevels, _anchor_rows, without_repeated_passages


def expected(texts, length=50):
    first, out = {}, {}
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        own = {raw[k : k + length] for k in range(len(raw) - length + 1)}
        for k in range(len(raw) - length + 1):
            if raw[k : k + length] in first:
                gone[k : k + length] = True
        for part in own:
            first.setdefault(part, i)
        left = bytes(b for b, g in zip(raw, gone, strict=False) if not g)
        out[i] = (len(raw), int(gone.sum()), int((gone[:-1] < gone[1:]).sum() + gone[0]), left)
    return out


def found(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect()}


def check(make_docs, texts):
    assert found(without_repeated_passages(make_docs(texts))) == expected(dict(enumerate(texts)))


def test_passages_cut_from_a_common_source(make_docs):
    draw = np.random.default_rng(1)
    source = "".join(draw.choice(list("abcdefgh é"), 3000))
    texts = []
    for _ in range(150):
        parts = []
        for _ in range(draw.integers(1, 5)):
            at, n = draw.integers(0, 2900), draw.integers(1, 140)
            parts += [source[at : at + n], "".join(draw.choice(list("xyz"), draw.integers(0, 30)))]
        texts.append("".join(parts))
    check(make_docs, texts)


def test_odd_texts(make_docs):
    page = "The quick brown fox jumps over the lazy dog, then naps until evening."
    texts = [None, "", page[:49], page[:50], page[1:51], page, page + page, "a" * 500, "b" + "a" * 49, "ab" * 200, "ba" * 30]
    texts += ["é" * 25, "é" * 24 + "x", "\U0001f511" * 40, page[:49], page * 3000 + "!", "x" * 49 + "\0", "x" * 49 + "\0" * 9]
    check(make_docs, texts)


def with_common_line(n):
    """Random texts around one line that all of them hold."""
    draw = np.random.default_rng(2)
    line = "This line stands in every document, whatever surrounds it there."
    return ["".join(draw.choice(list("abcdefgh "), 90)) + line + "".join(draw.choice(list("abcdefgh "), 90)) for _ in range(n)]


def test_a_line_in_every_document(make_docs):
    check(make_docs, with_common_line(400))


def test_anchors_of_a_frequent_gram_are_dealt_to_many_tasks():
    rows = pa.record_batch([pa.array(range(400), pa.int64()), pa.array(with_common_line(400))], ["id", "text"])
    most = 0
    for part in _anchor_rows(rows, 1 << 12):
        for place, gram in zip(part["range"].to_pylist(), part["gram"].to_pylist(), strict=True):
            if place >= 0:
                most = max(most, np.unique(np.frombuffer(gram, "<u8"), return_counts=True)[1].max())
    assert most <= OFTEN + 2


def test_empty_null_and_repeated_keys(make_docs):
    assert without_repeated_passages(make_docs([])).count() == 0
    body = "0123456789" * 7
    rows = without_repeated_passages(make_docs([body] * 4, ids=[None, 5, 5, 6])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (5, 0), (5, 0), (6, 70)]


def test_levels_shrink_geometrically():
    index, seen = SuffixLevels(), set()
    for n in range(200):
        batch = np.random.default_rng(n).integers(0, 5000, 50).astype(np.uint64)
        assert index.add(batch).tolist() == [int(x) in seen for x in batch]
        seen |= set(batch.tolist())
        sizes = [len(level) for level in index.levels]
        assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:], strict=False))


def test_stored_documents(spark, data_root, stored_texts):
    want = expected(stored_texts)
    rows = distinct_passages(spark, f"{data_root}/sf0.001").collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == {
        i: (*w[:3], hashlib.sha256(w[3]).hexdigest()) for i, w in want.items()
    }
