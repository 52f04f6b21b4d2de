from __future__ import annotations

import re

import numpy as np

from leaklens.llm.queries import distinct_lines
from leaklens.llm.repeated_lines import without_repeated_lines


def one_edit(a, b):
    """Whether two word sequences are equal or one insertion, deletion or replacement apart."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = 0
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    return any(a[same + i :] == b[same + j :] for i, j in ((0, 0), (1, 1), (0, 1), (1, 0)))


def expected(texts, min_words=5):
    seen, out = [], {}
    for i, text in sorted(texts.items()):
        keep = []
        for line in text.split("\n") if text is not None else []:
            words = [w for w in re.split(r"[\x20\x09-\x0D]+", line) if w]
            near = len(words) >= min_words
            gone = words and any(words == w or near and len(w) >= min_words and one_edit(words, w) for w in seen)
            seen += [words] if words else []
            keep += [] if gone else [line]
        lines = text.count("\n") + 1 if text is not None else 0
        out[i] = (None if text is None else "\n".join(keep), lines, lines - len(keep))
    return out


def found(df):
    return {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in df.collect()}


def test_edits_of_random_lines(make_docs):
    draw = np.random.default_rng(4)
    texts = []
    for _ in range(60):
        lines = [" ".join(draw.choice(list("abc"), draw.integers(0, 9))) for _ in range(draw.integers(1, 6))]
        texts.append("\n".join(lines))
    assert found(without_repeated_lines(make_docs(texts))) == expected(dict(enumerate(texts)))


def test_odd_texts(make_docs):
    line = "this line has a number 17 in it"
    long = "word " * 20_000
    texts = [None, "", "\n\n", line, f"x\n{line.replace('17', '18')}\r\n  {line} ", f"very {line}\nx", long + "a", long + "b\nnew", line[5:], "\t\n \n"]
    got = found(without_repeated_lines(make_docs(texts)))
    assert got == expected(dict(enumerate(texts)))
    assert got[7] == ("new", 2, 1)


def test_template_lines_and_empty_table(make_docs):
    texts = [f"page {i} of the long annual report" for i in range(500)]
    assert sum(r[2] for r in found(without_repeated_lines(make_docs(texts))).values()) == 499
    assert without_repeated_lines(make_docs([])).count() == 0


def test_stored_documents(spark, data_root, stored_texts):
    assert found(distinct_lines(spark, f"{data_root}/sf0.001")) == expected(stored_texts)
