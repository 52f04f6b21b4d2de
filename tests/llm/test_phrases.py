from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from leaklens.llm import phrases as module
from leaklens.llm.phrases import top_collocations


def expected(rows, top=2000):
    """The same report, worked out phrase by phrase."""
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        ranked = []
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        for p, a in chosen.items():
            if any(100 * b >= 80 * a for q, b in chosen.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top]):
            out.append((lang, i + 1, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def found(docs):
    return sorted(tuple(r) for r in top_collocations(docs).collect())


def texts():
    # Made-up texts: a small vocabulary with set phrases, all kinds of separators, and odd ones.
    draw = random.Random(7)
    words = [*"abcdefgh", "É", "éa", "New", "york", "x y", "\x00"]
    out = []
    for _ in range(150):
        parts = []
        for _ in range(draw.randrange(40)):
            parts.append(draw.choice([draw.choice(words), "New York", "as soon as possible", "a  b"]))
            parts.append(draw.choice([" ", " ", " ", "\t", ", ", ".", "\n", "!?"]))
        out.append("".join(parts))
    return [*out, None, "", " ", "...", "ha " * 3000]


@pytest.mark.parametrize("broadcast", [1_000_000, 0])
def test_equals_counting_every_phrase(make_docs, monkeypatch, broadcast):
    monkeypatch.setattr(module, "BROADCAST_ROWS", broadcast)
    own = texts()
    langs = [("en", "fr", None)[i % 3 if i % 5 else 0] for i in range(len(own))]
    want = expected(zip(own, langs, strict=True))
    assert found(make_docs(own, langs=langs)) == want
    assert {r[0] for r in want} == {"en", "fr", "und"} and any(r[2].count(" ") == 3 for r in want)


def test_without_rows_or_frequent_phrases(make_docs):
    assert found(make_docs([])) == []
    assert found(make_docs(["a b c", None])) == []
