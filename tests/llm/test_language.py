from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from leaklens.llm.language import LanguageModel, identify_languages, learn_languages, suffix_automaton
from leaklens.llm.queries import document_languages

SAMPLES = {"en": "the cat and the dog were in the house with the old man", "de": "der Hund und die Katze waren im Haus mit dem alten Mann"}


def plain_phrases(model, text, sample):
    """Greedy phrases of a text, by looking for substrings."""
    have, n, at = model.symbols(sample)[0].tolist(), 0, 0
    have = ",".join(map(str, have)).join(",,")
    symbols = model.symbols(text)[0].tolist()
    while at < len(symbols):
        end = at + 1
        while end < len(symbols) and "," + ",".join(map(str, symbols[at : end + 1])) + "," in have:
            end += 1
        n, at = n + 1, end
    return n


def test_automaton_accepts_exactly_the_substrings():
    symbols = np.random.default_rng(1).integers(0, 3, 60).tolist()
    table, have = suffix_automaton(symbols, 3), {tuple(symbols[a:b]) for a in range(60) for b in range(a, 61)}
    for _ in range(2000):
        word = np.random.default_rng(_).integers(0, 3, _ % 9).tolist()
        state = 1
        for c in word:
            state = table[state, c]
        assert (state > 0) == (tuple(word) in have)


def test_phrases_match_a_plain_parse():
    model = LanguageModel(SAMPLES)
    for text in ("the dog", "Mann, Hund; the old Haus!", "zzz qqq", "a", "ß Ö 12 3"):
        symbols = model.symbols(text)[0]
        got = model.phrases(symbols, np.array([0]), np.array([len(symbols)]))[:, 0].tolist()
        assert got == [plain_phrases(model, text, SAMPLES[name]) for name in ("de", "en")]


def test_odd_texts():
    model = LanguageModel(SAMPLES)
    texts = ["", "123 !?", "the old house", "der alte Hund", "the man and " * 20_000, "日本語"]
    names, score = model.identify(pa.array(texts))
    assert names[:5] == ["und", "und", "en", "de", "en"] and names[5] in SAMPLES
    assert score.min() >= 0 and score.max() <= 1 and score[0] == 0


def test_tables_with_nulls_and_without_rows(make_docs):
    docs = make_docs([None, "", "the old house", "the old house"], langs=["en", None, "en", None])
    got = identify_languages(docs, learn_languages(docs), F.col("doc_id")).collect()
    assert sorted((r.carried, r.lang_pred) for r in got) == [(0, "und"), (1, "und"), (2, "en"), (3, "en")]
    assert learn_languages(make_docs([])) is None
    assert identify_languages(make_docs(["a"]), None, F.lit(1)).first().lang_pred == "und"
    assert identify_languages(make_docs([]), LanguageModel(SAMPLES), F.struct("*")).count() == 0


def test_held_out_accuracy(spark, data_root):
    found = document_languages(spark, f"{data_root}/sf0.01").toPandas()
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang").toPandas()
    both = found.merge(truth, on="doc_id")
    assert len(both) == len(truth)
    assert (both.held_out == [zlib.crc32(str(i).encode()) % 4 == 2 for i in both.doc_id]).all()
    held_out = both[both.held_out & both.lang.notna()]
    assert (held_out.lang == held_out.lang_pred).mean() > 0.97
