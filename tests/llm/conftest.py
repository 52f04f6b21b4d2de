"""Small document tables with odd rows, for every text operator."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, _salt int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds ``documents`` from texts; the last two columns clash with names that operators use themselves."""

    def make(texts, sources=None, langs=None, ids=None):
        n = len(texts)
        rows = [
            (
                ids[i] if ids else i,
                t,
                langs[i] if langs else None,
                sources[i] if sources else f"s{i % 3}",
                len(t) if t else None,
                "x",
                i,
            )
            for i, t in enumerate(texts)
        ]
        return spark.createDataFrame(rows, SCHEMA).repartition(3) if n else spark.createDataFrame([], SCHEMA)

    return make


@pytest.fixture(scope="session")
def stored_texts(spark, data_root):
    """(doc_id, text) of the small stored table, as a dict."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
