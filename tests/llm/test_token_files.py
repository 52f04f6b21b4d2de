from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from leaklens.llm.queries import TOKENIZER, packed_sequences, token_ids
from leaklens.llm.packing import best_fit, cut_pieces, improve, pack
from leaklens.llm.token_files import decode_ids, encode_ids, read_token_files, write_token_files
from leaklens.llm.tokens import tokenizer_file

TEXTS = [
    None, "", " \n ", "Don't stop, 3.14!", "<|endoftext|> <|ENDOFTEXT|>x", "É.a é, é, İ ſ  \x1c,",
    "word " * 5000, "a" * 3000, "x.,. y,.", "Don't stop, 3.14!",
]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_file(TOKENIZER)


def plain_ids(definition, text, end):
    return [*Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("n,most", [(0, 1), (1, 1), (7, 300), (5000, 70_000), (200_000, 1 << 25)])
def test_code_round_trip(n, most):
    ids = np.random.default_rng(n).integers(0, most, n).astype("<u4")
    assert decode_ids(*encode_ids(ids), n).tolist() == ids.tolist()


def test_files_hold_the_tokenizers_ids(spark, make_docs, definition, tmp_path):
    write_token_files(make_docs(TEXTS), str(tmp_path / "ids"), definition, 2)
    got = read_token_files(spark, str(tmp_path / "ids"), lambda ids: (ids.tolist(),), "ids array<bigint>")
    start = 0
    for r, text in zip(sorted(got.collect()), TEXTS, strict=True):
        want = plain_ids(definition, text, 2)
        assert (r.start, r.n_tokens, r.ids) == (start, len(want), want)
        start += len(want)


def test_empty_table(spark, make_docs, definition, tmp_path):
    write_token_files(make_docs([]), str(tmp_path / "none"), definition, 2)
    assert read_token_files(spark, str(tmp_path / "none"), lambda ids: (1,), "x int").count() == 0
    assert pack(cut_pieces(make_docs([]), definition, 0)).count() == 0


def test_stored_documents(spark, data_root, stored_texts, definition):
    start = 0
    for r in sorted(token_ids(spark, f"{data_root}/sf0.001").collect()):
        ids = np.array(plain_ids(definition, stored_texts[r.doc_id], 2), "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def check_sequences(rows, texts, definition, capacity=2048):
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        ids = np.array(plain_ids(definition, text, 0), "<u4")
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            part = ids[n * capacity : (n + 1) * capacity]
            assert (r.piece, r.start, r.length, r.ids_crc32) == (n, n * capacity, len(part), zlib.crc32(part))
        assert len(pieces[i]) == -(-len(ids) // capacity)
    return len(sequences), sum(r.length for r in rows)


def test_packed_documents(spark, data_root, make_docs, stored_texts, definition):
    check_sequences(pack(cut_pieces(make_docs(TEXTS), definition, 0)).collect(), dict(enumerate(TEXTS)), definition)
    n, tokens = check_sequences(packed_sequences(spark, f"{data_root}/sf0.001").collect(), stored_texts, definition)
    assert n <= 1.02 * tokens / 2048 + 1


def test_lean_pieces_are_the_same(make_docs, definition):
    docs = make_docs(TEXTS)
    assert sorted(cut_pieces(docs, definition, 0, lean=True).collect()) == sorted(cut_pieces(docs, definition, 0).collect())


def test_local_search_empties_bins():
    sizes = np.array([6, 6, 5, 5, 5, 4, 4, 4])
    start = best_fit(sizes, 13)
    better = improve(sizes, start, 13)
    assert np.bincount(better, sizes).max() <= 13
    assert len(set(better)) <= len(set(start))
    loose = np.arange(len(sizes))
    assert len(set(improve(sizes, loose, 13))) < len(sizes) - 3
