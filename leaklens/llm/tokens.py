"""Token ids of whole texts, with every distinct word encoded once.

The tokenizer drops white space and never merges across it, so a text's ids are
the ids of its words in order.  A task therefore splits its texts with Arrow,
encodes only words that it has not met yet, and looks the rest up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leaklens.llm.arrow_text import gather, list_parts, text_slices

#: Words of these letters are one token group each, whatever stands beside them.
PLAIN_WORD = "^[a-zß-öø-ÿ]+$"
KNOWN_WORDS = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file in ``folder`` (default: ``$TOKENIZER_DIR``), to ship to tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def splits_at_spaces(definition: str) -> bool:
    """Whether a tokenizer reads each word by itself: white space only separates and is dropped."""
    pre = json.loads(definition).get("pre_tokenizer") or {}
    steps = pre.get("pretokenizers", [pre])
    first = steps[0] if steps else {}
    return first.get("type") == "Split" and first.get("behavior") == "Removed" and bool(first.get("invert"))


class WordEncoder:
    """Encodes batches of texts; keeps the ids of up to ``KNOWN_WORDS`` words between batches."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        if not splits_at_spaces(definition):
            raise ValueError("the tokenizer must drop white space and split at it")
        self.tokenizer = Tokenizer.from_str(definition)
        vocab = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.ends_word[[i for t, i in vocab.items() if t.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def _learn(self, words: pa.Array) -> None:
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        easy, hard = words.filter(plain), words.filter(pc.invert(plain))
        sizes, ids = [], []
        for lo in range(0, len(easy), 500):
            group = easy.slice(lo, 500).to_pylist()
            got = np.array(self.tokenizer.encode(" ".join(group), add_special_tokens=False).ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[got]) + 1
            if len(ends) != len(group):
                raise ValueError("the tokenizer must end every word with a token that closes it")
            sizes.append(np.diff(ends, prepend=0))
            ids.append(got)
        for lo in range(0, len(hard), 10_000):
            got = [e.ids for e in self.tokenizer.encode_batch(hard.slice(lo, 10_000).to_pylist(), add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, got), np.int64, len(got)))
            ids.append(np.fromiter((i for x in got for i in x), np.uint32, int(sizes[-1].sum())))
        new = np.concatenate([np.zeros(0, np.int64), *sizes])
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(new) - new])
        self.sizes = np.concatenate([self.sizes, new])
        self.flat = np.concatenate([self.flat, *ids])
        self.words = pa.concat_arrays([self.words, easy, hard])

    def _index(self, words: pa.Array) -> np.ndarray:
        """The place of every distinct word in the table of known words."""
        at = pc.index_in(words, value_set=self.words)
        if at.null_count:
            if len(self.words) + at.null_count > KNOWN_WORDS:
                self._forget()
                self._learn(words)
            else:
                self._learn(words.filter(at.is_null()))
            at = pc.index_in(words, value_set=self.words)
        return np.asarray(at, dtype=np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids per text, all ids in order); a null text counts as empty."""
        offsets, words = list_parts(pc.ascii_split_whitespace(pc.fill_null(texts, "")))
        coded = words.dictionary_encode()
        raw, code = coded.dictionary, np.asarray(coded.indices, dtype=np.int64)
        # The ids of special tokens are matched before letters are folded, so such words stay as typed.
        word = pc.if_else(pc.match_substring(raw, "<|"), raw, pc.ascii_lower(raw))
        # A comma or full stop after a letter or digit is a token group of its own.
        tail = pc.extract_regex(word, r"[a-z0-9](?P<tail>[.,]+)$")
        tail = pc.fill_null(pc.struct_field(tail, "tail"), "")
        stem = pc.if_else(pc.equal(tail, ""), word, pc.replace_substring_regex(word, r"[.,]+$", ""))
        both = pa.concat_arrays([stem, tail]).dictionary_encode()
        at = self._index(both.dictionary)[np.asarray(both.indices, dtype=np.int64)]
        n = len(raw)
        pairs = np.stack([at[:n], at[n:]], axis=1).ravel()
        sizes = self.sizes[pairs]
        flat = gather(self.flat, self.starts[pairs], sizes)
        sizes = sizes.reshape(-1, 2).sum(axis=1) if n else np.zeros(0, np.int64)
        starts = np.cumsum(sizes) - sizes
        before = np.concatenate([[0], np.cumsum(sizes[code])])
        return np.diff(before[offsets]), gather(flat, starts[code], sizes[code])


@lru_cache(1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(definition)


def encoded(
    batches: Iterator[pa.RecordBatch], text: str, definition: str, end_id: int, limit: int = 4 << 20
) -> Iterator[tuple]:
    """(rows, ends, ids) per slice of the batches: text ``i`` holds ``ids[ends[i - 1]:ends[i]]``, closed by ``end_id``.

    A slice has about ``limit`` bytes of text: larger ones take more memory and less time.
    """
    encoder = word_encoder(definition)
    for batch in batches:
        for rows in text_slices(batch, text, limit):
            sizes, ids = encoder.encode(rows.column(text))
            yield rows, np.cumsum(sizes + 1), np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
            pa.default_memory_pool().release_unused()
