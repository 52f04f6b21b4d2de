"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur somewhere in sample text
of a language.  The better the language fits, the longer the phrases and the fewer
of them; phrases are weighed by the bits it takes to point into the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaklens.llm.arrow_text import returns_memory, text_slices

UNDETERMINED = "und"
#: Symbols parsed in one run; all runs advance together.  A run's end closes a phrase.
RUN = 1024


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """The transitions (states x width) of the automaton that accepts every substring of ``symbols``.

    State 0 is dead and state 1 the start.
    """
    follow: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [-1, 0], 1
    for c in symbols:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(1)
        at, last = last, new
        while at and c not in follow[at]:
            follow[at][c] = new
            at = link[at]
        if not at:
            continue
        old = follow[at][c]
        if length[old] == length[at] + 1:
            link[new] = old
            continue
        twin = len(follow)
        follow.append(dict(follow[old]))
        length.append(length[at] + 1)
        link.append(link[old])
        link[old] = link[new] = twin
        while at and follow[at].get(c) == old:
            follow[at][c] = twin
            at = link[at]
    table = np.zeros((len(follow), width), np.int32)
    for state, steps in enumerate(follow):
        for c, to in steps.items():
            table[state, c] = to
    return table


class LanguageModel:
    """One substring automaton per language over a shared alphabet of case-folded letters.

    Symbol 0 stands for any run of other characters, the last one for unknown letters.
    """

    def __init__(self, samples: dict[str, str], alphabet_size: int = 120):
        self.languages = sorted(samples)
        points = np.array([chr(c).isalpha() for c in range(0x110000)])
        letters = {c for text in samples.values() for c in text.lower() if c.isalpha()}
        common = sorted(letters, key=lambda c: (-sum(t.lower().count(c) for t in samples.values()), c))[:alphabet_size]
        self.width = len(common) + 2
        self.symbol = np.where(points, self.width - 1, 0).astype(np.uint8)
        for n, c in enumerate(common):
            for form in {c, *c.upper()}:
                if form.lower() == c:
                    self.symbol[ord(form)] = n + 1
        tables, starts, total = [np.zeros((1, self.width), np.int32)], [], 1
        for name in self.languages:
            own = suffix_automaton(self.symbols(samples[name])[0].tolist(), self.width)[1:]
            own[:, -1] = 0
            tables.append(np.where(own, own + (total - 1), 0))
            starts.append(total)
            total += len(own)
        # States are stored as places in the flat table.
        self.steps = (np.concatenate(tables) * self.width).astype(np.int32).ravel()
        self.starts = np.array(starts, np.int32) * self.width
        first = self.steps[self.starts[:, None] + np.arange(self.width)] if starts else np.zeros((0, self.width), np.int32)
        self.restart = np.where(first, first, self.starts[:, None]).astype(np.int32)
        self.bits = np.log2([len(samples[name]) + 2 for name in self.languages])

    def symbols(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of a text, and which of its code points they stand for."""
        raw = self.symbol[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
        keep = (raw > 0) | (np.roll(raw, 1) > 0)
        return raw[keep], np.flatnonzero(keep)

    def phrases(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """(language x run) phrases needed for each of the given runs of symbols."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        n, count = len(self.languages), np.zeros((len(self.languages), len(sizes)), np.int32)
        state = np.repeat(self.starts[:, None], len(sizes), axis=1)
        active = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0))), side="left")
        rows = np.arange(n)[:, None]
        for t, k in enumerate(active.tolist()):
            c = symbols[starts[:k] + t]
            to = self.steps[state[:, :k] + c]
            stuck = to == 0
            count[:, :k] += stuck | (state[:, :k] == self.starts[:, None])
            state[:, :k] = np.where(stuck, self.restart[rows, c], to)
        out = np.empty_like(count)
        out[:, order] = count
        return out

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language and score of every text."""
        sizes = np.asarray(pc.utf8_length(texts), dtype=np.int64)
        symbols, at = self.symbols("".join(texts.to_pylist()))
        doc = np.searchsorted(np.cumsum(sizes), at, side="right")
        has_letter = np.bincount(doc[symbols > 0], minlength=len(sizes)) > 0
        length = np.bincount(doc, minlength=len(sizes))
        runs = -(-length // RUN)
        owner = np.repeat(np.arange(len(sizes)), runs)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
        starts = (np.cumsum(length) - length)[owner] + number * RUN
        need = self.phrases(symbols, starts, np.minimum(RUN, length[owner] - number * RUN))
        cost = np.stack([np.bincount(owner, row, minlength=len(sizes)) for row in need * self.bits[:, None]])
        best = cost.argmin(axis=0)
        low = np.partition(cost, 1, axis=0)[:2] if len(cost) > 1 else np.stack([cost[0] * 0, cost[0] * 0 + 1])
        score = np.where(has_letter, 1 - low[0] / np.maximum(low[1], 1e-9), 0.0)
        return [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, has_letter, strict=True)], score


def learn_languages(labelled: DataFrame, texts: int = 80, characters: int = 500, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Fit the model on a bounded sample: ``characters`` of each of ``texts`` different texts per language.

    The sample is chosen by a hash of the texts alone.  Rows without text or
    language are left out; None if nothing remains.
    """
    rows = labelled.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.xxhash64(text).alias("pick"), F.substring(text, 1, characters).alias("text")
    )
    first = Window.partitionBy("lang").orderBy("pick")
    chosen = rows.select("lang", "pick").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= texts)
    found = rows.join(F.broadcast(chosen), ["lang", "pick"]).groupBy("lang", "pick").agg(F.min("text").alias("text")).collect()
    samples: dict[str, str] = {}
    for r in sorted(found):
        samples[r.lang] = samples.get(r.lang, "") + r.text + "\n"
    return LanguageModel(samples) if samples else None


def identify_languages(docs: DataFrame, model: LanguageModel | None, carry: Column, text: str = "text") -> DataFrame:
    """``carried``, ``lang_pred`` and ``score`` for every row, from its whole text alone.

    ``carry`` is an expression over the columns of ``docs`` that comes along, such as a
    key or ``F.struct("*")``.

    ``score`` is the share of bits that the best language saves against the second
    best, 0 to 1.  A null text, one without letters, and any text when nothing was
    learned are ``und`` with score 0; ties go to the first language by name.
    """
    rows = docs.select(carry.alias("carried"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    if model is None:
        return rows.select("carried", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @returns_memory
    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 4 << 20):
                names, score = shared.value.identify(part.column("text"))
                yield pa.record_batch([part.column("carried"), pa.array(names, pa.string()), pa.array(score)], ["carried", "lang_pred", "score"])

    schema = rows.select("carried").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(identified, schema)
