"""Removing passages that an earlier document already holds, byte for byte.

A suffix array over every byte would be many times the text.  Here only suffixes at
anchors are indexed: the positions whose hashed gram is the smallest in some window
of ``LENGTH`` bytes.  Equal passages have equal anchors, and no passage of ``LENGTH``
bytes is without one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaklens.llm.arrow_text import list_parts, mix64, text_slices
from leaklens.llm.groups import stored
from leaklens.llm.similar_texts import _runs

#: Bytes that must agree, bytes of the gram that chooses anchors, and grams in a window.
LENGTH, GRAM = 50, 20
WINDOW = LENGTH - GRAM + 1
#: Text bytes whose anchors one task indexes at a time, and passages that one task compares.
INDEXED, COMPARED = 16 << 20, 1 << 20
#: Text bytes that a task works on at a time; its arrays take some 40 times that.
SLICE = 2 << 20
#: Anchors with one gram in a slice of texts from which on they are dealt out by their surroundings.
OFTEN = 16
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class SuffixLevels:
    """A growing index of suffixes, as sorted arrays of which each is at least twice the next.

    A suffix is known by the hash of the bytes around its anchor.  A new batch is
    sorted, looked up in every level and added as a level of its own; levels of like
    size are merged, so each suffix is merged only a logarithmic number of times.
    """

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> np.ndarray:
        """Add hashes and say which of them were known before."""
        known = np.zeros(len(batch), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, batch), len(level) - 1)
            known |= level[at] == batch
        new = np.unique(batch[~known])
        while self.levels and len(new) and len(self.levels[-1]) < 2 * len(new):
            new = np.sort(np.concatenate([self.levels.pop(), new]), kind="stable")
        if len(new):
            self.levels.append(new)
        return known


def _spread(values: np.ndarray, width: int, best) -> np.ndarray:
    """The minimum or maximum (``best``) of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return best(values[:-rest], values[rest:]) if rest else values


def _words(raw: np.ndarray, n: int) -> np.ndarray:
    """The eight bytes from each of the first ``n`` positions on, as one number."""
    out = np.empty(n, np.uint64)
    for i in range(8):
        part = out[i::8]
        part[:] = np.frombuffer(raw, "<u8", len(part), i)
    return out


def _ranked(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(gram, rank of the gram) from every position on, and the least rank in the ``LENGTH`` bytes from there on."""
    n = len(raw) - GRAM + 1
    padded = np.concatenate([raw, np.zeros(24, np.uint8)])
    eight = _words(padded, n + 16)
    gram = eight[:n] * BASE ^ (eight[8 : n + 8] + np.uint64(7)) * np.uint64(0xC2B2AE3D27D4EB4F)
    gram ^= (eight[16 : n + 16] & np.uint64((1 << 8 * (GRAM - 16)) - 1)) * np.uint64(0xD6E8FEB86659FD93)
    rank = ((gram ^ gram >> np.uint64(29)) * np.uint64(0x94D049BB133111EB) >> np.uint64(32)).astype(np.uint32)
    return gram, rank, _spread(rank, WINDOW, np.minimum)


def anchors(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(position, gram hash, document, bytes before, bytes behind) of every anchor in concatenated texts."""
    if len(raw) < LENGTH:
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    gram, rank, least = _ranked(raw)
    edge = np.zeros(WINDOW - 1, np.uint32)
    at = np.flatnonzero(_spread(np.concatenate([edge, least, edge]), WINDOW, np.maximum) == rank)
    doc = np.searchsorted(ends, at, side="right")
    whole = at + GRAM <= ends[doc]
    at, doc = at[whole], doc[whole]
    starts = np.concatenate([[0], ends])[doc]
    return at, mix64(gram[at]), doc, np.minimum(WINDOW - 1, at - starts), np.minimum(LENGTH, ends[doc] - at)


def _sums(raw: np.ndarray) -> np.ndarray:
    """Running sums whose differences are hashes of byte runs (see ``_run_hash``)."""
    power = np.full(len(raw) + 1, BASE)
    power[0] = 1
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * np.cumprod(power)[:-1])])


def _run_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray, back: np.ndarray) -> np.ndarray:
    """A hash of the bytes from ``start`` to ``end``; ``back`` holds the powers of ``INVERSE``."""
    return mix64((sums[end] - sums[start]) * back[start])


def _powers(n: int) -> np.ndarray:
    power = np.full(n + 1, INVERSE)
    power[0] = 1
    return np.cumprod(power)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes, end of each text) of a string column without nulls."""
    own = [t.encode("utf-8", "surrogatepass") for t in texts.to_pylist()]
    return np.frombuffer(b"".join(own), np.uint8), np.cumsum([len(t) for t in own])


def joined(ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans in order of document and start, with those of a document that overlap or touch made one."""
    order = np.lexsort((start, ids))
    ids, start, end = ids[order], start[order].astype(np.int64), end[order].astype(np.int64)
    if not len(ids):
        return ids, start, end
    document = np.cumsum(np.r_[0, ids[1:] != ids[:-1]]) << 32
    reach = np.maximum.accumulate(document + end)
    new = np.r_[True, (document + start)[1:] > reach[:-1]]
    return ids[new], start[new], (reach - document)[np.r_[new[1:], True]]


def _found(ids: np.ndarray, start: np.ndarray, end: np.ndarray, kind: int) -> pa.RecordBatch:
    columns = [pa.array(ids, pa.int64()), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))]
    return pa.record_batch([*columns, pa.array(np.full(len(ids), kind, np.int32))], ["id", "start", "end", "kind"])


def _column(group: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in group[name]])


def _packed(ranges: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row per key range, with the values of each column as bytes."""
    order = np.argsort(ranges, kind="stable")
    ranges = ranges[order]
    cuts = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]]) if len(ranges) else ranges
    for lo, hi in zip(cuts, [*cuts[1:], len(ranges)], strict=True):
        own = [pa.array([v[order[lo:hi]].tobytes()], pa.binary()) for v in columns.values()]
        yield pa.record_batch([pa.array([ranges[lo]], pa.int32()), pa.array([None], pa.int64()), *own], ["range", "id", *columns])


def _first_owner(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every row, the smallest id among rows with its key."""
    order = np.lexsort((ids, keys))
    new = np.r_[True, keys[order][1:] != keys[order][:-1]] if len(keys) else np.zeros(0, bool)
    out = np.empty_like(ids)
    out[order] = ids[order][new][np.cumsum(new) - 1]
    return out


GONE, ASK = 0, 1
ANCHORS = {"gram": "<u8", "full": "<u8", "owner": "<i8", "at": "<i4", "behind": "u1", "shared": "?"}
PASSAGES = {"passage": "<u8", "owner": "<i8", "at": "<i4"}


def _decided(ids: np.ndarray, start: np.ndarray, end: np.ndarray, columns: dict[str, str]) -> pa.RecordBatch:
    """Spans that need no further comparing: one row per document, in a range below 0, with the spans in the first column."""
    ids, start, end = joined(ids, start, end)
    first = np.flatnonzero(np.r_[len(ids) > 0, ids[1:] != ids[:-1]])
    spans = np.stack([start, end], axis=1).astype("<i4")
    own = pa.array([v.tobytes() for v in np.split(spans, first[1:])] if len(ids) else [], pa.binary())
    empty = [pa.nulls(len(own), pa.binary())] * (len(columns) - 1)
    low = pa.array(np.full(len(own), -1, np.int32))
    return pa.record_batch([low, pa.array(ids[first], pa.int64()), own, *empty], ["range", "id", *columns])


def _spans_of(decided: pa.Table, column: str) -> pa.RecordBatch:
    """The spans that ``_decided`` put into rows."""
    size = [len(x.as_buffer()) // 8 for x in decided[column]]
    spans = _column(decided, column, "<i4").reshape(-1, 2)
    return _found(np.repeat(decided["id"].to_numpy(), size), spans[:, 0], spans[:, 1], GONE)


def _ranges(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)


def _by_gram(gram: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order by gram and id, and the first and last row of every gram in it."""
    order = np.lexsort((ids, gram))
    ranked = gram[order]
    first = np.flatnonzero(np.r_[len(gram) > 0, ranked[1:] != ranked[:-1]])
    return order, first, np.r_[first[1:], len(gram)][: len(first)] - 1


def _dealt(gram: np.ndarray, full: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash that deals it out, whether its gram is known to be shared) of the anchors of some texts.

    Anchors meet by their gram.  Those of a frequent gram meet by all bytes around them
    instead, and only the ones of its smallest and greatest document also stand for the gram.
    """
    order, first, last = _by_gram(gram, ids)
    often = last - first + 1 >= OFTEN
    shared = np.zeros(len(gram), bool)
    shared[order] = np.repeat(often, last - first + 1)
    stand = order[np.concatenate([first[often], last[often]])]
    rows = np.concatenate([np.arange(len(gram)), stand])
    return rows, np.concatenate([np.where(shared, full, gram), gram[stand]]), np.concatenate([shared, np.zeros(len(stand), bool)])


def _anchor_rows(rows: pa.RecordBatch, ranges: int) -> Iterator[pa.RecordBatch]:
    """The anchors of some texts by key range; ranges below 0 hold what is decided among these texts alone."""
    raw, ends = _bytes_of(rows.column("text"))
    at, gram, doc, before, behind = anchors(raw, ends)
    ids = rows.column("id").to_numpy()[doc]
    full = mix64(_run_hash(_sums(raw), at - before, at + behind, _powers(len(raw))) + (before * 64 + behind).astype(np.uint64))
    known = ids > _first_owner(full, ids)
    at = at - np.concatenate([[0], ends])[doc]
    gone = known & (before + behind >= LENGTH)
    yield _decided(ids[gone], (at - before)[gone], (at + behind)[gone], ANCHORS)
    gram, full, ids, at, behind = (x[~known] for x in (gram, full, ids, at, behind))
    row, key, shared = _dealt(gram, full, ids)
    values = (gram[row], full[row], ids[row], at[row], behind[row], shared)
    yield from _packed(_ranges(key, ranges), {c: v.astype(t) for (c, t), v in zip(ANCHORS.items(), values, strict=True)})


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which anchors of a key range an earlier document holds with all bytes around them, and which only in part."""
    for group in _runs(batches, ["range"]):
        if group["range"][0].as_py() < 0:
            yield _spans_of(group, "gram")
            continue
        order = np.argsort(_column(group, "owner", ANCHORS["owner"]), kind="stable")
        gram, full, owner, at, behind, shared = (_column(group, c, t)[order] for c, t in ANCHORS.items())
        index, known, lo = SuffixLevels(), np.zeros(len(owner), bool), 0
        while lo < len(owner):  # a batch ends where a document does
            hi = int(np.searchsorted(owner, owner[min(lo + (1 << 18), len(owner)) - 1], side="right"))
            known[lo:hi] = index.add(full[lo:hi]) | (owner[lo:hi] > _first_owner(full[lo:hi], owner[lo:hi]))
            lo = hi
        start = at - np.minimum(WINDOW - 1, at)
        gone = known & (at + behind - start >= LENGTH)
        yield _found(*joined(owner[gone], start[gone], (at + behind)[gone]), GONE)
        del full, index, start, gone, behind
        gram, owner, at, shared = gram[~known], owner[~known], at[~known], shared[~known]
        order, first, last = _by_gram(gram, owner)
        shared[order] |= np.repeat(owner[order[first]] != owner[order[last]], last - first + 1)
        yield _found(owner[shared], at[shared], at[shared], ASK)
        del group, order
        pa.default_memory_pool().release_unused()


def _passage_rows(rows: pa.RecordBatch, ranges: int) -> Iterator[pa.RecordBatch]:
    """The passages whose least gram is asked for, by range of their hashes.

    Of the documents of these texts that hold a passage only the first one goes on, so
    no passage or gram fills a range, however many documents hold it.
    """
    raw, ends = _bytes_of(rows.column("text"))
    starts = np.concatenate([[0], ends])
    offsets, asked = list_parts(rows.column("asked"))
    asked = asked.to_numpy() + np.repeat(starts[:-1], np.diff(offsets))
    _, rank, least = _ranked(raw)
    chosen = np.full(len(rank), np.iinfo(np.uint32).max, np.uint32)
    chosen[asked] = rank[asked]
    at = np.flatnonzero(_spread(chosen, WINDOW, np.minimum) == least)
    doc = np.searchsorted(ends, at, side="right")
    whole = at + LENGTH <= ends[doc]
    at, doc = at[whole], doc[whole]
    passage = _run_hash(_sums(raw), at, at + LENGTH, _powers(len(raw)))
    ids, at = rows.column("id").to_numpy()[doc], at - starts[doc]
    gone = ids > _first_owner(passage, ids)
    yield _decided(ids[gone], at[gone], at[gone] + LENGTH, PASSAGES)
    values = {c: v[~gone].astype(t) for (c, t), v in zip(PASSAGES.items(), (passage, ids, at), strict=True)}
    yield from _packed(_ranges(passage[~gone], ranges), values)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages that an earlier document holds too."""
    for group in _runs(batches, ["range"]):
        if group["range"][0].as_py() < 0:
            yield _spans_of(group, "passage")
            continue
        passage, owner, at = (_column(group, c, t) for c, t in PASSAGES.items())
        gone = owner > _first_owner(passage, owner)
        yield _found(*joined(owner[gone], at[gone], at[gone] + LENGTH), GONE)


def _whole_spans(found: DataFrame) -> DataFrame:
    """One row per document with ``spans``: start and end of its found spans in order, those that overlap or touch made one."""
    in_order = Window.partitionBy("id").orderBy("start", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = found.withColumn("new", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = runs.groupBy("id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    in_turn = F.array_sort(F.collect_list(F.struct("start", "end")))
    return spans.groupBy("id").agg(F.flatten(F.transform(in_turn, lambda s: F.array(s["start"], s["end"]))).alias("spans"))


def _beside(docs: DataFrame, lists: DataFrame, name: str, how: str) -> DataFrame:
    """Join the numbers ``name`` of each document to its text; they go to every executor if they fill at most 32 MB."""
    lists = stored(lists, name)
    size = lists.agg(F.sum(4 * F.size(name) + 16)).first()[0] or 0
    return docs.join(F.broadcast(lists) if size <= 32 << 20 else lists, "id", how)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What an earlier document already holds: ``id``, ``text`` and ``spans`` for every row of ``docs``.

    ``spans`` lists start and end of each run in turn, in bytes of UTF-8; runs are in order and don't touch.
    They cover every byte that lies in a run of ``LENGTH`` bytes which also occurs in
    a document with a smaller ``key``.  Runs are judged on the input and never cross
    documents.  It is null where nothing repeats, for texts that are null (read as
    empty) or shorter than ``LENGTH``, and for rows without a key.  Rows that repeat a
    key are one document: they don't repeat each other.

    Tasks index the anchors of one range of hashes each, in order of ``key``.  An
    anchor whose surroundings an earlier document holds in full settles all passages
    around it.  Where only the gram agrees, the passages around it are compared by
    their hashes.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    long = texts.where(F.col("id").isNotNull() & (F.octet_length("text") >= LENGTH))
    ranges = (long.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0) // INDEXED + 1

    def keyed(make, batches, ranges):
        for batch in batches:
            for rows in text_slices(batch, "text", SLICE):
                yield from make(rows, ranges)

    def schema(columns):
        return "range int, id bigint, " + ", ".join(f"`{c}` binary" for c in columns)

    def spread(rows):
        return rows.repartition("range", "id").sortWithinPartitions("range")

    marks = "id bigint, start int, `end` int, kind int"
    rows = long.mapInArrow(lambda b: keyed(_anchor_rows, b, ranges), schema(ANCHORS))
    found = stored(spread(rows).mapInArrow(_indexed, marks), "passages")
    shared = found.where(F.col("kind") == ASK)
    parts = shared.count() * WINDOW // COMPARED + 1
    asked = _beside(long, shared.groupBy("id").agg(F.collect_list("start").alias("asked")), "asked", "inner")
    rows = asked.mapInArrow(lambda b: keyed(_passage_rows, b, parts), schema(PASSAGES))
    partly = spread(rows).mapInArrow(_compared, marks)
    return _beside(texts, _whole_spans(found.where(F.col("kind") == GONE).union(partly)), "spans", "left")


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The bytes that remain of every row: ``key``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (binary).

    See ``repeated_passages`` for what is removed.
    """

    def cut(batches):
        for batch in batches:
            for rows in text_slices(batch, "text", SLICE):
                out = []
                for body, spans in zip(rows.column("text").to_pylist(), rows.column("spans").to_pylist(), strict=True):
                    body, spans = body.encode("utf-8", "surrogatepass"), spans or []
                    edges = [0, *spans, len(body)]
                    kept = b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                    out.append((len(body), len(body) - len(kept), len(spans) // 2, kept))
                columns = [pa.array(v, t) for v, t in zip(zip(*out, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)]
                yield pa.record_batch([rows.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = repeated_passages(docs, key, text).select("id", "text", "spans")
    schema = "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return rows.mapInArrow(cut, schema).withColumnRenamed("id", key)
