"""Packing token sequences of fixed length from whole documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaklens.llm.arrow_text import returns_memory
from leaklens.llm.groups import stored
from leaklens.llm.tokens import encoded, word_encoder

#: Pieces that one task packs.  Each task leaves at most about one sequence unfilled.
PACKED_TOGETHER = 100_000


def cut_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, key: str = "doc_id", text: str = "text", lean: bool = False
) -> DataFrame:
    """Token counts of every document, cut only where it exceeds ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers).  A null text counts as empty and is its closing ``end_id`` alone.
    ``lean`` takes less memory and more time: tasks encode smaller slices of text and keep
    no words for the next task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @returns_memory
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ends, ids in encoded(batches, "text", shared.value, end_id, (1 if lean else 4) << 20):
            sizes = np.diff(ends, prepend=0)
            n = -(-sizes // capacity)
            row = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(capacity, sizes[row] - start)
            at = (ends - sizes)[row] + start
            crc = [zlib.crc32(ids[a : a + k]) for a, k in zip(at.tolist(), length.tolist(), strict=True)]
            yield pa.record_batch(
                [rows.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                ["id", "piece", "start", "length", "ids_crc32"],
            )
        if lean:
            word_encoder.cache_clear()

    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    out = rows.mapInArrow(pieces, "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")
    return out.withColumnRenamed("id", key)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for every item: largest items first, each into the fullest bin that has room."""
    bins = np.zeros(len(sizes), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by the room they have left
    rooms = made = 0  # rooms: bit r is set while a bin has room r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fit = rooms >> size
        if fit:
            room = size + (fit & -fit).bit_length() - 1
            bin_ = waiting[room].pop()
            if not waiting[room]:
                rooms ^= 1 << room
        else:
            room, bin_, made = capacity, made, made + 1
        bins[item] = bin_
        if room > size:
            waiting[room - size].append(bin_)
            rooms |= 1 << room - size
    return bins


def improve(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty underfull bins by local search.

    The emptiest bin gives away documents: it moves one to a bin with room, or
    swaps one or two of its documents for a smaller one.  Every exchange makes the
    fuller bin fuller, so the sum of squared fills grows and the search ends.  A bin
    that has nothing left to give stays as it is and the next one is tried.
    """
    bins = bins.copy()
    fill = np.bincount(bins, sizes, minlength=bins.max(initial=-1) + 1).astype(np.int64)
    items = np.flatnonzero(fill[bins] < capacity)
    done = np.zeros(len(fill), bool)
    while True:
        open_ = np.flatnonzero((fill > 0) & (fill < capacity) & ~done)
        if len(open_) < 2:
            return bins
        source = open_[np.argmin(fill[open_])]
        while fill[source]:
            own = items[bins[items] == source]
            other = items[(bins[items] != source) & (fill[bins[items]] >= fill[source]) & (fill[bins[items]] < capacity)]
            room = capacity - fill[bins[other]]
            give = [(own[i],) for i in range(len(own))]
            give += [(own[i], own[j]) for i in range(min(len(own), 40)) for j in range(i)]
            best = (0, (), -1, False)
            for out in give:
                gain = int(sizes[list(out)].sum())
                if len(other) and len(out) == 1 and (fits := np.flatnonzero(room >= gain)).size:
                    best = max(best, (gain, out, int(other[fits[np.argmin(room[fits])]]), False), key=lambda x: x[0])
                net = gain - sizes[other]
                if (fits := np.flatnonzero((net > 0) & (net <= room))).size:
                    k = fits[np.argmax(net[fits])]
                    best = max(best, (int(net[k]), out, int(other[k]), True), key=lambda x: x[0])
            net, out, partner, swapped = best
            if not net:
                break
            target = bins[partner]
            if swapped:
                bins[partner] = source
            bins[list(out)] = target
            fill[target] += net
            fill[source] -= net
        done[source] = True


def pack(pieces: DataFrame, capacity: int = 2048, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``key``, ``piece``, ``length``, ...) of at most ``capacity`` tokens.

    The pieces are dealt at random to tasks that each pack ``PACKED_TOGETHER`` of
    them, by best fit and then local search.  Offsets leave no gaps.  An empty table
    gives an empty one; repeated rows are packed like any others.
    """
    pieces = stored(pieces, "pieces")
    tasks = -(-pieces.count() // PACKED_TOGETHER) or 1
    schema = f"{', '.join(f'`{n}` {t}' for n, t in pieces.dtypes)}, sequence_id bigint, offset bigint"

    def packed(group: pa.Table) -> pa.Table:
        # Tasks may see their rows in any order; sorted, a repeated run packs alike.
        group = group.sort_by([(key, "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sizes = group["length"].to_numpy()
        bins = improve(sizes, best_fit(sizes, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.r_[True, np.diff(bins[order]) > 0]
        offset = np.empty(len(sizes), np.int64)
        offset[order] = before - before[first][np.cumsum(first) - 1]
        number = group["task"][0].as_py()
        group = group.drop_columns(["task"]).append_column("sequence_id", pa.array(bins + (number << 32)))
        return group.append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("task", F.pmod(F.xxhash64(key, "piece"), F.lit(tasks)))
    return dealt.groupBy("task").applyInArrow(packed, schema)
