"""Texts whose sets of word shingles are similar, joined on parity sketches.

Every shingle flips one bit of its text's sketch.  Two sketches therefore differ in
at most as many bits as the sets differ in shingles, and a similarity bounds that
number, D, for texts of about equal size.  If a sketch is cut into more than D
chunks, two similar texts agree in at least one: texts are joined on chunks, screened
by the Hamming distance of a shorter sketch, and verified on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaklens.llm.arrow_text import hash_strings, list_parts, mix64, returns_memory, text_slices
from leaklens.llm.components import components
from leaklens.llm.groups import kept, look_up, only_in, stored, with_group

#: Size bands that share one sketch layout (besides the band above them).
BANDS = 2
#: Shingles that one task compares at a time.
COMPARED = 1 << 21


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(set sizes, hashes of all distinct shingles, text by text and sorted within a text).

    Words are runs of anything but ASCII white space, with A-Z folded.  A text of
    fewer than ``words`` words has its whole sequence as its only shingle.
    """
    offsets, tokens = list_parts(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    coded = tokens.dictionary_encode()
    empty = np.asarray(pc.equal(coded.dictionary, ""), dtype=bool)
    code = np.asarray(coded.indices, dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    if empty.any():  # white space at the ends of a text leaves empty words
        full = ~empty[code]
        code, owner = code[full], owner[full]
    n = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(n) - n
    word = mix64(hash_strings(coded.dictionary))[code] if len(code) else np.zeros(0, np.uint64)
    width = np.minimum(n, words)
    shingle = np.zeros(len(word), np.uint64)
    for k in range(words):
        at = np.minimum(np.arange(len(word)) + k, len(word) - 1)
        shingle = np.where(k < width[owner], shingle * np.uint64(0x9E3779B97F4A7C15) + word[at], shingle)
    starts = np.arange(len(word)) - first[owner] <= (n - width)[owner]
    shingle, owner = mix64(shingle[starts] + width[owner][starts].astype(np.uint64)), owner[starts]
    order = np.lexsort((shingle, owner))
    shingle, owner = shingle[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[new], minlength=len(texts)), shingle[new]


def set_ids(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """A 64-bit hash per set; equal sets have equal ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(shingles), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return mix64(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Lower limits of size bands such that similar sets lie in one band or in neighbouring ones."""
    limits = [1]
    while limits[-1] <= largest:
        limits.append(limits[-1] * 100 // percent + 1)
    return np.array(limits + [limits[-1] * 100 // percent + 1, 1 << 62])


def chunk_keys(sizes: np.ndarray, shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(number of the set, key) of every sketch chunk to join on.

    The sketch has spare chunks beyond D + 1, so similar sets agree in more than
    ``spare`` chunks, and each set may leave out its ``spare`` lightest ones (fewest
    shingles): the heaviest chunk that they share is never among those.  Light
    chunks agree by chance; this keeps unrelated texts apart.
    """
    out_set, out_key = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    limits = size_bands(percent, int(sizes.max(initial=1)) * 4)
    band = np.searchsorted(limits, sizes, side="right") - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for back in (0, 1):  # a band that starts a layout also belongs to the layout before it
        layout = band // BANDS - back
        use = (sizes > 0) & (layout >= 0) & ((back == 0) | (band % BANDS == 0))
        largest = limits[np.minimum((layout + 1) * BANDS + 1, len(limits) - 2)] - 1
        differ = 2 * largest * (100 - percent) // (100 + percent)
        use &= differ > 0
        spare = 1 + differ // 6
        chunks = np.where(use, differ + 1 + spare, 0)
        base = np.cumsum(chunks) - chunks
        mine = use[owner]
        at, bits = owner[mine], shingles[mine]
        chunk = base[at] + ((bits >> np.uint64(32)) * chunks[at].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        weight = np.bincount(chunk, minlength=int(chunks.sum()))
        parity = np.zeros(len(weight), np.uint64)
        np.bitwise_xor.at(parity, chunk, mix64(bits))
        holder = np.repeat(np.arange(len(sizes)), chunks)
        number = np.arange(len(holder)) - base[holder]
        order = np.argsort((holder << 42) + (np.minimum(weight, (1 << 20) - 1) << 22) + number)
        keep = order[number >= spare[holder]]
        place = (layout[holder[keep]].astype(np.uint64) << np.uint64(32)) + number[keep].astype(np.uint64)
        out_set.append(holder[keep])
        out_key.append(mix64(parity[keep] ^ mix64(place + np.uint64(1))))
    return np.concatenate(out_set), np.concatenate(out_key)


def similar_pairs(sets: list[np.ndarray], percent: int, side: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect all sets that are linked, directly or by others; not every pair.

    ``side`` is 0 or 1 where only pairs across are asked for, else all -1.  Each set is
    compared with all that it isn't connected to yet: first by the Hamming distance of
    parity sketches, then by counting common shingles.
    """
    size = np.array([len(s) for s in sets])
    width = 1 << max(6, int(4 * size.max()).bit_length() - 1)
    owner = np.repeat(np.arange(len(sets)), size)
    flat = np.concatenate(sets)
    flips = np.bincount(owner * width + (flat & np.uint64(width - 1)).astype(np.int64), minlength=len(sets) * width)
    sketch = np.packbits((flips & 1).astype(np.uint8).reshape(len(sets), width), axis=1).view(np.uint64)
    group, found = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        rest = np.arange(i + 1, len(sets))
        rest = rest[(group[rest] != group[i]) & ((side[i] < 0) | (side[rest] != side[i]))]
        apart = np.bitwise_count(sketch[rest] ^ sketch[i]).sum(axis=1, dtype=np.int64)
        close = rest[apart * (100 + percent) <= (100 - percent) * (size[rest] + size[i])]
        for j in close.tolist():
            if group[j] != group[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (size[i] + size[j] - common):
                    found.append((i, j))
                    group[group == group[j]] = group[i]
    return found


def sketch_groups(chunks: DataFrame) -> DataFrame:
    """``lead`` and ``node`` for all sets that share a ``key``; the lead is the smallest of them.

    There are many keys, so they are shuffled once, whole groups to a task.  A task streams
    its groups, and a key has at most one row per text.
    """
    led = chunks.withColumn("lead", F.min("node").over(Window.partitionBy("key"))).where("lead != node").select("lead", "node").distinct()
    return led.select("lead", F.explode(F.array("lead", "node")).alias("node")).distinct()


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of rows with equal ``keys`` in sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            key = tuple(c[lo] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.Table.from_batches(held)


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of similar texts: ``key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two texts are linked when their sets of ``words``-word shingles have at least
    ``percent`` hundredths of their union in common; ``component_id`` is the smallest
    ``key`` that can be reached over links.  Texts without words (null too) are linked
    with nothing.  A row without a key has the component of its equals, if any.

    Equal sets are one node, so copies cost nothing.  Sets that share a chunk meet in
    the group of the smallest of them; a group with more than ``COMPARED`` shingles is
    cut into blocks, and tasks compare two blocks each.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    @returns_memory
    def identities(batches):
        for batch in batches:
            for rows in text_slices(batch, "text"):
                sizes, shingles = shingle_sets(rows.column("text"), words)
                yield pa.record_batch([rows.column("id"), pa.array(set_ids(sizes, shingles)), pa.array(sizes, pa.int64())], ["id", "node", "n"])

    @returns_memory
    def keys(batches):
        for batch in batches:
            for rows in text_slices(batch, "text"):
                sizes, shingles = shingle_sets(rows.column("text"), words)
                nodes = set_ids(sizes, shingles)
                copy = np.ones(len(nodes), bool)
                copy[np.unique(nodes, return_index=True)[1]] = False
                shingles = shingles[~np.repeat(copy, sizes)]
                sizes, nodes = sizes[~copy], nodes[~copy]
                owner, found = chunk_keys(sizes, shingles, percent)
                for lo in range(0, len(owner), 1 << 17):
                    part = slice(lo, lo + (1 << 17))
                    yield pa.record_batch([pa.array(found[part].view(np.int64)), pa.array(nodes[owner[part]])], ["key", "node"])

    @returns_memory
    def sets(batches):
        for batch in batches:
            for rows in text_slices(batch, "text"):
                sizes, shingles = shingle_sets(rows.column("text"), words)
                ends = np.cumsum(sizes)
                own = [shingles[e - n : e].tobytes() for e, n in zip(ends, sizes, strict=True)]
                yield pa.record_batch([pa.array(set_ids(sizes, shingles)), pa.array(own, pa.binary())], ["node", "shingles"])

    @returns_memory
    def links(batches):
        for group in _runs(batches, ["lead", "one", "other"]):
            own = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            across = group["one"][0].as_py() != group["other"][0].as_py()
            side = (group["block"].to_numpy() == group["one"][0].as_py()).astype(int) if across else np.full(len(own), -1)
            node, pairs = group["node"].to_numpy(), np.array(similar_pairs(own, percent, side), np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(node[pairs[:, 0]]), pa.array(node[pairs[:, 1]])], ["a", "b"])

    id_type = texts.schema["id"].dataType.simpleString()
    seen = stored(texts.mapInArrow(identities, f"id {id_type}, node bigint, n bigint"), "shingle-sets")
    nodes = seen.where("n > 0").groupBy("node").agg(F.min("id").alias("first"), F.first("n").alias("n"))

    met = stored(sketch_groups(texts.mapInArrow(keys, "key bigint, node bigint")), "sketch-groups")
    involved = kept(met.select("node").distinct().join(nodes, "node").select("node", F.col("first").alias("id"), "n"))

    blocks = F.ceil(F.sum("n") / COMPARED).cast("int")
    grouped = with_group(met.join(involved.select("node", "n"), "node"), ["lead"], "node", blocks.alias("blocks"))
    grouped = grouped.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    own = only_in(texts, involved.select("id"), ["id"]).mapInArrow(sets, "node bigint, shingles binary").dropDuplicates(["node"])
    rows = grouped.select("lead", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "block", "node").join(own, "node")
    order = ["lead", "one", "other"]
    found = rows.repartition(*order).sortWithinPartitions(*order, "node").mapInArrow(links, "a bigint, b bigint")

    roots = kept(components(found).join(nodes.select(F.col("node"), "first"), "node"))
    joined = with_group(roots, ["root"], "node", F.min("first").alias("component")).select("node", "component")
    named = nodes.join(joined, "node", "left").select("node", F.coalesce("component", "first").alias("component_id"))
    return look_up(seen.withColumn("node", F.when(F.col("n") > 0, F.col("node"))), "node", named, "id").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
