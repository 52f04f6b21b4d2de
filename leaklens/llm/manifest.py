"""A dataset manifest: hash trees over the rows of every source, and proofs that a row belongs to them.

Rows are the leaves of their source's tree, in order of their key.  Every ``width``
neighbouring nodes become one node of the next level, up to the source's root; the
roots of all sources, in order of their names, are the leaves of one more tree.

A proof of a row needs the digests of all nodes beside its path to the root.  Rows are
proved together, many in one task: the task works out which nodes it lacks for all its
rows at once, gets each of them once, derives what its rows share, and only then writes
a proof for every row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaklens.llm.groups import BROADCAST_ROWS, look_up, stored
from leaklens.llm.similar_texts import _runs

#: Levels that one task folds at once; leaves that are proved together.
LEVELS, PROVED = 3, 1 << 17
#: The tree over the roots of all sources; sources are numbered from 1.
TOP = 0
NODES = "tree bigint, count bigint, level int, at bigint, digest string"


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 (hex) of a row: every field as its length in bytes, ``:`` and its text, or ``-`` if it is null."""
    parts = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def digest(parts: list[str]) -> str:
    """The digest of a node above ``parts``."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def numbered(rows: DataFrame, by: list[str], ties: list[str]) -> DataFrame:
    """Store ``rows`` in order of ``by`` (nulls first), then ``ties``, and add ``place``, their number from 0.

    Only the number of rows in each partition is brought together.
    """
    order = [F.col(c).asc_nulls_first() for c in [*by, *ties]]
    ranged = rows.repartitionByRange(*order[: len(by)]).sortWithinPartitions(*order)
    kept = stored(ranged.select("*", F.monotonically_increasing_id().alias("_at")), "numbered")
    part = F.shiftright("_at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = kept.groupBy(part.alias("part")).agg(F.count("*").alias("size"))  # one row per partition
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return kept.join(F.broadcast(starts), part == F.col("part")).withColumn("place", place).drop("_at", "part", "start")


def _folded(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """All nodes up to ``LEVELS`` levels above runs of ``width**LEVELS`` nodes; ``count`` is the number of nodes on a level."""
    for group in _runs(batches, ["tree", "chunk"]):
        tree, count, level, at = (group[c][0].as_py() for c in ("tree", "count", "level", "at"))
        nodes, out = group["digest"].to_pylist(), []
        while count > 1 and level < group["level"][0].as_py() + LEVELS:
            nodes = [digest(nodes[i : i + width]) for i in range(0, len(nodes), width)]
            count, level, at = -(-count // width), level + 1, at // width
            out += [(tree, count, level, at + i, d) for i, d in enumerate(nodes)]
        if out:
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()]
            yield pa.record_batch([pa.array(v, t) for v, t in zip(zip(*out, strict=True), types, strict=True)], NODES.split()[::2])


def _grown(leaves: DataFrame, width: int) -> DataFrame:
    """All nodes of all trees (``NODES``), from their leaves on level 0."""
    trees, below, level = leaves, leaves, 0
    largest = leaves.agg(F.max("count")).first()[0] or 0
    while largest > 1:
        rows = below.where("count > 1").withColumn("chunk", F.floor(F.col("at") / width**LEVELS))
        rows = rows.repartition("tree", "chunk").sortWithinPartitions("tree", "chunk", "at")
        above = stored(rows.mapInArrow(lambda batches: _folded(batches, width), NODES), "tree-nodes")
        trees, level = trees.union(above), level + LEVELS
        below, largest = above.where(F.col("level") == level), -(-largest // width**LEVELS)
    return trees


def _by_tree(tree: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    """The values of every tree, in order."""
    order = np.lexsort((values, tree))
    names, first = np.unique(tree[order], return_index=True)
    return dict(zip(names.tolist(), np.split(values[order], first[1:]), strict=False))


def _lacking(known: np.ndarray, tree: int, level: int, count: int, width: int) -> Iterator[tuple[int, int, int]]:
    """The least set of nodes that, with ``known`` ones of a level, give the tree's root."""
    known = np.unique(known)
    while count > 1:
        above = np.unique(known // width)
        beside = (above[:, None] * width + np.arange(width)).ravel()
        for at in np.setdiff1d(beside[beside < count], known).tolist():
            yield tree, level, at
        known, level, count = above, level + 1, -(-count // width)


def _wanted(batches: Iterator[pa.RecordBatch], sources: int, width: int) -> Iterator[pa.RecordBatch]:
    """The nodes that the leaves of each part lack, each named once."""
    for group in _runs(batches, ["part"]):
        tree, count, chunk = (group[c].to_numpy() for c in ("tree", "count", "chunk"))
        out = list(_lacking(tree - 1, TOP, 0, sources, width))
        size = dict(zip(tree.tolist(), count.tolist(), strict=True))
        for one, own in _by_tree(tree, chunk).items():
            out += _lacking(own, one, LEVELS, -(-size[one] // width**LEVELS), width)
        columns = list(zip(*out, strict=True)) or [[]] * 3
        types = [pa.int64(), pa.int32(), pa.int64()]
        part = pa.array([group["part"][0].as_py()] * len(out), pa.int64())
        yield pa.record_batch([part, *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["part", "tree", "level", "at"])


def _proved(batches: Iterator[pa.RecordBatch], sources: int, width: int) -> Iterator[pa.RecordBatch]:
    """The proof of every leaf of a part, from its leaves and the nodes that they lack."""
    for group in _runs(batches, ["part"]):
        tree, count, level, at = (group[c].to_numpy() for c in ("tree", "count", "level", "at"))
        node = dict(zip(zip(tree.tolist(), level.tolist(), at.tolist(), strict=True), group["digest"].to_pylist(), strict=True))
        rows = np.flatnonzero((level == 0) & (tree != TOP))
        size = {TOP: sources} | dict(zip(tree[rows].tolist(), count[rows].tolist(), strict=True))

        def run(tree: int, level: int, at: int) -> list[str]:
            """The nodes that share a parent with this one, itself included."""
            first = at - at % width
            return [node[tree, level, i] for i in range(first, min(first + width, -(-size[tree] // width**level)))]

        def derive(tree: int, known: np.ndarray) -> str:
            level = 0
            while size[tree] > width ** level:
                known, level = np.unique(known // width), level + 1
                for i in known.tolist():
                    node[tree, level, i] = digest(run(tree, level - 1, i * width))
            return node[tree, level, 0]

        def path(tree: int, at: int) -> Iterator[tuple[int, int, int]]:
            """The nodes from a leaf to the root of all trees, without the roots themselves."""
            for own, i in ((tree, at), (TOP, tree - 1)):
                level = 0
                while size[own] > width**level:
                    yield own, level, i
                    level, i = level + 1, i // width

        @lru_cache(maxsize=256)
        def beside_above(tree: int, at: int) -> str:
            """All siblings on the way to the root, for the leaves from ``at`` on that share a parent."""
            out = []
            for own, level, i in path(tree, at):
                if (own, level) != (tree, 0):
                    siblings = run(own, level, i)
                    out += siblings[: i % width] + siblings[i % width + 1 :]
            return "".join(out)

        roots = {one: derive(one, own) for one, own in _by_tree(tree[rows], at[rows]).items()}
        node.update({(TOP, 0, one - 1): root for one, root in roots.items()})
        root = derive(TOP, np.array(sorted(roots)) - 1)
        out = []
        for own, i, leaf, claim in zip(
            tree[rows].tolist(), at[rows].tolist(), group["digest"].take(rows).to_pylist(), group["claim"].take(rows).to_pylist(), strict=True
        ):
            siblings = run(own, 0, i)
            proof = digest([*siblings[: i % width], *siblings[i % width + 1 :], beside_above(own, i - i % width)])
            folded = root
            if claim is not None and claim != leaf:
                folded = claim
                for step in path(own, i):
                    siblings = run(*step)
                    siblings[step[2] % width] = folded
                    folded = digest(siblings)
            out.append((leaf, roots[own], root, proof, folded, folded == root))
        types = [*[pa.string()] * 5, pa.bool_()]
        columns = [pa.array(v, t) for v, t in zip(zip(*out, strict=True), types, strict=True)]
        yield pa.record_batch([group["id"].take(rows).combine_chunks(), *columns], ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def proofs(docs: DataFrame, leaf: Column, claim: Column, key: str = "doc_id", source: str = "source", width: int = 16) -> DataFrame:
    """Prove every row of ``docs`` against the manifest of all rows.

    ``leaf`` is the digest of a row as the manifest records it (see ``row_digest``), ``claim``
    the digest of what is to be checked in its place; null means that nothing has changed.

    Returns ``key``, ``leaf``, ``subroot`` (of its source), ``root`` (of everything),
    ``proof_sha256`` (digest of the siblings along the path, from left to right and
    upwards), ``folded_root`` (the root that follows from the claim and these siblings)
    and ``verified``, whether that is the root.

    Rows without a source form a source of their own, before all others; rows without a
    key come first in theirs.  Rows that repeat a key are leaves of their own, in order of
    their digests.  An empty table has no rows and no root.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(source).alias("source"), leaf.alias("digest"), claim.alias("claim"))
    placed = numbered(rows, ["source", "id"], ["digest", "claim"])
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    trees = placed.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("count"))
    trees = numbered(trees, ["source"], []).select(name.alias("name"), "first", "count", (F.col("place") + 1).alias("tree"))
    sources = trees.count()
    named = placed.withColumn("name", name)
    named = named.join(F.broadcast(trees), "name") if sources <= BROADCAST_ROWS else look_up(named, "name", trees, "place")
    chunk = F.floor((F.col("place") - F.col("first")) / width**LEVELS)
    parts = placed.count() // PROVED + 1
    leaves = stored(
        named.select(
            F.pmod(F.xxhash64("tree", chunk), F.lit(parts)).alias("part"), "tree", "count", F.lit(0).alias("level"),
            (F.col("place") - F.col("first")).alias("at"), "digest", "id", "claim",
        ),
        "leaves",
    )
    columns = ["tree", "count", "level", "at", "digest"]
    nodes = _grown(leaves.select(*columns), width)
    roots = nodes.where("count = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(sources).cast("long").alias("count"), F.lit(0).alias("level"),
        (F.col("tree") - 1).alias("at"), "digest",
    )
    nodes = nodes.where("level > 0").union(_grown(stored(roots, "source-roots"), width))

    held = leaves.select("part", "tree", "count", F.floor(F.col("at") / width**LEVELS).alias("chunk")).distinct()
    wanted = held.repartition("part").sortWithinPartitions("part").mapInArrow(
        lambda batches: _wanted(batches, sources, width), "part bigint, tree bigint, level int, at bigint"
    )
    found = wanted.join(nodes, ["tree", "level", "at"]).select("part", *columns)
    both = leaves.unionByName(found, allowMissingColumns=True).repartition(parts, "part").sortWithinPartitions("part")
    schema = f"id {docs.schema[key].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return both.mapInArrow(lambda batches: _proved(batches, sources, width), schema).withColumnRenamed("id", key)
