"""Approximate nearest neighbours with learned partitions.

The neighbour graph of a bounded sample is cut into balanced parts, and a small
classifier learns which part a vector's neighbours lie in.  It files every vector
under its most probable part; a query is compared with all vectors of its most
probable parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 20_000


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of every row of ``x`` (unit vectors)."""
    k = min(k, len(x) - 1)
    out = np.empty((len(x), k), np.int64)
    for lo in range(0, len(x), 1000):
        near = x[lo : lo + 1000] @ x.T
        near[np.arange(len(near)), np.arange(lo, lo + len(near))] = -2
        out[lo : lo + 1000] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(graph: np.ndarray, levels: int, seed: int = 3) -> np.ndarray:
    """Cut a graph into ``2 ** levels`` parts of equal size with few edges between them.

    Each part is halved at the median of a random signal that was averaged over the
    edges inside it again and again: what remains varies slowly along edges.
    """
    draw = np.random.default_rng(seed)
    part = np.zeros(len(graph), np.int64)
    for _ in range(levels):
        signal = draw.standard_normal(len(graph))
        inside = (part[graph] == part[:, None]).astype(float)
        size = np.maximum(np.bincount(part), 1)
        for _ in range(60):
            back = np.bincount(graph.ravel(), (inside * signal[:, None]).ravel(), minlength=len(graph))
            degree = inside.sum(axis=1) + np.bincount(graph.ravel(), inside.ravel(), minlength=len(graph)) + 1
            signal = (signal + (inside * signal[graph]).sum(axis=1) + back) / degree
            signal -= (np.bincount(part, signal) / size)[part]
            signal /= np.sqrt(np.bincount(part, signal**2) / size)[part] + 1e-30
        order = np.lexsort((signal, part))
        place = np.empty(len(graph), np.int64)
        place[order] = np.arange(len(graph)) - (np.cumsum(size) - size)[part[order]]
        part = 2 * part + (place >= (size[part] + 1) // 2)
    return part


class PartClassifier:
    """A network with one hidden layer from vectors to the parts of their neighbours."""

    def __init__(self, x: np.ndarray, wanted: np.ndarray, hidden: int = 128, steps: int = 400, seed: int = 5):
        draw = np.random.default_rng(seed)
        shapes = [(x.shape[1], hidden), (hidden,), (hidden, wanted.shape[1]), (wanted.shape[1],)]
        self.weights = [draw.standard_normal(s) * (2 / s[0]) ** 0.5 if len(s) > 1 else np.zeros(s) for s in shapes]
        mean, square = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
        scale = x.shape[1] ** 0.5
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(x), min(len(x), 1024))
            inner, out = self._forward(x[rows] * scale)
            error = (out - wanted[rows]) / len(rows)
            back = error @ self.weights[2].T * (inner > 0)
            slopes = [(x[rows] * scale).T @ back, back.sum(0), inner.T @ error, error.sum(0)]
            for i, g in enumerate(slopes):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.99 * square[i] + 0.01 * g * g
                self.weights[i] -= 0.01 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.maximum(x @ self.weights[0] + self.weights[1], 0)
        out = inner @ self.weights[2] + self.weights[3]
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return inner, out / out.sum(axis=1, keepdims=True)

    def probable(self, x: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` most probable parts of every row of ``x`` (unit vectors), best first."""
        return np.argsort(-self._forward(x * x.shape[1] ** 0.5)[1], axis=1, kind="stable")[:, :n]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def fit_parts(vectors: DataFrame, sample: int, levels: int, recall: float, graph_size: int = 10) -> tuple[PartClassifier | None, int]:
    """Learn the parts from up to ``sample`` different vectors, chosen by a hash of their values.

    Returns the classifier and the number of parts to search for ``recall``, which is
    measured on the last quarter of the sample, held out from the fit.
    """
    rows = vectors.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(sample).toArrow()
    if rows.num_rows < 2:
        return None, 1
    x = _unit(_matrix(rows["vector"]))
    graph = neighbour_graph(x, graph_size)
    part = balanced_parts(graph, levels)
    wanted = np.eye(2**levels)[part] * 0.5 + np.eye(2**levels)[part[graph]].mean(axis=1) * 0.5
    held_out = len(x) * 3 // 4
    model = PartClassifier(x[:held_out], wanted[:held_out])
    ranks = np.argsort(model.probable(x, 2**levels), axis=1)
    own = np.argmin(ranks, axis=1)
    needed = np.sort(np.take_along_axis(ranks, own[graph], axis=1)[held_out:], axis=None)
    return model, int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1


def nearest(
    vectors: DataFrame, is_query, k: int = 5, sample: int = 8_000, levels: int = 4, recall: float = 0.95, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other rows of every query row: ``query_id``, ``rank`` (from 1), ``key``, ``score``.

    ``is_query`` is a condition over the columns of ``vectors``.  Nearness is the
    cosine in double precision, ties go to the smaller ``key``.  Vectors that are
    null, zero, or hold a null or non-finite component take no part, nor do rows
    without a key or whose length differs from the most common one.  Rows that repeat
    a key are told from the query only by that key.  An empty table gives no rows.

    The classifier is fitted on ``sample`` vectors; every vector is indexed.  Each
    part is cut into blocks of about ``BLOCK`` rows, so that a crowd of equal vectors
    is spread too, and every block returns its own ``k`` best for each query.
    """
    good = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(vector, lambda v: v != 0)
    usable = vectors.where(F.col(key).isNotNull() & F.coalesce(good, F.lit(False))).select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    common = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    out = f"query_id bigint, rank int, `{key}` bigint, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], out)
    usable = usable.where(F.size("vector") == common["n"])
    model, probes = fit_parts(usable, sample, levels, recall)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def filed(batches):
        for batch in batches:
            if batch.num_rows:
                x = _unit(_matrix(batch.column("vector")))
                parts = shared.value.probable(x, probes) if shared.value else np.zeros((len(x), 1), np.int64)
                yield batch.append_column("parts", pa.array(parts.tolist(), pa.list_(pa.int32())))

    rows = usable.mapInArrow(filed, "id bigint, vector array<double>, asks boolean, parts array<int>")
    sizes = {r.part: r["count"] for r in rows.groupBy(F.col("parts")[0].alias("part")).count().collect()}
    blocks = F.create_map(*(F.lit(v) for p, n in sizes.items() for v in (p, -(-n // BLOCK))))
    stored = rows.select("id", "vector", F.col("parts")[0].alias("part")).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.coalesce(blocks[F.col("part")], F.lit(1))).cast("int")
    )
    asked = rows.where("asks").select("id", "vector", F.explode("parts").alias("part")).where(blocks[F.col("part")].isNotNull())
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), blocks[F.col("part")] - 1)))

    def best(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and block.num_rows:
            ids, x, q = block["id"].to_numpy(), _matrix(block["vector"]), _matrix(queries["vector"])
            unit, norm = _unit(x), np.sqrt((x * x).sum(axis=1))
            for lo in range(0, len(q), 256):
                rough = _unit(q[lo : lo + 256]) @ unit.T
                for one, near, asks in zip(q[lo : lo + 256], rough, queries["id"].to_numpy()[lo : lo + 256], strict=True):
                    near[ids == asks] = -2
                    # Rounding differs between products; all that may be among the best are measured alike.
                    least = np.partition(near, -k)[-k] if len(near) > k else -1.5
                    at = np.flatnonzero(near >= max(least, -1.5) - 1e-9)
                    score = (x[at] * one).sum(axis=1) / (norm[at] * np.sqrt((one * one).sum()))
                    top = np.lexsort((ids[at], -score))[:k]
                    found += [(int(asks), int(i), float(s)) for i, s in zip(ids[at][top], score[top], strict=True)]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    found = asked.groupBy("part", "block").cogroup(stored.groupBy("part", "block")).applyInArrow(best, "query_id bigint, id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
