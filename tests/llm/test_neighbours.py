from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaklens.llm.neighbours import balanced_parts, nearest, neighbour_graph
from leaklens.llm.queries import similar_vectors

SCHEMA = "vec_id bigint, embedding array<float>, part int, id string"


def exact(rows, k=5, every=50):
    rows = [(i, np.array(v, float)) for i, v in rows]
    out = {}
    for i, v in rows:
        if i % every == 0:
            near = [(-(w @ v) / np.sqrt((w @ w) * (v @ v)), j) for j, w in rows if j != i]
            out[i] = [(j, -s) for s, j in sorted((round(s, 12), j) for s, j in near)[:k]]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_odd_vectors_take_no_part(spark):
    good = [(i, [float(i % 7 + 1), float(i % 3), 1.0]) for i in range(0, 400, 10)]
    bad = [(1, None), (2, [0.0] * 3), (3, [1.0, None, 2.0]), (50, [float("nan"), 1.0, 1.0]), (5, [float("inf"), 1.0, 1.0]), (6, []), (7, [1.0])]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in [g for g in good if g[0] != 50] + bad], SCHEMA)
    want = exact([g for g in good if g[0] != 50])
    got = found(nearest(df, F.col("vec_id") % 50 == 0, recall=1.0))
    assert set(got) == set(want)
    for q in want:
        assert [s for _, s in got[q]] == pytest.approx([s for _, s in want[q]])
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]


def test_small_and_empty_tables(spark):
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    two = spark.createDataFrame([(0, [1.0, 0.0], 0, ""), (1, [1.0, 1.0], 0, "")], SCHEMA)
    assert found(nearest(two, F.col("vec_id") == 0)) == {0: [(1, pytest.approx(0.5**0.5))]}
    assert found(nearest(two.where("vec_id = 0"), F.lit(True))) == {}


def test_parts_are_balanced_and_follow_clusters():
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((4, 16))
    x = np.repeat(centres, 100, axis=0) + 0.1 * draw.standard_normal((400, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = neighbour_graph(x, 5)
    part = balanced_parts(graph, 2)
    assert np.bincount(part).tolist() == [100] * 4
    assert (part[graph] == part[:, None]).mean() > 0.9


def test_recall_on_stored_vectors(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding").collect()
    want, got = exact(rows), found(similar_vectors(spark, f"{data_root}/sf0.1"))
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))
