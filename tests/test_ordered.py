"""Positions from range buckets equal a plain row_number, whatever the partitioning."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from leaklens.operators.ordered import positioned


def test_positions_match_row_number(spark):
    rnd = random.Random(7)
    # a hot group and a hot value, so buckets must split ties
    rows = [(rnd.choice([1, 1, 1, 2, 3]), i, rnd.choice([0.5, 0.5, 0.5, rnd.random()])) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, id long, v double").repartition(7)
    got = positioned(df, "g", [F.col("v"), F.col("id")], value="v", buckets=5)
    w = Window.partitionBy("g").orderBy("v", "id")
    want = df.select("g", "id", (F.row_number().over(w) - 1).alias("pos"), F.lag("v").over(w).alias("prev"))
    diff = got.select("g", "id", "pos", "prev").exceptAll(want)
    assert diff.count() == 0


def test_weighted_positions(spark):
    df = spark.createDataFrame([(1, 0.1, 3), (1, 0.2, 2), (1, 0.3, 5), (2, 1.0, 4)], "g int, v double, c long")
    got = {(r["g"], r["v"]): r["pos"] for r in positioned(df, "g", [F.col("v")], weight="c", buckets=3).collect()}
    assert got == {(1, 0.1): 0, (1, 0.2): 3, (1, 0.3): 5, (2, 1.0): 0}
