"""Laws that hold whatever the data: rank bounds, invariance, fixed points, sizes."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leaklens.operators import models as ml
from leaklens.operators import yields as yl
from leaklens.plans import reports as rp
from leaklens.sources.tables import load_tests


@pytest.fixture(scope="module")
def tests_df(spark, sf001):
    return load_tests(spark, sf001)


def test_approx_quantiles_within_rank_bound(tests_df):
    got = yl.approx_channel_quantiles(tests_df).toPandas()
    pdf = tests_df.select("sheet", "p1", "p2", "p3", "p4").toPandas()
    for row in got.itertuples(index=False):
        vals = np.sort(pdf.loc[pdf.sheet == row.sheet, f"p{row.channel}"].dropna().to_numpy())
        n = len(vals)
        assert n == row.n
        for p, q in ((0.05, row.q05), (0.25, row.q25), (0.5, row.q50), (0.75, row.q75), (0.95, row.q95)):
            ranks = np.flatnonzero(vals == q) + 1
            assert len(ranks), (row.sheet, row.channel, p)
            assert np.min(np.abs(ranks - p * n)) <= 0.001 * n + 1


def test_yield_is_partitioning_independent(tests_df):
    a = yl.channel_yield(tests_df).orderBy("channel").collect()
    b = yl.channel_yield(tests_df.repartition(13, "sheet")).orderBy("channel").collect()
    assert a == b


def test_split_sizes_per_label(tests_df):
    split = ml.stratified_split(ml.feature_table(tests_df)).toPandas()
    for (_, _), g in split.groupby(["preset", "label"]):
        m, t = len(g), int((g.split == "test").sum())
        assert t in (math.floor(0.2 * m), math.ceil(0.2 * m))
    again = ml.stratified_split(ml.feature_table(tests_df.repartition(5))).toPandas()
    key = ["preset", "test_id"]
    assert split.sort_values(key).split.tolist() == again.sort_values(key).split.tolist()


def test_report_bundles_have_their_sections(tests_df):
    got = set(r[0] for r in rp.sheet_report(tests_df).select("section").distinct().collect())
    assert got == {"sheet_yield", "channel_profile", "shift_yield", "failed_channels"}
    audit = set(r[0] for r in rp.audit_report(tests_df).select("section").distinct().collect())
    assert {"rates", "crosstab", "failed_channels", "failure_reasons", "failure_categories"} <= audit
