"""Every query that has reference SQL returns exactly what the SQL computes."""

from __future__ import annotations

import os

import pytest

from leaklens.plans import catalog
from leaklens.sqlref import reference_names, reference_sql
from tests.compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("name", reference_names())
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    got = getattr(catalog, name)(spark, data_dir).toPandas()
    want = duckdb_result(data_dir, reference_sql(name))
    assert_same_rows(got, want[list(got.columns)] if set(got.columns) == set(want.columns) else want)


@pytest.mark.parametrize("name", reference_names())
def test_odd_rows_match_reference_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    if not os.path.exists(f"{data_dir}/leak_tests.parquet"):
        pytest.skip("no odd-row tables next to the scale folders")
    got = getattr(catalog, name)(spark, data_dir).toPandas()
    want = duckdb_result(data_dir, reference_sql(name))
    assert_same_rows(got, want[list(got.columns)] if set(got.columns) == set(want.columns) else want)
