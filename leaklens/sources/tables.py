"""Readers for the stored tables.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
The stored test table may carry exact copies of a test (a rerun appended the
same rows again); every analysis counts a ``test_id`` once, so readers here
return the de-duplicated view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TESTS = "leak_tests"
#: Columns of the test table that analyses select tests by.
FILTERED = ("sheet", "verdict", "audit_verdict")
CELLS = "sheet_cells"
EXPORTS = "record_exports"
REQUESTS = "score_requests"
WORKBOOKS = "workbook_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def distinct_tests(raw: DataFrame) -> DataFrame:
    """One row per ``test_id``.

    Copies of a test are identical, so any survivor is right, and further key
    columns change nothing.  The columns that questions filter on are keys here
    because a filter on a key moves below the aggregate into the scan: a question
    about failed tests then reads, sorts and shuffles failed tests only.
    """
    return raw.dropDuplicates(["test_id", *FILTERED])


def load_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored test table, each test once."""
    return distinct_tests(read_table(spark, data_dir, TESTS))


def load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CELLS)


def load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORTS)


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS)
