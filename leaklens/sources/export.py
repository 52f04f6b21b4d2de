"""Export of the stored tests in the document store's record layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaklens import CHANNELS
from leaklens.sources.store import write_version


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def export_projection(tests: DataFrame) -> DataFrame:
    """Every test with the store's field names; NaN and infinity become null."""
    cols = [
        "test_id",
        F.col("serial_no").alias("sira_no"),
        F.col("verdict").alias("test_result"),
        F.col("failed_channels").alias("nok_channels"),
        F.date_format("tested_at", "yyyy-MM-dd'T'HH:mm:ss").alias("tarih"),
        F.col("shift").alias("vardiya"),
        "row_index",
    ]
    for n in CHANNELS:
        cols += [_finite(F.col(f"p{n}")).alias(f"deger_{n}_parsed"),
                 _finite(F.col(f"p{n}_lo")).alias(f"deger_{n}_min"),
                 _finite(F.col(f"p{n}_hi")).alias(f"deger_{n}_max")]
    cols += [F.col("sheet").alias("sheet_name"), "sheet_index", F.col("audit_verdict").alias("bimal_result")]
    return tests.select(*cols)


def export_tests(tests: DataFrame, folder: str) -> DataFrame:
    """Write the projection as JSON records and as Parquet below ``folder``."""
    root = folder.rstrip("/")
    stored = tests.sparkSession.read.parquet(write_version(export_projection(tests), f"{root}/parquet"))
    write_version(stored, f"{root}/json", fmt="json")  # from the stored rows, so that the tests are prepared once
    return stored
