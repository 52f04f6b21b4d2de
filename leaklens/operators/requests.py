"""Scoring requests from test stations: validation and de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaklens import CHANNELS

# Readings a station may send, in bar (both ends valid); nulls are allowed.
INPUT_MIN = 0.0
INPUT_MAX = 10.0


def reading_ok(c: Column) -> Column:
    return c.isNull() | (~F.isnan(c) & c.between(F.lit(INPUT_MIN), F.lit(INPUT_MAX)))


def valid_expr() -> Column:
    cond = None
    for n in CHANNELS:
        ok = reading_ok(F.col(f"p{n}"))
        cond = ok if cond is None else (cond & ok)
    return cond


def request_validation(requests: DataFrame) -> DataFrame:
    """One row per request id: copies received, validity and the reason."""
    agg = requests.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("copies"), F.bool_and(valid_expr()).alias("valid")
    )
    return agg.select("request_id", "copies", "valid",
                      F.when(~F.col("valid"), F.lit("out_of_range")).alias("reason"))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Each valid request once (copies of a request are identical)."""
    return requests.where(valid_expr()).dropDuplicates(["request_id"])


def quarantine(requests: DataFrame) -> DataFrame:
    """Invalid request rows with their reason, for a side table."""
    return requests.where(~valid_expr()).withColumn("reason", F.lit("out_of_range"))
