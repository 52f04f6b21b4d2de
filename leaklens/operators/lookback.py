"""As-of joins: for every event, the latest earlier event with the same key.

Both sides become one sequence, ordered by key and time, and each row takes the last
match before it.  The sequence is cut into ranges of even size, wherever that falls, so
a very frequent key is spread over many tasks.  What a range ends with is handed on to
the ranges behind it; only a key that crosses a border needs that, so there is at most
one such key for every range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaklens.operators.agreement import audit_population, audit_sheet, outcome_expr
from leaklens.session import shared_root


def latest_before(events: DataFrame, earlier: DataFrame, by: list[str], time: str, unique: str) -> DataFrame:
    """Add ``match`` to ``events``: the row of ``earlier`` with equal ``by`` and the latest ``time`` up to the event's own.

    Equal times match; of several rows with the latest time, the one with the highest
    ``unique`` counts.  ``match`` (a struct of all columns of ``earlier``) is null where
    nothing matches, and where the event lacks a time or one of ``by``.
    """
    whole = " AND ".join(f"`{c}` IS NOT NULL" for c in [*by, time])
    order = [*by, time, "_event", unique]
    key = [F.col(c) for c in [*by, time, unique]]
    asked = events.where(whole).select(*key, F.lit(1).alias("_event"), F.struct(*events.columns).alias("event"))
    known = earlier.where(whole).select(*key, F.lit(0).alias("_event"), F.struct(*earlier.columns).alias("match"))
    ranged = asked.unionByName(known, allowMissingColumns=True).repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    # The borders are drawn from a sample: rows and summary must see the same ones.
    shared_root(events.sparkSession)
    ranged = ranged.checkpoint()

    crossing = ranged.groupBy(*by).agg(F.min("_range").alias("lo"), F.max("_range").alias("hi")).where("lo < hi").select(*by)
    last = F.max(F.when(F.col("match").isNotNull(), F.struct(time, unique, "match")))
    ends = ranged.join(F.broadcast(crossing), by).groupBy(*by, "_range").agg(last.alias("end"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select(*by, "_range", F.last("end.match", ignorenulls=True).over(before).alias("handed"))

    own = Window.partitionBy("_range", *by).orderBy(time, "_event", unique)
    found = ranged.withColumn("match", F.last("match", ignorenulls=True).over(own)).where("_event = 1")
    found = found.join(F.broadcast(handed), [*by, "_range"], "left").select("event.*", F.coalesce("match", "handed").alias("match"))
    return found.unionByName(events.where(f"NOT ({whole})"), allowMissingColumns=True)


def audit_lookback(tests: DataFrame) -> DataFrame:
    """Every audited test with the latest earlier line test of the same unit, and whether the two agree."""
    audits = audit_population(tests).where(F.col("audit_verdict").isNotNull())
    line = tests.where(F.col("sheet") != audit_sheet(tests)).select("test_id", "workbook", "serial_no", "tested_at", "verdict")
    audits = audits.select("test_id", "workbook", "serial_no", "tested_at", "audit_verdict")
    found = latest_before(audits, line, ["workbook", "serial_no"], "tested_at", "test_id")
    found = found.withColumn("verdict", F.col("match.verdict"))
    return found.select(
        "test_id", "audit_verdict", F.col("match.test_id").alias("line_test_id"), F.col("verdict").alias("line_verdict"),
        F.timestamp_diff("DAY", F.col("match.tested_at"), F.col("tested_at")).cast("bigint").alias("days"),
        outcome_expr().alias("outcome"),
    )
