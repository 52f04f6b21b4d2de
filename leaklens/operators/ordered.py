"""Positions in a sorted sequence without funnelling a group into one task.

A window ``partitionBy("channel").orderBy(...)`` would send each channel --
a quarter of the table -- to a single task.  Instead rows are range
partitioned on ``(group, order keys)``; since the order keys end with a
unique id, the sampled range bounds split even a hot group or a hot
timestamp across buckets of even size.  Rows are ranked inside their bucket,
and a small per-bucket summary (one row per group and bucket, broadcast back)
supplies each bucket's starting offset and the last value of the bucket
before it, so ``pos`` is the exact 0-based position in the group and
``prev`` the exact predecessor's value.  The ranked rows are checkpointed
(reliably, to the shared folder) so that the summary and the rows it is
joined back to always agree on the bucket of every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaklens.session import shared_root


def default_buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def positioned(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    value: str | None = None,
    buckets: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Add ``pos`` (0-based rank of each row within ``group`` by ``order``) and,
    when ``value`` is given, ``prev`` (that column on the preceding row).

    With ``weight`` each row stands for that many equal items (a count per
    distinct value): ``pos`` is then the number of items before the row
    (``prev`` is only defined without ``weight``).

    ``order`` must be a total order (end it with a unique key).  The summary
    that is broadcast has one row per group and bucket, so its size is bounded
    by ``groups * buckets`` whatever the data size.
    """
    n_buckets = buckets or default_buckets(df)
    ranged = df.repartitionByRange(n_buckets, F.col(group), *order).withColumn(
        "_bucket", F.spark_partition_id()
    )
    w = Window.partitionBy(group, "_bucket").orderBy(*order)
    if weight is None:
        rows = ranged.withColumn("_local", F.row_number().over(w) - F.lit(1))
        size = F.count(F.lit(1))
    else:
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        rows = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(before), F.lit(0)))
        size = F.sum(weight)
    last_of = []
    if value is not None:
        rows = rows.withColumn("_lag", F.lag(value).over(w))
        last_of = [F.max_by(value, "_local").alias("_last")]
    # The range bounds come from sampling the input, whose row order is not
    # deterministic after a shuffle; both uses below must see the same bucket
    # assignment, so the ranked rows are checkpointed to the shared folder.
    shared_root(df.sparkSession)
    rows = rows.checkpoint(eager=True)
    summary = rows.groupBy(group, "_bucket").agg(size.alias("_cnt"), *last_of)
    ws = Window.partitionBy(group).orderBy("_bucket")
    summary = summary.select(
        group,
        "_bucket",
        F.coalesce(F.sum("_cnt").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        *([F.lag("_last").over(ws).alias("_prev_last")] if value is not None else []),
    )
    out = rows.join(F.broadcast(summary), [group, "_bucket"]).withColumn(
        "pos", (F.col("_offset") + F.col("_local")).cast("bigint")
    )
    if value is not None:
        out = out.withColumn(
            "prev", F.when(F.col("_local") == 0, F.col("_prev_last")).otherwise(F.col("_lag"))
        ).drop("_lag", "_prev_last")
    return out.drop("_bucket", "_local", "_offset")


def running_totals(rows: DataFrame, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_so_far`` for every column: its sum over all rows up to this one by ``order``, a unique key.

    Only the sums of each range of rows are brought together.
    """
    shared_root(rows.sparkSession)
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    own, before = Window.partitionBy("_range").orderBy(*order), Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range").agg(*[F.sum(c).alias(c) for c in columns])
    # one row per range
    starts = sums.select("_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in columns])
    out = ranged.withColumns({f"{c}_so_far": F.sum(c).over(own) for c in columns}).join(F.broadcast(starts), "_range")
    return out.withColumns({f"{c}_so_far": F.col(f"{c}_so_far") + F.col(f"_before_{c}") for c in columns}).select(
        *rows.columns, *[f"{c}_so_far" for c in columns])
