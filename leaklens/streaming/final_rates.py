"""Out-of-band rates of test stations over sliding hours, reported once and for all.

A window is reported when no request can enter it any more: a request that lies more than
``LATENESS`` behind its station's latest one is late, goes to a table of its own and
enters no window.  Whether a request is late depends on the requests before it alone,
not on how the stream is cut into batches.

Every micro-batch takes the open windows that the batch before it left and writes three
tables: the windows it closes, its late requests, and the windows that stay open.  All
are kept by batch, so a batch that is run again after a stop starts from the same state
and replaces what it wrote before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaklens.operators.requests import valid_expr
from leaklens.streaming.scoring import REQUEST_SCHEMA, file_stream

LATENESS = "INTERVAL 6 HOURS"
LENGTH, STEP = "1 hour", "15 minutes"
WINDOWS_SCHEMA = "station string, window_start timestamp_ntz, n bigint, outside bigint"
#: Open windows, and one row per station without a window that holds its latest time.
STATE_SCHEMA = f"{WINDOWS_SCHEMA}, latest timestamp_ntz"


def _outside(bands: DataFrame) -> Column:
    """Whether a reading lies outside its channel's band (one row per channel, so they fit into the expression)."""
    limits = bands.select("channel", "lo", "hi").collect()
    outside = [F.coalesce((F.col(f"p{b.channel}") < b.lo) | (F.col(f"p{b.channel}") > b.hi), F.lit(False)) for b in limits]
    return reduce(Column.__or__, outside, F.lit(False))


def _advance(requests: DataFrame, state: DataFrame, outside: Column) -> tuple[DataFrame, DataFrame]:
    """(late requests, all open windows with their station's latest time) after the requests of a batch."""
    latest = state.where("window_start IS NULL").select("station", F.col("latest").alias("before"))
    ahead = Window.partitionBy("station").orderBy("received_at", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("ts").over(ahead), F.col("before"))
    placed = requests.join(latest, "station", "left").withColumn("late", F.coalesce(F.col("ts") < seen - F.expr(LATENESS), F.lit(False)))
    counted = placed.where("NOT late").groupBy("station", F.window("ts", LENGTH, STEP).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(outside).alias("outside"))
    windows = counted.select("station", F.col("w.start").alias("window_start"), "n", "outside").unionByName(
        state.where("window_start IS NOT NULL").drop("latest"))
    windows = windows.groupBy("station", "window_start").agg(F.sum("n").alias("n"), F.sum("outside").alias("outside"))
    times = requests.select("station", F.col("ts").alias("latest")).union(latest).groupBy("station").agg(F.max("latest").alias("latest"))
    marks = times.select("station", F.lit(None).cast("timestamp_ntz").alias("window_start"),
                         *[F.lit(None).cast("bigint").alias(c) for c in ("n", "outside")], "latest")
    return placed.where("late").drop("late", "before"), windows.join(times, "station").unionByName(marks)


def watch_rates(spark: SparkSession, source: str, bands: DataFrame, out: str, files_per_trigger: int = 100):
    """Start the stream over the request files in ``source``, which hold requests in order of arrival; returns the query."""
    outside = _outside(bands)

    def write(batch: DataFrame, batch_id: int) -> None:
        state = spark.createDataFrame([], STATE_SCHEMA)
        if batch_id > 0:
            state = spark.read.schema(STATE_SCHEMA).parquet(f"{out}/open/batch={batch_id - 1}")
        batch = batch.where(valid_expr()).persist()
        late, windows = _advance(batch, state, outside)
        target = f"batch={batch_id}"
        late.write.mode("overwrite").parquet(f"{out}/late/{target}")
        ended = F.expr(f"window_start + INTERVAL 1 HOUR <= latest - {LATENESS}")
        windows = windows.persist()
        windows.where(ended).drop("latest").write.mode("overwrite").parquet(f"{out}/closed/{target}")
        windows.where(F.col("window_start").isNull() | ~ended).write.mode("overwrite").parquet(f"{out}/open/{target}")
        windows.unpersist()
        batch.unpersist()

    stream = file_stream(spark, source, REQUEST_SCHEMA, files_per_trigger).dropDuplicates(["request_id"])
    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out}/_checkpoint/rates")
        .trigger(availableNow=True)
        .start()
    )


def late_requests(spark: SparkSession, out: str) -> DataFrame:
    """The requests that came too late for any window."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(f"{out}/late").drop("batch")


def final_rates(spark: SparkSession, out: str, ended: bool = False) -> DataFrame:
    """The windows reported so far; with ``ended`` no more requests will come, and the open ones count too."""
    windows = spark.read.schema(WINDOWS_SCHEMA).parquet(f"{out}/closed").drop("batch")
    if ended:
        left = spark.read.schema(f"{STATE_SCHEMA}, batch int").parquet(f"{out}/open").where("window_start IS NOT NULL")
        last = spark.read.schema("batch int").parquet(f"{out}/open").agg(F.max("batch")).scalar()
        windows = windows.unionByName(left.where(F.col("batch") == last).drop("latest", "batch"))
    return windows.withColumn("outside_pct", F.lit(100.0) * F.col("outside") / F.col("n"))
