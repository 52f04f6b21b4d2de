"""Watching test stations: how many live readings fall outside their channel's passing band.

The stream counts each valid request once (its state keeps every id) and writes
the counts of a micro-batch under ``batch=<id>``, which a replay of that batch
overwrites.  The hours are summed over all batches when they are read, so a
request counts in its own hour however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaklens import CHANNELS
from leaklens.operators.requests import valid_expr
from leaklens.streaming.scoring import REQUEST_SCHEMA, file_stream

COUNTS_SCHEMA = "station string, hour timestamp_ntz, channel int, n bigint, below bigint, above bigint"


def outside_counts(requests: DataFrame, bands: DataFrame) -> DataFrame:
    """Per station, hour and channel: readings, and those below and above the channel's band."""
    # Plain subtraction keeps the time free of any zone.
    hour = F.expr("ts - make_dt_interval(0, 0, minute(ts), extract(SECOND FROM ts))")
    readings = requests.select("station", hour.alias("hour"), F.inline(F.array(*[
        F.struct(F.lit(n).alias("channel"), F.col(f"p{n}").alias("value")) for n in CHANNELS
    ]))).where(F.col("value").isNotNull())
    # one row per channel
    limits = F.broadcast(bands.select(F.col("channel").cast("int").alias("channel"), "lo", "hi"))
    return readings.join(limits, "channel").groupBy("station", "hour", "channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value") < F.col("lo")).alias("below"),
        F.count_if(F.col("value") > F.col("hi")).alias("above"),
    )


def monitor_stations(spark: SparkSession, source: str, bands: DataFrame, out: str, files_per_trigger: int = 100):
    """Start the stream over the request files in ``source``; returns the query."""
    def write(batch: DataFrame, batch_id: int) -> None:
        outside_counts(batch, bands).write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")

    requests = file_stream(spark, source, REQUEST_SCHEMA, files_per_trigger)
    return (
        requests.where(valid_expr()).dropDuplicates(["request_id"])
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out}/_checkpoint/monitor")
        .trigger(availableNow=True)
        .start()
    )


def station_hours(spark: SparkSession, out: str) -> DataFrame:
    """What the stream has counted so far, per station, hour and channel."""
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{out}/counts")
    sums = counts.groupBy("station", "hour", "channel").agg(*[F.sum(c).alias(c) for c in ("n", "below", "above")])
    return sums.withColumn("out_pct", F.lit(100.0) * (F.col("below") + F.col("above")) / F.col("n"))
