"""When test stations were at work: sessions of requests, closed by a pause.

Every micro-batch writes the sessions among its own requests.  Sessions of several
batches belong together where the pause between them is short enough, so they are merged
when they are read.  That gives the same sessions as all requests at once, in whatever
order they arrive: a late request extends a session or joins two, and none is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaklens.operators.requests import valid_expr
from leaklens.streaming.scoring import REQUEST_SCHEMA, file_stream

SESSIONS_SCHEMA = "station string, started_at timestamp_ntz, ended_at timestamp_ntz, requests bigint, invalid bigint"


def request_sessions(requests: DataFrame, minutes: int = 60) -> DataFrame:
    """The sessions of each station: runs of requests with no pause of more than ``minutes``."""
    return requests.groupBy("station", F.session_window("ts", f"{minutes} minutes")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("requests"), F.count_if(~valid_expr()).alias("invalid"),
    ).drop("session_window")


def merged_sessions(sessions: DataFrame, minutes: int = 60) -> DataFrame:
    """Sessions of several sets of requests as the sessions of all of them."""
    order = Window.partitionBy("station").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("started_at") > reached + F.expr(f"INTERVAL {minutes} MINUTES"), F.lit(True))
    # Windows can't be nested: first where a session begins, then which one a part belongs to.
    parts = sessions.withColumn("new", new.cast("int")).withColumn("session", F.sum("new").over(order))
    return parts.groupBy("station", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("requests").alias("requests"), F.sum("invalid").alias("invalid"),
    ).drop("session")


def watch_sessions(spark: SparkSession, source: str, out: str, minutes: int = 60, files_per_trigger: int = 100):
    """Start the stream over the request files in ``source``; returns the query.

    Each request counts once, however often it arrives.  A batch that is run again after a
    stop replaces what it wrote before.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        request_sessions(batch, minutes).write.mode("overwrite").parquet(f"{out}/sessions/batch={batch_id}")

    stream = file_stream(spark, source, REQUEST_SCHEMA, files_per_trigger).dropDuplicates(["request_id"])
    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out}/_checkpoint/sessions")
        .trigger(availableNow=True)
        .start()
    )


def station_sessions(spark: SparkSession, out: str, minutes: int = 60) -> DataFrame:
    """All sessions that the stream has seen so far."""
    return merged_sessions(spark.read.schema(SESSIONS_SCHEMA).parquet(f"{out}/sessions"), minutes)
