"""The live scoring stream and the per-station log of recent predictions.

``score_stream`` reads requests as a stream with a fixed schema, drops
replayed copies by ``request_id`` (the state store keeps every id for good, so a
copy is dropped and a late request scored however much later they arrive), and in each micro-batch quarantines invalid requests, scores
the valid ones with the saved models and explains them against the density
bands.  Every output is written under a ``batch=<id>`` folder that a replay
of the same batch overwrites, and progress is checkpointed, so stopping and
restarting at any point neither loses nor repeats a request.

``recent_predictions_stream`` keeps, per station, only the latest
``retain`` predictions in its state (``applyInPandasWithState``) and emits
the latest ``show`` of them with the retained count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from leaklens import CHANNELS
from leaklens.operators import requests as rq
from leaklens.operators.scoring import ensemble_predict, explain_readings

REQUEST_SCHEMA = (
    "request_id bigint, station string, ts timestamp_ntz, received_at timestamp_ntz, "
    "p1 double, p2 double, p3 double, p4 double, shift string, explain boolean"
)
LOG_COLUMNS = ("request_id", "station", "ts", "p1", "p2", "p3", "p4", "prediction", "confidence")


def _batch_writer(version: str | None, bands: DataFrame, out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        target = f"batch={batch_id}"
        rq.quarantine(batch).write.mode("overwrite").parquet(f"{out}/quarantine/{target}")
        valid = batch.where(rq.valid_expr())
        scored = ensemble_predict(valid, version, keep=("request_id", "station", "ts", "received_at",
                                                        *[f"p{n}" for n in CHANNELS], "explain"))
        scored = scored.persist()
        scored.write.mode("overwrite").parquet(f"{out}/log/{target}")
        explain_readings(scored.where(F.coalesce(F.col("explain"), F.lit(False))), bands) \
            .write.mode("overwrite").parquet(f"{out}/explanations/{target}")
        scored.unpersist()
        batch.unpersist()
    return write


def file_stream(spark: SparkSession, source: str, schema: str, files_per_trigger: int = 100) -> DataFrame:
    """A stream over a Parquet table that is either a folder of files or a single file."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if fs.getFileStatus(path).isDirectory():
        return reader.parquet(source)
    return reader.option("pathGlobFilter", path.getName()).parquet(str(path.getParent()))


def score_stream(spark: SparkSession, source: str, version: str | None, bands: DataFrame, out: str,
                 files_per_trigger: int = 100):
    """Start the scoring stream over the request files in ``source``; returns the query."""
    stream = file_stream(spark, source, REQUEST_SCHEMA, files_per_trigger).dropDuplicates(["request_id"])
    return (
        stream.writeStream.foreachBatch(_batch_writer(version, bands, out))
        .option("checkpointLocation", f"{out}/_checkpoint/scoring")
        .trigger(availableNow=True)
        .start()
    )


def read_log(spark: SparkSession, out: str) -> DataFrame:
    """The prediction log, one row per scored request."""
    return spark.read.parquet(f"{out}/log")


STATE_SCHEMA = "ids array<bigint>, ts array<timestamp_ntz>, preds array<string>, conf array<double>, seen bigint"
SNAPSHOT_SCHEMA = ("station string, rank int, request_id bigint, ts timestamp_ntz, prediction string, "
                   "confidence double, retained bigint")


def _keep_latest(retain: int, show: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (station,) = key
        if state.exists:
            ids, ts, preds, conf, seen = state.get
            held = pd.DataFrame({"request_id": list(ids), "ts": list(ts), "prediction": list(preds),
                                 "confidence": list(conf)})
        else:
            held, seen = pd.DataFrame(columns=["request_id", "ts", "prediction", "confidence"]), 0
        latest = held
        for b in batches:
            seen += len(b)
            fresh = b[["request_id", "ts", "prediction", "confidence"]]
            latest = pd.concat([latest, fresh], ignore_index=True) if len(latest) else fresh
            latest = latest.assign(ts=pd.to_datetime(latest["ts"]))
            latest = latest.sort_values(["ts", "request_id"], ascending=False).head(retain)
        state.update((latest["request_id"].astype("int64").tolist(), latest["ts"].tolist(),
                      latest["prediction"].tolist(), latest["confidence"].astype(float).tolist(), int(seen)))
        top = latest.head(show)
        yield pd.DataFrame({
            "station": station, "rank": range(1, len(top) + 1), "request_id": top["request_id"].astype("int64"),
            "ts": top["ts"], "prediction": top["prediction"], "confidence": top["confidence"].astype(float),
            "retained": min(retain, int(seen)),
        })
    return update


def recent_predictions_stream(spark: SparkSession, log_path: str, out: str, retain: int = 100, show: int = 20,
                              log_schema: str | None = None, files_per_trigger: int = 100):
    """Start the bounded per-station log over the prediction log files; returns the query."""
    schema = log_schema or spark.read.parquet(log_path).schema
    stream = file_stream(spark, log_path, schema, files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{out}/snapshots/batch={batch_id}")

    keyed = stream.select("station", "request_id", "ts", "prediction", "confidence").groupBy("station")
    return (
        keyed.applyInPandasWithState(_keep_latest(retain, show), SNAPSHOT_SCHEMA, STATE_SCHEMA, "update",
                                     GroupStateTimeout.NoTimeout)
        .writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", f"{out}/_checkpoint/recent")
        .trigger(availableNow=True)
        .start()
    )


def latest_snapshots(spark: SparkSession, out: str) -> DataFrame:
    """The last emitted top list of every station."""
    snaps = spark.read.parquet(f"{out}/snapshots")
    last = snaps.groupBy("station").agg(F.max("batch").alias("batch"))
    return snaps.join(last, ["station", "batch"]).select("station", "rank", "request_id", "ts", "prediction",
                                                          "confidence", "retained")
