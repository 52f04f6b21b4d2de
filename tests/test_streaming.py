"""Streams equal their batch form, across micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from leaklens.operators import requests as rq
from leaklens.operators.distributions import density_band
from leaklens.operators.scoring import ensemble_predict
from leaklens.sources.tables import load_requests, load_tests
from leaklens.streaming import scoring as st
from leaklens.streaming.final_rates import watch_rates


def _write_parts(pdf: pd.DataFrame, folder: str, parts: int) -> list[str]:
    """Split rows in their given order into ``parts`` files (each written on its own)."""
    paths = []
    size = -(-len(pdf) // parts)
    for i in range(parts):
        chunk = pdf.iloc[i * size:(i + 1) * size]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        chunk.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        paths.append(path)
    return paths


def _spark_parts(df, parts: int, folder: str) -> list[str]:
    """Split rows by arrival order into ``parts`` single files written by Spark (NaN kept)."""
    from pyspark.sql import Window

    ranked = df.withColumn("_k", F.ntile(parts).over(Window.orderBy("received_at", "request_id")))
    paths = []
    for i in range(1, parts + 1):
        target = os.path.join(folder, f"chunk-{i}")
        ranked.where(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(target)
        (name,) = [f for f in os.listdir(target) if f.endswith(".parquet")]
        paths.append(os.path.join(target, name))
    return paths


def test_scoring_stream_survives_restart(spark, sf0001, base_models):
    reqs = load_requests(spark, sf0001)
    staging = tempfile.mkdtemp(prefix="leaklens-feed-")
    parts = _spark_parts(reqs, 3, staging)
    source = tempfile.mkdtemp(prefix="leaklens-source-")
    out = tempfile.mkdtemp(prefix="leaklens-out-")
    bands = density_band(load_tests(spark, sf0001))
    os.rename(parts[0], os.path.join(source, "part-0.parquet"))
    st.score_stream(spark, source, base_models, bands, out).awaitTermination()
    first = st.read_log(spark, out).count()
    for i, p in enumerate(parts[1:], start=1):  # more requests arrive while the job is stopped
        os.rename(p, os.path.join(source, f"part-{i}.parquet"))
    st.score_stream(spark, source, base_models, bands, out).awaitTermination()
    log = st.read_log(spark, out).select(*st.LOG_COLUMNS).toPandas()
    assert 0 < first < len(log)
    assert log.request_id.is_unique
    batch = ensemble_predict(rq.valid_requests(reqs), base_models).toPandas()
    assert set(log.request_id) == set(batch.request_id)
    merged = log.merge(batch, on="request_id", suffixes=("", "_batch"))
    assert (merged.prediction == merged.prediction_batch).all()
    assert (merged.confidence == merged.confidence_batch).all()


def test_recent_predictions_keep_latest_per_station(spark):
    # Made-up prediction log: a busy station with late rows and a quiet one.
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(130):
        late = i % 17 == 0
        rows.append(("ST-A", i, base + dt.timedelta(minutes=i - (300 if late else 0)), 0.1 * (i % 4),
                     "OK" if i % 3 else "NOK", 0.5 + (i % 2) / 4))
    for i in range(7):
        rows.append(("ST-B", 1000 + i, base + dt.timedelta(minutes=i), 0.2, "OK", 1.0))
    schema = "station string, request_id bigint, ts timestamp_ntz, p1 double, prediction string, confidence double"
    pdf = pd.DataFrame(rows, columns=["station", "request_id", "ts", "p1", "prediction", "confidence"])
    src = tempfile.mkdtemp(prefix="leaklens-log-")
    _write_parts(pdf, src, 4)
    out = tempfile.mkdtemp(prefix="leaklens-recent-")
    st.recent_predictions_stream(spark, src, out, log_schema=schema, files_per_trigger=1).awaitTermination()
    got = st.latest_snapshots(spark, out).toPandas().sort_values(["station", "rank"])
    want = []
    for station, g in pdf.groupby("station"):
        top = g.sort_values(["ts", "request_id"], ascending=False).head(20)
        want += [(station, r + 1, rid, min(100, len(g))) for r, rid in enumerate(top.request_id)]
    assert list(got[["station", "rank", "request_id", "retained"]].itertuples(index=False, name=None)) == want


def test_small_request_files_share_a_batch(spark, tmp_path):
    # Made-up requests, one per file.
    at = dt.datetime(2024, 5, 1)
    rows = [(i, "ST-01", at, at + dt.timedelta(minutes=i), 0.8, 1.3, 1.8, 2.4, "GECE", False) for i in range(6)]
    source, out = str(tmp_path / "requests"), str(tmp_path / "out")
    spark.createDataFrame(rows, st.REQUEST_SCHEMA).repartition(6, "request_id").write.option("maxRecordsPerFile", 1).parquet(source)
    bands = spark.createDataFrame([(1, 1.0, 2.0)], "channel int, lo double, hi double")
    watch_rates(spark, source, bands, f"{out}/rates").awaitTermination()
    st.score_stream(spark, source, None, bands, f"{out}/scores").awaitTermination()
    assert st.read_log(spark, f"{out}/scores").count() == 6
    for table in ("rates/open", "scores/log"):
        assert len([f for f in os.listdir(f"{out}/{table}") if f.startswith("batch=")]) == 1


def test_late_and_replayed_requests_and_missing_readings(spark, sf0001, base_models):
    # Made-up requests: number 4 arrives ten days late, number 1 is replayed after a month, number 2 lacks readings.
    day = dt.timedelta(days=1)
    start = dt.datetime(2024, 5, 1)

    def request(number, received, p1=0.8, p2=1.3):
        return (number, "ST-01", start, received, p1, p2, 1.8, 2.4, "GECE", True)

    batches = [
        [request(1, start), request(2, start, None, None)],
        [request(3, start + 30 * day)],
        [request(4, start + 10 * day), request(1, start), request(5, start + 31 * day)],
    ]
    source, out = tempfile.mkdtemp(prefix="leaklens-source-"), tempfile.mkdtemp(prefix="leaklens-out-")
    bands = density_band(load_tests(spark, sf0001))
    for i, rows in enumerate(batches):
        folder = tempfile.mkdtemp(prefix="leaklens-feed-")
        spark.createDataFrame(rows, st.REQUEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)
        (name,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, name), os.path.join(source, f"part-{i}.parquet"))
        st.score_stream(spark, source, base_models, bands, out).awaitTermination()
    log = {r.request_id: r for r in st.read_log(spark, out).collect()}
    assert st.read_log(spark, out).count() == len(log) == 5
    assert (log[2].p1, log[2].p2, log[2].p3) == (None, None, 1.8)
    marks = spark.read.parquet(f"{out}/explanations").where("request_id = 2").collect()
    assert not {1, 2} & {r.channel for r in marks}
