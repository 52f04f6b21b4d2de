"""Scoring requests with the saved base models, and explaining their readings."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaklens import CHANNELS
from leaklens.operators import models as ml
from leaklens.operators.requests import valid_expr
from leaklens.session import shared_root


def request_features(requests: DataFrame) -> DataFrame:
    """Base-preset inputs of each request: readings (nulls as 0) and the night flag."""
    return requests.withColumns({
        **{f"p{n}": F.coalesce(F.col(f"p{n}"), F.lit(0.0)) for n in CHANNELS},
        "night": ml.night_flag(F.col("shift")),
        "preset": F.lit("base"),
    })


def ensemble_predict(requests: DataFrame, version: str | None, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Each model's vote and top probability, and the majority decision.

    OK needs a strict majority of the models, so a tie is NOK; confidence
    is the winning side's share of the votes.  Without models (``version`` is
    None: there were too few tests to train any) the requests are kept, and all
    that models would say about them is null.
    """
    spark = requests.sparkSession
    if version is None:
        unknown = {"label": "string", "prob": "double"}
        return requests.select(
            *keep, *[F.lit(None).cast(t).alias(f"{m}_{part}") for part, t in unknown.items() for m in ml.MODELS],
            F.lit(None).cast("int").alias("votes_ok"), F.lit(0).alias("n_models"),
            F.lit(None).cast("string").alias("prediction"), F.lit(None).cast("double").alias("confidence"))
    scaler = spark.read.parquet(f"{version}/scaler")
    # The models read nulls as 0; what is kept of a request stays as it came.
    kept = requests.withColumn("_kept", F.struct(*keep))
    inputs = frame = ml.apply_scaling(request_features(kept), scaler)
    for model in ml.MODELS:
        frame = ml.predict(PipelineModel.load(f"{version}/{model}"), frame, inputs)
        frame = frame.withColumns({
            f"{model}_label": F.when(F.col("prediction") == 1.0, F.lit("OK")).otherwise(F.lit("NOK")),
            f"{model}_prob": F.col("top_probability"),
        }).drop("prediction", "top_probability")
    n = len(ml.MODELS)
    votes = sum((F.col(f"{m}_label") == "OK").cast("int") for m in ml.MODELS)
    return frame.select(
        "_kept.*",
        *[F.col(f"{m}_label") for m in ml.MODELS],
        *[F.col(f"{m}_prob") for m in ml.MODELS],
        votes.cast("int").alias("votes_ok"), F.lit(n).alias("n_models"),
        F.when(votes > F.lit(n / 2), F.lit("OK")).otherwise(F.lit("NOK")).alias("prediction"),
        (F.greatest(votes, F.lit(n) - votes) / F.lit(float(n))).alias("confidence"),
    )


def history_scoring(tests: DataFrame, version: str | None) -> DataFrame:
    """Every stored test with the models' prediction; passed tests that they would fail are suspected escapes.

    Tests with a reading that no station may send are not scored, and none are when
    there are no models (``version`` is None).
    """
    readings = {f"p{n}": F.when(F.col("_valid"), F.col(f"p{n}")) for n in CHANNELS}
    kept = ("test_id", "verdict", "audit_verdict", "_valid")
    rows = tests.withColumn("_valid", valid_expr()).withColumns(readings).select(*kept, *readings, "shift")
    shared_root(tests.sparkSession)
    scored = ensemble_predict(rows.checkpoint(), version, keep=kept)  # every model reads the rows
    prediction = F.when(F.col("_valid"), F.col("prediction"))
    escape = (F.col("verdict") == "OK") & (prediction == "NOK")
    return scored.select(
        "test_id", "verdict", "audit_verdict", prediction.alias("prediction"),
        F.when(F.col("_valid"), F.col("confidence")).alias("confidence"),
        F.coalesce(escape, F.lit(False)).alias("suspected_escape"),
    )


def explain_readings(requests: DataFrame, bands: DataFrame) -> DataFrame:
    """Channels read below or above their passing density band; else one in-range row.

    ``bands`` holds one row per channel (``channel, lo, hi``) and is broadcast.
    """
    r = requests.select("request_id", F.inline(F.array(*[
        F.struct(F.lit(n).alias("channel"), F.col(f"p{n}").alias("value")) for n in CHANNELS
    ]))).where(F.col("value").isNotNull())
    b = F.broadcast(bands.select(F.col("channel").cast("int").alias("channel"), "lo", "hi"))
    marked = r.join(b, "channel").select(
        "request_id", "channel",
        F.when(F.col("value") < F.col("lo"), "below").when(F.col("value") > F.col("hi"), "above").alias("code"),
        F.when(F.col("value") < F.col("lo"), F.col("lo")).when(F.col("value") > F.col("hi"), F.col("hi")).alias("bound"),
    ).where(F.col("code").isNotNull())
    calm = requests.select("request_id").join(marked.select("request_id"), "request_id", "left_anti").select(
        "request_id", F.lit(None).cast("int").alias("channel"), F.lit("in_range").alias("code"),
        F.lit(None).cast("double").alias("bound"))
    return marked.select("request_id", F.col("channel").cast("int"), "code", "bound").unionByName(calm)


def model_backtest(later: DataFrame, version: str | None) -> DataFrame:
    """How the models judge tests that came after those they were fitted on, by calendar month."""
    if version is None:
        later = later.limit(0)
    shared_root(later.sparkSession)
    later = later.select("test_id", "tested_at", "verdict", "shift", *[f"p{n}" for n in CHANNELS]).checkpoint()  # every model reads the tests
    labels = ml.feature_table(later, ("base",)).select("test_id", "label")
    scored = ensemble_predict(later, version, keep=("test_id", "tested_at")).join(labels, "test_id")
    fails, caught = F.col("label") == 0, F.col("prediction") == "NOK"
    months = scored.groupBy(F.date_format("tested_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(fails).alias("fails"),
        F.count_if(fails & caught).alias("caught"), F.count_if(~fails & caught).alias("false_alarms"))
    right = F.col("caught") + F.col("n") - F.col("fails") - F.col("false_alarms")
    return months.withColumn("accuracy", right / F.col("n"))
