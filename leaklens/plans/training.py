"""Training jobs: fit, evaluate, cross-validate and save the pass/fail models.

Fitted models, the scaler statistics and every metrics table are written as a
new version below ``<folder>/<preset>``; the ``_CURRENT`` pointer moves only
after all of them are written, so a rerun replaces the saved models
atomically and a stopped run leaves the previous models in place.  Scoring
jobs reuse the saved models of a data set instead of refitting them.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark import StorageLevel

from leaklens.operators import models as ml
from leaklens.session import shared_path
from leaklens.sources.store import POINTER, _read_text, _write_text, current_path

#: Labelled rows that a model is fitted on, about; more are sampled by a hash.
FIT_ROWS = 5_000


def data_key(spark: SparkSession, tests_path: str) -> str:
    """A key for the stored test table: its path and the name, size and time of every file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(tests_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha1("\n".join([tests_path, *sorted(found)]).encode()).hexdigest()[:16]


def model_folder(spark: SparkSession, tests_path: str) -> str:
    return shared_path(spark, "models", data_key(spark, tests_path))


METRICS = "preset string, model string, n_train bigint, n_test bigint, accuracy double, majority double, n_fit bigint"
IMPORTANCE = "preset string, model string, feature string, importance double"
CV = "preset string, model string, k int, mean_accuracy double, sd_accuracy double"


@dataclass
class TrainingRows:
    """Scaled rows of a preset: all train rows (``chosen`` marks those to fit on), the chosen ones and the test rows."""

    preset: ml.Preset
    scaler: DataFrame
    train: DataFrame
    fit: DataFrame
    test: DataFrame
    n_train: int
    split: DataFrame

    def release(self) -> None:
        """Free what was kept for the fits."""
        for rows in (self.fit, self.test, self.split):
            rows.unpersist()


def training_rows(tests: DataFrame, preset_name: str, fit_rows: int = FIT_ROWS) -> TrainingRows | None:
    """Split and scale a preset's features; None when it refuses to split (too few rows or one label).

    Models are fitted on about ``fit_rows`` train rows, chosen by a seeded hash of
    ``test_id``: five features need no more, and fitting takes hundreds of passes.
    All test rows count for the accuracy.
    """
    preset = ml.PRESETS[preset_name]
    split = ml.stratified_split(ml.feature_table(tests, (preset_name,))).persist(StorageLevel.MEMORY_AND_DISK)
    n_train = split.where(F.col("split") == "train").count()
    if not n_train:
        split.unpersist()
        return None
    scaler = ml.scaling_statistics(split)
    rows = ml.with_label(ml.apply_scaling(split, scaler))
    chosen = F.pmod(F.xxhash64(F.lit(ml.SEED), F.lit(2), F.col("test_id")), F.lit(1 << 20)) < F.lit(float(fit_rows) / n_train * (1 << 20))
    train = rows.where(F.col("split") == "train").withColumn("chosen", chosen)
    # The bounded sample fits one task, which spares hundreds of small shuffles; all tasks pick their share of it.
    fit = train.where("chosen").repartition(1).sortWithinPartitions("test_id").persist(StorageLevel.MEMORY_AND_DISK)
    test = rows.where(F.col("split") == "test").persist(StorageLevel.MEMORY_AND_DISK)
    return TrainingRows(preset, scaler, train, fit, test, n_train, split)


def fit_model(rows: TrainingRows, model: str, target: str) -> tuple[tuple, list[tuple]]:
    """Fit one model, save it at ``target`` and return its metrics and feature importances.

    Of the ``n_train`` train rows the model saw ``n_fit``.
    """
    fitted = ml.estimator(model, rows.preset).fit(rows.fit)
    fitted.write().save(target)
    acc = ml.accuracy_of(ml.predict(fitted, rows.test)).first()
    imp = []
    if model in ("forest", "boosted"):
        weights = fitted.stages[-1].featureImportances.toArray().tolist()
        imp = [(rows.preset.name, model, f, float(v)) for f, v in zip(ml.FEATURES, weights)]
    return (rows.preset.name, model, rows.n_train, acc["n"], acc["accuracy"], acc["majority"], rows.fit.count()), imp


def train_preset(tests: DataFrame, preset_name: str, folder: str, checked: bool = True) -> str | None:
    """Fit the three models of a preset and save everything; returns the version path.

    Returns None when the preset refuses to split.  Unless ``checked``, the models are not
    cross-validated: scoring needs no such figures.
    """
    spark = tests.sparkSession
    rows = training_rows(tests, preset_name)
    if rows is None:
        return None
    version = f"{folder.rstrip('/')}/{preset_name}/v-{uuid.uuid4().hex[:16]}"
    rows.scaler.write.parquet(f"{version}/scaler")
    # The fits are independent Spark jobs; running them from separate driver
    # threads lets the scheduler interleave their many small iterations.
    with ThreadPoolExecutor(max_workers=len(ml.MODELS)) as pool:
        fitted = list(pool.map(lambda m: fit_model(rows, m, f"{version}/{m}"), ml.MODELS))
    metrics = spark.createDataFrame([m for m, _ in fitted], METRICS)
    metrics.write.parquet(f"{version}/metrics")
    spark.createDataFrame([row for _, imp in fitted for row in imp], IMPORTANCE).write.parquet(f"{version}/importance")
    board = leaderboard(metrics)
    board.write.parquet(f"{version}/leaderboard")
    cv_rows = cross_validate_models(rows.train, rows.preset, checked_models(rows.preset, board)) if checked else []
    rows.release()
    spark.createDataFrame(cv_rows, CV).write.parquet(f"{version}/cv")
    _write_text(spark, f"{folder.rstrip('/')}/{preset_name}/{POINTER}", version.rsplit("/", 1)[1])
    return version


def checked_models(preset: ml.Preset, board: DataFrame) -> list[str]:
    """The models to cross-validate: all of the large preset, the forest of the base preset if it leads."""
    if preset.name != "base":
        return list(preset.cv_models)
    best = board.where((F.col("preset") == preset.name) & F.col("is_best")).first()["model"]
    return [m for m in preset.cv_models if m == best]


def ensure_models(tests: DataFrame, tests_path: str, preset_name: str, models: tuple[str, ...]) -> list[str]:
    """The folders of the given models, each fitted and saved on its own when missing.

    A folder holds the fitted model, its ``metrics`` and its ``importance``.  The list
    is empty when the preset refuses to split.
    """
    spark = tests.sparkSession
    roots = {m: f"{model_folder(spark, tests_path)}/single/{preset_name}-{m}" for m in models}
    missing = [m for m in models if current_path(spark, roots[m]) is None]
    rows = training_rows(tests, preset_name) if missing else None
    if missing and rows is None:
        return []

    def make(model: str) -> None:
        version = f"v-{uuid.uuid4().hex[:16]}"
        target = f"{roots[model]}/{version}"
        metrics, importance = fit_model(rows, model, f"{target}/model")
        spark.createDataFrame([metrics], METRICS).write.parquet(f"{target}/metrics")
        spark.createDataFrame(importance, IMPORTANCE).write.parquet(f"{target}/importance")
        _write_text(spark, f"{roots[model]}/{POINTER}", version)

    if missing:
        with ThreadPoolExecutor(max_workers=len(missing)) as pool:
            list(pool.map(make, missing))
        rows.release()
    return [current_path(spark, roots[m]) for m in models]


def cross_validation(tests: DataFrame, preset_name: str, board: DataFrame) -> list[tuple]:
    """Cross-validate the preset's models for which it is asked, given the leaderboard."""
    rows = training_rows(tests, preset_name)
    return [] if rows is None else cross_validate_models(rows.train, rows.preset, checked_models(rows.preset, board))


def cross_validate_models(train: DataFrame, preset: ml.Preset, models: list[str]) -> list[tuple]:
    """Stratified k-fold accuracy of each model on the given rows (population sd over folds).

    Every row is scored in its fold, by a model fitted on the ``chosen`` rows of the other folds.
    """
    if not models:
        return []
    k = preset.cv_folds
    folded = ml.fold_assignment(train.drop("split"), k).persist(StorageLevel.MEMORY_AND_DISK)
    chosen = folded.where("chosen").repartition(1).sortWithinPartitions("test_id").persist(StorageLevel.MEMORY_AND_DISK)
    tasks = [(m, fold) for m in models for fold in range(k)]

    def run(task):
        model, fold = task
        fit = ml.estimator(model, preset).fit(chosen.where(F.col("fold") != fold))
        return model, ml.accuracy_of(ml.predict(fit, folded.where(F.col("fold") == fold))).first()["accuracy"]

    # Two fits at a time: each keeps its model and plans on the driver until it is scored.
    with ThreadPoolExecutor(max_workers=2) as pool:
        results = list(pool.map(run, tasks))
    chosen.unpersist()
    folded.unpersist()
    out = []
    for model in models:
        accs = [a for m, a in results if m == model]
        mean = sum(accs) / k
        sd = (sum((a - mean) ** 2 for a in accs) / k) ** 0.5
        out.append((preset.name, model, k, float(mean), float(sd)))
    return out


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Rank models by hold-out accuracy per preset; ties by training order."""
    order = F.when(F.col("model") == "forest", 0).when(F.col("model") == "boosted", 1).otherwise(2)
    w = Window.partitionBy("preset").orderBy(F.col("accuracy").desc(), order)
    # three rows per preset
    return metrics.select("preset", "model", "accuracy", F.row_number().over(w).cast("int").alias("rank")) \
        .withColumn("is_best", F.col("rank") == 1)


def current_version(spark: SparkSession, folder: str, preset: str) -> str | None:
    name = _read_text(spark, f"{folder.rstrip('/')}/{preset}/{POINTER}")
    return None if not name else f"{folder.rstrip('/')}/{preset}/{name}"


def ensure_trained(spark: SparkSession, tests: DataFrame, tests_path: str, preset: str) -> str | None:
    """The saved version of a preset for this data set, training it when missing."""
    folder = model_folder(spark, tests_path)
    version = current_version(spark, folder, preset)
    if version is None:
        version = train_preset(tests, preset, folder, checked=False)
    return version


def training_report(spark: SparkSession, version: str | None) -> DataFrame:
    """One row per model: accuracy, cross-validation figures and the best flag."""
    schema = "model string, accuracy double, cv_mean double, cv_sd double, is_best boolean"
    if version is None:
        return spark.createDataFrame([], schema)
    board = spark.read.parquet(f"{version}/leaderboard")
    cv = spark.read.parquet(f"{version}/cv")
    return board.join(cv.select("model", F.col("mean_accuracy").alias("cv_mean"),
                                F.col("sd_accuracy").alias("cv_sd")), "model", "left") \
        .select("model", "accuracy", "cv_mean", "cv_sd", "is_best")
