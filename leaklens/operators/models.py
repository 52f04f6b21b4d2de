"""Pass/fail classifiers on the four readings and the night-shift flag.

Two presets: ``base`` (label 1 for OK, robust-scaled network input) and
``large`` (label 1 for NOK, bigger models, standardised network input).
Trees use MLlib's random forest and gradient-boosted trees; the network is
MLlib's multilayer perceptron.  Splits and folds are exact and depend only on
``test_id`` and the seed: a seeded hash orders the rows inside each label.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaklens import CHANNELS
from leaklens.operators.ordered import positioned
from leaklens.session import shared_root

FEATURES = ("p1", "p2", "p3", "p4", "night")
SCALED = ("s1", "s2", "s3", "s4", "s_night")
MODELS = ("forest", "boosted", "network")
NIGHT_SHIFTS = ("GECE", "AKSAM")
SEED = 42
# Relative loss improvement below which the perceptron's optimiser stops.
NETWORK_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Preset:
    name: str
    forest_trees: int
    forest_depth: int
    network_layers: tuple[int, ...]
    network_iterations: int
    scaling: str
    cv_folds: int
    cv_models: tuple[str, ...]
    boosted_rounds: int = 100
    boosted_rate: float = 0.1
    boosted_depth: int = 5
    min_rows: int = 0


PRESETS = {
    "base": Preset("base", 100, 10, (64, 32), 500, "robust", 5, ("forest",), min_rows=20),
    "large": Preset("large", 200, 20, (100, 50), 1000, "standard", 3, MODELS),
}


def night_flag(shift: Column) -> Column:
    return F.when(F.coalesce(shift.isin(*NIGHT_SHIFTS), F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def feature_table(tests: DataFrame, presets: tuple[str, ...] = ("base", "large")) -> DataFrame:
    """Model inputs per preset and test: readings (nulls as 0), night flag and label."""
    ps = [F.coalesce(F.col(f"p{n}"), F.lit(0.0)).alias(f"p{n}") for n in CHANNELS]
    parts = []
    if "base" in presets:
        base = tests.select(F.lit("base").alias("preset"), "test_id", *ps, night_flag(F.col("shift")).alias("night"),
                            (F.col("verdict") == "OK").cast("int").alias("label"))
        parts.append(base.where(~((F.col("p1") == 0) & (F.col("p2") == 0) & (F.col("p3") == 0) & (F.col("p4") == 0))))
    if "large" in presets:
        parts.append(tests.select(F.lit("large").alias("preset"), "test_id", *ps, F.lit(0).alias("night"),
                                  (F.col("verdict") == "NOK").cast("int").alias("label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _keyed(features: DataFrame, seed: int, salt: int) -> DataFrame:
    """Add the group (preset and label) of every row and the hash that orders the group."""
    return features.withColumn("_grp", F.concat_ws("/", F.col("preset"), F.col("label").cast("string"))) \
        .withColumn("_h", F.xxhash64(F.lit(seed), F.lit(salt), F.col("test_id")))


def stratified_split(features: DataFrame, seed: int = SEED, test_share: float = 0.2) -> DataFrame:
    """80/20 split within each preset and label; base needs 20 rows and both labels.

    The test rows of a group are those before its cut in the order of the hash.  Counts per
    range of hashes tell in which range the cut lies, so only the rows of that range are sorted.
    """
    shared_root(features.sparkSession)
    keyed = _keyed(features, seed, 0).checkpoint()  # read by each of the steps below
    part = F.shiftright("_h", 48).alias("_part")
    counts = keyed.groupBy("_grp", "preset", "label", part).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("_grp")
    # at most 65,536 rows per preset and label
    starts = counts.withColumn("_before", F.sum("_n").over(group.orderBy("_part")) - F.col("_n")) \
        .withColumn("_k", F.floor(F.sum("_n").over(group) * F.lit(test_share)))
    at_cut = starts.where((F.col("_before") <= F.col("_k")) & (F.col("_k") < F.col("_before") + F.col("_n")))
    near = keyed.select("_grp", part, "_h", "test_id").join(F.broadcast(at_cut.select("_grp", "_part", "_before", "_k")), ["_grp", "_part"])
    place = F.col("_before") + F.row_number().over(group.orderBy("_h", "test_id")) - 1
    cuts = near.withColumn("_pos", place).where("_pos = _k").select("_grp", F.struct("_h", "test_id").alias("_cut"))
    checks = counts.groupBy("preset").agg(F.sum("_n").alias("_rows"), F.count_distinct("label").alias("_labels"))
    refuse = (F.col("preset") == "base") & ((F.col("_rows") < PRESETS["base"].min_rows) | (F.col("_labels") < 2))
    split = F.when(F.struct("_h", "test_id") < F.col("_cut"), F.lit("test")).otherwise(F.lit("train"))
    # one cut per preset and label, one check per preset
    return keyed.join(F.broadcast(cuts), "_grp").join(F.broadcast(checks.where(~refuse).select("preset")), "preset") \
        .select(*features.columns, split.alias("split"))


def scaling_statistics(split: DataFrame) -> DataFrame:
    """Per preset and feature: centre and scale from the training rows only."""
    train = split.where(F.col("split") == "train")
    figures = [F.struct(
        F.lit(f).alias("feature"),
        F.percentile(F.col(f).cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.avg(F.col(f).cast("double")).alias("mean"), F.stddev_pop(F.col(f).cast("double")).alias("sd"),
    ) for f in FEATURES]
    stats = train.groupBy("preset").agg(F.array(*figures).alias("figures")).select("preset", F.inline("figures"))
    robust = F.col("preset") == "base"
    centre = F.when(robust, F.col("q")[1]).otherwise(F.col("mean"))
    scale = F.when(robust, F.col("q")[2] - F.col("q")[0]).otherwise(F.col("sd"))
    keep = F.when(~robust & (F.col("feature") == "night"), F.lit(False)).otherwise(F.lit(True))
    return stats.select("preset", "feature",
                        F.when(keep, centre).otherwise(F.lit(0.0)).alias("centre"),
                        F.when(keep, F.when(scale == 0, F.lit(1.0)).otherwise(scale)).otherwise(F.lit(1.0))
                        .alias("scale"))


def apply_scaling(frame: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``s1..s4, s_night`` to rows carrying ``preset`` and the raw features."""
    wide = stats.groupBy("preset").pivot("feature", list(FEATURES)).agg(
        F.first(F.struct("centre", "scale")))
    # one row per preset
    j = frame.join(F.broadcast(wide.select("preset", *[F.col(f).alias(f"_st_{f}") for f in FEATURES])), "preset")
    scaled = [((F.col(f).cast("double") - F.col(f"_st_{f}.centre")) / F.col(f"_st_{f}.scale")).alias(s)
              for f, s in zip(FEATURES, SCALED)]
    return j.select(*frame.columns, *scaled)


def scale_features(split: DataFrame) -> DataFrame:
    return apply_scaling(split, scaling_statistics(split)).select("preset", "test_id", "split", *SCALED)


def estimator(model: str, preset: Preset) -> Pipeline:
    """An MLlib pipeline (assembler + classifier) for one model of a preset."""
    if model == "network":
        assemble = VectorAssembler(inputCols=list(SCALED), outputCol="features")
        # The iteration count is a cap: L-BFGS stops earlier once the loss
        # improves by less than the tolerance between iterations.
        clf = MultilayerPerceptronClassifier(
            layers=[len(SCALED), *preset.network_layers, 2], maxIter=preset.network_iterations, seed=SEED,
            tol=NETWORK_TOLERANCE, labelCol="label_d")
    else:
        assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        if model == "forest":
            # Deep trees: cache node ids and give each pass more memory, so
            # fewer passes over the data are needed to grow a level.
            clf = RandomForestClassifier(numTrees=preset.forest_trees, maxDepth=preset.forest_depth, seed=SEED,
                                         cacheNodeIds=True, maxMemoryInMB=1024, labelCol="label_d")
        elif model == "boosted":
            clf = GBTClassifier(maxIter=preset.boosted_rounds, stepSize=preset.boosted_rate,
                                maxDepth=preset.boosted_depth, seed=SEED, labelCol="label_d")
        else:
            raise ValueError(f"unknown model: {model!r}")
    return Pipeline(stages=[assemble, clf])


def _split_points(fitted: PipelineModel) -> list[list[float]]:
    """For every feature, the values at which any tree of the fitted model splits, in order."""
    points = [set() for _ in FEATURES]
    for feature, value in re.findall(r"If \(feature (\d+) <= (\S+)\)", fitted.stages[-1].toDebugString):
        points[int(feature)].add(float(value))
    return [sorted(p) for p in points]


def _points_below(value: Column, points: list[float], start: int = 0) -> Column:
    """How many of the sorted points lie below the value, by bisection."""
    if not points:
        return F.lit(start).cast("long")
    mid = len(points) // 2
    return F.when(value <= points[mid], _points_below(value, points[:mid], start)) \
        .otherwise(_points_below(value, points[mid + 1:], start + mid + 1))


def predict(fitted: PipelineModel, rows: DataFrame, inputs: DataFrame | None = None) -> DataFrame:
    """Add the model's ``prediction`` and its ``top_probability`` to every row.

    Trees only ask on which side of their split points a reading lies.  Rows that lie between the
    same points get the same answer, so a tree model works it out once for all of them.  ``inputs``
    has the features of all rows, if they can be read more cheaply than from ``rows`` itself.
    """
    answer = [F.col("prediction"), top_probability().alias("top_probability")]
    if not hasattr(fitted.stages[-1], "trees"):
        return fitted.transform(rows).select(*rows.columns, *answer)
    cell = F.lit(0).cast("long")
    for feature, points in zip(FEATURES, _split_points(fitted)):
        cell = cell * (len(points) + 1) + _points_below(F.col(feature), points)
    cells = (rows if inputs is None else inputs).groupBy(cell.alias("_cell")).agg(*[F.first(f).alias(f) for f in FEATURES])
    # The split points bound the number of cells, whatever the number of rows.
    return rows.withColumn("_cell", cell).join(F.broadcast(fitted.transform(cells).select("_cell", *answer)), "_cell").drop("_cell")


def accuracy_of(scored: DataFrame) -> DataFrame:
    """Hold-out accuracy and the majority-label share of scored rows."""
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label_d")).cast("double")).alias("accuracy"),
        F.avg(F.col("label_d")).alias("pos_share"),
    ).select("n", "accuracy", F.greatest(F.col("pos_share"), F.lit(1.0) - F.col("pos_share")).alias("majority"))


def fold_assignment(train: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Stratified folds: within each label, rows ranked by a seeded hash go round-robin."""
    ranked = positioned(_keyed(train, seed, 1), "_grp", [F.col("_h"), F.col("test_id")])
    return ranked.withColumn("fold", (F.col("pos") % k).cast("int")).drop("_grp", "_h", "pos")


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label_d", F.col("label").cast("double"))


def top_probability(col: str = "probability") -> Column:
    return F.array_max(vector_to_array(F.col(col)))
