"""The difficulty model: boosted trees calibrated on expanding time folds.

Training reads the feature table, takes its numeric columns as inputs
and fits, for each of four expanding time folds, boosted trees on the earlier
flights (all folds side by side) and an isotonic map on the held-out block.
A flight's probability is the mean of the four calibrated predictions (no
final refit); its score is 100 x that probability with a Low / Medium / High
bucket. Only class counts, the row count, histograms and the fitted model
reach the driver; rows stay on the executors.
"""

from __future__ import annotations

import functools
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerorank import columns as C
from aerorank.functions.numeric import clip, score_bucket
from aerorank.llm.ship import ship_package
from aerorank.operators.keys import attach_scalars
from aerorank.plans.boosting import BoostedTrees, fit_side_by_side
from aerorank.plans.features import ARR_DELAY, DEP_DELAY, chronological_index
from aerorank.session import run_dir

LABEL = "difficult"
N_FOLDS = 4
# A level of a tree is a job over all partitions, so there are only as many as the rows fill, or the cores.
ROWS_PER_PARTITION = 100_000
CONSTANT_PROBABILITY = 0.5
# Months whose trees grow side by side; each adds to what tasks hold and send.
MONTHS_AT_ONCE = 6

# Columns that are never model inputs: the label and what defines it, keys,
# and bookkeeping columns added for training.
EXCLUDED = {
    LABEL,
    DEP_DELAY,
    ARR_DELAY,
    "cancellation_flag",
    "diversion_flag",
    *C.KEY5,
    "flight_index",
    "test_fold",
    "sample_weight",
    "fds",
}
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


@dataclass
class TreeParams:
    """Boosted-tree settings (logistic loss)."""

    trees: int = 400
    depth: int = 6
    learning_rate: float = 0.05
    row_sample: float = 0.9
    feature_sample: float = 0.9
    max_bins: int = 32
    seed: int = 42
    # Trees after which the boosting state is made anew, which bounds lineage, and kept if there is a place for it.
    checkpoint_interval: int = 100


def model_inputs(features: DataFrame) -> list[str]:
    """Numeric columns of the feature table that are model inputs, in table order."""
    out = []
    for f in features.schema.fields:
        if f.name in EXCLUDED or f.name.endswith("_datetime_local"):
            continue
        if isinstance(f.dataType, _NUMERIC):
            out.append(f.name)
    return out


def feature_matrix(features: DataFrame, inputs: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """KEY5, the columns to ``keep``, every model input as a double with NULL replaced by 0, and the label."""
    inputs = model_inputs(features) if inputs is None else inputs
    return features.select(
        *C.KEY5,
        *keep,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in inputs],
        F.col(LABEL).cast("int").alias(LABEL),
    )


def class_balance(features: DataFrame) -> DataFrame:
    """Positives, negatives, prior and the positive-class weight max(1, negatives / max(1, positives))."""
    pos = F.count_if(F.col(LABEL) == 1)
    n = F.count(F.lit(1))
    return features.agg(pos.cast("bigint").alias("positives"), (n - pos).cast("bigint").alias("negatives"), n.alias("_n")).select(
        "positives",
        "negatives",
        F.when(F.col("_n") > 0, F.col("positives") / F.col("_n")).alias("prior"),
        F.greatest(F.lit(1.0), F.col("negatives") / F.greatest(F.lit(1), F.col("positives"))).cast("double").alias("pos_weight"),
    )


def time_series_folds(features: DataFrame) -> DataFrame:
    """KEY5, ``flight_index`` and ``test_fold``: four expanding folds over flight order.

    With n flights and t = floor(n / 5), fold i (0-3) holds out positions
    n - (4 - i) t + 1 .. n - (3 - i) t and trains on every earlier position;
    the first n - 4t positions are never held out (``test_fold`` NULL).
    """
    idx = chronological_index(features.select(*C.KEY5))
    n = idx.agg(F.count(F.lit(1)).alias("_n"))
    out = attach_scalars(idx, n)
    t = F.floor(F.col("_n") / 5)
    start = F.col("_n") - N_FOLDS * t
    fold = F.when((t > 0) & (F.col("flight_index") > start), F.floor((F.col("flight_index") - start - 1) / t))
    return out.select(*C.KEY5, "flight_index", fold.cast("int").alias("test_fold"))


@dataclass
class FoldModel:
    """One fold: fitted trees and isotonic map, or ``None`` for the constant model."""

    trees: BoostedTrees | None
    calibration: IsotonicRegressionModel | None
    train_rows: int = 0
    test_rows: int = 0


@dataclass
class CalibratedModel:
    """Four calibrated fold models and the ordered list of their inputs."""

    inputs: list[str]
    folds: list[FoldModel] = field(default_factory=list)

    def importances(self) -> list[float]:
        """Mean over folds of each fold's normalised importances (a constant fold counts as zeros)."""
        total = [0.0] * len(self.inputs)
        for fold in self.folds:
            if fold.trees is None:
                continue
            for i, v in enumerate(fold.trees.importances()):
                total[i] += v
        k = max(1, len(self.folds))
        return [v / k for v in total]

    def probability(self, matrix: DataFrame) -> DataFrame:
        """``matrix`` plus ``probability``: the mean of the folds' calibrated predictions."""
        ship_package(matrix.sparkSession)
        fitted = {f"_p{i}": fold.trees.probability(self.inputs) for i, fold in enumerate(self.folds) if fold.trees}
        df = matrix.withColumns(fitted) if fitted else matrix
        parts = []
        for i, fold in enumerate(self.folds):
            if fold.trees is None:
                parts.append(F.lit(CONSTANT_PROBABILITY))
                continue
            iso = fold.calibration.copy()
            iso.setFeaturesCol(f"_p{i}").setPredictionCol(f"_c{i}")
            df = iso.transform(df)
            parts.append(F.col(f"_c{i}"))
        if not parts:
            prob = F.lit(CONSTANT_PROBABILITY)
        else:
            prob = sum(parts[1:], parts[0]) / F.lit(float(len(parts)))
        keep = [c for c in matrix.columns]
        return df.select(*keep, clip(prob.cast("double"), 0.0, 1.0).alias("probability"))

    def save(self, path: str, spark: SparkSession) -> None:
        """Write the fold models and their input list to a new folder ``path``."""
        meta = {"inputs": self.inputs, "folds": []}
        for i, fold in enumerate(self.folds):
            entry = {"constant": fold.trees is None, "train_rows": fold.train_rows, "test_rows": fold.test_rows}
            if fold.trees is not None:
                fold.trees.save(f"{path}/fold={i}/trees", spark)
                fold.calibration.write().save(f"{path}/fold={i}/calibration")
            meta["folds"].append(entry)
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/meta")

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> CalibratedModel:
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        folds = []
        for i, entry in enumerate(meta["folds"]):
            if entry["constant"]:
                folds.append(FoldModel(None, None, entry["train_rows"], entry["test_rows"]))
            else:
                folds.append(
                    FoldModel(
                        BoostedTrees.load(f"{path}/fold={i}/trees", spark),
                        IsotonicRegressionModel.load(f"{path}/fold={i}/calibration"),
                        entry["train_rows"],
                        entry["test_rows"],
                    )
                )
        return cls(meta["inputs"], folds)


def _class_weight(features: DataFrame) -> float:
    weight = class_balance(features).first()["pos_weight"]
    return 1.0 if weight is None else float(weight)


def _prepared(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` written and read back, so that fits start from a plain scan, and in how many tasks to fit them.

    They are laid out by their keys, so that the same flights give the same model however their files were cut.
    """
    spark = rows.sparkSession
    path = f"{run_dir(spark, 'training_rows')}/rows"
    rows.repartition(*C.KEY5).sortWithinPartitions(*C.KEY5, "first_fit").write.parquet(path)
    stored = spark.read.parquet(path)
    return stored, max(1, min(spark.sparkContext.defaultParallelism, -(-stored.count() // ROWS_PER_PARTITION)))


def _training_rows(matrix: DataFrame, weight: float, first_fit: Column, last_fit: Column) -> DataFrame:
    """``matrix`` with what :func:`fit_side_by_side` needs; difficult flights weigh ``weight``."""
    return matrix.withColumns(
        {
            "label": F.col(LABEL),
            "weight": F.when(F.col(LABEL) == 1, F.lit(weight)).otherwise(F.lit(1.0)),
            "first_fit": first_fit.cast("int"),
            "last_fit": last_fit.cast("int"),
        }
    )


def train_calibrated(features: DataFrame, params: TreeParams | None = None, store: str | None = None) -> CalibratedModel:
    """Fit the four fold models of the calibrated classifier on the feature table.

    With ``store``, a folder for these features and settings, the trees so far
    are kept there now and then, and a run that was stopped goes on from those.
    """
    params = params or TreeParams()
    inputs = model_inputs(features)
    matrix = feature_matrix(features, inputs).join(time_series_folds(features), C.KEY5, "inner")
    # A flight trains the folds after the one that holds it out.
    first_fit = F.coalesce(F.col("test_fold") + 1, F.lit(0))
    data, tasks = _prepared(_training_rows(matrix, _class_weight(features), first_fit, F.lit(N_FOLDS - 1)))
    sizes = {r["test_fold"]: r["count"] for r in data.groupBy("test_fold").count().collect()}
    trees = {}
    if sizes.get(0):
        trees = fit_side_by_side(data.where(F.col("first_fit") < N_FOLDS), inputs, params, tasks, store)

    def calibrated(i: int) -> FoldModel:
        held = sizes.get(i, 0)
        trained = sum(n for fold, n in sizes.items() if fold is None or fold < i) if held else 0
        if i not in trees:
            return FoldModel(None, None, trained, held)
        scored = data.where(F.col("test_fold") == i).select(LABEL, trees[i].probability(inputs).alias("_p"))
        iso = IsotonicRegression(featuresCol="_p", labelCol=LABEL, predictionCol="_cal", isotonic=True).fit(scored)
        return FoldModel(trees[i], iso, trained, held)

    # The maps are independent, so they are fitted as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=N_FOLDS) as pool:
        return CalibratedModel(inputs, list(pool.map(calibrated, range(N_FOLDS))))


def fit_each(
    tables: list[DataFrame], params: TreeParams | None = None, store: str | None = None
) -> tuple[list[BoostedTrees | None], list[str]]:
    """Boosted trees on all rows of each table, fitted side by side, and their inputs.

    The tables have the same columns. One with a single class has None.
    ``store`` is as in :func:`train_calibrated`.
    """
    inputs = model_inputs(tables[0])
    rows = [_training_rows(feature_matrix(t, inputs), _class_weight(t), F.lit(k), F.lit(k)) for k, t in enumerate(tables)]
    data, tasks = _prepared(functools.reduce(DataFrame.unionByName, rows))
    trees = fit_side_by_side(data, inputs, params or TreeParams(), tasks, store)
    return [trees.get(k) for k in range(len(tables))], inputs


def train_boosted_trees(
    features: DataFrame, params: TreeParams | None = None, store: str | None = None
) -> tuple[DataFrame, BoostedTrees | None, list[str]]:
    """One boosted-tree fit on all flights; returns (KEY5 + ``raw_probability``, model, inputs)."""
    (trees,), inputs = fit_each([features], params, store)
    return raw_probabilities(features, trees, inputs), trees, inputs


def raw_probabilities(features: DataFrame, trees: BoostedTrees | None, inputs: list[str]) -> DataFrame:
    """KEY5 and ``raw_probability`` of difficult from one fitted tree model (0.5 without one)."""
    ship_package(features.sparkSession)
    probability = F.lit(CONSTANT_PROBABILITY) if trees is None else trees.probability(inputs)
    return feature_matrix(features, inputs).select(*C.KEY5, probability.alias("raw_probability"))


def feature_importance(spark: SparkSession, model: CalibratedModel) -> DataFrame:
    """(feature, importance_gain) per model input, descending."""
    rows = list(zip(model.inputs, model.importances()))
    return spark.createDataFrame(rows, "feature string, importance_gain double").orderBy(
        F.desc("importance_gain"), F.asc("feature")
    )


def top_features(importance: DataFrame, n: int = 15) -> DataFrame:
    order = [F.desc("importance_gain"), F.asc("feature")]
    return importance.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "feature", "importance_gain"
    )


def scores_of(features: DataFrame, model: CalibratedModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """KEY5, the columns to ``keep``, ``fds`` = 100 x probability clipped to [0, 100], and its bucket."""
    scored = model.probability(feature_matrix(features, model.inputs, keep))
    fds = clip(F.col("probability") * 100.0, 0.0, 100.0)
    return scored.select(*C.KEY5, *keep, fds.alias("fds")).withColumn("fds_bucket", score_bucket("fds"))


def score_flights(features: DataFrame, model: CalibratedModel) -> DataFrame:
    """Scores with the scheduled arrival, as the scores table has them."""
    return scores_of(features, model, keep=(C.ARR_TS,))
