"""Model properties: folds, calibration, constant model, score laws and importances."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from helpers import current, flight
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import functions as F

from aerorank import columns as C
from aerorank.plans import inputs
from aerorank.plans import model as M

FEW_TREES = M.TreeParams(trees=5, checkpoint_interval=-1)


def test_time_series_folds_expand(spark):
    rows = [flight(i, dep_ts=datetime(2025, 3, 1) + timedelta(hours=i)) for i in range(23)]
    df = current(spark, rows).withColumn("difficult", F.lit(0))
    folds = M.time_series_folds(df).collect()
    held = {}
    for r in folds:
        if r["test_fold"] is not None:
            held.setdefault(r["test_fold"], []).append(r["flight_index"])
    assert sorted(held) == [0, 1, 2, 3]
    assert [len(held[i]) for i in range(4)] == [4, 4, 4, 4]
    assert [min(held[i]) - 1 for i in range(4)] == [7, 11, 15, 19]


def test_isotonic_map_is_flat_beyond_range_and_interpolates(spark):
    train = spark.createDataFrame([(0.1, 0.0), (0.1, 1.0), (0.3, 0.0), (0.5, 1.0)], "p double, label double")
    iso = IsotonicRegression(featuresCol="p", labelCol="label").fit(train)
    pred = iso.transform(spark.createDataFrame([(0.0,), (0.4,), (0.9,)], "p double")).collect()
    assert [r["prediction"] for r in pred] == pytest.approx([1 / 3, 2 / 3, 1.0])


def test_class_balance(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (0,)], "difficult int")
    r = M.class_balance(df).first()
    assert (r["positives"], r["negatives"], r["prior"], r["pos_weight"]) == (1, 3, 0.25, 3.0)


@pytest.fixture(scope="module")
def small_features(spark, sf0001):
    return inputs.feature_table(spark, sf0001).cache()


def test_model_inputs_are_the_numeric_non_label_columns(small_features):
    names = M.model_inputs(small_features)
    assert len(names) == 40
    assert "difficult" not in names and "cancellation_flag" not in names
    assert not any(n.endswith("_datetime_local") for n in names)


@pytest.mark.parametrize("label", [0, 1])
def test_one_class_gives_constant_scores(spark, small_features, label):
    features = small_features.withColumn("difficult", F.lit(label))
    fitted = M.train_calibrated(features, FEW_TREES)
    assert all(f.trees is None for f in fitted.folds)
    assert set(fitted.importances()) == {0.0}
    out = M.score_flights(features, fitted).select("fds", "fds_bucket").distinct().collect()
    assert [(r["fds"], r["fds_bucket"]) for r in out] == [(50.0, "Medium")]


def test_calibrated_scores_follow_the_laws(spark, small_features):
    fitted = M.train_calibrated(small_features, FEW_TREES)
    scored = M.score_flights(small_features, fitted)
    assert scored.count() == small_features.count()
    assert scored.where("fds IS NULL OR fds < 0 OR fds > 100").count() == 0
    bucket = F.when(F.col("fds") <= 33.33, "Low").when(F.col("fds") <= 66.66, "Medium").otherwise("High")
    assert scored.where(bucket != F.col("fds_bucket")).count() == 0
    means = {
        r["difficult"]: r["m"]
        for r in scored.join(small_features.select(*C.KEY5, "difficult"), C.KEY5)
        .groupBy("difficult")
        .agg(F.avg("fds").alias("m"))
        .collect()
    }
    assert means[1] > means[0]
    imp = fitted.importances()
    assert min(imp) >= 0 and sum(imp) == pytest.approx(1.0)


def test_single_fit_ranks_difficult_flights_higher(spark, small_features):
    raw, trees, names = M.train_boosted_trees(small_features, FEW_TREES)
    assert trees is not None and len(names) == 40
    joined = raw.join(small_features.select(*C.KEY5, "difficult"), C.KEY5)
    means = {r["difficult"]: r["m"] for r in joined.groupBy("difficult").agg(F.avg("raw_probability").alias("m")).collect()}
    assert means[1] > means[0]


def test_saved_model_scores_the_same(spark, small_features, tmp_path):
    fitted = M.train_calibrated(small_features, FEW_TREES)
    fitted.save(str(tmp_path / "model"), spark)
    again = M.CalibratedModel.load(str(tmp_path / "model"), spark)
    a = M.score_flights(small_features, fitted).select(*C.KEY5, F.col("fds").alias("a"))
    b = M.score_flights(small_features, again).select(*C.KEY5, F.col("fds").alias("b"))
    assert a.join(b, C.KEY5).where(F.abs(F.col("a") - F.col("b")) > 1e-9).count() == 0


def test_stored_single_fit_scores_like_a_fresh_fit(spark, sf0001):
    from aerorank.plans import jobs

    features, trees, names = jobs.fitted_trees(spark, sf0001, FEW_TREES)
    again_features, again, again_names = jobs.fitted_trees(spark, sf0001, FEW_TREES)
    assert names == again_names and again is not None
    a = M.raw_probabilities(features, trees, names).withColumnRenamed("raw_probability", "a")
    b = M.raw_probabilities(again_features, again, again_names).withColumnRenamed("raw_probability", "b")
    joined = a.join(b, C.KEY5)
    assert joined.count() == features.count()
    assert joined.where(F.abs(F.col("a") - F.col("b")) > 1e-12).count() == 0
    assert joined.where("a < 0 OR a > 1 OR a IS NULL").count() == 0
