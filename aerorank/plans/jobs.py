"""Batch jobs that write tables: each takes a folder of raw extracts and an output folder.

Outputs are Parquet tables (flight-grain ones partitioned by departure date
where it helps later reads) plus small CSV copies of the reports. Every job
returns the paths it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerorank import columns as C
from aerorank.plans import features as FE
from aerorank.plans import ingest as IN
from aerorank.plans import inputs
from aerorank.sources.sinks import write_table
from aerorank.sources.tables import read_table


def ingest_flight_legs_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Conform raw flight records; write conformed flights and the quarantine of incomplete keys."""
    flights, quarantine = IN.conform_flight_legs(read_table(spark, data_dir, "flight_legs"))
    return {
        "flights": write_table(flights, f"{out_dir}/flights"),
        "quarantine": write_table(quarantine, f"{out_dir}/quarantine"),
    }


def ingest_mixed_layouts_job(extracts: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Merge flight extracts of different layouts; write the labelled flights and the incomplete keys."""
    from aerorank.plans.layouts import merge_layouts

    flights, quarantine = merge_layouts(extracts)
    return {
        "flights": write_table(flights, f"{out_dir}/flights"),
        "quarantine": write_table(quarantine, f"{out_dir}/quarantine"),
    }


def write_consistency(scores: DataFrame, path: str) -> str:
    """Write how consistently difficult each destination is, from any table with destinations, dates and scores."""
    from aerorank.plans import destinations as D

    return write_table(D.destination_consistency(D.destination_monthly(scores)), path)


def write_feature_table(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Build and write the labelled feature table.

    The current flights come from their stored table, so every side table
    and the final join read one materialised copy; this also cuts the
    lineage, so a lost executor recomputes from that table rather than from
    the raw extracts.
    """
    current = inputs.current_flights(spark, data_dir)
    table = FE.feature_table(current, inputs.bookings(spark, data_dir), inputs.bags(spark, data_dir), inputs.airports(spark, data_dir))
    return write_table(table, f"{out_dir}/feature_table")


def eda_report_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Build the feature table and write the five exploratory reports (Parquet and CSV)."""
    from aerorank.plans import eda
    from aerorank.sources.sinks import write_report_csv

    features = stored_feature_table(spark, data_dir)
    reports = {
        "eda_delay_summary": eda.eda_delay_summary(features),
        "eda_turn_slack_counts": eda.eda_turn_slack_counts(features),
        "eda_bag_ratio": eda.eda_bag_ratio(features),
        "eda_pax_corr": eda.eda_pax_corr(features),
        "eda_ssr_by_load": eda.eda_ssr_by_load(features),
    }
    paths = {"feature_table": features.inputFiles()[0].rsplit("/", 1)[0]}
    for name, df in reports.items():
        paths[name] = write_table(df, f"{out_dir}/{name}")
        write_report_csv(spark.read.parquet(paths[name]), f"{out_dir}/csv/{name}")
    return paths


def train_score_job(spark: SparkSession, data_dir: str, out_dir: str, params=None) -> dict[str, str]:
    """Build features, fit the calibrated classifier, write importances, models and scores."""
    from aerorank.plans import model as M
    from aerorank.sources.sinks import scores_layout

    features, fitted = fitted_model(spark, data_dir, params)
    fitted.save(f"{out_dir}/model", spark)
    importance = M.feature_importance(spark, fitted)
    scores = scores_layout(M.score_flights(features, fitted)).withColumn("dep_date", F.to_date(C.DEP_TS))
    return {
        "feature_table": write_table(features, f"{out_dir}/feature_table"),
        "model": f"{out_dir}/model",
        "feature_importance": write_table(importance, f"{out_dir}/feature_importance"),
        "scores": write_table(scores, f"{out_dir}/scores", partition_by=["dep_date"]),
    }


FORECAST_EXTRACTS = ["flight_legs", "pnr_legs", "airport_ref"]


def forecast_score_job(spark: SparkSession, data_dir: str, out_dir: str, params=None) -> dict[str, str]:
    """Score the latest month's flights from what was known before they left; write scores and fitted models."""
    from aerorank.plans import model as M

    forecaster = inputs.forecaster(spark, data_dir)
    month = forecaster.months()[-1]
    fitted = kept_model(
        spark, data_dir, "forecast_models", FORECAST_EXTRACTS, lambda: forecaster.training_rows(month), params or M.TreeParams()
    )
    fitted.save(f"{out_dir}/model", spark)
    scores = M.scores_of(forecaster.rows_to_score(month), fitted)
    return {"model": f"{out_dir}/model", "scores": write_table(scores, f"{out_dir}/scores")}


def forecast_backtest_job(spark: SparkSession, data_dir: str, out_dir: str, params=None) -> dict[str, str]:
    """Replay the forecast of every month after the first, each by trees fitted on what was known then.

    The months are independent, so the trees of several grow side by side. The
    probabilities of such a group are kept as soon as they are made, and a run
    that was stopped goes on from those and the trees it had.
    """
    from functools import reduce

    from aerorank.plans import model as M
    from aerorank.plans.monitoring import backtest_report
    from aerorank.plans.store import built_once, dataset_key
    from aerorank.session import shared_dir

    params = params or M.TreeParams()
    forecaster = inputs.forecaster(spark, data_dir)
    base = f"{shared_dir(spark)}/backtests/{dataset_key(spark, data_dir, FORECAST_EXTRACTS, repr(params))}"

    def replay(group: list[str]) -> str:
        def scored(month: str, trees, names: list[str]) -> DataFrame:
            rows = forecaster.rows_to_score(month)
            made = M.raw_probabilities(rows, trees, names).join(rows.select(*C.KEY5, "difficult"), C.KEY5)
            return made.withColumn("replayed", F.lit(month))

        def build(folder: str) -> str:
            fitted, names = M.fit_each([forecaster.training_rows(m) for m in group], params, store=f"{base}/progress-{group[0]}")
            return write_table(reduce(DataFrame.union, [scored(m, t, names) for m, t in zip(group, fitted)]), folder)

        return built_once(spark, f"{base}/{group[0]}", "_SUCCESS", build)

    months = forecaster.months()[1:]
    scored = {}
    for k in range(0, len(months), M.MONTHS_AT_ONCE):
        group = months[k : k + M.MONTHS_AT_ONCE]
        rows = spark.read.parquet(replay(group))
        scored |= {month: rows.where(F.col("replayed") == month).drop("replayed") for month in group}
    report = backtest_report(
        spark,
        {month: forecaster.training_flights(month) for month in months},
        scored,
    )
    return {"backtest": write_table(report, f"{out_dir}/backtest")}


def daily_rank_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the full daily ranking, the daily top ten and daily bucket counts of stored scores."""
    from aerorank.plans import scores as S

    stored = inputs.scores(spark, data_dir)
    ranking = write_table(S.daily_rankings(stored), f"{out_dir}/daily_rankings", partition_by=None)
    ranked = spark.read.parquet(ranking)
    return {
        "daily_rankings": ranking,
        "daily_top10": write_table(ranked.where(F.col("rank_in_day") <= 10), f"{out_dir}/daily_top10"),
        "daily_bucket_counts": write_table(S.daily_bucket_counts(stored), f"{out_dir}/daily_bucket_counts"),
    }


def destination_insights_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write destination consistency, drivers, the driver matrix, priorities and actions."""
    from aerorank.plans import destinations as D

    stored = inputs.scores(spark, data_dir)
    consistency_path = write_consistency(stored, f"{out_dir}/destination_consistency")
    consistency = spark.read.parquet(consistency_path)
    top = D.top_destinations(consistency, 20).cache()
    features = stored_feature_table(spark, data_dir)
    drivers_path = write_table(D.destination_drivers(stored, features, top), f"{out_dir}/destination_drivers")
    drivers = spark.read.parquet(drivers_path)
    return {
        "destination_consistency": consistency_path,
        "destination_drivers": drivers_path,
        "driver_matrix": write_table(D.driver_matrix(drivers, top), f"{out_dir}/driver_matrix"),
        "destination_priorities": write_table(D.destination_priorities(drivers, top), f"{out_dir}/destination_priorities"),
        "driver_actions": write_table(D.driver_actions(spark, drivers, top), f"{out_dir}/driver_actions"),
    }


MODEL_EXTRACTS = ["flight_legs", "pnr_legs", "bag_tags", "airport_ref"]


def stored_feature_table(spark: SparkSession, data_dir: str):
    """The feature table of a dataset, built once and kept in the shared folder.

    Training, scoring and every exploratory report read the same table, so it
    is written once per version of the extracts and read back by later
    reports instead of being rebuilt inside each plan.
    """
    from aerorank.plans.store import stored_table

    def build(folder: str) -> str:
        return write_feature_table(spark, data_dir, folder)

    return stored_table(spark, data_dir, "features", MODEL_EXTRACTS, build)


def fitted_model(spark: SparkSession, data_dir: str, params=None):
    """The feature table and calibrated model for a dataset, fitted once and kept in the shared folder.

    Training is the expensive step (four folds of boosted trees), so every
    report that needs the model reuses the stored one for the same extracts
    and settings. Returns ``(features, model)``.
    """
    from aerorank.plans import model as M

    features = stored_feature_table(spark, data_dir)
    return features, kept_model(spark, data_dir, "models", MODEL_EXTRACTS, lambda: features, params or M.TreeParams())


def kept_model(spark: SparkSession, data_dir: str, name: str, extracts: list[str], rows: Callable[[], DataFrame], params):
    """The calibrated model fitted on ``rows()``, which are only made if it is not stored for these extracts yet."""
    from aerorank.plans import model as M
    from aerorank.plans.store import built_once, dataset_key
    from aerorank.session import shared_dir

    base = f"{shared_dir(spark)}/{name}/{dataset_key(spark, data_dir, extracts, repr(params))}"

    def build(folder: str) -> str:
        M.train_calibrated(rows(), params, store=f"{base}/progress").save(folder, spark)
        return folder

    return M.CalibratedModel.load(built_once(spark, f"{base}/model", "meta/_SUCCESS", build), spark)


def fitted_trees(spark: SparkSession, data_dir: str, params=None):
    """One boosted-tree fit on all flights of a dataset, fitted once and kept in the shared folder.

    Returns ``(features, trees, inputs)``; ``trees`` is None when the label has one class.
    """
    import json

    from aerorank.plans import model as M
    from aerorank.plans.store import built_once, dataset_key
    from aerorank.session import shared_dir

    params = params or M.TreeParams()
    features = stored_feature_table(spark, data_dir)
    base = f"{shared_dir(spark)}/single_fit/{dataset_key(spark, data_dir, MODEL_EXTRACTS, repr(params))}"

    def build(folder: str) -> str:
        _, trees, inputs_ = M.train_boosted_trees(features, params, store=f"{base}/progress")
        if trees is not None:
            trees.save(f"{folder}/trees", spark)
        meta = json.dumps({"inputs": inputs_, "constant": trees is None})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.text(f"{folder}/meta")
        return folder

    model = built_once(spark, f"{base}/model", "meta/_SUCCESS", build)
    meta = json.loads(spark.read.text(f"{model}/meta").first()[0])
    return features, None if meta["constant"] else M.BoostedTrees.load(f"{model}/trees", spark), meta["inputs"]
