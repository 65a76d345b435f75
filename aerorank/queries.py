"""One function per report: ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the raw extracts as ``<name>.parquet``
(``flight_legs``, ``pnr_legs``, ``bag_tags``, ``airport_ref``, ``leg_scores``).
Each function reads the extracts it needs and returns a lazy DataFrame.
Jobs that write tables put them in a fresh folder under the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerorank import columns as C
from aerorank.operators.conform import conform_columns as conform
from aerorank.plans import destinations as D
from aerorank.plans import eda
from aerorank.plans import features as FE
from aerorank.plans import ingest as IN
from aerorank.plans import inputs
from aerorank.plans import model as M
from aerorank.plans import scores as S
from aerorank.plans import stations
from aerorank.plans import jobs
from aerorank.session import run_dir
from aerorank.sources.sinks import write_table
from aerorank.sources.tables import read_table, table_path
from aerorank.streaming.daily import daily_counts, read_daily_table, start_daily_difficulty_stream

# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------


def _written(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Writes ``table`` to a new folder and returns what was written."""
    return spark.read.parquet(write_table(table, f"{run_dir(spark, name)}/{name}"))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the extract with its own columns, so one without a key column fails by name."""
    return conform(spark.read.parquet(table_path(data_dir, "flight_legs")), "flight_legs")


def ingest_flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    out = jobs.ingest_flight_legs_job(spark, data_dir, run_dir(spark, "ingest_flight_legs"))
    return spark.read.parquet(out["flights"])


def ingest_pnr_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, IN.conform_pnr_legs(read_table(spark, data_dir, "pnr_legs")), "pnr_legs")


def ingest_bag_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, IN.conform_bag_tags(read_table(spark, data_dir, "bag_tags")), "bag_tags")


def ingest_airport_ref(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, inputs.airports(spark, data_dir), "airport_ref")


def key_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.key_match_audit(
        inputs.current_flights(spark, data_dir),
        {"pnr_legs": inputs.bookings(spark, data_dir), "bag_tags": inputs.bags(spark, data_dir)},
    )


# ---------------------------------------------------------------------------
# Flight features
# ---------------------------------------------------------------------------


def delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.delay_minutes(inputs.current_flights(spark, data_dir))


def difficulty_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.difficulty_label(inputs.current_flights(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.calendar_features(inputs.current_flights(spark, data_dir))


def typical_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.typical_turn(inputs.current_flights(spark, data_dir))


def approx_typical_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.approx_typical_turn(inputs.current_flights(spark, data_dir))


def turn_slack(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.turn_slack(inputs.current_flights(spark, data_dir))


def intl_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.intl_flag(inputs.current_flights(spark, data_dir), inputs.airports(spark, data_dir))


def booking_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.booking_rollup(inputs.bookings(spark, data_dir)).select(*C.KEY4, *FE.ROLLUP_BOOKING_COLUMNS)


def booking_rollup_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.booking_rollup(inputs.bookings(spark, data_dir), dated=True).select(
        *C.KEY4, C.DEP_DATE_LOCAL, *FE.ROLLUP_BOOKING_COLUMNS
    )


def bag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.bag_rollup(inputs.bags(spark, data_dir))


def join_flight_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.join_flight_rollups(
        inputs.current_flights(spark, data_dir), inputs.bookings(spark, data_dir), inputs.bags(spark, data_dir)
    )


def peak_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.peak_season(inputs.current_flights(spark, data_dir))


def hub_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.hub_flags(inputs.current_flights(spark, data_dir))


def type_difficulty_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.type_difficulty_rate(FE.with_label(inputs.current_flights(spark, data_dir)))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.daily_series(FE.with_label(inputs.current_flights(spark, data_dir)))


def dep_delay_rate_roll28(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.dep_delay_rate_roll28(FE.daily_series(FE.with_label(inputs.current_flights(spark, data_dir))))


def arr_delay_rate_roll28(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.arr_delay_rate_roll28(FE.with_label(inputs.current_flights(spark, data_dir)))


def route_rates_roll28(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.route_rates_roll28(FE.with_label(inputs.current_flights(spark, data_dir)))


def taxi_out_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.taxi_out_delta(FE.daily_series(FE.with_label(inputs.current_flights(spark, data_dir))))


def arrivals_same_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.arrivals_same_hour(inputs.current_flights(spark, data_dir))


def ground_turn_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most aircraft each station had to turn at once per day, planned and as flown."""
    return stations.ground_turn_peaks(inputs.current_flights(spark, data_dir))


def origin_daily_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and difficult flights per departure day and origin, over the current flights."""
    return daily_counts(inputs.current_flights(spark, data_dir))


def route_monthly_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.route_monthly_difficulty(FE.with_label(inputs.current_flights(spark, data_dir)))


def chronological_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.chronological_index(inputs.current_flights(spark, data_dir))


def base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.base_features(
        inputs.current_flights(spark, data_dir), inputs.bookings(spark, data_dir), inputs.bags(spark, data_dir)
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and writes the feature table of the extracts (once per version of them) and returns it."""
    return jobs.stored_feature_table(spark, data_dir)


# ---------------------------------------------------------------------------
# Exploratory reports (over the feature table)
# ---------------------------------------------------------------------------


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.stored_feature_table(spark, data_dir)


def eda_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.eda_delay_summary(_features(spark, data_dir))


def eda_turn_slack_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.eda_turn_slack_counts(_features(spark, data_dir))


def eda_bag_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.eda_bag_ratio(_features(spark, data_dir))


def eda_pax_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.eda_pax_corr(_features(spark, data_dir))


def eda_ssr_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.eda_ssr_by_load(_features(spark, data_dir))


def turn_slack_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.turn_slack_histogram(_features(spark, data_dir))


def load_difficulty_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.load_difficulty_curve(_features(spark, data_dir))


def ssr_difficulty_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.ssr_difficulty_curve(_features(spark, data_dir))


def top_transfer_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.top_transfer_routes(_features(spark, data_dir))


def eda_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the job and returns one row per written table: its name, row count and path."""
    paths = jobs.eda_report_job(spark, data_dir, run_dir(spark, "eda_report"))
    rows = [(name, spark.read.parquet(p).count(), p) for name, p in paths.items()]
    return spark.createDataFrame(rows, "report string, rows bigint, path string")


# ---------------------------------------------------------------------------
# Stored-score reports
# ---------------------------------------------------------------------------


def score_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.score_bucket_table(inputs.scores(spark, data_dir))


def label_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.label_from_scores(inputs.scores(spark, data_dir))


def daily_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_top(inputs.scores(spark, data_dir), 10)


def daily_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_bucket_counts(inputs.scores(spark, data_dir))


def bucket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.bucket_totals(spark, inputs.scores(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.score_histogram(inputs.scores(spark, data_dir))


def approx_fds_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_fds_quantiles(inputs.scores(spark, data_dir))


def daily_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = jobs.daily_rank_job(spark, data_dir, run_dir(spark, "daily_rank"))
    return spark.read.parquet(paths["daily_rankings"])


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the three circumstances that most mark each scored flight as hard."""
    told = stations.score_explanations(inputs.scores(spark, data_dir), _features(spark, data_dir))
    return _written(spark, told, "score_explanations")


# ---------------------------------------------------------------------------
# Destinations
# ---------------------------------------------------------------------------


def _consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.destination_consistency(D.destination_monthly(inputs.scores(spark, data_dir)))


def destination_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.destination_monthly(inputs.scores(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.top_destinations(_consistency(spark, data_dir), 20)


def _drivers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    top = D.top_destinations(_consistency(spark, data_dir), 20)
    return D.destination_drivers(inputs.scores(spark, data_dir), _features(spark, data_dir), top), top


def destination_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drivers(spark, data_dir)[0]


def driver_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    drivers, top = _drivers(spark, data_dir)
    return D.driver_matrix(drivers, top)


def destination_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    drivers, top = _drivers(spark, data_dir)
    return D.destination_priorities(drivers, top)


def driver_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    drivers, top = _drivers(spark, data_dir)
    return D.driver_actions(spark, drivers, top)


def destination_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = jobs.destination_insights_job(spark, data_dir, run_dir(spark, "destination_insights"))
    return spark.read.parquet(paths["destination_consistency"])


# ---------------------------------------------------------------------------
# Model
# ---------------------------------------------------------------------------


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.feature_matrix(_features(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.class_balance(_features(spark, data_dir))


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.time_series_folds(_features(spark, data_dir))


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    features, trees, names = jobs.fitted_trees(spark, data_dir)
    return M.raw_probabilities(features, trees, names)


def _calibrated(spark: SparkSession, data_dir: str):
    return jobs.fitted_model(spark, data_dir)


def calibrated_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    features, fitted = _calibrated(spark, data_dir)
    return fitted.probability(M.feature_matrix(features, fitted.inputs)).select(*C.KEY5, "probability")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fitted = _calibrated(spark, data_dir)
    written = _written(spark, M.feature_importance(spark, fitted), "feature_importance")
    return written.orderBy(F.desc("importance_gain"), "feature")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fitted = _calibrated(spark, data_dir)
    return M.top_features(M.feature_importance(spark, fitted))


def train_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = jobs.train_score_job(spark, data_dir, run_dir(spark, "train_score"))
    return spark.read.parquet(paths["scores"]).select(*C.KEY5, C.ARR_TS, "fds", "fds_bucket")


def forecast_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the latest month's flights, from what was known before each departure day."""
    return spark.read.parquet(jobs.forecast_score_job(spark, data_dir, run_dir(spark, "forecast_scores"))["scores"])


def forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the forecasts of past months would have told difficult flights apart."""
    return spark.read.parquet(jobs.forecast_backtest_job(spark, data_dir, run_dir(spark, "forecast_backtest"))["backtest"])


# ---------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------


def streaming_daily_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "daily_difficulty_stream")
    query = start_daily_difficulty_stream(spark, table_path(data_dir, "flight_legs"), base)
    query.awaitTermination()
    return read_daily_table(spark, base)
