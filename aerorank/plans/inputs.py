"""Load the conformed inputs of the flight layer from a folder of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerorank.plans import features, ingest
from aerorank.plans.forecast import Forecaster, forecast_features
from aerorank.sources.tables import read_table


def build_current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current flights computed from the raw records: conformed, latest delivery per KEY5."""
    flights, _ = ingest.conform_flight_legs(read_table(spark, data_dir, "flight_legs"))
    return ingest.current_flights(flights)


def current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current flights of the extracts, built once per version of ``flight_legs`` and then read."""
    from aerorank.plans.store import stored_table
    from aerorank.sources.sinks import write_table

    def build(folder: str) -> str:
        return write_table(build_current_flights(spark, data_dir), f"{folder}/current_flights")

    return stored_table(spark, data_dir, "current_flights", ["flight_legs"], build)


def flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of the extracts' flight records, built once per version of ``flight_legs`` and then read."""
    from aerorank.plans.history import number_versions, versions
    from aerorank.plans.store import stored_table
    from aerorank.sources.sinks import write_table

    def build(folder: str) -> str:
        flights, _ = ingest.conform_flight_legs(read_table(spark, data_dir, "flight_legs"))
        return write_table(versions(number_versions(flights)), f"{folder}/flight_history")

    return stored_table(spark, data_dir, "flight_history", ["flight_legs"], build)


def forecaster(spark: SparkSession, data_dir: str) -> Forecaster:
    """What forecasts draw on; what was known of each flight is stored once per version of the extracts."""
    from aerorank.plans.store import stored_table
    from aerorank.sources.sinks import write_table

    current, history = current_flights(spark, data_dir), flight_history(spark, data_dir)

    def build(folder: str) -> str:
        return write_table(forecast_features(current, history, bookings(spark, data_dir)), f"{folder}/known_features")

    known = stored_table(spark, data_dir, "known_features", ["flight_legs", "pnr_legs"], build)
    return Forecaster(current, history, known, airports(spark, data_dir))


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.conform_airports(read_table(spark, data_dir, "airport_ref"))


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw booking rows (every row counts in rollups)."""
    return read_table(spark, data_dir, "pnr_legs")


def bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bag-tag rows (every scan counts in rollups)."""
    return read_table(spark, data_dir, "bag_tags")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "leg_scores")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_table(
        current_flights(spark, data_dir),
        bookings(spark, data_dir),
        bags(spark, data_dir),
        airports(spark, data_dir),
    )
