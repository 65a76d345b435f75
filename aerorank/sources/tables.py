"""Declared schemas and readers for the raw extracts.

Every raw table is read with its declared schema, so a file cannot silently
change a column's type, and Parquet scans prune columns and push filters down.
A column that a file lacks is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_I = T.IntegerType()
_L = T.LongType()
_F = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FLIGHT_LEGS = _schema(
    ("company_id", _S),
    ("flight_number", _S),
    ("scheduled_departure_date_local", _D),
    ("scheduled_departure_station_code", _S),
    ("scheduled_arrival_station_code", _S),
    ("scheduled_departure_datetime_local", _TS),
    ("scheduled_arrival_datetime_local", _TS),
    ("actual_departure_datetime_local", _TS),
    ("actual_arrival_datetime_local", _TS),
    ("total_seats", _I),
    ("fleet_type", _S),
    ("scheduled_ground_time_minutes", _F),
    ("actual_ground_time_minutes", _F),
    ("minimum_turn_minutes", _F),
    ("actual_taxi_out_minutes", _F),
    ("cancellation_flag", _I),
    ("diversion_flag", _I),
    ("loaded_at", _TS),
)

PNR_LEGS = _schema(
    ("record_locator", _S),
    ("pnr_creation_date", _D),
    ("company_id", _S),
    ("flight_number", _S),
    ("scheduled_departure_date_local", _D),
    ("scheduled_departure_station_code", _S),
    ("scheduled_arrival_station_code", _S),
    ("total_pax", _I),
    ("is_child", _S),
    ("basic_economy_ind", _I),
    ("is_stroller_user", _S),
    ("lap_child_count", _I),
    ("ssr_wheelchair", _I),
    ("umnr_flag", _I),
)

BAG_TAGS = _schema(
    ("bag_tag_unique_number", _L),
    ("company_id", _S),
    ("flight_number", _S),
    ("scheduled_departure_date_local", _D),
    ("scheduled_departure_station_code", _S),
    ("scheduled_arrival_station_code", _S),
    ("bag_tag_issue_date", _D),
    ("bag_type", _S),
    ("bag_count", _I),
    ("special_bag_flag", _I),
    ("transfer_bag_count", _I),
    ("checked_bag_count", _I),
)

AIRPORT_REF = _schema(
    ("airport_iata_code", _S),
    ("iso_country_code", _S),
    ("airport_name", _S),
)

LEG_SCORES = _schema(
    ("company_id", _S),
    ("flight_number", _S),
    ("scheduled_departure_airport_code", _S),
    ("scheduled_arrival_airport_code", _S),
    ("scheduled_departure_datetime_local", _TS),
    ("scheduled_arrival_datetime_local", _TS),
    ("fds", _F),
    ("fds_bucket", _S),
    ("model_version", _S),
)

SCHEMAS = {
    "flight_legs": FLIGHT_LEGS,
    "pnr_legs": PNR_LEGS,
    "bag_tags": BAG_TAGS,
    "airport_ref": AIRPORT_REF,
    "leg_scores": LEG_SCORES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw extract ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
