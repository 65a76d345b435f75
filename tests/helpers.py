"""Small hand-built tables for edge-case tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import types as T

from aerorank import columns as C
from aerorank.sources.tables import FLIGHT_LEGS

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField(
            {
                "scheduled_departure_station_code": C.DEP,
                "scheduled_arrival_station_code": C.ARR,
                "fleet_type": "aircraft_type",
            }.get(f.name, f.name),
            f.dataType,
            True,
        )
        for f in FLIGHT_LEGS.fields
    ]
)
CURRENT_SCHEMA = T.StructType([CURRENT_SCHEMA[c] for c in C.FLIGHT_COLUMNS])

BASE_TIME = datetime(2025, 6, 2, 9, 0)


def flight(i: int = 0, **kw) -> dict:
    """One current-flight row with plausible defaults; keyword arguments override columns."""
    dep = kw.pop("dep_ts", BASE_TIME + timedelta(minutes=i))
    row = {
        C.COMPANY: "AA",
        C.FLIGHT_NUMBER: str(100 + i),
        C.DEP: "AAA",
        C.ARR: "BBB",
        C.DEP_TS: dep,
        C.ARR_TS: dep + timedelta(hours=2) if dep is not None else None,
        C.DEP_DATE_LOCAL: dep.date() if dep is not None else None,
        "actual_departure_datetime_local": dep,
        "actual_arrival_datetime_local": None,
        "total_seats": 150,
        "aircraft_type": "T1",
        "scheduled_ground_time_minutes": 40.0,
        "actual_ground_time_minutes": 40.0,
        "minimum_turn_minutes": 30.0,
        "actual_taxi_out_minutes": 10.0,
        "cancellation_flag": 0,
        "diversion_flag": 0,
        C.LOADED_AT: datetime(2025, 9, 1),
    }
    row.update(kw)
    return row


def current(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in C.FLIGHT_COLUMNS) for r in rows], CURRENT_SCHEMA)


def raw_flight_legs(spark, rows: list[dict]):
    """Raw flight records (station names) from dicts keyed by raw column names."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in FLIGHT_LEGS.fields) for r in rows], FLIGHT_LEGS)


def day(n: int) -> date:
    return date(2025, 3, 1) + timedelta(days=n)
