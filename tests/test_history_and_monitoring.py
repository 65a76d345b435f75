"""Flight versions in any delivery order, stopped merges, running totals, drift, outcomes and station peaks."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from helpers import current, flight, raw_flight_legs
from pyspark.sql import functions as F

from aerorank import columns as C
from aerorank.operators.conform import MissingKeyColumn, source_of
from aerorank.plans.destinations import destination_monthly
from aerorank.plans.layouts import merge_layouts
from aerorank.plans.stations import ground_turn_peaks

NINE = datetime(2025, 6, 2, 9)


def _record(loaded: datetime, delay: int | None, number: str = "1", **kw) -> dict:
    left = None if delay is None else NINE + timedelta(minutes=delay)
    row = {
        "company_id": "AA",
        "flight_number": number,
        "scheduled_departure_station_code": "AAA",
        "scheduled_arrival_station_code": "BBB",
        C.DEP_TS: NINE,
        "actual_departure_datetime_local": left,
        "loaded_at": loaded,
    }
    return row | kw


def test_turns_at_once(spark):
    at = lambda hour, minute=0: datetime(2025, 6, 2, hour, minute)
    turn = lambda i, left, minutes: flight(
        i, actual_departure_datetime_local=left, actual_ground_time_minutes=minutes, scheduled_ground_time_minutes=0.0
    )
    rows = [turn(0, at(9), 60.0), turn(1, at(9, 30), 60.0), turn(2, at(10), 60.0), turn(3, None, 5.0), turn(4, at(0, 30), 60.0)]
    found = {r["turn_date"].day: tuple(r)[2:] for r in ground_turn_peaks(current(spark, rows)).collect()}
    assert found == {1: (0, 1, datetime(2025, 6, 1, 23, 30)), 2: (0, 2, at(8, 30))}


def test_layouts_name_the_extract_without_a_key(spark):
    good = raw_flight_legs(spark, [_record(datetime(2025, 6, 3), 50)])
    with pytest.raises(MissingKeyColumn, match="second.*flight_number"):
        merge_layouts({"first": good, "second": good.drop("flight_number")})
    other = good.withColumnsRenamed({"scheduled_departure_station_code": "leg_origin_code", "scheduled_arrival_station_code": "flight_arr_station"})
    flights, quarantine = merge_layouts({"first": good, "second": other.withColumn("leg_origin_code", F.lit(" "))})
    assert flights.first()["difficult"] == 1 and quarantine.first()["reason"] == f"missing {C.DEP}"


def test_a_departure_time_is_no_station():
    assert source_of(["scheduled_departure", "dep_airport_code"], C.DEP) == "dep_airport_code"
    assert source_of(["scheduled_departure"], C.DEP) is None
    assert source_of(["flight_dep_station"], C.DEP) == "flight_dep_station"


def test_destinations_from_stations_dates_and_scores(spark):
    rows = [("AAA", date(2025, 6, k), float(10 * k)) for k in range(1, 6)]
    plain = spark.createDataFrame(rows, "scheduled_arrival_station_code string, scheduled_departure_date_local date, fds double")
    assert tuple(destination_monthly(plain).first()) == ("AAA", "2025-06", 5, 0.2, 30.0)
