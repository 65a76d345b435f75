"""Hand-computed edge cases for labels, calendar parts, rollups, turns, airports and rolling rates."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from helpers import BASE_TIME, current, flight

from aerorank import columns as C
from aerorank.operators.conform import MissingKeyColumn, conform_columns
from aerorank.plans import features as FE
from aerorank.plans import ingest as IN


def test_difficulty_label_thresholds(spark):
    t = BASE_TIME
    rows = [
        flight(0, actual_departure_datetime_local=t + timedelta(minutes=44, seconds=30)),
        flight(1, dep_ts=t, actual_departure_datetime_local=t + timedelta(minutes=45)),
        flight(2, dep_ts=t + timedelta(hours=1), actual_departure_datetime_local=t + timedelta(minutes=55)),
        flight(3, actual_departure_datetime_local=None),
        flight(4, actual_departure_datetime_local=None, cancellation_flag=1),
        flight(5, dep_ts=t, actual_departure_datetime_local=t, diversion_flag=1),
    ]
    rows[0][C.DEP_TS] = t
    out = FE.difficulty_label(current(spark, rows)).orderBy(C.FLIGHT_NUMBER).collect()
    assert [r["difficult"] for r in out] == [0, 1, 0, 0, 1, 1]
    assert out[0]["actual_departure_delay_minutes"] == pytest.approx(44.5)
    assert out[2]["actual_departure_delay_minutes"] == pytest.approx(-5.0)


def test_red_eye_and_bank_window(spark):
    hours = [5, 6, 9, 10, 16, 17, 21, 22]
    rows = [flight(i, dep_ts=datetime(2025, 6, 2, h, 30)) for i, h in enumerate(hours)]
    out = FE.calendar_features(current(spark, rows)).orderBy(C.FLIGHT_NUMBER).collect()
    assert [r["red_eye"] for r in out] == [1, 0, 0, 0, 0, 0, 0, 1]
    assert [r["bank_window"] for r in out] == [0, 1, 1, 0, 0, 2, 2, 0]
    assert out[0]["dep_dow"] == 0  # 2025-06-02 is a Monday
    assert out[0]["route_ab"] == "AAA→BBB"


def test_weekday_of_null_arrival_is_null(spark):
    out = FE.calendar_features(current(spark, [flight(0, scheduled_arrival_datetime_local=None)])).first()
    assert out["arr_hour"] is None and out["arr_dow"] is None and out["arr_month"] is None


def test_intl_flag_unknown_counts_as_international(spark):
    airports = spark.createDataFrame(
        [("XA", "X", "a"), ("XB", "X", "b"), ("YA", "Y", "c"), ("NC", None, "d")],
        "airport_iata_code string, iso_country_code string, airport_name string",
    )
    rows = [
        flight(0, **{C.DEP: "XA", C.ARR: "XB"}),
        flight(1, **{C.DEP: "XA", C.ARR: "YA"}),
        flight(2, **{C.DEP: "XA", C.ARR: "NC"}),
        flight(3, **{C.DEP: "NC", C.ARR: "ZZ"}),
    ]
    out = FE.intl_flag(current(spark, rows), airports).orderBy(C.FLIGHT_NUMBER).collect()
    assert [r["intl_flag"] for r in out] == [0, 1, 1, 1]


def test_rollups_ignore_the_date_and_leave_missing_keys_null(spark):
    rows = [
        flight(0, dep_ts=datetime(2025, 6, 2, 9), **{C.FLIGHT_NUMBER: "1"}),
        flight(1, dep_ts=datetime(2025, 6, 3, 9), **{C.FLIGHT_NUMBER: "1"}),
        flight(2, **{C.FLIGHT_NUMBER: "2"}),
    ]
    bookings = spark.createDataFrame(
        [("AA", " 1", "aaa", "bbb\t", 2, "Y", 0, 1, 0)] * 3,
        "company_id string, flight_number string, scheduled_departure_station_code string, "
        "scheduled_arrival_station_code string, total_pax int, is_child string, lap_child_count int, "
        "ssr_wheelchair int, umnr_flag int",
    )
    bags = spark.createDataFrame(
        [("AA", "1", "AAA", "BBB", 1, 0, 1, 0)] * 2,
        "company_id string, flight_number string, scheduled_departure_station_code string, "
        "scheduled_arrival_station_code string, bag_count int, special_bag_flag int, "
        "transfer_bag_count int, checked_bag_count int",
    )
    out = FE.join_flight_rollups(current(spark, rows), bookings, bags).orderBy(C.DEP_TS).collect()
    by_number = {}
    for r in out:
        by_number.setdefault(r[C.FLIGHT_NUMBER], []).append(r)
    assert [r["pnr_rows"] for r in by_number["1"]] == [3, 3]
    assert by_number["1"][0]["children"] == 3 and by_number["1"][0]["ssr_rate"] == 1.0
    assert by_number["1"][0]["transfer_checked_ratio"] == 0.0  # 2 transfer bags, 0 checked
    assert by_number["2"][0]["pnr_rows"] is None and by_number["2"][0]["total_bags"] is None


def test_bag_rollup_without_transfer_columns_gives_null_ratio(spark):
    bags = spark.createDataFrame(
        [("AA", "1", "AAA", "BBB", 2, 1)],
        "company_id string, flight_number string, scheduled_departure_station_code string, "
        "scheduled_arrival_station_code string, bag_count int, special_bag_flag int",
    )
    r = FE.bag_rollup(bags).first()
    assert r["transfer_checked_ratio"] is None and r["special_bag_ratio"] == 0.5


def test_typical_turn_and_slack_with_null_type(spark):
    rows = [
        flight(i, aircraft_type=None, actual_ground_time_minutes=v, scheduled_ground_time_minutes=40.0)
        for i, v in enumerate([30.0, 40.0, 50.0, 80.0])
    ]
    out = FE.turn_slack(current(spark, rows)).collect()
    assert {r["std_turn_minutes"] for r in out} == {45.0}
    assert {r["turn_slack"] for r in out} == {-5.0}


def test_peak_season_takes_four_busiest_months(spark):
    counts = {1: 9, 2: 8, 3: 7, 4: 6, 5: 6}
    rows = []
    for m, n in counts.items():
        rows += [flight(len(rows), dep_ts=datetime(2025, m, 10, 9, len(rows) % 60)) for _ in range(n)]
    out = {r["dep_month"]: r["is_peak_season"] for r in FE.peak_season(current(spark, rows)).collect()}
    assert out == {1: 1, 2: 1, 3: 1, 4: 1, 5: 0}


def test_hub_cutoff_is_interpolated_95th_percentile(spark):
    rows = []
    for code, n in {"P": 1, "Q": 2, "R": 3, "S": 100}.items():
        rows += [flight(len(rows), **{C.DEP: code, C.FLIGHT_NUMBER: str(len(rows))}) for _ in range(n)]
    out = {r[C.DEP]: r for r in FE.hub_flags(current(spark, rows)).collect()}
    assert out["S"]["hub_cutoff"] == pytest.approx(85.45)
    assert [out[c]["is_hub"] for c in "PQRS"] == [0, 0, 0, 1]


def _series_flights(per_day: list[tuple[int, int]], gap_days: int = 1):
    rows = []
    for d, (n, hard) in enumerate(per_day):
        for k in range(n):
            t = datetime(2025, 3, 1, 9) + timedelta(days=d * gap_days, minutes=k)
            late = t + timedelta(minutes=60 if k < hard else 0)
            rows.append(flight(len(rows), dep_ts=t, actual_departure_datetime_local=late))
    return rows


def test_rolling_rate_counts_observed_days(spark):
    pattern = [(2, h) for h in [1, 0, 0, 2, 0, 1, 0, 2]]
    series = FE.daily_series(FE.with_label(current(spark, _series_flights(pattern, gap_days=7))))
    out = FE.dep_delay_rate_roll28(series).orderBy("dep_date").collect()
    rates = [r["dep_delay_rate_roll28"] for r in out]
    assert rates[:6] == [None] * 6
    assert rates[6] == pytest.approx(4 / 14) and rates[7] == pytest.approx(6 / 16)


def test_rolling_rate_frame_is_28_rows(spark):
    pattern = [(1, 1)] + [(1, 0)] * 28
    series = FE.daily_series(FE.with_label(current(spark, _series_flights(pattern))))
    rates = [r["dep_delay_rate_roll28"] for r in FE.dep_delay_rate_roll28(series).orderBy("dep_date").collect()]
    assert rates[27] == pytest.approx(1 / 28) and rates[28] == 0.0


def test_rolling_taxi_mean_needs_three_values(spark):
    taxis = [10.0, None, 20.0, 30.0]
    rows = [
        flight(i, dep_ts=datetime(2025, 3, 1 + i, 9), actual_taxi_out_minutes=v) for i, v in enumerate(taxis)
    ]
    series = FE.daily_series(FE.with_label(current(spark, rows)))
    out = FE.taxi_out_delta(series).orderBy("dep_date").collect()
    assert [r["taxi_out_roll7"] for r in out] == [None, None, None, 20.0]


def test_arrivals_in_the_departure_hour(spark):
    a = "AAA"
    rows = [
        flight(0, **{C.ARR: a, C.DEP: "X1", C.ARR_TS: datetime(2025, 6, 2, 9, 0)}),
        flight(1, **{C.ARR: a, C.DEP: "X1", C.ARR_TS: datetime(2025, 6, 2, 9, 59)}),
        flight(2, **{C.ARR: a, C.DEP: "X1", C.ARR_TS: datetime(2025, 6, 2, 10, 0)}),
        flight(3, dep_ts=datetime(2025, 6, 2, 9, 30), **{C.DEP: a, C.ARR: "X2"}),
        flight(4, dep_ts=datetime(2025, 6, 2, 11, 0), **{C.DEP: a, C.ARR: "X2"}),
    ]
    out = {r[C.FLIGHT_NUMBER]: r["arrivals_same_hour"] for r in FE.arrivals_same_hour(current(spark, rows)).collect()}
    assert out["103"] == 2 and out["104"] == 0


def test_chronological_index_covers_one_to_n_across_days(spark):
    rows = [flight(i, dep_ts=datetime(2025, 3, 1 + i % 3, 9, i)) for i in range(10)]
    out = FE.chronological_index(current(spark, rows)).orderBy("flight_index").collect()
    assert [r["flight_index"] for r in out] == list(range(1, 11))
    assert [r[C.DEP_TS] for r in out] == sorted(r[C.DEP_TS] for r in out)


def test_conform_aliases_and_normalising(spark):
    df = spark.createDataFrame(
        [("AA", " 12 ", "\tabc", "def ", datetime(2025, 6, 2, 9), datetime(2025, 6, 2, 11))],
        "Carrier string, FlightNo string, origin string, dest string, "
        "scheduled_dep_time_local timestamp_ntz, scheduled_arr_time_local timestamp_ntz",
    )
    out = conform_columns(df, "flights")
    assert out.columns[:6] == df.columns
    assert set(C.KEY5) <= set(out.columns)
    keys = FE.normalized_key4(df, "bookings").first()
    assert keys[C.DEP] == "ABC" and keys[C.ARR] == "DEF" and keys[C.FLIGHT_NUMBER] == "12"


def test_conform_names_missing_column(spark):
    df = spark.createDataFrame([("AA", "ABC", "DEF")], "carrier string, origin string, dest string")
    with pytest.raises(MissingKeyColumn, match="flights.*flight_number"):
        conform_columns(df, "flights")


def test_airport_dimension_keeps_na_and_one_row_per_code(spark):
    raw = spark.createDataFrame(
        [(" abc", "NA", "Name A"), ("ABC", None, "Other"), ("ABC", "NA", "Aardvark"), ("XYZ", "FR", None)],
        "airport_iata_code string, iso_country_code string, airport_name string",
    )
    out = {r["airport_iata_code"]: r for r in IN.conform_airports(raw).collect()}
    assert set(out) == {"ABC", "XYZ"}
    assert out["ABC"]["iso_country_code"] == "NA" and out["ABC"]["airport_name"] == "Aardvark"
