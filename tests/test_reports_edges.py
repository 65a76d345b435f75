"""Hand-computed edge cases for exploratory statistics, score reports and destination insights."""

from __future__ import annotations

from datetime import datetime

import pytest

from aerorank import columns as C
from aerorank.operators.stats import equal_frequency_bins, equal_width_histogram, pearson, spearman_with_label
from aerorank.plans import destinations as D
from aerorank.plans import eda
from aerorank.plans import scores as S

SCORE_SCHEMA = (
    "company_id string, flight_number string, scheduled_departure_airport_code string, "
    "scheduled_arrival_airport_code string, scheduled_departure_datetime_local timestamp_ntz, "
    "scheduled_arrival_datetime_local timestamp_ntz, fds double, fds_bucket string, model_version string"
)


def scores(spark, rows):
    full = [
        (r.get("c", "AA"), r.get("n", "1"), r.get("dep", "AAA"), r.get("arr", "BBB"), r["ts"], r["ts"], r["fds"],
         r.get("bucket"), "v1")
        for r in rows
    ]
    return spark.createDataFrame(full, SCORE_SCHEMA)


def test_delay_summary(spark):
    df = spark.createDataFrame([(10.0,), (-2.0,), (None,), (0.0,)], "actual_departure_delay_minutes double")
    r = eda.eda_delay_summary(df).first()
    assert r["avg_dep_delay_min"] == pytest.approx(8 / 3) and r["pct_departure_late"] == pytest.approx(25.0)


def test_delay_summary_without_known_delays_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "actual_departure_delay_minutes double")
    r = eda.eda_delay_summary(df).first()
    assert r["avg_dep_delay_min"] is None and r["pct_departure_late"] is None


def test_correlation_of_constant_side_is_null(spark):
    df = spark.createDataFrame([(1.0, 0), (1.0, 1), (1.0, 0)], "a double, b int")
    assert df.agg(pearson("a", "b").alias("r")).first()["r"] is None
    one = spark.createDataFrame([(1.0, 0)], "a double, b int")
    assert one.agg(pearson("a", "b").alias("r")).first()["r"] is None


def test_quantile_bins_share_ties_and_drop_repeated_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 1, 1, 1, 2, 3, 4, 5]], "x double")
    binned, bins = equal_frequency_bins(df, "x", 5)
    edges = [(r["bin_lower"], r["bin_upper"]) for r in bins.orderBy("load_bin_no").collect()]
    assert [e[0] for e in edges] + [edges[-1][1]] == pytest.approx([1.0, 1.4, 3.2, 5.0])
    counts = {r["load_bin_no"]: r["count"] for r in binned.groupBy("load_bin_no").count().collect()}
    assert counts == {1: 6, 2: 2, 3: 2}


def test_quantile_bins_need_two_distinct_values(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    binned, bins = equal_frequency_bins(df, "x", 5)
    assert bins.count() == 0 and binned.where("load_bin_no IS NOT NULL").count() == 0


def test_ssr_by_load_has_no_rows_for_constant_load(spark):
    df = spark.createDataFrame([(3, 1, 0), (3, 0, 1), (None, 0, 0)], "pnr_rows long, difficult int, ssr_wch long")
    assert eda.eda_ssr_by_load(df).count() == 0


def test_equal_width_histogram(spark):
    df = spark.createDataFrame([(float(v),) for v in range(11)], "x double")
    out = equal_width_histogram(df, "x", 5).orderBy("bin").collect()
    assert [r["flights"] for r in out] == [2, 2, 2, 2, 3]
    assert out[0]["bin_lower"] == 0.0 and out[-1]["bin_upper"] == 10.0


def test_histogram_of_one_value_widens_the_range(spark):
    df = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    out = equal_width_histogram(df, "x", 4).orderBy("bin").collect()
    assert out[0]["bin_lower"] == 3.5 and out[-1]["bin_upper"] == 4.5
    assert sum(r["flights"] for r in out) == 2


def test_spearman_uses_tie_averaged_ranks(spark):
    df = spark.createDataFrame([("A", float(x), y) for x, y in [(1, 0), (2, 0), (2, 1), (3, 1)]], "g string, x double, y int")
    r = spearman_with_label(df, ["g"], "x", "y").first()
    assert r["spearman"] == pytest.approx(0.707107, abs=1e-6)


def test_spearman_needs_three_values_and_variance(spark):
    df = spark.createDataFrame(
        [("A", 1.0, 0), ("A", 2.0, 1), ("B", 1.0, 0), ("B", 1.0, 1), ("B", 1.0, 0)], "g string, x double, y int"
    )
    assert spearman_with_label(df, ["g"], "x", "y").count() == 0


def test_score_bucket_is_closed_on_the_right(spark):
    vals = [0.0, 33.33, 33.331, 66.66, 66.661, 100.0, 100.5, -1.0]
    df = scores(spark, [{"ts": datetime(2025, 6, 2, 9, i), "fds": v, "n": str(i)} for i, v in enumerate(vals)])
    out = [r["fds_bucket"] for r in S.score_bucket_table(df).orderBy(C.FLIGHT_NUMBER).collect()]
    assert out == ["Low", "Low", "Medium", "Medium", "High", "High", None, None]


def test_label_from_older_bucket_names(spark):
    df = scores(
        spark,
        [
            {"ts": datetime(2025, 3, 2, 9), "fds": 90.0, "bucket": "Difficult", "n": "1"},
            {"ts": datetime(2025, 3, 2, 9), "fds": 90.0, "bucket": "HIGH", "n": "2"},
            {"ts": datetime(2025, 3, 2, 9), "fds": 10.0, "bucket": "Easy", "n": "3"},
            {"ts": datetime(2025, 3, 2, 9), "fds": 10.0, "bucket": None, "n": "4"},
        ],
    )
    assert [r["difficult"] for r in S.label_from_scores(df).orderBy(C.FLIGHT_NUMBER).collect()] == [1, 1, 0, 0]


def test_equal_scores_rank_the_earlier_flight_first(spark):
    df = scores(
        spark,
        [
            {"ts": datetime(2025, 6, 2, 8), "fds": 50.0, "n": "8"},
            {"ts": datetime(2025, 6, 2, 7), "fds": 50.0, "n": "7"},
            {"ts": datetime(2025, 6, 2, 12), "fds": 10.0, "n": "12"},
        ],
    )
    out = S.daily_rankings(df).orderBy("rank_in_day").collect()
    assert [r[C.FLIGHT_NUMBER] for r in out] == ["7", "8", "12"]
    assert [r["rank_in_day"] for r in out] == [1, 2, 3]


def test_bucket_totals_are_zero_filled(spark):
    df = scores(spark, [{"ts": datetime(2025, 6, 2, 8), "fds": 90.0}])
    out = [(r["fds_bucket"], r["flights"]) for r in S.bucket_totals(spark, df).orderBy("bucket_order").collect()]
    assert out == [("Low", 0), ("Medium", 0), ("High", 1)]


def test_consistency_cv_and_score(spark):
    monthly = spark.createDataFrame(
        [("A", "2025-03", 10, 0.2, 20.0), ("A", "2025-04", 10, 0.6, 60.0), ("B", "2025-03", 5, 0.6, 70.0)],
        "arr_ap string, dep_month string, flights long, pct_difficult double, mean_fds double",
    )
    out = {r["arr_ap"]: r for r in D.destination_consistency(monthly).collect()}
    assert out["A"]["diff_cv"] == pytest.approx(0.49999875)
    assert out["A"]["consistency_score"] == pytest.approx(0.2000005)
    assert out["B"]["diff_cv"] is None and out["B"]["consistency_score"] == pytest.approx(0.6)
    assert out["A"]["flights"] == 20 and out["A"]["mo_count"] == 2


def test_top_destinations_orders_and_ranks(spark):
    cs = spark.createDataFrame(
        [("B", 0.5, 0.5, 10), ("A", 0.5, 0.5, 10), ("C", 0.5, 0.5, 12), ("D", 0.9, 0.9, 1)],
        "arr_ap string, consistency_score double, pct_difficult double, flights long",
    )
    out = [(r["dest_rank"], r["arr_ap"]) for r in D.top_destinations(cs, 3).collect()]
    assert out == [(1, "D"), (2, "C"), (3, "A")]


def test_priorities_are_signed_and_empty_without_drivers(spark):
    drivers = spark.createDataFrame(
        [("A", "red_eye", -0.9), ("A", "ssr_rate", 0.2), ("A", "turn_slack", 0.2), ("A", "total_seats", 0.5)],
        "arr_ap string, feature string, spearman_with_difficult double",
    )
    top = spark.createDataFrame([(1, "A"), (2, "B")], "dest_rank int, arr_ap string")
    out = {r["arr_ap"]: r["priorities"] for r in D.destination_priorities(drivers, top).collect()}
    assert out == {"A": "total_seats, ssr_rate, turn_slack", "B": ""}
    actions = D.driver_actions(spark, drivers, top).orderBy("driver_rank").collect()
    assert [r["driver_rank"] for r in actions] == [1, 2, 3] and all(r["action"] for r in actions)


def test_missing_score_ranks_last(spark):
    df = scores(
        spark,
        [
            {"ts": datetime(2025, 6, 2, 8), "fds": None, "n": "1"},
            {"ts": datetime(2025, 6, 2, 9), "fds": 5.0, "n": "2"},
        ],
    )
    out = S.daily_rankings(df).orderBy("rank_in_day").collect()
    assert [r[C.FLIGHT_NUMBER] for r in out] == ["2", "1"]
