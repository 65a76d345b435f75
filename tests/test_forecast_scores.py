"""Forecasts see nothing of a flight that its departure day did not begin with."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerorank import columns as C
from aerorank.plans import jobs
from aerorank.plans.model import CalibratedModel, TreeParams
from aerorank.sources.tables import read_table

FEW = TreeParams(trees=3, depth=3)


@pytest.fixture(scope="module")
def altered(spark, sf0001, tmp_path_factory):
    """The extracts with other outcomes in all records delivered on or after their flight's departure date."""
    folder = str(tmp_path_factory.mktemp("altered"))
    records = read_table(spark, sf0001, "flight_legs")
    late = F.col("loaded_at") >= F.to_date(C.DEP_TS)
    last = F.date_trunc("month", F.lit(records.agg(F.max(C.DEP_TS)).first()[0]))
    changed = late & (F.col(C.DEP_TS) >= last.cast("timestamp_ntz"))
    records.withColumns(
        {
            "cancellation_flag": F.when(changed, 1 - F.coalesce("cancellation_flag", F.lit(0))).otherwise(F.col("cancellation_flag")),
            "actual_taxi_out_minutes": F.when(changed, F.lit(99.0)).otherwise(F.col("actual_taxi_out_minutes")),
            "actual_ground_time_minutes": F.when(changed, F.lit(1.0)).otherwise(F.col("actual_ground_time_minutes")),
        }
    ).write.parquet(f"{folder}/flight_legs.parquet")
    for name in ("pnr_legs", "airport_ref"):
        read_table(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _scores(spark, data, out) -> dict:
    paths = jobs.forecast_score_job(spark, data, str(out), FEW)
    assert "type_no" in CalibratedModel.load(paths["model"], spark).inputs
    return {tuple(r)[:5]: r["fds"] for r in spark.read.parquet(paths["scores"]).collect()}


def test_own_outcomes_do_not_change_a_forecast(spark, sf0001, altered, tmp_path):
    before, after = _scores(spark, sf0001, tmp_path / "a"), _scores(spark, altered, tmp_path / "b")
    assert before.keys() == after.keys() and len({k[4].month for k in before}) == 1
    assert all(0 <= fds <= 100 for fds in before.values())
    # Flights of the month's first day know no outcome of that month.
    first = min(k[4].date() for k in before)
    assert all(before[k] == after[k] for k in before if k[4].date() == first)


def test_backtest_counts_every_month(spark, sf0001, tmp_path):
    rows = spark.read.parquet(jobs.forecast_backtest_job(spark, sf0001, str(tmp_path), FEW)["backtest"]).orderBy("dep_month").collect()
    assert len(rows) == 5 and all(r["auc"] is None or 0 <= r["auc"] <= 1 for r in rows)
    assert [r["train_flights"] for r in rows] == sorted(r["train_flights"] for r in rows) and rows[0]["train_flights"] > 0
