"""Plan shape: no Python UDFs, per-day top-k as a group limit, pruned scans, no flight-grain sort-merge joins."""

from __future__ import annotations

from aerorank import queries as Q
from aerorank.plans import features as FE
from aerorank.plans import inputs


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_runs_without_python_and_joins_by_broadcast(spark, sf0001):
    current = inputs.current_flights(spark, sf0001)
    plan = _plan(FE.feature_table(current, inputs.bookings(spark, sf0001), inputs.bags(spark, sf0001), inputs.airports(spark, sf0001)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_daily_top_is_a_group_limit(spark, sf0001):
    assert "WindowGroupLimit" in _plan(Q.daily_top10(spark, sf0001))


def test_top_routes_avoid_a_full_sort(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(Q.top_transfer_routes(spark, sf0001))


def test_rollups_read_only_the_columns_they_use(spark, sf0001):
    plan = Q.booking_rollup(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "record_locator" not in plan and "pnr_creation_date" not in plan
    assert "HashAggregate" in plan


def test_flights_meet_large_side_tables_before_they_get_derived_columns(spark, sf0001):
    """Joins by date shuffle the flights, so what follows from a flight itself is added above them."""
    features = FE.feature_table(*(read(spark, sf0001) for read in (inputs.current_flights, inputs.bookings, inputs.bags, inputs.airports)))
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = features._jdf.queryExecution().optimizedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    derived = next(i for i, line in enumerate(plan) if "AS route_ab#" in line)
    by_date = [i for i, line in enumerate(plan) if "Join LeftOuter" in line and "dep_date#" in line]
    assert len(by_date) >= 3 and derived < min(by_date)
