"""Ingest rules, the current-flights merge (batches, repeats, restarts) and the CSV readers."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timedelta

import pytest
from helpers import raw_flight_legs
from pyspark.sql import functions as F

from aerorank import columns as C
from aerorank import queries
from aerorank.functions.text import canonical_bag_type, flag_from_text
from aerorank.plans import ingest as IN
from aerorank.sources.tables import read_table
from aerorank.streaming.daily import daily_counts, read_daily_table, start_daily_difficulty_stream


def _raw(key_suffix: str, loaded: datetime, delay: int, **kw):
    t = datetime(2025, 6, 2, 9)
    row = {
        "company_id": " AA",
        "flight_number": "10 ",
        "scheduled_departure_station_code": "\taaa",
        "scheduled_arrival_station_code": "bbb" + key_suffix,
        "scheduled_departure_datetime_local": t,
        "actual_departure_datetime_local": t + timedelta(minutes=delay),
        "loaded_at": loaded,
    }
    row.update(kw)
    return row


def test_conform_quarantines_incomplete_keys_and_drops_exact_repeats(spark):
    rows = [
        _raw("", datetime(2025, 6, 3), 5),
        _raw("", datetime(2025, 6, 3), 5),
        _raw("", datetime(2025, 6, 4), 50),
        _raw("", datetime(2025, 6, 3), 5, scheduled_departure_station_code="  "),
    ]
    flights, quarantine = IN.conform_flight_legs(raw_flight_legs(spark, rows))
    assert flights.count() == 2
    q = quarantine.collect()
    assert len(q) == 1 and C.DEP in q[0]["reason"]
    first = flights.first()
    assert (first[C.COMPANY], first[C.FLIGHT_NUMBER], first[C.DEP]) == ("AA", "10", "AAA")


def _split_source(spark, data_dir: str, folder: str, parts: int) -> list[str]:
    """Write flight_legs as several files, as if delivered in separate drops."""
    df = read_table(spark, data_dir, "flight_legs").withColumn("_part", F.pmod(F.hash(*C.KEY4[:2], "loaded_at"), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = f"{folder}/drop_{p}"
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _place(paths: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(p, name), os.path.join(source, f"{os.path.basename(p)}-{name}"))


def test_daily_stream_matches_batch_counts(spark, sf0001, tmp_path):
    drops = _split_source(spark, sf0001, str(tmp_path / "drops"), 3)
    source, base = str(tmp_path / "in"), str(tmp_path / "daily")
    _place(drops[1:], source)
    start_daily_difficulty_stream(spark, source, base, max_files_per_trigger=1).awaitTermination()
    _place(drops[:1], source)
    start_daily_difficulty_stream(spark, source, base, max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in read_daily_table(spark, base).collect())
    flights, _ = IN.conform_flight_legs(read_table(spark, sf0001, "flight_legs"))
    expected = sorted(tuple(r) for r in daily_counts(IN.current_flights(flights)).collect())
    assert got == expected


def test_text_flags_and_bag_types(spark):
    df = spark.createDataFrame(
        [(" Y",), ("yes",), ("1",), ("TRUE",), ("n",), ("0",), ("false",), ("",), ("maybe",), (None,)], "v string"
    )
    assert [r[0] for r in df.select(flag_from_text("v")).collect()] == [1, 1, 1, 1, 0, 0, 0, None, None, None]
    bags = spark.createDataFrame([("origin",), ("TRANSFER ",), ("Hot   transfer",), ("Other",), (None,)], "v string")
    assert [r[0] for r in bags.select(canonical_bag_type("v")).collect()] == [
        "Origin", "Transfer", "Hot Transfer", None, None
    ]


@pytest.mark.parametrize("name", ["pnr_legs", "bag_tags", "airport_ref"])
def test_ingest_writes_the_table_it_returns(spark, name):
    made = getattr(queries, f"ingest_{name}")(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert made.count() > 0
    assert all(os.path.basename(os.path.dirname(f)) == name for f in made.inputFiles())


def test_bag_pieces_fall_back_to_named_columns(spark):
    from aerorank.plans.features import bag_rollup

    bags = spark.createDataFrame(
        [("AA", "1", "AAA", "BBB", 1, 2), ("AA", "1", "AAA", "BBB", None, 1)],
        "company_id string, flight_number string, scheduled_departure_station_code string, "
        "scheduled_arrival_station_code string, pieces_a int, pieces_b int",
    )
    assert bag_rollup(bags, count_columns=["pieces_a", "pieces_b"]).first()["total_bags"] == 4
    assert bag_rollup(bags).first()["total_bags"] == 2
