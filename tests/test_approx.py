"""Approximate quantiles stay within their rank error, checked against a brute-force computation."""

from __future__ import annotations

import math
import os

import duckdb

from aerorank import queries as Q


def _groups(sql: str, folder: str) -> dict:
    con = duckdb.connect()
    for t in ["flight_legs", "leg_scores"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    out = {}
    for key, value in con.execute(sql).fetchall():
        out.setdefault(key, []).append(value)
    return {k: sorted(v) for k, v in out.items()}


def test_daily_score_quantiles_are_within_one_percent_of_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    values = _groups(
        "SELECT CAST(scheduled_departure_datetime_local AS DATE), fds FROM leg_scores WHERE fds IS NOT NULL", folder
    )
    got = Q.approx_fds_quantiles(spark, folder).collect()
    assert len(got) == len(values)
    for r in got:
        vals = values[r["dep_date"]]
        n = len(vals)
        assert r["flights"] == n
        for q, name in [(0.5, "p50"), (0.8, "p80"), (0.95, "p95")]:
            v = r[name]
            assert v in vals
            at_most = sum(1 for x in vals if x <= v)
            assert abs(at_most - q * n) <= math.ceil(0.01 * n) + sum(1 for x in vals if x == v) - 1
