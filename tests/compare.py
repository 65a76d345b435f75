"""Compare a Spark result with a DuckDB result of the same report."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["flight_legs", "pnr_legs", "bag_tags", "airport_ref", "leg_scores"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def diff(spark_cols, spark_rows, duck_cols, duck_rows, limit: int = 5) -> list[str]:
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    a, b = normalised(spark_rows), normalised(duck_rows)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    for r in only_a:
        problems.append(f"only in spark: {r}")
    for r in only_b:
        problems.append(f"only in duckdb: {r}")
    return problems
