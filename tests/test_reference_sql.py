"""Every report with reference SQL returns exactly the rows the SQL returns (DuckDB)."""

from __future__ import annotations

import os

import pytest
from compare import diff, duckdb_rows

from aerorank import queries as Q
from aerorank.plans.sql import BY_QUERY

# sf0.01 is the clean scale; "odd" holds NULLs, repeated rows and repeated keys.
SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    df = getattr(Q, name)(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    cols, ref = duckdb_rows(BY_QUERY[name], folder)
    problems = diff(df.columns, rows, cols, ref)
    assert not problems, "\n".join(problems)
