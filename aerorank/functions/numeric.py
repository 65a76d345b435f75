"""Numeric expressions: lenient parsing, safe ratios, clipping and score buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerorank.functions import as_col

# Score buckets, closed on the right: (-1, 33.33] Low, (33.33, 66.66] Medium, (66.66, 100] High.
BUCKET_EDGES = [(-1.0, 33.33, "Low"), (33.33, 66.66, "Medium"), (66.66, 100.0, "High")]
BUCKET_ORDER = ["Low", "Medium", "High"]


def to_number(c) -> Column:
    """Text or number to double; junk, NaN and infinities give NULL."""
    d = as_col(c).cast("string").try_cast("double") if not isinstance(c, (int, float)) else F.lit(float(c))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def safe_ratio(num, den) -> Column:
    """num / den as double; 0 when the denominator is 0 or either side is NULL."""
    return F.coalesce(F.try_divide(as_col(num).cast("double"), as_col(den).cast("double")), F.lit(0.0))


def clip(c, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]; NULL stays NULL."""
    x = as_col(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def score_bucket(fds) -> Column:
    """Low / Medium / High from a 0-100 score; NULL outside (-1, 100] or for NULL."""
    x = as_col(fds)
    out = F.lit(None).cast("string")
    for lo, hi, name in reversed(BUCKET_EDGES):
        out = F.when((x > F.lit(lo)) & (x <= F.lit(hi)), F.lit(name)).otherwise(out)
    return out


def row_numeric_sum(columns: list[str]) -> Column:
    """Sum of a row's named numeric columns, NULL counted as 0."""
    total = F.lit(0.0)
    for c in columns:
        total = total + F.coalesce(as_col(c).cast("double"), F.lit(0.0))
    return total


def sum_or_zero(c) -> Column:
    """Sum where NULL values add 0 and a group of only NULLs gives 0."""
    return F.coalesce(F.sum(as_col(c)), F.lit(0)).cast("bigint")
