"""Rolling frames over observed days of a daily series.

Frames count rows (observed dates), not calendar days, and include the
current row. They run over daily series, one row per entity and date, so a
window partition never holds more rows than the entity has dates, however
many flights feed it.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def frame(partition: list[str], order: str, rows: int):
    return Window.partitionBy(*partition).orderBy(order).rowsBetween(-(rows - 1), 0)


def rolling_rate(num: str, den: str, partition: list[str], order: str, rows: int, min_rows: int) -> Column:
    """Sum of ``num`` / sum of ``den`` over the last ``rows`` rows; NULL while fewer than ``min_rows``."""
    w = frame(partition, order, rows)
    return F.when(
        F.count(F.lit(1)).over(w) >= min_rows,
        F.try_divide(F.sum(F.col(num)).over(w).cast("double"), F.sum(F.col(den)).over(w).cast("double")),
    )


def rolling_mean(x: str, partition: list[str], order: str, rows: int, min_values: int) -> Column:
    """Mean of the non-NULL values in the frame; NULL with fewer than ``min_values`` of them."""
    w = frame(partition, order, rows)
    return F.when(F.count(F.col(x)).over(w) >= min_values, F.avg(F.col(x)).over(w))


def rolling_median(x: str, partition: list[str], order: str, rows: int, min_values: int) -> Column:
    """Exact median of the non-NULL values in the frame; NULL with fewer than ``min_values``."""
    w = frame(partition, order, rows)
    return F.when(F.count(F.col(x)).over(w) >= min_values, F.percentile(F.col(x), 0.5).over(w))
