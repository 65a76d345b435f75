"""Keyed row selection and scalar attachment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greatest_per_key(df: DataFrame, key: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per key: the greatest by ``order``, then by the remaining columns.

    Columns are compared in the order given, then in table order, with NULL
    lowest. The choice is a ``max`` over a struct, an associative aggregate, so
    Spark combines map-side before the shuffle and a hot key never collects
    its rows into one task. Because the result is a maximum, applying the
    same rows again, in any order or in batches, gives the same table.
    """
    order = order or []
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return (
        df.groupBy(*key)
        .agg(F.max(packed).alias("_best"))
        .select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + rest])
        .select(*df.columns)
    )


def least_per_key_nulls_last(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` with NULLs last, then by the other columns."""
    rest = [c for c in df.columns if c not in key and c not in order]
    parts = []
    for c in order + rest:
        parts += [F.col(c).isNull(), F.col(c)]
    names = []
    for i, c in enumerate(order + rest):
        names += [f"_n{i}", c]
    packed = F.struct(*[p.alias(n) for p, n in zip(parts, names)])
    return (
        df.groupBy(*key)
        .agg(F.min(packed).alias("_best"))
        .select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + rest])
        .select(*df.columns)
    )


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a global aggregate (exactly one row) to every row of ``df``.

    The one-row side is broadcast and joined on a constant key, so the large
    side is neither shuffled nor funnelled through one task.
    """
    right = one_row.withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(right), "_one", "inner").drop("_one")
