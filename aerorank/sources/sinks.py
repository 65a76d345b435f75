"""Table writers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerorank import columns as C


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a new Parquet table (optionally partitioned) and return its path.

    An existing path is an error, never replaced: jobs write into fresh folders.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_report_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> str:
    """Write a small report as one new CSV file with a header; NULL is written as an empty field.

    Only for reports whose size does not grow with the data (one row per
    bin, day or destination): they are sorted into a single partition so the
    file reads top to bottom.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.coalesce(1).write.mode("errorifexists").option("header", True).option("emptyValue", "").csv(path)
    return path


SCORE_LEAD = [*C.KEY5, C.ARR_TS, "fds", "fds_bucket"]


def scores_layout(df: DataFrame) -> DataFrame:
    """Scores with KEY5, arrival time, ``fds`` and ``fds_bucket`` first and every other column after."""
    from pyspark.sql import functions as F

    lead = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in SCORE_LEAD]
    rest = [c for c in df.columns if c not in SCORE_LEAD]
    return df.select(*lead, *rest)
