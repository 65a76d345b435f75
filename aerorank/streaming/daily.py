"""Per-day, per-origin flight and difficult-flight counts kept current from a flight-record stream.

Each micro-batch is merged into the current-flights table (see
:mod:`aerorank.streaming.current_flights`); then the daily counts of every
departure month the batch touched are recomputed from the current flights
of those months and their partitions of the daily table are overwritten. A
correction that moves a flight's label therefore revises its day, late
records revise old days, and replaying a batch after a restart rewrites the
same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerorank import columns as C
from aerorank.plans.features import with_label
from aerorank.streaming.current_flights import start_flight_stream
from aerorank.streaming.months import PARTITION, partition_of

DAILY_COLUMNS = ["dep_date", C.DEP, "flights", "difficult"]


def daily_counts(current: DataFrame) -> DataFrame:
    """Flights and difficult flights per (departure date, origin)."""
    return (
        with_label(current)
        .groupBy(F.to_date(C.DEP_TS).alias("dep_date"), F.col(C.DEP))
        .agg(F.count(F.lit(1)).cast("bigint").alias("flights"), F.sum("difficult").cast("bigint").alias("difficult"))
    )


def refresh_days(spark: SparkSession, table: str, daily: str, touched: DataFrame) -> None:
    """Recompute the daily rows of the touched months and overwrite their partitions."""
    months = [r[0] for r in touched.select(PARTITION).distinct().collect()]
    current = spark.read.parquet(f"{table}/data").where(F.col(PARTITION).isin(months)).select(*C.FLIGHT_COLUMNS)
    (
        daily_counts(current)
        .withColumn(PARTITION, partition_of(F.col("dep_date")))
        .hint("rebalance", PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(daily)
    )


def start_daily_difficulty_stream(
    spark: SparkSession,
    source: str,
    base: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream; the current flights live in ``base/table``, the counts in ``base/daily``."""
    table, daily = f"{base}/table", f"{base}/daily"

    def on_merged(staged: DataFrame) -> None:
        refresh_days(staged.sparkSession, table, daily, staged)

    return start_flight_stream(
        spark,
        source,
        table,
        f"{base}/checkpoint",
        max_files_per_trigger=max_files_per_trigger,
        available_now=available_now,
        on_merged=on_merged,
    )


def read_daily_table(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/daily").select(*DAILY_COLUMNS)
