"""Reports over a stored scores table (one row per scored flight)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerorank import columns as C
from aerorank.functions.calendar import date_of
from aerorank.functions.numeric import BUCKET_ORDER, score_bucket
from aerorank.operators.keys import attach_scalars
from aerorank.operators.ranking import row_number_by_levels
from aerorank.operators.running import exact_quantile
from aerorank.operators.stats import equal_width_histogram

# Stored bucket names that mark a difficult flight (current and older naming).
DIFFICULT_BUCKETS = ["high", "difficult"]
FALLBACK_PERCENTILE = 0.8


def with_bucket(scores: DataFrame) -> DataFrame:
    """Recompute ``fds_bucket`` from ``fds``; stored bucket names are ignored."""
    return scores.withColumn("fds_bucket", score_bucket("fds"))


def score_bucket_table(scores: DataFrame) -> DataFrame:
    return with_bucket(scores).select(*C.KEY5, "fds", "fds_bucket")


def with_label_from_scores(scores: DataFrame) -> DataFrame:
    """``difficult`` from the stored bucket name (high or difficult, any case).

    A table without a bucket column falls back to ``fds`` at or above its
    80th percentile, found by counting rather than in one buffer of all scores.
    """
    if "fds_bucket" in scores.columns:
        hard = F.coalesce(F.lower(F.col("fds_bucket")).isin(*DIFFICULT_BUCKETS), F.lit(False))
        return scores.withColumn("difficult", hard.cast("int"))
    cut = exact_quantile(scores, "fds", FALLBACK_PERCENTILE).select(F.round("quantile", 9).alias("_cut"))
    out = attach_scalars(scores, cut)
    return out.withColumn("difficult", F.coalesce(F.col("fds") >= F.col("_cut"), F.lit(False)).cast("int")).drop("_cut")


def label_from_scores(scores: DataFrame) -> DataFrame:
    return with_label_from_scores(scores).select(*C.KEY5, "fds_bucket", "difficult")


RANK_COLUMNS = ["dep_date", "rank_in_day", *C.KEY4, "fds", "fds_bucket"]


def _rank_order():
    return [F.desc("fds"), *[F.col(c).asc() for c in (C.DEP_TS, *C.KEY4)]]


def daily_rankings(scores: DataFrame) -> DataFrame:
    """Rank each day's flights 1..n by score, descending; equal scores go to the earlier flight.

    The rank is built by levels (score within the day, then departure time
    within equal scores, then KEY4), so a day with a large share of all
    flights is never ranked inside one task; scores carry two decimals, so
    a day has at most 10,001 distinct scores.
    """
    dated = (
        scores.withColumn("dep_date", date_of(C.DEP_TS))
        .where(F.col("dep_date").isNotNull())
        # A missing score ranks last in its day.
        .withColumn("_score", F.coalesce(F.col("fds"), F.lit(float("-inf"))))
    )
    ranked = row_number_by_levels(
        dated,
        ["dep_date"],
        [("_score", False), (C.DEP_TS, True)],
        [(c, True) for c in C.KEY4],
        "rank_in_day",
    )
    return ranked.withColumn("rank_in_day", F.col("rank_in_day").cast("int")).select(*RANK_COLUMNS)


def daily_top(scores: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-scored flights of each day.

    Planned as a per-day group limit: each task keeps only its own top ``n``
    per day before the shuffle, so even the busiest day moves ``n`` rows per
    task.
    """
    w = Window.partitionBy("dep_date").orderBy(*_rank_order())
    return (
        scores.withColumn("dep_date", date_of(C.DEP_TS))
        .where(F.col("dep_date").isNotNull())
        .withColumn("rank_in_day", F.row_number().over(w).cast("int"))
        .where(F.col("rank_in_day") <= n)
        .select(*RANK_COLUMNS)
    )


def daily_bucket_counts(scores: DataFrame) -> DataFrame:
    """Flights per day in each recomputed bucket, zero-filled."""
    b = score_bucket("fds")
    return (
        scores.where(F.col(C.DEP_TS).isNotNull())
        .groupBy(date_of(C.DEP_TS).alias("dep_date"))
        .agg(*[F.count_if(b == F.lit(name)).cast("bigint").alias(name) for name in ["High", "Low", "Medium"]])
    )


def bucket_totals(spark: SparkSession, scores: DataFrame) -> DataFrame:
    """Flights per bucket over the whole table, in the fixed order Low, Medium, High."""
    order = spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(BUCKET_ORDER)], "bucket_order int, fds_bucket string"
    )
    counts = with_bucket(scores).groupBy("fds_bucket").agg(F.count(F.lit(1)).alias("flights"))
    return order.join(counts, "fds_bucket", "left").select(
        "bucket_order", "fds_bucket", F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights")
    )


def score_histogram(scores: DataFrame, bins: int = 30) -> DataFrame:
    return equal_width_histogram(scores, "fds", bins)


def approx_fds_quantiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 80th and 95th percentile of each day's scores (rank error <= n / accuracy)."""
    q = F.percentile_approx("fds", [0.5, 0.8, 0.95], accuracy)
    return (
        scores.where(F.col("fds").isNotNull())
        .groupBy(date_of(C.DEP_TS).alias("dep_date"))
        .agg(F.count("fds").alias("flights"), q.alias("_q"))
        .select("dep_date", "flights", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p80", "p95"])])
    )
