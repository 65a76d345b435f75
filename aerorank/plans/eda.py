"""Exploratory reports over the feature table (one row per current flight)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerorank.functions.numeric import safe_ratio
from aerorank.operators.keys import attach_scalars
from aerorank.operators.stats import equal_frequency_bins, equal_width_histogram, pearson

DEP_DELAY = "actual_departure_delay_minutes"


def eda_delay_summary(features: DataFrame) -> DataFrame:
    """Mean departure delay and the percentage of all flights that left late (NULL when no delay is known)."""
    d = F.col(DEP_DELAY)
    known = F.count(d) > 0
    return features.agg(
        F.when(known, F.avg(d)).alias("avg_dep_delay_min"),
        F.when(known, 100.0 * F.count_if(d > 0) / F.count(F.lit(1))).alias("pct_departure_late"),
    )


def eda_turn_slack_counts(features: DataFrame) -> DataFrame:
    """Flights with negative slack, with at most five minutes slack (overlapping), and all flights."""
    s = F.col("turn_slack")
    return features.agg(
        F.count_if(s < 0).cast("bigint").alias("turn_slack_lt_0"),
        F.count_if(s <= 5).cast("bigint").alias("turn_slack_le_5"),
        F.count(F.lit(1)).cast("bigint").alias("total_flights"),
    )


def eda_bag_ratio(features: DataFrame) -> DataFrame:
    """Mean per-flight transfer-to-checked ratio, else the mean special-bag ratio; ``ratio_used`` names it."""
    transfer = F.avg("transfer_checked_ratio")
    special = F.avg("special_bag_ratio")
    return features.agg(
        F.coalesce(transfer, special).alias("avg_transfer_to_checked_bag_ratio"),
        F.when(transfer.isNotNull(), F.lit("transfer_checked_ratio"))
        .when(special.isNotNull(), F.lit("special_bag_ratio"))
        .alias("ratio_used"),
    )


def eda_pax_corr(features: DataFrame) -> DataFrame:
    """Pearson correlation of booking records per flight key with the label."""
    return features.agg(pearson("pnr_rows", "difficult").alias("corr_pnr_rows_vs_difficult"))


def _ssr_dense():
    return safe_ratio("ssr_wch", "pnr_rows")


def eda_ssr_by_load(features: DataFrame, q: int = 5) -> DataFrame:
    """Per quintile of ``pnr_rows``: flights, difficult rate, wheelchair density and their correlation.

    Keeps empty bins (0 flights) and a NULL bin for flights without bookings;
    no rows when ``pnr_rows`` has at most one distinct value.
    """
    df = features.select("pnr_rows", "difficult", _ssr_dense().alias("ssr_dense"))
    binned, bins = equal_frequency_bins(df, "pnr_rows", q, adaptive=False)
    rows = binned.where(F.col("pnr_rows").isNull() | F.col("load_bin_no").isNotNull())
    per_bin = rows.groupBy("load_bin_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"),
        F.avg("difficult").alias("mean_difficult"),
        F.avg("ssr_dense").alias("mean_ssr_dense"),
        pearson("ssr_dense", "difficult").alias("corr_ssr_dense_difficult"),
    )
    cols = ["flights", "mean_difficult", "mean_ssr_dense", "corr_ssr_dense_difficult"]
    binned_rows = bins.join(per_bin, "load_bin_no", "left").select(
        "load_bin_no",
        "bin_lower",
        "bin_upper",
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
        *cols[1:],
    )
    any_bin = bins.agg(F.count(F.lit(1)).alias("_bins")).where(F.col("_bins") > 0)
    null_row = attach_scalars(per_bin.where(F.col("load_bin_no").isNull()), any_bin).select(
        "load_bin_no",
        F.lit(None).cast("double").alias("bin_lower"),
        F.lit(None).cast("double").alias("bin_upper"),
        *cols,
    )
    return binned_rows.unionByName(null_row)


def load_difficulty_curve(features: DataFrame, max_q: int = 8) -> DataFrame:
    """Mean load and difficult rate per equal-frequency bin of ``pnr_rows`` (q = min(8, distinct values))."""
    df = features.where(F.col("pnr_rows").isNotNull()).select("pnr_rows", "difficult")
    binned, bins = equal_frequency_bins(df, "pnr_rows", max_q)
    per_bin = binned.groupBy("load_bin_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"),
        F.avg(F.col("pnr_rows").cast("double")).alias("mean_pnr_rows"),
        F.avg("difficult").alias("mean_difficult"),
    )
    return bins.join(per_bin, "load_bin_no", "left").select(
        "load_bin_no",
        "bin_lower",
        "bin_upper",
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
        "mean_pnr_rows",
        "mean_difficult",
    )


def ssr_difficulty_curve(features: DataFrame, max_q: int = 5) -> DataFrame:
    """Wheelchair density and difficult rate per equal-frequency bin of ``pnr_rows`` (q = min(5, distinct))."""
    df = features.where(F.col("pnr_rows").isNotNull()).select("pnr_rows", "difficult", _ssr_dense().alias("ssr_dense"))
    binned, bins = equal_frequency_bins(df, "pnr_rows", max_q)
    per_bin = binned.groupBy("load_bin_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"),
        F.avg("ssr_dense").alias("mean_ssr_dense"),
        F.avg("difficult").alias("mean_difficult"),
    )
    return bins.join(per_bin, "load_bin_no", "left").select(
        "load_bin_no",
        "bin_lower",
        "bin_upper",
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
        "mean_ssr_dense",
        "mean_difficult",
    )


def turn_slack_histogram(features: DataFrame, bins: int = 40) -> DataFrame:
    """Turn slack in 40 equal-width bins from its minimum to its maximum."""
    return equal_width_histogram(features, "turn_slack", bins)


def top_transfer_routes(features: DataFrame, n: int = 10) -> DataFrame:
    """The routes with the highest median transfer-to-checked ratio; ties by route name."""
    medians = (
        features.where(F.col("transfer_checked_ratio").isNotNull())
        .groupBy("route_ab")
        .agg(F.percentile("transfer_checked_ratio", 0.5).alias("median_transfer_checked_ratio"))
    )
    return medians.orderBy(F.desc("median_transfer_checked_ratio"), F.asc("route_ab")).limit(n)
