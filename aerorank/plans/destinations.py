"""Destinations that are difficult month after month, and what drives them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerorank import columns as C
from aerorank.columns import DRIVERS
from aerorank.functions.calendar import year_month_of
from aerorank.functions.numeric import clip
from aerorank.operators.conform import MissingKeyColumn, source_of
from aerorank.operators.stats import spearman_with_label
from aerorank.plans.scores import with_label_from_scores

CV_EPSILON = 1e-6
SORT_DECIMALS = 9

# Suggested operational action per driver. bank_window and arr_hub_flag have
# no action of their own.
ACTIONS = {
    "turn_slack": "Add ground time where scheduled turns run tighter than the typical turn for the aircraft type.",
    "dep_delay_rate_roll28": "Review the departure bank at this hour and add ramp and dispatch staff where recent departures run late.",
    "arr_delay_rate_roll28": "Agree arrival slots with the destination station for the hours with a record of difficult arrivals.",
    "route_delay_rate_roll28": "Rebuild schedule buffers on the route, which has a standing record of difficult operations.",
    "route_cxl_rate_roll28": "Find out why this route is cancelled so often, and keep standby capacity at its two ends.",
    "taxi_out_delta": "Work with the airport on taxi-out times, which currently run above their long-run level.",
    "arrivals_same_hour": "Move departures away from hours when many arrivals compete for gates and ground crews.",
    "ssr_rate": "Pre-book wheelchair assistance and open the gate earlier on flights with many assistance requests.",
    "transfer_checked_ratio": "Add transfer-bag handlers and protect connection times for bag-heavy connections.",
    "special_bag_ratio": "Plan extra loading time and handlers for special and oversize bags.",
    "is_peak_season": "Thin out the timetable in the busiest months, or roster more people for them in good time.",
    "red_eye": "Strengthen overnight ground staffing and maintenance readiness for late-night departures.",
    "dep_hub_flag": "Protect hub departure banks with longer turns and standby crews.",
    "type_diff_rate": "Review the aircraft type's reliability and turn procedures in the affected months.",
    "total_seats": "Allow more boarding and servicing time for larger aircraft.",
}


def destination_monthly(scores: DataFrame) -> DataFrame:
    """Flights, share of difficult flights (0-1) and mean score per (destination, year-month).

    The destination may stand in any column named for the arrival station, and
    a table without departure times is read by departure date.
    """
    labelled = with_label_from_scores(scores)
    destination = source_of(scores.columns, C.ARR)
    if destination is None:
        raise MissingKeyColumn(f"scores: no column for the destination; columns are {scores.columns}")
    departed = C.DEP_TS if C.DEP_TS in scores.columns else C.DEP_DATE_LOCAL
    return labelled.groupBy(F.col(destination).alias("arr_ap"), year_month_of(departed).alias("dep_month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("difficult").alias("pct_difficult"),
        F.avg("fds").alias("mean_fds"),
    )


def destination_consistency(monthly: DataFrame) -> DataFrame:
    """Per destination: totals, unweighted means of monthly values, their coefficients of variation and the consistency score."""
    one_month = F.count(F.lit(1)) <= 1

    def cv(c):
        return F.when(~one_month, F.stddev_pop(c) / (F.avg(c) + F.lit(CV_EPSILON)))

    out = monthly.groupBy("arr_ap").agg(
        F.sum("flights").cast("bigint").alias("flights"),
        F.avg("mean_fds").alias("mean_fds"),
        F.avg("pct_difficult").alias("pct_difficult"),
        F.count(F.lit(1)).cast("bigint").alias("mo_count"),
        cv("mean_fds").alias("fds_cv"),
        cv("pct_difficult").alias("diff_cv"),
    )
    stability = F.lit(1.0) - F.coalesce(clip("diff_cv", 0.0, 1.0), F.lit(0.0))
    return out.withColumn("consistency_score", F.coalesce(F.col("pct_difficult") * stability, F.lit(0.0)))


def top_destinations(consistency: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most consistently difficult destinations with ``dest_rank`` 1..n.

    Doubles are compared after rounding to nine decimals, so float noise
    never reorders equal scores.
    """
    order = [
        F.desc(F.round("consistency_score", SORT_DECIMALS)),
        F.desc(F.round("pct_difficult", SORT_DECIMALS)),
        F.desc("flights"),
        F.asc("arr_ap"),
    ]
    top = consistency.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("dest_rank"),
        "arr_ap",
        "consistency_score",
        "pct_difficult",
        "flights",
    )


def destination_drivers(scores: DataFrame, features: DataFrame, top: DataFrame, ranks: int = 20) -> DataFrame:
    """Spearman correlation of each candidate driver with the label, per top-ranked destination.

    Scores meet features on KEY5 (flights without a partner drop out); the
    destinations are a broadcast list of at most ``ranks`` codes. The driver
    columns are unpivoted into (destination, driver, value) rows and reduced
    by :func:`spearman_with_label`.
    """
    labelled = with_label_from_scores(scores).select(*C.KEY5, F.col(C.ARR).alias("arr_ap"), "difficult")
    feats = features.select(*C.KEY5, *[F.col(d).cast("double").alias(d) for d in DRIVERS])
    chosen = top.where(F.col("dest_rank") <= ranks).select("arr_ap")
    # Both sides are cut to the chosen destinations before the flight-grain join.
    feats = feats.join(F.broadcast(chosen.withColumnRenamed("arr_ap", C.ARR)), C.ARR, "left_semi")
    rows = labelled.join(F.broadcast(chosen), "arr_ap", "left_semi").join(feats, C.KEY5, "inner")
    long = rows.unpivot(["arr_ap", "difficult"], DRIVERS, "feature", "value")
    return spearman_with_label(long, ["arr_ap", "feature"], "value", "difficult").withColumnRenamed(
        "spearman", "spearman_with_difficult"
    )


def driver_matrix(drivers: DataFrame, top: DataFrame, ranks: int = 10) -> DataFrame:
    """Destination x driver table of correlations for the top destinations; 0 where there is none."""
    wide = drivers.groupBy("arr_ap").pivot("feature", DRIVERS).agg(F.first("spearman_with_difficult"))
    chosen = top.where(F.col("dest_rank") <= ranks).select("dest_rank", "arr_ap")
    out = chosen.join(wide, "arr_ap", "left")
    return out.select("arr_ap", *[F.coalesce(F.col(d), F.lit(0.0)).cast("double").alias(d) for d in DRIVERS])


def ranked_drivers(drivers: DataFrame, top: DataFrame, ranks: int = 10, per_destination: int = 3) -> DataFrame:
    """The strongest drivers (signed correlation, descending; ties by name) of each top destination."""
    order = [F.desc(F.round("spearman_with_difficult", SORT_DECIMALS)), F.asc("feature")]
    chosen = top.where(F.col("dest_rank") <= ranks).select("dest_rank", "arr_ap")
    w = Window.partitionBy("arr_ap").orderBy(*order)
    return (
        drivers.join(F.broadcast(chosen), "arr_ap", "inner")
        .withColumn("driver_rank", F.row_number().over(w).cast("int"))
        .where(F.col("driver_rank") <= per_destination)
    )


def destination_priorities(drivers: DataFrame, top: DataFrame, ranks: int = 10) -> DataFrame:
    """Each top destination's three strongest drivers as one comma-separated line (empty if none)."""
    ranked = ranked_drivers(drivers, top, ranks)
    lines = ranked.groupBy("arr_ap").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("driver_rank", "feature"))), lambda s: s["feature"]),
            ", ",
        ).alias("priorities")
    )
    chosen = top.where(F.col("dest_rank") <= ranks).select("dest_rank", "arr_ap")
    return chosen.join(lines, "arr_ap", "left").select(
        "dest_rank", "arr_ap", F.coalesce("priorities", F.lit("")).alias("priorities")
    )


def driver_actions(spark: SparkSession, drivers: DataFrame, top: DataFrame, ranks: int = 10) -> DataFrame:
    """Each top destination's three strongest drivers paired with a suggested action."""
    catalogue = spark.createDataFrame(list(ACTIONS.items()), "feature string, action string")
    ranked = ranked_drivers(drivers, top, ranks)
    return ranked.join(F.broadcast(catalogue), "feature", "left").select("arr_ap", "driver_rank", "feature", "action")
