"""What a station has to prepare for: aircraft to turn at once, and what marks a flight as hard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerorank import columns as C
from aerorank.columns import DRIVERS
from aerorank.functions.calendar import date_of
from aerorank.operators.keys import attach_scalars
from aerorank.operators.running import running_totals

BANDS = 10
REASONS = 3
MICROSECONDS = 60_000_000


def _turns(current: DataFrame, leaves: str, minutes: str, kind: str) -> DataFrame:
    """Start and end of each turn on every date it touches, as steps of the number in progress."""
    length = F.round(F.col(minutes) * MICROSECONDS).cast("bigint")
    start = F.timestamp_add("MICROSECOND", -length, F.col(leaves))
    turns = current.where(length > 0).select(F.col(C.DEP), start.alias("start"), F.col(leaves).alias("end")).where("end IS NOT NULL")
    last = date_of(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end")))
    days = turns.withColumn("turn_date", F.explode(F.sequence(date_of("start"), last)))
    midnight = lambda day: day.cast("timestamp_ntz")
    steps = F.array(
        F.struct(F.greatest("start", midnight(F.col("turn_date"))).alias("at"), F.lit(1).alias(kind)),
        F.struct(F.least("end", midnight(F.date_add("turn_date", 1))).alias("at"), F.lit(-1).alias(kind)),
    )
    return days.select(C.DEP, "turn_date", F.inline(steps))


def ground_turn_peaks(current: DataFrame) -> DataFrame:
    """Per airport and date, the most turns in progress at one moment, planned and as flown.

    Steps are added up per moment before the running total, so a window holds
    the distinct moments of one airport's day.
    """
    planned = _turns(current, C.DEP_TS, "scheduled_ground_time_minutes", "planned")
    flown = _turns(current, "actual_departure_datetime_local", "actual_ground_time_minutes", "actual")
    steps = planned.unionByName(flown, allowMissingColumns=True)
    day = [C.DEP, "turn_date"]
    moments = steps.groupBy(*day, "at").agg(*(F.coalesce(F.sum(kind), F.lit(0)).alias(kind) for kind in ("planned", "actual")))
    so_far = Window.partitionBy(*day).orderBy("at")
    busy = moments.select(*day, "at", *(F.sum(kind).over(so_far).alias(kind) for kind in ("planned", "actual")))
    peaks = busy.groupBy(*day).agg(F.max("planned").alias("planned_peak"), F.min(F.struct((-F.col("actual")).alias("less"), "at")).alias("first"))
    peak = -F.col("first.less")
    return peaks.select(*day, "planned_peak", peak.alias("actual_peak"), F.when(peak > 0, F.col("first.at")).alias("actual_peak_at"))


def driver_bands(features: DataFrame) -> DataFrame:
    """Per driver its bands in order: the least value of each and the share of difficult flights in it.

    A band is the tenth of the known values in which a value falls, by how many
    are smaller. Values are counted in ranges, never sorted in one task.
    """
    long = features.select("difficult", *_rounded()).unpivot(["difficult"], DRIVERS, "feature", "value").where("value IS NOT NULL")
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("difficult").alias("hard"))
    reached = running_totals(counts, ["feature"], "value", ["n"])
    total = reached.groupBy("feature").agg(F.max("n_upto").alias("total"))
    band = F.floor(BANDS * (F.col("n_upto") - F.col("n")) / F.col("total"))
    bands = reached.join(F.broadcast(total), "feature").groupBy("feature", band.alias("band")).agg(
        F.min("value").alias("least"), (F.sum("hard") / F.sum("n")).alias("rate")
    )
    return bands.groupBy("feature").agg(F.array_sort(F.collect_list(F.struct("least", "rate"))).alias("bands"))


def _rounded() -> list[Column]:
    return [F.round(F.col(d).cast("double"), 9).alias(d) for d in DRIVERS]


def score_explanations(scores: DataFrame, features: DataFrame) -> DataFrame:
    """For each scored flight the three known drivers whose band has the most difficult flights.

    Bands are a few numbers for each driver and go to every task, so flights are
    only shuffled to meet their score.
    """
    bands = driver_bands(features).groupBy().agg(F.map_from_entries(F.collect_list(F.struct("feature", "bands"))).alias("bands"))
    flights = scores.select(*C.KEY5, "fds").join(features.select(*C.KEY5, *_rounded()), C.KEY5)

    def reason(driver: str) -> Column:
        reached = F.filter(F.element_at("bands", F.lit(driver)), lambda b: b["least"] <= F.col(driver))
        rate = F.try_element_at(reached, F.lit(-1))["rate"]
        return F.when(F.col(driver).isNotNull(), F.struct((-rate).alias("less"), F.lit(driver).alias("feature"), F.col(driver).alias("value")))

    ranked = F.slice(F.array_sort(F.array_compact(F.array(*map(reason, DRIVERS)))), 1, REASONS)
    told = attach_scalars(flights, bands).select(*C.KEY5, "fds", F.posexplode(ranked).alias("at", "reason"))
    return told.select(
        *C.KEY5, (F.col("at") + 1).alias("driver_rank"), "fds", "reason.feature", "reason.value", (-F.col("reason.less")).alias("band_rate")
    )
