"""Flight-grain features.

Every side table is an aggregate of the current flights (or of bookings and
bags) and is joined back by its key, so the flight count never changes. The
side tables are small (per airport, hour, route, month or flight key) and
adaptive execution turns their joins into broadcast joins at run time,
leaving the flight-grain rows unshuffled; flight-grain windows are never
used except per departure day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerorank import columns as C
from aerorank.functions.calendar import (
    bank_window,
    date_of,
    hour_of,
    minutes_between,
    month_of,
    red_eye,
    route_label,
    weekday_of,
)
from aerorank.functions.numeric import row_numeric_sum, safe_ratio, sum_or_zero
from aerorank.functions.text import clean_code, clean_text, flag_true
from aerorank.operators.conform import conform_columns, source_of
from aerorank.operators.keys import attach_scalars
from aerorank.operators.ranking import row_number_by_levels
from aerorank.operators.rolling import rolling_mean, rolling_median, rolling_rate

DEP_DELAY = "actual_departure_delay_minutes"
ARR_DELAY = "actual_arrival_delay_minutes"
LATE_MINUTES = 45.0

# ---------------------------------------------------------------------------
# Label
# ---------------------------------------------------------------------------


def with_delays(flights: DataFrame) -> DataFrame:
    """Add signed departure and arrival delays in minutes; supplied delay columns win."""
    cols = flights.columns
    out = flights
    if DEP_DELAY not in cols:
        dep = (
            minutes_between(C.DEP_TS, "actual_departure_datetime_local")
            if "actual_departure_datetime_local" in cols
            else F.lit(None).cast("double")
        )
        out = out.withColumn(DEP_DELAY, dep)
    if ARR_DELAY not in cols:
        arr = (
            minutes_between(C.ARR_TS, "actual_arrival_datetime_local")
            if "actual_arrival_datetime_local" in cols and C.ARR_TS in cols
            else F.lit(None).cast("double")
        )
        out = out.withColumn(ARR_DELAY, arr)
    return out


def _flag_is_one(df: DataFrame, name: str):
    return F.coalesce(F.col(name) == 1, F.lit(False)) if name in df.columns else F.lit(False)


def with_label(flights: DataFrame) -> DataFrame:
    """Add delays and ``difficult``: left 45+ minutes late, cancelled or diverted; never NULL."""
    df = with_delays(flights)
    late = F.coalesce(F.col(DEP_DELAY) >= F.lit(LATE_MINUTES), F.lit(False))
    hard = late | _flag_is_one(df, "cancellation_flag") | _flag_is_one(df, "diversion_flag")
    return df.withColumn("difficult", hard.cast("int"))


def delay_minutes(current: DataFrame) -> DataFrame:
    return with_delays(current).select(*C.KEY5, DEP_DELAY, ARR_DELAY)


def difficulty_label(current: DataFrame) -> DataFrame:
    return with_label(current).select(*C.KEY5, DEP_DELAY, "difficult")


# ---------------------------------------------------------------------------
# Calendar
# ---------------------------------------------------------------------------

CALENDAR_COLUMNS = [
    "dep_hour",
    "dep_dow",
    "dep_month",
    "arr_hour",
    "arr_dow",
    "arr_month",
    "red_eye",
    "bank_window",
    "route_ab",
]


def with_calendar(flights: DataFrame) -> DataFrame:
    """Hours, weekdays (Monday = 0) and months of both scheduled times, red-eye, bank window, route label."""
    arr_ts = F.col(C.ARR_TS) if C.ARR_TS in flights.columns else F.lit(None).cast("timestamp_ntz")
    return flights.withColumns(
        {
            "dep_hour": hour_of(C.DEP_TS),
            "dep_dow": weekday_of(C.DEP_TS),
            "dep_month": month_of(C.DEP_TS),
            "arr_hour": hour_of(arr_ts),
            "arr_dow": weekday_of(arr_ts),
            "arr_month": month_of(arr_ts),
        }
    ).withColumns(
        {
            "red_eye": red_eye("dep_hour"),
            "bank_window": bank_window("dep_hour"),
            "route_ab": route_label(C.DEP, C.ARR),
        }
    )


def calendar_features(current: DataFrame) -> DataFrame:
    return with_calendar(current).select(*C.KEY5, *CALENDAR_COLUMNS)


# ---------------------------------------------------------------------------
# Booking and bag rollups
# ---------------------------------------------------------------------------


def normalized_key4(df: DataFrame, table: str) -> DataFrame:
    """Replace the key columns of a booking or bag extract with normalised KEY4 columns."""
    conformed = conform_columns(df, table, required=list(C.KEY4), optional=[])
    sources = {
        C.COMPANY: clean_text(C.COMPANY),
        C.FLIGHT_NUMBER: clean_text(C.FLIGHT_NUMBER),
        C.DEP: clean_code(C.DEP),
        C.ARR: clean_code(C.ARR),
    }
    return conformed.withColumns(sources)


ROLLUP_BOOKING_COLUMNS = ["pnr_rows", "pax_proxy", "children", "infants", "ssr_wch", "umnr", "ssr_rate"]
ROLLUP_BAG_COLUMNS = [
    "total_bags",
    "special_bags",
    "special_bag_ratio",
    "transfer_bags",
    "checked_bags",
    "transfer_checked_ratio",
]


def booking_rollup(bookings: DataFrame, dated: bool = False) -> DataFrame:
    """Booking totals per flight key (or per key and departure date when ``dated``).

    Every row counts, exact repeats included. Assistance requests are found by
    what their columns' names mean. Absent measures add 0; without passenger
    numbers a booking is one passenger.
    """
    df = normalized_key4(bookings, "bookings")
    cols = df.columns
    wheelchair, minor = source_of(cols, "ssr_wheelchair"), source_of(cols, "umnr_flag")
    key = list(C.KEY4) + ([C.DEP_DATE_LOCAL] if dated else [])
    pax = sum_or_zero("total_pax") if "total_pax" in cols else F.count(F.lit(1))
    child = F.sum(flag_true("is_child")).cast("bigint") if "is_child" in cols else F.lit(0).cast("bigint")
    infants = sum_or_zero("lap_child_count") if "lap_child_count" in cols else F.lit(0).cast("bigint")
    ssr = sum_or_zero(wheelchair) if wheelchair else F.lit(0).cast("bigint")
    umnr = sum_or_zero(minor) if minor else F.lit(0).cast("bigint")
    agg = df.groupBy(*key).agg(
        F.count(F.lit(1)).cast("bigint").alias("pnr_rows"),
        pax.cast("bigint").alias("pax_proxy"),
        child.alias("children"),
        infants.alias("infants"),
        ssr.alias("ssr_wch"),
        umnr.alias("umnr"),
    )
    return agg.withColumn("ssr_rate", safe_ratio("ssr_wch", "pnr_rows"))


def add_booking_totals(rollups: DataFrame) -> DataFrame:
    """Booking totals per flight key from those of several deliveries."""
    sums = [c for c in ROLLUP_BOOKING_COLUMNS if c != "ssr_rate"]
    totals = rollups.groupBy(*C.KEY4).agg(*(F.sum(c).alias(c) for c in sums))
    return totals.withColumn("ssr_rate", safe_ratio("ssr_wch", "pnr_rows"))


def add_bag_totals(rollups: DataFrame) -> DataFrame:
    """Bag totals per flight key from those of several deliveries."""
    sums = [c for c in ROLLUP_BAG_COLUMNS if not c.endswith("_ratio")]
    totals = rollups.groupBy(*C.KEY4).agg(*(F.sum(c).alias(c) for c in sums)).withColumns(
        {
            "special_bag_ratio": safe_ratio("special_bags", "total_bags"),
            "transfer_checked_ratio": safe_ratio("transfer_bags", "checked_bags"),
        }
    )
    return totals.select(*C.KEY4, *ROLLUP_BAG_COLUMNS)


def bag_rollup(
    bags: DataFrame,
    dated: bool = False,
    count_columns: list[str] | None = None,
) -> DataFrame:
    """Bag totals per flight key: pieces, special bags, transfer and checked bags and their ratios.

    Every scan counts, duplicates included. Without a ``bag_count`` column the
    pieces of a row are the sum of ``count_columns`` when given, else one bag
    per row. Without transfer and checked columns their totals and ratio are
    NULL.
    """
    df = normalized_key4(bags, "bags")
    cols = df.columns
    key = list(C.KEY4) + ([C.DEP_DATE_LOCAL] if dated else [])
    if "bag_count" in cols:
        total = sum_or_zero("bag_count")
    elif count_columns:
        total = F.sum(row_numeric_sum(count_columns)).cast("bigint")
    else:
        total = F.count(F.lit(1)).cast("bigint")
    special = sum_or_zero("special_bag_flag") if "special_bag_flag" in cols else F.lit(0).cast("bigint")
    transfer_col, checked_col = source_of(cols, "transfer_bag_count"), source_of(cols, "checked_bag_count")
    pair = transfer_col is not None and checked_col is not None
    aggs = [total.alias("total_bags"), special.alias("special_bags")]
    if pair:
        aggs += [sum_or_zero(transfer_col).alias("transfer_bags"), sum_or_zero(checked_col).alias("checked_bags")]
    out = df.groupBy(*key).agg(*aggs).withColumn("special_bag_ratio", safe_ratio("special_bags", "total_bags"))
    if pair:
        out = out.withColumn("transfer_checked_ratio", safe_ratio("transfer_bags", "checked_bags"))
    else:
        out = out.withColumns(
            {
                "transfer_bags": F.lit(None).cast("bigint"),
                "checked_bags": F.lit(None).cast("bigint"),
                "transfer_checked_ratio": F.lit(None).cast("double"),
            }
        )
    return out.select(*key, *ROLLUP_BAG_COLUMNS)


def with_totals(flights: DataFrame, booking_totals: DataFrame, bag_totals: DataFrame) -> DataFrame:
    """Attach booking and bag totals of each flight's KEY4 (the date is not part of the match).

    Flights without bookings or bags get NULL totals, not 0.
    """
    return flights.join(booking_totals, C.KEY4, "left").join(bag_totals, C.KEY4, "left")


def join_flight_rollups(current: DataFrame, bookings: DataFrame, bags: DataFrame) -> DataFrame:
    return with_totals(current.select(*C.KEY5), booking_rollup(bookings), bag_rollup(bags)).select(
        *C.KEY5, *ROLLUP_BOOKING_COLUMNS, *ROLLUP_BAG_COLUMNS
    )


# ---------------------------------------------------------------------------
# Season, turns, airports, aircraft types
# ---------------------------------------------------------------------------

PEAK_MONTHS = 4


def peak_season(current: DataFrame) -> DataFrame:
    """Flights per month of year (years pooled); the four busiest months are peak, ties to the smaller month."""
    return mark_peaks(current.groupBy(month_of(C.DEP_TS).alias("dep_month")).agg(F.count(F.lit(1)).alias("flights")))


def mark_peaks(months: DataFrame) -> DataFrame:
    """``is_peak_season`` of each month of year by its ``flights``; the window runs over at most twelve rows."""
    order = Window.orderBy(F.desc("flights"), F.asc("dep_month"))
    return months.select(
        "dep_month",
        "flights",
        (F.row_number().over(order) <= PEAK_MONTHS).cast("int").alias("is_peak_season"),
    )


def _turn_groups(current: DataFrame, median) -> DataFrame:
    at = F.col("aircraft_type") if "aircraft_type" in current.columns else F.lit(None).cast("string")
    agt = (
        F.col("actual_ground_time_minutes")
        if "actual_ground_time_minutes" in current.columns
        else F.lit(None).cast("double")
    )
    return current.groupBy(at.alias("aircraft_type"), F.col(C.DEP), hour_of(C.DEP_TS).alias("dep_hour")).agg(
        F.count(F.lit(1)).alias("flights"), median(agt).alias("std_turn_minutes")
    )


def typical_turn(current: DataFrame) -> DataFrame:
    """Exact median actual ground time per (aircraft type, origin, departure hour); NULL types group together.

    The exact median keeps one count per distinct value of the group, and
    ground times in minutes have few distinct values, so its memory stays
    bounded however many flights a group holds.
    """
    return _turn_groups(current, lambda c: F.percentile(c, 0.5))


def approx_typical_turn(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median ground time per group, for the largest data sets (rank error <= n / accuracy)."""
    return _turn_groups(current, lambda c: F.percentile_approx(c, 0.5, accuracy))


def with_turn_slack(flights: DataFrame, turns: DataFrame | None = None) -> DataFrame:
    """Add planned turn, typical turn of the flight's (type, origin, hour) and their difference."""
    cols = flights.columns
    if "planned_ground_time_minutes" in cols:
        planned = F.col("planned_ground_time_minutes")
    elif "scheduled_ground_time_minutes" in cols:
        planned = F.col("scheduled_ground_time_minutes")
    else:
        planned = F.lit(None).cast("double")
    turns = typical_turn(flights) if turns is None else turns
    t = turns.select(
        F.col("aircraft_type").alias("_t_type"),
        F.col(C.DEP).alias("_t_dep"),
        F.col("dep_hour").alias("_t_hour"),
        "std_turn_minutes",
    )
    at = F.col("aircraft_type") if "aircraft_type" in cols else F.lit(None).cast("string")
    base = flights.withColumn("_f_type", at).withColumn("_f_hour", hour_of(C.DEP_TS))
    cond = [
        base["_f_type"].eqNullSafe(t["_t_type"]),
        base[C.DEP] == t["_t_dep"],
        base["_f_hour"] == t["_t_hour"],
    ]
    joined = base.join(t, cond, "left").drop("_t_type", "_t_dep", "_t_hour", "_f_type", "_f_hour")
    return joined.withColumn("planned_turn_minutes", planned.cast("double")).withColumn(
        "turn_slack", F.col("planned_turn_minutes") - F.col("std_turn_minutes")
    )


def turn_slack(current: DataFrame) -> DataFrame:
    return with_turn_slack(current).select(*C.KEY5, "planned_turn_minutes", "std_turn_minutes", "turn_slack")


def with_countries(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Attach origin and destination countries and ``intl_flag``.

    ``intl_flag`` is 0 only when both countries are known and equal, so an
    unknown airport counts as international.
    """
    dim = airports.select("airport_iata_code", "iso_country_code")
    dep = dim.select(F.col("airport_iata_code").alias("_dep_code"), F.col("iso_country_code").alias("dep_iso_country_code"))
    arr = dim.select(F.col("airport_iata_code").alias("_arr_code"), F.col("iso_country_code").alias("arr_iso_country_code"))
    out = (
        flights.join(dep, flights[C.DEP] == dep["_dep_code"], "left")
        .drop("_dep_code")
        .join(arr, F.col(C.ARR) == arr["_arr_code"], "left")
        .drop("_arr_code")
    )
    same = F.col("dep_iso_country_code") == F.col("arr_iso_country_code")
    return out.withColumn("intl_flag", F.when(same, F.lit(0)).otherwise(F.lit(1)).cast("int"))


def intl_flag(current: DataFrame, airports: DataFrame) -> DataFrame:
    return with_countries(current, airports).select(
        *C.KEY5, "dep_iso_country_code", "arr_iso_country_code", "intl_flag"
    )


HUB_PERCENTILE = 0.95


def hub_flags(current: DataFrame) -> DataFrame:
    """Departures per origin, the 95th-percentile cutoff over origins, and ``is_hub``."""
    return mark_hubs(current.groupBy(C.DEP).agg(F.count(F.lit(1)).alias("departures")))


def mark_hubs(counts: DataFrame) -> DataFrame:
    """The cutoff and ``is_hub`` of each origin by its ``departures``."""
    cutoff = counts.agg(F.percentile(F.col("departures").cast("double"), HUB_PERCENTILE).alias("hub_cutoff"))
    return attach_scalars(counts, cutoff).select(
        C.DEP,
        "departures",
        "hub_cutoff",
        (F.col("departures") >= F.col("hub_cutoff")).cast("int").alias("is_hub"),
    )


def with_hub_flags(flights: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """``dep_hub_flag`` and ``arr_hub_flag`` test both codes against the one hub set."""
    hubs = hub_flags(flights) if hubs is None else hubs
    hub_set = hubs.where(F.col("is_hub") == 1).select(F.col(C.DEP).alias("_hub"))
    out = flights.join(hub_set.withColumn("dep_hub_flag", F.lit(1)), F.col(C.DEP) == F.col("_hub"), "left").drop("_hub")
    out = out.join(hub_set.withColumn("arr_hub_flag", F.lit(1)), F.col(C.ARR) == F.col("_hub"), "left").drop("_hub")
    return out.withColumns(
        {
            "dep_hub_flag": F.coalesce("dep_hub_flag", F.lit(0)).cast("int"),
            "arr_hub_flag": F.coalesce("arr_hub_flag", F.lit(0)).cast("int"),
        }
    )


def type_difficulty_rate(labelled: DataFrame) -> DataFrame:
    """Share of difficult flights per (aircraft type, month of year), the flight's own label included."""
    return (
        labelled.where(F.col("aircraft_type").isNotNull())
        .groupBy("aircraft_type", month_of(C.DEP_TS).alias("dep_month"))
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("difficult").alias("type_diff_rate"))
    )


def with_type_rate(labelled: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    rates = type_difficulty_rate(labelled) if rates is None else rates
    r = rates.select(
        F.col("aircraft_type").alias("_r_type"), F.col("dep_month").alias("_r_month"), "type_diff_rate"
    )
    cond = [labelled["aircraft_type"] == r["_r_type"], month_of(labelled[C.DEP_TS]) == r["_r_month"]]
    return labelled.join(r, cond, "left").drop("_r_type", "_r_month")


# ---------------------------------------------------------------------------
# Daily series and rolling rates
# ---------------------------------------------------------------------------

ROLL_ROWS = 28
ROLL_MIN = 7


def daily_series(labelled: DataFrame) -> DataFrame:
    """Flights, difficult flights and mean taxi-out per (origin, departure hour, departure date)."""
    taxi = (
        F.col("actual_taxi_out_minutes")
        if "actual_taxi_out_minutes" in labelled.columns
        else F.lit(None).cast("double")
    )
    return labelled.groupBy(C.DEP, hour_of(C.DEP_TS).alias("dep_hour"), date_of(C.DEP_TS).alias("dep_date")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("difficult").cast("bigint").alias("difficult"),
        F.avg(taxi).alias("taxi_out_avg"),
    )


def dep_delay_rate_roll28(series: DataFrame) -> DataFrame:
    """Rolling 28-observed-day share of difficult departures per (origin, hour); NULL under 7 rows."""
    part = [C.DEP, "dep_hour"]
    return series.select(
        *part, "dep_date", rolling_rate("difficult", "flights", part, "dep_date", ROLL_ROWS, ROLL_MIN).alias(
            "dep_delay_rate_roll28"
        )
    )


def arrival_series(labelled: DataFrame) -> DataFrame:
    """Flights and difficult flights per (destination, scheduled arrival hour, departure date)."""
    return (
        labelled.where(F.col(C.ARR_TS).isNotNull())
        .groupBy(C.ARR, hour_of(C.ARR_TS).alias("arr_hour"), date_of(C.DEP_TS).alias("dep_date"))
        .agg(F.count(F.lit(1)).alias("flights"), F.sum("difficult").cast("bigint").alias("difficult"))
    )


def arr_delay_rate_roll28(labelled: DataFrame) -> DataFrame:
    """Rolling 28-observed-day share of difficult flights per (destination, arrival hour)."""
    return arrival_rates(arrival_series(labelled))


def arrival_rates(series: DataFrame) -> DataFrame:
    part = [C.ARR, "arr_hour"]
    return series.select(
        *part, "dep_date", rolling_rate("difficult", "flights", part, "dep_date", ROLL_ROWS, ROLL_MIN).alias(
            "arr_delay_rate_roll28"
        )
    )


def route_series(labelled: DataFrame) -> DataFrame:
    """Flights, difficult flights and cancellations per (route, departure date)."""
    cxl = F.coalesce(F.col("cancellation_flag"), F.lit(0)) if "cancellation_flag" in labelled.columns else F.lit(0)
    return labelled.groupBy(C.DEP, C.ARR, date_of(C.DEP_TS).alias("dep_date")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("difficult").cast("bigint").alias("difficult"),
        F.sum(cxl).cast("bigint").alias("cancellations"),
    )


def route_rates_roll28(labelled: DataFrame) -> DataFrame:
    """Rolling 28-observed-day difficult and cancellation rates per route."""
    return route_rates(route_series(labelled))


def route_rates(series: DataFrame) -> DataFrame:
    part = [C.DEP, C.ARR]
    return series.select(
        *part,
        "dep_date",
        "flights",
        "difficult",
        "cancellations",
        rolling_rate("difficult", "flights", part, "dep_date", ROLL_ROWS, ROLL_MIN).alias("route_delay_rate_roll28"),
        rolling_rate("cancellations", "flights", part, "dep_date", ROLL_ROWS, ROLL_MIN).alias("route_cxl_rate_roll28"),
    )


def taxi_out_delta(series: DataFrame) -> DataFrame:
    """7-row mean (3+ values) minus 90-row median (30+ values) of daily mean taxi-out per (origin, hour)."""
    part = [C.DEP, "dep_hour"]
    return series.select(
        *part,
        "dep_date",
        rolling_mean("taxi_out_avg", part, "dep_date", 7, 3).alias("taxi_out_roll7"),
        rolling_median("taxi_out_avg", part, "dep_date", 90, 30).alias("taxi_out_long"),
    ).withColumn("taxi_out_delta", F.col("taxi_out_roll7") - F.col("taxi_out_long"))


def departure_series_features(series: DataFrame) -> DataFrame:
    """The rolling difficult rate and taxi-out drift of each (origin, hour, date) row in one pass.

    Both frames share the same partitioning and order, so Spark evaluates
    them over one shuffle and sort of the series.
    """
    part = [C.DEP, "dep_hour"]
    roll7 = rolling_mean("taxi_out_avg", part, "dep_date", 7, 3)
    long = rolling_median("taxi_out_avg", part, "dep_date", 90, 30)
    return series.select(
        *part,
        "dep_date",
        rolling_rate("difficult", "flights", part, "dep_date", ROLL_ROWS, ROLL_MIN).alias("dep_delay_rate_roll28"),
        (roll7 - long).alias("taxi_out_delta"),
    )


def arrivals_same_hour(current: DataFrame) -> DataFrame:
    return with_arrivals_same_hour(current).select(*C.KEY5, "arrivals_same_hour")


def with_arrivals_same_hour(flights: DataFrame) -> DataFrame:
    """Flights due to arrive at this flight's origin in the clock hour it departs (0 if none)."""
    due = arrivals_due(flights).withColumnsRenamed({C.DEP: "_a_code", "dep_date": "_a_date", "dep_hour": "_a_hour"})
    cond = [
        flights[C.DEP] == due["_a_code"],
        date_of(flights[C.DEP_TS]) == due["_a_date"],
        hour_of(flights[C.DEP_TS]) == due["_a_hour"],
    ]
    joined = flights.join(due, cond, "left").drop("_a_code", "_a_date", "_a_hour")
    return joined.withColumn("arrivals_same_hour", F.coalesce("arrivals_same_hour", F.lit(0)).cast("int"))


def arrivals_due(flights: DataFrame) -> DataFrame:
    """Flights due to arrive per (airport, date, hour), keyed like the departures that they meet there."""
    return (
        flights.where(F.col(C.ARR_TS).isNotNull())
        .groupBy(
            F.col(C.ARR).alias(C.DEP), date_of(C.ARR_TS).alias("dep_date"), hour_of(C.ARR_TS).alias("dep_hour")
        )
        .agg(F.count(F.lit(1)).alias("arrivals_same_hour"))
    )


def route_monthly_difficulty(labelled: DataFrame) -> DataFrame:
    """Per route and departure month (``yyyy-MM``): flights, difficult flights, cancellations,
    the difficult rate and the mean departure delay of flights that left."""
    cxl = F.coalesce(F.col("cancellation_flag"), F.lit(0)) if "cancellation_flag" in labelled.columns else F.lit(0)
    return labelled.groupBy(C.DEP, C.ARR, F.date_format(C.DEP_TS, "yyyy-MM").alias("dep_month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("difficult").cast("bigint").alias("difficult"),
        F.sum(cxl).cast("bigint").alias("cancellations"),
        F.avg("difficult").alias("difficult_rate"),
        F.avg(DEP_DELAY).alias("mean_dep_delay_min"),
    )


# ---------------------------------------------------------------------------
# Flight order
# ---------------------------------------------------------------------------

FLIGHT_ORDER = [C.DEP_TS, C.COMPANY, C.FLIGHT_NUMBER, C.DEP, C.ARR]


def chronological_index(current: DataFrame) -> DataFrame:
    """Number flights 1..n in flight order (departure time, then KEY4).

    A global window would pull every flight into one task. The order is
    built by levels instead (see :func:`row_number_by_levels`): departure
    day (a running total over the few day counts), then departure time
    within the day, then KEY4 among flights sharing one departure time.
    """
    keyed = current.select(*C.KEY5).withColumn("_day", date_of(C.DEP_TS))
    ranked = row_number_by_levels(
        keyed, [], [("_day", True), (C.DEP_TS, True)], [(c, True) for c in C.KEY4], "flight_index"
    )
    return ranked.select(*C.KEY5, "flight_index")


# ---------------------------------------------------------------------------
# Composed tables
# ---------------------------------------------------------------------------

BASE_ADDED = (
    ROLLUP_BOOKING_COLUMNS
    + ROLLUP_BAG_COLUMNS
    + CALENDAR_COLUMNS
    + ["is_peak_season", "planned_turn_minutes", "std_turn_minutes", "turn_slack"]
)


def base_features(current: DataFrame, bookings: DataFrame, bags: DataFrame) -> DataFrame:
    """Every current-flight column plus booking and bag totals, calendar parts, peak season and turn slack."""
    return _with_base(current, booking_rollup(bookings), bag_rollup(bags), peak_season(current), typical_turn(current))


def _with_base(
    current: DataFrame, booking_totals: DataFrame, bag_totals: DataFrame, peaks: DataFrame, turns: DataFrame
) -> DataFrame:
    flight_cols = current.columns
    df = with_calendar(with_totals(current, booking_totals, bag_totals))
    peak = peaks.select(F.col("dep_month").alias("_p_month"), "is_peak_season")
    df = df.join(F.broadcast(peak), F.col("dep_month") == F.col("_p_month"), "left").drop("_p_month")
    df = df.withColumn("is_peak_season", F.coalesce("is_peak_season", F.lit(0)).cast("int"))
    return with_turn_slack(df, turns).select(*flight_cols, *BASE_ADDED)


FEATURE_ADDED = [
    DEP_DELAY,
    ARR_DELAY,
    "difficult",
    "dep_iso_country_code",
    "arr_iso_country_code",
    "intl_flag",
    "dep_hub_flag",
    "arr_hub_flag",
    "type_diff_rate",
    "dep_delay_rate_roll28",
    "arr_delay_rate_roll28",
    "route_delay_rate_roll28",
    "route_cxl_rate_roll28",
    "taxi_out_delta",
    "arrivals_same_hour",
]


@dataclass(frozen=True)
class SideTables:
    """What the features of a flight draw on besides the flight itself: small tables, each with its own key.

    ``booking_totals`` and ``bag_totals`` come from the rollups of the same
    names, ``peaks`` from :func:`mark_peaks`, ``turns`` from
    :func:`typical_turn`, ``hubs`` from :func:`mark_hubs` and ``type_rates``
    from :func:`type_difficulty_rate`. The others are daily series before any
    rolling frame, and the arrivals due per hour.
    """

    booking_totals: DataFrame
    bag_totals: DataFrame
    peaks: DataFrame
    turns: DataFrame
    hubs: DataFrame
    type_rates: DataFrame
    departures: DataFrame
    arrivals: DataFrame
    routes: DataFrame
    due: DataFrame


def feature_table(current: DataFrame, bookings: DataFrame, bags: DataFrame, airports: DataFrame) -> DataFrame:
    """The labelled flight-grain feature table that training, scoring and reports read."""
    labelled = with_label(current)
    sides = SideTables(
        booking_totals=booking_rollup(bookings),
        bag_totals=bag_rollup(bags),
        peaks=peak_season(current),
        turns=typical_turn(current),
        hubs=hub_flags(current),
        type_rates=type_difficulty_rate(labelled),
        departures=daily_series(labelled),
        arrivals=arrival_series(labelled),
        routes=route_series(labelled),
        due=arrivals_due(current),
    )
    return features_from(current, sides, airports)


def features_from(current: DataFrame, sides: SideTables, airports: DataFrame) -> DataFrame:
    """The feature table of ``current``, with side tables that may be stored ones.

    Departure rates and arrivals due have the same key and are joined to each
    other first. Every flight counts in the series of its own hour, so no
    arrivals are lost that way.

    Tables that grow with the network and the days are too large to send to all
    tasks, so joining them shuffles the flights. They come first, while a flight
    has few columns; what follows from a flight itself is added after them.
    """
    flight_cols = current.columns
    hour = [C.DEP, "dep_hour", "dep_date"]
    at_departure = departure_series_features(sides.departures).join(sides.due, hour, "left")
    at_departure = at_departure.withColumn(
        "arrivals_same_hour", F.coalesce("arrivals_same_hour", F.lit(0)).cast("int")
    )
    on_route = route_rates(sides.routes).drop("flights", "difficult", "cancellations")

    keys = {"dep_date": date_of(C.DEP_TS), "dep_hour": hour_of(C.DEP_TS), "arr_hour": hour_of(C.ARR_TS)}
    df = current.withColumns(keys).join(on_route, [C.DEP, C.ARR, "dep_date"], "left")
    df = df.join(arrival_rates(sides.arrivals), [C.ARR, "arr_hour", "dep_date"], "left")
    df = df.join(at_departure, hour, "left").drop(*keys)
    df = with_label(_with_base(df, sides.booking_totals, sides.bag_totals, sides.peaks, sides.turns))
    df = with_countries(df, airports)
    df = with_hub_flags(df, sides.hubs)
    df = with_type_rate(df, sides.type_rates)
    return df.select(*flight_cols, *BASE_ADDED, *FEATURE_ADDED)
