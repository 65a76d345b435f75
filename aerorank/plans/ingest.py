"""Conform raw extracts into clean tables.

* flights: normalise keys, rename stations to airports, quarantine rows
  without a complete KEY5, drop exact repeats;
* current flights: one row per KEY5, its latest delivery;
* bookings: normalise keys, read text flags as 0/1, drop exact repeats;
* bags: normalise keys and bag types, collapse duplicate scans;
* airports: one row per code, chosen deterministically.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerorank import columns as C
from aerorank.functions.text import canonical_bag_type, clean_code, clean_text, flag_from_text, strip_space
from aerorank.operators.keys import greatest_per_key, least_per_key_nulls_last

_RENAMES = {
    C.DEP_STATION: C.DEP,
    C.ARR_STATION: C.ARR,
    "fleet_type": "aircraft_type",
}


def normalize_keys(df: DataFrame) -> DataFrame:
    """Normalise key text and rename station columns, keeping column order.

    Carrier and flight number lose surrounding white space; station codes are
    also upper-cased; empty text becomes NULL. Other values are unchanged.
    """
    out = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if name in (C.COMPANY, C.FLIGHT_NUMBER):
            c = clean_text(c)
        elif name in (C.DEP_STATION, C.ARR_STATION, C.DEP, C.ARR):
            c = clean_code(c)
        elif dtype == "string":
            c = F.when(c != F.lit(""), c)
        out.append(c.alias(_RENAMES.get(name, name)))
    return df.select(*out)


def _incomplete_reason(key: list[str]):
    missing = [F.when(F.col(k).isNull(), F.lit(k)) for k in key]
    return F.concat(F.lit("missing "), F.concat_ws(", ", *missing))


def split_incomplete(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with a complete KEY5, and the others with the ``reason`` they are kept apart."""
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in C.KEY5])
    return rows.where(complete), rows.where(~complete).withColumn("reason", _incomplete_reason(C.KEY5))


def conform_flight_legs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw flight records into conformed rows and quarantined rows.

    Returns ``(flights, quarantine)``. ``flights`` has one row per distinct
    normalised row with a complete KEY5, in the canonical column order;
    ``quarantine`` keeps every row with an incomplete KEY5 plus ``reason``.
    """
    flights, quarantine = split_incomplete(normalize_keys(raw).select(*C.FLIGHT_COLUMNS))
    return flights.distinct(), quarantine


def current_flights(flights: DataFrame) -> DataFrame:
    """The latest delivery of each flight (KEY5).

    The greatest ``loaded_at`` wins; ties go to the row whose remaining
    columns, in table order with NULL lowest, are greatest. The result is a
    maximum, so it does not depend on batch order and re-applying a batch
    changes nothing.
    """
    return greatest_per_key(flights, C.KEY5, [C.LOADED_AT])


def conform_pnr_legs(raw: DataFrame) -> DataFrame:
    """Bookings with normalised keys and 0/1 child and stroller flags, exact repeats dropped."""
    df = normalize_keys(raw)
    df = df.withColumn("is_child", flag_from_text("is_child")).withColumn(
        "is_stroller_user", flag_from_text("is_stroller_user")
    )
    return df.distinct()


def conform_bag_tags(raw: DataFrame) -> DataFrame:
    """One row per bag tag; repeated scans collapse to the greatest row."""
    df = normalize_keys(raw).withColumn("bag_type", canonical_bag_type("bag_type"))
    return greatest_per_key(df, ["bag_tag_unique_number"])


def conform_airports(raw: DataFrame) -> DataFrame:
    """One row per airport code: smallest country, then smallest name, NULLs last.

    ``NA`` is a real country code and is kept as text.
    """
    df = raw.select(
        F.upper(strip_space("airport_iata_code")).alias("airport_iata_code"),
        "iso_country_code",
        "airport_name",
    )
    return least_per_key_nulls_last(df, ["airport_iata_code"], ["iso_country_code", "airport_name"])


def flight_key_columns(df: DataFrame) -> DataFrame:
    """KEY4 from a booking or bag extract, normalised as for flights."""
    return df.select(
        clean_text(C.COMPANY).alias(C.COMPANY),
        clean_text(C.FLIGHT_NUMBER).alias(C.FLIGHT_NUMBER),
        clean_code(C.DEP_STATION).alias(C.DEP),
        clean_code(C.ARR_STATION).alias(C.ARR),
    )


def key_match_audit(current: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Rows of each booking/bag extract whose dated flight key finds a current flight.

    A raw key can only equal a (normalised) flight key if normalising leaves
    it unchanged, so one join on the normalised key answers both questions:
    ``matched_raw`` counts matches whose stored key is already normal. Rows
    are first reduced to distinct stored keys with counts.
    """
    raw_key = [C.COMPANY, C.FLIGHT_NUMBER, C.DEP_STATION, C.ARR_STATION, C.DEP_DATE_LOCAL]
    keyed = []
    for name, df in sources.items():
        keyed.append(
            df.groupBy(*raw_key).agg(F.count(F.lit(1)).alias("_rows")).withColumn("source_table", F.lit(name))
        )
    stored = reduce(lambda a, b: a.unionByName(b), keyed)
    normal = stored.select(
        "source_table",
        "_rows",
        clean_text(C.COMPANY).alias("_c"),
        clean_text(C.FLIGHT_NUMBER).alias("_f"),
        clean_code(C.DEP_STATION).alias("_d"),
        clean_code(C.ARR_STATION).alias("_a"),
        F.col(C.DEP_DATE_LOCAL).alias("_dt"),
        (
            F.col(C.COMPANY).eqNullSafe(clean_text(C.COMPANY))
            & F.col(C.FLIGHT_NUMBER).eqNullSafe(clean_text(C.FLIGHT_NUMBER))
            & F.col(C.DEP_STATION).eqNullSafe(clean_code(C.DEP_STATION))
            & F.col(C.ARR_STATION).eqNullSafe(clean_code(C.ARR_STATION))
        ).alias("_as_stored"),
    )
    flights = current.select(
        F.col(C.COMPANY).alias("_c"),
        F.col(C.FLIGHT_NUMBER).alias("_f"),
        F.col(C.DEP).alias("_d"),
        F.col(C.ARR).alias("_a"),
        F.to_date(C.DEP_TS).alias("_dt"),
    ).distinct().withColumn("_hit", F.lit(True))
    joined = normal.join(flights, ["_c", "_f", "_d", "_a", "_dt"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    # A source without rows still has its line.
    names = current.sparkSession.createDataFrame([(name,) for name in sources], "source_table string")
    counts = names.join(joined, "source_table", "left").groupBy("source_table").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(hit & F.col("_as_stored"), F.col("_rows"))), F.lit(0)).cast("bigint").alias(
            "matched_raw"
        ),
        F.coalesce(F.sum(F.when(hit, F.col("_rows"))), F.lit(0)).cast("bigint").alias("matched_normalized"),
    )
    return counts.select(
        "source_table",
        "rows",
        "matched_raw",
        "matched_normalized",
        (F.col("rows") - F.col("matched_normalized")).alias("unmatched"),
    )
