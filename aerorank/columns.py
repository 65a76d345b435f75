"""Canonical column names shared by every layer."""

COMPANY = "company_id"
FLIGHT_NUMBER = "flight_number"
DEP = "scheduled_departure_airport_code"
ARR = "scheduled_arrival_airport_code"
DEP_TS = "scheduled_departure_datetime_local"
ARR_TS = "scheduled_arrival_datetime_local"
DEP_DATE_LOCAL = "scheduled_departure_date_local"
LOADED_AT = "loaded_at"

# A flight key flown on many dates, and a single dated departure.
KEY4 = [COMPANY, FLIGHT_NUMBER, DEP, ARR]
KEY5 = KEY4 + [DEP_TS]

# Raw extracts name the airports as stations.
DEP_STATION = "scheduled_departure_station_code"
ARR_STATION = "scheduled_arrival_station_code"

# Columns of the current-flights table, in order.
FLIGHT_COLUMNS = [
    COMPANY,
    FLIGHT_NUMBER,
    DEP,
    ARR,
    DEP_TS,
    ARR_TS,
    DEP_DATE_LOCAL,
    "actual_departure_datetime_local",
    "actual_arrival_datetime_local",
    "total_seats",
    "aircraft_type",
    "scheduled_ground_time_minutes",
    "actual_ground_time_minutes",
    "minimum_turn_minutes",
    "actual_taxi_out_minutes",
    "cancellation_flag",
    "diversion_flag",
    LOADED_AT,
]

# Candidate drivers of destination difficulty, in report order.
DRIVERS = [
    "turn_slack",
    "dep_delay_rate_roll28",
    "arr_delay_rate_roll28",
    "route_delay_rate_roll28",
    "route_cxl_rate_roll28",
    "taxi_out_delta",
    "arrivals_same_hour",
    "ssr_rate",
    "transfer_checked_ratio",
    "special_bag_ratio",
    "is_peak_season",
    "red_eye",
    "bank_window",
    "dep_hub_flag",
    "arr_hub_flag",
    "type_diff_rate",
    "total_seats",
]
