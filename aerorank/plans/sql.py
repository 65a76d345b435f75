"""Reference SQL for the reports, for checking the Spark plans against a second engine.

Each constant is a self-contained query in a portable SQL dialect (run with
DuckDB in the tests) over the raw extracts registered as views under their
own names: ``flight_legs``, ``pnr_legs``, ``bag_tags``, ``airport_ref`` and
``leg_scores``. They restate each report's definition directly (row
numbers, window frames, exact quantiles) rather than the distributed plan,
so agreement between the two is a meaningful check.
"""

from __future__ import annotations

_KEY4 = "company_id, flight_number, scheduled_departure_airport_code, scheduled_arrival_airport_code"
_KEY5 = _KEY4 + ", scheduled_departure_datetime_local"


def _strip(c: str) -> str:
    return f"NULLIF(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


def _code(c: str) -> str:
    return f"upper({_strip(c)})"


# Normalised flight records with canonical names.
_NORM = f"""norm AS (
  SELECT
    {_strip('company_id')} AS company_id,
    {_strip('flight_number')} AS flight_number,
    {_code('scheduled_departure_station_code')} AS scheduled_departure_airport_code,
    {_code('scheduled_arrival_station_code')} AS scheduled_arrival_airport_code,
    scheduled_departure_datetime_local,
    scheduled_arrival_datetime_local,
    scheduled_departure_date_local,
    actual_departure_datetime_local,
    actual_arrival_datetime_local,
    total_seats,
    NULLIF(fleet_type, '') AS aircraft_type,
    scheduled_ground_time_minutes,
    actual_ground_time_minutes,
    minimum_turn_minutes,
    actual_taxi_out_minutes,
    cancellation_flag,
    diversion_flag,
    loaded_at
  FROM flight_legs
)"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in _KEY5.split(", "))

_TIE_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in [
        "loaded_at",
        "scheduled_arrival_datetime_local",
        "scheduled_departure_date_local",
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
    ]
)

# Current flights: the latest delivery per KEY5.
_F = f"""{_NORM},
f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY5} ORDER BY {_TIE_ORDER}) AS rn
    FROM norm WHERE {_COMPLETE}
  ) WHERE rn = 1
)"""

# Current flights with delays and the label.
_L = f"""{_F},
d AS (
  SELECT *,
    date_diff('microsecond', scheduled_departure_datetime_local, actual_departure_datetime_local) / 60000000.0
      AS actual_departure_delay_minutes,
    date_diff('microsecond', scheduled_arrival_datetime_local, actual_arrival_datetime_local) / 60000000.0
      AS actual_arrival_delay_minutes
  FROM f
),
l AS (
  SELECT *,
    CASE WHEN coalesce(actual_departure_delay_minutes >= 45, false)
           OR coalesce(cancellation_flag = 1, false)
           OR coalesce(diversion_flag = 1, false) THEN 1 ELSE 0 END AS difficult
  FROM d
)"""

INGEST_FLIGHT_LEGS = f"""WITH {_NORM}
SELECT DISTINCT * FROM norm WHERE {_COMPLETE}"""

UPSERT_FLIGHT_LEGS = f"""WITH {_F}
SELECT * FROM f"""

DELAY_MINUTES = f"""WITH {_L}
SELECT {_KEY5}, actual_departure_delay_minutes, actual_arrival_delay_minutes FROM l"""

DIFFICULTY_LABEL = f"""WITH {_L}
SELECT {_KEY5}, actual_departure_delay_minutes, difficult FROM l"""

CALENDAR_FEATURES = f"""WITH {_F}
SELECT {_KEY5},
  CAST(hour(scheduled_departure_datetime_local) AS INTEGER) AS dep_hour,
  CAST(isodow(scheduled_departure_datetime_local) - 1 AS INTEGER) AS dep_dow,
  CAST(month(scheduled_departure_datetime_local) AS INTEGER) AS dep_month,
  CAST(hour(scheduled_arrival_datetime_local) AS INTEGER) AS arr_hour,
  CAST(isodow(scheduled_arrival_datetime_local) - 1 AS INTEGER) AS arr_dow,
  CAST(month(scheduled_arrival_datetime_local) AS INTEGER) AS arr_month,
  CASE WHEN hour(scheduled_departure_datetime_local) >= 22 OR hour(scheduled_departure_datetime_local) <= 5
       THEN 1 ELSE 0 END AS red_eye,
  CASE WHEN hour(scheduled_departure_datetime_local) BETWEEN 6 AND 9 THEN 1
       WHEN hour(scheduled_departure_datetime_local) BETWEEN 17 AND 21 THEN 2 ELSE 0 END AS bank_window,
  scheduled_departure_airport_code || '→' || scheduled_arrival_airport_code AS route_ab
FROM f"""

_TURNS = """turns AS (
  SELECT aircraft_type, scheduled_departure_airport_code, CAST(hour(scheduled_departure_datetime_local) AS INTEGER) AS dep_hour,
    count(*) AS flights, quantile_cont(actual_ground_time_minutes, 0.5) AS std_turn_minutes
  FROM f GROUP BY ALL
)"""

TYPICAL_TURN = f"""WITH {_F}, {_TURNS}
SELECT * FROM turns"""

TURN_SLACK = f"""WITH {_F}, {_TURNS}
SELECT f.company_id, f.flight_number, f.scheduled_departure_airport_code, f.scheduled_arrival_airport_code,
  f.scheduled_departure_datetime_local,
  f.scheduled_ground_time_minutes AS planned_turn_minutes,
  t.std_turn_minutes,
  f.scheduled_ground_time_minutes - t.std_turn_minutes AS turn_slack
FROM f LEFT JOIN turns t
  ON f.aircraft_type IS NOT DISTINCT FROM t.aircraft_type
 AND f.scheduled_departure_airport_code = t.scheduled_departure_airport_code
 AND hour(f.scheduled_departure_datetime_local) = t.dep_hour"""

_AIRPORTS = """ap AS (
  SELECT airport_iata_code, iso_country_code, airport_name FROM (
    SELECT upper(regexp_replace(airport_iata_code, '^\\s+|\\s+$', '', 'g')) AS airport_iata_code,
      iso_country_code, airport_name,
      row_number() OVER (PARTITION BY upper(regexp_replace(airport_iata_code, '^\\s+|\\s+$', '', 'g'))
                         ORDER BY iso_country_code ASC NULLS LAST, airport_name ASC NULLS LAST) AS rn
    FROM airport_ref
  ) WHERE rn = 1
)"""

INGEST_AIRPORT_REF = f"""WITH {_AIRPORTS}
SELECT * FROM ap"""

INTL_FLAG = f"""WITH {_F}, {_AIRPORTS}
SELECT f.company_id, f.flight_number, f.scheduled_departure_airport_code, f.scheduled_arrival_airport_code,
  f.scheduled_departure_datetime_local,
  a1.iso_country_code AS dep_iso_country_code,
  a2.iso_country_code AS arr_iso_country_code,
  CASE WHEN a1.iso_country_code = a2.iso_country_code THEN 0 ELSE 1 END AS intl_flag
FROM f
LEFT JOIN ap a1 ON f.scheduled_departure_airport_code = a1.airport_iata_code
LEFT JOIN ap a2 ON f.scheduled_arrival_airport_code = a2.airport_iata_code"""

_FLAG_WORDS = "('y', 'yes', '1', 'true')"


def _text_flag(c: str) -> str:
    t = f"lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
    return f"CAST(CASE WHEN {t} IN {_FLAG_WORDS} THEN 1 WHEN {t} IN ('n', 'no', '0', 'false') THEN 0 END AS INTEGER)"


INGEST_PNR_LEGS = f"""SELECT DISTINCT
  record_locator, pnr_creation_date,
  {_strip('company_id')} AS company_id,
  {_strip('flight_number')} AS flight_number,
  scheduled_departure_date_local,
  {_code('scheduled_departure_station_code')} AS scheduled_departure_airport_code,
  {_code('scheduled_arrival_station_code')} AS scheduled_arrival_airport_code,
  total_pax,
  {_text_flag('is_child')} AS is_child,
  basic_economy_ind,
  {_text_flag('is_stroller_user')} AS is_stroller_user,
  lap_child_count, ssr_wheelchair, umnr_flag
FROM pnr_legs"""

_BAG_TYPE = """CASE lower(regexp_replace(regexp_replace(bag_type, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
    WHEN 'origin' THEN 'Origin' WHEN 'transfer' THEN 'Transfer' WHEN 'hot transfer' THEN 'Hot Transfer' END"""

INGEST_BAG_TAGS = f"""WITH b AS (
  SELECT bag_tag_unique_number,
    {_strip('company_id')} AS company_id,
    {_strip('flight_number')} AS flight_number,
    scheduled_departure_date_local,
    {_code('scheduled_departure_station_code')} AS scheduled_departure_airport_code,
    {_code('scheduled_arrival_station_code')} AS scheduled_arrival_airport_code,
    bag_tag_issue_date,
    {_BAG_TYPE} AS bag_type,
    bag_count, special_bag_flag, transfer_bag_count, checked_bag_count
  FROM bag_tags
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY bag_tag_unique_number ORDER BY
    company_id DESC NULLS LAST, flight_number DESC NULLS LAST, scheduled_departure_date_local DESC NULLS LAST,
    scheduled_departure_airport_code DESC NULLS LAST, scheduled_arrival_airport_code DESC NULLS LAST,
    bag_tag_issue_date DESC NULLS LAST, bag_type DESC NULLS LAST, bag_count DESC NULLS LAST,
    special_bag_flag DESC NULLS LAST, transfer_bag_count DESC NULLS LAST, checked_bag_count DESC NULLS LAST) AS rn
  FROM b
) WHERE rn = 1"""


def _booking_rollup(dated: bool) -> str:
    date = ", scheduled_departure_date_local" if dated else ""
    return f"""SELECT {_strip('company_id')} AS company_id, {_strip('flight_number')} AS flight_number,
  {_code('scheduled_departure_station_code')} AS scheduled_departure_airport_code,
  {_code('scheduled_arrival_station_code')} AS scheduled_arrival_airport_code{date},
  count(*) AS pnr_rows,
  CAST(coalesce(sum(total_pax), 0) AS BIGINT) AS pax_proxy,
  CAST(sum(CASE WHEN lower(regexp_replace(is_child, '^\\s+|\\s+$', '', 'g')) IN {_FLAG_WORDS} THEN 1 ELSE 0 END) AS BIGINT) AS children,
  CAST(coalesce(sum(lap_child_count), 0) AS BIGINT) AS infants,
  CAST(coalesce(sum(ssr_wheelchair), 0) AS BIGINT) AS ssr_wch,
  CAST(coalesce(sum(umnr_flag), 0) AS BIGINT) AS umnr,
  coalesce(CAST(coalesce(sum(ssr_wheelchair), 0) AS DOUBLE) / nullif(count(*), 0), 0) AS ssr_rate
FROM pnr_legs GROUP BY ALL"""


BOOKING_ROLLUP = _booking_rollup(False)
BOOKING_ROLLUP_DATED = _booking_rollup(True)

BAG_ROLLUP = f"""WITH s AS (
  SELECT {_strip('company_id')} AS company_id, {_strip('flight_number')} AS flight_number,
    {_code('scheduled_departure_station_code')} AS scheduled_departure_airport_code,
    {_code('scheduled_arrival_station_code')} AS scheduled_arrival_airport_code,
    CAST(coalesce(sum(bag_count), 0) AS BIGINT) AS total_bags,
    CAST(coalesce(sum(special_bag_flag), 0) AS BIGINT) AS special_bags,
    CAST(coalesce(sum(transfer_bag_count), 0) AS BIGINT) AS transfer_bags,
    CAST(coalesce(sum(checked_bag_count), 0) AS BIGINT) AS checked_bags
  FROM bag_tags GROUP BY ALL
)
SELECT {_KEY4}, total_bags, special_bags,
  coalesce(CAST(special_bags AS DOUBLE) / nullif(total_bags, 0), 0) AS special_bag_ratio,
  transfer_bags, checked_bags,
  coalesce(CAST(transfer_bags AS DOUBLE) / nullif(checked_bags, 0), 0) AS transfer_checked_ratio
FROM s"""

JOIN_FLIGHT_ROLLUPS = f"""WITH {_F}, br AS ({BOOKING_ROLLUP}), bg AS ({BAG_ROLLUP})
SELECT f.company_id, f.flight_number, f.scheduled_departure_airport_code, f.scheduled_arrival_airport_code,
  f.scheduled_departure_datetime_local,
  br.pnr_rows, br.pax_proxy, br.children, br.infants, br.ssr_wch, br.umnr, br.ssr_rate,
  bg.total_bags, bg.special_bags, bg.special_bag_ratio, bg.transfer_bags, bg.checked_bags, bg.transfer_checked_ratio
FROM f
LEFT JOIN br USING ({_KEY4})
LEFT JOIN bg USING ({_KEY4})"""

PEAK_SEASON = f"""WITH {_F}, m AS (
  SELECT CAST(month(scheduled_departure_datetime_local) AS INTEGER) AS dep_month, count(*) AS flights FROM f GROUP BY 1
)
SELECT dep_month, flights,
  CASE WHEN row_number() OVER (ORDER BY flights DESC, dep_month ASC) <= 4 THEN 1 ELSE 0 END AS is_peak_season
FROM m"""

HUB_FLAGS = f"""WITH {_F}, c AS (
  SELECT scheduled_departure_airport_code, count(*) AS departures FROM f GROUP BY 1
), q AS (SELECT quantile_cont(CAST(departures AS DOUBLE), 0.95) AS hub_cutoff FROM c)
SELECT c.scheduled_departure_airport_code, c.departures, q.hub_cutoff,
  CASE WHEN c.departures >= q.hub_cutoff THEN 1 ELSE 0 END AS is_hub
FROM c, q"""

TYPE_DIFFICULTY_RATE = f"""WITH {_L}
SELECT aircraft_type, CAST(month(scheduled_departure_datetime_local) AS INTEGER) AS dep_month,
  count(*) AS flights, avg(difficult) AS type_diff_rate
FROM l WHERE aircraft_type IS NOT NULL GROUP BY 1, 2"""

_SERIES = """series AS (
  SELECT scheduled_departure_airport_code, CAST(hour(scheduled_departure_datetime_local) AS INTEGER) AS dep_hour,
    CAST(scheduled_departure_datetime_local AS DATE) AS dep_date,
    count(*) AS flights, CAST(sum(difficult) AS BIGINT) AS difficult, avg(actual_taxi_out_minutes) AS taxi_out_avg
  FROM l GROUP BY 1, 2, 3
)"""

DAILY_SERIES = f"""WITH {_L}, {_SERIES}
SELECT * FROM series"""


def _roll(num: str, den: str, part: str, rows: int = 28, min_rows: int = 7) -> str:
    w = f"(PARTITION BY {part} ORDER BY dep_date ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW)"
    return (
        f"CASE WHEN count(*) OVER {w} >= {min_rows} "
        f"THEN CAST(sum({num}) OVER {w} AS DOUBLE) / sum({den}) OVER {w} END"
    )


DEP_DELAY_RATE_ROLL28 = f"""WITH {_L}, {_SERIES}
SELECT scheduled_departure_airport_code, dep_hour, dep_date,
  {_roll('difficult', 'flights', 'scheduled_departure_airport_code, dep_hour')} AS dep_delay_rate_roll28
FROM series"""

ARR_DELAY_RATE_ROLL28 = f"""WITH {_L}, s AS (
  SELECT scheduled_arrival_airport_code, CAST(hour(scheduled_arrival_datetime_local) AS INTEGER) AS arr_hour,
    CAST(scheduled_departure_datetime_local AS DATE) AS dep_date, count(*) AS flights, sum(difficult) AS difficult
  FROM l WHERE scheduled_arrival_datetime_local IS NOT NULL GROUP BY 1, 2, 3
)
SELECT scheduled_arrival_airport_code, arr_hour, dep_date,
  {_roll('difficult', 'flights', 'scheduled_arrival_airport_code, arr_hour')} AS arr_delay_rate_roll28
FROM s"""

ROUTE_RATES_ROLL28 = f"""WITH {_L}, s AS (
  SELECT scheduled_departure_airport_code, scheduled_arrival_airport_code,
    CAST(scheduled_departure_datetime_local AS DATE) AS dep_date, count(*) AS flights,
    CAST(sum(difficult) AS BIGINT) AS difficult, CAST(sum(coalesce(cancellation_flag, 0)) AS BIGINT) AS cancellations
  FROM l GROUP BY 1, 2, 3
)
SELECT *,
  {_roll('difficult', 'flights', 'scheduled_departure_airport_code, scheduled_arrival_airport_code')} AS route_delay_rate_roll28,
  {_roll('cancellations', 'flights', 'scheduled_departure_airport_code, scheduled_arrival_airport_code')} AS route_cxl_rate_roll28
FROM s"""

_TAXI = """tx AS (
  SELECT scheduled_departure_airport_code, dep_hour, dep_date,
    CASE WHEN count(taxi_out_avg) OVER w7 >= 3 THEN avg(taxi_out_avg) OVER w7 END AS taxi_out_roll7,
    CASE WHEN count(taxi_out_avg) OVER w90 >= 30 THEN quantile_cont(taxi_out_avg, 0.5) OVER w90 END AS taxi_out_long
  FROM series
  WINDOW w7 AS (PARTITION BY scheduled_departure_airport_code, dep_hour ORDER BY dep_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w90 AS (PARTITION BY scheduled_departure_airport_code, dep_hour ORDER BY dep_date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
)"""

TAXI_OUT_DELTA = f"""WITH {_L}, {_SERIES}, {_TAXI}
SELECT *, taxi_out_roll7 - taxi_out_long AS taxi_out_delta FROM tx"""

ARRIVALS_SAME_HOUR = f"""WITH {_F}, a AS (
  SELECT scheduled_arrival_airport_code AS code, CAST(scheduled_arrival_datetime_local AS DATE) AS d,
    hour(scheduled_arrival_datetime_local) AS h, count(*) AS n
  FROM f WHERE scheduled_arrival_datetime_local IS NOT NULL GROUP BY 1, 2, 3
)
SELECT f.company_id, f.flight_number, f.scheduled_departure_airport_code, f.scheduled_arrival_airport_code,
  f.scheduled_departure_datetime_local, CAST(coalesce(a.n, 0) AS INTEGER) AS arrivals_same_hour
FROM f LEFT JOIN a ON f.scheduled_departure_airport_code = a.code
  AND CAST(f.scheduled_departure_datetime_local AS DATE) = a.d AND hour(f.scheduled_departure_datetime_local) = a.h"""

CHRONOLOGICAL_INDEX = f"""WITH {_F}
SELECT {_KEY5}, row_number() OVER (ORDER BY scheduled_departure_datetime_local, {_KEY4}) AS flight_index
FROM f"""

KEY_MATCH_AUDIT = f"""WITH {_F},
fk AS (SELECT DISTINCT {_KEY4}, CAST(scheduled_departure_datetime_local AS DATE) AS d FROM f),
src AS (
  SELECT 'pnr_legs' AS source_table, company_id AS c0, flight_number AS f0,
    scheduled_departure_station_code AS d0, scheduled_arrival_station_code AS a0, scheduled_departure_date_local AS dt
  FROM pnr_legs
  UNION ALL
  SELECT 'bag_tags', company_id, flight_number, scheduled_departure_station_code, scheduled_arrival_station_code,
    scheduled_departure_date_local
  FROM bag_tags
),
m AS (
  SELECT source_table,
    EXISTS (SELECT 1 FROM fk WHERE fk.company_id = c0 AND fk.flight_number = f0
            AND fk.scheduled_departure_airport_code = d0 AND fk.scheduled_arrival_airport_code = a0 AND fk.d = dt) AS raw_hit,
    EXISTS (SELECT 1 FROM fk WHERE fk.company_id = {_strip('c0')} AND fk.flight_number = {_strip('f0')}
            AND fk.scheduled_departure_airport_code = {_code('d0')}
            AND fk.scheduled_arrival_airport_code = {_code('a0')} AND fk.d = dt) AS norm_hit
  FROM src
)
SELECT source_table, count(*) AS rows,
  CAST(sum(CASE WHEN raw_hit THEN 1 ELSE 0 END) AS BIGINT) AS matched_raw,
  CAST(sum(CASE WHEN norm_hit THEN 1 ELSE 0 END) AS BIGINT) AS matched_normalized,
  count(*) - CAST(sum(CASE WHEN norm_hit THEN 1 ELSE 0 END) AS BIGINT) AS unmatched
FROM m GROUP BY 1"""

# ---------------------------------------------------------------------------
# Stored-score reports
# ---------------------------------------------------------------------------

_BUCKET = """CASE WHEN fds > -1 AND fds <= 33.33 THEN 'Low'
     WHEN fds > 33.33 AND fds <= 66.66 THEN 'Medium'
     WHEN fds > 66.66 AND fds <= 100 THEN 'High' END"""

SCORE_BUCKET = f"""SELECT {_KEY5}, fds, {_BUCKET} AS fds_bucket FROM leg_scores"""

_LABELLED_SCORES = """ls AS (
  SELECT *, CASE WHEN lower(fds_bucket) IN ('high', 'difficult') THEN 1 ELSE 0 END AS difficult FROM leg_scores
)"""

LABEL_FROM_SCORES = f"""WITH {_LABELLED_SCORES}
SELECT {_KEY5}, fds_bucket, difficult FROM ls"""

_RANKED = f"""ranked AS (
  SELECT CAST(scheduled_departure_datetime_local AS DATE) AS dep_date,
    CAST(row_number() OVER (PARTITION BY CAST(scheduled_departure_datetime_local AS DATE)
      ORDER BY fds DESC, scheduled_departure_datetime_local, {_KEY4}) AS INTEGER) AS rank_in_day,
    {_KEY4}, fds, fds_bucket
  FROM leg_scores
)"""

DAILY_RANK_JOB = f"""WITH {_RANKED}
SELECT * FROM ranked"""

DAILY_TOP10 = f"""WITH {_RANKED}
SELECT * FROM ranked WHERE rank_in_day <= 10"""

DAILY_BUCKET_COUNTS = f"""WITH b AS (
  SELECT CAST(scheduled_departure_datetime_local AS DATE) AS dep_date, {_BUCKET} AS bucket FROM leg_scores
)
SELECT dep_date,
  count(*) FILTER (WHERE bucket = 'High') AS "High",
  count(*) FILTER (WHERE bucket = 'Low') AS "Low",
  count(*) FILTER (WHERE bucket = 'Medium') AS "Medium"
FROM b GROUP BY 1"""

BUCKET_TOTALS = f"""WITH o(bucket_order, fds_bucket) AS (VALUES (1, 'Low'), (2, 'Medium'), (3, 'High')),
b AS (SELECT {_BUCKET} AS fds_bucket FROM leg_scores)
SELECT CAST(o.bucket_order AS INTEGER) AS bucket_order, o.fds_bucket,
  (SELECT count(*) FROM b WHERE b.fds_bucket = o.fds_bucket) AS flights
FROM o"""


def _histogram(source: str, x: str, n: int) -> str:
    return f"""WITH v AS (SELECT CAST({x} AS DOUBLE) AS x FROM {source} WHERE {x} IS NOT NULL),
mm AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v HAVING count(*) > 0),
bd AS (
  SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM mm
),
g AS (SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / {n}.0) AS bin_lower,
        lo + b * ((hi - lo) / {n}.0) AS bin_upper FROM bd, range(1, {n + 1}) t(b))
SELECT g.bin, g.bin_lower, g.bin_upper,
  (SELECT count(*) FROM v WHERE v.x >= g.bin_lower AND (v.x < g.bin_upper OR (g.bin = {n} AND v.x <= g.bin_upper))) AS flights
FROM g"""


SCORE_HISTOGRAM = _histogram("leg_scores", "fds", 30)

DESTINATION_MONTHLY = f"""WITH {_LABELLED_SCORES}
SELECT scheduled_arrival_airport_code AS arr_ap, strftime(scheduled_departure_datetime_local, '%Y-%m') AS dep_month,
  count(*) AS flights, avg(difficult) AS pct_difficult, avg(fds) AS mean_fds
FROM ls GROUP BY 1, 2"""

_CONSISTENCY = f"""mo AS ({DESTINATION_MONTHLY}),
cs0 AS (
  SELECT arr_ap, CAST(sum(flights) AS BIGINT) AS flights, avg(mean_fds) AS mean_fds, avg(pct_difficult) AS pct_difficult,
    count(*) AS mo_count,
    CASE WHEN count(*) > 1 THEN stddev_pop(mean_fds) / (avg(mean_fds) + 1e-6) END AS fds_cv,
    CASE WHEN count(*) > 1 THEN stddev_pop(pct_difficult) / (avg(pct_difficult) + 1e-6) END AS diff_cv
  FROM mo GROUP BY 1
),
cs AS (
  SELECT *, coalesce(pct_difficult * (1 - coalesce(least(greatest(diff_cv, 0), 1), 0)), 0) AS consistency_score FROM cs0
)"""

DESTINATION_INSIGHTS_JOB = f"""WITH {_CONSISTENCY}
SELECT * FROM cs"""

_TOP = """top AS (
  SELECT CAST(row_number() OVER (ORDER BY round(consistency_score, 9) DESC, round(pct_difficult, 9) DESC,
      flights DESC, arr_ap ASC) AS INTEGER) AS dest_rank,
    arr_ap, consistency_score, pct_difficult, flights
  FROM cs
  QUALIFY dest_rank <= 20
)"""

TOP_DESTINATIONS = f"""WITH {_CONSISTENCY}, {_TOP}
SELECT * FROM top"""

# ---------------------------------------------------------------------------
# Feature table and the reports over it
# ---------------------------------------------------------------------------

_FLIGHT_COLS = [
    "company_id", "flight_number", "scheduled_departure_airport_code", "scheduled_arrival_airport_code",
    "scheduled_departure_datetime_local", "scheduled_arrival_datetime_local", "scheduled_departure_date_local",
    "actual_departure_datetime_local", "actual_arrival_datetime_local", "total_seats", "aircraft_type",
    "scheduled_ground_time_minutes", "actual_ground_time_minutes", "minimum_turn_minutes",
    "actual_taxi_out_minutes", "cancellation_flag", "diversion_flag", "loaded_at",
]

_FT = f"""{_L}, {_TURNS}, {_AIRPORTS}, {_SERIES}, {_TAXI},
br AS ({BOOKING_ROLLUP}),
bg AS ({BAG_ROLLUP}),
pk AS (
  SELECT dep_month, CASE WHEN row_number() OVER (ORDER BY flights DESC, dep_month) <= 4 THEN 1 ELSE 0 END AS is_peak_season
  FROM (SELECT month(scheduled_departure_datetime_local) AS dep_month, count(*) AS flights FROM f GROUP BY 1)
),
hc AS (SELECT scheduled_departure_airport_code AS code, count(*) AS departures FROM f GROUP BY 1),
hubs AS (SELECT code FROM hc WHERE departures >= (SELECT quantile_cont(CAST(departures AS DOUBLE), 0.95) FROM hc)),
tr AS (
  SELECT aircraft_type, month(scheduled_departure_datetime_local) AS m, avg(difficult) AS type_diff_rate
  FROM l WHERE aircraft_type IS NOT NULL GROUP BY 1, 2
),
dr AS (
  SELECT series.scheduled_departure_airport_code, series.dep_hour, series.dep_date,
    {_roll('difficult', 'flights', 'scheduled_departure_airport_code, dep_hour')} AS dep_delay_rate_roll28
  FROM series
),
arr_s AS (
  SELECT scheduled_arrival_airport_code, CAST(hour(scheduled_arrival_datetime_local) AS INTEGER) AS arr_hour,
    CAST(scheduled_departure_datetime_local AS DATE) AS dep_date, count(*) AS flights, sum(difficult) AS difficult
  FROM l WHERE scheduled_arrival_datetime_local IS NOT NULL GROUP BY 1, 2, 3
),
arr_r AS (
  SELECT scheduled_arrival_airport_code, arr_hour, dep_date,
    {_roll('difficult', 'flights', 'scheduled_arrival_airport_code, arr_hour')} AS arr_delay_rate_roll28
  FROM arr_s
),
rt_s AS (
  SELECT scheduled_departure_airport_code, scheduled_arrival_airport_code,
    CAST(scheduled_departure_datetime_local AS DATE) AS dep_date, count(*) AS flights,
    sum(difficult) AS difficult, sum(coalesce(cancellation_flag, 0)) AS cancellations
  FROM l GROUP BY 1, 2, 3
),
rt_r AS (
  SELECT scheduled_departure_airport_code, scheduled_arrival_airport_code, dep_date,
    {_roll('difficult', 'flights', 'scheduled_departure_airport_code, scheduled_arrival_airport_code')} AS route_delay_rate_roll28,
    {_roll('cancellations', 'flights', 'scheduled_departure_airport_code, scheduled_arrival_airport_code')} AS route_cxl_rate_roll28
  FROM rt_s
),
arrv AS (
  SELECT scheduled_arrival_airport_code AS code, CAST(scheduled_arrival_datetime_local AS DATE) AS d,
    hour(scheduled_arrival_datetime_local) AS h, count(*) AS n
  FROM f WHERE scheduled_arrival_datetime_local IS NOT NULL GROUP BY 1, 2, 3
),
ft AS (
  SELECT {", ".join("l." + c for c in _FLIGHT_COLS)},
    br.pnr_rows, br.pax_proxy, br.children, br.infants, br.ssr_wch, br.umnr, br.ssr_rate,
    bg.total_bags, bg.special_bags, bg.special_bag_ratio, bg.transfer_bags, bg.checked_bags, bg.transfer_checked_ratio,
    CAST(hour(l.scheduled_departure_datetime_local) AS INTEGER) AS dep_hour,
    CAST(isodow(l.scheduled_departure_datetime_local) - 1 AS INTEGER) AS dep_dow,
    CAST(month(l.scheduled_departure_datetime_local) AS INTEGER) AS dep_month,
    CAST(hour(l.scheduled_arrival_datetime_local) AS INTEGER) AS arr_hour,
    CAST(isodow(l.scheduled_arrival_datetime_local) - 1 AS INTEGER) AS arr_dow,
    CAST(month(l.scheduled_arrival_datetime_local) AS INTEGER) AS arr_month,
    CASE WHEN hour(l.scheduled_departure_datetime_local) >= 22 OR hour(l.scheduled_departure_datetime_local) <= 5
         THEN 1 ELSE 0 END AS red_eye,
    CASE WHEN hour(l.scheduled_departure_datetime_local) BETWEEN 6 AND 9 THEN 1
         WHEN hour(l.scheduled_departure_datetime_local) BETWEEN 17 AND 21 THEN 2 ELSE 0 END AS bank_window,
    l.scheduled_departure_airport_code || '→' || l.scheduled_arrival_airport_code AS route_ab,
    CAST(coalesce(pk.is_peak_season, 0) AS INTEGER) AS is_peak_season,
    l.scheduled_ground_time_minutes AS planned_turn_minutes,
    t.std_turn_minutes,
    l.scheduled_ground_time_minutes - t.std_turn_minutes AS turn_slack,
    l.actual_departure_delay_minutes, l.actual_arrival_delay_minutes, l.difficult,
    a1.iso_country_code AS dep_iso_country_code,
    a2.iso_country_code AS arr_iso_country_code,
    CASE WHEN a1.iso_country_code = a2.iso_country_code THEN 0 ELSE 1 END AS intl_flag,
    CASE WHEN h1.code IS NOT NULL THEN 1 ELSE 0 END AS dep_hub_flag,
    CASE WHEN h2.code IS NOT NULL THEN 1 ELSE 0 END AS arr_hub_flag,
    tr.type_diff_rate,
    dr.dep_delay_rate_roll28,
    arr_r.arr_delay_rate_roll28,
    rt_r.route_delay_rate_roll28,
    rt_r.route_cxl_rate_roll28,
    tx.taxi_out_roll7 - tx.taxi_out_long AS taxi_out_delta,
    CAST(coalesce(arrv.n, 0) AS INTEGER) AS arrivals_same_hour
  FROM l
  LEFT JOIN br ON l.company_id = br.company_id AND l.flight_number = br.flight_number
    AND l.scheduled_departure_airport_code = br.scheduled_departure_airport_code
    AND l.scheduled_arrival_airport_code = br.scheduled_arrival_airport_code
  LEFT JOIN bg ON l.company_id = bg.company_id AND l.flight_number = bg.flight_number
    AND l.scheduled_departure_airport_code = bg.scheduled_departure_airport_code
    AND l.scheduled_arrival_airport_code = bg.scheduled_arrival_airport_code
  LEFT JOIN pk ON month(l.scheduled_departure_datetime_local) = pk.dep_month
  LEFT JOIN turns t ON l.aircraft_type IS NOT DISTINCT FROM t.aircraft_type
    AND l.scheduled_departure_airport_code = t.scheduled_departure_airport_code
    AND hour(l.scheduled_departure_datetime_local) = t.dep_hour
  LEFT JOIN ap a1 ON l.scheduled_departure_airport_code = a1.airport_iata_code
  LEFT JOIN ap a2 ON l.scheduled_arrival_airport_code = a2.airport_iata_code
  LEFT JOIN hubs h1 ON l.scheduled_departure_airport_code = h1.code
  LEFT JOIN hubs h2 ON l.scheduled_arrival_airport_code = h2.code
  LEFT JOIN tr ON l.aircraft_type = tr.aircraft_type AND month(l.scheduled_departure_datetime_local) = tr.m
  LEFT JOIN dr ON l.scheduled_departure_airport_code = dr.scheduled_departure_airport_code
    AND hour(l.scheduled_departure_datetime_local) = dr.dep_hour
    AND CAST(l.scheduled_departure_datetime_local AS DATE) = dr.dep_date
  LEFT JOIN tx ON l.scheduled_departure_airport_code = tx.scheduled_departure_airport_code
    AND hour(l.scheduled_departure_datetime_local) = tx.dep_hour
    AND CAST(l.scheduled_departure_datetime_local AS DATE) = tx.dep_date
  LEFT JOIN arr_r ON l.scheduled_arrival_airport_code = arr_r.scheduled_arrival_airport_code
    AND hour(l.scheduled_arrival_datetime_local) = arr_r.arr_hour
    AND CAST(l.scheduled_departure_datetime_local AS DATE) = arr_r.dep_date
  LEFT JOIN rt_r ON l.scheduled_departure_airport_code = rt_r.scheduled_departure_airport_code
    AND l.scheduled_arrival_airport_code = rt_r.scheduled_arrival_airport_code
    AND CAST(l.scheduled_departure_datetime_local AS DATE) = rt_r.dep_date
  LEFT JOIN arrv ON l.scheduled_departure_airport_code = arrv.code
    AND CAST(l.scheduled_departure_datetime_local AS DATE) = arrv.d
    AND hour(l.scheduled_departure_datetime_local) = arrv.h
)"""

_BASE_COLS = _FLIGHT_COLS + [
    "pnr_rows", "pax_proxy", "children", "infants", "ssr_wch", "umnr", "ssr_rate",
    "total_bags", "special_bags", "special_bag_ratio", "transfer_bags", "checked_bags", "transfer_checked_ratio",
    "dep_hour", "dep_dow", "dep_month", "arr_hour", "arr_dow", "arr_month", "red_eye", "bank_window", "route_ab",
    "is_peak_season", "planned_turn_minutes", "std_turn_minutes", "turn_slack",
]

FEATURE_TABLE = f"""WITH {_FT}
SELECT * FROM ft"""

BASE_FEATURES = f"""WITH {_FT}
SELECT {", ".join(_BASE_COLS)} FROM ft"""

_MODEL_INPUTS = [
    "total_seats", "scheduled_ground_time_minutes", "actual_ground_time_minutes", "minimum_turn_minutes",
    "actual_taxi_out_minutes", "pnr_rows", "pax_proxy", "children", "infants", "ssr_wch", "umnr", "ssr_rate",
    "total_bags", "special_bags", "special_bag_ratio", "transfer_bags", "checked_bags", "transfer_checked_ratio",
    "dep_hour", "dep_dow", "dep_month", "arr_hour", "arr_dow", "arr_month", "red_eye", "bank_window",
    "is_peak_season", "planned_turn_minutes", "std_turn_minutes", "turn_slack", "intl_flag", "dep_hub_flag",
    "arr_hub_flag", "type_diff_rate", "dep_delay_rate_roll28", "arr_delay_rate_roll28", "route_delay_rate_roll28",
    "route_cxl_rate_roll28", "taxi_out_delta", "arrivals_same_hour",
]

FEATURE_MATRIX = f"""WITH {_FT}
SELECT {_KEY5}, {", ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0) AS {c}" for c in _MODEL_INPUTS)}, difficult FROM ft"""

CLASS_BALANCE = f"""WITH {_FT}, c AS (SELECT count(*) FILTER (WHERE difficult = 1) AS positives, count(*) AS n FROM ft)
SELECT positives, n - positives AS negatives, CASE WHEN n > 0 THEN positives / n END AS prior,
  greatest(1.0, (n - positives) / greatest(1, positives)) AS pos_weight
FROM c"""

TIME_SERIES_FOLDS = f"""WITH {_FT},
ix AS (SELECT {_KEY5}, row_number() OVER (ORDER BY scheduled_departure_datetime_local, {_KEY4}) AS flight_index FROM ft),
nt AS (SELECT count(*) AS n, count(*) // 5 AS t FROM ft)
SELECT {_KEY5}, flight_index,
  CAST(CASE WHEN t > 0 AND flight_index > n - 4 * t THEN (flight_index - (n - 4 * t) - 1) // t END AS INTEGER) AS test_fold
FROM ix, nt"""

EDA_DELAY_SUMMARY = f"""WITH {_FT}
SELECT CASE WHEN count(actual_departure_delay_minutes) > 0 THEN avg(actual_departure_delay_minutes) END AS avg_dep_delay_min,
  CASE WHEN count(actual_departure_delay_minutes) > 0
       THEN 100.0 * count(*) FILTER (WHERE actual_departure_delay_minutes > 0) / count(*) END AS pct_departure_late
FROM ft"""

EDA_TURN_SLACK_COUNTS = f"""WITH {_FT}
SELECT count(*) FILTER (WHERE turn_slack < 0) AS turn_slack_lt_0,
  count(*) FILTER (WHERE turn_slack <= 5) AS turn_slack_le_5, count(*) AS total_flights
FROM ft"""

EDA_BAG_RATIO = f"""WITH {_FT}
SELECT coalesce(avg(transfer_checked_ratio), avg(special_bag_ratio)) AS avg_transfer_to_checked_bag_ratio,
  CASE WHEN avg(transfer_checked_ratio) IS NOT NULL THEN 'transfer_checked_ratio'
       WHEN avg(special_bag_ratio) IS NOT NULL THEN 'special_bag_ratio' END AS ratio_used
FROM ft"""


def _pearson(a: str, b: str) -> str:
    pa = f"CASE WHEN {b} IS NOT NULL THEN CAST({a} AS DOUBLE) END"
    pb = f"CASE WHEN {a} IS NOT NULL THEN CAST({b} AS DOUBLE) END"
    return (
        f"CASE WHEN count({pa}) >= 2 AND stddev_pop({pa}) > 0 AND stddev_pop({pb}) > 0 "
        f"THEN covar_pop({pa}, {pb}) / (stddev_pop({pa}) * stddev_pop({pb})) END"
    )


EDA_PAX_CORR = f"""WITH {_FT}
SELECT {_pearson('pnr_rows', 'difficult')} AS corr_pnr_rows_vs_difficult FROM ft"""


def _edges(q_expr: str, max_q: int) -> str:
    cases = []
    for q in range(max_q, 0, -1):
        probs = ", ".join(repr(j / q) for j in range(q + 1))
        cases.append(f"WHEN {q} THEN quantile_cont(x, [{probs}])")
    return f"list_sort(list_distinct(CASE {q_expr} {' '.join(cases)} END))"


def _binned(source: str, max_q: int, adaptive: bool) -> str:
    q = f"least({max_q}, count(DISTINCT x))" if adaptive else str(max_q)
    return f"""src AS ({source}),
e AS (SELECT {_edges(q, max_q)} AS edges FROM src WHERE x IS NOT NULL HAVING count(*) > 0),
bins AS (
  SELECT CAST(i AS INTEGER) AS load_bin_no, edges[i] AS bin_lower, edges[i + 1] AS bin_upper
  FROM e, range(1, CAST(len(edges) AS BIGINT)) t(i)
),
rows_b AS (
  SELECT src.*, CASE WHEN x IS NOT NULL AND len(edges) >= 2
    THEN CAST(greatest(len(list_filter(edges, lambda v: v < x)), 1) AS INTEGER) END AS load_bin_no
  FROM src, e
)"""


EDA_SSR_BY_LOAD = f"""WITH {_FT},
{_binned("SELECT CAST(pnr_rows AS DOUBLE) AS x, difficult, coalesce(CAST(ssr_wch AS DOUBLE) / nullif(pnr_rows, 0), 0) AS ssr_dense FROM ft", 5, False)},
agg AS (
  SELECT load_bin_no, count(*) AS flights, avg(difficult) AS mean_difficult, avg(ssr_dense) AS mean_ssr_dense,
    {_pearson('ssr_dense', 'difficult')} AS corr_ssr_dense_difficult
  FROM rows_b WHERE x IS NULL OR load_bin_no IS NOT NULL GROUP BY 1
)
SELECT b.load_bin_no, b.bin_lower, b.bin_upper, coalesce(a.flights, 0) AS flights, a.mean_difficult, a.mean_ssr_dense,
  a.corr_ssr_dense_difficult
FROM bins b LEFT JOIN agg a ON a.load_bin_no = b.load_bin_no
UNION ALL
SELECT NULL, NULL, NULL, flights, mean_difficult, mean_ssr_dense, corr_ssr_dense_difficult
FROM agg WHERE load_bin_no IS NULL AND EXISTS (SELECT 1 FROM bins)"""

LOAD_DIFFICULTY_CURVE = f"""WITH {_FT},
{_binned("SELECT CAST(pnr_rows AS DOUBLE) AS x, difficult FROM ft WHERE pnr_rows IS NOT NULL", 8, True)},
agg AS (SELECT load_bin_no, count(*) AS flights, avg(x) AS mean_pnr_rows, avg(difficult) AS mean_difficult
        FROM rows_b GROUP BY 1)
SELECT b.load_bin_no, b.bin_lower, b.bin_upper, coalesce(a.flights, 0) AS flights, a.mean_pnr_rows, a.mean_difficult
FROM bins b LEFT JOIN agg a ON a.load_bin_no = b.load_bin_no"""

SSR_DIFFICULTY_CURVE = f"""WITH {_FT},
{_binned("SELECT CAST(pnr_rows AS DOUBLE) AS x, difficult, coalesce(CAST(ssr_wch AS DOUBLE) / nullif(pnr_rows, 0), 0) AS ssr_dense FROM ft WHERE pnr_rows IS NOT NULL", 5, True)},
agg AS (SELECT load_bin_no, count(*) AS flights, avg(ssr_dense) AS mean_ssr_dense, avg(difficult) AS mean_difficult
        FROM rows_b GROUP BY 1)
SELECT b.load_bin_no, b.bin_lower, b.bin_upper, coalesce(a.flights, 0) AS flights, a.mean_ssr_dense, a.mean_difficult
FROM bins b LEFT JOIN agg a ON a.load_bin_no = b.load_bin_no"""

TURN_SLACK_HISTOGRAM = _histogram("ft", "turn_slack", 40).replace("WITH v AS", f"WITH {_FT},\nv AS", 1)

TOP_TRANSFER_ROUTES = f"""WITH {_FT}
SELECT route_ab, quantile_cont(transfer_checked_ratio, 0.5) AS median_transfer_checked_ratio
FROM ft WHERE transfer_checked_ratio IS NOT NULL GROUP BY 1
ORDER BY 2 DESC, 1 ASC LIMIT 10"""

_DRIVER_NAMES = [
    "turn_slack", "dep_delay_rate_roll28", "arr_delay_rate_roll28", "route_delay_rate_roll28",
    "route_cxl_rate_roll28", "taxi_out_delta", "arrivals_same_hour", "ssr_rate", "transfer_checked_ratio",
    "special_bag_ratio", "is_peak_season", "red_eye", "bank_window", "dep_hub_flag", "arr_hub_flag",
    "type_diff_rate", "total_seats",
]

_DRIVERS = f"""{_FT}, {_LABELLED_SCORES}, {_CONSISTENCY}, {_TOP},
j AS (
  SELECT ls.scheduled_arrival_airport_code AS arr_ap, ls.difficult,
    {", ".join(f"CAST(ft.{d} AS DOUBLE) AS {d}" for d in _DRIVER_NAMES)}
  FROM ls JOIN ft USING ({_KEY5})
  WHERE ls.scheduled_arrival_airport_code IN (SELECT arr_ap FROM top)
),
lg AS (SELECT * FROM j UNPIVOT INCLUDE NULLS (v FOR feature IN ({", ".join(_DRIVER_NAMES)}))),
chk AS (
  SELECT arr_ap, feature, count(v) AS nx, min(v) < max(v) AS xvar,
    count(difficult) AS ny, min(difficult) < max(difficult) AS yvar
  FROM lg GROUP BY 1, 2
),
pr AS (
  SELECT arr_ap, feature,
    rank() OVER (PARTITION BY arr_ap, feature ORDER BY v) + (count(*) OVER (PARTITION BY arr_ap, feature, v) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY arr_ap, feature ORDER BY difficult)
      + (count(*) OVER (PARTITION BY arr_ap, feature, difficult) - 1) / 2.0 AS ry
  FROM lg WHERE v IS NOT NULL AND difficult IS NOT NULL
),
rho AS (
  SELECT arr_ap, feature,
    CASE WHEN stddev_pop(rx) > 0 AND stddev_pop(ry) > 0 THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS r
  FROM pr GROUP BY 1, 2
),
drv AS (
  SELECT rho.arr_ap, rho.feature, rho.r AS spearman_with_difficult
  FROM rho JOIN chk USING (arr_ap, feature)
  WHERE chk.nx >= 3 AND chk.xvar AND chk.ny >= 3 AND chk.yvar AND rho.r IS NOT NULL
)"""

DESTINATION_DRIVERS = f"""WITH {_DRIVERS}
SELECT * FROM drv"""

DRIVER_MATRIX = f"""WITH {_DRIVERS}
SELECT top.arr_ap, {", ".join(f"coalesce(max(CASE WHEN drv.feature = '{d}' THEN drv.spearman_with_difficult END), 0.0) AS {d}" for d in _DRIVER_NAMES)}
FROM top LEFT JOIN drv ON top.arr_ap = drv.arr_ap
WHERE top.dest_rank <= 10
GROUP BY top.arr_ap"""

DESTINATION_PRIORITIES = f"""WITH {_DRIVERS},
rk AS (
  SELECT arr_ap, feature,
    row_number() OVER (PARTITION BY arr_ap ORDER BY round(spearman_with_difficult, 9) DESC, feature ASC) AS k
  FROM drv
)
SELECT top.dest_rank, top.arr_ap,
  coalesce((SELECT string_agg(feature, ', ' ORDER BY k) FROM rk WHERE rk.arr_ap = top.arr_ap AND k <= 3), '') AS priorities
FROM top WHERE top.dest_rank <= 10"""

STREAMING_DAILY_DIFFICULTY = f"""WITH {_L}
SELECT CAST(scheduled_departure_datetime_local AS DATE) AS dep_date, scheduled_departure_airport_code,
  count(*) AS flights, CAST(sum(difficult) AS BIGINT) AS difficult
FROM l GROUP BY 1, 2"""

ROUTE_MONTHLY_DIFFICULTY = f"""WITH {_L}
SELECT scheduled_departure_airport_code, scheduled_arrival_airport_code,
  strftime(scheduled_departure_datetime_local, '%Y-%m') AS dep_month,
  count(*) AS flights, CAST(sum(difficult) AS BIGINT) AS difficult,
  CAST(sum(coalesce(cancellation_flag, 0)) AS BIGINT) AS cancellations,
  avg(difficult) AS difficult_rate, avg(actual_departure_delay_minutes) AS mean_dep_delay_min
FROM l GROUP BY 1, 2, 3"""

CONFORM_COLUMNS = """SELECT *,
  scheduled_departure_station_code AS scheduled_departure_airport_code,
  scheduled_arrival_station_code AS scheduled_arrival_airport_code,
  fleet_type AS aircraft_type
FROM flight_legs"""

_VERSIONED = [c for c in _FLIGHT_COLS if c not in _KEY5.split(", ") and c != "loaded_at"]

FLIGHT_HISTORY = f"""WITH {_NORM},
deliveries AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY5}, loaded_at ORDER BY {_TIE_ORDER}) AS rn FROM norm WHERE {_COMPLETE}
  ) WHERE rn = 1
),
begun AS (
  SELECT * FROM (
    SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _VERSIONED)} AS begins
    FROM deliveries WINDOW w AS (PARTITION BY {_KEY5} ORDER BY loaded_at)
  ) WHERE begins
)
SELECT * EXCLUDE (loaded_at, begins), CAST(row_number() OVER w AS INTEGER) AS version_no, loaded_at AS valid_from,
  lead(loaded_at) OVER w AS valid_to
FROM begun WINDOW w AS (PARTITION BY {_KEY5} ORDER BY loaded_at)"""


def _known_rate(measure: str, series: str) -> str:
    return f"""SELECT {series}, d, CASE WHEN count(*) >= 7 THEN CAST(sum({measure}) AS DOUBLE) / sum(flights) END AS rate FROM (
    SELECT {series}, d, dep_date, sum({measure}) AS {measure}, count(*) AS flights,
      row_number() OVER (PARTITION BY {series}, d ORDER BY dep_date DESC) AS back
    FROM known GROUP BY {series}, d, dep_date
  ) WHERE back <= 28 GROUP BY {series}, d"""


# States the flights known on every single morning, which the distributed plan avoids.
FORECAST_FEATURES = f"""WITH {_F},
days AS (SELECT DISTINCT CAST(scheduled_departure_datetime_local AS DATE) AS d FROM f),
known AS (
  SELECT *, CASE WHEN coalesce(date_diff('microsecond', scheduled_departure_datetime_local, actual_departure_datetime_local) >= 2700000000, false)
      OR coalesce(cancellation_flag = 1, false) OR coalesce(diversion_flag = 1, false) THEN 1 ELSE 0 END AS difficult,
    coalesce(cancellation_flag, 0) AS cancelled, hour(scheduled_departure_datetime_local) AS dep_hour
  FROM (
    SELECT days.d, norm.*, CAST(scheduled_departure_datetime_local AS DATE) AS dep_date,
      row_number() OVER (PARTITION BY days.d, {_KEY5} ORDER BY {_TIE_ORDER}) AS rn
    FROM days JOIN norm ON loaded_at < days.d AND CAST(scheduled_departure_datetime_local AS DATE) < days.d WHERE {_COMPLETE}
  ) WHERE rn = 1
),
rd AS ({_known_rate("difficult", "scheduled_departure_airport_code, scheduled_arrival_airport_code")}),
rc AS ({_known_rate("cancelled", "scheduled_departure_airport_code, scheduled_arrival_airport_code")}),
hd AS ({_known_rate("difficult", "scheduled_departure_airport_code, dep_hour")}),
pnr AS (SELECT * FROM pnr_legs WHERE pnr_creation_date < scheduled_departure_date_local),
bk AS ({BOOKING_ROLLUP_DATED.replace("FROM pnr_legs", "FROM pnr")}),
g AS (SELECT {_KEY5}, CAST(scheduled_departure_datetime_local AS DATE) AS d, hour(scheduled_departure_datetime_local) AS dep_hour FROM f)
SELECT g.* EXCLUDE (d, dep_hour), rd.rate AS known_route_delay_rate, rc.rate AS known_route_cxl_rate, hd.rate AS known_dep_delay_rate,
  coalesce(bk.pnr_rows, 0) AS pnr_rows, coalesce(bk.pax_proxy, 0) AS pax_proxy, coalesce(bk.ssr_wch, 0) AS ssr_wch
FROM g
LEFT JOIN rd USING (scheduled_departure_airport_code, scheduled_arrival_airport_code, d)
LEFT JOIN rc USING (scheduled_departure_airport_code, scheduled_arrival_airport_code, d)
LEFT JOIN hd USING (scheduled_departure_airport_code, dep_hour, d)
LEFT JOIN bk ON bk.company_id = g.company_id AND bk.flight_number = g.flight_number
  AND bk.scheduled_departure_airport_code = g.scheduled_departure_airport_code
  AND bk.scheduled_arrival_airport_code = g.scheduled_arrival_airport_code AND bk.scheduled_departure_date_local = g.d"""

FEATURE_DRIFT_JOB = f"""WITH {_FT},
wide AS (
  SELECT strftime(scheduled_departure_datetime_local, '%Y-%m') AS in_month, {", ".join(f"round(CAST({c} AS DOUBLE), 9) AS {c}" for c in _MODEL_INPUTS)}
  FROM ft
),
v AS (
  SELECT feature, in_month, value, count(*) AS n
  FROM (FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(_MODEL_INPUTS)}))) GROUP BY ALL
),
sides AS (
  SELECT feature, m.in_month AS dep_month, value, coalesce(sum(n) FILTER (v.in_month = m.in_month), 0) AS now,
    coalesce(sum(n) FILTER (v.in_month < m.in_month), 0) AS past
  FROM v JOIN (SELECT DISTINCT in_month FROM v) m ON v.in_month <= m.in_month GROUP BY ALL
),
reached AS (
  SELECT feature, dep_month, abs(
      CAST(sum(now) OVER (PARTITION BY feature, dep_month ORDER BY value) AS DOUBLE) / nullif(sum(now) OVER (PARTITION BY feature, dep_month), 0)
    - CAST(sum(past) OVER (PARTITION BY feature, dep_month ORDER BY value) AS DOUBLE) / nullif(sum(past) OVER (PARTITION BY feature, dep_month), 0)) AS gap
  FROM sides WHERE value IS NOT NULL
)
SELECT feature, dep_month, CAST(sum(now) AS BIGINT) AS flights,
  CAST(coalesce(sum(now) FILTER (value IS NULL), 0) AS DOUBLE) / sum(now) AS null_share,
  CAST(coalesce(sum(past) FILTER (value IS NULL), 0) AS DOUBLE) / sum(past) AS past_null_share,
  (SELECT max(gap) FROM reached r WHERE r.feature = sides.feature AND r.dep_month = sides.dep_month) AS ks_distance
FROM sides WHERE dep_month > (SELECT min(in_month) FROM v) GROUP BY feature, dep_month"""

SCORE_OUTCOME_JOB = f"""WITH {_L},
s AS (
  SELECT model_version, strftime(scheduled_departure_datetime_local, '%Y-%m') AS dep_month, fds, {_BUCKET} AS bucket, l.difficult
  FROM leg_scores LEFT JOIN (SELECT {_KEY5}, difficult FROM l) l USING ({_KEY5})
),
won AS (
  SELECT a.model_version, a.dep_month, avg(CASE WHEN a.fds > b.fds THEN 1.0 WHEN a.fds = b.fds THEN 0.5 ELSE 0.0 END) AS auc
  FROM s a JOIN s b ON a.model_version IS NOT DISTINCT FROM b.model_version AND a.dep_month = b.dep_month AND a.difficult = 1 AND b.difficult = 0
  GROUP BY ALL
)
SELECT s.model_version, s.dep_month, count(*) AS flights, count(difficult) AS matched,
  CAST(coalesce(sum(difficult), 0) AS BIGINT) AS difficult,
  count(*) FILTER (bucket = 'High' AND difficult IS NOT NULL) AS high_flights,
  count(*) FILTER (bucket = 'High' AND difficult = 1) AS high_difficult,
  avg((fds / 100 - difficult) * (fds / 100 - difficult)) AS brier, any_value(won.auc) AS auc
FROM s LEFT JOIN won ON s.model_version IS NOT DISTINCT FROM won.model_version AND s.dep_month = won.dep_month
GROUP BY s.model_version, s.dep_month"""

# Counts the turns in progress at every moment at which one begins.
GROUND_TURN_PEAKS = f"""WITH {_F},
t AS (
  SELECT scheduled_departure_airport_code AS ap, 'planned' AS kind, scheduled_departure_datetime_local AS e, scheduled_ground_time_minutes AS m FROM f
  UNION ALL SELECT scheduled_departure_airport_code, 'actual', actual_departure_datetime_local, actual_ground_time_minutes FROM f
),
i AS (SELECT ap, kind, e, e - to_microseconds(CAST(round(m * 60000000) AS BIGINT)) AS s FROM t WHERE m > 0 AND e IS NOT NULL),
p AS (
  SELECT ap, kind, CAST(d AS DATE) AS turn_date, greatest(s, d) AS s, least(e, d + INTERVAL 1 DAY) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d FROM i)
),
busy AS (
  SELECT a.ap, a.turn_date, a.kind, a.s AS moment, count(*) AS n
  FROM (SELECT DISTINCT ap, turn_date, kind, s FROM p) a
  JOIN p b ON a.ap = b.ap AND a.turn_date = b.turn_date AND a.kind = b.kind AND b.s <= a.s AND b.e > a.s GROUP BY ALL
),
best AS (SELECT ap, turn_date, max(n) FILTER (kind = 'planned') AS pp, max(n) FILTER (kind = 'actual') AS ap_ FROM busy GROUP BY ALL)
SELECT ap AS scheduled_departure_airport_code, turn_date, coalesce(pp, 0) AS planned_peak, coalesce(ap_, 0) AS actual_peak,
  (SELECT min(moment) FROM busy b WHERE b.ap = best.ap AND b.turn_date = best.turn_date AND kind = 'actual' AND n = ap_) AS actual_peak_at
FROM best"""

SCORE_EXPLANATIONS = f"""WITH {_FT},
wide AS (SELECT {_KEY5}, difficult, {", ".join(f"round(CAST({c} AS DOUBLE), 9) AS {c}" for c in _DRIVER_NAMES)} FROM ft),
long AS (FROM wide UNPIVOT (value FOR feature IN ({", ".join(_DRIVER_NAMES)}))),
placed AS (
  SELECT *, (10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1)) // count(*) OVER (PARTITION BY feature) AS band FROM long
),
rated AS (SELECT *, avg(difficult) OVER (PARTITION BY feature, band) AS band_rate FROM placed)
SELECT * FROM (
  SELECT {_KEY5}, CAST(row_number() OVER (PARTITION BY {_KEY5} ORDER BY band_rate DESC, feature) AS INTEGER) AS driver_rank,
    fds, feature, value, band_rate
  FROM leg_scores JOIN rated USING ({_KEY5})
) WHERE driver_rank <= 3"""

# Every query with reference SQL, by report name.
BY_QUERY = {
    "ingest_flight_legs": INGEST_FLIGHT_LEGS,
    "ingest_pnr_legs": INGEST_PNR_LEGS,
    "ingest_bag_tags": INGEST_BAG_TAGS,
    "ingest_airport_ref": INGEST_AIRPORT_REF,
    "key_match_audit": KEY_MATCH_AUDIT,
    "delay_minutes": DELAY_MINUTES,
    "difficulty_label": DIFFICULTY_LABEL,
    "calendar_features": CALENDAR_FEATURES,
    "typical_turn": TYPICAL_TURN,
    "turn_slack": TURN_SLACK,
    "intl_flag": INTL_FLAG,
    "booking_rollup": BOOKING_ROLLUP,
    "booking_rollup_dated": BOOKING_ROLLUP_DATED,
    "bag_rollup": BAG_ROLLUP,
    "join_flight_rollups": JOIN_FLIGHT_ROLLUPS,
    "peak_season": PEAK_SEASON,
    "hub_flags": HUB_FLAGS,
    "type_difficulty_rate": TYPE_DIFFICULTY_RATE,
    "daily_series": DAILY_SERIES,
    "dep_delay_rate_roll28": DEP_DELAY_RATE_ROLL28,
    "arr_delay_rate_roll28": ARR_DELAY_RATE_ROLL28,
    "route_rates_roll28": ROUTE_RATES_ROLL28,
    "taxi_out_delta": TAXI_OUT_DELTA,
    "arrivals_same_hour": ARRIVALS_SAME_HOUR,
    "chronological_index": CHRONOLOGICAL_INDEX,
    "score_bucket": SCORE_BUCKET,
    "label_from_scores": LABEL_FROM_SCORES,
    "daily_rank_job": DAILY_RANK_JOB,
    "daily_top10": DAILY_TOP10,
    "daily_bucket_counts": DAILY_BUCKET_COUNTS,
    "bucket_totals": BUCKET_TOTALS,
    "score_histogram": SCORE_HISTOGRAM,
    "destination_monthly": DESTINATION_MONTHLY,
    "destination_insights_job": DESTINATION_INSIGHTS_JOB,
    "top_destinations": TOP_DESTINATIONS,
    "feature_table": FEATURE_TABLE,
    "base_features": BASE_FEATURES,
    "feature_matrix": FEATURE_MATRIX,
    "class_balance": CLASS_BALANCE,
    "time_series_folds": TIME_SERIES_FOLDS,
    "eda_delay_summary": EDA_DELAY_SUMMARY,
    "eda_turn_slack_counts": EDA_TURN_SLACK_COUNTS,
    "eda_bag_ratio": EDA_BAG_RATIO,
    "eda_pax_corr": EDA_PAX_CORR,
    "eda_ssr_by_load": EDA_SSR_BY_LOAD,
    "load_difficulty_curve": LOAD_DIFFICULTY_CURVE,
    "ssr_difficulty_curve": SSR_DIFFICULTY_CURVE,
    "turn_slack_histogram": TURN_SLACK_HISTOGRAM,
    "top_transfer_routes": TOP_TRANSFER_ROUTES,
    "destination_drivers": DESTINATION_DRIVERS,
    "driver_matrix": DRIVER_MATRIX,
    "destination_priorities": DESTINATION_PRIORITIES,
    "streaming_daily_difficulty": STREAMING_DAILY_DIFFICULTY,
    "origin_daily_difficulty": STREAMING_DAILY_DIFFICULTY,
    "route_monthly_difficulty": ROUTE_MONTHLY_DIFFICULTY,
    "conform_columns": CONFORM_COLUMNS,
    "ground_turn_peaks": GROUND_TURN_PEAKS,
    "score_explanations": SCORE_EXPLANATIONS,
}
