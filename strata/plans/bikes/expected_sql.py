"""DuckDB SQL that computes the expected results of the bike-share queries."""

from __future__ import annotations

from strata.plans.expected_sql import envelopes, field_counts_sql, typed

KNOWN_FEED = "feed IN ('bike_status', 'station_information', 'station_status', 'system_pricing_plan', 'vehicle_types')"

FILES = envelopes(
    "bike_feed_files",
    "bigint",
    """CASE feed WHEN 'bike_status' THEN '$.data.bikes' WHEN 'system_pricing_plan' THEN '$.data.plans'
                 WHEN 'vehicle_types' THEN '$.data.vehicle_types' ELSE '$.data.stations' END""",
)

LATEST_FIRST_ORDER = "last_updated DESC, file_path DESC, place DESC"


def _fields_sql(data_type: str, *names: str, suffix: str = "") -> str:
    raw_exprs = {name: f"(e ->> '{name}')" for name in names}
    exprs = (
        raw_exprs
        if data_type == "text"
        else {name: typed(expr, data_type) for name, expr in raw_exprs.items()}
    )
    return ", ".join(f"({expr}){suffix} AS {name}" for name, expr in exprs.items())


def _format_struct_sql(*exprs: str) -> str:
    return (
        "'{' || "
        + " || ', ' || ".join(f"coalesce(({expr})::VARCHAR, 'null')" for expr in exprs)
        + " || '}'"
    )


def _format_array_sql(name: str, element_expr: str) -> str:
    array_expr = (
        f"list_transform(json_extract(e, '$.{name}[*]'), lambda x: {element_expr})"
    )
    string_expr = f"'[' || coalesce(array_to_string({array_expr}, ', '), '') || ']'"
    return (
        f"CASE WHEN json_type(e, '$.{name}') = 'ARRAY' THEN {string_expr} END AS {name}"
    )


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""2 * 6371000 * asin(sqrt(least(1, pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""


_URIS = f"""CASE WHEN json_type(e, '$.rental_uris') = 'OBJECT'
    THEN {_format_struct_sql("e ->> '$.rental_uris.android'", "e ->> '$.rental_uris.ios'")} END AS rental_uris"""

_DOCKED_ENTRY = _format_struct_sql(
    typed("(x ->> 'count')", "bigint"), "x ->> 'vehicle_type_id'"
)

_COUNT_COLUMNS = (
    "num_bikes_available num_ebikes_available num_bikes_disabled num_docks_available num_docks_disabled "
    "num_scooters_available num_scooters_unavailable"
).split()

# Each feed's key and typed columns.
_FEEDS = {
    "bike_status": (
        "bike_id",
        f"""{_fields_sql("text", "bike_id", "vehicle_type_id")}, {_fields_sql("double", "lat", "lon", "current_range_meters")},
            {_URIS}, {_fields_sql("flag", "is_reserved", "is_disabled")}""",
    ),
    "station_information": (
        "station_id",
        f"""{_fields_sql("text", "station_id", "name", "short_name")}, {_fields_sql("double", "lat", "lon")}, {_URIS}""",
    ),
    "station_status": (
        "station_id",
        f"""{_fields_sql("text", "station_id")}, {_fields_sql("bigint", *_COUNT_COLUMNS)},
            {_fields_sql("flag", "is_installed", "is_renting", "is_returning", suffix="::BIGINT")},
            {_format_array_sql("vehicle_types_available", _DOCKED_ENTRY)},
            {_fields_sql("bigint", "last_reported")}""",
    ),
    "system_pricing_plan": (
        "plan_id",
        f"""{_fields_sql("text", "plan_id", "name", "currency", "description")}, {_fields_sql("double", "price")},
            {_fields_sql("flag", "is_taxable")},
            {_format_array_sql("per_min_pricing", _format_struct_sql("x ->> 'interval'", "x ->> 'rate'", "x ->> 'start'"))}""",
    ),
    "vehicle_types": (
        "vehicle_type_id",
        _fields_sql("text", "vehicle_type_id", "form_factor", "propulsion_type"),
    ),
}

_UPDATED_TS = "make_timestamp(last_updated * 1000000) AS last_updated_ts"
_REPORTED_TS = "make_timestamp(last_reported * 1000000) AS last_reported_ts"


def feed_elements_sql(feed: str) -> str:
    """Return a subquery for a feed's typed elements, with ``last_updated``, ``file_path`` and ``place``."""
    return f"(SELECT {_FEEDS[feed][1]}, last_updated, file_path, place FROM elements WHERE feed = '{feed}')"


def observations_sql(feed: str) -> str:
    """Return a subquery that deduplicates elements by key and snapshot, keeping the last in listing order."""
    key = _FEEDS[feed][0]
    return f"""(SELECT * FROM {feed_elements_sql(feed)} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key}, last_updated ORDER BY {LATEST_FIRST_ORDER}) = 1)"""


def _distinct_sql(feed: str) -> str:
    return (
        f"(SELECT DISTINCT * EXCLUDE (file_path, place) FROM {feed_elements_sql(feed)})"
    )


def _history_sql(feed: str) -> str:
    return f"(SELECT * FROM {_distinct_sql(feed)} QUALIFY count(*) OVER (PARTITION BY last_updated) >= 2)"


def _is_latest_sql(feed: str) -> str:
    return (
        f"last_updated = (SELECT max(last_updated) FROM readable WHERE feed = '{feed}')"
    )


def _current_sql(feed: str) -> str:
    key = _FEEDS[feed][0]
    return f"""(SELECT * EXCLUDE (file_path, place) FROM {feed_elements_sql(feed)}
        WHERE {key} IS NOT NULL AND last_updated IN (SELECT last_updated FROM {_history_sql(feed)})
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {LATEST_FIRST_ORDER}) = 1)"""


def _current_with_null_keys_sql(feed: str) -> str:
    return f"(FROM {_current_sql(feed)} UNION ALL FROM {_history_sql(feed)} WHERE {_FEEDS[feed][0]} IS NULL)"


def _latest_rows_sql(feed: str, *extra_cols: str) -> str:
    return f"WITH {FILES} SELECT {', '.join(['*', *extra_cols])} FROM {_history_sql(feed)} WHERE {_is_latest_sql(feed)}"


_HAS_GPS_FIX = "abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)"

BRONZE_ENVELOPES = f"""
WITH {FILES}
SELECT file_path, feed AS type, last_updated, {typed("(envelope ->> 'ttl')", "bigint")} AS ttl,
       envelope ->> 'version' AS version, {_UPDATED_TS}, len(entries) AS elements
FROM readable WHERE {KNOWN_FEED}"""

LATEST_BIKES = _latest_rows_sql("bike_status", _UPDATED_TS)
LATEST_STATION_INFORMATION = _latest_rows_sql("station_information", _UPDATED_TS)
LATEST_STATION_STATUS = _latest_rows_sql("station_status", _UPDATED_TS, _REPORTED_TS)
LATEST_PRICING_PLANS = _latest_rows_sql("system_pricing_plan")
LATEST_VEHICLE_TYPES = _latest_rows_sql("vehicle_types")

CURRENT_BIKES = f"WITH {FILES} SELECT * FROM {_current_sql('bike_status')}"
CURRENT_STATION_INFORMATION = (
    f"WITH {FILES} SELECT * FROM {_current_sql('station_information')}"
)
CURRENT_STATION_STATUS = f"""
WITH {FILES} SELECT *, {_UPDATED_TS}, {_REPORTED_TS} FROM {_current_with_null_keys_sql("station_status")}"""
CURRENT_PRICING_PLANS = (
    f"WITH {FILES} SELECT * FROM {_current_with_null_keys_sql('system_pricing_plan')}"
)
CURRENT_VEHICLE_TYPES = (
    f"WITH {FILES} SELECT * FROM {_current_with_null_keys_sql('vehicle_types')}"
)

STATION_STATUS_HISTORY = f"WITH {FILES} SELECT *, {_UPDATED_TS}, {_REPORTED_TS} FROM {_history_sql('station_status')}"

# All feeds' elements as (feed, last_updated, landed_at, key, content), with the typed values as JSON in content.
_ALL_ROWS = " UNION ALL ".join(
    f"""SELECT feed, last_updated, landed_at, {key} AS key,
               to_json(struct_pack(*COLUMNS(* EXCLUDE (landed_at))))::VARCHAR AS content
        FROM (SELECT feed, last_updated, landed_at, {columns} FROM elements WHERE feed = '{feed}')"""
    for feed, (key, columns) in _FEEDS.items()
)

TABLE_COUNTS_AFTER_TWO_RUNS = f"""
WITH {FILES}, all_rows AS ({_ALL_ROWS}),
runs(cutoff) AS (VALUES (epoch(TIMESTAMP '2025-03-10')), ('inf'::DOUBLE)),
chosen AS (
    SELECT feed, cutoff, max(last_updated) AS last_updated
    FROM readable JOIN runs ON epoch(landed_at) < cutoff GROUP BY ALL
),
batches AS (
    SELECT DISTINCT feed, cutoff, last_updated, key, content
    FROM all_rows JOIN chosen USING (feed, last_updated) WHERE epoch(landed_at) < cutoff
),
silver AS (
    SELECT DISTINCT feed, last_updated, key, content FROM batches QUALIFY count(*) OVER (PARTITION BY feed, cutoff) >= 2
),
gold AS (
    SELECT feed, key, max(last_updated) AS last_updated, max(max(last_updated)) OVER (PARTITION BY feed) AS newest
    FROM silver WHERE key IS NOT NULL OR feed NOT IN ('bike_status', 'station_information') GROUP BY feed, key
)
SELECT name AS feed,
       (SELECT count(*) FROM readable WHERE feed = name) AS bronze_rows,
       (SELECT count(*) FROM silver WHERE feed = name) AS silver_rows,
       (SELECT count(key) FROM gold WHERE feed = name) AS gold_keys,
       (SELECT count(key) FROM gold WHERE feed = name AND last_updated < newest) AS stale_keys,
       (SELECT max(last_updated) FROM gold WHERE feed = name) AS gold_updated
FROM (SELECT unnest({list(_FEEDS)}) AS name)"""

SNAPSHOT_VALIDATION_RESULTS = f"""
WITH {FILES}, all_rows AS ({_ALL_ROWS}),
sizes AS (
    SELECT feed, last_updated, count(*) AS files, sum(len(entries))::BIGINT AS elements
    FROM readable WHERE {KNOWN_FEED} GROUP BY ALL
),
per_key AS (SELECT feed, last_updated, key, count(DISTINCT content) AS n FROM all_rows GROUP BY ALL)
SELECT feed, last_updated, files, elements,
       coalesce(sum(n), 0)::BIGINT AS distinct_rows,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
       count(key) FILTER (n > 1) AS conflicting_keys,
       coalesce(sum(n), 0) >= 2 AS passed
FROM sizes LEFT JOIN per_key USING (feed, last_updated) GROUP BY feed, last_updated, files, elements"""

FIELD_DRIFT = field_counts_sql(FILES, "feed", KNOWN_FEED)

DAILY_FRESHNESS = f"""
WITH {FILES}
SELECT feed, timezone('America/Sao_Paulo', landed_at)::DATE AS load_date, count(*) AS files,
       count(*) - count(last_updated) AS unreadable_files,
       count(*) FILTER (floor(epoch(landed_at)) - last_updated > 1200) AS late_files,
       max(floor(epoch(landed_at))::BIGINT - last_updated) AS max_lag_seconds
FROM files GROUP BY 1, 2"""

STATION_HISTORY_WITH_CAPACITY = f"""
WITH {FILES}
SELECT DISTINCT {_fields_sql("text", "station_id", "name")}, {_fields_sql("double", "lat", "lon")}, last_updated,
       CASE WHEN last_updated >= epoch(TIMESTAMP '2025-03-06')
            THEN {typed("(e ->> 'capacity')", "bigint")} END AS capacity
FROM elements WHERE feed = 'station_information'"""

STATION_OVERVIEW = f"""
WITH {FILES}
SELECT station_id, name, lat, lon, num_bikes_available, num_docks_available, s.last_updated,
       CASE WHEN s.station_id IS NULL THEN 'no_status'
            WHEN s.last_updated < max(s.last_updated) OVER () THEN 'stale'
            WHEN is_installed = 0 OR is_renting = 0 THEN 'closed'
            WHEN coalesce(num_bikes_available, -1) < 0 OR coalesce(num_docks_available, -1) < 0 THEN 'unknown'
            WHEN num_bikes_available = 0 THEN 'empty'
            WHEN num_docks_available = 0 THEN 'full'
            ELSE 'ok' END AS state
FROM {_current_sql("station_status")} s FULL JOIN {_current_sql("station_information")} i USING (station_id)"""

EMPTY_PERIODS = f"""
WITH {FILES},
marked AS (
    SELECT station_id, last_updated, num_bikes_available,
           (lag(num_bikes_available) OVER w = 0 AND last_updated - lag(last_updated) OVER w <= 1800) IS NOT TRUE
               AS opens
    FROM {observations_sql("station_status")} WINDOW w AS (PARTITION BY station_id ORDER BY last_updated)
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY station_id ORDER BY last_updated) AS spell
    FROM marked WHERE num_bikes_available = 0
)
SELECT station_id, min(last_updated) AS first_seen, max(last_updated) AS last_seen, count(*) AS observations
FROM numbered GROUP BY station_id, spell"""

STATION_VERSIONS = f"""
WITH {FILES},
starts AS (
    SELECT * FROM {observations_sql("station_information")}
    QUALIFY (name, short_name, lat, lon) IS DISTINCT FROM
            lag((name, short_name, lat, lon)) OVER (PARTITION BY station_id ORDER BY last_updated)
)
SELECT station_id, (row_number() OVER w)::INTEGER AS version, name, short_name, lat, lon,
       last_updated AS valid_from, lead(last_updated) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY station_id ORDER BY last_updated)"""

STATUS_WITH_LOCATION = f"""
WITH {FILES}
SELECT s.station_id, s.last_updated, num_bikes_available, name, lat, lon, i.last_updated AS information_updated
FROM {observations_sql("station_status")} s
ASOF LEFT JOIN {observations_sql("station_information")} i
     ON s.station_id = i.station_id AND s.last_updated >= i.last_updated"""

FORECAST_OUTCOMES = f"""
WITH {FILES},
counts AS (
    SELECT station_id, last_updated, num_bikes_available AS bikes FROM {observations_sql("station_status")} WHERE bikes >= 0
)
SELECT station_id, now.last_updated, now.bikes AS bikes_now, arg_min(later.bikes, later.last_updated) AS bikes_later
FROM counts now JOIN counts later USING (station_id)
WHERE later.last_updated - now.last_updated BETWEEN 3000 AND 4200
  AND now.last_updated >= epoch(TIMESTAMP '2025-03-10 08:00:00')
GROUP BY ALL"""

BIKES_AS_OF = f"""
WITH {FILES}
SELECT * EXCLUDE (rental_uris, file_path, place) FROM {observations_sql("bike_status")}
WHERE last_updated <= epoch(TIMESTAMP '2025-03-10 06:00:00')
QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY last_updated DESC) = 1"""

BIKE_MOVEMENTS = f"""
WITH {FILES},
steps AS (
    SELECT bike_id, lag(last_updated) OVER w AS left_at, last_updated AS arrived_at,
           {_haversine_sql("lag(lat) OVER w", "lag(lon) OVER w", "lat", "lon")} AS meters,
           lag(current_range_meters) OVER w - current_range_meters AS range_used
    FROM {observations_sql("bike_status")} WHERE {_HAS_GPS_FIX} WINDOW w AS (PARTITION BY bike_id ORDER BY last_updated)
)
SELECT * FROM steps WHERE left_at IS NOT NULL AND meters > 100"""

NEAREST_STATIONS = f"""
WITH {FILES},
sightings AS (SELECT * FROM {observations_sql("bike_status")} WHERE {_HAS_GPS_FIX}),
stations AS (SELECT * FROM {_current_sql("station_information")} WHERE {_HAS_GPS_FIX}),
near AS (
    SELECT bike_id, b.last_updated, station_id, {_haversine_sql("b.lat", "b.lon", "s.lat", "s.lon")} AS meters
    FROM sightings b JOIN stations s ON s.lat BETWEEN b.lat - 0.01 AND b.lat + 0.01 WHERE meters <= 500
    QUALIFY row_number() OVER (PARTITION BY bike_id, b.last_updated ORDER BY meters, station_id) = 1
)
SELECT bike_id, last_updated, station_id, meters FROM sightings LEFT JOIN near USING (bike_id, last_updated)"""

FLEET_BY_TYPE = f"""
WITH {FILES},
docks AS (
    SELECT e FROM elements
    WHERE feed = 'station_status' AND {_is_latest_sql("station_status")} AND (e ->> 'station_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e ->> 'station_id' ORDER BY {LATEST_FIRST_ORDER}) = 1
),
vehicles AS (
    SELECT vehicle_type_id, 1 AS free, (is_reserved IS NOT TRUE AND is_disabled IS NOT TRUE)::INTEGER AS usable,
           0 AS docked, current_range_meters
    FROM {observations_sql("bike_status")} WHERE {_is_latest_sql("bike_status")}
    UNION ALL
    SELECT x ->> 'vehicle_type_id', 0, 0, coalesce({typed("(x ->> 'count')", "bigint")}, 0), NULL
    FROM (SELECT unnest(json_extract(e, '$.vehicle_types_available[*]')) AS x FROM docks)
)
SELECT vehicle_type_id, form_factor, propulsion_type, sum(free)::BIGINT AS free_vehicles,
       sum(usable)::BIGINT AS usable_vehicles, sum(docked)::BIGINT AS docked_vehicles,
       avg(current_range_meters) AS mean_range_meters
FROM vehicles LEFT JOIN {_current_sql("vehicle_types")} USING (vehicle_type_id) GROUP BY ALL"""

EXACT_ACTIVE_BIKES = f"""
WITH {FILES}, seen AS (SELECT bike_id, {_UPDATED_TS} FROM {observations_sql("bike_status")})
SELECT 'hour' AS grain, date_trunc('hour', last_updated_ts) AS period_start, count(DISTINCT bike_id) AS bikes
FROM seen GROUP BY 2
UNION ALL SELECT 'day', date_trunc('day', last_updated_ts), count(DISTINCT bike_id) FROM seen GROUP BY 2
UNION ALL SELECT 'all', NULL, count(DISTINCT bike_id) FROM seen"""

FILE_OUTCOMES = f"""
WITH {FILES},
judged AS (
    SELECT *, CASE WHEN NOT {KNOWN_FEED} THEN 'unknown_feed' WHEN body = '' THEN 'empty'
                   WHEN last_updated IS NULL THEN 'unreadable' ELSE 'loaded' END AS outcome
    FROM files JOIN (SELECT file_path, body FROM documents) USING (file_path)
)
SELECT feed, outcome, count(*) AS files, sum(IF(outcome = 'loaded', len(entries), 0))::BIGINT AS elements
FROM judged GROUP BY ALL"""

PRICING_TIERS = f"""
WITH {FILES},
plans AS (SELECT *, json_extract(e, '$.per_min_pricing[*]') AS tiers FROM elements WHERE feed = 'system_pricing_plan')
SELECT {_fields_sql("text", "plan_id", "currency")}, tier::INTEGER AS tier,
       {typed("(x ->> 'start')", "bigint")} AS start_minute,
       {typed("(x ->> 'interval')", "bigint")} AS interval_minutes,
       {typed("(x ->> 'rate')", "double")} AS rate,
       count(DISTINCT last_updated) AS snapshots, min(last_updated) AS first_seen, max(last_updated) AS last_seen
FROM (SELECT e, last_updated, unnest(tiers) AS x, generate_subscripts(tiers, 1) AS tier FROM plans) GROUP BY ALL"""
