"""Expected final results of the streaming queries, as DuckDB batch SQL over the full input."""

from strata.plans.bikes.expected_sql import (
    FILES,
    KNOWN_FEED,
    LATEST_FIRST_ORDER,
    feed_elements_sql,
)
from strata.plans.shop.expected_sql import BAND, typed_columns

INGESTED_FILES = f"""
WITH {FILES}
SELECT feed, last_updated, false AS quarantined, count(*) AS files, sum(len(entries))::BIGINT AS elements
FROM readable WHERE {KNOWN_FEED} GROUP BY feed, last_updated
UNION ALL
SELECT feed, NULL, true, count(*), 0 FROM files WHERE last_updated IS NULL OR NOT {KNOWN_FEED} GROUP BY feed"""

LATEST_STATION_READINGS = f"""
WITH {FILES}
SELECT station_id, num_bikes_available, num_ebikes_available, num_docks_available, is_renting, last_reported,
       last_updated
FROM {feed_elements_sql("station_status")} WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY {LATEST_FIRST_ORDER}) = 1"""

HOURLY_STATION_AVAILABILITY = f"""
WITH {FILES}
SELECT station_id, date_trunc('hour', make_timestamp(last_updated * 1000000)) AS hour_start, count(*) AS readings,
       count(*) FILTER (bikes = 0) AS empty_readings, min(bikes) AS min_bikes, max(bikes) AS max_bikes,
       avg(bikes) AS mean_bikes
FROM (SELECT DISTINCT station_id, last_updated, num_bikes_available AS bikes FROM {feed_elements_sql("station_status")})
WHERE station_id IS NOT NULL AND bikes >= 0 GROUP BY 1, 2"""

UPTIME_PERIODS = f"""
WITH {FILES},
polls AS (SELECT DISTINCT feed, area, last_updated FROM readable WHERE feed IN ('bike_status', 'station_status')),
gaps AS (
    SELECT *, last_updated - lag(last_updated) OVER (PARTITION BY feed, area ORDER BY last_updated) AS gap FROM polls
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY feed, area ORDER BY last_updated) AS period FROM gaps
)
SELECT feed, area, min(last_updated) AS first_update, max(last_updated) AS last_update, count(*) AS snapshots
FROM numbered GROUP BY feed, area, period"""

CURRENT_BAND_COUNTS = f"""
WITH newest AS (
    SELECT {typed_columns("orders")} FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY dat_ref_carga DESC) = 1
)
SELECT {BAND} AS sigla, count(*) AS ordens
FROM newest WHERE order_status = 'delivered' AND sigla IS NOT NULL GROUP BY 1"""
