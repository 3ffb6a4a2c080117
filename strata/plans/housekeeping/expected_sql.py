"""Expected results of the housekeeping queries, written in DuckDB SQL."""

RETENTION_DECISIONS = """
WITH files AS (
    SELECT 'bikes' AS source, file_path AS file,
           CASE WHEN feed IN ('bike_status', 'station_status') THEN 7
                WHEN feed IN ('station_information', 'system_pricing_plan', 'vehicle_types') THEN 2 END AS keep_days
    FROM bike_feed_files
    UNION SELECT 'catalog', file_path, 7 FROM film_catalog_files
    UNION SELECT 'brewery', run_id || '/' || file_name, 1 FROM brewery_listings
)
SELECT source, file,
       try_strptime(regexp_extract(string_split(file, '/')[-1], '[0-9]{4}_[0-9]{2}_[0-9]{2}'), '%Y_%m_%d')::DATE
           AS file_date,
       keep_days, coalesce(file_date < DATE '2025-03-10' - keep_days, false) AS expired
FROM files"""

_COLUMN_COUNTS = {"shop_orders": 9, "shop_payments": 6, "shop_sellers": 5}

TABLE_INVENTORY = (
    "".join(
        f"""SELECT 'bronze' AS layer, '{table}' AS table_name, count(*) AS row_count, {column_count} AS column_count,
               max(dat_ref_carga) AS latest_load FROM {table}
        UNION ALL
        SELECT 'silver', '{table}', count(*), {column_count}, max(dat_ref_carga) FROM {table}
        WHERE dat_ref_carga = (SELECT max(dat_ref_carga) FROM {table})
        UNION ALL """
        for table, column_count in _COLUMN_COUNTS.items()
    )
    + "SELECT 'gold', 'seller_totals', 0, 3, NULL"
)
