"""DuckDB SQL that computes the expected results of the brewery queries."""

from __future__ import annotations

from strata.plans.expected_sql import connected_components_sql, typed


def _clean_text_sql(column: str) -> str:
    words = f"list_filter(string_split({column}, ' '), lambda w: w != '')"
    capitalised = f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || lower(w[2:])), ' ')"
    return f"CASE WHEN {column} IS NOT NULL THEN coalesce({capitalised}, '') END AS {column}"


def _clean_coordinate_sql(column: str, max_degrees: int) -> str:
    degrees = typed(f"replace({column}, ',', '.')", "double")
    return f"CASE WHEN abs({degrees}) > {max_degrees} THEN 0 ELSE {degrees} END AS {column}"


_HISTORY = f"""
history AS (
    SELECT run_id, id, {_clean_text_sql("name")}, lower(trim(brewery_type, ' ')) AS brewery_type,
           concat_ws(' | ', address_1, address_2, address_3) AS address,
           {_clean_text_sql("street")}, {_clean_text_sql("city")}, {_clean_text_sql("state")}, postal_code, {_clean_text_sql("country")},
           {_clean_coordinate_sql("latitude", 90)}, {_clean_coordinate_sql("longitude", 180)}, phone, website_url,
           load_date AS date_ref_carga
    FROM brewery_listings
    WHERE run_id NOT IN (SELECT run_id FROM brewery_listings GROUP BY run_id, id HAVING count(*) > 1)
)"""

_CURRENT = f"""{_HISTORY},
breweries AS (
    SELECT * EXCLUDE (run_id) FROM history WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY date_ref_carga DESC, run_id DESC) = 1
)"""

_TYPES = (
    "micro nano regional brewpub large planning bar contract proprietor closed".split()
)

FILE_SIZES_AND_TOTALS = """
WITH files AS (SELECT run_id, count(*) AS rows_per_file FROM brewery_listings GROUP BY run_id, file_name),
runs AS (
    SELECT run_id, count(*) AS landed_total, max(announced_total) AS announced_total
    FROM brewery_listings GROUP BY run_id
)
SELECT run_id, rows_per_file, count(*) AS files, landed_total, announced_total,
       landed_total = announced_total AS complete
FROM files JOIN runs USING (run_id) GROUP BY ALL"""

DUPLICATE_IDS = """
SELECT run_id, id, count(*) AS occurrences,
       count(DISTINCT (name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
                       country, longitude, latitude, phone, website_url, state, street)) AS versions
FROM brewery_listings GROUP BY run_id, id HAVING count(*) > 1"""

DAILY_HISTORY = f"WITH {_HISTORY} SELECT * FROM history"

CURRENT_BREWERIES = f"WITH {_CURRENT} SELECT * FROM breweries"

TYPES_BY_COUNTRY = f"""
WITH {_HISTORY}
SELECT country, count(*) AS total,
       {", ".join(f"count(*) FILTER (brewery_type = '{name}') AS {name}" for name in _TYPES)},
       DATE '2025-03-10' AS dat_ref_carga
FROM history WHERE date_ref_carga = (SELECT max(date_ref_carga) FROM history) GROUP BY country"""

DYNAMIC_PIVOT_CELLS = f"""
WITH {_HISTORY}, newest AS (SELECT * FROM history WHERE date_ref_carga = (SELECT max(date_ref_carga) FROM history))
SELECT country, kind AS brewery_type, count(*) FILTER (newest.brewery_type IS NOT DISTINCT FROM kind) AS listings,
       count(*) AS total
FROM newest, (SELECT DISTINCT brewery_type AS kind FROM newest) GROUP BY country, kind"""

LISTINGS_PER_COUNTRY = f"WITH {_HISTORY} SELECT country, count(*) AS listings FROM history GROUP BY country"

DISTINCT_COUNTRIES = f"WITH {_HISTORY} SELECT DISTINCT country FROM history"

RUN_LOG = """
WITH runs AS (
    SELECT run_id, max(load_date) AS load_date, count(*) AS landed_rows,
           CASE WHEN count(*) != max(announced_total) THEN 'incomplete'
                WHEN count(*) != count(DISTINCT [id]) THEN 'duplicate_id'
                ELSE 'loaded' END AS outcome
    FROM brewery_listings GROUP BY run_id
),
loaded AS (
    SELECT run_id, row_number() OVER (PARTITION BY id ORDER BY runs.load_date, run_id) AS nth
    FROM brewery_listings JOIN runs USING (run_id) WHERE outcome = 'loaded' AND id IS NOT NULL
)
SELECT run_id, load_date, landed_rows, outcome, count(*) FILTER (nth = 1) AS inserted,
       count(*) FILTER (nth > 1) AS updated
FROM runs LEFT JOIN loaded USING (run_id) GROUP BY ALL"""

_COMPARED_COLUMNS = "address brewery_type city country latitude longitude name phone postal_code state street website_url"
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(old.{name} IS DISTINCT FROM new.{name}, '{name}', NULL)"
    for name in _COMPARED_COLUMNS.split()
)

DAILY_CHANGES = f"""
WITH {_HISTORY},
days AS (SELECT *, dense_rank() OVER (ORDER BY date_ref_carga DESC) AS age FROM history),
states AS (FROM days WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id, age ORDER BY run_id DESC) = 1),
compared AS (
    SELECT id, old.id IS NULL AS is_new, new.id IS NULL AS is_gone,
           list_filter([{_CHANGED_COLUMN_EXPRS}], lambda label: label IS NOT NULL) AS differing
    FROM (FROM states WHERE age = 2) old FULL JOIN (FROM states WHERE age = 1) new USING (id)
)
SELECT id,
       CASE WHEN is_new THEN 'inserted' WHEN is_gone THEN 'absent' WHEN len(differing) > 0 THEN 'updated'
            ELSE 'unchanged' END AS change,
       CASE WHEN is_new OR is_gone THEN [] ELSE differing END AS changed_columns
FROM compared"""

DUPLICATE_BUSINESS_GROUPS = f"""
WITH RECURSIVE {_CURRENT},
contacts AS (
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits, lower(trim(website_url, ' ')) AS site FROM breweries
),
edges AS (
    SELECT x.id AS a, y.id AS b
    FROM contacts x JOIN contacts y USING (digits) WHERE x.id != y.id AND length(digits) >= 7
    UNION ALL SELECT x.id, y.id FROM contacts x JOIN contacts y USING (site) WHERE x.id != y.id AND site != ''
),
{connected_components_sql("edges")}
SELECT member AS id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size FROM labelled"""
