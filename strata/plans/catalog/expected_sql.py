"""Expected results of the catalogue queries, written in DuckDB SQL."""

from __future__ import annotations

from strata.plans.expected_sql import (
    connected_components_sql,
    envelopes,
    field_counts_sql,
    typed,
)

_FILES = envelopes("film_catalog_files", "double", "'$.data'")

# Fields per endpoint. A [] suffix marks an array of links.
_FIELDS = {
    "films": "id title original_title original_title_romanised image movie_banner description director producer "
    "release_date running_time rt_score people[] species[] locations[] vehicles[] url",
    "people": "id name gender age eye_color hair_color films[] species[] url",
    "locations": "id name climate terrain surface_water residents[] films[] url",
    "species": "id name classification eye_colors hair_colors people[] films[] url",
    "vehicles": "id name description vehicle_class length pilot films[] url",
}

_UPDATED_TS = "make_timestamp(round(last_updated * 1000000)::BIGINT)"


def _columns_sql(endpoint: str) -> str:
    json_paths = {
        field.removesuffix("[]"): field.replace("[]", "[*]")
        for field in _FIELDS[endpoint].split()
    }
    return ", ".join(
        f"CASE WHEN json_type(e, '$.{name}') != 'NULL' THEN json_extract_string(e, '$.{path}') END AS {name}"
        for name, path in json_paths.items()
    )


def _keyed_elements_sql(endpoint: str) -> str:
    return f"""(SELECT {_columns_sql(endpoint)}, last_updated, landed_at, file_path, place
        FROM elements WHERE endpoint = '{endpoint}' AND (e ->> 'id') IS NOT NULL)"""


def _current_rows_sql(endpoint: str) -> str:
    return f"""
    SELECT * EXCLUDE (landed_at, file_path, place), {_UPDATED_TS} AS last_updated_ts,
           {_UPDATED_TS}::DATE AS date_ref_carga
    FROM {_keyed_elements_sql(endpoint)}
    WHERE last_updated IN (
        SELECT last_updated FROM (SELECT DISTINCT * EXCLUDE (landed_at, file_path, place) FROM {_keyed_elements_sql(endpoint)})
        GROUP BY last_updated HAVING count(*) >= 2)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, file_path DESC, place DESC) = 1"""


BRONZE_ENVELOPES = f"""
WITH {_FILES}
SELECT file_path, endpoint, envelope ->> 'type' AS type, {typed("(envelope ->> 'ttl')", "bigint")} AS ttl,
       {typed("(envelope ->> 'version')", "double")} AS version, last_updated, {_UPDATED_TS} AS last_updated_ts,
       len(entries) AS elements
FROM readable WHERE endpoint IN {tuple(_FIELDS)}"""

CURRENT_FILMS = f"WITH {_FILES} {_current_rows_sql('films')}"
CURRENT_PEOPLE = f"WITH {_FILES} {_current_rows_sql('people')}"
CURRENT_LOCATIONS = f"WITH {_FILES} {_current_rows_sql('locations')}"
CURRENT_SPECIES = f"WITH {_FILES} {_current_rows_sql('species')}"
CURRENT_VEHICLES = f"WITH {_FILES} {_current_rows_sql('vehicles')}"

_ALL_ROWS = " UNION ALL ".join(
    f"""SELECT '{endpoint}' AS endpoint, last_updated, landed_at, id,
               to_json(struct_pack(*COLUMNS(* EXCLUDE (landed_at, file_path, place))))::VARCHAR AS content
        FROM {_keyed_elements_sql(endpoint)}""" for endpoint in _FIELDS
)

RUN_LOG_AFTER_TWO_RUNS = f"""
WITH {_FILES}, all_rows AS ({_ALL_ROWS}),
runs(run, cutoff) AS (VALUES (1, epoch(TIMESTAMP '2025-03-10')), (2, 'inf'::DOUBLE)),
bronze AS (
    SELECT endpoint, run, cutoff, max(last_updated) AS last_updated, count(*) AS stored
    FROM readable JOIN runs ON epoch(landed_at) < cutoff GROUP BY ALL
),
upserted AS (
    SELECT DISTINCT endpoint, run, id FROM all_rows JOIN bronze USING (endpoint, last_updated)
    WHERE epoch(landed_at) < cutoff QUALIFY count(DISTINCT content) OVER (PARTITION BY endpoint, run) >= 2
),
marked AS (SELECT *, run = min(run) OVER (PARTITION BY endpoint, id) AS is_new FROM upserted)
SELECT name AS endpoint, n AS run,
       (SELECT coalesce(max(stored), 0) FROM bronze WHERE endpoint = name AND run = n) AS bronze_rows,
       (SELECT count(*) FROM marked WHERE endpoint = name AND run = n AND is_new) AS inserted,
       (SELECT count(*) FROM marked WHERE endpoint = name AND run = n AND NOT is_new) AS updated,
       (SELECT count(*) FROM marked WHERE endpoint = name AND run <= n AND is_new) AS silver_rows
FROM (SELECT unnest({list(_FIELDS)}) AS name, run AS n FROM runs)"""

FILM_RATINGS = f"""
WITH {_FILES}
SELECT DISTINCT last_updated, e ->> 'id' AS id, e ->> 'title' AS film_title, e ->> 'rt_score' AS score,
       e ->> 'Age Rating' AS age_rating
FROM elements WHERE endpoint = 'films' AND (e ->> 'id') IS NOT NULL"""

_ENTRIES = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS endpoint, * FROM ({_current_rows_sql(name)})"
    for name in _FIELDS
)
_LINKS = " UNION ".join(
    f"SELECT endpoint, id, url, '{name.strip('[]')}' AS field, unnest({name}) AS link FROM catalog"
    for name in (
        "people",
        "species",
        "locations",
        "vehicles",
        "residents",
        "films",
        "[pilot]",
    )
)
_CATALOG = f"{_FILES}, catalog AS MATERIALIZED ({_ENTRIES}), links AS ({_LINKS})"

BROKEN_LINKS = f"""
WITH {_CATALOG}
SELECT endpoint, id, field, link, CASE WHEN ends_with(link, '/') THEN 'bare' ELSE 'dangling' END AS problem
FROM links WHERE link IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog WHERE catalog.url = link)"""

FILM_MEMBER_COUNTS = f"""
WITH {_CATALOG},
belongs AS (
    SELECT l.id AS film, m.endpoint AS kind, m.id AS member
    FROM links l JOIN catalog m ON l.link = m.url AND l.field = m.endpoint WHERE l.endpoint = 'films'
    UNION
    SELECT f.id, l.endpoint, l.id
    FROM links l JOIN catalog f ON l.link = f.url WHERE l.field = 'films' AND f.endpoint = 'films'
)
SELECT id, title, count(*) FILTER (kind = 'people') AS people, count(*) FILTER (kind = 'species') AS species,
       count(*) FILTER (kind = 'locations') AS locations, count(*) FILTER (kind = 'vehicles') AS vehicles
FROM catalog LEFT JOIN belongs ON film = id WHERE endpoint = 'films' GROUP BY id, title"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {_CATALOG},
edges AS (
    SELECT url AS a, link AS b FROM links WHERE url IS NOT NULL AND link IN (SELECT url FROM catalog)
    UNION ALL SELECT url, url FROM catalog WHERE url IS NOT NULL
),
{connected_components_sql("edges")}
SELECT member AS url, label AS group_url, count(*) OVER (PARTITION BY label) AS group_size FROM labelled"""

FIELD_DRIFT = field_counts_sql(_FILES, "endpoint", f"endpoint IN {tuple(_FIELDS)}")

FILM_SCORE_HISTORY = f"""
WITH {_FILES},
listed AS (
    SELECT e ->> 'id' AS id, e ->> 'rt_score' AS score, e ->> 'title' AS film_title, e ->> 'Age Rating' AS age_rating,
           {typed("(envelope ->> 'version')", "double")} AS version, elements.last_updated, file_path, place
    FROM elements JOIN readable USING (file_path) WHERE elements.endpoint = 'films' AND (e ->> 'id') IS NOT NULL
),
accepted AS (
    SELECT * FROM listed WHERE last_updated IN (
        SELECT last_updated FROM (SELECT DISTINCT * EXCLUDE (file_path, place) FROM listed)
        GROUP BY last_updated HAVING count(*) >= 2)
)
SELECT DISTINCT * EXCLUDE (file_path, place) FROM accepted
QUALIFY score IS NULL
     OR row_number() OVER (PARTITION BY id, score ORDER BY last_updated DESC, file_path DESC, place DESC) = 1"""
