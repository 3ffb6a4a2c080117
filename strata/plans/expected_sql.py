"""Building blocks for the ``expected_sql`` modules.

Beside each package's queries, such a module states their results in DuckDB SQL over the raw tables,
in the most direct way and with no regard for scale. The tests compare the queries with it.
"""

from __future__ import annotations

_INTEGER_PATTERN = "[+-]?[0-9]+"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def trim_sql(text: str) -> str:
    """SQL for ``text`` without the white space around it."""
    return rf"regexp_replace({text}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def typed(text: str, kind: str) -> str:
    """SQL that reads ``text`` as ``int``, ``bigint``, ``double``, ``money``, ``flag`` or ``timestamp``."""
    value = trim_sql(text)
    if kind == "flag":
        word = f"lower({value})"
        return f"CASE WHEN {word} IN ('true', '1') THEN true WHEN {word} IN ('false', '0') THEN false END"
    form, conversion = {
        "int": (_INTEGER_PATTERN, f"try_cast({value} AS INTEGER)"),
        "bigint": (_INTEGER_PATTERN, f"try_cast({value} AS BIGINT)"),
        # Adding zero turns -0.0 into the 0.0 that it equals, which matters where rows are compared as text.
        "double": (
            _NUMBER_PATTERN,
            f"nullif(nullif(try_cast({value} AS DOUBLE), 'inf'), '-inf') + 0",
        ),
        "money": (_NUMBER_PATTERN, f"try_cast({value} AS DECIMAL(10,4))"),
        "timestamp": (
            _TIMESTAMP_PATTERN,
            f"try_strptime({value}, '%Y-%m-%d %H:%M:%S')",
        ),
    }[kind]
    return f"CASE WHEN regexp_full_match({value}, '{form}') THEN {conversion} END"


def percentage_sql(part: str, whole: str, precision: int = 5) -> str:
    """SQL for an exact percentage of non-negative amounts, rounded half up to two decimals."""
    part, whole = (f"CAST(({amount}) * 10000 AS HUGEINT)" for amount in (part, whole))
    hundredths = f"CAST(({part} * 100000 // nullif({whole}, 0) + 5) // 10 AS BIGINT)"
    return f"CAST({hundredths} * 0.01 AS DECIMAL({precision},2))"


def envelopes(table: str, stamp_kind: str, list_path: str) -> str:
    """Common table expressions ``files`` (one row per path), ``readable`` and ``elements`` (JSON in ``e``)."""
    return f"""
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM (SELECT DISTINCT * FROM {table})
),
opened AS (
    SELECT * EXCLUDE (body, document), CASE WHEN json_array_length(document) = 1 THEN document -> 0 END AS envelope
    FROM documents
),
files AS (
    SELECT *,
           {typed("(envelope ->> 'last_updated')", stamp_kind)} AS last_updated,
           coalesce(json_extract(json_extract(envelope, {list_path}), '$[*]'), []) AS entries
    FROM opened
),
readable AS (SELECT * FROM files WHERE last_updated IS NOT NULL),
elements AS (
    SELECT * FROM (
        SELECT * EXCLUDE (envelope, entries), unnest(entries) AS e, generate_subscripts(entries, 1) AS place
        FROM readable
    ) WHERE json_type(e) = 'OBJECT'
)"""


def field_counts_sql(files: str, feed: str, is_known: str) -> str:
    """SQL for how often each field occurs in the elements of each known ``feed``, after :func:`envelopes`."""
    return f"""
WITH {files},
named AS (SELECT {feed}, last_updated, e, unnest(json_keys(e)) AS field FROM elements WHERE {is_known}),
totals AS (SELECT {feed}, count(*) AS total FROM elements GROUP BY {feed})
SELECT {feed}, field, count(*) AS present, count(*) FILTER (json_type(e, '/' || field) = 'NULL') AS null_values,
       total - count(*) AS absent, min(last_updated) AS first_seen, max(last_updated) AS last_seen,
       min(last_updated) > min(min(last_updated)) OVER (PARTITION BY {feed}) AS added
FROM named JOIN totals USING ({feed}) GROUP BY {feed}, field, total"""


def connected_components_sql(edges: str) -> str:
    """Recursive common table expressions that end in ``labelled (member, label)``, from ``edges (a, b)``."""
    return f"""
both_ways AS (SELECT a, b FROM {edges} UNION SELECT b, a FROM {edges}),
reached(member, origin) AS (
    SELECT a, a FROM both_ways GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN both_ways ON a = member AND b > origin
),
labelled AS (SELECT member, min(origin) AS label FROM reached GROUP BY member)"""
