"""Validation, cleaning and aggregation of brewery listings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.geo import MAX_LATITUDE, MAX_LONGITUDE, parse_coordinate
from strata.functions.text import (
    digits_only,
    join_parts,
    normalize_code,
    normalize_name,
)
from strata.operators.aggregates import open_pivot_count, pivot_count
from strata.operators.components import connected_components
from strata.operators.joins import lookup_join
from strata.operators.quality import drop_null_keys, log_findings
from strata.operators.snapshots import (
    get_previous_batch,
    diff_snapshots,
    get_latest_per_key,
    get_latest_batch,
)
from strata.runtime import materialize
from strata.sources.inputs import InputTable

# The fields of a raw listing, all read as strings.
RAW_FIELDS = (
    "id name brewery_type address_1 address_2 address_3 city state_province postal_code country "
    "longitude latitude phone website_url state street"
).split()
RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_FIELDS)

# The landed listings, with run and source file metadata.
LISTINGS = InputTable(
    "brewery_listings",
    f"{RAW_SCHEMA}, run_id bigint, load_date date, file_name string, announced_total bigint",
)

# The brewery types defined by the source.
BREWERY_TYPES = (
    "micro nano regional brewpub large planning bar contract proprietor closed".split()
)

# Ordering columns for deduplication: the row with the highest values is the current one for its id.
RECENCY_COLUMNS = ("date_ref_carga", "run_id")

MIN_PHONE_DIGITS = 7


def validate_runs(listings: DataFrame, *, check_totals: bool = False) -> DataFrame:
    """Return each run's ``load_date``, ``landed_rows``, ``announced_total``, ``keyed_rows`` and ``outcome``.

    The outcome is ``incomplete`` if ``check_totals`` is set and the row count differs from ``announced_total``,
    ``duplicate_id`` if an id repeats within the run (null counts as an id), and otherwise ``loaded``.
    """
    id_counts = listings.groupBy("run_id", "id").agg(
        F.expr("count(*) AS copies"),
        F.expr("max(load_date) AS load_date"),
        F.expr("max(announced_total) AS announced"),
    )
    outcome = (
        F.when(
            F.lit(check_totals) & F.expr("sum(copies) IS DISTINCT FROM max(announced)"),
            "incomplete",
        )
        .when(F.expr("max(copies) > 1"), "duplicate_id")
        .otherwise("loaded")
    )
    return id_counts.groupBy("run_id").agg(
        F.expr("max(load_date) AS load_date"),
        F.expr("sum(copies) AS landed_rows"),
        F.expr("max(announced) AS announced_total"),
        F.expr("count(id) AS keyed_rows"),
        outcome.alias("outcome"),
    )


def filter_accepted_listings(listings: DataFrame, run_checks: DataFrame) -> DataFrame:
    """Return listings from accepted runs and log rejected runs, given the stored result of :func:`validate_runs`."""
    rejected_runs = run_checks.filter("outcome != 'loaded'").select(
        "run_id", "outcome", "landed_rows", "announced_total"
    )
    log_findings(
        rejected_runs, "Refused brewery run %s as %s: %s rows landed, %s announced"
    )
    return lookup_join(listings, rejected_runs.select("run_id"), "run_id", "left_anti")


def clean_listings(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize names, combine address lines, parse coordinates and drop ``state_province`` (a copy of ``state``)."""
    return listings.select(
        "run_id",
        "id",
        normalize_name("name").alias("name"),
        normalize_code("brewery_type").alias("brewery_type"),
        join_parts("address_1", "address_2", "address_3").alias("address"),
        *(
            normalize_name(column).alias(column)
            for column in ("street", "city", "state")
        ),
        "postal_code",
        normalize_name("country").alias("country"),
        parse_coordinate("latitude", MAX_LATITUDE).alias("latitude"),
        parse_coordinate("longitude", MAX_LONGITUDE).alias("longitude"),
        "phone",
        "website_url",
        F.expr("load_date AS date_ref_carga"),
        *keep,
    )


def build_history_rows(listings: DataFrame) -> DataFrame:
    """Return the cleaned listings from runs with no duplicate ids."""
    return clean_listings(
        filter_accepted_listings(
            listings, materialize(validate_runs(listings), "brewery-runs")
        )
    )


def get_current_rows(history: DataFrame) -> DataFrame:
    """Return the latest history row for each non-null id."""
    return get_latest_per_key(drop_null_keys(history, "id"), "id", RECENCY_COLUMNS)


def compute_daily_changes(history: DataFrame) -> DataFrame:
    """Classify each id as inserted, updated, unchanged or absent, using its latest row on each of the last two days."""

    def build_snapshot(daily_batch: DataFrame) -> DataFrame:
        return get_current_rows(daily_batch).drop(*RECENCY_COLUMNS)

    return diff_snapshots(
        build_snapshot(get_previous_batch(history, "date_ref_carga")),
        build_snapshot(get_latest_batch(history, "date_ref_carga")),
        "id",
    )


def find_duplicate_ids(listings: DataFrame) -> DataFrame:
    """Return the ids duplicated within a run, with counts of their ``occurrences`` and distinct ``versions``."""
    return (
        listings.groupBy("run_id", *RAW_FIELDS)
        .agg(F.count("*").alias("copies"))
        .groupBy("run_id", "id")
        .agg(F.sum("copies").alias("occurrences"), F.count("*").alias("versions"))
        .filter("occurrences > 1")
    )


def pivot_types_by_country(history: DataFrame, run_date: dt.date) -> DataFrame:
    """Count breweries per country, in total and by type, using only the latest load to avoid double counting."""
    pivot_columns = {name: name for name in BREWERY_TYPES}
    counts = pivot_count(
        get_latest_batch(history, "date_ref_carga"),
        "country",
        "brewery_type",
        pivot_columns,
    )
    return counts.withColumn("dat_ref_carga", F.lit(run_date))


def pivot_all_types_by_country(history: DataFrame, run_date: dt.date) -> DataFrame:
    """Like :func:`pivot_types_by_country`, but with a column per type in the latest load, including unknown types."""
    counts = open_pivot_count(
        get_latest_batch(history, "date_ref_carga"), "country", "brewery_type"
    )
    return counts.withColumn("dat_ref_carga", F.lit(run_date))


def group_duplicate_businesses(breweries: DataFrame) -> DataFrame:
    """Group ids linked transitively by shared phone numbers or websites, returning ``id, group_id, group_size``."""
    phone = digits_only("phone")
    website = normalize_code("website_url")
    match_keys = F.array(
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
        F.when(website != "", website),
    )
    contacts = breweries.select("id", F.posexplode(match_keys).alias("kind", "contact"))
    contacts = materialize(contacts.filter("contact IS NOT NULL"), "brewery-contacts")
    # Link each id to the minimum id with the same contact, which connects the group without generating all pairs.
    contact_groups = contacts.groupBy("kind", "contact").agg(
        F.min("id").alias("first_id"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        contacts, contact_groups.filter("holders > 1"), ["kind", "contact"]
    )
    return connected_components(edges, "id", "first_id").withColumnRenamed(
        "member", "id"
    )
