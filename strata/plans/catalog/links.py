"""Link analysis over the catalogue's current entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.operators.joins import lookup_join, union_all
from strata.operators.quality import drop_null_keys
from strata.operators.snapshots import get_latest_per_key
from strata.plans.catalog.endpoints import (
    CATALOG,
    ARRAY_LINK_FIELDS,
    SCALAR_LINK_FIELDS,
)
from strata.plans.snapshot_loads import filter_valid_snapshots
from strata.runtime import materialize
from strata.sources.envelopes import LISTING_ORDER, Feed

FILM_MEMBER_ENDPOINTS = ("people", "species", "locations", "vehicles")
ENTRY_COLUMNS = (
    "endpoint",
    "id",
    "url",
    "title",
    *ARRAY_LINK_FIELDS,
    *SCALAR_LINK_FIELDS,
)


def get_current_entries(files_df: DataFrame) -> DataFrame:
    """Compute all endpoints' silver rows in one scan of the files, keeping endpoint, id, url, title and links."""
    fields = {
        name: field
        for endpoint in CATALOG.feeds
        for name, field in endpoint.fields.items()
    }

    def null_unless_configured(name: str) -> Column:
        endpoints_with_field = [
            endpoint.name for endpoint in CATALOG.feeds if name in endpoint.fields
        ]
        return F.when(F.col("endpoint").isin(endpoints_with_field), F.col(name)).alias(
            name
        )

    endpoint_files_df = files_df.filter(F.col("endpoint").isin(CATALOG.names))
    elements_df = drop_null_keys(
        CATALOG.elements(
            endpoint_files_df, Feed("catalog", "id", fields), keep=["endpoint"]
        ),
        "id",
    )
    order_by = ["last_updated", *LISTING_ORDER]
    snapshot_key = F.concat_ws(" at ", "endpoint", "last_updated").alias("snapshot")
    snapshots_df = elements_df.select(
        "endpoint", snapshot_key, *map(null_unless_configured, fields), *order_by
    )
    valid_df = filter_valid_snapshots(
        snapshots_df,
        list(fields),
        "catalog",
        keep=[*ENTRY_COLUMNS, *order_by],
        snapshot="snapshot",
    )
    return materialize(
        get_latest_per_key(valid_df, ["endpoint", "id"], order_by).select(
            *ENTRY_COLUMNS
        ),
        "catalog-entries",
    )


def explode_links(entries_df: DataFrame) -> DataFrame:
    """Explode the link fields into one row per entry, ``field`` and distinct non-null ``link``."""
    array_exprs = [f"'{name}', array_distinct({name})" for name in ARRAY_LINK_FIELDS]
    scalar_exprs = [f"'{name}', array({name})" for name in SCALAR_LINK_FIELDS]
    return (
        entries_df.selectExpr(
            "endpoint",
            "id",
            "url",
            f"explode(map({', '.join(array_exprs + scalar_exprs)})) AS (field, links)",
        )
        .selectExpr("endpoint", "id", "url", "field", "explode(links) AS link")
        .filter("link IS NOT NULL")
    )


def find_broken_links(entries_df: DataFrame) -> DataFrame:
    """Return links that match no entry's URL, labelled ``bare`` if they end in a slash and ``dangling`` otherwise."""
    unmatched_df = lookup_join(
        explode_links(entries_df),
        _get_distinct_urls(entries_df).toDF("link"),
        "link",
        "left_anti",
    )
    return unmatched_df.selectExpr(
        "endpoint",
        "id",
        "field",
        "link",
        "IF(link LIKE '%/', 'bare', 'dangling') AS problem",
    )


def count_film_members(entries_df: DataFrame) -> DataFrame:
    """Count each film's distinct people, species, locations and vehicles, following links in either direction.

    Many entries may share a URL, so members are aggregated by URL before joining to avoid join fan-out.
    A film's total is the members that link to it, plus those it links to that do not link back.
    """
    films_df = entries_df.filter("endpoint = 'films'")
    members_df = entries_df.filter(F.col("endpoint").isin(*FILM_MEMBER_ENDPOINTS))
    url_counts_df = members_df.groupBy("endpoint", "url").agg(
        F.count("*").alias("holders")
    )
    inbound_counts_df = (
        explode_links(members_df)
        .filter("field = 'films'")
        .groupBy("endpoint", "url", F.col("link").alias("film_url"))
        .agg(F.count("*").alias("naming"))
    )

    inbound_totals_df = inbound_counts_df.groupBy("endpoint", "film_url").agg(
        F.sum("naming").alias("members")
    )
    inbound_df = films_df.selectExpr("id", "url AS film_url").join(
        inbound_totals_df, "film_url"
    )
    outbound_df = explode_links(films_df).selectExpr(
        "id", "url AS film_url", "field AS endpoint", "link AS url"
    )
    outbound_df = lookup_join(
        lookup_join(outbound_df, url_counts_df, ["endpoint", "url"]),
        inbound_counts_df,
        ["endpoint", "url", "film_url"],
        "left",
    )
    outbound_only_df = outbound_df.withColumn(
        "members", F.expr("holders - coalesce(naming, 0)")
    )

    count_exprs = [
        F.sum(F.when(F.col("endpoint") == name, F.col("members"))).alias(name)
        for name in FILM_MEMBER_ENDPOINTS
    ]
    member_counts_df = (
        union_all([inbound_df, outbound_only_df]).groupBy("id").agg(*count_exprs)
    )
    return (
        films_df.select("id", "title")
        .join(member_counts_df, "id", "left")
        .fillna(0, list(FILM_MEMBER_ENDPOINTS))
    )


def find_connected_components(entries_df: DataFrame) -> DataFrame:
    """Return each URL with the smallest URL and the size of its connected component in the link graph."""
    urls_df = _get_distinct_urls(entries_df)
    edges_df = lookup_join(
        explode_links(entries_df), urls_df.toDF("link"), "link", "left_semi"
    )
    components_df = connected_components(edges_df, "url", "link").withColumnRenamed(
        "member", "url"
    )
    return urls_df.join(components_df, "url", "left").selectExpr(
        "url",
        "coalesce(group_id, url) AS group_url",
        "coalesce(group_size, 1) AS group_size",
    )


def _get_distinct_urls(entries_df: DataFrame) -> DataFrame:
    return entries_df.select("url").filter("url IS NOT NULL").distinct()
