"""Schema drift detection: discover a source's fields and when they first appeared, without a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.operators.quality import deduplicate_by_key
from strata.runtime import materialize
from strata.sources.envelopes import Provider


def detect_field_drift(provider: Provider, files_df: DataFrame) -> DataFrame:
    """Return present, null and absent counts, with first and last seen times, for each feed and observed field."""
    feed_column = provider.feed_column
    exploded_df = provider.untyped_elements(
        deduplicate_by_key(files_df, "file_path")
    ).select(
        feed_column,
        "last_updated",
        F.posexplode_outer("element").alias("place", "field", "value"),
    )
    field_stats_df = exploded_df.groupBy(feed_column, "field").agg(
        F.expr("count(*) AS present"),
        F.expr("count_if(value IS NULL) AS null_values"),
        F.expr("min(last_updated) AS first_seen"),
        F.expr("max(last_updated) AS last_seen"),
        # Count each element only under its first field (null if empty), so the counts sum to the feed total.
        F.expr("count_if(coalesce(place, 0) = 0) AS elements"),
    )
    field_stats_df = materialize(field_stats_df, "feed-fields")
    feed_stats_df = field_stats_df.groupBy(feed_column).agg(
        F.expr("sum(elements) AS all_elements"),
        F.expr("min(first_seen) FILTER (WHERE field IS NOT NULL) AS began"),
    )
    return lookup_join(
        field_stats_df.filter("field IS NOT NULL"), feed_stats_df, feed_column
    ).selectExpr(
        feed_column,
        "field",
        "present",
        "null_values",
        "all_elements - present AS absent",
        "first_seen",
        "last_seen",
        "first_seen > began AS added",
    )
