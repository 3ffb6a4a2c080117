"""Data quality and freshness reports for the bike-share feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.times import zone_date
from strata.operators.joins import union_all
from strata.plans import LOAD_ZONE
from strata.plans.bikes.feeds import BIKES, POLL_SECONDS, BikeFeed
from strata.plans.snapshot_loads import MIN_SNAPSHOT_ROWS


def build_snapshot_report(files_df: DataFrame) -> DataFrame:
    """Return data quality metrics for each snapshot and whether it meets the minimum row count.

    The metrics are counts of files, elements, distinct rows, null keys and conflicting keys.
    """
    snapshot_keys = ["feed", "last_updated"]
    return (
        union_all(_parse_distinct_entries(files_df, feed) for feed in BIKES.feeds)
        .groupBy(*snapshot_keys, "key")
        .agg(
            F.expr("count(size) AS files"),
            F.expr("sum(size) AS size"),
            F.expr("count_if(size IS NULL) AS versions"),
        )
        .groupBy(*snapshot_keys)
        .agg(
            F.expr("sum(files) AS files"),
            F.expr("sum(size) AS elements"),
            F.expr("sum(versions) AS distinct_rows"),
            F.expr("sum(versions) FILTER (WHERE key IS NULL) AS null_keys"),
            F.expr("count_if(key IS NOT NULL AND versions > 1) AS conflicting_keys"),
        )
        .withColumn("passed", F.col("distinct_rows") >= MIN_SNAPSHOT_ROWS)
    )


def _parse_distinct_entries(files_df: DataFrame, feed: BikeFeed) -> DataFrame:
    """Parse once, returning a row per readable file with its ``size`` and per distinct element with its ``key``."""
    envelopes_df = BIKES.envelopes(BIKES.files_of(files_df, feed), feed)
    # Prepend a null sentinel to each array so that position 0 represents the file itself.
    entries_df = envelopes_df.selectExpr(
        "last_updated",
        "file_path",
        "coalesce(array_size(data), 0) AS size",
        "posexplode(concat(array(NULL), coalesce(data, array()))) AS (place, element)",
    )
    typed_cols = (
        field.column(f"element.{name}", name) for name, field in feed.fields.items()
    )
    file_col = F.expr("IF(place = 0, struct(file_path, size), NULL) AS file")
    df = (
        entries_df.filter("place = 0 OR element IS NOT NULL")
        .select("last_updated", file_col, *typed_cols)
        .distinct()
    )
    return df.select(
        F.lit(feed.name).alias("feed"),
        "last_updated",
        F.col(feed.key).alias("key"),
        "file.size",
    )


def compute_daily_freshness(
    files_df: DataFrame, timezone: str = LOAD_ZONE, allowed_lag: int = POLL_SECONDS
) -> DataFrame:
    """Return total, unreadable and late file counts and the maximum lag per feed and local landing date."""
    lag_df = BIKES.inspect(files_df).select(
        "file_path",
        "feed",
        zone_date("landed_at", timezone).alias("load_date"),
        F.isnull("last_updated").alias("unreadable"),
        F.try_subtract(F.unix_seconds("landed_at"), "last_updated").alias("lag"),
    )
    return (
        lag_df.distinct()
        .groupBy("feed", "load_date")
        .agg(
            F.count("*").alias("files"),
            F.count_if("unreadable").alias("unreadable_files"),
            F.count_if(F.col("lag") > allowed_lag).alias("late_files"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )
