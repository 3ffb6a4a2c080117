"""Fare analysis based on the stored pricing plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.typed import as_bigint, as_double
from strata.plans.bikes.feeds import PRICING_PLANS


def get_pricing_tier_history(bronze_df: DataFrame) -> DataFrame:
    """Return each plan's historical per-minute tiers, with snapshot counts and first and last seen times."""
    plans_df = bronze_df.filter(F.col("type") == PRICING_PLANS.name).selectExpr(
        "last_updated", "inline(data.plans)"
    )
    tiers_df = plans_df.selectExpr(
        "*", "posexplode(per_min_pricing) AS (place, entry)"
    ).select(
        "plan_id",
        "currency",
        (F.col("place") + 1).alias("tier"),
        as_bigint("entry.start").alias("start_minute"),
        as_bigint("entry.interval").alias("interval_minutes"),
        as_double("entry.rate").alias("rate"),
        "last_updated",
    )
    return tiers_df.groupBy(*tiers_df.drop("last_updated").columns).agg(
        F.count_distinct("last_updated").alias("snapshots"),
        F.min("last_updated").alias("first_seen"),
        F.max("last_updated").alias("last_seen"),
    )
