"""Forecast bike availability per station one hour ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.times import HOUR
from strata.operators.regression import fit_linear
from strata.operators.sequences import with_rolling_aggregates
from strata.plans.bikes.feeds import STATION_STATUS, extract_observations
from strata.runtime import materialize

# Poll times drift, so the one-hour label is the station's first observation within this range of seconds ahead.
HORIZON_RANGE_SECONDS = (3_000, 4_200)

# Station occupancy tends to revert to half capacity, and trends persist for a few hours.
FEATURES = {
    "to_half_full": "IF(docks >= 0, docks / 2 - bikes_now / 2, 0)",
    "to_last_hour": "hour_mean - bikes_now",
    "to_last_three_hours": "three_hour_mean - bikes_now",
}


def build_labeled_examples(files_df: DataFrame) -> DataFrame:
    """Return observations that have a label one hour ahead, with features from current and past data only."""
    availability_df = (
        extract_observations(
            files_df, STATION_STATUS, "num_bikes_available", "num_docks_available"
        )
        .withColumnsRenamed(
            {"num_bikes_available": "bikes_now", "num_docks_available": "docks"}
        )
        .filter("bikes_now >= 0")
    )
    window_aggs = {
        "later": (
            F.first(F.struct("last_updated", "bikes_now")),
            *HORIZON_RANGE_SECONDS,
        ),
        "hour_mean": (F.avg("bikes_now"), -HORIZON_RANGE_SECONDS[1], 0),
        "three_hour_mean": (
            F.avg("bikes_now"),
            -2 * HOUR - HORIZON_RANGE_SECONDS[0],
            0,
        ),
    }
    return (
        with_rolling_aggregates(
            availability_df, "station_id", "last_updated", window_aggs
        )
        .filter("later IS NOT NULL")
        .selectExpr(
            "station_id",
            "last_updated",
            "bikes_now",
            "later.bikes_now AS bikes_later",
            "later.last_updated AS known_at",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )


def forecast_availability(files_df: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Fit a linear model of hourly change on labels known before ``cutoff``, and forecast from ``cutoff`` onward."""
    df = materialize(build_labeled_examples(files_df), "station-examples")
    train_df = df.filter(F.col("known_at") < cutoff.timestamp()).withColumn(
        "change", F.expr("bikes_later - bikes_now")
    )
    forecast = F.greatest(
        F.col("bikes_now") + fit_linear(train_df, list(FEATURES), "change").predict(),
        F.lit(0.0),
    )
    return df.filter(F.col("last_updated") >= cutoff.timestamp()).select(
        "station_id",
        "last_updated",
        "bikes_now",
        "bikes_later",
        forecast.alias("forecast"),
    )
