"""Vehicle transformations: point-in-time state, movements and fleet counts."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.geo import great_circle_meters, has_gps_fix
from strata.functions.numbers import distinct_sketch, sum_or_zero
from strata.functions.times import DAY, HOUR, from_epoch, period_start
from strata.operators.joins import union_all
from strata.operators.nearest import nearest_site
from strata.operators.quality import drop_null_keys
from strata.operators.sequences import with_previous
from strata.operators.snapshots import get_state_as_of, get_latest_per_key
from strata.plans.bikes.feeds import (
    BIKE_STATUS,
    BIKES,
    DOCKED_VEHICLES_FIELD,
    STATION_STATUS,
    STRING_FIELD,
    BikeFeed,
    extract_keyed_elements,
    extract_observations,
)
from strata.plans.snapshot_loads import get_latest_snapshot
from strata.sources.envelopes import LISTING_ORDER, Field

# Smaller position changes are treated as GPS noise.
MIN_MOVE_METERS = 100.0
MAX_WALKING_METERS = 500.0


def state_at(files: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return each free-floating vehicle's latest state at or before ``as_of``, regardless of when the file landed."""
    fields = [
        "vehicle_type_id",
        "lat",
        "lon",
        "current_range_meters",
        "is_reserved",
        "is_disabled",
    ]
    elements = extract_keyed_elements(files, BIKE_STATUS, *fields)
    epoch_seconds = math.floor(as_of.timestamp())
    return get_state_as_of(
        elements, "bike_id", "last_updated", epoch_seconds, LISTING_ORDER
    ).drop(*LISTING_ORDER)


def detect_movements(
    files: DataFrame, min_meters: float = MIN_MOVE_METERS
) -> DataFrame:
    """Detect rides and relocations as consecutive positions of a vehicle more than ``min_meters`` apart."""
    fields = ["lat", "lon", "current_range_meters"]
    observations = extract_observations(files, BIKE_STATUS, *fields).filter(
        has_gps_fix("lat", "lon")
    )
    observation_pairs = with_previous(
        observations, "bike_id", "last_updated", ["last_updated", *fields]
    )
    distance_meters = great_circle_meters(
        *map(F.col, ("previous.lat", "previous.lon", "lat", "lon"))
    )
    return observation_pairs.select(
        "bike_id",
        F.expr("previous.last_updated AS left_at"),
        F.expr("last_updated AS arrived_at"),
        distance_meters.alias("meters"),
        F.expr("previous.current_range_meters - current_range_meters AS range_used"),
    ).filter(F.col("meters") > min_meters)


def find_nearest_stations(
    files: DataFrame, stations: DataFrame, max_meters: float = MAX_WALKING_METERS
) -> DataFrame:
    """Find the nearest station within ``max_meters``, if any, for each vehicle observation."""
    observations = extract_observations(files, BIKE_STATUS, "lat", "lon").filter(
        has_gps_fix("lat", "lon")
    )
    nearest = nearest_site(
        observations,
        stations.filter(has_gps_fix("lat", "lon")),
        "station_id",
        max_meters,
    )
    return nearest.select("bike_id", "last_updated", "station_id", "meters")


def _get_latest_snapshot_rows(
    files: DataFrame, feed: BikeFeed, fields: dict[str, Field]
) -> DataFrame:
    snapshot = get_latest_snapshot(
        BIKES, feed, BIKES.files_of(files, feed), {feed.key: STRING_FIELD, **fields}
    )
    return get_latest_per_key(
        drop_null_keys(snapshot.elements, feed.key), feed.key, LISTING_ORDER
    )


def get_current_free_floating(files: DataFrame) -> DataFrame:
    """Return one row per free-floating vehicle in the latest snapshot, with its type, range and status flags."""
    field_names = (
        "vehicle_type_id",
        "current_range_meters",
        "is_reserved",
        "is_disabled",
    )
    return _get_latest_snapshot_rows(
        files, BIKE_STATUS, {name: BIKE_STATUS.fields[name] for name in field_names}
    )


def get_current_docked(files: DataFrame) -> DataFrame:
    """Return the ``count`` per ``vehicle_type_id`` that each station reports in the latest snapshot."""
    stations = _get_latest_snapshot_rows(
        files, STATION_STATUS, {"vehicle_types_available": DOCKED_VEHICLES_FIELD}
    )
    return stations.select(F.inline("vehicle_types_available"))


def summarize_fleet(
    free_floating: DataFrame, docked: DataFrame, vehicle_types: DataFrame
) -> DataFrame:
    """Aggregate free-floating, usable and docked vehicle counts and mean range by vehicle type."""
    counts = (
        union_all([free_floating, docked])
        .groupBy("vehicle_type_id")
        .agg(
            F.count("bike_id").alias("free_vehicles"),
            F.expr(
                "count(bike_id) FILTER (WHERE (is_reserved OR is_disabled) IS NOT TRUE) AS usable_vehicles"
            ),
            sum_or_zero("count").alias("docked_vehicles"),
            F.avg("current_range_meters").alias("mean_range_meters"),
        )
    )
    type_attributes = vehicle_types.select(
        "vehicle_type_id", "form_factor", "propulsion_type"
    )
    return type_attributes.join(counts, "vehicle_type_id", "right")


def build_hourly_sketches(files: DataFrame) -> DataFrame:
    """Build an HLL sketch of vehicle ids per UTC hour (epoch seconds), at most 16 KB regardless of cardinality."""
    hour = period_start(F.col("last_updated"), HOUR).alias("hour")
    return (
        extract_keyed_elements(files, BIKE_STATUS)
        .groupBy(hour)
        .agg(distinct_sketch("bike_id").alias("bikes"))
    )


def estimate_active_bikes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicle counts per hour, per day and overall using only the hourly sketches."""
    merged_sketch = F.hll_union_agg("bikes").alias("bikes")
    hourly = sketches.selectExpr("'hour' AS grain", "hour AS start", "bikes")
    daily = sketches.groupBy(period_start(F.col("hour"), DAY).alias("start")).agg(
        F.lit("day").alias("grain"), merged_sketch
    )
    overall = sketches.agg(F.lit("all").alias("grain"), merged_sketch)
    return union_all([hourly, daily, overall]).select(
        "grain",
        from_epoch(F.col("start")).alias("period_start"),
        F.hll_sketch_estimate("bikes").alias("approx_bikes"),
    )
