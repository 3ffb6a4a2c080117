"""Queries over the table of landed bike-share files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans import RUN_DATE
from strata.plans.bikes import fares, forecast, monitoring, stations, vehicles
from strata.plans.bikes.feeds import (
    BIKE_FILES,
    BIKE_STATUS,
    BIKES,
    PRICING_PLANS,
    STATION_INFORMATION,
    STATION_STATUS,
    VEHICLE_TYPES,
    BikeFeed,
    compute_current_state,
)
from strata.plans.bikes.job import BRONZE_LOADS, BikeJob
from strata.plans.drift import detect_field_drift
from strata.plans.snapshot_loads import split_at_day
from strata.runtime import map_in_parallel, run_in_parallel
from strata.sources.warehouse import Warehouse

AS_OF_TIMESTAMP = dt.datetime(2025, 3, 10, 6, tzinfo=dt.UTC)
FORECAST_CUTOFF = dt.datetime(2025, 3, 10, 8, tzinfo=dt.UTC)
CAPACITY_TRACKED_SINCE = dt.datetime(2025, 3, 6, tzinfo=dt.UTC)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return BIKE_FILES.read(spark, data_dir)


def _create_job(spark: SparkSession) -> BikeJob:
    return BikeJob(Warehouse.scratch(spark, "bikes"))


def _load_silver(spark: SparkSession, data_dir: str, feed: BikeFeed) -> DataFrame:
    files = BIKES.files_of(_files(spark, data_dir), feed)
    return (
        _create_job(spark).load_silver(feed, files).read().select(*feed.silver_columns)
    )


def _load_gold(spark: SparkSession, data_dir: str, feed: BikeFeed) -> DataFrame:
    return _create_job(spark).backfill_gold(feed, _files(spark, data_dir)).read()


def bike_feeds_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files into bronze and return one row per stored envelope."""
    bronze = _create_job(spark).load_bronze(_files(spark, data_dir)).read()
    return bronze.select(
        "file_path",
        "type",
        "last_updated",
        "ttl",
        "version",
        "last_updated_ts",
        "elements",
    )


def bike_feeds_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds concurrently into the shared bronze and quarantine tables and return the file outcomes."""
    job = _create_job(spark)
    files = _files(spark, data_dir)
    map_in_parallel(spark, lambda load: job.load_bronze(files, load), BRONZE_LOADS)
    return job.outcomes()


def bronze_pricing_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of per-minute fare tiers, queried from the nested bronze data through a named view."""
    _create_job(spark).load_bronze(_files(spark, data_dir)).read(view="bike_feeds")
    return fares.get_pricing_tier_history(spark.table("bike_feeds"))


def bike_status_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of free-floating vehicles, as stored in silver."""
    return _load_silver(spark, data_dir, BIKE_STATUS)


def station_information_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of station names and locations, as stored in silver."""
    return _load_silver(spark, data_dir, STATION_INFORMATION)


def station_status_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of station availability, as stored in silver."""
    return _load_silver(spark, data_dir, STATION_STATUS)


def pricing_plans_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of pricing plans, as stored in silver."""
    return _load_silver(spark, data_dir, PRICING_PLANS)


def vehicle_types_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of vehicle types, as stored in silver."""
    return _load_silver(spark, data_dir, VEHICLE_TYPES)


def bike_status_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every free-floating vehicle ever listed."""
    return _load_gold(spark, data_dir, BIKE_STATUS)


def station_information_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current name and location of every station ever listed."""
    return _load_gold(spark, data_dir, STATION_INFORMATION)


def station_status_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current availability of every station ever listed."""
    return _load_gold(spark, data_dir, STATION_STATUS)


def pricing_plans_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current terms of every pricing plan ever listed."""
    return _load_gold(spark, data_dir, PRICING_PLANS)


def vehicle_types_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current attributes of every vehicle type ever listed."""
    return _load_gold(spark, data_dir, VEHICLE_TYPES)


def bike_feeds_end_to_end(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Run the job on files landed before ``run_date``, then on the rest, and return one summary row per feed."""
    job = _create_job(spark)
    for files in split_at_day(_files(spark, data_dir), run_date):
        job.run(files)
    return job.summary()


def station_status_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the station availability history from all landed snapshots."""
    history = _create_job(spark).backfill_silver(
        STATION_STATUS, _files(spark, data_dir)
    )
    return history.read().select(*STATION_STATUS.silver_columns)


def station_history_schema_merge(
    spark: SparkSession,
    data_dir: str,
    tracked_since: dt.datetime = CAPACITY_TRACKED_SINCE,
) -> DataFrame:
    """Return the station history, with a ``capacity`` column added through schema evolution."""
    history = Warehouse.scratch(spark, "bikes").table("silver", "station_history")
    return stations.write_history_with_capacity(
        history, _files(spark, data_dir), tracked_since
    ).read()


def snapshot_row_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each snapshot meets the minimum row count and has valid merge keys."""
    return monitoring.build_snapshot_report(_files(spark, data_dir))


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's element fields and when they first appeared, without a predefined schema."""
    return detect_field_drift(BIKES, _files(spark, data_dir))


def feed_daily_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed, unreadable and late files per feed and local date."""
    return monitoring.compute_daily_freshness(_files(spark, data_dir))


def station_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every station with its current location, availability counts and state."""
    files = _files(spark, data_dir)
    status_columns = [
        "num_bikes_available",
        "num_docks_available",
        "is_installed",
        "is_renting",
    ]
    status, station_info = run_in_parallel(
        spark,
        lambda: compute_current_state(files, STATION_STATUS, *status_columns),
        lambda: compute_current_state(files, STATION_INFORMATION, "name", "lat", "lon"),
    )
    return stations.build_station_overview(status, station_info)


def station_empty_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a station had no bikes available."""
    return stations.find_empty_periods(_files(spark, data_dir))


def station_information_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each station's name and location."""
    return stations.build_station_versions(_files(spark, data_dir))


def station_status_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every availability observation with the station's name and location as of that time."""
    return stations.join_status_with_location(_files(spark, data_dir))


def station_availability_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each station's available bikes one hour ahead, using a model trained on data before ``cutoff``."""
    return forecast.forecast_availability(_files(spark, data_dir), cutoff)


def bike_status_as_of(
    spark: SparkSession, data_dir: str, moment: dt.datetime = AS_OF_TIMESTAMP
) -> DataFrame:
    """Return the state of every free-floating vehicle as of ``moment``."""
    return vehicles.state_at(_files(spark, data_dir), moment)


def bike_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rides and relocations from each vehicle's consecutive positions."""
    return vehicles.detect_movements(_files(spark, data_dir))


def bike_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station within walking distance for each vehicle observation."""
    files = _files(spark, data_dir)
    return vehicles.find_nearest_stations(
        files, compute_current_state(files, STATION_INFORMATION, "lat", "lon")
    )


def fleet_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current free-floating and docked fleet by vehicle type."""
    files = _files(spark, data_dir)
    free_floating, docked, vehicle_types = run_in_parallel(
        spark,
        lambda: vehicles.get_current_free_floating(files),
        lambda: vehicles.get_current_docked(files),
        lambda: compute_current_state(
            files, VEHICLE_TYPES, "form_factor", "propulsion_type"
        ),
    )
    return vehicles.summarize_fleet(free_floating, docked, vehicle_types)


def approx_active_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per hour, per day and overall from stored hourly HLL sketches."""
    sketches = vehicles.build_hourly_sketches(_files(spark, data_dir))
    return vehicles.estimate_active_bikes(
        Warehouse.scratch(spark, "bikes")
        .save(sketches, "silver", "bikes_by_hour")
        .read()
    )
