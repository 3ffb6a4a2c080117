"""Station transformations: current state, empty periods, and name and location history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.times import DAY
from strata.operators.sequences import as_of_join, find_runs, build_scd2_versions
from strata.plans.bikes.feeds import (
    BIKES,
    MAX_POLL_GAP,
    STATION_INFORMATION,
    STATION_STATUS,
    BIGINT_FIELD,
    extract_observations,
)
from strata.runtime import cached
from strata.sources.table import Table


def build_station_overview(status: DataFrame, station_info: DataFrame) -> DataFrame:
    """Return one row per station in either current table, with its location, availability and ``state`` label."""
    state = (
        F.when(F.isnull("last_updated"), "no_status")
        .when(
            F.col("last_updated") < status.agg(F.max("last_updated")).scalar(), "stale"
        )
        .when(F.expr("is_installed = 0 OR is_renting = 0"), "closed")
        .when(
            F.expr(
                "(num_bikes_available >= 0 AND num_docks_available >= 0) IS NOT TRUE"
            ),
            "unknown",
        )
        .when(F.expr("num_bikes_available = 0"), "empty")
        .when(F.expr("num_docks_available = 0"), "full")
        .otherwise("ok")
    )
    stations = station_info.select("station_id", "name", "lat", "lon").join(
        status, "station_id", "full"
    )
    count_columns = ["num_bikes_available", "num_docks_available"]
    return stations.select(
        "station_id",
        "name",
        "lat",
        "lon",
        *count_columns,
        "last_updated",
        state.alias("state"),
    )


def find_empty_periods(files: DataFrame, max_gap: int = MAX_POLL_GAP) -> DataFrame:
    """Find periods of consecutive polls in which a station reported exactly zero bikes."""
    observations = extract_observations(files, STATION_STATUS, "num_bikes_available")
    empty_periods = find_runs(
        observations,
        "station_id",
        "last_updated",
        F.expr("num_bikes_available <=> 0"),
        max_gap,
    ).filter("state")
    return empty_periods.selectExpr(
        "station_id",
        "first_time AS first_seen",
        "last_time AS last_seen",
        "row_count AS observations",
    )


def build_station_versions(files: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each station's name and location."""
    tracked_columns = ["name", "short_name", "lat", "lon"]
    observations = extract_observations(files, STATION_INFORMATION, *tracked_columns)
    return build_scd2_versions(
        observations,
        "station_id",
        "last_updated",
        tracked_columns,
        block_length=7 * DAY,
    )


def join_status_with_location(files: DataFrame) -> DataFrame:
    """Join each availability observation to the station's name and location as of that time."""
    status = extract_observations(files, STATION_STATUS, "num_bikes_available")
    station_info = extract_observations(
        files, STATION_INFORMATION, "name", "lat", "lon"
    )
    joined = as_of_join(
        status, station_info, "station_id", F.col("last_updated"), F.col("last_updated")
    )
    return joined.selectExpr(
        "station_id",
        "last_updated",
        "num_bikes_available",
        "match.name",
        "match.lat",
        "match.lon",
        "match.last_updated AS information_updated",
    )


def write_history_with_capacity(
    history: Table, files: DataFrame, tracked_since: dt.datetime
) -> Table:
    """Write the station history, including ``capacity`` for snapshots at or after ``tracked_since``.

    Earlier snapshots are written without that column and are not rewritten when the schema evolves.
    """
    fields = {
        name: STATION_INFORMATION.fields[name]
        for name in ("station_id", "name", "lat", "lon")
    }
    elements = BIKES.elements(
        BIKES.files_of(files, STATION_INFORMATION),
        STATION_INFORMATION,
        {**fields, "capacity": BIGINT_FIELD},
    )
    is_capacity_tracked = F.col("last_updated") >= int(tracked_since.timestamp())
    with cached(elements.select(*fields, "last_updated", "capacity")) as snapshots:
        history.overwrite(
            snapshots.filter(~is_capacity_tracked).drop("capacity").distinct()
        )
        return history.append(
            snapshots.filter(is_capacity_tracked).distinct(), merge_schema=True
        )
