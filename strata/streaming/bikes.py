"""Streaming jobs over landed bike-share files. Each job resumes from its checkpoint in the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.times import DAY, HOUR, from_epoch, period_start
from strata.operators.sequences import BLOCK, find_run_fragments, merge_run_fragments
from strata.plans.bikes.feeds import (
    BIKE_STATUS,
    BIKES,
    MAX_POLL_GAP,
    STATION_STATUS,
    extract_keyed_elements,
)
from strata.plans.bikes.job import BikeJob
from strata.runtime import cached
from strata.sources.envelopes import LISTING_ORDER
from strata.sources.table import Table
from strata.sources.warehouse import Warehouse
from strata.streaming.runner import consume_stream


class FeedIngest:
    """Appends valid files to bronze and invalid files to the quarantine table, exactly once."""

    def __init__(self, warehouse: Warehouse):
        self._checkpoint = warehouse.checkpoint_path("feed_ingest")
        self._job = BikeJob(warehouse)

    def run(
        self,
        files: DataFrame,
        trigger_interval: str | None = None,
        missed: Callable[[], DataFrame] | None = None,
    ) -> None:
        """Consume a stream of landed files, and backfill any files returned by ``missed``."""
        consume_stream(
            files, self._checkpoint, self._job.load_bronze, trigger_interval, missed
        )

    def result(self) -> DataFrame:
        """Return file and element counts per ingested snapshot, and quarantined file counts per feed."""
        loaded = self._job.bronze.read().selectExpr(
            "type AS feed", "last_updated", "false AS quarantined", "elements"
        )
        quarantined = self._job.quarantine.read().selectExpr(
            "feed", "NULL", "true", "0"
        )
        return (
            loaded.union(quarantined)
            .groupBy("feed", "last_updated", "quarantined")
            .agg(F.count("*").alias("files"), F.sum("elements").alias("elements"))
        )


class StationsNow:
    """Maintains the latest availability for each station.

    Rows are versioned by ``last_updated`` and listing order, so late-arriving files cannot overwrite newer data.
    """

    MEASURES = (
        "num_bikes_available",
        "num_ebikes_available",
        "num_docks_available",
        "is_renting",
        "last_reported",
    )

    def __init__(self, warehouse: Warehouse):
        self._checkpoint = warehouse.checkpoint_path("stations_now")
        self._stations = warehouse.table("gold", "stations_now")

    def run(self, files: DataFrame, trigger_interval: str | None = None) -> None:
        """Consume a stream of landed files."""
        consume_stream(
            extract_keyed_elements(files, STATION_STATUS, *self.MEASURES),
            self._checkpoint,
            self._store,
            trigger_interval,
        )

    def result(self) -> DataFrame:
        """Return one row per station."""
        return self._stations.read().drop(*LISTING_ORDER)

    def _store(self, elements: DataFrame) -> None:
        with cached(elements):
            self._stations.upsert(
                elements, "station_id", version=["last_updated", *LISTING_ORDER]
            )


class StationHours:
    """Maintains availability statistics per station and UTC hour, computed from deduplicated readings."""

    def __init__(self, warehouse: Warehouse):
        self._checkpoint = warehouse.checkpoint_path("station_hours")
        self._readings = warehouse.table("silver", "station_readings")
        self._hours = warehouse.table("gold", "station_hours")

    def run(self, files: DataFrame, trigger_interval: str | None = None) -> None:
        """Consume a stream of landed files."""
        elements = extract_keyed_elements(files, STATION_STATUS, "num_bikes_available")
        readings = elements.selectExpr(
            "station_id", "last_updated", "num_bikes_available AS bikes"
        ).filter("bikes >= 0")
        consume_stream(readings, self._checkpoint, self._store, trigger_interval)

    def result(self) -> DataFrame:
        """Return one row per station and hour."""
        hourly_stats = self._hours.read()
        return hourly_stats.withColumn(
            "hour", from_epoch(F.col("hour"))
        ).withColumnRenamed("hour", "hour_start")

    def _store(self, readings: DataFrame) -> None:
        hourly_stats = (
            _append_and_read_affected_periods(self._readings, readings, HOUR)
            .groupBy("station_id", _truncate_last_updated(HOUR).alias("hour"))
            .agg(
                F.expr("count(*) AS readings"),
                F.expr("count_if(bikes = 0) AS empty_readings"),
                F.expr("min(bikes) AS min_bikes"),
                F.expr("max(bikes) AS max_bikes"),
                F.expr("avg(bikes) AS mean_bikes"),
            )
        )
        self._hours.replace_partitions(hourly_stats.hint("rebalance", "hour"), "hour")


class FeedUptime:
    """Maintains the continuous uptime periods of each area's status feeds.

    Periods are split at midnight on write and merged on read, so a late-arriving file affects only its own day.
    """

    KEYS = ("feed", "area")

    def __init__(self, warehouse: Warehouse, max_gap: int = MAX_POLL_GAP):
        self._checkpoint = warehouse.checkpoint_path("feed_uptime")
        self._polls = warehouse.table("silver", "feed_polls")
        self._days = warehouse.table("gold", "feed_uptime_by_day")
        self._max_gap = max_gap

    def run(self, files: DataFrame, trigger_interval: str | None = None) -> None:
        """Consume a stream of landed files."""
        status_files = BIKES.inspect(
            files.filter(F.col("feed").isin(BIKE_STATUS.name, STATION_STATUS.name))
        )
        consume_stream(
            status_files.filter("reason IS NULL").select(*self.KEYS, "last_updated"),
            self._checkpoint,
            self._store,
            trigger_interval,
        )

    def result(self) -> DataFrame:
        """Return one row per uptime period, including ongoing periods."""
        return merge_run_fragments(
            self._days.read(), self.KEYS, self._max_gap
        ).selectExpr(
            *self.KEYS,
            "first_time AS first_update",
            "last_time AS last_update",
            "row_count AS snapshots",
        )

    def _store(self, polls: DataFrame) -> None:
        affected_polls = _append_and_read_affected_periods(self._polls, polls, DAY)
        fragments = find_run_fragments(
            affected_polls, self.KEYS, "last_updated", F.lit(True), self._max_gap, DAY
        )
        self._days.replace_partitions(fragments, BLOCK)


def _truncate_last_updated(period: int) -> Column:
    return period_start(F.col("last_updated"), period)


def _append_and_read_affected_periods(
    table: Table, batch_df: DataFrame, period: int
) -> DataFrame:
    """Append the batch's new, deduplicated rows to ``table`` and return all rows in the affected hours or days."""
    with cached(batch_df):
        period_starts = batch_df.agg(
            F.collect_set(_truncate_last_updated(period))
        ).first()[0]
        in_affected_period = _truncate_last_updated(period).isin(period_starts)
        table.append_new(
            batch_df.distinct().withColumn("day", _truncate_last_updated(DAY)),
            batch_df.columns,
            "day",
            within=in_affected_period,
        )
    return table.read_partitions(
        {start - start % DAY for start in period_starts}
    ).filter(in_affected_period)
