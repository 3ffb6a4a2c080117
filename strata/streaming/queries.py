"""Queries that run each streaming job over a raw table until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.bikes.feeds import BIKE_FILES
from strata.plans.shop.tables import ORDERS
from strata.sources.warehouse import Warehouse
from strata.streaming.bikes import FeedIngest, FeedUptime, StationHours, StationsNow
from strata.streaming.orders import DeliveryBands


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed bike-share files into bronze and return file counts per snapshot and in quarantine.

    The source table is streamed in place. The stream then restarts from its checkpoint and processes only new input.
    """
    job = FeedIngest(Warehouse.scratch(spark, "stream"))
    for _ in range(2):
        job.run(BIKE_FILES.read_stream(spark, data_dir))
    return job.result()


def stream_station_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest availability for each station, regardless of file arrival order."""
    job = StationsNow(Warehouse.scratch(spark, "stream"))
    job.run(BIKE_FILES.read_stream(spark, data_dir))
    return job.result()


def stream_station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly availability for each station, computed from deduplicated readings."""
    job = StationHours(Warehouse.scratch(spark, "stream"))
    job.run(BIKE_FILES.read_stream(spark, data_dir))
    return job.result()


def stream_feed_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous uptime periods of each area's two status feeds."""
    job = FeedUptime(Warehouse.scratch(spark, "stream"))
    job.run(BIKE_FILES.read_stream(spark, data_dir))
    return job.result()


def stream_delivery_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered orders per delay band, using the latest version of each order across all loads."""
    job = DeliveryBands(Warehouse.scratch(spark, "stream"))
    job.run(ORDERS.input.read_stream(spark, data_dir))
    return job.result()
