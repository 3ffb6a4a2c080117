"""Tests that load tasks read compressed bytes, never the much larger decompressed text of an input split."""

import pytest

from strata.plans.bikes import queries as bikes
from strata.plans.bikes.feeds import BIKE_FILES
from strata.streaming import queries as streams
from tests.support import make_bike_file, rows, task_reads, utc, write_input

NUM_FILES = 200
TIER = {"start": 0, "interval": 1, "rate": 0.25}
# Synthetic pricing plans with long descriptions that compress well, as real feeds do.
PLANS = [
    {
        "plan_id": plan_id,
        "currency": "USD",
        "description": "Pay by the minute. " * 1_000,
        "per_min_pricing": [TIER],
    }
    for plan_id in "ab"
]
TEXT_BYTES = NUM_FILES * sum(len(plan["description"]) for plan in PLANS)


@pytest.fixture(autouse=True)
def counted_reads(spark_conf):
    """Disable Parquet vectored I/O, which Spark omits from a task's bytes-read metric."""
    spark_conf({"parquet.hadoop.vectored.io.enabled": "false"})


@pytest.fixture
def data_dir(tmp_path):
    """Write one input split of pricing files landed over two days, plus a duplicate and an empty file."""
    files = [
        make_bike_file(
            "system_pricing_plan", n, PLANS, landed_at=utc(2025, 3, 9 + n % 2)
        )
        for n in range(NUM_FILES)
    ]
    return write_input(
        tmp_path,
        BIKE_FILES,
        [*files, files[0], make_bike_file("bike_status", 0, [], body="")],
    )


def test_parallel_loads_read_far_less_than_uncompressed_size(spark, data_dir):
    with task_reads(spark) as bytes_per_task:
        outcomes = rows(bikes.bike_feeds_side_by_side(spark, data_dir))
    assert outcomes == [
        ("bike_status", "empty", 1, 0),
        ("system_pricing_plan", "loaded", NUM_FILES, 2 * NUM_FILES),
    ]
    assert 0 < max(bytes_per_task) < TEXT_BYTES / 10


def test_streaming_load_reads_far_less_than_uncompressed_size(spark, data_dir):
    with task_reads(spark) as bytes_per_task:
        ingested = rows(streams.stream_feed_ingest(spark, data_dir))
    snapshots = [
        ("system_pricing_plan", timestamp, False, 1, 2)
        for timestamp in range(NUM_FILES)
    ]
    assert ingested == [("bike_status", None, True, 1, 0), *snapshots]
    assert 0 < max(bytes_per_task) < TEXT_BYTES / 10


def test_pricing_tiers_query_reads_far_less_than_uncompressed_size(spark, data_dir):
    with task_reads(spark) as bytes_per_task:
        tiers = rows(bikes.bronze_pricing_tiers(spark, data_dir))
    assert tiers == [
        (plan_id, "USD", 1, 0, 1, 0.25, NUM_FILES, 0, NUM_FILES - 1) for plan_id in "ab"
    ]
    assert 0 < max(bytes_per_task) < TEXT_BYTES / 10


def test_bronze_load_of_all_feeds_reads_far_less_than_uncompressed_size(
    spark, data_dir
):
    with task_reads(spark) as bytes_per_task:
        envelopes = rows(
            bikes.bike_feeds_bronze(spark, data_dir),
            "type",
            "last_updated",
            "ttl",
            "version",
            "elements",
        )
    assert envelopes == [
        ("system_pricing_plan", timestamp, 60, "2.3", 2)
        for timestamp in range(NUM_FILES)
    ]
    assert 0 < max(bytes_per_task) < TEXT_BYTES / 10


def test_two_scheduled_runs_read_far_less_than_uncompressed_size(spark, data_dir):
    with task_reads(spark) as bytes_per_task:
        summary = rows(
            bikes.bike_feeds_end_to_end(spark, data_dir).filter("bronze_rows > 0")
        )
    assert summary == [("system_pricing_plan", NUM_FILES, 4, 2, 0, NUM_FILES - 1)]
    assert 0 < max(bytes_per_task) < TEXT_BYTES / 10
