"""Tests for the bike-share job stages: outputs, rejected input and idempotency."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from strata.plans.bikes.feeds import (
    BIKE_FILES,
    BIKE_STATUS,
    STATION_INFORMATION,
    STATION_STATUS,
    VEHICLE_TYPES,
)
from strata.plans.bikes.job import BikeJob
from strata.runtime import map_in_parallel
from tests.support import (
    assert_rows,
    make_bike_file,
    list_data_files,
    create_df,
    rows,
    list_scratch_entries,
    utc,
)


@pytest.fixture
def job(warehouse):
    return BikeJob(warehouse)


def create_landed_df(spark, *files):
    return create_df(spark, BIKE_FILES.schema, files)


def make_bike_status_file(timestamp, *id_lat_pairs, **overrides):
    return make_bike_file(
        "bike_status",
        timestamp,
        [{"bike_id": bike_id, "lat": lat} for bike_id, lat in id_lat_pairs],
        **overrides,
    )


def test_each_path_is_loaded_or_quarantined_exactly_once(spark, job):
    valid_file = make_bike_file(
        "bike_status", 100, [{"bike_id": "a", "added_later": 1}]
    )
    # Simulate a truncated download.
    truncated_file = make_bike_file(
        "bike_status", 200, [], body='[{"last_updated": 200, "da'
    )
    files_df = create_landed_df(
        spark,
        valid_file,
        valid_file,
        {**valid_file, "file_path": "copy.json"},
        truncated_file,
        truncated_file,
        make_bike_file("alerts", 100, []),
    )
    for _ in range(2):
        job.load_bronze(files_df)
    assert rows(job.bronze.read(), "file_path", "type", "body") == [
        (valid_file["file_path"], "bike_status", valid_file["body"]),
        ("copy.json", "bike_status", valid_file["body"]),
    ]
    assert rows(job.quarantine.read(), "feed", "reason") == [
        ("alerts", "unknown feed"),
        ("bike_status", "not a JSON array of one envelope"),
    ]
    assert job.bronze.layout().partition_by == ["type", "snapshot_date"]
    assert (
        rows(job.bronze.read().select("data.bikes.bike_id", "data.plans"))
        == [(["a"], None)] * 2
    )


def test_feeds_load_in_parallel_and_failed_feed_is_retried_independently(spark, job):
    feeds = ["bike_status", "station_status", "vehicle_types"]
    files_df = create_landed_df(
        spark, *(make_bike_file(feed, 1, [{}]) for feed in feeds)
    )
    files_df = files_df.union(
        create_landed_df(
            spark, *(make_bike_file(feed, 2, [], body="") for feed in feeds)
        )
    )
    failing_df = files_df.withColumn(
        "area", F.raise_error("lost connection").cast("string")
    )
    with pytest.raises(SparkRuntimeException):
        map_in_parallel(
            spark,
            lambda feed: job.run_stage(
                "bronze", feed, failing_df if feed == feeds[0] else files_df
            ),
            feeds,
        )
    assert rows(job.bronze.read(), "type") == [(feed,) for feed in feeds[1:]]
    job.run_stage("bronze", feeds[0], files_df)
    assert rows(job.outcomes()) == [
        row for feed in feeds for row in ((feed, "empty", 1, 0), (feed, "loaded", 1, 1))
    ]


def test_run_prunes_older_partitions_and_leaves_no_scratch_files(spark, job):
    seconds_per_day = 86_400
    scratch_before = list_scratch_entries(spark)
    history_df = create_landed_df(
        spark,
        *(
            make_bike_status_file(n * seconds_per_day, ("a", n), ("b", n))
            for n in range(3)
        ),
    )
    job.load_bronze(history_df)
    job.backfill_silver(BIKE_STATUS, history_df)
    oldest_files = [
        path
        for path in list_data_files(job.warehouse.root)
        if "snapshot_date=1970-01-01" in path.parts
    ]
    for path in oldest_files:
        path.write_text(
            "Corrupted on purpose for the test: reading this fails the job."
        )
    for stage in ("bronze", "silver", "gold"):
        job.run_stage(
            stage,
            "bike_status",
            create_landed_df(
                spark,
                make_bike_status_file(2 * seconds_per_day + 60, ("a", 7), ("c", 7)),
            ),
        )
    assert len(oldest_files) >= 2 and rows(
        job.gold(BIKE_STATUS).read(), "bike_id", "lat"
    ) == [("a", 7), ("c", 7)]
    assert list_scratch_entries(spark) == scratch_before


def test_every_rejected_snapshot_is_recorded(spark, job, caplog):
    files_df = create_landed_df(
        spark,
        *(make_bike_status_file(timestamp, ("a", 1)) for timestamp in range(1_200)),
        make_bike_status_file(5_000, ("a", 1), ("b", 1)),
    )
    assert job.backfill_silver(BIKE_STATUS, files_df).read().count() == 2
    assert (
        job.refusals(BIKE_STATUS).read().count() == 1_200
        and "1200 findings" in caplog.text
    )


def test_station_board_reads_from_gold(spark, job):
    for feed, fields in (
        (STATION_STATUS, {"is_renting": 0}),
        (STATION_INFORMATION, {"name": "Pier"}),
    ):
        job.backfill_gold(
            feed,
            create_landed_df(
                spark,
                make_bike_file(feed.name, 100, [{"station_id": "s", **fields}, {}]),
            ),
        )
    assert rows(job.station_board(), "station_id", "name", "state") == [
        ("s", "Pier", "closed")
    ]


def test_silver_loads_latest_snapshot_by_event_time_and_adds_late_arriving_parts(
    spark, job
):
    latest_file = make_bike_status_file(
        200, ("a", 1), ("a", "1.0"), ("a", 2), (None, 3), landed_at=utc(2025, 3, 2)
    )
    stale_file = make_bike_status_file(
        100, ("x", 1), ("y", 1), landed_at=utc(2025, 3, 3)
    )
    late_part = make_bike_status_file(
        200, ("a", 2), ("b", 4), area="b", landed_at=utc(2025, 3, 4)
    )
    silver_table = job.load_silver(
        BIKE_STATUS, create_landed_df(spark, latest_file, stale_file)
    )
    assert rows(silver_table.read(), "bike_id", "lat") == [
        (None, 3),
        ("a", 1),
        ("a", 2),
    ]
    job.load_silver(
        BIKE_STATUS, create_landed_df(spark, latest_file, stale_file, late_part)
    )
    assert rows(silver_table.read(), "bike_id", "lat") == [
        (None, 3),
        ("a", 1),
        ("a", 2),
        ("b", 4),
    ]


def test_snapshot_with_one_distinct_row_is_rejected_and_logged(spark, job, caplog):
    files_df = create_landed_df(
        spark,
        make_bike_status_file(100, ("a", 1), ("b", 1)),
        make_bike_status_file(200, ("a", 1), ("a", "1")),
    )
    assert job.load_silver(BIKE_STATUS, files_df).read().isEmpty()
    assert "Refused the newest bike_status snapshot" in caplog.text
    assert rows(job.refusals(BIKE_STATUS).read(), "last_updated") == [(200,)]


def test_gold_keeps_last_row_per_key_and_quarantines_null_keys(spark, job):
    files_df = create_landed_df(
        spark,
        make_bike_status_file(100, ("gone", 1), ("a", 1), (None, 1)),
        make_bike_status_file(200, ("a", 2), ("b", 2), area="a"),
        make_bike_status_file(200, ("a", 9), ("a", None), (None, 2), area="b"),
        make_bike_status_file(300, ("a", 3)),
    )
    for _ in range(2):
        gold_df = job.backfill_gold(BIKE_STATUS, files_df).read()
        assert rows(gold_df, "bike_id", "lat", "last_updated") == [
            ("a", None, 200),
            ("b", 2, 200),
            ("gone", 1, 100),
        ]
        assert rows(job.keyless(BIKE_STATUS).read(), "last_updated") == [(100,), (200,)]


def test_backfill_overwrites_history_and_quarantines_unreadable_files(spark, job):
    def make_station_status_file(timestamp):
        return make_bike_file(
            "station_status", timestamp, [{"station_id": "a"}, {"station_id": "b"}]
        )

    job.load_silver(
        STATION_STATUS, create_landed_df(spark, make_station_status_file(50))
    )
    empty_file = make_bike_file("station_status", 300, [], body="")
    history_table = job.backfill_silver(
        STATION_STATUS,
        create_landed_df(
            spark,
            make_station_status_file(100),
            make_station_status_file(200),
            empty_file,
            empty_file,
        ),
    )
    assert rows(history_table.read(), "last_updated") == [
        (100,),
        (100,),
        (200,),
        (200,),
    ]
    assert rows(job.quarantine.read(), "file_path") == [(empty_file["file_path"],)]


def test_rerun_completes_run_interrupted_between_stages(spark, job):
    vehicle_types_file = make_bike_file(
        "vehicle_types", 100, [{"vehicle_type_id": "1"}]
    )
    first_batch_df = create_landed_df(
        spark, make_bike_status_file(100, ("a", 1), ("b", 1)), vehicle_types_file
    )
    for stage in ("bronze", "silver", "gold"):
        job.run_stage(stage, "bike_status", first_batch_df)
    second_batch_df = create_landed_df(
        spark, make_bike_status_file(200, ("b", 2), ("c", 2)), vehicle_types_file
    )
    for stage in ("bronze", "silver"):
        job.run_stage(stage, "bike_status", second_batch_df)
    job.run(second_batch_df)
    empty_feed_rows = [
        (name, 0, 0, 0, 0, None)
        for name in ("station_information", "station_status", "system_pricing_plan")
    ]
    assert_rows(
        job.summary(),
        [
            ("bike_status", 2, 4, 3, 1, 200),
            ("vehicle_types", 1, 0, 0, 0, None),
            *empty_feed_rows,
        ],
    )
    assert job.gold(VEHICLE_TYPES).read().columns == [
        *VEHICLE_TYPES.fields,
        "last_updated",
    ]


@pytest.mark.parametrize("names", [("platinum", "bike_status"), ("silver", "alerts")])
def test_unknown_stage_or_feed_is_rejected(job, names):
    with pytest.raises(ValueError, match="Unknown"):
        job.run_stage(*names)
