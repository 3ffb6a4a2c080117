"""Each stream ends with the same result however its rows are ordered, split, repeated and interrupted."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from strata.plans.bikes.feeds import BIKE_FILES
from strata.plans.shop.delivery import DELIVERED_AT_COL, ESTIMATED_DELIVERY_COL
from strata.plans.shop.tables import LOAD_DATE_COLUMN, ORDERS
from strata.sources.landing import read_landed_files
from strata.sources.table import Table
from strata.streaming import expected_sql
from strata.streaming.bikes import FeedIngest, FeedUptime, StationHours, StationsNow
from strata.streaming.orders import DeliveryBands
from strata.streaming.runner import consume_stream
from tests.support import (
    DataSet,
    assert_same_rows,
    make_bike_file,
    list_data_files,
    collect_records,
    rows,
    write_input,
)

STREAMS = {
    FeedIngest: (BIKE_FILES, expected_sql.INGESTED_FILES),
    StationsNow: (BIKE_FILES, expected_sql.LATEST_STATION_READINGS),
    StationHours: (BIKE_FILES, expected_sql.HOURLY_STATION_AVAILABILITY),
    FeedUptime: (BIKE_FILES, expected_sql.UPTIME_PERIODS),
    DeliveryBands: (ORDERS.input, expected_sql.CURRENT_BAND_COUNTS),
}


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_shuffled_overlapping_deliveries_and_a_crash(
    spark, warehouse, tmp_path, data_root, monkeypatch, stream
):
    source, sql = STREAMS[stream]
    data_set = DataSet(data_root / "sf0.001")
    data = collect_records(data_set.sql(f"FROM {source.name}"))
    random.Random(1).shuffle(data)

    def run():
        stream(warehouse).run(source.read_stream(spark, str(tmp_path)))

    write_input(tmp_path, source, data[: len(data) * 2 // 3])
    run()

    write_input(tmp_path, source, data[len(data) // 3 :])
    write = Table._write

    def write_and_crash(*args, **kwargs):
        write(*args, **kwargs)
        raise RuntimeError("stopped after the first write of a batch")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "_write", write_and_crash)
        run()
    run()
    assert_same_rows(stream(warehouse).result(), data_set.sql(sql))

    stored = list_data_files(warehouse.root)
    run()
    assert list_data_files(warehouse.root) == stored


def test_a_late_file_joins_two_periods_across_midnight(spark, warehouse, tmp_path):
    midnight, job = 86_400, FeedUptime(warehouse)

    def periods_after(*offsets):
        write_input(
            tmp_path,
            BIKE_FILES,
            [
                make_bike_file("bike_status", midnight + offset, None)
                for offset in offsets
            ],
        )
        job.run(BIKE_FILES.read_stream(spark, str(tmp_path)))
        return [
            (first - midnight, last - midnight, polls)
            for *_, first, last, polls in rows(job.result())
        ]

    assert periods_after(-3_000, -1_800, 1_800, 3_601) == [
        (-3_000, -1_800, 2),
        (1_800, 1_800, 1),
        (3_601, 3_601, 1),
    ]
    assert periods_after(0) == [(-3_000, 1_800, 4), (3_601, 3_601, 1)]


def test_a_backlog_of_landed_files_is_worked_off_in_batches(spark, tmp_path):
    (landing := tmp_path / "landing").mkdir()
    for name in "abcde":
        (landing / f"{name}.json").write_text("[]")
    sizes = []
    files = read_landed_files(spark, str(landing), [], stream=True, max_batch_bytes=4)
    consume_stream(
        files, str(tmp_path / "progress"), lambda batch: sizes.append(batch.count())
    )
    assert sizes == [2, 2, 1]


def test_one_changed_order_rewrites_and_recounts_one_bucket(spark, warehouse, tmp_path):
    times = dict.fromkeys(
        [DELIVERED_AT_COL, ESTIMATED_DELIVERY_COL], "2025-01-01 00:00:00"
    )
    job = DeliveryBands(warehouse)

    def files_after(load, status, count):
        orders = [
            {
                "order_id": f"o{n}",
                "order_status": status,
                LOAD_DATE_COLUMN: load,
                **times,
            }
            for n in range(count)
        ]
        job.run(
            ORDERS.input.read_stream(spark, write_input(tmp_path, ORDERS.input, orders))
        )
        return list_data_files(warehouse.root)

    replaced = files_after("a", "delivered", 100) - files_after("b", "canceled", 1)
    assert sorted(path.parent.name.split("=")[0] for path in replaced) == [
        "bucket",
        "key_bucket",
    ]
    assert rows(job.result()) == [("B | BOM", 99)]
