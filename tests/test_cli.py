"""End-to-end CLI tests, from on-disk landing directories to warehouse tables."""

import datetime as dt
import json

import pytest

from strata.cli import main
from strata.streaming.orders import DeliveryBands
from tests.support import make_bike_file, make_catalog_file, list_data_files, rows


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def run(spark, warehouse, landing):
    return lambda command: main(
        [*command.split(), "--warehouse", warehouse.root, "--landing", str(landing)],
        spark,
    )


def write_landing_file(landing, file_path, body, **_):
    (landing / file_path).parent.mkdir(parents=True, exist_ok=True)
    (landing / file_path).write_text(body)


def test_bike_runs_ingest_only_new_files(run, landing, warehouse):
    write_landing_file(
        landing,
        **make_bike_file("bike_status", 100, [{"bike_id": "a"}, {"bike_id": "b"}]),
    )
    run("bikes")
    first_load_files = list_data_files(f"{warehouse.root}/bronze.db")
    write_landing_file(
        landing,
        **make_bike_file("bike_status", 200, [{"bike_id": "b"}, {"bike_id": "c"}]),
    )
    for stage in ("bronze", "silver", "gold"):
        run(f"bikes --stage {stage} --feed bike_status")
    assert first_load_files < list_data_files(f"{warehouse.root}/bronze.db")
    assert warehouse.table("bronze", "bike_feeds").read().count() == 2
    gold_df = warehouse.table("gold", "bike_status").read()
    assert rows(gold_df, "bike_id", "last_updated") == [
        ("a", 100),
        ("b", 200),
        ("c", 200),
    ]


def test_backfill_loads_unprocessed_bike_snapshots(spark, run, landing, warehouse):
    for timestamp in (100, 200):
        write_landing_file(
            landing,
            **make_bike_file(
                "bike_status",
                timestamp,
                [{"bike_id": "a"}, {"bike_id": f"only at {timestamp}"}],
            ),
        )
    run("bikes --stage bronze --feed bike_status")
    main(["backfill", "bikes", "--warehouse", warehouse.root], spark)
    assert warehouse.table("silver", "bike_status").read().count() == 4
    gold_df = warehouse.table("gold", "bike_status").read()
    assert rows(gold_df, "bike_id", "last_updated") == [
        ("a", 200),
        ("only at 100", 100),
        ("only at 200", 200),
    ]


def test_catalog_stages_load_latest_snapshot_and_backfill_loads_older_ones(
    spark, run, landing, warehouse
):
    write_landing_file(
        landing, **make_catalog_file("films", 50.5, [{"id": "a"}, {"id": "gone"}])
    )
    write_landing_file(
        landing, **make_catalog_file("films", 100.5, [{"id": "a"}, {"id": "b"}])
    )
    for stage in ("bronze", "silver"):
        run(f"catalog --stage {stage} --endpoint films")
    films_table = warehouse.table("silver", "catalog_films")
    assert rows(films_table.read(), "id", "first_run") == [("a", 1), ("b", 1)]
    main(["backfill", "catalog", "--warehouse", warehouse.root], spark)
    assert rows(films_table.read(), "id", "last_updated") == [
        ("a", 100.5),
        ("b", 100.5),
        ("gone", 50.5),
    ]


def test_brewery_run(run, landing, warehouse):
    page = [
        {"id": "a", "country": "erin", "latitude": 53.3, "added_later": True},
        {"id": "b", "country": "ERIN"},
    ]
    write_landing_file(
        landing,
        "load_date=2025-03-10/run_id=1/announced_total=2/page.json",
        json.dumps(page, indent=2),
    )
    run("brewery")
    assert rows(warehouse.table("silver", "brewery").read(), "id", "latitude") == [
        ("a", 53.3),
        ("b", None),
    ]
    assert rows(
        warehouse.table("gold", "brewery_types_by_country").read(), "country", "total"
    ) == [("Erin", 2)]


def test_shop_bronze_defaults_load_date_to_today_and_appears_in_inventory(
    spark, run, landing, warehouse, capsys
):
    write_landing_file(landing, "shop_sellers.csv", "seller_id\ns1\n")
    run("shop --stage bronze")
    [(load_date,)] = rows(
        warehouse.table("bronze", "shop_sellers").read(), "dat_ref_carga"
    )
    assert abs((dt.date.fromisoformat(load_date) - dt.date.today()).days) <= 1
    main(["inventory", "--warehouse", warehouse.root, "--prefix", "cli_"], spark)
    assert "shop_sellers" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(run, landing, warehouse):
    write_landing_file(
        landing,
        **make_bike_file(
            "station_status", 100, [{"station_id": "s", "num_bikes_available": 4}]
        ),
    )
    run("stream-bikes stations")
    assert rows(
        warehouse.table("gold", "stations_now").read(),
        "station_id",
        "num_bikes_available",
    ) == [("s", 4)]


@pytest.mark.parametrize(
    "line", ["bikes --stage bronze --feed bike_status", "stream-bikes ingest"]
)
def test_zero_byte_file_is_quarantined_once(run, landing, warehouse, line):
    write_landing_file(landing, **make_bike_file("bike_status", 100, [], area="a b+c%"))
    write_landing_file(
        landing, **make_bike_file("bike_status", 200, [], area="a b+c%", body="")
    )
    for _ in range(2):
        run(line)
    quarantine_df = warehouse.table("bronze", "bike_feeds_quarantine").read()
    assert rows(quarantine_df, "file_path", "reason") == [
        ("bike_status/a b+c%/200.json", "empty file")
    ]


def test_second_archive_run_removes_nothing(spark, warehouse, data_root):
    def archive_and_count_expired():
        main(
            [
                "archive",
                "--warehouse",
                warehouse.root,
                "--data",
                f"{data_root}/sf0.001",
                "--date=2025-03-10",
            ],
            spark,
        )
        return (
            warehouse.table("bronze", "landing_retention")
            .read()
            .filter("expired")
            .count()
        )

    assert archive_and_count_expired() > 0 and archive_and_count_expired() == 0


def test_order_stream_respects_key_buckets_option(spark, warehouse, data_root):
    main(
        [
            "stream-orders",
            "--warehouse",
            warehouse.root,
            "--data",
            f"{data_root}/sf0.001",
            "--key-buckets=3",
        ],
        spark,
    )
    assert warehouse.table("silver", "order_delays").layout().buckets == 3
    assert DeliveryBands(warehouse).result().count() > 1


def test_query_result_is_written_to_new_directory(spark, data_root, tmp_path):
    output_dir = str(tmp_path / "result")
    main(
        [
            "query",
            "delivery_time_table",
            "--data",
            str(data_root / "sf0.001"),
            "--output",
            output_dir,
        ],
        spark,
    )
    assert sum(
        percentage
        for (percentage,) in rows(spark.read.parquet(output_dir), "porcentagem")
    ) == pytest.approx(100, abs=0.05)


@pytest.mark.parametrize(
    "line",
    [
        "bikes --warehouse w --stage silver --feed alerts",
        "bikes --warehouse w --stage silver",
        "bikes --warehouse w",
        "catalog --warehouse w --stage gold --endpoint films",
        "brewery --warehouse w --stage silver",
        "shop --warehouse w --stage gold",
        "shop --warehouse w --landing l --date tomorrow",
        "query everything --data d",
    ],
)
def test_invalid_arguments_are_rejected(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
