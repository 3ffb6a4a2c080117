"""Tests for the shop job stages, using a dataset small enough to verify by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from strata.operators.quality import QualityError
from strata.plans.shop import reloads
from strata.plans.shop.audit import audit_layers
from strata.plans.shop.job import ShopJob
from strata.plans.shop.tables import LOAD_DATE_COLUMN, ORDERS, PAYMENTS, TABLES
from tests.support import assert_rows, list_data_files, create_df, rows

DAY = dt.date(2025, 3, 10)

# CSV data rows for each extract; extracts not listed here contain only a header.
EXTRACTS = {
    "shop_orders": [
        "o1,c1,delivered,,,,2025-01-10 23:00:00,2025-01-10 00:00:00",
        "o2,c2,delivered,,,,2025-01-01 08:00:00,2025-01-20 00:00:00",
        "o3,c3,DELIVERED,,,,2025-01-09 08:00:00,2025-01-10 00:00:00",
        "o4,c4,shipped,,,,,2025-01-10 00:00:00",
    ],
    "shop_order_items": [
        "o1,1,,s1,,,",
        "o1,2,,s1,,,",
        "o2,1,,s1,,,",
        "o3,1,,s2,,,",
        "o4,1,,s3,,,",
    ],
    "shop_payments": [
        "o1,1,,,10.00",
        "o1,2,,,5",
        "o2,1,,,20",
        "o3,1,,,7.5",
        'o3,2,,,"1,5"',
        "o4,1,,,1",
        ",1,,,99",
    ],
    "shop_sellers": ["s1,01,x,AA", "s2,02,y,BB", "s3,03,z,CC", "s4,04,w,DD"],
}


@pytest.fixture
def job(warehouse):
    return ShopJob(warehouse, DAY)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, table in TABLES.items():
        (landing_dir / f"{name}.csv").write_text(
            "\n".join([",".join(table.columns), *EXTRACTS.get(name, [])])
        )
    return str(landing_dir)


def test_gold_requires_silver_and_rerun_completes_job(job, landing, warehouse):
    job.run_stage("bronze", landing=landing)
    job.run_stage("silver", "shop_orders")
    with pytest.raises(RuntimeError, match="silver.shop_payments"):
        job.run_stage("gold", "delivery_time_table")

    job.run(landing)
    assert rows(warehouse.table("gold", "delivery_time_table").read()) == [
        ("B | BOM", 1, Decimal(50), DAY),
        ("E | EXCELENTE", 1, Decimal(50), DAY),
    ]
    assert rows(warehouse.table("gold", "sellers_performance").read()) == [
        (
            "s1",
            "x",
            "AA",
            Decimal(50),
            3,
            "[B | BOM(66.67%), E | EXCELENTE(33.33%)]",
            DAY,
        ),
        ("s2", "y", "BB", Decimal("7.5"), 1, "[B | BOM(100.0%)]", DAY),
        ("s3", "z", "CC", Decimal(1), None, "Nao localizado", DAY),
    ]
    summary = rows(job.summary())
    assert len(summary) == 20
    assert {
        ("bronze", "shop_orders", 4, None),
        ("silver", "shop_payments", 7, Decimal("142.5")),
    } < set(summary)


def test_gold_rejects_mixed_silver_load_dates_and_audit_reports_mismatches(
    job, landing, warehouse
):
    job.run(landing)
    counted_df = audit_layers(warehouse).read().filter("fate = 'counted'")
    assert rows(counted_df, "table_name", "row_count", "gold_value") == [
        ("shop_orders", 2, 2),
        ("shop_payments", 5, 58.5),
    ]

    next_day_job = ShopJob(warehouse, DAY + dt.timedelta(1))
    next_day_job.run_stage("bronze", landing=landing)
    next_day_job.run_stage("silver", "shop_orders")
    with pytest.raises(RuntimeError, match="for 2025-03-11: silver.shop_order_items"):
        next_day_job.run_stage("gold", "sellers_performance")

    for table in (
        warehouse.table("silver", "shop_sellers"),
        warehouse.table("gold", "delivery_time_table"),
    ):
        table.overwrite(table.read().limit(1))
    with pytest.raises(
        QualityError,
        match="shop_sellers has 4 rows in bronze, but 1 in silver; .*ordens sums to 1",
    ):
        audit_layers(warehouse)
    assert (1, 2) in rows(
        warehouse.table("gold", "shop_audit").read(), "gold_value", "expected_value"
    )


def test_joined_orders_are_not_written_when_quality_check_fails(
    spark, job, warehouse, monkeypatch
):
    def fail_quality_check(joined_df, column):
        raise QualityError(f"{joined_df.count()} {column}")

    monkeypatch.setattr("strata.plans.shop.job.require_filled", fail_quality_check)
    ids_df = create_df(spark, "order_id string", [("o1",), ("o1",)])
    with pytest.raises(QualityError, match="4 order_id"):
        job.store_orders_with_payments(ids_df, ids_df)
    assert warehouse.tables() == []


def test_empty_landing_directory_writes_no_tables(job, tmp_path, warehouse):
    assert job.load_bronze(str(tmp_path)) == [] == warehouse.tables()


@pytest.mark.parametrize(
    "names", [("tin", None), ("silver", "shop_secrets"), ("gold", "shop_orders")]
)
def test_rejects_unknown_stage_or_table_names(job, names):
    with pytest.raises(ValueError, match="Unknown"):
        job.run_stage(*names)


def test_order_facts_with_duplicate_ids_are_not_written(spark, job, warehouse):
    with pytest.raises(QualityError):
        job.store_order_facts(create_df(spark, "order_id string", [("o1",), ("o1",)]))
    assert warehouse.tables() == []


def test_merge_payments_is_idempotent(spark, warehouse):
    older_batch = [
        ("o1", "1", "card", "1", "90", "2024"),
        (None, "1", "card", "1", "5", "2024"),
    ]
    newer_batch = [
        ("o1", "01", None, "1", "8", "2025"),
        ("o1", "1", "cash", "1", "7", "2025"),
        ("o2", "x", "", "", "", "2025"),
    ]
    table = warehouse.table("silver", "payments")
    for batch in (older_batch, newer_batch, newer_batch):
        reloads.merge_payments(table, create_df(spark, PAYMENTS.input.schema, batch))
    assert_rows(
        table.read(),
        [
            ("o1", 1, None, 1, 8, "2025"),
            (None, 1, "card", 1, 5, "2024"),
            ("o2", None, "", None, None, "2025"),
        ],
    )


def test_reload_leaves_earlier_null_and_absent_month_partitions_untouched(
    spark, warehouse
):
    def create_orders_df(load_date, months):
        orders = [
            {
                "order_purchase_timestamp": f"{month}-05 10:00:00",
                LOAD_DATE_COLUMN: load_date,
            }
            for month in months
        ]
        return create_df(spark, ORDERS.input.schema, orders)

    table = warehouse.table("silver", "orders")
    reloads.write_by_month(
        table,
        create_orders_df("old", ["2023-12", "2024-01", "2024-01", "2024-02", "never"]),
    )
    december_files = list_data_files(f"{table.location}/order_month=2023-12-01")
    for _ in range(2):
        reloads.reload_months(
            table,
            create_orders_df("new", ["2023-12", "2024-01", "never"]),
            dt.date(2024, 1, 1),
        )
    summary = [
        (str(month), *rest)
        for month, *rest in rows(reloads.summarize_months(table).drop("delivered_rows"))
    ]
    assert summary == [
        ("None", "old", 1),
        ("2023-12-01", "old", 1),
        ("2024-01-01", "new", 1),
        ("2024-02-01", "old", 1),
    ]
    assert (
        december_files
        and list_data_files(f"{table.location}/order_month=2023-12-01")
        == december_files
    )
