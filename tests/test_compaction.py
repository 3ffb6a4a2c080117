"""Tests for small-file compaction of a date-partitioned table."""

import datetime as dt

from strata.cli import main
from strata.plans.housekeeping.compaction import compact
from tests.support import list_data_files, rows

TODAY = dt.date(2025, 3, 10)


def test_compacts_only_closed_partitions_with_too_many_files_and_preserves_rows(
    spark, warehouse
):
    day_expr = "IF(id % 3 = 2, NULL, DATE '2025-03-09' + int(id % 3)) AS day"
    table = warehouse.save(
        spark.range(0, 6_000, 1, 6).selectExpr("id", day_expr),
        "silver",
        "history",
        "append",
        "day",
    )
    table.append(spark.range(1).selectExpr("id", "DATE '2025-03-01' AS day"))
    yesterday, rows_before, files_before = (
        TODAY - dt.timedelta(1),
        rows(table.read()),
        list_data_files(table.path),
    )

    report_df = compact(
        table, TODAY, file_bytes=table.partition_usage(yesterday).bytes - 1
    )
    assert rows(report_df) == [
        (None, False, 6, 6),
        (TODAY.replace(day=1), True, 1, 1),
        (yesterday, True, 6, 2),
        (TODAY, False, 6, 6),
    ]
    assert {
        path.parent.name for path in files_before - list_data_files(table.path)
    } == {f"day={yesterday}"}

    main(
        [
            "compact",
            "silver",
            "history",
            "--warehouse",
            warehouse.root,
            "--date",
            str(TODAY),
        ],
        spark,
    )
    files_before = list_data_files(table.path)
    assert (yesterday, True, 1, 1) in rows(compact(table, TODAY))
    assert (
        list_data_files(table.path) == files_before
        and rows(table.read()) == rows_before
    )
