"""Tests for the archive retention policy."""

import datetime as dt

from strata.plans.bikes.feeds import BIKE_FILES
from strata.plans.brewery.listings import LISTINGS
from strata.plans.catalog.endpoints import CATALOG_FILES
from strata.plans.housekeeping.retention import Archive, build_archive_rows
from tests.support import make_bike_file, list_data_files, create_df, rows

TODAY = dt.date(2025, 3, 10)

IS_EXPIRED = {
    "bike_status/a/at_2025_03_02.json": True,
    "bike_status/a/at_2025_03_03.json": False,
    "bike_status/a/manual_copy.json": False,
    "vehicle_types/a/at_2025_03_07.json": True,
    "alerts/a/at_2020_01_01.json": False,
}


def test_deletes_expired_files_without_rewriting_retained_files(spark, warehouse):
    files = [
        make_bike_file(path.split("/")[0], 1, [], file_path=path) for path in IS_EXPIRED
    ]
    empty_dfs = (
        create_df(spark, table.schema, []) for table in (CATALOG_FILES, LISTINGS)
    )
    landed_df = build_archive_rows(
        create_df(spark, BIKE_FILES.schema, files), *empty_dfs
    )
    archive = Archive(warehouse)
    archive.add(landed_df)
    archive.add(landed_df)
    boundary_partition_files = list_data_files(
        f"{archive.table.location}/keep_until={TODAY}"
    )

    assert dict(rows(archive.expire(TODAY), "file", "expired")) == IS_EXPIRED
    retained_rows = sorted(
        (file["file_path"], file["body"])
        for file in files
        if not IS_EXPIRED[file["file_path"]]
    )
    assert rows(archive.files(), "file", "content") == retained_rows
    files_after_expiry = list_data_files(archive.table.path)
    assert boundary_partition_files and boundary_partition_files < files_after_expiry

    archive.add(landed_df)
    assert rows(archive.expire(TODAY), "expired") == [(False,)] * len(retained_rows)
    assert list_data_files(archive.table.path) == files_after_expiry
