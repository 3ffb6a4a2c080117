"""An archive of landed files, with retention based on the date in each file name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.times import date_in_file_name
from strata.operators.joins import union_all
from strata.plans.bikes.feeds import BIKE_FILES
from strata.plans.brewery.listings import LISTINGS, RAW_FIELDS
from strata.plans.catalog.endpoints import CATALOG_FILES
from strata.sources.warehouse import Warehouse

# Retention periods for landed files, in days. Files from unlisted bike-share feeds are retained indefinitely.
BIKE_RETENTION_DAYS = {
    "bike_status": 7,
    "station_status": 7,
    "station_information": 2,
    "system_pricing_plan": 2,
    "vehicle_types": 2,
}
CATALOG_RETENTION_DAYS = 7
BREWERY_RETENTION_DAYS = 1


def read_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three raw tables in ``data_dir`` and combine them with :func:`build_archive_rows`."""
    return build_archive_rows(
        *(
            table.read(spark, data_dir)
            for table in (BIKE_FILES, CATALOG_FILES, LISTINGS)
        )
    )


def build_archive_rows(
    bike_files_df: DataFrame, catalog_files_df: DataFrame, listings_df: DataFrame
) -> DataFrame:
    """Union the three sources into a common archive schema. Brewery files have one row per listing."""

    def to_archive_schema(
        df: DataFrame,
        source: str,
        file: Column,
        retention_days: Column,
        content: Column,
    ) -> DataFrame:
        return df.select(
            F.lit(source), file, date_in_file_name(file), retention_days, content
        ).toDF("source", "file", "file_date", "keep_days", "content")

    path, body = F.col("file_path"), F.col("body")
    bike_retention_days = F.create_map(
        *(F.lit(item) for pair in BIKE_RETENTION_DAYS.items() for item in pair)
    )[F.col("feed")]
    listing_path = F.expr("concat(run_id, '/', file_name)")
    listing_json = F.to_json(F.struct(*RAW_FIELDS))
    return union_all(
        [
            to_archive_schema(bike_files_df, "bikes", path, bike_retention_days, body),
            to_archive_schema(
                catalog_files_df, "catalog", path, F.lit(CATALOG_RETENTION_DAYS), body
            ),
            to_archive_schema(
                listings_df,
                "brewery",
                listing_path,
                F.lit(BREWERY_RETENTION_DAYS),
                listing_json,
            ),
        ]
    )


class Archive:
    """Archived copies of landed files, partitioned by the last day of their retention period.

    Expiry operates on whole partitions, so it never reads or rewrites the content of a retained file.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("bronze", "landing_archive")
        self.report = warehouse.table("bronze", "landing_retention")

    def add(self, df: DataFrame) -> None:
        """Append the output of :func:`build_archive_rows`, skipping files already archived or in the purged date range."""
        batch_df = df.withColumn("keep_until", F.date_add("file_date", "keep_days"))
        if self.table.exists():
            tombstones_df = self.table.read().filter("file IS NULL")
            purge_watermark = tombstones_df.agg(F.max("keep_until")).first()[0]
            batch_df = batch_df.filter(
                ~(F.col("keep_until") <= F.lit(purge_watermark)).eqNullSafe(True)
            )
        self.table.append_new(batch_df, ["source", "file"], partition_by="keep_until")

    def files(self) -> DataFrame:
        """Return the rows of all retained files, excluding tombstones."""
        return self.table.read().filter("file IS NOT NULL")

    def expire(self, run_date: dt.date) -> DataFrame:
        """Purge expired files and return each file's retention decision, which is persisted before the purge.

        Each expired partition is replaced by a tombstone: one row with a null ``file`` that records the deletion.
        """
        is_expired = (F.col("keep_until") < run_date).eqNullSafe(True).alias("expired")
        report_df = self.report.overwrite(
            self.files().select("*", is_expired).drop("content").distinct()
        ).read()
        tombstone_message = F.format_string(
            f"%d file(s) removed on {run_date}", F.count("*")
        ).alias("content")
        self.table.replace_partitions(
            report_df.filter("expired").groupBy("keep_until").agg(tombstone_message),
            "keep_until",
        )
        return report_df.drop("keep_until")
