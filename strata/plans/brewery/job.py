"""The daily brewery job.

Runs land as paginated JSON under ``load_date=<day>/``. A listing's ``run_id`` and ``announced_total`` are either
record fields or nested partition directories. The silver stage validates and cleans one day's runs, appends them to
the daily history and upserts them into the current table; the gold stage counts breweries by country and type.
All writes are idempotent, so an interrupted stage can be resumed by rerunning it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.names import require_known
from strata.operators.quality import drop_null_keys
from strata.plans.brewery.listings import (
    RAW_FIELDS,
    RAW_SCHEMA,
    RECENCY_COLUMNS,
    filter_accepted_listings,
    pivot_all_types_by_country,
    validate_runs,
    clean_listings,
    pivot_types_by_country,
)
from strata.runtime import cached, create_empty_df, map_in_parallel, run_in_parallel
from strata.sources.json_pages import read_pages, write_pages
from strata.sources.storage import Storage
from strata.sources.table import Table
from strata.sources.warehouse import Warehouse

STAGES = ("silver", "gold")

_RUN_METADATA_TYPES = {
    "load_date": "date",
    "run_id": "bigint",
    "announced_total": "bigint",
}
_DATE_PARTITION_PREFIX = "load_date="
_RUN_LOG_SCHEMA = "run_id bigint, load_date date, landed_rows bigint, outcome string, inserted bigint, updated bigint"


def write_landing(listings: DataFrame, landing: str) -> None:
    """Write listings to a landing directory as multi-line JSON arrays. Small runs share files."""
    write_pages(
        listings.select(*RAW_FIELDS, *_RUN_METADATA_TYPES), landing, ["load_date"]
    )


def read_landing(
    spark: SparkSession, landing: str, load_dates: Sequence[dt.date] | None = None
) -> DataFrame:
    """Read the landed listings for ``load_dates`` (all dates by default) using the declared raw schema."""
    schema = ", ".join(
        [
            RAW_SCHEMA,
            *(f"{name} {data_type}" for name, data_type in _RUN_METADATA_TYPES.items()),
        ]
    )
    return read_pages(
        spark,
        landing,
        schema,
        (
            None
            if load_dates is None
            else [f"{_DATE_PARTITION_PREFIX}{day}" for day in load_dates]
        ),
    )


def list_landing_dates(spark: SparkSession, landing: str) -> list[dt.date]:
    """List the partition dates in the landing directory, oldest first."""
    names = (entry.name for entry in Storage(spark, landing).list(landing))
    return [
        dt.date.fromisoformat(name.removeprefix(_DATE_PARTITION_PREFIX))
        for name in names
        if name.startswith(_DATE_PARTITION_PREFIX)
    ]


class BreweryJob:
    """Runs the silver and gold brewery stages against a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.checks = warehouse.table("silver", "brewery_run_checks")
        self.deliveries = warehouse.table("silver", "brewery_deliveries")
        self.history = warehouse.table("silver", "brewery_daily")
        self.current = warehouse.table("silver", "brewery")
        self.keyless = warehouse.table("silver", "brewery_keyless")
        self.gold = warehouse.table("gold", "brewery_types_by_country")
        self.open_gold = warehouse.table("gold", "brewery_all_types_by_country")

    def run(self, landing: str, until: dt.date | None = None) -> None:
        """Load every date partition with unprocessed files and publish gold as of the latest landed date.

        Changes are detected from each partition's file count and total bytes, so late-arriving data of any age is
        picked up without reading other partitions. The backlog is loaded as one batch, which gives the same result as
        loading day by day but rewrites the current table only once. Dates after ``until`` are left for a later run.
        """
        load_dates = [
            day
            for day in list_landing_dates(self.spark, landing)
            if until is None or day <= until
        ]
        if not load_dates:
            return
        storage = Storage(self.spark, landing)
        partition_stats = map_in_parallel(
            self.spark,
            lambda day: (
                day,
                *storage.usage(f"{landing}/{_DATE_PARTITION_PREFIX}{day}"),
            ),
            load_dates,
        )
        processed_stats = (
            set(map(tuple, self.deliveries.read().collect()))
            if self.deliveries.exists()
            else set()
        )
        if pending_stats := [
            stats for stats in partition_stats if stats not in processed_stats
        ]:
            *backlog_dates, latest_pending_date = (day for day, *_ in pending_stats)
            if backlog_dates:
                self.load_silver(read_landing(self.spark, landing, backlog_dates))
            self.run_stage("silver", latest_pending_date, landing)
            delivery_records = pa.table(
                list(map(pa.array, zip(*pending_stats))),
                ["load_date", "files", "bytes"],
            )
            self.deliveries.append(
                self.spark.createDataFrame(delivery_records).coalesce(1)
            )
        self.run_stage("gold", load_dates[-1])

    def run_stage(
        self, stage: str, load_date: dt.date, landing: str | None = None
    ) -> None:
        """Run the named stage for ``load_date``. Only the silver stage requires the ``landing`` directory."""
        if require_known("stage", stage, STAGES) == "gold":
            self.publish_gold(
                self.history.read().filter(F.col("date_ref_carga") <= load_date),
                load_date,
            )
        elif landing is None:
            raise ValueError("The silver stage needs the landing folder")
        else:
            self.load_silver(read_landing(self.spark, landing, [load_date]))

    def load_silver(self, listings: DataFrame) -> None:
        """Validate each run's row count and key uniqueness, then write the accepted runs to the silver tables.

        All runs in ``listings`` are processed as one batch, so additional runs do not add Spark jobs.
        """
        validation_columns = ("load_date", "announced_total")
        with cached(clean_listings(listings, keep=validation_columns)) as cleaned:
            batch = self.check(cleaned, check_totals=True).drop(*validation_columns)
            run_in_parallel(
                self.spark,
                lambda: self.append_history(batch),
                lambda: self.upsert_current(batch),
                lambda: self.keep_keyless(batch),
            )

    def backfill(self) -> None:
        """Backfill the current table from the full daily history."""
        self.upsert_current(self.history.read())

    def check(self, listings: DataFrame, *, check_totals: bool = False) -> DataFrame:
        """Record each run's validation outcome, log rejected runs and return the rows of accepted runs.

        ``listings`` must contain all runs for its load dates, because earlier outcomes for those dates are overwritten.
        """
        self.checks.replace_partitions(
            validate_runs(listings, check_totals=check_totals), "load_date"
        )
        load_dates = [
            day for (day,) in listings.select("load_date").distinct().collect()
        ]
        return filter_accepted_listings(
            listings, self.checks.read_partitions(load_dates)
        )

    def append_history(self, batch: DataFrame) -> Table:
        """Append cleaned rows to the daily history, skipping rows written by an earlier attempt."""
        return self.history.append_new(batch, ["run_id", "id"], "date_ref_carga")

    def upsert_current(self, batch: DataFrame) -> Table:
        """Upsert cleaned rows into the current table, keeping the latest row per id regardless of arrival order."""
        return self.current.upsert(
            drop_null_keys(batch, "id"), "id", version=RECENCY_COLUMNS
        )

    def keep_keyless(self, batch: DataFrame) -> Table:
        """Append cleaned rows with a null id to a quarantine table."""
        return self.keyless.append_new(
            batch.filter("id IS NULL"), "run_id", "date_ref_carga"
        )

    def publish_gold(self, history: DataFrame, run_date: dt.date) -> Table:
        """Overwrite the gold table of brewery counts by country and type."""
        return self.gold.overwrite(
            pivot_types_by_country(history, run_date), partition_by="dat_ref_carga"
        )

    def publish_open_gold(self, history: DataFrame, run_date: dt.date) -> Table:
        """Overwrite the dynamic pivot of counts by country. Its schema varies with the brewery types in the data."""
        return self.open_gold.overwrite(
            pivot_all_types_by_country(history, run_date), partition_by="dat_ref_carga"
        )

    def run_log(self) -> DataFrame:
        """Return each run's row count, outcome and number of ids inserted or updated in the current table."""
        if not self.history.exists():
            return create_empty_df(self.spark, _RUN_LOG_SCHEMA)
        # Derive each id's first run from the history so that counts stay correct for resumed runs.
        first_run = F.min_by("run_id", F.struct(*RECENCY_COLUMNS)).alias("run_id")
        insert_counts = (
            drop_null_keys(self.history.read(), "id")
            .groupBy("id")
            .agg(first_run)
            .groupBy("run_id")
            .count()
        )
        return (
            self.checks.read()
            .join(insert_counts, "run_id", "left")
            .selectExpr(
                "run_id",
                "load_date",
                "landed_rows",
                "outcome",
                "coalesce(count, 0) AS inserted",
                "IF(outcome = 'loaded', keyed_rows - coalesce(count, 0), 0) AS updated",
            )
        )
