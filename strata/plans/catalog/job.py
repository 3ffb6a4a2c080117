"""The scheduled catalogue job.

Each endpoint has a bronze table of parseable files and a silver table with one current row per id.
Stages are idempotent and exchange data only through these tables, so an interrupted run can be resumed
by rerunning it with the same run number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.times import from_epoch, utc_date
from strata.names import require_known
from strata.operators.aggregates import summarize_each
from strata.operators.joins import union_all
from strata.operators.quality import drop_null_keys
from strata.operators.snapshots import split_latest_batch
from strata.plans.catalog.endpoints import CATALOG, Endpoint
from strata.plans.catalog.links import ENTRY_COLUMNS
from strata.plans.snapshot_loads import (
    filter_valid_snapshots,
    append_to_bronze,
    parsed,
    validate_snapshot,
    quarantine_files,
)
from strata.runtime import cached, map_in_parallel, run_in_parallel, transient_scratch
from strata.sources.envelopes import LISTING_ORDER
from strata.sources.table import Table
from strata.sources.warehouse import Warehouse

STAGES = ("bronze", "silver")

# Silver metadata columns that record when, and by which runs, a row was written. They are not source data.
AUDIT_COLUMNS = ("processed_at", "first_run", "last_run")

# Truncate the envelope type to fit file name limits even after escaping; ``declared_type`` keeps the full value.
_MAX_TYPE_PARTITION_LENGTH = 60


class CatalogJob:
    """Runs the catalogue stages on one warehouse. ``tables`` configures silver tables; an endpoint may have several."""

    def __init__(
        self, warehouse: Warehouse, tables: Sequence[Endpoint] = CATALOG.feeds
    ):
        self.tables = tables
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.quarantine = warehouse.table("bronze", "catalog_quarantine")
        self.run_log = warehouse.table("silver", "catalog_runs")

    def bronze(self, endpoint: Endpoint) -> Table:
        """Return the bronze table that stores an endpoint's parseable files."""
        return self.warehouse.table("bronze", f"catalog_{endpoint.name}")

    def silver(self, endpoint: Endpoint) -> Table:
        """Return the silver table that stores an endpoint's current rows."""
        return self.warehouse.table("silver", f"catalog_{endpoint.table_name}")

    def refusals(self, endpoint: Endpoint) -> Table:
        """Return the log of snapshots rejected from an endpoint's silver table for having too few rows."""
        return self.warehouse.table("silver", "catalog_refusals").section(
            "table_name", endpoint.table_name
        )

    def run(self, files_df: DataFrame, run: int) -> None:
        """Execute one scheduled run over newly landed files."""
        self.load_bronze(files_df)
        self.advance(run)

    def advance(self, run: int) -> None:
        """Upsert each endpoint's latest bronze snapshot in parallel, then record the run in the run log."""
        map_in_parallel(
            self.spark,
            lambda name: self.run_stage("silver", name, run=run),
            CATALOG.names,
        )
        self._log_run(run)

    def next_run(self) -> int:
        """Return the last logged run number plus one, which reuses the number of an interrupted run."""
        last_run = (
            self.run_log.read().agg(F.max("run")).first()[0]
            if self.run_log.exists()
            else None
        )
        return (last_run or 0) + 1

    def run_stage(
        self,
        stage: str,
        endpoint_name: str,
        files_df: DataFrame | None = None,
        run: int = 1,
    ) -> None:
        """Run the named stage for one endpoint. Only the bronze stage uses the landed files in ``files_df``."""
        stage = require_known("stage", stage, STAGES)
        endpoint = CATALOG.feed(endpoint_name)
        if stage == "silver":
            for table in self.tables:
                if table.name == endpoint.name:
                    self.load_silver(table, run)
        elif files_df is None:
            raise ValueError("The bronze stage needs landed files")
        else:
            self.load_bronze(files_df, endpoint)

    def load_bronze(
        self, files_df: DataFrame, only_endpoint: Endpoint | None = None
    ) -> list[Table]:
        """Append each endpoint's parseable files to its bronze table and quarantine all other files.

        If ``only_endpoint`` is set, load just its files. Loads for different endpoints can run concurrently.
        """
        endpoints, quarantine = CATALOG.feeds, self.quarantine
        if only_endpoint:
            files_df, endpoints, quarantine = (
                CATALOG.files_of(files_df, only_endpoint),
                [only_endpoint],
                quarantine.section("load", only_endpoint.name),
            )
        with parsed(CATALOG, files_df) as parsed_df:
            type_columns = {
                "declared_type": F.col("type"),
                "type": F.substring("type", 1, _MAX_TYPE_PARTITION_LENGTH),
            }

            def append_endpoint_files(endpoint: Endpoint) -> Table:
                endpoint_df = CATALOG.files_of(parsed_df, endpoint).withColumns(
                    type_columns
                )
                return append_to_bronze(
                    self.bronze(endpoint),
                    endpoint_df,
                    CATALOG.nested_data([CATALOG.feed(endpoint.name)]),
                )

            tables, _ = run_in_parallel(
                self.spark,
                lambda: map_in_parallel(self.spark, append_endpoint_files, endpoints),
                lambda: quarantine_files(quarantine, CATALOG, parsed_df),
            )
        return tables

    def load_silver(self, endpoint: Endpoint, run: int) -> Table:
        """Upsert the endpoint's latest bronze snapshot into silver, unless it has too few rows."""
        # Read two partitions: the latest date is second to last if an out-of-range timestamp has no date.
        recent_df = self.bronze(endpoint).read_last_partitions(2)
        latest_epoch = recent_df.agg(F.max("last_updated")).first()[0]
        with cached(
            _extract_endpoint_rows(
                endpoint, recent_df.filter(F.col("last_updated") == F.lit(latest_epoch))
            )
        ) as snapshot_df:
            if validate_snapshot(
                snapshot_df,
                _get_content_columns(snapshot_df),
                endpoint.table_name,
                latest_epoch,
                self.refusals(endpoint),
            ):
                self._upsert(endpoint, snapshot_df, run)
        return self.silver(endpoint)

    def backfill(self) -> None:
        """Upsert every bronze snapshot, including those that scheduled runs skipped in favour of a newer one."""
        last_run = self.next_run() - 1

        def backfill_endpoint(endpoint: Endpoint) -> None:
            self.backfill_silver(endpoint, self.bronze(endpoint).read(), last_run)

        map_in_parallel(
            self.spark,
            backfill_endpoint,
            [table for table in self.tables if self.bronze(table).exists()],
        )

    def backfill_silver(
        self, endpoint: Endpoint, files_df: DataFrame, run: int = 1
    ) -> Table:
        """Backfill the endpoint's silver table as if every snapshot were upserted in chronological order.

        An upsert keeps the latest row per id, so all earlier snapshots can be applied as one batch.
        The table is written twice regardless of the number of snapshots.
        """
        snapshots_df = _extract_endpoint_rows(
            endpoint, CATALOG.files_of(files_df, endpoint)
        )
        rejection_log = self.refusals(endpoint)
        with transient_scratch(self.spark):
            snapshots_df = filter_valid_snapshots(
                snapshots_df,
                _get_content_columns(snapshots_df),
                endpoint.table_name,
                refusals=rejection_log,
            )
            for batch_df in split_latest_batch(snapshots_df, "last_updated"):
                self._upsert(endpoint, batch_df, run)
        return self.silver(endpoint)

    def entries(self) -> DataFrame:
        """Union the five stored silver tables into the input for :mod:`strata.plans.catalog.links`."""
        silver_dfs = (
            self.silver(feed).read().withColumn("endpoint", F.lit(feed.name))
            for feed in CATALOG.feeds
        )
        return union_all(silver_dfs).select(*ENTRY_COLUMNS)

    def _upsert(self, endpoint: Endpoint, df: DataFrame, run: int) -> Table:
        updated_ts = from_epoch(F.col("last_updated"))
        batch_df = df.withColumns(
            {
                "last_updated_ts": updated_ts,
                "date_ref_carga": utc_date(updated_ts),
                "processed_at": F.current_timestamp(),
                "first_run": F.lit(run),
                "last_run": F.lit(run),
            }
        )
        update_columns = [
            column
            for column in batch_df.columns
            if column not in (*endpoint.keys, "first_run", *LISTING_ORDER)
        ]
        upsert_options = {
            "update": update_columns,
            "version": ["last_updated"],
            "tiebreak": LISTING_ORDER,
            "volatile": AUDIT_COLUMNS,
        }
        return self.silver(endpoint).upsert(batch_df, endpoint.keys, **upsert_options)

    def _log_run(self, run: int) -> None:
        """Log row counts derived from the stored tables and audit columns, so a resumed run logs the same counts."""

        def read_audit_rows(endpoint: Endpoint) -> DataFrame:
            bronze = self.bronze(endpoint)
            silver = self.silver(endpoint)
            bronze_df = bronze.read().selectExpr(
                "true AS in_bronze", "int(NULL) AS first_run", "int(NULL) AS last_run"
            )
            return (
                union_all([bronze_df, silver.read().select("first_run", "last_run")])
                if silver.exists()
                else bronze_df
            )

        metrics_df = summarize_each(
            {endpoint.name: read_audit_rows(endpoint) for endpoint in CATALOG.feeds},
            "endpoint",
            F.lit(run).alias("run"),
            F.expr("count(in_bronze) AS bronze_rows"),
            F.expr(f"count_if(first_run = {run}) AS inserted"),
            F.expr(f"count_if(last_run = {run} AND first_run != {run}) AS updated"),
            F.expr("count(first_run) AS silver_rows"),
        )
        self.run_log.append_new(metrics_df.drop("row_count"), ["endpoint", "run"])


def _extract_endpoint_rows(endpoint: Endpoint, files_df: DataFrame) -> DataFrame:
    """Extract elements with a non-null id, applying the endpoint's configured column selection and renames."""
    header_columns = [
        name for name in CATALOG.header if name not in (*endpoint.drop, "last_updated")
    ]
    elements_df = drop_null_keys(
        CATALOG.elements(files_df, endpoint, keep=header_columns), endpoint.key
    )
    return elements_df.withColumnsRenamed(dict(endpoint.rename))


def _get_content_columns(df: DataFrame) -> list[str]:
    return [column for column in df.columns if column not in LISTING_ORDER]
