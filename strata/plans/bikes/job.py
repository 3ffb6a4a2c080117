"""The scheduled bike-share job.

Bronze stores every readable file, silver stores the typed history of each run's latest snapshot,
and gold stores the current state per key. Stages exchange data only through these tables and are
idempotent, so an interrupted run can be resumed by rerunning it. Each stage reads and writes only
its own feed's recent partitions, so feeds can run in parallel and the cost of a run depends on the
batch size rather than the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.times import from_epoch, utc_date, utc_month
from strata.names import require_known
from strata.operators.joins import union_all
from strata.operators.quality import drop_null_keys
from strata.operators.snapshots import (
    get_latest_per_key,
    get_latest_batch,
    split_latest_batch,
)
from strata.plans.bikes import stations
from strata.plans.bikes.feeds import (
    BIKES,
    STATION_INFORMATION,
    STATION_STATUS,
    BikeFeed,
    get_accepted_snapshots,
    with_timestamps,
)
from strata.plans.snapshot_loads import (
    UNKNOWN_FEEDS,
    append_to_bronze,
    get_load_group,
    get_latest_snapshot,
    parsed,
    validate_snapshot,
    quarantine_files,
)
from strata.runtime import cached, map_in_parallel, run_in_parallel, transient_scratch
from strata.sources.envelopes import LISTING_ORDER
from strata.sources.table import Table
from strata.sources.warehouse import LAYERS, Warehouse

# Bronze load groups that can run in parallel; together they cover every file.
BRONZE_LOADS = (*BIKES.names, UNKNOWN_FEEDS)


class BikeJob:
    """Runs the stages of the bike-share job against one warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.bronze = warehouse.table("bronze", "bike_feeds")
        self.quarantine = warehouse.table("bronze", "bike_feeds_quarantine")

    def silver(self, feed: BikeFeed) -> Table:
        """Return the feed's history table."""
        return self.warehouse.table("silver", feed.name)

    def gold(self, feed: BikeFeed) -> Table:
        """Return the feed's current-state table."""
        return self.warehouse.table("gold", feed.name)

    def keyless(self, feed: BikeFeed) -> Table:
        """Return the quarantine table for null-key rows excluded from the feed's gold table."""
        return self.warehouse.table("gold", f"{feed.name}_keyless")

    def refusals(self, feed: BikeFeed) -> Table:
        """Return the table of the feed's snapshots that were rejected for having too few rows."""
        return self.warehouse.table("silver", "bike_refusals").section(
            "feed", feed.name
        )

    def run(self, files_df: DataFrame) -> None:
        """Run all stages on newly landed files."""
        self.load_bronze(files_df)
        self.advance()

    def advance(self) -> None:
        """Load each feed's latest bronze snapshot into silver and gold, processing the five feeds in parallel."""

        def process_feed(feed_name: str) -> None:
            self.run_stage("silver", feed_name)
            self.run_stage("gold", feed_name)

        map_in_parallel(self.spark, process_feed, BIKES.names)

    def run_stage(
        self, stage: str, feed_name: str, files_df: DataFrame | None = None
    ) -> None:
        """Run the named stage for one feed. Only the bronze stage uses the landed files in ``files_df``."""
        stage = require_known("stage", stage, LAYERS)
        feed = BIKES.feed(feed_name)
        if stage == "silver":
            self.load_silver(
                feed, _read_latest_partitions(self.bronze.section("type", feed.name))
            )
        elif stage == "gold":
            self.load_gold(feed)
        elif files_df is None:
            raise ValueError("The bronze stage needs landed files")
        else:
            self.load_bronze(files_df, feed.name)

    def load_bronze(self, files_df: DataFrame, load_group: str | None = None) -> Table:
        """Append readable files from known feeds to bronze and quarantine the rest.

        If ``load_group`` (one of ``BRONZE_LOADS``) is given, load only its files. Groups can run concurrently.
        """
        bronze, quarantine = self.bronze, self.quarantine
        if load_group:
            files_df = files_df.filter(
                get_load_group(BIKES) == require_known("load", load_group, BRONZE_LOADS)
            )
            bronze, quarantine = bronze.section("type", load_group), quarantine.section(
                "load", load_group
            )
        with parsed(BIKES, files_df) as parsed_df:
            bronze_df = parsed_df.withColumn("type", F.col("feed"))
            run_in_parallel(
                self.spark,
                lambda: append_to_bronze(
                    bronze, bronze_df, BIKES.nested_data(BIKES.feeds)
                ),
                lambda: quarantine_files(quarantine, BIKES, parsed_df),
            )
        return self.bronze

    def outcomes(self) -> DataFrame:
        """Count stored files and their elements by feed and outcome (loaded, empty, unreadable or unknown_feed)."""
        outcome_expr = "CASE reason WHEN 'unknown feed' THEN 'unknown_feed' WHEN 'empty file' THEN 'empty' END"
        return (
            self.bronze.read()
            .selectExpr("feed", "'loaded' AS outcome", "elements")
            .union(
                self.quarantine.read().selectExpr(
                    "feed", f"coalesce({outcome_expr}, 'unreadable')", "0"
                )
            )
            .groupBy("feed", "outcome")
            .agg(F.count("*").alias("files"), F.sum("elements").alias("elements"))
        )

    def load_silver(self, feed: BikeFeed, files_df: DataFrame) -> Table:
        """Deduplicate the feed's latest snapshot and append it to silver if it meets the minimum row count."""
        silver = self.silver(feed)
        snapshot = get_latest_snapshot(BIKES, feed, files_df)
        with cached(snapshot.elements) as df:
            deduped_df = _deduplicate_history_rows(df, feed)
            if not validate_snapshot(
                df,
                list(feed.fields),
                feed.name,
                snapshot.last_updated,
                self.refusals(feed),
            ):
                return silver.create(deduped_df.schema, partition_by="snapshot_date")
            same_snapshot = F.col("last_updated") == snapshot.last_updated
            return silver.append_new(
                deduped_df,
                [*feed.fields, "last_updated"],
                "snapshot_date",
                within=same_snapshot,
            )

    def load_gold(self, feed: BikeFeed) -> Table:
        """Upsert the feed's latest silver snapshot into its gold table."""
        self._update_gold(
            feed,
            get_latest_batch(
                _read_latest_partitions(self.silver(feed)), "last_updated"
            ),
        )
        return self.gold(feed)

    def backfill(self) -> None:
        """Rebuild every feed's silver table from all bronze data, then upsert the result into gold."""

        def backfill_feed(feed: BikeFeed) -> None:
            self._update_gold(
                feed,
                self._rebuild_silver(
                    feed, self.bronze.section("type", feed.name).read()
                ).read(),
            )

        map_in_parallel(self.spark, backfill_feed, BIKES.feeds)

    def backfill_silver(self, feed: BikeFeed, files_df: DataFrame) -> Table:
        """Rebuild and overwrite the feed's silver table from all snapshots, including late-arriving ones."""
        inspected_df = BIKES.inspect(BIKES.files_of(files_df, feed))
        run_in_parallel(
            self.spark,
            lambda: self._rebuild_silver(feed, files_df),
            lambda: quarantine_files(self.quarantine, BIKES, inspected_df),
        )
        return self.silver(feed)

    def backfill_gold(self, feed: BikeFeed, files_df: DataFrame) -> Table:
        """Backfill the feed's gold table as if every snapshot were upserted in chronological order.

        An upsert keeps the latest row per key, so all snapshots before the latest are merged as one batch
        and the table is written twice regardless of the number of snapshots.
        """
        with transient_scratch(self.spark):
            accepted_df = get_accepted_snapshots(
                files_df, feed, refusals=self.refusals(feed)
            )

            def upsert_batches() -> None:
                for batch_df in split_latest_batch(accepted_df, "last_updated"):
                    self._merge(feed, batch_df)

            run_in_parallel(
                self.spark,
                upsert_batches,
                lambda: self._keep_keyless(feed, accepted_df),
            )
        return self.gold(feed)

    def station_board(self) -> DataFrame:
        """Return each station's location, availability and state, reading only the gold tables."""
        feeds = STATION_STATUS, STATION_INFORMATION
        return stations.build_station_overview(
            *(drop_null_keys(self.gold(feed).read(), feed.key) for feed in feeds)
        )

    def summary(self) -> DataFrame:
        """Count each feed's bronze and silver rows, gold keys, and stale keys missing from its latest snapshot."""
        dfs = [self.bronze.read().selectExpr("type AS feed", "true AS in_bronze")]
        for feed in BIKES.feeds:
            feed_expr = f"'{feed.name}' AS feed"
            dfs.append(
                self.silver(feed).read().selectExpr(feed_expr, "true AS in_silver")
            )
            dfs.append(
                self.gold(feed)
                .read()
                .selectExpr(feed_expr, f"{feed.key} AS key", "last_updated")
            )
        # Add a placeholder row per feed so it appears in the summary even if all its tables are empty.
        dfs.append(
            self.spark.range(1, numPartitions=1).select(
                F.explode(F.lit(BIKES.names)).alias("feed")
            )
        )
        return (
            union_all(dfs)
            .groupBy("feed", "last_updated")
            .agg(
                *(
                    F.count(column).alias(column)
                    for column in ("in_bronze", "in_silver", "key")
                )
            )
            .groupBy("feed")
            .agg(
                F.expr("sum(in_bronze) AS bronze_rows"),
                F.expr("sum(in_silver) AS silver_rows"),
                F.expr("sum(key) AS gold_keys"),
                F.expr(
                    "sum(key) - coalesce(max_by(key, last_updated), 0) AS stale_keys"
                ),
                F.expr("max(last_updated) AS gold_updated"),
            )
        )

    def _rebuild_silver(self, feed: BikeFeed, files_df: DataFrame) -> Table:
        with transient_scratch(self.spark):
            df = _deduplicate_history_rows(
                get_accepted_snapshots(files_df, feed, refusals=self.refusals(feed)),
                feed,
            )
            return self.silver(feed).overwrite(
                df.hint("rebalance", "snapshot_date"), partition_by="snapshot_date"
            )

    def _update_gold(self, feed: BikeFeed, df: DataFrame) -> None:
        run_in_parallel(
            self.spark,
            lambda: self._merge(feed, df),
            lambda: self._keep_keyless(feed, df),
        )

    def _merge(self, feed: BikeFeed, df: DataFrame) -> None:
        batch_df = with_timestamps(
            df.select(*feed.fields, "last_updated", *LISTING_ORDER), feed.gold_times
        )
        if feed.gold_needs_key:
            batch_df = drop_null_keys(batch_df, feed.key)
        self.gold(feed).upsert(
            batch_df, feed.key, version=["last_updated"], tiebreak=LISTING_ORDER
        )

    def _keep_keyless(self, feed: BikeFeed, df: DataFrame) -> None:
        if feed.gold_needs_key:
            null_key_df = (
                df.filter(F.isnull(feed.key))
                .select(*feed.fields, "last_updated")
                .distinct()
            )
            with_month_df = null_key_df.withColumn(
                "snapshot_month", utc_month(from_epoch(F.col("last_updated")))
            )
            self.keyless(feed).append_new(
                with_month_df, null_key_df.columns, "snapshot_month"
            )


def _read_latest_partitions(table: Table) -> DataFrame:
    """Read the partitions that may contain the latest snapshot.

    These cover the latest date and any rows whose timestamp is too far out of range to convert to a date.
    """
    return table.read_last_partitions(2)


def _deduplicate_history_rows(elements_df: DataFrame, feed: BikeFeed) -> DataFrame:
    """Deduplicate identical elements per snapshot, keeping the last listing position as a tiebreaker for gold."""
    deduped_df = get_latest_per_key(
        elements_df, [*feed.fields, "last_updated"], LISTING_ORDER
    )
    snapshot_date = utc_date(from_epoch(F.col("last_updated")))
    return with_timestamps(deduped_df, feed.silver_times).withColumn(
        "snapshot_date", snapshot_date
    )
