"""The daily shop job.

Bronze stores each landed extract as strings, silver stores the typed rows, and gold stores the delivery and
seller tables. Stages exchange data only through these tables and always overwrite them, so an interrupted run
can be rerun from the start or resumed from the next stage. Bronze and silver tables are stamped with their
extract date, so gold never mixes data from different dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.names import require_known
from strata.operators.aggregates import summarize_each
from strata.operators.quality import require_filled, require_unique_key
from strata.operators.snapshots import get_latest_batch
from strata.plans.shop import delivery, sellers
from strata.plans.shop.tables import (
    ITEMS,
    LOAD_DATE_COLUMN,
    ORDERS,
    PAYMENTS,
    SELLERS,
    TABLES,
    get_shop_table,
)
from strata.runtime import map_in_parallel
from strata.sources.csv_extracts import find_extracts, read_extract
from strata.sources.table import Table
from strata.sources.warehouse import LAYERS, Warehouse

GOLD_TABLES = ("delivery_time_table", "sellers_performance")

# The column whose sum serves as a table's control total.
CONTROL_TOTALS = {
    "silver.shop_payments": "payment_value",
    "gold.delivery_time_table": "ordens",
    "gold.sellers_performance": "total",
}


class ShopJob:
    """Runs the stages of the shop job for a given warehouse and run date."""

    def __init__(self, warehouse: Warehouse, run_date: dt.date):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.run_date = run_date

    def run(self, landing: str) -> None:
        """Run all stages on the landed extracts, writing each layer's tables in parallel."""
        self.run_stage("bronze", landing=landing)
        map_in_parallel(self.spark, lambda name: self.run_stage("silver", name), TABLES)
        map_in_parallel(
            self.spark, lambda name: self.run_stage("gold", name), GOLD_TABLES
        )

    def run_stage(
        self, stage: str, name: str | None = None, landing: str | None = None
    ) -> None:
        """Load bronze from the ``landing`` directory, or write the silver or gold table ``name``."""
        if require_known("stage", stage, LAYERS) == "silver":
            bronze = self.warehouse.table("bronze", get_shop_table(name).name)
            self.load_silver(name, bronze.read(), bronze.layout().stamp)
        elif stage == "gold":
            self.load_gold(name)
        elif landing is None:
            raise ValueError("The bronze stage needs the landing folder")
        else:
            self.load_bronze(landing)

    def load_bronze(self, landing: str) -> list[Table]:
        """Overwrite the bronze table for each extract in ``landing``; do nothing if the directory is empty."""
        extracts = find_extracts(self.spark, landing)
        load_date = self.run_date.isoformat()

        def load_extract(name: str) -> Table:
            df = read_extract(self.spark, extracts[name]).withColumn(
                LOAD_DATE_COLUMN, F.lit(load_date)
            )
            return self.warehouse.table("bronze", name).overwrite(
                df, partition_by=LOAD_DATE_COLUMN, stamp=load_date
            )

        return map_in_parallel(self.spark, load_extract, extracts)

    def load_silver(
        self, name: str, bronze_df: DataFrame, stamp: str | None = None
    ) -> Table:
        """Overwrite a silver table with the typed rows of the latest bronze batch; ``stamp`` is its load date."""
        return self.warehouse.table("silver", name).overwrite(
            get_shop_table(name).typed(get_latest_batch(bronze_df, LOAD_DATE_COLUMN)),
            stamp=stamp,
        )

    def load_gold(self, name: str) -> Table:
        """Rebuild a gold table from silver; fail if any silver table is missing or not stamped with the run date."""
        require_known("gold table", name, GOLD_TABLES)
        silver = {table: self.warehouse.table("silver", table) for table in TABLES}
        load_date = self.run_date.isoformat()
        if stale_tables := [
            str(table)
            for table in silver.values()
            if not table.exists() or table.layout().stamp != load_date
        ]:
            raise RuntimeError(
                f"Gold cannot start before these are written for {load_date}: {', '.join(stale_tables)}"
            )
        if name == "delivery_time_table":
            return self.publish_delivery_times(silver[ORDERS.name].read())
        return self.publish_sellers(
            *(silver[table.name].read() for table in (ORDERS, ITEMS, PAYMENTS, SELLERS))
        )

    def publish_delivery_times(self, orders: DataFrame) -> Table:
        """Overwrite the gold table of delivered orders per delay band."""
        return self.warehouse.save(
            delivery.compute_band_shares(orders, self.run_date),
            "gold",
            "delivery_time_table",
        )

    def publish_sellers(
        self,
        orders: DataFrame,
        items: DataFrame,
        payments: DataFrame,
        sellers_df: DataFrame,
    ) -> Table:
        """Overwrite the gold table of payment totals and delivery performance per seller."""
        df = sellers.compute_seller_performance(
            orders, items, payments, sellers_df
        ).withColumn("date_ref_carga", F.lit(self.run_date))
        return self.warehouse.save(
            df, "gold", "sellers_performance", partition_by="date_ref_carga"
        )

    def publish_average_delivery(self, orders: DataFrame, items: DataFrame) -> Table:
        """Overwrite the gold table of mean delivery time per seller."""
        return self.warehouse.save(
            sellers.compute_average_delivery_days(orders, items),
            "gold",
            "seller_average_delivery",
        )

    def store_orders_with_payments(
        self, orders: DataFrame, payments: DataFrame
    ) -> Table:
        """Join orders to payments, report ``order_id`` quality, and overwrite the silver table if no ID is null."""
        table = self.warehouse.table("silver", "orders_with_payments")
        return table.overwrite(
            orders.join(payments, "order_id"),
            check=lambda df: require_filled(df, "order_id"),
        )

    def store_order_facts(self, facts: DataFrame) -> Table:
        """Replace the silver table of order facts, unless an ``order_id`` in them is null or repeated."""
        table = self.warehouse.table("silver", "order_facts")
        return table.overwrite(
            facts, check=lambda df: require_unique_key(df, "order_id")
        )

    def summary(self) -> DataFrame:
        """Return each stored table's row count and, where defined, its control total."""

        def select_control_amount(table: Table) -> DataFrame:
            return table.read().selectExpr(
                f"CAST({CONTROL_TOTALS.get(str(table), 'NULL')} AS decimal(20,4)) AS amount"
            )

        amount_dfs = {
            str(table): select_control_amount(table)
            for table in self.warehouse.tables()
        }
        return summarize_each(
            amount_dfs, "name", F.sum("amount").alias("check_total")
        ).selectExpr(
            "split_part(name, '.', 1) AS layer",
            "split_part(name, '.', 2) AS table_name",
            "row_count",
            "check_total",
        )
