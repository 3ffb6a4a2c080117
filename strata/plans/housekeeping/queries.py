"""Housekeeping queries over the raw tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.plans import RUN_DATE
from strata.plans.housekeeping.inventory import build_inventory
from strata.plans.housekeeping.retention import Archive, read_landed_rows
from strata.plans.shop.tables import (
    LOAD_DATE_COLUMN,
    ORDERS,
    PAYMENTS,
    SELLERS,
    ShopTable,
)
from strata.runtime import map_in_parallel
from strata.sources.warehouse import Warehouse


def landing_retention(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Archive a copy of all landed files, purge the expired copies and return each file's retention decision."""
    archive = Archive(Warehouse.scratch(spark, "archive"))
    archive.add(read_landed_rows(spark, data_dir))
    return archive.expire(run_date)


def warehouse_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three shop tables into the warehouse, then discover, register and list its tables from the directory layout."""
    warehouse = Warehouse.scratch(spark, "inventory")

    def write_table(table: ShopTable) -> None:
        loads_df = table.all_loads(spark, data_dir)
        load_dates = loads_df.agg(
            F.sort_array(F.collect_set(LOAD_DATE_COLUMN))
        ).first()[0]
        batch_dfs = [
            loads_df.filter(F.col(LOAD_DATE_COLUMN) == load_date)
            for load_date in load_dates
        ] or [loads_df]
        for batch_df in batch_dfs:
            warehouse.save(
                batch_df, "bronze", table.name, "append", partition_by=LOAD_DATE_COLUMN
            )
        warehouse.save(batch_dfs[-1], "silver", table.name, "overwrite")

    map_in_parallel(spark, write_table, (ORDERS, PAYMENTS, SELLERS))
    totals_schema = StructType.fromDDL(
        f"seller_id string, total decimal(20,4), {LOAD_DATE_COLUMN} string"
    )
    warehouse.table("gold", "seller_totals").create(totals_schema)
    # A unique prefix avoids name collisions with other warehouses in the session catalog.
    return build_inventory(
        Warehouse(spark, warehouse.root), prefix=f"scratch_{uuid.uuid4().hex[:8]}_"
    )
