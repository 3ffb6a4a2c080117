"""Incremental updates to the orders and payments tables using upserts and partition overwrites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.times import utc_month
from strata.functions.typed import as_timestamp
from strata.plans.shop.delivery import DELIVERED_AT_COL, PURCHASED_AT_COL, is_delivered
from strata.plans.shop.tables import LOAD_DATE_COLUMN, PAYMENTS
from strata.sources.table import Table

# Order columns that track delivery progress. All other columns keep their originally inserted values.
PROGRESS_COLUMNS = ("order_status", DELIVERED_AT_COL)

PAYMENT_KEY = ("order_id", "payment_sequential")
# When payments share a key, keep the row that sorts highest by these columns.
PAYMENT_PRECEDENCE = (
    LOAD_DATE_COLUMN,
    "payment_value",
    "payment_type",
    "payment_installments",
)

MONTH_COL = "order_month"


def merge_progress(table: Table, orders: DataFrame) -> Table:
    """Upsert only the delivery progress columns, also setting ``customer_id`` on newly inserted orders."""
    return table.upsert(
        orders,
        "order_id",
        update=PROGRESS_COLUMNS,
        insert=["customer_id", *PROGRESS_COLUMNS],
    )


def merge_payments(table: Table, raw_payments: DataFrame) -> Table:
    """Cast one or more raw payment loads to their column types and upsert all columns."""
    return table.upsert(
        PAYMENTS.typed(raw_payments, *PAYMENTS.columns, LOAD_DATE_COLUMN),
        PAYMENT_KEY,
        version=PAYMENT_PRECEDENCE,
    )


def write_by_month(table: Table, orders: DataFrame) -> Table:
    """Overwrite ``table`` with raw orders, partitioned by purchase month."""
    return table.overwrite(
        _with_order_month(orders).hint("rebalance", MONTH_COL), partition_by=MONTH_COL
    )


def reload_months(table: Table, orders: DataFrame, start_date: dt.date) -> Table:
    """Overwrite only the month partitions on or after ``start_date`` that have rows in ``orders``."""
    recent_orders = _with_order_month(orders).filter(F.col(MONTH_COL) >= start_date)
    return table.replace_partitions(
        recent_orders.hint("rebalance", MONTH_COL), MONTH_COL
    )


def summarize_months(table: Table) -> DataFrame:
    """Return total and delivered row counts per month partition and load date."""
    counts = F.count("*").alias("row_count"), F.count_if(is_delivered()).alias(
        "delivered_rows"
    )
    return table.read().groupBy(MONTH_COL, LOAD_DATE_COLUMN).agg(*counts)


def _with_order_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(MONTH_COL, utc_month(as_timestamp(PURCHASED_AT_COL)))
