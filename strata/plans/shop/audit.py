"""Reconcile orders and payments across the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import sum_or_zero
from strata.functions.typed import as_money, as_timestamp
from strata.operators.aggregates import summarize_each
from strata.operators.joins import lookup_join, union_all
from strata.operators.quality import QualityError
from strata.plans.shop.delivery import (
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    is_delivered,
)
from strata.plans.shop.tables import ITEMS, ORDERS, PAYMENTS, SELLERS, TABLES
from strata.runtime import run_in_parallel
from strata.sources.table import Table
from strata.sources.warehouse import Warehouse

# Possible outcomes for a bronze row, in order of precedence.
ROW_OUTCOMES = {
    ORDERS.name: ("not_delivered", "missing", "unreadable", "counted"),
    PAYMENTS.name: ("missing", "unreadable", "no_items", "no_seller", "counted"),
}

# The gold table and column whose sum must reconcile with each source table's counted rows.
GOLD_TOTALS = {
    ORDERS.name: ("delivery_time_table", "ordens"),
    PAYMENTS.name: ("sellers_performance", "total"),
}

_TOTAL_TYPE = "decimal(30,4)"


def audit_layers(warehouse: Warehouse) -> Table:
    """Audit the shop job's output using only its stored tables, without modifying them.

    Writes ``gold.shop_audit`` with the ``row_count`` and paid ``amount`` per ``table_name`` and outcome (``fate``),
    plus ``gold_value`` and ``expected_value`` for counted rows. Then raises :class:`QualityError`, listing every failed
    check, if those two values differ or a table's bronze and silver row counts do not match.
    """
    report, count_mismatches = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.save(_build_outcome_report(warehouse), "gold", "shop_audit"),
        lambda: _find_row_count_mismatches(warehouse),
    )
    total_mismatches = [
        f"{'.'.join(GOLD_TOTALS[row.table_name])} sums to {row.gold_value}, but bronze explains {row.expected_value}"
        for row in report.read().filter("gold_value != expected_value").collect()
    ]
    if count_mismatches or total_mismatches:
        raise QualityError("; ".join(count_mismatches + total_mismatches))
    return report


def _find_row_count_mismatches(warehouse: Warehouse) -> list[str]:
    tables = [
        warehouse.table(layer, name)
        for layer in ("bronze", "silver")
        for name in TABLES
    ]
    row_counts = dict(
        summarize_each(
            {str(table): table.read().select() for table in tables}, "name"
        ).collect()
    )
    counts = (
        (name, row_counts[f"bronze.{name}"], row_counts[f"silver.{name}"])
        for name in TABLES
    )
    return [
        f"{name} has {bronze} rows in bronze, but {silver} in silver"
        for name, bronze, silver in counts
        if bronze != silver
    ]


def _build_outcome_report(warehouse: Warehouse) -> DataFrame:
    def read_bronze(name: str) -> DataFrame:
        return warehouse.table("bronze", name).read()

    def get_gold_total(name: str) -> Column:
        table, column = GOLD_TOTALS[name]
        total = (
            warehouse.table("gold", table)
            .read()
            .agg(sum_or_zero(column).cast(_TOTAL_TYPE))
            .scalar()
        )
        return F.when(F.col("table_name") == name, total)

    classified_dfs = {
        ORDERS.name: _classify_orders(read_bronze(ORDERS.name)),
        PAYMENTS.name: _classify_payments(
            *(read_bronze(table.name) for table in (PAYMENTS, ITEMS, SELLERS))
        ),
    }
    outcome_dfs = [
        df.withColumn("table_name", F.lit(name)) for name, df in classified_dfs.items()
    ]
    # Add a placeholder row per outcome so that outcomes with no rows still appear in the report.
    values_sql = ", ".join(
        f"('{name}', '{outcome}')"
        for name, outcomes in ROW_OUTCOMES.items()
        for outcome in outcomes
    )
    outcome_dfs.append(
        warehouse.spark.sql(f"VALUES {values_sql} AS fates (table_name, fate)")
    )
    is_counted = F.col("fate") == "counted"
    return (
        union_all(outcome_dfs)
        .groupBy("table_name", "fate")
        .agg(
            (F.count("*") - 1).alias("row_count"),
            F.when(F.col("table_name") == PAYMENTS.name, sum_or_zero("paid"))
            .cast(_TOTAL_TYPE)
            .alias("amount"),
            F.when(is_counted, sum_or_zero("in_gold"))
            .cast(_TOTAL_TYPE)
            .alias("expected_value"),
        )
        .withColumn(
            "gold_value",
            F.when(is_counted, F.coalesce(*map(get_gold_total, GOLD_TOTALS))),
        )
    )


def _classify_orders(orders: DataFrame) -> DataFrame:
    outcome = (
        F.when(~is_delivered().eqNullSafe(True), "not_delivered")
        .when(F.isnull(DELIVERED_AT_COL) | F.isnull(ESTIMATED_DELIVERY_COL), "missing")
        .when(
            as_timestamp(DELIVERED_AT_COL).isNull()
            | as_timestamp(ESTIMATED_DELIVERY_COL).isNull(),
            "unreadable",
        )
        .otherwise("counted")
    )
    return orders.select(outcome.alias("fate"), F.lit(1).alias("in_gold"))


def _classify_payments(
    payments: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Assign each payment an outcome. Gold counts a payment once per item row in its order with a known seller."""
    known_sellers = (
        sellers.filter("seller_id IS NOT NULL")
        .select("seller_id", F.lit(True).alias("is_listed"))
        .distinct()
    )
    item_counts = (
        lookup_join(
            items.filter("order_id IS NOT NULL").select("order_id", "seller_id"),
            known_sellers,
            "seller_id",
            "left",
        )
        .groupBy("order_id")
        .agg(F.count("is_listed").alias("sold"))
    )
    outcome_sql = """
        CASE WHEN payment_value IS NULL THEN 'missing' WHEN paid IS NULL THEN 'unreadable'
             WHEN sold IS NULL THEN 'no_items' WHEN sold = 0 THEN 'no_seller' ELSE 'counted' END AS fate"""
    typed_payments = payments.select(
        "order_id", "payment_value", as_money("payment_value").alias("paid")
    )
    return lookup_join(typed_payments, item_counts, "order_id", "left").selectExpr(
        outcome_sql, "paid", "paid * sold AS in_gold"
    )
