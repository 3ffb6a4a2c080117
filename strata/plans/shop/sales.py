"""Sales transformations: order facts, payment reconciliation, revenue trends and cohorts.

All functions take typed rows from a single load. Items, payments and reviews are aggregated per order
before joining, which avoids join fan-out and lets very large orders be partially aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numbers import percentage, sum_or_zero
from strata.functions.times import months_between, utc_date, utc_month
from strata.operators.aggregates import with_share
from strata.operators.joins import union_all
from strata.plans.shop.delivery import PURCHASED_AT_COL, delay_days, has_valid_score
from strata.runtime import materialize

# Orders with these statuses generate no revenue.
UNFULFILLED_STATUSES = ("canceled", "unavailable")

UNKNOWN_CATEGORY = "unknown"


def build_order_facts(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Build one row per order with its customer, item and payment totals, latest review score and delay."""
    orders_with_dates = orders.withColumns(
        {"order_date": utc_date(PURCHASED_AT_COL), "delay_days": delay_days()}
    )
    order_headers = orders_with_dates.join(customers, "customer_id", "left")
    seller_totals = items.groupBy("order_id", "seller_id").agg(
        F.count("*").alias("items"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
    )
    # Pack answer time (unanswered reviews sort first) and score into one sort key. The last digit is the score.
    review_sort_key = F.expr(
        "coalesce(unix_seconds(review_answer_timestamp), -100000000000L) * 10 + review_score AS review"
    )
    order_details = [
        seller_totals.selectExpr(
            "order_id",
            "items",
            "price",
            "freight",
            "seller_id IS NOT NULL AS has_seller",
        ),
        payments.select("order_id", "payment_value"),
        reviews.filter(has_valid_score()).select("order_id", review_sort_key),
    ]
    order_totals = (
        union_all(order_details)
        .groupBy("order_id")
        .agg(
            F.expr("sum(items) AS items"),
            F.expr("count_if(has_seller) AS sellers"),
            F.expr("sum(price) AS price"),
            F.expr("sum(freight) AS freight"),
            F.expr("sum(payment_value) AS paid"),
            F.expr("max(review) AS review"),
        )
    )
    return order_headers.join(order_totals, "order_id", "left").selectExpr(
        "order_id",
        "order_status",
        "order_date",
        "customer_unique_id",
        "customer_state",
        "coalesce(items, 0) AS item_count",
        "coalesce(sellers, 0) AS seller_count",
        "CAST(coalesce(price, 0) AS decimal(20,4)) AS items_value",
        "CAST(coalesce(freight, 0) AS decimal(20,4)) AS freight_value",
        "CAST(coalesce(paid, 0) AS decimal(20,4)) AS paid_value",
        "CAST(pmod(review, 10) AS int) AS review_score",
        "delay_days",
    )


def find_payment_mismatches(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders with no items or no payments, or whose paid and due amounts differ by more than a cent."""
    amounts_due = items.selectExpr(
        "order_id", "coalesce(price, 0) + coalesce(freight_value, 0) AS due"
    )
    amounts_paid = payments.selectExpr("order_id", "coalesce(payment_value, 0) AS paid")
    finding_expr = """
        CASE WHEN due IS NULL THEN 'no_items'
             WHEN paid IS NULL THEN 'no_payment'
             WHEN paid - due > 0.01 THEN 'overpaid'
             WHEN paid - due < -0.01 THEN 'underpaid' END AS finding"""
    return (
        union_all([amounts_due, amounts_paid])
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.sum("due").alias("due"), F.sum("paid").alias("paid"))
        .selectExpr(
            "order_id",
            "CAST(coalesce(due, 0) AS decimal(20,4)) AS due",
            "CAST(coalesce(paid, 0) AS decimal(20,4)) AS paid",
            "CAST(coalesce(paid, 0) - coalesce(due, 0) AS decimal(20,4)) AS difference",
            finding_expr,
        )
        .filter("finding IS NOT NULL")
    )


def compute_monthly_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute order count, revenue, running revenue and month-over-month growth per purchase month."""
    is_unfulfilled = F.col("order_status").isin(*UNFULFILLED_STATUSES).eqNullSafe(True)
    revenue_orders = orders.filter(~is_unfulfilled).select(
        "order_id", utc_month(PURCHASED_AT_COL).alias("order_month")
    )
    monthly_totals = (
        union_all([revenue_orders, payments.select("order_id", "payment_value")])
        .groupBy("order_id")
        .agg(
            F.max("order_month").alias("order_month"),
            F.sum("payment_value").alias("paid"),
        )
        .filter("order_month IS NOT NULL")
        .groupBy("order_month")
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero("paid").cast("decimal(24,4)").alias("revenue"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    month_window = Window.orderBy("order_month")
    is_consecutive = F.lag("order_month").over(month_window) == F.add_months(
        "order_month", -1
    )
    previous_revenue = F.when(is_consecutive, F.lag("revenue").over(month_window))
    return monthly_totals.withColumns(
        {
            "running_revenue": F.sum("revenue")
            .over(month_window)
            .cast("decimal(24,4)"),
            "growth": F.try_divide(
                F.col("revenue").cast("double"), previous_revenue.cast("double")
            )
            - 1,
        }
    )


def compute_category_revenue(
    items: DataFrame, products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Compute item and order counts, revenue and revenue share per category, using English names where available."""
    categories = products.join(
        translations, "product_category_name", "left"
    ).selectExpr(
        "product_id",
        "coalesce(product_category_name_english, product_category_name) AS category",
    )
    category_totals = (
        items.join(categories, "product_id", "left")
        .groupBy(
            F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category"),
            "order_id",
        )
        .agg(F.count("*").alias("items"), F.sum("price").alias("price"))
        .groupBy("category")
        .agg(
            F.sum("items").alias("item_count"),
            F.count("order_id").alias("order_count"),
            sum_or_zero("price").cast("decimal(24,4)").alias("revenue"),
        )
    )
    return with_share(
        materialize(category_totals, "category-totals"),
        "revenue",
        "revenue_share",
        precision=20,
    )


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers and retention rate by cohort month and months since first purchase."""
    purchases = orders.select(
        "customer_id", utc_month(PURCHASED_AT_COL).alias("month")
    ).distinct()
    # Each customer's collect_set and each cohort's window partition hold at most one entry per calendar month.
    by_customer = purchases.join(customers, "customer_id").groupBy("customer_unique_id")
    counts = (
        by_customer.agg(F.collect_set("month").alias("months"))
        .selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
        .groupBy(
            "cohort_month",
            months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(F.count("*").alias("customers"))
    )
    with_cohort_size = counts.withColumn(
        "size", F.max("customers").over(Window.partitionBy("cohort_month"))
    )
    return with_cohort_size.select(
        *counts.columns,
        percentage(F.col("customers"), F.col("size")).alias("retained_share"),
    )
