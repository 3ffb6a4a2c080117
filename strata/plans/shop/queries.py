"""Queries over the shop's nine raw tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import profile_text_columns
from strata.operators.snapshots import (
    get_previous_batch,
    diff_snapshots,
    get_latest_batch,
)
from strata.plans import RUN_DATE
from strata.plans.shop import delivery, models, reloads, sales, sellers
from strata.plans.shop.audit import audit_layers
from strata.plans.shop.delivery import (
    APPROVED_AT_COL,
    DELIVERED_AT_COL,
    SHIPPED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
)
from strata.plans.shop.job import ShopJob
from strata.plans.shop.tables import (
    CATEGORY_NAMES,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    LOAD_DATE_COLUMN,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TABLES,
    ShopTable,
)
from strata.runtime import map_in_parallel, scratch_folder
from strata.sources.csv_extracts import write_extract
from strata.sources.warehouse import Warehouse

TRAINING_CUTOFF = dt.datetime(2024, 11, 1, tzinfo=dt.UTC)
RELOAD_FROM = dt.date(2024, 1, 1)

# Order columns needed to determine delivery status and delay.
_DELIVERY_OUTCOME_COLUMNS = (
    "order_id",
    "order_status",
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
)


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark, "shop")


def _create_job(spark: SparkSession, run_date: dt.date = RUN_DATE) -> ShopJob:
    return ShopJob(_create_warehouse(spark), run_date)


def _load_silver(spark: SparkSession, data_dir: str, table: ShopTable) -> DataFrame:
    return (
        _create_job(spark)
        .load_silver(table.name, table.all_loads(spark, data_dir))
        .read()
    )


@contextmanager
def _temp_landing_dir(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary landing directory containing each table's latest load as a CSV extract."""
    with scratch_folder(spark, "shop-landing") as landing_dir:
        map_in_parallel(
            spark,
            lambda name: write_extract(
                TABLES[name].newest_load(spark, data_dir), landing_dir, name
            ),
            TABLES,
        )
        yield landing_dir


def shop_csv_bronze(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Ingest the CSV extracts into bronze and return row, null and character counts per column."""
    with _temp_landing_dir(spark, data_dir) as landing_dir:
        tables = _create_job(spark, run_date).load_bronze(landing_dir)
    profile = profile_text_columns(
        {table.name: table.read().drop(LOAD_DATE_COLUMN) for table in tables}
    )
    return profile.withColumn(LOAD_DATE_COLUMN, F.lit(run_date.isoformat()))


def shop_orders_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver orders table from the latest load, parsing its five timestamp columns."""
    return _load_silver(spark, data_dir, ORDERS)


def shop_order_items_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver order items table from the latest load, casting integer, monetary and timestamp columns."""
    return _load_silver(spark, data_dir, ITEMS)


def shop_payments_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver payments table from the latest load, casting amounts to exact decimals."""
    return _load_silver(spark, data_dir, PAYMENTS)


def shop_reviews_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver reviews table from the latest load, casting scores and timestamps and preserving comments."""
    return _load_silver(spark, data_dir, REVIEWS)


def shop_customers_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver customers table from the latest load, preserving leading zeros in zip code prefixes."""
    return _load_silver(spark, data_dir, CUSTOMERS)


def shop_sellers_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver sellers table from the latest load, with each seller's current address."""
    return _load_silver(spark, data_dir, SELLERS)


def shop_products_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver products table from the latest load, casting sizes and weights to integers."""
    return _load_silver(spark, data_dir, PRODUCTS)


def shop_geolocation_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver geolocation table from the latest load, casting zip code coordinates to doubles."""
    return _load_silver(spark, data_dir, GEOLOCATION)


def shop_end_to_end(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Run the daily job from landed CSV to gold and return each table's row count and control total."""
    job = _create_job(spark, run_date)
    with _temp_landing_dir(spark, data_dir) as landing_dir:
        job.run(landing_dir)
    return job.summary()


def shop_layer_audit(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Run the daily job and report how many orders and payments reach gold and why the rest are dropped."""
    job = _create_job(spark, run_date)
    with _temp_landing_dir(spark, data_dir) as landing_dir:
        job.run(landing_dir)
    return audit_layers(job.warehouse).read().drop("expected_value")


def order_backlog_daily(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return the daily count of orders awaiting delivery and how many of them are overdue."""
    return delivery.compute_daily_backlog(
        ORDERS.distinct_rows(
            spark, data_dir, PURCHASED_AT_COL, *_DELIVERY_OUTCOME_COLUMNS
        ),
        run_date,
    )


def order_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days between each order's estimated and actual delivery dates."""
    return delivery.order_delays(
        ORDERS.rows(spark, data_dir, "customer_id", *_DELIVERY_OUTCOME_COLUMNS)
    )


def delivery_time_table(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Build the gold table with the count and share of delivered orders per delay band."""
    return (
        _create_job(spark, run_date)
        .publish_delivery_times(
            ORDERS.rows(spark, data_dir, *_DELIVERY_OUTCOME_COLUMNS)
        )
        .read()
    )


def sellers_performance(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Build the gold table of seller payment totals and delivery performance, sorted by total descending."""
    gold_table = _create_job(spark, run_date).publish_sellers(
        ORDERS.rows(spark, data_dir, *_DELIVERY_OUTCOME_COLUMNS),
        ITEMS.rows(spark, data_dir, "order_id", "seller_id"),
        PAYMENTS.rows(spark, data_dir, "order_id", "payment_value"),
        SELLERS.rows(spark, data_dir),
    )
    return gold_table.read().orderBy(F.desc("total"), F.desc("pedidos"), "id_vendedor")


def sellers_performance_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller totals and delivery performance, counting each order and payment once rather than per item."""
    return sellers.compute_seller_performance(
        ORDERS.rows(
            spark, data_dir, "order_id", DELIVERED_AT_COL, ESTIMATED_DELIVERY_COL
        ),
        ITEMS.rows(spark, data_dir, "order_id", "seller_id"),
        PAYMENTS.distinct_rows(spark, data_dir, "order_id", "payment_value"),
        SELLERS.rows(spark, data_dir),
        once_per_order=True,
    )


def seller_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count and share per seller and delay band (the delivery summary in numeric form)."""
    return sellers.compute_band_shares(
        ORDERS.rows(
            spark, data_dir, "order_id", DELIVERED_AT_COL, ESTIMATED_DELIVERY_COL
        ),
        ITEMS.rows(spark, data_dir, "order_id", "seller_id"),
    )


def seller_average_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of average delivery time and order count per seller, sorted fastest first."""
    gold_table = _create_job(spark).publish_average_delivery(
        ORDERS.rows(spark, data_dir, "order_id", PURCHASED_AT_COL, DELIVERED_AT_COL),
        ITEMS.rows(spark, data_dir, "order_id", "seller_id"),
    )
    return gold_table.read().orderBy(F.asc_nulls_last("avg_delivery_days"), "seller_id")


def top_sellers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sellers by revenue in each state, with their share of state revenue."""
    return sellers.get_top_sellers_by_state(
        ORDERS.distinct_rows(spark, data_dir, "order_id", "order_status"),
        ITEMS.distinct_rows(spark, data_dir, "order_id", "seller_id", "price"),
        SELLERS.distinct_rows(spark, data_dir, "seller_id", "seller_state"),
    )


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into four segments by order volume and delivery performance."""
    return sellers.segments(
        ORDERS.distinct_rows(spark, data_dir, *_DELIVERY_OUTCOME_COLUMNS),
        ITEMS.rows(spark, data_dir, "order_id", "seller_id"),
    )


def orders_with_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of orders joined to payments, writing it only if it has no null ``order_id``."""
    orders = ORDERS.rows(spark, data_dir)
    payments = PAYMENTS.rows(spark, data_dir)
    return _create_job(spark).store_orders_with_payments(orders, payments).read()


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver fact table with one row per order: customer, items, payments, review and delay."""
    facts = sales.build_order_facts(
        ORDERS.distinct_rows(
            spark, data_dir, "customer_id", PURCHASED_AT_COL, *_DELIVERY_OUTCOME_COLUMNS
        ),
        CUSTOMERS.distinct_rows(
            spark, data_dir, "customer_id", "customer_unique_id", "customer_state"
        ),
        ITEMS.distinct_rows(
            spark, data_dir, "order_id", "seller_id", "price", "freight_value"
        ),
        PAYMENTS.distinct_rows(spark, data_dir, "order_id", "payment_value"),
        REVIEWS.rows(
            spark, data_dir, "order_id", "review_score", "review_answer_timestamp"
        ),
    )
    return _create_job(spark).store_order_facts(facts).read()


def order_payment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments do not reconcile with their item totals."""
    return sales.find_payment_mismatches(
        ITEMS.distinct_rows(spark, data_dir, "order_id", "price", "freight_value"),
        PAYMENTS.distinct_rows(spark, data_dir, "order_id", "payment_value"),
    )


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per purchase month, with its running total and month-over-month growth."""
    return sales.compute_monthly_revenue(
        ORDERS.rows(spark, data_dir, "order_id", "order_status", PURCHASED_AT_COL),
        PAYMENTS.distinct_rows(spark, data_dir, "order_id", "payment_value"),
    )


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item revenue and revenue share per translated product category."""
    return sales.compute_category_revenue(
        ITEMS.distinct_rows(spark, data_dir, "order_id", "product_id", "price"),
        PRODUCTS.distinct_rows(spark, data_dir, "product_id", "product_category_name"),
        CATEGORY_NAMES.distinct_rows(spark, data_dir),
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for cohorts defined by first purchase month."""
    return sales.compute_cohort_retention(
        ORDERS.rows(spark, data_dir, "customer_id", PURCHASED_AT_COL),
        CUSTOMERS.distinct_rows(spark, data_dir, "customer_id", "customer_unique_id"),
    )


def satisfaction_by_delivery_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay band."""
    return delivery.aggregate_scores_by_band(
        ORDERS.distinct_rows(spark, data_dir, *_DELIVERY_OUTCOME_COLUMNS),
        REVIEWS.distinct_rows(spark, data_dir, "order_id", "review_score"),
    )


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approval, carrier handover and transit durations per customer state."""
    return delivery.compute_stage_durations(
        ORDERS.distinct_rows(
            spark,
            data_dir,
            "customer_id",
            PURCHASED_AT_COL,
            APPROVED_AT_COL,
            SHIPPED_AT_COL,
            DELIVERED_AT_COL,
        ),
        CUSTOMERS.distinct_rows(spark, data_dir, "customer_id", "customer_state"),
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles of delivery time per customer state."""
    return delivery.estimate_delivery_percentiles(
        ORDERS.distinct_rows(
            spark,
            data_dir,
            "customer_id",
            "order_status",
            PURCHASED_AT_COL,
            DELIVERED_AT_COL,
        ),
        CUSTOMERS.distinct_rows(spark, data_dir, "customer_id", "customer_state"),
    )


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery delays by the distance between seller and customer."""
    return delivery.aggregate_delays_by_distance(
        ORDERS.distinct_rows(
            spark, data_dir, "customer_id", *_DELIVERY_OUTCOME_COLUMNS
        ),
        ITEMS.rows(spark, data_dir, "order_id", "seller_id"),
        SELLERS.distinct_rows(spark, data_dir, "seller_id", "seller_zip_code_prefix"),
        CUSTOMERS.distinct_rows(
            spark, data_dir, "customer_id", "customer_zip_code_prefix"
        ),
        GEOLOCATION.distinct_rows(spark, data_dir),
    )


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the late delivery probability, as of purchase, for delivered orders placed on or after ``cutoff``."""
    return models.predict_late_deliveries(
        ORDERS.distinct_rows(
            spark, data_dir, "customer_id", PURCHASED_AT_COL, *_DELIVERY_OUTCOME_COLUMNS
        ),
        CUSTOMERS.distinct_rows(spark, data_dir, "customer_id", "customer_state"),
        ITEMS.rows(spark, data_dir, "order_id", "seller_id"),
        SELLERS.distinct_rows(spark, data_dir, "seller_id", "seller_state"),
        cutoff,
    )


def review_score_model(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a low score from the text of each review created on or after ``cutoff``."""
    return models.predict_low_reviews(REVIEWS.distinct_rows(spark, data_dir), cutoff)


def order_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as inserted, updated, unchanged or absent between the last two loads."""
    loads = ORDERS.all_loads(spark, data_dir)
    return diff_snapshots(
        get_previous_batch(loads, LOAD_DATE_COLUMN).drop(LOAD_DATE_COLUMN),
        get_latest_batch(loads, LOAD_DATE_COLUMN).drop(LOAD_DATE_COLUMN),
        "order_id",
    )


def orders_partial_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the previous orders load, then upsert the latest, updating only the delivery progress columns."""
    loads = ORDERS.all_loads(spark, data_dir).select(
        "order_id",
        "customer_id",
        "order_status",
        APPROVED_AT_COL,
        DELIVERED_AT_COL,
        ESTIMATED_DELIVERY_COL,
        LOAD_DATE_COLUMN,
    )
    table = _create_warehouse(spark).table("silver", "order_progress")
    table.upsert(
        get_previous_batch(loads, LOAD_DATE_COLUMN).drop(LOAD_DATE_COLUMN), "order_id"
    )
    return reloads.merge_progress(
        table, get_latest_batch(loads, LOAD_DATE_COLUMN).drop(LOAD_DATE_COLUMN)
    ).read()


def payments_composite_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest payment record per order and sequence number across all loads.

    The initial load creates the table. The upsert keeps the latest row per key, so all subsequent
    loads are merged in a single batch.
    """
    loads = PAYMENTS.all_loads(spark, data_dir)
    is_initial_load = (
        F.col(LOAD_DATE_COLUMN) == loads.agg(F.min(LOAD_DATE_COLUMN)).scalar()
    )
    table = _create_warehouse(spark).table("silver", "current_payments")
    for batch in (loads.filter(is_initial_load), loads.filter(~is_initial_load)):
        reloads.merge_payments(table, batch)
    return table.read()


def orders_by_month_rewrite(
    spark: SparkSession, data_dir: str, reload_from: dt.date = RELOAD_FROM
) -> DataFrame:
    """Partition the previous load by month, overwrite recent months from the latest and return a monthly summary."""
    loads = ORDERS.all_loads(spark, data_dir)
    table = _create_warehouse(spark).table("silver", "orders_by_month")
    reloads.write_by_month(table, get_previous_batch(loads, LOAD_DATE_COLUMN))
    reloads.reload_months(table, get_latest_batch(loads, LOAD_DATE_COLUMN), reload_from)
    return reloads.summarize_months(table)
