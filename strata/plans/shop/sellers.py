"""Seller revenue, delivery performance, ranking and segmentation. All functions take typed rows from a single load."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numbers import percentage
from strata.functions.times import days_between
from strata.operators.aggregates import top_n_per_group
from strata.operators.joins import lookup_join, union_all
from strata.plans.shop.delivery import (
    DELIVERED_AT_COL,
    PURCHASED_AT_COL,
    classify_delay,
    delay_days,
    is_delivered,
    with_delay,
)
from strata.runtime import materialize

# Delivery summary for sellers that have no orders with a known delay.
NO_DELIVERIES_LABEL = "Nao localizado"


def get_seller_orders(items: DataFrame) -> DataFrame:
    """Return one row per (order, seller) pair, with its item count in ``item_rows``."""
    return (
        items.filter("seller_id IS NOT NULL")
        .groupBy("order_id", "seller_id")
        .agg(F.count("*").alias("item_rows"))
    )


def compute_seller_performance(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    sellers: DataFrame,
    *,
    once_per_order: bool = False,
) -> DataFrame:
    """Compute ``total`` paid, items with a delay band (``pedidos``) and band shares for each seller with payments.

    An order's payments and delay band are counted once per item row the seller has in it, or just once
    with ``once_per_order``. In both modes, a multi-seller order is attributed in full to each seller.

    Items, payments and orders are pre-aggregated per order and the aggregates are multiplied. A row-level
    join would give the same sums, but would fan out a large order to items x payments rows.
    """
    order_delays = orders.select("order_id", delay_days().alias("delay"))
    order_totals = (
        union_all([order_delays, payments.select("order_id", "payment_value")])
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.expr("sum(payment_value) AS paid"),
            F.expr("max(delay) AS delay"),
            F.expr("count(delay) AS copies"),
        )
    )
    paid_expr, count_expr = (
        ("paid", "1") if once_per_order else ("item_rows * paid", "item_rows * copies")
    )
    seller_totals = (
        lookup_join(get_seller_orders(items), order_totals, "order_id")
        .groupBy("seller_id", classify_delay("delay").alias("band"))
        .agg(F.expr(f"sum({paid_expr}) AS paid"), F.expr(f"sum({count_expr}) AS items"))
        .groupBy("seller_id")
        .agg(
            F.expr("CAST(sum(paid) AS decimal(20,4)) AS total"),
            F.expr("sum(items) FILTER (WHERE band IS NOT NULL) AS pedidos"),
            F.expr(
                "collect_list(struct(band, items)) FILTER (WHERE band IS NOT NULL) AS bands"
            ),
        )
        .filter("total IS NOT NULL")
    )
    locations = sellers.selectExpr(
        "seller_id", "seller_city AS cidade", "seller_state AS estado"
    ).distinct()
    summary = F.when(F.isnull("pedidos"), NO_DELIVERIES_LABEL).otherwise(
        _format_band_summary("bands", F.col("pedidos"))
    )
    return locations.join(seller_totals, "seller_id").select(
        F.expr("seller_id AS id_vendedor"),
        "cidade",
        "estado",
        "total",
        "pedidos",
        summary.alias("resumo_entregas"),
    )


def _format_band_summary(bands_col: str, total_items: Column) -> Column:
    """Text such as ``[B | BOM(66.67%), E | EXCELENTE(33.33%)]``: largest share first, ties by label."""

    def to_sort_key(entry: Column) -> Column:
        return F.struct(
            (-percentage(entry["items"], total_items)).alias("minus_share"),
            entry["band"].alias("band"),
        )

    def format_entry(entry: Column) -> Column:
        share = F.regexp_replace(F.abs(entry["minus_share"]).cast("string"), "0$", "")
        return F.concat(entry["band"], F.lit("("), share, F.lit("%)"))

    return F.transform(
        F.sort_array(F.transform(bands_col, to_sort_key)), format_entry
    ).cast("string")


def compute_band_shares(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute ``item_count`` and ``share`` per seller and delay band (``sigla``).

    This is the numeric form of the text summary from :func:`compute_seller_performance`.
    """
    delays = (
        with_delay(orders)
        .groupBy("order_id")
        .agg(F.max("delay").alias("delay"), F.count("*").alias("copies"))
    )
    counts = (
        lookup_join(get_seller_orders(items), delays, "order_id")
        .groupBy("seller_id", classify_delay("delay").alias("sigla"))
        .agg(F.expr("sum(item_rows * copies) AS item_count"))
    )
    # Window partitions stay small: each seller has at most one row per band, regardless of sales volume.
    totals = counts.withColumn(
        "all_items", F.sum("item_count").over(Window.partitionBy("seller_id"))
    )
    return totals.select(
        *counts.columns,
        percentage(F.col("item_count"), F.col("all_items")).alias("share"),
    )


def compute_average_delivery_days(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the order count and average calendar days from purchase to delivery per seller."""
    durations = orders.select(
        "order_id", days_between(PURCHASED_AT_COL, DELIVERED_AT_COL).alias("days")
    ).distinct()
    return (
        get_seller_orders(items)
        .join(durations, "order_id")
        .groupBy("seller_id")
        .agg(
            F.avg("days").alias("avg_delivery_days"), F.count("*").alias("total_orders")
        )
    )


def get_top_sellers_by_state(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each state's ``top_n`` sellers by delivered order revenue, with their percentage of state revenue."""
    delivered_items = items.join(orders.filter(is_delivered()), "order_id", "left_semi")
    seller_revenue = (
        delivered_items.groupBy("seller_id")
        .agg(F.sum("price").alias("revenue"))
        .filter("revenue IS NOT NULL")
    )
    seller_revenue = materialize(
        seller_revenue.join(sellers, "seller_id"), "seller-revenues"
    )
    state_revenue = seller_revenue.groupBy("seller_state").agg(
        F.sum("revenue").alias("state_revenue")
    )
    top_sellers = top_n_per_group(
        seller_revenue, "seller_state", [F.desc("revenue"), "seller_id"], top_n
    )
    share = percentage(F.col("revenue"), F.col("state_revenue"), precision=20).alias(
        "state_share"
    )
    return lookup_join(top_sellers, state_revenue, "seller_state").select(
        "seller_state", "place", "seller_id", "revenue", share
    )


def segments(
    orders: DataFrame, items: DataFrame, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Cluster sellers by k-means on their standardised log order count, mean delay and share of late orders."""
    profiles = (
        get_seller_orders(items)
        .join(with_delay(orders.filter(is_delivered())), "order_id")
        .groupBy("seller_id")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("avg(delay) AS mean_delay_days"),
            F.expr("count_if(delay > 0) / count(*) AS late_share"),
        )
    )
    profiles = materialize(profiles, "seller-profiles")
    features = [F.log("order_count"), F.col("mean_delay_days"), F.col("late_share")]
    stats = profiles.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats, strict=True)
        if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))
    feature_vectors = profiles.withColumn(
        "point", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_clusters,
        seed=seed,
        tol=0.01,
        featuresCol="point",
        predictionCol="segment",
    ).fit(feature_vectors)
    return model.transform(feature_vectors).drop("point")
