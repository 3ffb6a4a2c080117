"""Delivery metrics: delays, stage durations, and their relationship to distance and review scores.

All input DataFrames must contain typed rows from a single load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.geo import great_circle_meters, is_valid_position
from strata.functions.times import HOUR, days_between, seconds_between, utc_date
from strata.operators.aggregates import pivot_count, with_share
from strata.operators.medians import exact_median
from strata.runtime import materialize, run_in_parallel

PURCHASED_AT_COL = "order_purchase_timestamp"
APPROVED_AT_COL = "order_approved_at"
SHIPPED_AT_COL = "order_delivered_carrier_date"
DELIVERED_AT_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"

# Delay band labels, from best to worst, mapped to their inclusive upper bounds in days.
DELAY_BANDS = {
    "E | EXCELENTE": -13,
    "O | OTIMO": -6,
    "B | BOM": 0,
    "T | TOLERAVEL": 3,
    "R | RUIM": 7,
    "G | GRAVE": 14,
    "P | PESSIMO": 28,
    "U | URGENTE": None,
}

# Start and end timestamp columns for each fulfilment stage.
STAGES = {
    "approval": (PURCHASED_AT_COL, APPROVED_AT_COL),
    "handover": (APPROVED_AT_COL, SHIPPED_AT_COL),
    "transit": (SHIPPED_AT_COL, DELIVERED_AT_COL),
}

REVIEW_SCORES = range(1, 6)


def delay_days() -> Column:
    """Return calendar days from estimated to actual delivery: negative if early, null if either date is null."""
    return days_between(ESTIMATED_DELIVERY_COL, DELIVERED_AT_COL)


def classify_delay(delay_col: str) -> Column:
    """Map a delay column to its band label, or null if the delay is null."""
    conditions = {
        label: "IS NOT NULL" if limit is None else f"<= {limit}"
        for label, limit in DELAY_BANDS.items()
    }
    cases = " ".join(
        f"WHEN {delay_col} {condition} THEN '{label}'"
        for label, condition in conditions.items()
    )
    return F.expr(f"CASE {cases} END")


def is_delivered() -> Column:
    """Check whether the order status is exactly ``delivered``."""
    return F.expr("order_status = 'delivered'")


def has_valid_score() -> Column:
    """Check whether the review score is within ``REVIEW_SCORES``."""
    return F.col("review_score").between(REVIEW_SCORES[0], REVIEW_SCORES[-1])


def with_delay(orders: DataFrame) -> DataFrame:
    """Add a ``delay`` column and drop orders where it is null."""
    return orders.withColumn("delay", delay_days()).filter("delay IS NOT NULL")


def order_delays(orders: DataFrame) -> DataFrame:
    """Return each order's delay where known, regardless of order status."""
    return with_delay(orders).selectExpr(
        "order_id", "customer_id", "delay AS delivery_diff_promissed"
    )


def compute_band_shares(orders: DataFrame, run_date: dt.date) -> DataFrame:
    """Return the count (``ordens``) and percentage (``porcentagem``) of delivered orders per delay band (``sigla``)."""
    # Pre-aggregate by delay so that only a few rows need to be classified.
    delay_counts = (
        orders.filter(is_delivered()).groupBy(delay_days().alias("delay")).count()
    )
    band_counts = delay_counts.groupBy(classify_delay("delay").alias("sigla")).agg(
        F.expr("sum(count) FILTER (WHERE delay IS NOT NULL) AS ordens")
    )
    shares = with_share(
        band_counts.filter("ordens IS NOT NULL"), "ordens", "porcentagem"
    )
    return shares.withColumn("date_ref_carga", F.lit(run_date))


def aggregate_scores_by_band(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return review counts (total and by score) and the mean score of delivered orders per delay band."""
    bands = with_delay(orders.filter(is_delivered())).select(
        "order_id", classify_delay("delay").alias("sigla")
    )
    valid_reviews = reviews.filter(has_valid_score()).join(bands, "order_id")
    counts = pivot_count(
        valid_reviews,
        "sigla",
        "review_score",
        {f"score_{n}": n for n in REVIEW_SCORES},
        total="reviews",
    )
    score_sum_sql = " + ".join(f"{n} * score_{n}" for n in REVIEW_SCORES)
    return counts.withColumn("mean_score", F.expr(f"({score_sum_sql}) / reviews"))


def compute_stage_durations(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute mean and exact median hours per customer state and stage, counting negative durations separately."""
    durations = orders.select(
        "customer_id",
        *(seconds_between(*bounds).alias(stage) for stage, bounds in STAGES.items()),
    )
    state_durations = materialize(
        durations.join(customers, "customer_id", "left").drop("customer_id"),
        "stage-lengths",
    )
    stage_hours = (
        state_durations.unpivot("customer_state", list(STAGES), "stage", "seconds")
        .filter("seconds IS NOT NULL")
        .selectExpr(
            "customer_state",
            "stage",
            f"IF(seconds >= 0, seconds / {HOUR}, NULL) AS hours",
        )
    )
    return exact_median(
        stage_hours,
        ["customer_state", "stage"],
        "hours",
        "median_hours",
        F.expr("count(hours) AS measured"),
        F.expr("count_if(hours IS NULL) AS out_of_order"),
        F.expr("avg(hours) AS mean_hours"),
    )


def estimate_delivery_percentiles(
    orders: DataFrame, customers: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate p50/p90/p99 purchase-to-delivery seconds per customer state, with rank error up to ``1 / accuracy``."""
    durations = orders.filter(is_delivered()).select(
        "customer_id",
        seconds_between(PURCHASED_AT_COL, DELIVERED_AT_COL).alias("seconds"),
    )
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    estimates = F.percentile_approx("seconds", list(quantiles.values()), accuracy)
    return (
        durations.filter("seconds >= 0")
        .join(customers, "customer_id", "left")
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("order_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def compute_zip_centres(geolocation: DataFrame) -> DataFrame:
    """Compute each zip prefix's centre from median coordinates, which are robust to the many outliers."""
    points = geolocation.select(
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    ).toDF("zip", "lat", "lon")
    valid_points = materialize(
        points.filter(is_valid_position("lat", "lon")), "zip-points"
    )
    axes = ["lat", "lon"]
    medians = exact_median(
        valid_points.unpivot("zip", axes, "axis", "degrees"),
        ["zip", "axis"],
        "degrees",
        "median",
    )
    return medians.groupBy("zip").pivot("axis", axes).max("median")


def aggregate_delays_by_distance(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    geolocation: DataFrame,
    step_km: int = 500,
) -> DataFrame:
    """Return total shipments, late shipments and mean delay per ``step_km`` bucket of seller-to-customer distance."""
    shipments = (
        items.filter("seller_id IS NOT NULL").select("order_id", "seller_id").distinct()
    )
    destinations = with_delay(orders.filter(is_delivered())).join(
        customers, "customer_id", "left"
    )
    # Pre-aggregate by route to limit skew: a high-volume zip prefix is joined to the centres only once per route.
    routes = (
        shipments.join(destinations, "order_id")
        .join(sellers, "seller_id", "left")
        .groupBy("seller_zip_code_prefix", "customer_zip_code_prefix")
        .agg(
            F.expr("count(*) AS shipments"),
            F.expr("count_if(delay > 0) AS late"),
            F.expr("sum(delay) AS delay"),
        )
    )
    routes, centres = run_in_parallel(
        orders.sparkSession,
        lambda: materialize(routes, "routes"),
        lambda: materialize(compute_zip_centres(geolocation), "centres"),
    )
    for party in ("seller", "customer"):
        join_key = f"{party}_zip_code_prefix"
        routes = routes.join(
            centres.selectExpr(f"zip AS {join_key}", f"struct(lat, lon) AS {party}"),
            join_key,
            "left",
        )
    distance_km = (
        great_circle_meters(
            *map(F.col, ("seller.lat", "seller.lon", "customer.lat", "customer.lon"))
        )
        / 1_000
    )
    return routes.groupBy(
        (F.floor(distance_km / step_km) * step_km).cast("int").alias("from_km")
    ).agg(
        F.expr("sum(shipments) AS shipments"),
        F.expr("sum(late) AS late_shipments"),
        F.expr("sum(delay) / sum(shipments) AS mean_delay_days"),
    )


def compute_daily_backlog(orders: DataFrame, run_date: dt.date) -> DataFrame:
    """Count purchased, delivered, open and overdue orders per day, from the first purchase through ``run_date``.

    Excludes canceled or unavailable orders and those with missing or inconsistent dates. Uses running sums of state
    changes (+1 on entry, -1 on exit) to avoid exploding each order into one row per day.
    """
    timestamp_cols = {
        "bought": PURCHASED_AT_COL,
        "arrived": DELIVERED_AT_COL,
        "promised": ESTIMATED_DELIVERY_COL,
    }
    order_dates = orders.select(
        "order_status",
        *(utc_date(column).alias(name) for name, column in timestamp_cols.items()),
    )
    is_excluded = "order_status IN ('canceled', 'unavailable') OR order_status = 'delivered' AND arrived IS NULL"
    valid_orders = order_dates.filter(
        f"bought <= coalesce(arrived, bought) AND ({is_excluded}) IS NOT TRUE"
    )
    overdue_from = (
        "IF(promised IS NULL, NULL, least(greatest(bought, promised + 1), arrived))"
    )
    overdue_until = "IF(promised IS NULL, NULL, arrived)"
    events = [
        "bought, 1, 0, 0",
        "arrived, 0, 1, 0",
        f"{overdue_from}, 0, 0, 1",
        f"{overdue_until}, 0, 0, -1",
    ]
    deltas = valid_orders.selectExpr(
        f"stack(4, {', '.join(events)}) AS (backlog_date, purchased, delivered, overdue)"
    )
    sums = [F.sum(name).alias(name) for name in ("purchased", "delivered", "overdue")]
    daily_deltas = materialize(
        deltas.filter(F.col("backlog_date") <= run_date)
        .groupBy("backlog_date")
        .agg(*sums),
        "backlog",
    )
    calendar = daily_deltas.agg(F.min("backlog_date").alias("first")).select(
        F.explode(F.sequence("first", F.lit(run_date))).alias("backlog_date")
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    return (
        calendar.join(daily_deltas, "backlog_date", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (overdue)",
            "sum(purchased - delivered) OVER (ORDER BY backlog_date) AS open_orders",
            "sum(overdue) OVER (ORDER BY backlog_date) AS overdue_orders",
        )
    )
