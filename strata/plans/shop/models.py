"""Late delivery and low review score models. Each trains on data before a cutoff and scores data from then on."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.times import days_between, utc_date
from strata.functions.typed import is_not_blank
from strata.operators.joins import lookup_join
from strata.operators.regression import fit_linear, with_group_effects
from strata.plans.shop.delivery import (
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
    is_delivered,
    has_valid_score,
)
from strata.runtime import materialize

# Categorical features (name -> SQL expression), target-encoded with historical delivery times.
DELIVERY_TIME_FEATURES = {
    "state": "customer_state",
    "route": "concat(seller_state, '>', customer_state)",
    "seller": "seller_id",
    "season": "CAST(month AS string)",
}
NUM_FOLDS = 8
# A logistic function with this slope per standard deviation approximates the normal CDF.
_LOGISTIC_SLOPE = 1.7
_MIN_SPREAD = 0.05

LOW_SCORE_THRESHOLD = 2
# Additive smoothing: pseudo-count per term, split by the class priors, so rare terms carry little weight.
PRIOR_REVIEWS = 4
_TOKEN_PATTERN = r"([\p{L}\p{N}]+|\p{So})"


def predict_late_deliveries(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    cutoff: dt.datetime,
) -> DataFrame:
    """Predict the late delivery probability, as of purchase, for delivered orders placed on or after ``cutoff``.

    Regresses log delivery days on historical delivery times for the order's state, month, slowest route and
    slowest seller. The probability is the tail of the predicted distribution beyond the estimated delivery date.
    Modelling duration rather than a binary late label learns from every training order, not just the few late ones.
    """
    features = materialize(
        _build_delivery_examples(orders, customers, items, sellers, cutoff),
        "delivery-examples",
    )
    features = with_group_effects(
        features, list(DELIVERY_TIME_FEATURES), "pace", "fold", NUM_FOLDS
    )
    # Collapse the per-seller rows with max, since an order is complete only when its slowest seller delivers.
    max_exprs = (
        F.max(column).alias(column)
        for column in features.columns
        if column != "order_id"
    )
    features = materialize(
        features.groupBy("order_id").agg(*max_exprs), "delivery-features"
    )
    model = fit_linear(features.filter("is_past"), list(DELIVERY_TIME_FEATURES), "pace")
    z_score = (model.predict() - F.col("promised_pace")) / max(model.error, _MIN_SPREAD)
    probability = 1 / (1 + F.exp(-_LOGISTIC_SLOPE * z_score))
    return features.filter("is_new").select(
        "order_id", "is_late", probability.alias("late_probability")
    )


def _build_delivery_examples(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    cutoff: dt.datetime,
) -> DataFrame:
    delivered_orders = orders.filter(is_delivered()).select(
        "order_id",
        "customer_id",
        (F.col(DELIVERED_AT_COL) < cutoff).alias("is_past"),
        (F.col(PURCHASED_AT_COL) >= cutoff).alias("is_new"),
        F.month(utc_date(PURCHASED_AT_COL)).alias("month"),
        days_between(PURCHASED_AT_COL, DELIVERED_AT_COL).alias("days"),
        days_between(PURCHASED_AT_COL, ESTIMATED_DELIVERY_COL).alias("promised_days"),
    )
    return (
        delivered_orders.filter("days IS NOT NULL AND promised_days IS NOT NULL")
        .join(customers, "customer_id", "left")
        .join(
            items.select("order_id", "seller_id")
            .filter("seller_id IS NOT NULL")
            .distinct(),
            "order_id",
            "left",
        )
        .join(sellers, "seller_id", "left")
        .selectExpr(
            "order_id",
            "is_past",
            "is_new",
            f"IF(is_past, pmod(hash(order_id), {NUM_FOLDS}), NULL) AS fold",
            "days > promised_days AS is_late",
            "log1p(greatest(days, 0)) AS pace",
            "log1p(greatest(promised_days, -1) + 0.5d) AS promised_pace",
            *(
                f"{expr} AS {feature}"
                for feature, expr in DELIVERY_TIME_FEATURES.items()
            ),
        )
    )


def predict_low_reviews(reviews: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Predict the probability of a low score for each review with a message created on or after ``cutoff``.

    Uses Naive Bayes over unigrams and bigrams: training is non-iterative, and bigrams capture negation. Term
    weights stay in a DataFrame, and each distinct message is scored once by joining its terms to the weights.
    """
    eligible = reviews.filter(
        has_valid_score()
        & F.isnotnull("review_creation_date")
        & is_not_blank("review_comment_message")
    )
    tokenized = eligible.select(
        "review_id",
        "order_id",
        (F.col("review_score") <= LOW_SCORE_THRESHOLD).alias("is_low"),
        (F.col("review_creation_date") < cutoff).alias("is_past"),
        # Uppercase first so that letters with two lowercase forms map to the same one.
        F.regexp_extract_all(
            F.lower(F.upper("review_comment_message")), F.lit(_TOKEN_PATTERN)
        ).alias("words"),
    )
    tokenized = materialize(tokenized, "review-words")
    train_df = tokenized.filter("is_past")
    scoring_df = tokenized.filter("NOT is_past")
    reviews, low_reviews = train_df.agg(F.count("*"), F.count_if("is_low")).first()
    low_prior = (low_reviews + 1) / (reviews + 2)

    def smoothed_log_count(condition: str, class_prior: float) -> Column:
        return F.log(F.count_if(F.expr(condition)) / class_prior + PRIOR_REVIEWS)

    bigrams = "transform(slice(words, 2, size(words)), (word, at) -> concat(words[at], ' ', word))"
    term = F.expr(f"explode(array_distinct(concat(words, {bigrams}))) AS term")
    weight = smoothed_log_count("is_low", low_prior) - smoothed_log_count(
        "NOT is_low", 1 - low_prior
    )
    weights = (
        train_df.select("is_low", term).groupBy("term").agg(weight.alias("weight"))
    )

    scoring_df = scoring_df.withColumn(
        "message", F.sha2(F.array_join("words", " "), 256)
    )
    terms = scoring_df.dropDuplicates(["message"]).select("message", term)
    message_scores = (
        lookup_join(terms, weights, "term")
        .groupBy("message")
        .agg(F.sum("weight").alias("evidence"))
    )
    probability = 1 / (
        1
        + F.exp(
            math.log((1 - low_prior) / low_prior) - F.coalesce("evidence", F.lit(0.0))
        )
    )
    scored = lookup_join(scoring_df, message_scores, "message", "left")
    return scored.select(
        "review_id", "order_id", "is_low", probability.alias("low_probability")
    )
