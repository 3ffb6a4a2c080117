"""Tests for ML models: holdout accuracy, data leakage, and handling of malformed or missing training data."""

import datetime as dt
import random

import numpy as np
import pytest

from strata.plans.bikes import expected_sql as bikes_sql
from strata.plans.bikes import queries as bikes
from strata.plans.bikes.feeds import BIKE_FILES
from strata.plans.shop import expected_sql as shop_sql
from strata.plans.shop import queries as shop
from strata.plans.shop.delivery import (
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
)
from strata.plans.shop.tables import (
    CUSTOMERS,
    ITEMS,
    LOAD_DATE_COLUMN,
    ORDERS,
    REVIEWS,
    SELLERS,
)
from tests.support import DataSet, assert_same_rows, make_bike_file, rows, write_input

PAST = dt.datetime(2024, 6, 1)
FUTURE = dt.datetime(2024, 12, 1)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def tables(request, data_root):
    """Provide datasets at two scale factors, with hundreds and thousands of training examples respectively."""
    return DataSet(data_root / request.param)


def area_under_roc(result, label_col, score_col):
    scored = result.to_pandas()
    assert scored[score_col].between(0, 1).all()
    positives = scored[label_col].sum()
    negatives = (~scored[label_col]).sum()
    return (
        scored[score_col].rank()[scored[label_col]].mean() - (positives + 1) / 2
    ) / negatives


def relative_rmse_vs_naive(result):
    scored = result.to_pandas()
    assert (scored.forecast >= 0).all()
    return np.linalg.norm(scored.forecast - scored.bikes_later) / np.linalg.norm(
        scored.bikes_now - scored.bikes_later
    )


def unexplained_variance(result):
    sellers = result.to_pandas()
    features = sellers[["mean_delay_days", "late_share"]].assign(
        volume=np.log(sellers.order_count)
    )
    features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    return (
        (features - features.groupby(sellers.segment).transform("mean")) ** 2
    ).sum().sum() / (features**2).sum().sum()


def write_shop_tables(input_dir, shipments):
    """Write input tables for delivered orders, each with a ten-day delivery estimate.

    Each shipment is an (order_id, seller_id, purchased_at, delivery_days) tuple.
    """
    orders = [
        {
            "order_id": order_id,
            "customer_id": order_id,
            "order_status": "delivered",
            PURCHASED_AT_COL: str(purchased_at),
            ESTIMATED_DELIVERY_COL: str(purchased_at + dt.timedelta(10)),
            DELIVERED_AT_COL: (
                "unknown"
                if delivery_days is None
                else str(purchased_at + dt.timedelta(delivery_days))
            ),
            LOAD_DATE_COLUMN: "a",
        }
        for order_id, _, purchased_at, delivery_days in shipments
    ]
    items = [
        {
            "order_id": order_id,
            "order_item_id": "1",
            "seller_id": seller_id,
            LOAD_DATE_COLUMN: "a",
        }
        for order_id, seller_id, *_ in shipments
    ]
    write_input(input_dir, ORDERS.input, orders + orders[::7])
    write_input(input_dir, ITEMS.input, items + items[::5])
    write_input(input_dir, CUSTOMERS.input, [])
    return write_input(input_dir, SELLERS.input, [])


def test_late_delivery_model_meets_holdout_auc_threshold(spark, tables):
    result = shop.late_delivery_model(spark, tables.folder).toArrow()
    assert_same_rows(
        result.drop_columns("late_probability"),
        tables.sql(shop_sql.LATE_DELIVERY_OUTCOMES),
    )
    assert area_under_roc(result, "is_late", "late_probability") >= 0.75


def test_late_delivery_model_trains_only_on_historical_orders(spark, tmp_path):
    rng = random.Random(4)
    lead_times = [("fast", 3), ("slow", 13)]
    train = [
        (f"{seller}{n}", seller, PAST, days + rng.randrange(4))
        for seller, days in lead_times
        for n in range(40)
    ]
    holdout = [
        ("fast, on time", "fast", FUTURE, 4),
        ("fast, yet late", "fast", FUTURE, 90),
        ("slow", "slow", FUTURE, 14),
        ("new seller", "unheard of", FUTURE, -2),
        ("no seller", None, FUTURE, 10),
        ("no date", "fast", FUTURE, None),
    ]
    scores = dict(
        rows(
            shop.late_delivery_model(
                spark, write_shop_tables(tmp_path, train + holdout)
            ).drop("is_late")
        )
    )
    assert len(scores) == 5
    assert scores["fast, on time"] == scores["fast, yet late"] < 0.1
    assert (
        scores["fast, on time"]
        < scores["new seller"]
        == scores["no seller"]
        < 0.9
        < scores["slow"]
    )


def test_slow_second_seller_increases_late_probability(spark, tmp_path):
    lead_times = [("fast", 3), ("slow", 13)]
    train = [
        (f"{seller}{n}", seller, PAST, days + n % 4)
        for seller, days in lead_times
        for n in range(40)
    ]
    write_input(
        tmp_path,
        ITEMS.input,
        [
            {
                "order_id": "both",
                "order_item_id": "2",
                "seller_id": "slow",
                LOAD_DATE_COLUMN: "a",
            }
        ],
    )
    input_dir = write_shop_tables(
        tmp_path, [*train, ("alone", "fast", FUTURE, 4), ("both", "fast", FUTURE, 4)]
    )
    scores = dict(rows(shop.late_delivery_model(spark, input_dir).drop("is_late")))
    assert scores["alone"] < 0.1 and scores["both"] > 0.9


def test_late_delivery_model_scores_without_training_data(spark, tmp_path):
    [(_, is_late, score)] = rows(
        shop.late_delivery_model(
            spark, write_shop_tables(tmp_path, [("o", "s", FUTURE, 11)])
        )
    )
    assert is_late and 0 <= score <= 1


def test_review_score_model_meets_holdout_auc_threshold(spark, tables):
    result = shop.review_score_model(spark, tables.folder).toArrow()
    assert_same_rows(
        result.drop_columns("low_probability"), tables.sql(shop_sql.LOW_REVIEW_OUTCOMES)
    )
    assert area_under_roc(result, "is_low", "low_probability") >= 0.8


@pytest.mark.parametrize("has_unhappy_past", [True, False])
def test_review_score_model_uses_full_message_as_only_feature(
    spark, tmp_path, has_unhappy_past
):
    def make_review(review_id, score, message, created_at):
        fields = {
            "review_score": score,
            "review_comment_message": message,
            "review_creation_date": str(created_at),
        }
        return {
            "review_id": review_id,
            "order_id": review_id,
            LOAD_DATE_COLUMN: "a",
            **fields,
        }

    # The review comments are synthetic test data.
    train = [
        make_review(f"good{n}", "5", "came early, very good", PAST) for n in range(9)
    ]
    train += [
        make_review(f"bad{n}", "1", "came broken, not good", PAST)
        for n in range(9)
        if has_unhappy_past
    ]
    holdout = {
        "plain": ("2", "broken"),
        "shouted": ("5", "BROKEN"),
        "happy": ("4", "very good"),
        "unseen": ("3", "zzz \N{SNOWMAN}"),
        "wordless": ("3", "?!"),
        "long": ("1", "came " * 20_000 + "broken"),
        "blank": ("1", " \n"),
        "off the scale": ("10", "broken"),
    }
    input_dir = write_input(
        tmp_path,
        REVIEWS.input,
        train
        + [make_review(name, *fields, FUTURE) for name, fields in holdout.items()],
    )
    scores = dict(
        rows(shop.review_score_model(spark, input_dir), "review_id", "low_probability")
    )
    assert set(scores) == set(holdout) - {"blank", "off the scale"}
    assert scores["plain"] == scores["shouted"] and all(
        0 <= score <= 1 for score in scores.values()
    )
    if has_unhappy_past:
        assert scores["happy"] < 0.5 < min(scores["plain"], scores["long"])


def test_forecast_beats_naive_baseline_on_holdout(spark, tables):
    result = bikes.station_availability_forecast(spark, tables.folder).toArrow()
    assert_same_rows(
        result.drop_columns("forecast"), tables.sql(bikes_sql.FORECAST_OUTCOMES)
    )
    assert relative_rmse_vs_naive(result) < 1


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    cutoff = int(bikes.FORECAST_CUTOFF.timestamp())

    def run_forecast(input_dir, surge):
        rng, files = random.Random(8), []
        for poll in range(-30, 9):
            counts = {
                f"s{n}": rng.randrange(21) + surge * (poll > 3) for n in range(20)
            }
            stations = [
                {
                    "station_id": station,
                    "num_bikes_available": count,
                    "num_docks_available": 20 - count,
                }
                for station, count in counts.items()
            ]
            edge_cases = [
                {"station_id": "no docks", "num_bikes_available": "0"},
                {"station_id": "negative", "num_bikes_available": -1},
                {"num_bikes_available": 3},
            ]
            files.append(
                make_bike_file(
                    "station_status", cutoff + 1_200 * poll, stations + edge_cases
                )
            )
        return bikes.station_availability_forecast(
            spark, write_input(input_dir, BIKE_FILES, files * 2)
        ).toArrow()

    def get_pre_surge_forecasts(result):
        return [
            row[-1]
            for row in rows(result, "last_updated", "station_id", "forecast")
            if row[0] <= cutoff + 3_600
        ]

    without_surge = run_forecast(tmp_path / "usual", 0)
    with_surge = run_forecast(tmp_path / "surging", 50)
    assert (
        without_surge.num_rows == 21 * 6 and relative_rmse_vs_naive(without_surge) < 0.9
    )
    assert get_pre_surge_forecasts(without_surge) == pytest.approx(
        get_pre_surge_forecasts(with_surge)
    )


def test_four_seller_segments_explain_most_variance(spark, tables):
    result = shop.seller_segments(spark, tables.folder).toArrow()
    assert_same_rows(
        result.drop_columns("segment"), tables.sql(shop_sql.SELLER_PROFILES)
    )
    assert set(result["segment"].to_pylist()) == {0, 1, 2, 3}
    assert unexplained_variance(result) <= 0.5


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_each_distinct_seller_profile_gets_its_own_segment(spark, tmp_path, kinds):
    profiles = [(1, 5), (1, 30), (9, 5), (9, 30)][:kinds]
    shipments = [
        (f"{profile_idx}-{seller_idx}-{n}", f"{profile_idx}-{seller_idx}", PAST, days)
        for profile_idx, (volume, days) in enumerate(profiles)
        for seller_idx in range(3)
        for n in range(volume)
    ]
    edge_cases = [("no seller", None, PAST, 5), ("no date", "undated", PAST, None)]
    segments = rows(
        shop.seller_segments(
            spark, write_shop_tables(tmp_path, shipments + edge_cases)
        ),
        "seller_id",
        "segment",
    )
    assert len(segments) == 3 * kinds
    assert (
        len({(seller[0], segment) for seller, segment in segments})
        == len({row[1] for row in segments})
        == kinds
    )
