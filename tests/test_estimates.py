"""Tests for approximate queries against exact results, on synthetic data with edge cases and on the large dataset."""

import bisect
import datetime as dt
import random

import pytest

from strata.plans.bikes import expected_sql as bikes_sql
from strata.plans.bikes import queries as bikes
from strata.plans.bikes.feeds import BIKE_FILES
from strata.plans.shop import expected_sql as shop_sql
from strata.plans.shop import queries as shop
from strata.plans.shop.delivery import DELIVERED_AT_COL, PURCHASED_AT_COL
from strata.plans.shop.tables import CUSTOMERS, ITEMS, LOAD_DATE_COLUMN, ORDERS
from tests.support import DataSet, make_bike_file, rows, write_input


@pytest.fixture(scope="module")
def made_up_data_set(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("estimates")
    rng = random.Random(2)

    snapshots = [
        [{"bike_id": f"b{rng.randrange(9_000)}"} for _ in range(4_000)]
        for _ in range(4)
    ]
    files = [
        make_bike_file("bike_status", 84_000 + 1_200 * poll_index, records)
        for poll_index, records in enumerate(snapshots)
    ]
    edge_case_files = [
        make_bike_file(
            "bike_status", 1_000, [{"bike_id": ""}, {"bike_id": "a"}, {"bike_id": "A"}]
        ),
        make_bike_file("bike_status", 9_000, [{"bike_id": None}]),
        make_bike_file("bike_status", 20_000, [], body=""),
    ]
    write_input(data_dir, BIKE_FILES, files * 2 + edge_case_files)

    items = [
        {
            "order_id": f"o{n}",
            "product_id": rng.choice(["", "p", "P", None]),
            LOAD_DATE_COLUMN: "b",
        }
        for n in range(20_000)
    ]
    write_input(
        data_dir,
        ITEMS.input,
        [*items, *items[:500], {"order_id": "o1", LOAD_DATE_COLUMN: "a"}],
    )

    def make_order(n, delivered_at):
        timestamps = {
            PURCHASED_AT_COL: "2024-01-02 00:00:00",
            DELIVERED_AT_COL: str(delivered_at),
        }
        return {
            "order_id": f"o{n}",
            "customer_id": f"c{n % 3}",
            "order_status": "delivered",
            LOAD_DATE_COLUMN: "a",
            **timestamps,
        }

    orders = [
        make_order(
            n, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rng.randrange(10**6))
        )
        for n in range(9_000)
    ]
    write_input(
        data_dir, ORDERS.input, [*orders, *[orders[0]] * 3_000, make_order(-1, "never")]
    )
    write_input(
        data_dir,
        CUSTOMERS.input,
        [{"customer_id": "c0", "customer_state": "AA", LOAD_DATE_COLUMN: "a"}] * 2,
    )
    return DataSet(data_dir)


@pytest.fixture(params=["made_up_data_set", "large_data_set"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated_rows, exact_rows):
    assert [row[:-1] for row in estimated_rows] == [row[:-1] for row in exact_rows]
    for (*_, estimate), (*_, exact_count) in zip(
        estimated_rows, exact_rows, strict=True
    ):
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_approx_distinct_bikes_per_hour_day_and_overall(spark, data):
    estimates_df = bikes.approx_active_bikes(spark, data.folder)
    assert_close_counts(
        rows(estimates_df), rows(data.sql(bikes_sql.EXACT_ACTIVE_BIKES))
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data):
    durations_by_state = dict(rows(data.sql(shop_sql.SORTED_DELIVERY_SECONDS)))
    estimates = rows(shop.approx_delivery_percentiles(spark, data.folder))
    assert {state: count for state, count, *_ in estimates} == {
        state: len(durations) for state, durations in durations_by_state.items()
    }
    for state, count, *percentiles in estimates:
        assert percentiles == sorted(percentiles)
        for quantile, seconds in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = range(
                bisect.bisect_left(durations_by_state[state], seconds) + 1,
                bisect.bisect_right(durations_by_state[state], seconds) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )
