"""Tests for time-series operators, checked against pure-Python reference implementations.

Short block lengths make each key's history cross many block boundaries.
"""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.sequences import (
    as_of_join,
    find_runs,
    build_scd2_versions,
    with_previous,
    with_rolling_aggregates,
)
from tests.support import assert_rows, create_df

SCHEMA = "key string, time bigint, value int"

pytestmark = pytest.mark.parametrize("block", [1, 7, 10_000])


def generate_histories(seed):
    """Return time-ordered (time, value) pairs for each key, including a hot key and a null key."""
    rng = random.Random(seed)
    sizes = {"hot": 150, "sparse": 12, "single": 1, None: 5, f"only-{seed}": 3}
    return {
        key: [
            (time, rng.choice([0, 0, 0, 1, None]))
            for time in sorted(rng.sample(range(-60, 140), size))
        ]
        for key, size in sizes.items()
    }


def create_history_df(spark, histories):
    return create_df(
        spark,
        SCHEMA,
        [
            (key, *pair)
            for key, history in histories.items()
            for pair in reversed(history)
        ],
    )


def test_with_previous_adds_preceding_row_per_key(spark, block):
    histories = generate_histories(1)
    expected = [
        (key, time, *previous)
        for key, history in histories.items()
        for previous, (time, _) in itertools.pairwise([(None, None), *history])
    ]
    lagged_df = with_previous(
        create_history_df(spark, histories), "key", "time", ["time", "value"], block
    )
    assert_rows(
        lagged_df.selectExpr(
            "key", "time", "previous.time AS earlier", "previous.value"
        ),
        expected,
    )


def test_runs_end_at_value_change_or_time_gap(spark, block):
    histories, expected = generate_histories(2), []
    for key, history in histories.items():
        runs = []
        for time, value in history:
            if runs and runs[-1][1] == value and time - runs[-1][3] <= 2:
                runs[-1][3:] = time, runs[-1][4] + 1
            else:
                runs.append([key, value, time, time, 1])
        expected += runs
    assert_rows(
        find_runs(
            create_history_df(spark, histories), "key", "time", F.col("value"), 2, block
        ),
        expected,
    )


def test_scd2_versions_cover_history_without_gaps(spark, block):
    histories, expected = generate_histories(3), []
    for key, history in histories.items():
        version_starts = [
            next(group) for _, group in itertools.groupby(history, lambda pair: pair[1])
        ]
        periods = itertools.pairwise([*version_starts, (None, None)])
        expected += [
            (key, n, value, start, end)
            for n, ((start, value), (end, _)) in enumerate(periods, 1)
        ]
    assert_rows(
        build_scd2_versions(
            create_history_df(spark, histories), "key", "time", ["value"], block
        ),
        expected,
    )


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark, block):
    left = generate_histories(4)
    right = generate_histories(5)
    expected = [
        (
            key,
            time,
            *max(
                (pair for pair in right.get(key, []) if pair[0] <= time),
                default=(None, None),
            ),
        )
        for key, history in left.items()
        for time, _ in history
    ]
    joined_df = as_of_join(
        create_history_df(spark, left),
        create_history_df(spark, right),
        "key",
        F.col("time"),
        F.col("time"),
        block,
    )
    assert_rows(
        joined_df.selectExpr("key", "time", "match.time AS matched", "match.value"),
        expected,
    )


def test_rolling_windows_span_block_boundaries(spark, block):
    histories = generate_histories(6)
    offsets = {"behind": (-9, 0), "ahead": (3, 5)}
    expected = [
        (
            key,
            time,
            *(
                sum(start <= other_time - time <= end for other_time, _ in history)
                for start, end in offsets.values()
            ),
        )
        for key, history in histories.items()
        for time, _ in history
    ]
    aggregates = {name: (F.count("*"), *bounds) for name, bounds in offsets.items()}
    assert_rows(
        with_rolling_aggregates(
            create_history_df(spark, histories), "key", "time", aggregates, block
        ).drop("value"),
        expected,
    )
