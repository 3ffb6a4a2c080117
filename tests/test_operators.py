"""Tests for aggregates, snapshots, flattening and data quality checks."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from strata.operators import quality, snapshots
from strata.operators.aggregates import (
    open_pivot_count,
    unpivot_counts,
    pivot_count,
    summarize_each,
    top_n_per_group,
)
from strata.operators.columns import standardize_names
from strata.operators.flatten import FlattenSpec, flatten
from strata.operators.medians import exact_median
from tests.support import assert_rows, create_df, rows

HISTORY_SCHEMA = "id string, batch int, value string"


@pytest.mark.parametrize("max_values", [1, 10_000], ids=["narrowed", "whole"])
def test_median_is_exact_regardless_of_per_task_value_limit(spark, max_values):
    rng = random.Random(5)
    groups = {
        "large": [rng.expovariate(1) for _ in range(3_000)],
        "ties": [float(rng.randrange(3)) for _ in range(501)],
        "split": [0.0] * 200 + [100.0] * 200,
        "outliers": [-1e9, 1e9, *(rng.random() for _ in range(999))],
        "pair": [1.0, 2.0],
        None: [-7.0],
    }
    data = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("nulls", None)]
    df = create_df(spark, "key string, value double", data)
    expected = [(key, statistics.median(values)) for key, values in groups.items()] + [
        ("nulls", None)
    ]
    assert_rows(
        exact_median(df, "key", "value", "median", max_values=max_values), expected
    )


def test_pivot_counts_unlisted_values_only_in_total(spark):
    df = create_df(
        spark,
        "country string, kind string",
        [("a", "bar"), ("a", "odd"), ("a", None), (None, "nano")],
    )
    counts_df = pivot_count(df, "country", "kind", {"bar": "bar", "nano": "nano"})
    assert_rows(counts_df, [("a", 3, 1, 0), (None, 1, 0, 1)])


def test_open_pivot_creates_one_column_per_distinct_value(spark, warehouse):
    kinds = [None, "", "total", "a.b", "a b", "A B", "`"]
    df = create_df(
        spark,
        "country string, kind string",
        [("a", kind) for kind in kinds] + [(None, "total")],
    )
    wide_table = warehouse.save(open_pivot_count(df, "country", "kind"), "gold", "wide")
    expected = [("a", 7, kind, 1) for kind in kinds] + [
        (None, 1, kind, int(kind == "total")) for kind in kinds
    ]
    assert_rows(unpivot_counts(wide_table.read(), "kind", "rows"), expected)
    empty_df = wide_table.overwrite(
        open_pivot_count(df.limit(0), "country", "kind")
    ).read()
    assert (
        empty_df.columns == ["country", "total"]
        and unpivot_counts(empty_df, "kind", "rows").isEmpty()
    )


def test_summary_includes_row_for_empty_dataframe(spark):
    dfs = {
        "full": create_df(spark, "n int", [(2,), (None,)]),
        "empty": create_df(spark, "n int", []),
    }
    assert_rows(
        summarize_each(dfs, "name", F.sum("n")), [("full", 2, 2), ("empty", 0, None)]
    )


def test_top_n_per_group_keeps_highest_ranked_rows(spark):
    df = create_df(
        spark,
        HISTORY_SCHEMA,
        [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "x"), (None, 1, "x")],
    )
    top_df = top_n_per_group(df, "id", [F.desc("batch"), "value"], 2)
    assert_rows(top_df, [("a", 3, "x", 1), ("a", 3, "y", 2), (None, 1, "x", 1)])


def test_snapshots_select_whole_batches_and_do_not_forward_fill_nulls(spark):
    history_df = create_df(
        spark,
        HISTORY_SCHEMA,
        [("a", 1, "x"), ("a", 2, None), ("a", 3, "z"), ("a", 3, "z"), ("b", 1, "y")],
    )
    assert rows(snapshots.get_latest_batch(history_df, "batch")) == [("a", 3, "z")] * 2
    assert rows(snapshots.get_previous_batch(history_df, "batch")) == [("a", 2, None)]
    assert snapshots.get_previous_batch(
        history_df.filter("batch = 3"), "batch"
    ).isEmpty()
    assert rows(snapshots.get_state_as_of(history_df, "id", "batch", 2)) == [
        ("a", 2, None),
        ("b", 1, "y"),
    ]


def test_snapshot_diff_distinguishes_null_from_empty_string(spark):
    before_df = create_df(
        spark,
        HISTORY_SCHEMA,
        [
            ("same", None, None),
            ("same", None, None),
            ("edited", 1, None),
            ("gone", 1, "x"),
        ],
    )
    after_df = create_df(
        spark,
        HISTORY_SCHEMA,
        [("same", None, None), ("edited", 2, ""), ("new", None, None)],
    )
    assert rows(snapshots.diff_snapshots(before_df, after_df, "id")) == [
        ("edited", "updated", ["batch", "value"]),
        ("gone", "absent", []),
        ("new", "inserted", []),
        ("same", "unchanged", []),
    ]


def test_flattens_array_according_to_spec(spark):
    film = {"id": "f", "Age Rating": "12", "other": "x"}
    schema = "Stamp int, ttl int, data array<struct<id: string, `Age Rating`: string, other: string>>"
    nested_df = create_df(
        spark, schema, [(1, 9, [film, None]), (2, 9, []), (3, 9, None)]
    )
    spec = FlattenSpec(
        "data",
        fields=["id", "Age Rating", "absent"],
        rename={"id": "Film Id"},
        drop=["ttl"],
    )
    flat_df = standardize_names(flatten(nested_df, spec))
    assert flat_df.columns == ["stamp", "film_id", "age_rating", "absent"]
    assert rows(flat_df) == [(1, "f", "12", None)]
    assert rows(flatten(nested_df.drop("data"), spec)) == [(1,), (2,), (3,)]


def test_standardize_names_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="collide"):
        standardize_names(create_df(spark, "`Top Speed` int, top_speed int", []))


def test_quality_checks_reject_too_few_rows_and_null_or_duplicate_keys(spark):
    df = create_df(spark, HISTORY_SCHEMA, [("a", 1, "x"), ("a", 2, None)])
    quality.require_rows(df, 2)
    quality.require_unique_key(df, ["id", "batch"])
    assert rows(quality.find_duplicate_keys(df, "id")) == [("a", 2)]
    with pytest.raises(quality.QualityError, match="at least 3"):
        quality.require_rows(df, 3)
    for key in ("id", "value"):
        with pytest.raises(quality.QualityError, match="null or repeated"):
            quality.require_unique_key(df, key)


def test_finds_batches_with_only_one_distinct_row(spark):
    varied_rows = [("a", 1, None), (None, 1, "a")]
    uniform_rows = [
        ("a", 2, None),
        ("a", 2, None),
        ("b", 3, "x"),
        (None, 4, None),
        ("c", None, "x"),
    ]
    df = create_df(spark, HISTORY_SCHEMA, varied_rows + uniform_rows)
    fingerprinted_df = df.withColumn(
        "content", quality.fingerprint(df, ["id", "value"])
    )
    assert rows(quality.find_uniform_batches(fingerprinted_df, "batch", "content")) == [
        (None,),
        (2,),
        (3,),
        (4,),
    ]


def test_null_in_required_column_is_logged_and_rejected(spark, caplog):
    caplog.set_level("INFO", "strata")
    ids_df = create_df(spark, "order_id string", [("a",), ("a",), (None,)])
    quality.require_filled(ids_df.dropna(), "order_id")
    with pytest.raises(quality.QualityError, match="1 row"):
        quality.require_filled(ids_df, "order_id")
    assert "Of 3 rows, 1 have no order_id and 1 repeat one" in caplog.text


def test_candidate_key_profile_treats_empty_string_as_non_null(spark):
    ids_df = create_df(spark, "id string", [("",), ("a",), ("a",), ("A",), (None,)])
    assert_rows(
        quality.profile_candidate_keys({"some": ids_df, "none": ids_df.limit(0)}),
        [("some", "id", 5, 1, 3, 1, False), ("none", "id", 0, 0, 0, 0, True)],
    )
