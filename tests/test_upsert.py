"""Tests for upsert (merge by key) semantics."""

import random

import pytest

from strata.operators.upsert import merge
from tests.support import assert_rows, create_df, rows

SCHEMA = "id string, status string, note string"
VERSIONED_SCHEMA = "shop int, id int, version int, value int"


def test_merge_updates_matched_keys_and_inserts_new_keys_without_deleting(spark):
    target_df = create_df(
        spark, SCHEMA, [("kept", "old", "old"), ("both", "old", "old")]
    )
    source_df = create_df(
        spark,
        SCHEMA,
        [("both", None, "new"), ("both", None, "new"), ("Both", None, None)],
    )
    assert_rows(
        merge(target_df, source_df, "id"),
        [("kept", "old", "old"), ("both", None, "new"), ("Both", None, None)],
    )


def test_merge_updates_and_inserts_only_specified_columns(spark):
    target_df = create_df(spark, SCHEMA, [("both", "old", "old")])
    source_df = create_df(
        spark, SCHEMA, [("both", "new", "new"), ("added", "new", "new")]
    )
    merged_df = merge(target_df, source_df, "id", update=["status"], insert=["note"])
    assert_rows(merged_df, [("both", "new", "old"), ("added", None, "new")])
    with pytest.raises(ValueError, match="colour"):
        merge(target_df, source_df, "id", update=["colour"])


def test_null_key_rows_never_match_and_are_inserted_once(spark):
    target_df = create_df(spark, SCHEMA, [(None, "a", None)])
    source_df = create_df(
        spark,
        SCHEMA,
        [(None, "a", None), (None, "b", None), (None, "b", None), (None, None, None)],
    )
    assert_rows(
        merge(target_df, source_df, "id"),
        [(None, "a", None), (None, "b", None), (None, None, None)],
    )


def test_merge_ignores_stale_versions_and_prefers_source_on_tie(spark):
    target_df = create_df(spark, VERSIONED_SCHEMA, [(1, 1, 5, 0), (1, 2, 5, 0)])
    source_df = create_df(
        spark,
        f"{VERSIONED_SCHEMA}, place int",
        [(1, 1, 4, 9, 9), (1, 2, 5, 8, 1), (1, 2, 5, 7, 2)],
    )
    merged_df = merge(
        target_df, source_df, ["shop", "id"], version=["version"], tiebreak=["place"]
    )
    assert_rows(merged_df, [(1, 1, 5, 0), (1, 2, 5, 7)])


@pytest.mark.parametrize("seed", [1, 2])
def test_versioned_merge_is_idempotent_and_independent_of_batch_order(spark, seed):
    rng = random.Random(seed)
    data = [
        (rng.choice([1, 2, None]), rng.randrange(8), version, rng.choice([None, 1, 2]))
        for version in range(90)
    ]
    latest_by_key = {row[:2]: row for row in data if row[0] is not None}
    expected = [*latest_by_key.values(), *(row for row in data if row[0] is None)]

    rng.shuffle(data)
    merged_rows = []
    for batch in (data[:30], data[30:], data[20:50]):
        target_df = create_df(spark, VERSIONED_SCHEMA, merged_rows)
        source_df = create_df(spark, VERSIONED_SCHEMA, batch)
        merged_rows = rows(
            merge(target_df, source_df, ["shop", "id"], version=["version"])
        )
    assert_rows(create_df(spark, VERSIONED_SCHEMA, merged_rows), expected)
