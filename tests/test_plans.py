"""Tests for the physical plan properties that the jobs rely on to scale."""

import pytest
from pyspark.sql import functions as F

from strata.operators.aggregates import top_n_per_group
from strata.operators.joins import lookup_join
from strata.operators.quality import deduplicate_by_key
from strata.operators.sequences import as_of_join
from strata.operators.upsert import merge
from strata.plans.bikes import queries as bikes
from strata.plans.brewery import queries as brewery
from strata.plans.shop import queries as shop
from tests.support import get_final_plan, collect_records


@pytest.fixture
def small_tables(data_root, spark_conf):
    spark_conf({"spark.sql.maxMetadataStringLength": "1000"})
    return str(data_root / "sf0.001")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one key accounts for a third of the rows."""
    return spark.range(90_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


def find_plan_lines(plan, *substrings):
    return [
        line
        for line in plan.splitlines()
        if all(substring in line for substring in substrings)
    ]


def test_latest_load_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_tables
):
    [scan] = find_plan_lines(
        get_final_plan(shop.order_delivery_delay(spark, small_tables)),
        "FileScan",
        "order_id",
    )
    assert "EqualTo(dat_ref_carga," in scan.partition("PushedFilters")[2]
    assert "order_approved_at" not in scan


def test_string_parsing_is_not_duplicated_in_filters(spark, small_tables):
    plan = get_final_plan(shop.order_delivery_delay(spark, small_tables))
    assert len(find_plan_lines(plan, "regexp_extract_all")) == 1


@pytest.mark.parametrize(
    "query", [bikes.bike_moves, bikes.station_empty_spells, bikes.bike_status_as_of]
)
def test_query_scans_one_feed_and_parses_json_once_in_jvm(spark, small_tables, query):
    plan = get_final_plan(query(spark, small_tables))
    [scan] = find_plan_lines(plan, "FileScan")
    assert "EqualTo(feed," in scan
    assert len(find_plan_lines(plan, "Generate", "from_json")) == 1
    assert "Python" not in plan


def test_snapshot_report_scans_and_parses_each_feed_once(spark, small_tables):
    plan = get_final_plan(bikes.snapshot_row_gate(spark, small_tables))
    assert (
        len(find_plan_lines(plan, "FileScan"))
        == len(find_plan_lines(plan, "Generate inline", "from_json"))
        == 5
    )


def test_deduplication_shuffles_only_rows_with_duplicate_keys(spark):
    files_df = spark.range(1_000).selectExpr(
        "string(least(id, 997)) AS path", "repeat(string(least(id, 997)), 9) AS body"
    )
    deduplicated_df = deduplicate_by_key(files_df, "path")
    post_shuffle, pre_shuffle = get_final_plan(deduplicated_df).split(
        "Exchange hashpartitioning"
    )
    assert find_plan_lines(
        post_shuffle, "BroadcastHashJoin", "LeftAnti"
    ) and find_plan_lines(pre_shuffle, "BroadcastHashJoin", "LeftSemi")
    assert deduplicated_df.count() == 998


@pytest.mark.parametrize(
    ("query", "column", "falling"),
    [
        (brewery.brewery_types_by_country, "total", True),
        (brewery.breweries_per_country, "listings", True),
        (shop.seller_average_delivery, "avg_delivery_days", False),
        (shop.sellers_performance, "total", True),
    ],
)
def test_ranking_queries_return_sorted_rows(
    spark, small_tables, query, column, falling
):
    values = [row[column] for row in collect_records(query(spark, small_tables))]
    assert len(set(values)) > 3 and values == sorted(
        values, key=lambda value: (value is None, value), reverse=falling
    )


def test_as_of_join_scans_and_shuffles_inputs_once(spark, skewed):
    right_df = spark.range(10).selectExpr("id AS key", "id AS since")
    plan = get_final_plan(
        as_of_join(
            skewed,
            right_df,
            "key",
            F.col("value"),
            F.col("since"),
            block_length=1 << 60,
        )
    )
    assert len(find_plan_lines(plan, "Range (")) == 2
    assert not find_plan_lines(
        plan.partition("Union")[0], "Exchange", "ENSURE_REQUIREMENTS"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_splits_skewed_partition_across_tasks(skewed, spark_conf, how):
    spark_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = lookup_join(
        skewed, skewed.filter("value > 0").groupBy("key").count(), "key", how
    )
    assert "skew=true" in get_final_plan(joined_df.agg(*map(F.max, joined_df.columns)))


def test_merge_partially_aggregates_hot_keys_before_single_shuffle(spark, skewed):
    target_df = spark.range(10).selectExpr("id AS key", "id AS value")
    post_shuffle, pre_shuffle = get_final_plan(
        merge(target_df, skewed, "key", version=["value"])
    ).split("Exchange hashpartitioning")
    assert "partial_" in pre_shuffle and "Join" not in post_shuffle


def test_top_n_applies_partial_group_limit_before_shuffle(skewed):
    _, pre_shuffle = get_final_plan(top_n_per_group(skewed, "key", ["value"], 3)).split(
        "Exchange hashpartitioning"
    )
    assert find_plan_lines(pre_shuffle, "WindowGroupLimit", "Partial")
