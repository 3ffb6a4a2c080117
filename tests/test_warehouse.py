"""Tests for writing, updating, discovering and registering tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from strata import Warehouse
from strata.plans.housekeeping.inventory import build_inventory
from strata.runtime import (
    map_in_parallel,
    materialize,
    materialize_result,
    scratch_folder,
    new_scratch_path,
)
from tests.support import (
    assert_rows,
    list_data_files,
    create_df,
    rows,
    list_scratch_entries,
)

SCHEMA = "day string, id int"


def test_save_normalizes_layer_table_name_and_mode(spark, warehouse, capsys):
    batch_df = create_df(spark, SCHEMA, [("01", 1)])
    warehouse.save(batch_df, " Bronze ", " Orders ", " APPEND ", partition_by="day")
    table = warehouse.save(batch_df, "bronze", "orders", "append", preview=True)
    assert table.path == f"{warehouse.root}/bronze.db/orders"
    assert (
        rows(table.read(view="stored_orders"))
        == rows(spark.table("stored_orders"))
        == [("01", 1), ("01", 1)]
    )
    assert "day: string" in capsys.readouterr().out


@pytest.mark.parametrize(
    "names",
    [("raw", "x", "append"), ("gold", "x", "merge"), ("gold", "../x", "append")],
)
def test_save_rejects_invalid_layer_mode_or_table_name(spark, warehouse, names):
    with pytest.raises(ValueError):
        warehouse.save(create_df(spark, SCHEMA, []), *names)
    assert warehouse.tables() == []


def test_overwrite_replaces_rows_schema_and_partitioning(spark, warehouse):
    table = warehouse.save(
        create_df(spark, SCHEMA, [("01", 1)]), "gold", "totals", partition_by="day"
    )
    assert rows(table.overwrite(create_df(spark, "total double", [(2.5,)])).read()) == [
        (2.5,)
    ]
    empty_df = table.overwrite(create_df(spark, SCHEMA, []), partition_by="day").read()
    assert empty_df.columns == ["day", "id"] and empty_df.isEmpty()


def test_failed_or_rejected_overwrite_keeps_existing_rows_readable(spark, warehouse):
    table = warehouse.save(create_df(spark, SCHEMA, [("01", 1)]), "gold", "totals")
    with pytest.raises(SparkRuntimeException):
        table.overwrite(
            spark.range(9).selectExpr("IF(id = 5, raise_error('bad row'), id) AS id")
        )
    with pytest.raises(ZeroDivisionError):
        table.overwrite(spark.range(0), check=lambda staged_df: 1 / staged_df.count())
    snapshot_df = table.read()
    assert rows(table.overwrite(snapshot_df.selectExpr("id + 1 AS id")).read()) == [
        (2,)
    ]
    assert rows(snapshot_df) == [("01", 1)]


def test_new_table_supports_concurrent_appends_to_sections(spark, warehouse):
    table = warehouse.table("bronze", "shared")
    feeds = ["a", "b/c", "d=%e", "f g"]
    batch_df = create_df(spark, SCHEMA, [("01", 1), (None, 2)])
    for _ in range(2):
        map_in_parallel(
            spark,
            lambda feed: table.section("feed", feed).append_new(batch_df, "id", "day"),
            feeds,
        )
    assert_rows(
        table.read(), [(*row, feed) for feed in feeds for row in rows(batch_df)]
    )
    assert rows(table.section("feed", "b/c").read_partitions(["01", "09"])) == [
        ("01", 1, "b/c")
    ]


def test_adding_column_requires_merge_schema_and_does_not_rewrite_files(
    spark, warehouse
):
    table = warehouse.save(create_df(spark, SCHEMA, [("01", 1)]), "silver", "history")
    files_before = list_data_files(table.path)
    evolved_df = create_df(spark, f"{SCHEMA}, size int", [("02", 2, 20)])
    with pytest.raises(ValueError, match="lacks size"):
        table.append(evolved_df)
    with pytest.raises(ValueError, match="is int, not string"):
        table.append(create_df(spark, "id string", [("x",)]), merge_schema=True)
    assert rows(table.append(evolved_df, merge_schema=True).read()) == [
        ("01", 1, None),
        ("02", 2, 20),
    ]
    assert files_before < list_data_files(table.path)


def test_append_new_is_idempotent_with_null_keys(spark, warehouse):
    table = warehouse.table("silver", "history")
    table.append_new(create_df(spark, SCHEMA, [("01", 1), ("01", None)]), ["day", "id"])
    table.append_new(
        create_df(spark, SCHEMA, [("01", 1), ("01", None), ("02", None)]), ["day", "id"]
    )
    assert_rows(table.read(), [("01", 1), ("01", None), ("02", None)])


def test_replace_partitions_overwrites_only_partitions_in_batch(spark, warehouse):
    initial_df = create_df(spark, SCHEMA, [("01", 1), ("02", 2), ("02", 3), (None, 4)])
    table = warehouse.save(initial_df, "silver", "days", partition_by="day")
    untouched_files = list_data_files(f"{table.location}/day=01")
    table.replace_partitions(create_df(spark, SCHEMA, [("02", 9)]), "day")
    assert_rows(table.read(), [("01", 1), ("02", 9), (None, 4)])
    assert list_data_files(f"{table.location}/day=01") == untouched_files


def test_read_last_partitions_excludes_earlier_partitions(spark, warehouse):
    batch_df = create_df(spark, SCHEMA, [("01", 1), ("02", 2), (None, 3)])
    table = warehouse.table("silver", "days").create(
        batch_df.schema, partition_by="day"
    )
    assert table.read_last_partitions(2).isEmpty()
    assert_rows(table.append(batch_df).read_last_partitions(2), [("02", 2), (None, 3)])


def test_upsert_rewrites_only_affected_buckets(spark, warehouse):
    table = warehouse.table("gold", "state")
    files_before = list_data_files(
        table.upsert(
            create_df(spark, SCHEMA, [("old", n) for n in range(100)]), "id"
        ).path
    )
    table.upsert(create_df(spark, SCHEMA, [("new", 5)]), "id").upsert(
        create_df(spark, SCHEMA, []), "id"
    )
    assert len({path.parent for path in files_before}) == 8
    assert (
        len({path.parent for path in files_before - list_data_files(table.path)}) == 1
    )
    assert_rows(table.read(), [("new" if n == 5 else "old", n) for n in range(100)])
    with pytest.raises(ValueError, match="kept by the key"):
        table.append(create_df(spark, SCHEMA, [("again", 5)]))


def test_upsert_rejects_nondeterministic_source_keys(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), key_buckets=1 << 30).table("gold", "state")
    table.upsert(spark.range(1).selectExpr("id", "'old' AS day"), "id")
    with pytest.raises(SparkRuntimeException, match="keys changed"):
        table.upsert(
            spark.range(1).selectExpr("id + unix_micros(now()) AS id", "'new' AS day"),
            "id",
        )


def test_failed_upsert_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("gold", "state").upsert(
        create_df(spark, SCHEMA, [("old", 1), ("old", 2)]), "id"
    )
    with pytest.raises(SparkRuntimeException, match="disagree on key"):
        table.upsert(create_df(spark, SCHEMA, [("a", 1), ("b", 1)]), "id")
    assert rows(table.read()) == [("old", 1), ("old", 2)]


def test_tables_are_discovered_from_storage_and_can_be_reregistered(
    spark, warehouse, tmp_path
):
    table = warehouse.save(
        create_df(spark, SCHEMA, [("01", 1)]),
        "bronze",
        "orders",
        "append",
        partition_by="day",
    )
    warehouse.table("gold", "empty").create(StructType.fromDDL("dat_ref_carga string"))
    warehouse.table("silver", "state").upsert(
        create_df(spark, "id int, dat_ref_carga string", [(1, "2025-01-02")]), "id"
    )
    Warehouse(spark, warehouse.root).register("found_")
    table.append(create_df(spark, SCHEMA, [("02", 2)]))
    assert_rows(
        build_inventory(Warehouse(spark, warehouse.root), "found_"),
        [
            ("bronze", "orders", 2, 2, None),
            ("gold", "empty", 0, 1, None),
            ("silver", "state", 1, 2, "2025-01-02"),
        ],
    )
    assert rows(spark.sql("SELECT day, id FROM found_bronze.orders")) == [
        ("01", 1),
        ("02", 2),
    ]

    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    assert build_inventory(other_warehouse).isEmpty()
    other_warehouse.save(create_df(spark, SCHEMA, []), "bronze", "orders")
    with pytest.raises(ValueError, match="already the name of another table"):
        other_warehouse.register("found_")


def test_reading_missing_table_raises_error_with_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="silver.absent"):
        warehouse.table("silver", "absent").read()


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "rows").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    yarn_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(yarn_spark, "rows")


def test_scratch_folder_cleans_up_only_its_own_directory(spark):
    materialized_df = materialize(spark.range(3), "neighbour")
    with scratch_folder(spark, "landing") as folder:
        Path(folder, "page.json").write_text("[]")
    assert not Path(folder).exists() and materialized_df.count() == 3


def test_materialize_result_cleans_up_intermediate_data(spark):
    entries_before = list_scratch_entries(spark)

    def build_result():
        first_df, second_df = map_in_parallel(
            spark, lambda n: materialize(spark.range(n), "step"), [1, 2]
        )
        return first_df.union(second_df)

    assert materialize_result(spark, "result", build_result).count() == 3
    assert [
        path.name.split("-")[0] for path in list_scratch_entries(spark) - entries_before
    ] == ["result"]


def test_map_in_parallel_completes_other_jobs_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_in_parallel(spark, lambda n: results.append(6 // n), [1, 0, 2])
    assert sorted(results) == [3, 6]
