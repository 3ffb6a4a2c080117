"""Upsert a batch into the current state by key."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.names import as_list, quoted


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: str | Sequence[str],
    *,
    update: Sequence[str] | None = None,
    insert: Sequence[str] | None = None,
    version: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    volatile: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``source`` into ``target`` and return the merged rows.

    The merge is idempotent and never deletes rows. A row with a null in any key column never
    matches, and is inserted unless an identical row already exists.

    Both sides are combined in a single aggregation, so hot keys are partially aggregated before
    the shuffle. Null-key rows are partitioned by their content to avoid skew.

    Args:
        target: The current state, with at most one row per key.
        source: The incoming batch. It may omit columns of ``target``.
        keys: The column or columns to match on.
        update: Columns to update in matched rows. Defaults to all non-key columns present on both sides.
        insert: Columns to populate in new rows, leaving the rest null. Same default as ``update``.
        version: Columns on both sides that order the rows of a key. The highest version is kept, with
            ties going to the source, so a late-arriving batch never overwrites newer state.
        tiebreak: Additional source columns that break ties between source rows with the same version.
            If neither ``version`` nor ``tiebreak`` is set, conflicting source rows for a key fail the job.
        volatile: Columns to ignore when deduplicating null-key rows, such as a processing timestamp.
    """
    keys = as_list(keys)
    value_columns = [column for column in target.columns if column not in keys]
    shared_columns = [column for column in value_columns if column in source.columns]
    update = shared_columns if update is None else list(update)
    insert = shared_columns if insert is None else list(insert)
    if missing := sorted({*update, *insert, *version} - {*shared_columns, *keys}):
        raise ValueError(
            f"Columns must be in both the target and the source: {', '.join(missing)}"
        )

    target_types = dict(target.dtypes)
    quoted_keys = [quoted(key) for key in keys]
    has_null_key = " OR ".join(f"{key} IS NULL" for key in quoted_keys)

    def cast_to_target_type(column: str, included: Collection[str]) -> str:
        return f"CAST({quoted(column) if column in included else 'NULL'} AS {target_types[column]}) AS {quoted(column)}"

    def build_row_expr(included: Collection[str]) -> str:
        return f"struct({', '.join(cast_to_target_type(column, included) for column in value_columns)})"

    def build_struct_expr(columns: Sequence[str], prefix: str = "") -> str:
        return f"struct({', '.join(prefix + quoted(column) for column in columns)})"

    def build_content_key(included: Collection[str]) -> str:
        return f"IF({has_null_key}, {build_row_expr(set(included) - set(volatile))}, NULL) AS _content"

    existing_df = target.selectExpr(
        *quoted_keys,
        build_content_key(value_columns),
        f"{build_row_expr(value_columns)} AS _old",
    )
    incoming_df = source.selectExpr(
        *(cast_to_target_type(key, keys) for key in keys),
        build_content_key(insert),
        f"{build_row_expr(shared_columns)} AS _new",
        f"{build_struct_expr([*version, *tiebreak])} AS _rank",
    )
    if version or tiebreak:
        source_row_expr = "max_by(_new, _rank)"
    else:
        conflict_error = f"raise_error(concat('Source rows disagree on key ', to_json({build_struct_expr(keys)})))"
        source_row_expr = f"IF(_content IS NULL AND min(_new) != max(_new), {conflict_error}, max(_new))"
    paired_df = (
        existing_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*quoted_keys, "_content")
        .agg(
            F.expr("any_value(_old, true) AS _old"),
            F.expr(f"{source_row_expr} AS _new"),
        )
    )

    skip_update = "_new IS NULL"
    if version:
        skip_update += f" OR {build_struct_expr(version, '_new.')} < {build_struct_expr(version, '_old.')}"

    def build_merge_expr(column: str) -> str:
        old = f"_old.{quoted(column)}"
        new = f"_new.{quoted(column)}"
        return (
            f"CASE WHEN _old IS NULL THEN {new if column in insert else 'NULL'} WHEN {skip_update} THEN {old} "
            f"ELSE {new if column in update else old} END AS {quoted(column)}"
        )

    return paired_df.selectExpr(
        *(
            quoted(column) if column in keys else build_merge_expr(column)
            for column in target.columns
        )
    )
