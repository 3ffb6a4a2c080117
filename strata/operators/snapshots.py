"""Select and compare snapshots from an append-only history table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.names import as_list


def get_latest_batch(history: DataFrame, batch_col: str) -> DataFrame:
    """Return all rows with the maximum value of ``batch_col``.

    The maximum is a scalar subquery, which Spark pushes down to the scan to skip the other batches.
    """
    return history.filter(
        F.col(batch_col) == _get_latest_batch_ids(history, batch_col, 1).scalar()
    )


def get_previous_batch(history: DataFrame, batch_col: str) -> DataFrame:
    """Return the second most recent batch, or an empty DataFrame if there is only one batch."""
    previous_id = _get_latest_batch_ids(history, batch_col, 2).agg(
        F.when(F.count(batch_col) == 2, F.min(batch_col))
    )
    return history.filter(F.col(batch_col) == previous_id.scalar())


def split_latest_batch(
    history: DataFrame, batch_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``history`` into all earlier batches and the latest batch, in that order."""
    latest_id = F.lit(history.agg(F.max(batch_col)).first()[0])
    return history.filter(F.col(batch_col) < latest_id), history.filter(
        F.col(batch_col) == latest_id
    )


def _get_latest_batch_ids(history: DataFrame, batch_col: str, count: int) -> DataFrame:
    """Return the ``count`` most recent batch ids.

    There are few batches, so deduplicating ids by hash first is cheaper than a string comparison on every row.
    """
    return history.select(batch_col).distinct().orderBy(F.desc(batch_col)).limit(count)


def get_latest_per_key(
    df: DataFrame, keys: str | Sequence[str], order_by: str | Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest.

    Partial aggregation means each task shuffles only one row per key, even for hot keys.
    """
    keys, order_by = as_list(keys), as_list(order_by)
    value_columns = [column for column in df.columns if column not in keys + order_by]
    latest_row = F.max(F.struct(*order_by, *value_columns)).alias("_last")
    return (
        df.groupBy(*keys).agg(latest_row).select(*keys, "_last.*").select(*df.columns)
    )


def get_state_as_of(
    history: DataFrame,
    keys: str | Sequence[str],
    time_col: str,
    as_of: object,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row for each key with a timestamp at or before ``as_of``."""
    return get_latest_per_key(
        history.filter(F.col(time_col) <= F.lit(as_of)), keys, [time_col, *tiebreak]
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Compare two snapshots and classify each key as inserted, absent, updated or unchanged.

    Returns the keys, ``change`` and the sorted ``changed_columns``. Comparisons are null-safe.
    Rows with the same key within a snapshot are assumed to be exact duplicates.
    """
    keys = as_list(keys)
    value_columns = sorted(column for column in after.columns if column not in keys)
    row = F.struct(*value_columns)
    combined_df = before.select(*keys, row.alias("_before")).unionByName(
        after.select(*keys, row.alias("_after")), allowMissingColumns=True
    )
    paired_df = combined_df.groupBy(*keys).agg(
        F.max("_before").alias("_before"), F.max("_after").alias("_after")
    )
    old, new = F.col("_before"), F.col("_after")

    def get_name_if_changed(column: str) -> Column:
        return F.when(
            old.isNotNull() & new.isNotNull() & ~old[column].eqNullSafe(new[column]),
            F.lit(column),
        )

    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "absent")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    changed_columns = F.array_compact(F.array(*map(get_name_if_changed, value_columns)))
    return paired_df.select(
        *keys, change_type.alias("change"), changed_columns.alias("changed_columns")
    )
