"""Operators over each key's rows in time order: predecessors, runs, versions, as-of joins and time frames.

A plain window would send a key's entire history to one task. Each operator here first works inside
blocks of time, in parallel, and then passes only the rows at the edges of the blocks through a window
on the key. Times are whole numbers, normally epoch seconds, and are unique within a key, so a block
never has more rows than its length. Choose that length to span many of a usual key's rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strata.functions.times import DAY
from strata.names import as_list
from strata.operators.joins import lookup_join
from strata.runtime import materialize

BLOCK = "time_block"
BLOCK_LENGTH = DAY


def _with_block(df: DataFrame, time: str, block_length: int) -> DataFrame:
    return df.withColumn(BLOCK, F.floor(F.col(time) / block_length))


def with_previous(
    df: DataFrame,
    keys: str | Sequence[str],
    time: str,
    columns: Sequence[str],
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's preceding row, null on its first row."""
    keys = as_list(keys)
    inside = Window.partitionBy(*keys, BLOCK).orderBy(time)
    across = Window.partitionBy(*keys).orderBy(time)
    row = F.struct(*columns)
    linked = _with_block(df, time, block_length).withColumns(
        {
            "previous": F.lag(row).over(inside),
            "_ends_block": F.lead(time).over(inside).isNull(),
        }
    )
    block_starts = (
        linked.filter("previous IS NULL OR _ends_block")
        .withColumn("_carried", F.lag(row).over(across))
        .filter("previous IS NULL")
    )
    inner = linked.filter("previous IS NOT NULL").select(*df.columns, "previous")
    return inner.union(block_starts.select(*df.columns, "_carried"))


def _merge_spans(
    spans: DataFrame,
    group: list[str],
    window: WindowSpec,
    max_gap: int,
    may_join: Column,
) -> DataFrame:
    """Fuse each span with the one before it if they share a state, lie close enough and ``may_join``."""
    continues = (
        may_join
        & F.lag("state").over(window).eqNullSafe(F.col("state"))
        & (F.try_subtract("first_time", F.lag("last_time").over(window)) <= max_gap)
    )
    at_edge = (
        F.lag("first_time").over(window).isNull()
        | F.lead("first_time").over(window).isNull()
    )
    return (
        spans.withColumns(
            {"_opens": F.when(continues, 0).otherwise(1), "at_edge": at_edge}
        )
        .withColumn(
            "_run",
            F.sum("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*group, "_run", "state")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("row_count").alias("row_count"),
            F.max("at_edge").alias("at_edge"),
        )
        .drop("_run")
    )


def find_run_fragments(
    df: DataFrame,
    keys: str | Sequence[str],
    time: str,
    state: Column,
    max_gap: int,
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """The first half of :func:`runs`: runs cut at the borders of the blocks, each block on its own."""
    group = [*as_list(keys), BLOCK]
    points = _with_block(df, time, block_length).select(
        *group,
        state.alias("state"),
        F.col(time).alias("first_time"),
        F.col(time).alias("last_time"),
        F.lit(1).alias("row_count"),
    )
    return _merge_spans(
        points,
        group,
        Window.partitionBy(*group).orderBy("first_time"),
        max_gap,
        F.lit(True),
    )


def merge_run_fragments(
    fragments: DataFrame, keys: str | Sequence[str], max_gap: int
) -> DataFrame:
    """The second half of :func:`runs`: join the fragments that continue across a block border."""
    keys = as_list(keys)
    across = Window.partitionBy(*keys).orderBy("first_time")
    stitched = _merge_spans(
        fragments.filter("at_edge"),
        keys,
        across,
        max_gap,
        F.lag(BLOCK).over(across) != F.col(BLOCK),
    )
    return (
        fragments.filter("NOT at_edge")
        .drop(BLOCK)
        .unionByName(stitched)
        .drop("at_edge")
    )


def find_runs(
    df: DataFrame,
    keys: str | Sequence[str],
    time: str,
    state: Column,
    max_gap: int,
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """The longest stretches of consecutive rows with one ``state``, each at most ``max_gap`` after the last.

    Returns the keys, ``state``, ``first_time``, ``last_time`` and ``row_count``.
    """
    return merge_run_fragments(
        find_run_fragments(df, keys, time, state, max_gap, block_length), keys, max_gap
    )


def build_scd2_versions(
    df: DataFrame,
    keys: str | Sequence[str],
    time: str,
    columns: Sequence[str],
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Turn observations into versions: a new one starts wherever ``columns`` change (null equals null).

    Returns the keys, ``version`` from 1, ``columns``, ``valid_from`` and ``valid_to``, null while current.
    """
    keys = as_list(keys)
    observed = with_previous(
        df.select(*keys, time, *columns), keys, time, columns, block_length
    )
    changed = observed.filter(~F.col("previous").eqNullSafe(F.struct(*columns))).drop(
        "previous"
    )
    starts = materialize(_with_block(changed, time, block_length), "version-starts")

    across = Window.partitionBy(*keys).orderBy(BLOCK)
    blocks = (
        starts.groupBy(*keys, BLOCK)
        .agg(F.count("*").alias("_starts"), F.min(time).alias("_first"))
        .select(
            *keys,
            BLOCK,
            (F.sum("_starts").over(across) - F.col("_starts")).alias("_earlier"),
            F.lead("_first").over(across).alias("_next"),
        )
    )
    inside = Window.partitionBy(*keys, BLOCK).orderBy(time)
    return lookup_join(starts, blocks, [*keys, BLOCK]).select(
        *keys,
        (F.col("_earlier") + F.row_number().over(inside)).cast("int").alias("version"),
        *columns,
        F.col(time).alias("valid_from"),
        F.coalesce(F.lead(time).over(inside), "_next").alias("valid_to"),
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    left_time: Column,
    right_time: Column,
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Add ``match`` to each left row: the key's last right row at or before it, as a struct; null if none.

    Negate both times to get the first right row at or after it. The two sides are merged into one
    timeline, so no pairs of rows are formed.
    """
    keys = as_list(keys)

    def events(df: DataFrame, time: Column, name: str) -> DataFrame:
        payload = F.struct(*(column for column in df.columns if column not in keys))
        return df.select(*keys, time.alias("_time"), payload.alias(name))

    both = events(left, left_time, "_left").unionByName(
        events(right, right_time, "match"), allowMissingColumns=True
    )
    timeline = _with_block(both, "_time", block_length).withColumn(
        "_slot", F.struct(*keys, BLOCK)
    )
    timeline = timeline.drop(*keys, BLOCK).repartition("_slot")

    # Each block is handed the last right row of the blocks before it. Carrying whole timeline rows makes
    # both uses of the timeline need the same columns, so they share its shuffle and the inputs are read once.
    event = F.struct("_time", "_left", "match")
    slot = F.col("_slot")
    earlier = Window.partitionBy(*(slot[key] for key in keys)).orderBy(slot[BLOCK])
    carried = (
        timeline.groupBy("_slot")
        .agg(F.max_by(event, F.expr("IF(match IS NULL, NULL, _time)")).alias("_last"))
        .withColumn(
            "_last",
            F.last("_last", ignorenulls=True).over(
                earlier.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    so_far = (
        Window.partitionBy("_slot")
        .orderBy("_time", F.isnull("match"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("match", F.last("match", ignorenulls=True).over(so_far))
        .filter("_left IS NOT NULL")
        .join(carried, "_slot")
        .select(
            *(slot[key].alias(key) for key in keys),
            "_left.*",
            F.coalesce("match", "_last.match").alias("match"),
        )
    )


def with_rolling_aggregates(
    df: DataFrame,
    keys: str | Sequence[str],
    time: str,
    frames: Mapping[str, tuple[Column, int, int]],
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Add aggregates over each row's neighbours in time: ``frames`` maps a name to ``(aggregate, from, to)``.

    ``from`` and ``to`` are offsets from the row's time, both included. Rows close to the border of a
    block are copied into the block beyond it, where they serve as neighbours only.
    """
    back = max(0, *(-start for _, start, _ in frames.values()))
    ahead = max(0, *(end for _, _, end in frames.values()))

    def block_at(offset: int) -> Column:
        return F.floor((F.col(time) + float(offset)) / block_length)

    inside = Window.partitionBy(*as_list(keys), BLOCK).orderBy(time)
    framed = {
        name: total.over(inside.rangeBetween(start, end))
        for name, (total, start, end) in frames.items()
    }
    return (
        df.withColumn(BLOCK, F.explode(F.sequence(block_at(-ahead), block_at(back))))
        .withColumns(framed)
        .filter(F.col(BLOCK) == block_at(0))
        .drop(BLOCK)
    )
