"""Shared load steps for sources that deliver snapshots as landed JSON files.

A *snapshot* is the set of readable files in a feed that share the same ``last_updated``.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.times import utc_date, utc_month
from strata.operators.joins import lookup_join
from strata.operators.quality import (
    QualityError,
    deduplicate_by_key,
    fingerprint,
    log_findings,
    require_rows,
    find_uniform_batches,
)
from strata.runtime import materialize, transient_scratch
from strata.sources.envelopes import Feed, Field, Provider
from strata.sources.table import Table

log = logging.getLogger(__name__)

# A failing source often returns a single placeholder element.
MIN_SNAPSHOT_ROWS = 2

# Quarantine partition for files from unknown feeds. Each known feed has its own partition.
UNKNOWN_FEEDS = "unknown"

_TOO_FEW_ROWS_REASON = f"fewer than {MIN_SNAPSHOT_ROWS} distinct rows"


@contextmanager
def parsed(provider: Provider, files: DataFrame) -> Iterator[DataFrame]:
    """Deduplicate, parse and validate a load's files once, and yield the result for all target tables to reuse.

    The result is materialized in scratch space, so reads are split by its actual size and benefit from column pruning.
    Caching would hold each decompressed input split, roughly 50 times its stored size, in a single block.
    """
    with transient_scratch(files.sparkSession):
        yield materialize(
            provider.parse(deduplicate_by_key(files, "file_path")), "parsed-files"
        )


def append_to_bronze(bronze: Table, files: DataFrame, data: Column) -> Table:
    """Append valid :func:`parsed` files that are not yet in ``bronze``, partitioned by ``type`` and snapshot date.

    ``data`` exposes the known fields as strings. ``body`` keeps the raw file, so fields that a source adds later
    are never lost. A redelivered file has the same timestamp, so only its own date is checked for duplicates.
    """
    valid_df = files.filter("reason IS NULL").drop("reason")
    valid_df = valid_df.withColumns(
        {"data": data, "snapshot_date": utc_date("last_updated_ts")}
    )
    return bronze.append_new(valid_df, "file_path", ["type", "snapshot_date"])


def get_load_group(provider: Provider) -> Column:
    """Return each file's load group: its feed name or ``UNKNOWN_FEEDS``. Groups can be loaded concurrently."""
    feed_name = F.col(provider.feed_column)
    return F.when(feed_name.isin(provider.names), feed_name).otherwise(UNKNOWN_FEEDS)


def quarantine_files(quarantine: Table, provider: Provider, files: DataFrame) -> Table:
    """Quarantine inspected files with a ``reason`` (unreadable or unknown feed), partitioned by load and month."""
    rejected_df = files.filter("reason IS NOT NULL").drop(
        *provider.header, "last_updated_ts", "elements", "data"
    )
    rejected_df = rejected_df.withColumns(
        {"load": get_load_group(provider), "landed_month": utc_month("landed_at")}
    )
    return quarantine.append_new(
        rejected_df.dropDuplicates(["file_path"]), "file_path", ["load", "landed_month"]
    )


@dataclass(frozen=True)
class Snapshot:
    """A snapshot's typed ``elements`` and its ``last_updated``, which is None if the feed has no readable files."""

    elements: DataFrame
    last_updated: float | None


def get_latest_snapshot(
    provider: Provider,
    feed: Feed,
    files: DataFrame,
    fields: Mapping[str, Field] | None = None,
) -> Snapshot:
    """Return the latest snapshot from one feed's landed or bronze files.

    Bronze stores ``last_updated`` as a column; landed files need one pass to read it, skipping the elements.
    Only files that landed between the snapshot's first and last file are then parsed, so the scan can
    skip the rest of the history.
    """
    has_timestamp = "last_updated" in files.columns
    timestamps_df = (
        files if has_timestamp else provider.envelopes(files, feed, fields={})
    )
    landed_micros = F.unix_micros("landed_at")
    landing_ranges_df = timestamps_df.groupBy("last_updated").agg(
        F.min(landed_micros), F.max(landed_micros)
    )
    latest_timestamp, start, end = landing_ranges_df.orderBy(
        F.desc("last_updated")
    ).first() or (None, 0, 0)
    is_latest = F.col("last_updated") == F.lit(latest_timestamp)
    candidates_df = files.filter(
        f"landed_at BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
    )
    elements_df = provider.elements(
        candidates_df.filter(is_latest) if has_timestamp else candidates_df,
        feed,
        fields,
    )
    return Snapshot(elements_df.filter(is_latest), latest_timestamp)


def validate_snapshot(
    df: DataFrame,
    columns: Sequence[str],
    name: str,
    timestamp: float | None,
    refusals: Table,
) -> bool:
    """Return whether the snapshot at ``timestamp`` has enough distinct rows to load. Log and record any rejection."""
    try:
        require_rows(df.select(*columns).distinct(), MIN_SNAPSHOT_ROWS)
    except QualityError as error:
        log.warning("Refused the newest %s snapshot: %s", name, error)
        if timestamp is not None:
            last_updated = (
                F.lit(timestamp)
                .cast(df.schema["last_updated"].dataType)
                .alias("last_updated")
            )
            _record_rejections(
                refusals, df.sparkSession.range(1, numPartitions=1).select(last_updated)
            )
        return False
    return True


def filter_valid_snapshots(
    df: DataFrame,
    columns: Sequence[str],
    name: str,
    *,
    keep: Sequence[str] | None = None,
    snapshot: str = "last_updated",
    refusals: Table | None = None,
) -> DataFrame:
    """Validate a full snapshot history at once and return the rows of snapshots with enough distinct rows.

    Rows are compared on ``columns``. Only their fingerprint and the ``keep`` columns (all by default) are written
    to scratch space, so the source JSON is parsed only once. Rejections are recorded in ``refusals``, if given.
    """
    row_hash = fingerprint(df, columns).alias("_content")
    df = materialize(
        df.select(*dict.fromkeys([*(keep or df.columns), snapshot]), row_hash),
        f"{name}-rows",
    )
    rejected_df = materialize(
        find_uniform_batches(df, snapshot, "_content"), f"{name}-refused"
    )
    if (
        log_findings(
            rejected_df, f"Refused the {name} snapshot %s: {_TOO_FEW_ROWS_REASON}"
        )
        and refusals
    ):
        _record_rejections(refusals, rejected_df)
    return lookup_join(df.drop("_content"), rejected_df, snapshot, "left_anti")


def _record_rejections(refusals: Table, rejected_df: DataFrame) -> None:
    refusals.append_new(
        rejected_df.withColumn("reason", F.lit(_TOO_FEW_ROWS_REASON)),
        rejected_df.columns,
    )


def split_at_day(files: DataFrame, cutoff_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """Split files into inputs for two consecutive runs: those landed before ``cutoff_date`` (UTC), and the rest."""
    is_before_cutoff = F.col("landed_at") < dt.datetime.combine(
        cutoff_date, dt.time(), dt.UTC
    )
    return files.filter(is_before_cutoff), files.filter(~is_before_cutoff)
