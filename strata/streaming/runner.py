"""Runner for streaming queries that write to the warehouse."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame

SWEEP_INTERVAL_SECONDS = 600


def consume_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
    missed: Callable[[], DataFrame] | None = None,
) -> None:
    """Call ``write_batch`` on each micro-batch not yet committed to the checkpoint.

    Returns once all available input is processed, or keeps polling if given a ``trigger_interval`` such as
    ``"20 minutes"``. An interrupted micro-batch is replayed on restart, so ``write_batch`` may receive it again.
    ``missed`` returns rows that the stream cannot pick up; these are backfilled every ``SWEEP_INTERVAL_SECONDS``
    and when the query finishes.
    """
    write_lock = threading.Lock()

    def write_with_lock(batch_df: DataFrame, _: int | None = None) -> None:
        with write_lock:
            write_batch(batch_df)

    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(write_with_lock)
    query = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
    try:
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(SWEEP_INTERVAL_SECONDS)
            if missed and not (missed_df := missed()).isEmpty():
                write_with_lock(missed_df)
    finally:
        query.stop()
