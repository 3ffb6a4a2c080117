"""Structured Streaming jobs that incrementally update warehouse tables.

Files can arrive days late and must still be processed, so no watermark can be used to evict state.
To avoid an unbounded state store, these jobs keep their state in partitioned warehouse tables, and each
micro-batch reads only the partitions it affects. All writes are idempotent, which together with
checkpointing gives exactly-once semantics.
"""
