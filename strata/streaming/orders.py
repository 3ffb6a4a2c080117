"""Streaming job over order updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.shop.delivery import (
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    classify_delay,
    delay_days,
    is_delivered,
)
from strata.plans.shop.tables import LOAD_DATE_COLUMN, ORDERS
from strata.runtime import cached
from strata.sources.warehouse import Warehouse
from strata.streaming.runner import consume_stream


class DeliveryBands:
    """Maintains the number of delivered orders per delay band.

    Counts are computed from the latest version of each order, so an update that moves an order to another
    band also removes it from the old one, and stale versions that arrive late are ignored.
    Counts are partitioned by the orders' key bucket, so a micro-batch recomputes only the affected buckets.
    """

    def __init__(self, warehouse: Warehouse):
        self._checkpoint = warehouse.checkpoint_path("delivery_bands")
        self._orders = warehouse.table("silver", "order_delays")
        self._counts = warehouse.table("gold", "delivery_bands")

    def run(self, raw_orders: DataFrame, trigger_interval: str | None = None) -> None:
        """Consume a stream of raw order rows, resuming from the checkpoint in the warehouse."""
        typed_orders = ORDERS.typed(
            raw_orders,
            "order_id",
            LOAD_DATE_COLUMN,
            "order_status",
            DELIVERED_AT_COL,
            ESTIMATED_DELIVERY_COL,
        )
        delays = typed_orders.select(
            "order_id",
            LOAD_DATE_COLUMN,
            F.when(is_delivered(), delay_days()).alias("delay"),
        )
        consume_stream(delays, self._checkpoint, self._store, trigger_interval)

    def result(self) -> DataFrame:
        """Return the order count for each non-empty band."""
        return (
            self._counts.read()
            .filter("sigla IS NOT NULL")
            .groupBy("sigla")
            .agg(F.sum("ordens").alias("ordens"))
        )

    def _store(self, delays: DataFrame) -> None:
        with cached(delays):
            self._orders.upsert(delays, "order_id", version=[LOAD_DATE_COLUMN])
            affected_orders = self._orders.read_partitions(
                self._orders.buckets_of(delays)
            )
        # Count null bands too, so a bucket is still overwritten when none of its orders has a band any more.
        grouped = affected_orders.groupBy(
            self._orders.layout().bucket().alias("bucket"),
            classify_delay("delay").alias("sigla"),
        )
        self._counts.replace_partitions(
            grouped.agg(F.count("*").alias("ordens")), "bucket"
        )
