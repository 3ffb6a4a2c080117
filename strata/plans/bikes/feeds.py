"""Definitions of the five bike-share feeds and helpers to extract rows from their files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.times import from_epoch
from strata.functions.typed import as_bigint, as_double, as_flag
from strata.operators.quality import drop_null_keys
from strata.operators.snapshots import get_latest_per_key
from strata.plans.snapshot_loads import filter_valid_snapshots
from strata.sources.envelopes import LISTING_ORDER, Feed, Field, Provider
from strata.sources.inputs import InputTable
from strata.sources.table import Table

BIKE_FILES = InputTable(
    "bike_feed_files",
    "file_path string, feed string, area string, landed_at timestamp, body string",
)

POLL_SECONDS = 1_200
# A longer gap between consecutive polls indicates a missed poll.
MAX_POLL_GAP = 1_800


@dataclass(frozen=True)
class BikeFeed(Feed):
    """A bike-share feed and the schema settings for its tables.

    Attributes:
        silver_times: Epoch columns that get a derived ``<column>_ts`` timestamp column in silver.
        gold_times: Epoch columns that also get the timestamp column in gold.
        gold_needs_key: Whether rows with a null key are routed to a quarantine table instead of gold.
    """

    silver_times: Sequence[str] = ()
    gold_times: Sequence[str] = ()
    gold_needs_key: bool = False

    @property
    def silver_columns(self) -> list[str]:
        """The data columns of the silver history table, excluding source file lineage columns."""
        return [
            *self.fields,
            "last_updated",
            *(f"{column}_ts" for column in self.silver_times),
        ]


def _cast_docked_vehicles(entries: str) -> Column:
    def cast_entry(entry: Column) -> Column:
        fields = as_bigint(entry["count"]).alias("count"), entry[
            "vehicle_type_id"
        ].alias("vehicle_type_id")
        return F.when(entry.isNotNull(), F.struct(*fields))

    return F.transform(entries, cast_entry)


def _cast_to_string(nested: str) -> Column:
    return F.expr(f"CAST({nested} AS string)")


STRING_FIELD = Field()
BIGINT_FIELD = Field(as_bigint)
DOUBLE_FIELD = Field(as_double)
BOOLEAN_FIELD = Field(as_flag)
BOOLEAN_AS_BIGINT_FIELD = Field(lambda column: as_flag(column).cast("bigint"))
DOCKED_VEHICLES_FIELD = Field(
    _cast_docked_vehicles, "array<struct<count: string, vehicle_type_id: string>>"
)

# Nested values are serialized as strings: "{android, ios}", "[{count, type}, ...]", "[{interval, rate, start}, ...]".
RENTAL_URIS_FIELD = Field(_cast_to_string, "struct<android: string, ios: string>")
DOCKED_VEHICLES_STRING_FIELD = Field(
    lambda entries: _cast_docked_vehicles(entries).cast("string"),
    DOCKED_VEHICLES_FIELD.shape,
)
PER_MIN_PRICING_FIELD = Field(
    _cast_to_string, "array<struct<interval: string, rate: string, start: string>>"
)

BIKE_STATUS = BikeFeed(
    name="bike_status",
    list_name="bikes",
    key="bike_id",
    fields={
        "bike_id": STRING_FIELD,
        "vehicle_type_id": STRING_FIELD,
        "lat": DOUBLE_FIELD,
        "lon": DOUBLE_FIELD,
        "current_range_meters": DOUBLE_FIELD,
        "rental_uris": RENTAL_URIS_FIELD,
        "is_reserved": BOOLEAN_FIELD,
        "is_disabled": BOOLEAN_FIELD,
    },
    silver_times=["last_updated"],
    gold_needs_key=True,
)

STATION_INFORMATION = BikeFeed(
    name="station_information",
    list_name="stations",
    key="station_id",
    fields={
        "station_id": STRING_FIELD,
        "name": STRING_FIELD,
        "short_name": STRING_FIELD,
        "lat": DOUBLE_FIELD,
        "lon": DOUBLE_FIELD,
        "rental_uris": RENTAL_URIS_FIELD,
    },
    bronze_fields={"capacity": BIGINT_FIELD},
    silver_times=["last_updated"],
    gold_needs_key=True,
)

STATION_STATUS = BikeFeed(
    name="station_status",
    list_name="stations",
    key="station_id",
    fields={
        "station_id": STRING_FIELD,
        "num_bikes_available": BIGINT_FIELD,
        "num_ebikes_available": BIGINT_FIELD,
        "num_bikes_disabled": BIGINT_FIELD,
        "num_docks_available": BIGINT_FIELD,
        "num_docks_disabled": BIGINT_FIELD,
        "num_scooters_available": BIGINT_FIELD,
        "num_scooters_unavailable": BIGINT_FIELD,
        "is_installed": BOOLEAN_AS_BIGINT_FIELD,
        "is_renting": BOOLEAN_AS_BIGINT_FIELD,
        "is_returning": BOOLEAN_AS_BIGINT_FIELD,
        "vehicle_types_available": DOCKED_VEHICLES_STRING_FIELD,
        "last_reported": BIGINT_FIELD,
    },
    silver_times=["last_updated", "last_reported"],
    gold_times=["last_updated", "last_reported"],
)

PRICING_PLANS = BikeFeed(
    name="system_pricing_plan",
    list_name="plans",
    key="plan_id",
    fields={
        "plan_id": STRING_FIELD,
        "name": STRING_FIELD,
        "currency": STRING_FIELD,
        "description": STRING_FIELD,
        "price": DOUBLE_FIELD,
        "is_taxable": BOOLEAN_FIELD,
        "per_min_pricing": PER_MIN_PRICING_FIELD,
    },
)

VEHICLE_TYPES = BikeFeed(
    name="vehicle_types",
    list_name="vehicle_types",
    key="vehicle_type_id",
    fields={
        "vehicle_type_id": STRING_FIELD,
        "form_factor": STRING_FIELD,
        "propulsion_type": STRING_FIELD,
    },
    bronze_fields={"max_range_meters": DOUBLE_FIELD},
)

BIKES = Provider(
    feed_column="feed",
    header={"last_updated": BIGINT_FIELD, "ttl": BIGINT_FIELD, "version": STRING_FIELD},
    feeds=[
        BIKE_STATUS,
        STATION_INFORMATION,
        STATION_STATUS,
        PRICING_PLANS,
        VEHICLE_TYPES,
    ],
)


def with_timestamps(df: DataFrame, epoch_columns: Sequence[str]) -> DataFrame:
    """Add a ``<column>_ts`` timestamp for each column of epoch seconds."""
    return df.withColumns(
        {f"{column}_ts": from_epoch(F.col(column)) for column in epoch_columns}
    )


def extract_keyed_elements(
    files_df: DataFrame, feed: BikeFeed, *field_names: str
) -> DataFrame:
    """Return feed elements that have a non-null key, with the given fields, ``last_updated`` and listing order."""
    fields = {name: feed.fields[name] for name in (feed.key, *field_names)}
    return drop_null_keys(
        BIKES.elements(BIKES.files_of(files_df, feed), feed, fields), feed.key
    )


def extract_observations(
    files_df: DataFrame, feed: BikeFeed, *field_names: str
) -> DataFrame:
    """Return the given fields deduplicated by key and snapshot, keeping the last element in listing order."""
    elements_df = extract_keyed_elements(files_df, feed, *field_names)
    return get_latest_per_key(
        elements_df, [feed.key, "last_updated"], LISTING_ORDER
    ).drop(*LISTING_ORDER)


def get_accepted_snapshots(
    files_df: DataFrame,
    feed: BikeFeed,
    *,
    keep: Sequence[str] | None = None,
    refusals: Table | None = None,
) -> DataFrame:
    """Return the elements of all feed snapshots that meet the minimum row count; see :func:`filter_valid_snapshots`."""
    elements_df = BIKES.elements(BIKES.files_of(files_df, feed), feed)
    return filter_valid_snapshots(
        elements_df, list(feed.fields), feed.name, keep=keep, refusals=refusals
    )


def compute_current_state(
    files_df: DataFrame, feed: BikeFeed, *field_names: str
) -> DataFrame:
    """Compute the given fields of the latest row per non-null key from the files, without writing the gold table."""
    order_by = ["last_updated", *LISTING_ORDER]
    df = drop_null_keys(
        get_accepted_snapshots(
            files_df, feed, keep=[feed.key, *field_names, *order_by]
        ),
        feed.key,
    )
    return get_latest_per_key(df, feed.key, order_by).drop(*LISTING_ORDER)
