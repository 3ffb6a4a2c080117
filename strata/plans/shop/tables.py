"""Schemas for the shop's nine source tables.

A *load* is the set of rows in a table that share a ``dat_ref_carga`` value: a full snapshot as of that date.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from strata.functions.typed import as_double, as_int, as_money, as_timestamp
from strata.names import require_known
from strata.operators.columns import compute_once
from strata.operators.snapshots import get_latest_batch
from strata.sources.inputs import InputTable

LOAD_DATE_COLUMN = "dat_ref_carga"


@dataclass(frozen=True)
class ShopTable:
    """Schema and readers for one shop source table.

    Attributes:
        name: The name of the extract and of its bronze and silver tables.
        columns: Maps each column name to its cast function, or None for string columns.
        identity: Deduplication key, shared only by exact duplicates within a load. Defaults to all columns.
    """

    name: str
    columns: Mapping[str, Callable[[str], Column] | None]
    identity: Sequence[str] = ()

    @property
    def typed_columns(self) -> dict[str, Callable[[str], Column]]:
        """The non-string columns, mapped to their cast functions."""
        return {name: cast_fn for name, cast_fn in self.columns.items() if cast_fn}

    @property
    def input(self) -> InputTable:
        """The raw input table containing all loads, with an all-string schema."""
        return InputTable(
            self.name,
            ", ".join(f"{name} string" for name in [*self.columns, LOAD_DATE_COLUMN]),
        )

    def typed(self, raw_df: DataFrame, *column_names: str) -> DataFrame:
        """Select and cast the given columns (default: all schema columns). Unparseable values become null."""
        column_names = column_names or tuple(self.columns)
        cast_exprs = {
            name: cast_fn(name)
            for name, cast_fn in self.typed_columns.items()
            if name in column_names
        }
        return compute_once(raw_df, cast_exprs).select(*column_names)

    def all_loads(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw rows from all loads."""
        return self.input.read(spark, data_dir)

    def newest_load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw rows from the latest load, keeping duplicates and dropping the load date column."""
        return get_latest_batch(self.all_loads(spark, data_dir), LOAD_DATE_COLUMN).drop(
            LOAD_DATE_COLUMN
        )

    def rows(self, spark: SparkSession, data_dir: str, *column_names: str) -> DataFrame:
        """Read and cast the given columns from the latest load, keeping duplicates."""
        return self.typed(self.newest_load(spark, data_dir), *column_names)

    def distinct_rows(
        self, spark: SparkSession, data_dir: str, *column_names: str
    ) -> DataFrame:
        """Read and cast the given columns from the latest load, deduplicating the raw rows first."""
        required_columns = dict.fromkeys(
            [*(self.identity or self.columns), *(column_names or self.columns)]
        )
        return self.typed(
            self.newest_load(spark, data_dir).select(*required_columns).distinct(),
            *column_names,
        )


ORDERS = ShopTable(
    "shop_orders",
    {
        "order_id": None,
        "customer_id": None,
        "order_status": None,
        "order_purchase_timestamp": as_timestamp,
        "order_approved_at": as_timestamp,
        "order_delivered_carrier_date": as_timestamp,
        "order_delivered_customer_date": as_timestamp,
        "order_estimated_delivery_date": as_timestamp,
    },
    identity=["order_id"],
)

ITEMS = ShopTable(
    "shop_order_items",
    {
        "order_id": None,
        "order_item_id": as_int,
        "product_id": None,
        "seller_id": None,
        "shipping_limit_date": as_timestamp,
        "price": as_money,
        "freight_value": as_money,
    },
    identity=["order_id", "order_item_id"],
)

PAYMENTS = ShopTable(
    "shop_payments",
    {
        "order_id": None,
        "payment_sequential": as_int,
        "payment_type": None,
        "payment_installments": as_int,
        "payment_value": as_money,
    },
)

REVIEWS = ShopTable(
    "shop_reviews",
    {
        "review_id": None,
        "order_id": None,
        "review_score": as_int,
        "review_comment_title": None,
        "review_comment_message": None,
        "review_creation_date": as_timestamp,
        "review_answer_timestamp": as_timestamp,
    },
)

CUSTOMERS = ShopTable(
    "shop_customers",
    dict.fromkeys(
        [
            "customer_id",
            "customer_unique_id",
            "customer_zip_code_prefix",
            "customer_city",
            "customer_state",
        ]
    ),
    identity=["customer_id"],
)

SELLERS = ShopTable(
    "shop_sellers",
    dict.fromkeys(
        ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]
    ),
    identity=["seller_id"],
)

# The "lenght" misspelling matches the column names in the source extract.
PRODUCTS = ShopTable(
    "shop_products",
    {
        "product_id": None,
        "product_category_name": None,
        "product_name_lenght": as_int,
        "product_description_lenght": as_int,
        "product_weight_g": as_int,
        "product_length_cm": as_int,
        "product_height_cm": as_int,
        "product_width_cm": as_int,
    },
    identity=["product_id"],
)

GEOLOCATION = ShopTable(
    "shop_geolocation",
    {
        "geolocation_zip_code_prefix": None,
        "geolocation_lat": as_double,
        "geolocation_lng": as_double,
        "geolocation_city": None,
        "geolocation_state": None,
    },
)

CATEGORY_NAMES = ShopTable(
    "shop_category_names",
    dict.fromkeys(["product_category_name", "product_category_name_english"]),
    identity=["product_category_name"],
)

TABLES = {
    table.name: table
    for table in (
        ORDERS,
        ITEMS,
        PAYMENTS,
        REVIEWS,
        CUSTOMERS,
        SELLERS,
        PRODUCTS,
        GEOLOCATION,
        CATEGORY_NAMES,
    )
}


def get_shop_table(name: str) -> ShopTable:
    """Look up a shop table by name, raising an error if the name is unknown."""
    return TABLES[require_known("shop table", name, TABLES)]
