"""Schemas and relationships of the retail chain's six operational tables.

A source row is ingested by every sync that detects a change to it, so ids are not unique in feeds
or bronze: each row is one *delivery* of one version. A delivery is keyed by id and `loaded_at`;
rows that share both are duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CREATED_COL = "created_timestamp"
UPDATED_COL = "updated_timestamp"
IS_ACTIVE_COL = "is_active"
LOADED_AT_COL = "loaded_at"
LISTED_AT_COL = "listed_at"
PROCESSED_AT_COL = "processed_at"

_ID_TYPE = LongType()
_TEXT_TYPE = StringType()
_TIMESTAMP_TYPE = TimestampNTZType()
_PRICE_TYPE = DecimalType(10, 2)
_AMOUNT_TYPE = DecimalType(12, 2)


@dataclass(frozen=True)
class Entity:
    """An operational table, defined by its name, primary key and attribute columns."""

    name: str
    key: str
    attributes: Mapping[str, DataType] = field(compare=False, repr=False)

    @property
    def singular(self) -> str:
        return self.key.removesuffix("_id")

    @property
    def feed_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def silver_name(self) -> str:
        return f"{self.name}_t"

    @property
    def dimension_name(self) -> str:
        return f"dim_{self.name}"

    @property
    def snapshot_name(self) -> str:
        return f"dim_{self.name}_snapshot"

    @property
    def history_name(self) -> str:
        return f"dim_{self.name}_history"

    @property
    def listing_name(self) -> str:
        return f"listed_{self.name}"

    @property
    def listing_schema(self) -> StructType:
        """Schema of an id listing, with one row per id present in the source at sync time."""
        return StructType(
            [
                StructField(self.key, _ID_TYPE),
                StructField(LISTED_AT_COL, _TIMESTAMP_TYPE),
            ]
        )

    @property
    def source_schema(self) -> StructType:
        """Schema of the table in the operational database."""
        column_types = {
            self.key: _ID_TYPE,
            **self.attributes,
            CREATED_COL: _TIMESTAMP_TYPE,
            UPDATED_COL: _TIMESTAMP_TYPE,
            IS_ACTIVE_COL: _TEXT_TYPE,
        }
        return StructType(
            [StructField(name, data_type) for name, data_type in column_types.items()]
        )

    @property
    def feed_schema(self) -> StructType:
        """Source schema plus the `loaded_at` ingestion timestamp."""
        return self.source_schema.add(LOADED_AT_COL, _TIMESTAMP_TYPE)

    @property
    def source_columns(self) -> list[str]:
        return self.source_schema.fieldNames()

    @property
    def feed_columns(self) -> list[str]:
        return self.feed_schema.fieldNames()


CUSTOMERS = Entity(
    "customers",
    "customer_id",
    {
        "first_name": _TEXT_TYPE,
        "last_name": _TEXT_TYPE,
        "email": _TEXT_TYPE,
        "phone": _TEXT_TYPE,
        "city": _TEXT_TYPE,
        "province": _TEXT_TYPE,
        "country": _TEXT_TYPE,
    },
)
STORES = Entity(
    "stores",
    "store_id",
    {
        "store_name": _TEXT_TYPE,
        "city": _TEXT_TYPE,
        "province": _TEXT_TYPE,
        "country": _TEXT_TYPE,
    },
)
PRODUCTS = Entity(
    "products",
    "product_id",
    {
        "product_name": _TEXT_TYPE,
        "category": _TEXT_TYPE,
        "brand": _TEXT_TYPE,
        "price": _PRICE_TYPE,
    },
)
EMPLOYEES = Entity(
    "employees",
    "employee_id",
    {
        "store_id": _ID_TYPE,
        "first_name": _TEXT_TYPE,
        "last_name": _TEXT_TYPE,
        "email": _TEXT_TYPE,
        "job_title": _TEXT_TYPE,
        "salary": _PRICE_TYPE,
    },
)
ORDERS = Entity(
    "orders",
    "order_id",
    {
        "customer_id": _ID_TYPE,
        "store_id": _ID_TYPE,
        "order_timestamp": _TIMESTAMP_TYPE,
        "payment_method": _TEXT_TYPE,
        "order_status": _TEXT_TYPE,
        "total_amount": _AMOUNT_TYPE,
    },
)
ORDER_ITEMS = Entity(
    "order_items",
    "order_item_id",
    {
        "order_id": _ID_TYPE,
        "product_id": _ID_TYPE,
        "quantity": IntegerType(),
        "unit_price": _PRICE_TYPE,
        "line_amount": _AMOUNT_TYPE,
    },
)

DIMENSIONS = (CUSTOMERS, STORES, PRODUCTS, EMPLOYEES)
ENTITIES = (*DIMENSIONS, ORDERS, ORDER_ITEMS)

# Maximum length, in characters, of each text column in the operational database.
MAX_TEXT_LENGTHS = {
    "first_name": 100,
    "last_name": 100,
    "email": 255,
    "phone": 50,
    "city": 100,
    "province": 100,
    "country": 100,
    "store_name": 255,
    "product_name": 255,
    "category": 100,
    "brand": 100,
    "job_title": 100,
    "payment_method": 50,
    "order_status": 50,
}

# (child, parent) pairs. The child's foreign key has the same name as the parent's primary key.
RELATIONSHIPS = (
    (ORDERS, CUSTOMERS),
    (ORDERS, STORES),
    (EMPLOYEES, STORES),
    (ORDER_ITEMS, ORDERS),
    (ORDER_ITEMS, PRODUCTS),
)
