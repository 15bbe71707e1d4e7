"""A minimal synthetic retail dataset that passes every check, used as a baseline for injecting bad rows."""

from __future__ import annotations

from decimal import Decimal

from shelflake.entities import (
    CUSTOMERS,
    EMPLOYEES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    Entity,
)
from tests.support.rows import Record, make_delivery


def shop(load_day: float) -> dict[Entity, list[Record]]:
    """Build feeds with two stores, three employees, three orders and four order items.

    These join to seven wide-table rows. Every record is updated and loaded on `load_day`.
    """
    return {
        CUSTOMERS: [
            make_delivery(CUSTOMERS, key, load_day, city="Perth") for key in (1, 2)
        ],
        STORES: [
            make_delivery(STORES, key, load_day, store_name="Main") for key in (1, 2)
        ],
        PRODUCTS: [
            make_delivery(PRODUCTS, key, load_day, price=Decimal(key)) for key in (1, 2)
        ],
        EMPLOYEES: [
            make_delivery(EMPLOYEES, key, load_day, store_id=store)
            for key, store in [(1, 1), (2, 1), (3, 2)]
        ],
        ORDERS: [
            make_delivery(ORDERS, key, load_day, customer_id=customer, store_id=store)
            for key, customer, store in [(1, 1, 1), (2, 1, 1), (3, 2, 2)]
        ],
        ORDER_ITEMS: [
            make_delivery(
                ORDER_ITEMS, key, load_day, order_id=order, product_id=product
            )
            for key, order, product in [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 3, 2)]
        ],
    }


def merge_feeds(*feeds: dict[Entity, list[Record]]) -> dict[Entity, list[Record]]:
    """Concatenate the records from several sets of feeds for each entity in the first set."""
    return {
        entity: [row for feed_set in feeds for row in feed_set.get(entity, [])]
        for entity in feeds[0]
    }
