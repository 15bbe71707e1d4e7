"""Small feeds covering the edge cases the sources allow. All names and contact details are synthetic.

Any column except the id and `loaded_at` may be null. The feeds include orphaned foreign keys, tied and
late-arriving versions, and timestamps exactly on job boundaries. Every foreign key column is skewed,
with one value in about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from shelflake.entities import (
    IS_ACTIVE_COL,
    CREATED_COL,
    CUSTOMERS,
    DIMENSIONS,
    EMPLOYEES,
    LISTED_AT_COL,
    LOADED_AT_COL,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    UPDATED_COL,
    Entity,
)
from tests.support.rows import CSV_LINES, Record, day

_ID_COUNTS = {
    CUSTOMERS: 25,
    STORES: 6,
    PRODUCTS: 8,
    EMPLOYEES: 14,
    ORDERS: 70,
    ORDER_ITEMS: 320,
}
_EXTREME_IDS = [0, -7, 5 * 2**20, 2**40, 2**63 - 1]
_UNKNOWN_ID = 9999

_BOUNDARY_TIMESTAMPS = [
    datetime(2026, 1, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 7, 1),
    datetime(2026, 10, 1),
    datetime(2026, 11, 1, 1, 30),
    datetime(2026, 12, 1),
    datetime(2026, 12, 24),
    datetime(2026, 12, 25),
    datetime(2027, 1, 1),
]
_PRE_1900_TIMESTAMP = datetime(1899, 5, 1)

_TEXTS = ["Ada", "ada", " Ada ", "", " ", "Zoë", "Zoë", 'say "hi", twice', "店"]
_AMOUNTS = [
    Decimal(text) for text in ("0.00", "-3.50", "1.10", "2.20", "19.99", "99999999.99")
]
_CHOICES = {
    IS_ACTIVE_COL: ["Y"] * 8 + ["N", "y"],
    "email": [f"{name}@example.com" for name in "abcdefghijklmnopqrstuvwxyz"]
    + [" A@Example.com ", "É@example.com", "é@example.com", "n/a", "n/a"],
    "phone": [f"555-01{number:02d}" for number in range(60)]
    + ["(555) 0101", "555 01", "none"],
    "order_status": [
        "Pending",
        " pending ",
        "Shipped",
        "Completed",
        "Cancelled",
        "Returned",
        "",
    ],
    "payment_method": ["Card", "card", "Cash"],
    "category": ["Toys", "toys", "Food"],
    "quantity": [1, 1, 2, 2, 0, -1, 2**31 - 1],
    **dict.fromkeys(
        ("price", "salary", "unit_price", "line_amount", "total_amount"), _AMOUNTS
    ),
}

# Deliberately malformed or unusual CSV values, each substituted for a valid field.
_EDGE_CASE_FIELDS = [
    *(
        "",
        '""',
        '"a,b"',
        '"a""b"',
        '""""',
        '"open',
        'in"side',
        '"a"b',
        " ",
        "a,b",
        "x" * 5000,
    ),
    *(
        "007",
        "-1",
        "+1",
        "1e3",
        " 1",
        "1" * 19,
        "٣",
        '"12"',
        "1.",
        ".5",
        "1.234",
        "-0.10",
    ),
    *(
        "2026-02-30 00:00:00",
        "2026-01-01",
        "2026-01-01 24:00:00",
        "2026-03-08 02:30:00",
        "a\nb",
    ),
    *(
        "2026-01-01 10:00:60",
        "2026-01-01T10:00:00",
        "0000-01-01 00:00:00",
        "123456789.00",
        "5\n",
    ),
]
_VALID_LINES = {
    STORES: "1,Main,Perth,WA,AU,2026-01-01 10:00:00,2026-02-01 10:00:00,Y",
    EMPLOYEES: "1,2,Ada,Lee,a@example.com,Clerk,10.50,2026-01-01 10:00:00,2026-02-01 10:00:00,Y",
}


def generate_edge_case_rows(seed: int) -> dict[Entity | str, list[Record]]:
    """Generate rows for all six feeds, the id listings and the CSV lines."""
    rng = random.Random(seed)
    feeds = {entity: _generate_deliveries(entity, rng) for entity in _ID_COUNTS}
    listings = {
        entity.listing_name: _generate_id_listings(entity, rng) for entity in DIMENSIONS
    }
    return {**feeds, **listings, CSV_LINES: _generate_csv_lines()}


def _generate_id_listings(entity: Entity, rng: random.Random) -> list[Record]:
    """Generate listings in which ids randomly disappear and reappear.

    Listings can include duplicates and an id that has no row in the feed.
    """
    keys = [*_ids(entity), _UNKNOWN_ID]
    timestamps = rng.sample(_BOUNDARY_TIMESTAMPS, 6)
    return [
        {entity.key: key, LISTED_AT_COL: ts}
        for ts in timestamps
        for key in rng.choices(keys, k=len(keys))
    ]


def _ids(entity: Entity) -> list[int]:
    return [*range(1, _ID_COUNTS[entity] + 1), *_EXTREME_IDS]


def _generate_deliveries(entity: Entity, rng: random.Random) -> list[Record]:
    rows_by_delivery = {}
    for key in _ids(entity):
        row: Record = {}
        for _ in range(len(_ids(entity)) if key == 1 else rng.randint(1, 4)):
            row = _generate_next_delivery(entity, key, row, rng)
            rows_by_delivery[key, row[LOADED_AT_COL]] = row
    rows = list(rows_by_delivery.values())
    rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_next_delivery(
    entity: Entity, key: int, previous: Record, rng: random.Random
) -> Record:
    loaded_at = _random_timestamp(rng)
    if previous and rng.random() < 0.1:
        return {**previous, LOADED_AT_COL: loaded_at}
    delay = timedelta(days=rng.choice([0, 0, 0.25, 1, 1, 13, 14, 60, -2]))
    updated_at = rng.choice(
        [loaded_at - delay] * 12
        + [previous.get(UPDATED_COL), None, _PRE_1900_TIMESTAMP]
    )
    new_values = {
        name: _random_value(name, rng)
        for name in (*entity.attributes, CREATED_COL, IS_ACTIVE_COL)
    }
    unchanged_values = {
        name: value for name, value in previous.items() if rng.random() < 0.6
    }
    return {
        **new_values,
        **unchanged_values,
        entity.key: key,
        UPDATED_COL: updated_at,
        LOADED_AT_COL: loaded_at,
    }


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.25:
        return rng.choice(_BOUNDARY_TIMESTAMPS) + timedelta(
            microseconds=rng.choice([0, 0, -1, 1])
        )
    return day(rng.randrange(365 * 2) / 2)


def _random_value(column: str, rng: random.Random) -> object:
    if rng.random() < 0.08:
        return None
    for parent in _ID_COUNTS:
        if column == parent.key:
            return (
                1 if rng.random() < 1 / 3 else rng.choice([*_ids(parent), _UNKNOWN_ID])
            )
    if column.endswith("_timestamp"):
        return _random_timestamp(rng)
    return rng.choice(_CHOICES.get(column, _TEXTS))


def _generate_csv_lines() -> list[Record]:
    lines = []
    for entity, valid_line in _VALID_LINES.items():
        fields = valid_line.split(",")
        texts = [
            ",".join(entity.source_columns),
            valid_line,
            valid_line,
            None,
            "",
            " ",
            ",".join(fields[1:]),
        ]
        for i in range(len(fields)):
            texts += [
                ",".join([*fields[:i], edge_case, *fields[i + 1 :]])
                for edge_case in _EDGE_CASE_FIELDS
            ]
        lines += [(entity.name, text) for text in texts]
    return [
        {
            "line_id": line_id,
            "source_table": name,
            "file_name": f"{name}.csv",
            "line_text": text,
        }
        for line_id, (name, text) in enumerate(lines)
    ]
