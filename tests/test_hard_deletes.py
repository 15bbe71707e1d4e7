"""Tests that snapshots close the current version of an ID hard-deleted from the source."""

from __future__ import annotations

import pytest

from shelflake.entities import STORES
from shelflake.operators.history import OPEN_END
from shelflake.plans.silver import update_silver
from shelflake.plans.snapshots import take_snapshot
from tests.support.rows import (
    to_multiset,
    day,
    make_delivery,
    make_feed,
    make_dataframe,
    values,
)


def test_snapshot_handles_deletes_reinserts_updates_and_ids_newer_than_listing(lake):
    def run_snapshot(day_offset, deliveries, source_ids):
        update_silver(
            lake, STORES, make_feed(lake.spark, STORES, *deliveries), day(day_offset)
        )
        listing_df = source_ids and make_dataframe(
            lake.spark,
            STORES.listing_schema,
            [(key, day(day_offset - 2)) for key in source_ids],
        )
        snapshot = take_snapshot(lake, STORES, day(day_offset), listing_df)
        return values(
            snapshot.read(),
            "store_id",
            "valid_from",
            "valid_to",
            *(["closed_by"] if source_ids else []),
        )

    run_snapshot(10, [make_delivery(STORES, key, 1) for key in (1, 2, 3)], None)
    run_snapshot(
        20,
        [
            make_delivery(STORES, key, updated)
            for key, updated in ((1, 11), (3, 11), (4, 11), (5, 19))
        ],
        [1, 1],
    )
    versions = run_snapshot(30, [], [1, 2, 4])
    assert versions == to_multiset(
        (1, day(1), day(11), "change"),
        (1, day(11), OPEN_END, None),
        (2, day(1), day(20), "delete"),
        (2, day(30), OPEN_END, None),
        (3, day(1), day(20), "delete"),
        (4, day(11), OPEN_END, None),
        (5, day(19), day(30), "delete"),
    )
    assert run_snapshot(30, [], [1, 2, 4]) == versions
    with pytest.raises(ValueError, match="needs the source's list of ids"):
        run_snapshot(40, [], None)
