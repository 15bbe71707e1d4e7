"""Row identifiers, predicates and aggregations shared by all reports."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflake.entities import IS_ACTIVE_COL, Entity

MONEY_TYPE = "decimal(22,2)"


def row_identifier_columns(entity: Entity) -> list[Column]:
    """Return the `table_name` and `entity_id` columns that identify a row in a multi-feed report."""
    return [
        F.lit(entity.feed_name).alias("table_name"),
        F.col(entity.key).alias("entity_id"),
    ]


def is_active() -> Column:
    """Return whether the active flag is exactly 'Y'; 'y' and null do not count as active."""
    return F.col(IS_ACTIVE_COL) == "Y"


def all_not_null(*columns: str) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(
        operator.and_, (F.col(name).isNotNull() for name in columns), F.lit(True)
    )


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum integers, ignoring nulls. Return 0 if there are no non-null values."""
    return zero_if_null(F.sum(column))


def sum_money(column: Column | str) -> Column:
    """Sum monetary amounts exactly, ignoring nulls. Return 0 if there are no non-null values."""
    return sum_or_zero(column).cast(MONEY_TYPE)
