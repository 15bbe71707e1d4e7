"""Skew-tolerant window functions over the ordered rows of each key.

A Spark window sorts all rows of a key in one task. Non-skewed keys use a regular window, while
hot keys are range-partitioned into consecutive slices. Each slice is windowed independently, and
values are carried across slice boundaries using one summary row per slice.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelflake.functions.rows import zero_if_null
from shelflake.operators.hot_keys import null_safe_isin
from shelflake.session import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class Sequences:
    """Rows in ascending `order` within each `key`. Add columns with `with_...`, then call `rows`.

    `order` should be unique within a key, because tied rows cannot be split across slices.
    """

    key: str
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, key: str, order: Sequence[str], hot: Collection[object]
    ) -> Sequences:
        """Create sequences from `df`, splitting the rows of the `hot` keys into slices."""
        if not hot:
            return cls(key, order, df)
        is_hot = null_safe_isin(key, hot)
        repartitioned_df = df.where(is_hot).repartitionByRange(key, *order)
        # Range boundaries are nondeterministic, so materialize to keep the slice IDs stable.
        sliced_df = materialize(
            repartitioned_df.withColumn(_SLICE, F.spark_partition_id()), "slices"
        )
        return cls(key, order, df.where(~is_hot), sliced_df)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE))

    def where(self, condition: Column) -> Sequences:
        """Filter the sequences to rows that satisfy the condition."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return dataclasses.replace(
            self, ordinary=self.ordinary.where(condition), sliced=sliced_df
        )

    def with_previous(self, name: str, value: Column) -> Sequences:
        """Add the last non-null value from the preceding rows."""
        return self._with(
            name,
            value,
            windowed=lambda v, window: F.last(v, ignorenulls=True).over(
                _earlier(window)
            ),
            summary=lambda v: F.max_by(v, F.when(v.isNotNull(), F.struct(*self.order))),
            combine=F.coalesce,
        )

    def with_next(self, name: str, value: Column) -> Sequences:
        """Add the next row's value, or null for the last row. `value` must be non-null."""
        return self._with(
            name,
            value,
            windowed=lambda v, window: F.lead(v).over(window),
            summary=lambda v: F.min_by(v, F.struct(*self.order)),
            combine=F.coalesce,
        )

    def with_max_before(self, name: str, value: Column) -> Sequences:
        """Add the running maximum over the preceding rows."""
        return self._with(
            name,
            value,
            windowed=lambda v, window: F.max(v).over(_earlier(window)),
            summary=F.max,
            combine=F.greatest,
        )

    def with_sum_before(self, name: str, value: Column) -> Sequences:
        """Add the running sum over the preceding rows (0 for the first row)."""
        return self._with(
            name,
            value,
            windowed=lambda v, window: zero_if_null(F.sum(v).over(_earlier(window))),
            summary=F.sum,
            combine=lambda slice_sum, offset: slice_sum + offset,
        )

    def _with(
        self,
        name: str,
        value: Column,
        windowed: Callable[[Column, WindowSpec], Column],
        summary: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Sequences:
        """Apply `windowed` within each slice and across the slice summaries, then combine the results."""
        key_window = Window.partitionBy(self.key)
        non_skewed_df = self.ordinary.withColumn(
            name, windowed(value, key_window.orderBy(*self.order))
        )
        if self.sliced is None:
            return dataclasses.replace(self, ordinary=non_skewed_df)

        summary_df = self.sliced.groupBy(self.key, _SLICE).agg(
            summary(value).alias("_summary")
        )
        carry_df = summary_df.select(
            F.col(self.key).alias("_to_key"),
            F.col(_SLICE).alias("_to_slice"),
            windowed(F.col("_summary"), key_window.orderBy(_SLICE)).alias("_carried"),
        )
        same_key = F.col(self.key).eqNullSafe(F.col("_to_key"))
        slice_result = windowed(
            value, Window.partitionBy(self.key, _SLICE).orderBy(*self.order)
        )
        # Safe to broadcast: at most one row per shuffle partition plus one per hot key.
        sliced_df = (
            self.sliced.join(
                F.broadcast(carry_df), same_key & (F.col(_SLICE) == F.col("_to_slice"))
            )
            .withColumn(name, combine(slice_result, F.col("_carried")))
            .drop(*carry_df.columns)
        )
        return dataclasses.replace(self, ordinary=non_skewed_df, sliced=sliced_df)


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
