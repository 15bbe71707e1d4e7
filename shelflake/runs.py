"""Run timestamps and the cutoffs that determine which deliveries are visible to a job.

Jobs never read the system clock. They receive a `Run`, so runs are reproducible and past runs can
be replayed from a feed that retains its delivery timestamps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflake.entities import LOADED_AT_COL
from shelflake.functions.times import moment

# Default cursor for a table in which no row has an update timestamp yet.
INITIAL_CURSOR = datetime(1900, 1, 1)


@dataclass(frozen=True)
class Run:
    """A job run that timestamps its rows with `at`. Without `delivered_before`, all deliveries are visible."""

    at: datetime
    delivered_before: datetime | None = None

    @classmethod
    def past(cls, at: datetime) -> Run:
        """Create a replay of a past run, limited to rows delivered before `at`."""
        return cls(at, delivered_before=at)

    def sees(self, delivered_at_col: str = LOADED_AT_COL) -> Column:
        """Return a filter condition for the rows visible to this run."""
        if self.delivered_before is None:
            return F.lit(True)
        return F.col(delivered_at_col) < moment(self.delivered_before)


# Run schedule for the built-in queries: business year 2026, loaded in three runs.
YEAR_END = Run(datetime(2027, 1, 1))
YEAR_RUNS = (Run.past(datetime(2026, 7, 1)), Run.past(datetime(2026, 12, 1)), YEAR_END)
DAYS_AFTER_YEAR_END = Run(datetime(2027, 1, 5))


def first_seen_conditions(runs: Sequence[Run]) -> Iterator[Column]:
    """Yield one filter condition per run, matching the rows that first become visible in that run."""
    previously_seen = F.lit(False)
    for run in runs:
        yield run.sees() & ~previously_seen
        previously_seen = run.sees()
