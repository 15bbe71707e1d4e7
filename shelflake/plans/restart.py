"""Recovery simulation: fail a run between write and commit, restart it, and report row counts."""

from __future__ import annotations

import dataclasses
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.entities import CUSTOMERS, PROCESSED_AT_COL, UPDATED_COL
from shelflake.operators.frames import union_all
from shelflake.plans.catalog import Build, select_models
from shelflake.runs import YEAR_RUNS
from shelflake.sources.lake import SILVER, SNAPSHOTS, Lake
from shelflake.sources.tables import Table


class SimulatedFailure(Exception):
    """Raised to deliberately abort a run when testing recovery."""


def with_failure_at(lake: Lake, table_name: str) -> Lake:
    """Return a copy of `lake` that fails after writing the given table's rows, before committing."""

    def inject_failure(table: Table) -> None:
        if table.name == table_name:
            raise SimulatedFailure(table_name)

    return dataclasses.replace(lake, before_commit=inject_failure)


def lake_run_restart(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return silver and snapshot row counts per table and run, after a restart and a rerun.

    The year's second run fails and is restarted, and the third runs twice. The counts match those
    of three uninterrupted runs.
    """
    lake = Lake.scratch(spark)
    models = select_models([SILVER, SNAPSHOTS])
    first_run, second_run, third_run = YEAR_RUNS
    Build.from_feeds(lake, feed_dir, first_run).run(models)
    with suppress(SimulatedFailure):
        Build.from_feeds(
            with_failure_at(lake, CUSTOMERS.silver_name), feed_dir, second_run
        ).run(models)
    for run in (second_run, third_run, third_run):
        Build.from_feeds(lake, feed_dir, run).run(models)

    combined_df = union_all(
        lake.table(model.layer, model.name)
        .read()
        .select(F.lit(model.name).alias("table_name"), PROCESSED_AT_COL, UPDATED_COL)
        for model in models
    )
    return combined_df.groupBy("table_name", PROCESSED_AT_COL).agg(
        F.count("*").alias("row_count"), F.max(UPDATED_COL).alias("max_updated")
    )
