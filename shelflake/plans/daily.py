"""Daily pipeline that builds each layer in order, with quality gates to protect downstream layers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.entities import ENTITIES, LOADED_AT_COL, UPDATED_COL, Entity
from shelflake.functions.times import moment
from shelflake.operators.checks import Severity
from shelflake.operators.frames import from_records, union_all
from shelflake.plans.bronze import Source, sync_all
from shelflake.plans.catalog import MODELS, Build, get_table_inventory, select_models
from shelflake.plans.freshness import find_stale_sources
from shelflake.plans.gates import EXAMPLE_GATE_CONFIG, DEFAULT_GATES, QualityGates
from shelflake.plans.quality import (
    CHECK_LOG,
    SILVER_CHECKS,
    CheckOutcome,
    evaluate_checks,
    describe_failures,
    log_outcomes,
    skipped_outcomes,
)
from shelflake.plans.silver import BY_UPDATE_TIME, SilverPolicy
from shelflake.runs import DAYS_AFTER_YEAR_END, YEAR_END, YEAR_RUNS, Run
from shelflake.session import materialize
from shelflake.sources.feeds import FeedSource
from shelflake.sources.lake import AUDIT, BRONZE, GOLD, SILVER, SNAPSHOTS, WIDE, Lake
from shelflake.sources.views import publish_views

logger = logging.getLogger(__name__)

RUN_LOG = "run_log"
_RUN_LOG_SCHEMA = (
    "run_at timestamp_ntz, stage_no int, stage string, status string, detail string"
)

# The stage that writes each layer.
_STAGE_BY_LAYER = {
    BRONZE: "ingest",
    SILVER: "silver",
    WIDE: "wide",
    GOLD: "gold",
    SNAPSHOTS: "snapshots",
}

_FRESHNESS_STAGE = "freshness"

# A stage returns an optional warning message and raises on failure.
Stage = Callable[[], str | None]


class QualityGateError(Exception):
    """Raised when a stale source or failed check stops the run before downstream layers are built."""


@dataclass(frozen=True)
class DailyRun:
    """A single run of the daily pipeline, safe to retry after any failure.

    `gates` defines the checks and freshness thresholds that can stop the run. With `publish`, each
    layer's tables are registered in the Spark catalog as soon as they are written. `listings` provides
    the IDs present in each source, so snapshots can also record hard deletes.
    """

    lake: Lake
    source: Source
    run: Run
    policy: SilverPolicy = BY_UPDATE_TIME
    full_refresh: bool = False
    gates: QualityGates = DEFAULT_GATES
    publish: bool = False
    listings: Callable[[Entity], DataFrame] | None = None

    def execute(self) -> None:
        """Run the stages in order, and log each as 'ok', 'warned', 'failed' or 'skipped'.

        All checks are logged too, including skipped ones. Exceptions are re-raised after logging.
        Skipped stages leave their tables unchanged.
        """
        outcomes = {
            layer: skipped_outcomes(layer, checks)
            for layer, checks in self.gates.checks.items()
        }
        stages = self._stages(outcomes)
        log_entries = [
            {
                "run_at": self.run.at,
                "stage_no": stage_no,
                "stage": name,
                "status": "skipped",
            }
            for stage_no, name in enumerate(stages, start=1)
        ]
        try:
            for entry, stage in zip(log_entries, stages.values(), strict=True):
                warning = stage()
                entry.update(status="warned" if warning else "ok", detail=warning)
                level = logging.WARNING if warning else logging.INFO
                logger.log(
                    level, "%s %s: %s", self.run.at, entry["stage"], warning or "ok"
                )
        except Exception as exc:
            entry.update(status="failed", detail=str(exc))
            raise
        finally:
            log_df = from_records(self.lake.spark, log_entries, _RUN_LOG_SCHEMA)
            self.lake.table(AUDIT, RUN_LOG).append(log_df)
            log_outcomes(self.lake, self.run.at, chain.from_iterable(outcomes.values()))
            self._publish(AUDIT)

    def _stages(self, outcomes: dict[str, list[CheckOutcome]]) -> Mapping[str, Stage]:
        """Return the stages by name. Stages that run checks record their results in `outcomes`."""

        def check_sources() -> str | None:
            stale = find_stale_sources(self.lake, self.gates.freshness, self.run.at)
            outcomes[_FRESHNESS_STAGE] = [
                _freshness_outcome(e, e in stale) for e in self.gates.freshness
            ]
            if stale:
                raise QualityGateError(
                    f"stale sources: {', '.join(entity.feed_name for entity in stale)}"
                )
            return check_layer(BRONZE)

        def check_layer(layer: str) -> str | None:
            outcomes[layer] = evaluate_checks(
                self.lake, layer, self.gates.checks.get(layer, ())
            )
            if errors := describe_failures(outcomes[layer], Severity.ERROR):
                raise QualityGateError(errors)
            return describe_failures(outcomes[layer], Severity.WARN) or None

        def build_and_check(layer: str) -> str | None:
            self._build(layer)
            return check_layer(layer)

        return {
            "ingest": self._ingest,
            _FRESHNESS_STAGE: check_sources,
            "silver": lambda: self._build(SILVER),
            "silver_checks": lambda: check_layer(SILVER),
            "wide": lambda: self._build(WIDE),
            "wide_checks": lambda: check_layer(WIDE),
            "gold": lambda: build_and_check(GOLD),
            "snapshots": lambda: build_and_check(SNAPSHOTS),
        }

    def _ingest(self) -> None:
        sync_all(self.lake, self.source, self.run)
        self._publish(BRONZE)

    def _build(self, layer: str) -> None:
        build = Build(
            self.lake,
            self.run.at,
            self.policy,
            self.full_refresh,
            listings=self.listings,
        )
        build.run(select_models([layer]))
        self._publish(layer)

    def _publish(self, layer: str) -> None:
        if self.publish:
            publish_views(self.lake, [layer])


def _freshness_outcome(entity: Entity, is_stale: bool) -> CheckOutcome:
    return {
        "stage": _FRESHNESS_STAGE,
        "table_name": entity.name,
        "column_name": LOADED_AT_COL,
        "check_name": entity.feed_name,
        "severity": Severity.ERROR.value,
        "violations": int(is_stale),
        "status": "fail" if is_stale else "pass",
    }


def daily_lake_run(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run the daily pipeline on an empty lake and return each table's build status and row count."""
    lake = Lake.scratch(spark)
    _execute_or_warn(DailyRun(lake, FeedSource(spark, feed_dir), YEAR_END))
    table_ids = [(BRONZE, e.name) for e in ENTITIES] + [
        (model.layer, model.name) for model in MODELS
    ]
    status = (
        F.when(F.col("built_at").isNull(), "skipped").otherwise("built").alias("status")
    )
    return get_table_inventory(lake, table_ids).select(
        "layer", "table_name", status, "row_count"
    )


def gated_lake_runs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the run log of four daily runs on one lake, each with a full refresh of silver."""
    lake = Lake.scratch(spark)
    source = FeedSource(spark, feed_dir)
    for run in (*YEAR_RUNS, DAYS_AFTER_YEAR_END):
        _execute_or_warn(DailyRun(lake, source, run, full_refresh=True))
    return lake.table(AUDIT, RUN_LOG).read().drop("detail")


def declared_checks_run(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the check log of three daily runs on one lake with user-configured quality gates."""
    lake = Lake.scratch(spark)
    source = FeedSource(spark, feed_dir)
    gates = QualityGates.declared(EXAMPLE_GATE_CONFIG)
    for run in (*YEAR_RUNS[:2], DAYS_AFTER_YEAR_END):
        _execute_or_warn(DailyRun(lake, source, run, full_refresh=True, gates=gates))
    return (
        lake.table(AUDIT, CHECK_LOG)
        .read()
        .select("run_at", "stage", "check_name", "violations", "status")
    )


def publish_lake_layers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the inventory of published tables after each of the year's runs.

    Bronze syncs use the update time as their cursor, and only the silver checks can stop a run.
    """
    lake = Lake.scratch(spark)
    source = FeedSource(spark, feed_dir, cursor=UPDATED_COL)
    inventories = []
    gates = QualityGates(checks={SILVER: SILVER_CHECKS}, freshness={})
    for run in YEAR_RUNS:
        _execute_or_warn(DailyRun(lake, source, run, gates=gates, publish=True))
        inventory_df = published_tables(lake).select(
            moment(run.at).alias("run_at"), "*"
        )
        inventories.append(materialize(inventory_df, "published"))
    return union_all(inventories)


def published_tables(lake: Lake) -> DataFrame:
    """Return each `layer.table` view's row count and the time of the last run that wrote its layer."""
    counts_df = union_all(
        lake.spark.table(f"{layer}.{table.name}").select(
            F.lit(stage).alias("stage"),
            F.lit(f"{layer}.{table.name}").alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for layer, stage in _STAGE_BY_LAYER.items()
        for table in lake.tables(layer)
    )
    completed_df = lake.table(AUDIT, RUN_LOG).read().where("status IN ('ok', 'warned')")
    return counts_df.join(
        completed_df.groupBy("stage").agg(F.max("run_at").alias("built_at")), "stage"
    ).drop("stage")


def _execute_or_warn(daily_run: DailyRun) -> None:
    try:
        daily_run.execute()
    except QualityGateError as exc:
        logger.warning("the run of %s was stopped: %s", daily_run.run.at, exc)
