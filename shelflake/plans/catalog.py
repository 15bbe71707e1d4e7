"""Define, select and build the models derived from the bronze layer."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.entities import DIMENSIONS, ENTITIES, ORDER_ITEMS, ORDERS, Entity
from shelflake.functions.rows import zero_if_null
from shelflake.operators.frames import from_records, union_all
from shelflake.operators.upsert import has_unique_ids
from shelflake.plans import gold
from shelflake.plans.milestones import ORDER_MILESTONES, order_milestones
from shelflake.plans.silver import (
    BY_UPDATE_TIME,
    SilverPolicy,
    update_silver_from_bronze,
    update_silver,
)
from shelflake.plans.snapshots import take_snapshot
from shelflake.plans.store_sales import STORE_SALES, update_store_sales
from shelflake.plans.versioned_sales import VERSIONED_SALES, write_versioned_sales
from shelflake.plans.wide import WIDE_TABLE, build_wide_table
from shelflake.runs import YEAR_RUNS, Run
from shelflake.session import run_concurrently
from shelflake.sources.feeds import read_feed
from shelflake.sources.lake import (
    GOLD,
    SILVER,
    SNAPSHOTS,
    WIDE,
    Lake,
    read_bronze_deliveries,
)
from shelflake.sources.tables import Table

# Each table reads only from earlier layers, so this is also the dependency order.
BUILD_ORDER = (SILVER, WIDE, GOLD, SNAPSHOTS)


@dataclass(frozen=True)
class Model:
    """A lake table and the job that writes it."""

    layer: str
    name: str
    write: Callable[[Build], Table]
    tags: Collection[str] = ()


@dataclass(frozen=True)
class Build:
    """Configuration for a single build of the models.

    `full_refresh` rebuilds silver from all of bronze; it never discards snapshot history.
    `deliveries` overrides the lake's bronze layer as the input to silver.
    `listings` provides the IDs present in each source, so snapshots can also record hard deletes.
    """

    lake: Lake
    at: datetime
    policy: SilverPolicy = BY_UPDATE_TIME
    full_refresh: bool = False
    deliveries: Callable[[Entity], DataFrame] | None = None
    listings: Callable[[Entity], DataFrame] | None = None

    @classmethod
    def from_feeds(cls, lake: Lake, feed_dir: str, run: Run, **settings: Any) -> Build:
        """Create a build that reads the feeds directly, for a lake with no bronze copy of them."""

        def read_source(entity: Entity) -> DataFrame:
            return read_feed(lake.spark, feed_dir, entity).where(run.sees())

        return cls(lake, run.at, deliveries=read_source, **settings)

    def run(self, models: Sequence[Model]) -> None:
        """Build the models layer by layer, running those in the same layer concurrently."""
        for layer in BUILD_ORDER:
            layer_models = [model for model in models if model.layer == layer]
            run_concurrently(
                self.lake.spark, lambda model: model.write(self), layer_models
            )

    def bronze(self, entity: Entity) -> DataFrame:
        """Return all raw records for the entity."""
        if self.deliveries:
            return self.deliveries(entity)
        return read_bronze_deliveries(self.lake.bronze(entity), entity)

    def wide(self) -> Table:
        """Return the current wide table."""
        return self.lake.table(WIDE, WIDE_TABLE)


def _silver_model(entity: Entity) -> Model:
    def write(build: Build) -> Table:
        settings = {
            "at": build.at,
            "policy": build.policy,
            "full_refresh": build.full_refresh,
        }
        if build.deliveries:
            return update_silver(
                build.lake, entity, build.deliveries(entity), **settings
            )
        return update_silver_from_bronze(build.lake, entity, **settings)

    return Model(SILVER, entity.silver_name, write)


def _gold_model(
    name: str, transform: Callable[[Build], DataFrame], *tags: str
) -> Model:
    def write(build: Build) -> Table:
        return build.lake.table(GOLD, name).replace(
            transform(build), built_at=str(build.at)
        )

    return Model(GOLD, name, write, ("gold", *tags))


def _snapshot_model(entity: Entity) -> Model:
    def write(build: Build) -> Table:
        source_ids_df = build.listings(entity) if build.listings else None
        return take_snapshot(build.lake, entity, build.at, source_ids_df)

    return Model(SNAPSHOTS, entity.snapshot_name, write)


def _build_dimension(entity: Entity, build: Build) -> DataFrame:
    silver = build.lake.silver(entity)
    return gold.build_dimension(
        silver.read(), entity, build.at, unique_ids=has_unique_ids(silver, entity.key)
    )


def _build_line_facts(build: Build) -> DataFrame:
    return gold.build_line_facts(build.lake.silver(ORDER_ITEMS).read(), build.at)


def _build_order_facts(build: Build) -> DataFrame:
    return gold.build_order_facts(build.wide().read())


def _build_order_attributes(build: Build) -> DataFrame:
    orders_df = gold.get_distinct_wide_orders(build.wide(), build.lake.silver(ORDERS))
    return gold.build_order_attributes(orders_df, build.at)


def _build_clean_order_facts(build: Build) -> DataFrame:
    orders_df, order_items_df = (
        build.lake.silver(entity).read() for entity in (ORDERS, ORDER_ITEMS)
    )
    return gold.build_clean_order_facts(orders_df, order_items_df, build.at)


def _build_versioned_sales(build: Build) -> Table:
    return write_versioned_sales(
        build.lake, {e: build.bronze(e) for e in ENTITIES}, build.at
    )


MODELS = (
    *map(_silver_model, ENTITIES),
    Model(WIDE, WIDE_TABLE, lambda build: build_wide_table(build.lake, build.at)),
    *(
        _gold_model(e.dimension_name, partial(_build_dimension, e), "dim")
        for e in DIMENSIONS
    ),
    _gold_model(gold.LINE_FACTS, _build_line_facts, "fct"),
    _gold_model(gold.ORDER_FACTS, _build_order_facts),
    _gold_model(gold.ORDER_ATTRIBUTES, _build_order_attributes),
    *map(_snapshot_model, DIMENSIONS),
)

# These models are excluded from the daily run and built only when selected by name.
ON_DEMAND_MODELS = (
    _gold_model(gold.CLEAN_ORDER_FACTS, _build_clean_order_facts),
    _gold_model(ORDER_MILESTONES, lambda build: order_milestones(build.bronze(ORDERS))),
    Model(GOLD, VERSIONED_SALES, _build_versioned_sales),
    Model(GOLD, STORE_SALES, lambda build: update_store_sales(build.lake, build.at)),
)


def select_models(
    layers: Collection[str] = (),
    tags: Collection[str] = (),
    names: Collection[str] = (),
) -> list[Model]:
    """Return the models that match any of the given layers, tags or names.

    A selector that matches nothing raises ValueError, because it is most likely a typo.
    """
    unknown_selectors = {
        *(set(layers) - set(BUILD_ORDER)),
        *(set(tags) - {tag for model in MODELS for tag in model.tags}),
        *(set(names) - {model.name for model in MODELS + ON_DEMAND_MODELS}),
    }
    if unknown_selectors:
        raise ValueError(
            f"no table is selected by {', '.join(sorted(unknown_selectors))}"
        )
    daily_models = [
        m
        for m in MODELS
        if m.layer in layers or set(m.tags) & set(tags) or m.name in names
    ]
    return daily_models + [model for model in ON_DEMAND_MODELS if model.name in names]


def get_table_inventory(lake: Lake, table_ids: Sequence[tuple[str, str]]) -> DataFrame:
    """Return the row count and build time for each (layer, table name), or nulls if never built."""
    tables = {table_id: lake.table(*table_id) for table_id in table_ids}
    metadata_df = from_records(
        lake.spark,
        (
            {
                "place": index,
                "layer": layer,
                "table_name": name,
                "exists": t.exists,
                **t.state,
            }
            for index, ((layer, name), t) in enumerate(tables.items())
        ),
        "place int, layer string, table_name string, exists boolean, built_at timestamp_ntz",
    )
    table_dfs = [
        table.read().select(F.lit(index).alias("place"))
        for index, table in enumerate(tables.values())
        if table.exists
    ]
    counts_df = (
        union_all(table_dfs or [metadata_df.select("place")]).groupBy("place").count()
    )
    row_count = F.when(F.col("exists"), zero_if_null("count")).alias("row_count")
    return metadata_df.join(counts_df, "place", "left").select(
        "layer", "table_name", row_count, "built_at"
    )


def rebuild_selected_tables(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the table inventory after a December build and a year-end rebuild of silver and dimensions."""
    lake = Lake.scratch(spark)
    *_, december_run, year_end_run = YEAR_RUNS
    models = select_models([SILVER, WIDE, GOLD])
    Build.from_feeds(lake, feed_dir, december_run).run(models)

    rebuild = Build.from_feeds(lake, feed_dir, year_end_run, full_refresh=True)
    rebuild.run(select_models([SILVER]))
    rebuild.run(select_models(tags=["dim"]))
    return get_table_inventory(lake, [(model.layer, model.name) for model in models])
