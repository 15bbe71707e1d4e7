"""Expose lake tables as SQL views. Each view is pinned to the latest table version at creation time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from shelflake.session import run_concurrently
from shelflake.sources.lake import LAYERS, Lake
from shelflake.sources.tables import Table


def create_session_views(lake: Lake) -> None:
    """Register every existing table as a temp view under its unqualified name, such as `dim_stores`."""
    for layer in LAYERS:
        for table in lake.tables(layer):
            table.read().createOrReplaceTempView(table.name)


def publish_views(lake: Lake, layers: Sequence[str] = LAYERS) -> None:
    """Register each layer as a database in Spark's catalog, with views such as `gold.dim_stores`.

    Any client that shares the catalog can then query the lake without this library.
    """

    def create_view(layer: str, table: Table) -> None:
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {layer}.`{table.name}` AS {_build_select_sql(table)}"
        )

    for layer in layers:
        lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        run_concurrently(lake.spark, partial(create_view, layer), lake.tables(layer))


def _build_select_sql(table: Table) -> str:
    """Build the view's SELECT. Columns added by schema evolution may be missing from some or all files."""
    file_columns, source = [], "range(0)"
    if table.folders:
        source = _files(table)
        file_columns = table.spark.sql(f"SELECT * FROM {source}").columns
    select_exprs = (
        f"`{name}`" if name in file_columns else f"CAST(NULL AS {dtype}) AS `{name}`"
        for name, dtype in table.read(parts=()).dtypes
    )
    return f"SELECT {', '.join(select_exprs)} FROM {source}"


def _files(table: Table) -> str:
    """Build the FROM source. The first path is separate because Spark logs a stack trace for a lone glob."""
    first_folder, *other_folders = table.folders
    schema_evolved = table.as_of(1).schema.fieldNames() != table.schema.fieldNames()
    options = [f"mergeSchema = {schema_evolved}"]
    if other_folders:
        options.append(f"path = '{table.path}/{{{','.join(other_folders)}}}'")
    return f"parquet.`{table.path}/{first_folder}` WITH ({', '.join(options)})"
