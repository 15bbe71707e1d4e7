"""Load CSV extracts into bronze and quarantine malformed lines."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.entities import EMPLOYEES, LOADED_AT_COL, STORES, Entity
from shelflake.functions.times import moment
from shelflake.operators.joins import skew_join
from shelflake.runs import YEAR_END
from shelflake.session import run_concurrently, materialize
from shelflake.sources.extracts import LINE_COLUMNS, parse_lines, read_landed_lines
from shelflake.sources.lake import QUARANTINE, Lake
from shelflake.sources.tables import Table

# Hidden column holding a hash of the source file's name and contents.
_FILE = "_file"


@dataclass(frozen=True)
class CsvLoad:
    """The typed records and rejected lines accumulated across all loads of an entity."""

    records: Table
    quarantine: Table


def load_extract(
    lake: Lake, entity: Entity, lines_df: DataFrame, loaded_at: datetime
) -> CsvLoad:
    """Append valid lines to bronze as typed records, and quarantine invalid lines with a reason.

    Loads are idempotent: files are identified by name and contents, and each table ingests a file once.
    Retrying a load, or rerunning it on a folder with new files, writes only the missing data.
    """
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    metadata_columns = {
        "line_text": rejected_text,
        LOADED_AT_COL: moment(loaded_at),
        "_line_hash": F.xxhash64("line_text"),
        "_name_hash": F.xxhash64("file_name"),
    }
    parsed_df = materialize(
        parse_lines(lines_df, entity).withColumns(metadata_columns), "parsed-lines"
    )
    checksum = F.sum(F.col("_line_hash").cast("decimal(28,0)"))
    files_df = parsed_df.groupBy("_name_hash").agg(
        F.xxhash64("_name_hash", checksum).alias(_FILE)
    )

    def append_new_files(target: tuple[Table, DataFrame]) -> Table:
        table, df = target
        new_files_df = files_df
        if table.exists and _FILE in table.schema.fieldNames():
            new_files_df = files_df.join(
                table.read(hidden=True).select(_FILE).distinct(), _FILE, "left_anti"
            )
        return table.append(
            skew_join(df, new_files_df, "_name_hash").drop("_name_hash")
        )

    valid_df = parsed_df.where("reason IS NULL").drop(
        "line_text", "reason", "_line_hash"
    )
    rejected_df = parsed_df.where("reason IS NOT NULL").select(
        *LINE_COLUMNS, "reason", LOADED_AT_COL, "_name_hash"
    )
    quarantine = lake.table(QUARANTINE, f"{entity.name}_bad_lines")
    targets = [(lake.extracts(entity), valid_df), (quarantine, rejected_df)]
    return CsvLoad(*run_concurrently(lake.spark, append_new_files, targets))


def csv_load_employees(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the employee extracts and return each line's status, with parsed fields if accepted."""
    return _load_landed_lines(spark, feed_dir, EMPLOYEES)


def csv_load_stores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the store extracts and return each line's status, with parsed fields if accepted."""
    return _load_landed_lines(spark, feed_dir, STORES)


def _load_landed_lines(spark: SparkSession, feed_dir: str, entity: Entity) -> DataFrame:
    lines_df = read_landed_lines(spark, feed_dir, entity)
    load = load_extract(Lake.scratch(spark), entity, lines_df, YEAR_END.at)
    accepted_df = load.records.read().withColumn("accepted", F.lit(True))
    rejected_df = load.quarantine.read().withColumn("accepted", F.lit(False))
    outcomes_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
    return outcomes_df.select("line_id", "accepted", *entity.source_columns)
