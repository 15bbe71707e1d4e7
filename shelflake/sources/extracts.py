"""Read CSV extracts of the operational tables as raw lines, so a malformed line cannot fail a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelflake.entities import Entity
from shelflake.functions.csv_fields import split_line, cast_field, unquote_field

LINE_COLUMNS = ("line_id", "file_name", "line_text")

LANDED_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("source_table", StringType()),
        StructField("file_name", StringType()),
        StructField("line_text", StringType()),
    ]
)


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at `path` as raw lines, each with its file name and a unique ID."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def read_landed_lines(spark: SparkSession, feed_dir: str, entity: Entity) -> DataFrame:
    """Read the entity's raw CSV lines from the `csv_lines.parquet` landing table in `feed_dir`."""
    lines_df = spark.read.schema(LANDED_SCHEMA).parquet(f"{feed_dir}/csv_lines.parquet")
    return lines_df.where(F.col("source_table") == entity.name).select(*LINE_COLUMNS)


def parse_lines(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse CSV lines into the entity's typed columns, skipping headers and empty lines.

    `reason` holds the first validation error of a malformed line and is null for a valid one.
    """
    line_text = F.col("line_text")
    columns = entity.source_columns
    records_df = lines_df.where(
        (line_text != "") & ~line_text.startswith(f"{entity.key},")
    )
    split_df = records_df.select(
        *LINE_COLUMNS, split_line(line_text, len(columns)).alias("fields")
    )
    unquoted_df = split_df.withColumns(
        {
            name: unquote_field(F.get("fields", index))
            for index, name in enumerate(columns)
        }
    )

    typed_columns = {
        c.name: cast_field(F.col(c.name), c.dataType) for c in entity.source_schema
    }
    reason = F.when(
        F.col("fields").isNull(), "broken quoting or wrong number of fields"
    )
    reason = reason.when(F.col(entity.key).isNull(), f"no {entity.key}")
    for name, value in typed_columns.items():
        reason = reason.when(
            F.col(name).isNotNull() & value.isNull(), f"malformed {name}"
        )
    return unquoted_df.select(
        *LINE_COLUMNS,
        reason.alias("reason"),
        *(value.alias(name) for name, value in typed_columns.items()),
    )
