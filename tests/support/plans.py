"""Helpers for inspecting Spark physical plans."""

from __future__ import annotations

from pyspark.sql import DataFrame


def get_formatted_plan(df: DataFrame) -> str:
    """Return the `explain("formatted")` text from the JVM, since capturing stdout is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
