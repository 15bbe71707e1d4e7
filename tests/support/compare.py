"""Helpers for comparing Spark results with DuckDB results computed from the same feeds."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa


def connect_duckdb(feed_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each Parquet file in `feed_dir`."""
    conn = duckdb.connect()
    for path in Path(feed_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    return conn


def assert_matches_sql(result: pa.Table, reference_sql: str, feed_dir: str) -> None:
    """Assert that `result` has the same schema and rows as the output of `reference_sql`.

    Row order is ignored, and doubles are compared to nine significant digits.
    """
    with connect_duckdb(feed_dir) as conn:
        conn.register("found", result)
        conn.execute(f"CREATE TABLE expected AS {reference_sql}")
        columns = [row[:2] for row in conn.sql("DESCRIBE found").fetchall()]
        assert columns == [row[:2] for row in conn.sql("DESCRIBE expected").fetchall()]

        select_list = ", ".join(
            f"printf('%.9g', {name} + 0.0)" if data_type == "DOUBLE" else name
            for name, data_type in columns
        )
        for left, right in (("found", "expected"), ("expected", "found")):
            diff_sql = f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right}"
            mismatches = conn.sql(diff_sql).limit(5).fetchall()
            assert mismatches == [], f"rows that are {left} but not {right}"
