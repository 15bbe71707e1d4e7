"""Tests for bronze ingestion from feeds, a database and CSV files."""

from __future__ import annotations

import uuid
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shelflake.entities import EMPLOYEES, STORES, UPDATED_COL
from shelflake.plans.catalog import Build, select_models
from shelflake.plans.csv_loads import load_extract
from shelflake.plans.restart import SimulatedFailure, with_failure_at
from shelflake.runs import Run
from shelflake.sources.extracts import read_extract_files
from tests.support.rows import to_multiset, day, make_delivery, values, write_feeds

FIRST = Run.past(day(11))
SECOND = Run.past(day(21))


@pytest.fixture
def feed_dir(tmp_path):
    on_time = [
        make_delivery(STORES, 1, 10),
        make_delivery(STORES, 2, None, 10),
        make_delivery(STORES, 3, 20),
    ]
    late = [make_delivery(STORES, 4, 10, 20), make_delivery(STORES, 5, None, 20)]
    return write_feeds(tmp_path, {STORES: on_time + late})


@pytest.fixture
def database(spark):
    """Yield the JDBC URL and a statement for an in-memory Derby database.

    Derby ships with Spark and runs in the driver JVM.
    """
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    yield url, connection.createStatement()
    connection.close()


def test_loads_valid_csv_rows_to_silver_and_quarantines_malformed_lines(lake, tmp_path):
    # Synthetic employee data. The last four lines are deliberately malformed.
    lines = [
        ",".join(EMPLOYEES.source_columns),
        '1,2,Ada,"",ada@example.com,"Clerk, ""senior""",-10.5,,2026-01-02 03:04:05,Y',
        "",
        '2,2,"Bo,Lee,,,1,,,Y',
        ",2,Cy,Lee,,,1,,,Y",
        "4,2,Di,Lee,,,lots,,,Y",
        "5,2,Ed,Lee,,,1,2026-02-30 00:00:00,,Y",
    ]
    (tmp_path / "staff.csv").write_text("\r\n".join(lines))
    extract = read_extract_files(lake.spark, str(tmp_path))
    with pytest.raises(SimulatedFailure):
        load_extract(
            with_failure_at(lake, "employees_bad_lines"), EMPLOYEES, extract, day(5)
        )
    result = load_extract(lake, EMPLOYEES, extract, day(5))

    assert result.records.read().count() == 1
    assert values(
        result.quarantine.read(), "file_name", "line_text", "reason"
    ) == to_multiset(
        ("staff.csv", lines[3], "broken quoting or wrong number of fields"),
        ("staff.csv", lines[4], "no employee_id"),
        ("staff.csv", lines[5], "malformed salary"),
        ("staff.csv", lines[6], "malformed created_timestamp"),
    )
    Build(lake, day(6)).run(select_models(names=["employees_t"]))
    assert values(
        lake.silver(EMPLOYEES).read(), "last_name", "job_title", "salary", UPDATED_COL
    ) == to_multiset(
        (None, 'Clerk, "senior"', Decimal("-10.50"), datetime(2026, 1, 2, 3, 4, 5))
    )


def test_csv_ingestion_is_idempotent_regardless_of_load_time(lake, tmp_path):
    def load_csv(file_name, store_id, loaded_at):
        # Synthetic store data. The second line is deliberately malformed.
        (tmp_path / file_name).write_text(
            f"{store_id},Main,Perth,WA,AU,,,Y\nbroken {store_id}"
        )
        return load_extract(
            lake,
            STORES,
            read_extract_files(lake.spark, str(tmp_path / file_name)),
            loaded_at,
        )

    load_csv("a.csv", 1, day(5))
    load_csv("b.csv", 2, day(5))
    load_extract(lake, STORES, read_extract_files(lake.spark, str(tmp_path)), day(6))
    result = load_csv("a.csv", 3, day(7))
    assert values(result.records.read(), "store_id", "loaded_at") == to_multiset(
        (1, day(5)), (2, day(5)), (3, day(7))
    )
    assert values(result.quarantine.read(), "line_text") == to_multiset(
        ("broken 1",), ("broken 2",), ("broken 3",)
    )
