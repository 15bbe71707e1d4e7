"""Tests that every exact query matches its reference SQL on sample, edge-case and empty feeds."""

from __future__ import annotations

import importlib
import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelflake import analytics, audits, plans, streaming
from shelflake.reports import discover_queries
from tests.support.compare import assert_matches_sql
from tests.support.plans import get_formatted_plan

# Session and feed fixture names for each test case.
CASES = {
    "sample": ("spark", "sample_feeds"),
    "odd": ("as_if_large", "odd_feeds"),
    "empty": ("spark", "empty_feeds"),
}

UNSCALABLE_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    statement: str


def discover_query_cases() -> Iterator[Query]:
    """Pair each `SOME_NAME_SQL` statement with the `some_name` query function in the same package."""
    for package in (plans, audits, analytics, streaming):
        queries = discover_queries(package)
        for name, statement in vars(
            importlib.import_module(f"{package.__name__}.sql")
        ).items():
            if name.endswith("_SQL"):
                yield Query(queries[name.removesuffix("_SQL").lower()], statement)


@pytest.fixture(scope="module", autouse=True)
def guarded_writes() -> Iterator[None]:
    """Reject unscalable operators in large-table write plans, since intermediate writes do most of the work."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        if (
            writer._df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
            == "-1"
        ):
            assert (
                UNSCALABLE_OPERATORS.findall(get_formatted_plan(writer._df)) == []
            ), path
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, Query], Future[pa.Table]]]:
    """Run the selected queries concurrently, since each spends most of its time waiting on inputs this small."""

    def run_query(query: Query, session: SparkSession, feed_dir: str) -> pa.Table:
        df = query.run(session, feed_dir)
        assert UNSCALABLE_OPERATORS.findall(get_formatted_plan(df)) == []
        return df.toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (params["case"], params["query"]): pool.submit(
            run_query,
            params["query"],
            *map(request.getfixturevalue, CASES[params["case"]]),
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", list(discover_query_cases()), ids=lambda query: query.run.__name__
)
@pytest.mark.parametrize("case", CASES)
def test_query_matches_reference_sql(request, results, case, query):
    feed_dir = request.getfixturevalue(CASES[case][1])
    assert_matches_sql(results[case, query].result(), query.statement, feed_dir)
