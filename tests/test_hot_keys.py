"""Tests that skew-aware operators match their plain equivalents and spread hot keys across tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelflake.operators.hot_keys import find_hot_keys
from shelflake.operators.joins import (
    Salt,
    as_of_join,
    filter_by_keys,
    left_join_children,
    salted_left_join,
    skew_join,
)
from shelflake.operators.sequences import Sequences
from shelflake.operators.versions import get_latest_records
from shelflake.session import configure_session, setting
from tests.support.plans import get_formatted_plan
from tests.support.rows import to_multiset, make_dataframe, values

ROW_COUNT = 3000


@pytest.fixture(scope="module")
def skewed(as_if_large):
    """Return rows where a third have key 1, a sixth have a null key, and the rest have unique keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 != 1 THEN id END AS key"
    return as_if_large.range(ROW_COUNT, numPartitions=4).selectExpr("id", key_expr)


@pytest.fixture(scope="module")
def lookup(as_if_large):
    return make_dataframe(
        as_if_large,
        "key bigint, name string",
        [(1, "a"), (2, "b"), (-5, "c"), (None, "d")],
    )


def largest_task_share(df, condition):
    counts_df = (
        df.withColumn("task", F.spark_partition_id())
        .where(condition)
        .groupBy("task")
        .count()
    )
    rows_per_task = [row["count"] for row in counts_df.collect()]
    return max(rows_per_task) / sum(rows_per_task)


def test_salt_bucket_count_scales_with_key_frequency(skewed):
    assert find_hot_keys("key", skewed) == {1: 8, None: 4}


def test_key_is_not_hot_when_its_rows_fit_in_one_task(spark):
    assert (
        find_hot_keys("key", spark.range(ROW_COUNT).select(F.lit(1).alias("key"))) == {}
    )


@pytest.mark.parametrize("hot", [{}, {1: 8, None: 4}, {2: 16, -5: 2, 77777: 4}])
def test_salted_joins_match_plain_join_for_any_hot_keys(skewed, lookup, hot):
    salt = Salt("key", hot, by=["id"])
    assert values(salted_left_join(skewed, lookup, salt)) == values(
        skewed.join(lookup, "key", "left")
    )
    joined_df = left_join_children(lookup, skewed, salt)
    assert values(joined_df) == values(lookup.join(skewed, "key", "left"))


def test_salted_joins_distribute_hot_key_across_tasks(skewed, lookup):
    salt = Salt("key", {1: 32}, by=["id"])
    assert largest_task_share(skewed.join(lookup, "key", "left"), "key = 1") == 1
    assert largest_task_share(salted_left_join(skewed, lookup, salt), "key = 1") < 0.5
    assert largest_task_share(left_join_children(lookup, skewed, salt), "key = 1") < 0.5


def test_aqe_splits_skewed_partition_between_aggregations_on_join_key(spark):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    key_expr = "if(id % 3 = 0, -1, id % 1000) AS key"
    df = session.range(60_000, numPartitions=4).selectExpr("id", key_expr)

    totals_df = (
        skew_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .sum("id", "count")
    )
    assert len(totals_df.collect()) == 1001
    assert "skew=true" in get_formatted_plan(totals_df)


def test_skew_aware_sequences_match_plain_window_functions(skewed):
    value = F.when(F.col("id") % 500 == 0, F.col("id") % 7)
    ordered_window = Window.partitionBy("key").orderBy("id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {
            "previous": F.last(value, ignorenulls=True).over(preceding_window),
            "next": F.lead("id").over(ordered_window),
            "highest": F.max(value).over(preceding_window),
            "sum": F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        }
    )
    sequences = (
        Sequences.of(skewed, "key", ["id"], hot=[1, None])
        .with_previous("previous", value)
        .with_next("next", F.col("id"))
        .with_max_before("highest", value)
        .with_sum_before("sum", value)
    )
    assert values(sequences.rows()) == values(expected_df)
    assert largest_task_share(sequences.rows(), "key = 1") < 1


@pytest.mark.parametrize("hot", [(), (1, None)])
def test_as_of_join_selects_latest_version_at_or_before_event_time(as_if_large, hot):
    rng = random.Random(1)
    keys = [1, 1, 2, 3, None]
    times = [None, *range(30)]
    events = [(n, rng.choice(keys), rng.choice(times)) for n in range(200)]
    versions = [
        (key, valid_from)
        for key in (1, 2)
        for valid_from in rng.sample(range(3, 30), 6)
    ]

    def get_expected_valid_from(key, time):
        start_times = [
            start
            for k, start in versions
            if k == key and time is not None and start <= time
        ]
        return max(start_times, default=None)

    joined_df = as_of_join(
        make_dataframe(as_if_large, "id int, key int, time int", events),
        make_dataframe(as_if_large, "key int, since int", versions),
        "key",
        event_id="id",
        event_time="time",
        valid_from="since",
        hot=hot,
    )
    assert values(joined_df, "id", "since") == to_multiset(
        *((n, get_expected_valid_from(key, time)) for n, key, time in events)
    )


@pytest.mark.parametrize("wanted", [0, 5, 2000])
def test_filter_by_keys_handles_small_and_large_key_sets(skewed, wanted):
    keys_df = skewed.sparkSession.range(wanted).toDF("key")
    assert values(filter_by_keys(skewed, keys_df, "key")) == values(
        skewed.where(F.col("key") < wanted)
    )


def test_get_latest_records_deduplicates_before_and_after_shuffle(skewed, capsys):
    deliveries_df = skewed.selectExpr(
        "key", "id AS updated_timestamp", "id AS loaded_at"
    )
    get_latest_records(deliveries_df, "key").explain()
    after_shuffle, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "WindowGroupLimit" in after_shuffle
    assert "WindowGroupLimit" in before_shuffle


def test_detects_low_frequency_hot_key_with_many_shuffle_partitions(as_if_large):
    keys_df = as_if_large.range(0, 2_000_000, 1, 4).selectExpr(
        "if(id < 400, -1, id) AS key"
    )
    with setting(as_if_large, "spark.sql.shuffle.partitions", "10000"):
        with setting(
            as_if_large, "spark.sql.adaptive.coalescePartitions.enabled", "true"
        ):
            assert list(find_hot_keys("key", keys_df)) == [-1]
