"""Published views expose exactly the rows and columns of their underlying tables."""

from __future__ import annotations

from shelflake.operators.parts import FIRST_PARTITION_IDS, partition_for_key
from shelflake.sources.lake import GOLD
from shelflake.sources.tables import PARTITION_COLUMN
from shelflake.sources.views import publish_views
from tests.support.rows import to_multiset, make_dataframe, values


def test_views_handle_partitions_empty_tables_and_added_columns(lake):
    def append_rows(table_name, schema, *rows):
        lake.table(GOLD, table_name).append(
            make_dataframe(lake.spark, schema, rows).withColumn(
                PARTITION_COLUMN, partition_for_key("id")
            )
        )

    for table_name in ("grown", "declared"):
        append_rows(
            table_name, "id bigint, _hidden int", (1, 0), (FIRST_PARTITION_IDS, 0)
        )
    append_rows("grown", "id bigint, _hidden int, region string", (2, 0, "north"))
    append_rows("declared", "id bigint, _hidden int, region string")
    append_rows("empty", "id bigint")
    publish_views(lake)

    for table in lake.tables(GOLD):
        view_df = lake.spark.newSession().table(f"gold.{table.name}")
        assert view_df.dtypes == table.read().dtypes
        assert values(view_df) == values(table.read())


def test_view_is_pinned_to_table_version_until_republished(lake):
    lake.table(GOLD, "numbers").replace(lake.spark.range(1))
    publish_views(lake)
    lake.table(GOLD, "numbers").replace(lake.spark.range(5, 6))
    assert values(lake.spark.table("gold.numbers")) == to_multiset((0,))
    publish_views(lake)
    assert values(lake.spark.table("gold.numbers")) == to_multiset((5,))
