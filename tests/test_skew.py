"""Tests that skew handling preserves results and balances rows across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from buzztape.operators import joins
from buzztape.operators.rows import add_global_row_number
from tests.compare import assert_rows
from tests.helpers import get_physical_plan, settings

NUM_ROWS = 6_000
NUM_TASKS = 12


@pytest.fixture(autouse=True)
def fixed_partitions(spark):
    overrides = {
        joins.HOT_KEY_ROWS_SETTING: "50",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 1 and another third have a null key."""
    key = when(col("id") % 3 == 0, 1).when(col("id") % 3 == 1, col("id"))
    return spark.range(NUM_ROWS, numPartitions=NUM_TASKS).select(key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    return spark.range(1, NUM_ROWS, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


def get_max_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_join_matches_plain_join_and_reduces_skew(skewed, lookup, how):
    baseline_df = skewed.join(lookup, "key", how)
    joined_df = joins.lookup_join(skewed, lookup, ["key"], how)
    assert_rows(joined_df, baseline_df.collect())
    assert get_max_task_share(joined_df) < 0.1 < 0.33 < get_max_task_share(baseline_df)


def test_prepared_salted_join_matches_plain_join_and_reduces_skew(skewed, lookup):
    joined_df = joins.prepare_salted_join(skewed, ["key"], "id")(lookup)
    assert_rows(joined_df, skewed.join(lookup, "key").collect())
    assert get_max_task_share(joined_df) < 0.2


def test_salted_join_handles_hot_key_on_both_sides(skewed):
    left = skewed.filter("id < 1500")
    right = skewed.filter("id < 480").withColumnRenamed("id", "other")
    joined_df = joins.salted_join(left, right, ["key"], "id", "other")
    assert_rows(joined_df, left.join(right, "key").collect())
    assert get_max_task_share(joined_df) < 0.2


def test_dimension_join_broadcasts_only_small_tables(spark, lookup):
    df = lookup.select("key")
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.dimension_join(df, lookup, ["key"])
    )
    with settings(spark, {joins.BROADCAST_ROWS_SETTING: "10"}):
        assert "Broadcast" not in get_physical_plan(
            joins.dimension_join(df, lookup, ["key"])
        )


def test_global_row_number_is_exact_and_balanced_for_skewed_values(spark):
    values = [-(2**63), *range(1_000), *range(2**62, 2**62 + 50), 2**63 - 1]
    numbered_df, count = add_global_row_number(
        spark.createDataFrame(values[::-1], "long"), "value", "place"
    )
    assert count == len(values)
    assert_rows(
        numbered_df, [(value, row_number) for row_number, value in enumerate(values, 1)]
    )
    assert get_max_task_share(numbered_df.filter("place > 0")) < 0.2


def test_lookup_join_matches_hot_key_across_numeric_types(large_spark):
    df = large_spark.createDataFrame([(1,)] * 20 + [(2,)], "key int")
    lookup = large_spark.createDataFrame(
        [(1, "a"), (2, "b"), (2**40, "c")], "key long, tag string"
    )
    assert_rows(joins.lookup_join(df, lookup, ["key"]), [(1, "a")] * 20 + [(2, "b")])
