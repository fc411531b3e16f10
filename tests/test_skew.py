"""Skew-handling operators match their plain Spark equivalents and spread hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnull,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    when,
)

from tests.support.tables import assert_rows_equal, physical_plan, collect_tuples
from ticketloom.operators import joins
from ticketloom.operators.ranking import (
    with_row_index,
    with_running_totals,
    top_n_per_group,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    remainder = col("id") % 3
    return spark.range(6000).withColumn(
        "key", when(remainder == 0, 0).when(remainder == 1, col("id"))
    )


@pytest.fixture
def shuffled_joins(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, skewed, shuffled_joins, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_PART", 50)
    lookup_df = spark.range(5000).select(
        col("id").alias("key"), explode(lit(["x", "y"])).alias("tag")
    )
    joined_df = joins.salted_join(skewed, lookup_df, ["key"], "id", how)
    assert_rows_equal(joined_df, collect_tuples(skewed.join(lookup_df, "key", how)))
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_lookup_join_broadcasts_only_within_size_threshold(
    spark, skewed, shuffled_joins, monkeypatch
):
    lookup_df = spark.range(100).select(
        col("id").alias("key"), repeat(lit("x"), 1000).alias("text")
    )
    assert "SortMergeJoin" not in physical_plan(
        joins.lookup_join(skewed, lookup_df, ["key"], "id")
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    assert "SortMergeJoin" in physical_plan(
        joins.lookup_join(skewed, lookup_df, ["key"], "id")
    )


def test_running_totals_and_row_index_match_window_functions(skewed, shuffled_joins):
    df = skewed.select(isnull("key").alias("group"), "id")
    window = Window.partitionBy("group")
    expected_df = df.select(
        "*", F.sum("id").over(window.orderBy(desc("id"))), F.sum("id").over(window)
    )
    assert_rows_equal(
        with_running_totals(df, ["group"], [desc("id")], {"sum": "id"}),
        collect_tuples(expected_df),
    )
    expected_df = df.select("*", row_number().over(window.orderBy("id")) - 1)
    assert_rows_equal(
        with_row_index(df, ["group"], ["id"], "position"), collect_tuples(expected_df)
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = physical_plan(top_n_per_group(skewed, ["key"], ["id"], 2, "rank"))
    assert plan.index("Exchange") < plan.index("2, Partial")
