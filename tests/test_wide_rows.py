"""Wide rows that are large in memory but compress well on disk are split across enough partitions."""

import pytest
from pyspark.sql.functions import array_repeat, lit, spark_partition_id

from ticketloom import concurrency
from ticketloom.operators import joins
from ticketloom.sources.store import KeyedTable

ROW_BYTES = 8000


@pytest.fixture
def wide(spark, monkeypatch, unassisted_joins):
    """Return 1,000 wide rows, with the target task size set to 50 rows."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(concurrency, "TASK_BYTES", 50 * ROW_BYTES)
    return spark.range(1000, numPartitions=1).withColumn(
        "weights", array_repeat(lit(0.0), ROW_BYTES // 8)
    )


def rows_per_task(df) -> list[int]:
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def test_lookup_join_derives_partition_count_from_uncompressed_size(spark, wide):
    counts = rows_per_task(
        joins.lookup_join(spark.range(1000), wide, ["id"], "id", "inner")
    )
    assert sum(counts) == 1000 and max(counts) < 80


def test_keyed_table_derives_partition_count_from_row_size(spark, wide, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], row_bytes=ROW_BYTES)
    for version, batch_df in enumerate([wide, wide.filter("id < 100")]):
        table.upsert(batch_df.withColumn("version", lit(version)))
        counts = rows_per_task(table.matching(wide))
        assert sum(counts) == 1000 and max(counts) < 80
    assert (
        table.matching(wide).filter("version = 1").count()
        == table.read().filter("version = 1").count()
        == 100
    )
