from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tests.support.tables import assert_rows_equal, count_shuffled_rows
from ticketloom.concurrency import run_concurrently
from ticketloom.sources import commits
from ticketloom.sources.store import KeyedTable, Table
from ticketloom.sources.tables import create_local_df
from ticketloom.sources.workspace import (
    discarding_intermediates,
    materialize,
    get_shared_root,
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_df(
        spark, pairs, {"key": "string", "value": "int"}
    )


def test_replace_preserves_snapshot_for_existing_readers(spark, rows, tmp_path):
    table = Table(spark, f"{tmp_path}/a table", partition_by=["key"])
    snapshot_df = table.replace(rows(("01", 1)))
    assert_rows_equal(table.replace(rows(("b/c", 2))), [("b/c", 2)])
    assert_rows_equal(snapshot_df, [("01", 1)])
    assert len(table.log.superseded()) == 1
    assert table.replace(rows()).dtypes == snapshot_df.dtypes


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(rows(("a", 1)))
    failing_df = (
        rows(("a", 2), ("b", 3))
        .repartition(2)
        .withColumn("value", raise_error("lost").cast("int"))
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    assert_rows_equal(table.read(), [("a", 1)])
    table.upsert(rows(("a", 2), ("b", 3)))
    assert_rows_equal(table.read(), [("a", 2), ("b", 3)])


def test_append_is_idempotent_per_tag(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path))
    for tag in ("batch_0", "batch_1", "batch_0"):
        table.append(rows((tag, 1)), tag)
    assert_rows_equal(table.read(), [("batch_0", 1), ("batch_1", 1)])


@pytest.mark.parametrize("rewrite_share, live_commits", [(0, 2), (100, 3)])
def test_upsert_replaces_all_rows_per_key_across_compaction(
    spark, rows, tmp_path, monkeypatch, rewrite_share, live_commits
):
    monkeypatch.setattr(KeyedTable, "MAX_CHANGES", 2)
    monkeypatch.setattr(KeyedTable, "REWRITE_SHARE", rewrite_share)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for batch in (
        [("a", 1), ("a", 2), ("b", 1)],
        [("a", 3), ("c", 1)],
        [],
        [("c", 2), ("c", 3)],
        [("d", 1)],
    ):
        table.upsert(rows(*batch))
    assert_rows_equal(table.read(), [("a", 3), ("b", 1), ("c", 2), ("c", 3), ("d", 1)])
    assert len(table.log.live()) == live_commits


def test_merge_on_read_does_not_shuffle_base_data(
    spark, rows, tmp_path, unassisted_joins
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for version, num_rows in enumerate((20_000, 1000, 1000)):
        table.upsert(
            spark.range(num_rows).selectExpr("string(id) AS key", f"{version} AS value")
        )
    matched_df = table.matching(rows(("7", 0), ("7000", 0)))
    assert (
        count_shuffled_rows(matched_df) < 50
        and count_shuffled_rows(table.read()) < 10_000
    )
    assert_rows_equal(matched_df, [("7", 2), ("7000", 0)])


def test_compaction_merges_appends_and_log_listing_skips_superseded_pages(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(Table, "MAX_CHANGES", 3)
    monkeypatch.setattr(commits, "PAGE_COMMITS", 2)
    table = Table(spark, str(tmp_path), partition_by=["key"])
    listed_pages = []
    for value in range(10):
        table.append(rows(("a", value)))
        table.compact()
    assert_rows_equal(table.read(), [("a", value) for value in range(10)])
    original_page = table.log._page
    monkeypatch.setattr(
        table.log,
        "_page",
        lambda page_number: listed_pages.append(page_number)
        or original_page(page_number),
    )
    assert [(commit.since, commit.number) for commit in table.log.live()] == [
        (1, 9),
        (10, 10),
    ]
    assert listed_pages == [5, 4, 0]


def test_concurrent_writes_do_not_lose_updates(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(rows(("a", 1), ("b", 1)))
    metadata = table.log.notes(table.log.live()[0])

    def make_interleaved_writer(df, concurrent_df):
        def write(path):
            table.upsert(concurrent_df)
            df.write.parquet(path)

        return write

    table.log.publish(
        make_interleaved_writer(rows(("c", 1)), rows(("d", 1))), metadata, replaces=()
    )
    table.log.publish(
        make_interleaved_writer(table.read(), rows(("a", 2))),
        metadata,
        replaces=table.log.live(),
    )
    assert_rows_equal(table.read(), [("a", 2), ("b", 1), ("c", 1), ("d", 1)])


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_materialize_writes_to_configured_checkpoint_dir(spark, rows):
    files = materialize(rows(("a", 1)), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_discarding_intermediates_deletes_only_those_created_in_scope(
    spark, rows, tmp_path
):
    outer_df = materialize(rows(("a", 1)), "test")
    with discarding_intermediates(spark):
        inner_df = run_concurrently(spark, lambda: materialize(outer_df, "test"))[0]
        stored_df = Table(spark, str(tmp_path)).replace(inner_df)
    assert not any(
        Path(path.removeprefix("file:")).exists() for path in inner_df.inputFiles()
    )
    assert_rows_equal(stored_df.union(outer_df), [("a", 1)] * 2)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
