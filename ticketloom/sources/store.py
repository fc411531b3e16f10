"""Parquet tables with atomic writes that are safe to retry."""

from collections.abc import Sequence
from itertools import islice
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, lit
from pyspark.sql.types import StructType

from ticketloom.concurrency import partition_count_for_size
from ticketloom.operators.joins import fits_broadcast
from ticketloom.sources.commits import COMMIT_COLUMN, PAGE_COMMITS, Commit, CommitLog


class Table:
    """A Parquet table that supports full overwrites and appends.

    ``read`` returns a snapshot of the table as of that call. ``properties`` holds table-level metadata, such
    as the encoder that produced its vectors, and is stored with every commit.
    """

    MAX_CHANGES = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        properties: dict | None = None,
    ):
        self.spark = spark
        self.log = CommitLog(spark, path)
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.properties = properties or {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.log.head() is not None

    def stored_properties(self) -> dict:
        """Return the properties stored with the latest commit."""
        return self.log.notes(self.log.live()[-1])["properties"]

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._merged(self.log.live())

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot."""
        self._write(df, replaces="all")
        return self.read()

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append ``df``, unless one of the last ``PAGE_COMMITS`` commits has the same non-empty ``tag``."""
        if not tag or all(
            commit.tag != tag
            for commit in islice(self.log.newest_first(), PAGE_COMMITS)
        ):
            self._write(df, replaces=(), tag=tag)

    def compact(self) -> None:
        """Compact the latest ``MAX_CHANGES`` commits once each covers the same number of writes.

        This tiering keeps the folder count and write amplification logarithmic in the number of writes.
        """
        while len(latest := self.log.live()[-self.MAX_CHANGES :]) == self.MAX_CHANGES:
            if (
                latest[0].number - latest[0].since
                > latest[-1].number - latest[-1].since
            ):
                break
            self._write(self._merged(latest), replaces=latest)

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(commits).drop(COMMIT_COLUMN)

    def _write(
        self, df: DataFrame, replaces: Sequence[Commit] | Literal["all"], tag: str = ""
    ) -> None:
        df = df.sortWithinPartitions(self.sort_by) if self.sort_by else df
        writer = (
            df.write.partitionBy(self.partition_by) if self.partition_by else df.write
        )
        metadata = {"schema": df.schema.jsonValue(), "properties": self.properties}
        self.log.publish(writer.parquet, metadata, replaces, tag)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = StructType.fromJson(self.log.notes(commits[-1])["schema"]).add(
            COMMIT_COLUMN, "string"
        )
        reader = self.spark.read.schema(schema).option("basePath", self.log.path)
        return reader.parquet(*map(self.log.folder, commits)).selectExpr(
            *(f"`{name}`" for name in schema.names)
        )


class KeyedTable(Table):
    """A merge-on-read table in which a write replaces all rows for the keys it contains. Keys must not be null.

    An upsert writes only its own rows as a delta, so its cost is independent of table size; readers merge the
    deltas with the base. Once there are more than ``MAX_CHANGES`` deltas they are compacted into one, and the
    base is rewritten only when they reach ``REWRITE_SHARE`` of its size.

    Wide rows may compress so well that Spark assigns far too many to one task. If ``row_bytes``, the in-memory row
    size, is set, it determines the partition count for key joins.
    """

    REWRITE_SHARE = 0.25

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        row_bytes: int | None = None,
        **options,
    ):
        super().__init__(spark, path, **options)
        self.keys, self.row_bytes = list(keys), row_bytes

    def read(self) -> DataFrame:
        """Return each key's rows from the latest commit that contains it."""
        return self._overlay(*self.log.live())

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``df``.

        Commits are filtered before merging, so for a small key set the table is scanned but not shuffled.
        """
        live_commits = self.log.live()
        return self._merged(
            live_commits, self._sent_to(live_commits, df.select(*self.keys).distinct())
        )

    def keys_since(self, version: Sequence[str]) -> DataFrame | None:
        """Return the keys written since ``version`` (a snapshot's commit names), or None if it was rewritten."""
        commits = self.log.live()
        if [commit.name for commit in commits[: len(version)]] != list(version):
            return None
        new_commits = commits[len(version) :]
        return (
            (self._scan(new_commits) if new_commits else self._scan(commits).limit(0))
            .select(*self.keys)
            .distinct()
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, inserting rows for new keys and replacing all rows for existing keys."""
        self.append(df)
        base, *deltas = self.log.live()
        if len(deltas) <= self.MAX_CHANGES:
            return
        below_rewrite_threshold = sum(
            map(self.log.size, deltas)
        ) < self.REWRITE_SHARE * self.log.size(base)
        if below_rewrite_threshold and deltas[0].since > base.number:
            self._write(self._merged(deltas), replaces=deltas)
        else:
            self._write(self._overlay(base, *deltas), replaces=[base, *deltas])

    def _sent_to(self, commits: Sequence[Commit], keys_df: DataFrame) -> DataFrame:
        """Broadcast or repartition ``keys_df`` as needed to join it on all its columns to the rows of ``commits``."""
        if fits_broadcast(keys_df):
            return broadcast(keys_df)
        if not self.row_bytes:
            return keys_df
        num_partitions = partition_count_for_size(
            self.spark, self._scan(commits).count() * self.row_bytes
        )
        return keys_df.repartition(num_partitions, *keys_df.columns).hint(
            "shuffle_hash"
        )

    def _overlay(self, base: Commit, *deltas: Commit) -> DataFrame:
        base_df = self._merged([base])
        if not deltas:
            return base_df
        changed_keys_df = self._sent_to(
            [base], self._scan(deltas).select(*self.keys).distinct()
        )
        unchanged_df = base_df.join(changed_keys_df, self.keys, "anti")
        return unchanged_df.unionByName(self._merged(deltas)).select(*base_df.columns)

    def _merged(
        self, commits: Sequence[Commit], keys_df: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(commits)
        columns = [name for name in df.columns if name != COMMIT_COLUMN]
        if keys_df is not None:
            df = df.join(keys_df, self.keys, "semi")
        if len(commits) > 1:
            commit_order = array_position(
                lit([commit.name for commit in commits]), col(COMMIT_COLUMN)
            )
            df = df.withColumn(COMMIT_COLUMN, commit_order)
            latest_commit_df = df.groupBy(*self.keys).agg(
                F.max(COMMIT_COLUMN).alias(COMMIT_COLUMN)
            )
            latest_commit_df = (
                self._sent_to(commits, latest_commit_df)
                if self.row_bytes
                else latest_commit_df
            )
            df = df.join(latest_commit_df, [*self.keys, COMMIT_COLUMN], "semi")
        return df.select(*columns)
