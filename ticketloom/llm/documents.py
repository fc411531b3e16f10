"""Shared helpers for corpus operators: input preparation, normalisation and size-limited Arrow batches."""

import gc
import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, max_by, struct, translate
from pyspark.sql.types import StructType

from ticketloom.operators.joins import broadcast_if_small
from ticketloom.sources.tables import repartition_small_scan

BATCH_BYTES = 2**20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null ``doc_id``, choosing the text that sorts last and preserving all columns.

    The duplicate check reads only the id column, so a table without duplicates is not shuffled.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if (
        valid_docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return valid_docs
    return (
        valid_docs.groupBy("doc_id")
        .agg(max_by(struct("*"), text_or_empty()).alias("row"))
        .select("row.*")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text`` with unique ids and no nulls, in enough partitions to use every core."""
    return repartition_small_scan(
        deduplicate_by_id(
            docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        )
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialized table ``excluded_docs`` on ``doc_id``, preserving all columns.

    The excluded ids are broadcast if their measured size allows, which avoids shuffling the documents.
    """
    unique_docs = deduplicate_by_id(docs)
    excluded_ids = broadcast_if_small(
        excluded_docs.select(col("doc_id").alias("dropped_id"))
    )
    return unique_docs.join(
        excluded_ids, unique_docs["doc_id"] == excluded_ids["dropped_id"], "anti"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, regardless of the JVM's locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold(n_folds: int) -> Column:
    """Assign each document a 0-based fold from the CRC-32 of its id string. Deterministic across clusters."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches that Spark sends to Python, unless the session already sets a limit.

    By default a batch of documents takes up to 64 MB, and several copies of it are held off-heap.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, BATCH_BYTES)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow`` to batches split by ``limit_batch_bytes``.

    Python workers are reused across tasks, so unused memory is released afterwards.
    """

    def process_partition(batches: Batches) -> Batches:
        yield from function(limit_batch_bytes(batches))
        gc.collect()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def limit_batch_bytes(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches so that each holds at most ``BATCH_BYTES`` of ``text`` plus one extra row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = np.unique(
            (np.cumsum(sizes) - sizes) // BATCH_BYTES, return_index=True
        )[1].tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
