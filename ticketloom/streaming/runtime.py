"""Shared streaming utilities: sources, exact deduplication and the sink protocol.

Feeds contain duplicates and arbitrarily late rows, so no job sets a watermark, which would drop data. Spark may
replay a micro-batch after a restart, so every sink write is idempotent.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketloom.schemas import TABLE_TYPES, to_ddl
from ticketloom.sources.workspace import discarding_intermediates, materialize

BYTES_PER_CORE = 256 * 2**20
# State grows with the number of IDs, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, using the declared schema of ``table``.

    Any backlog is processed in micro-batches of bounded size.
    """
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    # Use a glob pattern so the path can be either a single file or a directory.
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how late or how often duplicates arrive.

    Spark's streaming deduplication has no map-side combine. Each task therefore drops duplicates within its Arrow
    batches before the shuffle, so that a hot key does not overload a single state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def start(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
    stateful: bool = True,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``sink``, along with the batch ID.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it processes all
    available data and terminates.

    A ``stateful`` stream's batch must be evaluated exactly once, which commits its state, so it is materialized first.
    It is read back in the caller's session, because a stateful stream's session has adaptive query execution disabled.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with discarding_intermediates(spark):
            sink(
                materialize(batch, "micro-batch", reader=spark) if stateful else batch,
                batch_id,
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _use_state_store_defaults(spark):
        return writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so that a query copies them at startup."""
    defaults = dict(STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
