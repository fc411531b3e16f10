"""Split billable work into batches so that an interruption loses at most one batch of results."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ticketloom.sources.workspace import materialize

DIGEST_BYTES = 16


def waves(
    df: DataFrame, digest_col: str, batch_size: int, at_least: int = 0
) -> Iterator[DataFrame]:
    """Materialize ``df`` and yield batches of about ``batch_size`` rows, split by ranges of ``digest_col``.

    ``at_least`` is the minimum number of batches. Rows are stored sorted so that each batch reads only its own files.
    """
    materialized_df = materialize(df, "waves")
    num_batches = max(math.ceil(materialized_df.count() / batch_size), at_least)
    keyspace_size = 256**DIGEST_BYTES
    if num_batches > 1:
        materialized_df = materialize(materialized_df.orderBy(digest_col), "waves")
    for batch_index in range(num_batches):
        bounds = (
            batch_index * keyspace_size // num_batches,
            (batch_index + 1) * keyspace_size // num_batches - 1,
        )
        yield materialized_df.filter(
            col(digest_col).between(
                *(lit(bound.to_bytes(DIGEST_BYTES)) for bound in bounds)
            )
        )
