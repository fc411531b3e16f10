"""Incrementally update the knowledge index from a stream of file edits."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ticketloom.operators.knowledge import KnowledgeIndex
from ticketloom.streaming.runtime import start


def start_edit_stream(
    edits: DataFrame,
    index: KnowledgeIndex,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of puts and deletes into the index.

    The index records each file's latest edit, so the stream needs no state of its own to ignore late, duplicate
    or replayed edits.
    """
    return start(
        edits,
        lambda batch, _: index.apply_edits(batch),
        checkpoint,
        interval,
        stateful=False,
    )
