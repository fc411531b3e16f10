"""Chunk, embed, index and refresh the knowledge base."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ticketloom.operators.chunking import Chunking, chunk_documents
from ticketloom.operators.encoders import Encoder, HashedWords
from ticketloom.operators.knowledge import (
    KnowledgeIndex,
    diff_chunks,
    estimate_chunking_costs,
)
from ticketloom.sources.layout import INDEX_FOLDER
from ticketloom.sources.markdown import read_documents, select_documents
from ticketloom.sources.store import Table
from ticketloom.sources.tables import read_table, repartition_small_scan
from ticketloom.sources.workspace import leaves_no_intermediates, resolve_output_folder

CHUNKING_GRID = (Chunking(250, 25), Chunking(500, 50), Chunking(1000, 100))


def listed_documents(files: DataFrame) -> DataFrame:
    """Return ``source`` and ``text`` for each document in a scan of the knowledge base file listing."""
    return select_documents(repartition_small_scan(files.select("source", "text")))


def build_index_from_listing(
    spark: SparkSession, folder: str, out_dir: str, encoder: Encoder
) -> KnowledgeIndex:
    """Index the documents in the data folder's ``kb_files`` table, overwriting any existing index."""
    documents = listed_documents(read_table(spark, folder, "kb_files"))
    return KnowledgeIndex.build(documents, f"{out_dir}/{INDEX_FOLDER}", encoder)


def load_or_build_index(
    spark: SparkSession,
    folder: str,
    path: str,
    encoder: Encoder,
    chunking: Chunking = Chunking(),
) -> KnowledgeIndex:
    """Load the index at ``path``, including applied edits, or build it from the data folder if it does not exist."""
    if Table(spark, path).exists():
        return KnowledgeIndex.open(spark, path, encoder)
    return KnowledgeIndex.build(
        listed_documents(read_table(spark, folder, "kb_files")), path, encoder, chunking
    )


@leaves_no_intermediates
def index_folder(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    encoder: Encoder = HashedWords(),
    chunking: Chunking = Chunking(),
) -> DataFrame:
    """Index the Markdown files under ``folder``, overwriting any existing index, and return the stored chunks."""
    index = KnowledgeIndex.build(
        read_documents(spark, folder), f"{out_dir}/{INDEX_FOLDER}", encoder, chunking
    )
    return index.chunks().select(
        "source", "chunk_no", "chunk_text", "embedder", "vector.*"
    )


def kb_chunking(
    spark: SparkSession, data_dir: str, chunking: Chunking = Chunking()
) -> DataFrame:
    """Split each knowledge base document into chunks for embedding and retrieval.

    Splits on paragraph boundaries where possible, falling back to lines, words and then characters. ``chunk_no`` is
    zero-based.
    """
    chunks = chunk_documents(
        listed_documents(read_table(spark, data_dir, "kb_files")), chunking
    )
    return chunks.withColumn("n_chars", length("chunk_text"))


def chunk_setting_sweep(
    spark: SparkSession, data_dir: str, settings: Sequence[Chunking] = CHUNKING_GRID
) -> DataFrame:
    """Estimate the index size for each chunking configuration without computing embeddings.

    Returns one row per configuration. ``distinct_chunks`` is the number of texts that would be sent to a paid encoder.
    """
    documents = listed_documents(read_table(spark, data_dir, "kb_files"))
    return reduce(
        DataFrame.union,
        (estimate_chunking_costs(documents, chunking) for chunking in settings),
    )


def kb_index_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder = HashedWords(),
) -> DataFrame:
    """Build the knowledge index, apply the logged file edits and return a chunk-level diff.

    Only the latest edit per file is applied, and only edited files are re-embedded. ``chunk_change`` is ``added``,
    ``removed``, ``changed`` or ``kept``.
    """
    index = build_index_from_listing(
        spark, data_dir, resolve_output_folder(spark, out_dir), encoder
    )
    previous_chunks = index.chunks()
    edits = read_table(spark, data_dir, "kb_edits")
    index.apply_edits(edits)
    edited_sources = edits.select("source").distinct()
    return diff_chunks(
        previous_chunks,
        edited_sources,
        index.chunks().join(edited_sources, "source", "semi"),
    )
