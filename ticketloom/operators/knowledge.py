"""The knowledge index: document chunks and their embeddings, updated incrementally as files are edited."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from ticketloom.functions.text import text_key
from ticketloom.operators.chunking import Chunking, chunk_documents
from ticketloom.operators.encoders import (
    Encoder,
    HashedWords,
    ModelEncoder,
    VectorCache,
    embed,
)
from ticketloom.operators.ranking import latest, filter_new_or_updated
from ticketloom.operators.word_encoders import WordEncoder
from ticketloom.sources.markdown import select_documents
from ticketloom.sources.store import KeyedTable, Table
from ticketloom.sources.workspace import materialize

CHUNK_KEY = ["source", "chunk_no"]
EDIT_VERSION = ["edited_at", "edit_id"]
ENCODER_FOLDER = "encoders"
VECTOR_FOLDER = "paid_vectors"


class EncoderMismatchError(ValueError):
    """The encoder or dimension of the stored vectors differs from that of the query encoder."""


class KnowledgeIndex:
    """A persistent table of chunks and vectors that records its encoder and chunk settings.

    Every edited file also has one marker row without a chunk. It records the file's latest edit and acts as a
    tombstone after a delete, so that a late-arriving older edit cannot restore the file. A fitted encoder is stored
    with the index, as is a cache of every vector returned by a model.
    """

    def __init__(
        self, spark: SparkSession, path: str, encoder: Encoder, chunking: Chunking
    ):
        self.encoder, self.chunking = encoder, chunking
        properties = {
            "embedder": encoder.name,
            "dim": encoder.dim,
            "chunking": asdict(chunking),
        }
        self.table = KeyedTable(spark, path, ["source"], properties=properties)

    @classmethod
    def build(
        cls,
        documents_df: DataFrame,
        path: str,
        encoder: Encoder = HashedWords(),
        chunking: Chunking = Chunking(),
    ) -> "KnowledgeIndex":
        """Chunk and embed all documents, overwriting any existing index at ``path``."""
        index = cls(documents_df.sparkSession, path, encoder, chunking)
        null_version_cols = lit(None).cast("timestamp_ntz").alias("edited_at"), lit(
            None
        ).cast("bigint").alias("edit_id")
        index._replace(
            index._embedded(
                chunk_documents(
                    documents_df.select("source", "text", *null_version_cols), chunking
                )
            )
        )
        return index

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, encoder: Encoder | None = HashedWords()
    ) -> "KnowledgeIndex":
        """Open a stored index. Raises if it is missing or was built with a different encoder name or dimension.

        If ``encoder`` is None, the fitted encoder stored with the index is loaded.
        """
        properties = Table(spark, path).stored_properties()
        encoder = encoder or WordEncoder.load(
            spark, f"{path}/{ENCODER_FOLDER}/{properties['embedder']}"
        )
        index = cls(spark, path, encoder, Chunking(**properties["chunking"]))
        index._check_encoder()
        return index

    def chunks(self) -> DataFrame:
        """Return ``source``, ``chunk_no``, ``chunk_text``, ``embedder``, ``vector`` and the file's edit version."""
        self._check_encoder()
        return self.table.read().filter(isnotnull("chunk_no"))

    def snapshot(self) -> tuple[list[str], DataFrame]:
        """Return the names of the live commits and the ``chunks`` of exactly those commits."""
        while True:
            live_commits, chunks_df = self.table.log.live(), self.chunks()
            if self.table.log.live() == live_commits:
                return [commit.name for commit in live_commits], chunks_df

    def copy_to(self, path: str) -> "KnowledgeIndex":
        """Overwrite the index at ``path`` with a copy of this one, without re-embedding."""
        target = KnowledgeIndex(self.table.spark, path, self.encoder, self.chunking)
        target._replace(self.table.read())
        return target

    def migrate(self, encoder: Encoder) -> "KnowledgeIndex":
        """Re-embed the stored chunks with another encoder, then switch the index to it in a single commit.

        If a model fails on any text, ``EmbeddingError`` is raised and the index is unchanged. A retry only embeds
        texts that have no vector yet; see ``paid_vectors`` for the errors. Edits merged during the migration are
        also embedded before the switch.
        """
        migrated = KnowledgeIndex(
            self.table.spark, self.table.log.path, encoder, self.chunking
        )
        while not migrated._is_current():
            live_commits = self.table.log.live()
            df = self.table.read().drop("vector", "embedder")
            chunks_df = migrated._embedded(df.filter(isnotnull("chunk_no")))
            if self.table.log.live() == live_commits:
                migrated._replace(
                    chunks_df.unionByName(
                        df.filter(isnull("chunk_no")), allowMissingColumns=True
                    )
                )
        return migrated

    def paid_vectors(self, encoder: ModelEncoder) -> VectorCache:
        """Return the cache of a model's embedding results for this index."""
        return VectorCache(
            self.table.spark, f"{self.table.log.path}/{VECTOR_FOLDER}", encoder
        )

    def apply_edits(self, edits_df: DataFrame) -> None:
        """Merge puts and deletes in a single commit. Only files with an edit newer than the stored one are embedded."""
        self._check_encoder()
        applied_df = self.table.matching(edits_df).filter(isnull("chunk_no"))
        updates_df = materialize(
            filter_new_or_updated(
                get_latest_edits(edits_df), applied_df, ["source"], EDIT_VERSION
            ),
            "edits",
        )
        if not updates_df.isEmpty():
            chunks_df = self._embedded(
                chunk_documents(select_documents(updates_df), self.chunking)
            )
            self.table.upsert(
                chunks_df.unionByName(updates_df.drop("text"), allowMissingColumns=True)
            )

    def _is_current(self) -> bool:
        properties = self.table.stored_properties()
        return (properties["embedder"], properties["dim"]) == (
            self.encoder.name,
            self.encoder.dim,
        )

    def _check_encoder(self) -> None:
        """Validate the encoder. Call before every use, as another job may rebuild the index while a stream runs."""
        if not self._is_current():
            properties = self.table.stored_properties()
            expected = (self.encoder.name, self.encoder.dim)
            raise EncoderMismatchError(
                f"{self.table.log.path} was made with {properties}, not with {expected}"
            )

    def _embedded(self, chunks_df: DataFrame) -> DataFrame:
        embedded_df = embed_chunks(
            chunks_df, self.encoder, f"{self.table.log.path}/{VECTOR_FOLDER}"
        )
        return embedded_df.withColumn("embedder", lit(self.encoder.name))

    def _replace(self, df: DataFrame) -> None:
        """Overwrite the index. A fitted encoder is saved first, so that readers never see an index without it."""
        if isinstance(self.encoder, WordEncoder):
            self.encoder.save(
                f"{self.table.log.path}/{ENCODER_FOLDER}/{self.encoder.name}"
            )
        self.table.replace(df)


def embed_chunks(
    chunks_df: DataFrame, encoder: Encoder, cache_path: str | None = None
) -> DataFrame:
    """Add a ``vector`` column with each chunk's embedding."""
    return embed(chunks_df, "chunk_text", encoder, struct(*CHUNK_KEY), cache_path)


def resolve_edits(edits_df: DataFrame) -> DataFrame:
    """Return each put and delete with the file's resulting ``text``, which is null for a delete."""
    edit_kind = col("edit_kind")
    valid_df = edits_df.filter(edit_kind.isin("put", "delete"))
    return valid_df.select(
        "source", *EDIT_VERSION, when(edit_kind == "put", col("text")).alias("text")
    )


def get_latest_edits(edits_df: DataFrame) -> DataFrame:
    """Return the latest ``resolve_edits`` record for each ``source``."""
    return latest(resolve_edits(edits_df), ["source"], EDIT_VERSION)


def diff_chunks(
    old_df: DataFrame, edited_sources_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Label every chunk from before or after a set of edits as added, removed, changed or kept.

    ``new_df`` holds the new chunks of the files in ``edited_sources_df``. Only the chunks of those files are compared.
    """
    old_df = old_df.select(*CHUNK_KEY, "chunk_text")
    before_df = old_df.join(edited_sources_df, "source", "semi").withColumnRenamed(
        "chunk_text", "old_text"
    )
    change_type = (
        when(isnull("old_text"), "added")
        .when(isnull("chunk_text"), "removed")
        .when(col("old_text") != col("chunk_text"), "changed")
        .otherwise("kept")
    )
    diff_df = before_df.join(
        new_df.select(*old_df.columns), CHUNK_KEY, "full"
    ).withColumn("chunk_change", change_type)
    unedited_df = old_df.join(edited_sources_df, "source", "anti").withColumn(
        "chunk_change", lit("kept")
    )
    return (
        diff_df.drop("old_text")
        .unionByName(unedited_df)
        .select(*CHUNK_KEY, "chunk_change", "chunk_text")
    )


def estimate_chunking_costs(documents_df: DataFrame, chunking: Chunking) -> DataFrame:
    """Return a one-row summary of the index size and the number of texts to embed for these chunk settings."""
    chunks_df = chunk_documents(documents_df.select("text"), chunking)
    length = F.length("chunk_text")
    return chunks_df.select(
        "chunk_no", length.alias("chars"), text_key("chunk_text").alias("key")
    ).agg(
        lit(chunking.size).alias("chunk_size"),
        lit(chunking.overlap).alias("chunk_overlap"),
        count_if(col("chunk_no") == 0).alias("documents"),
        count_if(col("chunk_no") == 1).alias("split_documents"),
        count("*").alias("chunks"),
        count_distinct("key").alias("distinct_chunks"),
        coalesce(F.sum("chars"), lit(0)).alias("total_chars"),
        avg("chars").alias("mean_chars"),
        F.max("chars").alias("max_chars"),
    )
