"""Text embedding encoders. The same encoder must embed both the knowledge base and the queries.

An encoder's ``name`` and ``dim`` are stored with the vectors it produces. Null text and text without words
always map to the zero vector.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from ticketloom.concurrency import default_partition_count
from ticketloom.functions.matrices import matrix_to_lists
from ticketloom.functions.text import null_to_empty, text_key
from ticketloom.functions.vectors import dense_vector, hashed_word_vector
from ticketloom.operators.joins import lookup_join
from ticketloom.operators.waves import waves
from ticketloom.operators.word_encoders import WordEncoder
from ticketloom.retries import RetryPolicy
from ticketloom.sources.store import KeyedTable
from ticketloom.sources.workspace import new_intermediate_path, materialize

EmbeddingClient = Callable[[list[str]], Sequence[Sequence[float]]]


class EmbeddingError(RuntimeError):
    """Raised when a model fails to embed some texts. Successful embeddings are still cached."""


@dataclass(frozen=True)
class HashedWords:
    """An offline encoder that produces L2-normalized hashed word counts. Matching is lexical, not semantic."""

    dim: int = 768
    name: str = "hashed-words"
    max_tasks: int | None = None

    def vector(self, text: Column | str) -> Column:
        """Encode a text column as a sparse vector."""
        return hashed_word_vector(text, self.dim)

    def for_questions(self) -> "HashedWords":
        """Return this encoder, since queries and documents are encoded the same way."""
        return self


@dataclass(frozen=True)
class ModelEncoder:
    """An encoder backed by a user-supplied embedding model, hosted or local.

    ``connect`` is called once per task, so clients and credentials are created on the executors. It returns a function
    that maps a list of at most ``batch_size`` texts to their vectors. Set ``connect_questions`` if the model embeds
    queries differently from documents. At most ``max_tasks`` tasks call the model concurrently. Vectors are saved
    after about ``texts_per_task`` texts per task, as ``float`` or ``double`` depending on ``precision``.
    """

    name: str
    dim: int
    connect: Callable[[], EmbeddingClient]
    batch_size: int = 100
    max_tasks: int | None = None
    retries: RetryPolicy = RetryPolicy()
    connect_questions: Callable[[], EmbeddingClient] | None = None
    texts_per_task: int = 20_000
    precision: str = "float"

    def for_questions(self) -> "ModelEncoder":
        """Return the encoder to use for search queries."""
        if self.connect_questions is None:
            return self
        return replace(
            self,
            name=f"{self.name} for questions",
            connect=self.connect_questions,
            connect_questions=None,
        )

    def encode(
        self, client: EmbeddingClient, texts: list[str]
    ) -> tuple[np.ndarray, list[str | None]]:
        """Return a vector and an optional error message per text. Texts in a failed batch are retried individually."""
        vectors = np.zeros(
            (len(texts), self.dim),
            np.float32 if self.precision == "float" else np.float64,
        )
        errors: list[str | None] = [None] * len(texts)

        def embed_batch(indices: Sequence[int], retry_policy: RetryPolicy) -> None:
            try:
                response = np.asarray(
                    retry_policy.call(client, [texts[i] for i in indices]),
                    vectors.dtype,
                )
                if (
                    response.shape != (len(indices), self.dim)
                    or not np.isfinite(response).all()
                ):
                    raise ValueError(
                        f"{self.name} must give {len(indices)} finite vectors of width {self.dim}"
                    )
                vectors[list(indices)] = response
            except Exception as error:
                if len(indices) == 1:
                    errors[indices[0]] = ascii(error)
                    return
                for i in indices:
                    embed_batch([i], RetryPolicy(attempts=1))

        for indices in batched(
            (i for i, text in enumerate(texts) if text.strip()), self.batch_size
        ):
            embed_batch(indices, self.retries)
        return vectors, errors


Encoder = HashedWords | WordEncoder | ModelEncoder


class VectorCache:
    """A per-model embedding cache keyed by text hash, so a restarted job does not pay to embed a text twice.

    ``table`` holds ``_text_key``, the text's latest ``attempt`` number, and either its ``vector`` or the
    ``failed_text`` with an ``error_message``.
    """

    def __init__(self, spark: SparkSession, cache_dir: str, encoder: ModelEncoder):
        self.encoder = encoder
        encoder_hash = hashlib.sha256(
            f"{encoder.name}\n{encoder.dim}".encode()
        ).hexdigest()[:16]
        row_bytes = encoder.dim * (4 if encoder.precision == "float" else 8)
        properties = {"embedder": encoder.name}
        self.table = KeyedTable(
            spark,
            f"{cache_dir}/{encoder_hash}",
            ["_text_key"],
            row_bytes,
            properties=properties,
        )

    def vectors(self, texts_df: DataFrame) -> DataFrame:
        """Return ``_text_key`` and ``vector`` for distinct (``_text_key``, ``text``) rows, embedding cache misses.

        Raises ``EmbeddingError`` if any text fails.
        """
        misses_df = texts_df.withColumn("attempt", lit(1))
        if self.table.exists():
            cached_df = self.table.matching(texts_df).select(
                "_text_key", "attempt", "error_message"
            )
            misses_df = texts_df.join(cached_df, "_text_key", "left").filter(
                "attempt IS NULL OR error_message IS NOT NULL"
            )
            misses_df = misses_df.select(
                *texts_df.columns, (coalesce("attempt", lit(0)) + 1).alias("attempt")
            )
        self._embed(misses_df)
        results_df = self.table.matching(texts_df)
        num_failures, error = results_df.agg(
            count("error_message"), F.min("error_message")
        ).first()
        if num_failures:
            raise EmbeddingError(
                f"{self.encoder.name} failed on {num_failures} texts, for example with {error}"
            )
        return results_df.select("_text_key", "vector")

    def failures(self) -> DataFrame:
        """Return the texts that still have no vector, with their error message and attempt number."""
        return (
            self.table.read()
            .dropna(subset=["error_message"])
            .select("failed_text", "error_message", "attempt")
        )

    def _embed(self, misses_df: DataFrame) -> None:
        encoder = self.encoder
        num_tasks = (
            encoder.max_tasks or self.table.spark.sparkContext.defaultParallelism
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            client = encoder.connect()
            for batch in batches:
                vectors, errors = encoder.encode(client, batch["text"].to_pylist())
                embedded_batch = batch.append_column(
                    "weights", matrix_to_lists(vectors)
                )
                yield embedded_batch.append_column(
                    "error_message", pa.array(errors, pa.string())
                )

        schema = f"_text_key binary, text string, attempt int, weights array<{encoder.precision}>, error_message string"
        has_failed = isnotnull("error_message")
        vector = when(
            ~has_failed, dense_vector(col("weights"), lit(encoder.dim))
        ).alias("vector")
        failed_text = when(has_failed, col("text")).alias("failed_text")
        for df in waves(
            misses_df,
            "_text_key",
            num_tasks * encoder.texts_per_task,
            at_least=not self.table.exists(),
        ):
            responses_df = df.repartition(num_tasks, "_text_key").mapInArrow(
                encode_partition, schema
            )
            self.table.upsert(
                responses_df.select(
                    "_text_key", "attempt", vector, failed_text, "error_message"
                )
            )


def embed(
    df: DataFrame,
    text_col: str,
    encoder: Encoder,
    row_key: Column | str,
    cache: str | None = None,
) -> DataFrame:
    """Add a ``vector`` column with the embedding of ``text_col``.

    Texts are deduplicated before they are sent to a model, and those already in the ``cache`` directory are skipped.
    """
    spark = df.sparkSession
    if isinstance(encoder, HashedWords):
        # Repartition first so that one very large input file does not cause a straggler task.
        repartitioned_df = df.repartition(
            encoder.max_tasks or default_partition_count(spark), row_key
        )
        return repartitioned_df.withColumn("vector", encoder.vector(text_col))
    keyed_df = materialize(
        df.withColumn("_text_key", text_key(null_to_empty(text_col))), "texts"
    )
    texts_df = keyed_df.select(
        "_text_key", null_to_empty(text_col).alias("text")
    ).dropDuplicates(["_text_key"])
    if isinstance(encoder, ModelEncoder):
        vectors_df = VectorCache(
            spark, cache or new_intermediate_path(spark, "paid-vectors"), encoder
        ).vectors(texts_df)
    else:
        vectors_df = encoder.vectors(texts_df)
    return lookup_join(
        keyed_df, materialize(vectors_df, "vectors"), ["_text_key"], row_key
    ).drop("_text_key")
