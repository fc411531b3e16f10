"""Count tokens, caching the results to avoid re-encoding a text with the same tokenizer."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, octet_length, sha2, unhex

from ticketloom.llm.documents import map_batches, texts
from ticketloom.llm.tokenizing import ID_BYTES, TokenizerFile
from ticketloom.operators.joins import fits_broadcast, salted_join
from ticketloom.sources.store import Table
from ticketloom.sources.tables import create_local_df
from ticketloom.sources.workspace import new_intermediate_path, materialize

COUNT_TYPES = {"content_digest": "binary", "n_tokens": "bigint"}


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_dir: str | None = None,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, cache_hit`` per document, without special tokens, truncation or padding.

    Counts are cached in ``cache_dir``, keyed by the SHA-256 of the normalised text and the tokenizer digest. Cache
    misses are deduplicated and encoded, and their counts are appended to the cache atomically. Multiple tokenizers
    and jobs can share a cache. If ``cache_dir`` is omitted, a new cache is used for this call only.

    ``normalise`` is applied before both hashing and encoding. It defaults to the identity function, because
    byte-level tokenizers are sensitive to every byte.

    Null and empty texts have zero bytes and tokens, long texts are not truncated, and empty input returns no rows.
    Rows with a null id are dropped, ids are deduplicated, and extra columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile(spark, tokenizer_file)
    cache = Table(spark, cache_dir or new_intermediate_path(spark, "token-cache"))
    content = texts(docs).withColumns(
        {"n_bytes": octet_length("text"), "text": normalise(col("text"))}
    )
    digest = unhex(sha2("text", 256)).alias("content_digest")
    digests = materialize(
        content.select("doc_id", col("n_bytes").cast("long"), digest), "content-digests"
    )
    deduped_df = digests.groupBy("content_digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    cache_lookup = materialize(
        deduped_df.join(_stored(cache, tokenizer), "content_digest", "left"),
        "cached-counts",
    )

    misses = cache_lookup.filter("n_tokens IS NULL").select("doc_id")
    if not misses.isEmpty():
        new_counts = _compute_token_counts(
            _filter_by_ids(content, misses, digests.select("doc_id")).select(
                digest, "text"
            ),
            tokenizer,
        )
        cache.append(new_counts.withColumn("tokenizer_digest", lit(tokenizer.digest)))
    counts = cache_lookup.selectExpr(
        "content_digest", "copies", "n_tokens IS NOT NULL AS cache_hit"
    )
    counts = counts.join(_stored(cache, tokenizer), "content_digest", "left")
    joined_df = salted_join(
        digests, counts, ["content_digest"], "doc_id", size="copies"
    )
    return joined_df.select("doc_id", "n_bytes", "n_tokens", "cache_hit")


def _filter_by_ids(
    df: DataFrame, target_ids: DataFrame, all_ids: DataFrame
) -> DataFrame:
    """Filter to ``target_ids``. Texts are shuffled only if neither those ids nor their complement can be broadcast.

    A warm cache leaves few texts to encode (semi join), and a cold cache leaves few to skip (anti join).
    """
    ids, join_type = target_ids, "semi"
    if 2 * target_ids.count() > all_ids.count():
        ids = materialize(all_ids.join(target_ids, "doc_id", "anti"), "skipped-ids")
        join_type = "anti"
    return df.join(broadcast(ids) if fits_broadcast(ids) else ids, "doc_id", join_type)


def _stored(cache: Table, tokenizer: TokenizerFile) -> DataFrame:
    """Read this tokenizer's cached counts, deduplicated because concurrent jobs may have appended the same entry."""
    if not cache.exists():
        return create_local_df(cache.spark, [], COUNT_TYPES)
    cached_counts = cache.read().filter(col("tokenizer_digest") == tokenizer.digest)
    return cached_counts.groupBy("content_digest").agg(
        F.min("n_tokens").alias("n_tokens")
    )


def _compute_token_counts(df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or tokenizer.open()
            counts = pc.divide(pc.binary_length(encode(batch["text"])), ID_BYTES)
            yield pa.record_batch([batch["content_digest"], counts], list(COUNT_TYPES))

    return map_batches(df, count_batch_tokens, "content_digest binary, n_tokens bigint")
