"""Predefined corpus jobs. Each applies one operator to a full table in a data directory and reports per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    isnotnull,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from ticketloom.llm.decontamination import find_contamination
from ticketloom.llm.documents import fold
from ticketloom.llm.exact_dedup import find_exact_duplicates
from ticketloom.llm.language import LanguageTagger
from ticketloom.llm.near_dedup import find_near_duplicates
from ticketloom.llm.near_links import SimilaritySettings
from ticketloom.llm.packing import pack_documents
from ticketloom.llm.pii import find_pii
from ticketloom.llm.pii_candidates import STRICT_KINDS
from ticketloom.llm.secret_scan import PLAINTEXT_KINDS, find_secrets
from ticketloom.llm.token_counts import count_tokens
from ticketloom.llm.tokenizing import tokenizer_path
from ticketloom.llm.toxicity import ToxicityModel
from ticketloom.sources.tables import get_table_path

NEAR_DUPLICATE_SETTINGS = SimilaritySettings(shingle_words=4, percent=80)
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``benchmark``, ``labels`` or ``conversations``."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by 80% overlap in four-word shingles, keeping the smallest id in each cluster."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"), NEAR_DUPLICATE_SETTINGS
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring ASCII case, keeping the largest id in each group."""
    return find_exact_duplicates(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language tagger on 75% of the documents and predict the language of every document."""
    docs = read(spark, data_dir, "documents")
    held_out = fold(4) == 2
    predictions = LanguageTagger.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching items."""
    return find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, aiming to minimise the number of sequences."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        read(spark, data_dir, "documents"), tokenizer_file, SEQUENCE_TOKENS
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than 512 tokens."""
    tokenizer_file = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read(spark, data_dir, "documents"), tokenizer_file, cache_dir)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels and score all documents."""
    docs = read(spark, data_dir, "documents")
    held_out = fold(5) == 0
    scores = ToxicityModel.fit(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values."""
    docs = read(spark, data_dir, "documents")
    return span_report(docs, find_secrets(docs), PLAINTEXT_KINDS)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of PII in each document without exposing the values."""
    docs = read(spark, data_dir, "documents")
    return span_report(docs, find_pii(docs), STRICT_KINDS)


def span_report(docs: DataFrame, spans: DataFrame, base_kinds: list[str]) -> DataFrame:
    """Return, per document, ``n_<kind>`` counts and a span digest for ``base_kinds``, plus all ``spans`` as a string.

    Spans are formatted as ``kind:start:end`` and sorted by start, then in ``base_kinds`` order, with other kinds last.
    """
    rank = array_position(array_append(lit(base_kinds), col("kind")), col("kind"))
    entry = struct(
        "start",
        rank.alias("rank"),
        concat_ws(":", "kind", "start", "end").alias("text"),
    )

    def format_spans(condition: Column) -> Column:
        return array_join(sort_array(collect_list(when(condition, entry)))["text"], ",")

    doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    return (
        doc_ids.join(spans, "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *(count_if(col("kind") == kind).alias(f"n_{kind}") for kind in base_kinds),
            sha2(format_spans(col("kind").isin(base_kinds)), 256).alias("base_sha256"),
            format_spans(isnotnull("kind")).alias("spans"),
        )
    )
