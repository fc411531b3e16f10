"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last filter
rows and leave every column unchanged. Every stage treats null text as empty, drops rows with a null ``doc_id``,
deduplicates by ``doc_id``, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.llm.decontamination import drop_contaminated
from ticketloom.llm.exact_dedup import drop_exact_duplicates
from ticketloom.llm.language import LanguageTagger
from ticketloom.llm.near_dedup import drop_near_duplicates
from ticketloom.llm.packing import pack_documents
from ticketloom.llm.queries import PACKING_TOKENIZER, SEQUENCE_TOKENS, read
from ticketloom.llm.tokenizing import tokenizer_path
from ticketloom.sources.workspace import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a tagger on the ``lang`` labels and drop documents with no letters or under 65% in their top language.

    Documents with a null ``lang`` are filtered the same way. If none is labeled, only the letter check applies.
    """
    return LanguageTagger.fit(docs).keep_identified(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest ``doc_id`` in each group."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each piece with its position in a packed 2,048-token sequence."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet for the next stage to read."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
