"""Encoders fitted on a knowledge base. Each word gets its own vector index, with no limit on vocabulary size.

The fitted weights are kept in a DataFrame, and texts are embedded by joining their tokens to it.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    isnotnull,
    least,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ticketloom.concurrency import partition_count_for_size
from ticketloom.functions.text import lower, null_to_empty, words
from ticketloom.functions.vectors import l2_normalise
from ticketloom.operators.joins import lookup_join, measure_table_bytes
from ticketloom.operators.ranking import with_row_index, top_n_per_group
from ticketloom.sources.store import Table
from ticketloom.sources.workspace import materialize

# Match alphanumeric tokens, keeping codes such as F18-215 intact and excluding surrounding punctuation.
BARE_WORD_PATTERN = r"(?U)\w++(?:[-']\w++)*+"
# Co-occurrence window radius, associated words kept per word, and the fraction of the word's weight they receive.
CONTEXT_WORDS = 5
COMPANIONS = 3
COMPANION_WEIGHT = 0.3
# Approximate memory needed to aggregate a text's tokens, as a multiple of the text's size.
WORD_ROWS_FACTOR = 24


@dataclass(frozen=True)
class WordEncoder:
    """Sparse encoder backed by a ``table`` of ``document`` and ``question`` weights per ``word`` and ``slot``.

    A text's vector is the L2-normalised sum of its word weights. Out-of-vocabulary words are ignored. ``name``
    includes a hash of the table, so an index rejects searches that use a differently fitted encoder.
    """

    name: str
    dim: int
    table: DataFrame
    bare_words: bool
    mode: str = "document"

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordEncoder":
        """Load the encoder saved at ``path``. Raises ``FileNotFoundError`` if it does not exist."""
        stored_table = Table(spark, path)
        return cls(table=stored_table.read(), **stored_table.stored_properties())

    def save(self, path: str) -> None:
        """Save the encoder to ``path`` so that other processes can load it."""
        properties = {"name": self.name, "dim": self.dim, "bare_words": self.bare_words}
        Table(self.table.sparkSession, path, properties=properties).replace(self.table)

    def for_questions(self) -> "WordEncoder":
        """Return a copy that encodes search queries using the ``question`` weights."""
        return replace(self, mode="question")

    def vectors(self, texts: DataFrame) -> DataFrame:
        """Encode distinct (``_text_key``, ``text``) rows as (``_text_key``, ``vector``) rows.

        Texts are repartitioned based on their estimated tokenized size so that each task can aggregate in memory.
        """
        num_partitions = partition_count_for_size(
            texts.sparkSession, WORD_ROWS_FACTOR * measure_table_bytes(texts)
        )
        texts = texts.repartition(num_partitions, "_text_key")
        tokens_df = texts.select(
            "_text_key", explode_outer(_tokenize("text", self.bare_words)).alias("word")
        )
        weighted_df = lookup_join(
            tokens_df,
            self.table.select("word", "slot", self.mode),
            ["word"],
            "_text_key",
        )
        slot_weights = weighted_df.groupBy("_text_key", "slot").agg(
            F.sum(self.mode).alias("weight")
        )
        entries = sort_array(
            collect_list(when(isnotnull("slot"), struct("slot", "weight")))
        )
        weights = l2_normalise(col("entries.weight")).alias("weights")
        vector = struct(
            lit(self.dim).alias("dim"), col("entries.slot").alias("slots"), weights
        )
        return (
            slot_weights.groupBy("_text_key")
            .agg(entries.alias("entries"))
            .select("_text_key", vector.alias("vector"))
        )


def fit_rare_words(chunks: DataFrame) -> WordEncoder:
    """Fit an encoder that uses term frequency for documents and TF-IDF for questions.

    The IDF of a word that occurs in n of N chunks is ln(1 + N / n).
    """
    vocabulary = _build_vocabulary(
        materialize(
            chunks.select(_tokenize("chunk_text", False).alias("words")), "words"
        )
    )
    weights_df = vocabulary.select(
        "word", "slot", lit(1.0).alias("document"), col("rarity").alias("question")
    )
    return _build_encoder("rare-words", weights_df, bare_words=False)


def fit_associated_words(chunks: DataFrame) -> WordEncoder:
    """Fit a TF-IDF encoder that expands each word with its top co-occurring words at a reduced weight.

    This lets a question match a chunk with no words in common. Co-occurrence is scored with the Dice coefficient.
    """
    tokenized_df = materialize(
        chunks.select(_tokenize("chunk_text", True).alias("words")), "words"
    )
    vocabulary = materialize(_build_vocabulary(tokenized_df), "vocabulary")
    window_expr = f"slice(words, greatest(at + 1 - {CONTEXT_WORDS}, 1), least(at, {CONTEXT_WORDS}) + 1 + {CONTEXT_WORDS})"
    positions_df = tokenized_df.select("words", posexplode("words").alias("at", "word"))
    pairs = (
        positions_df.selectExpr("word", f"explode({window_expr}) AS other")
        .filter("word != other")
        .groupBy("word", "other")
    )
    context_vocab = vocabulary.select("word", "slot", "chunks").toDF(
        "other", "other_slot", "other_chunks"
    )
    pairs = lookup_join(
        materialize(pairs.count(), "word-pairs"), vocabulary, ["word"], "other"
    )
    dice = least(2 * col("count") / (col("chunks") + col("other_chunks")), lit(1.0))
    pairs = lookup_join(pairs, context_vocab, ["other"], "word").withColumn(
        "dice", dice
    )
    top_pairs = top_n_per_group(
        pairs, ["word"], [desc("dice"), "other"], COMPANIONS, "_rank"
    )
    expansion_weights = top_pairs.select(
        "word", "other_slot", col("rarity") * col("dice") * COMPANION_WEIGHT
    )
    weights_df = vocabulary.select(
        "word", "slot", col("rarity").alias("document")
    ).union(expansion_weights)
    return _build_encoder(
        "associated-words",
        weights_df.withColumn("question", col("document")),
        bare_words=True,
    )


def _tokenize(text_col: str, bare_words: bool) -> Column:
    return (
        regexp_extract_all(lower(null_to_empty(text_col)), lit(BARE_WORD_PATTERN), 0)
        if bare_words
        else words(null_to_empty(text_col))
    )


def _build_vocabulary(tokenized_df: DataFrame) -> DataFrame:
    """Return each ``word`` with its vector index (``slot``), document frequency (``chunks``) and IDF (``rarity``)."""
    tokens_df = tokenized_df.select(
        lit("").alias("space"), explode(array_distinct("words")).alias("word")
    )
    doc_frequencies = tokens_df.groupBy("space", "word").agg(count("*").alias("chunks"))
    idf = log(1 + tokenized_df.count() / col("chunks")).alias("rarity")
    return with_row_index(doc_frequencies, ["space"], ["word"], "slot").select(
        "word", "slot", "chunks", idf
    )


def _build_encoder(
    encoder_type: str, weights_df: DataFrame, bare_words: bool
) -> WordEncoder:
    weights_df = materialize(weights_df, "word-weights")
    max_slot, digest = weights_df.agg(
        F.max("slot"), bit_xor(xxhash64(*weights_df.columns))
    ).first()
    return WordEncoder(
        f"{encoder_type}-{(digest or 0) % 2**64:016x}",
        (max_slot or 0) + 1,
        weights_df,
        bare_words,
    )
