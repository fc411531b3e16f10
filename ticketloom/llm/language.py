"""Word-level language identification that can detect code-switched texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    struct,
    substr,
    xxhash64,
)

from ticketloom.llm.arrays import ranges
from ticketloom.llm.crf import ChainModel
from ticketloom.llm.documents import (
    limit_arrow_batches,
    map_batches,
    deduplicate_by_id,
    limit_batch_bytes,
    texts,
    text_or_empty,
)
from ticketloom.llm.words import TokenizedTexts
from ticketloom.sources.tables import repartition_small_scan

UNDETERMINED = "und"
PASSAGE_CHARS = (30, 500)
PREDICTION_SCHEMA = "lang_pred string, score double, labelled double"
WORD_LABEL_SCHEMA = (
    "doc_id bigint, position bigint, word string, lang string, probability double"
)


@dataclass(frozen=True)
class LanguageTagger:
    """A conditional random field that labels every word with one of ``languages``.

    In all methods, a text that is null, empty or has no letters is ``und`` with score 0, as is every text if there
    was no training data. Long texts are not truncated, and ties go to the first language in sorted order.
    Empty input returns no rows. Rows with a null id are dropped, duplicate ids count once, and predictions depend
    only on the text column.
    """

    languages: tuple[str, ...]
    model: ChainModel

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, max_passages: int = 6000
    ) -> "LanguageTagger":
        """Train on ``doc_id, text, lang``, ignoring rows without a language or text.

        Takes a hash-based sample of at most ``max_passages`` documents, balanced across languages, and extracts one
        passage of up to 500 characters from each. The passages are concatenated into code-switched chains.
        """
        training_df = labelled_docs.select(
            "doc_id", text_or_empty().alias("text"), col("lang").cast("string")
        )
        sample = _sample_passages(training_df.filter("lang IS NOT NULL"), max_passages)
        languages = tuple(sorted({lang for _, lang in sample}))
        labels = np.array([languages.index(lang) for _, lang in sample], int)
        return cls(
            languages,
            ChainModel.fit(
                [passage for passage, _ in sample], labels, max(len(languages), 1)
            ),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, lang_pred, score``: the language with the largest expected share of words, and that share."""
        predictions = texts(docs).withColumn(
            "verdict", self._verdict(docs.sparkSession)
        )
        return predictions.select("doc_id", "verdict.lang_pred", "verdict.score")

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.65, wanted: list[str] | None = None
    ) -> DataFrame:
        """Keep documents whose predicted language is in ``wanted`` and covers at least ``min_score`` of the words.

        The filter preserves all columns and needs no shuffle. Each word counts towards its most likely language, so
        texts are dropped for mixing languages, not for being too short to classify confidently. A tagger with no
        training data drops only texts without letters.
        """
        df = repartition_small_scan(deduplicate_by_id(docs))
        if not self.languages:
            return df.filter(text_or_empty().rlike(r"\p{L}"))
        df = df.select(
            struct("*").alias("row"), self._verdict(docs.sparkSession).alias("verdict")
        )
        is_target_language = col("verdict.lang_pred").isin(
            list(self.languages) if wanted is None else wanted
        )
        return df.filter(
            is_target_language & (col("verdict.labelled") >= min_score)
        ).select("row.*")

    def label_words(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, position, word, lang, probability`` for each word, with 0-based positions."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(self.model))
        label_names = self._names()

        def label_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = TokenizedTexts(batch["text"].to_pylist())
                posteriors = ChainModel(*broadcast_model.value).posteriors(words)
                yield pa.record_batch(
                    {
                        "doc_id": np.repeat(batch["doc_id"].to_numpy(), words.per_text),
                        "position": ranges(
                            np.zeros_like(words.per_text), words.per_text
                        ),
                        "word": pa.array(words.strings(), pa.string()).take(
                            words.tokens
                        ),
                        "lang": pa.array(label_names).take(posteriors.argmax(axis=1)),
                        "probability": posteriors.max(axis=1)
                        .clip(0, 1)
                        .astype(np.float64),
                    }
                )

        return map_batches(texts(docs), label_batches, WORD_LABEL_SCHEMA)

    def _names(self) -> list[str]:
        return [*self.languages, UNDETERMINED]

    def _verdict(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(tuple(self.model))
        label_names = self._names()

        def predict_batch(batch: pa.RecordBatch) -> pa.StructArray:
            words = TokenizedTexts(batch["text"].to_pylist())
            doc_indices = np.repeat(np.arange(len(batch)), words.per_text)
            posteriors = ChainModel(*broadcast_model.value).posteriors(words)
            expected_counts = np.column_stack(
                [
                    np.bincount(doc_indices, column, len(batch))
                    for column in posteriors.T
                ]
            )
            is_known = (words.per_text > 0) & (len(label_names) > 1)
            predicted_labels = np.where(
                is_known, expected_counts.argmax(axis=1), len(label_names) - 1
            )
            scores = (
                is_known
                * expected_counts.max(axis=1)
                / np.maximum(expected_counts.sum(axis=1), 0.5)
            )
            n_matching_words = np.bincount(
                doc_indices[posteriors.argmax(axis=1) == predicted_labels[doc_indices]],
                minlength=len(batch),
            )
            columns = [
                pa.array(label_names).take(predicted_labels),
                scores.round(4),
                n_matching_words / np.maximum(words.per_text, 1),
            ]
            return pa.StructArray.from_arrays(
                columns, ["lang_pred", "score", "labelled"]
            )

        @arrow_udf(PREDICTION_SCHEMA)
        def predict_language(column: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    predict_batch(batch)
                    for batch in limit_batch_bytes([pa.record_batch({"text": column})])
                ]
            )

        limit_arrow_batches(spark)
        # Mark the UDF nondeterministic so it runs once per row; Spark would otherwise re-evaluate it in a filter on its result.
        return predict_language.asNondeterministic()(text_or_empty())


def _sample_passages(docs: DataFrame, limit: int) -> list[tuple[str, str]]:
    """Sample at most ``limit`` ``(passage, lang)`` pairs, in a pseudo-random order that mixes the languages."""
    counts_by_lang = dict(docs.groupBy("lang").count().take(limit + 1))
    if len(counts_by_lang) > limit:
        raise ValueError(
            f"there are more languages than the {limit} passages that training may use"
        )
    if not counts_by_lang:
        return []
    lang_doc_count = map_from_arrays(
        lit(list(counts_by_lang)), lit(list(counts_by_lang.values()))
    )[col("lang")]

    def hash_doc_id(salt: str, modulus: Column | int) -> Column:
        return pmod(xxhash64("doc_id", lit(salt)), lit(modulus))

    sampled_docs = docs.filter(
        hash_doc_id("row", lang_doc_count) < limit // len(counts_by_lang)
    ).filter("text != ''")
    length = (
        PASSAGE_CHARS[0] + hash_doc_id("length", PASSAGE_CHARS[1] - PASSAGE_CHARS[0])
    ).cast("int")
    start = (
        1 + hash_doc_id("start", greatest(F.length("text") - length, lit(1)))
    ).cast("int")
    passages = sampled_docs.select(
        hash_doc_id("order", 2**62), substr("text", start, length), "lang"
    ).distinct()
    return [
        (passage, lang) for _, passage, lang in passages.orderBy(1, 2, 3).take(limit)
    ]
