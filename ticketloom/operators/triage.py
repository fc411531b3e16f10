"""Predict ticket priorities and draft answers from the knowledge base."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from ticketloom.functions.answers import INSTRUCTIONS, overlap_score, prompt
from ticketloom.functions.text import text_key
from ticketloom.operators.classifier import PriorityModel
from ticketloom.operators.encoders import Encoder, HashedWords
from ticketloom.operators.generation import AnswerStore, LanguageModel
from ticketloom.operators.joins import lookup_join
from ticketloom.operators.knowledge import KnowledgeIndex
from ticketloom.operators.offline_replies import QUOTING_MODEL
from ticketloom.operators.retrieval import NEIGHBOURS, InvertedIndex, contexts
from ticketloom.sources.layout import INDEX_FOLDER, MODEL_FOLDER, REPLY_FOLDER
from ticketloom.sources.store import Table
from ticketloom.sources.workspace import materialize


def draft_answers(
    tickets: DataFrame,
    row_key: str,
    index: KnowledgeIndex,
    answer_store: AnswerStore | None,
    k: int = NEIGHBOURS,
    with_prompts: bool = False,
    approximate: bool = False,
) -> DataFrame:
    """Add ``answer``, ``error_message`` and ``overlap_score``. Tickets are retained even if generation fails.

    Retrieval, generation and scoring run once per distinct description. ``with_prompts`` also adds the ``context``
    and ``prompt`` columns. If ``answer_store`` is None, no model is called and the first three columns are null. With
    ``approximate``, chunks are retrieved through the ``InvertedIndex``.
    """
    chunks, posting_lists = (
        InvertedIndex(index).current() if approximate else (index.chunks(), None)
    )
    issues_df = materialize(
        contexts(tickets, "short_description", chunks, index.encoder, k, posting_lists),
        "contexts",
    )
    null_answer_cols = dict.fromkeys(
        ["answer", "error_message"], lit(None).cast("string")
    )
    prompt_col = prompt(
        "issue", "context", answer_store.instructions if answer_store else INSTRUCTIONS
    ).alias("prompt")
    drafts_df = (
        answer_store.answer(issues_df, "issue")
        if answer_store
        else issues_df.withColumns(null_answer_cols)
    ).select(
        text_key("issue").alias("_issue_key"),
        "answer",
        "error_message",
        overlap_score("issue", "answer").alias("overlap_score"),
        *(["context", prompt_col] if with_prompts else []),
    )
    keyed_tickets = tickets.withColumn("_issue_key", text_key("short_description"))
    return lookup_join(
        keyed_tickets, materialize(drafts_df, "drafts"), ["_issue_key"], row_key
    ).drop("_issue_key")


@dataclass(frozen=True)
class Triage:
    """Triage pipeline combining a deployment's saved classifier, knowledge index and language model."""

    classifier: PriorityModel
    index: KnowledgeIndex
    answers: AnswerStore
    k: int = NEIGHBOURS
    approximate: bool = False

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        encoder: Encoder = HashedWords(),
        model: LanguageModel = QUOTING_MODEL,
        k: int = NEIGHBOURS,
        approximate: bool = False,
    ) -> "Triage":
        """Load a deployment. Raises unless it has a saved classifier and an index that matches the encoder.

        ``approximate`` search also requires a calibrated ``InvertedIndex``.
        """
        index = KnowledgeIndex.open(spark, f"{folder}/{INDEX_FOLDER}", encoder)
        if approximate and not InvertedIndex(index).exists():
            raise FileNotFoundError(
                f"the index in {folder} has not been calibrated for approximate search"
            )
        classifier = PriorityModel.load(spark, f"{folder}/{MODEL_FOLDER}")
        return cls(
            classifier,
            index,
            AnswerStore(spark, f"{folder}/{REPLY_FOLDER}", model),
            k,
            approximate,
        )

    def run(self, tickets: DataFrame, row_key: str) -> DataFrame:
        """Add the output columns of ``draft_answers`` and ``PriorityModel.score``. The two steps are independent."""
        answered_df = draft_answers(
            tickets,
            row_key,
            self.index,
            self.answers,
            self.k,
            approximate=self.approximate,
        )
        return self.prioritize(answered_df)

    def prioritize(self, tickets: DataFrame) -> DataFrame:
        """Add the output columns of ``PriorityModel.score``.

        Raises ``ValueError`` if there are tickets to score but the classifier had no training data.
        """
        if not self.classifier.classes and not tickets.isEmpty():
            raise ValueError(
                "the classifier had no training rows, so it cannot give tickets a priority"
            )
        return self.classifier.score(tickets)


class TriageResultStore(Table):
    """Table of triage results, partitioned by predicted priority."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by=["predicted_priority"])

    def read(self) -> DataFrame:
        """Read the results, restoring empty-string partition values that Spark reads back as null."""
        return (
            super()
            .read()
            .withColumn("predicted_priority", coalesce("predicted_priority", lit("")))
        )
