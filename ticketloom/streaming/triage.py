"""Triage streaming requests, and join priorities and answers that arrive on separate streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from ticketloom.concurrency import run_concurrently
from ticketloom.functions.answers import overlap_score
from ticketloom.operators.encoders import Encoder
from ticketloom.operators.generation import LanguageModel
from ticketloom.operators.joins import broadcast_if_small
from ticketloom.operators.requests import complete_requests, validate_requests
from ticketloom.operators.retrieval import NEIGHBOURS
from ticketloom.operators.score_log import class_name, is_valid_number, with_class_names
from ticketloom.operators.tickets import has_ticket_number
from ticketloom.operators.triage import Triage, TriageResultStore
from ticketloom.schemas import REPORTED_FIELDS, TICKET_COLUMNS
from ticketloom.sources.store import KeyedTable, Table
from ticketloom.sources.workspace import discarding_intermediates, materialize
from ticketloom.streaming.runtime import deduplicate_stream, start


class RequestDesk:
    """Assigns a priority and an answer to each valid form request, exactly once.

    If answer generation fails, the request is queued in ``unanswered`` with its priority and the error. It is retried
    after each subsequent micro-batch until it succeeds and is appended to ``results``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        encoder: Encoder,
        model: LanguageModel,
        k: int = NEIGHBOURS,
        approximate: bool = False,
    ):
        """Load the deployment in ``folder``. Raises unless it has a saved classifier and an index for this encoder."""
        self.triage = Triage.open(spark, folder, encoder, model, k, approximate)
        self.checkpoint = f"{folder}/checkpoints/requests"
        self.results = TriageResultStore(spark, f"{folder}/request_results")
        self.quarantine = Table(spark, f"{folder}/refused_requests")
        self.unanswered = KeyedTable(
            spark, f"{folder}/unanswered_requests", ["request_id"]
        )

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Append accepted requests to ``results``, and rejected ones to ``quarantine`` with their invalid fields."""
        return start(
            deduplicate_stream(requests, "request_id"),
            self._serve,
            self.checkpoint,
            interval,
        )

    def retry(self) -> None:
        """Retry pending requests. Call this only after the stream has processed all available data."""
        with discarding_intermediates(self.results.spark):
            self._retry(self._waiting())

    def _serve(self, requests: DataFrame, batch_id: int) -> None:
        validated = validate_requests(requests)
        pending = self._waiting()
        tag = f"batch{batch_id}"
        run_concurrently(
            requests.sparkSession,
            lambda: self.quarantine.append(
                validated.filter(~col("accepted")).drop("accepted"), tag
            ),
            lambda: self._answer(complete_requests(validated.filter("accepted")), tag),
        )
        self._retry(pending)
        self.quarantine.compact()
        self.results.compact()

    def _waiting(self) -> DataFrame | None:
        pending = (
            self.unanswered.read().dropna(subset=["error_message"])
            if self.unanswered.exists()
            else None
        )
        return None if pending is None or pending.isEmpty() else pending

    def _answer(self, tickets: DataFrame, tag: str = "") -> None:
        """Triage the tickets, writing failures before results so that a crash between the writes loses none."""
        triaged = self.triage.run(tickets, "request_id")
        if not (failed := triaged.dropna(subset=["error_message"])).isEmpty():
            self.unanswered.upsert(
                failed.select(*tickets.columns, "predicted_priority", "error_message")
            )
        submitted_at = col("sys_created_on").alias("submitted_at")
        results = triaged.select(
            "request_id", submitted_at, *REPORTED_FIELDS, "predicted_priority", "answer"
        )
        self.results.append(results.dropna(subset=["answer"]), tag)

    def _retry(self, pending: DataFrame | None) -> None:
        """Retry pending requests that have no result, and clear the error on those that now have one.

        ``results`` is the source of truth, because the job may have stopped before marking a request as resolved.
        """
        if pending is None:
            return
        pending_ids = broadcast_if_small(pending.select("request_id"))

        def read_answered() -> DataFrame:
            return self.results.read().join(pending_ids, "request_id", "semi")

        to_retry = materialize(
            pending.join(read_answered(), "request_id", "anti"), "due"
        )
        self._answer(to_retry.select("request_id", *TICKET_COLUMNS))
        resolved = pending.join(read_answered(), "request_id", "semi")
        self.unanswered.upsert(
            resolved.withColumn("error_message", lit(None).cast("string"))
        )


class ResultJoiner:
    """Maintains the latest score and the latest answer for each run and ticket.

    A stream-stream outer join would need a bound on the delay between the two sides, and would buffer every row.
    Instead, the stored table is the only state, and each micro-batch is merged into the rows with matching keys.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.checkpoint = f"{folder}/checkpoints/joined_results"
        self.latest = KeyedTable(
            spark, f"{folder}/joined_results", ["run_id", "number"]
        )

    def results(self) -> DataFrame:
        """Return one row per run and ticket. Score or call columns are null until that side arrives."""
        columns = (
            "score.score_id",
            "score.predicted_priority",
            "call.call_id",
            "call.answer",
            "call.overlap_score",
        )
        return self.latest.read().select(*self.latest.keys, *columns)

    def start(
        self,
        scores: DataFrame,
        calls: DataFrame,
        runs: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Upsert a result whenever a score or an answer arrives. ``runs`` is a static table."""
        keys = self.latest.keys
        scored = scores.filter(
            has_ticket_number() & is_valid_number("prediction")
        ).drop("label", "probability")
        answered = calls.filter(has_ticket_number() & isnotnull("answer")).drop(
            "context", "error_code"
        )
        # Timestamp and ID are the leading struct fields, so max() selects the latest record.
        score = struct(
            "scored_at",
            "score_id",
            class_name("prediction").alias("predicted_priority"),
        )
        call = struct(
            "called_at",
            "call_id",
            "answer",
            overlap_score("issue", "answer").alias("overlap_score"),
        )
        struct_columns = when(isnull("answer"), score).alias("score"), when(
            isnotnull("answer"), call
        ).alias("call")

        def merge_batch(batch: DataFrame, _: int) -> None:
            rows = with_class_names(batch, runs, "number").select(
                *keys, *struct_columns
            )
            if self.latest.exists():
                rows = rows.unionByName(self.latest.matching(batch))
            self.latest.upsert(
                rows.groupBy(*keys).agg(
                    F.max("score").alias("score"), F.max("call").alias("call")
                )
            )

        events = scored.unionByName(answered, allowMissingColumns=True)
        return start(events, merge_batch, self.checkpoint, interval, stateful=False)
