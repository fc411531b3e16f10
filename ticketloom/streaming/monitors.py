"""Streaming counts and quality metrics over the request, score and call feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    isnull,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ticketloom.functions.answers import is_refusal, is_simulated, overlap_score
from ticketloom.functions.parsing import truncate_to_hour
from ticketloom.operators.metrics import confusion_counts, overall_metrics
from ticketloom.operators.requests import validate_requests
from ticketloom.operators.score_log import has_label_and_prediction
from ticketloom.schemas import UNKNOWN
from ticketloom.sources.store import KeyedTable
from ticketloom.streaming.runtime import deduplicate_stream, start


class IntakeMonitor:
    """Tracks hourly request volume and rejections per channel."""

    def __init__(self, spark: SparkSession, folder: str):
        self.checkpoint = f"{folder}/checkpoints/intake"
        self.hours = KeyedTable(
            spark, f"{folder}/hourly_intake", ["hour_start", "contact_type"]
        )

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query that updates ``hours``. Requests are deduplicated and counted by submission hour."""
        facts = validate_requests(requests).select(
            "request_id",
            truncate_to_hour("submitted_at").alias("hour_start"),
            coalesce("contact_type", lit(UNKNOWN)).alias("contact_type"),
            "accepted",
            (col("accepted") & (col("regulatory_risk") == "Yes")).alias("regulatory"),
            when(col("accepted"), col("affected_customers"))
            .otherwise(0)
            .alias("customers"),
        )
        counts = (
            deduplicate_stream(facts, "request_id")
            .groupBy(*self.hours.keys)
            .agg(
                count("*").alias("requests"),
                count_if("accepted").alias("accepted"),
                count_if(~col("accepted")).alias("rejected"),
                count_if("regulatory").alias("regulatory_requests"),
                F.sum("customers").alias("affected_customers"),
            )
        )
        return start(
            counts,
            lambda updates, _: self.hours.upsert(updates),
            self.checkpoint,
            interval,
        )


class AccuracyMonitor:
    """Tracks accuracy and weighted F1 per run over sliding windows of ``days`` days, starting at each midnight."""

    def __init__(self, spark: SparkSession, folder: str, days: int = 7):
        self.days = days
        self.checkpoint = f"{folder}/checkpoints/accuracy"
        self.daily = KeyedTable(
            spark, f"{folder}/daily_confusion", ["run_id", "day", "label", "prediction"]
        )
        self.windows = KeyedTable(
            spark, f"{folder}/window_metrics", ["run_id", "window_start"]
        )

    def start(self, scores: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query that updates ``windows``. Scores are aggregated by day before being exploded into windows."""
        facts = scores.filter(has_label_and_prediction()).select(
            "score_id",
            "run_id",
            to_date("scored_at").alias("day"),
            "label",
            "prediction",
        )
        counts = confusion_counts(
            deduplicate_stream(facts, "score_id"), ["run_id", "day"]
        )
        return start(
            counts, lambda updates, _: self._update(updates), self.checkpoint, interval
        )

    def _update(self, updates: DataFrame) -> None:
        self.daily.upsert(updates)
        window_start = explode(
            array(*(date_sub("day", offset) for offset in range(self.days)))
        )
        keys = self.windows.keys
        affected_windows = (
            updates.withColumn("window_start", window_start).select(*keys).distinct()
        )
        confusion = (
            self.daily.read()
            .withColumn("window_start", window_start)
            .join(affected_windows, keys, "semi")
        )
        self.windows.upsert(
            overall_metrics(confusion, keys).select(
                *keys, "judged", "correct", "accuracy", "f1_score"
            )
        )


class AnswerMonitor:
    """Tracks daily failures, refusals, simulated answers and mean answer score per run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.checkpoint = f"{folder}/checkpoints/answer_quality"
        self.days = KeyedTable(
            spark, f"{folder}/daily_answer_quality", ["run_id", "call_day"]
        )

    def start(self, calls: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query that updates ``days``. Calls are scored map-side, so no text is shuffled or kept in state."""
        facts = calls.select(
            "call_id",
            "run_id",
            to_date("called_at").alias("call_day"),
            is_refusal("answer").alias("refused"),
            is_simulated("answer").alias("canned"),
            overlap_score("issue", "answer").alias("score"),
        )
        metrics = (
            deduplicate_stream(facts, "call_id")
            .groupBy(*self.days.keys)
            .agg(
                count("*").alias("calls"),
                count_if(isnull("score")).alias("failed_calls"),
                count_if("refused").alias("refusals"),
                count_if("canned").alias("simulated"),
                avg("score").alias("mean_score"),
                avg(when(~col("refused") & ~col("canned"), col("score"))).alias(
                    "mean_unmarked_score"
                ),
            )
        )
        return start(
            metrics,
            lambda updates, _: self.days.upsert(updates),
            self.checkpoint,
            interval,
        )
