"""Evaluate and compare model runs using their logged predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from ticketloom.operators.metrics import (
    bootstrap_intervals,
    class_report,
    confusion_counts,
    overall_metrics,
)
from ticketloom.operators.score_log import (
    calibration,
    class_name,
    confusion_matrix,
    compare_run_pairs,
    has_label_and_prediction,
    decode_confusion_labels,
    segment_accuracy,
    threshold_curve,
    with_class_names,
)
from ticketloom.operators.tickets import has_ticket_number, with_ticket_fields
from ticketloom.plans.answers import answer_overlap_score
from ticketloom.sources.store import KeyedTable
from ticketloom.sources.tables import read_feed, read_table
from ticketloom.sources.workspace import materialize, resolve_output_folder

RUN_PARAMETERS = (
    "num_trees",
    "max_depth",
    "chunk_size",
    "chunk_overlap",
    "k_neighbors",
    "embedding_model",
)
SEGMENTS = ["contact_type", "category", "regulatory_risk"]


def _run_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion counts per run. Rows missing a label or a prediction have both set to null."""
    scores = read_feed(spark, data_dir, "prediction_log")
    masked = scores.withColumns(
        {
            name: when(has_label_and_prediction(), col(name))
            for name in ("label", "prediction")
        }
    )
    return confusion_counts(masked, ["run_id"])


def _decoded_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_confusion_labels(
        _run_confusion(spark, data_dir), read_table(spark, data_dir, "model_runs")
    )


def prediction_label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the label and prediction indices in the prediction log into priority names.

    Class indices differ between runs, so each row is decoded with its own run's class list. The name is null if the
    index or the list is missing, or if the index is invalid for that list.
    """
    scores = read_feed(spark, data_dir, "prediction_log")
    runs = read_table(spark, data_dir, "model_runs")
    decoded_columns = class_name("label").alias("priority"), class_name(
        "prediction"
    ).alias("predicted_priority")
    return with_class_names(scores, runs, "score_id").select(
        "score_id", "run_id", "number", *decoded_columns
    )


def run_accuracy_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute accuracy and weighted F1 for every run in the prediction log.

    ``scored`` counts all of a run's rows. The metrics use only the ``judged`` rows, which have a label and a prediction.
    """
    metrics = overall_metrics(_run_confusion(spark, data_dir), ["run_id"])
    return metrics.select("run_id", "scored", "judged", "accuracy", "f1_score")


def priority_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the priority confusion matrix across all runs.

    Returns one row per pair of actual and predicted priority, including pairs with a count of zero.
    """
    matrix = confusion_matrix(_decoded_confusion(spark, data_dir))
    return matrix.withColumnsRenamed(
        {"label": "priority", "prediction": "predicted_priority", "rows": "scores"}
    )


def priority_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per run and priority, since overall metrics can hide weak classes.

    Runs with missing class names are excluded.
    """
    return class_report(
        _decoded_confusion(spark, data_dir), ["run_id"]
    ).withColumnRenamed("class", "priority")


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy by contact type, category and regulatory risk.

    Segment values come from the ticket's latest version, or are ``Unknown`` if no ticket matches. ``run_accuracy``
    is the run's overall accuracy, for comparison.
    """
    scores = read_feed(spark, data_dir, "prediction_log").filter(
        has_label_and_prediction()
    )
    enriched_scores = with_ticket_fields(
        scores, read_table(spark, data_dir, "raw_tickets"), SEGMENTS, "score_id"
    )
    return segment_accuracy(enriched_scores, SEGMENTS)


def run_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runs pairwise on their shared tickets, which is fairer than comparing overall metrics.

    Returns one row per pair of runs that share a ticket. A positive ``accuracy_gain`` favours ``run_b``, the higher id.
    """
    return compare_run_pairs(
        read_table(spark, data_dir, "prediction_log").filter(
            has_ticket_number() & has_label_and_prediction()
        )
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's calibration curve over ten confidence bins.

    In a well-calibrated run, ``mean_confidence`` and ``accuracy`` are close in every bin.
    """
    return calibration(
        read_feed(spark, data_dir, "prediction_log").filter(has_label_and_prediction())
    )


def critical_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision-recall curve for Critical tickets, to help choose an alert threshold.

    Returns one row per run and distinct Critical probability. Predictions at or above it count as ``flagged``.
    """
    scores = read_feed(spark, data_dir, "prediction_log")
    runs = read_table(spark, data_dir, "model_runs")
    return threshold_curve(scores, runs, "Critical")


def run_evaluation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each run's accuracy, F1 and mean answer overlap into ``run_metrics`` and return the full table.

    Each row holds one metric and the run's parameters. Runs without logs have null metric values and a
    ``sample_size`` of 0. Reprocessing a run replaces its existing rows.
    """
    runs = read_table(spark, data_dir, "model_runs")
    answer_metrics = (
        answer_overlap_score(spark, data_dir)
        .groupBy("run_id")
        .agg(
            avg("overlap_score").alias("overlap_score"),
            count("overlap_score").alias("answered"),
        )
    )

    def to_struct(name: str, count_column: str) -> Column:
        sample_size = coalesce(count_column, lit(0))
        return struct(
            lit(name).alias("metric"),
            col(name).alias("metric_value"),
            sample_size.alias("sample_size"),
        )

    metrics = array(
        to_struct("accuracy", "judged"),
        to_struct("f1_score", "judged"),
        to_struct("overlap_score", "answered"),
    )
    run_metrics = runs.join(run_accuracy_f1(spark, data_dir), "run_id", "left").join(
        answer_metrics, "run_id", "left"
    )
    table = KeyedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/run_metrics", ["run_id"]
    )
    table.upsert(run_metrics.select("run_id", inline(metrics), *RUN_PARAMETERS))
    return table.read()


def metric_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and F1 with 95% bootstrap confidence intervals.

    Widely overlapping intervals mean the logs are insufficient to distinguish the runs. The bounds are deterministic.
    """
    confusion = materialize(_run_confusion(spark, data_dir), "confusion")
    metrics = overall_metrics(confusion, ["run_id"]).select(
        "run_id", "judged", "accuracy", "f1_score"
    )
    return metrics.join(bootstrap_intervals(confusion, "run_id"), "run_id")
