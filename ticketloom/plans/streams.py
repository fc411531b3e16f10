"""Run each streaming job on all available input in a data directory and return its output table.

When rerun with the same ``out_dir``, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators.encoders import Encoder, HashedWords
from ticketloom.operators.generation import LanguageModel
from ticketloom.operators.offline_replies import QUOTING_MODEL
from ticketloom.plans.knowledge import load_or_build_index
from ticketloom.plans.triage import RunSettings, deploy_missing_artifacts
from ticketloom.sources.layout import INDEX_FOLDER
from ticketloom.sources.tables import read_table, get_table_path
from ticketloom.sources.workspace import leaves_no_intermediates, resolve_output_folder
from ticketloom.streaming.exports import ExportStreamProcessor
from ticketloom.streaming.knowledge import start_edit_stream
from ticketloom.streaming.live_search import LiveSearch
from ticketloom.streaming.monitors import AccuracyMonitor, AnswerMonitor, IntakeMonitor
from ticketloom.streaming.runtime import read_stream
from ticketloom.streaming.triage import RequestDesk, ResultJoiner


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_stream(spark, get_table_path(data_dir, table_name), table_name)


@leaves_no_intermediates
def request_triage_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder = HashedWords(),
    model: LanguageModel = QUOTING_MODEL,
) -> DataFrame:
    """Stream requests, predicting one priority and generating one answer for each valid request.

    Uses the model and index in ``out_dir``, building them first if they are missing. Invalid requests are written to
    ``refused_requests``; requests whose answer generation fails are queued in ``unanswered_requests`` for retry.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    deploy_missing_artifacts(spark, data_dir, out_dir, RunSettings(encoder=encoder))
    processor = RequestDesk(spark, out_dir, encoder, model)
    processor.start(
        _read_table_stream(spark, data_dir, "triage_requests")
    ).awaitTermination()
    processor.retry()
    return processor.results.read()


@leaves_no_intermediates
def live_index_search_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder = HashedWords(),
) -> DataFrame:
    """Stream requests and file edits, recording the two nearest chunks for each valid request as of its submission.

    The point-in-time lookup includes exactly the edits dated up to submission, regardless of arrival time. ``edit_id``
    identifies the edit that produced a hit, if any. The original files are indexed once, in ``unedited_index``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    search = LiveSearch(
        load_or_build_index(spark, data_dir, f"{out_dir}/unedited_index", encoder),
        out_dir,
    )
    requests = _read_table_stream(spark, data_dir, "triage_requests")
    edits = _read_table_stream(spark, data_dir, "kb_edits")
    search.start(requests, edits).awaitTermination()
    return search.hits()


def ticket_export_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream ticket exports, maintaining the latest ticket versions and their totals by priority and state.

    A newer version replaces the previous one in the totals. Late-arriving older versions are ignored.
    """
    processor = ExportStreamProcessor(spark, resolve_output_folder(spark, out_dir))
    processor.start(
        _read_table_stream(spark, data_dir, "raw_tickets")
    ).awaitTermination()
    return processor.totals.read()


def kb_edit_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder = HashedWords(),
) -> DataFrame:
    """Stream file edits into the knowledge index and return its updated chunks.

    The index is built first if ``out_dir`` has none. ``edit_id`` identifies the edit that produced a chunk, if any.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    index = load_or_build_index(spark, data_dir, f"{out_dir}/{INDEX_FOLDER}", encoder)
    start_edit_stream(
        _read_table_stream(spark, data_dir, "kb_edits"),
        index,
        f"{out_dir}/checkpoints/edits",
    ).awaitTermination()
    return index.chunks().select(
        "source", "chunk_no", "chunk_text", "vector.slots", "vector.weights", "edit_id"
    )


def request_intake_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream requests, counting accepted and rejected requests per hour and channel.

    A spike in rejections suggests that a channel is sending invalid values. The regulatory risk and affected
    customer totals include accepted requests only.
    """
    monitor = IntakeMonitor(spark, resolve_output_folder(spark, out_dir))
    monitor.start(
        _read_table_stream(spark, data_dir, "triage_requests")
    ).awaitTermination()
    return monitor.hours.read()


def model_accuracy_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the prediction log, maintaining accuracy and F1 per run over seven-day sliding windows.

    A new window starts every midnight. Incomplete windows are included, and late predictions update past windows.
    """
    monitor = AccuracyMonitor(spark, resolve_output_folder(spark, out_dir))
    monitor.start(
        _read_table_stream(spark, data_dir, "prediction_log")
    ).awaitTermination()
    return monitor.windows.read()


def answer_quality_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the answer log, aggregating failures, refusals, simulated responses and mean score per run and day.

    ``mean_unmarked_score`` excludes refusals and simulated responses, whose perfect scores inflate the mean.
    """
    monitor = AnswerMonitor(spark, resolve_output_folder(spark, out_dir))
    monitor.start(_read_table_stream(spark, data_dir, "answer_log")).awaitTermination()
    return monitor.days.read()


def triage_result_join_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the prediction and answer logs, joining each ticket's latest predicted priority to its latest answer.

    Returns one row per run and ticket. This is a full outer join: each side's columns are null until its row arrives.
    """
    joiner = ResultJoiner(spark, resolve_output_folder(spark, out_dir))
    predictions = _read_table_stream(spark, data_dir, "prediction_log")
    answers = _read_table_stream(spark, data_dir, "answer_log")
    joiner.start(
        predictions, answers, read_table(spark, data_dir, "model_runs")
    ).awaitTermination()
    return joiner.results()
