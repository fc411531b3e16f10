"""End-to-end triage jobs that turn raw tickets and documents into priorities, answers and a run record."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from ticketloom.concurrency import run_concurrently
from ticketloom.operators.chunking import Chunking
from ticketloom.operators.classifier import ForestSettings, PriorityModel
from ticketloom.operators.encoders import Encoder, HashedWords
from ticketloom.operators.generation import AnswerStore, LanguageModel
from ticketloom.operators.knowledge import KnowledgeIndex
from ticketloom.operators.offline_replies import QUOTING_MODEL
from ticketloom.operators.redrafting import DraftStore
from ticketloom.operators.requests import accepted_requests
from ticketloom.operators.retrieval import NEIGHBOURS, InvertedIndex
from ticketloom.operators.tickets import (
    clean_tickets,
    get_first_ticket,
    filter_by_channel,
    is_training,
    with_split,
)
from ticketloom.operators.triage import Triage, TriageResultStore, draft_answers
from ticketloom.plans import models
from ticketloom.plans.features import frequent_issues_approx
from ticketloom.plans.knowledge import listed_documents, load_or_build_index
from ticketloom.plans.models import MODEL_COLUMNS, prepare_training_inputs
from ticketloom.plans.retrieval import load_requests_with_description
from ticketloom.plans.tickets import ALERT_CHANNEL
from ticketloom.schemas import REPORTED_FIELDS
from ticketloom.sources.layout import INDEX_FOLDER, MODEL_FOLDER, REPLY_FOLDER
from ticketloom.sources.store import Table
from ticketloom.sources.tables import (
    read_feed,
    read_table,
    create_local_df,
    repartition_small_scan,
)
from ticketloom.sources.workspace import (
    leaves_no_intermediates,
    materialize,
    resolve_output_folder,
)

RESULT_FOLDER = "triage_results"
RUN_RECORD_TYPES = {
    "run_id": "string",
    **dict.fromkeys(
        ("num_trees", "max_depth", "chunk_size", "chunk_overlap", "k_neighbors"), "int"
    ),
    "embedding_model": "string",
    **dict.fromkeys(("tickets", "documents", "chunks", "answered"), "bigint"),
    **dict.fromkeys(("accuracy", "f1_score", "overlap_score"), "double"),
}


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a run. ``channel`` selects the tickets to answer; None selects all of them.

    With ``approximate``, retrieval uses an inverted index, which is calibrated on all tickets and also deployed.
    """

    forest: ForestSettings = ForestSettings()
    chunking: Chunking = Chunking()
    neighbours: int = NEIGHBOURS
    encoder: Encoder = HashedWords()
    model: LanguageModel = QUOTING_MODEL
    channel: str | None = ALERT_CHANNEL
    approximate: bool = False

    def parameters(self) -> tuple:
        """Return the six settings logged in the run record, in column order."""
        hyperparams = (
            self.forest.num_trees,
            self.forest.max_depth,
            self.chunking.size,
            self.chunking.overlap,
        )
        return *hyperparams, self.neighbours, self.encoder.name


def deploy_and_draft(
    tickets: DataFrame,
    documents: DataFrame,
    folder: str,
    answer_store: AnswerStore,
    settings: RunSettings,
) -> tuple[Triage, DataFrame]:
    """Train a model on ``model_inputs``, index the documents, and save both to ``folder`` for ``Triage.open``.

    Returns the deployment reloaded from ``folder`` and the channel's tickets with their answers. Answers do not
    depend on priorities, so drafting runs concurrently with training.
    """
    spark = tickets.sparkSession
    k = settings.neighbours
    approximate = settings.approximate

    def train_model() -> PriorityModel:
        _train_and_save_model(tickets.filter(is_training()), folder, settings)
        return PriorityModel.load(spark, f"{folder}/{MODEL_FOLDER}")

    def build_index_and_draft() -> tuple[KnowledgeIndex, DataFrame]:
        KnowledgeIndex.build(
            documents, f"{folder}/{INDEX_FOLDER}", settings.encoder, settings.chunking
        )
        index = KnowledgeIndex.open(spark, f"{folder}/{INDEX_FOLDER}", settings.encoder)
        if approximate:
            InvertedIndex(index).calibrate(tickets, "short_description", k)
        channel_tickets = filter_by_channel(tickets, settings.channel)
        return index, draft_answers(
            channel_tickets, "row_id", index, answer_store, k, approximate=approximate
        )

    classifier, (index, drafted_df) = run_concurrently(
        spark, train_model, build_index_and_draft
    )
    return Triage(classifier, index, answer_store, k, approximate), drafted_df


def deploy_missing_artifacts(
    spark: SparkSession, folder: str, out_dir: str, settings: RunSettings
) -> None:
    """Build the model or index from a data folder if missing from ``out_dir``. Existing artifacts are kept."""

    def ensure_model() -> None:
        if not Table(spark, f"{out_dir}/{MODEL_FOLDER}").exists():
            _train_and_save_model(
                prepare_training_inputs(read_table(spark, folder, "raw_tickets")),
                out_dir,
                settings,
            )

    def ensure_index() -> None:
        load_or_build_index(
            spark,
            folder,
            f"{out_dir}/{INDEX_FOLDER}",
            settings.encoder,
            settings.chunking,
        )

    run_concurrently(spark, ensure_model, ensure_index)


def model_inputs(tickets: DataFrame) -> DataFrame:
    """Materialize cleaned tickets with their train/test split so downstream steps do not recompute them."""
    return models.model_inputs(with_split(tickets), ["number", *MODEL_COLUMNS])


def _train_and_save_model(
    train_df: DataFrame, folder: str, settings: RunSettings
) -> None:
    PriorityModel.fit(train_df, settings.forest).save(
        train_df.sparkSession, f"{folder}/{MODEL_FOLDER}"
    )


def select_report_columns(triaged_df: DataFrame) -> DataFrame:
    """Select the reported ticket fields plus the predicted priority, answer, score and error message."""
    result_columns = "predicted_priority", "answer", "overlap_score", "error_message"
    return triaged_df.select("row_id", "number", *REPORTED_FIELDS, *result_columns)


def store_results(triaged_df: DataFrame, folder: str) -> DataFrame:
    """Write triaged tickets, partitioned by predicted priority."""
    return TriageResultStore(
        triaged_df.sparkSession, f"{folder}/{RESULT_FOLDER}"
    ).replace(select_report_columns(triaged_df))


def run_support_pipeline(
    tickets: DataFrame,
    documents: DataFrame,
    out_dir: str,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Train, evaluate, index and draft answers, then return the record appended to ``run_records``.

    The model, index and results are written to ``runs/<run_id>``. The model and index are promoted to ``out_dir``
    for serving only after all of those steps succeed. Cached model replies are shared across runs.
    """
    spark = tickets.sparkSession
    run_id = uuid.uuid4().hex
    run_dir = f"{out_dir}/runs/{run_id}"
    tickets, answer_store = model_inputs(tickets), AnswerStore(
        spark, f"{out_dir}/{REPLY_FOLDER}", settings.model
    )
    triage, drafted_df = deploy_and_draft(
        tickets, documents, run_dir, answer_store, settings
    )

    def evaluate_model() -> Row:
        return triage.classifier.evaluate(tickets.filter(~is_training())).first()

    def store_and_summarize_results() -> Row:
        results_df = store_results(triage.prioritize(drafted_df), run_dir)
        return results_df.agg(count("*"), avg("overlap_score")).first()

    (num_answered, avg_overlap), metrics, *row_counts = run_concurrently(
        spark,
        store_and_summarize_results,
        evaluate_model,
        tickets.count,
        documents.count,
        triage.index.chunks().count,
    )
    triage.classifier.save(spark, f"{out_dir}/{MODEL_FOLDER}")
    serving_index = triage.index.copy_to(f"{out_dir}/{INDEX_FOLDER}")
    if settings.approximate:
        InvertedIndex(triage.index).copy_to(serving_index)
    record = (
        run_id,
        *settings.parameters(),
        *row_counts,
        num_answered,
        metrics.accuracy,
        metrics.f1_score,
        avg_overlap,
    )
    runs_table = Table(spark, f"{out_dir}/run_records")
    runs_table.append(create_local_df(spark, [record], RUN_RECORD_TYPES))
    return runs_table.read().filter(col("run_id") == run_id)


def load_triage_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load the cleaned tickets and knowledge base documents from a data folder."""
    tickets = clean_tickets(
        repartition_small_scan(read_table(spark, folder, "raw_tickets"))
    )
    return tickets, listed_documents(read_table(spark, folder, "kb_files"))


@leaves_no_intermediates
def support_run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Run the full pipeline: clean, train, evaluate, index, answer one channel's tickets, and log the run.

    Returns the run record. See ``run_support_pipeline`` for the output layout.
    """
    return run_support_pipeline(
        *load_triage_inputs(spark, data_dir),
        resolve_output_folder(spark, out_dir),
        settings,
    )


@leaves_no_intermediates
def ticket_triage_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder = HashedWords(),
    model: LanguageModel = QUOTING_MODEL,
) -> DataFrame:
    """Build the model and index, then predict a priority and draft and score an answer for every ticket.

    Tickets whose generation fails are kept with a null answer and score. Results are written to
    ``triage_results``, partitioned by predicted priority, where failed tickets also have an ``error_message``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    tickets, documents = load_triage_inputs(spark, data_dir)
    answer_store = AnswerStore(spark, f"{out_dir}/{REPLY_FOLDER}", model)
    settings = RunSettings(encoder=encoder, channel=None)
    triage, drafted_df = deploy_and_draft(
        model_inputs(tickets), documents, out_dir, answer_store, settings
    )
    return store_results(triage.prioritize(drafted_df), out_dir).drop("error_message")


def sample_ticket_triage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Triage the channel's first ticket with the deployed model and index, as a manual smoke test.

    The model and index are built only if missing from ``out_dir``. Stored results are not modified.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    deploy_missing_artifacts(spark, data_dir, out_dir, settings)
    triage = Triage.open(
        spark, out_dir, settings.encoder, settings.model, settings.neighbours
    )
    tickets = filter_by_channel(
        clean_tickets(read_table(spark, data_dir, "raw_tickets")), settings.channel
    )
    sample_df = get_first_ticket(tickets.select("number", *MODEL_COLUMNS))
    return select_report_columns(
        triage.run(materialize(sample_df, "sample"), "row_id")
    ).drop("error_message")


def frequent_issue_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder = HashedWords(),
    model: LanguageModel = QUOTING_MODEL,
) -> DataFrame:
    """Precompute answers for frequent descriptions to warm the reply cache in ``out_dir``.

    Answers are drafted from the serving index in ``out_dir``, including any applied edits.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    issues_df = materialize(frequent_issues_approx(spark, data_dir), "frequent-issues")
    index = load_or_build_index(spark, data_dir, f"{out_dir}/{INDEX_FOLDER}", encoder)
    return draft_answers(
        issues_df,
        "short_description",
        index,
        AnswerStore(spark, f"{out_dir}/{REPLY_FOLDER}", model),
    )


@leaves_no_intermediates
def triage_hosted_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder = HashedWords(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Draft a reply to every valid request with a language model, using only the retrieved context.

    Pass your model as a ``LanguageModel``. Without one, every request still gets its ``context`` and rendered
    ``prompt``, for example for a provider's batch API, and ``answer`` and ``overlap_score`` are null.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    index = load_or_build_index(spark, data_dir, f"{out_dir}/{INDEX_FOLDER}", encoder)
    answer_store = model and AnswerStore(spark, f"{out_dir}/{REPLY_FOLDER}", model)
    requests_df = accepted_requests(read_feed(spark, data_dir, "triage_requests"))
    issues_df = materialize(
        requests_df.select("request_id", "short_description"), "issues"
    )
    replies_df = draft_answers(
        issues_df, "request_id", index, answer_store, with_prompts=True
    )
    output_df = replies_df.withColumn("model", lit(model and model.name).cast("string"))
    return Table(spark, f"{out_dir}/request_replies").replace(output_df)


@leaves_no_intermediates
def stale_answer_redraft(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder = HashedWords(),
    model: LanguageModel = QUOTING_MODEL,
) -> DataFrame:
    """Apply the logged knowledge base edits and redraft only the stored answers whose context changed.

    Requests without a stored answer are first answered from the current index. Returns one row per request that
    has a description, with ``previous_answer`` set on ``redrafted`` rows.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    index = load_or_build_index(spark, data_dir, f"{out_dir}/{INDEX_FOLDER}", encoder)
    draft_store = DraftStore(
        spark,
        f"{out_dir}/request_drafts",
        index,
        AnswerStore(spark, f"{out_dir}/{REPLY_FOLDER}", model),
    )
    draft_store.add(load_requests_with_description(spark, data_dir))
    index.apply_edits(read_table(spark, data_dir, "kb_edits"))
    draft_store.redraft()
    return draft_store.read().drop("error_message")
