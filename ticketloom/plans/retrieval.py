"""Search the knowledge base and ticket history using request and ticket descriptions as queries."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, inline, lit

from ticketloom.concurrency import run_concurrently
from ticketloom.functions.text import is_blank, text_key
from ticketloom.functions.vectors import nonzero_weights
from ticketloom.operators.chunking import Chunking, chunk_documents
from ticketloom.operators.encoders import Encoder, HashedWords, embed
from ticketloom.operators.knowledge import (
    KnowledgeIndex,
    get_latest_edits,
    embed_chunks,
)
from ticketloom.operators.ranking import top_n_per_group
from ticketloom.operators.relevance import (
    HIT_RATE_TYPES,
    filter_answerable_requests,
    compute_hit_rates,
    verdicts,
)
from ticketloom.operators.requests import accepted_requests
from ticketloom.operators.retrieval import (
    TOLERANCE,
    InvertedIndex,
    changed_contexts,
    find_nearest_chunks_approx,
    find_nearest_chunks,
    find_similar_tickets,
)
from ticketloom.operators.search.farthest import nearest_of_farthest
from ticketloom.operators.tickets import TICKET_VERSION, get_latest_versions
from ticketloom.operators.word_encoders import fit_associated_words, fit_rare_words
from ticketloom.plans.knowledge import (
    CHUNKING_GRID,
    kb_chunking,
    listed_documents,
    load_or_build_index,
)
from ticketloom.schemas import UNKNOWN
from ticketloom.sources.layout import INDEX_FOLDER
from ticketloom.sources.markdown import select_documents
from ticketloom.sources.store import Table
from ticketloom.sources.tables import read_feed, read_table, create_local_df
from ticketloom.sources.workspace import (
    leaves_no_intermediates,
    materialize,
    resolve_output_folder,
)

TEXT = "short_description"
SOLVED_STATES = ("Resolved", "Closed")
# Default encoders to compare. Each value is a factory that builds an encoder from the chunks.
COMPARED_ENCODERS = {"hashed": lambda chunks: HashedWords(), "fitted": fit_rare_words}


def load_requests_with_description(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load deduplicated requests with a non-empty description, including invalid requests."""
    requests = read_table(spark, data_dir, "triage_requests").filter(col(TEXT) != "")
    return requests.select("request_id", TEXT, *extra_columns).distinct()


def request_text_embedding(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashedWords()
) -> DataFrame:
    """Embed each request's description and explode the vector into one row per non-zero slot.

    A description with no words has a zero vector and produces no rows.
    """
    vectors = embed(
        load_requests_with_description(spark, data_dir),
        TEXT,
        encoder.for_questions(),
        "request_id",
    )
    return vectors.select("request_id", inline(nonzero_weights(col("vector"))))


def request_passage_search(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashedWords()
) -> DataFrame:
    """Find the two nearest knowledge base chunks for each request using exact search.

    ``distance`` is squared and rounded to nine decimals; ties are broken by ascending ``source`` and ``chunk_no``.
    There is no distance threshold, so even unrelated text returns hits. Requests without a description return none.
    """
    chunks = embed_chunks(kb_chunking(spark, data_dir), encoder)
    return find_nearest_chunks(
        load_requests_with_description(spark, data_dir),
        TEXT,
        "request_id",
        chunks,
        encoder,
    ).drop(TEXT)


def kb_index_hosted_encoder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Index the knowledge base with a semantic encoder and find the two nearest chunks for each request.

    Pass your embedding model as a ``ModelEncoder``. Without one, word associations are learned from the knowledge
    base and saved with the index. Each encoder has its own index under ``semantic_indexes``, which later calls reuse.
    """
    index_root = f"{resolve_output_folder(spark, out_dir)}/semantic_indexes"
    if encoder:
        index = load_or_build_index(
            spark,
            data_dir,
            f"{index_root}/{encoder.dim}-{quote(encoder.name, safe='')}",
            encoder,
        )
    else:
        index = _build_fitted_index(
            spark, data_dir, f"{index_root}/learned", fit_associated_words
        )
    hits = find_nearest_chunks(
        load_requests_with_description(spark, data_dir),
        TEXT,
        "request_id",
        index.chunks(),
        index.encoder,
    )
    return hits.withColumns(
        {"embedder": lit(index.encoder.name), "dim": lit(index.encoder.dim)}
    ).drop(TEXT)


def saved_encoder_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the two nearest chunks for each request using a fitted encoder loaded from its saved index.

    The encoder weights query terms by inverse document frequency. It is fitted, and ``fitted_index`` is built, only
    if that index is missing from ``out_dir``; after that, any process can search without the knowledge base files.
    """
    index = _build_fitted_index(
        spark,
        data_dir,
        f"{resolve_output_folder(spark, out_dir)}/fitted_index",
        fit_rare_words,
    )
    hits = find_nearest_chunks(
        load_requests_with_description(spark, data_dir),
        TEXT,
        "request_id",
        index.chunks(),
        index.encoder,
    )
    return hits.drop(TEXT)


def _build_fitted_index(
    spark: SparkSession,
    data_dir: str,
    index_path: str,
    fit_encoder: Callable[[DataFrame], Encoder],
) -> KnowledgeIndex:
    if not Table(spark, index_path).exists():
        load_or_build_index(
            spark, data_dir, index_path, fit_encoder(kb_chunking(spark, data_dir))
        )
    return KnowledgeIndex.open(spark, index_path, encoder=None)


@leaves_no_intermediates
def retrieval_hit_rate(
    spark: SparkSession,
    data_dir: str,
    encoders: Mapping[str, Callable[[DataFrame], Encoder]] = COMPARED_ENCODERS,
    settings: Sequence[Chunking] = CHUNKING_GRID,
) -> DataFrame:
    """Compare encoders and chunk settings by retrieval hit rate against staff relevance judgements.

    Returns one row per encoder and setting, computed over requests with a known relevant document. ``unjudged``
    counts misses whose retrieved files have no relevance judgement. No stored index is read or written.
    """
    documents = materialize(
        listed_documents(read_table(spark, data_dir, "kb_files")), "documents"
    )
    judgements = materialize(
        verdicts(read_table(spark, data_dir, "relevance_judgements")), "verdicts"
    )
    requests = materialize(
        filter_answerable_requests(
            load_requests_with_description(spark, data_dir), judgements, documents
        ),
        "judged-requests",
    )
    chunks_by_setting = {
        setting: materialize(chunk_documents(documents, setting), "chunks")
        for setting in settings
    }

    def evaluate_encoder(name: str, setting: Chunking) -> tuple:
        encoder = encoders[name](chunks_by_setting[setting])
        hits = find_nearest_chunks(
            requests,
            TEXT,
            "request_id",
            embed_chunks(chunks_by_setting[setting], encoder),
            encoder,
        )
        return (
            name,
            setting.size,
            setting.overlap,
            *compute_hit_rates(requests, hits, judgements).first(),
        )

    rows = run_concurrently(
        spark,
        *(
            partial(evaluate_encoder, name, setting)
            for name in encoders
            for setting in settings
        ),
    )
    return create_local_df(
        spark,
        rows,
        {"encoder": "string", "chunk_size": "int", "chunk_overlap": "int"}
        | HIT_RATE_TYPES,
    )


def kb_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    per_category: int = 10,
    encoder: Encoder = HashedWords(),
) -> DataFrame:
    """Report the request descriptions with the worst knowledge base coverage in each category.

    Identical descriptions are grouped, counted in ``requests``, and ranked by descending distance to their nearest
    chunk, so that authors can see which content is missing.
    """
    requests = (
        load_requests_with_description(spark, data_dir, "category")
        .filter(~is_blank(TEXT))
        .fillna(UNKNOWN, ["category"])
    )
    description_counts = materialize(
        requests.groupBy("category", TEXT).agg(count("*").alias("requests")),
        "request-texts",
    )
    chunks = embed_chunks(kb_chunking(spark, data_dir), encoder)
    query_groups = description_counts.select(
        col("category").alias("group"), text_key(TEXT).alias("query")
    )
    search = partial(nearest_of_farthest, query_groups, per_category)
    hits = find_nearest_chunks(
        description_counts, TEXT, "category", chunks, encoder, k=1, search=search
    )
    gaps = top_n_per_group(
        hits,
        ["category"],
        [desc("distance"), desc("requests"), TEXT],
        per_category,
        "gap_rank",
    )
    return gaps.select(
        "category", "gap_rank", TEXT, "requests", "distance", "source", "chunk_no"
    )


def stale_context_requests(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashedWords()
) -> DataFrame:
    """Find requests whose retrieved context changes after the logged knowledge base edits are applied.

    Their answers are based on stale context and are the only ones that need to be regenerated.
    """
    edits = get_latest_edits(read_table(spark, data_dir, "kb_edits"))
    edited_sources = edits.select("source", lit("old").alias("version"))
    old_documents = listed_documents(read_table(spark, data_dir, "kb_files")).join(
        edited_sources, "source", "left"
    )
    new_documents = select_documents(edits).select(
        "source", "text", lit("new").alias("version")
    )
    documents = old_documents.fillna("both", ["version"]).unionByName(new_documents)
    chunks = materialize(
        embed_chunks(chunk_documents(documents), encoder), "chunk-versions"
    )
    return changed_contexts(
        load_requests_with_description(spark, data_dir),
        TEXT,
        "request_id",
        chunks,
        encoder,
    ).drop(TEXT)


def similar_resolved_tickets(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashedWords()
) -> DataFrame:
    """Return the two most similar resolved or closed tickets for each valid request, with their close notes.

    Candidates are the latest ticket versions that match the request's category and have close notes. Ties on
    distance are broken by descending ``row_id``.
    """
    columns = "number", "category", TEXT, "priority", "close_notes"
    resolved_tickets = (
        get_latest_versions(
            read_table(spark, data_dir, "raw_tickets").select(
                *TICKET_VERSION, "state", *columns
            )
        )
        .filter(col("state").isin(*SOLVED_STATES))
        .dropna(subset=["category", TEXT, "close_notes"])
        .fillna(UNKNOWN, ["priority"])
    )
    requests = accepted_requests(read_feed(spark, data_dir, "triage_requests"))
    hits = find_similar_tickets(
        requests, resolved_tickets.select("row_id", *columns), encoder
    )
    return hits.select(
        "request_id", "hit_rank", "number", "priority", "close_notes", "distance"
    )


def ticket_passage_search_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Find two approximate nearest chunks per ticket, reading only the top postings of an inverted index.

    Reported distances are exact. If ``out_dir`` has no inverted index, one is built there and calibrated to a target
    of 97% of hits within ``tolerance`` of the exact hits. Later calls and approximate serving reuse it.
    """
    tickets = (
        read_table(spark, data_dir, "raw_tickets")
        .select("row_id", TEXT)
        .fillna(UNKNOWN)
    )
    inverted_index = InvertedIndex(
        load_or_build_index(
            spark,
            data_dir,
            f"{resolve_output_folder(spark, out_dir)}/{INDEX_FOLDER}",
            HashedWords(),
        )
    )
    if not inverted_index.exists():
        inverted_index.calibrate(tickets, TEXT, tolerance=tolerance)
    return find_nearest_chunks_approx(tickets, TEXT, "row_id", inverted_index).drop(
        TEXT
    )
