"""Retrieve knowledge chunks or historical tickets by text similarity.

Texts are deduplicated before embedding and search, and the results are joined back to the input rows.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from ticketloom.functions.text import text_key
from ticketloom.operators.encoders import Encoder, HashedWords, embed
from ticketloom.operators.joins import fits_broadcast, lookup_join, salted_join
from ticketloom.operators.knowledge import CHUNK_KEY, KnowledgeIndex
from ticketloom.operators.ranking import top_n_per_group
from ticketloom.operators.search.neighbours import (
    calibrate,
    nearest,
    nearest_approx,
    prepare_search_items,
)
from ticketloom.operators.search.slot_index import SlotIndex
from ticketloom.sources.commits import CommitLog
from ticketloom.sources.workspace import materialize

NEIGHBOURS = 2
# Maximum acceptable ratio of an approximate hit's distance to that of the exact hit at the same rank.
TOLERANCE = 1.05
POSTINGS_FOLDER = "postings"


class InvertedIndex:
    """An inverted index stored alongside a knowledge index for approximate search.

    The scan depth of the posting lists is calibrated once on representative queries. After the chunks change, the
    next search rebuilds the posting lists and reuses that depth.
    """

    def __init__(self, index: KnowledgeIndex):
        if not isinstance(index.encoder, HashedWords):
            raise ValueError(
                f"approximate search needs hashed words, not the encoder {index.encoder.name}"
            )
        self.index = index
        self.log = CommitLog(
            index.table.spark, f"{index.table.log.path}/{POSTINGS_FOLDER}"
        )

    def exists(self) -> bool:
        """Return whether the index has been calibrated."""
        return self.log.head() is not None

    def calibrate(
        self,
        sample: DataFrame,
        text: str,
        k: int = NEIGHBOURS,
        tolerance: float = TOLERANCE,
    ) -> None:
        """Save the posting lists with a scan depth at which most hits for ``sample`` are within ``tolerance``."""
        version, chunks = self.index.snapshot()
        queries = build_text_queries(sample, text, self.index.encoder)
        self._save(
            calibrate(
                _build_inverted_index(chunks, k), queries, k, tolerance=tolerance
            ),
            version,
        )

    def copy_to(self, copy: KnowledgeIndex) -> None:
        """Build posting lists for a fresh copy of the knowledge index, reusing the calibrated scan depth."""
        version, chunks = copy.snapshot()
        InvertedIndex(copy)._rebuild(self.current()[1], chunks, version)

    def current(self) -> tuple[DataFrame, SlotIndex]:
        """Return the current chunks and their posting lists. Raises ``FileNotFoundError`` if not yet calibrated."""
        version, chunks = self.index.snapshot()
        while True:
            commit = self.log.live()[-1]
            metadata = self.log.notes(commit)
            postings = SlotIndex.read(
                chunks.sparkSession, self.log.folder(commit), metadata["max_k"]
            )
            if metadata["version"] == version:
                return chunks, postings
            self._rebuild(postings, chunks, version)

    def _rebuild(
        self, previous: SlotIndex, chunks: DataFrame, version: list[str]
    ) -> None:
        self._save(
            replace(
                _build_inverted_index(chunks, previous.max_k), depths=previous.depths
            ),
            version,
        )

    def _save(self, postings: SlotIndex, version: list[str]) -> None:
        self.log.publish(
            postings.write,
            {"max_k": postings.max_k, "version": version},
            replaces="all",
        )


def find_nearest_chunks(
    rows: DataFrame,
    text: str,
    row_key: str,
    chunks: DataFrame,
    encoder: Encoder,
    k: int = NEIGHBOURS,
    search: Callable[[DataFrame, DataFrame, int], DataFrame] = nearest,
) -> DataFrame:
    """Join each row to its exact nearest chunks, adding ``hit_rank``, ``source``, ``chunk_no`` and ``distance``."""
    return _with_hits(
        rows,
        text,
        row_key,
        search(build_text_queries(rows, text, encoder), _to_search_items(chunks), k),
    )


def find_nearest_chunks_approx(
    rows: DataFrame,
    text: str,
    row_key: str,
    inverted_index: InvertedIndex,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Like ``find_nearest_chunks``, but scan the posting lists only to their calibrated depth."""
    queries = build_text_queries(rows, text, inverted_index.index.encoder)
    return _with_hits(
        rows, text, row_key, nearest_approx(queries, inverted_index.current()[1], k)
    )


def concat_context(ranked_hits: Column) -> Column:
    """Concatenate the ``chunk_text`` of hits sorted nearest first, separated by newlines. Nulls become empty strings."""
    return array_join(ranked_hits["chunk_text"], "\n", "")


def contexts(
    rows: DataFrame,
    text: str,
    chunks: DataFrame,
    encoder: Encoder,
    k: int = NEIGHBOURS,
    postings: SlotIndex | None = None,
    search: Callable[[DataFrame, DataFrame, int], DataFrame] = partial(
        nearest, stored_items=True
    ),
) -> DataFrame:
    """Return each distinct text as ``issue``, with its ``context`` from the stored chunks (empty if there are no hits).

    Uses approximate search if the chunks' ``postings`` are provided, and the exact ``search`` otherwise.
    """
    queries = build_text_queries(rows, text, encoder)
    hits = (
        nearest_approx(queries, postings, k)
        if postings
        else search(queries, _to_search_items(chunks), k)
    )
    hits = with_chunk_text(hits, chunks, CHUNK_KEY)
    ranked_hits = sort_array(collect_list(struct("hit_rank", "chunk_text")))
    query_contexts = hits.groupBy("query").agg(
        concat_context(ranked_hits).alias("context")
    )
    return (
        queries.join(query_contexts, "query", "left")
        .select(col("text").alias("issue"), "context")
        .fillna("")
    )


def changed_contexts(
    rows: DataFrame,
    text: str,
    row_key: str,
    chunks: DataFrame,
    encoder: Encoder,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Return rows whose context differs between two index versions, with ``old_context`` and ``new_context``.

    The stored ``chunks`` have a ``version`` of ``old``, ``new`` or ``both``. The three sets are searched separately
    and their hits merged, so the shared chunks, which are the majority, are searched only once.
    """
    key = [*CHUNK_KEY, "version"]
    items = chunks.select(
        col("version").alias("space"), struct(*key).alias("item"), "vector"
    )
    queries = build_text_queries(rows, text, encoder).withColumn(
        "space", explode(lit(["old", "new", "both"]))
    )
    hits = nearest(
        queries.withColumn("query", struct(col("query").alias("text"), "space")),
        items,
        k,
    )

    def build_context(version: str) -> Column:
        hit = when(
            col("version").isin(version, "both"),
            struct("distance", *CHUNK_KEY, "chunk_text"),
        )
        return concat_context(F.slice(sort_array(collect_list(hit)), 1, k)).alias(
            f"{version}_context"
        )

    hits_by_text = with_chunk_text(hits, chunks, key).groupBy(
        col("query.text").alias("query")
    )
    changed = hits_by_text.agg(build_context("old"), build_context("new")).filter(
        col("old_context") != col("new_context")
    )
    keyed_rows = rows.withColumn("query", text_key(text))
    return lookup_join(
        keyed_rows,
        materialize(changed, "changed-contexts"),
        ["query"],
        row_key,
        "inner",
    ).drop("query")


def find_similar_tickets(
    requests: DataFrame, tickets: DataFrame, encoder: Encoder, k: int = NEIGHBOURS
) -> DataFrame:
    """Find each request's ``k`` nearest tickets by description within its category, breaking ties by highest ``row_id``.

    Returns ``request_id``, ``hit_rank``, ``distance`` and the remaining ticket columns.
    """
    text = "short_description"
    # Among tickets with the same category and description, only the latest k can be hits.
    candidates = top_n_per_group(
        tickets, ["category", text], [desc("row_id")], k, "_copy"
    ).drop("_copy")
    candidates = candidates.withColumn(
        "item", struct(bitwise_not("row_id").alias("recency"))
    )
    candidates = materialize(
        embed(candidates, text, encoder, "row_id").drop(text), "candidates"
    )
    items = candidates.select(col("category").alias("space"), "item", "vector")
    hits = nearest(build_text_queries(requests, text, encoder, "category"), items, k)
    matches = materialize(
        lookup_join(
            hits, candidates.drop("category", "vector"), ["item"], "query"
        ).drop("item"),
        "similar",
    )
    keyed_requests = requests.select(
        "request_id", _query_key(text, "category").alias("query")
    )
    return lookup_join(keyed_requests, matches, ["query"], "request_id", "inner").drop(
        "query"
    )


def _query_key(text: str, space: str | None) -> Column:
    return concat(text_key(space), text_key(text)) if space else text_key(text)


def build_text_queries(
    rows: DataFrame, text: str, encoder: Encoder, space: str | None = None
) -> DataFrame:
    """Embed and materialize the distinct non-null texts as search queries, optionally scoped by a ``space`` column."""
    texts = rows.select(
        (col(space) if space else lit("")).alias("space"), col(text).alias("text")
    ).dropna()
    keyed_texts = texts.distinct().withColumn(
        "query", _query_key("text", "space" if space else None)
    )
    return materialize(
        embed(keyed_texts, "text", encoder.for_questions(), "query"), "queries"
    )


def _to_search_items(chunks: DataFrame) -> DataFrame:
    return chunks.select(
        lit("").alias("space"), struct(*CHUNK_KEY).alias("item"), "vector"
    )


def _build_inverted_index(chunks: DataFrame, k: int) -> SlotIndex:
    return SlotIndex.build(prepare_search_items(_to_search_items(chunks), k), k)


def _with_hits(rows: DataFrame, text: str, row_key: str, hits: DataFrame) -> DataFrame:
    joined = lookup_join(
        rows.withColumn("query", text_key(text)), hits, ["query"], row_key, "inner"
    )
    return joined.select(*rows.columns, "hit_rank", "item.*", "distance")


def with_chunk_text(hits: DataFrame, chunks: DataFrame, key: list[str]) -> DataFrame:
    """Add the ``key`` columns and ``chunk_text`` to stored hits. Broadcasts small hit sets to avoid shuffling chunks."""
    keyed_hits = hits.select("*", "item.*").drop("item")
    chunk_texts = chunks.select(*key, "chunk_text")
    if fits_broadcast(keyed_hits):
        return chunk_texts.join(broadcast(keyed_hits), key)
    return salted_join(keyed_hits, chunk_texts, key, "query", "inner")
