"""Point-in-time search over a changing knowledge base, as of each request's submission time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from ticketloom.functions.text import text_key
from ticketloom.operators.chunking import chunk_documents
from ticketloom.operators.joins import lookup_join
from ticketloom.operators.knowledge import (
    CHUNK_KEY,
    EDIT_VERSION,
    KnowledgeIndex,
    resolve_edits,
    embed_chunks,
)
from ticketloom.operators.requests import accepted_requests
from ticketloom.operators.retrieval import (
    NEIGHBOURS,
    build_text_queries,
    with_chunk_text,
)
from ticketloom.operators.search.neighbours import nearest
from ticketloom.sources.markdown import select_documents
from ticketloom.sources.store import KeyedTable
from ticketloom.sources.workspace import materialize
from ticketloom.streaming.runtime import start

REQUEST_COLUMNS = ["request_id", "submitted_at", "short_description"]
HIT_FIELDS = [*CHUNK_KEY, "chunk_text", "distance", "edit_id"]
EARLIEST, LATEST = -(2**62), 2**62
# Maximum number of candidates kept per query text for each requested hit.
CANDIDATES_PER_HIT = 16


class LiveSearch:
    """Maintains point-in-time search hits for every valid request as requests and edits arrive in any order.

    The index is loaded once and is read-only. The chunks of each edit are stored in a separate ``versions`` table, and
    a chunk is valid from its edit until the next edit of the same file. ``versions`` and ``searched`` are the stream's
    only state.
    """

    def __init__(self, index: KnowledgeIndex, folder: str, k: int = NEIGHBOURS):
        spark = index.table.spark
        self.index = index
        self.unedited = index.chunks()
        self.k = k
        self.checkpoint = f"{folder}/checkpoints/live_search"
        self.versions = KeyedTable(spark, f"{folder}/file_versions", ["edit_id"])
        self.searched = KeyedTable(
            spark, f"{folder}/request_hits", ["request_id"], sort_by=["submitted_at"]
        )

    def start(
        self, requests: DataFrame, edits: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query over the union of the request and edit streams."""
        events = accepted_requests(requests).select(*REQUEST_COLUMNS)
        events = events.unionByName(resolve_edits(edits), allowMissingColumns=True)
        return start(
            events,
            lambda batch, _: self._serve(batch),
            self.checkpoint,
            interval,
            stateful=False,
        )

    def hits(self) -> DataFrame:
        """Return one row per hit.

        Columns: ``request_id``, ``hit_rank``, ``source``, ``chunk_no``, ``chunk_text``, ``distance`` and ``edit_id``.
        """
        return self.searched.read().select("request_id", inline("hits"))

    def _serve(self, batch: DataFrame) -> None:
        """Compute hits for new requests, and recompute them for those submitted since the batch's earliest edit."""
        batch = materialize(batch.distinct(), "arrivals")
        edits = batch.filter(isnotnull("edit_id")).drop(*REQUEST_COLUMNS)
        self._record(edits)
        pending = batch.filter(isnotnull("request_id")).select(*REQUEST_COLUMNS)
        if not self.searched.exists():
            self.searched.upsert(self._search(pending))
            return
        min_edited_at = lit(
            edits.agg(F.min("edited_at").cast("string")).first()[0]
        ).cast("timestamp_ntz")
        stale_requests = (
            self.searched.read()
            .filter(col("submitted_at") >= min_edited_at)
            .drop("hits")
        )
        pending = materialize(pending.union(stale_requests).distinct(), "due")
        self.searched.upsert(
            self._search(pending).subtract(self.searched.matching(pending))
        )

    def _record(self, edits: DataFrame) -> None:
        """Upsert the chunks of new edits into ``versions``, plus one marker row per edit with null chunk columns."""
        if self.versions.exists():
            edits = materialize(
                edits.join(self.versions.matching(edits), "edit_id", "anti"),
                "new-edits",
            )
            if edits.isEmpty():
                return
        chunks = embed_chunks(
            chunk_documents(select_documents(edits), self.index.chunking),
            self.index.encoder,
        )
        rows = chunks.unionByName(edits.drop("text"), allowMissingColumns=True)
        self.versions.upsert(
            rows.select(*CHUNK_KEY, *EDIT_VERSION, "chunk_text", "vector")
        )

    def _search(self, requests: DataFrame) -> DataFrame:
        """Return the requests with a ``hits`` array column added.

        Hits are selected from the candidates for the request's text. A request falls back to its own search only if
        the candidate list was truncated and fewer than ``k`` candidates are valid at its submission time.
        """
        chunks = materialize(self._chunks_with_lifetimes(), "chunks")
        queries = build_text_queries(requests, "short_description", self.index.encoder)
        keyed = requests.withColumns(
            {
                "query": text_key("short_description"),
                "time": _to_epoch_micros("submitted_at"),
            }
        )
        candidates = self._contenders(queries, chunks)
        valid_hits = expr(
            "filter(contenders, hit -> hit.since <= time AND time < hit.until)"
        )
        truncated = candidates.filter(
            size("contenders") == CANDIDATES_PER_HIT * self.k
        ).select(
            "query",
            expr(
                "transform(contenders, hit -> named_struct('since', hit.since, 'until', hit.until))"
            ),
        )
        at_limit = lookup_join(
            keyed,
            truncated.toDF("query", "contenders"),
            ["query"],
            "request_id",
            "inner",
        )
        fallback_keys = materialize(
            at_limit.filter(size(valid_hits) < self.k)
            .select("query", "time")
            .distinct(),
            "moments",
        )
        if fallback_keys.isEmpty():
            joined = lookup_join(keyed, candidates, ["query"], "request_id")
        else:
            fallback_hits = self._hits_at(
                fallback_keys, queries, chunks
            ).withColumnRenamed("contenders", "own")
            joined = lookup_join(
                lookup_join(keyed, fallback_hits, ["query", "time"], "request_id"),
                candidates,
                ["query"],
                "request_id",
            )
            joined = joined.withColumn("contenders", coalesce("own", "contenders"))

        def add_rank(hit: Column, position: Column) -> Column:
            return struct(
                (position + 1).alias("hit_rank"),
                *(hit[name].alias(name) for name in HIT_FIELDS),
            )

        return joined.select(
            *requests.columns,
            transform(F.slice(valid_hits, 1, self.k), add_rank).alias("hits"),
        )

    def _contenders(self, queries: DataFrame, chunks: DataFrame) -> DataFrame:
        """Return a bounded list of candidate chunks per query across all points in time, sorted by distance.

        Candidates are the ``k`` nearest static (always valid) chunks, plus any versioned chunks within that radius.
        """
        limit = CANDIDATES_PER_HIT * self.k
        is_static = (col("since") == EARLIEST) & (col("until") == LATEST)
        static_hits = nearest(
            queries, _to_search_items(chunks.filter(is_static)), self.k
        )
        radii = static_hits.filter(col("hit_rank") == self.k).select(
            "query", col("distance").alias("within")
        )
        bounded_queries = materialize(
            queries.drop("text").join(radii, "query", "left"), "queries"
        )
        versioned_hits = nearest(
            bounded_queries, _to_search_items(chunks.filter(~is_static)), limit
        )
        return materialize(
            _collect_candidates(static_hits.unionByName(versioned_hits), chunks, limit),
            "contenders",
        )

    def _hits_at(
        self, query_times: DataFrame, queries: DataFrame, chunks: DataFrame
    ) -> DataFrame:
        """Return the ``k`` nearest valid chunks for each (``query``, ``time``) pair as a ``contenders`` array."""
        as_of_queries = lookup_join(
            query_times, queries.drop("text"), ["query"], "time"
        ).withColumn("query", struct("query", "time"))
        hits = nearest(
            materialize(as_of_queries, "queries"),
            _to_search_items(chunks, "since", "until"),
            self.k,
        )
        return materialize(
            _collect_candidates(hits, chunks, self.k).select("query.*", "contenders"),
            "timed-hits",
        )

    def _chunks_with_lifetimes(self) -> DataFrame:
        """Return the unedited and edited chunks with their validity intervals, [``since``, ``until``)."""
        versions = self.versions.read()
        intervals = materialize(
            _compute_validity_intervals(versions.filter(isnull("chunk_no"))),
            "lifetimes",
        )
        first_edits = intervals.groupBy("source").agg(F.min("since").alias("until"))
        unedited = lookup_join(
            self.unedited, first_edits, ["source"], "chunk_no"
        ).withColumn("since", lit(EARLIEST))
        edited = lookup_join(
            versions.dropna(subset=["chunk_no"]),
            intervals.drop("source"),
            ["edit_id"],
            "chunk_no",
        )
        chunks = unedited.drop("embedder").unionByName(edited)
        return chunks.withColumn("until", coalesce("until", lit(LATEST))).filter(
            col("since") < col("until")
        )


def _to_search_items(chunks: DataFrame, *columns: str) -> DataFrame:
    item = struct(*CHUNK_KEY, "since", "until", "edit_id").alias("item")
    return chunks.select(lit("").alias("space"), item, "vector", *columns)


def _collect_candidates(hits: DataFrame, chunks: DataFrame, limit: int) -> DataFrame:
    """Collect each query's ``limit`` nearest hits, with text and validity intervals, into a ``contenders`` array."""
    hit = struct("distance", *CHUNK_KEY, "since", "until", "edit_id", "chunk_text")
    by_query = with_chunk_text(hits, chunks, [*CHUNK_KEY, "since"]).groupBy("query")
    return by_query.agg(
        F.slice(sort_array(collect_list(hit)), 1, limit).alias("contenders")
    )


def _compute_validity_intervals(edits: DataFrame) -> DataFrame:
    """Return each edit's timestamp as ``since`` and that of the same file's next edit as ``until``.

    The window is partitioned by file and day, so no single task has to sort all edits of a heavily edited file.
    """
    dated = edits.select(
        "source",
        "edit_id",
        to_date("edited_at").alias("day"),
        _to_epoch_micros("edited_at").alias("since"),
    )
    next_day_first_edit = lead(F.min("since")).over(
        Window.partitionBy("source").orderBy("day")
    )
    days = dated.groupBy("source", "day").agg(next_day_first_edit.alias("next_day"))
    same_day_next_edit = lead("since").over(
        Window.partitionBy("source", "day").orderBy("since", "edit_id")
    )
    until = coalesce(same_day_next_edit, "next_day").alias("until")
    return dated.join(days, ["source", "day"]).select(
        "source", "edit_id", "since", until
    )


def _to_epoch_micros(time: str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds. A cast would depend on the session time zone and DST."""
    seconds = (
        f"unix_date(date({time})) * 86400L + hour({time}) * 3600 + minute({time}) * 60"
    )
    return expr(
        f"({seconds}) * 1000000 + bigint(extract(SECOND FROM {time}) * 1000000)"
    )
