"""Keep stored answers in sync with the knowledge base, redrafting only those affected by an edit."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from ticketloom.functions.answers import overlap_score
from ticketloom.functions.text import text_key
from ticketloom.operators.generation import AnswerStore
from ticketloom.operators.joins import lookup_join
from ticketloom.operators.knowledge import KnowledgeIndex
from ticketloom.operators.retrieval import contexts
from ticketloom.operators.search.neighbours import nearest, nearest_incremental
from ticketloom.sources.store import KeyedTable, Table
from ticketloom.sources.workspace import discarding_intermediates, materialize

TEXT = "short_description"
HIT_FOLDER = "hits"
DRAFT_TYPES = {"previous_answer": "string", "answer": "string", "context_key": "binary"}


class DraftStore:
    """Stores one answer per request, with a hash of the context it was drafted from.

    An answer is stale when the index returns a different context for its request. No separate progress tracking is
    needed, so a run can safely be interrupted, partially fail or be retried. Hits are cached only to speed up search.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        index: KnowledgeIndex,
        answers: AnswerStore,
    ):
        self.index, self.answers = index, answers
        self.table = KeyedTable(spark, path, ["request_id"])
        self.hit_path = f"{path}/{HIT_FOLDER}"

    def read(self) -> DataFrame:
        """Return the stored answers. ``error_message`` explains why the latest attempt failed to update an answer."""
        return self.table.read().drop("context_key")

    def add(self, requests: DataFrame) -> None:
        """Draft answers for the requests that are not stored yet."""
        is_initial_load = not self.table.exists()
        new_requests = (
            requests
            if is_initial_load
            else requests.join(self.table.matching(requests), "request_id", "anti")
        )
        null_cols = (
            lit(None).cast(data_type).alias(name)
            for name, data_type in DRAFT_TYPES.items()
        )
        self._draft(
            materialize(
                new_requests.select("request_id", TEXT, *null_cols), "new-requests"
            ),
            keep_hits=is_initial_load,
        )

    def redraft(self) -> None:
        """Redraft answers whose context has changed. If the model fails, the old answer is kept and remains stale."""
        self._draft(
            self.table.read().select("request_id", TEXT, *DRAFT_TYPES), keep_hits=True
        )

    def _search(
        self,
        version: list[str],
        keep_hits: bool,
        queries: DataFrame,
        items: DataFrame,
        k: int,
    ) -> DataFrame:
        """Find exact hits in this index ``version``. Queries with cached hits usually search only the changed files."""
        hit_cache = Table(
            self.table.spark, self.hit_path, properties={"version": version}
        )
        changed_keys = None
        if hit_cache.exists():
            changed_keys = self.index.table.keys_since(
                hit_cache.stored_properties()["version"]
            )
        hits = (
            nearest(queries, items, k)
            if changed_keys is None
            else nearest_incremental(queries, items, k, hit_cache.read(), changed_keys)
        )
        return hit_cache.replace(hits) if keep_hits else hits

    def _draft(self, rows: DataFrame, keep_hits: bool) -> None:
        """Draft and score missing or stale answers once per distinct text, then join them to requests and upsert."""
        with discarding_intermediates(self.table.spark):
            version, chunks = self.index.snapshot()
            current_contexts = contexts(
                rows,
                TEXT,
                chunks,
                self.index.encoder,
                search=partial(self._search, version, keep_hits),
            )
            key_cols = {
                "_issue_key": text_key("issue"),
                "_context_key": text_key("context"),
            }
            current_contexts = materialize(
                current_contexts.withColumns(key_cols), "contexts"
            )
            keyed_rows = rows.withColumn(
                "_issue_key", text_key(TEXT)
            ).withColumnRenamed("answer", "earlier_answer")
            stored_keys = keyed_rows.select("_issue_key", "context_key").distinct()
            is_stale = ~col("_context_key").eqNullSafe(col("context_key"))
            stale_keys = stored_keys.join(
                current_contexts.select(*key_cols), "_issue_key"
            ).filter(is_stale)
            stale_issues = materialize(
                current_contexts.join(
                    stale_keys.select("_issue_key"), "_issue_key", "semi"
                ),
                "due",
            )
            drafts = self.answers.answer(stale_issues, "_issue_key").withColumn(
                "_score", overlap_score("issue", "answer")
            )
            drafts = materialize(drafts.drop("issue", "context"), "drafts")
            self.table.upsert(
                _merged(
                    lookup_join(
                        keyed_rows, drafts, ["_issue_key"], "request_id", "inner"
                    ).filter(is_stale)
                )
            )


def _merged(drafts: DataFrame) -> DataFrame:
    """Build the rows to upsert from requests joined to their drafts. A failed draft updates only the error message."""

    def update_if_drafted(new_col: str, old_value: Column) -> Column:
        return when(isnotnull("answer"), col(new_col)).otherwise(old_value)

    previous_answer = update_if_drafted("earlier_answer", col("previous_answer"))
    return drafts.select(
        "request_id",
        TEXT,
        isnotnull(previous_answer).alias("redrafted"),
        previous_answer.alias("previous_answer"),
        coalesce("answer", "earlier_answer").alias("answer"),
        update_if_drafted("_score", overlap_score(TEXT, "earlier_answer")).alias(
            "overlap_score"
        ),
        "error_message",
        update_if_drafted("_context_key", col("context_key")).alias("context_key"),
    )
