"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ticketloom.sources.tables import create_local_df

DOCUMENT_TYPES = {"doc_id": "bigint", "text": "string", "lang": "string"}
CONFLICTING_COLUMN_NAMES = "count row verdict key kept words start end kind score length hash group toxic n_tokens spans".split()


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate ``n_words`` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def table(
    spark: SparkSession,
    texts: Mapping[int, str | None],
    langs: Mapping[int, str] | None = None,
) -> DataFrame:
    """Build a documents DataFrame from texts keyed by ``doc_id``."""
    rows = [(doc_id, text, (langs or {}).get(doc_id)) for doc_id, text in texts.items()]
    return create_local_df(spark, rows, DOCUMENT_TYPES)


def make_edge_case_docs(spark: SparkSession, texts: Mapping[int, str]) -> DataFrame:
    """Build a DataFrame with nulls, duplicates and conflicting columns that operators must treat as ``texts``."""
    rows = [
        (doc_id, text or (None if doc_id % 2 else ""), None)
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[-1],
        rows[-2],
        (rows[-1][0], "", "xx"),
        (None, "a row without an id", "xx"),
    ]
    return create_local_df(spark, rows, DOCUMENT_TYPES).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` by ``doc_id`` as tuples, or scalars for a single column. Fails on duplicate IDs."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def shingles(text: str, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        if words
        else set()
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    """Compute connected components using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def reference_near_duplicates(
    texts: Mapping[int, str], width: int
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and component ID by comparing all pairs that share a shingle."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    postings = defaultdict(set)
    edges = []
    for doc_id, doc_shingles in shingle_sets.items():
        for candidate_id in set().union(
            *(postings[shingle] for shingle in doc_shingles)
        ):
            if 100 * len(doc_shingles & shingle_sets[candidate_id]) >= 80 * len(
                doc_shingles | shingle_sets[candidate_id]
            ):
                edges.append((doc_id, candidate_id))
        for shingle in doc_shingles:
            postings[shingle].add(doc_id)
    return {
        doc_id: (len(shingle_sets[doc_id]), root)
        for doc_id, root in reference_connected_components(shingle_sets, edges).items()
    }


def assert_no_python_in_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)
