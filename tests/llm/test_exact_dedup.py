import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.corpus import (
    ascii_lower,
    assert_no_python_in_plan,
    collect_by_doc_id,
    random_text,
    table,
)
from tests.support.tables import assert_matches_sql
from ticketloom.llm import queries, queries_sql
from ticketloom.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from ticketloom.llm.hash_directory import Directory

COLUMNS = "keep_id", "group_size", "kept", "text_sha256"


def reference_exact_duplicates(texts: dict[int, str]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[ascii_lower(text)].append(doc_id)
    return {
        doc_id: (
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    }


def test_sample_documents_match_sql(spark, data_dir):
    result = queries.exact_duplicate_groups(spark, data_dir)
    assert_no_python_in_plan(result)
    assert_matches_sql(result, data_dir, queries_sql.EXACT_DUPLICATES)


def test_resolves_hash_collisions_by_chaining_and_byte_comparison(spark):
    rng = random.Random(1)
    texts = dict(
        enumerate(
            rng.choices(
                [random_text(rng, 5) for _ in range(60)] + ["É", "é", "A", "a", "a "],
                k=400,
            )
        )
    )
    assert collect_by_doc_id(
        find_exact_duplicates(table(spark, texts), hash_bits=3), *COLUMNS
    ) == reference_exact_duplicates(texts)


def test_index_grows_and_distributes_hot_key(spark, tmp_path):
    rng = random.Random(2)
    distinct_texts = [random_text(rng, 20) for _ in range(1500)]
    texts = {
        doc_id: distinct_texts[0] if doc_id % 3 == 0 else rng.choice(distinct_texts)
        for doc_id in range(3000)
    }
    docs = table(spark, texts)
    initial_index = HashIndex(spark, str(tmp_path), bucket_bytes=40_000)
    initial_index.insert(docs.filter("doc_id < 300"))

    index = HashIndex(spark, str(tmp_path), bucket_bytes=40_000)
    for _ in range(2):
        index.insert(docs.filter("doc_id >= 300"), tag="rest")
    assert index.directory.depth > initial_index.directory.depth
    assert index.pages.read().agg(F.max("copies")).first()[0] < 300
    assert collect_by_doc_id(index.groups(), *COLUMNS) == reference_exact_duplicates(
        texts
    )


def test_directory_doubles_only_on_bucket_overflow():
    directory = Directory().grown(
        {0b000: 6, 0b001: 6, 0b010: 1, 0b111: 9}, bits=3, capacity=10
    )
    assert directory.slots == (0, 1, 2, 2, 3, 3, 3, 3)
    assert directory.grown({0b100: 9, 0b111: 9}, bits=3, capacity=10).slots == (
        0,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
    )


def test_handles_edge_case_rows(odd_docs, odd_texts):
    expected = reference_exact_duplicates(odd_texts)
    assert collect_by_doc_id(find_exact_duplicates(odd_docs), *COLUMNS) == expected
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_by_doc_id(deduplicated_df, "kept") == {
        doc_id: "extra" for doc_id, row in expected.items() if row[2]
    }


def test_handles_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()
