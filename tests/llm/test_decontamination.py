import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import ascii_lower, collect_by_doc_id, random_text, table
from ticketloom.llm import queries
from ticketloom.llm.decontamination import (
    find_contamination,
    drop_contaminated,
    remove_contaminated_spans,
)
from ticketloom.sources.tables import create_local_df

COLUMNS = "n_words", "hit_words", "item_ids"


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, {"item_id": "bigint", "text": "string"})


def reference_contamination(texts: dict[int, str], items) -> dict[int, tuple]:
    def tokenize(text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
        )

    ngram_index, results = {}, {}
    for item_id, text in items:
        for i in range(max(len(words := tokenize(text)) - 10, 0) + bool(words)):
            ngram_index.setdefault(words[i : i + 10], set()).add(item_id)
    widths = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for width in widths:
            for i in range(len(words) - width + 1):
                if words[i : i + width] in ngram_index:
                    hit_positions.update(range(i + 1, i + width + 1))
                    item_ids |= ngram_index[words[i : i + width]]
        results[doc_id] = (
            len(words),
            sorted(hit_positions),
            sorted(map(str, item_ids - {None})),
        )
    return results


def test_sample_documents_match_brute_force(spark, data_dir, given_texts):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]
    expected = {
        doc_id: (
            n_words,
            len(hits),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, (n_words, hits, item_ids) in reference_contamination(
            given_texts, items
        ).items()
    }
    result = queries.benchmark_overlap(spark, data_dir)
    assert collect_by_doc_id(result, *result.columns[1:]) == expected
    assert any(row[-1] for row in expected.values())


@pytest.mark.parametrize("broadcast_bytes", [2**25, 4000])
def test_handles_short_duplicate_and_edge_case_benchmark_items(spark, broadcast_bytes):
    rng = random.Random(1)
    long_item = random_text(rng, 30)
    nine_words = " ".join(long_item.split()[3:12])
    items = [
        (9, long_item),
        (10, long_item.upper()),
        (9, long_item),
        (3, "Two-words"),
        (4, "É"),
    ]
    items += [(None, "no id"), (5, None), (6, "?!")]
    texts = [
        f"x {long_item} y",
        nine_words,
        "two_WORDS, two words two",
        "é É",
        "has no id",
        "two",
        long_item.replace(" ", "\n`"),
    ]
    texts = dict(enumerate(texts))
    result = find_contamination(
        table(spark, texts),
        make_benchmark_df(spark, items),
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_by_doc_id(result, *COLUMNS) == reference_contamination(texts, items)


def test_removes_contaminated_spans(spark):
    docs = table(
        spark,
        {
            1: "¿? (Keep) THE, secret answer! And the rest.",
            2: "the secret answer",
            3: "- clean",
        },
    )
    cleaned_df = remove_contaminated_spans(
        docs, make_benchmark_df(spark, [(1, "the secret answer")])
    )
    assert collect_by_doc_id(cleaned_df, "text", "n_removed") == {
        1: ("¿? (Keep) And the rest.", 3),
        2: ("", 3),
        3: ("- clean", 0),
    }


def test_handles_edge_case_rows(spark, odd_docs, odd_texts):
    items = [(1, odd_texts[2][-200:]), (2, odd_texts[4])]
    expected = reference_contamination(odd_texts, items)
    assert (
        collect_by_doc_id(
            find_contamination(odd_docs, make_benchmark_df(spark, items)), *COLUMNS
        )
        == expected
    )
    cleaned_df = drop_contaminated(odd_docs, make_benchmark_df(spark, items))
    assert collect_by_doc_id(cleaned_df, "words") == {
        doc_id: "extra" for doc_id, row in expected.items() if not row[1]
    }


def test_handles_empty_documents_or_benchmark(spark, no_docs):
    assert find_contamination(no_docs, make_benchmark_df(spark, [(1, "a b")])).isEmpty()
    assert collect_by_doc_id(
        find_contamination(table(spark, {1: "a b"}), make_benchmark_df(spark, [])),
        *COLUMNS,
    ) == {1: (2, [], [])}
