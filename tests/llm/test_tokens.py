import json
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import collect_by_doc_id, random_text, table
from ticketloom.llm import queries
from ticketloom.llm.packing import assemble_sequences, pack_documents
from ticketloom.llm.packing_plan import plan_sequences
from ticketloom.llm.token_counts import count_tokens
from ticketloom.llm.tokenizing import TokenizerFile, tokenizer_path
from ticketloom.sources.store import Table

BYTE_BPE, WORD_BPE = map(
    tokenizer_path, (queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER)
)
PIECE_BPE = tokenizer_path("piece_bpe_32k.model")


def reference_token_ids(path: str, texts: dict[int, str]) -> dict[int, list[int]]:
    encoded = Tokenizer.from_file(path).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encoded)}


def validate_and_count_sequences(
    rows, tokens_by_doc: dict[int, list[int]], capacity: int
) -> int:
    expected = [
        (
            doc_id,
            start // capacity,
            start,
            len(piece),
            zlib.crc32(np.array(piece, "<u4")),
        )
        for doc_id, token_ids in tokens_by_doc.items()
        for start in range(0, len(token_ids) + 1, capacity)
        if (piece := (token_ids[start : start + capacity] + [0])[:capacity])
    ]
    assert sorted(tuple(row[:5]) for row in rows) == sorted(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_memoized_word_encoding_matches_tokenizers_library(spark, path):
    # Fuzz with synthetic strings built from characters that could cause incorrect word splits.
    fragments = [
        *"aZé É\n\n  \t\r.,'\"|<>_-1²×İΣßǅ̸́  \x1c\x85字😀\0",
        "'s",
        "'ll",
        "<|endoftext|>",
        "word",
    ]
    rng = random.Random(1)
    texts = {
        doc_id: "".join(rng.choices(fragments, k=rng.randrange(14)))
        for doc_id in range(20_000)
    }
    encoded = TokenizerFile(spark, path).open()(
        pa.array(["skipped", *texts.values()])[1:]
    )
    actual = [
        np.frombuffer(token_ids, "<u4").tolist() for token_ids in encoded.to_pylist()
    ]
    assert actual == list(reference_token_ids(path, texts).values())


def test_other_tokenizers_fall_back_to_full_text_encoding(spark, tmp_path):
    with open(BYTE_BPE, encoding="utf-8") as file:
        config = json.load(file)
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    (encoded,) = (
        TokenizerFile(spark, str(path)).open()(pa.array(["one,two\nthree"])).to_pylist()
    )
    assert (
        np.frombuffer(encoded, "<u4").tolist()
        == reference_token_ids(str(path), {0: "one,two\nthree"})[0]
    )


def test_sample_document_token_counts_match_reference(spark, data_dir, given_texts):
    actual = collect_by_doc_id(
        queries.document_token_counts(spark, data_dir),
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    tokens_by_doc = reference_token_ids(BYTE_BPE, given_texts)
    assert actual == {
        doc_id: (
            len(text.encode()),
            len(tokens_by_doc[doc_id]),
            len(tokens_by_doc[doc_id]) > 512,
        )
        for doc_id, text in given_texts.items()
    }


def test_cache_stores_each_text_once_per_tokenizer(spark, tmp_path):
    cache_dir = str(tmp_path)
    texts = {1: "a rose", 2: "a rose", 3: "A ROSE", 4: "is a rose, twice over"}
    docs = table(spark, texts)
    assert collect_by_doc_id(
        count_tokens(docs.filter("doc_id < 3"), BYTE_BPE, cache_dir), "cache_hit"
    ) == {1: False, 2: False}
    warm_cache_counts = collect_by_doc_id(
        count_tokens(docs, BYTE_BPE, cache_dir, normalise=lower),
        "n_tokens",
        "cache_hit",
    )
    assert warm_cache_counts == {
        1: (2, True),
        2: (2, True),
        3: (2, True),
        4: (6, False),
    }
    assert Table(spark, cache_dir).read().count() == 2

    processor = SentencePieceProcessor(model_file=PIECE_BPE)
    sentencepiece_counts = collect_by_doc_id(
        count_tokens(docs, PIECE_BPE, cache_dir), "n_tokens", "cache_hit"
    )
    assert sentencepiece_counts == {
        doc_id: (len(processor.encode(text)), False) for doc_id, text in texts.items()
    }


def test_sample_document_packing_is_near_optimal(spark, data_dir, given_texts):
    rows = queries.packed_pieces(spark, data_dir).collect()
    n_sequences = validate_and_count_sequences(
        rows, reference_token_ids(WORD_BPE, given_texts), 2048
    )
    assert n_sequences <= 1.005 * sum(row.length for row in rows) / 2048 + 1


def test_packing_round_trip_preserves_document_tokens(spark):
    """A third of the documents are duplicates, and some fill exactly one or two sequences."""
    rng = random.Random(2)
    texts = {
        doc_id: (
            "one hot text" if doc_id % 3 == 0 else random_text(rng, rng.randrange(40))
        )
        for doc_id in range(1200)
    }
    texts |= {2000 + n_words: "a " * n_words for n_words in (31, 32, 63)}
    tokens_by_doc = reference_token_ids(WORD_BPE, texts)
    packed_df = pack_documents(
        table(spark, texts), WORD_BPE, capacity=32, with_ids=True
    )
    rows = packed_df.orderBy("doc_id", "piece").collect()
    sequences = {
        row.sequence_id: row.input_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(rows, tokens_by_doc, 32) == len(sequences)
    unpacked = defaultdict(list)
    for row in rows:
        unpacked[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert unpacked == {
        doc_id: [*token_ids, 0] for doc_id, token_ids in tokens_by_doc.items()
    }


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24)
)
def test_plan_uses_every_piece_once(counts):
    fitted, residual = plan_sequences(np.array([0, *counts]))
    used_counts = Counter()
    for lengths, repeats in fitted + residual:
        assert repeats > 0 and sum(lengths) <= len(counts)
        for length in lengths:
            used_counts[length] += repeats
    assert used_counts == Counter(dict(enumerate(counts, 1)))
    assert all(sum(lengths) == len(counts) for lengths, _ in fitted)


def test_fitted_patterns_outperform_best_fit_decreasing():
    """Best-fit decreasing pairs the length-4 pieces and needs 1,167 sequences."""
    assert plan_sequences(np.bincount([4] * 1000 + [3] * 2000, minlength=11)) == (
        [((4, 3, 3), 1000)],
        [],
    )


def test_handles_edge_case_rows(odd_docs, odd_texts):
    expected_counts = {
        doc_id: len(token_ids)
        for doc_id, token_ids in reference_token_ids(BYTE_BPE, odd_texts).items()
    }
    assert (
        collect_by_doc_id(count_tokens(odd_docs, BYTE_BPE), "n_tokens")
        == expected_counts
    )
    validate_and_count_sequences(
        pack_documents(odd_docs, WORD_BPE).collect(),
        reference_token_ids(WORD_BPE, odd_texts),
        2048,
    )


def test_handles_empty_input(no_docs):
    assert count_tokens(no_docs, BYTE_BPE).isEmpty()
    assert pack_documents(no_docs, WORD_BPE).isEmpty()
