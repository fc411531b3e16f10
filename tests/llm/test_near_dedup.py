import random

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    reference_near_duplicates,
    random_text,
    reference_connected_components,
    table,
)
from ticketloom.llm import queries
from ticketloom.llm.components import connected_components
from ticketloom.llm.hyperminhash import HyperMinHash, shingle_hashes
from ticketloom.llm.near_dedup import find_near_duplicates
from ticketloom.llm.near_links import SimilaritySettings
from ticketloom.sources.tables import create_local_df


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice("xyz")
    return " ".join(words)


def estimate(
    sketcher: HyperMinHash, left: np.ndarray, right: np.ndarray
) -> tuple[float, float]:
    """Return the fraction of matching registers and the bias-corrected Jaccard estimate."""
    registers, occupied = sketcher.unpack(
        [sketcher.sketch(np.sort(left)), sketcher.sketch(np.sort(right))]
    )
    n_matches = ((registers[0] == registers[1]) & occupied.all(axis=0)).sum(
        keepdims=True
    )
    n_compared = occupied.any(axis=0).sum(keepdims=True)
    return (n_matches / n_compared)[0], sketcher.jaccard(
        n_matches, n_compared, len(left), np.array([len(right)])
    )[0]


def test_sample_documents_match_brute_force(spark, data_dir, given_texts):
    actual = collect_by_doc_id(
        queries.near_duplicate_groups(spark, data_dir),
        "n_shingles",
        "component_id",
        "kept",
    )
    expected = reference_near_duplicates(given_texts, 4)
    assert actual == {
        doc_id: (n_shingles, root, root == doc_id)
        for doc_id, (n_shingles, root) in expected.items()
    }


def test_skewed_buckets_preserve_connected_components(spark):
    """Covers a cluster with outliers, a shared passage, an edit chain, exact duplicates, and threshold boundaries."""
    rng = random.Random(2)
    template = random_text(rng, 120)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 150)]
    for _ in range(25):
        chain.append(edited(rng, chain[-1], 2))
    texts = (
        [edited(rng, template, rng.randint(1, 5)) for _ in range(300)]
        + chain
        + [chain[3]] * 200
    )
    texts += [f"{passage} {random_text(rng, rng.randint(3, 40))}" for _ in range(200)]
    for n_extra_words in (10, 11):
        texts += [
            base := random_text(rng, 44),
            f"{base} {random_text(rng, n_extra_words)}",
        ]
    texts = dict(zip(rng.sample(range(10**12), len(texts)), texts))
    similarity = SimilaritySettings(crowded_bucket=8, block_documents=4)
    actual = collect_by_doc_id(
        find_near_duplicates(table(spark, texts), similarity),
        "n_shingles",
        "component_id",
    )
    assert actual == reference_near_duplicates(texts, 5)
    at_threshold_a, at_threshold_b, below_threshold_a, below_threshold_b = (
        actual[doc_id][1] for doc_id in list(texts)[-4:]
    )
    assert at_threshold_a == at_threshold_b and below_threshold_a != below_threshold_b


def test_handles_edge_case_rows(odd_docs, odd_texts):
    assert collect_by_doc_id(
        find_near_duplicates(odd_docs), "n_shingles", "component_id"
    ) == reference_near_duplicates(odd_texts, 5)


def test_handles_empty_input(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 400)),
    ]
    edges_df = create_local_df(
        spark,
        [(max(edge), min(edge)) for edge in edges],
        {"node": "bigint", "root": "bigint"},
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("size", [300, 20_000])
@pytest.mark.parametrize("jaccard", [0.0, 0.5])
def test_corrects_collision_bias_of_short_registers(size, jaccard):
    rng = np.random.default_rng(4)
    n_shared = round(2 * size * jaccard / (1 + jaccard))
    pools = rng.integers(2**64, size=(100, 2 * size - n_shared), dtype=np.uint64)
    raw, corrected = np.mean(
        [estimate(HyperMinHash(8, 1), pool[:size], pool[-size:]) for pool in pools],
        axis=0,
    )
    assert raw > jaccard + 0.02
    assert corrected == pytest.approx(jaccard, abs=0.02)


@pytest.mark.parametrize("words", [8, 44, 404])
def test_pairs_at_threshold_share_multiple_lsh_bands(words):
    rng = random.Random(5)
    sketcher = HyperMinHash()
    min_shared_bands = 51
    for _ in range(300):
        base = random_text(rng, words)
        pair = base, f"{base} {random_text(rng, (words - 4) // 4)}"
        registers, _ = sketcher.unpack(
            [sketcher.sketch(shingle_hashes(text.encode(), 5)) for text in pair]
        )
        min_shared_bands = min(
            min_shared_bands,
            (registers[0] == registers[1])[:255].reshape(51, 5).all(axis=1).sum(),
        )
    assert min_shared_bands >= 3


def test_lower_thresholds_use_shorter_bands():
    assert [
        SimilaritySettings(percent=percent).band_registers
        for percent in (30, 50, 80, 100)
    ] == [1, 2, 5, 256]
