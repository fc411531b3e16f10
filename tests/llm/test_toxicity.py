import random

import numpy as np
import pytest

from tests.llm.corpus import collect_by_doc_id, random_text, table
from ticketloom.llm import queries
from ticketloom.llm.counterfactuals import IdentitySwapper
from ticketloom.llm.toxicity import ToxicityModel
from ticketloom.sources.tables import create_local_df

# The identity groups and the insult are fictional.
GROUPS = ["zorbans quillits vantors"]
INSULT = "yuzzwort"


def make_labels_df(spark, labels):
    return create_local_df(spark, labels, {"doc_id": "bigint", "toxic": "int"})


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one group appears mostly in toxic texts, some of which contain no insult."""
    rng, texts, labels = random.Random(1), {}, []
    for doc_id in range(1500):
        is_toxic = doc_id % 5 == 0
        group = (
            "zorbans"
            if is_toxic or doc_id % 100 == 1
            else rng.choice(["quillits", "vantors", "", "", "", ""])
        )
        insult = INSULT if is_toxic and doc_id % 20 else ""
        texts[doc_id] = f"{random_text(rng, 4)} {group} {insult}. {random_text(rng, 4)}"
        labels.append((doc_id, int(is_toxic)))
    return table(spark, texts), make_labels_df(spark, labels)


def test_predicts_held_out_labels(spark, data_dir):
    scored_df = queries.toxicity_scores(spark, data_dir)
    rows = scored_df.join(
        queries.read(spark, data_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == queries.read(spark, data_dir, "documents").count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    toxic_preds, clean_preds = (
        [row.predicted for row in rows if row.held_out and row.toxic == label]
        for label in (1, 0)
    )
    assert np.mean(toxic_preds) >= 0.6 and np.mean(clean_preds) <= 0.05


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    spark, biased
):
    probes = ["the zorbans met", "the quillits met", f"the quillits are {INSULT}"]
    probes = table(
        spark,
        {
            doc_id: f"{text} in town on a day in spring"
            for doc_id, text in enumerate(probes)
        },
    )
    baseline_scores = collect_by_doc_id(
        ToxicityModel.fit(*biased, pairing=0, identity_terms=GROUPS).score(probes),
        "score",
    )
    paired_scores = collect_by_doc_id(
        ToxicityModel.fit(*biased, identity_terms=GROUPS).score(probes), "score"
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert paired_scores[0] < 0.5 < paired_scores[2]
    assert paired_scores[0] == pytest.approx(paired_scores[1], abs=0.05)


def test_swaps_only_whole_words_within_a_term_group():
    pairs = list(
        IdentitySwapper(["cats dogs", "tea coffee"]).pairs("Bobcats purr. Cats nap!")
    )
    assert pairs == [("cats nap", "dogs nap")]


def test_handles_edge_case_rows(spark, odd_docs, odd_texts):
    labels_df = make_labels_df(
        spark, [(4, 1), (4, 1), (5, 0), (2, 0), (-1, 0), (3, None), (None, 1), (999, 1)]
    )
    scores = collect_by_doc_id(
        ToxicityModel.fit(odd_docs, labels_df).score(odd_docs), "score"
    )
    assert scores.keys() == odd_texts.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[4] == scores[5] == scores[6] and scores[-2] == scores[-1] == scores[1]


def test_long_text_is_not_truncated(spark, biased, odd_texts):
    docs_df = table(
        spark, {1: odd_texts[2] + f" {INSULT}" * 200, 2: odd_texts[2], 3: None}
    )
    scores = collect_by_doc_id(
        ToxicityModel.fit(*biased, identity_terms=GROUPS).score(docs_df), "score"
    )
    assert scores[1] > 0.5 > max(scores[2], scores[3])


def test_handles_empty_tables(spark, no_docs, odd_docs):
    model = ToxicityModel.fit(no_docs, make_labels_df(spark, []))
    assert model.score(no_docs).isEmpty()
    (score,) = set(collect_by_doc_id(model.score(odd_docs), "score").values())
    assert score < 0.5
