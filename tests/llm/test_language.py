import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import collect_by_doc_id, random_text, table
from ticketloom.llm import queries
from ticketloom.llm.crf import forward_backward
from ticketloom.llm.documents import fold
from ticketloom.llm.language import LanguageTagger

# Two synthetic languages with disjoint alphabets. Both use the word "q".
ALPHABETS_BY_LANGUAGE = {"early": "abcdefgh", "late": "stuvwxyz"}


@pytest.fixture(scope="module")
def tagger(spark) -> LanguageTagger:
    rng = random.Random(1)
    langs = dict(enumerate(list(ALPHABETS_BY_LANGUAGE) * 300))
    texts = {
        doc_id: " q ".join(
            random_text(rng, 6, ALPHABETS_BY_LANGUAGE[lang]) for _ in range(5)
        )
        for doc_id, lang in langs.items()
    }
    return LanguageTagger.fit(table(spark, texts, langs))


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 5, 1, 5, 3])
    potentials = rng.random((lengths.sum(), 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transitions)
    for end, length in zip(lengths.cumsum(), lengths):
        positions = np.arange(end - length, end)
        paths = np.array(list(itertools.product(range(3), repeat=length)))
        weights = potentials[positions, paths].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(potentials, lengths, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs = queries.read(spark, data_dir, "documents")
    labels = collect_by_doc_id(docs, "lang")
    predictions = collect_by_doc_id(
        queries.document_languages(spark, data_dir), "held_out", "lang_pred", "score"
    )
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, (held_out, lang, _) in predictions.items()
                if held_out
            ]
        )
        >= 0.98
    )
    assert all(0 <= score <= 1 for _, _, score in predictions.values())

    relabeled_df = docs.withColumn(
        "lang", when(fold(4) == 2, "xx").otherwise(col("lang"))
    )
    relabeled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_by_doc_id(
            queries.document_languages(spark, str(tmp_path)),
            "held_out",
            "lang_pred",
            "score",
        )
        == predictions
    )


def test_labels_words_in_code_switched_text(spark, tagger):
    """A word common to both languages is labeled with the language of the surrounding words."""
    docs = table(spark, {1: "Bad cage q faded head, stuvw xyzzy q wuzzy tuxsu; egged"})
    words = tagger.label_words(docs).orderBy("position").collect()
    assert [row.word for row in words][:3] == ["bad", "cage", "q"]
    assert [row.lang for row in words] == ["early"] * 5 + ["late"] * 5 + ["early"]
    assert collect_by_doc_id(tagger.identify(docs), "lang_pred", "score") == {
        1: ("early", pytest.approx(6 / 11, abs=0.05))
    }


def test_filter_rejects_mixed_and_unwanted_languages(spark, tagger):
    docs = table(
        spark,
        {
            1: "bad cage",
            2: "stuvw xyzzy",
            3: "faded cage stuvw xyzzy",
            4: "42",
            5: None,
        },
    )
    assert collect_by_doc_id(tagger.keep_identified(docs), "text").keys() == {1, 2}
    assert collect_by_doc_id(
        tagger.keep_identified(docs, wanted=["late"]), "text"
    ).keys() == {2}


def test_filter_keeps_short_low_confidence_text(spark, tagger):
    docs = table(spark, {1: "q"})
    assert collect_by_doc_id(tagger.identify(docs), "score")[1] < 0.99
    assert collect_by_doc_id(tagger.keep_identified(docs, min_score=0.99), "text") == {
        1: "q"
    }


def test_handles_edge_case_rows(tagger, odd_docs, odd_texts):
    predictions = collect_by_doc_id(tagger.identify(odd_docs), "lang_pred", "score")
    has_letter = {
        doc_id: any(map(str.isalpha, text)) for doc_id, text in odd_texts.items()
    }
    assert {
        doc_id: prediction != ("und", 0) for doc_id, prediction in predictions.items()
    } == has_letter
    assert predictions[4] == predictions[5] == predictions[6]
    filtered_df = tagger.keep_identified(odd_docs, min_score=0)
    assert filtered_df.columns == odd_docs.columns
    assert collect_by_doc_id(filtered_df, "verdict") == {
        doc_id: "extra" for doc_id in odd_texts if has_letter[doc_id]
    }


def test_handles_empty_training_or_inference_input(tagger, odd_docs, no_docs):
    assert set(
        collect_by_doc_id(
            LanguageTagger.fit(no_docs).identify(odd_docs), "lang_pred"
        ).values()
    ) == {"und"}
    assert tagger.identify(no_docs).isEmpty()
