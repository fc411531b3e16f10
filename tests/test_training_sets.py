"""Tests for preprocessing tickets once and reusing them to train multiple forests. All tickets are synthetic."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.test_sparse_forest import ONE_TREE, make_noisy_tickets
from ticketloom.functions.terms import term_counts
from ticketloom.functions.text import lower, tokens
from ticketloom.operators import classifier, training
from ticketloom.operators.classifier import PriorityModel, training_sets
from ticketloom.operators.features import with_term_counts
from ticketloom.operators.forest import binning
from ticketloom.plans import models
from ticketloom.sources.tables import create_local_df
from ticketloom.sources.workspace import get_shared_root

SHALLOW_TREE = replace(ONE_TREE, max_depth=2)


@pytest.fixture(autouse=True)
def passes(monkeypatch) -> list[int]:
    """Force the sparse training path and record the number of subsets binned in each pass."""
    subset_counts = []

    def store_blocks_spy(examples, subsets):
        subset_counts.append(len(subsets))
        return binning.store_blocks(examples, subsets)

    monkeypatch.setattr(classifier, "MAX_DENSE_ROWS", 0)
    monkeypatch.setattr(binning, "SAMPLE_ROWS", 100)
    monkeypatch.setattr(training, "store_blocks", store_blocks_spy)
    return subset_counts


def test_batch_term_counts_match_mllib(spark):
    texts = ["", " ", " \t\n", " a  A\tb\x0bc\fd\re\n", "abc abcd abcde", "y" * 999]
    texts += ["ΟΔΟΣ İ straße 🙂 \0 x\xa0y\x1cz "]
    df = with_term_counts(
        create_local_df(spark, zip(texts), {"text": "string"}), tokens(col("text"))
    )
    lowercased, vectors = zip(*df.select(lower("text"), "term_counts").collect())
    expected = [
        (row, *entry)
        for row, vector in enumerate(vectors)
        for entry in zip(vector.indices, vector.values)
    ]
    assert sorted(zip(*term_counts(pa.array([*lowercased, None]), 1000))) == expected
    assert not list(zip(*term_counts(pa.array([" "]), 1000)))


def test_all_folds_are_binned_in_one_pass(spark, awkward_dir, passes):
    assert models.priority_cross_validation(
        spark, awkward_dir, folds=2
    ).count() == 2 and passes == [2]


def test_shared_training_sets_avoid_data_leakage_and_clean_up_blocks(spark):
    is_early = col("row_id") < 1200
    tickets = make_noisy_tickets(spark).withColumn(
        "category", when(is_early, col("category")).otherwise("late")
    )
    tickets = tickets.withColumn(
        "priority", when(is_early, col("priority")).otherwise("Late")
    )
    reference_model = PriorityModel.fit(tickets.filter(is_early), ONE_TREE)
    with training_sets(tickets, [col("row_id") >= 600, is_early, lit(False)]) as (
        _,
        early_set,
        empty_set,
    ):
        model = PriorityModel.fit(early_set, ONE_TREE)
        assert PriorityModel.fit(empty_set).forest is None
        with pytest.raises(ValueError, match="prepared for other"):
            PriorityModel.fit(early_set, replace(ONE_TREE, max_train_rows=10))
    assert (model.classes, model.forest.toDebugString) == (
        reference_model.classes,
        reference_model.forest.toDebugString,
    )
    assert sorted(model.vocabulary.table.collect()) == sorted(
        reference_model.vocabulary.table.collect()
    )
    assert not list(Path(get_shared_root(spark)).glob("*/binned-rows-*"))


def test_param_search_trials_reuse_binned_blocks(spark, awkward_dir, passes):
    trials = models.forest_param_search(
        spark, awkward_dir, tree_counts=(2,), depths=(1, 2)
    )
    assert trials.count() == 2 and passes == [1]


def test_class_weights_are_computed_per_training_set(spark):
    tickets = make_noisy_tickets(spark)
    in_subset = (col("priority") != "Medium") | (col("row_id") % 4 == 0)
    settings = replace(SHALLOW_TREE, balanced=True)
    with training_sets(tickets, [in_subset, ~in_subset], settings) as (training_set, _):
        model = PriorityModel.fit(training_set, settings)
    assert (
        model.importances()
        == PriorityModel.fit(tickets.filter(in_subset), settings).importances()
    )


def test_sample_is_complete_regardless_of_key_distribution(spark):
    for key_expr in ("xxhash64(id)", "id"):
        examples = spark.range(1000).selectExpr(
            f"{key_expr} AS key", "id % 2 = 0 AS even"
        )
        sample = binning.TrainingSubset("even", {}).sample(
            examples, binning.low_keys(examples, 500)
        )
        assert (
            sample["key"].to_pylist()
            == sorted(row.key for row in examples.filter("even").collect())[:100]
        )
