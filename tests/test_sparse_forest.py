"""Tests for the large-scale sparse random forest trainer, forced to run on small synthetic ticket datasets."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from tests.support.tables import assert_rows_equal, collect_tuples
from tests.test_classifier import make_tickets
from ticketloom.operators import classifier
from ticketloom.operators.classifier import ForestSettings, PriorityModel
from ticketloom.operators.forest import growing

ONE_TREE = ForestSettings(num_trees=1, max_depth=4, features_per_node="all")


@pytest.fixture
def no_draws(monkeypatch):
    """Disable bootstrap sampling in both trainers so that a tree using all features is deterministic."""
    monkeypatch.setattr(
        classifier,
        "RandomForestClassifier",
        partial(RandomForestClassifier, bootstrap=False),
    )
    monkeypatch.setattr(
        growing, "_draw_table", partial(np.ones, 2**growing.PROBABILITY_BITS, np.uint8)
    )


def make_noisy_tickets(spark, num_rows: int = 3000):
    """Generate tickets whose priority depends on a text, a categorical and a numeric feature, plus label noise."""
    priority_index = "int(id % 7 = 0) + int(id % 3 = 1) + int(id % 11 > 7) + int(pmod(hash(id), 5) = 0)"
    return make_tickets(
        spark,
        num_rows,
        priority=f"array('Low', 'Medium', 'High', 'Critical', 'Critical')[{priority_index}]",
        short_description="concat(if(id % 7 = 0, 'down', ''), repeat(' slow', pmod(hash(id, 1), 3)))",
        impact="string(id % 3)",
        category="string(id % 13)",
        financial_impact="double(id % 11 - 3)",
    )


def fit_sparse(tickets, settings: ForestSettings) -> PriorityModel:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(classifier, "MAX_DENSE_ROWS", 0)
        patch.delattr(classifier, "RandomForestClassifier")
        return PriorityModel.fit(tickets, settings)


def assert_same_scores(
    model: PriorityModel, reference_model: PriorityModel, tickets
) -> None:
    columns = "row_id", "probability", "predicted_priority"
    assert_rows_equal(
        model.score(tickets).select(*columns),
        collect_tuples(reference_model.score(tickets).select(*columns)),
    )


def test_sparse_tree_matches_mllib_after_save_and_load(spark, tmp_path, no_draws):
    tickets = make_noisy_tickets(spark)
    fit_sparse(tickets, ONE_TREE).save(spark, str(tmp_path))
    assert_same_scores(
        PriorityModel.load(spark, str(tmp_path)),
        PriorityModel.fit(tickets, ONE_TREE),
        tickets,
    )


def test_learns_rare_categories_with_null_row_ids(spark):
    priority = "if(id % 1400 >= 1000 AND id % 2 = 0, 'High', 'Low')"
    columns = {
        "row_id": "bigint(NULL)",
        "affected_customers": "id",
        "category": "string(id % 1400)",
    }
    tickets = make_tickets(spark, 15_000, priority=priority, **columns)
    model = fit_sparse(tickets, replace(ONE_TREE, num_trees=5, max_depth=2))
    assert model.evaluate(tickets).first().accuracy == 1


def test_forest_is_independent_of_partitioning_and_pass_count(spark, monkeypatch):
    tickets = make_noisy_tickets(spark)
    settings = ForestSettings(num_trees=6, max_depth=3, features_per_node="onethird")
    model = fit_sparse(tickets, settings)
    monkeypatch.setattr(growing, "COUNTS_PER_PASS", 500)
    assert (
        model.forest.toDebugString
        == fit_sparse(tickets.repartition(3), settings).forest.toDebugString
    )
    assert (
        len({tree.toDebugString.partition("\n")[2] for tree in model.forest.trees}) > 1
    )


def test_class_weighting_matches_mllib(spark, no_draws):
    tickets = make_noisy_tickets(spark)
    settings = replace(ONE_TREE, balanced=True)
    assert_same_scores(
        fit_sparse(tickets, settings), PriorityModel.fit(tickets, settings), tickets
    )


def test_feature_importances_match_mllib(spark, no_draws):
    tickets = make_noisy_tickets(spark)
    settings = replace(ONE_TREE, max_depth=3)
    sparse, dense = (
        fit(tickets, settings).importances() for fit in (fit_sparse, PriorityModel.fit)
    )
    assert [importance for *_, importance in sparse] == pytest.approx(
        [importance for *_, importance in dense]
    )
