"""Tests for classifier training jobs on the sparse path, used when the input exceeds the dense row limit."""

import pytest

from tests.support.tables import assert_rows_equal, collect_dicts, collect_tuples
from tests.test_classifier import beats_majority
from ticketloom.operators import classifier
from ticketloom.operators.requests import accepted_requests
from ticketloom.plans import models, streams, triage
from ticketloom.schemas import PRIORITIES
from ticketloom.sources.layout import MODEL_FOLDER
from ticketloom.sources.tables import read_feed


@pytest.fixture(autouse=True)
def many_tickets(monkeypatch):
    monkeypatch.setattr(classifier, "MAX_DENSE_ROWS", 0)
    monkeypatch.delattr(classifier, "RandomForestClassifier")


def test_every_fold_beats_majority_baseline(spark, data_dir):
    folds = collect_dicts(models.priority_cross_validation(spark, data_dir))
    assert len(folds) == 5 and all(map(beats_majority, folds))


def test_every_valid_request_gets_a_prediction(spark, awkward_dir):
    scored_df = streams.request_triage_stream(spark, awkward_dir).dropna(
        subset=["predicted_priority"]
    )
    valid_df = accepted_requests(read_feed(spark, awkward_dir, "triage_requests"))
    assert_rows_equal(
        scored_df.select("request_id"), collect_tuples(valid_df.select("request_id"))
    )


def test_saved_forest_matches_best_hyperparameters(spark, data_dir, tmp_path):
    (best_trial,) = collect_dicts(
        models.forest_param_search(spark, data_dir, str(tmp_path)).filter("chosen")
    )
    trees = classifier.PriorityModel.load(
        spark, f"{tmp_path}/{MODEL_FOLDER}"
    ).forest.trees
    assert (len(trees), max(tree.depth for tree in trees)) == (
        best_trial["num_trees"],
        best_trial["max_depth"],
    )
    assert beats_majority(best_trial)


def test_end_to_end_run_deploys_forest_with_all_features(spark, data_dir, tmp_path):
    (run,) = collect_dicts(
        triage.support_run_end_to_end(spark, data_dir, str(tmp_path))
    )
    forest = classifier.PriorityModel.load(spark, f"{tmp_path}/{MODEL_FOLDER}").forest
    assert (
        (forest.getNumTrees, forest.numFeatures) == (50, 1008)
        and run["accuracy"] > 0.55
        and run["answered"] > 0
    )


def test_sample_ticket_gets_a_priority(spark, awkward_dir):
    (ticket,) = collect_dicts(triage.sample_ticket_triage(spark, awkward_dir))
    assert ticket["predicted_priority"] in PRIORITIES
