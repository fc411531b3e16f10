"""Test that batch scoring, used for models trained on many tickets, matches MLlib exactly. All tickets are synthetic."""

import pytest
from pyspark.sql.functions import expr

from tests.support.tables import physical_plan
from tests.test_classifier import make_tickets
from tests.test_sparse_forest import make_noisy_tickets
from ticketloom.operators import classifier
from ticketloom.operators.classifier import ForestSettings, PriorityModel


def assert_batch_scores_match_mllib(
    model: PriorityModel, tickets_df, monkeypatch
) -> None:
    output_columns = "row_id", "probability", "prediction", "predicted_priority"
    expected = sorted(model.score(tickets_df).select(*output_columns).collect())
    monkeypatch.setattr(classifier, "MAX_DENSE_ROWS", 0)
    scores_df = model.score(tickets_df).select(*output_columns)
    assert physical_plan(scores_df).count("ArrowEvalPython") == 1
    assert sorted(scores_df.collect()) == expected


@pytest.mark.parametrize("depth", [0, 10])
def test_probabilities_match_mllib_exactly(spark, monkeypatch, depth):
    tickets_df = make_noisy_tickets(spark, 1003)
    model = PriorityModel.fit(
        tickets_df, ForestSettings(5, depth, "0.6", balanced=True)
    )
    edge_case_exprs = {
        "short_description": "array(short_description, NULL, '', ' ', 'DOWN\tSlow É', string(unhex('80')))[row_id % 6]",
        "category": "array(category, category, category, NULL, 'unseen')[row_id % 5]",
        "financial_impact": "if(row_id % 7 = 0, NULL, if(row_id % 7 = 1, double('nan'), financial_impact))",
    }
    edge_case_df = tickets_df.withColumns(
        {name: expr(sql) for name, sql in edge_case_exprs.items()}
    )
    assert_batch_scores_match_mllib(model, edge_case_df, monkeypatch)


def test_unseen_category_scores_match_mllib(spark, monkeypatch):
    tickets_df = make_tickets(
        spark, 12, priority="if(id % 3 = 0, 'High', 'Low')", category="string(id)"
    )
    model = PriorityModel.fit(
        tickets_df.filter("row_id < 9"), ForestSettings(30, 2, "all")
    )
    assert_batch_scores_match_mllib(model, tickets_df, monkeypatch)
