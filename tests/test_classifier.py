from collections import Counter
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import avg, col

from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    query_duckdb,
    collect_dicts,
    collect_tuples,
)
from ticketloom.operators import joins
from ticketloom.operators.classifier import ForestSettings, PriorityModel
from ticketloom.operators.features import CATEGORY_FEATURES, NUMERIC_FEATURES
from ticketloom.operators.requests import complete_requests
from ticketloom.operators.tickets import is_training
from ticketloom.plans import models
from ticketloom.plans.features_sql import PRIORITY_LABELS
from ticketloom.plans.tickets import split_tickets
from ticketloom.plans.tickets_sql import CURRENT_TICKETS, SPLIT_ASSIGNMENTS
from ticketloom.sources.layout import MODEL_FOLDER
from ticketloom.sources.tables import read_table

SMALL_FOREST = ForestSettings(num_trees=5, max_depth=2, features_per_node="all")


def beats_majority(scores: dict) -> bool:
    return scores["accuracy"] >= scores["majority_share"] + 0.15


def make_tickets(spark, rows: int, **expressions: str):
    """Build clean tickets whose columns are constant unless overridden by a SQL expression over ``id``."""
    columns = dict.fromkeys(
        ("short_description", *CATEGORY_FEATURES), "'x'"
    ) | dict.fromkeys(NUMERIC_FEATURES, "0d")
    columns |= {"row_id": "id", **expressions}
    return spark.range(rows).selectExpr(
        *(f"{sql} AS {name}" for name, sql in columns.items())
    )


@pytest.fixture(scope="module")
def tickets(spark, data_dir):
    return models.model_inputs(
        split_tickets(read_table(spark, data_dir, "raw_tickets"))
    )


@pytest.fixture(scope="module")
def buckets(data_dir) -> np.ndarray:
    return query_duckdb(data_dir, SPLIT_ASSIGNMENTS)["bucket"].to_numpy()


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory) -> tuple[dict, PriorityModel]:
    out_dir = tmp_path_factory.mktemp("trained")
    (report,) = collect_dicts(
        models.priority_model_train(spark, data_dir, str(out_dir))
    )
    return report, PriorityModel.load(spark.newSession(), f"{out_dir}/{MODEL_FOLDER}")


def test_trained_model_beats_majority_baseline_and_metrics_match_mllib(
    trained, tickets, buckets
):
    report, model = trained
    assert beats_majority(report)
    assert report["train_rows"] == (buckets < 80).sum()
    assert report["test_rows"] + report["skipped_rows"] == (buckets >= 80).sum()
    assert (model.forest.getNumTrees, model.forest.numFeatures, len(model.classes)) == (
        50,
        1008,
        report["classes"],
    )
    scores = model.with_label(model.score(tickets.where(~is_training()))).dropna()
    predictions_df = scores.selectExpr(
        "double(label) label", "double(prediction) prediction"
    )
    for metric, column in (("accuracy", "accuracy"), ("f1", "f1_score")):
        assert MulticlassClassificationEvaluator(metricName=metric).evaluate(
            predictions_df
        ) == pytest.approx(report[column])


def test_holdout_scores_are_consistent_and_match_saved_model(
    spark, data_dir, trained, tickets
):
    scores = models.holdout_priority_scores(spark, data_dir)
    labels = dict(
        collect_tuples(
            query_duckdb(data_dir, f"SELECT priority, label FROM ({PRIORITY_LABELS})")
        )
    )
    for (
        _,
        priority,
        label,
        probability,
        prediction,
        predicted_priority,
    ) in collect_tuples(scores):
        assert (labels[priority], labels[predicted_priority]) == (label, prediction)
        assert prediction == np.argmax(probability) and sum(
            probability
        ) == pytest.approx(1)
    unlabeled_df = tickets.join(scores, "row_id", "semi").drop("priority")
    output_columns = "row_id", "probability", "predicted_priority"
    assert_rows_equal(
        trained[1].score(unlabeled_df).select(*output_columns),
        collect_tuples(scores.select(*output_columns)),
    )


def test_model_is_independent_of_input_partitioning(trained, tickets):
    refit_model = PriorityModel.fit(
        tickets.where(is_training()).repartition(3).sortWithinPartitions("category")
    )
    assert [
        importance for *_, importance in refit_model.importances()
    ] == pytest.approx([x for *_, x in trained[1].importances()])


def test_predictions_are_decoded_with_training_label_order(spark):
    tickets_df = make_tickets(
        spark, 70, priority="if(id < 30, 'High', 'Low')", impact="if(id < 30, 'a', 'b')"
    )
    model = PriorityModel.fit(tickets_df.where("row_id < 50"), SMALL_FOREST)
    assert model.classes == ["High", "Low"]
    assert model.score(tickets_df).where("priority <> predicted_priority").isEmpty()


@pytest.mark.parametrize("rows", [0, 1, 3, 3000])
def test_trains_with_any_row_count_and_category_cardinality(spark, tmp_path, rows):
    tickets_df = make_tickets(
        spark,
        rows,
        priority="string(id % 2)",
        category="string(id)",
        impact="string(id % 2)",
    )
    PriorityModel.fit(tickets_df, SMALL_FOREST).save(spark, str(tmp_path))
    (scores,) = collect_dicts(
        PriorityModel.load(spark, str(tmp_path)).evaluate(tickets_df)
    )
    assert (scores["train_rows"], scores["test_rows"], scores["accuracy"] is None) == (
        rows,
        rows,
        rows == 0,
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 10_000])
def test_learns_label_that_depends_only_on_rare_categories(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    """The 1,000 most frequent categories are all labeled Low; half of the 400 rarer ones are labeled High."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    priority = "if(id % 1400 >= 1000 AND id % 2 = 0, 'High', 'Low')"
    tickets_df = make_tickets(
        spark, 10 * 1400 + 1000, category="string(id % 1400)", priority=priority
    )
    PriorityModel.fit(tickets_df, SMALL_FOREST).save(spark, str(tmp_path))
    model = PriorityModel.load(spark, str(tmp_path))
    assert model.vocabulary.sizes["category"] == 1400
    assert (
        model.evaluate(tickets_df.where("int(category) >= 1000")).first().accuracy == 1
    )


def test_supports_over_1000_classes(spark):
    tickets_df = make_tickets(
        spark,
        2000,
        priority="if(id < 1100, string(id), 'Low')",
        impact="string(id < 1100)",
    )
    model = PriorityModel.fit(
        tickets_df, replace(SMALL_FOREST, num_trees=1, max_depth=1)
    )
    assert len(model.classes) == 1101
    assert model.evaluate(tickets_df.where("priority = 'Low'")).first().accuracy == 1


def test_max_train_rows_downsamples_training_data(spark):
    tickets_df = make_tickets(
        spark, 3000, priority="string(id % 2)", impact="string(id % 2)"
    )
    model = PriorityModel.fit(tickets_df, replace(SMALL_FOREST, max_train_rows=300))
    assert model.forest.summary.predictions.count() == pytest.approx(300, rel=0.2)
    assert model.evaluate(tickets_df).first().accuracy == 1


def test_high_impact_and_urgency_increase_high_priority_rate(spark, data_dir, trained):
    scores = trained[1].score(
        complete_requests(read_table(spark, data_dir, "triage_requests"))
    )
    is_high = col("predicted_priority").isin("High", "Critical").cast("int")
    high_priority_rates = dict(
        collect_tuples(
            scores.where("impact = urgency").groupBy("impact").agg(avg(is_high))
        )
    )
    assert high_priority_rates["High"] > high_priority_rates["Low"] + 0.3


def test_saved_model_scores_all_requests_with_text_and_numeric_features(
    spark, awkward_dir
):
    scores = models.saved_model_request_scoring(spark, awkward_dir)
    is_scorable = "short_description IS NOT NULL AND affected_customers IS NOT NULL AND NOT isnan(financial_impact)"
    expected_sql = f"SELECT DISTINCT request_id, ({is_scorable}) IS TRUE AS scored FROM triage_requests"
    assert_matches_sql(scores.select("request_id", "scored"), awkward_dir, expected_sql)
    for _, scored, priority, confidence in collect_tuples(scores):
        assert (
            (priority is not None and 0 < confidence <= 1)
            if scored
            else (priority, confidence) == (None, None)
        )


def test_parameter_search_saves_the_best_trial(spark, data_dir, buckets, tmp_path):
    trials = collect_dicts(models.forest_param_search(spark, data_dir, str(tmp_path)))
    (best,) = (trial for trial in trials if trial["chosen"])
    assert (
        len(trials) == 4
        and best["f1_score"] == max(trial["f1_score"] for trial in trials)
        and beats_majority(best)
    )
    assert best["fit_rows"] == (buckets < 64).sum()
    assert best["fit_rows"] + best["validation_rows"] <= (buckets < 80).sum()
    saved_settings = PriorityModel.load(spark, f"{tmp_path}/{MODEL_FOLDER}").settings
    assert (saved_settings.num_trees, saved_settings.max_depth) == (
        best["num_trees"],
        best["max_depth"],
    )


def test_last_fold_matches_default_train_test_split(spark, data_dir, buckets, trained):
    folds = collect_dicts(models.priority_cross_validation(spark, data_dir))
    assert [fold["train_rows"] for fold in folds] == [
        (buckets // 20 != fold).sum() for fold in range(5)
    ]
    assert (
        all(map(beats_majority, folds))
        and folds[4]["accuracy"] == trained[0]["accuracy"]
    )


def test_feature_importance_ranks_impact_and_urgency_above_channel_and_category(
    spark, data_dir
):
    rows = collect_tuples(models.feature_importance(spark, data_dir))
    ranks = {feature: rank for feature, _, _, rank in rows}
    assert sum(row[1] for row in rows) == 1008 and sum(
        row[2] for row in rows
    ) == pytest.approx(1)
    assert max(ranks["impact"], ranks["urgency"]) < min(
        ranks["contact_type"], ranks["category"]
    )


def test_leak_check_saves_model_independent_of_resolution_time(
    spark, data_dir, trained, tickets, tmp_path
):
    report_df = models.resolution_time_leak_check(spark, data_dir, str(tmp_path))
    variants = {row["variant"]: row for row in collect_dicts(report_df)}
    assert (
        variants["as_trained"]["accuracy"]
        == trained[0]["accuracy"]
        != variants["as_served"]["accuracy"]
    )
    assert beats_majority(variants["without_time"])
    no_resolution_time_df = tickets.where(~is_training()).drop("resolution_time_hours")
    scores = PriorityModel.load(spark, f"{tmp_path}/{MODEL_FOLDER}").evaluate(
        no_resolution_time_df
    )
    assert scores.first().accuracy == variants["without_time"]["accuracy"]


def test_backtest_trains_only_on_tickets_before_cutoff(spark, data_dir):
    monthly_metrics = collect_dicts(models.priority_time_backtest(spark, data_dir))
    pre_cutoff_tickets = query_duckdb(
        data_dir, f"FROM ({CURRENT_TICKETS}) WHERE sys_created_on < '2024-10-01'"
    )
    assert sorted(row["created_month"] for row in monthly_metrics) == [
        date(2024, month, 1) for month in (10, 11, 12)
    ]
    assert all(
        row["train_rows"] == len(pre_cutoff_tickets) and beats_majority(row)
        for row in monthly_metrics
    )


def test_balanced_model_meets_critical_recall_threshold_and_is_saved(
    spark, data_dir, tmp_path
):
    report = (
        models.priority_balanced_model(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("priority")
    )
    saved_model = PriorityModel.load(spark, f"{tmp_path}/{MODEL_FOLDER}")
    assert saved_model.settings.balanced and set(saved_model.classes) == set(
        report.index
    )
    assert report["recall"]["Critical"] >= 0.6 and report["recall"].mean() >= 0.55
    assert (
        len(report) == 4 and report["predicted_rows"].sum() == report["test_rows"].sum()
    )


def test_predicts_category_from_description(spark, data_dir):
    predictions_df = models.category_from_text_model(spark, data_dir)
    test_rows = collect_tuples(
        predictions_df.where(col("role") == "test").select(
            "category", "predicted_category"
        )
    )
    majority_count = Counter(category for category, _ in test_rows).most_common(1)[0][1]
    assert sum(
        category == predicted for category, predicted in test_rows
    ) >= majority_count + 0.3 * len(test_rows)
    imputed_rows = collect_tuples(
        predictions_df.where(col("role") == "fill").select("predicted_category")
    )
    assert imputed_rows and {predicted for (predicted,) in imputed_rows} <= {
        category for category, _ in test_rows
    }
