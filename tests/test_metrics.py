import numpy as np
import pytest

from tests.support import brute_force
from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    query_duckdb,
    collect_dicts,
    collect_tuples,
)
from ticketloom.functions.answers import overlap_score
from ticketloom.operators.metrics import confusion_counts, overall_metrics
from ticketloom.plans.evaluation import (
    metric_bootstrap_intervals,
    run_evaluation_report,
)
from ticketloom.plans.evaluation_sql import EVALUABLE_SCORES, RUN_METRICS, RUN_REPORT
from ticketloom.sources.tables import create_local_df

OVERLAP_CASES = [
    ("card declined abroad today", "Your card was blocked", 0.75),
    ("card declined", "CARD", 1.0),
    ("cash.", "cash", 0.5),
    ("a a a b c d", "a", 0.75),
    ("", "anything", 0.5),
    (None, "", 0.5),
    ("x", "I do not know", 1.0),
    ("x", "i do not know", 0.5),
    ("x", "[Simulated Response] y", 1.0),
    ("x", None, None),
]


def test_overlap_score_matches_known_values(spark):
    pairs_df = create_local_df(
        spark,
        [case[:2] for case in OVERLAP_CASES],
        {"issue": "string", "answer": "string"},
    )
    assert_rows_equal(
        pairs_df.select("*", overlap_score("issue", "answer")), OVERLAP_CASES
    )


def test_overall_metrics_match_known_values(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (2, 1), (None, 1), (1, None)]
    scores_df = create_local_df(spark, pairs, {"label": "int", "prediction": "int"})
    assert_rows_equal(
        overall_metrics(confusion_counts(scores_df)), [(7, 5, 3, 0.6, 0.6, 0.58)]
    )


def test_bootstrap_intervals_match_row_level_resampling(spark, awkward_dir):
    intervals_df = metric_bootstrap_intervals(spark, awkward_dir)
    expected_sql = f"SELECT run_id, judged, accuracy, f1_score FROM ({RUN_METRICS}) WHERE judged > 0"
    assert_matches_sql(
        intervals_df.select("run_id", "judged", "accuracy", "f1_score"),
        awkward_dir,
        expected_sql,
    )
    assert_rows_equal(
        metric_bootstrap_intervals(spark, awkward_dir), collect_tuples(intervals_df)
    )

    scores_pdf = query_duckdb(awkward_dir, EVALUABLE_SCORES).to_pandas()
    rng = np.random.default_rng(0)
    for run in collect_dicts(intervals_df):
        pairs = scores_pdf.loc[
            scores_pdf["run_id"] == run["run_id"], ["label", "prediction"]
        ].to_numpy()
        resamples = [rng.choice(pairs, len(pairs)).T for _ in range(1500)]
        for name, metric in (
            ("accuracy", lambda a, b: np.mean(a == b)),
            ("f1", brute_force.weighted_f1),
        ):
            low, high = np.quantile(
                [metric(*resample) for resample in resamples], [0.025, 0.975]
            )
            tolerance = 0.15 * (high - low) + 1.001 / len(pairs)
            assert [run[f"{name}_low"], run[f"{name}_high"]] == pytest.approx(
                [low, high], abs=tolerance
            )


def test_rerunning_evaluation_report_replaces_existing_rows(
    spark, awkward_dir, tmp_path
):
    run_evaluation_report(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        run_evaluation_report(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
        RUN_REPORT,
    )
