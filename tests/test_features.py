from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col

from tests.support import brute_force
from tests.support.awkward_rows import TEXTS
from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    query_duckdb,
    read_rows,
    collect_tuples,
    write_table,
)
from ticketloom.functions.text import tokens
from ticketloom.operators import joins
from ticketloom.operators.features import CATEGORY_FEATURES, NUMERIC_FEATURES
from ticketloom.operators.profiling import distinct_counts
from ticketloom.plans import features
from ticketloom.plans.features_sql import FEATURE_DRIFT, REQUEST_CATEGORY_INDICES
from ticketloom.plans.tickets_sql import (
    CLEAN_TICKETS,
    SPLIT_EXPRESSION,
    TRAINING_TICKETS,
)
from ticketloom.sources.tables import create_local_df


@pytest.fixture(scope="module")
def tickets(awkward_dir) -> list[dict]:
    rows = query_duckdb(
        awkward_dir, f"SELECT *, {SPLIT_EXPRESSION} AS side FROM ({CLEAN_TICKETS})"
    ).to_pylist()
    return [
        row | {"tokens": brute_force.tokens(row["short_description"])} for row in rows
    ]


def test_tokens_match_mllib_tokenizer(spark):
    texts_df = create_local_df(spark, zip(TEXTS), {"text": "string"}).dropna()
    tokenized_df = (
        Tokenizer(inputCol="text", outputCol="expected")
        .transform(texts_df)
        .withColumn("got", tokens(col("text")))
    )
    assert all(
        expected == actual == brute_force.tokens(text)
        for text, expected, actual in collect_tuples(tokenized_df)
    )


def test_term_counts_use_standard_murmur_hash_buckets(spark, awkward_dir, tickets):
    assert [
        brute_force.term_bucket(token) for token in ("atm", "card", "vault", "")
    ] == [329, 144, 169, 372]
    counts = Counter(
        (row["row_id"], brute_force.term_bucket(token))
        for row in tickets
        for token in row["tokens"]
    )
    assert_rows_equal(
        features.hashed_term_counts(spark, awkward_dir),
        [(*key, count) for key, count in counts.items()],
    )


def test_feature_vectors_concatenate_term_categorical_and_numeric_features(
    spark, awkward_dir, tickets
):
    vocabularies = {
        name: brute_force.distinct_by_frequency(
            [row[name] for row in tickets if row["side"] == "train"]
        )
        for name in ("priority", *CATEGORY_FEATURES)
    }

    def build_expected_row(row: dict) -> tuple:
        indices = [
            [*vocabularies[name], row[name]].index(row[name])
            for name in CATEGORY_FEATURES
        ]
        term_counts = Counter(map(brute_force.term_bucket, row["tokens"]))
        vector = np.array(
            [
                *(term_counts[i] for i in range(1000)),
                *indices,
                *(row[name] for name in NUMERIC_FEATURES),
            ]
        )
        label = (
            vocabularies["priority"].index(row["priority"])
            if row["priority"] in vocabularies["priority"]
            else None
        )
        return (
            row["row_id"],
            row["side"],
            label,
            np.flatnonzero(vector).tolist(),
            vector[vector != 0].tolist(),
        )

    assert_rows_equal(
        features.ticket_feature_vectors(spark, awkward_dir),
        map(build_expected_row, tickets),
    )


def test_category_indices_match_when_vocabulary_is_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_PART", 20)
    assert_matches_sql(
        features.category_index(spark, awkward_dir),
        awkward_dir,
        REQUEST_CATEGORY_INDICES,
    )


def test_collision_report_includes_every_bucket(spark, awkward_dir, tickets):
    tokens_by_bucket = defaultdict(list)
    for token in (token for row in tickets for token in row["tokens"]):
        tokens_by_bucket[brute_force.term_bucket(token)].append(token)

    def build_expected_row(bucket: int) -> tuple:
        terms = tokens_by_bucket[bucket]
        top_term = brute_force.distinct_by_frequency(terms)[0] if terms else None
        return (
            bucket,
            len(set(terms)),
            len(terms),
            top_term,
            terms.count(top_term) / len(terms) if terms else None,
        )

    assert_rows_equal(
        features.term_bucket_collisions(spark, awkward_dir),
        map(build_expected_row, range(1000)),
    )


def test_drift_is_null_without_requests(spark, awkward_dir, tmp_path):
    write_table(tmp_path, "raw_tickets", read_rows(awkward_dir, "raw_tickets"))
    write_table(tmp_path, "triage_requests", [])
    assert_matches_sql(
        features.train_serve_drift(spark, str(tmp_path)), tmp_path, FEATURE_DRIFT
    )


def test_approximate_quantiles_are_within_rank_error_bound(spark, data_dir):
    training = query_duckdb(data_dir, TRAINING_TICKETS)
    quantiles = collect_tuples(features.numeric_feature_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in quantiles) == [
        (name, i, len(training))
        for name in sorted(NUMERIC_FEATURES)
        for i in range(1, 32)
    ]
    for name, i, row_count, quantile in quantiles:
        values = training[name].to_numpy()
        rank = row_count * i / 32
        tolerance = 0.001 * row_count + 1
        assert (
            quantile in values
            and (values < quantile).sum() <= rank + tolerance
            and (values <= quantile).sum() >= rank - tolerance
        )


def test_distinct_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    values_by_key = defaultdict(list)
    for row in read_rows(awkward_dir, "raw_tickets"):
        for period in (f"{row['exported_at']:%Y-%m}", "all"):
            values_by_key[period, "token"] += brute_force.tokens(
                row["short_description"]
            )
            for name in ("number", "short_description", *CATEGORY_FEATURES):
                values_by_key[period, name].append(
                    "Unknown" if row[name] is None else row[name]
                )
    expected = [
        (*key, len(values), len(set(values))) for key, values in values_by_key.items()
    ]
    assert_rows_equal(features.feature_cardinality_approx(spark, awkward_dir), expected)


def test_month_without_tokens_reports_zero_counts(spark, awkward_dir, tmp_path):
    write_table(
        tmp_path,
        "raw_tickets",
        [read_rows(awkward_dir, "raw_tickets")[0] | {"short_description": " "}],
    )
    counts_df = features.feature_cardinality_approx(spark, str(tmp_path)).filter(
        "feature = 'token'"
    )
    assert_rows_equal(counts_df.drop("export_period"), [("token", 0, 0)] * 2)


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    def estimate_cardinality(num_rows: int, num_partitions: int) -> int:
        df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
            "'p' period", "'f' feature", "id % 200000 value"
        )
        return distinct_counts(df, "all").first().distinct_estimate

    assert (
        estimate_cardinality(200_000, 1)
        == estimate_cardinality(700_000, 7)
        == pytest.approx(200_000, rel=0.05)
    )


def test_frequent_issues_are_found_across_many_small_batches(spark, data_dir):
    counts = Counter(
        filter(
            None,
            (row["short_description"] for row in read_rows(data_dir, "raw_tickets")),
        )
    )
    total = counts.total()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3000)
    try:
        frequent_issues = collect_tuples(
            features.frequent_issues_approx(spark, data_dir)
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {text for text, count in counts.items() if count > 0.001 * total} <= {
        row[0] for row in frequent_issues
    }
    for text, estimate, row_count in frequent_issues:
        assert row_count == total and counts[text] >= 0.0005 * total >= abs(
            estimate - counts[text]
        )
