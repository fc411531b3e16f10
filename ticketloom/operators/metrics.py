"""Grouped classification metrics.

Scores are aggregated into confusion counts first, so each metric needs only one pre-aggregated shuffle of them.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

RESAMPLES = 2000
# Maximum number of resampled confusion matrix cells that a task holds in memory.
MAX_CELLS_PER_BATCH = 2**22
INTERVAL_COLUMNS = ("accuracy_low", "accuracy_high", "f1_low", "f1_high")


def confusion_counts(
    scores: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Count ``rows`` per group, ``label`` and ``prediction``."""
    return scores.groupBy(*group_cols, "label", "prediction").agg(
        count("*").alias("rows")
    )


def class_counts(confusion: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``actual_rows``, ``predicted_rows`` and ``correct_rows`` per group and ``class``.

    Rows with a null label or prediction are counted under the null class.
    """
    is_judged = isnotnull("label") & isnotnull("prediction")
    row_count, zero = col("rows"), lit(0)

    def build_entry(
        class_col: str, actual: Column, predicted: Column, correct: Column
    ) -> Column:
        counts = (
            actual.alias("actual_rows"),
            predicted.alias("predicted_rows"),
            correct.alias("correct_rows"),
        )
        return struct(when(is_judged, col(class_col)).alias("class"), *counts)

    correct_count = when(col("label") == col("prediction"), row_count).otherwise(0)
    entries = array(
        build_entry("label", row_count, zero, correct_count),
        build_entry("prediction", zero, row_count, zero),
    )
    totals = (
        F.sum(name).alias(name)
        for name in ("actual_rows", "predicted_rows", "correct_rows")
    )
    return (
        confusion.select(*group_cols, inline(entries))
        .groupBy(*group_cols, "class")
        .agg(*totals)
    )


def class_report(confusion: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``class_counts`` with per-class precision, recall and F1. Division by zero yields 0."""
    actual = col("actual_rows")
    predicted = col("predicted_rows")
    correct = col("correct_rows")
    ratios = {
        "class_precision": try_divide(correct, predicted),
        "class_recall": try_divide(correct, actual),
        "class_f1": try_divide(2 * correct, actual + predicted),
    }
    return (
        class_counts(confusion, group_cols)
        .withColumns(ratios)
        .fillna(0.0, list(ratios))
    )


def overall_metrics(confusion: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``scored``, ``judged``, ``correct``, ``majority_share``, ``accuracy`` and ``f1_score`` per group.

    A row counts as judged if it has both a label and a prediction. F1 is weighted by class support. The three
    ratios are null for groups with no judged rows.
    """
    support = when(isnotnull("class"), col("actual_rows"))
    judged_count = F.sum(support)
    return (
        class_report(confusion, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("actual_rows").alias("scored"),
            judged_count.alias("judged"),
            F.sum("correct_rows").alias("correct"),
            (F.max(support) / judged_count).alias("majority_share"),
            (F.sum("correct_rows") / judged_count).alias("accuracy"),
            (F.sum(support * col("class_f1")) / judged_count).alias("f1_score"),
        )
        .fillna(0, ["scored", "judged", "correct"])
    )


def bootstrap_intervals(
    confusion: DataFrame, group_col: str, confidence: float = 0.95
) -> DataFrame:
    """Compute percentile bootstrap intervals of accuracy and weighted F1 for each group with judged rows.

    Resampling rows is equivalent to drawing confusion counts from a multinomial distribution, so a task needs
    only its group's counts, regardless of the number of rows. The group key seeds the random number generator.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compute_intervals(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng(list(hashlib.sha256(str(key[0]).encode()).digest()))
        cells = cells.sort_values(["label", "prediction"])
        batch_size = min(RESAMPLES, max(1, MAX_CELLS_PER_BATCH // len(cells)))
        accuracy, f1 = np.hstack(
            [
                _bootstrap_metrics(cells, batch_size, rng)
                for _ in range(0, RESAMPLES, batch_size)
            ]
        )
        bounds = [*np.quantile(accuracy, quantiles), *np.quantile(f1, quantiles)]
        return pd.DataFrame([(*key, *bounds)], columns=[group_col, *INTERVAL_COLUMNS])

    schema = confusion.select(
        group_col, *(lit(0.0).alias(name) for name in INTERVAL_COLUMNS)
    ).schema
    return (
        confusion.dropna(subset=["label", "prediction"])
        .groupBy(group_col)
        .applyInPandas(compute_intervals, schema)
    )


def _bootstrap_metrics(
    cells: pd.DataFrame, num_resamples: int, rng: np.random.Generator
) -> np.ndarray:
    """Resample one confusion matrix and return a two-row array of accuracy and weighted F1 per resample."""
    total = cells["rows"].sum()
    samples = rng.multinomial(total, cells["rows"] / total, num_resamples).T
    classes, (labels, predictions) = np.unique(
        [cells["label"], cells["prediction"]], return_inverse=True
    )
    actual, predicted, correct = np.zeros((3, len(classes), num_resamples), np.int64)
    np.add.at(actual, labels, samples)
    np.add.at(predicted, predictions, samples)
    correct[labels[labels == predictions]] = samples[labels == predictions]
    class_f1 = 2 * correct / np.maximum(actual + predicted, 1)
    return np.array([correct.sum(axis=0), (actual * class_f1).sum(axis=0)]) / total
