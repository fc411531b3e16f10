"""Preprocess tickets once so that multiple random forests can be fitted on the full dataset or on subsets of it."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    isnan,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from ticketloom.concurrency import run_concurrently
from ticketloom.operators.features import (
    CATEGORY_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    TERM_BUCKETS,
    TEXT_FEATURE,
    Vocabulary,
    index_column,
)
from ticketloom.operators.forest.binning import (
    Bins,
    TrainingSubset,
    forest_input_columns,
    low_keys,
    store_blocks,
)
from ticketloom.sources.workspace import discarding_intermediates

NUMERIC_BINS = 32


@dataclass(frozen=True)
class TrainingSet:
    """Cleaned tickets, a vocabulary fitted only on those tickets, and per-class row counts in label index order.

    A set that is too large to densify also has ``bins``, with its binned rows stored as ``blocks``.
    """

    tickets: DataFrame
    vocabulary: Vocabulary
    class_rows: dict[str, int]
    row_key: str
    numbers: Sequence[str]
    max_rows: int | None
    bins: Bins | None = None
    blocks: DataFrame | None = None

    @property
    def rows(self) -> int:
        """The number of tickets that have a priority label."""
        return sum(self.class_rows.values())

    @property
    def used_rows(self) -> int:
        """The approximate number of tickets used for training."""
        return min(self.rows, self.max_rows or self.rows)

    def is_used(self) -> Column:
        """Return whether a ticket is included in the training sample."""
        is_eligible = isnotnull(LABEL) & is_scorable(self.numbers)
        if self.used_rows == self.rows:
            return is_eligible
        return is_eligible & (pmod(xxhash64(self.row_key), self.rows) < self.used_rows)


@contextmanager
def prepared_sets(
    tickets: DataFrame,
    parts: Sequence[Column],
    dense_rows: int,
    row_key: str = "row_id",
    numbers: Sequence[str] = NUMERIC_FEATURES,
    max_rows: int | None = None,
) -> Iterator[list[TrainingSet]]:
    """Yield a list with one training set per filter condition in ``parts``. The conditions may overlap.

    All sets that use more than ``dense_rows`` rows are binned in a single pass. Their blocks, and any intermediate
    tables created inside the ``with`` block, are deleted on exit.
    """
    spark = tickets.sparkSession
    shared_vocab, vocabularies = Vocabulary.fit_parts(
        tickets, [LABEL, *CATEGORY_FEATURES], parts
    )
    datasets = [
        TrainingSet(
            tickets.where(condition),
            vocabulary,
            _get_class_counts(vocabulary),
            row_key,
            numbers,
            max_rows,
        )
        for condition, vocabulary in zip(parts, vocabularies)
    ]
    with discarding_intermediates(spark):
        if large_indices := [
            i for i, dataset in enumerate(datasets) if dataset.used_rows > dense_rows
        ]:
            binned_datasets = _bin_training_sets(
                tickets,
                shared_vocab,
                [parts[i] for i in large_indices],
                [datasets[i] for i in large_indices],
            )
            for i, dataset in zip(large_indices, binned_datasets):
                datasets[i] = dataset
        yield datasets


def class_index(classes: list[str]) -> Column:
    """Return the zero-based index of a ticket's priority in ``classes``, or null if it is not found."""
    position = array_position(lit(classes).cast("array<string>"), col(LABEL))
    return when(position > 0, position - 1).cast("int")


def is_scorable(numbers: Sequence[str]) -> Column:
    """Return whether a ticket has non-null text and no null or NaN values in the ``numbers`` columns."""
    condition = isnotnull(TEXT_FEATURE)
    for name in numbers:
        condition &= isnotnull(name) & ~isnan(name)
    return condition


def _get_class_counts(vocabulary: Vocabulary) -> dict[str, int]:
    # Safe to collect: every tree node holds a count per class, so the class list never dominates the model's size.
    labels = sorted(vocabulary.values(LABEL).collect(), key=lambda row: row.position)
    return {row.value: row.rows for row in labels}


def _bin_training_sets(
    tickets: DataFrame,
    shared_vocab: Vocabulary,
    parts: list[Column],
    datasets: list[TrainingSet],
) -> list[TrainingSet]:
    """Return the training sets with bins and blocks populated, using the feature layout of ``with_features``.

    The ``shared_vocab`` indices only encode values for transfer to the tasks, where each set remaps them to its own.
    """
    numbers = datasets[0].numbers
    input_cols = [TEXT_FEATURE, *CATEGORY_FEATURES, *datasets[0].numbers]
    flags = {
        f"in_{i}": coalesce(parts[i] & dataset.is_used(), lit(False))
        for i, dataset in enumerate(datasets)
    }
    key = xxhash64(datasets[0].row_key, LABEL, *input_cols)
    label = class_index(list(_get_class_counts(shared_vocab)))
    labeled_df = tickets.withColumns({"key": key, "label": label, **flags}).select(
        "key", "label", *flags, *input_cols
    )
    indexed_df = shared_vocab.apply(
        labeled_df.where(" OR ".join(flags)), CATEGORY_FEATURES
    )
    feature_cols = forest_input_columns(
        TEXT_FEATURE, [*map(index_column, CATEGORY_FEATURES), *numbers]
    )
    examples_df = indexed_df.select("key", "label", *flags, *feature_cols)
    low_key_sample = low_keys(
        examples_df, min(dataset.used_rows for dataset in datasets)
    )

    def fit_bins(flag_col: str, dataset: TrainingSet) -> tuple[TrainingSubset, Bins]:
        subset = TrainingSubset(
            flag_col, _build_index_mappings(shared_vocab, dataset.vocabulary)
        )
        arities = {
            index_column(name): dataset.vocabulary.sizes[name] + 1
            for name in CATEGORY_FEATURES
        }
        max_bins = max(NUMERIC_BINS, *arities.values())
        return subset, Bins.fit(
            subset.sample(examples_df, low_key_sample),
            TERM_BUCKETS,
            arities,
            numbers,
            max_bins,
        )

    subset_bins = run_concurrently(
        tickets.sparkSession,
        *(partial(fit_bins, *args) for args in zip(flags, datasets)),
    )
    stored_blocks = store_blocks(examples_df, subset_bins)
    return [
        replace(dataset, bins=bins, blocks=blocks)
        for dataset, (_, bins), blocks in zip(datasets, subset_bins, stored_blocks)
    ]


def _build_index_mappings(
    shared_vocab: Vocabulary, subset_vocab: Vocabulary
) -> dict[str, np.ndarray]:
    """Map ``shared_vocab`` indices to ``subset_vocab`` indices for the label and each categorical index column.

    Returns an empty dict if both vocabularies are the same object.
    """
    if subset_vocab is shared_vocab:
        return {}
    mappings = {
        name: np.full(size + 1, subset_vocab.sizes[name])
        for name, size in shared_vocab.sizes.items()
    }
    joined_df = shared_vocab.table.join(
        subset_vocab.table.withColumnRenamed("position", "own"),
        ["column_name", "value"],
    )
    for name, matches in (
        joined_df.select("column_name", "position", "own")
        .toArrow()
        .to_pandas()
        .groupby("column_name")
    ):
        mappings[name][matches["position"]] = matches["own"]
    return {"label": mappings[LABEL]} | {
        index_column(name): mappings[name].astype(float) for name in CATEGORY_FEATURES
    }
