"""Discretize features into bins and store the training rows as sparse blocks of non-zero bin indices."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from ticketloom.functions.terms import term_counts
from ticketloom.functions.text import lower_unless_ascii
from ticketloom.sources.workspace import new_intermediate_path, materialize

# Sample size for the quantiles used as bin boundaries. The trees are still trained on all rows.
SAMPLE_ROWS = 10_000
BLOCK_ROWS = 2**16
# Caps the read batch size: Spark reads thousands of records at once regardless of their width, but never across files.
BLOCKS_PER_FILE = 4


class Block(NamedTuple):
    """Binned rows in compressed sparse column (CSC) layout, each with a random ``key``.

    The entries of feature ``f`` are at ``starts[f] : starts[f + 1]``.
    """

    keys: np.ndarray
    labels: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    bins: np.ndarray


@dataclass(frozen=True)
class Bins:
    """Bin boundaries for each feature: the hashed term counts of ``text``, followed by ``columns``.

    A value's bin index is the number of its feature's ``bounds`` below it. Each category has its own bin.
    """

    columns: list[str]
    bounds: list[np.ndarray]
    categorical: frozenset[int]

    @classmethod
    def fit(
        cls,
        table: pa.Table,
        slots: int,
        arities: Mapping[str, int],
        numeric_cols: Sequence[str],
        max_bins: int,
    ) -> "Bins":
        """Fit up to ``max_bins`` quantile bins per term slot and numeric column from at most ``SAMPLE_ROWS`` rows."""
        columns = [*arities, *numeric_cols]
        features = iter_feature_entries(table, slots, columns)
        bounds = [
            _compute_bin_boundaries(
                np.pad(values, (0, len(table) - len(values))), max_bins
            )
            for _, values in features
        ]
        bounds[slots : slots + len(arities)] = (
            np.arange(arity - 1) + 0.5 for arity in arities.values()
        )
        return cls(columns, bounds, frozenset(range(slots, slots + len(arities))))

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins for each feature."""
        return np.array([len(bounds) + 1 for bounds in self.bounds])

    def encode(
        self, table: pa.Table, term_entries: list[tuple], row_mask: np.ndarray
    ) -> dict[str, bytes]:
        """Serialize the rows selected by ``row_mask`` as a ``Block``. ``term_entries`` has (rows, counts) per slot."""
        feature_rows, values = zip(
            *term_entries, *_get_column_entries(table, self.columns)
        )
        rows = np.concatenate(feature_rows)
        bins = np.concatenate(list(map(np.searchsorted, self.bounds, values)))
        entries = np.flatnonzero((bins > 0) & row_mask.take(rows))
        starts = np.searchsorted(entries, np.cumsum([0, *map(len, feature_rows)]))
        keys, labels = (table[name].to_numpy()[row_mask] for name in ("key", "label"))
        block = Block(
            keys,
            labels,
            starts,
            (row_mask.cumsum() - 1).take(rows.take(entries)),
            bins.take(entries),
        )
        return {
            name: field.astype(dtype).tobytes()
            for name, field, dtype in zip(Block._fields, block, self._types())
        }

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        """Deserialize the blocks in one partition of a stored table."""
        dtypes = self._types()
        for batch in batches:
            for record in zip(*batch.columns):
                yield Block(
                    *(
                        np.frombuffer(field.as_py(), dtype)
                        for field, dtype in zip(record, dtypes)
                    )
                )

    def _types(self) -> tuple:
        return (
            np.uint64,
            np.int32,
            np.int64,
            np.uint16,
            np.min_scalar_type(self.sizes.max()),
        )


@dataclass(frozen=True)
class TrainingSubset:
    """The examples whose ``flag`` column is true. ``indices`` maps shared indices to the subset's own, per column."""

    flag: str
    indices: dict[str, np.ndarray]

    def renumbered(self, table: pa.Table) -> pa.Table:
        """Remap the index columns of ``table`` to this subset's indices."""
        remapped = {
            name: mapping[table[name].to_numpy().astype(np.intp)]
            for name, mapping in self.indices.items()
        }
        return pa.table(
            {name: remapped.get(name, table[name]) for name in table.column_names}
        )

    def sample(self, examples_df: DataFrame, candidates_df: DataFrame) -> pa.Table:
        """Return the subset's ``SAMPLE_ROWS`` rows with the lowest keys.

        Falls back to sorting all examples only if ``candidates_df`` (from ``low_keys``) has too few matching rows.
        """
        for df in (candidates_df, examples_df):
            table = df.filter(self.flag).orderBy("key").limit(SAMPLE_ROWS).toArrow()
            if len(table) == SAMPLE_ROWS or df is examples_df:
                return self.renumbered(table)


def forest_input_columns(text: str, columns: Sequence[str]) -> list[Column]:
    """Return the input columns for ``iter_feature_entries``: ``text``, then ``columns`` cast to double."""
    return [
        lower_unless_ascii(text).alias("text"),
        *(col(name).cast("double") for name in columns),
    ]


def low_keys(examples_df: DataFrame, rows: int) -> DataFrame:
    """Filter examples to the lowest keys, keeping about ``2 * SAMPLE_ROWS`` from any subset of ``rows`` examples.

    Examples have a random 64-bit ``key``, a ``label``, the ``forest_input_columns`` and their subset flags.
    """
    if rows <= 2 * SAMPLE_ROWS:
        return examples_df
    return materialize(
        examples_df.filter(col("key") < 2**64 * 2 * SAMPLE_ROWS // rows - 2**63),
        "low-keys",
    )


def store_blocks(
    examples_df: DataFrame, subsets: Sequence[tuple[TrainingSubset, Bins]]
) -> list[DataFrame]:
    """Materialize an intermediate table per subset, with one record per ``Block``, in one pass over the examples."""
    spark = examples_df.sparkSession
    flags = [subset.flag for subset, _ in subsets]
    fields = ", ".join(f"`{name}`: binary" for name in Block._fields)
    path = new_intermediate_path(spark, "binned-rows")
    schema = ", ".join(f"{flag} struct<{fields}>" for flag in flags)
    # Spark checks the size of every Arrow column after each row, so pack the scalar columns into a single array.
    value_cols = ["label", *flags, *subsets[0][1].columns]
    packed_df = examples_df.select(
        "key",
        "text",
        array(*(col(name).cast("double") for name in value_cols)).alias("values"),
    )
    blocks_df = packed_df.mapInArrow(
        partial(_encode_blocks, subsets, value_cols), schema
    )
    blocks_df.write.option("maxRecordsPerFile", BLOCKS_PER_FILE).parquet(path)
    stored_df = spark.read.schema(schema).parquet(path)
    return [stored_df.select(f"{flag}.*") for flag in flags]


def iter_feature_entries(
    table: pa.Table, slots: int, columns: Sequence[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and values of each feature. Omitted rows are 0, and term counts are never negative."""
    rows, features, values = term_counts(
        table["text"].cast(pa.large_string()).combine_chunks(), slots
    )
    for start, stop in pairwise(
        np.searchsorted(features, np.arange(slots + 1)).tolist()
    ):
        yield rows[start:stop], values[start:stop]
    yield from _get_column_entries(table, columns)


def _get_column_entries(
    table: pa.Table, columns: Sequence[str]
) -> list[tuple[np.ndarray, np.ndarray]]:
    rows = np.arange(len(table))
    return [(rows, table[name].to_numpy()) for name in columns]


def _encode_blocks(
    subsets: Sequence[tuple[TrainingSubset, Bins]],
    values: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slots = len(subsets[0][1].bounds) - len(subsets[0][1].columns)
    block_type = pa.struct([(name, pa.binary()) for name in Block._fields])
    for packed in _rebatched(batches):
        columns = (
            packed["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(values))
            .T
        )
        table = pa.table(
            {"key": packed["key"], "text": packed["text"], **dict(zip(values, columns))}
        )
        term_entries = list(iter_feature_entries(table, slots, ()))
        record = {}
        for subset, bins in subsets:
            record[subset.flag] = bins.encode(
                subset.renumbered(table),
                term_entries,
                table[subset.flag].to_numpy() > 0,
            )
        yield pa.RecordBatch.from_pylist(
            [record], pa.schema(dict.fromkeys(record, block_type))
        )


def _compute_bin_boundaries(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return quantile bin boundaries at the midpoints between adjacent distinct values.

    Each value's count is capped at one bin's share, so a very frequent value leaves more bins for the other values.
    """
    values, counts = np.unique(sample, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= max_bins:
        return midpoints
    cumulative_counts = np.minimum(counts, len(sample) / max_bins).cumsum()
    split_indices = np.searchsorted(
        cumulative_counts, cumulative_counts[-1] * np.arange(1, max_bins) / max_bins
    )
    return midpoints[np.unique(np.minimum(split_indices, len(midpoints) - 1))]


def _rebatched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= BLOCK_ROWS:
            table = pa.Table.from_batches(buffer)
            buffer = table[BLOCK_ROWS:].to_batches()
            yield table[:BLOCK_ROWS]
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
