"""Exact nearest-neighbour search within a single tile, as run by each task.

Fast single-precision products select every candidate that could be a hit, allowing for worst-case error. Only those
candidates are then rescored in double precision. Sparse vectors may have any dimension: the slots most frequent among
a tile's items are stored in a matrix, and the rest in posting lists of item and weight. Vectors from the word encoders
need few products, because ``bound_tree`` prunes most items first.
"""

import math
from abc import ABC, abstractmethod
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.functions.matrices import (
    blocks,
    find_sorted,
    is_dense,
    squared_row_norms,
    sparse_entries,
    to_matrix,
    squared_vector_norms,
)
from ticketloom.operators.search.bound_tree import BoundTree, supports_bound_pruning

DISTANCE_DECIMALS = 9
# Distances that differ by less than this may tie after rounding to DISTANCE_DECIMALS.
TIE_MARGIN = 2 * 10.0**-DISTANCE_DECIMALS
# Block sizes for one matrix product, which should fit in a core's cache. A small batch of sparse queries uses few
# distinct slots, and only those slots are multiplied.
DENSE_QUERIES = 128
SPARSE_QUERIES = 16
PRODUCT_ITEMS = 1024
# Items are assigned round-robin to this many groups. A group is scanned only if its best item meets the threshold.
GROUPS = 256
DISTANCE_BATCH_SIZE = 4096
MATRIX_SLOTS = 1024
ORDERED_SLOTS = 24
# Squared norms at or above this value could overflow single precision.
OVERFLOW_THRESHOLD = 1e30


def search_tile(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return ``query``, ``item`` and ``distance`` for each query's ``k`` nearest items.

    If the queries have a ``time`` column, each matches only items with ``since <= time < until``. A non-null
    ``within`` sets the maximum distance of a query's hits.
    """
    if not len(queries) or not len(items):
        return pa.table({})
    hits = _search(queries, items, k)
    # Workers are reused across tasks and would otherwise retain the memory allocated for their largest tile.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return hits


def _search(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    items = _prune_duplicate_items(items, k)
    queries = queries.take(_order_by_common_slots(_get_vector_array(queries)))
    pa.default_memory_pool().release_unused()
    can_prune = supports_bound_pruning(
        _get_vector_array(queries)
    ) and supports_bound_pruning(_get_vector_array(items))
    tile = (_BoundedTile if can_prune else _MatrixTile)(
        queries, items, min(k, len(items))
    )
    rows, item_rows, distances = map(
        np.concatenate, zip(*map(tile.nearest, blocks(len(queries))))
    )
    return pa.table(
        {
            "query": queries["query"].take(rows),
            "item": items["item"].take(item_rows),
            "distance": distances,
        }
    )


def _get_vector_array(table: pa.Table) -> pa.StructArray:
    """Return the ``vector`` column as a single array, copying only if it has multiple chunks."""
    column = table["vector"]
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def _prune_duplicate_items(items: pa.Table, k: int) -> pa.Table:
    """Sort items in tie-break order and keep the first ``k`` per vector and lifetime, as only those can be hits."""
    order = pc.sort_indices(
        items, [(f".item.{field.name}", "ascending") for field in items["item"].type]
    ).to_numpy()
    keep_mask = np.ones(len(items), bool)
    candidate_idx = np.flatnonzero(_count_checksum_matches(items["vector"])[order] > k)
    candidates = items.take(order[candidate_idx])
    slots, weights = (
        pc.struct_field(candidates["vector"], name) for name in ("slots", "weights")
    )
    list_columns = [weights] if slots.null_count else [slots, weights]
    key_columns = [
        map(np.ndarray.tobytes, column.to_numpy()) for column in list_columns
    ]
    key_columns += [
        candidates[name].to_pylist()
        for name in ("since", "until")
        if name in items.column_names
    ]
    key_counts = Counter()
    for position, key in zip(candidate_idx.tolist(), zip(*key_columns)):
        key_counts[key] += 1
        keep_mask[position] = key_counts[key] <= k
    return items.take(order[keep_mask])


def _count_checksum_matches(vectors: pa.ChunkedArray) -> np.ndarray:
    """Count the vectors that share each vector's checksum, which include all of its duplicates."""
    checksums = []
    for batch in (
        chunk[block] for chunk in vectors.chunks for block in blocks(len(chunk))
    ):
        weights = batch.field("weights")
        factors = (
            1
            if is_dense(batch)
            else np.sqrt(batch.field("slots").flatten().to_numpy() + 2.0)
        )
        rows = np.repeat(np.arange(len(batch)), weights.value_lengths().to_numpy())
        checksums.append(
            np.bincount(rows, factors * weights.flatten().to_numpy(), len(batch))
        )
    _, inverse, counts = np.unique(
        np.concatenate(checksums), return_inverse=True, return_counts=True
    )
    return counts[inverse]


def _order_by_common_slots(vectors: pa.StructArray) -> np.ndarray:
    """Return sort indices that group sparse vectors by their most frequent slots, with long vectors last."""
    if is_dense(vectors):
        return np.arange(len(vectors))
    rows, slots, _ = sparse_entries(vectors)
    _, inverse, counts = np.unique(slots, return_inverse=True, return_counts=True)
    frequency_ranks = np.minimum(
        np.argsort(np.argsort(-counts, kind="stable")), np.iinfo(np.uint16).max
    )
    sorted_ranks = np.sort((rows << 16) + frequency_ranks[inverse]).astype(np.uint16)
    lengths = np.bincount(rows, minlength=len(vectors))
    positions = np.arange(len(rows)) - (lengths.cumsum() - lengths)[rows]
    in_prefix = positions < ORDERED_SLOTS
    keys = np.zeros((ORDERED_SLOTS, len(vectors)), np.uint16)
    keys[positions[in_prefix], rows[in_prefix]] = sorted_ranks[in_prefix]
    return np.lexsort([*keys[::-1], (lengths // (2 * ORDERED_SLOTS)).astype(np.uint16)])


class _SparseLayout:
    """Hybrid layout for a tile's items: matrix columns for the most frequent slots and posting lists for the rest."""

    def __init__(self, items: pa.StructArray):
        rows, slots, weights = sparse_entries(items)
        unique_slots, counts = np.unique(slots, return_counts=True)
        self.columns = np.sort(unique_slots[np.argsort(-counts)[:MATRIX_SLOTS]])
        rare_idx = np.flatnonzero(~np.isin(slots, self.columns))
        rare_idx = rare_idx[np.argsort(slots[rare_idx])]
        self.slots = slots[rare_idx]
        self.rows = rows[rare_idx]
        self.weights = weights[rare_idx]

    def matrix(
        self, vectors: pa.StructArray, dtype: type = np.float64, order: str = "C"
    ) -> np.ndarray:
        """Build a dense matrix of the vectors' weights for the slots in ``columns``."""
        rows, slots, weights = sparse_entries(vectors)
        found, columns = find_sorted(self.columns, slots)
        matrix = np.zeros((len(vectors), len(self.columns)), dtype, order)
        matrix[rows[found], columns] = weights[found]
        return matrix

    def subtract_listed(self, scores: np.ndarray, queries: pa.StructArray) -> None:
        """Subtract twice the queries' posting-list products from ``scores`` in place."""
        rows, slots, weights = sparse_entries(queries)
        starts = np.searchsorted(self.slots, slots)
        lengths = np.searchsorted(self.slots, slots, "right") - starts
        entry_idx = np.repeat(np.arange(len(slots)), lengths)
        posting_idx = (starts - lengths.cumsum() + lengths)[entry_idx] + np.arange(
            len(entry_idx)
        )
        np.subtract.at(
            scores,
            (rows[entry_idx], self.rows[posting_idx]),
            2 * weights[entry_idx] * self.weights[posting_idx],
        )


class _Tile(ABC):
    """Base class for searching a tile. Subclasses select candidate pairs, which this class rescores and ranks."""

    def __init__(self, asked: pa.Table, item_table: pa.Table, k: int):
        self.queries = _get_vector_array(asked)
        self.items = _get_vector_array(item_table)
        self.k = k
        self.times = None
        if "time" in asked.column_names:
            self.times, self.since, self.until = map(
                np.asarray, (asked["time"], item_table["since"], item_table["until"])
            )
        has_radii = "within" in asked.column_names
        self.radii = (
            np.asarray(asked["within"].fill_null(np.inf))
            if has_radii
            else np.full(len(asked), np.inf)
        )
        self.query_norms, self.item_norms = squared_vector_norms(
            self.queries
        ), squared_vector_norms(self.items)

    def nearest(self, block: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row, item row and distance of each hit for a query block, breaking ties by item order."""
        rows, item_rows = self._candidates(block)
        batches = blocks(len(rows), DISTANCE_BATCH_SIZE)
        unrounded = np.concatenate(
            [
                [],
                *(
                    self._measure(block, rows[batch], item_rows[batch])
                    for batch in batches
                ),
            ]
        )
        # Round half up to match Spark SQL. NumPy would round half to even.
        distances = (
            np.floor(unrounded * 10**DISTANCE_DECIMALS + 0.5) / 10**DISTANCE_DECIMALS
        )
        top_k = np.lexsort((item_rows, distances, rows))[
            np.arange(len(rows)) - np.searchsorted(rows, rows) < self.k
        ]
        top_k = top_k[distances[top_k] <= self.radii[block][rows[top_k]]]
        return block.start + rows[top_k], item_rows[top_k], distances[top_k]

    @abstractmethod
    def _candidates(self, block: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the query rows and item rows of candidate pairs, sorted by query row."""

    def _measure(
        self, block: slice, rows: np.ndarray, item_rows: np.ndarray
    ) -> np.ndarray:
        if is_dense(self.items):
            return squared_row_norms(
                to_matrix(self.queries[block].take(rows))
                - to_matrix(self.items.take(item_rows))
            )
        unique_item_rows, inverse = np.unique(item_rows, return_inverse=True)
        item_idx, item_slots, item_weights = sparse_entries(
            self.items.take(unique_item_rows)
        )
        pair_idx, query_slots, query_weights = sparse_entries(
            self.queries[block].take(rows)
        )
        query_pos, item_pos = find_sorted(
            (item_idx << 32) + item_slots, (inverse[pair_idx] << 32) + query_slots
        )
        products = np.bincount(
            pair_idx[query_pos],
            item_weights[item_pos] * query_weights[query_pos],
            len(rows),
        )
        return self.query_norms[block][rows] + self.item_norms[item_rows] - 2 * products


class _BoundedTile(_Tile):
    """A tile of sparse unit or zero vectors that uses a ``BoundTree`` to prune most pairs without scoring them."""

    def __init__(self, asked: pa.Table, item_table: pa.Table, k: int):
        super().__init__(asked, item_table, k)
        self.tree = BoundTree(
            self.queries,
            self.items,
            k,
            () if self.times is None else (self.since, self.until),
        )
        self.zero_items, self.unit_items = np.flatnonzero(
            self.item_norms == 0
        ), np.flatnonzero(self.item_norms)

    def _candidates(self, block: slice) -> tuple[np.ndarray, np.ndarray]:
        """Combine the tree's candidates with zero vectors and items that share no slot with the query.

        The items in each of those two sets all tie, so only the first ``k`` of each can be hits.
        """
        min_products = (self.query_norms[block] + 1 - self.radii[block]) / 2
        times = None if self.times is None else self.times[block]
        *overlap_pairs, unmatched = self.tree.shortlist(
            self.queries[block], min_products, TIE_MARGIN, times
        )
        zero_pairs = self._first(self.zero_items, np.arange(len(min_products)), times)
        rows, item_rows = np.hstack(
            [overlap_pairs, zero_pairs, self._first(self.unit_items, unmatched, times)]
        )
        pair_keys = np.sort(rows * len(self.items) + item_rows)
        return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(self.items))

    def _first(
        self, items: np.ndarray, rows: np.ndarray, times: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query row with the first ``k`` of ``items`` that are valid at its query time."""
        if times is None or not len(items) or not len(rows):
            return np.repeat(rows, len(items[: self.k])), np.tile(
                items[: self.k], len(rows)
            )
        since = self.since[items]
        until = self.until[items]
        valid_items = [
            items[np.flatnonzero((since <= time) & (time < until))[: self.k]]
            for time in times[rows]
        ]
        return np.repeat(rows, list(map(len, valid_items))), np.concatenate(valid_items)


class _MatrixTile(_Tile):
    """A tile of arbitrary vectors that selects candidates by blocked matrix multiplication."""

    def __init__(self, asked: pa.Table, item_table: pa.Table, k: int):
        super().__init__(asked, item_table, k)
        queries, items = self.queries, self.items
        dtype = (
            np.float32
            if max(self.query_norms.max(), self.item_norms.max()) < OVERFLOW_THRESHOLD
            else np.float64
        )
        self.sparse = None if is_dense(items) else _SparseLayout(items)
        self.matrix = self.sparse.matrix if self.sparse else to_matrix
        self.parts = [
            (block, self.matrix(items[block], dtype, "F").T)
            for block in blocks(len(items), PRODUCT_ITEMS)
        ]
        max_terms = queries.field("weights").value_lengths().to_numpy().max()
        self.error = (int(max_terms) + 8) * np.finfo(dtype).eps.item()
        self.low_norms = (self.item_norms * (1 - self.error)).astype(dtype)
        self.groups = max(GROUPS, k)
        padded_size = math.ceil(len(items) / self.groups) * self.groups
        self.group_norms = (
            np.pad(self.item_norms, (0, padded_size - len(items)))
            .reshape(-1, self.groups)
            .max(axis=0)
        )
        self.scores = np.full(
            (DENSE_QUERIES if is_dense(items) else SPARSE_QUERIES, padded_size),
            np.inf,
            dtype,
        )

    def _candidates(self, block: slice) -> tuple[np.ndarray, np.ndarray]:
        matrix = self.matrix(self.queries[block])
        return np.hstack(
            [
                self._shortlist(block, matrix, batch)
                for batch in blocks(len(matrix), len(self.scores))
            ]
        )

    def _shortlist(
        self, block: slice, matrix: np.ndarray, batch: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query rows and item rows of one batch's candidate pairs, sorted by query row.

        A score is the distance minus the query's squared norm, reduced by the item's share of the error bound.
        """
        active_columns = np.flatnonzero(matrix[batch].any(axis=0))
        factors = (-2 * matrix[batch, active_columns]).astype(self.scores.dtype)
        scores = self.scores[: len(factors)]
        for item_block, weights in self.parts:
            products = factors @ (
                weights
                if len(active_columns) == len(weights)
                else weights[active_columns]
            )
            np.add(products, self.low_norms[item_block], out=scores[:, item_block])
        if self.sparse and len(self.sparse.slots):
            self.sparse.subtract_listed(scores, self.queries[block][batch])
        if self.times is not None:
            times = self.times[block][batch, None]
            scores[:, : len(self.items)][
                (times < self.since) | (times >= self.until)
            ] = np.inf
        grouped = scores.reshape(len(scores), -1, self.groups)
        min_scores = grouped.min(axis=1)
        upper_bounds = min_scores + 2 * self.error * (
            self.group_norms + self.query_norms[block][batch, None]
        )
        thresholds = (
            np.partition(upper_bounds, self.k - 1)[:, self.k - 1, None] + TIE_MARGIN
        )
        thresholds = np.minimum(thresholds, np.finfo(scores.dtype).max)
        rows, groups = np.nonzero(min_scores <= thresholds)
        pair_idx, positions = np.nonzero(grouped[rows, :, groups] <= thresholds[rows])
        return batch.start + rows[pair_idx], positions * self.groups + groups[pair_idx]
