"""Dot-product upper bounds that let a task prune most sparse items in its tile without losing any hits.

Vectors are non-negative and either unit-length or zero, so the nearest item has the largest dot product. Similar items
are grouped into small nodes that store their maximum weight per slot, quantized upward to one byte. A node's product
with a query is an upper bound for all of its items, so a node is expanded only if that bound reaches the ``k``-th best
product seen for the query so far.

A query's node bounds are sums of small integers, accumulated slot by slot in descending order of frequency. The queries
therefore form a prefix tree, in which queries with the same leading slots reuse the same partial sums.

Long texts, such as pasted logs, prune very few nodes, so they are scored against all items by matrix multiplication.
"""

from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ticketloom.functions.matrices import (
    blocks,
    find_sorted,
    is_dense,
    sparse_entries,
    squared_vector_norms,
)

# Items per node, whose one-byte weights for a slot are read at once, and nodes per bundle that a query expands.
NODE_ITEMS, BUNDLE_NODES = 8, 8
# Quantization steps. Item weights round up to fractions of 1, query weights to fractions of the query's first weight.
ITEM_STEPS, QUERY_STEPS = 254, 16
MAX_UINT16_SUM = 2**16 - 1
# The slots shared by the most query-item pairs are stored densely per node. The rest go into posting lists.
NODE_SLOTS = 1024
# Queries per batch, and the number of promising nodes each query probes first to tighten its threshold early.
QUERIES_PER_ROUND, TRIED_NODES = 64, 16
SHARED_TERMS, CACHED_TERMS = 48, 768
WEIGHTS_PER_READ = 2**17
# Mean slot count above which queries count as long, and the number of items per matrix product for those queries.
LONG_QUERY, ITEMS_PER_PRODUCT = 48, 512
# Items are sorted by their top OUTSTANDING_SLOTS dominant slots, then by ORDER_KEYS bitmasks, each of which encodes
# the presence of SLOTS_PER_KEY slots.
OUTSTANDING_SLOTS = 2
ORDER_KEYS = 4
SLOTS_PER_KEY = 50
UNIT_TOLERANCE = 1e-12
MIN_PRODUCT = float(np.finfo(np.float32).tiny)


def supports_bound_pruning(vectors: pa.StructArray) -> bool:
    """Return whether all vectors are sparse, non-negative, and either unit-length or zero."""
    if is_dense(vectors) or (vectors.field("weights").flatten().to_numpy() < 0).any():
        return False
    norms = squared_vector_norms(vectors)
    return bool(((norms == 0) | (abs(norms - 1) < UNIT_TOLERANCE)).all())


def _find_dominant_slots(
    items: pa.StructArray, asked: np.ndarray, query_counts: np.ndarray
) -> np.ndarray:
    """Find the ``asked`` slots where each item most exceeds the mean weight. These loosen a node's bound the most."""
    means = np.zeros(len(asked))
    importance = (query_counts / query_counts.max(initial=1)) ** 0.25
    for block in blocks(len(items)):
        _, slots, weights = sparse_entries(items[block])
        found, slot_idx = find_sorted(asked, slots)
        np.add.at(means, slot_idx, weights[found] / len(items))
    top_keys = np.full((OUTSTANDING_SLOTS, len(items)), -1)
    for block in blocks(len(items)):
        rows, slots, weights = sparse_entries(items[block])
        found, slot_idx = find_sorted(asked, slots)
        rows = rows[found]
        excess = (weights[found] - means[slot_idx]) * importance[slot_idx]
        packed_keys = ((excess * 2**30).astype(np.int64) << 32) + slot_idx
        for max_keys in top_keys[:, block]:
            np.maximum.at(max_keys, rows, packed_keys)
            packed_keys[packed_keys == max_keys[rows]] = -1
    return top_keys.astype(np.int32)


def _order_by_similarity(
    items: pa.StructArray, dominant_slots: np.ndarray, selective_slots: np.ndarray
) -> np.ndarray:
    """Return indices that sort items by ``dominant_slots``, then by presence of the leading ``selective_slots``."""
    selective_slots = selective_slots[: ORDER_KEYS * SLOTS_PER_KEY]
    ranks = np.argsort(selective_slots)
    keys = np.zeros((ORDER_KEYS, len(items)))
    for block in blocks(len(items)):
        rows, slots, _ = sparse_entries(items[block])
        found, slot_idx = find_sorted(selective_slots[ranks], slots)
        key, bit = np.divmod(ranks[slot_idx], SLOTS_PER_KEY)
        np.add.at(
            keys.reshape(-1),
            key * len(items) + block.start + rows[found],
            np.ldexp(1.0, -bit),
        )
    return np.lexsort([*keys[::-1], *dominant_slots[::-1]])


def _interleave_nodes(order: np.ndarray) -> np.ndarray:
    """Distribute full nodes round-robin across segments. One node per segment is probed, so good ones must be apart."""
    aligned_size = len(order) // NODE_ITEMS * NODE_ITEMS
    nodes = order[:aligned_size].reshape(-1, NODE_ITEMS)
    return np.concatenate(
        [
            *(nodes[i::TRIED_NODES].ravel() for i in range(TRIED_NODES)),
            order[aligned_size:],
        ]
    )


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``flatnonzero`` of a mostly false mask, eight entries at a time. Its size must be a multiple of eight."""
    words = mask.reshape(-1).view(np.uint64)
    word_idx = np.flatnonzero(words != 0)
    positions = np.flatnonzero(words[word_idx].view(bool))
    return word_idx[positions >> 3] * 8 + (positions & 7)


def _bundle_flagged_nodes(
    mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bundle a query-by-node mask. Return each bundle's query row, the bundled nodes, and which ones were flagged.

    Each query's last bundle is padded with the last node, which keeps its nodes in ascending order.
    """
    num_queries, num_nodes = mask.shape
    flagged = _sparse_flatnonzero(mask)
    row_offsets = np.arange(num_queries + 1) * num_nodes
    node_counts = np.diff(flagged.searchsorted(row_offsets))
    bundle_counts = -(-node_counts // BUNDLE_NODES)
    padding = bundle_counts * BUNDLE_NODES - node_counts
    is_flagged = np.tile([True, False], num_queries).repeat(
        np.column_stack([node_counts, padding]).ravel()
    )
    nodes = np.full(len(is_flagged), num_nodes - 1)
    nodes[is_flagged] = flagged - row_offsets[:-1].repeat(node_counts)
    return np.arange(num_queries).repeat(bundle_counts), nodes, is_flagged


def _round_down_to_float32(thresholds: np.ndarray) -> np.ndarray:
    """Round thresholds down to float32 while keeping them positive."""
    return np.maximum(thresholds * (1 - np.finfo(np.float32).eps), MIN_PRODUCT).astype(
        np.float32
    )


class _QueryBatch(NamedTuple):
    """A batch of queries: one row of node ``columns`` and ``factors`` each, plus posting-list products and times."""

    columns: np.ndarray
    factors: np.ndarray
    listed: tuple[np.ndarray, np.ndarray, np.ndarray]
    times: np.ndarray | None


class _NodeWeights:
    """Quantized item weights in the given ``order``: dense per node for ``columns``, postings for ``rare_slots``."""

    def __init__(
        self,
        items: pa.StructArray,
        order: np.ndarray,
        columns: np.ndarray,
        rare_slots: np.ndarray,
    ):
        self.columns = columns
        self.count = -(-len(items) // (NODE_ITEMS * TRIED_NODES)) * TRIED_NODES
        cells, postings = (
            np.zeros((len(columns), self.count * NODE_ITEMS), np.uint8),
            [],
        )
        self.greatest = np.zeros((len(columns), self.count), np.uint8)
        for block in blocks(len(items)):
            rows, slots, weights = sparse_entries(items.take(order[block]))
            rows = rows + block.start
            quantized = np.ceil(weights.astype(np.float64) * ITEM_STEPS).astype(
                np.uint8
            )
            found, column_idx = find_sorted(columns, slots)
            positions = column_idx * cells.shape[1] + rows.take(found)
            values = quantized.take(found)
            cells.reshape(-1)[positions] = values
            np.maximum.at(self.greatest.reshape(-1), positions // NODE_ITEMS, values)
            rare_idx = find_sorted(rare_slots, slots)[0]
            postings.append((slots[rare_idx], rows[rare_idx], quantized[rare_idx]))
        self.cells = cells.reshape(-1, NODE_ITEMS)
        postings = list(map(np.concatenate, zip(*postings)))
        slot_order = np.argsort(postings[0])
        self.slots, self.rows, self.steps = (arr[slot_order] for arr in postings)
        self._by_slot = dict(zip(columns.tolist(), self.greatest))

    def peaks(self, slots: np.ndarray) -> np.ndarray:
        """Return the maximum weight per slot. ``slots`` must be sorted and include every stored slot."""
        max_weights = np.zeros(len(slots), np.uint8)
        max_weights[np.searchsorted(slots, self.columns)] = self.greatest.max(axis=1)
        np.maximum.at(max_weights, np.searchsorted(slots, self.slots), self.steps)
        return max_weights

    def term(self, slot: int, factor: int, dtype: type = np.uint16) -> np.ndarray:
        """Return each node's weight for ``slot``, multiplied by ``factor``."""
        weights = self._by_slot.get(slot)
        if weights is None:
            key = self.slots.dtype.type(slot)
            weights = np.zeros(self.count, np.uint8)
            posting_slice = slice(
                self.slots.searchsorted(key), self.slots.searchsorted(key, "right")
            )
            np.maximum.at(
                weights,
                self.rows[posting_slice] // NODE_ITEMS,
                self.steps[posting_slice],
            )
        return np.multiply(weights, factor, dtype=dtype)

    def listed(
        self, rows: np.ndarray, slots: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query row, item row and product for each posting that matches a query entry's slot."""
        starts = np.searchsorted(self.slots, slots)
        lengths = np.searchsorted(self.slots, slots, "right") - starts
        entry_idx = np.repeat(np.arange(len(slots)), lengths)
        posting_idx = (starts - lengths.cumsum() + lengths)[entry_idx] + np.arange(
            len(entry_idx)
        )
        return (
            rows[entry_idx],
            self.rows[posting_idx],
            factors[entry_idx] * self.steps[posting_idx],
        )


class BoundTree:
    """Index of a tile's items, tuned to its queries. ``lifetimes`` holds the items' ``since`` and ``until``, if any."""

    def __init__(
        self,
        queries: pa.StructArray,
        items: pa.StructArray,
        k: int,
        lifetimes: tuple[np.ndarray, ...] = (),
    ):
        (query_slots, query_counts), (item_slots, item_counts) = (
            np.unique(side.field("slots").flatten().to_numpy(), return_counts=True)
            for side in (queries, items)
        )
        found, slot_idx = find_sorted(item_slots, query_slots)
        self.k = k
        self.shared = query_slots[found]
        self.askers = query_counts[found]
        ranked_slots = self.shared[np.argsort(-self.askers * item_counts[slot_idx])]
        selective_slots = self.shared[
            np.argsort(self.askers * (item_counts[slot_idx] - len(items)))
        ]
        self.order = _interleave_nodes(
            _order_by_similarity(
                items,
                _find_dominant_slots(items, self.shared, self.askers),
                selective_slots,
            )
        )
        self.nodes = _NodeWeights(
            items,
            self.order,
            np.sort(ranked_slots[:NODE_SLOTS]),
            np.sort(ranked_slots[NODE_SLOTS:]),
        )
        self.peaks, self._term = self.nodes.peaks(self.shared), lru_cache(CACHED_TERMS)(
            self.nodes.term
        )
        padded = (
            np.pad(times[self.order], (0, self.nodes.count * NODE_ITEMS - len(items)))
            for times in lifetimes
        )
        self.lifetimes = [times.reshape(-1, NODE_ITEMS) for times in padded]

    def shortlist(
        self,
        queries: pa.StructArray,
        min_products: np.ndarray,
        margin: float,
        times: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query rows and item rows of candidate pairs whose product could be in a query's top ``k``.

        Products must reach ``min_products`` and may tie within ``margin``. Pairs with no slot in common are omitted,
        so the third array lists the queries for which such a pair could still be a hit.
        """
        rows, slots, weights = sparse_entries(queries)
        terms, scales, fits_uint16 = self._terms(
            rows, slots, weights.astype(np.float64), len(queries)
        )
        weights = (weights / ITEM_STEPS).astype(np.float32)
        found, column_idx = find_sorted(self.nodes.columns, slots)
        widths = np.bincount(rows[found], minlength=len(queries))
        entry_mask = np.arange(widths.max()) < widths[:, None]
        columns = np.zeros(entry_mask.shape, np.intp)
        factors = np.zeros(entry_mask.shape, np.float32)
        columns[entry_mask], factors[entry_mask] = column_idx, weights[found]
        rounding = np.bincount(rows, weights, len(queries))
        error = (np.bincount(rows, minlength=len(queries)) + 8) * np.finfo(
            np.float32
        ).eps * (1 + rounding) + margin
        thresholds = np.maximum(min_products - error, MIN_PRODUCT)
        slack = rounding + 2 * error
        pairs = []
        prefix_sums = [(None, np.zeros(self.nodes.count, np.uint16))]
        for block in blocks(len(queries), QUERIES_PER_ROUND):
            entries = slice(*np.searchsorted(rows, (block.start, block.stop)))
            active = slice(widths[block].max())
            postings = self.nodes.listed(
                rows[entries] - block.start, slots[entries], weights[entries]
            )
            batch = _QueryBatch(
                columns[block, active],
                factors[block, active],
                postings,
                None if times is None else times[block],
            )
            if widths[block].mean() > LONG_QUERY:
                query_rows, item_rows = self._multiplied(
                    batch, thresholds[block], slack[block]
                )
            else:
                sums = list(
                    map(
                        partial(self._sums, prefix_sums),
                        terms[block],
                        fits_uint16[block],
                    )
                )
                query_rows, item_rows = self._reached(
                    batch, sums, scales[block], thresholds[block], slack[block]
                )
            pairs.append((block.start + query_rows, self.order[item_rows]))
        return *np.hstack(pairs), np.flatnonzero(thresholds <= MIN_PRODUCT)

    def _terms(
        self, rows: np.ndarray, slots: np.ndarray, weights: np.ndarray, num_queries: int
    ) -> tuple:
        """Return each query's terms, its scale (the sum equal to a product of 1), and whether its sums fit in uint16.

        Terms are (slot, integer factor) pairs, most frequent slot first. Factors are halved until the sums fit, unless
        the query is too long.
        """
        found, slot_idx = find_sorted(self.shared, slots)
        order = np.lexsort((-self.askers[slot_idx], rows[found]))
        (rows, slots, weights), peaks = (
            arr[found[order]] for arr in (rows, slots, weights)
        ), self.peaks[slot_idx[order]]
        starts = np.searchsorted(rows, np.arange(num_queries + 1))
        step_sizes = (
            np.maximum(np.append(weights, 1)[starts[:-1]], 1 / MAX_UINT16_SUM)
            / QUERY_STEPS
        )
        headroom = np.maximum(MAX_UINT16_SUM - np.bincount(rows, peaks, num_queries), 1)
        shifts = np.ceil(
            np.log2(
                np.maximum(
                    np.bincount(rows, weights * peaks, num_queries)
                    / step_sizes
                    / headroom,
                    1,
                )
            )
        )
        step_sizes *= np.where(headroom > MAX_UINT16_SUM * 3 / 4, 2**shifts, 1)
        factors = np.ceil(weights / step_sizes[rows]).astype(np.int64)
        terms = list(zip(slots.tolist(), factors.tolist()))
        fits_uint16 = (
            np.bincount(rows, factors * np.maximum(peaks, 1), num_queries)
            <= MAX_UINT16_SUM
        )
        return (
            [terms[start:stop] for start, stop in pairwise(starts.tolist())],
            ITEM_STEPS / step_sizes,
            fits_uint16,
        )

    def _sums(
        self, prefix_sums: list[tuple], terms: list[tuple[int, int]], fits_uint16: bool
    ) -> np.ndarray:
        """Sum a query's terms for each node. ``prefix_sums`` caches the previous query's terms and running sums."""
        if not fits_uint16:
            return sum(self.nodes.term(*term, np.int64) for term in terms)
        depth = 0
        while (
            depth < len(terms)
            and depth + 1 < len(prefix_sums)
            and prefix_sums[depth + 1][0] == terms[depth]
        ):
            depth += 1
        del prefix_sums[depth + 1 :]
        sums = prefix_sums[-1][1]
        for term in terms[depth:]:
            sums = sums + self._term(*term)
            if len(prefix_sums) <= SHARED_TERMS:
                prefix_sums.append((term, sums))
        return sums

    def _reached(
        self,
        batch: _QueryBatch,
        sums: list[np.ndarray],
        scales: np.ndarray,
        thresholds: np.ndarray,
        slack: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query rows and item rows whose bound reaches ``thresholds``, which are tightened in place.

        An item's bound overestimates its true product by less than the query's ``slack``.
        """
        query_rows = np.arange(len(sums))
        probes = np.array(
            [query_sums.reshape(TRIED_NODES, -1).argmax(axis=1) for query_sums in sums]
        )
        probes += np.arange(0, self.nodes.count, self.nodes.count // TRIED_NODES)
        probe_bounds = self._open(
            batch, query_rows.repeat(TRIED_NODES // BUNDLE_NODES), probes.ravel()
        ).reshape(len(sums), -1)
        if self.k <= probe_bounds.shape[1]:
            np.maximum(
                thresholds,
                np.partition(probe_bounds, -self.k)[:, -self.k] - slack,
                out=thresholds,
            )
        min_sums = np.maximum(thresholds * scales, 1).astype(np.int64).tolist()
        expand_mask = np.empty((len(sums), self.nodes.count), bool)
        for query_sums, min_sum, query_mask in zip(sums, min_sums, expand_mask):
            np.greater_equal(query_sums, min_sum, out=query_mask)
        rows, nodes, is_flagged = _bundle_flagged_nodes(expand_mask)
        bounds = self._open(batch, rows, nodes)
        selected = np.flatnonzero(
            bounds >= _round_down_to_float32(thresholds)[rows, None]
        )
        selected = selected[is_flagged[selected // NODE_ITEMS]]
        pair_idx, offsets = np.divmod(selected, NODE_ITEMS)
        rows = rows[pair_idx // BUNDLE_NODES]
        item_rows = nodes[pair_idx] * NODE_ITEMS + offsets
        bounds = bounds.take(selected)
        kth_idx = np.lexsort((-bounds, rows))[
            np.arange(len(rows)) - np.searchsorted(rows, rows) == self.k - 1
        ]
        np.maximum.at(thresholds, rows[kth_idx], bounds[kth_idx] - slack[rows[kth_idx]])
        selected = bounds >= thresholds[rows]
        return rows[selected], item_rows[selected]

    def _multiplied(
        self, batch: _QueryBatch, thresholds: np.ndarray, slack: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select candidates like ``_reached``, but compute the bounds of all items by matrix multiplication."""
        cells = self.nodes.cells.reshape(
            len(self.nodes.columns), self.nodes.count * NODE_ITEMS
        )
        factors, bounds = (
            np.zeros((len(thresholds), size), np.float32) for size in cells.shape
        )
        np.add.at(
            factors, (np.arange(len(thresholds))[:, None], batch.columns), batch.factors
        )
        for block in blocks(cells.shape[1], ITEMS_PER_PRODUCT):
            bounds[:, block] = factors @ cells[:, block].astype(np.float32)
        np.add.at(bounds, batch.listed[:2], batch.listed[2])
        if batch.times is not None:
            (since, until), times = map(np.ravel, self.lifetimes), batch.times[:, None]
            bounds *= (since <= times) & (times < until)
        np.maximum(
            thresholds,
            [np.partition(row, -self.k)[-self.k] for row in bounds] - slack,
            out=thresholds,
        )
        return np.divmod(
            _sparse_flatnonzero(bounds >= _round_down_to_float32(thresholds)[:, None]),
            cells.shape[1],
        )

    def _open(
        self, batch: _QueryBatch, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Compute per-item upper bounds for node bundles sorted by query row. Items not valid at query time get 0."""
        bundles = nodes.reshape(-1, 1, BUNDLE_NODES)
        bounds = np.empty((len(rows), 1, BUNDLE_NODES * NODE_ITEMS), np.float32)
        columns = (batch.columns * self.nodes.count)[rows, :, None]
        factors = batch.factors[rows, None]
        for block in blocks(
            len(rows),
            1 + WEIGHTS_PER_READ // (bounds.shape[2] * (1 + columns.shape[1])),
        ):
            cells = self.nodes.cells.take(
                columns[block] + bundles[block], axis=0
            ).astype(np.float32)
            np.matmul(
                factors[block],
                cells.reshape(*cells.shape[:2], bounds.shape[2]),
                out=bounds[block],
            )
        query_rows, item_rows, products = batch.listed
        if len(query_rows):
            found, node_idx = find_sorted(
                (rows.repeat(BUNDLE_NODES) << 32) + nodes,
                (query_rows << 32) + item_rows // NODE_ITEMS,
            )
            np.add.at(
                bounds.reshape(-1),
                node_idx * NODE_ITEMS + item_rows[found] % NODE_ITEMS,
                products[found],
            )
        if batch.times is not None:
            since, until = (
                times[nodes].reshape(bounds.shape) for times in self.lifetimes
            )
            times = batch.times[rows, None, None]
            bounds *= (since <= times) & (times < until)
        return bounds[:, 0]
