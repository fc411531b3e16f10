"""Build similarity edges from groups of candidate duplicates without materializing all pairs in a group.

A *groups* DataFrame has columns ``group, doc_id``. ``group`` is the id of the group's *leader*, which may not be
listed as a member. Tasks compare documents within bounded blocks and return a spanning forest, which has fewer edges
than documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ticketloom.concurrency import default_partition_count
from ticketloom.llm.arrays import ranges, lengths_to_offsets
from ticketloom.llm.components import connected_components
from ticketloom.llm.hyperminhash import HyperMinHash
from ticketloom.operators.joins import lookup_join, salted_join
from ticketloom.sources.workspace import materialize

# Skip exact verification if a pair's estimate is more than this many standard errors below the threshold.
MARGIN = 6
# Maximum probability that a pair at the threshold shares no LSH band. It is far lower for more similar pairs.
FALSE_NEGATIVE_PROBABILITY = 1e-8
# Each side of a tile spans multiple blocks to reduce row replication.
BLOCKS_PER_TILE_SIDE = 8


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity criteria and search parameters for near-duplicate detection.

    The last three settings only control how the work is partitioned and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    sketcher: HyperMinHash = HyperMinHash()
    crowded_bucket: int = 128
    block_documents: int = 64
    block_shingles: int = 125_000

    @property
    def band_registers(self) -> int:
        """The largest band width that satisfies ``FALSE_NEGATIVE_PROBABILITY``: 5 registers (51 bands) at 80%."""
        threshold = self.percent / 100
        num_registers = self.sketcher.buckets
        widths = range(1, num_registers + 1)
        return max(
            (
                width
                for width in widths
                if (1 - threshold**width) ** (num_registers // width)
                <= FALSE_NEGATIVE_PROBABILITY
            ),
            default=1,
        )

    def parts(self, condition: Column, blocks_per_partition: int = 1) -> Column:
        """Return an aggregate expression for the number of partitions needed by documents matching ``condition``."""
        doc_count = count_if(condition)
        shingle_count = F.sum(when(condition, col("n_shingles")).otherwise(0))
        num_partitions = (
            greatest(
                doc_count / self.block_documents, shingle_count / self.block_shingles
            )
            / blocks_per_partition
        )
        return least(ceil(num_partitions), doc_count)


def split_groups_by_sketch(
    groups: DataFrame, sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Split groups by estimated similarity. They must be materialized, bounded in size and include their leaders."""
    members = lookup_join(
        sketches.select("doc_id", "n_shingles", "sketch"),
        groups,
        ["doc_id"],
        "doc_id",
        "inner",
    )
    forest = _build_spanning_forests(
        members.withColumns({"component": col("doc_id"), "probes": lit(True)}),
        ["group"],
        similarity,
    )
    return forest.select(
        col("root").alias("group"), col("node").alias("doc_id")
    ).distinct()


def verified_components(
    groups: DataFrame, shingle_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``node, root`` for the connected components of all verified edges within groups of any size.

    The first pass compares documents within each block and against the group leader, which resolves a cluster of near
    duplicates in linear time. Only members still outside their leader's component are compared with the other blocks.
    """
    groups = materialize(
        groups.join(shingle_sets.select("doc_id", "n_shingles"), "doc_id"), "groups"
    )
    sizes = groups.groupBy("group").agg(
        count("*").alias("size"), similarity.parts(lit(True)).alias("blocks")
    )
    sizes = materialize(sizes, "group-sizes")
    members = (
        salted_join(groups, sizes, ["group"], "doc_id", "inner", size="size")
        .select(
            "group",
            _block_id("blocks").alias("block"),
            explode(array("group", "doc_id")).alias("doc_id"),
        )
        .distinct()
        .join(shingle_sets, "doc_id")
        .withColumns({"component": col("doc_id"), "probes": lit(True)})
    )
    roots = connected_components(
        _build_spanning_forests(members, ["group", "block"], similarity)
    )
    if sizes.filter("blocks > 1").isEmpty():
        return roots

    tile_assignments = materialize(
        _build_unresolved_tiles(
            groups, sizes.filter("blocks > 1").drop("blocks"), roots, similarity
        ),
        "tiles",
    )
    tiles = lookup_join(shingle_sets, tile_assignments, ["doc_id"], "doc_id", "inner")
    cross_block_edges = materialize(
        _build_spanning_forests(tiles, ["group", "block", "probe_block"], similarity),
        "late-links",
    )
    return (
        roots
        if cross_block_edges.isEmpty()
        else connected_components(roots.unionByName(cross_block_edges))
    )


def _build_unresolved_tiles(
    groups: DataFrame,
    sizes: DataFrame,
    roots: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Pair each block of unresolved members (outside the leader's component) with every block in the same group."""

    def alias_roots(node_col: str, root_col: str) -> DataFrame:
        return roots.select(col("node").alias(node_col), col("root").alias(root_col))

    leaders = sizes.join(alias_roots("group", "home"), "group", "left")
    members = salted_join(groups, leaders, ["group"], "doc_id", "inner", size="size")
    members = members.join(alias_roots("doc_id", "component"), "doc_id", "left")
    members = members.withColumn("component", coalesce("component", "doc_id"))
    members = materialize(
        members.withColumn("strays", col("component") != coalesce("home", "group")),
        "members",
    )
    block_counts = members.groupBy("group", "size").agg(
        similarity.parts(lit(True), BLOCKS_PER_TILE_SIDE).alias("blocks"),
        similarity.parts(col("strays"), BLOCKS_PER_TILE_SIDE).alias("probe_blocks"),
    )
    members = salted_join(
        members.drop("size"),
        block_counts.filter("probe_blocks > 0"),
        ["group"],
        "doc_id",
        "inner",
        "size",
    )

    def replicate_to_tiles(
        df: DataFrame, is_probe: bool, hashed_col: str, exploded_col: str
    ) -> DataFrame:
        all_block_ids = explode(sequence(lit(0), col(f"{exploded_col}s") - 1)).alias(
            exploded_col
        )
        replicated_df = df.select(
            "group",
            "doc_id",
            "component",
            _block_id(f"{hashed_col}s").alias(hashed_col),
            all_block_ids,
        )
        return replicated_df.withColumn("probes", lit(is_probe))

    probe_side = replicate_to_tiles(
        members.filter("strays"), True, "probe_block", "block"
    )
    return probe_side.unionByName(
        replicate_to_tiles(members, False, "block", "probe_block")
    )


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id", lit("block")), col(block_count_col))


def _build_spanning_forests(
    members: DataFrame, keys: list[str], similarity: SimilaritySettings
) -> DataFrame:
    def build_forest(block: pa.Table) -> pa.Table:
        return spanning_forest(block, similarity)

    repartitioned_df = members.repartition(
        default_partition_count(members.sparkSession), *keys
    )
    return repartitioned_df.groupBy(*keys).applyInArrow(
        build_forest, "node bigint, root bigint"
    )


def spanning_forest(block: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Return ``node, root`` for the components merged by matching a block's probe rows against its other rows.

    Pairs that are already connected are skipped. The rest must pass the sketch estimate and then, if the block has a
    ``shingles`` column, an exact Jaccard check.
    """
    block = block.sort_by([("probes", "descending"), ("doc_id", "ascending")])
    sizes = block["n_shingles"].to_numpy()
    initial_labels = block["component"].to_numpy()
    registers, occupied = similarity.sketcher.unpack(block["sketch"].to_pylist())
    intersection_counter = (
        _IntersectionCounter(block["shingles"], sizes)
        if "shingles" in block.column_names
        else None
    )
    threshold = similarity.percent / 100
    labels = initial_labels.copy()
    for row in range(int(block["probes"].to_numpy().sum())):
        candidates = row + np.flatnonzero(labels[row:] != labels[row])
        if not len(candidates):
            continue
        num_matches = np.count_nonzero(
            (registers[candidates] == registers[row])
            & occupied[candidates]
            & occupied[row],
            axis=1,
        )
        num_compared = np.count_nonzero(occupied[candidates] | occupied[row], axis=1)
        estimates = similarity.sketcher.jaccard(
            num_matches, num_compared, sizes[row], sizes[candidates]
        )
        candidates = candidates[
            estimates
            >= threshold - MARGIN * np.sqrt(threshold * (1 - threshold) / num_compared)
        ]
        if intersection_counter and len(candidates):
            intersection_sizes = intersection_counter.between(row, candidates)
            candidates = candidates[
                100 * intersection_sizes
                >= similarity.percent
                * (sizes[row] + sizes[candidates] - intersection_sizes)
            ]
        if len(candidates):
            labels_to_merge = np.append(labels[candidates], labels[row])
            labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                labels_to_merge.min()
            )
    return pa.table(
        {
            "node": initial_labels[initial_labels != labels],
            "root": labels[initial_labels != labels],
        }
    )


class _IntersectionCounter:
    """Computes exact intersection sizes between the shingle sets in a block."""

    def __init__(self, shingles: pa.ChunkedArray, sizes: np.ndarray):
        encoded = shingles.combine_chunks().flatten().dictionary_encode()
        self._numbers = encoded.indices.to_numpy()
        self._sizes = sizes
        self._starts = lengths_to_offsets(sizes)
        self._holder = np.full(len(encoded.dictionary), -1)

    def between(self, row: int, candidates: np.ndarray) -> np.ndarray:
        self._holder[self._numbers[self._starts[row] : self._starts[row + 1]]] = row
        is_shared = (
            self._holder[
                self._numbers[ranges(self._starts[candidates], self._sizes[candidates])]
            ]
            == row
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
