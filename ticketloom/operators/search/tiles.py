"""Find each query's nearest items within its assigned cells.

Cells of any size are split into tiles of bounded size. Each task searches a tile using matrix multiplication and
emits only ``k`` rows per query, so the cross join is never materialized and neither side has to fit in memory or be
broadcast.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    expr,
    lit,
    pmod,
)
from pyspark.sql.types import StructType

from ticketloom.functions.matrices import iter_blocks_by_space
from ticketloom.operators.search.kernel import MATRIX_SLOTS, search_tile
from ticketloom.sources.tables import create_local_df

CELL_KEY = ["space", "cell"]
SEARCH_COLUMNS = {
    *CELL_KEY,
    "query",
    "item",
    "vector",
    "time",
    "since",
    "until",
    "within",
}
# Approximate limits for each side of a tile: row count, and value count after conversion to a dense matrix.
TILE_ROWS = 2**15
TILE_VALUES = 2**24
# Search never densifies sparse vectors, so their row limits are scaled by these factors, up to an entry cap per side.
SPARSE_QUERY_FACTOR = 8
SPARSE_ITEM_FACTOR = 4
TILE_ENTRIES = 6_000_000
# Preparing this many sparse items takes as long as searching them with one query.
ITEMS_PER_QUERY = 8
# Work is measured in query-item pairs. The fixed cost of a query equals this many comparisons.
QUERY_OVERHEAD = 2000
# Minimum work per tile when cells are split further to keep all cores busy.
MIN_TILE_WORK = 2**23
# Target work per task, equivalent to a few seconds of runtime.
TASK_WORK = 2**29
BLOCK_BYTES = 32 * 2**20
MAX_TASKS = 200_000
MAX_PLANNED_CELLS = 100_000
PLAN_TYPES = {
    "space": "string",
    "cell": "int",
    "query_parts": "bigint",
    "item_parts": "bigint",
    "first_tile": "bigint",
}


def brute_force_search(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return the exact ``k`` nearest items per query without an index, treating each space as a single cell."""
    return rank_hits(
        nearest_in_cells(with_single_cell(queries), with_single_cell(items), k), k
    )


def broadcast_search(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Run the equivalent of ``brute_force_search`` by broadcasting the queries.

    The caller must check that the queries are small enough to broadcast. Items are read once and never shuffled.
    """
    sc = queries.sparkSession.sparkContext
    broadcast_queries = sc.broadcast(_select_search_columns(queries).toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space, block in iter_blocks_by_space(
            _coalesce_batches(batches), SPARSE_ITEM_FACTOR * TILE_ROWS
        ):
            space_queries = broadcast_queries.value.filter(
                pc.equal(broadcast_queries.value["space"], space)
            )
            yield from search_tile(space_queries, pa.table(block), k).to_batches()

    # Every block yields k rows for every query, so blocks should be few and large.
    coalesced_items = _select_search_columns(items).coalesce(2 * sc.defaultParallelism)
    return rank_hits(
        coalesced_items.mapInArrow(search_partition, _hit_schema(queries, items)), k
    )


def with_single_cell(df: DataFrame) -> DataFrame:
    """Assign all rows in each space to a single cell."""
    return df.withColumn("cell", lit(0))


def rank_hits(candidates: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest candidates per query, deduplicating pairs found in multiple cells."""
    rank = dense_rank().over(Window.partitionBy("query").orderBy("distance", "item"))
    ranked_df = candidates.select("query", "item", "distance", rank.alias("hit_rank"))
    return ranked_df.where(col("hit_rank") <= k).distinct()


def nearest_in_cells(queries_df: DataFrame, items_df: DataFrame, k: int) -> DataFrame:
    """Return candidates that include the ``k`` nearest items for each query and cell.

    ``queries_df`` and ``items_df`` must each have a ``cell`` column. Both are read twice.
    """

    def search(queries: pa.Table, items: pa.Table) -> pa.Table:
        return search_tile(queries, items, k)

    return cogroup_tiles(
        _select_search_columns(queries_df),
        _select_search_columns(items_df),
        search,
        _hit_schema(queries_df, items_df),
        stays_sparse=True,
    )


def cogroup_tiles(
    queries_df: DataFrame,
    items_df: DataFrame,
    func: Callable[..., pa.Table],
    schema: StructType,
    stays_sparse: bool = False,
) -> DataFrame:
    """Apply ``func`` to the queries and items of every tile that has both.

    Set ``stays_sparse`` if ``func`` never densifies sparse vectors. They then get larger tiles, which greatly reduces
    row replication.
    """

    def process_tile(queries: pa.Table, items: pa.Table) -> pa.Table:
        return func(queries, items) if len(queries) and len(items) else pa.table({})

    tiling = _Tiling.measure(queries_df, items_df, stays_sparse)
    tiles = tiling.cut(queries_df, "query", "item").cogroup(
        tiling.cut(items_df, "item", "query")
    )
    return tiles.applyInArrow(process_tile, schema)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until their combined size reaches ``BLOCK_BYTES``."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= BLOCK_BYTES:
            block = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffer_bytes = 0
            yield from block.to_batches()
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _select_search_columns(df: DataFrame) -> DataFrame:
    return df.select([name for name in df.columns if name in SEARCH_COLUMNS])


def _hit_schema(queries: DataFrame, items: DataFrame) -> StructType:
    return StructType([queries.schema["query"], items.schema["item"]]).add(
        "distance", "double"
    )


@dataclass(frozen=True)
class _Tiling:
    """Partition counts for each cell's queries and items, and the assignment of tiles to tasks.

    ``plan`` lists the cells that have both queries and items, limited to the largest ``MAX_PLANNED_CELLS``. If the
    limit is reached, unlisted cells use ``unplanned_parts`` partitions per side, enough for the smallest listed cell.
    """

    plan: DataFrame
    unplanned_parts: int | None
    tasks: int

    @classmethod
    def measure(
        cls, queries_df: DataFrame, items_df: DataFrame, stays_sparse: bool
    ) -> "_Tiling":
        """Build a tiling plan from the query and item counts of each cell."""
        spark = queries_df.sparkSession
        largest_cells = (
            _cell_sizes(queries_df, items_df, stays_sparse)
            .orderBy(desc("parts"), *CELL_KEY)
            .limit(MAX_PLANNED_CELLS)
        )
        cells = largest_cells.toArrow().to_pandas()
        unplanned_parts = (
            int(cells["parts"].min()) if len(cells) == MAX_PLANNED_CELLS else None
        )
        total_work = cells["work"].sum()
        parallelism = 2 * spark.sparkContext.defaultParallelism
        target_query_parts = (
            cells["work"]
            / max(total_work / parallelism, MIN_TILE_WORK)
            // cells["item_parts"]
        )
        target_query_parts = np.minimum(target_query_parts, cells["paying_parts"])
        cells["query_parts"] = np.maximum(
            cells["query_parts"], target_query_parts.astype(int)
        )
        # Number tiles by descending work and assign them round-robin to balance the load across tasks.
        cells["tiles"] = cells["query_parts"] * cells["item_parts"]
        cells = cells.iloc[np.argsort(-cells["work"] / cells["tiles"], kind="stable")]
        cells = cells.assign(first_tile=cells["tiles"].cumsum() - cells["tiles"])
        num_tasks = max(
            1,
            min(
                cells["tiles"].sum(),
                max(parallelism, total_work // TASK_WORK),
                MAX_TASKS,
            ),
        )
        plan = create_local_df(
            spark, cells[list(PLAN_TYPES)].itertuples(index=False), PLAN_TYPES
        )
        return cls(plan, unplanned_parts, int(num_tasks))

    def cut(self, df: DataFrame, side: str, other_side: str) -> GroupedData:
        """Group queries or items by tile.

        Each row is hashed to one partition of ``side`` and replicated across all partitions of ``other_side``.
        """
        columns = df.columns
        if self.unplanned_parts is None:
            df = df.join(broadcast(self.plan), CELL_KEY)
        else:
            df = df.join(broadcast(self.plan), CELL_KEY, "left")
            df = df.withColumn("first_tile", coalesce("first_tile", F.hash(*CELL_KEY)))
            df = df.fillna(self.unplanned_parts, ["query_parts", "item_parts"])
        replicated_df = df.selectExpr(
            "*",
            f"pmod(xxhash64({side}), {side}_parts) AS {side}_part",
            f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
        )
        tiled_df = replicated_df.selectExpr(
            *columns, "first_tile + query_part * item_parts + item_part AS tile"
        )
        assigned_df = tiled_df.withColumn("task", pmod("tile", self.tasks).cast("int"))
        return assigned_df.repartitionById(self.tasks, "task").groupBy(
            "task", "tile", *CELL_KEY
        )


def _cell_sizes(
    queries_df: DataFrame, items_df: DataFrame, stays_sparse: bool
) -> DataFrame:
    """Estimate each cell's work and the minimum partition counts that keep its tiles within the size limits.

    Only cells with both queries and items are returned. Splitting sparse queries into more than ``paying_parts``
    partitions would spend most of the runtime on replicated items.
    """
    dim_expr = f"if(vector.slots IS NULL, vector.dim, least(vector.dim, {MATRIX_SLOTS})) AS dim"
    cell_exprs = [*CELL_KEY, dim_expr, "array_size(vector.slots) AS entries"]
    combined_df = queries_df.selectExpr(*cell_exprs, "true AS asks").union(
        items_df.selectExpr(*cell_exprs, "false")
    )
    is_sparse = f"{stays_sparse} AND every(entries IS NOT NULL)"

    def count_partitions(condition: str, factor: int) -> Column:
        sparse_parts = f"greatest(count_if({condition}) / {factor * TILE_ROWS}, sum(if({condition}, entries, 0)) / {TILE_ENTRIES})"
        return expr(
            f"ceil(if({is_sparse}, {sparse_parts}, count_if({condition}) / least({TILE_ROWS}, {TILE_VALUES} / dim)))"
        )

    counts_df = combined_df.groupBy(*CELL_KEY, "dim").agg(
        expr("count_if(asks) AS queries"),
        expr("count_if(NOT asks) AS items"),
        expr(f"{is_sparse} AS is_sparse"),
        count_partitions("asks", SPARSE_QUERY_FACTOR).alias("query_parts"),
        count_partitions("NOT asks", SPARSE_ITEM_FACTOR).alias("item_parts"),
    )
    return counts_df.where("queries > 0 AND items > 0").selectExpr(
        *CELL_KEY,
        "query_parts",
        "item_parts",
        "greatest(query_parts, item_parts) AS parts",
        f"if(is_sparse, queries / items * item_parts * {ITEMS_PER_QUERY}, queries) AS paying_parts",
        f"double(queries) * (items + {QUERY_OVERHEAD}) AS work",
    )
