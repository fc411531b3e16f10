"""An inverted index over sparse vectors, with posting lists scanned in descending order of weight.

Vectors are either unit-length with positive weights, or zero. The nearest item therefore has the largest dot product,
and tends to appear near the head of the posting list for one of the query's slots.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    ceil,
    col,
    explode,
    floor,
    greatest,
    inline_outer,
    lit,
    log2,
    when,
)

from ticketloom.operators.joins import lookup_join
from ticketloom.operators.search.tiles import CELL_KEY
from ticketloom.sources.workspace import materialize

# Scanning a posting list to depth d reads at most HEAD_ROWS * 2**d entries.
HEAD_ROWS = 16
# Entries are counted per log-scale weight bucket to avoid sorting the lists. The weight halves every this many levels.
LEVELS_PER_HALVING = 32
# Sentinel slot for zero vectors, which have no slots. Every query scans its posting list in full.
ZERO_SLOT = -1
PARTS = ("items", "postings", "depths", "heads")


@dataclass(frozen=True)
class SlotIndex:
    """An inverted index of materialized items and their ``postings``.

    Each posting has a ``space``, a ``cell`` (the slot), an ``item`` and the ``list_depth`` needed to reach it. After
    calibration, ``depths`` holds the search depth for each space. An index loaded from storage also has the
    precomputed ``heads`` of its posting lists.
    """

    items: DataFrame
    postings: DataFrame
    max_k: int
    depths: DataFrame | None = None
    heads: DataFrame | None = None

    @classmethod
    def build(cls, items: DataFrame, max_k: int) -> "SlotIndex":
        """Build an index from materialized items that contain at most ``max_k`` copies of each vector."""
        entry = inline_outer(arrays_zip("vector.slots", "vector.weights")).alias(
            "cell", "weight"
        )
        entries = (
            items.select("space", "item", entry)
            .fillna({"cell": ZERO_SLOT, "weight": 1.0})
            .withColumn("level", floor(log2("weight") * -LEVELS_PER_HALVING))
        )
        running_count = F.sum("count").over(
            Window.partitionBy(*CELL_KEY).orderBy("level")
        )
        depth = greatest(
            when(col("cell") != ZERO_SLOT, ceil(log2(running_count / HEAD_ROWS))),
            lit(0),
        )
        levels = (
            entries.groupBy(*CELL_KEY, "level")
            .count()
            .select(*CELL_KEY, "level", depth.alias("list_depth"))
        )
        postings = lookup_join(
            entries,
            materialize(levels, "slot-levels"),
            [*CELL_KEY, "level"],
            "item",
            "inner",
        )
        return cls(
            items,
            materialize(postings.select(*CELL_KEY, "item", "list_depth"), "postings"),
            max_k,
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str, max_k: int) -> "SlotIndex":
        """Load an index saved by ``write``."""
        return cls(
            max_k=max_k,
            **{name: spark.read.parquet(f"{path}/{name}") for name in PARTS},
        )

    def write(self, path: str) -> None:
        """Write a calibrated index to a new directory as Parquet."""
        for name, df in zip(
            PARTS, (self.items, self.postings, self.depths, self._heads()), strict=True
        ):
            df.write.parquet(f"{path}/{name}")

    def members(self) -> DataFrame:
        """Return the heads of the posting lists. Only these entries are joined with their vectors."""
        return (
            materialize(self._heads(), "list-heads")
            if self.heads is None
            else self.heads
        )

    def probes(self, queries: DataFrame) -> DataFrame:
        """Explode each query into one row per posting list to probe: each of its slots, plus ``ZERO_SLOT``."""
        return queries.withColumn(
            "cell", explode(array_append("vector.slots", ZERO_SLOT))
        )

    def found_at(self, queries: DataFrame, pairs: DataFrame) -> DataFrame:
        """Return the minimum ``depth`` that retrieves each ``query`` and ``item`` pair with a slot in common."""
        matches = self.postings.join(pairs.select("query", "item"), "item").join(
            self.probes(queries), [*CELL_KEY, "query"]
        )
        return matches.groupBy("query", "item").agg(F.min("list_depth").alias("depth"))

    def _heads(self) -> DataFrame:
        head_postings = lookup_join(
            self.postings, self.depths, ["space"], "item", "inner"
        ).filter("list_depth <= depth")
        return head_postings.join(self.items, ["space", "item"])
