"""Near-duplicate detection with HyperMinHash: LSH banding, bias-corrected Jaccard estimates and exact verification."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from ticketloom.llm.documents import map_batches, texts, exclude_documents
from ticketloom.llm.hyperminhash import REGISTER_BYTES, shingle_hashes
from ticketloom.llm.near_links import (
    SimilaritySettings,
    split_groups_by_sketch,
    verified_components,
)
from ticketloom.operators.joins import lookup_join, salted_join
from ticketloom.sources.workspace import materialize_and_clean_up, materialize

SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "sketch": pa.binary(),
    }
)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for each document.

    Two documents share an edge if the Jaccard similarity of their word shingle sets is at least the threshold. The
    smallest ``doc_id`` in each connected component is used as its ``component_id`` and marked as ``kept``.

    1. Compute a sketch for each document and deduplicate identical shingle sets.
    2. Assign documents that share a band of registers to an LSH bucket. Filter small buckets by estimated similarity.
    3. Regroup oversized buckets with an exact prefix filter, which keeps large duplicate clusters together and
       separates unrelated texts that only share a passage.
    4. Recompute shingles for the remaining candidates only, and verify their edges on the full sets.

    Buckets are never truncated. The cost is linear in the cluster size, multiplied by the number of candidates that
    narrowly fail to match the cluster.

    Null, empty or blank texts have no shingles and match nothing. A text shorter than the shingle size yields one
    shingle, and long texts are not truncated. Empty input returns no rows. Rows with a null id are dropped, repeated
    ids are deduplicated, and other columns are ignored.
    """
    text_df = texts(docs)
    sketches = materialize(
        _compute_sketches(text_df, similarity, with_shingles=False), "sketches"
    )
    distinct_sketches = sketches.where("n_shingles > 0").groupBy(
        "digest", "n_shingles", "sketch"
    )
    distinct_sketches = materialize(
        distinct_sketches.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        ),
        "distinct-sets",
    )

    buckets = materialize(_build_lsh_buckets(distinct_sketches, similarity), "buckets")
    candidate_groups = materialize(
        split_groups_by_sketch(
            buckets.where("group IS NOT NULL"), distinct_sketches, similarity
        ),
        "likely-groups",
    )
    oversized_members = buckets.where("group IS NULL").select("doc_id")
    candidate_ids = (
        candidate_groups.select(explode(array("group", "doc_id")).alias("doc_id"))
        .union(oversized_members)
        .distinct()
    )
    shingle_sets = _compute_sketches(
        text_df.join(materialize(candidate_ids, "candidates"), "doc_id", "semi"),
        similarity,
        with_shingles=True,
    )
    shingle_sets = materialize(shingle_sets.drop("digest"), "shingle-sets")
    if not oversized_members.isEmpty():
        oversized_bucket_sets = lookup_join(
            shingle_sets, oversized_members, ["doc_id"], "doc_id", "inner"
        )
        candidate_groups = candidate_groups.union(
            _prefix_filter_groups(oversized_bucket_sets, similarity.percent)
        ).distinct()
    roots = verified_components(
        candidate_groups, shingle_sets, similarity
    ).withColumnRenamed("node", "doc_id")

    roots_by_digest = distinct_sketches.join(roots, "doc_id", "left").selectExpr(
        "digest", "copies", "coalesce(root, doc_id) AS root"
    )
    non_empty_docs = salted_join(
        sketches.where("n_shingles > 0"),
        roots_by_digest,
        ["digest"],
        "doc_id",
        size="copies",
    )
    result = non_empty_docs.select(
        "doc_id", "n_shingles", col("root").alias("component_id")
    )
    result = result.union(
        sketches.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")
    )
    return result.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one document per ``find_near_duplicates`` component, preserving all columns."""

    def find_duplicate_ids() -> DataFrame:
        return find_near_duplicates(docs, similarity).where("NOT kept").select("doc_id")

    return exclude_documents(
        docs,
        materialize_and_clean_up(docs.sparkSession, find_duplicate_ids, "near-copies"),
    )


def _compute_sketches(
    text_df: DataFrame, similarity: SimilaritySettings, with_shingles: bool
) -> DataFrame:
    schema = (
        SKETCH_SCHEMA.append(pa.field("shingles", pa.list_(pa.int64())))
        if with_shingles
        else SKETCH_SCHEMA
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = [
                shingle_hashes(text, similarity.shingle_words)
                for text in batch["text"].to_pylist()
            ]
            columns = [
                batch["doc_id"],
                [len(shingles) for shingles in shingle_sets],
                [xxh3_128_digest(shingles) for shingles in shingle_sets],
                [
                    similarity.sketcher.sketch(shingles) if len(shingles) else None
                    for shingles in shingle_sets
                ],
                [shingles.view(np.int64) for shingles in shingle_sets],
            ]
            yield pa.record_batch(columns[: len(schema)], schema=schema)

    return map_batches(
        text_df.select("doc_id", col("text").cast("binary")),
        sketch_batches,
        from_arrow_schema(schema),
    )


def _build_lsh_buckets(
    sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``group, doc_id`` for documents that share an LSH band. ``group`` is null for oversized buckets.

    Buckets with the same minimum id are merged, so a near-duplicate pair is compared once rather than once per band.
    A group is dropped if all its members are also in oversized buckets, because the prefix filter finds their edges.
    """
    band_bytes = REGISTER_BYTES * similarity.band_registers
    band_starts = [
        1 + band_bytes * band
        for band in range(similarity.sketcher.buckets // similarity.band_registers)
    ]
    bands = sketches.select(
        "doc_id", "sketch", explode(lit(band_starts)).alias("start")
    )
    bands = bands.select(
        "doc_id",
        xxhash64("start", substring("sketch", col("start"), band_bytes)).alias("band"),
    )
    shared_bands = (
        bands.groupBy("band")
        .agg(count("*").alias("size"), F.min("doc_id").alias("leader"))
        .where("size > 1")
    )
    members = salted_join(
        bands,
        materialize(shared_bands, "shared-bands"),
        ["band"],
        "doc_id",
        "inner",
        size="size",
    )
    group_id = when(col("size") <= similarity.crowded_bucket, col("leader"))
    membership_aggs = collect_set(group_id).alias("groups"), bool_or(
        isnull(group_id)
    ).alias("crowded")
    memberships = materialize(
        members.groupBy("doc_id").agg(*membership_aggs), "memberships"
    )
    small_groups = memberships.select(
        explode("groups").alias("group"), "doc_id", "crowded"
    )
    small_groups = small_groups.withColumn(
        "covered", bool_and("crowded").over(Window.partitionBy("group"))
    ).where("NOT covered")
    return small_groups.select("group", "doc_id").union(
        memberships.where("crowded").select(lit(None), "doc_id")
    )


def _prefix_filter_groups(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``group, doc_id`` such that every pair meeting the threshold shares a group (Xiao et al., 2008).

    With shingles sorted by ascending frequency, the overlap of two sets cannot exceed the length of either suffix
    starting at their first shared shingle. That shingle must therefore be in both prefixes, and its position bounds
    the size of the other set. The leader of each posting list is its most representative document: the one with the
    smallest fraction of rarer shingles.
    """
    postings = shingle_sets.select(
        "doc_id", "n_shingles", explode("shingles").alias("shingle")
    )
    shingle_counts = materialize(
        postings.groupBy("shingle").count().where("count > 1"), "shingle-counts"
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    prefixes = (
        salted_join(
            postings, shingle_counts, ["shingle"], "doc_id", "inner", size="count"
        )
        .withColumn("remaining", suffix_length)
        .where(100 * col("remaining") >= threshold_pct * col("n_shingles"))
        .withColumn(
            "largest_partner",
            expr(f"remaining * {100 + threshold_pct} DIV {threshold_pct} - n_shingles"),
        )
    )
    prefixes = materialize(prefixes.drop("count"), "prefixes")
    rarity = (1 - col("remaining") / col("n_shingles")).alias("rarity")
    posting_stats = prefixes.groupBy("shingle").agg(
        count("*").alias("size"),
        F.min(struct(rarity, "doc_id"))["doc_id"].alias("group"),
        F.min("n_shingles").alias("smallest"),
        F.max("largest_partner").alias("largest"),
    )
    posting_stats = materialize(posting_stats.where("size > 1"), "prefix-lists")
    members = salted_join(
        prefixes, posting_stats, ["shingle"], "doc_id", "inner", size="size"
    )
    return members.where(
        "largest_partner >= smallest AND n_shingles <= largest"
    ).select("group", "doc_id")
