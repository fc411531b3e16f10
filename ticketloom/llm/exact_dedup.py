"""Exact deduplication using an extendible hash index on shared storage. Everything runs in the JVM."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    xxhash64,
)

from ticketloom.concurrency import default_partition_count
from ticketloom.llm.documents import ascii_lower, texts, exclude_documents
from ticketloom.llm.hash_directory import MAX_DEPTH, Directory
from ticketloom.operators.joins import lookup_join
from ticketloom.sources.store import Table
from ticketloom.sources.tables import create_literal_df
from ticketloom.sources.workspace import (
    new_intermediate_path,
    materialize_and_clean_up,
    materialize,
)

KEY_BITS = 63
ROW_OVERHEAD_BYTES = 64
MIN_BUCKET_BYTES = 256 * 2**10


class HashIndex:
    """A persistent index of texts, compared for equality after ASCII lowercasing.

    The directory assigns each bucket a range of hash keys. On insert, one task handles each bucket: it compares
    texts with the same key byte for byte and writes a page with one entry per distinct text, sorted by key. Hash
    collisions are resolved by chaining. Because pages are sorted, splitting a bucket moves no data.

    To avoid skew, a text with more copies than an average bucket could hold is salted across overflow pages, so no
    task gets more than about one bucket of rows. Lowering ``hash_bits`` lengthens the collision chains but does not
    change the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = 64 * 2**20,
        hash_bits: int = KEY_BITS,
    ):
        self.spark = spark
        self.bucket_bytes = bucket_bytes
        self.pages = Table(spark, path, sort_by=["key"])
        properties = (
            self.pages.stored_properties()
            if self.pages.exists()
            else {"slots": [0], "hash_bits": hash_bits}
        )
        self.directory = Directory(tuple(properties["slots"]))
        self.hash_bits = properties["hash_bits"]

    def insert(self, docs: DataFrame, tag: str = "") -> None:
        """Insert documents, whose ids must be new to the index. Repeating an insert with the same ``tag`` is a no-op."""
        df = texts(docs).select("doc_id", ascii_lower(col("text")).alias("text"))
        text_hash = shiftrightunsigned(xxhash64("text"), 64 - self.hash_bits)
        df = df.withColumn("key", shiftleft(text_hash, KEY_BITS - self.hash_bits))
        row_bytes = octet_length("text").cast("long") + ROW_OVERHEAD_BYTES
        bytes_per_key = materialize(
            df.groupBy("key").agg(F.sum(row_bytes).alias("load")), "key-loads"
        )
        added_bytes = bytes_per_key.agg(F.sum("load")).first()[0] or 0
        self._split_overfull_buckets(bytes_per_key)
        entries = (
            self._sent_to_owners(df, bytes_per_key, added_bytes)
            .groupBy("owner", "key", "text")
            .agg(
                collect_list("doc_id").alias("doc_ids"),
                F.max("doc_id").alias("last_id"),
            )
            .withColumns(
                {
                    "text_sha256": sha2("text", 256),
                    "copies": size("doc_ids"),
                    "load": row_bytes,
                }
            )
        )
        self.pages.properties = {
            "slots": self.directory.slots,
            "hash_bits": self.hash_bits,
        }
        self.pages.append(entries.drop("owner"), tag)

    def groups(self) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, text_sha256`` per document. Each group keeps its largest id.

        Texts are re-read only for entries that share a key, to match them across pages.
        """
        entries = self.pages.read()
        chained_keys = materialize(
            entries.groupBy("key").count().filter("count > 1").select("key"), "chains"
        )
        merged = (
            lookup_join(
                entries.select("key", "text", "last_id", "copies"),
                chained_keys,
                ["key"],
                "last_id",
                "inner",
            )
            .groupBy("key", "text")
            .agg(
                collect_list("last_id").alias("entries"),
                F.sum("copies").alias("all_copies"),
            )
            .select(array_max("entries").alias("last_of_all"), "all_copies", "entries")
            .select(explode("entries").alias("last_id"), "last_of_all", "all_copies")
        )
        members = entries.join(merged, "last_id", "left").select(
            explode("doc_ids").alias("doc_id"),
            coalesce("last_of_all", "last_id").alias("keep_id"),
            coalesce("all_copies", "copies").alias("group_size"),
            "text_sha256",
        )
        return members.selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
        )

    def _split_overfull_buckets(self, bytes_per_key: DataFrame) -> None:
        """Grow the directory to fit the existing and new keys, using a histogram of at most 2**MAX_DEPTH bins."""
        if self.pages.exists():
            bytes_per_key = bytes_per_key.unionByName(
                self.pages.read().select("key", "load")
            )
        total_bytes = bytes_per_key.agg(F.sum("load")).first()[0] or 0
        capacity = min(
            self.bucket_bytes,
            max(
                MIN_BUCKET_BYTES, 2 * total_bytes // default_partition_count(self.spark)
            ),
        )
        prefix_bits = max(
            self.directory.depth,
            min(MAX_DEPTH, (total_bytes // capacity).bit_length() + 1),
        )
        histogram = (
            bytes_per_key.groupBy(_key_prefix(prefix_bits))
            .agg(F.sum(least("load", lit(capacity))))
            .collect()
        )
        self.directory = self.directory.grown(dict(histogram), prefix_bits, capacity)

    def _sent_to_owners(
        self, df: DataFrame, bytes_per_key: DataFrame, total_bytes: int
    ) -> DataFrame:
        """Repartition into one partition per bucket, followed by one per overflow page.

        Hot keys exceed the average bucket size, so there are fewer of them than buckets, which bounds the collect.
        """
        n_partitions = self.directory.buckets
        page_bytes = total_bytes // self.directory.buckets + 1
        overflow_rows = []
        for key, key_bytes in sorted(
            bytes_per_key.filter(col("load") > page_bytes).collect()
        ):
            overflow_rows.append(
                (key, n_partitions, n_pages := key_bytes // page_bytes + 1)
            )
            n_partitions += n_pages
        slots_df = create_literal_df(
            self.spark,
            enumerate(self.directory.slots),
            {"slot": "bigint", "bucket": "int"},
        )
        overflow_df = create_literal_df(
            self.spark,
            overflow_rows,
            {"key": "bigint", "first_page": "int", "pages": "int"},
        )
        partition_id = coalesce(
            col("first_page") + pmod(F.hash("doc_id"), col("pages")), "bucket"
        )
        return (
            df.withColumn("slot", _key_prefix(self.directory.depth))
            .join(broadcast(slots_df), "slot", "left")
            .join(broadcast(overflow_df), "key", "left")
            .select(partition_id.alias("owner"), "key", "text", "doc_id")
            .repartitionById(n_partitions, "owner")
        )


def find_exact_duplicates(
    docs: DataFrame, index_dir: str | None = None, **options
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` per document, where ``keep_id`` is the group's
    largest id. Null and empty texts form one group, long texts are compared in full, and empty input returns no
    rows. Rows with a null id are dropped, duplicate ids count once, and other columns are ignored.

    If ``index_dir`` is set, the documents are added to that index and the result covers every indexed document.
    """
    index = HashIndex(
        docs.sparkSession,
        index_dir or new_intermediate_path(docs.sparkSession, "hash-index"),
        **options,
    )
    index.insert(docs)
    return index.groups()


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one document per ``find_exact_duplicates`` group, preserving all columns."""

    def find_duplicate_ids() -> DataFrame:
        return (
            find_exact_duplicates(docs, **options).filter("NOT kept").select("doc_id")
        )

    return exclude_documents(
        docs,
        materialize_and_clean_up(docs.sparkSession, find_duplicate_ids, "exact-copies"),
    )


def _key_prefix(bits: int) -> Column:
    return shiftright("key", KEY_BITS - bits)
