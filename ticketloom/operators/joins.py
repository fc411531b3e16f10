"""Broadcast and salted joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from ticketloom.concurrency import partition_count_for_size
from ticketloom.sources.tables import create_literal_df

BROADCAST_BYTES = 32 * 2**20
# A key with more rows than this is salted into buckets of about this size, or into MAX_SALT_BUCKETS larger ones.
ROWS_PER_PART = 5_000
MAX_SALT_BUCKETS = 100_000
# Keys are hashed into this many buckets, and each gets the salt count that its hottest key needs. This bounds the
# size of the salt count table regardless of the number of hot keys.
KEY_HASH_BUCKETS = 2**20


def total_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``table`` in bytes."""
    row_size_sql = " + ".join(
        _size_estimate_sql(f"`{field.name}`", field.dataType) for field in table.schema
    )
    return expr(f"coalesce(sum(32L + {row_size_sql}), 0)")


def is_broadcastable(table: DataFrame) -> Column:
    """Return an aggregate expression that checks whether ``table`` is small enough to broadcast."""
    return total_bytes(table) <= BROADCAST_BYTES


def measure_table_bytes(table: DataFrame) -> int:
    """Compute ``total_bytes`` for ``table``. This triggers a full scan."""
    return table.agg(total_bytes(table)).first()[0]


def fits_broadcast(table: DataFrame) -> bool:
    """Scan ``table`` and return whether it is small enough to broadcast."""
    return measure_table_bytes(table) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``table`` if its measured size is within the threshold."""
    return broadcast(table) if fits_broadcast(table) else table


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table with few rows per key: broadcast if it fits, salted otherwise."""
    table_bytes = measure_table_bytes(table)
    if table_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(table), list(join_keys), how)
    return salted_join(
        rows,
        table,
        join_keys,
        salt_by,
        how,
        tasks=partition_count_for_size(rows.sparkSession, table_bytes),
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
    size: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform a left or inner join, salting hot keys (including null) with a hash of ``salt_by``.

    In ``table``, only the rows of hot keys are replicated, once per salt bucket. Detecting hot keys triggers an
    extra, eager scan of the key columns of ``rows``, unless ``size`` names a ``table`` column that holds each key's
    row count. Without ``tasks``, Spark chooses the partition count from the compressed size of both sides.
    """

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        return left.join(right, on, how)

    key_bucket = pmod(xxhash64(*join_keys), lit(KEY_HASH_BUCKETS)).alias("_slot")
    counts_df = (
        table.withColumn("_size", col(size))
        if size
        else rows.groupBy(*join_keys).agg(count("*").alias("_size"))
    )
    required_salts = least(ceil(F.max("_size") / ROWS_PER_PART), lit(MAX_SALT_BUCKETS))
    hot_buckets = (
        counts_df.filter(col("_size") > ROWS_PER_PART)
        .groupBy(key_bucket)
        .agg(required_salts)
        .collect()
    )
    if not hot_buckets:
        return shuffle_join(rows, table, list(join_keys))
    hot_buckets_df = broadcast(
        create_literal_df(
            rows.sparkSession, hot_buckets, {"_slot": "bigint", "_parts": "bigint"}
        )
    )
    num_salts = coalesce("_parts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.select("*", key_bucket).join(hot_buckets_df, "_slot", "left")
        return joined_df.withColumn("_part", salt).drop("_slot", "_parts")

    salted_df = add_salt(rows, pmod(xxhash64(salt_by), num_salts))
    replicated_df = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return shuffle_join(salted_df, replicated_df, [*join_keys, "_part"]).drop("_part")


def _size_estimate_sql(value: str, kind: DataType) -> str:
    """Return a SQL expression that estimates a value's size in bytes in an uncompressed row."""
    if isinstance(kind, StructType):
        size_sql = " + ".join(
            _size_estimate_sql(f"{value}.`{field.name}`", field.dataType)
            for field in kind
        )
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        size_sql = f"8L * array_size({value})"
    elif isinstance(kind, ArrayType):
        size_sql = f"12L * array_size({value}) + octet_length(string({value}))"
    elif isinstance(kind, (BinaryType, StringType)):
        size_sql = f"octet_length(string({value}))"
    else:
        return "8"
    return f"16L + coalesce({size_sql}, 0)"
