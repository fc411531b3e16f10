"""Read input tables from a data folder, where table ``name`` is the Parquet file or folder ``name.parquet``."""

import json
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from ticketloom.schemas import FEED_IDS, TABLE_TYPES, conform_to_schema, to_ddl
from ticketloom.sources.workspace import resolve_hadoop_path

SPLIT_SIZE_BYTES = 128 * 2**20


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and conform it to its declared schema. Raises if columns are missing."""
    return conform_to_schema(
        spark.read.parquet(get_table_path(data_dir, name)), TABLE_TYPES[name]
    )


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an at-least-once feed and deduplicate it on its ID column."""
    return read_table(spark, data_dir, name).dropDuplicates([FEED_IDS[name]])


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores, since its few files may have only one row group each.

    Scans with at least one file per core, or more than one split per core, are never shuffled.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        0 < len(paths) < cores
        and sum(_get_file_size(spark, path) for path in paths)
        <= cores * SPLIT_SIZE_BYTES
    )
    return df.repartition(cores) if is_small else df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of settings or results as a local relation, so reading it needs no Python worker."""
    schema = StructType.fromDDL(to_ddl(column_types))
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Inline a bounded list of JSON-serializable rows as one SQL literal, for plans that must stay in the JVM."""
    records_json = json.dumps(
        [dict(zip(column_types, row, strict=True)) for row in rows]
    )
    schema = ArrayType(StructType.fromDDL(to_ddl(column_types)))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(records_json), schema))
    )


def _get_file_size(spark: SparkSession, uri: str) -> int:
    filesystem, path = resolve_hadoop_path(spark, unquote(uri))
    return filesystem.getFileStatus(path).getLen()
