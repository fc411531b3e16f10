"""Read tickets from a folder of CSV exports whose column order may vary between files.

Files are UTF-8 with a header row, and quotes inside quoted fields are escaped by doubling. An empty field is null,
and a quoted empty field is an empty string. Fields may be multiline, so files are the unit of parallelism. In a
file with CRLF line endings, Spark reads a CRLF inside a field as a single LF.
"""

import csv
import io
import re
import uuid
from functools import reduce
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    regexp_replace,
    replace,
    substr,
    to_json,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from ticketloom.operators.joins import lookup_join
from ticketloom.schemas import EXPORT_METADATA_TYPES, TICKET_COLUMNS
from ticketloom.sources.files import HIDDEN_PATH_PATTERN, list_files, resolve_filesystem
from ticketloom.sources.workspace import materialize

EXPORT_COLUMNS = (*EXPORT_METADATA_TYPES, *TICKET_COLUMNS)
CSV_NAME_PATTERN = r"(?i)\.csv(\.gz|\.bz2)?\z"
# Hidden files, temporary files from incomplete writes, and names that Spark skips or cannot open or decompress.
UNREADABLE_NAME_PATTERN = (
    rf"{HIDDEN_PATH_PATTERN}|(\A|/)_(temporary/|[^/]*\z)|:|\.(?!gz|bz2)(?i:gz|bz2)\z"
)
URI_SCHEME_PATTERN = r"^[\w+.-]+:/*"


def read_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record: ``file_name``, ``fault``, ``record``, export metadata and the raw ticket columns.

    ``fault`` is null for valid records. A malformed record keeps its raw text in ``record``, and a file whose header
    is missing ticket columns produces a single row listing them. If a file has no ``row_id`` or ``exported_at``
    column, these default to a generated ID and the file's modification time.

    Every ``.csv`` file (case-insensitive, optionally compressed) is either parsed once or reported. Files whose
    names start with a dot or an underscore get the fault ``unreadable_name``.
    """
    root, files_df = list_files(spark, folder, with_hidden=True)
    headers_df = materialize(
        _read_headers(files_df.where(col("name").rlike(CSV_NAME_PATTERN)), root),
        "csv-headers",
    )
    valid_df = headers_df.where(isnull("fault"))
    widths = [row.width for row in valid_df.select("width").distinct().collect()] or [
        len(EXPORT_COLUMNS)
    ]
    record_dfs = [
        _read_records(spark, root, valid_df.where(col("width") == width), width)
        for width in widths
    ]
    rejected_df = headers_df.where(isnotnull("fault")).select("file_name", "fault")
    return reduce(DataFrame.unionByName, record_dfs).unionByName(
        rejected_df, allowMissingColumns=True
    )


def _read_headers(files_df: DataFrame, root: str) -> DataFrame:
    """Return each file's column count, rejection reason (if any) and export column positions."""

    @pandas_udf(ArrayType(StringType()))
    def read_header(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: _read_first_record(f"{root}/{quote(name)}") if name else []
        )

    is_unreadable = col("name").rlike(UNREADABLE_NAME_PATTERN)
    missing = array_join(array_except(lit(list(TICKET_COLUMNS)), "header"), ",")
    fault = when(is_unreadable, "unreadable_name").when(
        missing != "", concat(lit("missing_columns: "), missing)
    )
    return files_df.withColumn(
        "header", read_header(when(is_unreadable, "").otherwise(col("name")))
    ).select(
        col("name").alias("file_name"),
        array_size("header").alias("width"),
        fault.alias("fault"),
        transform(
            lit(list(EXPORT_COLUMNS)), lambda name: array_position("header", name) - 1
        ).alias("places"),
    )


def _read_first_record(uri: str) -> list[str]:
    filesystem, path = resolve_filesystem(uri)
    with io.TextIOWrapper(
        filesystem.open_input_stream(path), "utf-8-sig", errors="replace", newline=""
    ) as stream:
        try:
            return next(csv.reader(stream), [])
        except csv.Error:
            return []


def _read_records(
    spark: SparkSession, root: str, headers_df: DataFrame, width: int
) -> DataFrame:
    """Read files with ``width`` columns by position, then map fields to columns using each file's header."""
    positional_columns = [f"cell_{i}" for i in range(width)]
    # Spark holds a scan's file list on the driver anyway. It treats paths as globs, so they must be escaped.
    paths = [
        f"{unquote(root)}/{name}"
        for (name,) in headers_df.select("file_name").collect()
    ]
    raw_df = spark.read.csv(
        [re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path) for path in paths],
        schema=", ".join(f"{name} string" for name in [*positional_columns, "record"]),
        header=True,
        multiLine=True,
        escape='"',
        # If unset, this defaults to NUL, which the parser then drops from fields.
        charToEscapeQuoteEscaping='"',
        # Use a sentinel that matches no field; otherwise Spark also reads quoted empty fields as null.
        nullValue=uuid.uuid4().hex,
        columnNameOfCorruptRecord="record",
    )
    path = url_decode(
        replace(
            regexp_replace("_metadata.file_path", URI_SCHEME_PATTERN, ""),
            lit("+"),
            lit("%2B"),
        )
    )
    records_df = raw_df.select(
        substr(path, lit(len(re.sub(URI_SCHEME_PATTERN, "", unquote(root))) + 2)).alias(
            "file_name"
        ),
        col("_metadata.file_modification_time").alias("modified_at"),
        monotonically_increasing_id().alias("serial"),
        array(*positional_columns).alias("cells"),
        "record",
    )
    joined_df = lookup_join(
        records_df,
        headers_df.select("file_name", "places"),
        ["file_name"],
        "serial",
        "inner",
    )
    positions = {
        name: col("places")[i].cast("int") for i, name in enumerate(EXPORT_COLUMNS)
    }

    def parse_metadata(name: str, default: Column) -> Column:
        value = get("cells", positions[name]).try_cast(EXPORT_METADATA_TYPES[name])
        return when(positions[name] >= 0, value).otherwise(
            default.cast(EXPORT_METADATA_TYPES[name])
        )

    with_metadata_df = joined_df.withColumns(
        {
            "row_id": parse_metadata("row_id", -1 - col("serial")),
            "exported_at": parse_metadata("exported_at", col("modified_at")),
        }
    )
    has_bad_metadata = isnull("row_id") | isnull("exported_at")
    return with_metadata_df.select(
        "file_name",
        when(isnotnull("record"), "malformed_record")
        .when(has_bad_metadata, "unreadable_stamp")
        .alias("fault"),
        coalesce("record", when(has_bad_metadata, to_json("cells"))).alias("record"),
        *EXPORT_METADATA_TYPES,
        *(get("cells", positions[name]).alias(name) for name in TICKET_COLUMNS),
    )
