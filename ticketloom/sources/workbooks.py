"""Read ticket rows from uploaded Excel workbooks.

Workbooks are not splittable, so files are the unit of parallelism; the format limits a sheet to about a million
rows. Python tasks only decode cells. Header validation and value cleaning use column expressions.
"""

import math
from collections.abc import Iterator
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    col,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketloom.schemas import TICKET_COLUMNS
from ticketloom.sources.files import read_files
from ticketloom.sources.tables import repartition_small_scan
from ticketloom.sources.xlsx import DECODING_ERRORS, NumericCell, iter_first_sheet_rows

HEADER_ROW = 1
EXCEL_EPOCH = datetime(1899, 12, 30)
CREATED_AT_INDEX = TICKET_COLUMNS.index("sys_created_on")
ROWS_PER_BATCH = 4096
SHEET_SCHEMA = "workbook_id bigint, file_name string, sheet_row int, cells array<string>, data_rows bigint, error string"


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the .xlsx files under ``folder`` as ``workbook_id``, ``file_name`` and ``file_bytes``."""
    return read_files(spark, folder, ".xlsx").select(
        xxhash64("name").alias("workbook_id"),
        col("name").alias("file_name"),
        col("content").alias("file_bytes"),
    )


def decode_sheets(workbooks: DataFrame, with_tickets: bool = True) -> DataFrame:
    """Decode the first sheet of each workbook for ``audit_headers`` and ``extract_ticket_rows``.

    Each workbook produces one header record. If ``with_tickets`` is set, a readable workbook with all ticket
    columns also produces one record per ticket, with ``cells`` in ``TICKET_COLUMNS`` order.
    """
    schema = StructType.fromDDL(SHEET_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = []
        for batch in batches:
            for workbook in zip(*batch.columns):
                records += _decode_workbook(
                    *(value.as_py() for value in workbook), with_tickets
                )
                if len(records) >= ROWS_PER_BATCH:
                    yield from pa.Table.from_pylist(records, arrow_schema).to_batches(
                        ROWS_PER_BATCH
                    )
                    records = []
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return repartition_small_scan(
        workbooks.select("workbook_id", "file_name", "file_bytes")
    ).mapInArrow(decode_batches, schema)


def audit_headers(sheets: DataFrame) -> DataFrame:
    """Return one row per workbook with its ``verdict``, any header mismatches, and the ``error`` if unreadable."""
    header = col("cells")
    expected = lit(list(TICKET_COLUMNS))
    missing = array_join(array_except(expected, header), ",")
    verdict = (
        when(header.isNull(), "unreadable")
        .when(missing != "", "missing_columns")
        .otherwise("ok")
    )
    return sheets.where(col("sheet_row") == HEADER_ROW).select(
        "workbook_id",
        "file_name",
        verdict.alias("verdict"),
        missing.alias("missing_columns"),
        array_join(
            F.filter(header, lambda name: ~array_contains(expected, name)), ","
        ).alias("extra_columns"),
        (F.slice(header, 1, len(TICKET_COLUMNS)) == expected).alias("in_order"),
        "data_rows",
        "error",
    )


def extract_ticket_rows(sheets: DataFrame) -> DataFrame:
    """Return ``workbook_id``, ``sheet_row`` and the 18 ticket columns as strings."""
    cells = (col("cells")[i].alias(name) for i, name in enumerate(TICKET_COLUMNS))
    return sheets.where(col("sheet_row") > HEADER_ROW).select(
        "workbook_id", "sheet_row", *cells
    )


def _decode_workbook(
    workbook_id: int, file_name: str, content: bytes, with_tickets: bool
) -> list[dict]:
    """Decode a workbook into records, buffering them so that a file that fails partway produces no tickets."""
    header_record = {
        "workbook_id": workbook_id,
        "file_name": file_name,
        "sheet_row": HEADER_ROW,
    }
    header, column_numbers, tickets, data_row_count = [], [], [], 0
    try:
        for row_number, cells in iter_first_sheet_rows(content):
            if row_number == HEADER_ROW:
                header = [
                    cells.get(column + 1) for column in range(max(cells, default=0))
                ]
                if with_tickets and set(header).issuperset(TICKET_COLUMNS):
                    column_numbers = [header.index(name) + 1 for name in TICKET_COLUMNS]
                continue
            data_row_count += bool(cells)
            values = [cells.get(column) for column in column_numbers]
            if any(values):
                values[CREATED_AT_INDEX] = _format_excel_timestamp(
                    values[CREATED_AT_INDEX]
                )
                tickets.append(
                    {
                        "workbook_id": workbook_id,
                        "sheet_row": row_number,
                        "cells": values,
                    }
                )
    except DECODING_ERRORS as error:
        return [header_record | {"error": repr(error)}]
    return [header_record | {"cells": header, "data_rows": data_row_count}, *tickets]


def _format_excel_timestamp(cell: str | None) -> str | None:
    """Format an Excel serial date as an ISO timestamp, rounded to the second. Non-numeric cells are unchanged."""
    if not isinstance(cell, NumericCell):
        return cell
    try:
        return (
            EXCEL_EPOCH + timedelta(seconds=math.floor(float(cell) * 86_400 + 0.5))
        ).isoformat()
    except (OverflowError, ValueError):
        return None
