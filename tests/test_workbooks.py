from datetime import datetime

import pytest

from tests.support.tables import assert_rows_equal, collect_dicts, write_table
from tests.support.workbooks import RawCell, build_workbook
from ticketloom.plans.tickets import (
    ingest_workbooks,
    ticket_workbook_ingest,
    workbook_schema_audit,
)
from ticketloom.schemas import TICKET_COLUMNS
from ticketloom.sources.store import Table
from ticketloom.sources.workbooks import read_workbook_folder

HEADER = list(TICKET_COLUMNS)
SHUFFLED_HEADER = ["remark", *[None] * 9, *reversed(HEADER), "number", 7]
ERROR = RawCell('t="e"><v>#N/A</v>')
RICH_TEXT_CELL = RawCell(
    't="inlineStr"><is><r><t> Card </t></r><r><rPr/><t>stuck</t></r><rPh><t>hint</t></rPh></is>'
)


def row(header: list, **cells: object) -> list:
    return [cells.pop(name, None) for name in header]


# The malformed files are synthetic test data.
FILES = {
    "plain.xlsx": build_workbook(
        [
            HEADER,
            row(
                HEADER,
                number="A",
                sys_created_on=45361.104166666,
                short_description=RICH_TEXT_CELL,
                financial_impact=12.5,
            ),
            [],
            row(HEADER, number="", priority=ERROR),
            row(
                HEADER,
                number=17,
                sys_created_on="45361",
                short_description="a\r\nb",
                financial_impact="$1,200",
            ),
        ]
    ),
    "_branch/shuffled.xlsx": build_workbook(
        [
            SHUFFLED_HEADER,
            row(SHUFFLED_HEADER, number="B", sys_created_on=1e300)[:-2] + ["second"],
            row(SHUFFLED_HEADER, remark="only"),
        ]
    ),
    "miscased.xlsx": build_workbook([["Number", *HEADER[1:-1]], ["C"]]),
    "headless.xlsx": build_workbook([[], HEADER]),
    "cut-sheet.xlsx": build_workbook([HEADER, ["D"], ["E"]], cut_sheet=30),
    "cut-file.xlsx": build_workbook([HEADER, ["F"]])[:200],
    "empty.xlsx": b"",
}
EXPECTED_TICKETS = [
    (2, "A", datetime(2024, 3, 10, 2, 30), " Card stuck", 12.5),
    (5, "17", None, "a\r\nb", 1200.0),
    (2, "B", None, "Unknown", 0.0),
]
COMPARED_COLUMNS = (
    "sheet_row",
    "number",
    "sys_created_on",
    "short_description",
    "financial_impact",
)


@pytest.fixture
def uploads(tmp_path) -> str:
    rows = [
        {"workbook_id": i, "file_name": name, "file_bytes": FILES[name]}
        for i, name in enumerate(FILES)
    ]
    write_table(tmp_path, "ticket_workbooks", rows)
    return str(tmp_path)


def test_schema_audit_reports_header_errors_per_workbook(spark, uploads):
    assert_rows_equal(
        workbook_schema_audit(spark, uploads).drop("file_name"),
        [
            (0, "ok", "", "", True, 2),
            (1, "ok", "", "remark,7", False, 2),
            (2, "missing_columns", "number,regulatory_risk", "Number", False, 1),
            (3, "missing_columns", ",".join(HEADER), "", False, 1),
            *(
                (workbook_id, "unreadable", None, None, None, None)
                for workbook_id in (4, 5, 6)
            ),
        ],
    )


def test_ingest_cleans_valid_workbooks_and_quarantines_invalid_ones(
    spark, uploads, tmp_path
):
    assert_rows_equal(
        ticket_workbook_ingest(spark, uploads, f"{tmp_path}/out").select(
            *COMPARED_COLUMNS
        ),
        EXPECTED_TICKETS,
    )
    rejected = collect_dicts(Table(spark, f"{tmp_path}/out/rejected_workbooks").read())
    assert sorted(entry["workbook_id"] for entry in rejected) == [2, 3, 4, 5, 6]
    assert all(entry["error"] or entry["missing_columns"] for entry in rejected)


def test_directory_ingest_matches_table_ingest(spark, tmp_path):
    for name, content in FILES.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    tickets = ingest_workbooks(
        read_workbook_folder(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
    )
    assert_rows_equal(tickets.select(*COMPARED_COLUMNS), EXPECTED_TICKETS)
    assert Table(spark, f"{tmp_path}/out/rejected_workbooks").read().count() == 5


def test_ingested_row_counts_match_schema_audit(spark, data_dir):
    row_counts = dict(
        ticket_workbook_ingest(spark, data_dir).groupBy("workbook_id").count().collect()
    )
    audits = collect_dicts(
        workbook_schema_audit(spark, data_dir).filter(
            "verdict = 'ok' AND data_rows > 0"
        )
    )
    assert row_counts == {audit["workbook_id"]: audit["data_rows"] for audit in audits}
