import gzip

from tests.support.awkward_rows import EDGE_CASE_ROWS
from tests.support.tables import assert_matches_sql, collect_dicts, write_table
from ticketloom.plans.tickets import ingest_csv_exports
from ticketloom.plans.tickets_sql import CLEAN_TICKETS
from ticketloom.schemas import TICKET_COLUMNS
from ticketloom.sources.csv_exports import EXPORT_COLUMNS
from ticketloom.sources.store import Table


def csv_bytes(
    columns: tuple[str, ...], rows: list[dict], line_terminator: str = "\n"
) -> bytes:
    def quote_field(value: object) -> str:
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    lines = [
        ",".join(columns),
        *(",".join(quote_field(row.get(name)) for name in columns) for row in rows),
    ]
    return "".join(line + line_terminator for line in lines).encode()


def test_ingest_produces_clean_tickets_for_any_column_order(spark, tmp_path):
    rows = EDGE_CASE_ROWS["raw_tickets"]
    write_table(tmp_path, "raw_tickets", rows)
    export_dir = tmp_path / "exports" / "march 2024+"
    export_dir.mkdir(parents=True)
    (export_dir / "plain.csv").write_bytes(
        "\ufeff".encode() + csv_bytes(EXPORT_COLUMNS, rows[:30])
    )
    (export_dir / "reversed.csv.gz").write_bytes(
        gzip.compress(csv_bytes(EXPORT_COLUMNS[::-1], rows[30:60]))
    )
    (export_dir.parent / "wider.csv").write_bytes(
        csv_bytes(("remark", *EXPORT_COLUMNS), rows[60:])
    )

    tickets_df = ingest_csv_exports(spark, str(export_dir.parent), f"{tmp_path}/out")
    assert_matches_sql(tickets_df.drop("exported_at"), tmp_path, CLEAN_TICKETS)
    assert {row["exported_at"] for row in collect_dicts(tickets_df)} == {
        row["exported_at"] for row in rows
    }
    assert Table(spark, f"{tmp_path}/out/rejected_records").read().isEmpty()


def test_invalid_records_and_headers_are_quarantined_with_file_name(spark, tmp_path):
    valid_row = {"row_id": 1, "exported_at": "2024-01-01 02:00:00", "number": "A"}
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    # The truncated record and the unparseable row ID are synthetic.
    (export_dir / "torn.csv").write_bytes(
        csv_bytes(EXPORT_COLUMNS, [valid_row, valid_row | {"row_id": "x"}])
        + b"2,too short\n"
    )
    (export_dir / "narrow.csv").write_bytes(csv_bytes(EXPORT_COLUMNS[:-1], [valid_row]))
    (export_dir / "unstamped.csv").write_bytes(
        csv_bytes(TICKET_COLUMNS, [{"number": "B"}, {"number": "C"}], "\r\n")
    )

    tickets = collect_dicts(
        ingest_csv_exports(spark, str(export_dir), f"{tmp_path}/out")
    )
    assert sorted(row["number"] for row in tickets) == ["A", "B", "C"]
    assert len({row["row_id"] for row in tickets}) == 3 and all(
        row["exported_at"] for row in tickets
    )
    rejected = collect_dicts(Table(spark, f"{tmp_path}/out/rejected_records").read())
    assert sorted(
        (row["file_name"].rpartition("/")[2], row["fault"]) for row in rejected
    ) == [
        ("narrow.csv", "missing_columns: regulatory_risk"),
        ("torn.csv", "malformed_record"),
        ("torn.csv", "unreadable_stamp"),
    ]


def test_every_csv_file_is_loaded_or_quarantined_regardless_of_name(spark, tmp_path):
    loaded_files = ["a.csv", "C.CSV", "_branch/d.csv", "50% [of] {é}*.csv"]
    rejected_files = ["_b.csv", ".old/e.csv"]
    for name in [*loaded_files, *rejected_files, "notes.txt"]:
        (path := tmp_path / "my exports" / name).parent.mkdir(exist_ok=True)
        path.write_bytes(csv_bytes(TICKET_COLUMNS, [{"number": name}]))

    tickets = collect_dicts(
        ingest_csv_exports(spark, f"{tmp_path}/my exports", f"{tmp_path}/out")
    )
    assert sorted(row["number"] for row in tickets) == sorted(loaded_files)
    rejected = collect_dicts(Table(spark, f"{tmp_path}/out/rejected_records").read())
    assert {row["file_name"]: row["fault"] for row in rejected} == dict.fromkeys(
        rejected_files, "unreadable_name"
    )


def test_directory_without_csv_files_returns_no_tickets(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    assert ingest_csv_exports(spark, f"{tmp_path}/exports", f"{tmp_path}/out").isEmpty()
