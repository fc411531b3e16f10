"""Load, clean, merge and audit ticket exports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from ticketloom.operators.audits import (
    profile_cell_quality,
    summarise_form_violations,
    with_drop_reason,
)
from ticketloom.operators.tickets import (
    TicketStore,
    clean_tickets,
    get_first_ticket,
    filter_by_channel,
    with_split,
)
from ticketloom.schemas import REPORTED_FIELDS, UNKNOWN
from ticketloom.sources.csv_exports import read_csv_exports
from ticketloom.sources.store import Table
from ticketloom.sources.tables import read_table, repartition_small_scan
from ticketloom.sources.workbooks import (
    audit_headers,
    decode_sheets,
    extract_ticket_rows,
)
from ticketloom.sources.workspace import (
    leaves_no_intermediates,
    materialize,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

ALERT_CHANNEL = "ATM Alert"
CLEAN_FOLDER = "clean_tickets"


def split_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Clean a scan of raw tickets and add the train/test split columns ``bucket`` and ``side``."""
    return with_split(clean_tickets(repartition_small_scan(raw_tickets)))


def ingest_workbooks(workbooks: DataFrame, out_dir: str) -> DataFrame:
    """Write cleaned tickets from valid workbooks, and quarantine invalid workbooks with the rejection reason."""
    spark = workbooks.sparkSession
    sheets = materialize(decode_sheets(workbooks), "sheets")
    Table(spark, f"{out_dir}/rejected_workbooks").replace(
        audit_headers(sheets).filter(col("verdict") != "ok")
    )
    return Table(spark, f"{out_dir}/{CLEAN_FOLDER}").replace(
        clean_tickets(extract_ticket_rows(sheets))
    )


@leaves_no_intermediates
def ingest_csv_exports(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write cleaned tickets from a folder of CSV files, and quarantine bad records with their source file name."""
    records = materialize(read_csv_exports(spark, folder), "csv-records")
    quarantine_columns = ["file_name", "fault", "record"]
    Table(spark, f"{out_dir}/rejected_records").replace(
        records.filter(isnotnull("fault")).select(*quarantine_columns)
    )
    return Table(spark, f"{out_dir}/{CLEAN_FOLDER}").replace(
        clean_tickets(records.filter(isnull("fault")).drop(*quarantine_columns))
    )


@leaves_no_intermediates
def ticket_workbook_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the workbooks uploaded by branches and write the cleaned tickets.

    Returns one row per non-empty row of each workbook's first sheet, keyed by ``workbook_id`` and ``sheet_row``. A
    workbook that is unreadable or missing a ticket column goes to ``rejected_workbooks`` instead of failing the load.
    """
    return ingest_workbooks(
        read_table(spark, data_dir, "ticket_workbooks"),
        resolve_output_folder(spark, out_dir),
    )


def workbook_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded workbook's header against the ticket schema, so that branches know what to fix.

    The ``verdict`` is ``ok``, ``missing_columns`` or ``unreadable``. Column names must match exactly. ``in_order``
    indicates whether a loader that maps columns by position would read the sheet correctly.
    """
    sheets = decode_sheets(
        read_table(spark, data_dir, "ticket_workbooks"), with_tickets=False
    )
    return audit_headers(sheets).drop("error")


def ticket_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw export rows and write the typed ticket table for downstream jobs.

    Every raw row is kept under its ``row_id``, including duplicates. See ``clean_tickets`` for the cleaning rules.
    """
    raw_tickets = read_table(spark, data_dir, "raw_tickets").drop("exported_at")
    return Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/{CLEAN_FOLDER}"
    ).replace(clean_tickets(repartition_small_scan(raw_tickets)))


def ticket_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values imputed during cleaning, to help detect broken exports.

    Returns one row per export month and ticket column, with counts of missing, blank, unparsed and good values.
    """
    return profile_cell_quality(
        repartition_small_scan(read_table(spark, data_dir, "raw_tickets"))
    )


@leaves_no_intermediates
def ticket_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recent_from: str = "2024-12-01",
) -> DataFrame:
    """Upsert cleaned tickets, keeping the latest exported version of each ticket number.

    Rows exported before ``recent_from`` are merged first, followed by the rest, as in a nightly incremental load. The
    result does not depend on the cutoff. Rows without a ticket number are written to ``unnumbered_rows``.
    """
    raw_tickets = read_table(spark, data_dir, "raw_tickets")
    is_recent = col("exported_at") >= lit(recent_from).cast("timestamp_ntz")
    store = TicketStore(spark, resolve_output_folder(spark, out_dir))
    store.merge(raw_tickets.filter(~is_recent))
    store.merge(raw_tickets.filter(is_recent))
    return store.tickets.read()


def channel_sample_ticket(
    spark: SparkSession, data_dir: str, channel: str = ALERT_CHANNEL
) -> DataFrame:
    """Return a channel's lowest-numbered ticket as a deterministic sample.

    The result is empty if the channel has no tickets.
    """
    tickets = clean_tickets(
        filter_by_channel(read_table(spark, data_dir, "raw_tickets"), channel)
    )
    return get_first_ticket(tickets.select("row_id", "number", *REPORTED_FIELDS))


def ticket_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values in the classifier's training data that fail the form's validation rules.

    Returns one row per column and invalid value, with the ticket count and the first matching row ID. Out-of-range
    numbers are reported as ``below`` or ``above``, and an empty description as ``empty``.
    """
    return summarise_form_violations(
        clean_tickets(
            repartition_small_scan(read_table(spark, data_dir, "raw_tickets"))
        )
    )


def ticket_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ticket row to the train or test set in an 80/20 split.

    The split is based on a hash of the ticket number, so versions of the same ticket cannot leak between the train
    and test sets.
    """
    ticket_numbers = read_table(spark, data_dir, "raw_tickets").select(
        "row_id", "number"
    )
    return with_split(ticket_numbers.fillna(UNKNOWN))


def unscorable_row_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag rows that would train the classifier on imputed rather than observed values.

    ``drop_reason`` is ``null_label``, ``unseen_label`` or ``null_feature``, whichever applies first. Row counts per
    reason are logged and written to ``drop_counts``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    flagged_tickets = with_drop_reason(
        with_split(repartition_small_scan(read_table(spark, data_dir, "raw_tickets")))
    )
    filter_results = Table(spark, f"{out_dir}/row_verdicts").replace(
        flagged_tickets.select("row_id", "side", "kept", "drop_reason")
    )
    drop_counts = (
        filter_results.filter(~col("kept"))
        .groupBy("drop_reason")
        .agg(count("*").alias("rows"))
    )
    log.info(
        "dropped rows: %s",
        dict(Table(spark, f"{out_dir}/drop_counts").replace(drop_counts).collect()),
    )
    return filter_results
