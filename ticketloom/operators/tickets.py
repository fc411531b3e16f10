"""Clean raw tickets, assign train/test splits, and maintain the current version of each ticket."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from ticketloom.concurrency import run_concurrently
from ticketloom.functions.parsing import (
    parse_count,
    parse_money,
    parse_number,
    parse_time,
)
from ticketloom.functions.text import md5_bucket, null_to_empty
from ticketloom.operators.joins import salted_join
from ticketloom.operators.ranking import latest, filter_new_or_updated
from ticketloom.schemas import TICKET_COLUMNS, UNKNOWN, require_columns
from ticketloom.sources.store import KeyedTable

NUMBER_PARSERS = {
    "resolution_time_hours": parse_number,
    "affected_customers": parse_count,
    "financial_impact": parse_money,
}
PARSERS = {"sys_created_on": parse_time, **NUMBER_PARSERS}
# Ordering columns for the exported versions of a ticket. The highest version is the current one.
TICKET_VERSION = ("exported_at", "row_id")
SPLIT_SEED = 42
TRAIN_PERCENT = 80


def clean_tickets(raw_df: DataFrame) -> DataFrame:
    """Parse the 18 raw string ticket columns, resolved by name, into their types. Other columns come first, unchanged.

    Null text becomes ``Unknown``. Null or unparseable numbers become 0, and null or unparseable timestamps are null.
    """
    require_columns(raw_df, TICKET_COLUMNS)

    def clean_column(name: str) -> Column:
        if name in NUMBER_PARSERS:
            return coalesce(PARSERS[name](col(name).cast("string")), lit(0))
        if name in PARSERS:
            return PARSERS[name](col(name).cast("string"))
        return coalesce(name, lit(UNKNOWN))

    passthrough_cols = [name for name in raw_df.columns if name not in TICKET_COLUMNS]
    return raw_df.select(
        *passthrough_cols, *(clean_column(name).alias(name) for name in TICKET_COLUMNS)
    )


def filter_by_channel(tickets: DataFrame, channel: str | None) -> DataFrame:
    """Return tickets whose ``contact_type`` exactly matches ``channel``, or all tickets if ``channel`` is None."""
    return (
        tickets if channel is None else tickets.filter(col("contact_type") == channel)
    )


def get_first_ticket(tickets: DataFrame) -> DataFrame:
    """Return the first row, if any, ordered by ticket number and then ``row_id``."""
    return tickets.orderBy("number", "row_id").limit(1)


def with_split(
    tickets: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add ``bucket`` (0 to 99) and ``side`` (``train`` or ``test``) based on a hash of the ticket number.

    Unlike ``randomSplit``, this keeps all versions of a ticket in the same split and is independent of partitioning.
    """
    bucket = md5_bucket(concat(lit(f"{seed}:"), coalesce("number", lit(UNKNOWN))), 100)
    return tickets.withColumn("bucket", bucket).withColumn(
        "side", side(col("bucket") < train_percent)
    )


def side(is_train: Column) -> Column:
    """Return the split name: ``train`` where ``is_train`` is true, otherwise ``test``."""
    return when(is_train, "train").otherwise("test")


def is_training() -> Column:
    """Return whether ``with_split`` assigned a row to the training split."""
    return col("side") == "train"


def has_ticket_number() -> Column:
    """Return whether a raw row has a non-empty ticket number."""
    return null_to_empty("number") != ""


def get_latest_versions(raw_df: DataFrame) -> DataFrame:
    """Return the latest exported row for each ticket number, dropping rows without a number."""
    return latest(raw_df.filter(col("number") != ""), ["number"], TICKET_VERSION)


def with_ticket_fields(
    df: DataFrame, raw_tickets: DataFrame, fields: list[str], row_key: str
) -> DataFrame:
    """Join text ``fields`` from the latest version of each row's ticket, using ``Unknown`` if null or unmatched."""
    tickets = get_latest_versions(
        raw_tickets.select("number", *TICKET_VERSION, *fields)
    ).drop(*TICKET_VERSION)
    return salted_join(df, tickets, ["number"], row_key).fillna(UNKNOWN, fields)


class TicketStore:
    """Storage for the current version of each ticket, with a quarantine table for rows that could not be merged."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tickets = KeyedTable(
            spark, f"{folder}/current_tickets", ["number"], sort_by=["exported_at"]
        )
        self.quarantine = KeyedTable(spark, f"{folder}/unnumbered_rows", ["row_id"])

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert raw export rows. Older versions never overwrite newer ones, so replayed or late batches are safe."""
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.set_aside(batch_df),
            lambda: self.tickets.upsert(self.changes(batch_df)),
        )

    def set_aside(self, batch_df: DataFrame) -> None:
        """Quarantine the rows in a batch that have no ticket number."""
        self.quarantine.upsert(batch_df.filter(~has_ticket_number()))

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the cleaned rows in a batch that insert a new ticket or update a stored one."""
        versions_df = get_latest_versions(batch_df)
        if self.tickets.exists():
            versions_df = filter_new_or_updated(
                versions_df, self.tickets.matching(batch_df), ["number"], TICKET_VERSION
            )
        return clean_tickets(versions_df)
