"""Maintain current tickets and their aggregate totals from a stream of raw exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from ticketloom.operators.joins import broadcast_if_small
from ticketloom.operators.tickets import TicketStore
from ticketloom.sources.store import KeyedTable, Table
from ticketloom.sources.workspace import materialize
from ticketloom.streaming.runtime import start

GROUP_COLUMNS = ("priority", "state")


class ExportStreamProcessor:
    """Maintains the latest version of each ticket, and totals of those versions by priority and state.

    The ticket table is the stream's only state, because a Spark state store would duplicate all of it. A new
    version replaces the old one in the totals, but neither a max timestamp nor a sum of doubles can be retracted
    exactly. Subtotals are therefore stored per export day, and a micro-batch recomputes only the days that gain or
    lose a ticket.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.checkpoint = f"{folder}/checkpoints/exports"
        self.store = TicketStore(spark, folder)
        self.daily = KeyedTable(spark, f"{folder}/daily_ticket_totals", ["export_day"])
        self.totals = Table(spark, f"{folder}/ticket_totals")

    def start(self, exports: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query that updates ``store`` and ``totals``."""
        return start(
            exports,
            lambda batch, _: self._merge(batch),
            self.checkpoint,
            interval,
            stateful=False,
        )

    def _merge(self, batch: DataFrame) -> None:
        self.store.set_aside(batch)
        changes = materialize(self.store.changes(batch), "ticket-changes")
        self.daily.upsert(self._subtotals_after(changes))
        self.totals.replace(
            _aggregate_totals(
                self.daily.read().filter(isnotnull("tickets")), *GROUP_COLUMNS
            )
        )
        # Upsert the tickets last, so that a batch replayed before this write detects the same changes.
        self.store.tickets.upsert(changes)

    def _subtotals_after(self, changes: DataFrame) -> DataFrame:
        """Recompute subtotals for the days affected by ``changes``. A day with no tickets gets one row of nulls."""
        tickets = self.store.tickets
        day = to_date("exported_at")
        current = changes
        affected = (
            changes.unionByName(tickets.matching(changes))
            if tickets.exists()
            else changes
        )
        days = materialize(
            affected.select(day.alias("export_day")).distinct(), "export-days"
        )
        if tickets.exists():
            # A literal lower bound lets the scan skip older data. The distinct days are few enough to broadcast.
            lower_bound = lit(
                days.agg(F.min("export_day").cast("string")).first()[0]
            ).cast("timestamp_ntz")
            stored = tickets.read().filter(col("exported_at") >= lower_bound)
            stored = stored.join(broadcast(days), day == col("export_day"), "semi")
            current = stored.join(
                broadcast_if_small(changes.select("number")), "number", "anti"
            ).unionByName(changes)
        facts = current.withColumns(
            {
                "export_day": day,
                "tickets": lit(1),
                "last_exported_at": col("exported_at"),
            }
        )
        return days.join(
            _aggregate_totals(facts, "export_day", *GROUP_COLUMNS), "export_day", "left"
        )


def _aggregate_totals(facts: DataFrame, *group_columns: str) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("tickets", "affected_customers", "financial_impact")
    )
    return facts.groupBy(*group_columns).agg(
        *sums, F.max("last_exported_at").alias("last_exported_at")
    )
