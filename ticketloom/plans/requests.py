"""Validate triage form submissions and map them to the ticket schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketloom.operators.requests import (
    accepted_requests,
    complete_requests,
    validate_requests,
)
from ticketloom.sources.store import Table
from ticketloom.sources.tables import read_feed, read_table
from ticketloom.sources.workspace import resolve_output_folder


def request_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate form submissions and write accepted and rejected requests to separate tables.

    Returns one row per request. ``failed_fields`` lists every field that is null or fails validation, in form order.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    validated = validate_requests(read_table(spark, data_dir, "triage_requests"))

    def write_requests(table_name: str, accepted: bool) -> DataFrame:
        requests = validated.filter(col("accepted") == accepted).dropDuplicates(
            ["request_id"]
        )
        return (
            Table(spark, f"{out_dir}/{table_name}")
            .replace(requests)
            .select("request_id", "accepted", "failed_fields")
        )

    return write_requests("accepted_requests", True).union(
        write_requests("rejected_requests", False)
    )


def request_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map valid requests to the ticket schema so that the classifier can score them.

    Form values are preserved, and the remaining ticket columns are filled with fixed defaults.
    """
    return complete_requests(
        accepted_requests(read_feed(spark, data_dir, "triage_requests"))
    )
