"""Validate triage form requests and convert them to the ticket schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ticketloom.functions.form import failed_fields
from ticketloom.schemas import TICKET_COLUMNS

# Defaults for the ticket columns that are not on the form. The priority is only a placeholder.
TICKET_DEFAULTS = {
    "number": "INC_TEST",
    "priority": "Low",
    "state": "New",
    "close_code": "N/A",
    "close_notes": "N/A",
    "assigned_to": "System",
    "subcategory": "Subcat",
    "resolution_time_hours": 0.0,
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``failed_fields``, listing the form fields that fail validation, and an ``accepted`` flag."""
    return requests.withColumn("failed_fields", failed_fields()).withColumn(
        "accepted", col("failed_fields") == ""
    )


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that pass all form validation rules."""
    return requests.filter(failed_fields() == "")


def complete_requests(requests: DataFrame) -> DataFrame:
    """Expand the eight form values to ``request_id`` and the 18 ticket columns."""
    derived_cols = {
        "sys_created_on": col("submitted_at"),
        "service_offering": col("category"),
    }
    default_cols = {name: lit(value) for name, value in TICKET_DEFAULTS.items()}
    return requests.withColumns(derived_cols | default_cols).select(
        "request_id", *TICKET_COLUMNS
    )
