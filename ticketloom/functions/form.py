"""Validation rules for the triage form."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnull, when

# Allowed values for each choice field.
FORM_CHOICES = {
    "contact_type": (
        "ATM Alert",
        "Phone",
        "Mobile App",
        "Branch Escalation",
        "Internal Portal",
        "Email",
    ),
    "category": (
        "ATM Services",
        "Credit Card Operations",
        "Loan Management System",
        "Regulatory Reporting",
        "Mobile Banking",
        "Payment Processing",
        "Fraud Detection System",
        "Core Banking System",
        "Internet Banking",
        "Customer Data Management",
    ),
    "impact": ("Low", "Medium", "High"),
    "urgency": ("Low", "Medium", "High"),
    "regulatory_risk": ("No", "Yes"),
}
# Inclusive (min, max) bounds for each numeric field.
NUMERIC_RANGES = {
    "affected_customers": (0, 1_000_000),
    "financial_impact": (0, 100_000_000),
}
FORM_FIELDS = (*FORM_CHOICES, *NUMERIC_RANGES, "short_description")


def fault(field: str) -> Column:
    """Return the validation error for a non-null field: the invalid choice, ``below``, ``above`` or ``empty``.

    Valid values yield null. Spark orders NaN after every number, so NaN is reported as ``above``.
    """
    value = col(field)
    if field in FORM_CHOICES:
        return when(~value.isin(*FORM_CHOICES[field]), value)
    if field in NUMERIC_RANGES:
        min_value, max_value = NUMERIC_RANGES[field]
        return when(value < min_value, "below").when(value > max_value, "above")
    return when(value == "", "empty")


def failed_fields() -> Column:
    """Return the comma-separated names of null or invalid fields, or an empty string if all are valid."""
    return concat_ws(
        ",",
        *(when(isnull(name) | fault(name).isNotNull(), name) for name in FORM_FIELDS),
    )
