"""DuckDB SQL equivalents of the request jobs."""

from ticketloom.functions.form import FORM_CHOICES

FIELD_RULES = {
    name: f"{name} IN {options}" for name, options in FORM_CHOICES.items()
} | {
    "affected_customers": "affected_customers BETWEEN 0 AND 1000000",
    "financial_impact": "financial_impact BETWEEN 0 AND 100000000",
    "short_description": "short_description <> ''",
}
_FAILURES = ", ".join(
    f"CASE WHEN ({rule}) IS NOT TRUE THEN '{name}' END"
    for name, rule in FIELD_RULES.items()
)

REQUESTS = "SELECT DISTINCT * FROM triage_requests"

REQUEST_VALIDATION_RESULTS = f"""
SELECT request_id, failed_fields = '' AS accepted, failed_fields
FROM (SELECT request_id, concat_ws(',', {_FAILURES}) AS failed_fields FROM ({REQUESTS}))"""

COMPLETED_REQUESTS = f"""
SELECT request_id, 'INC_TEST' AS number, submitted_at AS sys_created_on, contact_type, 'Low' AS priority,
    short_description, category AS service_offering, 'New' AS state, 'N/A' AS close_code, 'N/A' AS close_notes,
    'System' AS assigned_to, category, 'Subcat' AS subcategory, impact, urgency,
    0::DOUBLE AS resolution_time_hours, affected_customers, financial_impact, regulatory_risk
FROM ({REQUESTS})
WHERE {" AND ".join(FIELD_RULES.values())}"""
