"""DuckDB SQL equivalents of the ticket jobs."""

from ticketloom.functions.form import FORM_CHOICES
from ticketloom.functions.text_sql import is_blank, md5_bucket
from ticketloom.plans.requests_sql import FIELD_RULES
from ticketloom.schemas import TICKET_COLUMNS


def _parse_number_sql(expr: str) -> str:
    is_numeric = (
        rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {is_numeric} AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) + 0.0 END"


_PARSED_NUMBERS = {
    "resolution_time_hours": _parse_number_sql("resolution_time_hours"),
    "affected_customers": f"TRY_CAST(trunc({_parse_number_sql('affected_customers')}) AS INT)",
    "financial_impact": _parse_number_sql("translate(financial_impact, '$,', '')"),
}
_PARSED_TIME = r"""CASE WHEN regexp_full_match(
        sys_created_on, ' *(\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}( \d\d:\d\d)?) *')
    THEN try_strptime(
        trim(sys_created_on), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M', '%m/%d/%Y'])
    END"""
_PARSE_EXPRESSIONS = {"sys_created_on": _PARSED_TIME, **_PARSED_NUMBERS}
_CLEAN_EXPRESSIONS = (
    {name: f"coalesce({name}, 'Unknown')" for name in TICKET_COLUMNS}
    | {
        name: f"coalesce({parse_expr}, 0)"
        for name, parse_expr in _PARSED_NUMBERS.items()
    }
    | {"sys_created_on": _PARSED_TIME}
)
_CLEAN_COLUMNS = ", ".join(
    f"{expr} AS {name}" for name, expr in _CLEAN_EXPRESSIONS.items()
)
_SPLIT_BUCKET = md5_bucket("'42:' || coalesce(number, 'Unknown')", 100)
SPLIT_EXPRESSION = f"CASE WHEN {_SPLIT_BUCKET} < 80 THEN 'train' ELSE 'test' END"

CLEAN_TICKETS = f"SELECT row_id, {_CLEAN_COLUMNS} FROM raw_tickets"

TRAINING_TICKETS = f"SELECT * FROM ({CLEAN_TICKETS}) WHERE {SPLIT_EXPRESSION} = 'train'"

CURRENT_RAW_TICKETS = """
SELECT * FROM raw_tickets WHERE number <> ''
QUALIFY row_number() OVER (PARTITION BY number ORDER BY exported_at DESC, row_id DESC) = 1"""

CURRENT_TICKETS = (
    f"SELECT row_id, exported_at, {_CLEAN_COLUMNS} FROM ({CURRENT_RAW_TICKETS})"
)

CELL_QUALITY = " UNION ALL ".join(f"""
    SELECT date_trunc('month', exported_at)::DATE AS export_month, '{name}' AS column_name, count(*) AS cells,
        count(*) FILTER ({name} IS NULL) AS missing,
        count(*) FILTER ({is_blank(name)}) AS blank,
        count(*) FILTER (NOT {is_blank(name)} AND {_PARSE_EXPRESSIONS.get(name, name)} IS NULL) AS unparsed,
        count(*) FILTER (NOT {is_blank(name)} AND {_PARSE_EXPRESSIONS.get(name, name)} IS NOT NULL) AS good
    FROM raw_tickets GROUP BY 1""" for name in TICKET_COLUMNS)

FIRST_ALERT_TICKET = f"""
SELECT row_id, number, contact_type, category, short_description, regulatory_risk
FROM ({CLEAN_TICKETS}) WHERE contact_type = 'ATM Alert' ORDER BY number, row_id LIMIT 1"""

_BAD_VALUES = {name: name for name in FORM_CHOICES} | {
    "affected_customers": "CASE WHEN affected_customers < 0 THEN 'below' ELSE 'above' END",
    "financial_impact": "CASE WHEN financial_impact < 0 THEN 'below' ELSE 'above' END",
    "short_description": "'empty'",
}
OUT_OF_DOMAIN_VALUES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {_BAD_VALUES[name]} AS bad_value, count(*) AS tickets,
        min(row_id) AS first_row_id, max(exported_at) AS last_exported_at
    FROM (SELECT row_id, exported_at, {_CLEAN_EXPRESSIONS[name]} AS {name} FROM raw_tickets)
    WHERE NOT ({rule}) GROUP BY 1, 2""" for name, rule in FIELD_RULES.items())

SPLIT_ASSIGNMENTS = f"""
SELECT row_id, coalesce(number, 'Unknown') AS number, {_SPLIT_BUCKET} AS bucket, {SPLIT_EXPRESSION} AS side FROM raw_tickets"""

DROP_REASONS = f"""
SELECT row_id, side, drop_reason IS NULL AS kept, drop_reason
FROM (
    SELECT row_id, {SPLIT_EXPRESSION} AS side, CASE
        WHEN priority IS NULL THEN 'null_label'
        WHEN priority NOT IN (SELECT priority FROM raw_tickets WHERE {SPLIT_EXPRESSION} = 'train' AND priority IS NOT NULL)
            THEN 'unseen_label'
        WHEN {" OR ".join(f"{parse_expr} IS NULL" for parse_expr in _PARSED_NUMBERS.values())} THEN 'null_feature'
        END AS drop_reason
    FROM raw_tickets)"""
