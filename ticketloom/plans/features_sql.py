"""DuckDB SQL reference queries for the feature jobs."""

from ticketloom.functions.text_sql import lower
from ticketloom.operators.features import CATEGORY_FEATURES, NUMERIC_FEATURES
from ticketloom.plans.requests_sql import COMPLETED_REQUESTS, REQUESTS
from ticketloom.plans.tickets_sql import (
    CLEAN_TICKETS,
    SPLIT_EXPRESSION,
    TRAINING_TICKETS,
)

PRIORITY_LABELS = f"""
SELECT *, coalesce(label <> label_on_all, false) AS misnamed
FROM (
    SELECT *,
        CASE WHEN train_rows > 0 THEN (row_number() OVER (ORDER BY train_rows DESC, priority) - 1)::INT END AS label,
        (row_number() OVER (ORDER BY all_rows DESC, priority) - 1)::INT AS label_on_all
    FROM (
        SELECT priority, count(*) FILTER ({SPLIT_EXPRESSION} = 'train') AS train_rows, count(*) AS all_rows
        FROM ({CLEAN_TICKETS}) GROUP BY priority))"""

_KNOWN_VALUES = ", ".join(
    f"(SELECT list(value ORDER BY n DESC, value) FROM (SELECT {name}, count(*) FROM training GROUP BY 1) t(value, n))"
    f" AS {name}_values"
    for name in CATEGORY_FEATURES
)
_INDICES = ", ".join(
    f"coalesce(list_position({name}_values, {name}) - 1, len({name}_values), 0)::INT AS {name}_idx"
    for name in CATEGORY_FEATURES
)
REQUEST_CATEGORY_INDICES = f"""
WITH training AS ({TRAINING_TICKETS})
SELECT request_id, {_INDICES} FROM (SELECT *, {_KNOWN_VALUES} FROM ({REQUESTS}))"""

DESCRIPTION_TOKENS = rf"""
SELECT row_id, tokens, len(tokens)::INT AS token_count
FROM (
    SELECT row_id, CASE WHEN spaced <> '' AND rtrim(spaced, ' ') = '' THEN []
        ELSE string_split(rtrim(spaced, ' '), ' ') END AS tokens
    FROM (SELECT row_id, regexp_replace({lower("short_description")}, '[\t-\r]', ' ', 'g') AS spaced
        FROM ({CLEAN_TICKETS})))"""


def _drift_sql(feature: str, template: str, drift_expr: str) -> str:
    return f"""
    SELECT '{feature}' AS feature, (SELECT count(*) FROM training) AS train_rows,
        (SELECT count(*) FROM served) AS request_rows, {drift_expr} AS drift
    FROM (
        SELECT abs({template.format("a")} / nullif(sum(a) OVER (), 0) - {template.format("b")} / nullif(sum(b) OVER (), 0)) AS gap
        FROM (
            SELECT value, sum(a) AS a, sum(b) AS b
            FROM (SELECT {feature}, 1, 0 FROM training UNION ALL SELECT {feature}, 0, 1 FROM served) t(value, a, b)
            GROUP BY value))"""


FEATURE_DRIFT = (
    f"WITH training AS ({TRAINING_TICKETS}), served AS ({COMPLETED_REQUESTS})"
    + " UNION ALL ".join(
        [_drift_sql(name, "{}", "sum(gap) / 2") for name in CATEGORY_FEATURES]
        + [
            _drift_sql(name, "sum({}) OVER (ORDER BY value)", "max(gap)")
            for name in NUMERIC_FEATURES
        ]
    )
)
