"""Column names and types of the ticket table and of the tables that the jobs read."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

UNKNOWN = "Unknown"
PRIORITIES = ("Low", "Medium", "High", "Critical")

# The 18 ticket columns in export order, with their types after cleaning.
TICKET_TYPES = {
    "number": "string",
    "sys_created_on": "timestamp_ntz",
    "contact_type": "string",
    "priority": "string",
    "short_description": "string",
    "service_offering": "string",
    "state": "string",
    "close_code": "string",
    "close_notes": "string",
    "assigned_to": "string",
    "category": "string",
    "subcategory": "string",
    "impact": "string",
    "urgency": "string",
    "resolution_time_hours": "double",
    "affected_customers": "int",
    "financial_impact": "double",
    "regulatory_risk": "string",
}
TICKET_COLUMNS = tuple(TICKET_TYPES)
# The ticket fields that are shown next to a triage result.
REPORTED_FIELDS = ("contact_type", "category", "short_description", "regulatory_risk")

# What a loader adds to every exported row.
EXPORT_METADATA_TYPES = {"row_id": "bigint", "exported_at": "timestamp_ntz"}

_EMBEDDING_TYPES = {"embedding": "array<float>", "embedder": "string", "dim": "int"}

TABLE_TYPES = {
    "raw_tickets": EXPORT_METADATA_TYPES | dict.fromkeys(TICKET_COLUMNS, "string"),
    "ticket_workbooks": {
        "workbook_id": "bigint",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
    "triage_requests": {
        "request_id": "bigint",
        "submitted_at": "timestamp_ntz",
        "contact_type": "string",
        "category": "string",
        "impact": "string",
        "urgency": "string",
        "regulatory_risk": "string",
        "affected_customers": "int",
        "financial_impact": "double",
        "short_description": "string",
    },
    "kb_files": {"source": "string", "modified_at": "timestamp_ntz", "text": "string"},
    "kb_edits": {
        "edit_id": "bigint",
        "source": "string",
        "edited_at": "timestamp_ntz",
        "edit_kind": "string",
        "text": "string",
    },
    "passage_vectors": {
        "chunk_id": "bigint",
        "source": "string",
        "chunk_no": "int",
        "chunk_text": "string",
        **_EMBEDDING_TYPES,
    },
    "query_vectors": {"query_id": "bigint", "query_text": "string", **_EMBEDDING_TYPES},
    "model_runs": {
        "run_id": "bigint",
        "started_at": "timestamp_ntz",
        "run_status": "string",
        "num_trees": "int",
        "max_depth": "int",
        "chunk_size": "int",
        "chunk_overlap": "int",
        "k_neighbors": "int",
        "embedding_model": "string",
        "class_names": "array<string>",
    },
    "prediction_log": {
        "score_id": "bigint",
        "run_id": "bigint",
        "number": "string",
        "scored_at": "timestamp_ntz",
        "label": "double",
        "prediction": "double",
        "probability": "array<double>",
    },
    "answer_log": {
        "call_id": "bigint",
        "run_id": "bigint",
        "number": "string",
        "called_at": "timestamp_ntz",
        "issue": "string",
        "context": "string",
        "answer": "string",
        "error_code": "string",
    },
    "relevance_judgements": {
        "judgement_id": "bigint",
        "request_id": "bigint",
        "source": "string",
        "judged_at": "timestamp_ntz",
        "relevant": "boolean",
    },
}

# Feeds are delivered at least once: rows that are equal in this column are copies of each other.
FEED_IDS = {
    "triage_requests": "request_id",
    "kb_edits": "edit_id",
    "prediction_log": "score_id",
    "answer_log": "call_id",
}


class MissingColumnsError(ValueError):
    """An input lacks columns that a job needs."""

    def __init__(self, missing: list[str]):
        super().__init__(f"missing columns: {', '.join(missing)}")
        self.missing = missing


def to_ddl(types: Mapping[str, str]) -> str:
    """Render a mapping of column names to types as a schema string."""
    return ", ".join(f"`{name}` {kind}" for name, kind in types.items())


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise, naming every absent column, before any job runs on ``rows``."""
    present = set(rows.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(missing)


def conform_to_schema(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Bind columns by name, whatever their order, and give them the declared order and types."""
    require_columns(rows, types)
    return rows.selectExpr(
        *(f"CAST(`{name}` AS {kind}) AS `{name}`" for name, kind in types.items())
    )
