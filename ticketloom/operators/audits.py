"""Data quality audits for issues that cleaning masks: replaced cells, form violations and invalid training rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exists,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from ticketloom.functions.form import FORM_FIELDS, fault
from ticketloom.functions.parsing import truncate_to_month
from ticketloom.functions.text import is_blank
from ticketloom.operators.joins import lookup_join
from ticketloom.operators.tickets import NUMBER_PARSERS, PARSERS, is_training
from ticketloom.schemas import TICKET_COLUMNS
from ticketloom.sources.workspace import materialize


def profile_cell_quality(raw_df: DataFrame) -> DataFrame:
    """Count missing, blank, unparsable and valid cells per export month and ticket column in a single pass."""

    def defect_counts(name: str) -> Column:
        is_unparsed = (
            ~is_blank(name) & PARSERS[name](col(name)).isNull()
            if name in PARSERS
            else lit(False)
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("cells"),
            (count("*") - count(name)).alias("missing"),
            count_if(is_blank(name)).alias("blank"),
            count_if(is_unparsed).alias("unparsed"),
        )

    by_month = raw_df.groupBy(truncate_to_month("exported_at").alias("export_month"))
    counts_df = by_month.agg(
        array(*map(defect_counts, TICKET_COLUMNS)).alias("columns")
    )
    return counts_df.select("export_month", inline("columns")).withColumn(
        "good", col("cells") - col("missing") - col("blank") - col("unparsed")
    )


def summarise_form_violations(tickets_df: DataFrame) -> DataFrame:
    """Count the cleaned tickets that violate a form rule, per column and invalid value.

    Each group also reports its lowest row ID and latest export timestamp.
    """
    violations = [
        struct(lit(name).alias("column_name"), fault(name).alias("bad_value"))
        for name in FORM_FIELDS
    ]
    return (
        tickets_df.select("row_id", "exported_at", inline(array(*violations)))
        .filter(isnotnull("bad_value"))
        .groupBy("column_name", "bad_value")
        .agg(
            count("*").alias("tickets"),
            F.min("row_id").alias("first_row_id"),
            F.max("exported_at").alias("last_exported_at"),
        )
    )


def with_drop_reason(raw_df: DataFrame) -> DataFrame:
    """Add ``drop_reason`` and ``kept`` to raw rows that have a ``side`` column.

    A row is flagged as dropped if its label is null or absent from the training set, or if a numeric feature is
    missing or unparsable.
    """
    labels_df = (
        raw_df.filter(is_training())
        .select("priority")
        .distinct()
        .withColumn("_known", lit(True))
    )
    numeric_values = array(
        *(parse(col(name)) for name, parse in NUMBER_PARSERS.items())
    )
    reason = (
        when(isnull("priority"), "null_label")
        .when(isnull("_known"), "unseen_label")
        .when(exists(numeric_values, isnull), "null_feature")
    )
    df = lookup_join(
        raw_df, materialize(labels_df, "labels"), ["priority"], "row_id"
    ).withColumn("drop_reason", reason)
    return df.withColumn("kept", isnull("drop_reason")).drop("_known")
