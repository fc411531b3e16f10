"""Test how model inputs are cleaned and materialized before training. All tickets are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support.tables import assert_rows_equal, physical_plan, collect_tuples
from ticketloom.functions.parsing import parse_money
from ticketloom.operators.tickets import is_training
from ticketloom.plans import models
from ticketloom.plans.tickets import split_tickets
from ticketloom.schemas import TICKET_COLUMNS


@pytest.fixture
def raw(spark):
    return spark.range(500, numPartitions=1).selectExpr(
        "id AS row_id", *(f"string(id) {n}" for n in TICKET_COLUMNS)
    )


def test_parse_money_parses_each_value_once(spark):
    raw_amounts = lit(["$1,200.5", "1e999", "-1e999", "tbc", None])
    amounts_df = spark.range(5).select(
        "id", parse_money(raw_amounts[col("id")]).alias("amount")
    )
    assert physical_plan(amounts_df).count("RLIKE") == 1
    assert_rows_equal(amounts_df, enumerate([1200.5, None, None, None, None]))


def test_materialized_training_inputs_exclude_held_out_tickets(spark, raw):
    stored_df = spark.read.parquet(*models.prepare_training_inputs(raw).inputFiles())
    assert_rows_equal(
        stored_df,
        collect_tuples(
            split_tickets(raw).filter(is_training()).select(*models.MODEL_COLUMNS)
        ),
    )


def test_single_partition_is_written_to_multiple_files_with_split_columns(
    raw, monkeypatch
):
    monkeypatch.setattr(models, "TICKETS_PER_FILE", 100)
    stored_df = models.model_inputs(split_tickets(raw))
    assert len(stored_df.inputFiles()) == 5
    assert_rows_equal(
        stored_df,
        collect_tuples(
            split_tickets(raw).select(*models.MODEL_COLUMNS, "bucket", "side")
        ),
    )
