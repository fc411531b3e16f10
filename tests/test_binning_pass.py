"""Test the input that the ticket binning pass sends to its tasks. All tickets are synthetic."""

from pyspark.sql.functions import col, upper, when

from tests.test_sparse_forest import ONE_TREE, fit_sparse, make_noisy_tickets
from ticketloom.operators.forest import binning


def test_binning_receives_at_most_three_columns_and_is_case_insensitive(
    spark, monkeypatch
):
    def rebatch_with_column_check(batches, original_rebatched=binning._rebatched):
        for table in original_rebatched(batches):
            if table.num_columns > 3:
                raise ValueError(f"too many columns: {table.column_names}")
            yield table

    monkeypatch.setattr(binning, "_rebatched", rebatch_with_column_check)
    priority = when(col("short_description").startswith("down"), "High").otherwise(
        "Low"
    )
    tickets_df = make_noisy_tickets(spark).withColumn("priority", priority)
    model = fit_sparse(
        tickets_df.withColumn("short_description", upper("short_description")), ONE_TREE
    )
    assert model.evaluate(tickets_df).first().accuracy == 1
