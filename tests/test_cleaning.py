from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import month

from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    physical_plan,
    collect_tuples,
)
from ticketloom.operators.tickets import TicketStore, clean_tickets, with_split
from ticketloom.plans.requests import request_validation
from ticketloom.plans.tickets import (
    channel_sample_ticket,
    ticket_split,
    unscorable_row_filter,
)
from ticketloom.plans.tickets_sql import CURRENT_TICKETS
from ticketloom.schemas import TICKET_COLUMNS, MissingColumnsError
from ticketloom.sources.store import Table
from ticketloom.sources.tables import read_table, create_local_df

CASES = {
    "financial_impact": {
        **{
            "$583": 583.0,
            "$4,525": 4525.0,
            "-$5": -5.0,
            "1e3": 1000.0,
            "$1,234.50": 1234.5,
            "-0": 0.0,
        },
        **dict.fromkeys([None, "", "nan", "($5)", "€5", "12d", "1e400"], 0.0),
    },
    "resolution_time_hours": {
        ".75": 0.75,
        " 5. ": 5.0,
        "1,200": 0.0,
        "6h": 0.0,
        "7\n": 0.0,
    },
    "affected_customers": {
        "3.9": 3,
        "-3.9": -3,
        None: 0,
        "2147483647": 2147483647,
        "2147483648": 0,
    },
    "sys_created_on": {
        **dict.fromkeys(
            ["2024-03-01", "03/01/2024", " 2024-03-01T00:00:00 "], datetime(2024, 3, 1)
        ),
        **dict.fromkeys(
            [
                "2024-02-30",
                "junk",
                None,
                "2024-03-01 00:00",
                "2024-03-01 23:59:60",
                "0000-01-01",
            ]
        ),
        "03/10/2024 02:30": datetime(2024, 3, 10, 2, 30),
    },
    "category": {None: "Unknown", "": "", " atm ": " atm "},
}


@pytest.mark.parametrize("column", CASES)
def test_applies_cleaning_rule_for_each_column(spark, column):
    columns = ["cell", *reversed(TICKET_COLUMNS)]
    raw_df = create_local_df(
        spark,
        [[value] * len(columns) for value in CASES[column]],
        dict.fromkeys(columns, "string"),
    )
    assert repr(
        dict(collect_tuples(clean_tickets(raw_df).select("cell", column)))
    ) == repr(CASES[column])


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_tickets(read_table(spark, awkward_dir, "raw_tickets"))
    assert_rows_equal(clean_tickets(cleaned_df), collect_tuples(cleaned_df))


def test_fails_fast_and_reports_missing_columns(spark, awkward_dir):
    with pytest.raises(MissingColumnsError, match="priority, urgency"):
        clean_tickets(
            read_table(spark, awkward_dir, "raw_tickets").drop("urgency", "priority")
        )


def test_split_depends_only_on_ticket_number(spark):
    tickets_df = create_local_df(
        spark, [("INC0000000001",)] * 3, {"number": "string"}
    ).repartition(3)
    assert_rows_equal(with_split(tickets_df), [("INC0000000001", 87, "test")] * 3)


def test_plans_use_pushdown_and_column_pruning_without_python_udfs(spark, data_dir):
    sample_plan = physical_plan(channel_sample_ticket(spark, data_dir))
    assert (
        "EqualTo(contact_type,ATM Alert)" in sample_plan
        and "TakeOrderedAndProject" in sample_plan
    )
    cleaning_plan = physical_plan(
        clean_tickets(read_table(spark, data_dir, "raw_tickets"))
    )
    assert "Python" not in cleaning_plan and "Exchange" not in cleaning_plan
    assert "ReadSchema: struct<row_id:bigint,number:string>" in physical_plan(
        ticket_split(spark, data_dir)
    )


def test_merge_is_idempotent_and_independent_of_load_order(
    spark, awkward_dir, tmp_path
):
    raw_df = read_table(spark, awkward_dir, "raw_tickets")
    exported_after_june = month("exported_at") > 6
    store = TicketStore(spark, str(tmp_path))
    for batch_filter in (
        exported_after_june,
        ~exported_after_june,
        ~exported_after_june,
    ):
        store.merge(raw_df.filter(batch_filter))
    assert_matches_sql(store.tickets.read(), awkward_dir, CURRENT_TICKETS)
    assert_matches_sql(
        store.quarantine.read(),
        awkward_dir,
        "FROM raw_tickets WHERE coalesce(number, '') = ''",
    )


def test_dropped_rows_are_counted_by_reason(spark, awkward_dir, tmp_path):
    filter_results_df = unscorable_row_filter(spark, awkward_dir, str(tmp_path))
    counts_df = Table(spark, f"{tmp_path}/drop_counts").read()
    assert_rows_equal(
        counts_df,
        collect_tuples(
            filter_results_df.filter("NOT kept").groupBy("drop_reason").count()
        ),
    )


def test_rejected_requests_preserve_original_values(spark, awkward_dir, tmp_path):
    request_validation(spark, awkward_dir, str(tmp_path))
    rejected_df = Table(spark, f"{tmp_path}/rejected_requests").read()
    assert (1_000_001, "affected_customers") in collect_tuples(
        rejected_df.select("affected_customers", "failed_fields")
    )
    accepted_df = Table(spark, f"{tmp_path}/accepted_requests").read()
    assert (1_000_000, 1e8) == tuple(
        accepted_df.agg(F.max("affected_customers"), F.max("financial_impact")).first()
    )
