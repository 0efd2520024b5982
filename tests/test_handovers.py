"""Tests for the recurring load, the CSV export and reporting after a column rename."""

import csv
from pathlib import Path

import pytest

from holdfast.plans.deliveries import apply_deliveries_and_report
from holdfast.plans.exports import export_for_spreadsheets
from holdfast.plans.renames import CARD_OUTPUTS, report_after_card_rename
from holdfast.sources.schemas import SchemaMismatchError
from holdfast.sources.store import Store
from tests.support.compare import assert_matches_sql, rows, sorted_rows
from tests.support.tables import account, account_update, customer, customer_update, day


def test_extracts_and_change_feeds_merge_to_one_record_per_customer(
    spark, bank, output
):
    # Synthetic extract lines; the last one is malformed.
    lines = [
        "header",
        "3,Ito,30,1,100,2,1/1/2020",
        "1,Okafor,35,1,7,3,5/3/2019",
        "4,Short",
    ]
    input_dir = bank(
        customerinfo=[customer(1), customer(1), customer(2), customer(None)],
        customer_extracts=[("a.csv", n, line) for n, line in enumerate(lines, start=1)]
        * 2,
        customerinfo_updates=[
            customer_update(1, 2, day(1), is_delete=True),
            customer_update(2, 3, day(1), estimated_salary=200, geography_id=None),
        ],
        churn=[account(1, balance=5), account(1, balance=9), account(2)],
        churn_updates=[account_update(1, 3, day(2), exited=1)] * 2,
    )
    assert sorted_rows(apply_deliveries_and_report(spark, input_dir, output)) == [
        (None, 0, 0, 1, 0, 1, 1000, None),
        (1, 1, 0, 1, 0, 1, 5, 50_000),
        (2, 1, 1, 1, 1, 0, 1000, 200),
    ]
    store = Store(spark, output)
    assert rows(store.read("quarantine"), "line_no", "status") == [(4, "bad_shape")]
    balances_df = store.read("balance_by_region")
    assert sorted_rows(balances_df, "geography_id", "total_balance") == [
        (1, 5),
        (2, 1000),
    ]


def test_csv_export_preserves_special_characters(spark, bank, output):
    # Synthetic surnames that exercise CSV quoting, escaping and encoding.
    names = [
        None,
        "",
        " pad ",
        'O"Neil, Jr',
        '""',
        "a\nb",
        "c\r\nd",
        "e\rf",
        "back\\",
        "é",
        "#",
    ]
    customers = [customer(n, surname=name) for n, name in enumerate(names)]
    input_dir = bank(
        customerinfo=[
            *customers,
            customer(None, geography_id=2),
            customer(50, geography_id=9),
        ],
        churn=[account(1), account(1)],
        geographies=[(1, "North/East"), (2, "")],
    )
    assert sorted_rows(
        export_for_spreadsheets(spark, input_dir, output, rows_per_file=5)
    ) == [
        (None, 1, 1, 1, 0, 6, None),
        ("", 1, 0, 1, 0, 6, None),
        ("North/East", 12, 11, 12, 1, sum(map(len, names[1:])), 2000),
    ]
    exported_names = []
    for path in Path(Store(spark, output).latest().path).glob("profiles/*North*/*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records = list(csv.DictReader(csv_file))
        assert len(records) <= 5 and {row["bank_doj"] for row in records} == {
            "2019-03-05"
        }
        exported_names += [row["surname"] for row in records]
    assert sorted(exported_names) == sorted(["", "", *names[1:]])


def test_export_without_customers_returns_no_totals(spark, empty_bank):
    assert rows(export_for_spreadsheets(spark, empty_bank)) == []


def test_reports_are_unchanged_after_column_rename(spark, awkward_bank, output):
    summary_df = report_after_card_rename(spark, awkward_bank, output)
    totals = {name: metrics for name, *metrics in rows(summary_df)}
    store = Store(spark, output)
    assert "has_creditcard" in store.read("churn_renamed").columns
    for job, column in CARD_OUTPUTS.items():
        stored_df = store.read(job.__name__)
        assert_matches_sql(stored_df, job, awkward_bank)
        values = [value for (value,) in rows(stored_df, column)]
        assert totals[job.__name__] == [
            len(values),
            pytest.approx(sum(filter(None, values))),
        ]


def test_renamed_table_fails_schema_validation_without_column_mapping(
    spark, empty_bank
):
    with pytest.raises(SchemaMismatchError, match="has_cr_card is missing"):
        report_after_card_rename(spark, empty_bank, column_names={})
