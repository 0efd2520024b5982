"""Tests for the cleaning jobs, audits and full churn study. Corrupted surnames are synthetic."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from holdfast.bank import JoinedTables
from holdfast.catalog import discover_jobs
from holdfast.operators.cleaning import DataQualityError
from holdfast.operators.schema import rename_column, retype_column
from holdfast.plans import audits, balances, cleaning
from holdfast.plans.study import run_churn_study
from holdfast.sources.schemas import SchemaMismatchError
from holdfast.sources.scratch import create_small_dataframe
from holdfast.sources.store import Store
from holdfast.sources.tables import scan_table
from tests.support.compare import assert_matches_sql, rows, sorted_rows
from tests.support.tables import account, customer

DIRTY_CUSTOMERS = [
    customer(1, surname="Maso?n", bank_doj=" 05/03/2019 "),
    customer(2, surname="??", bank_doj="31/02/2019"),
    customer(3, surname="O'Neil-Lü", bank_doj=None),
    customer(4, surname=None, bank_doj="1/1/1500"),
]


def test_cleaning_keeps_all_rows_and_records_unparseable_dates(spark, bank, output):
    cleaned_df = cleaning.clean_customerinfo(
        spark, bank(customerinfo=DIRTY_CUSTOMERS), output
    )
    assert sorted_rows(cleaned_df, "customer_id", "surname", "bank_doj") == [
        (1, "Mason", date(2019, 3, 5)),
        (2, "", None),
        (3, "O'Neil-Lü", None),
        (4, None, date(1500, 1, 1)),
    ]
    unparseable_df = Store(spark, output).read("unreadable_dates")
    assert rows(unparseable_df, "customer_id", "bank_doj") == [(2, "31/02/2019")]


def test_strict_cleaning_fails_on_unparseable_dates_but_allows_nulls(
    spark, bank, output
):
    with pytest.raises(DataQualityError, match="1 row"):
        cleaning.clean_customerinfo(
            spark, bank(customerinfo=DIRTY_CUSTOMERS), output, strict=True
        )
    assert not Path(output).exists()
    null_date_dir = bank(customerinfo=DIRTY_CUSTOMERS[2:])
    assert (
        cleaning.clean_customerinfo(spark, null_date_dir, output, strict=True).count()
        == 2
    )


def test_active_flag_is_repaired_only_when_both_exited_and_active(spark, bank):
    flags = [(1, 1), (1, 0), (0, 1), (None, 1), (1, None), (7, 1)]
    accounts = [
        account(customer_id, exited=exited, is_active_member=active)
        for customer_id, (exited, active) in enumerate(flags)
    ]
    repaired_df = cleaning.repair_active_flag(spark, bank(churn=accounts)).orderBy(
        "customer_id"
    )
    assert rows(repaired_df, "is_active_member") == [
        (0,),
        (0,),
        (1,),
        (1,),
        (None,),
        (1,),
    ]


def test_job_fails_if_cleaning_rule_is_not_applied(
    spark, awkward_bank, output, monkeypatch
):
    monkeypatch.setattr(
        "holdfast.operators.cleaning.deactivate_exited", lambda accounts: accounts
    )
    with pytest.raises(DataQualityError, match="both exited and active"):
        cleaning.clean_bank_tables(spark, awkward_bank, output)
    assert Store(spark, output).latest() is None


def test_cleaning_is_idempotent(spark, awkward_bank, output):
    store = Store(spark, output)
    cleaning.clean_bank_tables(spark, awkward_bank, output)
    log_df = cleaning.clean_bank_tables(spark, store.latest().path, output)
    first_version, second_version = store.versions()
    for name in cleaning.BANK_TABLES:
        assert sorted_rows(second_version.read(name)) == sorted_rows(
            first_version.read(name)
        )
    assert rows(log_df.where("rows_affected > 0"), "rule_name") == [
        ("parse_join_date",)
    ]


@pytest.mark.parametrize("job", [cleaning.clean_bank_tables, run_churn_study])
def test_nothing_is_written_on_schema_mismatch(spark, awkward_bank, output, job):
    tables = {
        name: scan_table(spark, awkward_bank, name) for name in cleaning.BANK_TABLES
    }
    tables["creditcard"] = tables["creditcard"].drop("category")
    with pytest.raises(SchemaMismatchError):
        job(spark, tables, output)
    assert not Path(output).exists()


def test_null_audits_check_every_column(spark, bank):
    def with_null_variants(base_row: dict) -> list[dict]:
        return [base_row, *(base_row | {name: None} for name in base_row)]

    input_dir = bank(
        customerinfo=with_null_variants(customer(1)),
        churn=with_null_variants(account(1)),
    )
    assert audits.audit_nulls_customerinfo(spark, input_dir).count() == 7
    assert audits.audit_nulls_churn(spark, input_dir).count() == 8


def test_duplicate_id_audit_distinguishes_exact_duplicates_from_conflicts(spark, bank):
    accounts = [
        account(1),
        account(1),
        account(2),
        account(2, tenure=None, exited=1),
        account(3),
    ]
    assert sorted_rows(audits.audit_repeated_ids(spark, bank(churn=accounts))) == [
        ("churn", 1, 2, 1, ""),
        ("churn", 2, 2, 2, "tenure,exited"),
    ]


def test_rename_column_rejects_missing_source_or_existing_target(spark):
    df = create_small_dataframe(spark, [(1, 2)], "first int, second int")
    with pytest.raises(ValueError, match="no column third"):
        rename_column(df, "third", "fourth")
    with pytest.raises(ValueError, match="SECOND is taken"):
        rename_column(df, "first", "SECOND")


def test_retype_column_preserves_column_order(spark):
    df = create_small_dataframe(spark, [("2019-03-05", 1)], "joined string, id int")
    assert rows(retype_column(df, "joined", "date")) == [(date(2019, 3, 5), 1)]


def test_restarted_study_computes_only_missing_outputs_and_publishes_once(
    spark, awkward_bank, output, crashing, monkeypatch
):
    store = Store(spark, output)
    with crashing():
        run_churn_study(spark, awkward_bank, output)
    assert store.latest() is None
    # Delete the _SUCCESS marker to simulate a crash while this report was being written.
    (success_marker,) = Path(output).glob("*/balance_by_region.parquet/_SUCCESS")
    success_marker.unlink()
    join_spy = Mock(wraps=JoinedTables)
    monkeypatch.setattr("holdfast.plans.study.JoinedTables", join_spy)

    row_counts = dict(rows(run_churn_study(spark, awkward_bank, output)))
    assert [call.args[1] for call in join_spy.call_args_list] == [
        [balances.BALANCE_SUBTOTALS]
    ]
    (version,) = store.versions()
    assert len(row_counts) == 30
    assert (
        row_counts.pop("audit_exited_active")
        == row_counts.pop("audit_surname_marks")
        == 0
    )
    jobs = discover_jobs()
    for name, row_count in row_counts.items():
        stored_df = version.read(name)
        assert_matches_sql(stored_df, jobs[name], awkward_bank)
        assert len(rows(stored_df)) == row_count
    renamed_df = version.read("churn_renamed")
    assert renamed_df.columns[5] == "has_creditcard"
    assert sorted_rows(renamed_df) == sorted_rows(version.read("churn"))
