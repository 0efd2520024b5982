"""Test shuffle behavior in the recurring pipeline: deduplication and the reports' shared join."""

import re

from holdfast.bank import Bank, JoinedTables
from holdfast.operators import pairing
from holdfast.plans import balances, correlations, segments
from tests.support.compare import sorted_rows
from tests.support.tables import account, customer


def joined(tables: Bank) -> JoinedTables:
    subtotals = [
        balances.BALANCE_SUBTOTALS,
        segments.segment_subtotals(),
        *correlations.SALARY_REPORT_SUBTOTALS.values(),
    ]
    return JoinedTables(
        {"customerinfo": tables.customers, "churn": tables.accounts}, subtotals
    )


def test_each_table_is_shuffled_once_without_extra_columns(
    spark, bank, configure, monkeypatch, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(pairing, "materialize", lambda df, **_: df.explain("formatted"))
    tables = Bank(spark, bank(customerinfo=[customer(1)], churn=[account(1)]))
    joined(tables)
    shuffle_column_counts = re.findall(
        r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out
    )
    assert len(shuffle_column_counts) == 2
    assert max(map(int, shuffle_column_counts)) <= len(tables.accounts.columns)


def test_deduplicating_a_hot_key_does_not_repartition_other_keys(spark, bank, capsys):
    accounts_df = Bank(spark, bank(churn=[account(0)] * 50 + [account(1)])).accounts
    deduplicated_df = pairing.deduplicate_by_mode(accounts_df)
    deduplicated_df.explain()
    assert "REPARTITION" not in capsys.readouterr().out
    assert sorted_rows(deduplicated_df, "customer_id", "row_count") == [(0, 50), (1, 1)]


def test_shared_join_preserves_rows_with_hot_null_and_unmatched_keys(spark, bank):
    customers = [customer(n) for n in [1, 3, 3, 4, None, None, *[2] * 50]]
    accounts = [account(n) for n in [2, 3, 3, 5, None, *[1] * 50]]
    tables = Bank(spark, bank(customerinfo=customers, churn=accounts))
    columns = ["customer_id", "age", *balances.BALANCE_SUBTOTALS.measures]
    shared_join_df = joined(tables).join.read(balances.BALANCE_SUBTOTALS, "left")
    direct_join_df = tables.customers_with(balances.BALANCE_SUBTOTALS, "left")
    assert sorted_rows(shared_join_df, *columns) == sorted_rows(
        direct_join_df, *columns
    )
