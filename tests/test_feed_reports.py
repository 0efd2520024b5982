"""Example-based tests for the time-based reports built on the change feeds."""

from datetime import date

import pytest

from holdfast.plans import churn_rates, history, journeys, movements
from tests.support.compare import rows, sorted_rows
from tests.support.tables import account, account_update, customer, customer_update, day


def test_peak_balance_lookback_is_exactly_thirty_days(spark, bank):
    drop_times = {1: day(30), 2: day(30, microseconds=1), 3: day(0)}
    updates = [account_update(n, n, day(0), balance=100) for n in drop_times]
    updates += [
        account_update(10 + n, n, drop_at, balance=50)
        for n, drop_at in drop_times.items()
    ]
    drawdowns_df = journeys.balance_drawdowns(spark, bank(churn_updates=updates))
    assert rows(drawdowns_df, "customer_id", "peak_balance") == [(1, 100)]


def test_exit_followed_requires_exit_strictly_after_drawdown_within_ninety_days(
    spark, bank
):
    exit_times = {
        1: day(1),
        2: day(1, microseconds=1),
        3: day(91),
        4: day(91, microseconds=1),
    }
    updates = []
    for customer_id, exit_at in exit_times.items():
        updates += [
            account_update(10 + customer_id, customer_id, day(0), balance=100),
            account_update(20 + customer_id, customer_id, day(1), balance=0),
            account_update(
                30 + customer_id, customer_id, exit_at, balance=None, exited=1
            ),
        ]
    drawdowns_df = journeys.balance_drawdowns(spark, bank(churn_updates=updates))
    exit_followed = dict(rows(drawdowns_df, "customer_id", "exit_followed"))
    assert exit_followed == {1: False, 2: True, 3: True, 4: False}


def test_as_of_join_uses_region_effective_at_update_time(spark, bank):
    input_dir = bank(
        customerinfo=[customer(1, geography_id=region) for region in (3, None, 2)],
        customerinfo_updates=[
            customer_update(8, 1, day(1), geography_id=3),
            customer_update(9, 1, day(1), geography_id=1),
            customer_update(7, 1, day(2), geography_id=None),
            customer_update(6, 1, day(3), is_delete=True),
        ],
        churn_updates=[account_update(n, 1 + n // 4, day(n)) for n in range(5)],
    )
    result_df = journeys.updates_by_region_as_of(spark, input_dir)
    assert sorted_rows(result_df, "update_id", "geography_id", "region_source") == [
        (0, 2, "base"),
        (1, 1, "update"),
        (2, None, "update"),
        (3, None, "deleted"),
        (4, None, "none"),
    ]


def test_null_active_flag_does_not_end_inactivity_period(spark, bank):
    flags = [0, None, 0, 1, 0]
    updates = [
        account_update(n, 1, day(n), is_active_member=flag)
        for n, flag in enumerate(flags)
    ]
    assert sorted_rows(
        journeys.inactivity_spells(spark, bank(churn_updates=updates))
    ) == [
        (0, 1, day(0), day(3), 2, "active"),
        (4, 1, day(4), None, 1, "open"),
    ]


def test_consecutive_exit_updates_count_as_one_exit(spark, bank):
    exited_by_day = {0: 1, 5: 1, 45: 0, 70: 1}
    updates = [
        account_update(n, 1, day(n), exited=exited)
        for n, exited in exited_by_day.items()
    ]
    assert sorted_rows(
        journeys.winback_by_exit_month(spark, bank(churn_updates=updates))
    ) == [
        (date(2024, 1, 1), 1, 0, 1, 1, 100.0),
        (date(2024, 3, 1), 1, 0, 0, 0, 0.0),
    ]


def test_exit_is_attributed_only_to_product_changes_within_window(spark, bank):
    products_by_day = {0: 3, 10: 2, 20: None, 50: 1}
    updates = [
        account_update(n, 1, day(n), num_of_products=count)
        for n, count in products_by_day.items()
    ]
    updates.append(account_update(99, 1, day(60), num_of_products=0, exited=1))
    updates.append(account_update(100, 2, day(80)))
    result_df = journeys.exits_after_product_change(
        spark, bank(churn_updates=updates), exit_days=30
    )
    assert sorted_rows(result_df) == [(2, 1, 1, 1, 100.0, 0), (3, 2, 1, 0, 0.0, 0)]


def test_customer_already_exited_in_snapshot_is_not_counted_as_new_exit(spark, bank):
    updates = [account_update(n, n, day(n), exited=1) for n in (1, 2)]
    input_dir = bank(
        churn=[account(1, exited=1), account(1), account(2)], churn_updates=updates
    )
    assert rows(journeys.winback_by_exit_month(spark, input_dir), "exits") == [(1,)]


def test_first_product_changes_are_counted_and_recent_ones_reported_separately(
    spark, bank
):
    updates = [
        account_update(1, 1, day(3)),
        account_update(2, 1, day(40), exited=1),
        account_update(3, 2, day(3, microseconds=1)),
        account_update(4, 3, day(93)),
    ]
    snapshot = [account(n, num_of_products=3) for n in (1, 1, 2, 3)] + [account(3)]
    input_dir = bank(churn=snapshot, churn_updates=updates)
    assert rows(journeys.exits_after_product_change(spark, input_dir)) == [
        (3, 1, 1, 1, 100.0, 1)
    ]


def test_deposit_bridge_attributes_each_change_to_one_category(spark, bank):
    snapshot = [account(n, balance=100 * n) for n in (1, 2, 3, 4, 4)] + [
        account(5, exited=1)
    ]
    updates = [
        account_update(1, 1, day(1), balance=130),
        account_update(2, 2, day(2), balance=None),
        account_update(3, 3, day(3), exited=1),
        account_update(4, 4, day(4), is_delete=True),
        account_update(5, 5, day(5), balance=-7),
    ]
    bridge_df = movements.deposit_bridge_by_month(
        spark, bank(churn=snapshot, churn_updates=updates)
    )
    assert rows(bridge_df) == [(date(2024, 1, 1), 1400, -7, 30, 200, 300, 800, 123)]


def test_monthly_churn_fills_month_gaps_and_ignores_exit_reversed_in_same_month(
    spark, bank
):
    input_dir = bank(
        churn=[account(1), account(2), account(3), account(3, exited=1)],
        churn_updates=[
            account_update(1, 1, day(3), exited=1),
            account_update(2, 1, day(4)),
            account_update(3, 2, day(60), is_delete=True),
        ],
    )
    assert sorted_rows(movements.monthly_churn_rate(spark, input_dir)) == [
        (date(2024, 1, 1), 2, 0, 0, 2, 0.0),
        (date(2024, 2, 1), 2, 0, 0, 2, 0.0),
        (date(2024, 3, 1), 2, 0, 1, 1, 50.0),
    ]


def test_cohorts_include_only_accounts_open_in_initial_snapshot(spark, bank):
    input_dir = bank(
        customerinfo=[
            customer(1),
            customer(1, bank_doj="1/1/2021"),
            customer(2),
            customer(3),
        ],
        churn=[account(1), account(2), account(3, exited=1)],
        churn_updates=[
            account_update(1, 1, day(3), exited=1),
            account_update(2, 3, day(4)),
            account_update(3, 1, day(40)),
        ],
    )
    assert sorted_rows(movements.retention_by_cohort(spark, input_dir)) == [
        (2019, date(2024, 1, 1), 2, 1, 50.0),
        (2019, date(2024, 2, 1), 2, 2, 100.0),
    ]


def test_average_deposits_are_time_weighted(spark, bank):
    april_11th, april_21st = day(101), day(111)
    balance_update = account_update(1, 1, april_11th, balance=600)
    input_dir = bank(
        churn=[account(1, balance=100), account(1, balance=200)],
        churn_updates=[
            balance_update,
            balance_update,
            account_update(2, 1, april_21st, exited=1),
        ],
    )
    assert rows(movements.average_deposits_by_month(spark, input_dir)) == [
        (date(2024, 4, 1), 0, pytest.approx((300 + 600 + 0) / 3))
    ]


def test_drift_is_detected_only_for_changed_measures(spark, bank):
    input_dir = bank(
        churn=[account(customer_id) for customer_id in range(4)],
        churn_updates=[
            account_update(n, n, day(1), credit_score=500) for n in range(2)
        ],
    )
    indexes = dict(
        rows(
            movements.account_mix_drift(spark, input_dir), "measure", "stability_index"
        )
    )
    assert indexes.pop("credit_score") > 0.25
    assert set(indexes.values()) == {0.0}


def test_report_can_run_on_point_in_time_snapshot(spark, bank):
    input_dir = bank(
        churn=[account(1), account(2)],
        churn_updates=[account_update(n, n, day(n), exited=1) for n in (1, 2)],
    )
    snapshot = {"churn": history.accounts_as_of(spark, input_dir, day(2))}
    assert rows(
        churn_rates.exit_rate_by_credit_segment(spark, snapshot), "exit_rate"
    ) == [(50.0,)]
