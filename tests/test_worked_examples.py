"""Small hand-computed test cases for jobs that would otherwise be checked only against SQL."""

from datetime import date
from decimal import Decimal

import pytest

from holdfast.functions.bands import Band, BandScheme, SegmentRules
from holdfast.plans import (
    activity,
    audits,
    cleaning,
    correlations,
    identity,
    movements,
    products,
    segments,
    signups,
)
from holdfast.streaming import alerts, monitors
from tests.support.compare import rows, sorted_rows
from tests.support.tables import account, account_update, customer, customer_update, day


def test_drops_blank_keys_but_keeps_zero_and_null_keys(spark, bank):
    data_dir = bank(
        activecustomer=[("0", "zero"), ("", "empty"), ("  ", "spaces"), (None, "null")]
    )
    assert sorted_rows(cleaning.drop_blank_keys(spark, data_dir)) == [
        (None, "null"),
        (0, "zero"),
    ]


def test_card_column_rename_preserves_column_order(spark, empty_bank):
    columns = sorted_rows(
        cleaning.rename_card_column(spark, empty_bank), "position", "column_name"
    )
    assert columns[4:7] == [
        (5, "num_of_products"),
        (6, "has_creditcard"),
        (7, "is_active_member"),
    ]


def test_avg_products_uses_all_non_null_cardholder_rows(spark, bank):
    cardholders = [account(1), account(1), account(2, num_of_products=3)]
    excluded = [
        account(3, num_of_products=None),
        account(4, has_cr_card=2, num_of_products=9),
    ]
    avg_df = products.avg_products_of_cardholders(
        spark, bank(churn=cardholders + excluded)
    )
    assert rows(avg_df) == [(1.6667,)]


def test_top_product_count_ignores_duplicates_and_breaks_ties_by_smaller_count(
    spark, bank
):
    product_counts = [(1, 3), (1, 3), (2, 3), (3, 2), (4, 2), (None, 3)]
    churned = [
        account(n, num_of_products=count, exited=1) for n, count in product_counts
    ]
    data_dir = bank(churn=churned + [account(n) for n in range(5, 9)])
    assert rows(products.top_product_count_of_churned(spark, data_dir)) == [(2, 2)]


def test_null_exit_flag_is_neither_churned_nor_retained(spark, bank):
    # Each tuple is (salary, balance, credit score, exited); salary is also the customer ID.
    records = [
        (1, 1, 1, 1),
        (2, 2, 3, 1),
        (3, 9, 2, 0),
        (4, 5, 5, 0),
        (5, 500, 4, None),
    ]
    data_dir = bank(
        customerinfo=[customer(n, estimated_salary=n) for n, *_ in records],
        churn=[
            account(n, balance=b, credit_score=s, exited=e) for n, b, s, e in records
        ],
    )
    assert rows(correlations.corr_salary_balance_churned(spark, data_dir)) == [(1.0,)]
    assert rows(correlations.corr_salary_balance_retained(spark, data_dir)) == [(-1.0,)]
    assert rows(correlations.corr_salary_credit_score(spark, data_dir)) == [(0.8,)]


def test_broken_reference_audit_counts_rows_and_ignores_null_keys(spark, bank):
    data_dir = bank(
        customerinfo=[
            customer(1, geography_id=9),
            customer(2, gender_id=None),
            customer(None),
        ],
        churn=[account(1, exited=7), account(3), account(3)],
    )
    assert sorted_rows(audits.audit_broken_references(spark, data_dir)) == [
        ("churn.customer_id", 3, 2),
        ("churn.exited", 7, 1),
        ("customerinfo.customer_id", 2, 1),
        ("customerinfo.geography_id", 9, 1),
    ]


def test_column_profile_uses_lengths_for_strings_and_values_for_numbers(spark, bank):
    customers = [
        customer(1, surname="", age=None),
        customer(1, surname="Núñez"),
        customer(2, age=80),
    ]
    profile_df = audits.profile_columns(spark, bank(customerinfo=customers)).drop(
        "table_name"
    )
    assert sorted_rows(
        profile_df.where("column_name IN ('age', 'surname', 'tenure')")
    ) == [
        ("age", 3, 1, 2, 35, 80),
        ("surname", 3, 0, 3, 0, 6),
        ("tenure", 0, 0, 0, None, None),
    ]


def test_plausible_range_bounds_are_inclusive(spark, bank):
    data_dir = bank(
        customerinfo=[customer(age, age=age) for age in (17, 18, 110, None)],
        churn=[account(score, credit_score=score) for score in (300, 850, 851)],
    )
    assert sorted_rows(audits.audit_implausible_values(spark, data_dir)) == [
        ("churn", 851, "credit_score", 851),
        ("customerinfo", 17, "age", 17),
    ]


def test_corrupted_surname_matches_most_frequent_candidate_of_same_length(spark, bank):
    names = [
        "M?ller",
        "Müller",
        "Müller",
        "Miller",
        "Mueller",
        "Mueller",
        "Mueller",
        "X?",
    ]
    data_dir = bank(
        customerinfo=[customer(n, surname=name) for n, name in enumerate(names)]
    )
    restored_df = identity.restore_marked_surnames(spark, data_dir)
    actual = sorted_rows(restored_df, "surname", "candidate_count", "best_match")
    assert actual == [("M?ller", 2, "Müller"), ("X?", 0, None)]


def test_retention_targets_are_inactive_with_positive_balance_and_not_churned(
    spark, bank
):
    balances = {1: 50, 2: 70, 3: 70, 4: 0, 5: 900}
    inactive = [
        account(n, balance=balance, is_active_member=0)
        for n, balance in balances.items()
    ]
    data_dir = bank(
        customerinfo=[customer(n) for n in (1, 2, 2, 3, 4, 5, 6)],
        churn=[*inactive, account(5, exited=1), account(6)],
    )
    targets_df = activity.retention_targets(spark, data_dir, top=2)
    assert sorted_rows(targets_df, "target_rank", "customer_id") == [(1, 2), (2, 3)]


def test_signup_trend_fills_missing_months_and_computes_year_over_year_change(
    spark, bank
):
    signup_dates = ["1/1/2020"] * 2 + ["31/1/2021"] * 3
    data_dir = bank(
        customerinfo=[customer(n, bank_doj=doj) for n, doj in enumerate(signup_dates)]
    )
    trend_df = signups.signup_trend_by_region(spark, data_dir).where("geography_id = 1")
    assert sorted_rows(trend_df.drop("geography_id"))[10:] == [
        (date(2020, 11, 1), 0, 2, None, None),
        (date(2020, 12, 1), 0, 2, pytest.approx(2 / 12), None),
        (date(2021, 1, 1), 3, 5, 0.25, 50),
    ]


def test_credit_band_uses_latest_score_per_quarter(spark, bank):
    scores = {1: 820, 90: 700, 200: 500, 201: None}
    updates = [
        account_update(n, 1, day(n), credit_score=score) for n, score in scores.items()
    ]
    assert sorted_rows(
        movements.credit_band_migration(spark, bank(churn_updates=updates))
    ) == [
        (date(2024, 1, 1), "New", "Good", 1, 0),
        (date(2024, 7, 1), "Good", "Poor", 1, 0),
    ]


def test_weekly_window_includes_start_and_excludes_end(spark, bank):
    timestamps = [day(0), day(7, microseconds=-1), day(7)]
    exits = [account_update(n, 1, ts, exited=1) for n, ts in enumerate(timestamps)]
    weekly_df = monitors.stream_weekly_exits(spark, bank(churn_updates=exits * 2))
    actual = sorted_rows(weekly_df, "week_start", "exit_updates", "exited_customers")
    assert actual[0][0] == date(2023, 12, 26)
    assert [week[1:] for week in actual] == [(1, 1)] * 6 + [(2, 1)] * 7 + [(1, 1)]


def test_streamed_accounts_count_once_per_matching_customer_row(spark, bank):
    data_dir = bank(
        customerinfo=[
            customer(1),
            customer(1),
            customer(2),
            customer(3, geography_id=9),
        ],
        churn=[
            account(1, exited=1, balance=10),
            account(2, exited=None),
            account(3),
            account(4),
        ],
    )
    metrics_df = monitors.stream_churn_rate_by_region(spark, data_dir)
    assert rows(metrics_df) == [(1, "North", 3, 2, 66.67, 1020)]


def test_exit_matches_profile_changes_in_prior_30_days_inclusive(spark, bank):
    timestamps = [day(10, microseconds=-1), day(10), day(40), day(40, microseconds=1)]
    data_dir = bank(
        customerinfo_updates=[
            customer_update(n, 1, ts) for n, ts in enumerate(timestamps)
        ],
        churn_updates=[account_update(9, 1, day(40), exited=1)],
    )
    matches_df = alerts.stream_exits_after_profile_change(spark, data_dir)
    assert sorted_rows(matches_df, "profile_update_id") == [(1,), (2,)]


def test_segment_rules_are_configurable(spark, bank):
    data_dir = bank(
        customerinfo=[customer(1, age=45)] * 2, churn=[account(1, balance="50000.50")]
    )
    assert rows(segments.segment_rule_impact(spark, data_dir)) == [
        ("Very High", "Old", "Low", "Middle aged", 2, 1, 0, Decimal("100001"))
    ]
    balance_bands = BandScheme((Band("Rich", 1_000),), "Other")
    rules = SegmentRules(balance_bands, BandScheme((Band("40+", 40),), "Young"))
    assert rows(segments.segments_by_balance_and_age(spark, data_dir, rules)) == [
        ("Rich", "40+", 1)
    ]
    assert (
        rows(segments.segment_rule_impact(spark, data_dir, rules, rules))[0][:4]
        == ("Rich", "40+") * 2
    )
