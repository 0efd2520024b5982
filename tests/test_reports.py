"""Example-based tests for report edge cases, parameters and row ordering."""

import pytest
from pyspark.sql import functions as F

from holdfast.functions.bands import Band, BandScheme
from holdfast.plans import (
    activity,
    balances,
    churn_rates,
    correlations,
    dashboards,
    factors,
    identity,
    products,
    salaries,
    segments,
    signups,
)
from tests.support.compare import rows, sorted_rows
from tests.support.tables import account, customer


def test_duplicate_ids_fan_out_and_regions_without_accounts_are_kept(spark, bank):
    data_dir = bank(
        customerinfo=[customer(1), customer(1), customer(2, geography_id=2)],
        churn=[account(1, balance="1.00"), account(1, balance="1.01")],
    )
    assert sorted_rows(balances.balance_by_region(spark, data_dir)) == [
        (1, "North", 4.02, 1.01, 1.01, 1.0),
        (2, "South", None, None, None, None),
    ]


def test_reconciliation_matches_report_total(spark, small_bank):
    reconciliation_df = balances.reconcile_reported_balances(spark, small_bank)
    report_df = balances.balance_by_region(spark, small_bank)
    (report_total,) = report_df.agg(F.sum("total_balance")).first()
    assert rows(reconciliation_df.agg(F.sum("reported_balance"))) == [
        (pytest.approx(report_total, abs=0.001),)
    ]


def test_top_salary_ties_are_broken_by_lowest_id(spark, bank):
    q2_customers = [
        customer(customer_id, bank_doj="1/5/2020") for customer_id in (4, 3, None, 2)
    ]
    data_dir = bank(customerinfo=[*q2_customers, customer(1, estimated_salary=10**6)])
    top_df = salaries.top_salaries_in_quarter(spark, data_dir, quarter=2, top=3)
    assert rows(top_df, "customer_id") == [(None,), (2,), (3,)]


def test_latest_year_is_used_even_if_its_customers_have_no_account(spark, bank):
    data_dir = bank(
        customerinfo=[customer(1), customer(2, bank_doj="1/1/2023")], churn=[account(1)]
    )
    assert rows(churn_rates.churn_rate_by_gender_latest_year(spark, data_dir)) == []


def test_concatenated_salaries_list_active_members_first(spark, bank):
    data_dir = bank(
        customerinfo=[
            customer(1, estimated_salary="99.50"),
            customer(2, estimated_salary=200),
        ],
        churn=[account(1, exited=1), account(2)],
    )
    assert rows(salaries.salary_by_gender_and_activity(spark, data_dir)) == [
        ("Male", "200 , 100")
    ]


def test_segment_rates_divide_by_rows_and_card_rates_by_distinct_customers(spark, bank):
    data_dir = bank(churn=[account(1, exited=1)] * 2)
    assert rows(
        churn_rates.exit_rate_by_credit_segment(spark, data_dir), "exit_rate"
    ) == [(100.0,)]
    assert rows(churn_rates.churn_by_card_ownership(spark, data_dir), "churn_rate") == [
        (200.0,)
    ]


def test_reports_accept_custom_bands(spark, bank):
    data_dir = bank(
        churn=[account(1, credit_score=599, exited=1), account(2, credit_score=600)]
    )
    custom_bands = BandScheme((Band("Prime", 600),), fallback="Below prime")
    assert rows(
        churn_rates.exit_rate_by_credit_segment(spark, data_dir, custom_bands)
    ) == [
        ("Prime", ">= 600 score", 0.0),
        ("Below prime", "< 600 score", 100.0),
    ]


def test_genders_rank_by_exact_mean_and_regions_by_rounded_mean(spark, bank):
    amounts = {1: "10.00", 2: "10.00", 3: "10.01", 4: "10.00", 5: "10.00", 6: "10.00"}
    gender_dir = bank(
        customerinfo=[
            customer(
                customer_id, gender_id=1 + customer_id // 4, estimated_salary=amount
            )
            for customer_id, amount in amounts.items()
        ]
    )
    region_dir = bank(
        customerinfo=[
            customer(customer_id, geography_id=1 + customer_id // 4)
            for customer_id in amounts
        ],
        churn=[
            account(customer_id, balance=amount, exited=1)
            for customer_id, amount in amounts.items()
        ],
    )
    assert sorted_rows(salaries.gender_income_rank_by_region(spark, gender_dir)) == [
        ("North", "Female", 10.0, 2),
        ("North", "Male", 10.0, 1),
    ]
    assert sorted_rows(churn_rates.region_churn_rank(spark, region_dir)) == [
        ("North", 3, 10.0, 1),
        ("South", 3, 10.0, 1),
    ]


def test_unknown_exit_code_is_dropped_from_credit_scores_but_kept_in_counts(
    spark, bank
):
    data_dir = bank(churn=[account(1, exited=7)])
    assert rows(churn_rates.credit_score_by_exit_status(spark, data_dir)) == []
    assert rows(churn_rates.exit_category_counts(spark, data_dir)) == [(7, None, 1)]


def test_exit_code_with_multiple_labels_raises(spark, bank):
    data_dir = bank(churn=[account(1)], exitcustomer=[(0, "Retained"), (0, "Stayed")])
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        churn_rates.exit_category_counts(spark, data_dir).collect()


def test_age_buckets_equal_to_the_average_are_excluded(spark, bank):
    data_dir = bank(
        customerinfo=[customer(1, age=20), customer(2, age=70)],
        churn=[account(1), account(2)],
    )
    assert rows(products.age_buckets_below_avg_cards(spark, data_dir)) == []


def test_monthly_totals_aggregate_across_years(spark, bank):
    join_dates = ["1/1/2018", "1/1/2019", "1/2/2019"]
    data_dir = bank(
        customerinfo=[customer(n, bank_doj=doj) for n, doj in enumerate(join_dates)]
    )
    assert rows(signups.signups_year_month_totals(spark, data_dir)) == [
        (2019, 1, 2, 2),
        (2019, 2, 1, 2),
        (2018, 1, 2, 1),
    ]


def test_suffix_match_ignores_case_and_question_marks_but_not_accents(spark, bank):
    # The corrupted surname is synthetic test data.
    surnames = ["Wilson", "BARTON", "Maso?n", "Okonkwo", "León", "Dixon "]
    data_dir = bank(
        customerinfo=[customer(1, surname=name) for name in surnames],
        churn=[account(1)],
    )
    result_df = activity.customers_by_surname_suffix(spark, data_dir, suffix="ON")
    assert sorted_rows(result_df, "last_name") == [("BARTON",), ("Mason",), ("Wilson",)]


def test_legacy_segments_preserve_known_bugs_and_corrected_segments_fix_them(
    spark, bank
):
    samples = [(40, 45), (45, 1000), (70, 45), (45, "50000.50")]
    data_dir = bank(
        customerinfo=[
            customer(customer_id, age=age)
            for customer_id, (age, _) in enumerate(samples)
        ],
        churn=[
            account(customer_id, balance=balance)
            for customer_id, (_, balance) in enumerate(samples)
        ],
    )
    assert rows(segments.segments_by_balance_and_age(spark, data_dir)) == [
        ("Very Low", "Adult", 1),
        ("Very Low", "Middle aged", 1),
        ("Very Low", "Old", 1),
        ("Very High", "Old", 1),
    ]
    labels_df = segments.label_customer_segments(spark, data_dir).orderBy("customer_id")
    assert rows(labels_df, "life_stage") == [
        ("Adult",),
        ("Old",),
        ("Middle aged",),
        ("Old",),
    ]
    assert rows(segments.segments_corrected(spark, data_dir))[-1] == (
        "Low",
        "Middle aged",
        1,
        0,
        0.0,
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(1, 2), (2, 1), (3, 5), (4, None)], 0.7206),
        ([(10**12 + 1, 2), (10**12 + 2, 1), (10**12 + 3, 5)], 0.7206),
        ([("0.10", balance) for balance in range(30)], None),
        ([(1, 2)], None),
    ],
    ids=["incomplete pair", "large offset", "constant", "single pair"],
)
def test_correlation(spark, bank, points, expected):
    data_dir = bank(
        customerinfo=[
            customer(n, estimated_salary=x) for n, (x, _) in enumerate(points)
        ],
        churn=[account(n, balance=y) for n, (_, y) in enumerate(points)],
    )
    assert rows(correlations.corr_salary_balance_all(spark, data_dir)) == [(expected,)]


def test_customer_in_two_regions_counts_once_in_grand_total(spark, bank):
    data_dir = bank(
        customerinfo=[customer(1), customer(1, geography_id=2), customer(2)],
        churn=[account(1, exited=1), account(2)],
    )
    grand_total_df = dashboards.churn_dashboard_cube(spark, data_dir).where(
        "rolled_up = 15"
    )
    assert rows(grand_total_df) == [(15, None, None, None, None, 2, 1, 50.0, 3000.0)]


def test_rerun_replaces_profiles(spark, bank, output):
    dashboards.build_customer_profiles(spark, bank(customerinfo=[customer(1)]), output)
    profiles_df = dashboards.build_customer_profiles(
        spark, bank(customerinfo=[customer(2)]), output
    )
    assert rows(profiles_df, "customer_id", "balance", "cohort_size") == [(2, None, 1)]


def test_survival_censors_retained_customers_at_their_tenure(spark, bank):
    observations = [(1, 1), (1, 0), (2, 1), (3, 0)]
    data_dir = bank(
        churn=[
            account(1, tenure=years, exited=exited) for years, exited in observations
        ]
    )
    curve = sorted_rows(
        factors.tenure_survival(spark, data_dir), "tenure", "at_risk", "survival"
    )
    assert curve == [(1, 4, 0.75), (2, 2, 0.375), (3, 1, 0.375)]


def test_matching_records_are_linked_transitively(spark, bank):
    records = [
        customer(5, surname="Okafor"),
        customer(3, surname=" OKAFOR", geography_id=2),
        customer(9, surname="Okafor", geography_id=2, estimated_salary=1),
        customer(1, surname="Okafor", geography_id=None, estimated_salary=None),
        customer(2, surname="Okafor", geography_id=None, estimated_salary=None),
    ]
    linked_df = identity.link_reregistered_customers(spark, bank(customerinfo=records))
    assert sorted_rows(linked_df) == [(3, 3, 3), (5, 3, 3), (9, 3, 3)]


def test_consolidation_uses_mode_of_non_null_values(spark, bank):
    records = [
        customer(1, age=40, geography_id=None, gender_id=2),
        customer(1, age=40, geography_id=None, gender_id=None),
        customer(1, age=39, geography_id=3, gender_id=1),
    ]
    consolidated_df = identity.consolidate_customer_records(
        spark, bank(customerinfo=records)
    )
    assert rows(consolidated_df, "age", "geography_id", "gender_id", "row_count") == [
        (40, 3, 1, 3)
    ]


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (activity.active_long_tenure_by_region, "total_active_customer"),
        (balances.churned_balance_by_product_count, "avg_balance"),
        (churn_rates.credit_segment_churn_rank, "churned_customers"),
        (signups.signups_by_month, "total_customer"),
        (signups.signups_by_year, "total_customer"),
    ],
)
def test_ranked_reports_are_sorted_descending(spark, small_bank, job, column):
    values = [value for (value,) in rows(job(spark, small_bank), column)]
    assert len(set(values)) > 1
    assert values == sorted(
        values, key=lambda value: (value is not None, value), reverse=True
    )
