"""Test the ML jobs against single-node references, holdout labels and synthetic patterns."""

from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import add_months, col, when, year

from holdfast.bank import Bank
from holdfast.models import risk
from holdfast.models.anomalies import score_unusual_accounts
from holdfast.models.clusters import cluster_customers
from holdfast.models.forecast import forecast_signups
from holdfast.models.odds import fit_churn_drivers
from holdfast.models.rules import learn_churn_rules
from holdfast.models.scorecards import KNOTS
from holdfast.plans.signups import count_monthly_signups
from holdfast.sources.store import Store
from tests.support import brute_force
from tests.support.compare import rows, sorted_rows
from tests.support.tables import account, customer


def to_pandas_by_id(df):
    return df.toArrow().to_pandas().set_index("customer_id").sort_index()


@pytest.mark.parametrize(
    "job",
    [
        cluster_customers,
        risk.score_churn_risk,
        risk.balance_at_risk_by_region,
        forecast_signups,
        learn_churn_rules,
        score_unusual_accounts,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_bank, job):
    assert rows(job(spark, empty_bank)) == []


class TestClusters:

    @pytest.mark.parametrize("rare_points", [2, 4])
    def test_rare_points_get_separate_clusters(self, spark, bank, rare_points):
        ages = [30] * 300 + [900] + list(range(31, 30 + rare_points))
        data_dir = bank(
            customerinfo=[
                customer(customer_id, age=age) for customer_id, age in enumerate(ages)
            ],
            churn=[account(customer_id) for customer_id in range(len(ages))],
        )
        clusters = to_pandas_by_id(cluster_customers(spark, data_dir))
        assert sorted(set(clusters.segment)) == list(range(rare_points + 1))
        assert clusters.squared_distance.max() == pytest.approx(0)


class TestOdds:

    def test_odds_ratios_are_null_for_empty_input(self, spark, empty_bank):
        ratios_df = fit_churn_drivers(spark, empty_bank)
        assert rows(ratios_df, "odds_ratio", "customers") == [(None, 0)] * 8


@pytest.fixture(scope="module")
def trained(spark, small_bank, tmp_path_factory) -> Store:
    store = Store(spark, tmp_path_factory.mktemp("risk"))
    risk.score_churn_risk(spark, small_bank, store.location)
    return store


class TestRisk:

    def test_reports_roc_auc_per_fold(self, trained):
        labeled = to_pandas_by_id(trained.read("scores").where("exited IN (0, 1)"))
        expected = {
            fold: brute_force.roc_auc(fold_scores.risk, fold_scores.exited)
            for fold, fold_scores in labeled.groupby("fold")
        }
        actual = dict(rows(trained.read("fold_quality"), "fold", "roc_auc"))
        assert actual == pytest.approx(expected, abs=1e-3)

    def test_out_of_fold_scores_have_no_label_leakage(self, spark, small_bank, trained):
        tables = Bank(spark, small_bank)
        exited = col("exited")
        flipped = when(col("customer_id") % 5 == 2, 1 - exited).otherwise(exited)
        modified = {
            "customerinfo": tables.raw("customerinfo"),
            "churn": tables.raw("churn").withColumn("exited", flipped),
        }
        before = to_pandas_by_id(trained.read("scores"))
        after = to_pandas_by_id(risk.score_churn_risk(spark, modified))
        max_diff_by_fold = (after.risk - before.risk).abs().groupby(before.fold).max()
        assert max_diff_by_fold.pop(2) < 1e-9
        assert max_diff_by_fold.min() > 0.05

    def test_stored_models_reproduce_training_scores(self, spark, small_bank, trained):
        rescored = to_pandas_by_id(
            risk.score_with_stored_models(spark, small_bank, trained.location)
        )
        assert rescored.equals(to_pandas_by_id(trained.read("scores")))

    def test_stored_models_preserve_per_region_risk(self, spark, bank, output):
        churn_rates = {1: 5, 128: 80, None: 40}
        samples = [
            (region, n < rate)
            for region, rate in churn_rates.items()
            for n in [*range(100)] * 9
        ]
        training_dir = bank(
            customerinfo=[
                customer(n, geography_id=region)
                for n, (region, _) in enumerate(samples)
            ],
            churn=[
                account(n, exited=int(exited)) for n, (_, exited) in enumerate(samples)
            ],
        )
        risk.score_churn_risk(spark, training_dir, output)
        scoring_dir = bank(
            customerinfo=[
                customer(n, geography_id=id_)
                for n, id_ in enumerate([*churn_rates, 255])
            ],
            churn=[account(n) for n in range(4)],
        )
        risks = to_pandas_by_id(
            risk.score_with_stored_models(spark, scoring_dir, output)
        ).risk
        assert list(risks) == pytest.approx([0.05, 0.8, 0.4, 0.35], abs=0.03)

    def test_rejects_stored_models_with_mismatched_terms(
        self, spark, small_bank, trained, monkeypatch
    ):
        monkeypatch.setitem(KNOTS, "tenure", (0, 3, 4, 10, 50))
        with pytest.raises(ValueError, match="other terms"):
            risk.score_with_stored_models(spark, small_bank, trained.location)

    def test_risk_is_null_only_without_training_data_in_other_folds(self, spark, bank):
        null_features = dict.fromkeys(
            ["age", "gender_id", "estimated_salary", "geography_id"]
        )
        data_dir = bank(
            customerinfo=[customer(5), customer(10), customer(-1, **null_features)],
            churn=[account(5), account(10), account(-1, exited=None, balance=None)],
        )
        assert sorted_rows(risk.score_churn_risk(spark, data_dir)) == [
            (-1, 4, None, pytest.approx(0, abs=0.02)),
            (5, 0, 0, None),
            (10, 0, 0, None),
        ]

    @pytest.mark.parametrize("stored", [False, True])
    def test_deposits_at_risk_weight_retained_balances_by_risk(
        self, spark, small_bank, trained, stored
    ):
        retained = brute_force.unambiguous_customers(small_bank).query("exited == 0")
        weighted = (
            retained.balance.clip(lower=0)
            * to_pandas_by_id(trained.read("scores")).risk[retained.index]
        )
        expected = weighted.groupby(retained.geography_id).sum().to_dict()
        model_path = trained.location if stored else None
        result_df = risk.balance_at_risk_by_region(
            spark, small_bank, model_path
        ).dropna()
        actual = dict(rows(result_df, "geography_id", "deposits_at_risk"))
        assert actual == pytest.approx(expected, abs=0.01)


class TestForecast:
    def test_outperforms_seasonal_naive_baseline(self, spark, medium_bank):
        baseline_df = count_monthly_signups(Bank(spark, medium_bank)).select(
            "geography_id",
            add_months("month_start", 12).alias("month_start"),
            col("signups").alias("repeated"),
        )
        errors_df = (
            forecast_signups(spark, medium_bank)
            .join(baseline_df, ["geography_id", "month_start"])
            .selectExpr("sum(abs(forecast - signups))", "sum(abs(repeated - signups))")
        )
        forecast_error, baseline_error = errors_df.first()
        assert forecast_error < 0.9 * baseline_error

    def test_extrapolates_trend_and_seasonality_without_holdout_leakage(
        self, spark, bank, output
    ):
        signups = {
            "1/1/2020": 2,
            "1/1/2021": 4,
            "1/1/2022": 6,
            "1/2/2023": 40,
            "never": 3,
        }
        join_dates = [doj for doj, count in signups.items() for _ in range(count)]
        data_dir = bank(
            customerinfo=[customer(n, bank_doj=doj) for n, doj in enumerate(join_dates)]
        )
        backtest_df = forecast_signups(spark, data_dir, output)
        assert backtest_df.where("forecast >= 0").count() == 3 * 12
        assert sorted_rows(backtest_df.where("forecast > 0 OR signups > 0")) == [
            (1, date(2023, 1, 1), 0, pytest.approx(8)),
            (1, date(2023, 2, 1), 40, 0),
        ]
        next_year_df = Store(spark, output).read("next_year")
        assert rows(next_year_df.groupBy(year("month_start")).count()) == [
            (2024, 3 * 12)
        ]

    def test_forecast_is_zero_without_prior_years(self, spark, bank):
        backtest_df = forecast_signups(spark, bank(customerinfo=[customer(1)]))
        assert rows(backtest_df, "forecast") == [(0.0,)] * 3 * 12


class TestRules:
    def test_finds_only_the_injected_high_churn_segments(self, spark, bank):
        rng = Random(4)
        customers, accounts = [], []
        for customer_id in range(4_000):
            age = rng.choice([None, *range(20, 80)])
            region = rng.choice([None, 1, 2, 3])
            num_products = rng.choice([None, 1, 1, 2, 2, 4])
            is_high_risk = num_products == 4 or (region == 2 and (age or 0) >= 50)
            exited = int(rng.random() < (0.8 if is_high_risk else 0.05))
            customers.append(customer(customer_id, age=age, geography_id=region))
            accounts.append(
                account(customer_id, num_of_products=num_products, exited=exited)
            )
        rules_df = learn_churn_rules(
            spark, bank(customerinfo=customers, churn=accounts)
        )
        assert sorted_rows(rules_df, "rule_rank", "rule") == [
            (1, "num_of_products >= 3"),
            (2, "age >= 50 AND geography_id = 2"),
        ]

    def test_low_support_regions_are_grouped_into_one_rule(self, spark, bank):
        customer_ids = range(5_000)
        num_regions = 200
        high_churn_regions = (7, 80, 199)
        churned = [
            n % num_regions in high_churn_regions or n // num_regions == 0
            for n in customer_ids
        ]
        data_dir = bank(
            customerinfo=[
                customer(n, geography_id=n % num_regions) for n in customer_ids
            ],
            churn=[account(n, exited=int(churned[n])) for n in customer_ids],
        )
        actual = rows(
            learn_churn_rules(spark, data_dir), "rule", "customers", "churned"
        )
        assert actual == [("geography_id IN (7, 80, 199)", 75, 75)]


class TestUnusualAccounts:
    def test_balance_is_scored_relative_to_peer_group(self, spark, bank):
        rng = Random(5)
        salaries = [20_000, 400_000] * 3_000
        balances = [round(salary * rng.uniform(0.9, 1.1)) for salary in salaries]
        balances[0] = 400_000
        data_dir = bank(
            customerinfo=[
                customer(n, estimated_salary=salary)
                for n, salary in enumerate(salaries)
            ],
            churn=[account(n, balance=balance) for n, balance in enumerate(balances)],
        )
        anomalies_df = score_unusual_accounts(spark, data_dir).where("is_unusual")
        assert rows(anomalies_df, "customer_id") == [(0,)]

    def test_every_account_with_a_balance_gets_one_finite_score(
        self, spark, awkward_bank
    ):
        accounts_df = Bank(spark, awkward_bank).accounts.where("balance IS NOT NULL")
        scored_df = score_unusual_accounts(spark, awkward_bank).where(
            "score BETWEEN 0 AND 1e30"
        )
        key_columns = ("customer_id", "balance")
        assert sorted_rows(scored_df, *key_columns) == sorted_rows(
            accounts_df, *key_columns
        )
