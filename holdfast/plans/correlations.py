"""Pearson correlations between customer and account measures.

Each correlation uses the pairs where both measures are non-null and is rounded to four decimals.
It is null when a measure is constant, including when there are fewer than two pairs.
"""

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.bank import Bank
from holdfast.operators.correlation import (
    compute_cell_correlations,
    moments,
    compute_pair_correlations,
)
from holdfast.operators.pairing import SubtotalSpec
from holdfast.sources.scratch import create_small_dataframe
from holdfast.sources.tables import Source

MEASURES = (
    "age",
    "balance",
    "credit_score",
    "estimated_salary",
    "num_of_products",
    "tenure",
)
POPULATION_FILTERS = {"all": "true", "churned": "exited = 1", "retained": "exited = 0"}
_DECIMAL_PLACES = 4


class SalaryReport(NamedTuple):
    """The measure, population and output column name of a salary correlation report."""

    measure: str
    population: str
    heading: str

    @property
    def columns(self) -> tuple[str, str]:
        """The two columns to correlate."""
        return "estimated_salary", self.measure

    @property
    def subtotals(self) -> SubtotalSpec:
        """The per-customer account aggregates that the report requires."""
        return moments(
            [self.measure], [self.columns], POPULATION_FILTERS[self.population]
        )


_BALANCE_ALL = SalaryReport("balance", "all", "correlation_all_customers")
_BALANCE_CHURNED = SalaryReport("balance", "churned", "correlation_churned_customers")
_BALANCE_RETAINED = SalaryReport(
    "balance", "retained", "correlation_not_churned_customers"
)
_CREDIT_SCORE = SalaryReport("credit_score", "all", "correlation_salary_credit_score")


def corr_salary_balance_all(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation between salary and balance for all customers."""
    return _build_salary_report(Bank(spark, source), _BALANCE_ALL)


def corr_salary_balance_churned(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation between salary and balance for churned customers."""
    return _build_salary_report(Bank(spark, source), _BALANCE_CHURNED)


def corr_salary_balance_retained(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation between salary and balance for retained customers."""
    return _build_salary_report(Bank(spark, source), _BALANCE_RETAINED)


def corr_salary_credit_score(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation between salary and credit score for all customers."""
    return _build_salary_report(Bank(spark, source), _CREDIT_SCORE)


SALARY_REPORT_SUBTOTALS = {
    corr_salary_balance_all: _BALANCE_ALL.subtotals,
    corr_salary_balance_churned: _BALANCE_CHURNED.subtotals,
    corr_salary_balance_retained: _BALANCE_RETAINED.subtotals,
    corr_salary_credit_score: _CREDIT_SCORE.subtotals,
}


def correlation_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations of ``MEASURES`` for all, churned and retained customers."""
    bank = Bank(spark, source)
    column_pairs = list(combinations(MEASURES, 2))
    matrix_keys = create_small_dataframe(
        spark,
        [
            (population, *pair)
            for population in POPULATION_FILTERS
            for pair in column_pairs
        ],
        "population string, column_a string, column_b string",
    )
    correlations = compute_pair_correlations(
        bank.accounts, bank.customers, column_pairs, POPULATION_FILTERS
    )
    return (
        matrix_keys.join(correlations, matrix_keys.columns, "left")
        .fillna({"pair_count": 0})
        .withColumn("correlation", F.round("correlation", _DECIMAL_PLACES))
    )


def _build_salary_report(bank: Bank, report: SalaryReport) -> DataFrame:
    cells = bank.customers_with(report.subtotals)
    population_filters = {report.population: "true"}
    correlations = compute_cell_correlations(
        cells, [report.measure], [report.columns], population_filters
    )
    # A global aggregate returns exactly one row, even when there are no pairs.
    return correlations.agg(
        F.round(F.max("correlation"), _DECIMAL_PLACES).alias(report.heading)
    )
