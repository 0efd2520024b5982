"""The whole churn study as one job: clean, audit, report."""

from collections import ChainMap
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.bank import Bank, JoinedTables
from holdfast.concurrency import run_concurrently
from holdfast.plans import (
    activity,
    audits,
    balances,
    churn_rates,
    correlations,
    products,
    salaries,
    segments,
    signups,
)
from holdfast.plans.cleaning import (
    BANK_TABLES,
    write_cleaned_tables,
    write_renamed_accounts,
)
from holdfast.sources.files import compute_listing_digest
from holdfast.sources.scratch import create_small_dataframe
from holdfast.sources.store import Store, Version
from holdfast.sources.tables import Source, table_path

# This audit shows surnames as they were delivered, so it reads the raw tables.
RAW_AUDITS = (audits.audit_nulls_customerinfo,)

CLEANED_AUDITS = (
    audits.audit_nulls_churn,
    audits.audit_exited_active,
    audits.audit_surname_marks,
)

REPORTS = (
    balances.balance_by_region,
    balances.churned_balance_by_product_count,
    segments.segments_by_balance_and_age,
    salaries.top_salaries_in_quarter,
    salaries.salary_by_gender_and_activity,
    salaries.gender_income_rank_by_region,
    activity.active_long_tenure_by_region,
    activity.customers_by_surname_suffix,
    churn_rates.churn_rate_by_gender_latest_year,
    churn_rates.credit_score_by_exit_status,
    churn_rates.exit_rate_by_credit_segment,
    churn_rates.credit_segment_churn_rank,
    churn_rates.churn_by_card_ownership,
    churn_rates.exit_category_counts,
    churn_rates.churned_tenure_by_age_bracket,
    churn_rates.region_churn_rank,
    products.age_buckets_below_avg_cards,
    products.avg_products_of_cardholders,
    products.top_product_count_of_churned,
    signups.signups_by_year,
    signups.signups_by_month,
    signups.signups_year_month_totals,
    *correlations.SALARY_REPORT_SUBTOTALS,
)


def run_churn_study(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Clean the seven raw tables and write the four audits and all 26 reports from them.

    The account table with its card column renamed comes last. Everything is published as one
    version, so readers never see reports from different runs side by side. Returns the number of
    rows in each audit and report.

    After a stop, a run from the same unchanged folder to the same output copies the audits and
    reports that were finished and computes only the others.
    """
    inputs = ""
    if output and not isinstance(source, Mapping):
        inputs = compute_listing_digest(
            spark, [table_path(source, name) for name in BANK_TABLES]
        )
    with Store(spark, output).publish(inputs) as version:
        cleaned = write_cleaned_tables(Bank(spark, source), version)
        outputs = run_concurrently(
            spark,
            partial(write_reports, cleaned, version),
            *(partial(_write, job, source, version) for job in RAW_AUDITS),
            *(partial(_write, job, cleaned, version) for job in CLEANED_AUDITS),
        )
        contents = version.write(
            "contents", _count_output_rows(spark, ChainMap(*outputs))
        )
        write_renamed_accounts(cleaned["churn"], version)
    return contents


def write_reports(
    cleaned: Mapping[str, DataFrame], version: Version
) -> Mapping[str, DataFrame]:
    """Write the 26 reports from the seven cleaned tables, and return them by name."""
    spark = version.spark
    needs = {
        balances.balance_by_region: balances.BALANCE_SUBTOTALS,
        segments.segments_by_balance_and_age: segments.segment_subtotals(),
        salaries.salary_by_gender_and_activity: salaries.ACTIVITY_SUBTOTALS,
        activity.active_long_tenure_by_region: activity.long_tenure_subtotals(),
        churn_rates.churn_rate_by_gender_latest_year: churn_rates.EXIT_SUBTOTALS,
        churn_rates.churned_tenure_by_age_bracket: churn_rates.CHURNED_TENURE_SUBTOTALS,
        churn_rates.region_churn_rank: churn_rates.CHURNED_BALANCE_SUBTOTALS,
        products.age_buckets_below_avg_cards: products.CARDHOLDER_SUBTOTALS,
        **correlations.SALARY_REPORT_SUBTOTALS,
    }

    def write_from_one_join() -> Mapping[str, DataFrame]:
        unmet = [
            need for job, need in needs.items() if version.salvage(job.__name__) is None
        ]
        joined = JoinedTables(cleaned, unmet) if unmet else cleaned
        writes = (partial(_write, job, joined, version) for job in needs)
        return ChainMap(*run_concurrently(spark, *writes))

    written = run_concurrently(
        spark,
        write_from_one_join,
        *(
            partial(_write, job, cleaned, version)
            for job in REPORTS
            if job not in needs
        ),
    )
    return ChainMap(*written)


def _write(
    job: Callable[..., DataFrame], tables: Source, version: Version
) -> dict[str, DataFrame]:
    finished = version.salvage(job.__name__)
    rows = job(version.spark, tables) if finished is None else finished
    return {job.__name__: version.write(job.__name__, rows)}


def _count_output_rows(
    spark: SparkSession, outputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows of all stored outputs in one query."""
    names = (table.select(lit(name).alias("name")) for name, table in outputs.items())
    counts = dict(reduce(DataFrame.union, names).groupBy("name").count().collect())
    rows = [(name, counts.get(name, 0)) for name in sorted(outputs)]
    return create_small_dataframe(spark, rows, "output_name string, row_count bigint")
