"""Recurring pipeline that builds the current records and all reports from the delivered data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from holdfast.bank import Bank
from holdfast.concurrency import run_concurrently
from holdfast.operators.changefeed import apply_updates, get_latest_updates
from holdfast.operators.pairing import deduplicate_by_mode, aggregate_per_customer
from holdfast.plans.cleaning import LOOKUP_TABLES
from holdfast.plans.extracts import get_distinct_data_lines, write_validated_lines
from holdfast.plans.merges import apply_customer_updates
from holdfast.plans.study import write_reports
from holdfast.sources.schemas import ACCOUNT_VALUE_TYPES
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Store, Version
from holdfast.sources.tables import Source


def apply_deliveries_and_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Ingest the extract files, apply both change feeds and write the 26 reports from the result.

    Publishes ``customerinfo`` and ``churn`` with one current record per id, the cleaned lookups,
    the ``accepted`` and ``quarantine`` lines and the reports, all as one version. Returns its
    ``region_totals``, in which accounts without a customer are grouped under the null region.
    """
    bank = Bank(spark, source)
    with Store(spark, output).publish() as version:
        customers, accounts, lookups = run_concurrently(
            spark,
            partial(_write_customers, bank, version),
            partial(_write_accounts, bank, version),
            lambda: version.write_all(
                **{name: bank.cleaned(name) for name in LOOKUP_TABLES}
            ),
        )
        write_reports(
            {"customerinfo": customers, "churn": accounts, **lookups}, version
        )
        return version.write(
            "region_totals", _compute_region_totals(bank, customers, accounts)
        )


def _write_customers(bank: Bank, version: Version) -> DataFrame:
    accepted = write_validated_lines(
        get_distinct_data_lines(bank.raw("customer_extracts")), version
    )
    all_customers = bank.customers.union(accepted.select(bank.customers.columns))
    current = materialize(
        apply_customer_updates(all_customers, bank.cleaned("customerinfo_updates"))
    )
    return version.write("customerinfo", deduplicate_by_mode(current).drop("row_count"))


def _write_accounts(bank: Bank, version: Version) -> DataFrame:
    latest_updates = get_latest_updates(
        bank.cleaned("churn_updates"), ["is_delete", *ACCOUNT_VALUE_TYPES]
    )
    current = materialize(apply_updates(bank.accounts, materialize(latest_updates)))
    return version.write("churn", deduplicate_by_mode(current).drop("row_count"))


def _compute_region_totals(
    bank: Bank, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    existing_ids = aggregate_per_customer(bank.raw("customerinfo")).withColumn(
        "was_known", lit(True)
    )
    return (
        customers.withColumn("is_customer", lit(True))
        .join(existing_ids, "customer_id", "left")
        .join(accounts.withColumn("is_account", lit(True)), "customer_id", "full")
        .groupBy("geography_id")
        .agg(
            count("is_customer").alias("customers"),
            count_if(col("is_customer") & isnull("was_known")).alias("new_customers"),
            count("is_account").alias("accounts"),
            count_if(col("exited") == 1).alias("churned"),
            count_if(col("is_active_member") == 1).alias("active"),
            F.sum("balance").cast("decimal(38,2)").alias("total_balance"),
            F.sum("estimated_salary").cast("decimal(38,2)").alias("total_salary"),
        )
    )
