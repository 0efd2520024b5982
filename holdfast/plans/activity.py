"""Customer activity and retention targeting reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, row_number

from holdfast.bank import Bank
from holdfast.functions.bands import age_bracket
from holdfast.functions.text import ends_with_ignore_case
from holdfast.operators.pairing import (
    SubtotalSpec,
    join_customer_accounts,
    aggregate_per_customer,
    join_subtotals,
)
from holdfast.sources.tables import Source

LONG_TENURE_YEARS = 5


def long_tenure_subtotals(tenure_over: int = LONG_TENURE_YEARS) -> SubtotalSpec:
    """Return a spec that counts ``active`` accounts with tenure above ``tenure_over`` years."""
    return SubtotalSpec(
        {"active": "sum(is_active_member)"}, f"tenure > {tenure_over:d}"
    )


def active_long_tenure_by_region(
    spark: SparkSession, source: Source, tenure_over: int = LONG_TENURE_YEARS
) -> DataFrame:
    """Count active accounts with tenure above ``tenure_over`` years per region name, descending."""
    bank = Bank(spark, source)
    return (
        bank.customers_with(long_tenure_subtotals(tenure_over))
        .join(bank.lookup("geographies"), "geography_id")
        .groupBy("geography_location")
        .agg(F.sum("active").alias("total_active_customer"))
        .orderBy(desc("total_active_customer"), "geography_location")
    )


def customers_by_surname_suffix(
    spark: SparkSession, source: Source, suffix: str = "on"
) -> DataFrame:
    """Return customers whose cleaned surname ends with ``suffix``, with their activity status.

    Matching is case-insensitive, but sensitive to accents and trailing whitespace.
    """
    bank = Bank(spark, source)
    return (
        join_customer_accounts(
            bank.customers.where(ends_with_ignore_case("surname", suffix)),
            bank.accounts,
        )
        .join(
            bank.lookup("activecustomer"), col("is_active_member") == col("active_id")
        )
        .select("customer_id", col("surname").alias("last_name"), "active_category")
    )


def retention_targets(spark: SparkSession, source: Source, top: int = 10) -> DataFrame:
    """Return the ``top`` inactive customers by balance for each region and age bracket.

    Customers with any exited account are excluded, since it is too late for a retention offer.
    Spark applies the per-group limit within each task before shuffling for the ranking window.
    """
    bank = Bank(spark, source)
    is_churned = col("exited") == 1
    is_dormant = (
        (col("exited") == 0) & (col("is_active_member") == 0) & (col("balance") > 0)
    )
    candidates = aggregate_per_customer(
        bank.accounts.where(is_churned | is_dormant),
        balance=F.max("balance"),
        has_left=bool_or(is_churned),
    ).where(~col("has_left"))
    rank_window = Window.partitionBy("geography_id", "age_bracket").orderBy(
        desc("balance"), "customer_id"
    )
    return (
        join_subtotals(bank.customers, candidates)
        .select("customer_id", "geography_id", age_bracket(), "balance")
        .distinct()
        .withColumn("target_rank", row_number().over(rank_window))
        .where(col("target_rank") <= top)
        .select("geography_id", "age_bracket", "target_rank", "customer_id", "balance")
    )
