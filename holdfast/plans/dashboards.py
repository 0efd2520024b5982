"""Jobs that publish dashboard tables."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    grouping_id,
    isnull,
    least,
    lit,
    trunc,
    when,
)

from holdfast.bank import Bank
from holdfast.functions.bands import age_bracket, credit_segment
from holdfast.functions.ratios import percent
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.pairing import (
    listings,
    join_customer_accounts,
    sum_over_pairs,
    aggregate_per_customer,
)
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Source

CUBE_DIMENSIONS = ("geography_id", "gender_id", "age_bracket", "credit_score_segment")

# Maps each label column in the profile table to its join key and lookup table.
PROFILE_LABELS = {
    "geography_location": ("geography_id", "geographies"),
    "gender_category": ("gender_id", "gender"),
    "card_category": ("has_cr_card", "creditcard"),
    "active_category": ("is_active_member", "activecustomer"),
    "exit_category": ("exited", "exitcustomer"),
}


def build_customer_profiles(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish ``customer_profiles``: cleaned customers joined to their accounts and lookup labels.

    Customers without an account are kept. ``cohort_size`` is the number of customer rows with the
    same join month.
    """
    profiles = customer_profiles(Bank(spark, source))
    with Store(spark, output).publish() as version:
        return version.write("customer_profiles", profiles)


def customer_profiles(bank: Bank) -> DataFrame:
    """Build the denormalized DataFrame that ``build_customer_profiles`` publishes."""
    cohort = trunc("bank_doj", "month").alias("cohort")
    cohort_sizes = materialize(
        bank.joining_dates.groupBy(cohort).agg(F.sum("rows").alias("cohort_size"))
    )
    profiles = join_customer_accounts(bank.customers, bank.accounts, "left").select(
        "*", cohort
    )
    for label, (key, lookup) in PROFILE_LABELS.items():
        profiles = profiles.join(
            bank.lookup(lookup).toDF(key, label), key, "left"
        ).drop(key)
    return profiles.join(broadcast_if_small(cohort_sizes), "cohort", "left").drop(
        "cohort"
    )


def churn_dashboard_cube(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish ``churn_cube``: churn and balances by region, gender, age and credit segment.

    All subtotals are included. ``rolled_up`` is a bitmask of the dimensions a row aggregates over
    (8, 4, 2 and 1, in that order), which distinguishes a subtotal from a null id. Customer counts
    are distinct within each row.
    """
    subtotals = (
        _aggregate_base_cells(Bank(spark, source))
        .groupingSets(_grouping_sets_with("shared_id"), "shared_id", *CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in ("members", "leavers", "total")),
        )
    )

    def count_distinct_customers(count_column: str) -> Column:
        capped_count = least(count_column, lit(1))
        return F.sum(
            when(isnull("shared_id"), col(count_column)).otherwise(capped_count)
        )

    customer_count = count_distinct_customers("members")
    churned_count = count_distinct_customers("leavers")
    cube = subtotals.groupBy("rolled_up", *CUBE_DIMENSIONS).agg(
        customer_count.alias("customers"),
        churned_count.alias("churned_customers"),
        percent(churned_count, customer_count).alias("churn_rate"),
        F.sum("total").cast("double").alias("total_balance"),
    )
    with Store(spark, output).publish() as version:
        return version.write("churn_cube", cube)


def _aggregate_base_cells(bank: Bank) -> DataFrame:
    """Pre-aggregate to the cube's finest grain before it is expanded into sixteen grouping sets.

    Nearly all customers fall in a single cell, so their counts are additive. The few in multiple
    cells keep separate rows, keyed by ``shared_id``, so that subtotals can deduplicate them.
    """
    account_totals = aggregate_per_customer(
        bank.accounts,
        credit_segment(),
        total=F.sum("balance"),
        has_left=bool_or(col("exited") == 1),
    )
    in_multiple_cells = count("*").over(Window.partitionBy("customer_id")) > 1
    return (
        listings(bank.customers, "geography_id", "gender_id", age_bracket())
        .join(account_totals, "customer_id")
        .withColumn("shared_id", when(in_multiple_cells, col("customer_id")))
        .groupBy("shared_id", *CUBE_DIMENSIONS)
        .agg(
            count("*").alias("members"),
            count_if("has_left").alias("leavers"),
            sum_over_pairs("total").alias("total"),
        )
    )


def _grouping_sets_with(key: str) -> list[list[str]]:
    sizes = range(len(CUBE_DIMENSIONS) + 1)
    return [
        [key, *subset]
        for size in sizes
        for subset in combinations(CUBE_DIMENSIONS, size)
    ]
