"""Reports on the distribution of account balances."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from holdfast.bank import Bank
from holdfast.functions.ratios import rounded_mean, rounded_ratio
from holdfast.operators.joins import broadcast_if_small, null_safe_join
from holdfast.operators.pairing import (
    SubtotalSpec,
    listings,
    join_customer_accounts,
    sum_over_pairs,
    aggregate_per_customer,
    join_subtotals,
)
from holdfast.operators.ranking import dense_ranks, exact_percentiles
from holdfast.operators.skew import salted_join
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Source

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = Decimal("1.5")

BALANCE_SUBTOTALS = SubtotalSpec(
    {
        "total": "sum(balance)",
        "known": "count(balance)",
        "largest": "max(balance)",
        "smallest": "min(balance)",
    }
)


def balance_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the total, mean, maximum and minimum balance for each region with customers.

    Regions whose customers have no accounts are kept, with null metrics.
    """
    bank = Bank(spark, source)
    balance_stats = (
        bank.customers_with(BALANCE_SUBTOTALS, "left")
        .groupBy("geography_id")
        .agg(
            F.sum("total").cast("double").alias("total_balance"),
            rounded_ratio(F.sum("total"), F.sum("known"), 2).alias("average_balance"),
            F.max("largest").cast("double").alias("max_balance"),
            F.min("smallest").cast("double").alias("min_balance"),
        )
    )
    return bank.lookup("geographies").join(balance_stats, "geography_id")


def reconcile_reported_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the ``balance_by_region`` total with the account table's total.

    The ``fate`` column classifies account rows by join outcome: dropped for one of three reasons,
    counted once, or counted multiple times. ``balance`` sums to the table's total and
    ``reported_balance`` to the report's.
    """
    bank = Bank(spark, source)
    regions = bank.lookup("geographies").withColumn("is_region", lit(True))
    match_counts = aggregate_per_customer(
        bank.customers.join(regions, "geography_id", "left"), times=count("is_region")
    )
    join_outcome = (
        when(isnull("customer_id"), "no_id")
        .when(isnull("times"), "unknown_customer")
        .when(col("times") == 0, "unknown_region")
        .when(col("times") == 1, "counted_once")
        .otherwise("counted_repeatedly")
    )
    return (
        bank.accounts.groupBy("customer_id")
        .agg(count("*").alias("rows"), F.sum("balance").alias("total"))
        .join(match_counts, "customer_id", "left")
        .groupBy(join_outcome.alias("fate"))
        .agg(
            F.sum("rows").alias("account_rows"),
            F.sum("total").cast("double").alias("balance"),
            F.sum(col("total") * zeroifnull("times"))
            .cast("double")
            .alias("reported_balance"),
        )
    )


def churned_balance_by_product_count(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean balance and count of churned customers by number of products."""
    return (
        Bank(spark, source)
        .accounts.where(col("exited") == 1)
        .groupBy("num_of_products")
        .agg(
            rounded_mean("balance", 2).alias("avg_balance"),
            count_distinct("customer_id").alias("num_customers"),
        )
        .orderBy(desc("avg_balance"), "num_of_products")
    )


def balance_percentiles_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact balance quartiles, the 99th percentile and zero-balance counts per region."""
    percentile_levels = {"p25": 25, "p50": 50, "p75": 75, "p99": 99}
    balances = materialize(
        _accounts_with_region_counts(Bank(spark, source)).select(
            "geography_id", "balance", "listings"
        )
    )
    counts = balances.groupBy("geography_id").agg(
        F.sum("listings").alias("accounts"),
        sum_over_pairs((col("balance") == 0).cast("int")).alias("zero_accounts"),
    )
    percentiles = exact_percentiles(
        balances, ["geography_id"], "balance", "listings", percentile_levels
    )
    return null_safe_join(counts, percentiles, ["geography_id"]).withColumns(
        {name: col(name).cast("double") for name in percentile_levels}
    )


def balance_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts whose balance lies outside Tukey's fences for their region."""
    bank = Bank(spark, source)
    output_columns = ("customer_id", "geography_id", "balance", "exited")
    accounts = materialize(
        _accounts_with_region_counts(bank).select(*output_columns, "listings")
    )
    quartiles = exact_percentiles(
        accounts, ["geography_id"], "balance", "listings", {"q1": 25, "q3": 75}
    )
    margin = (col("q3") - col("q1")) * IQR_MULTIPLIER
    fences = materialize(
        quartiles.withColumns(
            {"lower": col("q1") - margin, "upper": col("q3") + margin}
        )
    )
    balance = col("balance")
    side = when(balance < col("lower"), "low").when(balance > col("upper"), "high")
    outliers = materialize(
        null_safe_join(accounts, broadcast_if_small(fences), ["geography_id"])
        .where(side.isNotNull())
        .select(
            *output_columns,
            side.alias("side"),
            col("lower").cast("double").alias("lower_fence"),
            col("upper").cast("double").alias("upper_fence"),
        )
    )
    # Join to customer rows last, so that only the outliers fan out on duplicate customers.
    customer_regions = bank.customers.select("customer_id", "geography_id")
    return salted_join(
        outliers,
        customer_regions,
        "customer_id",
        and_on=["geography_id"],
        both_sides=True,
    )


def rank_accounts_by_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each account's dense rank by balance, both bank-wide and within its region."""
    bank = Bank(spark, source)
    joined = join_customer_accounts(
        bank.customers, bank.accounts.where(isnotnull("balance"))
    )
    accounts = materialize(joined.select("customer_id", "geography_id", "balance"))
    ranks = dense_ranks(accounts, "geography_id", "balance").withColumnsRenamed(
        {"overall_rank": "bank_rank", "group_rank": "region_rank"}
    )
    ranked = salted_join(accounts, ranks, "balance", and_on=["geography_id"])
    return ranked.select(*accounts.columns, "bank_rank", "region_rank")


def _accounts_with_region_counts(bank: Bank) -> DataFrame:
    """Join accounts with a non-null balance to per-region customer row counts (``listings``)."""
    with_balance = bank.accounts.where(isnotnull("balance"))
    return join_subtotals(with_balance, listings(bank.customers, "geography_id"))
