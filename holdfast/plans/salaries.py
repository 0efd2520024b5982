"""Reports on customers' estimated salaries."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    desc,
    expr,
    isnotnull,
    lit,
    try_divide,
)

from holdfast.bank import Bank
from holdfast.functions.ratios import percent, rounded_ratio, integer_ratio
from holdfast.operators.pairing import (
    SubtotalSpec,
    sum_over_pairs,
    aggregate_per_customer,
    join_subtotals,
)
from holdfast.operators.ranking import order_statistics
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Source

ACTIVITY_SUBTOTALS = SubtotalSpec({"listings": "count(*)"}, labels=["is_active_member"])


def top_salaries_in_quarter(
    spark: SparkSession, source: Source, quarter: int = 4, top: int = 5
) -> DataFrame:
    """Return the highest salaries among customers who joined in the given quarter of any year."""
    return (
        Bank(spark, source)
        .customers.where(F.quarter("bank_doj") == quarter)
        .select(
            "customer_id", "surname", col("estimated_salary").alias("highest_salary")
        )
        .orderBy(desc("highest_salary"), "customer_id", "surname")
        .limit(top)
    )


def salary_by_gender_and_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean salaries per gender as a comma-separated string: active, then inactive."""
    bank = Bank(spark, source)
    has_salary = isnotnull("estimated_salary").cast("int")
    mean_salary = integer_ratio(
        sum_over_pairs("estimated_salary"), sum_over_pairs(has_salary)
    )
    means_df = (
        bank.customers_with(ACTIVITY_SUBTOTALS)
        .groupBy("gender_id", "is_active_member")
        .agg(mean_salary.cast("string").alias("mean"))
    )
    concatenated_means = expr(
        "listagg(mean, ' , ') WITHIN GROUP (ORDER BY is_active_member DESC NULLS LAST, gender_id)"
    )
    return (
        means_df.join(bank.lookup("gender"), "gender_id")
        .groupBy(col("gender_category").alias("gender"))
        .agg(concatenated_means.alias("avg_salary_active_inactive"))
    )


def gender_income_rank_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean salary per region name and gender, ranked within the region before rounding."""
    bank = Bank(spark, source)
    salaries_df = (
        bank.customers.join(bank.lookup("geographies"), "geography_id")
        .join(bank.lookup("gender"), "gender_id")
        .groupBy("geography_location", col("gender_category").alias("gender"))
        .agg(
            F.sum("estimated_salary").alias("total"),
            count("estimated_salary").alias("known"),
        )
    )
    # Casting to a lower precision gives the quotient a scale of 12 instead of 6.
    mean_salary = try_divide(col("total").cast("decimal(28,2)"), "known")
    rank_window = Window.partitionBy("geography_location").orderBy(mean_salary.desc())
    return salaries_df.select(
        "geography_location",
        "gender",
        rounded_ratio("total", "known", 2).alias("avg_income"),
        dense_rank().over(rank_window).alias("gender_rank"),
    )


def churn_by_salary_decile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the churn rate and mean balance per salary decile.

    Equal salaries share a decile, so a very common salary can leave the next decile empty.
    """
    bank = Bank(spark, source)
    account_totals_df = aggregate_per_customer(
        bank.accounts,
        pairs=count("*"),
        exits=count_if(col("exited") == 1),
        balances=F.sum("balance"),
        known=count("balance"),
    )
    salaries_df = bank.customers.select("customer_id", "estimated_salary").dropna()
    joined_df = materialize(
        join_subtotals(salaries_df, account_totals_df).drop("customer_id")
    )
    salary = col("estimated_salary")
    decile = sum(
        (
            (salary > boundary).cast("int")
            for boundary in _compute_decile_boundaries(joined_df)
        ),
        start=lit(1),
    )
    return (
        joined_df.groupBy(decile.alias("decile"))
        .agg(
            F.sum("pairs").alias("accounts"),
            F.sum("exits").alias("churned"),
            F.min(salary).alias("min_salary"),
            F.max(salary).alias("max_salary"),
            percent(F.sum("exits"), F.sum("pairs"), 2).alias("churn_rate"),
            rounded_ratio(F.sum("balances"), F.sum("known"), 2).alias("avg_balance"),
        )
        .orderBy("decile")
    )


def _compute_decile_boundaries(df: DataFrame) -> list[Decimal]:
    """Return the upper salary bounds of the first nine deciles, weighted by ``pairs``."""
    positions = {f"top_{n}": expr(f"({n} * total - 1) div 10") for n in range(1, 10)}
    boundaries = order_statistics(
        df, [], "estimated_salary", "pairs", positions
    ).first()
    return [boundaries[name] for name in positions] if boundaries else []
