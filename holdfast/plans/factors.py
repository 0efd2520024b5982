"""Churn factor statistics and customer survival analysis."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    product,
    sqrt,
    try_divide,
    when,
)

from holdfast.bank import Bank
from holdfast.functions.bands import CREDIT_SCORE_BANDS, age_bracket, credit_segment
from holdfast.operators.pairing import (
    listings,
    sum_over_pairs,
    aggregate_per_customer,
    join_subtotals,
)
from holdfast.sources.tables import Source

FACTORS = (
    "geography_id",
    "gender_id",
    "age_bracket",
    "credit_band",
    "tenure",
    "num_of_products",
    "has_cr_card",
)


def churn_factor_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the churn lift of each factor level and each factor's association with churn.

    ``lift`` is the level's churn rate divided by that of all accounts with a known outcome.
    ``cramers_v`` is the same for all levels of a factor and ranges from 0 (no association) to 1.
    """
    bank = Bank(spark, source)
    account_counts = aggregate_per_customer(
        bank.accounts.where(col("exited").isin(0, 1)),
        CREDIT_SCORE_BANDS.label("credit_score").alias("credit_band"),
        "tenure",
        "num_of_products",
        "has_cr_card",
        rows=count("*"),
        exits=F.sum("exited"),
    )
    level_counts = (
        listings(bank.customers, "geography_id", "gender_id", age_bracket())
        .join(account_counts, "customer_id")
        .withColumns({factor: col(factor).cast("string") for factor in FACTORS})
        .unpivot(["listings", "rows", "exits"], list(FACTORS), "factor", "factor_value")
        .groupBy("factor", "factor_value")
        .agg(
            sum_over_pairs("rows").alias("accounts"),
            sum_over_pairs("exits").alias("churned"),
        )
    )
    factor_window = Window.partitionBy("factor")
    total_accounts = F.sum("accounts").over(factor_window)
    churn_rate = col("churned") / col("accounts")
    base_rate = col("usual_share")
    # For a binary outcome, V squared is the between-level variance divided by the total variance.
    between_variance = (
        F.sum(col("accounts") * F.pow(churn_rate - base_rate, 2)).over(factor_window)
        / total_accounts
    )
    cramers_v = sqrt(try_divide(between_variance, base_rate * (1 - base_rate)))
    return level_counts.withColumn(
        "usual_share", F.sum("churned").over(factor_window) / total_accounts
    ).select(
        *level_counts.columns,
        try_divide(churn_rate, base_rate).alias("lift"),
        when(count("*").over(factor_window) > 1, cramers_v).alias("cramers_v"),
    )


def card_effect_within_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the churn odds ratio of credit card holders to non-holders, per region.

    The crude ratio compares all cardholders with all non-holders. The adjusted (Mantel-Haenszel)
    ratio is stratified by age, gender and number of products.
    """
    bank = Bank(spark, source)
    # Cells of the 2x2 contingency table, as (has_cr_card, exited).
    cells = {
        "card_left": (1, 1),
        "card_stayed": (1, 0),
        "none_left": (0, 1),
        "none_stayed": (0, 0),
    }
    account_counts = aggregate_per_customer(
        bank.accounts.where(col("has_cr_card").isin(0, 1) & col("exited").isin(0, 1)),
        "num_of_products",
        **{
            cell: count_if((col("has_cr_card") == has_card) & (col("exited") == exited))
            for cell, (has_card, exited) in cells.items()
        },
    )
    strata = (
        join_subtotals(bank.customers, account_counts)
        .groupBy("geography_id", "age", "gender_id", "num_of_products")
        .agg(*(F.sum(cell).alias(cell) for cell in cells))
        .withColumn("size", sum(map(col, cells)))
    )
    a, b, c, d = (col(cell).cast("double") for cell in cells)

    def pool_strata(cell_product: Column) -> Column:
        return F.sum(cell_product / col("size"))

    return strata.groupBy("geography_id").agg(
        F.sum("size").alias("accounts"),
        try_divide(F.sum(a) * F.sum(d), F.sum(b) * F.sum(c)).alias("crude_odds_ratio"),
        try_divide(pool_strata(a * d), pool_strata(b * c)).alias("adjusted_odds_ratio"),
    )


def tenure_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Compute Kaplan-Meier account survival by year of tenure, per credit segment.

    Accounts that have not exited are right-censored at their current tenure.
    """
    tenure_counts = (
        Bank(spark, source)
        .accounts.where((col("tenure") >= 0) & col("exited").isin(0, 1))
        .groupBy(credit_segment(), "tenure")
        .agg(count("*").alias("accounts"), F.sum("exited").alias("exits"))
    )
    segment_window = Window.partitionBy("credit_score_segment")
    at_risk = F.sum("accounts").over(segment_window.orderBy(desc("tenure")))
    survival = product(1 - col("exits") / col("at_risk")).over(
        segment_window.orderBy("tenure")
    )
    return tenure_counts.select(
        "credit_score_segment", "tenure", at_risk.alias("at_risk"), "exits"
    ).withColumn("survival", survival)
