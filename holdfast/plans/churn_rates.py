"""Churn reports by gender, credit score, card ownership, age and region."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, dense_rank, desc, year

from holdfast.bank import Bank
from holdfast.functions.bands import (
    AGE_BANDS,
    CREDIT_SCORE_BANDS,
    BandScheme,
    age_bracket,
    credit_range_label,
    credit_segment,
)
from holdfast.functions.ratios import percent, rounded_mean, rounded_ratio
from holdfast.operators.pairing import SubtotalSpec
from holdfast.sources.tables import Source

EXIT_SUBTOTALS = SubtotalSpec({"exits": "sum(exited)", "rows": "count(*)"})
CHURNED_TENURE_SUBTOTALS = SubtotalSpec(
    {"total": "sum(tenure)", "known": "count(tenure)"}, "exited = 1"
)
CHURNED_BALANCE_SUBTOTALS = SubtotalSpec(
    {"total": "sum(balance)", "known": "count(balance)"}, "exited = 1"
)


def churn_rate_by_gender_latest_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the churn rate by gender for customers who joined in the latest join year."""
    bank = Bank(spark, source)
    latest_date = (
        bank.joining_dates.select("bank_doj").orderBy(desc("bank_doj")).limit(1)
    )
    return (
        bank.customers_with(EXIT_SUBTOTALS)
        .where(year("bank_doj") == year(latest_date.scalar()))
        .join(bank.lookup("gender"), "gender_id")
        .groupBy("gender_category")
        .agg(percent(F.sum("exits"), F.sum("rows"), 6).alias("churn_rate"))
    )


def credit_score_by_exit_status(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean credit score by account exit status, excluding unknown exit codes."""
    bank = Bank(spark, source)
    return (
        bank.accounts.join(bank.lookup("exitcustomer"), col("exited") == col("exit_id"))
        .groupBy("exit_category")
        .agg(rounded_mean("credit_score", 4).alias("avg_credit_score"))
    )


def exit_rate_by_credit_segment(
    spark: SparkSession, source: Source, bands: BandScheme = CREDIT_SCORE_BANDS
) -> DataFrame:
    """Compute the percentage of exited accounts per credit segment, best segment first."""
    return (
        Bank(spark, source)
        .accounts.groupBy(credit_segment(bands))
        .agg(percent(F.sum("exited"), count("*"), 2).alias("exit_rate"))
        .select("credit_score_segment", credit_range_label(bands), "exit_rate")
        .orderBy(bands.sort_key("credit_score_segment"))
    )


def credit_segment_churn_rank(
    spark: SparkSession, source: Source, bands: BandScheme = CREDIT_SCORE_BANDS
) -> DataFrame:
    """Rank credit segments by number of churned customers."""
    rank_window = Window.orderBy(desc("churned_customers"))
    return (
        Bank(spark, source)
        .accounts.where(col("exited") == 1)
        .groupBy(credit_segment(bands))
        .agg(count_distinct("customer_id").alias("churned_customers"))
        .select(
            "credit_score_segment",
            credit_range_label(bands),
            "churned_customers",
            dense_rank().over(rank_window).alias("credit_rank"),
        )
        .orderBy("credit_rank", bands.sort_key("credit_score_segment"))
    )


def churn_by_card_ownership(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the churn rate for customers with and without a credit card.

    Exits are summed over rows but divided by distinct customers, so duplicates inflate the rate.
    """
    bank = Bank(spark, source)
    return (
        bank.accounts.join(
            bank.lookup("creditcard"), col("has_cr_card") == col("credit_id")
        )
        .groupBy("category")
        .agg(
            count_distinct("customer_id").alias("total_customer"),
            F.sum("exited").alias("churned_customers"),
        )
        .withColumn("churn_rate", percent("churned_customers", "total_customer", 2))
    )


def exit_category_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers per exit code and add each code's label.

    Codes missing from the lookup table get a null label. Codes duplicated in it raise an error.
    """
    bank = Bank(spark, source)
    label = (
        bank.raw("exitcustomer")
        .where(col("exit_id") == col("exited").outer())
        .select("exit_category")
        .scalar()
    )
    return (
        bank.accounts.groupBy("exited")
        .agg(count_distinct("customer_id").alias("total_customer"))
        .select("exited", label.alias("exit_category"), "total_customer")
    )


def churned_tenure_by_age_bracket(
    spark: SparkSession, source: Source, bands: BandScheme = AGE_BANDS
) -> DataFrame:
    """Compute the count and mean tenure of churned customers per age bracket."""
    return (
        Bank(spark, source)
        .customers_with(CHURNED_TENURE_SUBTOTALS)
        .groupBy(age_bracket(bands))
        .agg(
            count_distinct("customer_id").alias("total_churn_customer"),
            rounded_ratio(F.sum("total"), F.sum("known"), 4).alias("avg_tenure"),
        )
        .orderBy("age_bracket")
    )


def region_churn_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank region names by number of churned customers, then by their rounded mean balance."""
    bank = Bank(spark, source)
    rank_window = Window.orderBy(desc("churned_customers"), desc("avg_balance"))
    return (
        bank.customers_with(CHURNED_BALANCE_SUBTOTALS)
        .join(bank.lookup("geographies"), "geography_id")
        .groupBy("geography_location")
        .agg(
            count_distinct("customer_id").alias("churned_customers"),
            rounded_ratio(F.sum("total"), F.sum("known"), 2).alias("avg_balance"),
        )
        .withColumn("location_rank", dense_rank().over(rank_window))
    )
