"""Reports on when customers joined the bank."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    desc,
    lag,
    month,
    trunc,
    try_divide,
    when,
    year,
)

from holdfast.bank import Bank
from holdfast.operators.months import cross_join_months
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Source


def signups_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers per signup year, highest first. Missing dates are grouped under null."""
    return _count_signups_by_period(Bank(spark, source), "year", year("bank_doj"))


def signups_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers per calendar month of signup across all years, to show seasonality."""
    return _count_signups_by_period(Bank(spark, source), "month", month("bank_doj"))


def _count_signups_by_period(bank: Bank, period_name: str, period: Column) -> DataFrame:
    return (
        bank.customers.groupBy(period.alias(period_name))
        .agg(count_distinct("customer_id").alias("total_customer"))
        .orderBy(desc("total_customer"), period_name)
    )


def signups_year_month_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each signup year and month with the month's total across years and the year's total.

    The totals count rows with a non-null customer ID, so customers are not deduplicated.
    """
    return (
        Bank(spark, source)
        .joining_dates.groupBy(trunc("bank_doj", "month").alias("month_start"))
        .agg(F.sum("rows").alias("rows"))
        .withColumns({"year": year("month_start"), "month": month("month_start")})
        .select(
            "year",
            "month",
            F.sum("rows")
            .over(Window.partitionBy("month"))
            .alias("monthly_total_customer"),
            F.sum("rows")
            .over(Window.partitionBy("year"))
            .alias("yearly_total_customer"),
        )
        .orderBy(
            desc("yearly_total_customer"),
            desc("monthly_total_customer"),
            "year",
            "month",
        )
    )


def signup_trend_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly signups per region with running total, 12-month average and YoY growth."""
    region_window = Window.partitionBy("geography_id").orderBy("month_start")
    running_window = region_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rolling_window = region_window.rowsBetween(-11, Window.currentRow)
    rolling_mean = when(
        count("*").over(rolling_window) == 12, avg("signups").over(rolling_window)
    )
    yoy_growth = 100 * (
        try_divide("signups", lag("signups", 12).over(region_window)) - 1
    )
    return count_monthly_signups(Bank(spark, source)).withColumns(
        {
            "running_signups": F.sum("signups").over(running_window),
            "mean_12_months": rolling_mean,
            "growth_pct": yoy_growth,
        }
    )


def count_monthly_signups(bank: Bank) -> DataFrame:
    """Count ``signups`` per known region and month, zero-filled from first signup to last."""
    counts_df = materialize(
        bank.customers.withColumn("month_start", trunc("bank_doj", "month"))
        .groupBy("geography_id", "month_start")
        .agg(count_distinct("customer_id").alias("signups"))
    )
    return (
        cross_join_months(bank.raw("geographies").select("geography_id"), counts_df)
        .join(counts_df, ["geography_id", "month_start"], "left")
        .fillna({"signups": 0})
    )
