"""Monthly signup forecasts per region, based on trend and seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    make_date,
    month,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from holdfast.bank import Bank
from holdfast.plans.signups import count_monthly_signups
from holdfast.sources.store import Store
from holdfast.sources.tables import Source

# Exponential decay factor: each year's weight relative to the next, so recent years dominate.
YEARLY_DECAY = 0.7

# Shrinkage prior: at this many signups, the regional and bank-wide estimates get equal weight.
PRIOR_SIGNUPS = 5_000


def forecast_signups(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backtest the forecast on the latest signup year and forecast the following year.

    Publishes ``backtest`` (the latest year's actuals and their forecast from earlier years) and
    ``next_year`` (the forecast for the following year from all years). Returns ``backtest``.
    """
    monthly_df = count_monthly_signups(Bank(spark, source))
    latest_year = F.max(F.year("month_start")).over(Window.partitionBy("geography_id"))
    monthly_df = monthly_df.withColumn("latest_year", latest_year)
    with Store(spark, output).publish() as version:
        written = version.write_all(
            backtest=forecast_year(monthly_df, col("latest_year")),
            next_year=forecast_year(monthly_df, col("latest_year") + 1).drop("signups"),
        )
    return written["backtest"]


def forecast_year(monthly_df: DataFrame, year: Column) -> DataFrame:
    """Return twelve rows per region with actual ``signups`` and a ``forecast`` from earlier years.

    Each calendar month has a baseline level, and all months of a region share one linear trend.
    Both are shrunk towards the bank-wide estimates, more strongly for smaller regions. The
    cross-region windows only process those twelve aggregated rows per region.
    """
    by_region, by_month, overall = (
        Window.partitionBy(*keys) for keys in (["geography_id"], ["month"], [])
    )
    level = col("level")
    weighted_signups = F.sum("evidence").over(by_region)
    region_weight = weighted_signups / (weighted_signups + PRIOR_SIGNUPS)

    def shrink(regional: Column, pooled: Column) -> Column:
        return region_weight * zeroifnull(regional) + (1 - region_weight) * zeroifnull(
            pooled
        )

    def growth_rate(window: WindowSpec) -> Column:
        return try_divide(
            F.sum("rise").over(window), F.sum(level * col("run")).over(window)
        )

    seasonal_share = try_divide(F.sum(level).over(by_month), F.sum(level).over(overall))
    baseline = shrink(level, F.sum(level).over(by_region) * seasonal_share)
    forecast = baseline * (
        1 + shrink(growth_rate(by_region), growth_rate(overall)) * col("years_back")
    )
    # Fall back to the region's monthly average for calendar months with no history.
    forecast = coalesce(forecast, avg(level).over(by_region))
    return _compute_monthly_trend_sums(monthly_df, year).select(
        "geography_id",
        make_date("year", "month", lit(1)).alias("month_start"),
        "signups",
        greatest(forecast, lit(0.0)).alias("forecast"),
    )


def _compute_monthly_trend_sums(monthly_df: DataFrame, year: Column) -> DataFrame:
    """Compute weighted least-squares sums over earlier years, per region and calendar month."""
    lag_years = col("back")
    signups = col("signups")
    weight = when(lag_years > 0, F.pow(lit(YEARLY_DECAY), lag_years - 1))

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(weight * value), F.sum(weight))

    history_df = monthly_df.withColumns(
        {
            "year": year,
            "month": month("month_start"),
            "back": year - F.year("month_start"),
        }
    )
    month_spine_df = (
        history_df.select("geography_id", "year")
        .distinct()
        .withColumn("month", explode(sequence(lit(1), lit(12))))
    )
    return (
        history_df.unionByName(month_spine_df, allowMissingColumns=True)
        .groupBy("geography_id", "year", "month")
        .agg(
            F.sum(when(lag_years == 0, signups).otherwise(0)).alias("signups"),
            F.sum(weight * signups).alias("evidence"),
            weighted_mean(signups).alias("level"),
            weighted_mean(lag_years).alias("years_back"),
            (
                weighted_mean(lag_years) * weighted_mean(signups)
                - weighted_mean(lag_years * signups)
            ).alias("rise"),
            (
                weighted_mean(lag_years * lag_years)
                - weighted_mean(lag_years) * weighted_mean(lag_years)
            ).alias("run"),
        )
    )
