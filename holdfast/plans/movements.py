"""Reports on month-over-month and quarter-over-quarter changes in the customer base.

When only the end-of-period state matters, updates are reduced to one row per customer and period
before any window function runs, so window partition size is bounded by the number of periods.
The opening state, from the account table, has a null month, which sorts first.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    lag,
    lit,
    log,
    when,
    year,
    zeroifnull,
)

from holdfast.bank import Bank
from holdfast.functions.bands import CREDIT_SCORE_BANDS, GAPLESS_BALANCE_BANDS
from holdfast.functions.dates import month_elapsed_fraction, utc_month, utc_quarter
from holdfast.functions.ratios import percent
from holdfast.operators.changefeed import (
    UPDATE_ORDER_COLUMNS,
    apply_updates,
    is_upsert,
    get_latest_updates,
)
from holdfast.operators.months import cross_join_months
from holdfast.operators.pairing import aggregate_per_customer
from holdfast.operators.timelines import NearestValue, Timelines
from holdfast.sources.schemas import ACCOUNT_VALUE_TYPES
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Source, scan_table

# Additive smoothing for the stability index, so that an empty level does not make it infinite.
_SMOOTHING = 0.5


def monthly_churn_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return open, gained and lost customer counts and the churn rate per change feed month.

    A customer is open unless they exited or were deleted. Before their first update, their status
    comes from the account table.
    """
    change = col("change")
    monthly_df = (
        _open_status_changes(Bank(spark, source))
        .groupBy("month_start")
        .agg(F.sum(change).alias("change"), count_if(change < 0).alias("lost"))
    )
    open_at_start = col("closing") - change
    return _with_opening_and_closing_totals(monthly_df).select(
        "month_start",
        open_at_start.alias("open_at_start"),
        (change + col("lost")).alias("gained"),
        "lost",
        col("closing").alias("open_at_end"),
        percent("lost", open_at_start).alias("churn_rate"),
    )


def retention_by_cohort(spark: SparkSession, source: Source) -> DataFrame:
    """Return month-end retention per cohort for customers open at the start of the change feed.

    A customer's cohort is the year of their earliest join date, or null if they have none.
    """
    bank = Bank(spark, source)
    cohorts_df = aggregate_per_customer(
        bank.customers, joined_year=year(F.min("bank_doj"))
    )
    monthly_df = (
        _open_status_changes(bank)
        .where("began_open")
        .join(cohorts_df, "customer_id", "left")
        .groupBy("joined_year", "month_start")
        .agg(F.sum("change").alias("change"))
    )
    return _with_opening_and_closing_totals(monthly_df, "joined_year").select(
        "joined_year",
        "month_start",
        col("opening").alias("cohort_size"),
        col("closing").alias("still_open"),
        percent("closing", "opening", 2).alias("retention_rate"),
    )


def average_deposits_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly closing and average deposits across open accounts with a customer ID.

    The average is time-weighted, since interest income depends on how long each balance is held.
    """
    bank = Bank(spark, source)
    open_balance = when(
        ~col("is_delete") & ~col("exited").eqNullSafe(1), col("balance")
    )
    events_df = (
        bank.accounts.withColumn("is_delete", lit(False))
        .unionByName(bank.raw("churn_updates"), allowMissingColumns=True)
        .select(
            "customer_id", *UPDATE_ORDER_COLUMNS, zeroifnull(open_balance).alias("held")
        )
    )

    def aggregate_event_balances(df: DataFrame) -> DataFrame:
        """Sum each customer's opening balances and deduplicate their updates."""
        amount = when(isnull("update_id"), F.sum("held")).otherwise(F.max("held"))
        return aggregate_per_customer(df, *UPDATE_ORDER_COLUMNS, held=amount)

    change = col("held") - zeroifnull("held_before")
    monthly_df = (
        Timelines.of(events_df, prepare=aggregate_event_balances)
        .look(held_before=NearestValue("held", "before"))
        .events()
        .groupBy(utc_month("changed_at").alias("month_start"))
        .agg(
            F.sum(change).alias("change"),
            F.sum(change * month_elapsed_fraction("changed_at")).alias("not_yet_held"),
        )
    )
    return _with_opening_and_closing_totals(monthly_df).select(
        "month_start",
        col("closing").cast("double").alias("closing_deposits"),
        (col("closing") - col("not_yet_held")).alias("average_deposits"),
    )


def deposit_bridge_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each month's opening and closing deposits of open customers.

    The change is split into deposits from newly open customers, balance increases and decreases,
    and losses to exits and deletes. Losses are valued at the customer's start-of-month balance.
    """
    was_open = col("was_open")
    is_open = col("is_open")
    is_deleted = col("is_delete")
    delta = col("deposit") - col("deposit_before")
    flows = {
        "gained": when(is_open & ~was_open, delta),
        "grown": when(is_open & was_open & (delta > 0), delta),
        "shrunk": when(is_open & was_open & (delta < 0), -delta),
        "lost_to_exits": when(~is_open & ~is_deleted, -delta),
        "lost_to_deletes": when(~is_open & is_deleted, -delta),
    }
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    monthly_df = (
        _month_end_states(Bank(spark, source), with_deposits=True)
        .withColumn("was_open", lag(is_open, 1, False).over(customer_window))
        .withColumn("deposit_before", zeroifnull(lag("deposit").over(customer_window)))
        .groupBy("month_start")
        .agg(
            F.sum(delta).alias("change"),
            *(F.sum(flows[name]).alias(name) for name in flows)
        )
    )
    totals_df = _with_opening_and_closing_totals(monthly_df).withColumn(
        "opening", col("closing") - col("change")
    )
    amount_cols = (
        col(name).cast("decimal(38,2)") for name in ("opening", *flows, "closing")
    )
    return totals_df.select("month_start", *amount_cols)


def _month_end_states(bank: Bank, with_deposits: bool = False) -> DataFrame:
    """Return each customer's opening ``is_open`` state and that after each month with an update."""
    not_exited = ~col("exited").eqNullSafe(1)
    opening_df = aggregate_per_customer(
        bank.accounts, is_open=bool_and(not_exited), balance=F.sum("balance")
    )
    deposit_cols = ["is_delete", "balance"] if with_deposits else []
    month_end_df = get_latest_updates(
        bank.raw("churn_updates"),
        [(not_exited & ~col("is_delete")).alias("is_open"), *deposit_cols],
        within=[utc_month("changed_at").alias("month_start")],
    )
    deposit = zeroifnull(when(col("is_open"), col("balance")))
    return month_end_df.unionByName(opening_df, allowMissingColumns=True).withColumn(
        "deposit", deposit
    )


def _open_status_changes(bank: Bank) -> DataFrame:
    """Return ``change`` per customer and ``month_start``: 1 if opened, -1 if closed, else 0."""
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    open_flag = col("is_open").cast("int")
    return _month_end_states(bank).select(
        "customer_id",
        "month_start",
        (open_flag - lag(open_flag, 1, 0).over(customer_window)).alias("change"),
        first(isnull("month_start") & col("is_open"))
        .over(customer_window)
        .alias("began_open"),
    )


def _with_opening_and_closing_totals(
    monthly_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Zero-fill missing months and add ``opening`` and ``closing`` totals from ``change``.

    ``opening`` is the total before the first month; ``closing`` is the running total.
    """
    monthly_df = materialize(monthly_df)
    keys = [*group_cols, "month_start"]
    amount_cols = [name for name in monthly_df.columns if name not in keys]
    opening_amount = when(isnull("month_start"), col("change"))
    running_window = Window.partitionBy(*group_cols).orderBy("month_start")
    return (
        cross_join_months(monthly_df.select(*group_cols).distinct(), monthly_df)
        .unionByName(monthly_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in amount_cols))
        .withColumn("opening", F.sum(opening_amount).over(running_window))
        .withColumn("closing", F.sum("change").over(running_window))
        .dropna(subset="month_start")
    )


def credit_band_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers and exits per quarter for each transition between credit bands.

    A customer's band comes from their latest update with a credit score in that quarter.
    ``from_band`` is ``New`` if no earlier quarter has such an update.
    """
    scored_df = scan_table(spark, source, "churn_updates").where(
        is_upsert() & isnotnull("credit_score")
    )
    quarter_end_df = get_latest_updates(
        scored_df,
        ["credit_score", "exited"],
        [utc_quarter("changed_at").alias("quarter_start")],
    )
    customer_window = Window.partitionBy("customer_id").orderBy("quarter_start")
    return (
        quarter_end_df.withColumn("to_band", CREDIT_SCORE_BANDS.label("credit_score"))
        .withColumn("from_band", lag("to_band", 1, "New").over(customer_window))
        .groupBy("quarter_start", "from_band", "to_band")
        .agg(
            count("*").alias("customers"),
            count_if(col("exited") == 1).alias("exited_customers"),
        )
    )


def account_mix_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure distribution drift between the opening account table and its updated state.

    Returns one row per measure and level. ``stability_index`` is the population stability index
    (PSI) of the whole measure; above about 0.1, models fitted to the opening table need a refit.
    """
    bank = Bank(spark, source)
    latest_df = get_latest_updates(
        bank.cleaned("churn_updates"), ["is_delete", *ACCOUNT_VALUE_TYPES]
    )
    current_df = apply_updates(bank.accounts, materialize(latest_df))
    level_exprs = {
        "credit_score": CREDIT_SCORE_BANDS.label("credit_score"),
        "balance": GAPLESS_BALANCE_BANDS.label("balance"),
        "num_of_products": col("num_of_products").cast("string"),
        "has_cr_card": col("has_cr_card").cast("string"),
        "is_active_member": col("is_active_member").cast("string"),
    }
    counts_df = (
        bank.accounts.withColumn("is_current", lit(False))
        .unionByName(current_df.withColumn("is_current", lit(True)))
        .withColumns(level_exprs)
        .unpivot("is_current", list(level_exprs), "measure", "level")
        .groupBy("measure", "level")
        .agg(
            count_if(~col("is_current")).alias("opening_accounts"),
            count_if("is_current").alias("current_accounts"),
        )
    )
    measure_window = Window.partitionBy("measure")

    def smoothed_share(count_col: str) -> Column:
        smoothed_count = col(count_col) + _SMOOTHING
        return smoothed_count / F.sum(smoothed_count).over(measure_window)

    opening_share = smoothed_share("opening_accounts")
    current_share = smoothed_share("current_accounts")
    return (
        counts_df.withColumn(
            "shift",
            (current_share - opening_share) * log(current_share / opening_share),
        )
        .withColumn("stability_index", F.sum("shift").over(measure_window))
        .drop("shift")
    )
