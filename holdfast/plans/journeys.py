"""Customer journey reports built from each customer's sequence of change feed events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from holdfast.functions.dates import add_days, period_index, utc_month, within_days
from holdfast.functions.ratios import percent
from holdfast.operators.changefeed import UPDATE_ORDER_COLUMNS, is_upsert
from holdfast.operators.joins import join_skewed_to_summary
from holdfast.operators.pairing import aggregate_per_customer, single_value_or_null
from holdfast.operators.timelines import MaxValue, NearestValue, Timelines
from holdfast.sources.tables import Source, scan_table


def updates_by_region_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each account update with the customer's region as of the update's timestamp.

    ``region_source`` is ``update`` if the region comes from the latest customer update at or before
    that time, or ``base`` if it falls back to the base table. It is ``deleted`` or ``none`` when no
    region is available. Both feeds are unioned into one timeline to avoid a range join.
    """
    is_delete = col("is_delete")
    region_updates = scan_table(spark, source, "customerinfo_updates").select(
        "customer_id",
        *UPDATE_ORDER_COLUMNS,
        when(~is_delete, col("geography_id")).alias("geography_id"),
        when(is_delete, "deleted").otherwise("update").alias("region_source"),
    )
    base_regions = scan_table(spark, source, "customerinfo").select(
        "customer_id", "geography_id", lit("base").alias("region_source")
    )
    events = (
        scan_table(spark, source, "churn_updates")
        .select("customer_id", *UPDATE_ORDER_COLUMNS, "exited")
        .unionByName(region_updates, allowMissingColumns=True)
        .unionByName(base_regions, allowMissingColumns=True)
    )
    # Base rows have null timestamps and sort first. On ties, region updates precede account updates.
    order_columns = ["changed_at", "is_account", "update_id"]
    return (
        Timelines.of(events, order_columns, prepare=_deduplicate_events)
        .look(known=NearestValue("region", "before"))
        .events()
        .where("is_account")
        .select(
            "update_id",
            "customer_id",
            "changed_at",
            "exited",
            "known.geography_id",
            coalesce("known.region_source", lit("none")).alias("region_source"),
        )
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate updates and collapse each customer's base rows to the smallest region id."""
    is_account = isnull("region_source")
    return (
        events.groupBy("customer_id", *UPDATE_ORDER_COLUMNS, "exited", "region_source")
        .agg(F.min("geography_id").alias("geography_id"))
        .withColumn("is_account", is_account)
        .withColumn(
            "region", when(~is_account, struct("geography_id", "region_source"))
        )
        .drop("geography_id", "region_source")
    )


def inactivity_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run of consecutive inactive updates per customer, with its outcome.

    The ``outcome`` is ``active``, ``exited`` or ``deleted``, or ``open`` if the spell is ongoing.
    """
    state = (
        when(col("is_delete"), "deleted")
        .when(col("exited") == 1, "exited")
        .when(col("is_active_member") == 1, "active")
        .when(col("is_active_member") == 0, "inactive")
    )
    end_event = when(
        state != "inactive", struct(*UPDATE_ORDER_COLUMNS, state.alias("state"))
    )
    updates = (
        scan_table(spark, source, "churn_updates")
        .where(state.isNotNull())
        .select("customer_id", *UPDATE_ORDER_COLUMNS, end_event.alias("interruption"))
    )
    # Inactive updates belong to the same spell if and only if they share the same end event.
    return (
        Timelines.of(updates)
        .look(ending=NearestValue("interruption", "after"))
        .events()
        .where(isnull("interruption"))
        .groupBy("customer_id", "ending.changed_at", "ending.update_id", "ending.state")
        .agg(
            F.min(struct(*UPDATE_ORDER_COLUMNS)).alias("opening"),
            count("*").alias("update_count"),
        )
        .select(
            col("opening.update_id").alias("first_update_id"),
            "customer_id",
            col("opening.changed_at").alias("started_at"),
            col("changed_at").alias("ended_at"),
            "update_count",
            coalesce("state", lit("open")).alias("outcome"),
        )
    )


def winback_by_exit_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute win-back counts and rates by exit month, including returns within 30 and 90 days.

    An exit is an update that marks a customer as exited when the previous one did not. A customer's
    initial state is exited if any of their rows in the account table is. A return is the next
    update that marks them as retained. Recent months have a shorter observation window.
    """
    retained_at = when(col("exited") == 0, col("changed_at"))
    updates = (
        _opening_rows_and_updates(spark, source)
        .where(col("exited").isin(0, 1))
        .select("customer_id", *UPDATE_ORDER_COLUMNS, "exited")
    )

    def deduplicate_exit_states(events: DataFrame) -> DataFrame:
        states = aggregate_per_customer(
            events, *UPDATE_ORDER_COLUMNS, exited=F.max("exited")
        )
        return states.withColumn("stayed_at", retained_at)

    def count_returns_within(days: int) -> Column:
        is_within_window = within_days("changed_at", "returned_at", days)
        return count_if(is_within_window).alias(f"returned_in_{days}_days")

    return (
        Timelines.of(updates, prepare=deduplicate_exit_states)
        .look(
            had_exited=NearestValue("exited", "before"),
            returned_at=NearestValue("stayed_at", "after"),
        )
        .events()
        .where(isnotnull("update_id"))
        .where((col("exited") == 1) & ~col("had_exited").eqNullSafe(1))
        .groupBy(utc_month("changed_at").alias("month_start"))
        .agg(
            count("*").alias("exits"),
            count_returns_within(30),
            count_returns_within(90),
            count("returned_at").alias("returned"),
        )
        .withColumn("winback_rate", percent("returned", "exits", 2))
    )


def exits_after_product_change(
    spark: SparkSession, source: Source, exit_days: int = 90
) -> DataFrame:
    """Compute the exit rate within ``exit_days`` of each product count transition.

    This shows whether dropping or adding a product is a leading indicator of churn. Changes in the
    same update as the exit give no advance signal and are excluded. A customer's first update is
    compared with the account table, unless their rows there conflict. Changes observed for less
    than ``exit_days`` are counted only as ``recent_changes``, because they would bias the rate
    downward.
    """
    exited_at = when(col("exited") == 1, col("changed_at"))
    updates = _opening_rows_and_updates(spark, source).select(
        "customer_id",
        *UPDATE_ORDER_COLUMNS,
        "num_of_products",
        exited_at.alias("left_at"),
    )

    def deduplicate_product_counts(events: DataFrame) -> DataFrame:
        product_count = single_value_or_null("num_of_products")
        return aggregate_per_customer(
            events, *UPDATE_ORDER_COLUMNS, "left_at", to_products=product_count
        )

    max_changed_at = (
        scan_table(spark, source, "churn_updates").agg(F.max("changed_at")).scalar()
    )
    is_fully_observed = col("followed_up")
    exited_in_window = is_fully_observed & within_days(
        "changed_at", "exit_at", exit_days
    )
    return (
        Timelines.of(updates, prepare=deduplicate_product_counts)
        .look(
            from_products=NearestValue("to_products", "before"),
            exit_at=NearestValue("left_at", "after"),
        )
        .events()
        .where((col("from_products") != col("to_products")) & isnull("left_at"))
        .withColumn("followed_up", add_days("changed_at", exit_days) <= max_changed_at)
        .groupBy("from_products", "to_products")
        .agg(
            count_if(is_fully_observed).alias("changes"),
            count_if(exited_in_window).alias("followed_by_exit"),
            percent(count_if(exited_in_window), count_if(is_fully_observed), 2).alias(
                "exit_rate"
            ),
            count_if(~is_fully_observed).alias("recent_changes"),
        )
    )


def _opening_rows_and_updates(spark: SparkSession, source: Source) -> DataFrame:
    """Union the feed's upserts with the base account rows, which have null timestamps and sort first."""
    updates = scan_table(spark, source, "churn_updates").where(is_upsert())
    return updates.unionByName(
        scan_table(spark, source, "churn"), allowMissingColumns=True
    )


def balance_drawdowns(
    spark: SparkSession, source: Source, peak_days: int = 30, exit_days: int = 90
) -> DataFrame:
    """Find updates that leave an open account with at most half of its recent peak balance.

    The peak is the maximum over the ``peak_days`` before the update. ``exit_followed`` indicates
    whether the customer exited within the ``exit_days`` after it.
    """
    updates = (
        scan_table(spark, source, "churn_updates")
        .where(is_upsert())
        .select("customer_id", *UPDATE_ORDER_COLUMNS, "balance", "exited")
    )
    peak_balance = col("peak_balance")
    drawdowns = _with_rolling_peak_balance(
        updates.where(isnotnull("balance")), peak_days
    ).where(
        (col("exited") == 0) & (peak_balance > 0) & (col("balance") * 2 <= peak_balance)
    )
    return _with_subsequent_exit_flag(
        drawdowns, updates.where(col("exited") == 1), exit_days
    ).select(
        "update_id",
        "customer_id",
        "changed_at",
        "balance",
        "peak_balance",
        "exit_followed",
    )


def _with_rolling_peak_balance(updates: DataFrame, days: int) -> DataFrame:
    """Add ``peak_balance``, a rolling maximum that is exact whenever it exceeds the row's balance.

    Spark recomputes a sliding window frame for every row. To avoid that, time is bucketed into
    periods as long as the frame, and each balance is copied to an expiry row (``is_echo``) one
    period later. The peak is then the larger of two running maxima within a period: over the
    balances before the update, and over the expiry rows after it (van Herk 1992; Gil and Werman
    1993). Updates with the same timestamp are ordered by balance, so a higher balance at that
    timestamp never counts toward the peak.
    """
    is_expiry = col("is_echo")

    def add_expiry_rows(events: DataFrame) -> DataFrame:
        return (
            events.distinct()
            .withColumn("is_echo", explode(lit([False, True])))
            .withColumn(
                "moment", add_days("changed_at", when(is_expiry, days).otherwise(0))
            )
            .withColumns(
                {
                    "period": period_index("moment", days),
                    "fresh": when(~is_expiry, col("balance")),
                    "expiring": when(is_expiry, col("balance")),
                }
            )
        )

    order_columns = ["moment", "is_echo", "balance", "update_id"]
    return (
        Timelines.of(updates, order_columns, within=["period"], prepare=add_expiry_rows)
        .look(
            this_period=MaxValue("fresh", "before"),
            last_period=MaxValue("expiring", "after"),
        )
        .events()
        .where(~is_expiry)
        .withColumn("peak_balance", greatest("this_period", "last_period"))
    )


def _with_subsequent_exit_flag(
    updates: DataFrame, exits: DataFrame, days: int
) -> DataFrame:
    """Add ``exit_followed``, which is true if the customer exits within ``days`` after the update.

    With time bucketed into periods of that length, only two exits matter: the last in the update's
    period and the first in the next. Each update therefore joins to at most one summary row.
    """
    period = period_index("changed_at", days)
    period_offset = col("ahead")
    exit_summary = aggregate_per_customer(
        exits.withColumn("ahead", explode(lit([0, 1]))),
        (period - period_offset).alias("exit_period"),
        last_in_period=F.max(when(period_offset == 0, col("changed_at"))),
        first_in_next=F.min(when(period_offset == 1, col("changed_at"))),
    )
    exited_later_in_period = col("last_in_period") > col("changed_at")
    exited_in_window = exited_later_in_period | within_days(
        "changed_at", "first_in_next", days
    )
    return join_skewed_to_summary(
        updates.withColumn("exit_period", period),
        exit_summary,
        ["customer_id", "exit_period"],
        "left",
    ).withColumn("exit_followed", exited_in_window.eqNullSafe(True))
