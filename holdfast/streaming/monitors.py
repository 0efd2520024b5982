"""Streaming jobs that maintain small tables of running aggregates for dashboards."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window

from holdfast.bank import Bank
from holdfast.concurrency import run_concurrently
from holdfast.functions.bands import credit_segment
from holdfast.functions.columns import any_null
from holdfast.functions.dates import add_days, utc_day
from holdfast.functions.ratios import percent
from holdfast.operators.changefeed import is_upsert
from holdfast.operators.cleaning import is_exited_but_active
from holdfast.operators.joins import join_skewed_to_summary
from holdfast.operators.pairing import listings, aggregate_per_customer
from holdfast.sources.increments import narrowed_to
from holdfast.sources.schemas import ACCOUNT_VALUE_TYPES
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Store
from holdfast.streaming.batches import MicroBatch, run_stream
from holdfast.streaming.feeds import (
    CATCH_UP_TRIGGER,
    Pace,
    read_change_feed,
    read_table_stream,
)

DAYS_PER_WEEK = 7
LATE_AFTER_DAYS = 1


def stream_churn_rate_by_region(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Update ``churn_by_region`` as account rows arrive, treating the customer table as static."""
    store = Store(spark, output)
    accounts = read_table_stream(spark, source, "churn", pace).select(
        "customer_id", "balance", "exited"
    )
    bank = Bank(spark, source)
    regions = listings(bank.customers, "geography_id").sortWithinPartitions(
        "customer_id"
    )
    run_stream(
        accounts, store, partial(_add_account_totals, bank, materialize(regions)), pace
    )
    return store.read("churn_by_region")


def _add_account_totals(bank: Bank, regions: DataFrame, batch: MicroBatch) -> None:
    """Update regional totals. ``regions`` has the row count (``listings``) per customer and region."""
    customer_totals = aggregate_per_customer(
        batch.rows,
        accounts=count("*"),
        churned=count_if(col("exited") == 1),
        balance=F.sum("balance"),
    )
    deltas = (
        narrowed_to(regions, batch.rows.select("customer_id"))
        .join(customer_totals, "customer_id")
        .withColumns(
            {name: col(name) * col("listings") for name in customer_totals.columns[1:]}
        )
        .drop("customer_id", "listings")
    )
    region_metrics = (
        bank.lookup("geographies")
        .join(batch.add_to_totals("totals", deltas, ["geography_id"]), "geography_id")
        .withColumn("churn_rate", percent("churned", "accounts", 2))
        .withColumn("total_balance", col("balance").cast("double"))
        .drop("balance")
    )
    batch.version.write("churn_by_region", region_metrics)


def stream_weekly_exits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain ``weekly_exits``: exit updates and distinct customers per 7-day window and segment.

    A sliding window starts at every UTC midnight. Late updates correct the windows they fall in.
    """
    store = Store(spark, output)
    date_columns = ("changed_day", "sent_day")
    exits = (
        read_change_feed(spark, source, "churn_updates", pace)
        .where(is_upsert() & (col("exited") == 1))
        .select(
            "update_id", "customer_id", "changed_at", credit_segment(), *date_columns
        )
    )
    run_stream(exits, store, _add_weekly_exits, pace)
    return store.read("weekly_exits")


def _add_weekly_exits(batch: MicroBatch) -> None:
    """Update weekly totals, counting a customer only if they have no stored exit in that window."""
    new_exits = batch.append_unseen("exits", batch.rows)
    exits = new_exits.withColumn("is_new", lit(1))
    if batch.earlier:
        stored_exits = batch.stored_near(
            "exits", "changed_day", new_exits, DAYS_PER_WEEK
        )
        counted_exits = join_skewed_to_summary(
            stored_exits,
            aggregate_per_customer(new_exits),
            ["customer_id"],
            "left_semi",
        )
        exits = exits.unionByName(counted_exits.withColumn("is_new", lit(0)))
    week = window("changed_at", f"{DAYS_PER_WEEK} days", "1 day")
    keys = ["week_start", "credit_score_segment"]
    deltas = aggregate_per_customer(
        exits.withColumn("week_start", utc_day(week["start"])),
        *keys,
        exit_updates=F.sum("is_new"),
        exited_customers=F.min("is_new"),
    )
    batch.add_to_totals("weekly_exits", deltas.drop("customer_id"), keys)


def stream_quality_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain ``daily_quality``: daily counts of duplicate, late, incomplete and inconsistent rows.

    Incomplete and inconsistent rows are also appended to ``faulty_rows``.
    """
    store = Store(spark, output)
    run_stream(
        read_change_feed(spark, source, "churn_updates", pace),
        store,
        _audit_batch,
        pace,
    )
    return store.read("daily_quality")


def _audit_batch(batch: MicroBatch) -> None:
    is_not_delete = ~col("is_delete")
    is_incomplete = is_not_delete & any_null(["customer_id", *ACCOUNT_VALUE_TYPES])
    is_inconsistent = is_not_delete & is_exited_but_active()
    is_late = col("sent_at") > add_days("changed_at", LATE_AFTER_DAYS)
    new_updates, _ = run_concurrently(
        batch.store.spark,
        partial(
            batch.append_unseen,
            "seen_updates",
            batch.rows.select("update_id", "sent_day"),
        ),
        partial(
            batch.version.write,
            "faulty_rows",
            batch.rows.where(is_incomplete | is_inconsistent),
        ),
    )
    # Count every row as a duplicate, then subtract the first delivery of each update.
    counts = batch.rows.groupBy("sent_day").agg(
        count("*").alias("row_count"),
        count("*").alias("repeated_rows"),
        count_if(is_late).alias("late_rows"),
        count_if(is_incomplete).alias("null_rows"),
        count_if(is_inconsistent).alias("exited_active_rows"),
    )
    first_deliveries = new_updates.select("sent_day", lit(-1).alias("repeated_rows"))
    deltas = counts.unionByName(first_deliveries, allowMissingColumns=True)
    batch.add_to_totals("daily_quality", deltas, ["sent_day"])
