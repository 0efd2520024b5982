"""Streaming jobs that maintain the cleaned customer and account tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from holdfast.concurrency import run_concurrently
from holdfast.operators.changefeed import UPDATE_ORDER_COLUMNS, newest
from holdfast.operators.cleaning import (
    clean_customers,
    deactivate_exited,
    has_invalid_date,
)
from holdfast.operators.pairing import aggregate_per_customer
from holdfast.sources.increments import read_keyed_table
from holdfast.sources.schemas import ACCOUNT_VALUE_TYPES, CUSTOMER_VALUE_TYPES
from holdfast.sources.store import Store
from holdfast.streaming.batches import MicroBatch, run_stream
from holdfast.streaming.feeds import CATCH_UP_TRIGGER, Pace, read_change_feed


def stream_clean_customer_updates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Clean and deduplicate incoming customer updates and append them to ``customer_updates``.

    Updates with an unparseable joining date are flagged ``bad_date`` and also copied, with their
    raw text, to ``unreadable_dates``.
    """
    store = Store(spark, output)
    feed = read_change_feed(spark, source, "customerinfo_updates", pace).select(
        "update_id",
        "changed_at",
        "is_delete",
        "customer_id",
        *CUSTOMER_VALUE_TYPES,
        "sent_day"
    )
    run_stream(feed, store, _append_cleaned, pace)
    return store.read_appended("customer_updates").drop("sent_day")


def _append_cleaned(batch: MicroBatch) -> None:
    bad_date = has_invalid_date(batch.rows)
    cleaned = clean_customers(batch.rows.withColumn("bad_date", bad_date))
    run_concurrently(
        batch.store.spark,
        partial(batch.append_unseen, "customer_updates", cleaned),
        partial(batch.append_unseen, "unreadable_dates", batch.rows.where(bad_date)),
    )


def stream_account_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the latest account values and the update count for each customer.

    A late update is counted, but it neither overwrites a newer one nor undoes a delete.
    """
    store = Store(spark, output)
    feed = (
        deactivate_exited(read_change_feed(spark, source, "churn_updates", pace))
        .where(isnotnull("customer_id"))
        .select(
            "customer_id",
            *UPDATE_ORDER_COLUMNS,
            "is_delete",
            *ACCOUNT_VALUE_TYPES,
            "sent_day"
        )
    )
    run_stream(feed, store, _upsert_accounts, pace)
    return current_accounts(store)


def current_accounts(store: Store) -> DataFrame:
    """Read the non-deleted accounts from a store written by ``stream_account_state``."""
    accounts = read_keyed_table(store, "accounts", _merge_accounts)
    return accounts.where(~col("is_delete")).drop("update_id", "is_delete")


def _upsert_accounts(batch: MicroBatch) -> None:
    new_updates = batch.append_unseen("updates", batch.rows).withColumn(
        "update_count", lit(1)
    )
    batch.upsert("accounts", _merge_accounts(new_updates), _merge_accounts)


def _merge_accounts(rows: DataFrame) -> DataFrame:
    """Merge to one row per customer, keeping tombstones so late updates cannot undo a delete."""
    merged = aggregate_per_customer(
        rows,
        latest=newest("is_delete", *ACCOUNT_VALUE_TYPES),
        update_count=F.sum("update_count"),
    )
    return merged.select("customer_id", "latest.*", "update_count")
