"""Streaming jobs that detect risk signals for individual customers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from holdfast.concurrency import run_concurrently
from holdfast.functions.bands import CREDIT_SCORE_BANDS
from holdfast.functions.dates import period_index, within_days
from holdfast.operators.changefeed import (
    UPDATE_ORDER_COLUMNS,
    is_upsert,
    get_latest_updates,
)
from holdfast.operators.joins import join_skewed_to_summary
from holdfast.operators.pairing import aggregate_per_customer
from holdfast.operators.skew import salted_join
from holdfast.operators.timelines import NearestValue, Timelines
from holdfast.sources.increments import narrowed_to, read_keyed_table
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Store
from holdfast.streaming.batches import MicroBatch, run_stream
from holdfast.streaming.feeds import CATCH_UP_TRIGGER, Pace, read_change_feed

# Attribution window: an exit is attributed to profile changes at most this many days before it.
EXIT_WITHIN_DAYS = 30


def stream_credit_score_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain an alert for each update that moves a customer to a worse credit segment.

    Late updates are applied in event-time order, so they can add, modify or retract an alert.
    """
    store = Store(spark, output)
    scores = (
        read_change_feed(spark, source, "churn_updates", pace)
        .where(is_upsert() & isnotnull("credit_score"))
        .select("customer_id", *UPDATE_ORDER_COLUMNS, "credit_score")
    )
    run_stream(scores, store, _update_alerts, pace)
    return read_current_alerts(store)


def read_current_alerts(store: Store) -> DataFrame:
    """Read the active alerts from a store written by ``stream_credit_score_alerts``."""
    return read_keyed_table(store, "alerts", _get_active_alerts).drop(
        "revision", "raised"
    )


def _update_alerts(batch: MicroBatch) -> None:
    """Evaluate new scores and re-evaluate each stored score that directly follows a new one."""
    new_scores = batch.append_unseen("scores", batch.rows, by="customer_id")
    scores = new_scores.withColumn("is_new", lit(True))
    if batch.earlier:
        adjacent_scores = _get_adjacent_scores(
            narrowed_to(batch.stored("scores"), new_scores.select("customer_id")),
            new_scores,
        )
        scores = materialize(
            scores.unionByName(adjacent_scores.withColumn("is_new", lit(False)))
        )
    scores = scores.withColumn("score", struct("credit_score", "is_new"))
    is_downgrade = CREDIT_SCORE_BANDS.position(
        "credit_score"
    ) > CREDIT_SCORE_BANDS.position("previous.credit_score")
    findings = (
        Timelines.of(scores, prepare=lambda distinct_scores: distinct_scores)
        .look(previous=NearestValue("score", "before"))
        .events()
        .where(when(col("is_new"), is_downgrade).otherwise(col("previous.is_new")))
        .select(
            "update_id",
            "customer_id",
            "changed_at",
            col("previous.credit_score").alias("previous_score"),
            "credit_score",
            CREDIT_SCORE_BANDS.label("previous.credit_score").alias("from_band"),
            CREDIT_SCORE_BANDS.label("credit_score").alias("to_band"),
            lit(batch.version.number).alias("revision"),
            is_downgrade.alias("raised"),
        )
    )
    batch.upsert("alerts", findings, _get_active_alerts)


def _get_adjacent_scores(stored_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return the last stored score before each customer's first new score, and all later ones."""
    sort_key = struct(*UPDATE_ORDER_COLUMNS)
    scores = join_skewed_to_summary(
        stored_scores,
        aggregate_per_customer(new_scores, first_new=F.min(sort_key)),
        ["customer_id"],
    )
    group_key = when(sort_key > col("first_new"), col("update_id")).alias("kept_apart")
    return get_latest_updates(scores, ["credit_score"], within=[group_key]).drop(
        "kept_apart"
    )


def _get_active_alerts(findings: DataFrame) -> DataFrame:
    latest = max_by(struct(*findings.columns), "revision").alias("latest")
    return findings.groupBy("update_id").agg(latest).select("latest.*").where("raised")


def stream_exits_after_profile_change(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Join each exit to the profile changes in the preceding 30 days and append to ``matches``.

    Either side may arrive first. A match is written by the batch in which its second side arrives.
    """
    store = Store(spark, output)
    common_columns = (
        "update_id",
        "customer_id",
        "changed_at",
        "changed_day",
        "sent_day",
    )
    exits = (
        read_change_feed(spark, source, "churn_updates", pace)
        .where(is_upsert() & (col("exited") == 1))
        .select(*common_columns, lit(True).alias("is_exit"))
    )
    changes = (
        read_change_feed(spark, source, "customerinfo_updates", pace)
        .where(is_upsert())
        .select(*common_columns, lit(False).alias("is_exit"), "geography_id")
    )
    run_stream(
        exits.unionByName(changes, allowMissingColumns=True),
        store,
        _append_matches,
        pace,
    )
    return store.read_appended("matches")


def _append_matches(batch: MicroBatch) -> None:
    exit_rows = batch.rows.where("is_exit").drop("is_exit", "geography_id")
    change_rows = batch.rows.where("NOT is_exit").drop("is_exit")
    exits, changes = run_concurrently(
        batch.store.spark,
        partial(batch.append_unseen, "exits", exit_rows),
        partial(batch.append_unseen, "changes", change_rows),
    )
    matches = _join_exits_to_changes(exits, changes)
    if batch.earlier:
        stored_exits = batch.stored_near(
            "exits", "changed_day", changes, EXIT_WITHIN_DAYS
        )
        stored_changes = batch.stored_near(
            "changes", "changed_day", exits, EXIT_WITHIN_DAYS
        )
        matches = matches.union(_join_exits_to_changes(stored_exits, changes)).union(
            _join_exits_to_changes(exits, stored_changes)
        )
    batch.version.write("matches", matches)


def _join_exits_to_changes(exits: DataFrame, changes: DataFrame) -> DataFrame:
    """Range join on customer and time bucket. A change can only match its own or the next one."""
    period = period_index("changed_at", EXIT_WITHIN_DAYS)
    exits = exits.select(
        "customer_id",
        period.alias("period"),
        col("update_id").alias("exit_update_id"),
        col("changed_at").alias("exited_at"),
    )
    changes = changes.select(
        "customer_id",
        explode(array(period, period + 1)).alias("period"),
        col("update_id").alias("profile_update_id"),
        col("changed_at").alias("profile_changed_at"),
        "geography_id",
    )
    return (
        salted_join(exits, changes, "customer_id", and_on=["period"], both_sides=True)
        .where(within_days("profile_changed_at", "exited_at", EXIT_WITHIN_DAYS))
        .select(
            "exit_update_id",
            "profile_update_id",
            "customer_id",
            "exited_at",
            "profile_changed_at",
            "geography_id",
        )
    )
