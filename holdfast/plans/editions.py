"""Monthly point-in-time snapshots (editions) of the credit segment report.

Rather than recounting the accounts for each snapshot, the job computes monthly deltas per segment
and takes their running totals, so any number of missing snapshots can be backfilled in one pass.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, isnotnull, lag, lit, when

from holdfast.functions.bands import CREDIT_SCORE_BANDS
from holdfast.functions.dates import utc_month
from holdfast.functions.ratios import percent
from holdfast.operators.changefeed import (
    UPDATE_ORDER_COLUMNS,
    get_latest_updates,
    newest,
)
from holdfast.operators.pairing import aggregate_per_customer, join_subtotals
from holdfast.sources.store import Store
from holdfast.sources.tables import Source, scan_table

_STATE_COLUMNS = ("is_delete", "credit_score", "exited")


def refresh_credit_segment_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append missing snapshots of exit rate by credit segment to ``editions`` and return the table.

    Each month in which updates were sent gets a snapshot reflecting all updates sent through the
    end of that month. Stored snapshots are immutable, so run this only after a month's delivery is
    complete. The store keeps each customer's latest update per delivery, so the input can be either
    the new deliveries alone or a replay of the full feed.
    """
    store = Store(spark, output)
    previous_version = store.latest()
    updates = scan_table(spark, source, "churn_updates").select(
        "customer_id",
        utc_month("sent_at").alias("edition_month"),
        *UPDATE_ORDER_COLUMNS,
        *_STATE_COLUMNS
    )
    if previous_version:
        updates = updates.unionByName(previous_version.read("deliveries"))

    with store.publish() as version:
        deliveries = version.write(
            "deliveries", get_latest_updates(updates, _STATE_COLUMNS, ["edition_month"])
        )
        initial_deltas = _opening_deltas(scan_table(spark, source, "churn"), deliveries)
        snapshots = _compute_running_totals(
            initial_deltas.unionByName(_update_deltas(deliveries))
        )
        if previous_version:
            snapshots = snapshots.join(
                store.read_appended("editions"), "edition_month", "left_anti"
            )
        version.write("editions", snapshots)
    return store.read_appended("editions")


def _opening_deltas(accounts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Emit +1 for each initial row before any snapshot, and -1 at its customer's first update."""
    first_update_months = aggregate_per_customer(
        deliveries, replaced_in=F.min("edition_month")
    )
    is_retraction = col("sign") == -1
    return (
        join_subtotals(accounts, first_update_months, "left")
        .withColumn("sign", explode(lit([1, -1])))
        .where(~is_retraction | isnotnull("replaced_in"))
        .withColumn("edition_month", when(is_retraction, col("replaced_in")))
        .select("edition_month", "credit_score", "exited", "sign")
    )


def _update_deltas(deliveries: DataFrame) -> DataFrame:
    """Emit -1 for a customer's previous state and +1 for the new one in each updated month."""
    customer_window = Window.partitionBy("customer_id").orderBy("edition_month")
    states = deliveries.withColumn(
        "entering", newest(*_STATE_COLUMNS).over(customer_window)
    ).withColumn("leaving", lag("entering").over(customer_window))
    state_by_sign = create_map(lit(1), "entering", lit(-1), "leaving")
    # Keep deletes as zero deltas so that a month containing only deletes still gets a snapshot.
    sign = when(~col("state.is_delete"), col("sign")).otherwise(0)
    return states.select(
        "edition_month", explode(state_by_sign).alias("sign", "state")
    ).select("edition_month", "state.credit_score", "state.exited", sign.alias("sign"))


def _compute_running_totals(deltas: DataFrame) -> DataFrame:
    """Compute running totals per snapshot month and segment, including unchanged segments."""
    sign = col("sign").cast("bigint")
    monthly_deltas = deltas.groupBy(
        "edition_month", CREDIT_SCORE_BANDS.label("credit_score").alias("moved")
    ).agg(
        F.sum(sign).alias("accounts"),
        F.sum(when(isnotnull("exited"), sign)).alias("coded"),
        F.sum(sign * col("exited")).alias("exits"),
    )
    cumulative_window = Window.partitionBy("credit_score_segment").orderBy(
        "edition_month"
    )

    def running_total(column: str) -> Column:
        segment_delta = when(col("moved") == col("credit_score_segment"), col(column))
        return F.sum(segment_delta).over(cumulative_window).alias(column)

    totals = map(running_total, ("accounts", "coded", "exits"))
    return (
        monthly_deltas.withColumn(
            "credit_score_segment", explode(lit(CREDIT_SCORE_BANDS.labels))
        )
        .select("edition_month", "credit_score_segment", *totals)
        .distinct()
        .where(isnotnull("edition_month") & (col("accounts") > 0))
        .withColumn(
            "exit_rate", when(col("coded") > 0, percent("exits", "accounts", 2))
        )
        .drop("coded", "exits")
    )
