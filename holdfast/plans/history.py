"""Account snapshots and history, for rerunning reports as of any point in time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from holdfast.bank import Bank
from holdfast.functions.dates import utc_midnight, utc_month
from holdfast.operators.changefeed import apply_updates, get_latest_updates
from holdfast.operators.joins import join_skewed_to_summary
from holdfast.operators.pairing import aggregate_per_customer
from holdfast.operators.skew import salted_join
from holdfast.operators.timelines import NearestValue, Timelines
from holdfast.sources.increments import (
    Increment,
    narrowed_to,
    versions_since_compaction,
)
from holdfast.sources.schemas import ACCOUNT_VALUE_TYPES
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Store, Version
from holdfast.sources.tables import Source

_HISTORY_TABLE = "account_history"
_STATE_COLUMNS = ("is_delete", *ACCOUNT_VALUE_TYPES)


def accounts_as_of(
    spark: SparkSession, source: Source, cutoff: datetime | str | None = None
) -> DataFrame:
    """Return a snapshot of the cleaned account table just before ``cutoff``.

    The cutoff defaults to the start of the feed's latest UTC month. The result has the columns of
    ``churn``, so it can replace that table when rerunning any report.
    """
    bank = Bank(spark, source)
    updates = bank.cleaned("churn_updates")
    if cutoff is None:
        cutoff = updates.agg(utc_midnight(utc_month(F.max("changed_at")))).scalar()
    latest_updates = materialize(
        get_latest_updates(updates.where(col("changed_at") < cutoff), _STATE_COLUMNS)
    )
    return apply_updates(bank.accounts, latest_updates)


def build_account_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish ``account_history``, an SCD Type 2 table with one row per account version.

    A row is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for
    the current version. The store also retains processed updates. Later runs rebuild only customers
    with new updates, so late-arriving updates are inserted between existing versions. Most runs
    write only those customers, so read the table with ``read_current_history``.
    """
    store = Store(spark, output)
    previous_versions = store.versions()
    incoming_updates = Bank(spark, source).cleaned("churn_updates").drop("sent_at")
    incoming_updates = incoming_updates.where(isnotnull("customer_id"))
    with store.publish() as version:
        increment = Increment(store, previous_versions, version)
        if previous_versions:
            _update_history(increment, incoming_updates)
        else:
            updates = increment.append("updates", incoming_updates, by="customer_id")
            version.write(_HISTORY_TABLE, _build_validity_intervals(updates))
    return read_current_history(store)


def read_current_history(store: Store) -> DataFrame:
    """Read the up-to-date history from a store maintained by ``build_account_history``."""
    return _merge_history_versions(
        store, versions_since_compaction(store.versions(), _HISTORY_TABLE)
    )


def _update_history(increment: Increment, incoming_updates: DataFrame) -> None:
    """Append new updates and rebuild the history of the affected customers.

    Duplicates share a customer id, so only stored updates for customers in the batch are read.
    """
    customer_ids = materialize(aggregate_per_customer(incoming_updates))
    stored_updates = narrowed_to(increment.stored("updates"), customer_ids)
    existing_updates = materialize(
        salted_join(stored_updates, customer_ids, "customer_id")
    )
    new_updates = salted_join(
        incoming_updates,
        existing_updates.select("update_id").distinct(),
        "update_id",
        "left_anti",
    )
    appended = increment.append("updates", new_updates, by="customer_id")

    revision = lit(increment.version.number)
    version = increment.version
    revised_customers = version.write(
        "revised_customers",
        aggregate_per_customer(appended).withColumn("newest", revision),
    )
    updates = salted_join(
        existing_updates, revised_customers.drop("newest"), "customer_id"
    ).unionByName(appended)
    changes = _build_validity_intervals(materialize(updates)).withColumn(
        "revision", revision
    )
    version.write(f"{_HISTORY_TABLE}_changes", changes)
    if increment.compacts(_HISTORY_TABLE):
        versions_to_compact = [
            *versions_since_compaction(increment.earlier, _HISTORY_TABLE),
            version,
        ]
        version.write(
            _HISTORY_TABLE,
            _merge_history_versions(increment.store, versions_to_compact),
        )


def _merge_history_versions(store: Store, versions: Sequence[Version]) -> DataFrame:
    """Merge the first version's full history with later deltas, keeping each customer's latest revision."""
    base_version, *delta_versions = versions
    history = base_version.read(_HISTORY_TABLE)
    if not delta_versions:
        return history
    latest_revisions = aggregate_per_customer(
        store.read_from(delta_versions, "revised_customers"), newest=F.max("newest")
    )
    changes = store.read_from(delta_versions, f"{_HISTORY_TABLE}_changes")
    all_revisions = history.unionByName(changes, allowMissingColumns=True)
    return (
        join_skewed_to_summary(all_revisions, latest_revisions, ["customer_id"], "left")
        .where(col("revision").eqNullSafe(col("newest")))
        .select(history.columns)
    )


def _build_validity_intervals(updates: DataFrame) -> DataFrame:
    """Drop no-op updates, then close each validity interval at the next remaining update."""
    return (
        Timelines.of(
            updates, order=["changed_at"], prepare=_latest_update_per_timestamp
        )
        .look(previous=NearestValue("state", "before"))
        .where(~col("state").eqNullSafe(col("previous")))
        .look(valid_to=NearestValue("changed_at", "after"))
        .events()
        .where(~col("state.is_delete"))
        .select(
            "customer_id", col("changed_at").alias("valid_from"), "valid_to", "state.*"
        )
        .drop("is_delete")
    )


def _latest_update_per_timestamp(updates: DataFrame) -> DataFrame:
    """Keep the last update per customer and timestamp, since the others never took effect."""
    latest_updates = get_latest_updates(
        updates, _STATE_COLUMNS, within=[col("changed_at").alias("instant")]
    )
    return latest_updates.select(
        "customer_id", "changed_at", struct(*_STATE_COLUMNS).alias("state")
    )
