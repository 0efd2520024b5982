"""Jobs that merge the change feeds into stored customer and account tables.

The first run on a store starts from the source table; later runs start from the stored one. A run
can process only new updates or replay the full feed. The result is independent of arrival order
and batching, because the store tracks which update set each value.

Most runs write only a per-customer delta, and the table is compacted periodically. Read it with
``MERGED_ACCOUNTS.read`` or ``MERGED_CUSTOMERS.read``, which apply pending deltas (merge-on-read).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from holdfast.bank import Bank
from holdfast.operators.changefeed import (
    UPDATE_ORDER_COLUMNS,
    apply_updates,
    get_latest_updates,
)
from holdfast.operators.pairing import aggregate_per_customer
from holdfast.operators.skew import salted_join, estimate_task_count
from holdfast.sources.increments import (
    Increment,
    MergeFunction,
    read_keyed_table,
    versions_since_compaction,
)
from holdfast.sources.schemas import ACCOUNT_VALUE_TYPES, CUSTOMER_VALUE_TYPES
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Source


@dataclass(frozen=True)
class MergedTable:
    """A stored table and its change ``log``, which holds the net effect of all updates per customer.

    ``combine`` reduces log rows to one per customer. ``apply`` applies those rows to the table
    and must be idempotent.
    """

    name: str
    log: str
    combine: MergeFunction
    apply: Callable[[DataFrame, DataFrame], DataFrame]

    def merge(
        self, store: Store, load_initial: Callable[[], DataFrame], batch: DataFrame
    ) -> DataFrame:
        """Publish a batch and return the merged table. ``load_initial`` seeds an empty store."""
        previous_versions = store.versions()
        with store.publish() as version:
            increment = Increment(store, previous_versions, version)
            compacted_log = increment.upsert(
                self.log, self.combine(batch), self.combine
            )
            if compacted_log is not None:
                base_version = (
                    versions_since_compaction(previous_versions, self.name)[0]
                    if previous_versions
                    else None
                )
                table = base_version.read(self.name) if base_version else load_initial()
                version.write(self.name, self.apply(table, compacted_log))
        return self.read(store)

    def read(self, store: Store) -> DataFrame:
        """Read the current table, applying any changes since the last compaction."""
        base_version, *delta_versions = versions_since_compaction(
            store.versions(), self.name
        )
        table = base_version.read(self.name)
        return (
            self.apply(table, read_keyed_table(store, self.log, self.combine))
            if delta_versions
            else table
        )


def merge_churn_updates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish ``accounts`` with each updated customer's rows replaced by their latest update.

    If the latest update is a delete, the customer is removed. ``last_update_id`` identifies the
    applied update and is null on unchanged rows. The latest updates, including deletes, are kept in
    ``winning_updates`` so that an older, late-arriving update has no effect.
    """
    bank = Bank(spark, source)
    return MERGED_ACCOUNTS.merge(
        Store(spark, output),
        lambda: bank.accounts.withColumn("last_update_id", lit(None).cast("bigint")),
        bank.cleaned("churn_updates"),
    )


def merge_customerinfo_updates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the cleaned ``customerinfo`` with customer upserts and deletes applied.

    Updates are partial: only their non-null columns are overwritten, in all of the customer's rows.
    A delete removes the customer and discards their values, so a later update creates a new record.
    """
    bank = Bank(spark, source)
    patches = _updates_to_patches(bank.cleaned("customerinfo_updates"))
    return MERGED_CUSTOMERS.merge(Store(spark, output), lambda: bank.customers, patches)


def apply_customer_updates(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply cleaned updates to cleaned customers using the rules of ``merge_customerinfo_updates``."""
    changes = _compute_net_changes(_combine_patches(_updates_to_patches(updates)))
    return _apply_changes(customers, materialize(changes))


def _latest_account_updates(updates: DataFrame) -> DataFrame:
    return get_latest_updates(updates, ["is_delete", *ACCOUNT_VALUE_TYPES])


def _apply_account_updates(accounts: DataFrame, winners: DataFrame) -> DataFrame:
    winners = winners.withColumnRenamed("update_id", "last_update_id")
    return apply_updates(accounts.where(isnull("last_update_id")), winners)


def _combine_patches(patches: DataFrame) -> DataFrame:
    latest_by_column = {
        name: F.max(name) for name in patches.columns if name != "customer_id"
    }
    return aggregate_per_customer(patches, **latest_by_column)


def _updates_to_patches(updates: DataFrame) -> DataFrame:
    """Convert updates to patches, tagging each delete, upsert and column value with its sequence key.

    A customer's patches can then be combined by taking each column's maximum (last write wins).
    """
    sequence_key = struct(*UPDATE_ORDER_COLUMNS)
    is_delete = col("is_delete")

    def build_column_patch(name: str) -> Column:
        change = struct(sequence_key.alias("stamp"), col(name).alias("value"))
        return when(~is_delete & isnotnull(name), change).alias(f"new_{name}")

    return updates.select(
        "customer_id",
        when(is_delete, sequence_key).alias("deleted"),
        when(~is_delete, sequence_key).alias("written"),
        *map(build_column_patch, CUSTOMER_VALUE_TYPES),
    )


def _compute_net_changes(patches: DataFrame) -> DataFrame:
    """Resolve each combined patch to the values written since the customer's last delete."""

    def is_after_last_delete(sequence_column: str) -> Column:
        return isnull("deleted") | (col(sequence_column) > col("deleted"))

    def resolve_value(name: str) -> Column:
        return when(is_after_last_delete(f"{name}.stamp"), col(f"{name}.value")).alias(
            name
        )

    return patches.select(
        "customer_id",
        isnotnull("deleted").alias("was_deleted"),
        is_after_last_delete("written").alias("is_alive"),
        *(resolve_value(f"new_{name}") for name in CUSTOMER_VALUE_TYPES),
    )


def _apply_patches(customers: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply one patch per customer. This operation is idempotent."""
    return _apply_changes(customers, _compute_net_changes(patches))


def _apply_changes(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert customers with a single full outer join and apply deletes.

    Customers updated after a delete are reinserted without their previous values.
    """
    was_deleted = col("was_deleted")
    upserted = (
        salted_join(
            customers,
            changes,
            "customer_id",
            "full",
            tasks=estimate_task_count(customers, changes),
        )
        .where(~was_deleted.eqNullSafe(True))
        .withColumns(
            {name: coalesce(f"new_{name}", name) for name in CUSTOMER_VALUE_TYPES}
        )
    )
    reinserted = changes.where(was_deleted & col("is_alive")).withColumnsRenamed(
        {f"new_{name}": name for name in CUSTOMER_VALUE_TYPES}
    )
    return upserted.select(customers.columns).union(
        reinserted.select(customers.columns)
    )


MERGED_ACCOUNTS = MergedTable(
    "accounts", "winning_updates", _latest_account_updates, _apply_account_updates
)
MERGED_CUSTOMERS = MergedTable(
    "customerinfo", "patches", _combine_patches, _apply_patches
)
