"""Operators for change data capture (CDC) feeds with late, out-of-order and duplicate rows.

A customer's updates are applied in order of ``changed_at``, then ``update_id``. Rows with the
same ``update_id`` are duplicates. Updates with a null ``customer_id`` are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from holdfast.functions.columns import ColumnOrName
from holdfast.operators.pairing import aggregate_per_customer
from holdfast.operators.skew import salted_join

UPDATE_ORDER_COLUMNS = ("changed_at", "update_id")


def is_upsert() -> Column:
    """Return true for updates that have a ``customer_id`` and are not deletes."""
    return isnotnull("customer_id") & ~col("is_delete")


def newest(*columns: ColumnOrName) -> Column:
    """Aggregate to a struct of the latest update's ``changed_at``, ``update_id`` and columns."""
    return F.max(struct(*UPDATE_ORDER_COLUMNS, *columns))


def get_latest_updates(
    updates_df: DataFrame,
    columns: Sequence[ColumnOrName],
    within: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return the latest update per customer, or per customer and ``within`` columns.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    latest_df = aggregate_per_customer(updates_df, *within, latest=newest(*columns))
    return latest_df.select("*", "latest.*").drop("latest")


def apply_updates(target_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Apply upserts and deletes, replacing or removing all rows of each updated customer."""
    unchanged_df = salted_join(target_df, latest_df, "customer_id", "left_anti")
    return unchanged_df.unionByName(
        latest_df.where(~col("is_delete")).select(*target_df.columns)
    )
