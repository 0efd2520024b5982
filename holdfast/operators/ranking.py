"""Exact percentiles and dense ranks of monetary amounts, for any number of rows.

No task sorts a whole group. Amounts are assigned to log-scale buckets (the ``block`` column) that
are 0.5% wide, so the full range of the money type needs fewer than 15,000. Running totals over the
buckets give each bucket's start offset. Within a bucket only distinct amounts are sorted, so even
an amount that makes up a third of the table is a single row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    expr,
    floor,
    log1p,
    signum,
    when,
)

from holdfast.functions.columns import ColumnOrName, any_of
from holdfast.operators.joins import broadcast_if_small, null_safe_join
from holdfast.sources.scratch import materialize

_BUCKET_WIDTH = 0.005


def order_statistics(
    df: DataFrame,
    by: Sequence[str],
    amount: str,
    weight: str,
    positions: Mapping[str, Column],
) -> DataFrame:
    """Return each group's ``total`` weight and its amounts at the named ascending sort positions.

    Each row occupies ``weight`` positions. Positions are zero-based expressions over ``total``.
    Amounts must be non-null. ``df`` is scanned twice, so it should be materialized.
    """

    def contains_position(position: Column) -> Column:
        return (position - col("start")).between(0, col("size") - 1)

    size = F.sum(weight).alias("size")
    bucketed = df.select(*by, amount, weight, _amount_bucket(amount))
    target_buckets = materialize(
        bucketed.groupBy(*by, "block")
        .agg(size)
        .withColumn("total", F.sum("size").over(Window.partitionBy(*by)))
        .withColumn("start", _exclusive_running_sum("size", by, "block"))
        .where(any_of(map(contains_position, positions.values())))
    )
    return (
        null_safe_join(bucketed, broadcast_if_small(target_buckets), [*by, "block"])
        .groupBy(*by, "total", "block", "start", amount)
        .agg(size)
        .withColumn(
            "start",
            col("start") + _exclusive_running_sum("size", [*by, "block"], amount),
        )
        .groupBy(*by, "total")
        .agg(
            *(
                F.max(when(contains_position(position), col(amount))).alias(name)
                for name, position in positions.items()
            )
        )
    )


def exact_percentiles(
    df: DataFrame,
    by: Sequence[str],
    amount: str,
    weight: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute the named percentiles per group. Input requirements match ``order_statistics``.

    Percentile ``p`` of ``n`` amounts lies at position ``p / 100 * (n - 1)``. It is linearly
    interpolated between the adjacent values in decimal arithmetic, so it is exact.
    """
    positions, percentiles = {}, []
    for name, percent in percents.items():
        scaled_position = f"{percent} * (total - 1)"
        positions[f"{name}_below"] = expr(f"({scaled_position}) div 100")
        positions[f"{name}_above"] = expr(f"({scaled_position} + 99) div 100")
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        fraction = expr(f"tinyint(({scaled_position}) % 100) * 0.01")
        percentiles.append((lower + (upper - lower) * fraction).alias(name))
    return order_statistics(df, by, amount, weight, positions).select(*by, *percentiles)


def dense_ranks(df: DataFrame, group: str, amount: str) -> DataFrame:
    """Return each distinct group and amount with a ``bigint`` ``overall_rank`` and ``group_rank``.

    Ranks are dense, and the largest amount has rank 1. Amounts must be non-null.
    """
    descending_window = Window.orderBy(desc(amount))
    bucket_ranks = materialize(
        df.select(group, amount)
        .distinct()
        .select("*", _amount_bucket(amount))
        .withColumn(
            "overall_rank", dense_rank().over(descending_window.partitionBy("block"))
        )
        .withColumn(
            "group_rank",
            dense_rank().over(descending_window.partitionBy("block", group)),
        )
    )

    def compute_rank_offsets(rank: str, by: Sequence[str]) -> DataFrame:
        sizes = bucket_ranks.groupBy("block", *by).agg(F.max(rank).alias("size"))
        offset = _exclusive_running_sum("size", by, desc("block"))
        return sizes.select("block", *by, offset.alias(f"{rank}_offset"))

    offsets = materialize(
        compute_rank_offsets("group_rank", [group]).join(
            compute_rank_offsets("overall_rank", []), "block"
        )
    )
    return null_safe_join(
        bucket_ranks, broadcast_if_small(offsets), ["block", group]
    ).select(
        group,
        amount,
        (col("overall_rank") + col("overall_rank_offset")).alias("overall_rank"),
        (col("group_rank") + col("group_rank_offset")).alias("group_rank"),
    )


def _amount_bucket(amount: str) -> Column:
    """Return the amount's log-scale bucket as ``block``. Buckets are monotonic in the amount."""
    value = col(amount).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) / _BUCKET_WIDTH).alias("block")


def _exclusive_running_sum(
    column: str, by: Sequence[str], order: ColumnOrName
) -> Column:
    return F.sum(column).over(Window.partitionBy(*by).orderBy(order)) - col(column)
