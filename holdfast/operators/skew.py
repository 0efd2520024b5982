"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) detects skew from the compressed bytes that a task reads. It
therefore misses duplicate rows, which compress to almost nothing, and keys whose few input rows
produce very many join pairs. This module uses row and pair counts instead, estimated from a
sample. The sample affects only partitioning, never the result.
"""

import logging
import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    greatest,
    grouping,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from holdfast.operators.joins import null_safe_join
from holdfast.session import configured
from holdfast.sources.scratch import create_small_dataframe

logger = logging.getLogger(__name__)

# A key with fewer rows and join pairs than this is never hot, whatever its share of the table.
HOT_KEY_ROWS_SETTING = "spark.holdfast.busyKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_HOT_KEY_SAMPLE_ROWS = 500
# Approximate maximum rows per task for stages that sort or hash all of a task's rows.
TASK_ROWS_SETTING = "spark.holdfast.taskRows"
_DEFAULT_TASK_ROWS = 500_000
# A hot key's salt grid cells are this many times smaller than an average partition, so that the
# load evens out when they are hash partitioned.
_CELLS_PER_PARTITION = 8

_ALSO = "_also"
_PLACE = "_place"
_CELL = "_cell"
_MATCHED = "_matched"
_LEFT_PARTS = "_left_parts"
_RIGHT_PARTS = "_right_parts"
_COPIED = "_copied"


class SaltGrid(NamedTuple):
    """A hot key's salt bucket count per side. Each left-right bucket pair is joined in one cell."""

    key: Any
    left_parts: int
    right_parts: int


def find_hot_keys(df: DataFrame, key: str, tasks: int = 1) -> set:
    """Return the key values that would each fill at least half of an average shuffle partition.

    There are therefore at most twice as many hot keys as partitions. ``df`` is sampled, so it
    should be cheap to scan.
    """
    return {grid.key for grid in plan_salt_grids(df, None, key, tasks)}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(*tables: DataFrame) -> int:
    """Return the task count that keeps rows per task bounded. The tables should be cheap to count.

    If one task is not enough, the count is rounded up to a multiple of the cores to use them all.
    """
    spark = tables[0].sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    row_count = sum(table.count() for table in tables)
    cores = spark.sparkContext.defaultParallelism
    return (
        1
        if row_count <= rows_per_task
        else cores * math.ceil(row_count / (rows_per_task * cores))
    )


def repartition_by_keys(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, or let Spark choose if ``tasks`` is 1.

    AQE respects an explicit partition count. Without one it coalesces partitions by compressed
    size, which can give a task millions of narrow rows.
    """
    return df.repartition(tasks, *keys) if tasks > 1 else df.repartition(*keys)


def override_shuffle_partitions(
    spark: SparkSession, tasks: int
) -> AbstractContextManager:
    """Return a context manager that fixes the shuffle partition count; a no-op if ``tasks`` is 1.

    Unlike ``repartition_by_keys``, this allows partial aggregation before the shuffle.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return configured(spark, settings if tasks > 1 else {})


def plan_salt_grids(
    left: DataFrame, right: DataFrame | None, key: str, tasks: int = 1
) -> list[SaltGrid]:
    """Plan a salt grid for each key whose join pairs would fill half an average shuffle partition.

    A grid's cell count is proportional to the key's pairs, and its shape follows the row counts of
    the two sides, which minimizes replication. If ``right`` is None, each key is assumed to have
    one row there. The partition count is the larger of the session's setting and ``tasks``.
    """
    spark = left.sparkSession
    hot_key_threshold = int(
        spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / hot_key_threshold)
    partitions = max(get_shuffle_partitions(spark), tasks)
    sample = left.select(key, lit(True).alias("is_left")).sample(fraction, seed=0)
    if right is not None:
        sample = sample.union(right.select(key, lit(False)).sample(fraction, seed=1))

    def estimate_row_count(side_filter: Column) -> Column:
        """Scale up the sampled count. A key sampled only once most likely has a single row."""
        return greatest(1 + (count_if(side_filter) - 1) / fraction, lit(1.0))

    rollup_rows = (
        sample.rollup(key)
        .agg(
            grouping(key).alias("is_total"),
            estimate_row_count(col("is_left")).alias("in_left"),
            estimate_row_count(~col("is_left")).alias("in_right"),
        )
        .withColumn("pairs", col("in_left") * col("in_right"))
        .where(col("pairs") >= hot_key_threshold)
        .orderBy(desc("is_total"), desc("pairs"))
        .take(1 + 2 * partitions)
    )
    if not rollup_rows:
        return []
    total, *key_stats = rollup_rows
    avg_partition_size = (
        max(total.in_left, total.in_right, sum(row.pairs for row in key_stats))
        / partitions
    )
    grids = [
        _build_salt_grid(
            row[key],
            row.in_left,
            row.in_right,
            _CELLS_PER_PARTITION * row.pairs / avg_partition_size,
        )
        for row in key_stats
        if 2 * row.pairs >= avg_partition_size
    ]
    if grids:
        logger.info("Spreading %d busy value(s) of %s", len(grids), key)
    return grids


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    and_on: Sequence[str] = (),
    both_sides: bool = False,
    tasks: int = 1,
) -> DataFrame:
    """Run an inner, left, full or anti join, salting the hot keys of ``left`` across tasks.

    A hot key's rows are spread over many grid cells, and the matching rows are replicated to each.
    ``both_sides`` (inner and left joins only) also handles keys that are hot in ``right`` or in the
    join output. An inner join may add null-safe equality on the ``and_on`` columns. The join uses
    at least ``tasks`` tasks. The result does not depend on which keys are detected as hot.
    """
    right, join_keys = right.where(isnotnull(key)), [key]
    grids = plan_salt_grids(left, right if both_sides else None, key, tasks)
    if and_on:
        # Struct equality is null-safe: fields match if they are equal or both null.
        left, right = (
            side.withColumn(_ALSO, struct(*and_on)) for side in (left, right)
        )
        right, join_keys = right.drop(*and_on), [key, _ALSO]
    if not grids:
        if tasks > 1:
            left, right = (
                repartition_by_keys(side, tasks, *join_keys) for side in (left, right)
            )
        return left.join(right, join_keys, how).drop(_ALSO)

    # An explicit partition count stops AQE from coalescing the salted partitions.
    partitions, join_keys = max(get_shuffle_partitions(left.sparkSession), tasks), [
        *join_keys,
        _CELL,
    ]
    left = _add_salt_columns(left, key, grids, _LEFT_PARTS, _RIGHT_PARTS).repartition(
        partitions, *join_keys
    )
    right = _add_salt_columns(right, key, grids, _RIGHT_PARTS, _LEFT_PARTS)
    right = right.withColumn(_COPIED, col(_LEFT_PARTS) > 1).drop(
        _LEFT_PARTS, _RIGHT_PARTS
    )
    joined = left.join(
        right.withColumn(_MATCHED, lit(True)).repartition(partitions, *join_keys),
        join_keys,
        how,
    )
    if both_sides:
        # A replicated left row has a match in some cell, so drop its unmatched replicas.
        joined = joined.where(col(_MATCHED) | (col(_RIGHT_PARTS) == 1))
    if how == "full":
        # A right row is replicated only if its key was seen on the left, so it matches in some cell.
        joined = joined.where(isnotnull(_LEFT_PARTS) | ~col(_COPIED))
    return joined.drop(_ALSO, _CELL, _MATCHED, _COPIED, _LEFT_PARTS, _RIGHT_PARTS)


def _build_salt_grid(
    key: Any, left_count: float, right_count: float, num_cells: float
) -> SaltGrid:
    right_parts = max(
        1,
        round(
            min(math.sqrt(num_cells * right_count / left_count), num_cells, right_count)
        ),
    )
    return SaltGrid(
        key, max(1, round(min(num_cells / right_parts, left_count))), right_parts
    )


def _add_salt_columns(
    df: DataFrame,
    key: str,
    grids: list[SaltGrid],
    own_parts_col: str,
    other_parts_col: str,
) -> DataFrame:
    """Assign each row a salt bucket on its own side and replicate it per bucket of the other."""
    key_type = df.schema[key].dataType.simpleString()
    grid_schema = f"`{key}` {key_type}, {_LEFT_PARTS} int, {_RIGHT_PARTS} int"
    grid_sizes = broadcast(create_small_dataframe(df.sparkSession, grids, grid_schema))
    df = null_safe_join(df.withColumn(_PLACE, _row_hash(df)), grid_sizes, [key], "left")
    salts = {own_parts_col: pmod(_PLACE, own_parts_col), other_parts_col: col(_CELL)}
    return (
        df.fillna(1, [own_parts_col, other_parts_col])
        .withColumn(_CELL, explode(sequence(lit(0), col(other_parts_col) - 1)))
        .withColumn(_CELL, salts[_LEFT_PARTS] * col(_RIGHT_PARTS) + salts[_RIGHT_PARTS])
        .drop(_PLACE)
    )


def _row_hash(df: DataFrame) -> Column:
    """Return a per-row hash that is deterministic across task retries.

    File-backed rows hash their file path and row index, which distinguishes even exact duplicates.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return xxhash64(spark_partition_id(), *df.columns)
    return xxhash64(metadata.file_path, metadata.row_index)
