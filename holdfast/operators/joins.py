"""Join helpers that handle skewed keys and lookup tables too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from holdfast.sources.files import get_file_size

MAX_BROADCAST_BYTES = 8 * 2**20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if its files hold at most ``MAX_BROADCAST_BYTES``.

    A larger table, or one that comes from no files, is left to Spark, which then shuffles it.
    """
    total_bytes = 0
    for uri in df.inputFiles():
        total_bytes += get_file_size(df.sparkSession, uri)
        if total_bytes > MAX_BROADCAST_BYTES:
            return df
    return broadcast(df) if total_bytes else df


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping only the left join keys."""
    right_keys = {key: f"_right_{key}" for key in on}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), join_conditions, how
    ).drop(*right_keys.values())


def join_skewed_to_summary(
    skewed_df: DataFrame, summary_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join distinct rows with possibly skewed join keys to a summary that has no null keys.

    A plain join would share its shuffle with an upstream or downstream aggregate on the same keys,
    and adaptive query execution (AQE) does not split a shared shuffle. A null-safe join partitions
    by different expressions, so AQE can split its skewed partitions. Use ``salted_join`` instead
    if the rows may contain duplicates.
    """
    return null_safe_join(skewed_df, summary_df, on, how)
