"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and a path of length n takes about log n iterations. Each step is a
``min`` aggregate and a join, so no task has to hold a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from holdfast.operators.joins import join_skewed_to_summary
from holdfast.operators.skew import salted_join
from holdfast.sources.scratch import materialize


def connected_components(
    input_edges_df: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each non-isolated ``node`` with its smallest reachable node as ``component``."""
    edges_df = materialize(
        input_edges_df.where(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return (
        _explode_endpoints(edges_df)
        .select("node", col("low").alias("component"))
        .distinct()
    )


def _explode_endpoints(edges_df: DataFrame) -> DataFrame:
    return edges_df.withColumn("node", explode(array("high", "low")))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = salted_join(
        edges_df, _min_smaller_neighbour(edges_df, "low"), "low", "left"
    )
    return joined_df.select("high", least("low", "least").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        join_skewed_to_summary(
            edges_df, _min_smaller_neighbour(edges_df, "high"), ["high"]
        )
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _min_smaller_neighbour(edges_df: DataFrame, node_col: str) -> DataFrame:
    """Return each node with smaller neighbours as ``node_col``, and their minimum as ``least``."""
    return edges_df.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    unconverged_df = (
        _explode_endpoints(edges_df)
        .groupBy("node")
        .agg(count("*").alias("links"), F.min("low").alias("least"))
        .where((col("least") < col("node")) & (col("links") > 1))
    )
    return unconverged_df.isEmpty()
