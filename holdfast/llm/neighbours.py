"""Approximate nearest neighbour search using multi-probe LSH, reranked by exact distance.

Vectors are hash-partitioned into shards by id, so large groups of identical vectors do not cause
skew. Each task indexes one shard and probes it with one block of queries. Candidates are reranked
within the task, so only the top k per query are shuffled.
"""

import logging
import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from holdfast.llm.corpus import uniform
from holdfast.llm.multiprobe import LshHasher, LshParams, LshIndex, tune_lsh_params
from holdfast.operators.skew import get_shuffle_partitions
from holdfast.sources.scratch import materialize

logger = logging.getLogger(__name__)

SAMPLE_ROWS = 4_096
# Per-task limit on embedding values plus hash table entries, for vectors and queries separately.
MAX_VALUES_PER_TASK = 2**23

_MIN_SHARD_ROWS = 8_192
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    neighbours: int = 10,
    recall: float = 0.95,
    sample_rows: int = SAMPLE_ROWS,
    numbers_per_task: int = MAX_VALUES_PER_TASK,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs need ``vec_id`` and
    ``embedding`` columns; other columns are ignored. The score is the double-precision Euclidean
    distance, with ties broken by the smaller id. The LSH parameters are tuned to reach ``recall``
    on at most ``sample_rows`` vectors. Queries with too few candidates fall back to a brute-force
    search, so they return fewer than ``neighbours`` results only if no more exist.

    A query never matches its own id or a vector of a different dimensionality. Rows are dropped if
    their id is null, or their vector is null, empty, all zeros, or contains a null or non-finite
    value. Rows are deduplicated by id, keeping the greatest vector.
    """
    vectors, queries = materialize(_prepare_vectors(vectors)), materialize(
        _prepare_vectors(queries)
    )
    num_vectors, max_dimensions = vectors.agg(count("*"), F.max("dimensions")).first()
    if not num_vectors:
        return _select_top_k(
            vectors.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA), neighbours
        )
    tuned_params = tune_lsh_params(
        _sample_vectors(vectors, num_vectors, sample_rows, seed),
        neighbours,
        recall,
        seed,
    )
    logger.info("Searching with %s", tuned_params)
    rows_per_task = max(
        1, numbers_per_task // (max_dimensions + 2 * tuned_params.tables)
    )
    parallelism = min(
        get_shuffle_partitions(vectors.sparkSession), num_vectors // _MIN_SHARD_ROWS
    )
    num_shards = max(math.ceil(num_vectors / rows_per_task), parallelism)

    def search(query_df: DataFrame, params: LshParams | None) -> DataFrame:
        num_blocks = max(1, math.ceil(query_df.count() / rows_per_task))
        group_cols = ("dimensions", "shard", "block")
        vector_shards = vectors.withColumn(
            "shard", _hash_partition_id(num_shards)
        ).withColumn("block", _explode_partition_ids(num_blocks))
        query_blocks = query_df.withColumn(
            "block", _hash_partition_id(num_blocks)
        ).withColumn("shard", _explode_partition_ids(num_shards))
        cogrouped = vector_shards.groupBy(*group_cols).cogroup(
            query_blocks.groupBy(*group_cols)
        )
        candidates = cogrouped.applyInArrow(
            lambda shard, block: _search_shard(shard, block, params, neighbours),
            _CANDIDATE_SCHEMA,
        )
        return _select_top_k(candidates, neighbours)

    lsh_results = materialize(search(queries, tuned_params))
    complete_ids = lsh_results.where(col("rank") == neighbours).select(
        col("query_id").alias("vec_id")
    )
    incomplete_queries = materialize(queries.join(complete_ids, "vec_id", "left_anti"))
    if incomplete_queries.isEmpty():
        return lsh_results
    complete_results = lsh_results.join(
        complete_ids.toDF("query_id"), "query_id", "left_semi"
    )
    return complete_results.unionByName(search(incomplete_queries, None))


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    return (
        df.where(is_valid)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


def _sample_vectors(
    vectors: DataFrame, num_vectors: int, sample_rows: int, seed: int
) -> np.ndarray:
    """Collect a sample of vectors, keeping only those with its most common dimensionality."""
    with_random = vectors.withColumn("draw", uniform(seed, "vec_id"))
    rows = (
        with_random.where(col("draw") * num_vectors < 2 * sample_rows)
        .orderBy("draw")
        .take(sample_rows)
    )
    [(most_common_dims, _)] = Counter(row.dimensions for row in rows).most_common(1)
    return np.array(
        [row.embedding for row in rows if row.dimensions == most_common_dims],
        np.float64,
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), num_partitions).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


def _search_shard(
    shard: pa.Table, query_block: pa.Table, params: LshParams | None, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest candidates in a shard, by brute force if no ``params``."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(query_block):
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(shard)
        index = (
            LshIndex(LshHasher(params, vectors.shape[1]), vectors) if params else None
        )
        for query_id, query in zip(
            query_block["vec_id"].to_numpy(), _to_embedding_matrix(query_block)
        ):
            candidates = index.candidates(query) if index else np.arange(len(ids))
            candidates = candidates[ids[candidates] != query_id]
            diffs = vectors[candidates]
            diffs -= query
            distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            top_k = _smallest_k_indices(distances, k)
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    distances[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest values, breaking ties by the lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, k - 1)[k - 1])
    return candidates[np.argsort(values[candidates], kind="stable")[:k]]


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)
