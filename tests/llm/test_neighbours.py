"""Tests for approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from holdfast.llm.multiprobe import (
    LshHasher,
    LshIndex,
    tune_lsh_params,
    build_probe_sequence,
)
from holdfast.llm.neighbours import find_nearest_neighbours
from holdfast.llm.queries import similar_embeddings
from tests.llm.support import table, with_colliding_columns
from tests.support.compare import sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(results: list[tuple], vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@10, asserting ordered ranks and exact scores. IDs index into ``vectors``."""
    assert [row[:2] for row in results] == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        ids, scores = zip(*(row[2:] for row in results if row[0] == query_id))
        assert query_id not in ids and list(scores) == sorted(scores)
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    return hits / len(results)


def test_probes_start_at_nearest_boundaries_and_cross_at_most_one_per_projection():
    probes = [
        tuple(edge for edge in probe if edge >= 0)
        for probe in build_probe_sequence(3, 99).T
    ]
    assert probes[:4] == [(), (0,), (1,), (0, 1)]
    assert len(set(probes)) == len(probes) == 3**3


def test_clustered_vectors_yield_few_candidates():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(100, 32)), 40, 0) + rng.normal(
        0, 0.2, (4_000, 32)
    )
    index = LshIndex(LshHasher(tune_lsh_params(vectors, 10, 0.95), 32), vectors)
    assert 20 < np.mean([len(index.candidates(query)) for query in vectors[::40]]) < 100


def test_recall_holds_beyond_tuning_sample_regardless_of_sharding(spark):
    vectors = np.random.default_rng(1).normal(size=(6_000, 24)) * 1e4
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    actual = sorted_rows(
        find_nearest_neighbours(vectors_df, queries_df, sample_rows=500)
    )
    assert recall(actual, vectors, range(0, 6_000, 20)) >= 0.9
    sharded_df = find_nearest_neighbours(
        vectors_df, queries_df, sample_rows=500, numbers_per_task=20_000
    )
    assert sorted_rows(sharded_df) == actual


def test_query_meets_recall_target(spark, corpus):
    embeddings = pq.read_table(f"{corpus}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    actual = sorted_rows(similar_embeddings(spark, corpus))
    assert recall(actual, vectors, range(0, len(vectors), 100)) >= 0.9


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = table(spark, [(n, [1.0, 2.0]) for n in range(500)], VECTOR_SCHEMA)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 2"), 3, numbers_per_task=5_000
    )
    assert sorted_rows(result_df) == [(2, 1, 0, 0), (2, 2, 1, 0), (2, 3, 3, 0)]


def test_skips_invalid_rows_and_finds_distant_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0],
    ]
    valid_rows = [(0, [1.0, 0.0]), (1, [1.0, 1e-9]), (1, [1.0, 1e-9]), (2, [1.0, 1e12])]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_colliding_columns(table(spark, rows, VECTOR_SCHEMA))
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id NOT IN (1, 2)")
    )
    assert sorted_rows(result_df) == [(0, 1, 1, 1e-9), (0, 2, 2, 1e12)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    assert find_nearest_neighbours(vectors_df, vectors_df).collect() == []
