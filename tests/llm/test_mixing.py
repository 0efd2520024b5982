"""Tests for source mixing against iterative budget redistribution and a per-source sort."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from holdfast.llm.corpus import uniform
from holdfast.llm.mixing import allocate_copies, mix_sources
from holdfast.llm.queries import source_mix
from tests.llm.support import EDGE_CASE_TEXTS, table, with_colliding_columns, words_of
from tests.support.compare import sorted_rows

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def expected_mix_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            s: 3 * sizes[s] if s in capped else remaining * weights[s] / uncapped_weight
            for s in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def test_mix_matches_per_source_sort_by_odds_ratio(spark, corpus, corpus_documents):
    result_df = source_mix(spark, corpus).withColumn(
        "draw", uniform(0, "doc_id", "size")
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    rows_by_source = defaultdict(list)
    for document in corpus_documents:
        assert rows_by_id[document["doc_id"]].size == len(words_of(document["text"]))
        rows_by_source[document["source"]].append(rows_by_id[document["doc_id"]])
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = expected_mix_targets(
        sizes, {source: 1 + n % 3 for n, source in enumerate(sorted(sizes))}
    )

    for source, source_rows in rows_by_source.items():
        full_copies, remainder = divmod(targets[source], sizes[source])
        assert sum(row.inclusion * row.size for row in source_rows) == pytest.approx(
            remainder
        )
        for row in sorted(
            source_rows, key=lambda r: r.draw / (1 - r.draw) * (1 / r.inclusion - 1)
        ):
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.taken == row.size * (full_copies + (2 * remainder >= row.size))
            remainder -= row.size


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = {"B": 900, "a": 2, "é": 140, "ü": 0, None: 30}
    input_rows = [
        (n, source, "w " * size) for n, (source, size) in enumerate(sizes.items())
    ]
    result_df = allocate_copies(table(spark, input_rows, DOCUMENT_SCHEMA), (1, 2, 3))
    expected = expected_mix_targets(sizes, dict(zip(sizes, (1, 2, 3, 1, 2))))
    assert expected == {"B": 556, "a": 6, "é": 420, "ü": 0, None: 90}
    assert dict(sorted_rows(result_df, "source", "target")) == pytest.approx(expected)
    assert sorted_rows(result_df, "doc_id", "copies") == list(
        enumerate([1, 3, 3, 0, 3])
    )


def test_samples_documents_in_proportion_to_priority(spark):
    input_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'web' AS source", "'a b' AS text"
    )
    priority = lit([1, 3, 100])[col("doc_id") % 3]
    result_df = allocate_copies(input_df, {"web": 1}, budget=0.6, priority=priority)
    rates_df = result_df.groupBy("inclusion").agg(avg("copies"))
    assert sorted_rows(rates_df) == [
        (pytest.approx(rate), pytest.approx(rate, abs=0.015))
        for rate in (0.2, 0.6, 1.0)
    ]
    assert result_df.agg(F.sum("copies")).first()[0] == 18_000


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark):
    input_rows = [
        (n, [None, "a", "unlisted"][n % 3], text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    input_rows += [(None, "a", "no id"), (50, "a", "twice"), (50, "a", "twice")]
    input_rows += [(51, None, "w " * 10**6)]
    input_df = with_colliding_columns(table(spark, input_rows, DOCUMENT_SCHEMA))
    weights = {None: 1, "a": 1}
    allocations = allocate_copies(input_df, weights).collect()
    assert Counter((r.doc_id, r.size) for r in allocations) == Counter(
        (doc_id, len(words_of(text))) for doc_id, _, text in input_rows
    )
    assert all(
        r.copies == 0 for r in allocations if r.source == "unlisted" or not r.size
    )
    mixed_df = mix_sources(input_df.repartition(2), weights)
    assert mixed_df.columns == input_df.columns
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert copy_counts == Counter(
        row.doc_id for row in allocations for _ in range(row.copies)
    )
    assert (copy_counts[None], copy_counts[50], copy_counts[51]) == (3, 6, 1)


@pytest.mark.parametrize("given", [[], [(1, "a", None), (2, None, " ")]])
def test_corpus_without_words_returns_empty_mix(spark, given):
    assert mix_sources(table(spark, given, DOCUMENT_SCHEMA), (1, 2)).collect() == []


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="below zero"):
        allocate_copies(table(spark, [], DOCUMENT_SCHEMA), {"a": -1})


def test_samples_rows_with_null_ids_independently(spark):
    input_df = table(
        spark, [(None, "web", f"page {n}") for n in range(200)], DOCUMENT_SCHEMA
    )
    mixed_rows = sorted_rows(mix_sources(input_df, {"web": 1}, budget=0.3), "text")
    assert len(mixed_rows) == len(set(mixed_rows)) == 60
