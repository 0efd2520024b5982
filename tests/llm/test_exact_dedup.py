"""Tests for streaming exact deduplication, checked against a reference that groups by text."""

from collections import Counter, defaultdict
from pathlib import Path

import pytest

from holdfast.llm.exact_dedup import DuplicateIndex, drop_exact_duplicates
from holdfast.llm.queries import exact_duplicates
from holdfast.llm.statements import EXACT_DUPLICATES_SQL
from holdfast.streaming.feeds import Pace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    run_sql,
    with_colliding_columns,
)
from tests.support.compare import rows, sorted_rows


@pytest.fixture
def source(tmp_path) -> str:
    return str(tmp_path / "new arrivals")


@pytest.fixture
def deliver(spark, source):
    def add_file(new_rows: list[tuple]) -> None:
        df = with_colliding_columns(documents(spark, new_rows))
        df.coalesce(1).write.mode("append").parquet(source)

    return add_file


def expected_groups(input_rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in input_rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return Counter(
        (n, max(ids), len(ids), n == max(ids)) for ids in groups.values() for n in ids
    )


def actual_groups(index: DuplicateIndex) -> Counter:
    return Counter(rows(index.groups().drop("digest")))


def test_detects_duplicates_across_batches_runs_and_crashes(
    spark, source, deliver, output, crashing
):
    long_text = "Long " * 500_000
    first = [*enumerate(EDGE_CASE_TEXTS), (90, long_text), (91, "École")]
    second = [
        (-1, "TWO WORDS"),
        (92, "éCOLE"),
        (93, "ÉCOLE"),
        (93, "ÉCOLE"),
        (94, long_text + "."),
    ]
    third = [(95, long_text.upper()), (96, None), (97, "two  words")]
    index = DuplicateIndex(spark, source, output)
    deliver(first)
    deliver(second)
    index.ingest(Pace(files_per_batch=1))
    deliver(third)
    with crashing():
        index.ingest()
    assert actual_groups(index) == expected_groups(first + second)
    index.ingest()
    assert actual_groups(index) == expected_groups(first + second + third)
    assert list(Path(output).glob("_checkpoint/state/0/*/*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, source, deliver, output):
    input_rows = [(n, f"text {n % 170}") for n in range(240)]
    deliver(input_rows[:100])
    deliver(input_rows[100:])
    index = DuplicateIndex(spark, source, output, digest_bytes=1)
    index.ingest(Pace(files_per_batch=1))
    assert index.groups().select("digest").distinct().count() < 150
    assert actual_groups(index) == expected_groups(input_rows)


def test_keeps_one_row_with_max_id_per_group(spark):
    input_rows = [
        (None, "a"),
        (1, "A"),
        (2, "a"),
        (2, "a"),
        (3, None),
        (4, ""),
        (5, "É"),
        (6, "é"),
    ]
    input_df = with_colliding_columns(documents(spark, input_rows))
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted_rows(deduplicated_df, "doc_id") == [(None,), (2,), (4,), (5,), (6,)]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus):
    expected = run_sql(EXACT_DUPLICATES_SQL, corpus, "documents")
    assert sorted_rows(exact_duplicates(spark, corpus)) == expected
