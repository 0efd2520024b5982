"""Tests for repeated passage removal against a reference that tracks every window in memory."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from holdfast.llm.passages import remove_repeated_passages
from holdfast.llm.queries import repeated_passages
from holdfast.llm.statements import REPEATED_PASSAGES_SQL
from holdfast.llm.stretches import find_minimizer_spans
from holdfast.llm.words import split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    run_sql,
    with_colliding_columns,
    words_of,
)
from tests.support.compare import sorted_rows


def expected_passage_removal(texts: list[str | None], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        removed = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results.append(
            (doc_id, len(words), len(removed), deduplicated_text, sorted(removed))
        )
    return results


def run_passage_removal(spark, texts: list[str | None], **options) -> list[tuple]:
    input_df = with_colliding_columns(
        documents(spark, reversed(list(enumerate(texts))))
    )
    return [
        (*row, [s["start"] + n for s in spans for n in range(s["length"])])
        for *row, spans in sorted_rows(remove_repeated_passages(input_df, **options))
    ]


@pytest.mark.parametrize(("window", "busy_sample"), [(1, 0), (7, 0), (7, 0.3), (12, 1)])
def test_small_vocabulary_texts_match_reference(spark, configure, window, busy_sample):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(window)
    texts = [" ".join(rng.choices("aab", k=rng.randint(0, 40))) for _ in range(150)]
    texts += EDGE_CASE_TEXTS * 2
    actual = run_passage_removal(spark, texts, window=window, busy_sample=busy_sample)
    assert actual == expected_passage_removal(texts, window)


def test_keeps_only_first_occurrence_of_passages_within_and_across_documents(spark):
    passage = random_text(0, 60)
    short_passage = random_text(1, 19)
    texts = [
        f"{random_text(n, 30)} x{n} {passage} y{n} {short_passage} z{n}"
        for n in range(2, 200)
    ]
    texts += [
        texts[5].replace(" ", "\n "),
        texts[6].upper(),
        "loop " * 100_000,
        random_text(-1, 100_000),
    ]
    actual = run_passage_removal(spark, texts)
    assert actual == expected_passage_removal(texts, 20)
    assert [row[2] for row in actual] == [0, *[60] * 197, 112, 0, 99_999, 0]


def test_hot_key_handling_avoids_skew_from_common_phrase():
    common_phrase = random_text(0, 14)
    texts = [
        f"{random_text(n, 20)} {common_phrase} {random_text(n + 999, 20)}"
        for n in range(1, 500)
    ]
    words = split_words(pa.array(texts))
    key_counts = Counter(find_minimizer_spans(words, 20).keys.tolist())
    hot_keys = pa.array([key for key, count in key_counts.items() if count > 10])
    assert max(key_counts.values()) > 300
    assert (
        max(Counter(find_minimizer_spans(words, 20, hot_keys).keys.tolist()).values())
        <= 10
    )


def test_drops_null_ids_and_duplicate_rows(spark):
    text = random_text(0, 25)
    result_df = remove_repeated_passages(
        documents(spark, [(None, text), (4, text), (4, text)])
    )
    assert sorted_rows(result_df) == [(4, 25, 0, text, [])]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus):
    expected = run_sql(REPEATED_PASSAGES_SQL, corpus, "documents")
    assert sorted_rows(repeated_passages(spark, corpus)) == expected
