"""Tests for language identification against a reference parser and held-out labels."""

import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from holdfast.llm.arrays import texts_to_bytes, bytes_to_texts
from holdfast.llm.corpus import read_table
from holdfast.llm.languages import (
    identify_languages,
    filter_by_language,
    train_language_model,
    normalize_texts,
)
from holdfast.llm.queries import document_languages, is_held_out
from holdfast.llm.suffix_automaton import LANE_BYTES, Lanes, SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_colliding_columns,
)
from tests.support.compare import sorted_rows

LABELLED_SCHEMA = "doc_id long, lang string, text string"
# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ka lo mi ren".split(), "bb": "шу да st qu".split()}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, lang, random_text(n, 80, syllables))
        for n in range(30)
        for lang, syllables in SYLLABLES.items()
    ]
    rows += [(None, None, "unlabelled"), (None, "cc", None), (1, "cc", "12 ?")]
    return train_language_model(
        with_colliding_columns(table(spark, rows, LABELLED_SCHEMA)), 10, 2_000
    )


def reference_phrase_count(text: bytes, reference: bytes) -> int:
    phrase_count = 0
    for start in range(0, len(text), LANE_BYTES):
        remaining = text[start : start + LANE_BYTES]
        while remaining:
            length = 1
            while length < len(remaining) and remaining[: length + 1] in reference:
                length += 1
            remaining = remaining[length:]
            phrase_count = phrase_count + 1
    return phrase_count


@settings(deadline=None)
@given(st.text("abé", min_size=1, max_size=60), st.lists(st.text("abcé"), min_size=1))
def test_automaton_phrase_count_matches_greedy_parse(reference, texts):
    texts = [*texts, "".join(texts) * 40]
    lanes = Lanes.of(*texts_to_bytes(pa.array(texts)))
    counts = SuffixAutomaton(reference.encode()).count_phrases(lanes)
    assert counts.tolist() == [
        reference_phrase_count(text.encode(), reference.encode()) for text in texts
    ]


def test_normalizes_texts_to_lowercase_words():
    texts = pa.array(["ÉTÉ,  12 Mal!", None, "?\x00", "é"])
    assert bytes_to_texts(*normalize_texts(texts)).to_pylist() == [
        " été mal ",
        " ",
        " ",
        " é ",
    ]


def test_training_uses_only_labelled_text_with_letters_and_respects_size_limit(model):
    assert {
        lang: automaton.reference_bytes <= 2_000 for lang, automaton in model.items()
    } == {
        "aa": True,
        "bb": True,
    }


def test_edge_case_texts_get_language_only_if_they_contain_letters(spark, model):
    input_df = with_colliding_columns(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    result_df = identify_languages(input_df, model)
    for text, (_, lang, score) in zip(
        EDGE_CASE_TEXTS, sorted_rows(result_df), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert lang in model and 0.5 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_long_text_is_scored_without_truncation(spark, model):
    text = (
        random_text(1, 50_000, SYLLABLES["aa"])
        + " "
        + random_text(2, 200_000, SYLLABLES["bb"])
    )
    assert sorted_rows(identify_languages(documents(spark, [(1, text)]), model)) == [
        (1, "bb", 1)
    ]


def test_breaks_ties_by_language_name(spark):
    tied_model = dict.fromkeys(["z", "b", "m"], SuffixAutomaton(b" ab ba "))
    input_df = documents(spark, [(1, "ab")])
    assert sorted_rows(identify_languages(input_df, tied_model)) == [
        (1, "b", pytest.approx(1 / 3))
    ]
    assert filter_by_language(input_df, tied_model).collect() == []


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    rows = [(None, "kalo miren"), (1, "renka"), (1, "renka"), (2, "шуда stqu")]
    rows += [(3, "42"), (4, None)]
    input_df = with_colliding_columns(documents(spark, rows))
    filtered_df = filter_by_language(input_df, model, ["aa"])
    assert filtered_df.columns == input_df.columns
    assert sorted_rows(filtered_df, "doc_id", "text") == rows[:3]
    assert sorted_rows(filter_by_language(input_df, {}), "doc_id", "text") == rows[:4]


def test_empty_model_returns_undetermined_and_empty_input_returns_no_rows(spark, model):
    empty_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert sorted_rows(
        identify_languages(documents(spark, [(1, "a")]), empty_model)
    ) == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_identifies_held_out_documents_without_label_leakage(
    spark, corpus, corpus_documents, tmp_path
):
    actual = sorted_rows(document_languages(spark, corpus))
    labels = {row["doc_id"]: row["lang"] for row in corpus_documents}
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in sorted(labels)
    ]
    correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in actual if held_out
    ]
    assert sum(correct) / len(correct) > 0.97

    corrupted_label = when(is_held_out(), "xx").otherwise(col("lang"))
    mislabelled_df = read_table(spark, corpus, "documents").withColumn(
        "lang", corrupted_label
    )
    mislabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted_rows(document_languages(spark, str(tmp_path))) == actual


def test_trains_on_many_rows_with_null_ids(spark):
    rows = [
        (None, lang, random_text(n, 9, syllables))
        for n in range(2_000)
        for lang, syllables in SYLLABLES.items()
    ]
    assert list(
        train_language_model(table(spark, rows, LABELLED_SCHEMA), 10, 2_000)
    ) == ["aa", "bb"]
