"""Tests for SentencePiece encoding and decoding against the ``sentencepiece`` library."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from holdfast.llm.corpus import resolve_tokenizer_path
from holdfast.llm.piece_lattice import build_suffix_array
from holdfast.llm.queries import PIECE_MODEL, sentence_piece_ids
from holdfast.llm.sentence_pieces import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    load_codec,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_colliding_columns,
)
from tests.support.compare import sorted_rows


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@given(
    st.lists(st.sampled_from([1, 2, 900]), min_size=1, max_size=200), st.integers(1, 70)
)
def test_suffix_array_is_sorted_to_given_depth(symbols, depth):
    prefixes = [
        symbols[start : start + depth]
        for start in build_suffix_array(np.array(symbols), depth)
    ]
    assert prefixes == sorted(
        symbols[start : start + depth] for start in range(len(symbols))
    )


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text() | st.text("ab ▁\n-=é"), min_size=1, max_size=20))
def test_encode_matches_library_for_arbitrary_text(model_path, library, texts):
    assert load_codec(model_path).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_encode_matches_library_for_concatenated_pieces_and_repeated_characters(
    model_path, library
):
    rng = random.Random(0)
    pieces = library.id_to_piece(list(range(259, library.get_piece_size())))
    texts = pieces + ["".join(rng.choices(pieces, k=4)) for _ in range(20_000)]
    texts += [
        char * count + suffix
        for char in " -a."
        for count in range(1, 70)
        for suffix in ("", "x")
    ]
    assert load_codec(model_path).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


@pytest.mark.parametrize("window", [4, 24, 100])
def test_windowed_encode_matches_library(library, window):
    rng = random.Random(window)
    alphabets = [
        "acgt",
        ["the", "rain", "on", "stone", "international"],
        "-= ",
        "оеант",
        "的一是𠀀",
    ]
    texts = ["".join(rng.choices(alphabet, k=60)) for alphabet in alphabets]
    texts += [
        pattern * count
        for pattern in (" ", "a", "ab")
        for count in (window, 3 * window + 1)
    ]
    assert PieceCodec(library, window).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts)


def test_long_character_run_has_bounded_peak_memory(model_path, library):
    codec = load_codec(model_path)
    text = "x" + "-" * 1_000_000
    tracemalloc.start()
    try:
        ids = codec.encode(pa.array([text]))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ids.to_pylist() == [library.encode(text)]
    assert peak < 40 * len(text)


def test_decode_matches_library_for_random_ids(model_path, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(400), 1, 2, 28705] * 2, k=n % 9) for n in range(3_000)
    ]
    decoded = load_codec(model_path).decode(pa.array(id_lists, pa.list_(pa.int32())))
    non_control_ids = [
        [token_id for token_id in ids if not library.is_control(token_id)]
        for ids in id_lists
    ]
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in non_control_ids
    ]


def test_null_and_out_of_range_ids_decode_as_unknown(model_path, library):
    id_lists = pa.array([None, [None, -1, 10**6]], pa.list_(pa.int32()))
    assert load_codec(model_path).decode(id_lists).to_pylist() == [
        "",
        library.decode([0, 0, 0]),
    ]


def test_edge_case_rows_round_trip(spark, model_path, library):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 200_000), "ab" * 20_000, "own▁mark"]
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    encoded_df = encode_pieces(
        with_colliding_columns(documents(spark, rows)), model_path
    )
    assert sorted_rows(encoded_df, "doc_id", "ids", "lossless") == [
        (doc_id, library.encode(text or ""), text != "own▁mark")
        for doc_id, text in rows
    ]
    assert sorted_rows(decode_pieces(encoded_df, model_path)) == [
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows
    ]


def test_empty_input_returns_no_rows(spark, model_path):
    encoded_df = encode_pieces(documents(spark, []), model_path)
    assert decode_pieces(encoded_df, model_path).collect() == []


def test_query_matches_library(spark, corpus, corpus_documents, library):
    ids_by_doc = {
        row["doc_id"]: library.encode(row["text"]) for row in corpus_documents
    }
    expected = sorted(
        (doc_id, ids, len(ids), True) for doc_id, ids in ids_by_doc.items()
    )
    assert sorted_rows(sentence_piece_ids(spark, corpus)) == expected
