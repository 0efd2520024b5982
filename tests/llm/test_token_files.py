"""Tests for directly addressable codes and token files against the ``tokenizers`` library."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm.addressable import RandomAccessIds, encode_ids
from holdfast.llm.corpus import resolve_tokenizer_path
from holdfast.llm.queries import BYTE_LEVEL_TOKENIZER, token_stream
from holdfast.llm.token_files import BatchTokenizer, TokenFiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_colliding_columns,
)
from tests.support.compare import rows, sorted_rows


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def batch_tokenizer() -> BatchTokenizer:
    return BatchTokenizer(
        Path(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)).read_text()
    )


@pytest.mark.parametrize("distinct", [1, 256, 257, 512, 70_000])
def test_encoded_ids_support_random_access_and_full_decode(distinct):
    rng = np.random.default_rng(distinct)
    ids = (
        rng.permutation(np.r_[np.arange(distinct), rng.zipf(1.3, 1_024) % distinct]) * 3
    )
    reader = RandomAccessIds(encode_ids(ids))
    positions = rng.permutation(len(ids))
    assert len(reader) == len(ids)
    assert (reader.all() == ids).all() and (
        reader.at(positions) == ids[positions]
    ).all()


def test_encoding_uses_fewer_than_twelve_bits_per_id(library_ids):
    ids = np.array(library_ids(random_text(0, 20_000)))
    assert len(encode_ids(ids)) < 1.5 * len(ids)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*" \n\t\xa0 　a'sZé1!.,€", " ", "<|endoftext|>"]))
    )
)
def test_splitting_on_spaces_preserves_token_ids(
    batch_tokenizer, library_ids, fragment_lists
):
    texts = ["".join(fragments) for fragments in fragment_lists] + EDGE_CASE_TEXTS
    assert batch_tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_other_tokenizer_types_encode_unsplit_texts():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    actual = BatchTokenizer(Path(path).read_text()).encode(pa.array(EDGE_CASE_TEXTS))
    assert actual.to_pylist() == [encoding.ids for encoding in expected]


def test_edge_case_documents_round_trip_in_order_and_by_position(
    spark, output, library_ids
):
    ordered_rows = [
        (None, "no id"),
        (-5, "a"),
        (-5, "b"),
        (-5, "b"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    ordered_rows += [(2**40, random_text(1, 100_000)), (2**40 + 1, "x" * 50_000)]
    files = TokenFiles(spark, output)
    unordered_df = with_colliding_columns(documents(spark, reversed(ordered_rows)))
    files.write(
        unordered_df,
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        end_id=7,
        segment_ids=16,
    )

    stream, expected = [], []
    for doc_id, text in ordered_rows:
        expected.append((doc_id, len(stream), [*library_ids(text), 7]))
        stream += expected[-1][2]
    assert rows(files.documents().orderBy("start")) == expected

    valid_positions = sorted(
        {*range(300), *range(0, len(stream), 997), len(stream) - 1}
    )
    positions_df = table(
        spark,
        [(p,) for p in [*valid_positions, 0, None, -1, len(stream)]],
        "position long",
    )
    assert sorted_rows(files.look_up(positions_df)) == [
        (p, stream[p]) for p in valid_positions
    ]


def test_empty_input_writes_empty_stream(spark, output):
    files = TokenFiles(spark, output)
    files.write(
        documents(spark, []), resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER), end_id=0
    )
    assert files.documents().collect() == []


def test_query_returns_start_offsets_and_checksums(
    spark, corpus, corpus_documents, library_ids
):
    expected, start = [], 0
    for document in sorted(corpus_documents, key=lambda row: row["doc_id"]):
        ids = np.array([*library_ids(document["text"]), 0], "<u4")
        expected.append(
            (document["doc_id"], start, len(ids), zlib.crc32(ids.tobytes()))
        )
        start += len(ids)
    assert sorted_rows(token_stream(spark, corpus)) == expected
