"""Tests for SimHash grouping against reference fingerprints and an all-pairs comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from holdfast.llm.covering import build_covering_masks, find_spanning_edges
from holdfast.llm.queries import near_duplicates
from holdfast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    connected_components,
    random_text,
    table,
    with_colliding_columns,
    words_of,
)
from tests.support.compare import rows, sorted_rows


def plain_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_bit_difference_within_radius(radius):
    masks = build_covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1 and min(map(int.bit_count, masks)) >= 32
    for bits in combinations([1 << bit for bit in range(64)], radius):
        assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize("free", range(4, 33))
def test_refined_masks_always_add_fixed_bits(free):
    fixed_mask = 2**64 - 2**free
    assert fixed_mask not in build_covering_masks(3, fixed_mask)


@pytest.mark.parametrize(("radius", "bucket_size"), [(3, 512), (3, 6), (1, 3)])
def test_spanning_edges_give_same_components_as_all_pairs(spark, radius, bucket_size):
    rng, fingerprints = random.Random(radius), set()
    for centre in (0, -1, rng.getrandbits(63)):
        bits = [-(2**63), *(1 << bit for bit in range(63))]
        fingerprints |= {
            centre ^ sum(rng.sample(bits, rng.randint(1, 5))) for _ in range(250)
        }
    input_df = table(spark, [(value,) for value in fingerprints], "fingerprint long")
    edges = rows(find_spanning_edges(input_df, radius, bucket_size))
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, near_pairs
    )


def test_connects_dense_cluster_without_emitting_all_pairs(spark):
    edges = rows(find_spanning_edges(spark.range(2_048).toDF("fingerprint"), 3))
    assert set(connected_components(range(2_048), edges).values()) == {0}
    assert len(edges) < 30 * 2_048


def test_query_matches_reference(spark, corpus_documents, tmp_path):
    texts = {row["doc_id"]: row["text"] for row in corpus_documents}
    texts |= {-1 - doc_id: f"{texts[doc_id]} edited" for doc_id in list(texts)[:100]}
    documents(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    group_ids = connected_components(fingerprints, near_pairs)
    expected = sorted(
        (doc_id, f"{value:016x}", group_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert any(fingerprints[a] != fingerprints[b] for a, b in near_pairs)
    assert sorted_rows(near_duplicates(spark, str(tmp_path))) == expected


def test_edge_case_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "same " * 70_000 + random_text(0, 500), "a b c d"]
    actual = sorted_rows(find_near_duplicate_groups(documents(spark, enumerate(texts))))
    assert [value % 2**64 for _, value, _ in actual] == list(
        map(plain_fingerprint, texts)
    )
    assert [group_id for _, _, group_id in actual] == [
        0,
        0,
        0,
        0,
        *range(4, len(texts)),
    ]


def test_keeps_one_document_per_group(spark):
    original = random_text(1, 3_000)
    other = random_text(2, 3_000)
    input_rows = [(None, "no id"), (1, original), (2, other), (2, other)]
    input_rows += [(3, original.upper() + " more"), (4, None), (5, "")]
    input_df = with_colliding_columns(documents(spark, input_rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted_rows(deduplicated_df, "doc_id") == [(None,), (1,), (2,), (4,)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
