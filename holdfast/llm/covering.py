"""Connect 64-bit fingerprints within a Hamming radius using covering LSH (Pagh, 2016).

For radius r, each bit position is assigned a non-zero binary vector of length r + 1. Every such
vector v also defines a mask: the bits whose vector has an odd inner product with v. For any r bits,
some v is orthogonal to all their vectors, so two fingerprints within the radius match under at
least one mask and share a bucket. There are no false negatives.

A mask excludes fewer than half of the bits. Oversized buckets are split recursively on the excluded
bits, until so few remain that a bucket's distinct fingerprints must fit the size limit. Each bucket
emits only the edges needed to preserve its connected components.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    size,
)

from holdfast.llm.arrays import flatten_lists, offsets_to_row_indices, slice_by_size
from holdfast.llm.corpus import broadcast_if_few_rows
from holdfast.sources.scratch import materialize

MAX_BUCKET_SIZE = 512

_ALL_BITS = 2**64 - 1
_BUCKET_KEYS = ["mask", "key"]
_COMPARISONS_PER_BATCH = 2**21


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build masks containing ``fixed_bits``; for any ``radius`` other bits, one excludes them all."""
    free_bits = [bit for bit in range(64) if not fixed_bits >> bit & 1]
    # Assign unit vectors first, so every mask gains a bit while more than ``radius`` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bit_vectors = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    masks = (
        sum(1 << bit for bit, vector in bit_vectors if (vector & v).bit_count() % 2)
        for v in vectors
    )
    return sorted({fixed_bits | mask for mask in masks})


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``left``/``right`` edges with the same components as all pairs within ``radius``.

    Input ``fingerprint`` values must be unique. No task holds a bucket larger than
    ``max(max_bucket_size, 4**radius)``.
    """
    pending = fingerprints.withColumn("mask", lit(0).cast("long"))
    masks = [0]
    edge_dfs = []
    while masks:
        members = pending.withColumn("mask", explode(_refine_masks(masks, radius)))
        members = members.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        is_splittable = 64 - bit_count("mask") > 2 * radius
        oversized = materialize(
            members.groupBy(*_BUCKET_KEYS)
            .count()
            .where((col("count") > max_bucket_size) & is_splittable)
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        oversized = broadcast_if_few_rows(oversized.select(*_BUCKET_KEYS))
        edge_dfs.append(
            _find_bucket_edges(
                members.join(oversized, _BUCKET_KEYS, "left_anti"), radius
            )
        )
        if masks:
            pending = materialize(
                members.join(oversized, _BUCKET_KEYS, "left_semi")
                .drop("key")
                .distinct()
            )
    return reduce(DataFrame.union, edge_dfs)


def _refine_masks(masks: list[int], radius: int) -> Column:
    """Look up the masks covering the bits excluded by a row's ``mask``, which is in ``masks``."""
    refined = {
        mask: list(
            map(_to_signed_int64, build_covering_masks(radius, mask & _ALL_BITS))
        )
        for mask in masks
    }
    refined_by_mask = from_json(lit(json.dumps(refined)), "map<string,array<long>>")
    return refined_by_mask[col("mask").cast("string")]


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> 63 << 64)


def _find_bucket_edges(members: DataFrame, radius: int) -> DataFrame:
    buckets = members.groupBy(*_BUCKET_KEYS).agg(
        collect_list("fingerprint").alias("members")
    )
    candidate_buckets = buckets.select("members").where(size("members") > 1)
    return candidate_buckets.mapInArrow(
        partial(_iter_edge_batches, radius), "left long, right long"
    )


def _iter_edge_batches(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.diff(flatten_lists(batch["members"])[1])
        for bucket_slice in slice_by_size(sizes**2, _COMPARISONS_PER_BATCH):
            values, offsets = flatten_lists(batch["members"][bucket_slice])
            nodes, node_indices = np.unique(values.to_numpy(), return_inverse=True)
            left, right = _find_close_pairs(
                values.to_numpy().view(np.uint64), offsets, radius
            )
            roots = _label_components(
                len(nodes), node_indices[left], node_indices[right]
            )
            is_non_root = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"left": nodes[is_non_root], "right": nodes[roots[is_non_root]]}
            )


def _find_close_pairs(
    values: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Find same-bucket index pairs within ``radius`` by comparing values at increasing steps."""
    bucket_end = offsets[1:][offsets_to_row_indices(offsets)]
    indices = np.arange(len(values))
    pairs = []
    for step in range(1, np.diff(offsets).max()):
        indices = indices[indices + step < bucket_end[indices]]
        matches = indices[
            np.bitwise_count(values[indices] ^ values[indices + step]) <= radius
        ]
        pairs.append(np.stack([matches, matches + step]))
    return np.concatenate(pairs, axis=1)


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with its component's minimum, using union-find with path compression."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents
