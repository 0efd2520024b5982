"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

The text column is scanned once. Later stages shuffle fingerprints rather than text, and matching
processes each distinct fingerprint once, regardless of how many documents share it.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from holdfast.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    apply_text_udf,
)
from holdfast.llm.corpus import filter_documents
from holdfast.llm.covering import MAX_BUCKET_SIZE, find_spanning_edges
from holdfast.llm.words import split_words
from holdfast.operators.components import connected_components
from holdfast.operators.skew import salted_join
from holdfast.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLES_PER_BATCH = 2**14


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``, and each component is identified by its minimum ``doc_id``. ``bucket_size``
    affects only the execution plan. Null texts and texts without words have fingerprint zero and
    are matched like any other. Duplicate rows and rows with a null id each produce an output row;
    ``component_id`` is null only if every member's id is null. Other columns are ignored.
    """
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    hashed = materialize(documents.select("doc_id", fingerprint_col))
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_spanning_edges(
        distinct.select("fingerprint"), max_distance, bucket_size
    )
    components = connected_components(edges, "left", "right").toDF(
        "fingerprint", "component"
    )
    connected = materialize(distinct.join(components, "fingerprint"))
    component_min_ids = connected.groupBy("component").agg(
        F.min("first_id").alias("least_id")
    )
    relabelled = salted_join(connected, component_min_ids, "component").select(
        "fingerprint", "least_id"
    )
    component_id = F.min("first_id").alias("component_id")
    assignments = distinct.union(relabelled).groupBy("fingerprint").agg(component_id)
    grouped = salted_join(hashed, materialize(assignments), "fingerprint")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id document in each group, with all columns; see ``filter_documents``."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    is_canonical = col("doc_id") == col("component_id")
    return filter_documents(documents, groups.withColumn("kept", is_canonical))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text: the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Every
    occurrence of a repeated shingle is counted. A text with fewer words forms a single shingle.
    """
    return apply_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), text, "long"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices = offsets_to_row_indices(sizes_to_offsets(shingle_counts))
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = words.starts[first_words]
    ends = (
        words.starts[first_words + np.minimum(word_counts, shingle_words)[text_indices]]
        - 1
    )

    data = words.data.tobytes()
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(first_words), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        shingles = [
            data[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
        )
        rows, row_starts = np.unique(text_indices[batch], return_index=True)
        # Count four bit positions per sum in packed 16-bit counters. A batch is too small to overflow them.
        for shift in range(16):
            sums = np.add.reduceat(hashes >> shift & 0x0001_0001_0001_0001, row_starts)
            bit_counts[rows, shift::16] += sums.view("<u2").reshape(-1, 4)
    bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(bits.view("<i8").ravel())
