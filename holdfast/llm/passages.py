"""Deduplicate passages within and across documents using sharded Aho-Corasick automata.

1. Split every document into minimizer spans and find the keys that occur more than once. This step
   shuffles only keys and positions.
2. Partition the text of those spans by key. No other part of a document can match in a key's shard,
   so the corpus is streamed once rather than once per shard.
3. In each shard, compare words to find the duplicate windows, compile them into an automaton, and
   scan the spans with it to locate every occurrence. All occurrences after the first are repeats.

Hashes are used only for partitioning. Windows are always compared by their actual words.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnotnull, struct

from holdfast.llm.arrays import (
    flatten_lists,
    changes,
    concat_text_parts,
    sizes_to_offsets,
    offsets_to_row_indices,
    configure_arrow_batch_size,
    concat_ranges,
    split_batches_by_text_size,
    slice_by_size,
    build_list_array,
)
from holdfast.llm.corpus import uniform
from holdfast.llm.stretches import find_minimizer_spans
from holdfast.llm.words import split_words
from holdfast.operators.skew import get_shuffle_partitions
from holdfast.sources.scratch import materialize

WINDOW_WORDS = 20
# Fraction of documents sampled to detect hot anchor keys. Affects the plan, not the result.
HOT_KEY_SAMPLE_FRACTION = 0.02

# An anchor key is hot if it alone would account for at least 1/N of a shuffle partition's rows.
_HOT_KEYS_PER_PARTITION = 256
_MIN_HOT_KEY_SAMPLE_COUNT = 3
_SPANS_PER_BATCH = 2**16
# A state's transitions are scanned linearly, so many small automata are faster than one large one.
_WINDOWS_PER_AUTOMATON = 256

_SPAN_KEY_SCHEMA = "key long, doc_id long, number int, salt int, recurs boolean"
_SPAN_TEXT_SCHEMA = "key long, doc_id long, start int, windows int, text string"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    busy_sample: float = HOT_KEY_SAMPLE_FRACTION,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Earlier means in a smaller ``doc_id``, or at an earlier start position in the same ``text``.
    Windows are matched against the original input. Returns ``doc_id``, ``n_words``, ``n_removed``,
    ``text`` (the remaining words joined by spaces) and the ``removed`` spans, each with a
    zero-based ``start`` and a ``length`` in words.

    A null text has no words, and nothing is removed from a text shorter than one window. Rows with
    a null id cannot be ordered and are dropped. Rows are deduplicated by id, keeping the greatest
    text. Other columns are ignored.
    """
    configure_arrow_batch_size(documents.sparkSession)
    df = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    df = df.where(isnotnull("doc_id"))
    hot_keys = _find_hot_anchors(df.where(uniform(0, "doc_id") < busy_sample), window)
    # This is the only shuffle of full texts, and all three passes reuse it.
    texts = df.groupBy("doc_id").agg(F.max("text").alias("text"))

    candidate_spans = (
        texts.mapInArrow(partial(_emit_span_keys, window, hot_keys), _SPAN_KEY_SCHEMA)
        .withColumn("sharers", F.count("*").over(Window.partitionBy("key", "salt")))
        .where(col("recurs") | (col("sharers") > 1))
        .groupBy("doc_id")
        .agg(collect_list("number").alias("numbers"))
    )
    repeats = (
        texts.join(candidate_spans, "doc_id")
        .mapInArrow(partial(_extract_span_texts, window, hot_keys), _SPAN_TEXT_SCHEMA)
        .repartition("key")
        .sortWithinPartitions("key", "doc_id", "start")
        .mapInArrow(
            partial(_locate_repeats, window), "doc_id long, start int, windows int"
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "windows")).alias("repeats"))
    )
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        partial(_remove_repeats, window),
        "doc_id long, n_words long, n_removed long, text string,"
        " removed array<struct<start:long,length:long>>",
    )


def _find_hot_anchors(sample: DataFrame, window: int) -> pa.Array:
    """Return the hot anchor keys, at most ``_HOT_KEYS_PER_PARTITION`` per shuffle partition."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            yield pa.record_batch(
                {"key": find_minimizer_spans(split_words(batch["text"]), window).keys}
            )

    sampled_keys = materialize(sample.mapInArrow(extract_keys, "key long"))
    max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(sample.sparkSession)
    min_count = max(_MIN_HOT_KEY_SAMPLE_COUNT, sampled_keys.count() / max_hot_keys)
    hot_keys = sampled_keys.groupBy("key").count().where(col("count") >= min_count)
    return hot_keys.toArrow()["key"].combine_chunks()


def _emit_span_keys(
    window: int, busy: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each span's key and its index within the document.

    Keys duplicated within a batch are already known to recur, so all but their first occurrence are
    salted to avoid skew.
    """
    for batch in split_batches_by_text_size(batches):
        spans = find_minimizer_spans(split_words(batch["text"]), window, busy)
        key_codes = pa.array(spans.keys).dictionary_encode().indices.to_numpy()
        yield pa.record_batch(
            {
                "key": spans.keys,
                "doc_id": batch["doc_id"].take(offsets_to_row_indices(spans.offsets)),
                "number": concat_ranges(0, np.diff(spans.offsets)).astype(np.int32),
                "salt": np.where(
                    _is_first_occurrence(key_codes),
                    0,
                    np.arange(len(key_codes), dtype=np.int32),
                ),
                "recurs": np.bincount(key_codes)[key_codes] > 1,
            }
        )


def _extract_span_texts(
    window: int, busy: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans listed in the ``numbers`` column, along with their text.

    Among identical spans in a batch, only the first keeps its text and key. The rest are emitted
    with null text and synthetic keys that spread them across partitions, so a shard receives a
    common passage only once per batch.
    """
    for batch in split_batches_by_text_size(batches):
        batch = batch.sort_by("doc_id")
        words = split_words(batch["text"])
        spans = find_minimizer_spans(words, window, busy)
        span_numbers, offsets = flatten_lists(batch["numbers"])
        span_indices = np.sort(
            spans.offsets[offsets_to_row_indices(offsets)] + span_numbers.to_numpy()
        )
        for chunk in np.split(
            span_indices, range(_SPANS_PER_BATCH, len(span_indices), _SPANS_PER_BATCH)
        ):
            rows = np.searchsorted(spans.offsets, chunk, "right") - 1
            doc_ids = batch["doc_id"].to_numpy()[rows]
            starts = spans.starts[chunk]
            lengths = spans.windows[chunk] + window - 1
            word_indices = concat_ranges(words.offsets[rows] + starts, lengths)
            texts = concat_text_parts(
                words.as_texts(), word_indices, sizes_to_offsets(lengths)
            )
            is_first = _is_first_occurrence(
                texts.dictionary_encode().indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "key": np.where(
                        is_first, spans.keys[chunk], (doc_ids << 32) + starts
                    ),
                    "doc_id": doc_ids,
                    "start": starts.astype(np.int32),
                    "windows": spans.windows[chunk].astype(np.int32),
                    "text": pc.if_else(is_first, texts, None).cast(pa.string()),
                }
            )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each code. Codes must be assigned in order of appearance."""
    return changes(np.maximum.accumulate(codes))


def _locate_repeats(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows. Input spans must be sorted by key and then by position."""
    for batch in _rebatch_by_key(batches):
        words = split_words(batch["text"])
        window_counts = batch["windows"].to_numpy()
        word_ids = tuple(
            words.as_texts().dictionary_encode().indices.to_numpy().tolist()
        )
        search_counts = window_counts * np.asarray(batch["text"].is_valid())
        key_boundaries = np.append(
            np.flatnonzero(changes(batch["key"].to_numpy())), len(batch)
        )
        starts = concat_ranges(words.offsets[:-1], search_counts)
        key_offsets = sizes_to_offsets(search_counts)[key_boundaries]
        is_repeat_start = np.zeros(len(word_ids), bool)
        for key_slice in slice_by_size(np.diff(key_offsets), _WINDOWS_PER_AUTOMATON):
            shard_starts = starts[
                key_offsets[key_slice.start] : key_offsets[key_slice.stop]
            ].tolist()
            is_repeat_start[
                list(_find_repeated_windows(word_ids, shard_starts, window))
            ] = True

        rows = offsets_to_row_indices(sizes_to_offsets(window_counts))
        positions = concat_ranges(0, window_counts)
        is_repeat = search_counts[rows] == 0
        is_repeat[~is_repeat] = is_repeat_start[starts]
        rows = rows[is_repeat]
        positions = positions[is_repeat]
        run_starts = np.flatnonzero(
            changes(rows) | changes(positions - np.arange(len(positions)))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].to_numpy()[rows[run_starts]],
                "start": (
                    batch["start"].to_numpy()[rows[run_starts]] + positions[run_starts]
                ).astype(np.int32),
                "windows": np.diff(run_starts, append=len(rows)).astype(np.int32),
            }
        )


def _find_repeated_windows(
    word_ids: tuple[int, ...], starts: list[int], window: int
) -> Iterator[int]:
    """Yield the start of each window that duplicates an earlier window in the shard."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    counts = Counter([word_ids[start : start + window] for start in starts])
    for pattern_id, (pattern, count) in enumerate(counts.items()):
        if count > 1:
            automaton.add_word(pattern, pattern_id)
    if not len(automaton):
        return
    automaton.make_automaton()
    # A match that starts at any other position crosses a span boundary and must be ignored.
    valid_starts, seen = set(starts), set()
    for end, pattern_id in automaton.iter(word_ids[starts[0] : starts[-1] + window]):
        start = starts[0] + end - window + 1
        if start in valid_starts:
            if pattern_id in seen:
                yield start
            seen.add(pattern_id)


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted rows so that all rows with the same key are in one batch."""
    pending = []
    for batch in batches:
        keys = batch["key"].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)


def _remove_repeats(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        words = split_words(batch["text"])
        repeats, offsets = flatten_lists(batch["repeats"])
        starts, window_counts = (field.to_numpy() for field in repeats.flatten())
        starts = starts + words.offsets[offsets_to_row_indices(offsets)]
        num_positions = words.offsets[-1] + 1
        start_counts = np.bincount(starts, minlength=num_positions)
        end_counts = np.bincount(
            starts + window_counts + window - 1, minlength=num_positions
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

        kept_indices = np.flatnonzero(~is_removed)
        removed_indices = np.flatnonzero(is_removed)
        text = concat_text_parts(
            words.as_texts(), kept_indices, np.searchsorted(kept_indices, words.offsets)
        )
        removed_offsets = np.searchsorted(removed_indices, words.offsets)
        rows = offsets_to_row_indices(removed_offsets)
        run_starts = np.flatnonzero(
            changes(rows) | changes(removed_indices - np.arange(len(removed_indices)))
        )
        removed_spans = pa.StructArray.from_arrays(
            [
                removed_indices[run_starts] - words.offsets[rows[run_starts]],
                np.diff(run_starts, append=len(removed_indices)),
            ],
            ["start", "length"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(removed_offsets),
                "text": pc.ascii_rtrim(text, " ").cast(pa.string()),
                "removed": build_list_array(
                    removed_spans, np.searchsorted(run_starts, removed_offsets)
                ),
            }
        )
