"""Split texts into minimizer spans so that identical windows get the same key.

A *window* is a fixed number of consecutive words. Its *minimizer* is the shorter n-gram within it
that has the smallest hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). A *span* is a run of
consecutive windows that share a minimizer, keyed by the minimizer's hash. A window can therefore
repeat only if its span's key repeats, and there are several times fewer spans than windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from holdfast.llm.arrays import changes, offsets_to_row_indices, concat_ranges
from holdfast.llm.words import WordBatch

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class MinimizerSpans:
    """Each span's key, first word index within its text and window count, plus per-text offsets."""

    keys: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray


def find_minimizer_spans(
    words: WordBatch, window_size: int, hot_minimizers: pa.Array | None = None
) -> MinimizerSpans:
    """Return the minimizer spans of all texts, in order.

    A window whose minimizer is in ``hot_minimizers`` becomes its own span, keyed by a hash of the
    full window. This avoids key skew from phrases that occur in many different contexts.
    """
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - window_size + 1, 0)
    )
    if not len(starts):
        return MinimizerSpans(starts, starts, starts, np.zeros_like(words.offsets))
    word_hashes = _hash_words(words)
    ngram_size = max(1, 2 * window_size // 5)
    ngram_hashes = word_hashes[: len(word_hashes) - ngram_size + 1].copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes[shift : shift + len(ngram_hashes)]
    minimizer_indices = _sliding_argmin(ngram_hashes, window_size - ngram_size + 1)[
        starts
    ]
    keys = ngram_hashes[minimizer_indices]
    span_starts = np.flatnonzero(changes(minimizer_indices))

    if hot_minimizers:
        is_hot = np.asarray(pc.is_in(keys[span_starts].view(np.int64), hot_minimizers))
        hot_windows = concat_ranges(
            span_starts[is_hot], np.diff(span_starts, append=len(starts))[is_hot]
        )
        window_hashes = np.zeros(len(hot_windows), np.uint64)
        for shift in range(window_size):
            window_hashes = (
                window_hashes * _HASH_MULTIPLIER
                + word_hashes[starts[hot_windows] + shift]
            )
        keys[hot_windows], span_starts = window_hashes, np.sort(
            np.concatenate([span_starts[~is_hot], hot_windows])
        )

    offsets = np.searchsorted(starts[span_starts], words.offsets)
    relative_starts = (
        starts[span_starts] - words.offsets[offsets_to_row_indices(offsets)]
    )
    window_counts = np.diff(span_starts, append=len(starts))
    return MinimizerSpans(
        keys[span_starts].view(np.int64), relative_starts, window_counts, offsets
    )


def _hash_words(words: WordBatch) -> np.ndarray:
    encoded = words.as_texts().view(pa.large_binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, distinct_words), np.uint64)[
        encoded.indices.to_numpy()
    ]


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing the high 32 bits."""
    minima = values & ~_LOW_32_BITS_MASK | np.arange(len(values), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & _LOW_32_BITS_MASK).astype(np.int64)
