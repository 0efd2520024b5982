"""Word splitting, counting and token caching. Words are delimited by ASCII whitespace (space, tab,
line feed, vertical tab, form feed and carriage return). A null text has no words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, zeroifnull

from holdfast.llm.arrays import (
    TextFunction,
    texts_to_bytes,
    wrap_texts,
    build_list_array,
    bytes_to_texts,
)

SPACE = ord(" ")


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, each followed by a single space.

    ``starts`` holds each word's byte offset in ``data``, and ``offsets`` holds the word index at
    which each text starts.
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    def as_texts(self) -> pa.Array:
        """Return one string per word, including its trailing space."""
        return bytes_to_texts(self.data, self.starts)


def split_words(texts: pa.Array) -> WordBatch:
    """Split a batch of texts into words using vectorized operations."""
    data, offsets = texts_to_bytes(wrap_texts(texts, after=" "))
    is_whitespace = (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))
    is_word_end = np.zeros(len(data), bool)
    is_word_end[1:] = is_whitespace[1:] & ~is_whitespace[:-1]
    keep_mask = ~is_whitespace | is_word_end
    data = data[keep_mask]
    space_indices = np.flatnonzero(is_whitespace[keep_mask])
    data[space_indices] = SPACE
    starts = np.concatenate([[0], space_indices + 1])
    return WordBatch(
        data, starts, np.searchsorted(np.flatnonzero(is_word_end), offsets)
    )


def word_count(text: Column) -> Column:
    """Count the words in a text column."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


class WordTokenCache:
    """Caches the token ids of each word, since most words occur many times.

    The whole cache is cleared when full, so it adapts when the input language changes.
    """

    def __init__(self, capacity_bytes: int = 24 * 2**20):
        self._capacity_bytes = capacity_bytes
        self._forget()

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        split_mask: np.ndarray,
        encode_uncached: TextFunction,
    ) -> pa.Array:
        """Encode texts given as bytes, starting a new token wherever ``split_mask`` is true.

        Texts are split into chunks at those positions. ``encode_uncached`` is called with the cache
        misses and must return a list of token ids for each chunk.
        """
        is_start = np.append(split_mask, True)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        num_cached = len(self._words)
        chunks = pa.concat_arrays(
            [self._words, bytes_to_texts(data, starts)]
        ).dictionary_encode()
        if len(chunks.dictionary) > num_cached:
            self._ids = pa.concat_arrays(
                [self._ids, encode_uncached(chunks.dictionary[num_cached:])]
            )
            self._words = chunks.dictionary
        ids = self._ids.take(chunks.indices[num_cached:])
        if self._words.nbytes + self._ids.nbytes > self._capacity_bytes:
            self._forget()
        return build_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )
