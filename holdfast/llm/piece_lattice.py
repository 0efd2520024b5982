"""Tokenize words into SentencePiece pieces using suffix array matching.

The words in a batch are concatenated and indexed with a suffix array. Two binary searches per piece
find the range of suffixes that start with it, and each occurrence becomes a lattice *edge*. Edges
are sorted by position within the word and relaxed in that order, vectorized across all words.

A BPE model does not choose the path with the highest total score. It produces the unique path on
which every pair of adjacent pieces is valid, meaning that the pair's text would be tokenized into
the same two pieces in isolation. An edge is therefore selected at its end position if it forms a
valid pair with the piece selected at its start, which reproduces the SentencePiece output.
"""

from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.arrays import (
    texts_to_code_points,
    changes,
    sizes_to_offsets,
    concat_ranges,
    wrap_texts,
)

# Characters are mapped to 16-bit symbols. This one marks word ends and unknown characters.
_OTHER_SYMBOL = 1
_NO_MERGE_RANK = np.iinfo(np.int32).max
_PAIR_CACHE_SIZE = 2_097_143
_WINDOW_CACHE_SIZE = 64


class PieceLattice:
    """Lookup tables for a vocabulary, built from the ids and scores of its normal pieces."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        self.no_piece = max(ids.values()) + 1
        alphabet = sorted(ord(piece) for piece in ids if len(piece) == 1)
        self._symbols = np.full(alphabet[-1] + 2, _OTHER_SYMBOL, np.uint16)
        self._symbols[alphabet] = _OTHER_SYMBOL + 1 + np.arange(len(alphabet))

        pieces = sorted(ids)
        self._ids = np.array([ids[piece] for piece in pieces], np.int32)
        self._lengths = np.ones(self.no_piece + 1, np.int32)
        self._lengths[self._ids] = list(map(len, pieces))
        self._longest = int(self._lengths.max())
        code_points = (
            np.array(pieces, f"<U{self._longest}").view("<u4").reshape(len(pieces), -1)
        )
        char_mask = np.arange(self._longest) < self._lengths[self._ids, None]
        self._lowest = _to_sort_keys(np.where(char_mask, self._symbols[code_points], 0))
        self._highest = _to_sort_keys(
            np.where(char_mask, self._symbols[code_points], 0xFFFF)
        )
        self._pairs = _BpePairValidator(ids, scores, self.no_piece)

    def split(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize words, returning piece ids, each piece's last code point, and word offsets.

        Out-of-vocabulary characters are returned as ``no_piece``.
        """
        code_points, offsets = texts_to_code_points(wrap_texts(words, after=" "))
        symbols = self._symbols.take(code_points, mode="clip")
        starts, ends = offsets[:-1], offsets[1:] - 1
        symbols[ends] = _OTHER_SYMBOL
        last_pieces = self._relax(*self._edges(symbols), offsets)

        on_path = np.zeros(len(symbols), bool)
        while len(ends):
            on_path[ends] = True
            ends = ends - self._lengths[last_pieces[ends]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        piece_ends = np.flatnonzero(on_path)
        return (
            last_pieces[piece_ends],
            code_points[piece_ends - 1],
            np.searchsorted(piece_ends, offsets),
        )

    def split_long(
        self, word: str, window_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize one word like ``split``, building edges ``window_size`` characters at a time.

        Pieces in the last eighth of a window are deferred to the next one. If the pair of pieces at
        every chunk boundary is valid, the result matches the model's. Otherwise the word is retried
        with double the window size. Windows are cached, so a run of one repeated character or
        syllable only needs its few distinct windows tokenized once each.
        """

        @lru_cache(_WINDOW_CACHE_SIZE)
        def split_window(text: str) -> tuple[np.ndarray, np.ndarray]:
            pieces, code_points, _ = self.split(pa.array([text]))
            cutoff = (
                window_size - window_size // 8
                if len(text) == window_size
                else window_size
            )
            num_pieces = np.searchsorted(
                sizes_to_offsets(self._lengths[pieces]), cutoff
            )
            return pieces[:num_pieces], code_points[:num_pieces]

        chunks, position = [], 0
        while position < len(word):
            chunks.append(split_window(word[position : position + window_size]))
            position += int(self._lengths[chunks[-1][0]].sum())
        pieces, code_points = map(np.concatenate, zip(*chunks))
        boundaries = sizes_to_offsets(
            [len(chunk_pieces) for chunk_pieces, _ in chunks]
        )[1:-1]
        boundaries = boundaries[pieces[boundaries] != self.no_piece]
        if not self._pairs.stay_apart(pieces[boundaries - 1], pieces[boundaries]).all():
            return self.split_long(word, 2 * window_size)
        return pieces, code_points, np.array([0, len(pieces)])

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of every piece occurrence."""
        suffix_array = build_suffix_array(symbols, self._longest)
        padded = np.pad(symbols, (0, self._longest - 1)).astype(">u2")
        suffix_keys = _to_sort_keys(
            sliding_window_view(padded, self._longest)[suffix_array]
        )
        range_starts = np.searchsorted(suffix_keys, self._lowest)
        counts = np.searchsorted(suffix_keys, self._highest, "right") - range_starts
        return suffix_array.astype(np.int32)[
            concat_ranges(range_starts, counts)
        ], np.repeat(self._ids, counts)

    def _relax(
        self, starts: np.ndarray, pieces: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return, for each position, the last piece of the word prefix that ends there."""
        char_depths = concat_ranges(0, np.diff(offsets))
        edge_depths = char_depths.astype(np.min_scalar_type(char_depths.max()))[starts]
        order = np.argsort(edge_depths, kind="stable")
        starts, pieces = starts[order], pieces[order]
        ends = starts + self._lengths[pieces]
        last_pieces = np.full(offsets[-1], self.no_piece, np.int32)
        depth_offsets = sizes_to_offsets(np.bincount(edge_depths)).tolist()
        for edges in map(slice, depth_offsets, depth_offsets[1:]):
            is_valid = self._pairs.stay_apart(last_pieces[starts[edges]], pieces[edges])
            last_pieces[ends[edges][is_valid]] = pieces[edges][is_valid]
        return last_pieces


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first ``depth`` symbols of each suffix.

    Uses a variant of prefix doubling in which each sort key packs as many ranks as fit in 63 bits.
    """
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    prefix_length = 1
    while True:
        bits_per_rank = int(ranks.max()).bit_length()
        ranks_per_key = min(63 // bits_per_rank, -(-depth // prefix_length))
        keys = ranks.copy()
        for shift in range(prefix_length, prefix_length * ranks_per_key, prefix_length):
            keys <<= bits_per_rank
            keys[:-shift] |= ranks[shift:]
        order = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(changes(keys[order]))


class _BpePairValidator:
    """Checks whether a model's BPE merges would leave two adjacent pieces unchanged.

    Each piece has a merge history: the sequence of states its characters pass through as they merge
    into it. A pair is valid if replaying both histories in rank order never triggers a merge across
    the boundary between the pieces.
    """

    def __init__(
        self, ids: Mapping[str, int], scores: Mapping[str, float], no_piece: int
    ):
        self._base = no_piece + 1
        rank_by_score = {
            score: rank for rank, score in enumerate(sorted({*scores.values()})[::-1])
        }
        ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        merges = sorted(
            (ids[piece[:split_at]] * self._base + ids[piece[split_at:]], rank)
            for piece, rank in ranks.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in ids and piece[split_at:] in ids
        )
        self._merge_pairs, self._merge_ranks = np.array(
            [*merges, (self._base**2, _NO_MERGE_RANK)]
        ).T.copy()

        self._first_state = np.zeros(self._base, np.int32)
        self._reachable = np.zeros(self._base, bool)
        states = [(no_piece, no_piece, _NO_MERGE_RANK)]
        for piece, piece_id in ids.items():
            self._first_state[piece_id] = len(states)
            states += [
                (ids[head], ids[tail], rank)
                for head, tail, rank in _iter_merge_history(piece, ranks)
            ]
            self._reachable[piece_id] = states[-1][0] == piece_id
        self._head, self._tail, self._next_rank = np.array(states, np.int32).T.copy()
        self._remembered = None

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair is valid. Recent results are kept in a fixed-size cache."""
        if self._remembered is None:
            self._remembered = np.full(_PAIR_CACHE_SIZE, -1, np.int64)
        pair_keys = left.astype(np.int64) * self._base + right
        entries = self._remembered[pair_keys % _PAIR_CACHE_SIZE]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = new_keys << 1 | self._play(*np.divmod(new_keys, self._base))
            self._remembered[new_keys % _PAIR_CACHE_SIZE] = new_entries
            entries[cache_misses] = new_entries[inverse]
        return (entries & 1).astype(bool)

    def _play(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_valid = self._reachable[right]
        active = np.arange(len(left))
        left = self._first_state[left]
        right = self._first_state[right]
        while len(active):
            boundary_pair = (
                self._tail[left].astype(np.int64) * self._base + self._head[right]
            )
            merge_index = np.searchsorted(self._merge_pairs, boundary_pair)
            boundary_rank = np.where(
                self._merge_pairs[merge_index] == boundary_pair,
                self._merge_ranks[merge_index],
                _NO_MERGE_RANK,
            )
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            # Ties between merges of equal rank are broken leftmost first.
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid[active[is_merged]] = False
            still_active = ~is_merged & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            active = active[still_active]
            left = left[still_active]
            right = right[still_active]
        return is_valid


def _iter_merge_history(
    piece: str, ranks: Mapping[str, int]
) -> Iterator[tuple[str, str, int]]:
    """Yield (first part, last part, next merge rank) at each step of merging a piece."""
    parts = list(piece)
    while True:
        merge_ranks = [
            ranks.get(a + b, _NO_MERGE_RANK) for a, b in zip(parts, parts[1:])
        ]
        rank = min(merge_ranks, default=_NO_MERGE_RANK)
        yield parts[0], parts[-1], rank
        if rank == _NO_MERGE_RANK:
            return
        index = merge_ranks.index(rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]


def _to_sort_keys(rows: np.ndarray) -> np.ndarray:
    """Encode rows of symbols as byte strings that preserve their sort order."""
    return np.ascontiguousarray(rows, ">u2").view(f"S{2 * rows.shape[1]}").ravel()
