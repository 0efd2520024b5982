"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for sequences of token ids.

Each id is mapped to a symbol, numbered by descending frequency, and each symbol is split into
one-byte chunks, least significant first. Level 0 stores the first chunk of every symbol, level 1
the second chunk of those that have one, and so on. Each level has a continuation bitmap marking
the symbols with more chunks, and a rank directory with the cumulative popcount before each 512-bit
block. The rank of a position is its position on the next level, so any id can be read in constant
time without decoding its neighbours.

The serialized format is a sequence of little-endian arrays, each prefixed with its byte length as
a 64-bit integer: the symbol-to-id table (32-bit), then each level's chunks, bitmap (64-bit words)
and rank directory (32-bit). The last level has only chunks.
"""

from collections.abc import Iterator

import numpy as np

from holdfast.llm.arrays import sizes_to_offsets

_WORDS_PER_RANK_BLOCK = 8
_BITS_PER_RANK_BLOCK = 64 * _WORDS_PER_RANK_BLOCK


def encode_ids(ids: np.ndarray) -> bytes:
    """Encode a sequence of token ids as a directly addressable code."""
    counts = np.bincount(ids)
    symbol_to_id = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_symbol = np.zeros(len(counts), np.uint32)
    id_to_symbol[symbol_to_id] = np.arange(len(symbol_to_id))
    remaining = id_to_symbol[ids]
    arrays = [symbol_to_id.astype("<u4"), remaining.astype(np.uint8)]
    while (has_more := remaining > 0xFF).any():
        padded = np.pad(has_more, (0, -len(has_more) % _BITS_PER_RANK_BLOCK))
        bitmap = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = (
            np.bitwise_count(bitmap).reshape(-1, _WORDS_PER_RANK_BLOCK).sum(axis=1)
        )
        remaining = remaining[has_more] >> 8
        arrays += [
            bitmap,
            sizes_to_offsets(popcounts)[:-1].astype("<u4"),
            remaining.astype(np.uint8),
        ]
    return b"".join(
        array.nbytes.to_bytes(8, "little") + array.tobytes() for array in arrays
    )


class RandomAccessIds:
    """A zero-copy view of encoded token ids that decodes on access."""

    def __init__(self, code: bytes):
        symbol_to_id, *levels = _iter_buffers(memoryview(code))
        self._by_number = np.frombuffer(symbol_to_id, "<u4")
        self._chunks = [np.frombuffer(chunks, np.uint8) for chunks in levels[0::3]]
        self._bitmaps = [np.frombuffer(bitmap, "<u8") for bitmap in levels[1::3]]
        self._directories = [
            np.frombuffer(directory, "<u4") for directory in levels[2::3]
        ]

    def __len__(self) -> int:
        return len(self._chunks[0])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the token ids at the given positions."""
        symbols = self._chunks[0][positions].astype(np.uint32)
        pending = np.arange(len(positions))
        for level, bitmap in enumerate(self._bitmaps):
            has_more = (
                bitmap[positions // 64] >> (positions % 64).astype(np.uint64)
            ) & 1 == 1
            pending = pending[has_more]
            positions = self._rank(level, positions[has_more])
            chunks = self._chunks[level + 1][positions]
            symbols[pending] |= chunks.astype(np.uint32) << 8 * (level + 1)
        return self._by_number[symbols]

    def all(self) -> np.ndarray:
        """Decode the entire sequence. Sequential decoding needs no rank queries."""
        symbols = self._chunks[-1].astype(np.uint32)
        for chunks, bitmap in reversed(list(zip(self._chunks, self._bitmaps))):
            has_more = np.unpackbits(
                bitmap.view(np.uint8), count=len(chunks), bitorder="little"
            )
            high_bits = symbols
            symbols = chunks.astype(np.uint32)
            symbols[np.flatnonzero(has_more.view(bool))] |= high_bits << 8
        return self._by_number[symbols]

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in the level's bitmap."""
        block, bit_offset = np.divmod(positions, _BITS_PER_RANK_BLOCK)
        words = self._bitmaps[level].reshape(-1, _WORDS_PER_RANK_BLOCK)[block]
        prefix_bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(_WORDS_PER_RANK_BLOCK), 0, 64
        )
        popcounts = np.bitwise_count(words << (64 - prefix_bits).astype(np.uint64))
        return self._directories[level][block] + popcounts.sum(axis=1, dtype=np.int64)


def _iter_buffers(code: memoryview) -> Iterator[memoryview]:
    while len(code):
        end = 8 + int.from_bytes(code[:8], "little")
        yield code[8:end]
        code = code[end:]
