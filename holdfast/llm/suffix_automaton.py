"""Suffix automaton of a reference text, with vectorized cross-parsing of many texts against it."""

from dataclasses import dataclass

import numpy as np

from holdfast.llm.arrays import sizes_to_offsets, concat_ranges

# Parsing restarts after this many bytes. This adds at most one phrase per lane for any reference,
# and lets all lanes of all texts be processed in lockstep regardless of text length.
LANE_BYTES = 512
# This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class Lanes:
    """Texts split into fixed-size chunks (lanes).

    ``steps`` has one column per lane, and ``offsets`` delimits the lanes of each text.
    """

    steps: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> "Lanes":
        """Build lanes from texts given as UTF-8 bytes and offsets."""
        sizes = np.diff(offsets)
        lane_offsets = sizes_to_offsets(-(-sizes // LANE_BYTES))
        padded = np.full(lane_offsets[-1] * LANE_BYTES, _PADDING_BYTE, np.uint8)
        padded[concat_ranges(lane_offsets[:-1] * LANE_BYTES, sizes)] = data
        return cls(np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T), lane_offsets)


class SuffixAutomaton:
    """Accepts the substrings of a reference, using at most three transitions per reference byte."""

    def __init__(self, reference: bytes):
        self.reference_bytes = len(reference)
        states = _build_transitions(reference)
        self._states = len(states)
        self._sources = np.repeat(
            np.arange(len(states), dtype=np.int32), list(map(len, states))
        )
        self._labels = np.fromiter(
            (byte for state in states for byte in state), np.uint8
        )
        self._targets = np.fromiter(
            (target for state in states for target in state.values()), np.int32
        )

    def count_phrases(self, lanes: Lanes) -> np.ndarray:
        """Count the phrases in each text's greedy longest-match parse against the reference.

        A byte that does not occur in the reference counts as its own phrase.
        """
        byte_to_column, table = self._parsing_table()
        entries = np.zeros(lanes.steps.shape[1], np.int32)
        phrase_counts = np.zeros_like(entries)
        for step in lanes.steps:
            entries = table.take((entries >> 1) + byte_to_column.take(step))
            phrase_counts += entries & 1
        return np.diff(sizes_to_offsets(phrase_counts)[lanes.offsets])

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the byte-to-column mapping and a dense transition table with one row per state.

        Each entry is twice the offset of the next state's row, plus one if a new phrase starts. The
        table is much larger than the automaton, so it is built for one reference at a time.
        """
        alphabet = np.flatnonzero(np.bincount(self._labels))
        width = len(alphabet) + 2
        byte_to_column = np.full(256, width - 2, np.int32)
        byte_to_column[alphabet], byte_to_column[_PADDING_BYTE] = (
            np.arange(len(alphabet)),
            width - 1,
        )
        from_root = self._sources == 0
        restart_row = np.ones(width, np.int32)
        restart_row[byte_to_column[self._labels[from_root]]] += (
            2 * width * self._targets[from_root]
        )
        restart_row[-1] = 0
        table = np.tile(restart_row, self._states)
        table[width * self._sources + byte_to_column[self._labels]] = (
            2 * width * self._targets + from_root
        )
        return byte_to_column, table


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Build each state's transitions using the online construction of Blumer et al. (1985)."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
        suffix_links[target] = suffix_links[last] = clone
    return transitions
