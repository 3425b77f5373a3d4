"""An array-backed Aho-Corasick automaton over integer symbols, vectorized across text segments."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.functions.arrays import concat_ranges

# The text is split into segments (vector lanes) of this length, which are scanned in lockstep.
_LANE_LENGTH = 128


class AhoCorasickAutomaton:
    """Finds every occurrence of every pattern. Symbols start at 1; 0 represents any symbol not used in a pattern.

    States are numbered in breadth-first order from the root, 0. ``_edges[s]`` encodes the edge into state s as
    ``parent * alphabet_size + symbol``. The array is sorted, so transitions are looked up by binary search.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """Build the automaton. Patterns are the non-empty slices of ``symbols`` given by ``starts`` and ``lengths``."""
        self._alphabet = int(symbols.max(initial=0)) + 1
        self._depth = int(lengths.max(initial=1))
        levels = [np.array([-1])]
        pattern_states = np.zeros(len(starts), np.int64)
        num_states = 1
        for depth in range(self._depth):
            is_active = lengths > depth
            edges = (
                pattern_states[is_active] * self._alphabet
                + symbols[starts[is_active] + depth]
            )
            level, inverse_indices = np.unique(edges, return_inverse=True)
            pattern_states[is_active] = num_states + inverse_indices
            levels.append(level)
            num_states += len(level)
        self._edges = np.concatenate(levels)
        self._from_root = np.zeros(self._alphabet, np.int64)
        self._from_root[levels[1]] = 1 + np.arange(len(levels[1]))
        self._patterns = np.argsort(pattern_states, kind="stable")
        self._final_states = pattern_states[self._patterns]

        # The failure link points to the longest proper suffix that is a state. The output link points to the longest
        # suffix that is a pattern.
        self._failure = np.zeros(num_states, np.int32)
        self._output = np.zeros(num_states, np.int32)
        self._output[pattern_states] = pattern_states
        for states in np.split(
            np.arange(num_states), np.cumsum(list(map(len, levels)))
        )[2:]:
            parents, last_symbols = np.divmod(self._edges[states], self._alphabet)
            self._failure[states] = self._step(self._failure[parents], last_symbols)
            non_final_states = states[self._output[states] == 0]
            self._output[non_final_states] = self._output[
                self._failure[non_final_states]
            ]

    def scan(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive end offset of each match and the final state that identifies its pattern."""
        overlap = self._depth - 1
        padded = np.pad(text, (overlap, _LANE_LENGTH - len(text) % _LANE_LENGTH))
        steps = np.ascontiguousarray(
            sliding_window_view(padded, overlap + _LANE_LENGTH)[::_LANE_LENGTH].T
        )
        states = np.zeros(steps.shape[1], np.int64)
        outputs = np.empty(steps.shape, np.int32)
        for symbols, output in zip(steps, outputs, strict=True):
            states = self._step(states, symbols)
            output[:] = self._output[states]
        match_states = outputs[overlap:].T.ravel()
        ends = np.arange(1, len(match_states) + 1)
        matches = []
        while len(match_states):
            ends = ends[match_states > 0]
            match_states = match_states[match_states > 0]
            matches.append((ends, match_states))
            match_states = self._output[self._failure[match_states]]
        ends, states = map(np.concatenate, zip(*matches, strict=True))
        return ends, states

    def first_pattern(self, states: np.ndarray) -> np.ndarray:
        """Return the pattern index for each state from ``scan``, choosing the first among duplicate patterns."""
        return self._patterns[np.searchsorted(self._final_states, states)]

    def all_patterns(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated pattern indices for the given states, and the pattern count per state."""
        starts = np.searchsorted(self._final_states, states)
        counts = np.searchsorted(self._final_states, states, side="right") - starts
        return self._patterns[concat_ranges(starts, counts)], counts

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self._from_root[symbols]
        active_lanes = np.flatnonzero((states > 0) & (symbols > 0))
        states = states[active_lanes]
        while len(active_lanes):
            edges = states.astype(np.int64) * self._alphabet + symbols[active_lanes]
            targets = np.searchsorted(self._edges[:-1], edges)
            has_edge = self._edges[targets] == edges
            next_states[active_lanes[has_edge]] = targets[has_edge]
            states = np.where(has_edge, 0, self._failure[states])
            active_lanes = active_lanes[states > 0]
            states = states[states > 0]
        return next_states
