"""Simple-8b integer compression (Anh and Moffat, 2010), which packs as many values as fit into each 64-bit word.

The top 4 bits of a word select the layout of the other 60, which are filled lowest bits first. A value that fits no
layout is written as an escape code (60 one-bits) and stored in full in an exception list. Words never span blocks of
``BLOCK_SIZE`` values, so any block range can be decoded independently. Stream layout, in little-endian words:

    count | word offset per block, plus end offset | exception offset per block, plus end offset | words | exceptions
"""

import numpy as np

from tallyhouse.functions.arrays import lengths_to_offsets

BLOCK_SIZE = 1024

# Values per word and bits per value, indexed by selector. The first two selectors encode runs of zeros.
_COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
_WIDTHS = tuple(60 // count for count in _COUNTS)
_ESCAPE = 2**60 - 1


def _densest_selectors(values: np.ndarray, num_blocks: int) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    widths = np.full(num_blocks * BLOCK_SIZE, 255, np.uint8)
    widths[: len(values)] = np.frexp(values.astype(np.float64))[1]
    max_widths = widths.reshape(num_blocks, BLOCK_SIZE)
    selectors = np.full((num_blocks, BLOCK_SIZE), len(_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(_COUNTS) - 1)):
        # Each count is at most twice the next smaller one, so two of the previous windows cover the new window.
        extra_count = _COUNTS[selector] - _COUNTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-extra_count], max_widths[:, extra_count:]
        )
        fits = max_widths <= _WIDTHS[selector]
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()


def _word_starts(selectors: np.ndarray, num_values: int) -> np.ndarray:
    """Return the index of each word's first value under greedy packing, vectorized across blocks."""
    steps = np.array(_COUNTS)
    is_start = np.zeros(num_values, bool)
    positions = np.arange(0, num_values, BLOCK_SIZE)
    while len(positions):
        is_start[positions] = True
        positions = positions + steps[selectors[positions]]
        positions = positions[(positions % BLOCK_SIZE > 0) & (positions < num_values)]
    return np.flatnonzero(is_start)


def encode(numbers: np.ndarray) -> np.ndarray:
    """Encode 64-bit integers as a Simple-8b stream. Negative values are stored as exceptions."""
    values = numbers.astype(np.uint64)
    escape_indices = np.flatnonzero(values >= _ESCAPE)
    exceptions, values[escape_indices] = values[escape_indices], _ESCAPE
    bounds = np.arange(0, len(values) + BLOCK_SIZE, BLOCK_SIZE)
    selectors = _densest_selectors(values, len(bounds) - 1)
    starts = _word_starts(selectors, len(values))
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(_COUNTS[selector] if _WIDTHS[selector] else 0):
            packed |= values[slot:][value_offsets] << slot * _WIDTHS[selector]
        words[word_indices] = packed
    header = np.concatenate(
        [
            [len(values)],
            np.searchsorted(starts, bounds),
            np.searchsorted(escape_indices, bounds),
        ]
    )
    return np.concatenate([header.astype(np.uint64), words, exceptions]).astype(
        "<u8", copy=False
    )


class Simple8bStream:
    """Reader for the Simple-8b stream at the start of a word array. ``size`` is the stream's length in words."""

    def __init__(self, buffer: np.ndarray):
        self.count = int(buffer[0])
        self.blocks = -(-self.count // BLOCK_SIZE)
        header_size = 1 + 2 * (self.blocks + 1)
        word_offsets, exception_offsets = (
            buffer[1:header_size].astype(np.int64).reshape(2, -1)
        )
        self._stored = buffer
        self._word_offsets = header_size + word_offsets
        self._exception_offsets = self._word_offsets[-1] + exception_offsets
        self.size = int(self._exception_offsets[-1])

    def decode(self, start_block: int = 0, end_block: int | None = None) -> np.ndarray:
        """Decode a half-open range of blocks (all by default) into signed 64-bit integers."""
        block_range = [start_block, self.blocks if end_block is None else end_block]
        words = self._stored[slice(*self._word_offsets[block_range])]
        selectors = (words >> 60).astype(np.uint8)
        starts = lengths_to_offsets(np.array(_COUNTS)[selectors])
        values = np.zeros(starts[-1], np.uint64)
        for selector in np.flatnonzero(np.bincount(selectors)):
            word_indices = np.flatnonzero(selectors == selector)
            width = _WIDTHS[selector]
            value_offsets = starts[word_indices]
            packed = words[word_indices]
            for slot in range(_COUNTS[selector] if width else 0):
                values[slot:][value_offsets] = packed & (2**width - 1)
                packed >>= width
        values[values == _ESCAPE] = self._stored[
            slice(*self._exception_offsets[block_range])
        ]
        return values.view(np.int64)
