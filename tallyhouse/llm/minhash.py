"""MinHash LSH banding and exact Jaccard similarity over the character shingles of lines."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.functions.arrays import from_binary, lengths_to_offsets, batch_slices
from tallyhouse.llm.words import extend_hash, mix64

# Sized so that a batch of 32-bit hashes stays in the CPU cache while all permutations are applied.
_SHINGLES_PER_BATCH = 65_536

# Pads lines shorter than one shingle. This character never occurs within a line.
_PAD_CHAR = "\n"

_BITMAP_BITS = 4096
_CANDIDATE_COUNT_THRESHOLD = 3


def _bitmap(shingles: np.ndarray) -> int:
    bits = np.zeros(_BITMAP_BITS, bool)
    bits[shingles.view(np.int64) & (_BITMAP_BITS - 1)] = True
    return int.from_bytes(np.packbits(bits).tobytes())


def _symmetric_difference_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the symmetric difference of two sorted arrays of distinct values."""
    return (
        len(left)
        + len(right)
        - 2
        * np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
    )


@dataclass(frozen=True)
class LineSimilarity:
    """Near-duplicate criterion for lines: a Jaccard similarity of at least ``percent`` percent.

    Lines are trimmed of ASCII whitespace, ASCII-lowercased and split into shingles of ``shingle`` characters. Lines
    with similarity s collide in at least one band with probability 1 - (1 - s ** rows) ** bands: by default 99.8%
    at the threshold and over 99.99% for s >= 0.85.
    """

    shingle: int = 5
    percent: int = 80
    bands: int = 20
    rows: int = 6

    def __post_init__(self):
        if min(self.shingle, self.bands, self.rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingle, bands and rows must be positive, and the similarity from 1 to 100 percent."
            )

    def band_keys(self, lines: pa.Array) -> np.ndarray:
        """Return one 64-bit LSH key per band and line."""
        lines = pc.utf8_rpad(
            pc.ascii_lower(pc.ascii_trim_whitespace(lines)), self.shingle, _PAD_CHAR
        )
        lengths = pc.utf8_length(lines).to_numpy()
        parts = [
            self._signatures(lines[part], lengths[part])
            for part in batch_slices(lengths, _SHINGLES_PER_BATCH)
        ]
        keys = np.arange(self.bands, dtype=np.uint64)[:, None]
        for min_hashes in np.concatenate(parts, axis=1).reshape(
            self.rows, self.bands, -1
        ):
            keys = extend_hash(keys, min_hashes)
        return keys

    def _signatures(self, lines: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Compute each line's MinHash signature. Each multiplier gives a permutation (min) and its reverse (max)."""
        code_points = np.frombuffer(
            from_binary(lines)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        num_perm = self.bands * self.rows
        mix_constant, *multipliers = (
            mix64(np.arange((num_perm + 3) // 2, dtype=np.uint64)).astype(np.uint32) | 1
        )
        hashes = np.zeros(len(code_points), np.uint32)
        for offset in range(self.shingle):
            hashes[: len(code_points) - offset] += code_points[offset:]
            hashes *= mix_constant
            hashes ^= hashes >> 15
        overrun_idx = lengths_to_offsets(lengths)[1:, None] - np.arange(1, self.shingle)
        hashes = np.delete(hashes, overrun_idx.ravel()) | 1
        starts = lengths_to_offsets(lengths - self.shingle + 1)[:-1]
        permuted = np.empty_like(hashes)
        signatures = np.empty((len(multipliers), 2, len(starts)), np.uint32)
        for multiplier, (min_hashes, max_hashes) in zip(
            multipliers, signatures, strict=True
        ):
            np.multiply(hashes, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=min_hashes)
            np.maximum.reduceat(permuted, starts, out=max_hashes)
        return signatures.reshape(-1, len(starts))[:num_perm]

    def verifier(self, lines: list[str]) -> Callable[[int, np.ndarray], list[int]]:
        """Return a function that filters candidate lines by exact Jaccard similarity to a query line.

        Larger candidate sets are prefiltered with bitmaps, which prunes most candidates: the Hamming distance of two
        bitmaps is a lower bound on the size of the symmetric difference of their shingle sets.
        """
        sets = list(map(self._shingle_set, lines))
        percent = self.percent
        bitmaps = []

        def max_diff(left: int, right: int) -> int:
            return (
                (100 - percent)
                * (len(sets[left]) + len(sets[right]))
                // (100 + percent)
            )

        def find_similar(query: int, candidate_mask: np.ndarray) -> list[int]:
            candidates = candidate_mask.nonzero()[0].tolist()
            if len(candidates) > _CANDIDATE_COUNT_THRESHOLD:
                bitmaps.extend(map(_bitmap, sets[len(bitmaps) :]))
                candidates = [
                    i
                    for i in candidates
                    if (bitmaps[query] ^ bitmaps[i]).bit_count() <= max_diff(query, i)
                ]
            return [
                i
                for i in candidates
                if _symmetric_difference_size(sets[query], sets[i])
                <= max_diff(query, i)
            ]

        return find_similar

    @cached_property
    def _place_weights(self) -> np.ndarray:
        return mix64(np.arange(self.shingle, dtype=np.uint64)) | 1

    def _shingle_set(self, line: str) -> np.ndarray:
        """Return the distinct shingles of a line as sorted 64-bit hashes."""
        line = line.encode().strip().lower().decode().ljust(self.shingle, _PAD_CHAR)
        hashes = np.correlate(
            np.frombuffer(line.encode("utf-32-le"), "<u4"), self._place_weights
        )
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
