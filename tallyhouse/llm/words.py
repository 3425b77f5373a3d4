"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.functions.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def extend_hash(prefix_hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with one more element. The result is order-sensitive."""
    return mix64(prefix_hashes * _GOLDEN_RATIO_64 + next_values)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order, along with their original indices. The sort is stable.

    Sorting values is several times faster than argsort, so each index is packed into the low bits of its hash.
    The few hashes that differ only in those bits are re-sorted afterwards.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    indices = packed.view(np.int64)
    sorted_hashes = hashes[indices]
    colliding_prefixes = np.unique(
        sorted_hashes[1:][sorted_hashes[1:] < sorted_hashes[:-1]] & ~index_mask
    )
    starts = np.searchsorted(sorted_hashes, colliding_prefixes)
    collisions = concat_ranges(
        starts,
        np.searchsorted(sorted_hashes, colliding_prefixes | index_mask, "right")
        - starts,
    )
    reordered = collisions[np.argsort(sorted_hashes[collisions], kind="stable")]
    sorted_hashes[collisions], indices[collisions] = (
        sorted_hashes[reordered],
        indices[reordered],
    )
    return sorted_hashes, indices


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII letters, ASCII digits and non-ASCII bytes in lowercased text."""
    return (
        ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
        | (data >= 0x80)
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each binary value, eight bytes at a time. Values must be non-empty."""
    data, lengths = from_binary(values)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    chunks = uint64_windows[
        np.repeat(lengths_to_offsets(lengths)[:-1], chunk_counts) + chunk_offsets
    ]
    bounds = lengths_to_offsets(chunk_counts)
    chunks[bounds[1:] - 1] <<= (-lengths % 8 * 8).astype(np.uint64)
    sums = np.add.reduceat(
        extend_hash(mix64(chunks), chunk_offsets.view(np.uint64)), bounds[:-1]
    )
    return extend_hash(sums, lengths.view(np.uint64))


@dataclass(frozen=True)
class Words:
    """The ASCII-lowercased words of a text batch. Positions are byte offsets into ``data``, the concatenated texts."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray
    values: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, is_word_byte=not_space) -> "Words":
        """Split texts into maximal runs of bytes that satisfy ``is_word_byte``. ``texts`` must not contain nulls."""
        data, lengths = from_binary(pc.ascii_lower(texts))
        offsets = lengths_to_offsets(lengths)
        word_mask = is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        word_counts = np.diff(np.searchsorted(starts, offsets))
        return cls(
            data,
            offsets,
            starts,
            ends,
            word_counts,
            to_binary(data[word_mask], ends - starts),
        )

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the dictionary of distinct words."""
        encoded = pc.dictionary_encode(self.values)
        return encoded.indices.to_numpy(), encoded.dictionary
