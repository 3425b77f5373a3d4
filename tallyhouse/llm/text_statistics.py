"""Language-independent, document-level statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from tallyhouse.functions.arrays import (
    from_binary,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from tallyhouse.llm.words import Words, extend_hash, hash_values

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\r\v\f",
    "line_feeds": b"\n",
    "sentence_marks": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}

# A low-quality passage barely affects a long text's averages, so also measure the worst window of this many words.
_WINDOW_SIZE = 32


def _count_repeats(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate count (excluding first occurrences) and the count of its most frequent item."""
    index_bits = num_texts.bit_length()
    keys = np.sort(hashes << index_bits | text_indices.astype(np.uint64))
    starts, counts = find_runs(keys)
    text_indices = (keys[starts] & (2**index_bits - 1)).astype(np.int64)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, text_indices, counts)
    return np.bincount(text_indices, counts - 1, num_texts), max_counts


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, lengths = from_binary(texts)
    counts = np.stack(
        [
            np.bincount(text, minlength=256)
            for text in np.split(data, lengths_to_offsets(lengths)[1:-1])
        ]
    )
    ratios = counts / np.maximum(lengths, 1)[:, None]
    entropy = -(ratios * np.log2(np.where(counts, ratios, 1))).sum(axis=1)
    class_ratios = {
        name: ratios[:, list(members)].sum(axis=1)
        for name, members in _BYTE_CLASSES.items()
    }
    return {"bytes": lengths, "byte_entropy": entropy, **class_ratios}


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    (codes, vocabulary), text_indices, lengths = (
        words.coded(),
        parent_indices(words.per_text),
        words.ends - words.starts,
    )
    hashes = hash_values(vocabulary)[codes]
    positions = concat_ranges(0, words.per_text)
    total = np.maximum(words.per_text, 1)
    trigrams = extend_hash(extend_hash(np.roll(hashes, 2), np.roll(hashes, 1)), hashes)
    repeat_counts, max_counts = _count_repeats(hashes, text_indices, len(texts))
    statistics = {
        "words": words.per_text,
        "word_length": np.bincount(text_indices, lengths, len(texts)) / total,
        "repeated_words": repeat_counts / total,
        "commonest_word": max_counts / total,
        "repeated_trigrams": _count_repeats(
            trigrams[positions > 1], text_indices[positions > 1], len(texts)
        )[0]
        / total,
    }
    last_bytes = from_binary(texts)[0][words.ends - 1]
    word_masks = {
        "short_words": lengths <= 3,
        "long_words": lengths >= 20,
        "doubled_words": (codes == np.roll(codes, 1)) & (positions > 0),
        "shouted_words": np.isin(
            last_bytes,
            list(_BYTE_CLASSES["upper_case"] + _BYTE_CLASSES["exclamations"]),
        ),
        "symbol_words": np.isin(last_bytes, list(_BYTE_CLASSES["symbols"])),
        "number_words": np.isin(last_bytes, list(_BYTE_CLASSES["digits"])),
    }
    window_starts = np.arange(len(text_indices)) - np.minimum(
        positions, _WINDOW_SIZE - 1
    )
    bounds = lengths_to_offsets(words.per_text)
    for name, mask in word_masks.items():
        prefix_sums = lengths_to_offsets(mask)
        max_window_counts = np.zeros(len(texts), np.int64)
        np.maximum.at(
            max_window_counts,
            text_indices,
            prefix_sums[1:] - prefix_sums[window_starts],
        )
        statistics[name] = np.diff(prefix_sums[bounds]) / total
        statistics[f"{name}_at_worst"] = max_window_counts / np.minimum(
            total, _WINDOW_SIZE
        )
    return statistics


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = Words.of(texts, lambda data: data != ord("\n"))
    text_indices = parent_indices(lines.per_text)
    total = np.maximum(lines.per_text, 1)
    return {
        "line_length": np.bincount(text_indices, lines.ends - lines.starts, len(texts))
        / total,
        "finished_lines": np.bincount(
            text_indices, np.isin(lines.data[lines.ends - 1], list(b'.?"')), len(texts)
        )
        / total,
        "repeated_lines": _count_repeats(
            hash_values(lines.values), text_indices, len(texts)
        )[0]
        / total,
    }


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the statistics keyed by name, with one value per text. Most are ratios; all are 0 for an empty text."""
    return _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
