"""Encode texts as token ids with the ``tokenizers`` library.

A byte-level BPE tokenizer never merges across word boundaries, and words repeat throughout a corpus. Texts are
therefore split at guaranteed word boundaries, and only fragments missing from the worker's cache are tokenized. This
gives the same ids as tokenizing the full text, at a fraction of the cost. Other tokenizer types receive full texts.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.functions.arrays import (
    from_binary,
    lengths_to_offsets,
    to_binary,
    to_lists,
)

MAX_CACHE_BYTES = 32 * 2**20
_FRAGMENTS_PER_CALL = 500


def _supports_fragment_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether no token can span a ``_fragment_starts`` boundary and every byte belongs to exactly one token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(model, models.BPE)
        and pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space
            or model.dropout
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
        and all(
            token.content.isascii() and not set(token.content) & set(" \n.,")
            for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _fragment_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text starts, whitespace after a visible character, and . or , after an ASCII letter."""
    previous, current = data[:-1], data[1:]
    after_visible = (previous > 0x20) & (previous < 0x7F)
    # UTF-8 sequences with these lead bytes are two bytes long and are never whitespace.
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_start[1:-1] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    is_start[text_offsets] = True
    return np.flatnonzero(is_start[:-1])


class CachingEncoder:
    """A tokenizer with a size-bounded LRU cache of encoded fragments."""

    def __init__(self, path: str, remembered_bytes: int = MAX_CACHE_BYTES):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_fragments = _supports_fragment_splitting(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._remembered_bytes = remembered_bytes
        self._fragments = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._age = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. No special tokens are added."""
        if not self._by_fragments:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(chain(*ids), np.uint32), np.array(list(map(len, ids)))
        data, lengths = from_binary(texts)
        starts = _fragment_starts(data, lengths_to_offsets(lengths))
        fragments = pc.dictionary_encode(
            to_binary(data, np.diff(starts, append=len(data)))
        )
        ids = self._recall(fragments.dictionary).take(fragments.indices)
        return ids.values.to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(starts, lengths_to_offsets(lengths))]
        )

    def _recall(self, unique_fragments: pa.Array) -> pa.Array:
        """Look up each fragment's token ids in the cache, tokenizing and caching any misses."""
        matches = (
            pc.index_in(self._fragments, unique_fragments).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[matches[hit_indices]] = hit_indices
        misses = unique_fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(len(misses))
        self._fragments = pa.concat_arrays([self._fragments, misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_each(misses)])
        self._age = np.pad(self._age + 1, (0, len(misses)))
        self._age[cache_indices] = 0
        ids = self._ids.take(cache_indices)
        while self._fragments.nbytes + self._ids.nbytes > self._remembered_bytes:
            retained = np.argsort(self._age, kind="stable")[: len(self._age) * 3 // 4]
            self._fragments, self._ids, self._age = (
                self._fragments.take(retained),
                self._ids.take(retained),
                self._age[retained],
            )
        return ids

    def _encode_each(self, fragments: pa.Array) -> pa.Array:
        """Tokenize fragments in batches, using token byte lengths to recover the fragment boundaries."""
        batches = batched(
            fragments.cast(pa.string()).to_numpy(zero_copy_only=False),
            _FRAGMENTS_PER_CALL,
        )
        encode = self._tokenizer.encode_batch_fast
        encoded = (
            encode([batch], is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(from_binary(fragments)[1]),
        )
        return to_lists(ids, np.diff(bounds))


@lru_cache(maxsize=1)
def _worker_encoder(path: str) -> CachingEncoder:
    """Return this worker's cached encoder. Tokenizer parallelism defaults to off, as each Spark worker has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(path)


@dataclass(frozen=True)
class Vocabulary:
    """The path of a tokenizer file accessible to every executor, and the end-of-document token id."""

    path: str
    end_id: int

    @classmethod
    def named(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Create a vocabulary from a file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), end_id
        )

    def encode_documents(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts, with ``end_id`` appended to each text."""
        ids, lengths = _worker_encoder(self.path).encode(texts)
        return (
            np.insert(ids, lengths_to_offsets(lengths)[1:], self.end_id),
            lengths.astype(np.int64) + 1,
        )
