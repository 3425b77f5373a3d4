"""Compute corpus-wide n-gram counts and join them back to the blocks that contain the n-grams.

Documents are processed in blocks of a few megabytes. Each block is exploded into its distinct n-gram hashes and their
counts, with one row of packed arrays per shard of the hash range. A single task aggregates a shard's rows into a count
table and joins it back to those rows, giving every block the corpus count of each of its n-grams. Pre-aggregation means
a block emits each n-gram only once, so frequent n-grams do not skew the shards.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tallyhouse.functions.arrays import (
    from_binary,
    lengths_to_offsets,
    find_runs,
    batch_slices,
    to_binary,
    to_lists,
)
from tallyhouse.functions.columns import union_by_name, sum_columns
from tallyhouse.llm.documents import doc_id, doc_key, text_or_empty
from tallyhouse.llm.steps import Materializer, interim_steps, settle
from tallyhouse.llm.words import Words, hash_values, sort_hashes
from tallyhouse.session import compute_num_partitions
from tallyhouse.workers import map_batches, map_partitions

NGRAMS_PER_SHARD = 2_000_000
_MIN_NGRAMS_PER_CORE = 200_000
_BLOCKS_PER_FILE = 8
_LARGE_COUNT = 255
_WORDS_PER_BATCH = 30_000

_BLOCKS_SCHEMA = (
    "block long, n_words long, documents array<struct<node: long, doc_id: long, doc_key: string>>, "
    "lengths binary, codes binary, vocabulary binary"
)
_COUNTS_SCHEMA = "shard int, block long, counts binary, large_counts binary"


@dataclass(frozen=True)
class DocumentBlock:
    """Complete documents encoded as word hashes. ``documents`` has ``doc_id``, ``doc_key`` and a unique row ID, ``node``."""

    documents: pa.RecordBatch
    lengths: np.ndarray
    words: np.ndarray


@dataclass(frozen=True)
class NgramCounts:
    """Corpus counts of a block's distinct n-grams, in ascending hash order."""

    per_ngram: np.ndarray
    corpus_words: int


NgramExtractor = Callable[[DocumentBlock], np.ndarray]


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array. Grouping the zero high bytes of small integers improves compression."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _decompress(compressed: pa.Scalar, dtype: DTypeLike) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(compressed.as_py()), np.uint8
    ).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(byte_planes, axis=1).ravel().view(dtype)


def _pack_counts(counts: np.ndarray, lengths: np.ndarray) -> dict[str, pa.Array]:
    """Pack count sequences into two binary columns: one byte per count, plus full-width values for large counts."""
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT)
    byte_counts = counts.astype(np.uint8)
    byte_counts[large_indices] = _LARGE_COUNT
    large_lengths = np.diff(np.searchsorted(large_indices, lengths_to_offsets(lengths)))
    return {
        "counts": to_binary(byte_counts, lengths),
        "large_counts": to_binary(counts[large_indices], large_lengths),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    byte_counts = from_binary(table["counts"])[0]
    counts = byte_counts.astype(np.int64)
    counts[np.flatnonzero(byte_counts == _LARGE_COUNT)] = from_binary(
        table["large_counts"], np.int64
    )[0]
    return counts


def _to_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    codes, vocabulary = words.coded()
    return pa.record_batch(
        {
            "block": batch["node"][:1],
            "n_words": [len(codes)],
            "documents": to_lists(
                batch.drop_columns("text").to_struct_array(), [batch.num_rows]
            ),
            "lengths": [_compress(words.per_text)],
            "codes": [_compress(codes)],
            "vocabulary": [hash_values(vocabulary).tobytes()],
        }
    )


def _read_block(batch: pa.RecordBatch, row_idx: int) -> DocumentBlock:
    vocabulary = np.frombuffer(batch["vocabulary"][row_idx].as_py(), np.uint64)
    return DocumentBlock(
        pa.RecordBatch.from_struct_array(batch["documents"][row_idx].values),
        _decompress(batch["lengths"][row_idx], np.int64),
        vocabulary[_decompress(batch["codes"][row_idx], np.int32)],
    )


def _build_word_blocks(docs: DataFrame, store: Materializer) -> tuple[DataFrame, int]:
    """Materialize the documents as blocks and return them with the total word count."""
    docs_with_ids = docs.select(
        monotonically_increasing_id().alias("node"),
        doc_id(),
        doc_key(),
        text_or_empty(),
    )
    blocks = store(
        map_batches(docs_with_ids, _to_block, _BLOCKS_SCHEMA),
        maxRecordsPerFile=_BLOCKS_PER_FILE,
        compression="none",
    )
    return blocks, blocks.agg(*sum_columns("n_words")).first()[0]


def _ngrams_in_hash_range(
    block: DocumentBlock,
    ngrams_of: NgramExtractor,
    min_hash: np.uint64,
    max_hash: np.uint64,
) -> np.ndarray:
    """Return the block's sorted n-grams in an inclusive hash range, using small batches that fit the CPU cache."""
    offsets = lengths_to_offsets(block.lengths)
    matches = []
    for doc_slice in batch_slices(block.lengths, _WORDS_PER_BATCH):
        words = block.words[offsets[doc_slice.start] : offsets[doc_slice.stop]]
        ngrams = ngrams_of(
            DocumentBlock(block.documents[doc_slice], block.lengths[doc_slice], words)
        )
        matches.append(ngrams.compress((ngrams >= min_hash) & (ngrams <= max_hash)))
    return np.sort(np.concatenate(matches))


def _explode_ngrams(
    blocks: DataFrame, ngrams_of: NgramExtractor, shards: range, shard_count: int
) -> DataFrame:
    """Return the sorted distinct n-grams and their block-local counts for each block and requested shard.

    The result has one partition per shard.
    """
    lower_bounds = np.array(
        [2**64 * shard // shard_count for shard in shards], np.uint64
    )
    max_hash = np.uint64(2**64 * shards.stop // shard_count - 1)

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block_id in enumerate(batch["block"].to_pylist()):
                ngrams = _ngrams_in_hash_range(
                    _read_block(batch, row_idx), ngrams_of, lower_bounds[0], max_hash
                )
                run_starts, counts = find_runs(ngrams)
                ngrams = ngrams[run_starts]
                lengths = np.diff(
                    np.searchsorted(ngrams, lower_bounds), append=len(ngrams)
                )
                non_empty_shards = np.flatnonzero(lengths)
                yield pa.record_batch(
                    {
                        "shard": (shards.start + non_empty_shards).astype(np.int32),
                        "block": np.full(len(non_empty_shards), block_id),
                        **_pack_counts(counts, lengths[non_empty_shards]),
                        "ngrams": to_binary(ngrams, lengths[non_empty_shards]),
                    }
                )

    return map_partitions(
        blocks, explode_blocks, f"{_COUNTS_SCHEMA}, ngrams binary"
    ).repartitionById(len(shards), "shard")


def _count_table(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's sorted distinct n-grams, their total counts, and those totals aligned with the input n-grams."""
    ngrams, sort_indices = sort_hashes(from_binary(table["ngrams"], np.uint64)[0])
    (run_starts, run_lengths), counts = find_runs(ngrams), _unpack_counts(table)
    totals = np.diff(
        lengths_to_offsets(counts[sort_indices])[run_starts], append=counts.sum()
    )
    counts[sort_indices] = np.repeat(totals, run_lengths)
    return ngrams[run_starts], totals, counts


def _pack_lookup_results(table: pa.Table, counts: np.ndarray) -> pa.Table:
    lengths = from_binary(table["counts"])[1]
    return pa.table(
        {
            "shard": table["shard"],
            "block": table["block"],
            **_pack_counts(counts, lengths),
        }
    )


def _join_counts(exploded: DataFrame, training: DataFrame | None) -> DataFrame:
    """Return each block's first shard and the counts of its n-grams in ``training``, or in ``exploded`` if None."""

    def aggregate_counts(table: pa.Table) -> pa.Table:
        return _pack_lookup_results(table, _count_table(table)[2])

    def look_up_counts(table: pa.Table, training_table: pa.Table) -> pa.Table:
        ngrams = from_binary(table["ngrams"], np.uint64)[0]
        counts = np.zeros(len(ngrams), np.int64)
        if len(training_table):
            training_ngrams, training_counts, _ = _count_table(training_table)
            indices = np.searchsorted(training_ngrams[:-1], ngrams)
            counts = np.where(
                training_ngrams[indices] == ngrams, training_counts[indices], counts
            )
        return _pack_lookup_results(table, counts)

    def concat_shard_counts(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        counts = _compress(_unpack_counts(table))
        return (
            table.select(["shard", "block"])
            .slice(0, 1)
            .append_column("counts", pa.array([counts]))
        )

    if training is None:
        joined = exploded.groupBy("shard").applyInArrow(
            aggregate_counts, _COUNTS_SCHEMA
        )
    else:
        joined = (
            exploded.groupBy("shard")
            .cogroup(training.groupBy("shard"))
            .applyInArrow(look_up_counts, _COUNTS_SCHEMA)
        )
    return joined.groupBy("block").applyInArrow(
        concat_shard_counts, "shard int, block long, counts binary"
    )


def apply_with_counts(
    docs: DataFrame,
    ngrams_of: NgramExtractor,
    evaluate: Callable[[DocumentBlock, NgramCounts], pa.RecordBatch],
    schema: str,
    training: DataFrame | None = None,
    ngrams_per_word: int = 1,
    passes: int = 1,
) -> DataFrame:
    """Apply ``evaluate`` to each block of ``docs`` and its corpus n-gram counts, and materialize the result.

    Counts are computed over all of ``training``, which defaults to ``docs``. Each pass shuffles part of the hash range
    and then releases the shuffle data, so increasing ``passes`` trades runtime for disk space without changing the result.
    """
    spark = docs.sparkSession
    with interim_steps(spark) as store:
        blocks, num_words = _build_word_blocks(docs, store)
        corpus_blocks, corpus_words = (
            (blocks, num_words)
            if training is None
            else _build_word_blocks(training, store)
        )
        ngrams_per_pass = max(num_words, corpus_words) * ngrams_per_word // passes
        shards_per_pass = compute_num_partitions(
            spark, ngrams_per_pass, NGRAMS_PER_SHARD, _MIN_NGRAMS_PER_CORE
        )
        pass_results = []
        for start in range(0, shards_per_pass * passes, shards_per_pass):
            shards = range(start, start + shards_per_pass)
            explode = partial(
                _explode_ngrams,
                ngrams_of=ngrams_of,
                shards=shards,
                shard_count=shards_per_pass * passes,
            )
            pass_results.append(
                store(
                    _join_counts(
                        explode(blocks),
                        None if training is None else explode(corpus_blocks),
                    )
                )
            )

        def evaluate_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx, chunks in enumerate(batch["counts"]):
                    counts = [
                        np.empty(0, np.int64),
                        *(
                            _decompress(chunk, np.int64)
                            for chunk in chunks.values or ()
                        ),
                    ]
                    yield evaluate(
                        _read_block(batch, row_idx),
                        NgramCounts(np.concatenate(counts), corpus_words),
                    )

        counts_in_hash_order = sort_array(collect_list(struct("shard", "counts")))[
            "counts"
        ].alias("counts")
        blocks_with_counts = blocks.join(
            union_by_name(pass_results).groupBy("block").agg(counts_in_hash_order),
            "block",
            "left",
        )
        return settle(map_partitions(blocks_with_counts, evaluate_blocks, schema))
