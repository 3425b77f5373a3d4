"""Best-fit packing of documents into training sequences (Ding et al., 2024). Only oversized documents are split."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from tallyhouse.functions.arrays import parent_indices, concat_ranges, to_binary
from tallyhouse.llm.documents import doc_id, unique_column_name, text_or_empty
from tallyhouse.llm.steps import settle
from tallyhouse.llm.tokenizing import Vocabulary
from tallyhouse.workers import map_batches, map_partitions

PIECES_PER_SHARD = 250_000

# Each shard's sequence ids start at its shard id multiplied by this value.
_SEQUENCE_IDS_PER_SHARD = 2**32


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by remaining capacity in a segment tree.

    Leaf r counts the sequences with exactly r free token slots, and each internal node holds the sum for its range.
    """

    def __init__(self, capacity: int):
        self.sequences = 0
        self._capacity = capacity
        self._leaves = 2 ** capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence, or a new one if none fits. Return the sequence id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens has no place in sequences of {self._capacity}."
            )
        remaining = self._least_room_for(length)
        if remaining:
            sequence_id = self._with_room[remaining].pop()
            self._count(remaining, -1)
        else:
            sequence_id = self.sequences
            remaining = self._capacity
            self.sequences += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence_id)
            self._count(remaining - length, 1)
        return sequence_id, self._capacity - remaining

    def _least_room_for(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length``, or None if no open sequence fits.

        Walks up the tree until a range to the right is non-empty, then descends to its leftmost non-empty leaf.
        """
        tree, node = self._tree, self._leaves + length
        while not tree[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - self._leaves

    def _count(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._tree[node] += delta
            node //= 2


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each document and split it into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Every piece after a document's first has exactly ``capacity`` tokens. ``ids`` holds little-endian uint32 token
    ids. Null or empty text yields only the end-of-document token. Rows with null or duplicate ids are split
    normally, and extra columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, token_counts = vocabulary.encode_documents(batch["text"])
        piece_counts = -(-token_counts // capacity)
        doc_idx = parent_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        ends = (
            token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        )
        lengths = np.minimum(ends, capacity)
        columns = [
            batch["doc_id"].take(doc_idx),
            piece_idx.astype(np.int32),
            ends - lengths,
            lengths,
        ]
        return pa.record_batch(
            [*columns, to_binary(ids, lengths)],
            ["doc_id", "piece", "start", "length", "ids"],
        )

    texts = docs.select(doc_id(), text_or_empty())
    return map_batches(
        texts,
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` using best-fit decreasing bin packing.

    ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns are replaced, and
    all others pass through. Pieces are partitioned round-robin, so each shard is a representative sample of the
    lengths for any corpus. Only piece keys and lengths are streamed through each packing task, longest first.
    """
    key = unique_column_name(pieces, "piece_key")
    pieces = pieces.drop("sequence_id", "offset")
    keyed = settle(pieces.withColumn(key, monotonically_increasing_id()))
    num_shards = max(math.ceil(keyed.count() / pieces_per_shard), 1)
    sharded = (
        keyed.select(key, "length")
        .repartition(num_shards)
        .withColumn("shard", spark_partition_id())
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity)
        for batch in batches:
            sequence_ids, offsets = np.array(
                [packer.place(length) for length in batch["length"].to_pylist()]
            ).T
            sequence_ids += batch["shard"][0].as_py() * _SEQUENCE_IDS_PER_SHARD
            yield pa.record_batch(
                {key: batch[key], "sequence_id": sequence_ids, "offset": offsets}
            )

    longest_first = sharded.sortWithinPartitions(desc("length"), key)
    assignments = settle(
        map_partitions(
            longest_first, pack_partition, f"{key} long, sequence_id long, offset long"
        )
    )
    return keyed.join(assignments, key).drop(key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and ordered ``pieces`` metadata for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("pieces")
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    piece_metadata = transform("pieces", lambda piece: piece.dropFields("ids"))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), piece_metadata.alias("pieces")
    )
