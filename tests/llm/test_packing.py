import math
from collections import defaultdict
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tallyhouse.sources.snapshot import table_path
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text, to_multiset


def expected_pieces(rows, token_ids, capacity):
    for doc_id, text in rows:
        ids = np.array(token_ids(text), "<u4")
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def sequence_lengths(packed):
    """Return the length of each sequence after asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for row in packed.orderBy("offset").collect():
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_packer_selects_best_fit_sequence(case):
    (capacity, lengths), free_space = case, []
    packer = BestFitPacker(capacity)
    for length in lengths:
        best_fit_space = min(
            (free for free in free_space if free >= length), default=capacity
        )
        sequence_id, offset = packer.place(length)
        free_space += [capacity] * (sequence_id == len(free_space))
        assert free_space[sequence_id] == best_fit_space == capacity - offset
        free_space[sequence_id] -= length


@pytest.mark.parametrize("length", [0, 9])
def test_packer_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        BestFitPacker(8).place(length)


def test_only_first_piece_can_be_shorter_than_capacity(spark):
    docs = documents(spark, [(1, " a" * 7), (2, " a" * 8), (3, " a" * 18)])
    pieces = split_into_pieces(docs, queries.default_vocabulary(), 8).select(
        "doc_id", "start", "length"
    )
    assert sorted(pieces.collect()) == [
        (1, 0, 8),
        (2, 0, 1),
        (2, 1, 8),
        (3, 0, 3),
        (3, 3, 8),
        (3, 11, 8),
    ]


def test_packs_every_token_exactly_once_for_edge_case_rows(scattered, token_ids):
    rows = (
        EDGE_CASE_DOCUMENTS
        + [(100 + n, generate_text(n, n)) for n in range(150)]
        + [(99, " a" * 127), (98, " a" * 128)]
    )
    pieces = split_into_pieces(
        documents(scattered, rows), queries.default_vocabulary(), 128
    )
    packed = pack_pieces(
        pieces.withColumns({"shard": lit("kept"), "offset": lit("stale")}), 128, 300
    ).cache()
    assert to_multiset(packed.select(pieces.columns)) == to_multiset(
        expected_pieces(rows, token_ids, 128)
    )
    assert (
        max(sequence_lengths(packed)) == 128
        and packed.filter("shard != 'kept'").isEmpty()
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed.collect()
    )
    packed.unpersist()


def test_packed_pieces_query_has_near_optimal_sequence_count(
    spark, medium_snapshot, token_ids
):
    table = pq.read_table(table_path(medium_snapshot, "documents"))
    packed = queries.packed_pieces(spark, medium_snapshot)
    rows = zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    expected = [
        (*piece, crc32(ids)) for *piece, ids in expected_pieces(rows, token_ids, 1024)
    ]
    assert to_multiset(packed.drop("sequence_id", "offset")) == to_multiset(expected)
    lengths = sequence_lengths(packed)
    lower_bound = max(
        math.ceil(sum(lengths) / 1024), sum(piece[3] > 512 for piece in expected)
    )
    assert max(lengths) <= 1024 and len(lengths) <= 1.02 * lower_bound
