"""Tests for tokenization, Simple-8b encoding and token files."""

from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries, simple8b
from tallyhouse.llm.token_files import (
    decode_frame,
    iter_frames,
    read_token_files,
    write_token_files,
)
from tallyhouse.llm.tokenizing import CachingEncoder, Vocabulary
from tallyhouse.sources.snapshot import table_path
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text, to_multiset

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aZ9é߿\u0085  　́中😀\x00\x1c",
    "  ",
    "'s",
    "'re",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def forgetful_encoder():
    return CachingEncoder(queries.default_vocabulary().path, remembered_bytes=2000)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_caching_encoder_matches_full_text_tokenization(
    forgetful_encoder, token_ids, texts
):
    ids, lengths = forgetful_encoder.encode(pa.array(texts))
    assert [
        part.tolist() + [2] for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == list(map(token_ids, texts))


def test_other_tokenizer_types_encode_full_text():
    vocabulary = Vocabulary.named("word_bpe_49k.json", end_id=49407)
    text = "Hello,  wide World.\n"
    expected = (
        Tokenizer.from_file(vocabulary.path).encode(text, add_special_tokens=False).ids
    )
    assert vocabulary.encode_documents(pa.array(["", text]))[0].tolist() == [
        49407,
        *expected,
        49407,
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(0, 700)), max_size=8),
    st.randoms(),
)
def test_simple8b_round_trips_stream_and_individual_blocks(run_specs, seed_rng):
    rng = np.random.default_rng(seed_rng.getrandbits(32))
    parts = [
        rng.integers(0, 2**bits - 1, count, np.uint64, endpoint=True)
        for bits, count in run_specs
    ]
    numbers = np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)
    words = simple8b.encode(numbers)
    stream = simple8b.Simple8bStream(np.append(words, words))
    assert stream.size == len(words) and stream.decode().tolist() == numbers.tolist()
    for block in range(stream.blocks):
        assert (
            stream.decode(block, block + 1).tolist()
            == numbers[block * simple8b.BLOCK_SIZE :][: simple8b.BLOCK_SIZE].tolist()
        )


@pytest.mark.parametrize(
    ("numbers", "words"),
    [
        ([0] * 360, [0, 1 << 60]),
        ([1] * 60, [2 << 60 | 2**60 - 1]),
        ([1, 2, 3, 32767], [12 << 60 | 32767 << 45 | 3 << 30 | 2 << 15 | 1]),
        ([1, 2, 3, 32768], [13 << 60 | 3 << 40 | 2 << 20 | 1, 15 << 60 | 32768]),
        (
            [2**60 - 2, 2**60 - 1, -100],
            [2**64 - 2, 2**64 - 1, 2**64 - 1, 2**60 - 1, 2**64 - 100],
        ),
    ],
)
def test_simple8b_uses_densest_selector(numbers, words):
    encoded = simple8b.encode(np.array(numbers))
    assert (
        encoded[5:].tolist() == words
        and simple8b.Simple8bStream(encoded).decode().tolist() == numbers
    )


def test_token_files_round_trip_in_order_and_detect_corruption(
    scattered, token_ids, tmp_path
):
    rows = EDGE_CASE_DOCUMENTS + [(1000 - n, generate_text(n, 300)) for n in range(100)]
    output_dir = tmp_path / "tokens"
    write_token_files(
        documents(scattered, rows),
        str(output_dir),
        queries.default_vocabulary(),
        frames_per_file=2,
    )
    actual = read_token_files(scattered, str(output_dir)).orderBy("start").collect()
    assert to_multiset(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == to_multiset((doc_id, token_ids(text)) for doc_id, text in rows)
    assert [row.start for row in actual] == list(
        accumulate([row.n_tokens for row in actual[:-1]], initial=0)
    )

    files = sorted(output_dir.glob("part-*.tokens"))
    frames = [frame for file in files for frame in iter_frames(file.read_bytes())]
    stored_ids = [
        doc_id for frame in frames for doc_id in decode_frame(frame)[0].to_pylist()
    ]
    assert len(frames) > len(files) > 3
    assert (
        stored_ids
        == [row.doc_id for row in actual]
        == sorted(stored_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    )
    content = files[0].read_bytes()
    for corrupted in (
        content[:-8],
        content[:100] + bytes([content[100] ^ 1]) + content[101:],
    ):
        with pytest.raises(ValueError, match="damaged"):
            list(iter_frames(corrupted))


def test_stored_tokens_returns_metadata_for_every_document(
    spark, small_snapshot, token_ids
):
    table = (
        pq.read_table(table_path(small_snapshot, "documents"))
        .sort_by("doc_id")
        .to_pydict()
    )
    ids = [np.array(token_ids(text), "<u4") for text in table["text"]]
    expected = zip(
        table["doc_id"],
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(crc32, ids),
        strict=False,
    )
    assert to_multiset(queries.stored_tokens(spark, small_snapshot)) == to_multiset(
        expected
    )
