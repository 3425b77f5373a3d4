"""Read and write a tokenized corpus as Simple-8b encoded binary files, sorted by ascending ``doc_id``.

Each range partition (``part``) is written by one task as a sequence of files. A file is a sequence of frames, and
each frame holds a batch of complete documents. Frame layout, in little-endian 64-bit words:

    size in words | CRC-32 of the rest of the frame | partition id | token offset within the partition | token count
    four Simple-8b streams: doc id null mask, doc id deltas, token count per document, token ids
    the 8-byte ``FRAME_END`` marker

The ``_parts`` Parquet table in the same directory stores each partition's global token offset. It is written last.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tallyhouse.functions.arrays import lengths_to_offsets, to_binary
from tallyhouse.llm import simple8b
from tallyhouse.llm.binary_files import read_files, write_chunks
from tallyhouse.llm.documents import doc_id, text_or_empty
from tallyhouse.llm.tokenizing import Vocabulary
from tallyhouse.schemas import LONG, columns
from tallyhouse.sources.tables import create_local_df
from tallyhouse.workers import map_partitions

FRAME_END = "TOKENS1\n"
_HEADER_WORDS = 5
_PARTS_SCHEMA = columns(part=LONG, start=LONG)


def encode_frame(
    partition_id: int,
    token_offset: int,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    token_ids: np.ndarray,
) -> bytes:
    """Encode a batch of documents as one frame. ``token_ids`` holds their concatenated token ids."""
    null_mask = np.asarray(doc_ids.is_null())
    deltas = np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0)
    streams = [
        simple8b.encode(values) for values in (null_mask, deltas, lengths, token_ids)
    ]
    body = b"".join(
        [
            np.array([partition_id, token_offset, len(token_ids)], "<u8"),
            *streams,
            FRAME_END.encode(),
        ]
    )
    return np.array([2 + len(body) // 8, zlib.crc32(body)], "<u8").tobytes() + body


def iter_frames(content: bytes | pa.Buffer) -> Iterator[np.ndarray]:
    """Yield each frame of a file as a word array. Raise ``ValueError`` if the file is truncated or corrupt."""
    words = np.frombuffer(content, "<u8")
    while len(words):
        frame, words = np.split(words, [min(words[0], len(words))])
        if len(frame) <= _HEADER_WORDS or zlib.crc32(frame[2:]) != frame[1]:
            raise ValueError(
                "A token file is damaged: a frame does not match its checksum."
            )
        yield frame


def decode_frame(frame: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a frame into its document ids, per-document token counts and concatenated token ids."""
    streams, remaining = [], frame[_HEADER_WORDS:]
    for _ in range(4):
        stream = simple8b.Simple8bStream(remaining)
        streams.append(stream.decode())
        remaining = remaining[stream.size :]
    null_mask, deltas, lengths, token_ids = streams
    return (
        pa.array(np.cumsum(deltas), mask=null_mask > 0),
        lengths,
        token_ids.astype("<u4"),
    )


def _iter_batch_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        frame
        for batch in batches
        for content in batch["content"]
        for frame in iter_frames(content.as_buffer())
    )


def _frame_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for frame in _iter_batch_frames(batches):
        partition_id, _, num_tokens = frame[2:_HEADER_WORDS].tolist()
        yield pa.record_batch({"part": [partition_id], "tokens": [num_tokens]})


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, frames_per_file: int = 8
) -> None:
    """Tokenize every row and write the result to the new directory ``path``. Each frame covers about 4 MB of text.

    Null or empty text is encoded as just the end-of-document token. Null ids sort last. Rows with duplicate ids are
    all written, using a hash of the text as the tiebreaker. Extra columns are ignored.
    """
    spark = docs.sparkSession
    sort_keys = [col("doc_id").asc_nulls_last(), col("tie")]
    texts = docs.select(doc_id(), text_or_empty()).withColumn("tie", xxhash64("text"))
    sorted_df = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            token_ids, lengths = vocabulary.encode_documents(batch["text"])
            frame = encode_frame(
                batch["part"][0].as_py(),
                token_offset,
                batch["doc_id"],
                lengths,
                token_ids,
            )
            yield pa.record_batch({"chunk": [frame]})
            token_offset += len(token_ids)

    write_chunks(
        map_partitions(sorted_df, encode_partition, "chunk binary"),
        path,
        ".tokens",
        FRAME_END,
        frames_per_file,
    )
    frame_sizes = map_partitions(
        read_files(spark, path), _frame_sizes, "part long, tokens long"
    )
    partition_sizes = dict(sorted(frame_sizes.groupBy("part").sum("tokens").collect()))
    starts = lengths_to_offsets(np.array(list(partition_sizes.values()), np.int64))[
        :-1
    ].tolist()
    create_local_df(
        spark, _PARTS_SCHEMA, zip(partition_sizes, starts, strict=True)
    ).coalesce(1).write.parquet(f"{path}/_parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document, with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers. One offset per write task is broadcast.
    """
    starts = spark.sparkContext.broadcast(
        dict(
            spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/_parts/part-*").collect()
        )
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _iter_batch_frames(batches):
            (partition_id, token_offset, _), (doc_ids, lengths, token_ids) = frame[
                2:_HEADER_WORDS
            ].tolist(), decode_frame(frame)
            arrays = [
                doc_ids,
                starts.value[partition_id]
                + token_offset
                + lengths_to_offsets(lengths)[:-1],
                lengths,
                to_binary(token_ids, lengths),
            ]
            yield pa.record_batch(arrays, ["doc_id", "start", "n_tokens", "ids"])

    return map_partitions(
        read_files(spark, path),
        decode_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )
