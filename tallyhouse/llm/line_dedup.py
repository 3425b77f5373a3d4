"""Remove exact and near-duplicate lines across a corpus."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.arrays import from_binary, find_runs, to_binary
from tallyhouse.functions.columns import with_computed_once
from tallyhouse.llm.components import with_component
from tallyhouse.llm.documents import (
    doc_id,
    doc_key,
    document_sort_key,
    unique_column_name,
)
from tallyhouse.llm.linking import ITEMS_PER_TILE, similar_components
from tallyhouse.llm.minhash import LineSimilarity
from tallyhouse.llm.steps import Materializer, interim_steps, settle
from tallyhouse.operators.joins import bloom_prefilter
from tallyhouse.session import compute_num_partitions
from tallyhouse.workers import map_batches

_BANDS_PER_SHARD = 1_000_000
_MIN_BANDS_PER_CORE = 100_000
_BAND_DTYPE = np.dtype(
    [("signature", np.int64), ("node", np.int64), ("has_company", bool)]
)

# Two 64-bit hashes identify a line's text. Only the first is used as its node id in the similarity search.
_LINE_KEY = ["node", "check"]


def _lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its document identifiers, line number (``place``) and hashes."""
    keyed = docs.select(doc_id(), doc_key(), "text")
    lines = keyed.select(
        "doc_id", "doc_key", posexplode(split("text", "\n")).alias("place", "line")
    )
    hashes = {"node": xxhash64("line"), "check": xxhash64(lit(1), "line")}
    # Checking the first character short-circuits the regex for nearly every line.
    return lines.filter(
        (F.ascii("line") > ord(" ")) | col("line").rlike(r"\S")
    ).withColumns(hashes)


def _shard_bands(
    batch: pa.RecordBatch, similarity: LineSimilarity, shards: int
) -> pa.RecordBatch:
    """Pack the band keys of the batch's distinct lines by shard, including each line's own hash as an extra key.

    When several lines in the batch share a key, only one is sent to that key's shard. The rest are already flagged as
    collisions and are sharded by line hash, so a key that is common across the corpus does not create a hot shard.
    """
    nodes, first_indices, counts = np.unique(
        batch["node"].to_numpy(), return_index=True, return_counts=True
    )
    keys = np.append(
        similarity.band_keys(batch["line"].take(first_indices)).view(np.int64), nodes
    )
    key_order = np.argsort(keys)
    bands = np.empty(len(keys), _BAND_DTYPE)
    node_indices = key_order % len(nodes)
    bands["signature"], bands["node"] = keys[key_order], nodes[node_indices]
    key_starts, key_counts = find_runs(bands["signature"])
    bands["has_company"] = (
        np.repeat(key_counts > 1, key_counts) | (counts > 1)[node_indices]
    )
    shard_ids = bands["node"].copy()
    shard_ids[key_starts] = bands["signature"][key_starts]
    shard_ids = (shard_ids % shards).astype(np.min_scalar_type(shards))
    shard_order = np.argsort(shard_ids, kind="stable")
    starts, lengths = find_runs(shard_ids[shard_order])
    packed = to_binary(bands.take(shard_order), lengths)
    return pa.record_batch(
        {"shard": shard_ids[shard_order[starts]].astype(np.int32), "bands": packed}
    )


def _find_band_collisions(rows: pa.Table) -> pa.Table:
    """Return a shard's distinct (signature, node) pairs for colliding band keys and hashes of duplicate lines."""
    bands = from_binary(rows["bands"], _BAND_DTYPE)[0]
    bands = bands.take(np.argsort(bands["signature"]))
    starts, lengths = find_runs(bands["signature"])
    is_collision = (bands["node"] != np.repeat(bands["node"][starts], lengths)) | (
        bands["node"] == bands["signature"]
    )
    is_collision[starts] = False
    collisions = bands[
        np.repeat(
            np.logical_or.reduceat(is_collision | bands["has_company"], starts), lengths
        )
    ]
    names = ["signature", "node"]
    return (
        pa.table([collisions[name] for name in names], names)
        .group_by(names, use_threads=False)
        .aggregate([])
    )


def _find_candidates(
    docs: DataFrame, similarity: LineSimilarity, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return all occurrences of lines that are duplicated or share a band, along with the colliding signatures."""
    lines = _lines(docs)
    without_newlines = replace("text", lit("\n"))
    (num_lines,) = docs.agg(
        F.sum(octet_length("text") - octet_length(without_newlines) + 1)
    ).first()
    shards = compute_num_partitions(
        docs.sparkSession,
        (num_lines or 0) * similarity.bands,
        _BANDS_PER_SHARD,
        _MIN_BANDS_PER_CORE,
    )
    shard_batch = partial(_shard_bands, similarity=similarity, shards=shards)
    sharded = map_batches(
        lines.select("node", "line"), shard_batch, "shard int, bands binary"
    ).repartitionById(shards, "shard")
    signatures = materialize(
        sharded.groupBy("shard").applyInArrow(
            _find_band_collisions, "signature long, node long"
        )
    )
    candidate_nodes = materialize(signatures.select("node").distinct())
    return (
        materialize(
            bloom_prefilter(lines, candidate_nodes, "node").join(
                candidate_nodes, "node", "left_semi"
            )
        ),
        signatures,
    )


def repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    items_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return, per affected ``doc_key``, the sorted positions (``places``) of lines that are not first in a cluster."""
    with interim_steps(docs.sparkSession) as materialize:
        candidates, signatures = _find_candidates(docs, similarity, materialize)
        texts = candidates.groupBy("node").agg(
            F.min(struct("check", col("line").alias("content"))).alias("text")
        )
        items = materialize(
            texts.select("node", "text.*").withColumn("bytes", octet_length("content"))
        )
        components = similar_components(
            items, signatures, similarity.verifier, materialize, items_per_tile
        )
        # Handle hash collisions: a line that matches the verified line only on its first hash gets its own cluster.
        verified = with_component(
            items.select("node", col("check").alias("verified")), components
        )
        cluster_id = when(col("check") == col("verified"), col("component")).otherwise(
            col("check")
        )
        # Materialize the join inputs so Spark can apply skew join handling to very common lines.
        clustered = materialize(
            candidates.join(materialize(verified), "node").select(
                cluster_id.alias("kind"), document_sort_key("place").alias("at")
            )
        )
        first_occurrences = materialize(
            clustered.groupBy("kind")
            .agg(F.min("at").alias("first"), count("*").alias("n"))
            .filter("n > 1")
        )
        duplicates = (
            clustered.join(first_occurrences, "kind")
            .filter("at != first")
            .select("at.*")
        )
        return settle(
            duplicates.groupBy("doc_key").agg(
                sort_array(collect_set("place")).alias("places")
            )
        )


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    removed_column: str = "removed_lines",
    items_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and record their zero-based positions in ``removed_column``.

    Lines are split on line feeds. Similar lines are found with MinHash, verified exactly and grouped into connected
    components. Only the first line of each component, by ``doc_id`` and position, is kept, even within a single
    document. Blank lines are always kept. ``items_per_tile`` limits the work per task.

    Null text remains null, and text with every line removed becomes empty. Null ids sort last. Rows with identical id
    and text are treated as one document and get the same result. Other columns pass through, except that an existing
    ``removed_column`` is replaced.
    """
    key_col, positions_col, lines_col, text_col = (
        unique_column_name(docs, name)
        for name in ("_key", "_places", "_lines", "_text")
    )
    removals = repeated_lines(docs, similarity, items_per_tile).toDF(
        key_col, positions_col
    )
    with_removals = docs.withColumn(key_col, doc_key()).join(removals, key_col, "left")
    with_lines = with_removals.withColumn(
        lines_col, when(col(positions_col).isNotNull(), split("text", "\n"))
    )
    retained_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), positions_col
    )
    deduped_text = array_join(
        transform(retained_positions, lambda position: col(lines_col)[position]), "\n"
    )
    results = {
        "text": coalesce(text_col, "text"),
        removed_column: coalesce(positions_col, array().cast("array<int>")),
    }
    return (
        with_computed_once(with_lines, **{text_col: deduped_text})
        .withColumns(results)
        .drop(key_col, positions_col, lines_col, text_col)
    )
