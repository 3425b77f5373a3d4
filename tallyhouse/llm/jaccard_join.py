"""Exact self-join of documents on the Jaccard similarity of their word shingles, using prefix filtering.

Shingles are sorted by corpus frequency, rarest first. Two similar sets must share a shingle in their prefixes under
that order, so boilerplate does not generate candidates, and a document whose prefix shingles occur nowhere else has
no matches. The remaining documents are grouped by prefix shingle, with identical sets deduplicated to one
representative, and each group is searched with DivideSkip.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    lit,
    md5,
    size,
    when,
    zeroifnull,
)

from tallyhouse.functions.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    to_binary,
    to_lists,
)
from tallyhouse.functions.columns import union_by_name
from tallyhouse.llm.components import with_component
from tallyhouse.llm.divide_skip import InvertedIndex
from tallyhouse.llm.documents import nest_row, doc_key, document_sort_key
from tallyhouse.llm.linking import ITEMS_PER_TILE, count_links, similar_components
from tallyhouse.llm.ngrams import DocumentBlock, NgramCounts, apply_with_counts
from tallyhouse.llm.steps import interim_steps, settle
from tallyhouse.llm.words import extend_hash

_SETS_SCHEMA = "node long, doc_id long, doc_key string, n_shingles long, n_private long, prefix array<long>, content binary"


def _shingles_per_document(block: DocumentBlock, width: int) -> np.ndarray:
    return np.maximum(block.lengths - width + 1, block.lengths > 0)


def _shingle_hashes(block: DocumentBlock, width: int) -> np.ndarray:
    """Hash all shingles in text order. Documents are zero-padded so that a short one still yields a shingle."""
    padded = np.insert(
        block.words, np.repeat(lengths_to_offsets(block.lengths)[1:], width), 0
    )
    hashes = padded
    for offset in range(1, width):
        hashes = extend_hash(hashes[:-1], padded[offset:])
    return hashes[
        concat_ranges(
            lengths_to_offsets(block.lengths + width)[:-1],
            _shingles_per_document(block, width),
        )
    ]


def _shingle_sets(
    block: DocumentBlock, counts: NgramCounts, width: int, percent: int
) -> pa.RecordBatch:
    """Compute each document's set size and, for match candidates, the ``prefix`` and the ``content`` to index."""
    shingles = _shingle_hashes(block, width)
    num_docs = len(block.lengths)
    hash_order = np.argsort(shingles, kind="stable")
    shingles = shingles[hash_order].view(np.int64)
    doc_indices = parent_indices(_shingles_per_document(block, width))[hash_order]
    run_starts, counts_in_doc = find_runs(shingles, doc_indices)
    frequency = np.repeat(counts.per_ngram, find_runs(shingles)[1])[run_starts]
    shingles = shingles[run_starts]
    doc_indices = doc_indices[run_starts]
    is_shared = frequency > counts_in_doc

    sizes = np.bincount(doc_indices, minlength=num_docs)
    n_private = np.bincount(doc_indices[~is_shared], minlength=num_docs)
    prefix_lengths = np.where(
        sizes > 0, sizes * (100 - percent) // 100 + 1 - n_private, 0
    ).clip(0)
    indexed_counts = np.where(prefix_lengths > 0, sizes - n_private, 0)
    is_indexed = is_shared & (indexed_counts > 0)[doc_indices]
    rarest_first = shingles[is_indexed][
        np.lexsort([frequency[is_indexed], doc_indices[is_indexed]])
    ]
    starts = lengths_to_offsets(indexed_counts)[:-1]
    return pa.record_batch(
        {
            **{name: block.documents[name] for name in ("node", "doc_id", "doc_key")},
            "n_shingles": sizes,
            "n_private": n_private,
            "prefix": to_lists(
                rarest_first[concat_ranges(starts, prefix_lengths)], prefix_lengths
            ),
            "content": to_binary(
                np.insert(rarest_first, starts, sizes), indexed_counts + 1
            ),
        }
    )


def _with_representatives(
    docs: DataFrame, width: int, percent: int, with_links: bool, items_per_tile: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``doc_key``, ``n_shingles`` and ``leader``, its component's minimum sort key."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be from 1 to 100 percent."
        )
    build_sets = partial(_shingle_sets, width=width, percent=percent)
    sets = apply_with_counts(
        docs, partial(_shingle_hashes, width=width), build_sets, _SETS_SCHEMA
    )
    set_key = when(col("n_private") == 0, md5("content")).otherwise(
        col("node").cast("string")
    )
    candidates = sets.filter(size("prefix") > 0).withColumn("same_set", set_key)
    singletons = sets.filter(size("prefix") == 0).withColumns(
        {"leader": document_sort_key(), "n_links": lit(0)}
    )
    output_cols = ["doc_id", "doc_key", "n_shingles", *["n_links"] * with_links]
    with interim_steps(docs.sparkSession) as materialize:
        agg_exprs = [
            "min(node) AS node",
            "count(*) AS copies",
            "first(prefix) AS prefix",
            "first(content) AS content",
        ]
        items = materialize(
            candidates.groupBy("same_set")
            .agg(*map(expr, agg_exprs))
            .withColumn("bytes", length("content"))
        )
        signatures = items.select(explode("prefix").alias("signature"), "node")
        search_args = (
            items,
            signatures,
            partial(InvertedIndex, percent=percent),
            materialize,
            items_per_tile,
        )
        set_components = with_component(
            items.select("same_set", "node", "copies"), similar_components(*search_args)
        )
        if with_links:
            n_links = zeroifnull("linked") + col("copies") - 1
            set_components = set_components.join(
                count_links(*search_args), "node", "left"
            ).withColumn("n_links", n_links)
        members = materialize(
            candidates.join(set_components, "same_set").select(
                *output_cols, "component"
            )
        )
        # Materialize both sides so Spark can apply skew join handling to very large components.
        representatives = materialize(
            members.groupBy("component").agg(F.min(document_sort_key()).alias("leader"))
        )
        return settle(
            union_by_name(
                [members.join(representatives, "component"), singletons]
            ).select(*output_cols, "leader")
        )


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    with_links: bool = False,
    items_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are split on ASCII whitespace, with A to Z lowercased. Each document is a set of ``width``-word shingles,
    compared by 64-bit hash; a shorter document is a single shingle. Two documents are linked if their intersection
    is at least ``percent`` of their union. ``items_per_tile`` limits the work per task without affecting the result.

    ``with_links`` adds ``n_links``, the exact number of rows linked to each row. This takes time quadratic in the
    number of distinct texts in a near-duplicate cluster, whereas computing only the components takes linear time.

    Null or blank texts have empty sets and match nothing. Duplicate rows are linked like any other copies and are all
    returned. ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    clustered = _with_representatives(docs, width, percent, with_links, items_per_tile)
    return clustered.select(
        "doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        *["n_links"] * with_links
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``jaccard_components``, preserving all columns.

    Documents with no words are retained. Rows with identical id and text are deduplicated to one row.
    """
    duplicates = _with_representatives(
        docs, width, percent, False, ITEMS_PER_TILE
    ).filter("doc_key != leader.doc_key")
    distinct_docs = nest_row(docs, doc_key()).dropDuplicates(["doc_key"])
    return distinct_docs.join(
        duplicates.select("doc_key").distinct(), "doc_key", "left_anti"
    ).select("row.*")
