"""Document scoring with a stupid-backoff n-gram language model (Brants et al., 2007)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from tallyhouse.functions.arrays import parent_indices, concat_ranges, find_runs
from tallyhouse.llm.ngrams import DocumentBlock, NgramCounts, apply_with_counts
from tallyhouse.llm.words import extend_hash, sort_hashes


def _ngram_hashes(block: DocumentBlock, order: int) -> np.ndarray:
    """Hash all unigrams in text order, then all bigrams, and so on. N-grams never cross document boundaries."""
    positions = concat_ranges(0, block.lengths)
    hashes = block.words
    hashes_by_order = [hashes]
    for context_len in range(1, order):
        hashes = extend_hash(np.roll(hashes, 1), block.words)
        hashes_by_order.append(hashes[positions >= context_len])
    return np.concatenate(hashes_by_order)


def _counts_per_occurrence(
    ngrams: np.ndarray, doc_idx: np.ndarray, counts: NgramCounts, leave_out: bool
) -> np.ndarray:
    """Return the corpus count for each n-gram occurrence, excluding its own document if ``leave_out`` is set."""
    ngrams, sort_idx = sort_hashes(ngrams)
    sorted_counts = np.repeat(counts.per_ngram, find_runs(ngrams)[1])
    if leave_out:
        in_doc_counts = find_runs(ngrams, doc_idx[sort_idx])[1]
        sorted_counts -= np.repeat(in_doc_counts, in_doc_counts)
    occurrence_counts = np.empty_like(sorted_counts)
    occurrence_counts[sort_idx] = sorted_counts
    return occurrence_counts


def _score_block(
    block: DocumentBlock,
    counts: NgramCounts,
    order: int,
    backoff: float,
    leave_out: bool,
) -> pa.RecordBatch:
    doc_idx = parent_indices(block.lengths)
    positions = concat_ranges(0, block.lengths)
    has_context = [positions >= context_len for context_len in range(order)]
    ngram_doc_idx = np.concatenate([doc_idx[mask] for mask in has_context])
    freqs = np.zeros((order, len(doc_idx)))
    freqs[np.stack(has_context)] = _counts_per_occurrence(
        _ngram_hashes(block, order), ngram_doc_idx, counts, leave_out
    )

    training_words = np.maximum(counts.corpus_words - block.lengths * leave_out, 1)
    scores = np.maximum(freqs[0], backoff) / training_words[doc_idx]
    for context_len in range(1, order):
        scores[has_context[context_len]] *= backoff
        np.divide(
            freqs[context_len],
            np.roll(freqs[context_len - 1], 1),
            out=scores,
            where=freqs[context_len] > 0,
        )
    num_docs = len(block.lengths)
    return pa.record_batch(
        {
            "doc_id": block.documents["doc_id"],
            "n_words": block.lengths,
            "n_unseen": np.bincount(doc_idx[freqs[0] == 0], minlength=num_docs),
            "log10_score": np.bincount(doc_idx, np.log10(scores), num_docs).astype(
                float
            ),
        }
    )


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    passes: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unseen``, ``log10_score`` and ``perplexity`` for each row of ``docs``.

    Text is split on ASCII whitespace and ASCII-lowercased. A word's score is the count of the longest observed
    n-gram ending in it divided by the count of that n-gram's context, multiplied by ``backoff`` for each available
    context word dropped. An out-of-vocabulary word backs off once more, to a count of 1. ``log10_score`` is the sum
    of the document's log word scores, and ``perplexity`` is the inverse geometric mean of its word scores.

    Counts come from all texts in ``training``. If it is omitted, scoring is leave-one-out over ``docs``, because a
    document's own n-grams would make it look perfectly predictable. ``passes`` only limits shuffle disk usage.

    Null or blank text gets zero words, a score of 0 and null perplexity. Rows with null or duplicate ids are scored
    and counted normally. Extra columns are ignored.
    """
    if order < 1 or passes < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order and the passes must be positive, and the backoff factor within (0, 1]."
        )
    scores = apply_with_counts(
        docs,
        partial(_ngram_hashes, order=order),
        partial(_score_block, order=order, backoff=backoff, leave_out=training is None),
        "doc_id long, n_words long, n_unseen long, log10_score double",
        training,
        ngrams_per_word=order,
        passes=passes,
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
    )
