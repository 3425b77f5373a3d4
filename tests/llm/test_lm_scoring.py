import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import steps
from tallyhouse.llm.lm_scoring import score_documents
from tallyhouse.llm.words import Words, hash_values, sort_hashes
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    spaced_words,
)

ROWS = EDGE_CASE_DOCUMENTS + [
    (100 + n, "of the " * 20 + generate_text(n, 80, vocabulary=30)) for n in range(40)
]


def ngram_counts(texts, order):
    """Count n-grams up to the given order. The empty n-gram holds the total word count."""
    counts = Counter()
    for words in map(spaced_words, texts):
        for end in range(1, len(words) + 1):
            counts.update(
                tuple(words[end - size : end]) for size in range(min(order, end) + 1)
            )
    return counts


def expected_score(doc_id, text, counts, held_out_counts, order):
    def count(ngram):
        return counts[ngram] - held_out_counts[ngram]

    def score(ngram):
        if not ngram:
            return 1 / max(count(()), 1)
        return (
            count(ngram) / count(ngram[:-1]) if count(ngram) else 0.4 * score(ngram[1:])
        )

    words = tuple(spaced_words(text))
    log_score = math.fsum(
        math.log10(score(words[max(end - order, 0) : end]))
        for end in range(1, len(words) + 1)
    )
    oov_count = sum(not count((word,)) for word in words)
    return (
        doc_id,
        len(words),
        oov_count,
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


@given(st.lists(st.text("aB é\n\x00", max_size=30), min_size=1, max_size=6))
def test_words_are_split_and_hashed_by_content(texts):
    words = Words.of(pa.array(texts))
    expected = [word.encode() for text in texts for word in spaced_words(text)]
    assert words.values.to_pylist() == expected and words.per_text.tolist() == [
        len(spaced_words(t)) for t in texts
    ]
    hashes = hash_values(words.values).tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


@pytest.mark.parametrize(("order", "passes"), [(1, 1), (3, 3), (5, 2)])
def test_scores_use_leave_one_out_counts(scattered, order, passes):
    counts = ngram_counts([text for _, text in ROWS], order)
    expected = [
        expected_score(*row, counts, ngram_counts([row[1]], order), order)
        for row in ROWS
    ]
    assert_same_rows(
        score_documents(documents(scattered, ROWS), order=order, passes=passes),
        expected,
    )


@pytest.mark.parametrize("training", [ROWS[-20:], []])
def test_scores_use_training_corpus_counts(scattered, training):
    counts = ngram_counts([text for _, text in training], 3)
    scores = score_documents(
        documents(scattered, ROWS), documents(scattered, training), passes=1
    )
    assert_same_rows(
        scores, [expected_score(*row, counts, Counter(), 3) for row in ROWS]
    )


def test_corpus_without_words_scores_zero(scattered):
    scores = score_documents(documents(scattered, [(1, None), (2, " ")]), passes=1)
    assert_same_rows(scores, [(1, 0, 0, 0.0, None), (2, 0, 0, 0.0, None)])


@given(
    st.lists(
        st.integers(0, 2**64 - 1)
        | st.integers(0, 40)
        | st.integers(2**64 - 40, 2**64 - 1)
    )
)
def test_sort_hashes_is_stable_and_handles_low_bit_differences(hashes):
    sorted_hashes, positions = sort_hashes(np.array(hashes, np.uint64))
    assert sorted_hashes.tolist() == sorted(hashes)
    assert positions.tolist() == sorted(range(len(hashes)), key=hashes.__getitem__)


def test_scores_large_counts_with_at_most_two_shuffles_per_step(scattered, monkeypatch):
    rows = [(n, f"w{n} " * n) for n in (254, 255, 256, 70_000)] + [
        (1, "w254 w255 w256 w70000 w70000")
    ]
    shuffle_counts = []
    original_materialize = steps.materialize

    def count_shuffles(step, *args, **kwargs):
        shuffle_counts.append(
            step._jdf.queryExecution().executedPlan().toString().count("Exchange")
        )
        return original_materialize(step, *args, **kwargs)

    monkeypatch.setattr(steps, "materialize", count_shuffles)
    counts = ngram_counts([text for _, text in rows], 3)
    expected = [
        expected_score(*row, counts, ngram_counts([row[1]], 3), 3) for row in rows
    ]
    assert_same_rows(score_documents(documents(scattered, rows), passes=2), expected)
    assert max(shuffle_counts) == 2
