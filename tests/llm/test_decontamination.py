import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions.arrays import lengths_to_offsets
from tallyhouse.llm.aho_corasick import AhoCorasickAutomaton
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    ascii_lower,
    generate_text,
    to_multiset,
)

# The benchmark data is synthetic.
PASSAGE = generate_text(50, 25)
BENCHMARK_ITEMS = [
    (10, PASSAGE),
    (9, PASSAGE[:80]),
    (9, "one"),
    (2, "Two, words"),
    (5, "z"),
]
BENCHMARK_ITEMS += [(3, None), (4, "?!"), (None, "İnci 😀")]
ROWS = EDGE_CASE_DOCUMENTS + [
    (20, "é😀 " + PASSAGE.upper().replace(" ", " -\n") + " tail " + PASSAGE),
    (21, " ".join(PASSAGE.split()[:9])),
    (22, " ".join(PASSAGE.split()[9:19])),
    *[(30 + n, "words two") for n in range(6)],
    (40, "two words two words, none"),
]


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_overlap(text):
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        width = min(len(item := tokenize(item)), 10)
        ngrams = {
            tuple(item[start : start + width])
            for start in range(len(item) - width + 1)
            if item
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        [words[i] for i in sorted(matched_positions)],
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=6)),
    st.integers(0, 400),
    st.integers(0, 99),
)
def test_automaton_finds_all_matches(patterns, length, seed):
    symbols = np.array(sum(patterns, []), int)
    lengths = np.array(list(map(len, patterns)), int)
    text = np.random.default_rng(seed).integers(0, symbols.max(initial=0) + 1, length)
    automaton = AhoCorasickAutomaton(symbols, lengths_to_offsets(lengths)[:-1], lengths)
    ends, states = automaton.scan(text)
    pattern_ids, counts = automaton.all_patterns(states)
    assert sorted(zip(np.repeat(ends, counts), pattern_ids, strict=True)) == [
        (end, pattern_id)
        for end in range(length + 1)
        for pattern_id, pattern in enumerate(patterns)
        if text[:end][-len(pattern) :].tolist() == pattern
    ]


@pytest.mark.parametrize("bytes_per_automaton", [10**6, 80])
def test_contamination_matches_brute_force_and_spans_index_original_text(
    scattered, bytes_per_automaton
):
    benchmark = scattered.createDataFrame(
        BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1], "item_id long, text string"
    )
    actual = find_contamination(
        documents(scattered, ROWS), benchmark, bytes_per_automaton=bytes_per_automaton
    ).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        (doc_id, *expected_overlap(text)[:3]) for doc_id, text in ROWS
    )
    for row in (row for row in actual if row.spans):
        text = dict(ROWS)[row.doc_id]
        assert (
            tokenize(" ".join(text[span.start : span.end] for span in row.spans))
            == expected_overlap(text)[3]
        )


def test_keeps_clean_rows_unchanged_without_shuffle(scattered):
    docs = documents(scattered, ROWS)
    clean_docs = drop_contaminated(
        docs, scattered.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    )
    assert to_multiset(clean_docs) == to_multiset(
        row for row in docs.collect() if not expected_overlap(row.text)[1]
    )
    assert clean_docs.columns == docs.columns
    assert (
        "hashpartitioning"
        not in clean_docs._jdf.queryExecution().executedPlan().toString()
    )


def test_ngrams_do_not_cross_benchmark_field_boundaries(scattered):
    benchmark = scattered.createDataFrame(
        [("q1", "Who wrote it?", "Nobody did")], ["item_id", "question", "answer"]
    )
    docs = documents(
        scattered, [(1, "so who wrote it"), (2, "nobody did."), (3, "wrote it nobody")]
    )
    result = find_contamination(docs, benchmark, fields=("question", "answer"))
    assert dict(result.select("doc_id", "n_hit").collect()) == {1: 3, 2: 2, 3: 0}
    assert (
        drop_contaminated(docs, benchmark.limit(0), fields=("question",)).count() == 3
    )
