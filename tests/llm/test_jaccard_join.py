import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.divide_skip import InvertedIndex, merge_skip
from tallyhouse.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tallyhouse.llm.steps import settle
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    components_of,
    documents,
    replace_random_words,
    generate_text,
    similar_pairs,
    spaced_words,
    to_multiset,
)


def expected_components(rows, width=5, percent=80):
    def build_shingles(words):
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = {
        i: build_shingles(spaced_words(text)) for i, (_, text) in enumerate(rows)
    }
    edges = similar_pairs(shingle_sets, percent)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (
            rows[node][0],
            len(shingle_sets[node]),
            min({rows[i][0] for i in component} - {None}, default=None),
            degrees[node],
        )
        for node, component in components_of(shingle_sets, edges).items()
    ]


@given(st.lists(st.sets(st.integers(0, 20)).map(sorted), max_size=8), st.integers(1, 6))
def test_merge_skip_matches_naive_counts(posting_lists, min_count):
    counts = Counter(value for values in posting_lists for value in values)
    assert merge_skip(posting_lists, min_count) == {
        value: count for value, count in counts.items() if count >= min_count
    }


@given(
    st.lists(st.sets(st.integers(-6, 6), min_size=1), min_size=1, max_size=12),
    st.integers(1, 100),
)
def test_inverted_index_matches_brute_force(sets, percent):
    index = InvertedIndex(
        [np.array([len(values), *values]).tobytes() for values in sets], percent
    )
    similar = [
        n
        for n, other in enumerate(sets)
        if 100 * len(sets[0] & other) >= percent * len(sets[0] | other)
    ]
    assert index(0, np.arange(len(sets)) > 0).tolist() == similar[1:]


def test_connected_components_merges_chains_and_stars_across_partitions(scattered):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(n, 999) for n in range(500, 700)],
        (5000, 5000),
        (5001, 5002),
    ]
    edges_df = scattered.createDataFrame(edges * 2, "one long, other long")
    components = components_of({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(edges_df, settle, links_per_forest=10)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("items_per_tile", "width", "percent"), [(1000, 5, 80), (12, 5, 80), (20, 2, 90)]
)
def test_components_and_degrees_match_brute_force(
    scattered, items_per_tile, width, percent
):
    base_text = generate_text(1, 120)
    shared_prefix = generate_text(2, 100)
    sliding_window_words = generate_text(3, 400).split()
    threshold_words = generate_text(4, 104).split()
    texts = [
        *[replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(90)],
        *[base_text.upper().replace(" ", "\n")] * 60,
        *[
            f"{shared_prefix} {generate_text(100 + seed, 4 + seed % 25)}"
            for seed in range(60)
        ],
        *[
            " ".join(sliding_window_words[start : start + 100])
            for start in range(0, 300, 8)
        ],
        *[
            " ".join(words)
            for words in (threshold_words, threshold_words[:84], threshold_words[21:])
        ],
    ]
    random.Random(0).shuffle(texts)
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(texts, 100))
    result = jaccard_components(
        documents(scattered, rows), width, percent, True, items_per_tile
    )
    assert to_multiset(result) == to_multiset(expected_components(rows, width, percent))


def test_drop_near_duplicates_keeps_one_document_per_component(scattered):
    docs = documents(
        scattered,
        EDGE_CASE_DOCUMENTS
        + [
            (31, generate_text(1, 200)),
            (30, replace_random_words(generate_text(1, 200), 0, 1)),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [1, 2, 3, 4, 6, 7, 7, None, -(2**63), 2**63 - 1, 30]
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(expected)
