import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.minhash import LineSimilarity
from tallyhouse.sources.snapshot import table_path
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    components_of,
    documents,
    replace_random_words,
    ascii_lower,
    generate_text,
    similar_pairs,
    to_multiset,
)

WHITE_SPACE = " \t\n\v\f\r"


def shingles(line):
    line = ascii_lower(line).strip(WHITE_SPACE)
    return {line[start : start + 5] for start in range(max(len(line) - 4, 1))}


def expected_texts(rows):
    """Deduplicate lines by brute force and return (doc_id, text, removed line indices) for each row."""
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    lines = {
        line
        for _, text in distinct_rows
        for line in (text or "").split("\n")
        if line.strip(WHITE_SPACE)
    }
    components = components_of(
        lines, similar_pairs({line: shingles(line) for line in lines})
    )
    seen = set()
    results = {}
    for doc_id, text in distinct_rows:
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate((text or "").split("\n")):
            if line in seen:
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen |= components.get(line, set())
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            removed_indices,
        )
    return [results[row] for row in rows]


def test_lsh_bands_collide_for_near_threshold_lines_but_not_unrelated_lines():
    pairs = [
        (line := generate_text(seed, 40), replace_random_words(line, seed, 2))
        for seed in range(2000)
    ]
    near_threshold = [
        (a, b)
        for a, b in pairs
        if 0.8 <= len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) < 0.84
    ]
    left_keys, right_keys = (
        LineSimilarity().band_keys(pa.array(lines))
        for lines in zip(*near_threshold, strict=True)
    )
    assert (
        len(near_threshold) > 300
        and (left_keys == right_keys).any(axis=0).mean() > 0.99
    )
    assert not (left_keys[:, 1:] == right_keys[:, :-1]).any()


@pytest.mark.parametrize("items_per_tile", [1000, 15])
def test_dedup_lines_matches_brute_force(scattered, items_per_tile):
    rng = random.Random(0)
    footer = generate_text(1, 60)
    sliding_window_words = generate_text(2, 200).split()
    lines = [
        *[replace_random_words(footer, seed, 1 + seed % 2 * 9) for seed in range(120)],
        *["Subscribe now", " SUBSCRIBE now\r", "", " ", "ab", "AB ", "abc"] * 20,
        *[
            " ".join(sliding_window_words[start : start + 60])
            for start in range(0, 140, 3)
        ],
        *[generate_text(100 + seed, 12) for seed in range(100)],
    ]
    rng.shuffle(lines)
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + start, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]
    docs = documents(scattered, rows)
    result = dedup_lines(docs, items_per_tile=items_per_tile)
    assert result.columns == [*docs.columns, "removed_lines"]
    assert to_multiset(result.select("doc_id", "text", "removed_lines")) == to_multiset(
        expected_texts(rows)
    )


def test_deduplicated_lines_query_matches_brute_force(spark, small_snapshot):
    table = pq.read_table(table_path(small_snapshot, "documents")).to_pydict()
    rows = list(zip(table["doc_id"], table["text"], strict=True))
    assert to_multiset(
        queries.deduplicated_lines(spark, small_snapshot)
    ) == to_multiset(expected_texts(rows))
