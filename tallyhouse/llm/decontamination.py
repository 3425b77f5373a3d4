"""Detect benchmark contamination in a corpus using an Aho-Corasick automaton, without shuffling the corpus."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.functions.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_lists,
)
from tallyhouse.llm.aho_corasick import AhoCorasickAutomaton
from tallyhouse.llm.documents import nest_row, text_or_empty
from tallyhouse.llm.steps import settle
from tallyhouse.llm.words import Words, alphanumeric
from tallyhouse.workers import prepare_workers

# This much prose produces an automaton of about 100 MB with 10-word n-grams.
BYTES_PER_AUTOMATON = 4 * 2**20

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_MATCHES_TYPE = f"struct<n_words: long, item_ids: array<string>, spans: {_SPANS_TYPE}>"


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(major.astype(np.int64) << 32 | minor), 2**32)


def _merge_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Merge overlapping word ranges within each text and add their code point offsets in the original text."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = starts >= np.append(0, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    text_indices = parent_indices(words.per_text)[starts]
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    word_base = lengths_to_offsets(words.per_text)[text_indices]
    char_base = to_code_point_offsets(words.text_offsets[text_indices])
    spans = {
        "first_word": starts - word_base,
        "end_word": ends - word_base,
        "start": to_code_point_offsets(words.starts[starts]) - char_base,
        "end": to_code_point_offsets(words.ends[ends - 1]) - char_base,
    }
    return to_lists(
        pa.record_batch(spans).to_struct_array(),
        np.bincount(text_indices, minlength=len(words.per_text)),
    )


class _BenchmarkMatcher:
    """Matches the word n-grams of benchmark texts using an automaton over word ids."""

    def __init__(self, items: pa.Table, width: int):
        words = Words.of(items["text"].combine_chunks(), alphanumeric)
        word_ids, self._vocabulary = words.coded()
        counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
        self._item_ids = items["item_id"].combine_chunks()
        self._items = parent_indices(counts)
        self._lengths = np.minimum(words.per_text, width)[self._items]
        self._automaton = AhoCorasickAutomaton(
            word_ids + 1,
            concat_ranges(lengths_to_offsets(words.per_text)[:-1], counts),
            self._lengths,
        )

    def find(self, texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        """Return the matches for each text, merging their spans with those found by previous automata."""
        words = Words.of(texts, alphanumeric)
        text_indices = parent_indices(words.per_text)
        ends, states = self._automaton.scan(
            pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        starts = ends - self._lengths[self._automaton.first_pattern(states)]
        in_same_text = text_indices[starts] == text_indices[ends - 1]
        starts = starts[in_same_text]
        ends = ends[in_same_text]
        states = states[in_same_text]

        matched_texts, states = _distinct_pairs(text_indices[starts], states)
        patterns, counts = self._automaton.all_patterns(states)
        matched_texts, items = _distinct_pairs(
            np.repeat(matched_texts, counts), self._items[patterns]
        )
        item_ids = to_lists(
            self._item_ids.take(items), np.bincount(matched_texts, minlength=len(texts))
        )

        word_base = np.repeat(
            lengths_to_offsets(words.per_text)[:-1],
            previous_spans.value_lengths().to_numpy(),
        )
        previous = previous_spans.flatten()
        starts = np.append(starts, word_base + previous.field("first_word").to_numpy())
        ends = np.append(ends, word_base + previous.field("end_word").to_numpy())
        matches = {
            "n_words": words.per_text,
            "item_ids": item_ids,
            "spans": _merge_spans(words, starts, ends),
        }
        return pa.record_batch(matches).to_struct_array()


def _scan(df: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Match each ``row`` against ``items`` and merge the results into the existing ``found`` column."""
    matcher = df.sparkSession.sparkContext.broadcast(
        _BenchmarkMatcher(items.toArrow(), width)
    )

    @arrow_udf(_MATCHES_TYPE)
    def find_matches(texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        return matcher.value.find(texts, previous_spans)

    scanned = df.withColumn(
        "new", find_matches(text_or_empty("row.text"), "found.spans")
    )
    item_ids = sort_array(array_union("found.item_ids", "new.item_ids"))
    return scanned.select(
        "row", col("new").withField("item_ids", item_ids).alias("found")
    )


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    width: int,
    bytes_per_automaton: int,
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in ``found``."""
    if width < 1:
        raise ValueError("A window needs at least one word.")
    prepare_workers(docs.sparkSession)
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(
        item_id, explode(array(*map(text_or_empty, fields))).alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length("item_id") + octet_length("text"))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / bytes_per_automaton)
    shards = [
        items.filter(pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard)
        for shard in range(num_shards)
    ]
    df = nest_row(
        docs, struct(lit(0), array(), array()).cast(_MATCHES_TYPE).alias("found")
    )
    for shard in shards[:-1]:
        df = settle(_scan(df, shard, width))
    return _scan(df, shards[-1], width)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    width: int = 10,
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted string ``item_ids`` and ``spans`` for each row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The patterns are all
    n-grams of ``width`` words in each of an item's ``fields``, such as its question and answer; a shorter field is a
    single pattern. ``n_hit`` counts the words covered by any match. Overlapping matches are merged into spans,
    reported as half-open ranges of both words and code points in the original text.

    The benchmark's size is checked before it is collected and broadcast. If it exceeds ``bytes_per_automaton``, it is
    sharded across several automata that scan the corpus sequentially. Sharding does not affect the result.

    Null texts have no words, and a null ``item_id`` becomes an empty string. Rows with null or duplicate ids are all
    returned. Other columns are ignored.
    """
    matches = _with_matches(
        docs.select("doc_id", "text"), benchmark, fields, width, bytes_per_automaton
    )
    n_hit = aggregate(
        "found.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return matches.select(
        "row.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        "found.item_ids",
        "found.spans",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    width: int = 10,
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Drop the rows for which ``find_contamination`` reports a match and return the rest unchanged."""
    matches = _with_matches(docs, benchmark, fields, width, bytes_per_automaton)
    return matches.filter(size("found.spans") == 0).select("row.*")
