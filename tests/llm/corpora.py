"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, which may collide with a caller's columns.
CLASHING_NAMES = "row node doc_key block found new lines places score label length part tie ids shard a.b".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text from random pseudo-words, with very few repeated n-grams."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "etaonisrhl")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "One"),
    (5, "oNE"),
    (
        6,
        "Émile und İnci 😀 sagen:   'it's 3.14', 中文 <|endoftext|>\x00 ok.\r\n\n  end  ",
    ),
    (7, generate_text(7, 30)),
    (7, generate_text(7, 30)),
    (7, generate_text(8, 30)),
    (None, generate_text(8, 30)),
    (None, None),
    (-(2**63), generate_text(9, 12)),
    (2**63 - 1, generate_text(10, 60_000) + " " + "z" * 50_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Create a three-partition DataFrame of (doc_id, text) rows, optionally adding the `CLASHING_NAMES` columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    extra_columns = [lit(name).alias(name) for name in CLASHING_NAMES if clashing]
    return spark.createDataFrame(table).select("*", *extra_columns).repartition(3)


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset, converting lists to tuples so they are hashable."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def components_of(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def similar_pairs(sets: Mapping[Hashable, set], percent: int = 80) -> list[tuple]:
    """Find by brute force all key pairs whose sets have a Jaccard similarity of at least `percent`%."""

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        )

    return [(a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b])]
