"""Detect the chat layout of JSON records and normalize them to canonical turns, entirely in Spark SQL.

A path identifies a field by its keys, with ``[]`` for array elements, as in ``messages[].role``. A record's
fingerprint hashes only the paths used by a known layout, so it is independent of key order, values and metadata.
The fingerprint selects the layout, and the layout maps fields to turns.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    nullif,
    sha2,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyhouse.functions.columns import with_computed_once
from tallyhouse.llm.documents import unique_column_name

TURNS = "array<struct<role: string, text: string>>"


def _get(value: Column, path: str, sql_type: str) -> Column:
    return try_variant_get(value, f"$.{path}" if path else "$", sql_type)


def _text_at(value: Column, path: str) -> Column:
    """Extract the text at ``path``, concatenating the text of all elements if the path traverses an array."""
    array_path, array_marker, element_path = path.partition("[].")
    if not array_marker:
        return _get(value, path, "string")
    return array_join(
        transform(
            _get(value, array_path, "array<variant>"),
            lambda item: _text_at(item, element_path),
        ),
        "",
    )


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _subsets(paths: Sequence[str], at_least: int = 0) -> list[tuple[str, ...]]:
    return [
        subset
        for size in range(at_least, len(paths) + 1)
        for subset in combinations(paths, size)
    ]


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role. Its text joins the fields at ``path`` and ``extras`` with blank lines.

    Extras may be missing. An ``optional`` turn may also be missing, and is omitted when its text is empty.
    """

    role: str
    path: str
    extras: tuple[str, ...] = ()
    optional: bool = False

    def shapes(self) -> list[tuple[str, ...]]:
        """Return every valid combination of field paths for this part."""
        return [(self.path, *extras) for extras in _subsets(self.extras)] + [
            ()
        ] * self.optional

    def turns(self, record: Column) -> Column:
        """Extract this part's turns from a parsed record."""
        texts = [
            nullif(_text_at(record, path), lit(""))
            for path in (self.path, *self.extras)
        ]
        turns = array(_make_turn(lit(self.role), concat_ws("\n\n", *texts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """One turn per element of the array at ``path``, using ``role`` mapped by ``roles`` and the first non-null of ``texts``."""

    path: str
    role: str
    texts: tuple[str, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def shapes(self) -> list[tuple[str, ...]]:
        """Return every valid combination of field paths for this part. An empty or null array has only its own path."""
        field_sets = [(self.role, *texts) for texts in _subsets(self.texts, at_least=1)]
        return [
            tuple(f"{self.path}[].{name}" for name in names) for names in field_sets
        ] + [(self.path,)]

    def turns(self, record: Column) -> Column:
        """Extract this part's turns from a parsed record."""

        def to_turn(message: Column) -> Column:
            role = raw_role = _text_at(message, self.role)
            for alias, canonical in self.roles.items():
                role = when(raw_role == alias, canonical).otherwise(role)
            return _make_turn(
                role, coalesce(*[_text_at(message, path) for path in self.texts])
            )

        return coalesce(
            transform(_get(record, self.path, "array<variant>"), to_turn),
            array().cast(TURNS),
        )


@dataclass(frozen=True)
class ChatLayout:
    """A conversation format: its ordered ``parts``, plus ``unused`` paths from other layouts that it allows but ignores."""

    name: str
    parts: tuple[Turn | Messages, ...]
    unused: tuple[str, ...] = ()

    def shapes(self) -> Iterator[frozenset[str]]:
        """Yield every set of field paths that identifies this layout."""
        for path_groups in product(
            *[part.shapes() for part in self.parts], _subsets(self.unused)
        ):
            yield frozenset().union(*path_groups)


_SYSTEM_TURN = Turn("system", "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

LAYOUTS = (
    ChatLayout(
        "messages",
        (_SYSTEM_TURN, Messages("messages", "role", ("content[].text", "content"))),
        unused=("prompt",),
    ),
    ChatLayout(
        "conversations",
        (_SYSTEM_TURN, Messages("conversations", "from", ("value",), _ROLE_ALIASES)),
    ),
    ChatLayout(
        "contents", (Messages("contents", "role", ("parts[].text",), _ROLE_ALIASES),)
    ),
    ChatLayout(
        "dialogue",
        (Messages("dialogue.turns", "speaker", ("utterance",), _ROLE_ALIASES),),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            Turn("user", "instruction", ("input",)),
            Turn("assistant", "output"),
        ),
    ),
    ChatLayout(
        "instruction_context",
        (
            _SYSTEM_TURN,
            Turn("user", "instruction", ("context",)),
            Turn("assistant", "response"),
        ),
    ),
    ChatLayout(
        "prompt_completion",
        (_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")),
    ),
    ChatLayout(
        "prompt_response",
        (_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")),
    ),
    ChatLayout(
        "question_answer",
        (
            _SYSTEM_TURN,
            Turn("user", "question", ("context",)),
            Turn("assistant", "answer"),
        ),
    ),
)


def field_paths(record: Column, max_depth: int) -> Column:
    """Return a parsed record's distinct leaf paths. Values nested ``max_depth`` objects or arrays deep count as leaves."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = map_entries(_get(value, "", "map<string, variant>"))
        object_children = transform(
            fields,
            lambda entry: make_node(concat_ws(".", path, entry["key"]), entry["value"]),
        )
        array_children = transform(
            _get(value, "", "array<variant>"),
            lambda item: make_node(concat(path, lit("[]")), item),
        )
        # Bind the children to a lambda variable so they are evaluated once despite being referenced twice.
        wrapped = array(coalesce(object_children, array_children))
        return transform(
            wrapped,
            lambda children: when(F.size(children) > 0, children).otherwise(
                array(parent)
            ),
        )[0]

    root_fields = map_entries(_get(record, "", "map<string, variant>"))
    nodes = transform(
        root_fields, lambda entry: make_node(entry["key"], entry["value"])
    )
    for _ in range(max_depth - 1):
        nodes = flatten(transform(nodes, expand_node))
    return array_distinct(nodes["path"])


def _fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _names_by_fingerprint(layouts: Sequence[ChatLayout]) -> Column:
    names: dict[str, str] = {}
    for layout in layouts:
        for shape in layout.shapes():
            if names.setdefault(_fingerprint(shape), layout.name) != layout.name:
                raise ValueError(
                    f"{layout.name} and {names[_fingerprint(shape)]} both claim {sorted(shape)}."
                )
    return map_from_arrays(lit(list(names)), lit(list(names.values())))


def normalize_turns(
    records: DataFrame, column: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (role and text structs) columns derived from the JSON ``column``.

    Null roles and texts become empty strings. Records that are null, are not JSON objects or match no known layout
    are kept with a null layout and null turns. Other columns pass through unless they share one of the three names.
    """
    known_paths = sorted(
        {path for layout in layouts for shape in layout.shapes() for path in shape}
    )
    max_depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    parsed_col, hash_col, layout_col, turns_col = (
        unique_column_name(records, name)
        for name in ("_parsed", "_hash", "_name", "_turns")
    )
    paths = sort_array(
        array_intersect(field_paths(col(parsed_col), max_depth), lit(known_paths))
    )
    turns_expr = lit(None).cast(TURNS)
    for layout in layouts:
        layout_turns = concat(*[part.turns(col(parsed_col)) for part in layout.parts])
        turns_expr = when(col(layout_col) == layout.name, layout_turns).otherwise(
            turns_expr
        )
    temp_columns = {
        parsed_col: try_parse_json(column),
        hash_col: sha2(array_join(paths, "\n"), 256),
        layout_col: try_element_at(_names_by_fingerprint(layouts), hash_col),
        turns_col: turns_expr,
    }
    for name, expr in temp_columns.items():
        records = with_computed_once(records, **{name: expr})
    output_columns = {
        "fingerprint": col(hash_col),
        "layout": col(layout_col),
        "turns": col(turns_col),
    }
    return records.withColumns(output_columns).drop(*temp_columns)
