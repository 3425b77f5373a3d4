"""Tests for chat normalization and formatting. All chat turns are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col, size

from tallyhouse.llm.chat_layouts import (
    LAYOUTS,
    TURNS,
    ChatLayout,
    Messages,
    Turn,
    normalize_turns,
)
from tallyhouse.llm.chat_template import (
    format_chats,
    group_turns,
    learned_texts,
    parse_turns,
)
from tests.llm.corpora import to_multiset

EXPECTED_TURNS = [("user", "Q"), ("assistant", "A")]
PLAIN_MESSAGES = [
    {"role": "user", "content": "Q"},
    {"content": "A", "role": "assistant", "weight": 1},
]
RECORDS = [
    ({"messages": PLAIN_MESSAGES}, "messages", EXPECTED_TURNS),
    (
        {
            "meta": {"prompt": "ignored", "deep": [[{"a": 1}]]},
            "prompt": "Q",
            "messages": PLAIN_MESSAGES,
        },
        "messages",
        EXPECTED_TURNS,
    ),
    (
        {"system": "S", "messages": PLAIN_MESSAGES},
        "messages",
        [("system", "S"), *EXPECTED_TURNS],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "Q"}, {"image": "x"}]},
                PLAIN_MESSAGES[1],
            ]
        },
        "messages",
        EXPECTED_TURNS,
    ),
    (
        {"messages": [{"role": None, "content": None}, None]},
        "messages",
        [("", ""), ("", "")],
    ),
    ({"messages": []}, "messages", []),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "conversations",
        EXPECTED_TURNS,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "A"}, {"text": "B"}]}]},
        "contents",
        [("assistant", "AB")],
    ),
    (
        {"dialogue": {"turns": [{"speaker": "tool", "utterance": 4}]}},
        "dialogue",
        [("tool", "4")],
    ),
    (
        {"instruction": "Q", "input": "", "output": "A", "system": None},
        "instruction",
        EXPECTED_TURNS,
    ),
    (
        {"instruction": "Q", "input": "I", "output": None},
        "instruction",
        [("user", "Q\n\nI"), ("assistant", "")],
    ),
    ({"instruction": "Q", "response": "A"}, "instruction_context", EXPECTED_TURNS),
    ({"completion": "A", "prompt": "Q"}, "prompt_completion", EXPECTED_TURNS),
    ({"question": "Q", "answer": "A"}, "question_answer", EXPECTED_TURNS),
    ({"prompt": "Q"}, None, None),
    ({"messages": [{"who": "user"}]}, None, None),
    ([1], None, None),
]


def test_detects_layouts_by_fingerprint(scattered):
    cases = [(json.dumps(record), *rest) for record, *rest in RECORDS] + [
        (None, None, None),
        ('{"prompt', None, None),
    ]
    records = scattered.createDataFrame([case[:1] for case in cases], "record string")
    normalized = normalize_turns(records.selectExpr("*", "1 AS layout", "2 AS _parsed"))
    assert to_multiset(
        normalized.select("record", "layout", "turns", "_parsed")
    ) == to_multiset((*case, 2) for case in cases)
    plan = format_chats(normalized)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_accepts_custom_layout_and_rejects_conflicting_layouts(scattered):
    records = scattered.createDataFrame(
        [('{"task": {"goal": "Q"}, "log": [{"by": "ai", "said": "A"}]}',)], ["record"]
    )
    ticket = ChatLayout(
        "ticket",
        (
            Turn("user", "task.goal"),
            Messages("log", "by", ("said",), {"ai": "assistant"}),
        ),
    )
    assert to_multiset(
        normalize_turns(records, layouts=[*LAYOUTS, ticket]).select("turns")
    ) == to_multiset([(EXPECTED_TURNS,)])
    with pytest.raises(ValueError, match="both claim"):
        normalize_turns(records, layouts=[ticket, ChatLayout("twin", ticket.parts)])


def test_renders_chat_template_with_loss_spans(scattered):
    chats = scattered.createDataFrame(
        [([("user", "😀<|im_end|>"), ("assistant", "ok")],), (None,)], f"turns {TURNS}"
    )
    text = "<|im_start|>user\n😀<\\|im_end|><|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n"
    expected = [(text, [(text.index("ok"), 2)]), (None, None)]
    assert to_multiset(
        format_chats(chats).select("formatted", "loss_spans")
    ) == to_multiset(expected)


def test_escaping_prevents_turn_injection(scattered):
    rng = random.Random(0)
    fragments = [*"<|>\\n\n\r é😀", "<|im_start|>", "<|im_end|>\n", "<\\", "assistant"]

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["assistant", generate_random_text()]), generate_random_text())
            for _ in range(n % 5)
        ]
        for n in range(1500)
    ]
    chats.append([("assistant", "<|" * 500_000)])
    formatted = format_chats(
        scattered.createDataFrame([(turns,) for turns in chats], f"turns {TURNS}")
    )
    text = col("formatted")
    result = formatted.select(
        "turns", text, parse_turns(text), learned_texts(text, col("loss_spans"))
    )
    for turns, rendered, parsed, loss_texts in result.collect():
        assert parsed == turns and rendered.count("<|") == 2 * len(turns)
        assert loss_texts == [turn.text for turn in turns if turn.role == "assistant"]


def test_groups_turns_into_parts_with_deterministic_tie_and_null_ordering(scattered):
    rows = [
        (1, 5, "a", "x"),
        (1, None, "b", None),
        (1, 0, "b", "y"),
        (1, 0, None, "z"),
        (1, 0, "b", "y"),
        (None,) * 4,
    ]
    turns = scattered.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    parts = group_turns(
        turns.selectExpr("*", "'x' AS part", "'x' AS number"), turns_per_part=4
    )
    assert [
        (row.conv_id, row.turns) for row in parts.orderBy("conv_id", "part").collect()
    ] == [
        (None, [("", "")]),
        (1, [("", "z"), ("b", "y"), ("b", "y")]),
        (1, [("a", "x")]),
        (1, [("b", "")]),
    ]
    assert format_chats(group_turns(turns.limit(0))).collect() == []


def test_whole_flag_is_set_only_when_all_turns_are_in_first_part(scattered):
    turn_numbers = {
        1: [0, 3],
        2: [0, 4, 9],
        3: [5],
        4: [-1, 1],
        5: [2, None],
        None: [1],
    }
    rows = [
        (conv_id, turn, "user", "x")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    parts = group_turns(
        scattered.createDataFrame(
            rows, "conv_id long, turn long, role string, text string"
        ),
        4,
    )
    assert to_multiset(
        parts.where("whole").select("conv_id", size("turns"))
    ) == to_multiset([(1, 2), (None, 1)])
    assert [len(row.turns) for row in parts.where("NOT whole").collect()] == [1] * 8
