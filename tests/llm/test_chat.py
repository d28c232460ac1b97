"""Tests for chat layouts and the template's format/parse round trip. All conversations are synthetic."""

import json
import random

import pytest

from tallyfit.llm.chat import format_chats
from tallyfit.llm.chat_layouts import Messages, field_paths, fingerprint
from tallyfit.llm.chat_template import ChatTemplate
from tests.llm.corpus import documents

SCHEMA = "chat_id long, record string"
EXPECTED_TURNS = [("user", "Q"), ("assistant", "A")]
RECORD_CASES = [
    (
        {"prompt": "Q", "completion": "A", "extra": {"deep": [1]}},
        "prompt",
        EXPECTED_TURNS,
    ),
    (
        {"question": "Q", "answer": 42, "system": "S"},
        "question",
        [("system", "S"), ("user", "Q"), ("assistant", "42")],
    ),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXPECTED_TURNS),
    (
        {"instruction": "Q", "input": "I", "output": None},
        "instruction",
        [("user", "Q\n\nI"), ("assistant", "")],
    ),
    ({"instruction": "Q", "response": "A"}, "instruction_context", EXPECTED_TURNS),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        EXPECTED_TURNS,
    ),
    (
        {"messages": [{"role": "tool"}, {"content": "C"}, None]},
        "messages",
        [("tool", ""), ("", "C"), ("", "")],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "Q"}, {"img": 1}]},
                {"role": "assistant", "content": "A"},
            ]
        },
        "message_parts",
        EXPECTED_TURNS,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "A"}, {"text": "B"}]}]},
        "contents",
        [("assistant", "AB")],
    ),
    ({"title": "no chat"}, None, None),
    ([1, 2], None, None),
]


def as_pairs(turns):
    return turns and [tuple(turn) for turn in turns]


def test_fingerprint_depends_only_on_field_paths():
    assert field_paths('{"a": [{"b": 1}, {"c": {"d": null}}]}') == {
        "a",
        "a[].b",
        "a[].c",
        "a[].c.d",
    }
    records = (
        '{"a": [{"b": 1}], "c": 2}',
        '{"c": "x", "a": [{"b": 5}, {"b": 6}]}',
        '{"a": {"b": 1}, "c": 2}',
    )
    baseline, same_paths, different_paths = (
        fingerprint(field_paths(record)) for record in records
    )
    assert baseline == same_paths != different_paths


def test_normalizes_each_layout_without_dropping_rows(spark):
    cases = [(json.dumps(record), *expected) for record, *expected in RECORD_CASES]
    cases += [
        (malformed, None, None)
        for malformed in (None, "", '{"prompt": ', "[" * 100_000)
    ]
    rows = [(i, record) for i, (record, _, _) in enumerate(cases)]
    result = format_chats(
        documents(spark, rows + rows[:1] + [(None, rows[0][1])], SCHEMA), ["chat_id"]
    ).collect()
    assert [(row.layout, as_pairs(row.turns)) for row in result] == [
        case[1:] for case in cases + cases[:1] * 2
    ]
    assert result[0].formatted == "[INST]user[/INST]Q</s>[INST]assistant[/INST]A</s>"
    assert all(
        (row.formatted is None) == (row.loss_mask is None) == (row.layout is None)
        for row in result
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|say|>", "<|end|>\n", ())]
)
def test_adversarial_text_round_trips_and_loss_mask_covers_assistant_content(
    spark, template
):
    rng = random.Random(0)
    fragments = [
        *template.control_strings,
        "\\\\",
        "/s>",
        "INST]",
        "<\\/s>",
        "$1",
        *"\\<[\n🙂é\0 ",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(i % 5 + 1)
        ]
        for i in range(300)
    ]
    chats += [[("assistant", "long </s> " * 100_000)], [("user", "again")] * 5000]
    records = [
        json.dumps(
            {
                "log": {
                    "said": [{"who": role, "what": content} for role, content in chat]
                }
            }
        )
        for chat in chats
    ]
    layouts = {"own": [Messages("log.said", "who", "what")]}
    result_df = format_chats(
        documents(spark, enumerate(records), SCHEMA),
        ["chat_id"],
        "record",
        layouts,
        template,
    )
    target_texts = {}
    for row in result_df.withColumn("read_back", template.parse("formatted")).collect():
        assert as_pairs(row.read_back) == chats[row.chat_id]
        assert sum(map(row.formatted.count, template.control_strings)) == 3 * len(
            row.read_back
        )
        mask = [run.trained for run in row.loss_mask for _ in range(run.n_chars)]
        target_texts[row.chat_id] = "".join(
            char
            for char, is_target in zip(row.formatted, mask, strict=True)
            if is_target
        )
    unescaped = (
        documents(spark, sorted(target_texts.items()), SCHEMA)
        .select(template.unescape("record"))
        .collect()
    )
    assert unescaped == [
        ("".join(content for role, content in chat if role == "assistant"),)
        for chat in chats
    ]


def test_empty_table_and_invalid_arguments(spark):
    assert (
        format_chats(documents(spark, [], SCHEMA), ["chat_id", "a.b"]).collect() == []
    )
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate("<a>", "a>b", "</s>")
