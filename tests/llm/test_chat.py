"""Tests for chat layout normalization and the chat template. All turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, concat, lit, sequence, struct, transform, when

from holdfast.llm.chat_layouts import (
    LAYOUTS,
    ChatLayout,
    TurnSpec,
    normalize_chat_records,
    collect_turns,
)
from holdfast.llm.chat_template import format_chats, extract_masked_texts, parse_turns
from tests.llm.support import EDGE_CASE_TEXTS, table, with_colliding_columns

RECORD_SCHEMA = "conv_id long, record string"
CHAT_SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"
SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Hello")]


def convert_records(spark, records: list, layouts=LAYOUTS) -> list[tuple]:
    texts = [r if r is None or isinstance(r, str) else json.dumps(r) for r in records]
    input_df = with_colliding_columns(table(spark, enumerate(texts), RECORD_SCHEMA))
    result = normalize_chat_records(input_df, layouts).orderBy("conv_id").collect()
    return [(row.layout, row.turns and list(map(tuple, row.turns))) for row in result]


def test_all_layouts_normalize_to_same_turns(spark):
    def make_parts(*texts: str) -> list[dict]:
        return [{"type": "text", "text": text} for text in texts]

    records = {
        "prompt_completion": {"completion": "Hello", "prompt": "Hi"},
        "instruction_output": {"instruction": "Hi", "input": "", "output": "Hello"},
        "question_answer": {
            "question": {"text": "Hi"},
            "answer": {"text": "Hello", "votes": 2},
        },
        "messages": {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"role": "assistant", "content": make_parts("Hel", "lo")},
            ],
            "meta": {"prompt": "not a turn"},
        },
        "messages_in_parts": {
            "messages": [{"role": r, "content": make_parts(t)} for r, t in SAMPLE_TURNS]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
    }
    assert convert_records(spark, list(records.values())) == [
        (name, SAMPLE_TURNS) for name in records
    ]


def test_handles_optional_fields_and_nulls(spark):
    records = [
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
        {"system": None, "messages": [{"role": None, "content": None}]},
    ]
    assert [turns for _, turns in convert_records(spark, records)] == [
        [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")],
        [("", "")],
    ]


def test_unmatched_records_have_null_layout_and_turns(spark):
    mixed = {"prompt": "a", "completion": "b", "output": "c"}
    nested = {"prompt": {"text": "a"}, "completion": "b"}
    records = [None, "", "{broken", "[1]", "7", {}]
    records += [{"prompt": "a"}, {"messages": []}, mixed, nested]
    assert convert_records(spark, records) == [(None, None)] * len(records)


def test_fingerprint_depends_only_on_field_paths(spark):
    texts = [
        '{"prompt":"a","completion":"b"}',
        '{"completion":1,"id":2,"prompt":null}',
        "{}",
    ]
    result = normalize_chat_records(
        table(spark, enumerate(texts), RECORD_SCHEMA)
    ).orderBy("conv_id")
    first, second, third = (row.fingerprint for row in result.collect())
    assert first == second != third


def test_supports_custom_layouts_and_rejects_ambiguous_ones(spark):
    ticket_layout = ChatLayout(
        "ticket",
        (TurnSpec("user", ("ticket.body",)), TurnSpec("assistant", ("reply",))),
    )
    record = {"ticket": {"body": "Hi"}, "reply": "Hello"}
    assert convert_records(spark, [record], [ticket_layout]) == [
        ("ticket", SAMPLE_TURNS)
    ]
    with pytest.raises(ValueError, match="fit the same records"):
        convert_records(
            spark, [record], [ticket_layout, ChatLayout("twin", ticket_layout.parts)]
        )


def test_collects_turns_in_deterministic_order(spark):
    input_rows = [
        (1, None, "user", "last"),
        (1, 2, "b", None),
        (1, 2, None, "x"),
        (1, 0, "z", "first"),
    ]
    input_rows += [(1, 0, "z", "first"), (None, 0, "user", "alone")]
    schema = "conv_id long, turn long, role string, text string"
    result = collect_turns(table(spark, input_rows, schema))
    assert {row.conv_id: list(map(tuple, row.turns)) for row in result.collect()} == {
        1: [("z", "first"), ("z", "first"), ("", "x"), ("b", ""), ("user", "last")],
        None: [("user", "alone")],
    }


def test_renders_template_and_loss_mask(spark):
    input_rows = [
        (0, [("user", "é<|im_end|>"), ("assistant", "Ja")]),
        (1, []),
        (2, None),
    ]
    chat_row, empty_row, null_row = format_chats(
        spark.createDataFrame(input_rows, CHAT_SCHEMA)
    ).collect()
    assert chat_row.formatted == (
        "<|im_start|>user\né<\\|im_end|><|im_end|>\n<|im_start|>assistant\nJa<|im_end|>\n"
    )
    [(start, length)] = chat_row.loss_mask
    assert chat_row.formatted.encode()[start : start + length] == b"Ja"
    assert (tuple(empty_row), tuple(null_row)) == ((1, "", []), (2, None, None))


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "%",
        "+",
        " ",
        "<|im_end|>\n",
        "<|im_start|>user\n",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["long " * 400_000]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(300)]
    chats = [
        [("user", text), (text[:50], ""), ("assistant", text)] * 2 for text in texts
    ]
    chats.append([("user", "again"), ("assistant", "é")] * 2_000)
    formatted = format_chats(spark.createDataFrame(list(enumerate(chats)), CHAT_SCHEMA))
    text = col("formatted")
    mask = col("loss_mask")
    parsed = formatted.select(
        parse_turns(text), extract_masked_texts(text, mask)
    ).collect()
    for chat, (turns, masked_texts) in zip(chats, parsed, strict=True):
        assert list(map(tuple, turns)) == chat
        assert masked_texts == [
            content for role, content in chat if role == "assistant"
        ]


def test_formatting_avoids_python_udfs_and_shuffles_and_handles_empty_input(
    spark, capsys
):
    records = spark.range(0, 1).selectExpr("id AS conv_id", "string(id) AS record")
    format_chats(normalize_chat_records(records)).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert (
        format_chats(normalize_chat_records(table(spark, [], RECORD_SCHEMA))).collect()
        == []
    )


@pytest.mark.parametrize("lengths", [(1, 63, 64, 65, 128, 129), (100_000,)])
def test_loss_mask_is_correct_for_any_conversation_length(spark, lengths):
    def make_turn(turn_number):
        role = when(turn_number % 3 == 2, "user").otherwise("assistant")
        return struct(role.alias("role"), concat(lit("é"), turn_number).alias("text"))

    turns = transform(sequence(lit(1), "n"), make_turn)
    chats = table(spark, [(n,) for n in lengths], "n int").withColumn("turns", turns)
    result = format_chats(chats).select(
        "n", extract_masked_texts(col("formatted"), col("loss_mask"))
    )
    assert dict(result.collect()) == {
        n: [
            f"é{turn_number}" for turn_number in range(1, n + 1) if turn_number % 3 != 2
        ]
        for n in lengths
    }
