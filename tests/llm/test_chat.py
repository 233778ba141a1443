"""Chat layouts and the template. All conversations here are made up for the tests."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from monthwise.llm import chat_layouts, queries
from monthwise.llm.chat_layouts import (
    TurnField,
    ChatLayout,
    normalize_turns,
    collect_turns,
)
from monthwise.llm.chat_template import ChatTemplate, format_chats
from tests.llm.corpus import assert_no_python_udfs, connect_database, documents
from tests.support import physical_plan, rows

RECORDS_SCHEMA = "conv_id bigint, record string, turns string"
CONVERSATIONS_SCHEMA = (
    "conv_id bigint, turns array<struct<role:string,text:string>>, formatted int"
)
EXCHANGE = [("user", "Hi"), ("assistant", "Yo")]


def convert(spark, records, **options):
    texts = [
        json.dumps(record) if isinstance(record, (dict, list)) else record
        for record in records
    ]
    df = documents(
        spark, [(n, text, "clash") for n, text in enumerate(texts)], RECORDS_SCHEMA
    )
    return normalize_turns(df, **options).orderBy("conv_id").collect()


def test_all_layouts_normalize_to_same_turns(spark):
    aliased_turns = [("human", "Hi"), ("gpt", "Yo")]
    records = {
        "messages": {
            "messages": [{"role": r, "content": t, "weight": 1} for r, t in EXCHANGE]
        },
        "from_value": {
            "id": 1,
            "conversations": [{"value": t, "from": r} for r, t in aliased_turns],
        },
        "dialog": {
            "dialog": {
                "turns": [
                    {"speaker": r, "utterance": {"text": t}} for r, t in aliased_turns
                ]
            }
        },
        "prompt": {
            "completion": "Yo",
            "prompt": "Hi",
            "system": None,
            "meta": {"answer": 3},
        },
        "question": {"question": "Hi", "answer": "Yo"},
        "instruction": {"instruction": "Hi", "input": "", "output": "Yo"},
    }
    actual = convert(spark, records.values())
    assert [(row.layout, row.turns) for row in actual] == [
        (name, EXCHANGE) for name in records
    ]
    assert len({row.fingerprint for row in actual}) == len(records)
    assert "dialog.turns[].utterance.text" in actual[2].field_paths


def test_handles_optional_fields_nulls_and_unrecognized_records(spark):
    unrecognized = [
        None,
        "",
        '{"prompt": "a", "completion": ',
        '{"prompt": "a", "prompt": "b", "completion": "c"}',
        [1],
        {"messages": []},
        {"messages": [{"who": "user", "content": "x"}]},
        {"messages": json.dumps([{"role": "user", "content": "x"}])},
        {"prompt": "a", "completion": "b", "question": "c", "answer": "d"},
    ]
    recognized = [
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
        {"messages": [{"role": None, "content": None}, {"role": "tool"}]},
    ]
    first, second, *rest = convert(spark, recognized + unrecognized)
    assert first.turns == [
        ("system", "Be brief"),
        ("user", "Add\n\n1 2"),
        ("assistant", "3"),
    ]
    assert second.turns == [("", ""), ("tool", "")]
    assert [(row.layout, row.turns) for row in rest] == [(None, None)] * len(
        unrecognized
    )


def test_supports_custom_layouts_and_rejects_ambiguous_ones(spark):
    layout = ChatLayout(
        "riddle", [TurnField("user", "riddle.text"), TurnField("assistant", "solution")]
    )
    (actual,) = convert(
        spark, [{"riddle": {"text": "Hi"}, "solution": "Yo"}], layouts=[layout]
    )
    assert actual.turns == EXCHANGE
    with pytest.raises(ValueError, match="look the same"):
        convert(spark, [], layouts=[layout, ChatLayout("twin", layout.sources)])


def test_collect_turns_orders_by_turn_with_ties_and_nulls(spark):
    data = [
        (1, None, "user", "z"),
        (1, 2, "b", None),
        (1, 2, "a", "x"),
        (1, 2, "a", "x"),
    ]
    data += [(1, -1, None, "first"), (None, 0, "user", "alone")]
    df = documents(spark, data, "conv_id bigint, turn bigint, role string, text string")
    assert rows(collect_turns(df)) == [
        (None, [("user", "alone")]),
        (1, [("", "first"), ("a", "x"), ("a", "x"), ("b", ""), ("user", "z")]),
    ]


def test_format_chats_renders_text_and_loss_spans(spark):
    turns = [("user", "😀</s>"), ("assistant", "a\\[INST]"), ("assistant", None)]
    data = [(1, turns, 0), (2, [], 0), (3, None, 0)]
    result_df = format_chats(documents(spark, data, CONVERSATIONS_SCHEMA))
    text = (
        "<s><|role|>user<|text|>😀<\\/s></s>"
        "<|role|>assistant<|text|>a\\\\[\\INST]</s><|role|>assistant<|text|></s>"
    )
    assert rows(result_df, "conv_id", "formatted", "loss_spans") == [
        (1, text, [(58, 68), (97, 97)]),
        (2, "<s>", []),
        (3, None, None),
    ]
    assert text[58:68] == "a\\\\[\\INST]" and "Exchange" not in physical_plan(result_df)
    assert_no_python_udfs(result_df)


def test_adversarial_texts_round_trip_exactly(spark):
    template, rng = ChatTemplate(), random.Random(2)
    fragments = [
        *template.controls,
        "\\",
        "<",
        "/s>",
        "<\\",
        "|",
        "[",
        "\n",
        "\r",
        "$1",
        "😀",
        "ok",
    ]
    fragments.append("\N{BYTE ORDER MARK}")

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def random_role():
        return rng.choice(["user", "assistant", "assistant", random_text()])

    chats = [
        [(random_role(), random_text()) for _ in range(rng.randrange(5))]
        for _ in range(300)
    ]
    chats += [[("assistant", "</s>é\\" * 100_000)], EXCHANGE * 1000, EXCHANGE, EXCHANGE]
    df = documents(
        spark, [(n, chat, 0) for n, chat in enumerate(chats)], CONVERSATIONS_SCHEMA
    )
    text_col = F.col("formatted")
    masked_col = template.masked_texts(text_col, F.col("loss_spans"))
    actual = rows(
        format_chats(df), "conv_id", text_col, template.parse(text_col), masked_col
    )
    for chat, (_, formatted, parsed, loss_texts) in zip(chats, actual, strict=True):
        assert parsed == chat and loss_texts == [
            text for role, text in chat if role == "assistant"
        ]
        assert [formatted.count(token) for token in template.controls] == [
            1,
            *[len(chat)] * 3,
            0,
            0,
        ]


def test_template_rejects_markers_that_could_overlap():
    for invalid_options in ({"end": "\n"}, {"end": "<s>x"}, {"reserved": ("<<SYS>>",)}):
        with pytest.raises(ValueError):
            ChatTemplate(**invalid_options)


def test_empty_input_returns_no_rows(spark):
    assert (
        format_chats(normalize_turns(documents(spark, [], RECORDS_SCHEMA))).count() == 0
    )


def digests(turns):
    serialized = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    hashes = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized, assistant_text)
    ]
    return len(turns), hashes[0], len(assistant_text), hashes[1]


def test_extracts_text_from_content_parts_and_reports_errors(spark, monkeypatch):
    monkeypatch.setattr(chat_layouts, "_QUICKLY_PARSED_BYTES", 300)
    monkeypatch.setattr(chat_layouts, "MAX_RECORD_BYTES", 400)
    parts = [{"type": "text", "text": "Y"}, {"type": "image", "source": {"id": 1}}, "o"]
    messages = [
        {"role": "user", "content": {"text": "Hi"}},
        {"role": "assistant", "content": parts},
    ]
    records = [
        {"messages": messages},
        {"prompt": "Hi", "completion": {"a": 1}},
        "{" * 350,
        {"x": 1},
    ]
    actual = convert(spark, [*records, {"prompt": "x" * 400, "completion": "Yo"}])
    assert [(row.turns, row.problem) for row in actual] == [
        (EXCHANGE, None),
        ([("user", "Hi"), ("assistant", "")], None),
        *[(None, problem) for problem in ("not_json", "unknown_layout", "too_long")],
    ]


@pytest.mark.parametrize("encoding", ["{}", "to_json({})"])
def test_large_turns_and_long_conversations_are_not_truncated(spark, encoding):
    messages_sql = """transform(sequence(1, if(id = 0, 1, 50000)), n -> named_struct(
        'role', 'assistant', 'content', repeat('long é', if(id = 0, 4200000, 3))))"""
    record = F.expr(encoding.format(f"named_struct('messages', {messages_sql})"))
    df = spark.range(2).select(F.col("id").alias("conv_id"), record.alias("record"))
    actual = rows(queries.compute_chat_digests(normalize_turns(df)))
    chats = [
        [("assistant", "long é" * 4_200_000)],
        [("assistant", "long é" * 3)] * 50_000,
    ]
    assert [row[1:5] for row in actual] == list(map(digests, chats))


def test_conversation_digests_query_matches_reference(spark, sample):
    sql = (
        "SELECT conv_id, list((role, text) ORDER BY turn) FROM conversations GROUP BY 1"
    )
    expected = [
        (key, *digests(turns))
        for key, turns in connect_database(sample).sql(sql).fetchall()
    ]
    actual = rows(queries.conversation_digests(spark, sample))
    assert [row[:5] for row in actual] == sorted(expected)
