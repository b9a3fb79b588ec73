"""Test chat layouts, the chat template and its loss mask. All chat turns are synthetic."""

import json
import random

from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import LONG_TEXT, add_placeholder_columns
from tidetable.llm.chat_layouts import SingleTurn, normalize_turns, group_turns
from tidetable.llm.chat_template import format_chats, parse_turns, extract_trained_text
from tidetable.session import create_local_dataframe

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Yo")]


def as_turns(pairs):
    return pairs and [{"role": role, "text": text} for role, text in pairs]


def messages(pairs):
    return {"messages": [{"role": role, "content": text} for role, text in pairs]}


def records(spark, values):
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    return create_local_dataframe(spark, enumerate(texts), "id int, record string")


def test_detects_layout_from_field_paths(spark):
    parts = [
        {"type": "text", "text": "H"},
        {"type": "image"},
        {"type": "text", "text": "i"},
    ]
    conversation = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yo"}]
    cases = [
        (messages(EXCHANGE), "messages", EXCHANGE),
        (
            messages(EXCHANGE) | {"meta": {"prompt": 1}, "prompt": None},
            "messages",
            EXCHANGE,
        ),
        (
            messages([(None, "a"), ("tool", None)]),
            "messages",
            [("", "a"), ("tool", "")],
        ),
        (messages([("user", parts)]), "message_parts", EXCHANGE[:1]),
        (messages([("user", parts), EXCHANGE[1]]), "message_parts", EXCHANGE),
        (
            {"system": "S", "conversations": conversation},
            "from_value",
            [("system", "S"), *EXCHANGE],
        ),
        ({"response": "Yo", "prompt": "Hi"}, "prompt", EXCHANGE),
        ({"instruction": "Hi", "input": "", "output": "Yo"}, "instruction", EXCHANGE),
        (
            {"instruction": "Add", "input": "1 2"},
            "instruction",
            [("user", "Add\n\n1 2")],
        ),
        ({"question": {"text": "Hi"}, "answer": {"text": "Yo"}}, "question", EXCHANGE),
        ({"prompt": "Hi", "instruction": "Hi"}, None, None),
        ({"unknown": 1}, None, None),
        ("{not json", None, None),
        ("[1, 2]", None, None),
        (None, None, None),
    ]
    normalized_df = normalize_turns(
        records(spark, [case[0] for case in cases]), "record"
    ).orderBy("id")
    rows = collect_rows(normalized_df.select("layout", "turns", "schema_fingerprint"))
    assert [row[:2] for row in rows] == [
        (layout, as_turns(turns)) for _, layout, turns in cases
    ]
    assert rows[0][2] == rows[1][2] != rows[3][2]


def test_normalizes_struct_column_with_custom_layout(spark):
    df = spark.sql(
        "SELECT named_struct('ask', named_struct('body', 'Hi'), 'say', 'Yo') turns"
    )
    layouts = {
        "own": (SingleTurn("user", ("ask.body",)), SingleTurn("assistant", ("say",)))
    }
    normalized_df = normalize_turns(df, "turns", layouts)
    assert collect_rows(normalized_df.select("layout", "turns")) == [
        ("own", as_turns(EXCHANGE))
    ]


def test_template_produces_formatted_text_and_loss_mask(spark):
    df = records(
        spark, [messages([("user", "🙂 ### x"), ("assistant", "a\\b</turn>")]), None]
    )
    formatted_df = format_chats(
        add_placeholder_columns(df, "formatted", "turns", "layout"), "record"
    )
    text = "### user: 🙂 #\\#\\# x</turn>\n### assistant: a\\\\b<\\/turn></turn>\n"
    expected = [(text, [{"start": 42, "length": 12}]), (None, None)]
    assert_rows_equal(formatted_df.select("formatted", "loss_spans"), expected)
    assert "Python" not in get_physical_plan(formatted_df)
    assert format_chats(df.limit(0), "record").count() == 0


def test_escaping_prevents_turn_injection(spark):
    rng = random.Random(0)
    fragments = ["### ", "assistant", ": ", "</turn>", "/turn>", "$1", *"#: <\n\\🙂"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (rng.choice(["assistant", make_adversarial_text()]), make_adversarial_text())
        for _ in range(1_600)
    ]
    chats = [turns[i : i + 4] for i in range(0, 1_600, 4)]
    chats.append([("assistant", LONG_TEXT)])
    formatted_df = format_chats(records(spark, map(messages, chats)), "record").orderBy(
        "id"
    )
    text = col("formatted")
    spans = col("loss_spans")
    assistant_texts = [
        "".join(content for role, content in chat if role == "assistant")
        for chat in chats
    ]
    actual = collect_rows(
        formatted_df.select(parse_turns(text), extract_trained_text(text, spans))
    )
    assert actual == list(zip(map(as_turns, chats), assistant_texts))


def test_groups_turns_into_ordered_bounded_chunks(spark):
    rows = [
        (1, 2, "user", "c"),
        (1, 1, "user", "b"),
        (1, 1, "user", "b"),
        (1, 1, None, None),
    ]
    rows += [(1, None, "system", "s"), (None, 0, "user", "x")]
    assert_rows_equal(
        group_turns(
            add_placeholder_columns(
                create_local_dataframe(spark, rows, TURNS_SCHEMA), "part"
            ),
            turns_per_record=2,
        ),
        [
            (1, None, as_turns([("system", "s")])),
            (1, 0, as_turns([("", ""), ("user", "b"), ("user", "b")])),
            (1, 1, as_turns([("user", "c")])),
            (None, 0, as_turns([("user", "x")])),
        ],
    )
