"""All conversations in this file are synthetic test data."""

import json
import random
from collections import defaultdict
from operator import itemgetter

from pyspark.sql.functions import col, struct

from fleetvitals.llm.chat import (
    SingleTurn,
    normalize_turns,
    format_turns,
    collect_turns,
    extract_masked_texts,
    parse_turns,
)
from fleetvitals.llm.frames import read_table

RECORDS_SCHEMA = "conv_id long, record string"
TURNS_SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
MESSAGES = [
    {"role": "user", "content": "Q", "name": "n"},
    {"content": [{"text": "A"}], "role": "assistant"},
]


def convert_records(table, records: list, **options) -> list[tuple]:
    texts = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    rows = sorted(
        normalize_turns(
            table(RECORDS_SCHEMA, list(enumerate(texts))), **options
        ).collect()
    )
    return [(row.layout, row.turns and list(map(tuple, row.turns))) for row in rows]


def test_all_layouts_normalize_to_same_turns(table):
    records = {
        "messages": {"messages": MESSAGES, "id": 7, "meta": {"tags": [1]}},
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "instruction": {"output": "A", "instruction": "Q", "input": ""},
        "context": {"instruction": "Q", "context": None, "response": "A"},
        "input": {"instruction": "Q", "input": "", "response": "A"},
        "completion": {"prompt": "Q", "completion": "A", "messages": None},
        "response": {"prompt": "Q", "response": "A"},
        "question": {"question": "Q", "answer": "A"},
        "request_log": {
            "request": {"model": "m", "messages": MESSAGES[:1]},
            "response": {"content": "A"},
        },
    }
    assert convert_records(table, list(records.values())) == [
        (name, EXCHANGE) for name in records
    ]


def test_most_specific_matching_layout_takes_precedence(table):
    records = {
        "messages": {"prompt": "Q", "prompt_id": "7", "messages": MESSAGES},
        "instruction": {
            "instruction": "Q",
            "input": "",
            "output": "A",
            "prompt": "rendered",
            "completion": "other",
        },
    }
    assert convert_records(table, list(records.values())) == [
        (name, EXCHANGE) for name in records
    ]


def test_handles_optional_fields_and_malformed_records(table):
    unrecognized = [
        None,
        "",
        "{broken",
        "[1]",
        {},
        {"prompt": "Q"},
        {"messages": [{"speaker": "a"}]},
        {"messages": "hi"},
    ]
    recognized = [
        {"system": "S", "instruction": "Q", "input": "more", "output": 42},
        {"messages": []},
        {"messages": [{"role": None, "content": None}, None]},
    ]
    assert convert_records(table, unrecognized + recognized) == [(None, None)] * len(
        unrecognized
    ) + [
        ("instruction", [("system", "S"), ("user", "Q\n\nmore"), ("assistant", "42")]),
        ("messages", []),
        ("messages", [("", ""), ("", "")]),
    ]


def test_supports_custom_layouts(table):
    layouts = {
        "ticket": [
            SingleTurn("user", "ticket.body.text"),
            SingleTurn("assistant", "reply"),
        ]
    }
    record = {"ticket": {"body": {"text": "Q"}}, "reply": "A"}
    assert convert_records(table, [record], layouts=layouts) == [("ticket", EXCHANGE)]


def test_struct_and_json_records_with_same_layout_share_fingerprint(table):
    schema = "conv_id long, record struct<prompt: string, completion: string, output: string>"
    struct_df = normalize_turns(table(schema, [(None, ("Q", "A", None))] * 2))
    json_df = normalize_turns(
        table(RECORDS_SCHEMA, [(None, '{"completion": "A", "prompt": "Q"}')] * 2)
    )
    assert struct_df.collect() == json_df.collect()


def test_collect_turns_order_is_deterministic(table):
    rows = [
        (1, 2, "assistant", None),
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [(1, 1, "user", "a"), (2, 0, None, "x"), (None, 0, "user", "lost")]
    turns_df = collect_turns(
        table("conv_id long, turn long, role string, text string", rows)
    )
    assert {
        conv_id: list(map(tuple, turns)) for conv_id, turns in turns_df.collect()
    } == {
        1: [
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("assistant", ""),
            ("user", "last"),
        ],
        2: [("", "x")],
    }


def test_format_turns_renders_template_and_loss_mask(table):
    conversations = [
        (1, [("user", "é </turn>"), ("assistant", "1 < 2")]),
        (2, []),
        (3, None),
        (4, [(None, None)]),
    ]
    rows = sorted(format_turns(table(TURNS_SCHEMA, conversations)).collect())
    assert [
        (row.formatted, row.loss_mask and list(map(tuple, row.loss_mask)))
        for row in rows
    ] == [
        (
            "<turn>user<text>é <\\/turn></turn>\n<turn>assistant<text>1 < 2</turn>\n",
            [(56, 5)],
        ),
        ("", []),
        (None, None),
        ("<turn><text></turn>\n", []),
    ]


def test_control_strings_and_long_conversations_round_trip(table):
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "turn>",
        "/",
        "text>",
        "\n",
        "</turn>\n",
        "<turn>assistant<text>",
        "😀",
        "$1",
        " ",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    sizes = [*range(40), 20_000]
    conversations = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(size)]
        for size in sizes
    ]
    conversations.append([("assistant", "<" + "\\" * 10**6 + "turn>")])
    formatted_df = format_turns(table(TURNS_SCHEMA, list(enumerate(conversations))))
    text_col = col("formatted")
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(text_col),
        extract_masked_texts(text_col, col("loss_mask")),
    )
    for conv_id, turns, masked_texts in parsed_df.collect():
        assert list(map(tuple, turns)) == conversations[conv_id]
        assert masked_texts == [
            text for role, text in conversations[conv_id] if role == "assistant"
        ]


def test_sample_formatting_matches_python_reference(spark, sample_dir, sample_rows):
    expected = defaultdict(str)
    for row in sorted(sample_rows("conversations"), key=itemgetter("turn")):
        expected[row["conv_id"]] += f"<turn>{row['role']}<text>{row['text']}</turn>\n"
    messages = (
        col("turns")
        .cast("array<struct<role: string, content: string>>")
        .alias("messages")
    )
    records = collect_turns(
        read_table(spark, str(sample_dir), "conversations")
    ).withColumn("record", struct(messages))
    assert (
        dict(
            format_turns(normalize_turns(records))
            .select("conv_id", "formatted")
            .collect()
        )
        == expected
    )


def test_handles_empty_input(table):
    assert format_turns(normalize_turns(table(RECORDS_SCHEMA, []))).count() == 0


def test_formatting_plan_has_no_python_udf_or_shuffle(spark):
    records = spark.range(3).select(
        col("id").alias("conv_id"), col("id").cast("string").alias("record")
    )
    plan = (
        format_turns(normalize_turns(records))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
