"""Round-trip tests for chat formatting. All turns are synthetic; many mimic control tokens."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from flightlag.llm.chat import (
    compute_chat_digests,
    drop_invalid_chats,
    format_chats,
    parse_chat,
)
from flightlag.llm.chat_templates import (
    BRACKET_TEMPLATE,
    CHATML_TEMPLATE,
    START_STATE,
    Role,
    ChatTemplate,
)
from tests.comparing import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, book

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "x": "judge",
    "-": None,
}
# The control tokens overlap each other and themselves, and the escape is a regex metacharacter.
OVERLAPPING_TEMPLATE = ChatTemplate(
    {
        "user": Role("(abc)", "(bcd)", (START_STATE,)),
        "assistant": Role("(aa)", "(abc)", trained=True),
    },
    unknown=Role("(😀b)", "(aa)"),
    after_name="(bcd)",
    controls=("abc", "bcd", "aa", "😀b"),
    escape="$",
)


def make_turns(conv_id, role_codes):
    return [(conv_id, i, ROLES[code], f"text {i}") for i, code in enumerate(role_codes)]


def collect_by_conversation(formatted, column):
    """Concatenate the list or string values of `column` for each conversation, in part order."""
    by_conversation = {}
    for conv_id, _, value in sorted(
        formatted.select("conv_id", "part", column).collect()
    ):
        by_conversation[conv_id] = by_conversation.get(conv_id, value[:0]) + value
    return by_conversation


def test_segments_follow_the_template(spark):
    rows = [
        (1, 2, "assistant", "C:\\new</s>"),
        (1, 0, "system", None),
        (1, 1, "user", "[INST]?"),
    ]
    (row,) = format_chats(spark.createDataFrame(rows, TURNS_SCHEMA)).collect()
    assert (
        row.text
        == "<s><<SYS>>\n\n<</SYS>>\n[INST] [\\INST]? [/INST][REPLY] C:\\new<\\/s></s>"
    )
    assert "".join(text for text, _ in row.segments) == row.text
    assert [text for text, loss in row.segments if loss] == ["C:\\new<\\/s>"]
    assert (row.faults, row.whole) == ([], True)
    (row,) = format_chats(
        spark.createDataFrame(rows, TURNS_SCHEMA), CHATML_TEMPLATE
    ).collect()
    assert [text for text, loss in row.segments if loss] == [
        "C:\\new</s>",
        "<|im_end|>\n",
    ]


@pytest.mark.parametrize(
    "template",
    [BRACKET_TEMPLATE, CHATML_TEMPLATE, OVERLAPPING_TEMPLATE],
    ids=["brackets", "ml", "tangled"],
)
def test_text_round_trips_and_control_tokens_are_escaped(spark, template):
    rng = random.Random(11)
    controls = template.controls
    fragments = [
        *controls,
        *(c[:k] for c in controls for k in (1, 2)),
        *(c[1:] for c in controls),
    ]
    fragments += [template.escape] * 8 + ["\n", " ", "é", "$1", "\\", "user\n"]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    texts = [*EDGE_CASE_TEXTS, *(generate_text() for _ in range(3_000))]
    rows = [
        (i % 500, i, rng.choice(["user", "assistant", None, generate_text()]), text)
        for i, text in enumerate(texts)
    ]
    formatted = format_chats(spark.createDataFrame(rows, TURNS_SCHEMA), template)
    for row in formatted.withColumn("read", parse_chat("text", template)).collect():
        assert row.read == [
            (role or "", text or "") for *_, role, text in rows[row.conv_id :: 500]
        ]
        contents = [text for text, _ in row.segments[bool(template.start) + 1 :: 3]]
        assert not any(control in text for control in controls for text in contents)


@pytest.mark.parametrize("part_bytes", [1 << 20, 250])
def test_state_machine_reports_each_invalid_turn(spark, part_bytes):
    role_sequences = ["suauattaua", "a", "uuaaua", "uasua", "uau", "uxaua", "ua-"]
    rows = [
        turn
        for conv_id, codes in enumerate(role_sequences)
        for turn in make_turns(conv_id, codes)
    ]
    rows += [
        *make_turns(7, "ua"),
        make_turns(7, "ua")[1],
        (8, None, "assistant", ""),
        *make_turns(8, "u"),
    ]
    formatted = format_chats(
        spark.createDataFrame(rows, TURNS_SCHEMA), part_bytes=part_bytes
    ).cache()
    assert collect_by_conversation(formatted, "faults") == {
        0: [],
        1: [(0, "assistant first")],
        2: [(1, "user after user"), (3, "assistant after assistant")],
        3: [(2, "system after assistant")],
        4: [(2, "ends too early")],
        5: [(1, "unknown role")],
        6: [(2, "unknown role"), (2, "ends too early")],
        7: [(1, "no number of its own")],
        8: [(None, "no number of its own")],
    }
    assert collect_by_conversation(drop_invalid_chats(formatted), "text").keys() == {0}
    formatted.unpersist()


def test_large_conversation_is_split_into_bounded_parts(spark):
    rows = [
        *make_turns(1, "ua" * 2_000),
        *make_turns(2, "sua"),
        *[(3, 0, "assistant", "again")] * 1_500,
    ]
    rows += [
        (4, 0, "user", "read it"),
        (4, 1, "assistant", f"{book()}</s>"),
        (4, 2, "user", ""),
    ]
    df = spark.createDataFrame([*rows, (None, 0, "user", "nobody's")], TURNS_SCHEMA)
    df = df.withColumns(
        dict.fromkeys(["part", "weight", "turns", "before"], lit("other"))
    )
    formatted = format_chats(df, part_bytes=20_000).cache()
    assert formatted.agg(F.max(size("segments"))).first()[0] < 600
    assert collect_by_conversation(formatted, "text") == collect_by_conversation(
        format_chats(df, part_bytes=1 << 30), "text"
    )

    def compute_digests(turns):
        turns_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (turns_text, loss_text)
        )
        return turns[0][0], len(turns), turns_digest, len(loss_text), loss_digest

    expected = [
        compute_digests([row for row in rows if row[0] == conv_id])
        for conv_id in (1, 2, 3, 4)
    ]
    assert_rows(
        compute_chat_digests(formatted).drop("formatted_chars", "n_faults"), expected
    )
    formatted.unpersist()


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(
        format_chats(spark.createDataFrame([], TURNS_SCHEMA))
    ).isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        {"escape": "/"},
        {"unknown": Role("Someone: ", " [/ROLE]")},
        {"unknown": Role("[INST]", " [/ROLE]")},
        {"controls": (*BRACKET_TEMPLATE.controls, "x [")},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(BRACKET_TEMPLATE, **change)
