"""Chat formatting against an exact round trip. All turns are made up for the tests."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from homefeed.llm.chat import ASSISTANT_CHAT_TEMPLATE, ChatTemplate, Role
from tests.llm.support import assert_native_plan, table, with_conflicting_columns
from tests.support import collect_sorted_rows

TOOL_CHAT_TEMPLATE = ChatTemplate(
    roles={
        "user": Role("user", ["assistant"]),
        "assistant": Role("assistant", ["user", "tool"], trained=True, may_end=True),
        "tool": Role("tool", ["assistant", "tool"]),
    },
    opened_by=["user"],
    turn_start="<|start|>",
    label_end="\n",
    turn_end="<|end|>",
    controls=["<|start|>", "<|end|>"],
)
FRAGMENTS = [
    "\\",
    "0",
    "1",
    "2",
    "#",
    "###",
    "</turn>",
    "</tu",
    "rn>",
    "\n",
    ": ",
    "🙂",
    "<|end|>",
]


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(table(spark, schema, rows))


def test_render_adds_delimiters_escapes_text_and_computes_loss_spans(spark):
    turns_df = make_turns_df(
        spark, [(1, 1, "assistant", r"a\b</turn>"), (1, 0, "user", "### Hi")]
    )
    assert collect_sorted_rows(
        ASSISTANT_CHAT_TEMPLATE.segments(turns_df), "position", "part", "text", "loss"
    )[3:] == [
        (2, 0, "### Assistant: ", False),
        (2, 1, r"a\0b\1", True),
        (2, 2, "</turn>\n", False),
    ]
    rendered_df = ASSISTANT_CHAT_TEMPLATE.render(turns_df)
    expected_text = "### User: \\2 Hi</turn>\n### Assistant: a\\0b\\1</turn>\n"
    assert collect_sorted_rows(rendered_df) == [(1, 0, expected_text, [(38, 44)], [])]
    assert_native_plan(rendered_df)
    turn_end_loss_df = replace(ASSISTANT_CHAT_TEMPLATE, train_on_turn_end=True).render(
        turns_df
    )
    assert turn_end_loss_df.first().loss_spans == [(38, 44), (44, 52)]


def test_validate_reports_each_violation_and_recovers(spark, any_route):
    expected = [
        (None, 0, "user", "ends too early"),
        (1, 0, "system", None),
        (1, 1, "user", None),
        (1, 5, "assistant", None),
        (2, 0, "assistant", "role out of order"),
        (2, 1, "user", None),
        (2, 2, "user", "role out of order"),
        (2, 3, "assistant", None),
        (2, 3, "assistant", "repeated turn number"),
        (2, 4, "narrator", "unknown role"),
        (2, 5, None, "unknown role"),
        (2, 6, "system", "role out of order"),
        (2, 7, "user", None),
        (2, None, "assistant", "no turn number"),
    ]
    validated_df = ASSISTANT_CHAT_TEMPLATE.validate(
        make_turns_df(spark, [row[:3] for row in expected])
    )
    actual = (
        validated_df.orderBy("conv_id", "position")
        .select("conv_id", "turn", "violation")
        .collect()
    )
    assert actual == [
        (conv_id, turn, violation) for conv_id, turn, _, violation in expected
    ]


@pytest.mark.parametrize(
    "template", [ASSISTANT_CHAT_TEMPLATE, TOOL_CHAT_TEMPLATE], ids=["plain", "tools"]
)
def test_arbitrary_turns_round_trip_through_render_and_parse(
    spark, hot_route, template
):
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(600)]
    roles = ["user", "assistant", "assistant", "tool", None, "a: b</turn>\n", "User"]
    rows = [
        (1, i, rng.choice(roles), t)
        for i, t in enumerate([None, "y" * 300_000, *texts])
    ]
    rendered_df = template.render(
        make_turns_df(spark, rows), turns_per_piece=50
    ).orderBy("piece")
    text_col = F.col("text")
    spans_col = F.col("loss_spans")
    actual = rendered_df.select(
        template.parse(text_col), template.masked_text(text_col, spans_col)
    ).collect()
    assert len(actual) == 13
    assert [turn for parsed, _ in actual for turn in parsed] == [
        (r or "", t or "") for *_, r, t in rows
    ]
    assistant_text = "".join(
        text or "" for *_, role, text in rows if role == "assistant"
    )
    assert "".join(masked for _, masked in actual) == assistant_text


def test_render_returns_no_rows_for_empty_input(spark):
    assert ASSISTANT_CHAT_TEMPLATE.render(make_turns_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        {"opened_by": ["nobody"]},
        {"turn_end": "\n"},
        {"controls": ["</turn>", "\\"]},
        {"label_end": ""},
    ],
)
def test_rejects_invalid_template(change):
    with pytest.raises(ValueError):
        replace(ASSISTANT_CHAT_TEMPLATE, **change)
