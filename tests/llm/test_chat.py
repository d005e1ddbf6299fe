"""Tests for chat formatting and parsing. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import get_executed_plan, runs_python
from tremorline.llm.chat import ChatTemplate, format_conversations

TEMPLATES = [ChatTemplate(), ChatTemplate("<|start|>", "<|body|>", "<|end|>\n")]


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def format_and_parse(spark, rows, template=ChatTemplate(), **options):
    formatted_df = format_conversations(turns(spark, rows), template, **options)
    text, spans = col("text"), col("loss_spans")
    parsed_columns = {
        "turns": template.parse(text),
        "masked": template.texts_under(text, spans),
    }
    return formatted_df.withColumns(parsed_columns).orderBy("conv_id", "part").collect()


def test_plain_text_is_rendered_verbatim(spark):
    (row,) = format_and_parse(
        spark, [(1, 1, "assistant", r"🙂 See C:\new"), (1, 0, "user", "Why? ## a: b")]
    )
    assert (
        row.text
        == "### user: Why? ## a: b</turn>\n### assistant: 🙂 See C:\\new</turn>\n"
    )
    assert [
        row.text[span.start : span.start + span.length] for span in row.loss_spans
    ] == [r"🙂 See C:\new"]


def test_escapes_only_what_round_trip_requires(spark):
    texts = [r"a\b </turn>", r"\### Assistant: </turn> ok", r"\\"]
    rendered = [
        row.text
        for row in format_and_parse(
            spark, [(conv_id, 0, "user", text) for conv_id, text in enumerate(texts)]
        )
    ]
    escaped = [r"a\b <\/turn>", r"\\#\## Assistant: <\/turn> ok", r"\\\\"]
    assert rendered == [f"### user: {text}</turn>\n" for text in escaped]


@pytest.mark.parametrize("template", TEMPLATES)
def test_random_marker_combinations_round_trip(spark, template):
    rng = random.Random(0)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *"".join(markers),
        "\\",
        "\\",
        "$1",
        "é🙂",
        "\r",
        "a",
        "user",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (c, t, rng.choice(["user", "assistant", generate_text()]), generate_text())
        for c in range(400)
        for t in range(4)
    ]
    for row in format_and_parse(spark, rows, template):
        expected_turns = [
            turn[2:] for turn in rows[4 * row.conv_id : 4 * row.conv_id + 4]
        ]
        assert list(map(tuple, row.turns)) == expected_turns
        assert row.masked == [
            text for role, text in expected_turns if role == "assistant"
        ]
        assert row.text.count(template.closing.strip()) == row.n_turns == 4


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, -1, None, None),
    ]
    null_id_row, *parts = format_and_parse(spark, [*rows, (None, 0, "assistant", None)])
    assert (list(map(tuple, null_id_row.turns)), null_id_row.masked) == (
        [("assistant", "")],
        [""],
    )
    expected = [("", ""), *(("user", text) for text in ["a", "a", "b", "last"])]
    assert [tuple(turn) for part in parts for turn in part.turns] == expected


def test_splits_long_conversations_but_not_long_turns(spark):
    texts = [*map(str, range(24)), "# <\\" * 200_000 + "###"]
    parts = format_and_parse(
        spark,
        [(1, turn, "assistant", text) for turn, text in enumerate(texts)],
        turns_per_part=10,
    )
    assert [part.n_turns for part in parts] == [10, 10, 5]
    assert [text for part in parts for text in part.masked] == texts


def test_parser_stops_at_first_syntax_error(spark):
    malformed_text = lit("### user: a</turn>\nstray### user: b</turn>\n")
    assert list(
        map(
            tuple,
            spark.range(1).select(ChatTemplate().parse(malformed_text)).first()[0],
        )
    ) == [("user", "a")]


@pytest.mark.parametrize(
    "markers", [{"opening": "#"}, {"closing": "\\end"}, {"closing": "##end"}]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError, match="unambiguously"):
        ChatTemplate(**markers)


def test_uses_no_python_udfs_and_ignores_extra_columns(spark):
    turns_df = turns(spark, [(1, 0, "user", "hi")]).withColumns(
        {name: lit(1) for name in ("part", "escaped", "span")}
    )
    assert not runs_python(get_executed_plan(format_conversations(turns_df)))
    assert [row.text for row in format_conversations(turns_df).collect()] == [
        "### user: hi</turn>\n"
    ]
    assert format_conversations(turns_df.limit(0)).collect() == []
