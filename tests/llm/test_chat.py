"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from findling.llm.chat import ChatTemplate, format_conversations, format_turns
from findling.llm.queries import compute_chat_digests
from tests.helpers import frame, get_query_plan
from tests.llm.brute_force import sha256

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHAT_ML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>", train_on_close=True)


def turns(spark, rows):
    columns = ["conv_id", "turn", "role", "text"]
    df = frame(
        spark, TURNS_SCHEMA, [dict(zip(columns, row, strict=True)) for row in rows]
    )
    return df.repartition(3).selectExpr(
        "*", "1 AS block", "2 AS state", "3 AS segments"
    )


def test_loss_applies_only_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "Fine."),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Well?"),
    ]
    [chat] = format_conversations(turns(spark, rows)).collect()
    assert chat.text == (
        "### system:\nBe brief.</turn>\n### user:\nWell?</turn>\n### assistant:\nFine.</turn>\n"
    )
    assert [segment.text for segment in chat.segments if segment.loss] == ["Fine."]
    [chatml_chat] = format_conversations(turns(spark, rows), CHAT_ML).collect()
    assert (
        "".join(s.text for s in chatml_chat.segments if s.loss) == "Fine.<|im_end|>\n"
    )


def test_state_machine_reports_first_invalid_turn(spark):
    role_map = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "judge",
        "-": None,
    }
    expected = {
        "suata": (True, True, None),
        "uau": (True, False, None),
        "a": (False, False, 0),
        "uuaua": (False, False, 1),
        "uas": (False, False, 2),
        "uxa": (False, False, 1),
        "ua-": (False, False, 2),
    }
    rows = [
        (n, i, role_map[c], "")
        for n, roles in enumerate(expected)
        for i, c in enumerate(roles)
    ]
    result_df = format_conversations(turns(spark, rows)).orderBy("conv_id")
    assert result_df.select("valid", "complete", "first_fault").collect() == list(
        expected.values()
    )


@pytest.mark.parametrize("template", [ChatTemplate(), CHAT_ML])
def test_format_and_parse_round_trip_arbitrary_text(spark, template):
    rng = random.Random(0)
    fragments = [
        "\\",
        "0",
        "1",
        "2",
        "#",
        " ",
        ":",
        "\n",
        "<",
        "🙂",
        template.text_close[:-1],
        ">",
    ]
    fragments += [template.role_open, template.text_open, template.text_close]

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (n // 4, n % 4, generate_random_text(), generate_random_text())
        for n in range(800)
    ]
    rows.append((999, 0, "user", "# " * 10**6))
    chats_df = format_conversations(turns(spark, rows), template)
    parsed_df = chats_df.select("conv_id", F.posexplode(template.parse(F.col("text"))))
    assert sorted(parsed_df.select("conv_id", "pos", "col.*").collect()) == rows


def test_state_propagates_through_long_conversation(spark):
    rows = [(1, 7 * n - 900, ["user", "assistant"][n % 2], str(n)) for n in range(6000)]
    rows[5501] = (1, rows[5501][1], "user", "5501")
    actual = format_turns(turns(spark, rows)).orderBy("position").collect()
    assert [turn.segments[1].text for turn in actual] == [
        str(turn.position) for turn in actual
    ]
    valid_states = ["asked", "answered"] * 2750 + ["asked"]
    assert [turn.state for turn in actual] == valid_states + ["broken"] * 499


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, None, None, None)]
    rows += [(None, 1, "assistant", "x\\")] * 2
    digests = {
        row.conv_id: row for row in compute_chat_digests(turns(spark, rows)).collect()
    }
    assert digests[1][1:5] == (3, sha256("\n\nuser\na\nuser\nb\n"), 0, sha256(""))
    assert digests[None][1:5] == (
        2,
        sha256("assistant\nx\\\n" * 2),
        4,
        sha256("x\\x\\"),
    )


def test_handles_empty_input_and_avoids_python_udfs(spark):
    digests_df = compute_chat_digests(turns(spark, []))
    assert digests_df.count() == 0
    assert "Python" not in get_query_plan(
        compute_chat_digests(turns(spark, [(1, 0, "user", "a")]))
    )


@pytest.mark.parametrize("marker", ["", "###", "<\\>", "<1>"])
def test_rejects_ambiguous_marker(marker):
    with pytest.raises(ValueError):
        ChatTemplate(role_open=marker)
