"""Tool-call linking. All conversations are made up for the test."""

import json
import random

import pytest

from smogline.functions.expressions import sql_list
from smogline.llm.json_schema import schema_violations
from smogline.llm.tool_calls import MESSAGE_COLUMNS, link_tool_calls, build_transcripts
from tests.llm.support import has_python_operator, with_clashing_columns

SCHEMA = sql_list(f"{name} {data_type}" for name, data_type in MESSAGE_COLUMNS.items())
TOOLS = {
    "ping": {"type": "object"},
    "add": {"properties": {"a": {"type": "integer"}}, "required": ["a"]},
}


def make_tool_call(call_id, *depends_on, name="ping", arguments="{}"):
    return call_id, name, arguments, list(depends_on)


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def test_validates_json_schema_keywords(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": "integer", "minimum": 1, "maximum": 9},
            "it's": {"type": ["string", "null"], "maxLength": 2, "pattern": "^[a-z]+$"},
            "list": {
                "minItems": 1,
                "items": {"properties": {"unit": {"enum": ["km", 3]}}},
            },
        },
    }
    cases = {
        """{"n": 2.0, "it's": null, "list": [{"unit": "km"}, {"unit": 3}, 7]}""": [],
        "[]": ["$: type"],
        "null": ["$: type"],
        '{"m": 1}': ["$.n: required", "$: additionalProperties"],
        '{"n": "12"}': ["$.n: type"],
        '{"n": null}': ["$.n: type"],
        '{"n": 0.5, "list": []}': ["$.n: type", "$.n: minimum", "$.list: minItems"],
        """{"n": 10, "it's": "ABC"}""": [
            "$.n: maximum",
            "$.it's: pattern",
            "$.it's: maxLength",
        ],
        '{"n": 1, "list": [{"unit": "3"}, {"unit": "m"}]}': ["$.list[].unit: enum"],
    }
    parsed_df = spark.createDataFrame(list(zip(cases)), "text STRING").selectExpr(
        "*", "parse_json(text) AS value"
    )
    assert (
        dict(parsed_df.selectExpr("text", schema_violations("value", schema)).collect())
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations("value", {"items": {"oneOf": []}})


def test_shuffled_calls_are_topologically_sorted_and_linked_to_results(spark):
    rng, rows = random.Random(0), []
    for conv_id in range(40):
        calls = [
            make_tool_call(f"c{n}", *(f"c{m}" for m in range(n) if rng.random() < 0.3))
            for n in range(14)
        ]
        rows += [
            make_tool_call_message(
                conv_id, turn, *rng.sample(calls[7 * turn : 7 * turn + 7], 7)
            )
            for turn in (0, 1)
        ]
        rows += [
            result(conv_id, rng.randrange(9), f"c{n}", f"{conv_id} c{n}")
            for n in range(14)
        ]
    linked_df = link_tool_calls(
        spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA), TOOLS
    )
    assert not has_python_operator(linked_df)
    seen = set()
    for message in linked_df.orderBy("conv_id", "turn").collect():
        assert message.problems == []
        for call in json.loads(message.json)["tool_calls"]:
            assert seen >= {
                (message.conv_id, dependency) for dependency in call["depends_on"]
            }
            assert call["result"] == f"{message.conv_id} {call['id']}"
            seen.add((message.conv_id, call["id"]))
    assert len(seen) == 40 * 14


def test_reports_validation_errors_and_handles_edge_case_rows(spark):
    long_text = "é" * 500_000
    rows = [
        make_tool_call_message(
            1,
            0,
            make_tool_call(
                "a",
                name="add",
                arguments=' {"z": {"y": [1, null], "x": "\\u00e9"}, "a": 1} ',
            ),
        ),
        result(1, 5, "a", 'say "]}"'),
        make_tool_call_message(
            2,
            0,
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("c", "gone", None),
            make_tool_call("d", "later"),
        ),
        make_tool_call_message(
            2,
            1,
            make_tool_call("later"),
            make_tool_call("a"),
            make_tool_call(None),
            None,
        ),
        *(result(2, 2, call_id) for call_id in "abcd"),
        make_tool_call_message(
            3,
            0,
            make_tool_call("a", name="add"),
            make_tool_call("b", name="other"),
            make_tool_call("c", arguments="{"),
        ),
        *(result(3, 1, call_id) for call_id in "abc"),
        result(3, 2, "a", "again"),
        result(3, 3, "nobody"),
        *[
            make_tool_call_message(None, None, make_tool_call("a")),
            result(None, None, "a", long_text),
        ]
        * 2,
        (4, 0, None, None, [], None),
        (4, 1, "user", "", None, None),
    ]
    linked_rows = link_tool_calls(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA)), TOOLS
    ).collect()
    by_turn = {(row.conv_id, row.turn): row for row in linked_rows}
    assert len(by_turn) == len(linked_rows)
    assert {
        key: [f"{call_id} {problem}" for call_id, problem in row.problems]
        for key, row in by_turn.items()
        if row.problems
    } == {
        (2, 0): [
            *("c unmet_dependency", "d unmet_dependency"),
            *("a cyclic_dependency", "a unmet_dependency", "b cyclic_dependency"),
        ],
        (2, 1): [
            *("later missing_result", "a repeated_id"),
            *("None missing_id", "None malformed_arguments", "None missing_id"),
        ],
        (3, 0): ["a $.a: required", "b unknown_tool", "c malformed_arguments"],
        (3, 2): ["a unmatched_result"],
        (3, 3): ["nobody unmatched_result"],
    }
    for row in linked_rows:
        assert row.json == json.dumps(
            json.loads(row.json),
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )
    arguments = {"a": 1, "z": {"x": "é", "y": [1, None]}}
    expected_call = {
        "arguments": arguments,
        "depends_on": [],
        "id": "a",
        "name": "add",
        "result": 'say "]}"',
    }
    assert json.loads(by_turn[1, 0].json) == {
        "content": None,
        "role": "assistant",
        "tool_calls": [expected_call],
    }
    assert json.loads(by_turn[3, 0].json)["tool_calls"][2]["arguments"] == "{"
    assert [
        call["result"] for call in json.loads(by_turn[None, None].json)["tool_calls"]
    ] == [long_text]
    assert by_turn[4, 0].json == '{"content":null,"role":null}'


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_logs_without_tool_columns(spark, copies):
    messages_df = spark.createDataFrame(
        [(1, 0, "user", "hi")] * copies,
        "conv_id INT, turn INT, role STRING, text STRING",
    )
    assert [row.json for row in link_tool_calls(messages_df, {}).collect()] == [
        '{"content":"hi","role":"user"}'
    ] * copies


def test_splits_long_conversations_into_parts(spark):
    turns = [-3, 0, 7, 2**50, None]
    rows = [
        (conv_id, turn, "user", str(turn), None, None)
        for conv_id in (1, None)
        for turn in reversed(turns)
    ]
    parts = build_transcripts(
        link_tool_calls(spark.createDataFrame(rows, SCHEMA), TOOLS), messages_per_part=3
    ).collect()
    actual = {
        (row.conv_id, row.part): [
            message["content"] for message in json.loads(row.json)
        ]
        for row in parts
    }
    expected_parts = list(map(str, turns[:3])), list(map(str, turns[3:]))
    assert actual == {
        (conv_id, part): contents
        for conv_id in (1, None)
        for part, contents in enumerate(expected_parts)
    }
