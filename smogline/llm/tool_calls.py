"""Format chat logs as canonical JSON, with tool calls validated, topologically sorted and joined to their results.

Only DataFrame and SQL functions are used. Calls and results are hash-joined on conversation and call id, then
regrouped only by message, so no task has to hold a whole conversation and plain messages are not shuffled.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from smogline.algorithms.keys import first_per_key
from smogline.algorithms.running import INTEGER_BLOCKS, with_preceding_aggregate
from smogline.functions.expressions import (
    select_with_pushdown_barrier,
    sql_list,
    aliased_columns,
    text,
)
from smogline.llm.json_schema import problem_if, schema_violations
from smogline.storage import materialize

MESSAGE_COLUMNS = {
    "conv_id": "BIGINT",
    "turn": "BIGINT",
    "role": "STRING",
    "text": "STRING",
    "tool_calls": "ARRAY<STRUCT<id: STRING, name: STRING, arguments: STRING, depends_on: ARRAY<STRING>>>",
    "tool_call_id": "STRING",
}
_OPTIONAL_COLUMNS = ("tool_calls", "tool_call_id")

# Kahn's algorithm over the indices of one message's calls. Each pass emits the calls with no dependency that is
# still `waiting`. Any calls left after a pass that emits none are part of a cycle or depend on one.
_TOPOLOGICAL_SORT_EXPR = """aggregate(
    tool_calls,
    struct(CAST(array() AS ARRAY<INT>) AS done, sequence(0, size(tool_calls) - 1) AS waiting, true AS moving),
    (state, unused) -> if(NOT state.moving, state, transform(
        transform(
            array(transform(state.waiting, i -> tool_calls[i].id)),
            awaited -> filter(state.waiting, i -> arrays_overlap(tool_calls[i].depends_on, awaited) IS NOT TRUE)),
        ready -> struct(
            concat(state.done, ready) AS done, array_except(state.waiting, ready) AS waiting, size(ready) > 0 AS moving)
    )[0]))"""

# Struct comparison treats null fields as equal, so these join keys also match rows with a null `conv_id` or `turn`.
_MESSAGE_KEY = "struct(conv_id, turn IS NULL AS is_last, turn, digest)"


def _call_join_key(call_id: str) -> str:
    return f"struct(conv_id, {call_id} AS id)"


def _json_object(*columns: str, **members: str) -> str:
    members |= {name: name for name in columns}
    fields = sql_list(f"{sql} AS {name}" for name, sql in sorted(members.items()))
    return f"to_json(struct({fields}), map('ignoreNullFields', 'false'))"


def _cast_messages(messages: DataFrame) -> DataFrame:
    missing = set(_OPTIONAL_COLUMNS).difference(messages.columns)
    casts = {
        name: f"CAST({'NULL' if name in missing else name} AS {dtype})"
        for name, dtype in MESSAGE_COLUMNS.items()
    }
    hash_inputs = sql_list(
        f"{name}, {name} IS NULL"
        for name in ("role", "text", "to_json(tool_calls)", "tool_call_id")
    )
    kind_expr = "CASE WHEN size(tool_calls) > 0 THEN 'calling' WHEN tool_call_id IS NOT NULL THEN 'result' ELSE 'plain' END"
    return messages.select(*aliased_columns(**casts)).select(
        "*", *aliased_columns(digest=f"xxhash64({hash_inputs})", kind=kind_expr)
    )


def _explode_ordered_calls(
    call_messages: DataFrame, tools: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Return one row per call with its position in the conversation (`place`), canonical `arguments` and `problems`."""
    deduplicated = first_per_key(call_messages, ["conv_id", "turn", "digest"], "role")
    calls = (
        select_with_pushdown_barrier(
            deduplicated, deduplicated.columns, order=_TOPOLOGICAL_SORT_EXPR
        )
        .selectExpr(
            "conv_id",
            f"{_MESSAGE_KEY} AS message",
            """inline(transform(concat(order.done, order.waiting), (i, step) -> struct(
                step, tool_calls[i] AS call, step >= size(order.done) AS stuck,
                if(step = 0, struct(role, text), NULL) AS said)))""",
        )
        .selectExpr(
            "conv_id", "struct(message, step) AS place", "said", "stuck", "call.*"
        )
    )
    tool_cases = " ".join(
        f"WHEN name = {text(name)} THEN {schema_violations('parsed', tools[name])}"
        for name in tools
    )
    violations_expr = f"CASE WHEN parsed IS NULL THEN array('malformed_arguments') {tool_cases} ELSE array('unknown_tool') END"
    output_columns = aliased_columns(
        arguments="to_json(coalesce(parsed, CAST(arguments AS VARIANT)))",
        depends_on="array_sort(array_distinct(array_compact(coalesce(depends_on, array()))))",
        problems=f"concat({violations_expr}, {problem_if('stuck', 'cyclic_dependency')})",
    )
    parsed = select_with_pushdown_barrier(
        calls, calls.columns, parsed="try_parse_json(arguments)"
    )
    return parsed.select("conv_id", "place", "said", "id", "name", *output_columns)


def _find_unmet_dependencies(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Return the calls that depend on an id that matches no earlier call."""
    dependencies = calls.selectExpr("conv_id", "place", "explode(depends_on) AS needed")
    call_positions = links.selectExpr("reference", "place AS made_at").hint(
        "shuffle_hash"
    )
    joined = dependencies.select(
        "place", *aliased_columns(reference=_call_join_key("needed"))
    ).join(call_positions, "reference", "left")
    return (
        joined.where("(made_at < place) IS NOT TRUE")
        .selectExpr("place", "true AS unmet")
        .distinct()
    )


def _format_messages_with_calls(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Join calls to their results, regroup them by message, and serialise each message as JSON."""
    unmet = _find_unmet_dependencies(calls, links)
    linked = calls.join(links.hint("shuffle_hash"), "place", "left").join(
        unmet, "place", "left"
    )
    conditions = {
        "missing_id": "id IS NULL",
        "repeated_id": "id IS NOT NULL AND reference IS NULL",
        "missing_result": "reference IS NOT NULL AND answer IS NULL",
        "unmet_dependency": "unmet",
    }
    problems_expr = f"concat(problems, {sql_list(problem_if(sql, problem) for problem, sql in conditions.items())})"
    call_json = _json_object(
        "depends_on", "id", "name", "result", arguments="parse_json(arguments)"
    )
    step_expr = f"""struct(place.step, said, {call_json} AS json,
        transform({problems_expr}, problem -> struct(id AS call_id, problem)) AS problems)"""
    grouped = linked.groupBy("place.message").agg(
        *aliased_columns(steps=f"sort_array(collect_list({step_expr}))")
    )
    envelope_json = _json_object(
        content="steps[0].said.text", role="steps[0].said.role", tool_calls="array()"
    )
    output_columns = aliased_columns(
        role="steps[0].said.role",
        n_calls="size(steps)",
        problems="flatten(steps.problems)",
        json=f"concat(trim(TRAILING ']}}' FROM {envelope_json}), array_join(steps.json, ','), ']}}')",
    )
    return grouped.select(
        "message.conv_id", "message.turn", "message.digest", *output_columns
    )


def _format_messages_without_calls(
    messages: DataFrame, *extra_columns: str
) -> DataFrame:
    problems_expr = "filter(array(struct(tool_call_id AS call_id, 'unmatched_result' AS problem)), _ -> kind = 'result')"
    output_columns = aliased_columns(
        n_calls="0",
        problems=problems_expr,
        json=_json_object("role", *extra_columns, content="text"),
    )
    return messages.select("conv_id", "turn", "digest", "role", *output_columns)


def link_tool_calls(
    messages: DataFrame, tools: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Return one row per message, excluding matched tool results, with its canonical `json`, `n_calls` and `problems`.

    `messages` has the `MESSAGE_COLUMNS`, of which the last two are optional, and `tools` maps each tool's name to
    the JSON Schema of its arguments. Each result is nested in its call, regardless of where it was logged. A
    message's calls are sorted so that each follows those it `depends_on`, and otherwise keep their order. Sorting by
    `conv_id`, `turn` and `digest` then gives a topological order, unless `problems` indicates otherwise. The JSON has
    sorted keys at every level and no whitespace.

    Invalid records are flagged, not dropped. A problem is a schema violation such as `$.limit: type`, or one of
    `malformed_arguments` (the arguments are kept as a string), `unknown_tool`, `missing_id`, `repeated_id`,
    `missing_result`, `cyclic_dependency` and `unmet_dependency`. The first call with a given id is matched to the
    first result with that id. Any other result remains a separate message flagged as `unmatched_result`.

    Null roles and texts are written as null. Rows with a null `conv_id` form one conversation, and rows with a null
    `turn` sort last. `digest`, a content hash, breaks ties within a turn. Rows with calls or a result are
    deduplicated, while duplicate plain messages are preserved. Other columns are ignored, and empty input gives
    empty output.
    """
    typed = _cast_messages(messages)
    calls = materialize(_explode_ordered_calls(typed.where("kind = 'calling'"), tools))
    result_messages = typed.where("kind = 'result'").drop("tool_calls").distinct()
    results = materialize(
        result_messages.select(
            "*",
            *aliased_columns(
                reference=_call_join_key("tool_call_id"), answer=_MESSAGE_KEY
            ),
        )
    )

    keyed_calls = calls.where("id IS NOT NULL").select(
        "place", *aliased_columns(reference=_call_join_key("id"))
    )
    first_results = first_per_key(
        results.selectExpr("reference", "answer", "text AS result"),
        ["reference"],
        "answer",
    )
    first_calls = first_per_key(keyed_calls, ["reference"], "place")
    links = materialize(
        first_calls.join(first_results.hint("shuffle_hash"), "reference", "left")
    )

    unmatched_results = _format_messages_without_calls(
        results.join(links, "answer", "anti"), "tool_call_id"
    )
    return (
        _format_messages_with_calls(calls, links)
        .union(unmatched_results)
        .union(_format_messages_without_calls(typed.where("kind = 'plain'")))
    )


def build_transcripts(formatted: DataFrame, messages_per_part: int = 512) -> DataFrame:
    """Aggregate the output of `link_tool_calls` into one ordered `json` array of messages per `conv_id` and `part`.

    Conversations with more than `messages_per_part` messages are split into multiple parts to bound the row size.
    """
    key_columns = aliased_columns(
        conversation="struct(conv_id)", order=f"coalesce(turn, {2**63 - 1}L)"
    )
    messages = materialize(formatted.select("digest", "json", *key_columns))
    turn_counts = materialize(messages.groupBy("conversation", "order").count())
    turn_offsets = with_preceding_aggregate(
        turn_counts, "sum", "count", ["conversation"], "order", INTEGER_BLOCKS
    )
    position_expr = "preceding + row_number() OVER (PARTITION BY conversation, order ORDER BY digest) - 1"
    transcript_expr = "concat('[', array_join(sort_array(collect_list(struct(place, json))).json, ','), ']')"
    return (
        messages.join(turn_offsets, ["conversation", "order"])
        .select("conversation.conv_id", "json", *aliased_columns(place=position_expr))
        .groupBy("conv_id", *aliased_columns(part=f"place div {messages_per_part:d}"))
        .agg(*aliased_columns(n_messages="count(*)", json=transcript_expr))
    )
