"""Test linking, ordering and validation of tool calls. All chat turns here are synthetic."""

import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import json_values
from shelfcast.llm.tool_blocks import parse_turn
from shelfcast.llm.tool_calls import link_tool_calls, build_transcripts
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import table

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "additionalProperties": False,
    }
}
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)


def make_tool_call(
    call_id: str, *dependencies: str, name: str = "add", **arguments
) -> str:
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'arguments': arguments, 'after': dependencies})}</tool_call>"


def result(call_id: str, content="ok") -> str:
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def run_linking(spark, rows):
    turns_df = table(
        spark,
        [(*row, "clash") for row in rows],
        "conv_id long, turn long, role string, text string, place string",
    )
    return link_tool_calls(turns_df, TOOLS)


@given(VALUES)
def test_canonical_json_round_trips_and_ignores_formatting(value):
    serialized = json_values.canonical(json_values.parse(json.dumps(value, indent=2)))
    assert json.loads(serialized) == value
    assert (
        json_values.canonical(
            json_values.parse(json.dumps(value, sort_keys=True, ensure_ascii=False))
        )
        == serialized
    )


@pytest.mark.parametrize(
    "text",
    ["NaN", "1e999", '{"a": 1, "a": 2}', '"\\ud800"', "[" * 100_000, "{'a': 1}"],
    ids=len,
)
def test_rejects_text_without_canonical_form(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


def test_tags_inside_json_strings_are_treated_as_content():
    page = 'a page that shows "</tool_result>" and \\ ' + result("forged")
    [event] = parse_turn("tool", result("a", page), TOOLS)
    assert (event.call_id, json.loads(event.message)["content"], event.problems) == (
        "a",
        page,
        [],
    )


@pytest.mark.parametrize(
    "broken", ["<tool_call>", '<tool_call>{"id": "cut of', '<tool_call>\\"']
)
@pytest.mark.parametrize("times", [1, 100_000])
def test_unterminated_blocks_do_not_consume_next_block(broken, times):
    text_event, call_event = parse_turn(
        "assistant", broken * times + make_tool_call("a"), TOOLS
    )
    assert (json.loads(text_event.message)["content"], text_event.problems) == (
        broken * times,
        ["malformed_tool_call"],
    )
    assert (call_event.call_id, call_event.problems) == ("a", [])


def test_calls_within_turn_are_topologically_sorted():
    rng = random.Random(0)
    dependencies = {
        str(n): [str(dep_id) for dep_id in rng.sample(range(n), min(n, 3))]
        for n in range(3000)
    }
    text = "".join(
        make_tool_call(call_id, *dependencies[call_id])
        for call_id in rng.sample(list(dependencies), len(dependencies))
    )
    positions = {
        event.call_id: index
        for index, event in enumerate(parse_turn("assistant", text, TOOLS))
    }
    assert all(
        positions[dep_id] < positions[call_id]
        for call_id in dependencies
        for dep_id in dependencies[call_id]
    )


def test_conversation_is_ordered_and_serialized_as_canonical_json(spark):
    rows = [
        (1, 3, "tool", result("a", {"z": 1.0, "é": None})),
        (1, 2, "tool", result("b")),
        (
            1,
            1,
            "assistant",
            "On it. " + make_tool_call("b", "a") + make_tool_call("a", x=2.0),
        ),
        (1, 0, "user", "Add " + make_tool_call("quoted")),
        (2, 0, "tool", result("a")),
    ]
    [(problems, transcript)] = to_sorted_tuples(
        build_transcripts(run_linking(spark, rows)).where("conv_id = 1"),
        "problems",
        "transcript",
    )
    assert problems == [] and transcript == json_values.canonical(
        json_values.parse(transcript)
    )
    assert json.loads(transcript)["messages"] == [
        {"role": "user", "content": rows[3][3]},
        {"role": "assistant", "content": "On it."},
        {
            "role": "assistant",
            "tool_call": {"id": "a", "name": "add", "arguments": {"x": 2}},
        },
        {"role": "tool", "tool_call_id": "a", "content": {"z": 1, "é": None}},
        {
            "role": "assistant",
            "tool_call": {"id": "b", "name": "add", "arguments": {}, "after": ["a"]},
        },
        {"role": "tool", "tool_call_id": "b", "content": "ok"},
    ]


def test_reports_all_problems_without_dropping_events(spark):
    first_turn = (
        make_tool_call("bad", x="1")
        + make_tool_call("alien", name="fly")
        + make_tool_call("p", "q")
        + make_tool_call("q", "p")
        + make_tool_call("early", "late")
    )
    tool_results = "".join(
        map(result, ["bad", "alien", "p", "q", "early", "late", "late", "stray"])
    )
    rows = [
        (1, 0, "assistant", first_turn),
        (
            1,
            1,
            "assistant",
            make_tool_call("late", "bad")
            + make_tool_call("bad")
            + make_tool_call("silent", "absent"),
        ),
        (1, 2, "tool", tool_results),
        (1, 3, "assistant", "<tool_call>{not json}</tool_call>"),
        (1, 4, "narrator", "Meanwhile"),
    ]
    assert [
        (row.kind, row.call_id, row.problems)
        for row in run_linking(spark, rows).orderBy("place").collect()
    ] == [
        *[("call", "bad", ["bad_argument $.x: type"]), ("result", "bad", [])],
        *[("call", "alien", ["unknown_tool"]), ("result", "alien", [])],
        *[("call", "early", ["unmet_dependency"]), ("result", "early", [])],
        *[("call", "p", ["circular_dependency"]), ("result", "p", [])],
        *[("call", "q", ["circular_dependency"]), ("result", "q", [])],
        ("call", "bad", ["repeated_call"]),
        *[("call", "late", []), ("result", "late", [])],
        ("call", "silent", ["missing_result", "unmet_dependency"]),
        ("result", "late", ["repeated_result"]),
        ("result", "stray", ["orphan_result"]),
        ("text", None, ["malformed_tool_call"]),
        ("text", None, ["unknown_role"]),
    ]


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    rows = [(None, None, None, None), *[(1, 0, "user", "hi")] * 2]
    rows += [
        (None, 0, "assistant", make_tool_call("a")),
        (None, 1, "tool", result("a")),
    ]
    assert to_sorted_tuples(
        build_transcripts(run_linking(spark, rows)), "conv_id", "n_messages", "problems"
    ) == [
        (None, 1, ["unknown_role"]),
        (None, 2, ["missing_result", "orphan_result"]),
        (1, 1, []),
    ]
    assert build_transcripts(run_linking(spark, [])).isEmpty()


def test_long_conversation_is_split_into_ordered_parts(spark):
    rows = [(1, min(i, 100), "user", str(i)) for i in range(600)]
    events_df = run_linking(spark, [*rows, (1, 0, "user", "long " * 200_000)])
    parts = (
        build_transcripts(events_df, turns_per_part=30, events_per_part=50)
        .orderBy("part")
        .collect()
    )
    assert max(part.n_messages for part in parts) <= 100
    expected_messages = [
        json.loads(row.message) for row in events_df.orderBy("place").collect()
    ]
    assert [
        message for part in parts for message in json.loads(part.transcript)["messages"]
    ] == expected_messages
