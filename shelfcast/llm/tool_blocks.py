"""Parse a chat turn into its text, its tool calls in dependency order, and its tool results."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from heapq import heappop, heappush

from shelfcast.llm import json_values
from shelfcast.llm.json_schema import violations
from shelfcast.llm.json_values import canonical

ROLES = ("system", "user", "assistant", "tool")
BLOCK_TAGS = {"assistant": "tool_call", "tool": "tool_result"}
# JSON allows angle brackets and backslashes only inside strings, so only an unquoted tag closes a block.
BLOCK_BODY_PATTERN = r'(?:[^"<\\]++|"(?:[^"\\]++|\\.)*+")*+'


@dataclass
class Event:
    """A ``text``, ``call`` or ``result`` event. ``after`` lists a call's dependencies outside its own turn."""

    kind: str
    message: str
    call_id: str | None = None
    after: list[str] = field(default_factory=list)
    problems: list[str] = field(default_factory=list)


def parse_turn(role: str | None, text: str, tools: Mapping[str, dict]) -> list[Event]:
    """The events of a turn. A block that cannot be read stays in the text, so nothing is lost."""
    tag = BLOCK_TAGS.get(role)
    text_parts = []
    blocks = []
    problems = [] if role in ROLES else ["unknown_role"]
    for part, body in _parts(text, tag) if tag else [(text, None)]:
        block = None if body is None else _parse_block(body, tag)
        if block is not None:
            blocks.append(block)
        else:
            text_parts.append(part)
            problems += [f"malformed_{tag}"] if tag and f"<{tag}>" in part else []

    content = "".join(text_parts).strip() if blocks else text
    text_events = [
        Event("text", canonical({"role": role, "content": content}), problems=problems)
    ]
    if not blocks:
        return text_events
    return text_events * bool(content) + (
        _topological_sort_calls(blocks, tools)
        if role == "assistant"
        else list(map(_build_result_event, blocks))
    )


def _parts(text: str, tag: str) -> Iterator[tuple[str, str | None]]:
    """Split ``text`` into consecutive ``(part, body)`` pairs, where ``body`` is None unless the part is a block."""
    offset = 0
    for match in re.finditer(f"<{tag}>({BLOCK_BODY_PATTERN})</{tag}>", text):
        yield text[offset : match.start()], None
        yield match[0], match[1]
        offset = match.end()
    yield text[offset:], None


def _parse_block(body: str, tag: str) -> dict | None:
    string_schema = {"type": "string"}
    block_schema = {
        "type": "object",
        "required": ["id", "name"] if tag == "tool_call" else ["id"],
        "properties": {
            "id": string_schema,
            "name": string_schema,
            "after": {"type": "array", "items": string_schema},
        },
    }
    try:
        block = json_values.parse(body)
        if any(violations(block, block_schema)):
            return None
        if isinstance(block.get("arguments"), str):
            block["arguments"] = json_values.parse(block["arguments"])
    except ValueError:
        return None
    return block


def _build_result_event(block: dict) -> Event:
    message = {
        "role": "tool",
        "tool_call_id": block["id"],
        "content": block.get("content"),
    }
    return Event("result", canonical(message), block["id"])


def _build_call_event(block: dict, tools: Mapping[str, dict]) -> Event:
    call = {
        "id": block["id"],
        "name": block["name"],
        "arguments": block.get("arguments", {}),
    }
    dependencies = sorted(set(block.get("after", ())))
    problems = ["unknown_tool"]
    if call["name"] in tools:
        problems = [
            f"bad_argument {violation}"
            for violation in violations(call["arguments"], tools[call["name"]])
        ]
    message = {
        "role": "assistant",
        "tool_call": call | ({"after": dependencies} if dependencies else {}),
    }
    return Event("call", canonical(message), call["id"], dependencies, problems)


def _topological_sort_calls(
    blocks: list[dict], tools: Mapping[str, dict]
) -> list[Event]:
    """Sort calls with Kahn's algorithm, breaking ties by input order. Calls blocked by a cycle come last."""
    calls = [_build_call_event(block, tools) for block in blocks]
    index_by_id = {call.call_id: i for i, call in reversed(list(enumerate(calls)))}
    dependents, in_degree = defaultdict(list), []
    for i, call in enumerate(calls):
        local_deps = [
            index_by_id[dep_id] for dep_id in call.after if dep_id in index_by_id
        ]
        call.after = [dep_id for dep_id in call.after if dep_id not in index_by_id]
        in_degree.append(len(local_deps))
        for dep_index in local_deps:
            dependents[dep_index].append(i)

    ready = [i for i, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heappop(ready))
        for dependent in dependents[order[-1]]:
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                heappush(ready, dependent)
    blocked = [i for i, degree in enumerate(in_degree) if degree]
    for i in blocked:
        calls[i].problems.append("circular_dependency")
    return [calls[i] for i in order + blocked]
