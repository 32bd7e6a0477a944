"""Format tool-use conversations: link each result to its call and serialize messages as canonical JSON.

Each turn is a row with ``conv_id``, ``turn``, ``role`` and ``text``. Tool calls and results are embedded in the text::

    assistant   <tool_call>{"id": "b", "name": "convert", "arguments": {...}, "after": ["a"]}</tool_call>
    tool        <tool_result>{"id": "b", "content": ...}</tool_result>

Calls and results are hash-joined on conversation and call id. No stage collects a whole conversation into one task,
so conversations of any length are distributed across the cluster.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    make_valid_utf8,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.llm.batches import configure_workers
from shelfcast.llm.json_schema import require_supported_schema
from shelfcast.llm.rows import sanitized_text
from shelfcast.llm.tool_blocks import parse_turn
from shelfcast.operators.keys import prepare_for_skew_join
from shelfcast.sources.folders import materialize

EVENTS_SCHEMA = "array<struct<kind: string, message: string, call_id: string, after: array<string>, problems: array<string>>>"
CALL_KEY = ["conv_id", "call_id"]


def link_tool_calls(turns: DataFrame, tools: Mapping[str, dict]) -> DataFrame:
    """Return one row per event, with ``conv_id``, ``place``, ``kind``, ``call_id``, ``message`` and ``problems``.

    An event is a text, call or result. ``tools`` maps each tool name to the JSON Schema of its arguments. When sorted
    by ``place``, a call follows its dependencies and its result comes right after it, wherever the result was logged.
    Invalid events are flagged in ``problems`` rather than dropped:

    - ``unknown_role``, ``malformed_tool_call``, ``malformed_tool_result``
    - ``unknown_tool``, ``bad_argument <path>: <keyword>``
    - ``circular_dependency``, and ``unmet_dependency`` when a dependency is missing or appears in a later turn
    - ``missing_result``, ``orphan_result``, and ``repeated_call`` or ``repeated_result`` on all but the first per id

    Identical rows are deduplicated. Distinct rows for the same turn are ordered by hash, null turns sort first, and
    null text is treated as empty. Rows with a null ``conv_id`` are formatted but never linked. Other columns are
    dropped.
    """
    events = materialize(_extract_events(turns, tools))
    is_call = col("kind") == "call"
    is_result = col("kind") == "result"
    tool_events = events.where(is_call | is_result)
    first_positions = tool_events.groupBy(CALL_KEY).agg(
        F.min(when(is_call, col("place"))).alias("called"),
        F.min(when(is_result, col("place"))).alias("answered"),
    )
    first_positions = materialize(first_positions).hint("shuffle_hash")

    dependencies = tool_events.select(
        "conv_id", "place", explode("after").alias("call_id")
    ).join(first_positions, CALL_KEY, "left")
    unmet_dependencies = dependencies.where(
        col("called").isNull() | (col("called") > col("place"))
    )
    blocked_calls = unmet_dependencies.select(
        "conv_id", "place", lit(True).alias("waits")
    ).distinct()

    is_matched_result = (
        is_result & col("called").isNotNull() & (col("place") == col("answered"))
    )
    problem_conditions = {
        "repeated_call": is_call & (col("place") > col("called")),
        "missing_result": is_call & col("answered").isNull(),
        "unmet_dependency": col("waits"),
        "repeated_result": is_result & (col("place") > col("answered")),
        "orphan_result": is_result & col("called").isNull(),
    }
    link_problems = array_compact(
        array(
            *(when(condition, name) for name, condition in problem_conditions.items())
        )
    )
    result_position = col("called").withField("step", col("called.step") + 1)
    linked_events = (
        tool_events.join(first_positions, CALL_KEY, "left")
        .join(blocked_calls.hint("shuffle_hash"), ["conv_id", "place"], "left")
        .withColumn("problems", concat("problems", link_problems))
        .withColumn(
            "place", when(is_matched_result, result_position).otherwise(col("place"))
        )
    )
    columns = ["conv_id", "place", "kind", "call_id", "message", "problems"]
    return linked_events.select(columns).union(
        events.where(~is_call & ~is_result).select(columns)
    )


def build_transcripts(
    events: DataFrame, turns_per_part: int = 256, events_per_part: int = 4096
) -> DataFrame:
    """Aggregate the output of ``link_tool_calls`` into ``{"messages":[...]}``, with counts and distinct problems.

    Returns one row per ``conv_id`` and ``part``. Most conversations fit in one part. Longer ones are split into chunks
    of ``turns_per_part`` turns. A chunk that still exceeds ``events_per_part`` events is split by turn, and the rows
    within a turn by hash range. Parts sort in conversation order.
    """
    chunk_key = struct(
        "conv_id", floor(col("place.turn") / turns_per_part).alias("number")
    )
    chunked_events = materialize(events.withColumn("stretch", chunk_key))
    oversized_chunks = (
        chunked_events.groupBy("stretch")
        .agg(ceil(count("*") / events_per_part).alias("cuts"))
        .where("cuts > 1")
    )
    hash_bucket = floor((col("place.variant") / 2.0**64 + 0.5) * col("cuts"))
    first_turn = when(
        hash_bucket.isNull(), col("stretch.number") * turns_per_part
    ).otherwise(col("place.turn"))
    part = struct(first_turn.alias("turn"), coalesce(hash_bucket, lit(0)).alias("cut"))
    messages = array_sort(collect_list(struct("place", "message")))["message"]
    return (
        chunked_events.join(prepare_for_skew_join(oversized_chunks), "stretch", "left")
        .groupBy("conv_id", part.alias("part"))
        .agg(
            count("*").alias("n_messages"),
            count_if(col("kind") == "call").alias("n_calls"),
            array_sort(array_distinct(flatten(collect_list("problems")))).alias(
                "problems"
            ),
            concat(lit('{"messages":['), array_join(messages, ","), lit("]}")).alias(
                "transcript"
            ),
        )
    )


def _extract_events(turns: DataFrame, tools: Mapping[str, dict]) -> DataFrame:
    for schema in tools.values():
        require_supported_schema(schema)
    configure_workers(turns.sparkSession)
    event_type = DataType.fromDDL(EVENTS_SCHEMA)
    arrow_type = to_arrow_type(event_type)

    def parse_turns(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for roles, texts in batches:
            parsed_turns = (
                parse_turn(role, text, tools)
                for role, text in zip(roles.to_pylist(), texts.to_pylist())
            )
            yield pa.array(
                [list(map(vars, events)) for events in parsed_turns], arrow_type
            )

    role = make_valid_utf8(col("role").cast("string")).alias("role")
    distinct_turns = turns.select(
        "conv_id", "turn", role, sanitized_text().alias("text")
    ).distinct()
    events = distinct_turns.select(
        "*", posexplode(arrow_udf(parse_turns, event_type)("role", "text"))
    )
    return events.select("conv_id", _event_position(col("pos")).alias("place"), "col.*")


def _event_position(index: Column) -> Column:
    """Build an event's sort key. Steps are even so that a result can be inserted right after its call."""
    return struct(
        "turn", xxhash64("role", "text").alias("variant"), (2 * index).alias("step")
    )
