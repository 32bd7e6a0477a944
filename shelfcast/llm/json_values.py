"""Strict parsing and canonical serialization of JSON values."""

import json
import math
from typing import Any

MAX_NESTING_DEPTH = 100
MAX_SAFE_INTEGER = 2**53


def parse(text: str) -> Any:
    """Parse ``text`` as JSON, converting whole-number floats to integers.

    Raises ``ValueError`` for invalid syntax, duplicate keys, lone surrogates, non-finite numbers and excessive nesting.
    """
    try:
        value = normalize_numbers(
            json.loads(text, object_pairs_hook=_reject_duplicate_keys)
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    canonical(value).encode()
    return value


def canonical(value: Any) -> str:
    """Serialize a parsed value to canonical JSON: keys sorted by code point, no whitespace, and minimal escaping."""
    return json.dumps(
        value,
        ensure_ascii=False,
        allow_nan=False,
        sort_keys=True,
        separators=(",", ":"),
    )


def normalize_numbers(value: Any, remaining_depth: int = MAX_NESTING_DEPTH) -> Any:
    """Recursively convert whole-number floats to integers so that equal numbers serialize identically."""
    if remaining_depth < 0:
        raise ValueError("nested too deeply")
    if isinstance(value, dict):
        return {
            name: normalize_numbers(member, remaining_depth - 1)
            for name, member in value.items()
        }
    if isinstance(value, list):
        return [normalize_numbers(element, remaining_depth - 1) for element in value]
    is_safe_integer = (
        isinstance(value, float)
        and math.fabs(value) < MAX_SAFE_INTEGER
        and value.is_integer()
    )
    return int(value) if is_safe_integer else value


def _reject_duplicate_keys(members: list[tuple[str, Any]]) -> dict:
    if len(dict(members)) < len(members):
        raise ValueError("repeated key")
    return dict(members)
