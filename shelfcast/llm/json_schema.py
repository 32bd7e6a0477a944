"""JSON Schema validation of parsed JSON values, limited to the keywords used in tool definitions."""

import operator
import re
from collections.abc import Iterator
from fractions import Fraction
from graphlib import CycleError, TopologicalSorter
from itertools import chain, repeat
from typing import Any
from urllib.parse import unquote

from shelfcast.errors import ConfigurationError
from shelfcast.llm.json_values import canonical, normalize_numbers

Schema = dict | bool

TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "number",
}
# Maps each keyword to (applicable types, measure function, operator comparing the measure with the limit).
LIMIT_KEYWORDS = {
    "minimum": ((int, float), operator.pos, operator.ge),
    "maximum": ((int, float), operator.pos, operator.le),
    "exclusiveMinimum": ((int, float), operator.pos, operator.gt),
    "exclusiveMaximum": ((int, float), operator.pos, operator.lt),
    "minLength": ((str,), len, operator.ge),
    "maxLength": ((str,), len, operator.le),
    "minItems": ((list,), len, operator.ge),
    "maxItems": ((list,), len, operator.le),
    "minProperties": ((dict,), len, operator.ge),
    "maxProperties": ((dict,), len, operator.le),
}
ASSERTION_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "multipleOf",
    "uniqueItems",
    "required",
    *LIMIT_KEYWORDS,
}
COMPOSITION_KEYWORDS = {
    "$ref",
    "$defs",
    "definitions",
    "allOf",
    "anyOf",
    "oneOf",
    "not",
}
CHILD_KEYWORDS = {"items", "prefixItems", "properties", "additionalProperties"}
ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "discriminator",
}


def require_supported_schema(schema: Schema) -> None:
    """Raise ``ConfigurationError`` if ``violations`` would only partly enforce the schema, fail, or recurse forever."""
    stack, dependencies = [schema], {}
    while stack:
        subschema = stack.pop()
        if isinstance(subschema, bool) or id(subschema) in dependencies:
            continue
        _validate_keyword_values(subschema)
        in_place_schemas = [
            *_required_subschemas(subschema, schema),
            *subschema.get("anyOf", ()),
            *subschema.get("oneOf", ()),
            subschema.get("not", True),
        ]
        dependencies[id(subschema)] = set(map(id, in_place_schemas))
        stack += [
            *in_place_schemas,
            *subschema.get("prefixItems", ()),
            *subschema.get("properties", {}).values(),
        ]
        stack += [
            subschema.get("items", True),
            subschema.get("additionalProperties", True),
        ]
    try:
        TopologicalSorter(dependencies).prepare()
    except CycleError as error:
        raise ConfigurationError(
            "a $ref leads back to itself without going into the value"
        ) from error


def violations(value: Any, schema: Schema) -> Iterator[str]:
    """Yield a ``path: keyword`` message for each JSON Schema violation in a parsed value."""
    return _SchemaValidator(schema).violations(value, schema, "$")


class _SchemaValidator:
    """Validates one value against one schema. Results are memoized to avoid exponential time on nested alternatives."""

    def __init__(self, root: Schema):
        self._root = root
        self._verdicts: dict[tuple[int, int], bool] = {}

    def violations(self, value: Any, schema: Schema, path: str) -> Iterator[str]:
        if isinstance(schema, bool):
            yield from () if schema else [f"{path}: not allowed"]
            return
        for keyword in sorted(schema):
            if not self._holds(keyword, schema[keyword], value):
                yield f"{path}: {keyword}"
        for subschema in _required_subschemas(schema, self._root):
            yield from self.violations(value, subschema, path)
        if isinstance(value, list):
            item_schemas = chain(
                schema.get("prefixItems", ()), repeat(schema.get("items", True))
            )
            for index, (element, child_schema) in enumerate(zip(value, item_schemas)):
                yield from self.violations(element, child_schema, f"{path}[{index}]")
        if isinstance(value, dict):
            yield from (
                f"{path}.{name}: required"
                for name in schema.get("required", ())
                if name not in value
            )
            for name in sorted(value):
                child_schema = schema.get("properties", {}).get(
                    name, schema.get("additionalProperties", True)
                )
                yield from self.violations(value[name], child_schema, f"{path}.{name}")

    def _holds(self, keyword: str, constraint: Any, value: Any) -> bool:
        if keyword in LIMIT_KEYWORDS:
            types, measure, compare = LIMIT_KEYWORDS[keyword]
            return type(value) not in types or compare(measure(value), constraint)
        match keyword:
            case "type":
                allowed_types = (
                    [constraint] if isinstance(constraint, str) else constraint
                )
                actual_type = TYPE_NAMES.get(type(value), "null")
                return actual_type in allowed_types or (
                    actual_type == "integer" and "number" in allowed_types
                )
            case "enum" | "const":
                return canonical(value) in map(
                    canonical,
                    normalize_numbers(
                        list(constraint) if keyword == "enum" else [constraint]
                    ),
                )
            case "pattern" if isinstance(value, str):
                return bool(re.search(constraint, value))
            case "multipleOf" if type(value) in (int, float):
                return Fraction(str(value)) % Fraction(str(constraint)) == 0
            case "uniqueItems" if constraint and isinstance(value, list):
                return len(set(map(canonical, value))) == len(value)
            case "anyOf":
                return self._count_met(constraint, value) > 0
            case "oneOf":
                return self._count_met(constraint, value) == 1
            case "not":
                return self._count_met([constraint], value) == 0
        return True

    def _count_met(self, subschemas: list[Schema], value: Any) -> int:
        for subschema in subschemas:
            if (id(value), id(subschema)) not in self._verdicts:
                self._verdicts[id(value), id(subschema)] = not any(
                    self.violations(value, subschema, "$")
                )
        return sum(self._verdicts[id(value), id(subschema)] for subschema in subschemas)


def _validate_keyword_values(schema: Any) -> None:
    if not isinstance(schema, dict):
        raise ConfigurationError(
            f"a JSON Schema must be an object or a boolean, not {schema!r}"
        )
    if (
        unknown := schema.keys()
        - ASSERTION_KEYWORDS
        - COMPOSITION_KEYWORDS
        - CHILD_KEYWORDS
        - ANNOTATION_KEYWORDS
    ):
        raise ConfigurationError(
            f"unsupported JSON Schema keyword(s): {', '.join(sorted(unknown))}"
        )
    if schema.get("multipleOf", 1) <= 0:
        raise ConfigurationError("multipleOf must be above 0")
    try:
        re.compile(schema.get("pattern", ""))
    except re.error as error:
        raise ConfigurationError(
            f"the pattern {schema['pattern']} cannot be read: {error}"
        ) from error


def _required_subschemas(schema: dict, root: Schema) -> list[Schema]:
    """Return the ``$ref`` and ``allOf`` subschemas that every instance of ``schema`` must also satisfy."""
    referenced = [_resolve_ref(schema["$ref"], root)] if "$ref" in schema else []
    return [*referenced, *schema.get("allOf", ())]


def _resolve_ref(pointer: str, root: Schema) -> Schema:
    node = {"#": root}
    try:
        for segment in unquote(pointer).split("/"):
            node = node[
                (
                    int(segment)
                    if isinstance(node, list)
                    else segment.replace("~1", "/").replace("~0", "~")
                )
            ]
    except (LookupError, TypeError, ValueError) as error:
        raise ConfigurationError(
            f"$ref {pointer} names no place inside its own schema"
        ) from error
    return node
