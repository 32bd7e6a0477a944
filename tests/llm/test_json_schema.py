"""Test JSON Schema validation of tool arguments against hand-written expected results."""

import pytest

from shelfcast.errors import ConfigurationError
from shelfcast.llm.json_schema import require_supported_schema, violations
from shelfcast.llm.json_values import MAX_NESTING_DEPTH, parse

POINT_SCHEMA = {"properties": {"x": {"type": "number"}}, "required": ["x"]}
INTEGER_OR_MINIMUM_SCHEMA = {"oneOf": [{"type": "integer"}, {"minimum": 2}]}
ROUTE_SCHEMA = {
    "$defs": {"a/point": POINT_SCHEMA},
    "items": {"$ref": "#/$defs/a~1point"},
}


@pytest.mark.parametrize(
    "text, schema, expected",
    [
        ("2.0", {"type": "integer", "minimum": 2}, []),
        ("true", {"type": "number", "enum": [1]}, ["$: enum", "$: type"]),
        ("2", {"exclusiveMaximum": 2, "maxLength": 0}, ["$: exclusiveMaximum"]),
        (
            '["a", "B"]',
            {"items": {"pattern": "^[a-z]$"}, "maxItems": 1},
            ["$: maxItems", "$[1]: pattern"],
        ),
        ("null", {"anyOf": [{"type": "string"}, {"const": None}]}, []),
        (
            '{"b": 1}',
            {"required": ["a"], "additionalProperties": False},
            ["$.a: required", "$.b: not allowed"],
        ),
        (
            '[{"x": 1}, {"x": "1"}, {}]',
            ROUTE_SCHEMA,
            ["$[1].x: type", "$[2].x: required"],
        ),
        (
            "[1, 2.5, 3, 0.5]",
            {"items": INTEGER_OR_MINIMUM_SCHEMA},
            ["$[2]: oneOf", "$[3]: oneOf"],
        ),
        (
            "{}",
            {"allOf": [POINT_SCHEMA, {"minProperties": 1}]},
            ["$.x: required", "$: minProperties"],
        ),
        ('["a", 1]', {"items": {"not": {"type": "string"}}}, ["$[0]: not"]),
        ("[0.07, 0.075, true]", {"items": {"multipleOf": 0.01}}, ["$[1]: multipleOf"]),
        (
            "[[1, 1.0], [1, true]]",
            {"items": {"uniqueItems": True}},
            ["$[0]: uniqueItems"],
        ),
        (
            "[1, 2]",
            {"prefixItems": [{"const": 1}], "items": False},
            ["$[1]: not allowed"],
        ),
    ],
)
def test_schema_violations(text, schema, expected):
    require_supported_schema(schema)
    assert list(violations(parse(text), schema)) == expected


@pytest.mark.parametrize("leaf, expected", [("1", []), ("null", ["$: oneOf"])])
def test_recursive_one_of_supports_max_nesting_depth(leaf, expected):
    recursive_schema = {"type": "object", "properties": {"inner": {"$ref": "#"}}}
    subschemas = [
        {"allOf": [recursive_schema, {"required": [name]}]}
        for name in ("inner", "other")
    ]
    schema = {"oneOf": [{"type": "integer"}, *subschemas]}
    require_supported_schema(schema)
    assert (
        list(
            violations(
                parse('{"inner":' * MAX_NESTING_DEPTH + leaf + "}" * MAX_NESTING_DEPTH),
                schema,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "part, complaint",
    [
        ({"oneOf": [{"if": True}]}, "keyword.*if"),
        ({"$ref": "#/$defs/absent"}, "names no place"),
        ({"$ref": "other.json"}, "names no place"),
        ({"anyOf": [{"$ref": "#/properties/a"}]}, "back to itself"),
        ({"items": [POINT_SCHEMA]}, "object or a boolean"),
        ({"pattern": "("}, "cannot be read"),
        ({"multipleOf": 0}, "above 0"),
    ],
)
def test_rejects_invalid_or_unsupported_schema(part, complaint):
    with pytest.raises(ConfigurationError, match=complaint):
        require_supported_schema({"properties": {"a": part}})
