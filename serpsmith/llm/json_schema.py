"""Validates JSON values against arbitrarily nested JSON Schemas in a single column expression over variants."""

from __future__ import annotations

import operator
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each limit keyword to the JSON type it applies to and the comparison that indicates a violation.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
    "minProperties": ("object", operator.lt),
    "maxProperties": ("object", operator.gt),
}
SUPPORTED_KEYWORDS = frozenset(
    [
        *"type enum const pattern uniqueItems required properties additionalProperties items".split(),
        *_LIMIT_KEYWORDS,
    ]
)
# The standard's remaining validation keywords. Keywords in neither set are annotations, such as `description`.
_UNSUPPORTED_KEYWORDS = frozenset(
    "$ref $dynamicRef allOf anyOf oneOf not if multipleOf prefixItems contains patternProperties propertyNames "
    "dependencies dependentRequired dependentSchemas unevaluatedItems unevaluatedProperties".split()
)
_NODES_TYPE = "array<struct<path: string, value: variant, schema: variant>>"


def find_violations(
    value: Column,
    schema: Column,
    depth: Column | int,
    keywords: Collection[str] = SUPPORTED_KEYWORDS,
) -> Column:
    """Return a sorted array of a variant's schema violations, each formatted as ``<path>: <keyword>``.

    The value is traversed breadth-first to ``depth`` levels below the root, which must be at least the schema's depth.
    Passing only the ``keywords`` that the schemas use avoids checking the others at every node. A ``pattern`` is
    interpreted as a Java regular expression. A constraint outside :data:`SUPPORTED_KEYWORDS` that is listed in
    ``keywords`` is reported as ``<path>: <keyword> not checked`` rather than silently ignored.
    """

    def validate_level(state: Column, _: Column) -> Column:
        violations = F.flatten(
            F.transform(state["places"], lambda place: _validate_node(place, keywords))
        )
        return _make_state(
            F.flatten(F.transform(state["places"], _get_child_nodes)),
            F.concat(state["found"], violations),
        )

    initial_state = _make_state(
        F.array(_make_node(F.lit("$"), value, schema)), F.array()
    )
    return F.sort_array(
        F.aggregate(F.sequence(F.lit(0), F.lit(depth)), initial_state, validate_level)[
            "found"
        ]
    )


def schema_depth(schema: object) -> int:
    """Return the nesting depth of the objects and arrays that a schema describes."""
    return max(
        (1 + schema_depth(subschema) for subschema in _get_subschemas(schema)),
        default=0,
    )


def schema_keywords(schema: object) -> set[str]:
    """Return the keywords that a schema uses at any nesting level."""
    keywords = set(schema) if isinstance(schema, dict) else set()
    return keywords.union(*map(schema_keywords, _get_subschemas(schema)))


def _get_subschemas(schema: object) -> list[object]:
    if not isinstance(schema, dict):
        return []
    subschemas = [
        *schema.get("properties", {}).values(),
        schema.get("items"),
        schema.get("additionalProperties"),
    ]
    return [subschema for subschema in subschemas if subschema is not None]


def _make_state(nodes: Column, violations: Column) -> Column:
    return F.struct(
        nodes.cast(_NODES_TYPE).alias("places"),
        violations.cast("array<string>").alias("found"),
    )


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_variant_field(
    variant: Column, path: str, target_type: str = "variant"
) -> Column:
    return F.try_variant_get(variant, path, target_type)


def _infer_json_type(value: Column) -> Column:
    first_char = F.substring(F.to_json(value), 1, 1)
    type_by_char = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    return F.coalesce(
        *(
            F.when(first_char == char, json_type)
            for char, json_type in type_by_char.items()
        ),
        F.lit("number"),
    )


def _get_child_nodes(place: Column) -> Column:
    path = place["path"]
    value = place["value"]
    schema = place["schema"]

    def make_field_node(entry: Column) -> Column:
        declared_schema = F.try_element_at(
            _get_variant_field(schema, "$.properties", "map<string, variant>"),
            entry["key"],
        )
        field_schema = F.coalesce(
            declared_schema, _get_variant_field(schema, "$.additionalProperties")
        )
        return _make_node(
            F.concat(path, F.lit("."), entry["key"]), entry["value"], field_schema
        )

    def make_item_node(element: Column, index: Column) -> Column:
        return _make_node(
            F.format_string("%s[%d]", path, index),
            element,
            _get_variant_field(schema, "$.items"),
        )

    fields = F.transform(
        F.map_entries(_get_variant_field(value, "$", "map<string, variant>")),
        make_field_node,
    )
    items = F.transform(
        _get_variant_field(value, "$", "array<variant>"), make_item_node
    )
    return F.filter(
        F.coalesce(fields, items, F.array()), lambda child: child["schema"].isNotNull()
    )


def _validate_node(place: Column, keywords: Collection[str]) -> Column:
    def check_constraints(json_type: Column) -> Column:
        value, schema = place["value"], place["schema"]
        number = _get_variant_field(value, "$", "double")
        text = _get_variant_field(value, "$", "string")
        items = _get_variant_field(value, "$", "array<variant>")
        keys = F.map_keys(_get_variant_field(value, "$", "map<string, variant>"))
        allowed_types = F.coalesce(
            _get_variant_field(schema, "$.type", "array<string>"),
            F.split(_get_variant_field(schema, "$.type", "string"), " "),
        )
        is_integer = F.when(json_type == "number", number % 1 == 0).otherwise(False)
        has_duplicates = F.array_size(
            F.array_distinct(_variants_to_json(items))
        ) < F.array_size(items)
        checks = {
            "type": ~(
                F.array_contains(allowed_types, json_type)
                | F.array_contains(allowed_types, "integer") & is_integer
            ),
            "enum": ~F.array_contains(
                _variants_to_json(
                    _get_variant_field(schema, "$.enum", "array<variant>")
                ),
                F.to_json(value),
            ),
            "const": F.to_json(_get_variant_field(schema, "$.const"))
            != F.to_json(value),
            "pattern": (json_type == "string")
            & ~F.regexp_like(text, _get_variant_field(schema, "$.pattern", "string")),
            "uniqueItems": (json_type == "array")
            & _get_variant_field(schema, "$.uniqueItems", "boolean")
            & has_duplicates,
        }
        sizes = {
            "number": number,
            "string": F.length(text),
            "array": F.size(items),
            "object": F.size(keys),
        }
        for name, (limit_type, violates) in _LIMIT_KEYWORDS.items():
            checks[name] = (json_type == limit_type) & violates(
                sizes[limit_type], _get_variant_field(schema, f"$.{name}", "double")
            )

        active_checks = {
            name: failed for name, failed in checks.items() if name in keywords
        }
        active_checks["not allowed"] = ~_get_variant_field(schema, "$", "boolean")
        for name in sorted(_UNSUPPORTED_KEYWORDS.intersection(keywords)):
            active_checks[f"{name} not checked"] = _get_variant_field(
                schema, f"$['{name}']"
            ).isNotNull()
        violations = F.array(
            *(
                F.when(failed, F.concat(place["path"], F.lit(f": {name}")))
                for name, failed in active_checks.items()
            )
        )
        missing_keys = F.array_except(
            _get_variant_field(schema, "$.required", "array<string>"), keys
        )
        required_violations = F.transform(
            missing_keys,
            lambda name: F.format_string("%s.%s: required", place["path"], name),
        )
        return F.array_compact(
            F.concat(violations, F.coalesce(required_violations, F.array()))
        )

    # Bind the JSON type through a single-element array so that it is evaluated only once.
    return F.transform(F.array(_infer_json_type(place["value"])), check_constraints)[0]


def _variants_to_json(variants: Column) -> Column:
    return F.transform(variants, lambda variant: F.to_json(variant))
