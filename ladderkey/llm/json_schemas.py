"""JSON Schema validation using Spark's built-in variant functions."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_max,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    schema_of_variant,
    transform,
    when,
)

from ladderkey.errors import UnusableInput
from ladderkey.llm.canonical_json import comparable, given

# Maps each JSON Schema type to a regex matching the prefix of the corresponding Spark variant type name.
TYPE_PATTERNS = {
    "object": "^OBJECT",
    "array": "^ARRAY",
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "null": "^VOID",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
    "integer": "^(BIGINT|DECIMAL|DOUBLE)",
}
OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "pattern",
    "items",
    *OBJECT_KEYWORDS,
}
ANNOTATIONS = {"$schema", "title", "description", "default", "examples"}


def schema_violations(
    value: Column, schema: Mapping[str, Any], path: Column | None = None
) -> Column:
    """Validate the variant ``value`` against ``schema`` and return an array of violations like ``$.limit: maximum``.

    A missing value has no violations. Schemas with keywords outside ``KEYWORDS`` and ``ANNOTATIONS`` are rejected
    rather than partially enforced.
    """
    if unsupported := set(schema) - KEYWORDS - ANNOTATIONS:
        raise UnusableInput(
            f"these schema keywords are not supported: {', '.join(sorted(unsupported))}"
        )
    path = lit("$") if path is None else path

    def validate_value(variant: Column) -> Column:
        def validate_keywords(variant_type: Column) -> Column:
            rules = _keyword_rules(variant, variant_type, schema)
            messages = [
                when(is_violated, concat(path, lit(f": {keyword}")))
                for keyword, is_violated in rules
            ]
            return array(*messages).cast("array<string>")

        def validate_fields(fields: Column) -> Column:
            return _concat_non_null(*_field_violations(fields, schema, path))

        def validate_item(item: Column, idx: Column) -> Column:
            return schema_violations(
                item,
                schema["items"],
                concat(path, lit("["), idx.cast("string"), lit("]")),
            )

        violations = [given(schema_of_variant(variant), validate_keywords)]
        if OBJECT_KEYWORDS & set(schema):
            violations.append(
                given(variant.try_cast("map<string, variant>"), validate_fields)
            )
        if "items" in schema:
            violations.append(
                flatten(transform(variant.try_cast("array<variant>"), validate_item))
            )
        return _concat_non_null(*violations)

    # Spark does not eliminate common subexpressions across conditions, so bind the value, type and fields once each.
    return given(value, validate_value)


def _concat_non_null(*arrays: Column) -> Column:
    """Concatenate arrays, skipping null arrays and null elements."""
    return array_compact(
        flatten(array_compact(array(*arrays).cast("array<array<string>>")))
    )


def _keyword_rules(
    value: Column, variant_type: Column, schema: Mapping[str, Any]
) -> Iterator[tuple[str, Column]]:
    number = when(variant_type.rlike(TYPE_PATTERNS["number"]), value.try_cast("double"))
    string = when(variant_type.rlike(TYPE_PATTERNS["string"]), value.try_cast("string"))

    def has_type(json_type: str) -> Column:
        return variant_type.rlike(TYPE_PATTERNS[json_type]) & (
            number % 1 == 0 if json_type == "integer" else lit(True)
        )

    def is_in_enum(options: list) -> Column:
        strings = [option for option in options if isinstance(option, str)]
        non_strings_json = json.dumps(
            [option for option in options if not isinstance(option, str)]
        )
        allowed = transform(
            parse_json(lit(non_strings_json)).cast("array<variant>"), comparable
        )
        return when(string.isNotNull(), string.isin(strings)).otherwise(
            array_contains(allowed, comparable(value))
        )

    rules = {
        "type": lambda types: ~array_max(
            array(*map(has_type, [types] if isinstance(types, str) else types))
        ),
        "enum": lambda options: ~is_in_enum(options),
        "minimum": lambda minimum: number < minimum,
        "maximum": lambda maximum: number > maximum,
        "minLength": lambda min_length: length(string) < min_length,
        "maxLength": lambda max_length: length(string) > max_length,
        "pattern": lambda pattern: ~string.rlike(pattern),
    }
    return (
        (keyword, rule(schema[keyword]))
        for keyword, rule in rules.items()
        if keyword in schema
    )


def _field_violations(
    fields: Column, schema: Mapping[str, Any], path: Column
) -> Iterator[Column]:
    properties = schema.get("properties", {})

    def build_path(name: str | Column, suffix: str = "") -> Column:
        return concat(path, lit("."), lit(name), lit(suffix))

    for name in schema.get("required", ()):
        yield array(
            when(~map_contains_key(fields, name), build_path(name, ": required"))
        )
    for name, subschema in properties.items():
        yield schema_violations(fields[name], subschema, build_path(name))

    extra_keys = array_except(
        map_keys(fields), lit(list(properties)).cast("array<string>")
    )
    additional = schema.get("additionalProperties", True)
    if additional is False:
        yield transform(
            extra_keys, lambda key: build_path(key, ": additionalProperties")
        )
    elif additional is not True:
        yield flatten(
            transform(
                extra_keys,
                lambda key: schema_violations(fields[key], additional, build_path(key)),
            )
        )
