"""Strict JSON parsing: each file must contain exactly one value, and each field must have the expected JSON type.

`from_json` is fast but enforces neither rule. It ignores content after the first value and coerces any
value into a string field, making `true` and `"true"` indistinguishable. Variants preserve types but cost
three times as much. Every file is therefore parsed with `from_json` first, and the few with ambiguous results are
reparsed as variants.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    crc32,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from quaybook.schemas import BOOLEAN, STRING, build_struct

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Accepted variant types, by field type. Integers beyond 64 bits are reported as decimals of 19 digits or more.
ACCEPTED_TYPE_PATTERNS = {
    STRING: r"\A(?:STRING|BIGINT|DECIMAL\((?:19|[23]\d),0\))\z",
    BOOLEAN: r"\ABOOLEAN\z",
}
# Matches a line that could be an object, array, boolean or float that `from_json` coerced to a string.
AMBIGUOUS_VALUE_PATTERN = (
    r'\n(?:[{\[]|(?:true|false|-?\d++\.\d++(?:E-?\d++)?|"-?Infinity")(?![^\n]))'
)
# A variant rounds an integer of this many digits to a double.
OVERSIZED_INTEGER_PATTERN = r"[-:,\[\s]\d{39}"


def parse_document(content: Column, schema: DataType) -> Column:
    """Parse bytes with the given schema. Return null unless they are valid UTF-8 containing exactly one JSON value.

    A type mismatch nulls only the affected field. The only coercion is an integer in a string field, which
    becomes its decimal string. The result is also null if the file exceeds Spark's parser limits on
    string length, number length or nesting depth.
    """
    # Wrapping the content in an envelope makes trailing text a syntax error. The checksum key after the content
    # verifies that the content did not close the envelope itself.
    checksum = crc32(content).cast("string")
    text = try_validate_utf8(content.cast("string"))
    wrapped_json = concat(
        lit('{"envelope":{"file":['), text, lit('],"'), checksum, lit('":[]}}')
    )

    def unwrap_envelope(parsed: Column) -> Column:
        envelope = parsed["envelope"]
        documents = parsed["envelope"]["file"]
        is_valid = (
            (size(envelope) == 2)
            & envelope[checksum].isNotNull()
            & (size(documents) == 1)
        )
        return when(is_valid, get(documents, 0))

    variant_document = _evaluate_once(
        try_parse_json(wrapped_json).try_cast(
            _build_envelope_schema(_with_variant_leaves(schema))
        ),
        unwrap_envelope,
    )
    variant_fallback = when(
        ~text.rlike(OVERSIZED_INTEGER_PATTERN),
        _evaluate_once(
            variant_document, lambda document: _cast_variant_leaves(document, schema)
        ),
    )

    def unwrap_with_fallback(parsed: Column) -> Column:
        document = unwrap_envelope(parsed)
        string_values = concat_ws("\n", lit(""), *_get_string_fields(document, schema))
        return when(
            parsed["error"].isNotNull() | string_values.rlike(AMBIGUOUS_VALUE_PATTERN),
            variant_fallback,
        ).otherwise(document)

    return _evaluate_once(
        from_json(wrapped_json, _build_envelope_schema(schema), STRICT_JSON_OPTIONS),
        unwrap_with_fallback,
    )


def _build_envelope_schema(schema: DataType) -> StructType:
    return build_struct(envelope=MapType(STRING, ArrayType(schema)), error=STRING)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return get(transform(array(value), func), 0)


def _get_string_fields(value: Column, schema: DataType) -> list[Column]:
    """Recursively collect a value's string fields as arguments for `concat_ws`."""
    if isinstance(schema, StructType):
        return [
            text
            for field in schema
            for text in _get_string_fields(value[field.name], field.dataType)
        ]
    if isinstance(schema, ArrayType):
        return [
            transform(
                value,
                lambda element: concat_ws(
                    "\n", *_get_string_fields(element, schema.elementType)
                ),
            )
        ]
    return [value] if schema == STRING else []


def _with_variant_leaves(schema: DataType) -> DataType:
    """Replace the schema's string and boolean leaves with variants, preserving its nesting."""
    if isinstance(schema, StructType):
        return build_struct(
            **{field.name: _with_variant_leaves(field.dataType) for field in schema}
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_with_variant_leaves(schema.elementType))
    return VariantType() if schema in ACCEPTED_TYPE_PATTERNS else schema


def _cast_variant_leaves(value: Column, schema: DataType) -> Column:
    """Cast variant leaves back to their types in the original schema. Type mismatches become null."""
    if isinstance(schema, StructType):
        fields = (
            _cast_variant_leaves(value[field.name], field.dataType).alias(field.name)
            for field in schema
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(schema, ArrayType):
        return transform(
            value, lambda element: _cast_variant_leaves(element, schema.elementType)
        )
    if schema in ACCEPTED_TYPE_PATTERNS:
        return when(
            schema_of_variant(value).rlike(ACCEPTED_TYPE_PATTERNS[schema]),
            value.try_cast(schema),
        )
    return value
