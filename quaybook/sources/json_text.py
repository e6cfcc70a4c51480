"""JSON operations that Spark lacks: canonicalization, path enumeration and parsing beyond its parser limits.

Spark's variants sort keys and offer no recursive traversal, and its parser rejects very long strings and numbers and very
deep nesting. These files are therefore parsed with Python's `json`, in a way that avoids Python's own limits too.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from functools import partial
from hashlib import sha256
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, equal_null, inline, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from quaybook.operators.columns import unnest
from quaybook.runtime.in_tasks import map_content, register_module_by_value
from quaybook.schemas import BINARY, BOOLEAN, LONG, STRING, build_struct

register_module_by_value(__name__)


class _IntegerLiteral(str):
    """A JSON integer kept as source text, so it needs no conversion and can have any number of digits."""


_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    _IntegerLiteral: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
_STRING_OR_BRACKET_RE = re.compile(rf"({_STRING_PATTERN}|[\]\[{{}}])")
_TOKEN_RE = re.compile(rf"{_STRING_PATTERN}|[-+.\w]++|\S")
_LONE_SURROGATE_RE = re.compile(r"[\ud800-\udfff]")


def canonicalize_json(content: bytes) -> bytes | None:
    """Normalize whitespace and escapes, preserving key order. Return None unless the content is a single JSON value.

    Integers are kept verbatim. Other numbers become the shortest decimal for their double value, if that is finite.
    """
    try:
        return json.dumps(
            json.loads(content.decode(), parse_int=_parse_exact_int), allow_nan=False
        ).encode()
    except (ValueError, RecursionError):
        pass
    try:
        _load_json(content)
    except ValueError:
        return None
    return "".join(
        map(_canonicalize_token, _TOKEN_RE.findall(content.decode()))
    ).encode()


def canonicalize_bodies(responses: DataFrame) -> DataFrame:
    """Canonicalize JSON response bodies. Other file types and malformed JSON are left unchanged."""
    is_json = equal_null("file_type", lit("json"))
    json_files = responses.where(is_json).withColumnRenamed("body", "content")
    canonicalized = map_content(
        json_files,
        "body",
        BINARY,
        lambda content: canonicalize_json(content) or content,
    )
    return responses.where(~is_json).unionByName(canonicalized)


def compute_canonical_digests(files: DataFrame) -> DataFrame:
    """Replace `content` with the `canonical_hash` and `canonical_size` of its canonical form, both null for invalid JSON."""
    digests = map_content(
        files,
        "_digest",
        build_struct(canonical_hash=STRING, canonical_size=LONG),
        _digest,
    )
    return unnest(digests, "_digest")


def json_paths(files: DataFrame) -> DataFrame:
    """Return one row per file, `json_path` and `json_type` under the root object, with the number of `occurrences`."""
    path_counts_type = ArrayType(
        build_struct(json_path=STRING, json_type=STRING, occurrences=LONG)
    )
    return (
        map_content(files, "_paths", path_counts_type, _count_paths)
        .select("*", inline("_paths"))
        .drop("_paths")
    )


def parse_without_limits(content: Column, schema: DataType) -> Column:
    """Parse like `parse_document`, but without Spark's parser limits. This is slow, so pass null for most files."""
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def parse_json_udf(contents: pa.Array) -> pa.Array:
        values = [
            _conform_to_schema(_load_json_or_none(raw), schema) if raw else None
            for raw in contents.to_pylist()
        ]
        return pa.array(values, arrow_type)

    return parse_json_udf(content)


def _parse_exact_int(literal: str) -> int:
    if literal == "-0":
        raise ValueError("an int would lose the sign")
    return int(literal)


def _canonicalize_token(token: str) -> str:
    if token.startswith('"'):
        return json.dumps(json.loads(token))
    if token in (",", ":"):
        return f"{token} "
    is_float = token[-1].isdigit() and not token.removeprefix("-").isdigit()
    return repr(float(token)) if is_float and math.isfinite(float(token)) else token


def _load_json(content: bytes) -> Any:
    """Parse the content as a single JSON value. Raise ValueError if it is invalid."""
    text = content.decode()
    try:
        return _load_nesting_level([text], [])
    except RecursionError:
        pass
    # Parse each array or object separately at its closing bracket, leaving a NaN placeholder in its parent's text.
    stack: list[tuple[list[str], list[Any]]] = [([], [])]
    for fragment in _STRING_OR_BRACKET_RE.split(text):
        if fragment in ("[", "{"):
            stack[-1][0].append(" NaN ")
            stack.append(([], []))
        stack[-1][0].append(fragment)
        if fragment in ("]", "}") and len(stack) > 1:
            child = _load_nesting_level(*stack.pop())
            stack[-1][1].append(child)
    return _load_nesting_level(*stack[-1])


def _load_nesting_level(fragments: list[str], children: list[Any]) -> Any:
    return json.loads(
        "".join(fragments),
        parse_int=_IntegerLiteral,
        parse_constant=partial(_pop_next_child, children[::-1]),
    )


def _pop_next_child(remaining: list[Any], word: str) -> Any:
    if not remaining:
        raise ValueError(f"{word} is not JSON")
    return remaining.pop()


def _load_json_or_none(content: bytes) -> Any:
    try:
        return _load_json(content)
    except ValueError:
        return None


def _conform_to_schema(value: Any, schema: DataType) -> Any:
    """Project a parsed value onto the schema. Values that do not match their field's type become None."""
    if isinstance(schema, StructType) and isinstance(value, dict):
        return {
            field.name: _conform_to_schema(value.get(field.name), field.dataType)
            for field in schema
        }
    if isinstance(schema, MapType) and isinstance(value, dict):
        return {
            _replace_lone_surrogates(key): _conform_to_schema(member, schema.valueType)
            for key, member in value.items()
        }
    if isinstance(schema, ArrayType) and isinstance(value, list):
        return [_conform_to_schema(element, schema.elementType) for element in value]
    if schema == STRING and isinstance(value, str):
        return (
            "0"
            if isinstance(value, _IntegerLiteral) and value == "-0"
            else _replace_lone_surrogates(value)
        )
    return value if schema == BOOLEAN and isinstance(value, bool) else None


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with `?`, as Spark does. JSON can escape them, but UTF-8 cannot encode them."""
    return _LONE_SURROGATE_RE.sub("?", text)


def _digest(content: bytes) -> tuple[str, int] | None:
    canonical = canonicalize_json(content)
    return (
        None if canonical is None else (sha256(canonical).hexdigest(), len(canonical))
    )


def _count_paths(content: bytes) -> list[tuple[str, str, int]]:
    root = _load_json_or_none(content)
    nodes = list(root.items()) if isinstance(root, dict) else []
    for path, value in nodes:
        if isinstance(value, dict):
            nodes.extend([(f"{path}.{key}", member) for key, member in value.items()])
        elif isinstance(value, list):
            nodes.extend([(f"{path}[]", element) for element in value])
    counts = Counter([(path, _JSON_TYPES[type(value)]) for path, value in nodes])
    return [
        (_replace_lone_surrogates(path), json_type, count)
        for (path, json_type), count in counts.items()
    ]
