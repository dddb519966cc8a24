"""Parse untrusted JSON objects of any size against a fixed schema.

``from_json`` handles nearly every row, but it rejects some valid JSON, such as strings over 20
million characters, deep nesting or duplicate keys in a link, and it rounds very long integers.
Only those rows, and the truly corrupt ones, fall back to a Python parser that applies the same rules.
"""

import json
import re
from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    expr,
    format_string,
    from_json,
    get,
    isnull,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crawlframe.functions.once import let, with_column_once
from crawlframe.schemas import OUTLINKS, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}

# Maps each field type to the variant types that can be cast to it without loss.
_COMPATIBLE_VARIANT_TYPES = {
    "string": ("STRING", "BIGINT", "BOOLEAN"),
    "bigint": ("BIGINT",),
    "double": ("BIGINT", "DECIMAL%", "DOUBLE"),
    "array<string>": ("ARRAY<VOID>", "ARRAY<STRING>"),
    OUTLINKS: ("ARRAY<VOID>", "ARRAY<OBJECT<%"),
}

_STRING_OR_BRACKET_PATTERN = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])', re.DOTALL)
_MAX_NESTING_DEPTH = 100


class _RawNumber(str):
    """A JSON number stored as its original text."""


def with_json_object(
    df: DataFrame, name: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Parse ``value`` into a struct column, null unless it is exactly one JSON object matching ``field_types``.

    String fields also accept numbers and booleans. Missing fields are null and unknown fields are ignored.
    """
    type_checks = [
        f"nvl(schema_of_variant(_variants.{field}), 'VOID') LIKE ANY {('VOID', *_COMPATIBLE_VARIANT_TYPES[data_type])}"
        for field, data_type in field_types.items()
    ]
    casts_sql = ", ".join(
        f"try_cast(_variants.{field} AS {data_type}) AS {field}"
        for field, data_type in field_types.items()
    )
    df = with_column_once(df, "_variants", _parse_strict_object(field_types))
    native_sql = f"if(_variants IS NOT NULL AND {' AND '.join(type_checks)}, struct({casts_sql}), NULL)"
    df = with_column_once(df, "_first", expr(native_sql))
    fallback = _reparse_in_python(
        when(isnull("_first"), col("value")), StructType.fromDDL(to_ddl(field_types))
    )
    return with_column_once(df, name, coalesce("_first", fallback)).drop(
        "_variants", "_first"
    )


def _parse_strict_object(field_types: Mapping[str, str]) -> Column:
    """Parse the given fields of ``value`` as variants. Null unless Spark reads exactly one valid JSON object.

    ``from_json`` ignores trailing content after the first value, so the input is wrapped in two sentinel
    objects. They contain the input's own hash, so it cannot forge them. Syntax errors that the parser
    recovers from appear only in the corrupt-record field.
    """
    value_hash = expr("string(xxhash64(value))")
    wrapped_json = format_string(
        '{"items":[{"_seal":%1$s},%2$s,{"_seal":%1$s}]}', value_hash, "value"
    )
    fields_ddl = ",".join(f"{field}:variant" for field in field_types)
    schema = f"items array<struct<_seal:string,{fields_ddl}>>, _error string"

    def validate_and_unwrap(parsed: Column) -> Column:
        is_well_formed = isnull(parsed["_error"]) & (array_size(parsed["items"]) == 3)
        start_sentinel, value, end_sentinel = (
            get(parsed["items"], index) for index in range(3)
        )
        return when(
            is_well_formed
            & (start_sentinel["_seal"] == value_hash)
            & (end_sentinel["_seal"] == value_hash),
            value,
        )

    return let(
        from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), validate_and_unwrap
    )


def _reparse_in_python(value: Column, schema: StructType) -> Column:
    arrow_type = to_arrow_type(schema)

    def try_parse(text: bytes | None) -> dict | None:
        try:
            return (
                None
                if text is None
                else _coerce_to_arrow_type(
                    _parse_json(text.decode(errors="replace")), arrow_type
                )
            )
        except ValueError:
            return None

    @arrow_udf(schema)
    def parse_objects(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(try_parse, texts.to_pylist())), arrow_type)

    return parse_objects(value.cast("binary"))


def _parse_json(text: str) -> Any:
    try:
        # NaN and Infinity are not valid JSON; parse_constant=int rejects them.
        return json.loads(
            text, parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=int
        )
    except RecursionError:
        pass
    # No schema field is deeply nested, so validate each deeply nested value separately and then discard it.
    stack = [[]]
    for token in _STRING_OR_BRACKET_PATTERN.split(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            nested_json = "".join(stack.pop())
            if len(stack) >= _MAX_NESTING_DEPTH:
                _parse_json(nested_json)
                nested_json = "[]"
            stack[-1].append(nested_json)
    if len(stack) > 1:
        raise ValueError("the value is cut off")
    return _parse_json("".join(stack[0]))


def _coerce_to_arrow_type(
    value: Any, arrow_type: pa.DataType, in_link: bool = False
) -> Any:
    """Coerce a parsed value to an Arrow type, raising ``ValueError`` if it is incompatible."""
    if value is None:
        return None
    if pa.types.is_struct(arrow_type) and isinstance(value, dict):
        return {
            field.name: _coerce_to_arrow_type(
                value.get(field.name), field.type, in_link
            )
            for field in arrow_type
        }
    if pa.types.is_list(arrow_type) and isinstance(value, list):
        return [
            _coerce_to_arrow_type(
                element,
                arrow_type.value_type,
                pa.types.is_struct(arrow_type.value_type),
            )
            for element in value
        ]
    if pa.types.is_string(arrow_type) and (in_link or isinstance(value, str | bool)):
        return (
            value if isinstance(value, str) else json.dumps(value, separators=",:")
        ).encode(errors="replace")
    if pa.types.is_floating(arrow_type) and isinstance(value, _RawNumber):
        return float(value)
    if (
        pa.types.is_integer(arrow_type)
        and isinstance(value, _RawNumber)
        and -(1 << 63) <= int(value) < 1 << 63
    ):
        return int(value)
    raise ValueError(f"expected {arrow_type}")
