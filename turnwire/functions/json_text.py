"""Strict JSON validation, parsing and serialization.

Spark's strict parser validates almost all input, but it rejects valid JSON that is very large or has duplicate keys.
The few rejected strings fall back to Python's parser, which keeps the last value of a duplicate key.
"""

import json
import re
from collections.abc import Callable
from contextlib import suppress
from functools import reduce
from operator import and_
from typing import NoReturn

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwire.execution import with_column_evaluated_once

# Key length and nesting depth limits. Spark's parsers reject input far beyond them, and no job reads such data.
_LONGEST_KEY, _DEEPEST_VALUE = 10_000, 100
# Matches a string literal, a bracket, or a run of other characters.
_TOKEN_PATTERN = re.compile(
    r'"[^"\\]*(?:\\.[^"\\]*)*"?|[\[\]{}]|[^"\[\]{}]+', re.DOTALL
)


class _RawNumber(str):
    """A JSON number of any length, preserved as its source text."""


def with_json_object(frame: DataFrame, text: str, name: str) -> DataFrame:
    """Add a validated column for `from_json_sql`, null unless the SQL expression ``text`` is a single JSON object."""
    is_object = try_parse_json(text, "struct<_any: string>").isNotNull()
    return _with_validated_json(
        frame, text, name, is_object, lambda value: isinstance(value, dict)
    )


def with_json_object_array(
    frame: DataFrame, text: str, name: str, *required_keys: str
) -> DataFrame:
    """Like `with_json_object`, but for a single array of objects that each have a string or null per required key."""

    def has_required_keys(entry: Column) -> Column:
        # Strings are the only JSON values that can be cast to binary.
        checks = [
            entry[key].try_cast("binary").isNotNull() | F.is_variant_null(entry[key])
            for key in required_keys
        ]
        return reduce(and_, checks, entry.isNotNull())

    def is_valid_array(value: object) -> bool:
        return isinstance(value, list) and all(
            isinstance(entry, dict)
            and all(
                type(entry.get(key, False)) in (str, type(None))
                for key in required_keys
            )
            for entry in value
        )

    spark_check = F.forall(
        try_parse_json(text, "array<map<string, variant>>"), has_required_keys
    )
    return _with_validated_json(frame, text, name, spark_check, is_valid_array)


def from_json_sql(text: str, data_type: str) -> str:
    """Build a SQL expression that parses validated JSON as ``data_type``, with no limit on string length."""
    return f"from_json({text}, '{data_type}', map('maxStringLen', '{2**31 - 1}'))"


def try_parse_json(text: str, data_type: str) -> Column:
    """Parse a column holding exactly one JSON value as ``data_type``, returning null for input that Spark rejects.

    Parts of the value that do not match the type become null. Spark's parsers ignore anything after the first value,
    so the input is wrapped in an array with its own hash as a sentinel. The sentinel is the second element only if
    the input has no trailing content.

    Use the result for validation and `from_json_sql` to extract strings: Spark decodes variant strings with the
    JVM's default charset, which corrupts non-ASCII characters on machines without a UTF-8 locale.
    """
    return F.expr(f"""
        transform(
            array(try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))),
            pair -> CASE WHEN try_variant_get(pair, '$[1]', 'bigint') = xxhash64({text})
                THEN try_variant_get(pair, '$[0]', '{data_type}') END)[0]""")


def _with_validated_json(
    frame: DataFrame,
    text: str,
    name: str,
    spark_check: Column,
    validator: Callable[[object], bool],
) -> DataFrame:
    @F.arrow_udf("string")
    def fallback_parse(rejected: pa.Array) -> pa.Array:
        return pa.array(
            [
                _normalize_json(raw, validator) if raw else None
                for raw in rejected.to_pylist()
            ],
            pa.string(),
        )

    is_accepted = F.col("_accepted")
    raw_json = F.expr(text)
    flagged_df = with_column_evaluated_once(
        frame, "_accepted", F.coalesce(spark_check, F.lit(False))
    )
    validated_json = F.coalesce(
        F.when(is_accepted, raw_json), fallback_parse(F.when(~is_accepted, raw_json))
    )
    return with_column_evaluated_once(flagged_df, name, validated_json).drop(
        "_accepted"
    )


def _normalize_json(text: str, validator: Callable[[object], bool]) -> str | None:
    try:
        value = _parse_strict(text)
    except ValueError:
        return None
    return (
        json.dumps(_sanitize_value(value, _DEEPEST_VALUE)) if validator(value) else None
    )


def _parse_strict(text: str) -> object:
    """Strictly parse JSON of any depth. On RecursionError, validate deeply nested values separately and drop them."""
    parse = json.JSONDecoder(
        parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=_reject_constant
    ).decode
    with suppress(RecursionError):
        return parse(text)
    stack = [[]]
    for token in _TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            fragment = "".join(stack.pop())
            if len(stack) > _DEEPEST_VALUE:
                parse(fragment)
                fragment = "[]"
            stack[-1].append(fragment)
    if len(stack) > 1:
        raise ValueError("A bracket is never closed.")
    return parse("".join(stack[0]))


def _reject_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON.")


def _sanitize_value(value: object, depth: int) -> object:
    if not depth:
        return None
    if isinstance(value, dict):
        return {
            key: _sanitize_value(item, depth - 1)
            for key, item in value.items()
            if len(key) <= _LONGEST_KEY
        }
    return (
        [_sanitize_value(item, depth - 1) for item in value]
        if isinstance(value, list)
        else value
    )


def json_string(text: Column | str) -> Column:
    """Serialize a string as a JSON string literal, or as ``null`` if it is null."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))
