"""Strict JSON Lines parsing, where each line must contain exactly one object."""

import json
import re
from collections.abc import Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from feedmill.operators.rows import append_columns
from feedmill.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Matches a string literal, a run of characters other than quotes and brackets, or a bracket.
JSON_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++|.', re.DOTALL)


def _parse_strict_json(text: str) -> object:
    # Numbers are validated but never converted, and int() rejects NaN and Infinity.
    return json.loads(text, parse_int=len, parse_float=len, parse_constant=int)


def _project_json_fields(line: str, field_names: Sequence[str]) -> str | None:
    """Return a JSON object with only the requested string fields, or None if the line is invalid.

    Nested values are validated and discarded as they close, so any nesting depth is supported.
    """
    stack: list[list[str]] = [[]]
    try:
        for token in JSON_TOKEN_PATTERN.findall(line):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                _parse_strict_json("".join(stack.pop()))
                stack[-1].append(" 0 ")
        fields = _parse_strict_json("".join(chain.from_iterable(stack)))
    except (ValueError, RecursionError):
        return None
    return json.dumps(
        {
            name: fields[name]
            for name in field_names
            if isinstance(fields.get(name), str)
        }
    )


def with_json_string_fields(
    df: DataFrame, column: str, field_names: Sequence[str]
) -> DataFrame:
    """Append ``is_object`` and a column per requested field, null unless it is a JSON string.

    ``is_object`` is true if the line is exactly one standard JSON object. Spark's parser ignores
    trailing content, so the line is wrapped in an array with its own hash appended as a sentinel.
    The sentinel is the second element only if the line contained exactly one value.

    Spark also rejects very long numbers, deep nesting and duplicate keys anywhere in the line.
    Python's parser is therefore used as a fallback, only for the lines that Spark rejects.
    """
    line = col(column)
    sentinel = xxhash64(column).cast("string")
    wrapped = try_parse_json(concat(lit("["), line, lit(',"'), sentinel, lit('"]')))
    is_single_value = try_variant_get("_sealed", "$[1]", "string").eqNullSafe(sentinel)
    starts_with_brace = line.rlike(r"\A\s*\{")

    @arrow_udf("string")
    def parse_fallback(rejected_lines: pa.Array) -> pa.Array:
        texts = rejected_lines.to_numpy(zero_copy_only=False)
        return pa.array(
            [text and _project_json_fields(text, field_names) for text in texts],
            pa.string(),
        )

    def get_string_field(name: str) -> Column:
        value = try_variant_get("_object", f"$.{name}", "variant")
        return when(schema_of_variant(value) == "STRING", value.cast("string"))

    json_object = coalesce(
        when(
            starts_with_brace & is_single_value,
            try_variant_get("_sealed", "$[0]", "variant"),
        ),
        try_parse_json(
            parse_fallback(when(starts_with_brace & ~is_single_value, line))
        ),
    )
    parsed_df = df.withColumn("_sealed", wrapped).withColumn("_object", json_object)
    field_cols = {name: get_string_field(name) for name in field_names}
    parsed_df = append_columns(parsed_df, is_object=isnotnull("_object"), **field_cols)
    return parsed_df.drop("_sealed", "_object")
