"""Parse typed values from untrusted JSON. Invalid input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

_END_SENTINEL = "end of document"
_DIGITS = r"^[0-9]+\z"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def with_parsed_json(
    df: DataFrame, json_col: str, output_col: str, path: str = "$"
) -> DataFrame:
    """Add the variant at ``path`` as ``output_col``, or null unless ``json_col`` is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the input
    in an array that ends with a sentinel forces it to parse the entire string.
    """
    wrapped = try_parse_json(
        concat(lit("["), col(json_col), lit(f',"{_END_SENTINEL}"]'))
    )
    is_single_value = try_variant_get(output_col, "$[1]", "string") == _END_SENTINEL
    value = try_variant_get(output_col, path.replace("$", "$[0]", 1), "variant")
    return df.withColumn(output_col, wrapped).withColumn(
        output_col, when(is_single_value, value)
    )


def is_string(value: Column) -> Column:
    """Return whether a variant holds a JSON string."""
    return schema_of_variant(value) == "STRING"


def as_integer(value: Column) -> Column:
    """Cast a variant holding a whole number or an integer string to a 32-bit integer."""
    number = _as_number(value)
    return coalesce(
        _extract_integer(value, _SIGNED_DIGITS),
        when(number % 1 == 0, number.try_cast("int")),
    )


def as_truncated_integer(value: Column) -> Column:
    """Cast a variant holding a number or a digit-only string to an integer, truncating any fractional part."""
    return coalesce(_extract_integer(value, _DIGITS), _as_number(value).try_cast("int"))


def _extract_integer(value: Column, pattern: str) -> Column:
    return regexp_extract(value.cast("string"), pattern, 0).try_cast("int")


def _as_number(value: Column) -> Column:
    return when(~is_string(value), value.cast("string").try_cast("double"))
