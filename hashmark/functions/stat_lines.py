"""Parsing for sparse stat lines: JSON objects that map arbitrary stat names to numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat,
    exists,
    explode,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    map_from_entries,
    map_keys,
    size,
    transform,
    transform_values,
    when,
    xxhash64,
)

from hashmark.functions.numbers import is_finite

_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_stat_values(raw_stats: Column) -> Column:
    """Cast a map's string values to doubles. Anything but a finite decimal number becomes null; keys are kept."""

    def parse_value(_: Column, text: Column) -> Column:
        value = text.try_cast("double")
        return when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value)

    return transform_values(raw_stats, parse_value)


def parse_stat_line(text: Column | str) -> Column:
    """Parse the text as ``map<string,double>``, yielding null unless it is exactly one JSON object.

    Quoted numbers are accepted, and duplicate keys keep their last value. Spark's parser stops after the first
    value, so the text is wrapped in a two-element array ending in a sentinel, which trailing garbage corrupts.
    The sentinel is a hash of the text so that the input can't spoof it. The result is a single-row generator
    expression, which stops the optimizer from duplicating the parse into every filter on the map.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',{"'), sentinel, lit('":0}]'))
    parsed = from_json(wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def extract_stat_map(elements: Column) -> Column:
        is_valid = (size(elements) == 2) & map_contains_key(get(elements, 1), sentinel)
        return when(
            is_valid, parse_stat_values(_deduplicate_map_keys(get(elements, 0)))
        )

    return explode(transform(array(parsed), extract_stat_map))


def is_forecast(stats: Column | str) -> Column:
    """Return whether a stat map is a real forecast. Placeholders lack the projection service's ``pts_`` totals."""
    return exists(map_keys(stats), lambda key: key.startswith("pts_"))


def _deduplicate_map_keys(map_col: Column) -> Column:
    keys = map_keys(map_col)
    last_entries = F.filter(
        map_entries(map_col),
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry["key"]
        ),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(map_col)
