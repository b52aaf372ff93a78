"""Strict parsers for string columns. Invalid input returns null, and whitespace is never trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_QUOTED = r'"((?:[^"]++|"")*+)"?'


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as the built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_filled(text: Column | str) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches ``pattern``, otherwise null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_decimal(text: Column | str) -> Column:
    """Parse a plain decimal as a double, rejecting currency signs, digit grouping, exponents and 'NaN'."""
    return match_or_null(text, _PLAIN_DECIMAL).cast("double")


def parse_number(text: Column | str, data_type: str = "double") -> Column:
    """Parse a decimal number with an optional exponent, as allowed in JSON."""
    return match_or_null(text, rf"{_PLAIN_DECIMAL}(?:[eE][+-]?\d{{1,3}})?").try_cast(
        data_type
    )


def parse_whole(text: Column | str) -> Column:
    """Parse an integer. Spreadsheets write 2 as '2.0', so a zero fraction is allowed."""
    return F.substring_index(
        match_or_null(text, r"[+-]?\d+(?:\.0*)?"), ".", 1
    ).try_cast("int")


def parse_boolean(text: Column | str) -> Column:
    """Parse 'true' or 'false', ignoring case."""
    return match_or_null(text, "(?i)true|false").cast("boolean")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, rf"\A{_QUOTED}", "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line with any number of fields into an array."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf",((?:{_QUOTED})?[^,]*)"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def get_parameter(params: Column | str, name: str) -> Column:
    """Look up ``name`` in a parameter map, returning '' if the map, key or value is missing."""
    return or_empty(F.try_element_at(params, F.lit(name)))
