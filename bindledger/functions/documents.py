"""Strict JSON parsing and typed access to the fields of a parsed document.

Documents are stored as variants, which preserve what a fixed schema would lose: unknown keys, key
case, and the difference between a missing key, null, a number and a quoted number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from bindledger.functions.dates import combine_date_time, parse_us_date
from bindledger.functions.text import match_or_null, parse_boolean

ENVELOPE_ROOT = "$[0]"
VARIANT_MAP = "map<string,variant>"

_MEMBER_NAME = r'[{,]\s*+"\w++"\s*+:\s*+'
_EXPONENT = r"[eE][+-]?\d+"
_REFORMATTED_NUMBER = (
    rf"-?(?:0|[1-9]\d*+)(?:\.\d+(?:{_EXPONENT})?|{_EXPONENT})|-?[1-9]\d{{38,}}"
)
# A much cheaper pre-filter that few documents match.
_MAY_BE_REFORMATTED = r":\s*+-?\d{1,38}+[\d.eE]"


def quote_fractions(text: Column) -> Column:
    """Quote numbers that the parser would reformat, so that 1.50 is preserved as '1.50'."""
    quoted = F.regexp_replace(
        text, f"({_MEMBER_NAME})({_REFORMATTED_NUMBER})", '$1"$2"'
    )
    return F.when(text.rlike(_MAY_BE_REFORMATTED), quoted).otherwise(text)


def parse_in_envelope(text: Column, sentinel: Column) -> Column:
    """Parse ``[text, sentinel]`` as a JSON array.

    Spark's parser stops after the first value and ignores the rest. Inside an array, trailing
    text either fails to parse or displaces the sentinel, which :func:`is_single_json_object` detects.
    """
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )


def is_single_json_object(envelope: Column, text: Column, sentinel: Column) -> Column:
    """Check whether the text parsed into an envelope was exactly one JSON object."""
    return text.rlike(r"\A\s*\{") & (
        F.try_variant_get(envelope, "$[1]", "bigint") == sentinel
    )


def json_type(value: Column | str) -> Column:
    """Return a variant's JSON type: 'string', 'object', 'array', 'null', 'boolean' or 'number'."""
    first_char = F.substring(F.to_json(value), 1, 1)
    types = {
        '"': "string",
        "{": "object",
        "[": "array",
        "n": "null",
        "t": "boolean",
        "f": "boolean",
    }
    type_by_first_char = F.map_from_arrays(
        F.lit(list(types)), F.lit(list(types.values()))
    )
    return F.coalesce(F.try_element_at(type_by_first_char, first_char), F.lit("number"))


@dataclass(frozen=True)
class Fields:
    """Typed accessors for the fields of the JSON object at ``path`` in the variant column ``column``.

    Keys are case-sensitive. Missing, null or unparseable values are returned as null.
    """

    column: str
    path: str = "$"

    def whole(self, data_type: str = "variant") -> Column:
        """Return the entire object as ``data_type``."""
        return F.try_variant_get(self.column, self.path, data_type)

    def exists(self) -> Column:
        """Check whether there is an object at the path."""
        return self.whole("struct<any:string>").isNotNull()

    def get(self, key: str, data_type: str = "variant") -> Column:
        """Return a field as ``data_type``."""
        return F.try_variant_get(self.column, f"{self.path}.{key}", data_type)

    def has(self, key: str) -> Column:
        """Check whether the key is present, even with a null value."""
        return self.get(key).isNotNull()

    def text(self, key: str) -> Column:
        """Return a field as text, unescaping strings and serializing other values as JSON."""
        return self.get(key, "string")

    def integer(self, key: str) -> Column:
        """Parse a JSON integer or a digits-only string as an int."""
        json_literal = match_or_null(F.to_json(self.get(key)), r'-?\d+|"\d+"')
        return F.btrim(json_literal, F.lit('"')).try_cast("int")

    def boolean(self, key: str) -> Column:
        """Parse a JSON boolean or a case-insensitive 'true' or 'false' string."""
        return parse_boolean(self.text(key))

    def date(self, key: str) -> Column:
        """Parse a field as an M/d/yyyy date."""
        return parse_us_date(self.text(key))

    def time(self, date_key: str, time_key: str) -> Column:
        """Combine a date field and an HH:mm:ss field into a timestamp."""
        return combine_date_time(self.date(date_key), self.text(time_key))
