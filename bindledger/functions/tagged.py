"""Parsing of the type-tagged values in the change feed.

Every value is wrapped in an object naming its type, at every depth: ``{"S": "OH"}``,
``{"N": "4.75"}``, ``{"BOOL": true}``, ``{"NULL": true}``, ``{"M": {...}}`` or ``{"L": [...]}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bindledger.functions.documents import Fields
from bindledger.functions.money import MONEY
from bindledger.functions.text import match_or_null, parse_number, parse_whole

TEXT_MAP = "map<string,string>"
TAGGED_VALUE_SCHEMA = (
    f"struct<S:string,N:string,BOOL:string,`NULL`:string,M:{TEXT_MAP},L:array<string>>"
)

_TEXT_TAGS = ("S", "N", "BOOL")
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# A number without an exponent. Captures the minus sign, the digits without leading zeros and a
# non-zero fraction.
_PLAIN_NUMBER = r'"(?:\+|(-))?0*(\d+)(?:\.0*|(\.\d+))?"'
# Any number. Captures the minus sign, the digits before and after the point, and the exponent.
_NUMBER = (
    r'\A\{"N":"?(?:\+|(-))?(?=\.?\d)0*(\d*)(?:\.(\d*?)0*)?(?:[eE]([+-]?\d{1,3}))?"?\}\z'
)
# The tokens of compact JSON in which every value is tagged. Each captures its plain JSON equivalent.
_WELL_FORMED_TOKEN = "|".join(
    [
        rf'\{{"N":{_PLAIN_NUMBER}\}}',
        rf'\{{"(?:S|BOOL|NULL)":({_STRING}|true|false|null)\}}',
        r'\{"[ML]":([\[{])',  # start of a map or list
        r"([\]}])\}",  # end of a map or list
        f"({_STRING}:)",  # attribute name, consumed whole so that nothing inside it matches
    ]
)
_CAPTURED_PARTS = "$1$2$3$4$5$6$7"
_OPENING_TAGS = ('{"M":{', '{"M":[', '{"L":[', '{"L":{')
# The tokens of any compact JSON: a tagged scalar, an opening tag, a string, a bracket, or other text.
_ANY_TOKEN = rf'\{{"(?:S|N|BOOL|NULL)":(?:{_STRING}|[\w.+-]++)\}}|\{{"[ML]":[\[{{]|{_STRING}|[^"\[\]{{}}]++|.'


class TaggedFields(Fields):
    """Typed accessors for the attributes of a tagged map, following the same rules as :class:`Fields`."""

    def string(self, key: str) -> Column:
        """Return an attribute tagged S, or null for any other tag."""
        return self.get(f"{key}.S", "string")

    def flag(self, key: str) -> Column:
        """Return an attribute tagged BOOL, or null for any other tag."""
        return self.get(f"{key}.BOOL", "boolean")

    def money(self, key: str) -> Column:
        """Return an attribute tagged N with four decimal places, or null for any other tag."""
        return parse_number(self.get(f"{key}.N", "string"), MONEY)

    def text(self, key: str) -> Column:
        return F.coalesce(*(self.get(f"{key}.{tag}", "string") for tag in _TEXT_TAGS))

    def integer(self, key: str) -> Column:
        digits = match_or_null(self.string(key), r"\d+")
        return parse_whole(F.coalesce(self.get(f"{key}.N", "string"), digits))


def _plain_number(token: Column) -> Column:
    """Convert a value tagged N to a JSON number, or JSON null if invalid. Integers are fully expanded."""
    sign, int_part, fraction, exponent = (
        F.regexp_extract(token, _NUMBER, group) for group in (1, 2, 3, 4)
    )
    digits = F.regexp_replace(F.concat(int_part, fraction), r"0+\z", "")
    point_pos = F.length(int_part) + F.coalesce(exponent.try_cast("int"), F.lit(0))
    expanded = F.regexp_replace(F.rpad(digits, point_pos, "0"), r"\A0+", "")
    unexpanded = F.concat(
        F.when(int_part == "", "0").otherwise(int_part),
        F.when(fraction == "", "").otherwise(F.concat(F.lit("."), fraction)),
        F.when(exponent == "", "").otherwise(F.concat(F.lit("E"), exponent)),
    )
    return (
        F.when(~token.rlike(_NUMBER), "null")
        .when(digits == "", "0")
        .otherwise(
            F.concat(
                sign,
                F.when(point_pos >= F.length(digits), expanded).otherwise(unexpanded),
            )
        )
    )


def _plain_token(token: Column) -> Column:
    return (
        F.when(token.isin(*_OPENING_TAGS), F.right(token, F.lit(1)))
        .when(token.startswith('{"N":'), _plain_number(token))
        .when(token == '{"NULL":true}', "null")
        .otherwise(F.regexp_replace(token, r'(?s)\A\{"\w+":(.*)\}\z', "$1"))
    )


def _untag_by_structure(text: Column) -> Column:
    """Remove type tags, using a stack to distinguish value brackets (v) from tag brackets (t).

    Tokens that follow the value inside a tag's braces are dropped, including the closing brace.
    """

    def make_state(stack: Column, levels: Column) -> Column:
        return F.struct(stack.alias("stack"), levels.alias("levels"))

    def update_state(acc: Column, token: Column) -> Column:
        stack = acc["stack"]
        top = F.left(stack, F.lit(1))
        next_stack = (
            F.when(token.isin("}", "]"), F.substr(stack, F.lit(2)))
            .when(token.isin("{", "["), F.concat(top, stack))
            .when(token.isin(*_OPENING_TAGS), F.concat(top, F.lit("t"), stack))
            .otherwise(stack)
        )
        return make_state(next_stack, F.concat(acc["levels"], top))

    tokens = F.regexp_extract_all(text, F.lit(_ANY_TOKEN), 0)
    levels = F.split(
        F.aggregate(tokens, make_state(F.lit("v"), F.lit("")), update_state)["levels"],
        "",
    )
    return F.array_join(
        F.zip_with(
            tokens,
            levels,
            lambda token, level: F.when(level == "v", _plain_token(token)),
        ),
        "",
    )


def untag(text: Column) -> Column:
    """Convert compact tagged JSON to plain JSON, at any depth. The result is always valid JSON.

    Integers are written without a fraction or exponent, invalid numbers become null, and untagged values
    are left unchanged. If every value is tagged, the tags are removed in a single regex pass.
    """
    is_well_formed = text.rlike(rf"\A(?:,|{_WELL_FORMED_TOKEN})*+\z")
    with_nulls = F.replace(text, F.lit('{"NULL":true}'), F.lit('{"NULL":null}'))
    return F.when(
        is_well_formed,
        F.regexp_replace(with_nulls, _WELL_FORMED_TOKEN, _CAPTURED_PARTS),
    ).otherwise(_untag_by_structure(text))


def parse_tagged_value(text: Column) -> Column:
    """Parse the outermost tag of a value using ``TAGGED_VALUE_SCHEMA``; members remain JSON strings."""
    return F.from_json(text, TAGGED_VALUE_SCHEMA)


def members(value: Column) -> Column:
    """Return the members of a parsed M or L, keyed by attribute name or index; empty for other values."""
    indexed_items = F.transform(
        value["L"], lambda item, index: F.struct(index.cast("string"), item)
    )
    return F.coalesce(
        value["M"], F.map_from_entries(indexed_items), F.create_map().cast(TEXT_MAP)
    )


def leaf_tag(value: Column) -> Column:
    """Return the tag of a parsed scalar, empty map or empty list; null for anything else."""
    scalar_tags = (F.when(value[tag].isNotNull(), tag) for tag in (*_TEXT_TAGS, "NULL"))
    empty_collection_tags = (F.when(F.size(value[tag]) == 0, tag) for tag in ("M", "L"))
    return F.coalesce(*scalar_tags, *empty_collection_tags)


def leaf_text(value: Column) -> Column:
    """Return the original text of a parsed string, number or boolean."""
    return F.coalesce(*(value[tag] for tag in _TEXT_TAGS))
