"""Compile Unicode split patterns for the standard ``re`` engine, about twice as fast as ``regex``."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from functools import cache

import numpy as np
import regex

_BASIC_PLANE = 0x10000
_CLASS = re.compile(r"\\p\{\w+\}|\\[sS]")
_SET_OR_CLASS = re.compile(rf"\[[^]]+\]|{_CLASS.pattern}")


def in_basic_plane(text: str) -> bool:
    """Return whether all characters are in the Basic Multilingual Plane (BMP, up to U+FFFF)."""
    return text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)


def _compile_expanded(
    pattern: str, get_class_chars: Callable[[str], str], code_point_limit: int
) -> re.Pattern:
    def expand_class(match: re.Match) -> str:
        code_points = np.frombuffer(
            get_class_chars(match[0]).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        code_points = code_points[code_points < code_point_limit]
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    def to_char_set(match: re.Match) -> str:
        return _CLASS.sub(
            expand_class,
            (
                match[0]
                if match[0].startswith("[")
                else f"[{match[0]}]".replace(r"\S", r"^\s")
            ),
        )

    return re.compile(_SET_OR_CLASS.sub(to_char_set, pattern))


@cache
def for_basic_plane(pattern: str) -> re.Pattern:
    """Compile a pattern without flags for BMP-only text, expanding Unicode classes to explicit ranges."""
    bmp_chars = "".join(map(chr, range(_BASIC_PLANE)))
    return _compile_expanded(
        pattern, lambda name: "".join(regex.findall(name, bmp_chars)), _BASIC_PLANE
    )


@cache
def with_classes_of_tiktoken(pattern: str) -> tuple[re.Pattern, re.Pattern]:
    """Compile a pattern without flags into a full Unicode variant and a faster BMP-only variant.

    The letter and number classes change between Unicode versions, and ``regex`` uses a newer version
    than tiktoken, which the rank files are built for. Class membership is therefore taken from tiktoken.
    """
    # Import lazily: workers receive the compiled patterns and do not need to load tiktoken.
    from tiktoken import Encoding

    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}

    @cache
    def get_class_chars(name: str) -> str:
        encoding = Encoding(
            name, pat_str=name, mergeable_ranks=byte_ranks, special_tokens={}
        )
        return bytes(encoding.encode_ordinary(all_chars)).decode()

    return _compile_expanded(
        pattern, get_class_chars, sys.maxunicode + 1
    ), _compile_expanded(pattern, get_class_chars, _BASIC_PLANE)
