"""Split HTML into leaf text blocks and extract tag-path and hashed bag-of-words features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np

# Inline elements, which do not introduce a block break.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s"
    " samp small span strike strong sub sup time tt u var wbr".split()
)
# Void elements not already listed as inline.
_VOID = frozenset("area base col embed hr input link meta param source track".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_ENDS = {
    "body": ("head",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags encoded in the path bitmask.
_TAGS = (
    "article aside blockquote button dd dialog div dt figure footer form h1 h2 h3 h4 header label li main"
    " nav p pre section select table td"
).split()
# Keywords in class, id or role attributes that typically identify each page section.
PART_NAMES = {
    "content": "article content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination",
    "masthead": "header logo masthead topbar",
    "colophon": "contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular recommended related share side sidebar social tags widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice popup",
    "advert": "ad ads advert advertisement banner promo sponsor sponsored",
    "signup": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion replies reply respond responses",
}
_PATH_BITS = {
    name: 1 << bit for bit, name in enumerate([*_TAGS, *PART_NAMES, "hidden"])
}
_PART_OF_WORD = {
    word: part for part, words in PART_NAMES.items() for word in words.split()
}
_WORD_BUCKETS = 32

# Every alternative can also terminate at end of input, so truncated markup is scanned only once.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<unseen>script|style|title|textarea|noscript|template|iframe|svg(?![^>]*/>))(?=[\s/>])
             .*?(?:</(?P=unseen)\s*>|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Decimal character references with too many digits for a code point. Python may refuse to parse them.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Modifier classes such as has-sidebar and tag-social, which do not describe the element's own role.
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HEADINGS = frozenset("h2 h3 h4 h5 h6".split())
# Matches the full text of a comments section heading.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*+(?:(?:readers?|user|add a|leave a)\W++)?"
    r"(?:comments?|repl(?:y|ies)|responses|comentarios|commentaires|kommentare)[\W\d]*+",
    re.IGNORECASE,
)
BLOCK_BREAK = "\n\n"


class Block(NamedTuple):
    """Text between two block-level tags, split further at inline elements flagged as boilerplate.

    Ancestor flags are grouped into three path segments, outermost first, because a flag has a different
    meaning outside an article than inside it. ``titled`` covers ancestors that contain an h1, ``outer``
    the following ones down to the innermost article or main element, and ``inner`` the rest. ``leaf``
    holds only the innermost element's flags. ``article_share`` and ``clutter_share`` are the fractions of
    the page's non-link text in that article and in the innermost boilerplate element, respectively.

    ``closed`` and ``opened`` count the elements closed and opened since the previous block. ``joint`` is
    the separator from that block: ``BLOCK_BREAK``, or a space or empty string within a line.
    """

    text: str
    joint: str
    titled: int
    outer: int
    inner: int
    leaf: int
    closed: int
    opened: int
    link_share: float
    article_share: float
    clutter_share: float
    is_inline: bool
    below_comments_heading: bool


def marks(*names: str) -> int:
    """Return the path bitmask for the given tag and page section names."""
    return sum({_PATH_BITS.get(name, 0) for name in names})


# Flags that usually indicate boilerplate rather than article content.
BOILERPLATE_MASK = marks(
    *(part for part in PART_NAMES if part not in ("content", "masthead")),
    *(
        "aside",
        "button",
        "dialog",
        "footer",
        "form",
        "hidden",
        "label",
        "nav",
        "select",
    ),
)


@lru_cache(maxsize=4096)
def _element_flags(tag: str, attributes: str) -> int:
    if tag in ("html", "body"):
        return 0
    names = [tag]
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words = _NAME_WORD.findall(_MODIFIER.sub("", value))
            names += (_PART_OF_WORD.get(word.lower(), "") for word in words)
        elif name == "hidden" or (name == "style" and _HIDING_STYLE.search(value)):
            names.append("hidden")
    return marks(*names)


@dataclass(slots=True)
class _Element:
    """An HTML element with its ``own`` flags. See :class:`Block` for ``titled`` and later fields."""

    tag: str
    own: int
    parent: _Element | None
    unlinked_chars: float = 0.0
    holds_title: bool = False
    titled: int = 0
    outer: int = 0
    inner: int = 0
    article_share: float = 0.0
    clutter_share: float = 0.0

    def extend_path(self, page_chars: float) -> None:
        """Derive this element's path from its parent's. Call only after the whole page is parsed."""
        parent = self.parent
        share = self.unlinked_chars / page_chars
        is_article = self.tag in ("article", "main")
        self.article_share = share if is_article else parent.article_share
        self.clutter_share = (
            share if self.own & BOILERPLATE_MASK else parent.clutter_share
        )
        if self.holds_title:
            self.titled = parent.titled | self.own
        elif is_article:
            self.titled, self.outer = (
                parent.titled,
                parent.outer | parent.inner | self.own,
            )
        else:
            self.titled, self.outer, self.inner = (
                parent.titled,
                parent.outer,
                parent.inner | self.own,
            )


class _Page:
    """Parser state: the elements and text leaves seen so far, and the stack of open elements."""

    def __init__(self) -> None:
        self.elements = [_Element("", 0, None)]
        self.stack = self.elements[:]
        self.open_tags: Counter[str] = Counter()
        self.leaves: list[tuple] = []
        self.parts: list[str] = []
        self.joint = BLOCK_BREAK
        self.link_chars = self.link_depth = 0
        self.last_depth = self.least_depth = 1
        # The currently open flagged inline element and the nesting count of its tag.
        self.inline_tag = ""
        self.inline_marks = 0
        self.inline_depth = 0
        self.inline_nesting = 0
        # The heading that started the comments section, and the depth of its parent.
        self.comments_tag, self.comments_depth = "", 0

    def add_text(self, raw: str) -> None:
        text = unescape(_LONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        self.parts.append(text)
        if self.link_depth:
            self.link_chars += len(text.strip())

    def _read_heading(self, tag: str, text: str) -> None:
        if _COMMENTS_HEADING.fullmatch(text):
            self.comments_tag, self.comments_depth = (
                tag,
                self.comments_depth or len(self.stack) - 1,
            )
        elif tag <= self.comments_tag:
            self.comments_depth = 0

    def end_leaf(self) -> None:
        raw = "".join(self.parts)
        if not self.joint and raw[:1].isspace():
            self.joint = " "
        if text := " ".join(raw.split()):
            element, depth = self.stack[-1], len(self.stack)
            link_share = min(1.0, self.link_chars / len(text))
            element.unlinked_chars += len(text) * (1 - link_share)
            if element.tag in _HEADINGS and self.joint == BLOCK_BREAK:
                self._read_heading(element.tag, text)
            stats = (
                self.last_depth - self.least_depth,
                depth - self.least_depth,
                link_share,
            )
            self.leaves.append(
                (
                    text,
                    self.joint,
                    element,
                    self.inline_marks,
                    stats,
                    self.comments_depth > 0,
                )
            )
            self.last_depth = self.least_depth = depth
            self.joint = " " if raw[-1].isspace() else ""
        self.parts.clear()
        self.link_chars = 0

    def _pop(self) -> str:
        tag = self.stack.pop().tag
        self.open_tags[tag] -= 1
        depth = len(self.stack)
        self.least_depth = min(self.least_depth, depth)
        if depth < self.link_depth:
            self.link_depth = 0
        if depth < self.comments_depth:
            self.comments_depth = 0
        if depth < self.inline_depth:
            self.inline_marks = self.inline_depth = 0
        return tag

    def _add_inline_tag(self, is_end: bool, tag: str, attributes: str) -> None:
        if tag == "br":
            self.parts.append(" ")
        elif self.inline_marks:
            self.inline_nesting += (tag == self.inline_tag) * (-1 if is_end else 1)
            if not self.inline_nesting:
                self.end_leaf()
                self.inline_marks = self.inline_depth = 0
        elif (
            not is_end
            and tag != "img"
            and (flags := _element_flags(tag, attributes) & BOILERPLATE_MASK)
        ):
            self.end_leaf()
            self.inline_tag, self.inline_marks = tag, flags
            self.inline_depth, self.inline_nesting = len(self.stack), 1
        if tag == "a":
            self.link_depth = len(self.stack) if "href" in attributes.lower() else 0

    def add_tag(self, is_end: bool, tag: str, attributes: str) -> None:
        if tag in _INLINE:
            self._add_inline_tag(is_end, tag, attributes)
            return
        if self.parts:
            self.end_leaf()
        self.joint = BLOCK_BREAK
        if is_end:
            while self.open_tags[tag] and self._pop() != tag:
                pass
        elif tag not in _VOID:
            while self.stack[-1].tag == "p" or self.stack[-1].tag in _IMPLIED_ENDS.get(
                tag, ()
            ):
                self._pop()
            element = _Element(
                tag,
                _element_flags(tag, attributes),
                self.stack[-1],
                holds_title=tag == "h1",
            )
            self.elements.append(element)
            self.stack.append(element)
            self.open_tags[tag] += 1

    def blocks(self) -> list[Block]:
        root, *elements = self.elements
        for element in reversed(elements):
            element.parent.unlinked_chars += element.unlinked_chars
            element.parent.holds_title |= element.holds_title
        for element in elements:
            element.extend_path(root.unlinked_chars or 1)
        blocks = []
        for text, separator, element, inline_flags, stats, in_comments in self.leaves:
            path = (
                element.titled,
                element.outer,
                element.inner | inline_flags,
                inline_flags or element.own,
            )
            shares = element.article_share, element.clutter_share
            blocks.append(
                Block(
                    text,
                    separator,
                    *path,
                    *stats,
                    *shares,
                    bool(inline_flags),
                    in_comments,
                )
            )
        return blocks


def split_blocks(html: str) -> list[Block]:
    """Split HTML into blocks, decoding entities and collapsing whitespace. Accepts any string."""
    page, offset = _Page(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            page.add_text(html[offset : match.start()])
        offset = match.end()
        _, end, tag, attributes = match.groups()
        if tag:
            page.add_tag(bool(end), tag.lower(), attributes)
    page.add_text(html[offset:])
    page.end_leaf()
    return page.blocks()


def join_blocks(blocks: Sequence[Block], wanted: Sequence[bool]) -> str:
    """Join the text of the selected blocks, using the longest separator found between each pair."""
    parts, separator = [], ""
    for block, is_selected in zip(blocks, wanted):
        separator = max(separator, block.joint, key=len)
        if is_selected:
            parts += separator, block.text
            separator = ""
    return "".join(parts[1:])


def block_vectors(blocks: Sequence[Block]) -> np.ndarray:
    """Return path, leaf, structural and hashed word features per block. Requires at least one block."""
    texts, separators, *numeric_fields = zip(*blocks)
    titled, outer, inner, leaf, closed, opened, *scalar_features = map(
        np.array, numeric_fields
    )
    continues_line = np.array(separators) != BLOCK_BREAK
    words = [text.encode(errors="replace").lower().split(b" ") for text in texts]
    word_counts = np.array(list(map(len, words)))
    buckets = (
        np.fromiter(map(crc32, chain.from_iterable(words)), np.int64) % _WORD_BUCKETS
    )
    flat_indices = (
        np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, word_counts) + buckets
    )
    bag_of_words = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    bit_positions = np.arange(len(_PATH_BITS))
    thresholds = np.arange(3)
    columns = [
        *(
            flags[:, None] >> bit_positions & 1
            for flags in (titled, outer, inner, leaf)
        ),
        *(flags & BOILERPLATE_MASK > 0 for flags in (titled, outer, inner)),
        continues_line | np.roll(continues_line, -1),
        closed[:, None] > thresholds,
        opened[:, None] > thresholds,
        *scalar_features,
        word_counts / (word_counts + 4),
        word_counts / (word_counts + 30),
        [text[-1] in ".!?" for text in texts],
        bag_of_words / (word_counts[:, None] + 4),
    ]
    return np.column_stack([np.asarray(column, np.float32) for column in columns])
