"""Generate training examples for the block labeller from an unlabelled sample of pages.

Pages with semantic article markup are labelled from that markup. A model trained only on those would
overfit to the markup, so the sampled text is also rendered into synthetic layouts whose sections are
identified by tag, by class name or not at all. This forces the labeller to use block structure and
order. Some markup is deliberately misleading, as on real pages: a form wrapping the whole page, or a
layout container named after its sidebar.
"""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

from bindledger.llm.html_blocks import (
    BOILERPLATE_MASK,
    PART_NAMES,
    Block,
    marks,
    split_blocks,
)

Example = tuple[list[Block], list[bool]]

# Semantic tag for each page section that has one.
_PART_TAGS = {
    "menu": "nav",
    "masthead": "header",
    "colophon": "footer",
    "sidebar": "aside",
    "signup": "form",
}
# Private-use sentinel that marks article text. Removed after the page is split into blocks.
_FLAG = "\ue000"


def labels_from_markup(blocks: Sequence[Block]) -> list[bool] | None:
    """Return a main-text label per block, or None if the page has no titled article or main element."""
    for tag_mask in map(marks, ("article", "main")):
        labels = [
            bool(block.titled & tag_mask)
            and not (block.outer | block.inner) & BOILERPLATE_MASK
            for block in blocks
        ]
        if any(labels):
            return labels
    return None


class _SyntheticPage:
    """Random page builder. ``marked`` is the probability that a section has an identifying tag or class."""

    def __init__(self, paragraphs: Sequence[list[str]], rng: Random) -> None:
        self.paragraphs, self.random = paragraphs, rng
        self.marked = rng.choice([1.0, 1.0, 0.7, 0.0])
        self.by_tag = rng.choice([1.0, 0.5, 0.0])

    def maybe(self, probability: float, html: str) -> str:
        return html if self.random.random() < probability else ""

    def element(self, tags: str, inner: str) -> str:
        tag = self.random.choice(tags.split())
        return f"<{tag}>{inner}</{tag}>"

    def words(self, min_words: int, max_words: int) -> str:
        count = self.random.randint(min_words, max_words)
        words = []
        while len(words) < count:
            words += self.random.choice(self.paragraphs)[:count]
        return " ".join(words[:count]).rstrip(".") or "."

    def prose(self, min_words: int, max_words: int) -> str:
        return self.words(min_words, max_words) + self.maybe(0.8, ".")

    def link(self, max_words: int) -> str:
        return f"<a href=/>{self.words(1, max_words)}</a>"

    def links(self, max_words: int) -> str:
        links = [self.link(max_words) for _ in range(self.random.randint(2, 7))]
        list_html = f"<ul>{''.join(f'<li>{link}' for link in links)}</ul>"
        return self.maybe(0.7, list_html) or self.random.choice([" ", " | "]).join(
            links
        )

    def part(self, name: str, inner: str, always_marked: bool = False) -> str:
        if not always_marked and self.random.random() >= self.marked:
            return self.element("div div div section td", inner)
        if name in _PART_TAGS and self.random.random() < self.by_tag:
            return self.element(_PART_TAGS[name], inner)
        tag = self.random.choice(["div", "div", "section"] + ["p"] * ("<" not in inner))
        extra_class = self.maybe(0.15, " content")
        return f'<{tag} class="{self.random.choice(PART_NAMES[name].split())}{extra_class}">{inner}</{tag}>'

    def clutter(self, name: str, always_marked: bool = False) -> str:
        heading = self.element("h2 h3 h4", self.words(1, 3))
        blurb = self.element(
            "p p div span", self.prose(4, self.random.choice([12, 25, 60]))
        )
        if name == "menu":
            inner = self.links(2)
        elif name == "masthead":
            title = self.element(
                "h1 h2 div span", self.maybe(0.5, self.link(3)) or self.words(1, 4)
            )
            inner = title + self.maybe(0.3, blurb) + self.maybe(0.4, self.links(2))
        elif name == "colophon":
            before, after = (self.maybe(0.3, self.links(2)) for _ in range(2))
            inner = before + self.maybe(0.4, "© ") + blurb + after
        elif name == "sidebar":
            teaser = self.element(
                "div article", self.element("h3 div", self.link(8)) + blurb
            )
            entries = self.maybe(0.7, self.links(8)) or teaser * 2
            inner = self.maybe(0.7, heading) + self.maybe(0.3, blurb) + entries
        elif name == "comments":
            count = self.maybe(0.5, f"{self.random.randint(1, 99)} ")
            heading_text = self.random.choice(
                ["Comments", "Replies", "Reader comments", "Leave a reply"]
            )
            comments_heading = self.maybe(
                0.5, self.element("h2 h3 h4", count + heading_text)
            )
            inner = (comments_heading or self.maybe(0.6, heading)) + self.comments()
            if comments_heading and self.random.random() < 0.6:
                return (
                    self.maybe(
                        0.7 if always_marked else 1, self.element("div section", inner)
                    )
                    or inner
                )
        elif name == "advert":
            inner = self.maybe(0.3, self.link(12)) or blurb
        else:
            control = self.maybe(0.3, self.link(3)) or self.element(
                "button label select", self.words(1, 2)
            )
            inner = (
                self.maybe(0.2, heading)
                + self.maybe(0.9, blurb)
                + self.maybe(0.8, control)
            )
        return self.part(name, inner, always_marked)

    def comments(self) -> str:
        item_tag = self.random.choice(["div", "div", "li", "article"])
        author_tag = self.random.choice(["b", "div", "p", "h4"])
        template = self.random.choice(
            ["<p>{}</p>", "<p>{}</p>", " {}", '<div class="text"><p>{}</p></div>']
        )
        has_author = self.random.random() < 0.8
        has_reply_link = self.random.random() < 0.4
        comments = (
            self.element(author_tag, self.words(1, 4)) * has_author
            + template.format(self.prose(4, 70))
            + self.link(1) * has_reply_link
            for _ in range(self.random.randint(1, 6))
        )
        return "".join(self.element(item_tag, comment) for comment in comments)

    def misleading(self) -> str:
        return f' class="{self.random.choice(PART_NAMES[self.random.choice(list(PART_NAMES))].split())}"'

    def wrapped(self, probability: float, inner: str) -> str:
        tag = self.random.choice(["div", "div", "div", "section", "form"])
        return (
            self.maybe(
                probability,
                f"<{tag}{self.maybe(0.9, self.misleading())}>{inner}</{tag}>",
            )
            or inner
        )

    def interjection(self) -> str:
        """Generate a flagged inline element, labelled as main text unless it is hidden or an advert."""
        name = self.random.choice(["hidden", "advert"] * 4 + list(PART_NAMES))
        words = self.words(1, 14)
        attr = (
            name
            if name == "hidden"
            else f"class={self.random.choice(PART_NAMES[name].split())}"
        )
        tag = self.random.choice(["span", "span", "a href=/"])
        inner = (
            words + self.maybe(0.4, ".")
            if name in ("hidden", "advert")
            else _FLAG + words
        )
        return f" <{tag} {attr}>{inner}</{tag.split()[0]}> " + self.maybe(
            0.7, _FLAG + self.prose(1, 30)
        )

    def passage(self, paragraph_tag: str) -> str:
        draw = self.random.random()
        if draw < 0.07:
            return self.element("h2 h3 h4", _FLAG + self.words(1, 8))
        if draw < 0.14:
            container_tag, item_tags = self.random.choice(
                [("ul", "li"), ("table", "td th"), ("dl", "dt dd"), ("blockquote", "p")]
            )
            items = (
                self.element(item_tags, _FLAG + self.prose(1, 15))
                for _ in range(self.random.randint(1, 4))
            )
            return self.element(container_tag, "".join(items))
        text = (
            _FLAG
            + " ".join(self.random.choice(self.paragraphs))
            + self.maybe(0.15, f" {self.link(4)}.")
        )
        if self.random.random() < 0.1:
            text = (
                _FLAG + self.words(1, 25) + self.maybe(0.4, ".") + self.interjection()
            )
        return self.element(
            "blockquote pre figure" if draw < 0.19 else paragraph_tag, text
        )

    def article(self) -> str:
        paragraph_tag = self.random.choice(["p", "p", "p", "p", "div"])
        body = [
            self.passage(paragraph_tag)
            for _ in range(self.random.choice([1, 2, 3, 4, 6, 9, 14, 22]))
        ]
        for _ in range(self.random.choice([0, 0, 1, 2])):
            name = self.random.choice(
                ["advert", "advert", "sidebar", "signup", "notice", "menu", "colophon"]
            )
            boilerplate = self.maybe(
                0.1, f"<div hidden>{self.prose(2, 40)}</div>"
            ) or self.clutter(name, True)
            body.insert(self.random.randint(0, len(body)), boilerplate)
        text = self.maybe(0.3, self.part("content", "".join(body))) or "".join(body)
        title = self.element(
            "h1 h1 h1 h2", _FLAG + self.words(1, 12) + self.maybe(0.3, ".")
        )
        inner = (
            self.maybe(0.85, self.maybe(0.2, self.part("masthead", title)) or title)
            + text
        )
        inner += self.maybe(0.15, self.clutter("comments", True))
        tag = self.random.choice(["article", "article", "main"])
        class_attr = self.maybe(0.3, self.misleading())
        tagged = self.maybe(
            self.marked * self.by_tag, f"<{tag}{class_attr}>{inner}</{tag}>"
        )
        return self.wrapped(
            0.2 if tagged or "<h1>" in inner else 0,
            tagged or self.part("content", inner),
        )

    def surroundings(self, **probabilities: float) -> str:
        return "".join(
            self.clutter(name)
            for name, prob in probabilities.items()
            if self.random.random() < prob
        )

    def page(self) -> str:
        if self.random.random() < 0.05:
            return "".join(
                self.passage(self.random.choice(["p", "span"]))
                for _ in range(self.random.randint(1, 4))
            )
        header = self.surroundings(notice=0.3, masthead=0.6, menu=0.8, advert=0.3)
        body = self.surroundings(menu=0.15, sidebar=0.2) + self.article()
        body += self.surroundings(advert=0.15, sidebar=0.25)
        body += self.surroundings(comments=0.5, signup=0.25, sidebar=0.3)
        body = self.random.choice(
            [body, self.element("div main", body), self.part("content", body)]
        )
        page = (
            header
            + self.wrapped(0.2, body)
            + self.surroundings(advert=0.1, colophon=0.85, notice=0.15)
        )
        wrapped_page = self.maybe(0.2, self.element("div div table table form", page))
        return wrapped_page or self.wrapped(0.15, page)


def build_training_examples(
    sample: Sequence[str], num_layouts: int, seed: int
) -> list[Example]:
    """Return the ``sample`` pages labelled by markup, plus ``num_layouts`` synthetic pages from its text."""
    pages = list(map(split_blocks, sample))
    examples = [
        (blocks, labels) for blocks in pages if (labels := labels_from_markup(blocks))
    ]
    strip_table = str.maketrans("", "", f"<&{_FLAG}")
    tokenized_blocks = (
        block.text.translate(strip_table).split()
        for blocks in pages
        for block in blocks
        if block.link_share < 0.5
    )
    paragraphs = list(filter(None, tokenized_blocks)) or [["text."]]
    rng = Random(seed)
    for _ in range(num_layouts):
        blocks = split_blocks(_SyntheticPage(paragraphs, rng).page())
        clean_blocks = [
            block._replace(text=block.text.replace(_FLAG, "")) for block in blocks
        ]
        examples.append((clean_blocks, [_FLAG in block.text for block in blocks]))
    return examples
