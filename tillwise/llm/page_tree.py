"""Parse an HTML page into a tree of block elements and their text, tolerating malformed markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# HTML tags grouped by role: prose, layout containers, void elements (no end tag), content that is
# not rendered as text, and boilerplate.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption summary address "
    "thead tbody tfoot tr th td".split()
)
CONTAINER_TAGS = frozenset(
    "div section article main header footer nav aside form fieldset dialog menu center "
    "ul ol dl table figure details hgroup".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("nav aside footer dialog menu".split())

# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords that indicate boilerplate in class, id and role attributes.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply respond share sidebar signup social "
    "sponsor sponsored subscribe toolbar".split()
)

# Prefixes of names that describe the page's layout or topic rather than the element itself, as in
# "has-sidebar" and "category-social".
QUALIFIERS = frozenset("category has no tag topic with without".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|iframe|noscript)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*)>?"
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"([^\s=/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|\S*))?")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Element(NamedTuple):
    """A block element. ``node`` hashes its tag and name path, so it matches across like layouts."""

    parent: int
    tag: str
    names: tuple[str, ...]
    node: int
    in_article: bool


class Block(NamedTuple):
    element: int
    text: str
    link_share: float


class PageTree:
    """A parsed page: ``elements`` in document order, root first, and their text ``blocks``."""

    def __init__(self, html: str):
        self.elements = [Element(-1, "body", (), 0, False)]
        self.blocks = []
        # Stack of open tags: (tag name, block element index, in_link, is_hidden).
        self._open = [("", 0, False, False)]
        self._depths = Counter()
        self._siblings = Counter()
        self._pending, self._linked = [], 0

        parts = _MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._text(parts[0])
        for closing, tag, attributes, text in zip(*(parts[n::5] for n in range(2, 6))):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()

    def _text(self, text: str) -> None:
        _, _, in_link, is_hidden = self._open[-1]
        if not is_hidden:
            self._pending.append(_unescape_html(text) if "&" in text else text)
            self._linked += len(self._pending[-1].strip()) if in_link else 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in PROSE_TAGS or tag in CONTAINER_TAGS
        if is_block or tag == "hr":
            self._end_block()
            self._end("p")
            while (
                open_tag := self.elements[self._open[-1][1]].tag
            ) in IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        if tag == "br":
            self._text(" ")
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if not is_block and attributes.endswith("/") and tag != "a":
            return

        _, element_idx, in_link, is_hidden = self._open[-1]
        names, hidden_by_attribute = (
            _parse_attributes(tag, attributes) if attributes else ((), False)
        )
        if is_block:
            element_idx = self._add_element(element_idx, tag, names)
        elif (
            tag in NON_TEXT_TAGS
            or not BOILERPLATE_WORDS.isdisjoint(names)
            and not self._in_code()
        ):
            is_hidden = True
        in_link = in_link or tag == "a" and "href" in attributes.lower()
        self._open.append((tag, element_idx, in_link, is_hidden or hidden_by_attribute))
        self._depths[tag] += 1

    def _in_code(self) -> bool:
        return self._depths["pre"] + self._depths["code"] > 0

    def _add_element(self, parent_idx: int, tag: str, names: tuple[str, ...]) -> int:
        parent_element = self.elements[parent_idx]
        label = f"{tag} {' '.join(names)}"
        if tag in ("div", "section", "td") and not names:
            # Unnamed containers can only be distinguished by their position among siblings.
            self._siblings[parent_idx, tag] += 1
            label += str(self._siblings[parent_idx, tag])
        node = xxh64_intdigest(label.encode(), parent_element.node) >> 1
        in_article = parent_element.in_article or tag in ("article", "main")
        self.elements.append(Element(parent_idx, tag, names, node, in_article))
        return len(self.elements) - 1

    def _end(self, tag: str) -> None:
        """Close ``tag`` and its open descendants. An inline end tag never closes a block."""
        is_block = tag in PROSE_TAGS or tag in CONTAINER_TAGS
        if is_block and self._depths[tag]:
            self._end_block()
        while self._depths[tag]:
            open_tag = self._open[-1][0]
            if (
                not is_block
                and tag not in NON_TEXT_TAGS
                and (open_tag in PROSE_TAGS or open_tag in CONTAINER_TAGS)
            ):
                break
            self._open.pop()
            self._depths[open_tag] -= 1
            if open_tag == tag:
                break

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, min(self._linked / len(text), 1))
                )
            self._pending, self._linked = [], 0


def _unescape_html(text: str) -> str:
    """Decode HTML character references, truncating decimal ones to eight significant digits.

    Eight digits already exceed the Unicode range, and Python rejects integer strings with
    thousands of digits.
    """
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))


def _parse_attributes(tag: str, attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return the words in an element's class, id and role, and whether the element is hidden.

    Heading ids are ignored because they are link anchors that repeat the heading's text.
    """
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    name_attributes = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    names = []
    for name in " ".join(
        [values[key] for key in name_attributes if key in values]
    ).split():
        words = [word.lower() for word in _WORD_PATTERN.findall(name)]
        if len(words) < 2 or words[0] not in QUALIFIERS:
            names.extend(words)
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return tuple(names), is_hidden
