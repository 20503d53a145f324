"""Parse arbitrary HTML, including malformed markup, into elements and text blocks in linear time."""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Standard HTML tags, grouped by how they contain text.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
LIST_TAGS = set("blockquote dl figure ol table tbody tfoot thead tr ul".split())
CONTAINER_TAGS = set(
    "article aside body center details dialog div fieldset footer form header hgroup html main "
    "menu nav section td th".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | LIST_TAGS | CONTAINER_TAGS | {"br", "hr"}

# Maps a start tag to the open tags it implicitly closes and the tags that limit that scope.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

# As in a browser, an unterminated construct extends to the end of the page. Python's built-in
# parser emits it as text instead, and takes quadratic time to do so.
TOKEN_PATTERN = re.compile(
    r"""
      <!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|textarea|title)[\s/>].*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<inside>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?
    | (?P<text>.[^<]*+)
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element. ``muted`` drops its inline text; ``unseen`` also drops its nested blocks."""

    tag: str
    parent: "Element | None" = None
    attributes: dict[str, str] = field(default_factory=dict)
    unseen: bool = False
    muted: bool = False


class TextBlock(NamedTuple):
    """A run of inline text directly inside ``owner``, with whitespace collapsed."""

    owner: Element
    text: str
    link_chars: int


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class Page:
    """A parsed page, with ``elements`` in pre-order (root first) and ``blocks`` in document order.

    Text in inline elements that match ``is_noise`` is dropped, except inside code listings.
    """

    def __init__(self, html: str, is_noise: Callable[[Element], object]):
        self.root = Element("html")
        self.elements, self._open, self._owners = [self.root], [self.root], [self.root]
        self.blocks: list[TextBlock] = []
        self._is_noise = is_noise
        self._depths: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._link_chars = 0
        for token in TOKEN_PATTERN.finditer(
            OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html)
        ):
            _, is_end_tag, tag, raw_attrs, text = token.groups()
            if text:
                self._add_text(unescape(text))
            elif is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
        self._end_block()

    def totals(self, values: Iterable[tuple[Element, int]]) -> Counter[Element]:
        """Sum the given values over each element's subtree, including the element itself."""
        sums = Counter()
        for element, value in values:
            sums[element] += value
        for element in reversed(self.elements[1:]):
            if element in sums:
                sums[element.parent] += sums[element]
        return sums

    def below(self, predicate: Callable[[Element], object]) -> set[Element]:
        """Return the elements that match ``predicate``, along with all their descendants."""
        matches = set()
        for element in self.elements:
            if element.parent in matches or predicate(element):
                matches.add(element)
        return matches

    def _add_text(self, text: str) -> None:
        if not (self._open[-1].unseen or self._open[-1].muted):
            self._parts.append(text)
            if self._depths.get("a"):
                self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                TextBlock(self._owners[-1], text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close(self, tags: set[str], scope_tags: set[str]) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                element = self._open.pop()
                self._depths[element.tag].pop()
                if element.tag in BLOCK_TAGS:
                    self._end_block()
                    self._owners.pop()

    def _start(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
            if tag != "br":
                self._close(
                    {"p", *HEADING_TAGS} if tag in PARAGRAPH_TAGS else {"p"},
                    IGNORED_TAGS,
                )
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if (
            tag in VOID_TAGS
            or tag in ("html", "head")
            or tag == "svg"
            and raw_attrs.endswith("/")
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        parent = self._open[-1]
        element = Element(tag, parent, attributes)
        element.unseen = (
            parent.unseen
            or tag in IGNORED_TAGS
            or tag != "body"
            and _is_hidden(attributes)
        )
        if not is_block and (parent.muted or self._is_noise(element)):
            element.muted = parent.muted or not self._innermost({"pre", "code"})
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)
        self.elements.append(element)
        if is_block:
            self._owners.append(element)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        # An inline formatting end tag must not close block elements that were opened inside it.
        closes_blocks = (
            tag in BLOCK_TAGS or tag in IGNORED_TAGS or tag == "a" or "-" in tag
        )
        self._close(
            HEADING_TAGS if tag in HEADING_TAGS else {tag},
            set() if closes_blocks else BLOCK_TAGS,
        )
