"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors.
Each element's score is then discounted by its link density. The top-scoring element is kept,
along with any siblings that appear to belong to the same article.
"""

import re
from collections import Counter
from collections.abc import Iterator
from enum import IntEnum
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from feedmill.llm.arrays import byte_slices
from feedmill.llm.corpus import valid_utf8_text
from feedmill.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    TextBlock,
    Element,
    Page,
)

# Standard HTML tags that mark boilerplate, mark the main content, or may contain a menu.
BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
LANDMARK_TAGS = {"article", "main"}
MENU_CONTAINER_TAGS = set("div dl ol section table ul".split())

# Keywords in id, class and role attributes that indicate comments, boilerplate or main content.
COMMENT_WORDS = set(
    "comment commentlist comments discussion disqus replies reply respond".split()
)
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright crumbs dialog disclaimer foot "
    "footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo rail recommended related search share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_WORDS = set("article body content entry main post story text".split())
# Names are truncated at these words, as the rest describes something else ("post-with-sidebar").
LAYOUT_WORDS = set("category has no tag with without".split())

NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Fraction of a paragraph's score propagated to its container, the next container up, and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multiplier applied per content hint: a landmark tag, a content keyword or a main heading.
HINT_FACTOR = 1.75
# A dissimilar sibling's direct score must reach both this fraction of the top score and this minimum.
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10
# Minimum article length, and the share of page text at which it overrides a boilerplate name.
ARTICLE_CHARS = 500
WRAPPER_RATIO = 0.8
CHUNK_BYTES = 4 * 2**20


class BoilerplateLikelihood(IntEnum):
    """Confidence that an element is boilerplate, based on its own tag and attributes."""

    NONE = 0
    LIKELY = 1
    CERTAIN = 2


def _extract_name_words(element: Element) -> set[str]:
    """Tokenize the id, class and role. Headings use only class, as their id repeats their text."""
    keys = ("class",) if element.tag in HEADING_TAGS else ("id", "class", "role")
    if element.tag == "body" or element.attributes.keys().isdisjoint(keys):
        return set()
    names = " ".join(element.attributes.get(key, "") for key in keys).split()
    tokenized = (
        [word.lower() for word in NAME_PART_PATTERN.findall(name)] for name in names
    )
    return {
        word
        for words in tokenized
        for word in takewhile(lambda w: w not in LAYOUT_WORDS, words)
    }


def _classify_element(element: Element) -> BoilerplateLikelihood:
    words = _extract_name_words(element)
    if element.tag in BOILERPLATE_TAGS or words & COMMENT_WORDS:
        return BoilerplateLikelihood.CERTAIN
    return (
        BoilerplateLikelihood.LIKELY
        if element.tag == "form" or words & BOILERPLATE_WORDS
        else BoilerplateLikelihood.NONE
    )


def _count_content_hints(element: Element) -> int:
    return (element.tag in LANDMARK_TAGS) + bool(
        _extract_name_words(element) & CONTENT_WORDS
    )


def _find_comment_articles(
    page: Page, labels: dict[Element, BoilerplateLikelihood]
) -> list[Element]:
    """Find standard HTML comment markup: untitled articles nested in one with its own text."""
    nearest_article = {None: None}
    for element in page.elements:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
    nested = [
        node
        for node in page.elements
        if node.tag == "article" and nearest_article[node.parent]
    ]
    if not nested:
        return []
    flagged = page.below(labels.get)
    char_counts = Counter()
    for block in page.blocks:
        if block.owner not in flagged:
            char_counts[nearest_article[block.owner]] += (
                len(block.text) - block.link_chars
            )
    h1_counts = page.totals(
        (block.owner, 1) for block in page.blocks if block.owner.tag == "h1"
    )
    untitled = (node for node in nested if node not in h1_counts)
    return [
        node
        for node in untitled
        if char_counts[nearest_article[node.parent]] >= ARTICLE_CHARS
    ]


def _find_boilerplate(page: Page) -> set[Element]:
    """Return boilerplate elements and descendants, ignoring LIKELY labels on article wrappers."""
    labels, in_content = {
        element: _classify_element(element) for element in page.elements
    }, page.below(_count_content_hints)
    for element in page.elements:
        if element not in in_content and "header" in {
            element.tag,
            *_extract_name_words(element),
        }:
            labels[element] = BoilerplateLikelihood.CERTAIN
    labels |= dict.fromkeys(
        _find_comment_articles(page, labels), BoilerplateLikelihood.CERTAIN
    )
    flagged = page.below(labels.get)
    certain = page.below(lambda e: labels[e] is BoilerplateLikelihood.CERTAIN)
    candidates = (block for block in page.blocks if block.owner not in certain)
    char_counts = page.totals(
        (block.owner, len(block.text) - block.link_chars) for block in candidates
    )
    content_markers = [
        element
        for element in +char_counts
        if element.tag in LANDMARK_TAGS or element.tag == "h1"
    ]
    if not flagged.issuperset(content_markers):
        return flagged
    marker_counts = page.totals((element, 1) for element in content_markers)

    def is_wrapper(element: Element) -> bool:
        text_ratio = char_counts[element] / max(char_counts[page.root], 1)
        if element in marker_counts:
            return text_ratio > 0.5
        return text_ratio >= WRAPPER_RATIO and char_counts[element] >= ARTICLE_CHARS

    return page.below(lambda element: labels[element] and not is_wrapper(element))


def _points(block: TextBlock) -> float:
    length = len(block.text)
    num_commas = sum(map(block.text.count, ",，、"))
    base_score = min(length / 25, 1) + min(length / 100, 3) + num_commas
    return base_score * (1 - block.link_chars / length)


def _find_containers(
    page: Page, blocks: list[TextBlock]
) -> dict[Element | None, Element | None]:
    """Map elements to containers. A text-only ``<div>`` with no container siblings is a paragraph."""
    block_counts = page.totals((block.owner, 1) for block in blocks)
    owners = {b.owner for b in blocks}
    text_divs = {
        node for node in owners if node.tag == "div" and block_counts[node] == 1
    }
    layout_parents = {
        node.parent
        for node in block_counts
        if node.tag in CONTAINER_TAGS and node not in text_divs
    }
    containers = {None: None}
    for element in page.elements:
        is_container = element.tag in CONTAINER_TAGS and (
            element not in text_divs or element.parent in layout_parents
        )
        containers[element] = element if is_container else containers[element.parent]
    return containers


class _ContainerScores:
    """Content scores for a page's containers, computed from the given text blocks."""

    def __init__(self, page: Page, blocks: list[TextBlock]):
        self._page = page
        self._chars = page.totals((block.owner, len(block.text)) for block in blocks)
        self._link_chars = page.totals(
            (block.owner, block.link_chars) for block in blocks
        )
        containers = _find_containers(page, blocks)
        self._titled = {
            containers[block.owner] for block in blocks if block.owner.tag == "h1"
        }

        self._points = Counter()
        self._own_points = Counter()
        for block in blocks:
            self._own_points[containers[block.owner]] += _points(block)
        for container, score in self._own_points.items():
            for weight in ANCESTOR_WEIGHTS:
                if container:
                    self._points[container] += weight * score
                    container = containers[container.parent]

    def link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self._chars[element], 1)

    def _score(self, element: Element) -> float:
        num_hints = _count_content_hints(element) + (element in self._titled)
        return (
            self._points[element]
            * (1 - self.link_density(element))
            * HINT_FACTOR**num_hints
        )

    def _outermost_wrappers(self) -> dict[Element, Element]:
        """Map each element to its outermost ancestor with no additional text, or else to itself."""
        wrappers = {}
        for element in self._page.elements:
            is_wrapped = (
                element.parent and self._chars[element.parent] == self._chars[element]
            )
            wrappers[element] = wrappers[element.parent] if is_wrapped else element
        return wrappers

    def article(self) -> set[Element]:
        """Return the top-scoring container and related siblings, or its enclosing ``<article>``."""
        top_candidate = max(+self._points, key=self._score, default=None)
        if top_candidate is None:
            return set()
        ancestor = top_candidate
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        if ancestor or top_candidate.tag in LANDMARK_TAGS:
            return {ancestor or top_candidate}
        wrappers = self._outermost_wrappers()
        best = wrappers[top_candidate]
        threshold = max(
            MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * self._score(top_candidate)
        )
        high_scoring = {
            wrappers[node]
            for node, score in self._own_points.items()
            if score >= threshold
        }
        signature = best.tag, best.attributes.get("class")

        def is_continuation(sibling: Element) -> bool:
            same_signature = (sibling.tag, sibling.attributes.get("class")) == signature
            is_similar = same_signature and (
                best.tag == "section" or "class" in best.attributes
            )
            is_prose = sibling.tag in PARAGRAPH_TAGS or sibling.tag in LIST_TAGS
            return self.link_density(sibling) <= 0.25 and (
                is_similar or is_prose or sibling in high_scoring
            )

        siblings = (
            element for element in self._page.elements if element.parent is best.parent
        )
        return {best, *filter(is_continuation, siblings)}


def main_text(html: str) -> str:
    """Return the article's blocks in document order, one per line, with whitespace collapsed."""
    page = Page(html, is_noise=_classify_element)
    boilerplate = _find_boilerplate(page)
    blocks = [block for block in page.blocks if block.owner not in boilerplate]
    scores = _ContainerScores(page, blocks)
    content_elements = scores.article()
    for element in page.elements:
        is_menu = (
            element.tag in MENU_CONTAINER_TAGS and scores.link_density(element) > 0.5
        )
        if element.parent in content_elements and not is_menu:
            content_elements.add(element)
    return "\n".join(block.text for block in blocks if block.owner in content_elements)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add or replace ``text`` with each page's `main_text`, or an empty string if it has none.

    Rows are processed independently without a shuffle, so any column may hold nulls or duplicates,
    other columns pass through, and empty input yields empty output. Null HTML is treated as empty.
    Long, deeply nested or malformed HTML is parsed in full. Score ties go to the earlier container.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in byte_slices(batch, CHUNK_BYTES):
                yield pa.array(map(main_text, batch[chunk].to_pylist()), pa.string())

    return pages.withColumn("text", extract(valid_utf8_text(html)))
