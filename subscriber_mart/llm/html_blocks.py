"""Parse a web page into a flat list of text blocks with numeric features."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by role.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby
    s samp small span strike strong sub sup time tt u var""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = frozenset("blockquote p pre".split())
GROUPING_TAGS = frozenset("blockquote dl ol table tbody thead tr ul".split())
AUTO_CLOSE_TAGS = frozenset("a dd dt li td th tr".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords in class, id and role attributes that commonly indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    discussion footer gdpr header login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply respond share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
STATE_KEYWORDS = frozenset("category has is no tag with".split())

# Page regions, ordered from least to most likely to be main text. FURNITURE denotes boilerplate.
FURNITURE, OUTSIDE_ARTICLE, UNMARKED, ARTICLE = range(4)

_ATTRIBUTE_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{8})0*([0-9]{1,8})[0-9]*")


class BlockFeatures(NamedTuple):
    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    region: int
    is_heading: int
    is_paragraph: int
    is_among_most_words: int


@dataclass(eq=False, slots=True)
class _Element:
    """A parsed HTML element.

    ``mark`` is the strongest article signal on the element or its ancestors: 1 for an attribute
    keyword, 2 for ``<main>`` and 3 for ``<article>``.
    """

    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    is_furniture: bool = False
    is_hidden: bool = False
    is_link: bool = False
    mark: int = 0
    has_title: bool = False
    plain_words: float = 0


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element | None


def extract_text_blocks(html: str) -> list[tuple[str, BlockFeatures]]:
    """Return visible text blocks and their features in document order, with whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections and on overly long numeric character references.
    parser.feed(_LONG_CHAR_REF_RE.sub(r"&#\1", html.replace("<![", "<!")))
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    _propagate_boilerplate(parser.elements)

    content_blocks = [block for block in blocks if not block.element.is_furniture]
    words_by_signal = Counter()
    words_by_container = Counter()
    for block in content_blocks:
        non_link_words = block.words * (1 - block.link_density)
        words_by_container[_find_container(block.element)] += non_link_words
        for signal in range(block.element.mark + 1):
            words_by_signal[signal] += non_link_words
    # Ignore article signals that cover at most 5% of the non-link words, such as a teaser's.
    best_signal = max(
        (
            signal
            for signal in words_by_signal
            if 20 * words_by_signal[signal] > words_by_signal[0]
        ),
        default=0,
    )
    largest_container = max(
        words_by_container, key=words_by_container.get, default=None
    )

    def classify_region(element: _Element) -> int:
        if element.is_furniture:
            return FURNITURE
        if element.mark < best_signal:
            return OUTSIDE_ARTICLE
        return ARTICLE if element.mark else UNMARKED

    def build_features(
        prev_block: _Block, block: _Block, next_block: _Block
    ) -> BlockFeatures:
        text_stats = (
            x
            for b in (block, prev_block, next_block)
            for x in (b.words, b.link_density)
        )
        element = block.element
        flags = (
            element.tag in HEADING_TAGS,
            element.tag in PARAGRAPH_TAGS,
            _find_container(element) is largest_container,
        )
        return BlockFeatures(*text_stats, classify_region(element), *map(int, flags))

    sentinel = _Block("", 0, 0.0, None)
    block_features = map(
        build_features, [sentinel, *blocks], blocks, [*blocks[1:], sentinel]
    )
    return [
        (block.text, features)
        for block, features in zip(blocks, block_features, strict=True)
    ]


def _find_container(element: _Element) -> _Element | None:
    container = element.parent
    return (
        container.parent if container and container.tag in GROUPING_TAGS else container
    )


def _propagate_boilerplate(elements: list[_Element]) -> None:
    """Propagate the boilerplate flag down the tree, exempting wrappers of the title and most words."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.plain_words += element.plain_words
        element.parent.has_title |= element.has_title
    for element in descendants:
        has_main_content = (
            element.has_title and 2 * element.plain_words > root.plain_words
        )
        is_wrapper = has_main_content and element.tag != "header"
        element.is_furniture = element.parent.is_furniture or (
            element.is_furniture > is_wrapper
        )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.current = _Element("")
        self.current.block = self.current
        self.elements, self.blocks = [self.current], []
        self.open_tags = Counter()
        self.pieces, self.linked_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.pieces.append(" ")
            return
        is_block = (
            tag not in INLINE_TAGS
            and tag not in NON_TEXT_TAGS
            and not self._in_object()
        )
        if is_block and self.current.block.tag == "p":
            self.handle_endtag("p")
        if tag in AUTO_CLOSE_TAGS and tag in (self.current.tag, self.current.block.tag):
            self.handle_endtag(tag)
        if is_block:
            self.end_block()

        parent, attributes = self.current, dict(attrs)
        tokens = (
            _tokenize_attributes(attributes)
            if attrs and tag not in ("html", "body")
            else frozenset()
        )
        is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(
            tokens
        )
        if parent.mark > 1 and (
            tag == "header" or tokens & BOILERPLATE_KEYWORDS == {"header"}
        ):
            is_boilerplate = False
        article_signal = {"article": 3, "main": 2}.get(tag) or int(
            not ARTICLE_KEYWORDS.isdisjoint(tokens)
        )
        is_hidden = tag in NON_TEXT_TAGS or bool(attrs) and _is_hidden(attributes)
        self.current = _Element(
            tag,
            parent,
            parent.block,
            is_furniture=is_boilerplate and is_block,
            is_hidden=parent.is_hidden or is_hidden,
            is_link=parent.is_link or (tag == "a" and "href" in attributes),
            mark=max(article_signal * is_block, parent.mark),
            has_title=tag in ("h1", "main"),
        )
        if is_block:
            self.current.block = self.current
        self.elements.append(self.current)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the element and any unclosed descendants. Unmatched end tags are ignored."""
        target_depth = self.open_tags[tag] - 1
        while 0 <= target_depth < self.open_tags[tag]:
            if self.current.block is self.current:
                if tag in INLINE_TAGS and tag != "a":
                    return
                self.end_block()
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent

    def handle_data(self, data: str) -> None:
        if not self.current.is_hidden:
            self.pieces.append(data)
            if self.current.is_link:
                self.linked_chars += sum(map(len, data.split()))

    def end_block(self) -> None:
        if self.pieces and (words := "".join(self.pieces).split()):
            text = " ".join(words)
            link_density = self.linked_chars / (len(text) - len(words) + 1)
            # Count at least one word per ten characters to handle languages written without spaces.
            word_count = max(len(words), len(text) // 10)
            self.current.block.plain_words += word_count * (1 - link_density)
            self.blocks.append(
                _Block(text, word_count, link_density, self.current.block)
            )
        self.pieces, self.linked_chars = [], 0

    def _in_object(self) -> bool:
        return self.current.is_hidden and any(
            self.open_tags[tag] for tag in NON_TEXT_TAGS
        )


def _tokenize_attributes(attributes: dict[str, str | None]) -> frozenset[str]:
    """Tokenize the class, id and role attributes, skipping state modifiers such as ``has-sidebar``."""
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    token_lists = (
        [token.lower() for token in _ATTRIBUTE_TOKEN_RE.findall(name)] for name in names
    )
    return frozenset().union(
        *(tokens for tokens in token_lists if STATE_KEYWORDS.isdisjoint(tokens))
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return "hidden" in attributes or "display:none" in style
