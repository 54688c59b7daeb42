"""Parses possibly malformed HTML into text blocks and an element tree, and classifies elements by their markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

# Matches comments, non-content elements, tags and declarations. Unclosed constructs extend to the end of the input.
MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_PART_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Modifier classes such as "has-sidebar" and "category-social" describe an element's contents or topic, not its role.
MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|category|tag)[-_]\S+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{20,};?")

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section td".split()
)
OTHER_BLOCK_TAGS = """address blockquote br caption dd details dl dt fieldset figcaption figure hr li ol p pre summary table
    th tr ul"""
BLOCK_TAGS = HEADING_TAGS | CONTAINER_TAGS | frozenset(OTHER_BLOCK_TAGS.split())
WRAPPER_TAGS = frozenset("article div form section table td".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form iframe menu nav select svg".split()
)

# Keywords in a class, id or role that mark an element as boilerplate, a header, or content.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disqus foot footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing side sidebar social sponsor sponsored
    subscribe topbar widget""".split()
)
HEADER_NAMES = frozenset("head header".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element.

    `label` is its tag and classes. `block` and `container` are the nearest ancestors of each kind, including itself.
    """

    tag: str
    label: str
    parent: "Element | None"
    block: "Element | None" = None
    container: "Element | None" = None
    is_furniture: bool = False
    is_article: bool = False
    in_content: bool = False
    # The element spans the block indices [first, end).
    first: int = 0
    end: int = 0

    def containers(self) -> Iterator["Element"]:
        """Yield the enclosing containers, innermost first."""
        element = self
        while element:
            yield element.container
            element = element.container.parent


@dataclass(frozen=True, slots=True)
class Block:
    """Decoded, whitespace-normalized text with its link density and the tags seen since the previous block."""

    text: str
    link_share: float
    markup: str
    element: Element


class Page:
    def __init__(self, html: str):
        root = Element("", "", None)
        root.block = root.container = root
        self.blocks: list[Block] = []
        self.elements = [root]
        self._current, self._open = root, Counter()
        self._pieces = []
        self._link_chars = 0
        self._tags = []

        offset = 0
        for match in MARKUP_PATTERN.finditer(html):
            if match.start() > offset:
                self._add_text(html[offset : match.start()])
            offset = match.end()
            _, slash, tag, attributes = match.groups()
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[offset:])
        self._end_block()
        while self._current:
            self._current.end, self._current = len(self.blocks), self._current.parent

    def furniture(self) -> list[bool]:
        """Return a mask of the blocks whose markup identifies them as boilerplate.

        A wrapper element that contains both a title and most of the text is never flagged, regardless of its name.
        """
        mask = [False] * len(self.blocks)
        total_chars = sum(len(block.text) for block in self.blocks)
        for element in self.elements:
            if (
                element.is_furniture
                and element.first < element.end
                and not mask[element.first]
            ):
                element_blocks = self.blocks[element.first : element.end]
                has_title = any(
                    block.element.block.tag == "h1" for block in element_blocks
                )
                has_most_text = (
                    2 * sum(len(block.text) for block in element_blocks) > total_chars
                )
                if not (has_title and has_most_text and element.tag in WRAPPER_TAGS):
                    mask[element.first : element.end] = [True] * len(element_blocks)
        return mask

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(OVERLONG_CHAR_REF_PATTERN.sub("�", text))
        self._pieces.append(text)
        if self._open["a"]:
            self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_density = min(self._link_chars / len(text), 1.0)
                self.blocks.append(
                    Block(text, link_density, " ".join(self._tags), self._current)
                )
                self._tags = []
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if tag != "br":
                self._close("p")
            if tag in IMPLICITLY_CLOSED_TAGS and self._current.block.tag == tag:
                self._close(tag)
        if tag in VOID_TAGS or (tag not in BLOCK_TAGS and attributes.endswith("/")):
            self._tags.append(f"<{tag}>")
            return
        element = _build_element(tag, attributes, self._current)
        if element.is_furniture:
            self._end_block()
        element.first = len(self.blocks)
        self.elements.append(element)
        self._tags.append(f"<{element.label}>")
        self._current = element
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        self._close(tag)
        self._tags.append(f"</{tag}>")

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        remaining = self._open[tag] - 1
        while 0 <= remaining < self._open[tag]:
            element = self._current
            if element.is_furniture or element.block is element:
                self._end_block()
            element.end, self._current = len(self.blocks), element.parent
            self._open[element.tag] -= 1


def _build_element(tag: str, attribute_text: str, parent: Element) -> Element:
    element = Element(
        tag,
        tag,
        parent,
        parent.block,
        parent.container,
        tag in BOILERPLATE_TAGS,
        tag == "article",
    )
    if tag in BLOCK_TAGS:
        element.block = element
    if tag in CONTAINER_TAGS:
        element.container = element
    element.in_content = parent.in_content or tag in CONTENT_NAMES
    is_header = tag == "header"
    if attribute_text and tag not in ("html", "body", "main"):
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        element.is_furniture |= "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        if tag in BLOCK_TAGS:
            classes = attributes.get("class", "").split()
            names = MODIFIER_CLASS_PATTERN.sub(
                "",
                " ".join(
                    [*classes, attributes.get("id", ""), attributes.get("role", "")]
                ),
            )
            words = (
                {word.lower() for word in NAME_PART_PATTERN.findall(names)}
                if tag not in HEADING_TAGS
                else set()
            )
            element.label = ".".join([tag, *classes])
            element.in_content |= not words.isdisjoint(CONTENT_NAMES)
            element.is_furniture |= not words.isdisjoint(BOILERPLATE_NAMES)
            element.is_article |= attributes.get("role") == "article"
            is_header |= not words.isdisjoint(HEADER_NAMES)
    # Keep headers inside the content area, since they hold the article title.
    element.is_furniture |= is_header and not element.in_content
    return element
