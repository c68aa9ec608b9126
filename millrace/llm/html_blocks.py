"""Split a web page into text blocks in linear time, even when the HTML is malformed."""

import html
import re
from collections import Counter
from collections.abc import Container
from typing import NamedTuple

# Page zones inferred from the markup, from least to most likely to be main content.
CHROME, FORM, PAGE, MAIN, ARTICLE = range(5)

# HTML elements grouped by layout role.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hr legend li main menu nav ol p pre section summary"
    " table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav object select svg".split()
)

# Tokens in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation"
    " newsletter notice popup promo related replies share sidebar social sponsored".split()
)

# Tokens that distinguish an article header from a site header.
_ARTICLE_NAMES = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""
      <!--.*?(?:-->|\Z)
    | <(?P<unread>iframe|noscript|script|style|template|textarea|title)(?=[\s>])
        .*?(?:</(?P=unread)\s*+>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LAYOUT_FLAG = re.compile(r"\b(?:category|has|no|tag|with)[-_A-Z]\S+")
_NAME = re.compile("[A-Za-z0-9]+")
_CAMEL_CASE = re.compile("[A-Za-z][a-z]++(?:[A-Z][a-z]{2,}+)+")
_CAMEL_PART = re.compile("[A-Z]?[a-z]+")

# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """Text between two block boundaries.

    Sibling blocks have the same ``parent``. ``depth`` is the number of elements enclosing this
    block, and ``shared_depth`` is how many of those also enclose the previous block.
    """

    text: str
    link_density: float
    zone: int
    parent: int
    tag: str
    depth: int
    shared_depth: int

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADINGS


class _Element(NamedTuple):
    """An open element, with offsets for itself, its innermost block and that block's parent."""

    tag: str
    zone: int
    place: int
    block_tag: str
    block_zone: int
    block: int
    parent: int


def split_blocks(page: str, *, trust_headline: bool = False) -> list[Block]:
    """Return the blocks in document order, with entities decoded and whitespace collapsed.

    Args:
        trust_headline: Treat the ancestors of an ``h1`` as plain wrappers, even if they are forms
            or have boilerplate names. This parses the page twice.
    """
    reader = _parse_page(page, ())
    return (
        _parse_page(page, reader.around_headline) if trust_headline else reader
    ).blocks


def _parse_page(page: str, wrapper_offsets: Container[int]) -> "_Reader":
    reader, offset = _Reader(wrapper_offsets), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > offset:
            reader.add_text(page[offset : markup.start()])
        offset = markup.end()
        if markup["closing"]:
            reader.close(markup["tag"].lower())
        elif markup["tag"]:
            reader.open(markup["tag"].lower(), markup["attributes"], offset)
    reader.add_text(page[offset:])
    reader.end_block()
    return reader


class _Reader:
    def __init__(self, wrapper_offsets: Container[int]):
        self.blocks: list[Block] = []
        self.around_headline: set[int] = set()
        self._wrappers = wrapper_offsets
        self._stack = [_Element("", PAGE, 0, "", PAGE, 0, 0)]
        self._shared_depth = 0
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        """Append text to the current block, skipping inline boilerplate (buttons, hidden spans)."""
        if self._stack[-1].zone == CHROME != self._stack[-1].block_zone:
            return
        text = (
            html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
        )
        self._parts.append(text)
        self._after_break = self._after_break and not text.strip()
        if self._open["a"]:
            self._link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1]
            link_density = self._link_chars / len(text)
            position = (
                element.parent,
                element.block_tag,
                len(self._stack),
                self._shared_depth,
            )
            self.blocks.append(Block(text, link_density, element.block_zone, *position))
            self._shared_depth = len(self._stack)
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str, offset: int) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS and self._open["p"]:
            self.close("p")
        if tag in _CLOSED_BY_SIBLING and tag in (
            self._stack[-1].tag,
            self._stack[-1].block_tag,
        ):
            self.close(tag)
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        parent = self._stack[-1]
        zone = _classify_zone(tag, attributes, parent.zone, offset in self._wrappers)
        block_fields = (
            (tag, zone, offset, parent.block) if tag in _BLOCK_TAGS else parent[3:]
        )
        self._stack.append(_Element(tag, zone, offset, *block_fields))
        self._open[tag] += 1
        if tag == "h1":
            self._note_headline()

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            self._shared_depth = min(self._shared_depth, len(self._stack))
            if closed_tag == tag:
                break

    def _note_headline(self) -> None:
        for element in reversed(self._stack):
            if element.place in self.around_headline:
                break
            self.around_headline.add(element.place)


def _classify_zone(
    tag: str, attributes: str, parent_zone: int, is_wrapper: bool
) -> int:
    if tag in ("html", "body"):
        return parent_zone
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in attrs or "display:none" in attrs.get("style", "").lower().replace(
        " ", ""
    ):
        return CHROME
    if "main" in (tag, attrs.get("role", "").lower()):
        return max(parent_zone, MAIN)
    # Ignore a heading's id: it comes from the title, so it may contain any word.
    label_attrs = ("class", "role") if tag in _HEADINGS else ("class", "id", "role")
    labels = (
        ""
        if is_wrapper
        else " ".join(attrs[name] for name in label_attrs if name in attrs)
    )
    names = {tag, *_tokenize_class_names(labels)}
    is_page_header = (
        "header" in names and parent_zone < MAIN and not names & _ARTICLE_NAMES
    )
    if (
        parent_zone == CHROME
        or tag in _BOILERPLATE_TAGS
        or names & _BOILERPLATE_NAMES
        or is_page_header
    ):
        return CHROME
    if tag == "article" or attrs.get("itemprop", "").lower() == "articlebody":
        return ARTICLE
    return FORM if tag == "form" and not is_wrapper else parent_zone


def _tokenize_class_names(labels: str) -> list[str]:
    """Split class names into lowercase tokens, including camelCase names and their parts."""
    tokens = _NAME.findall(_LAYOUT_FLAG.sub("", labels))
    camel_parts = _CAMEL_PART.findall(" ".join(filter(_CAMEL_CASE.fullmatch, tokens)))
    return [token.lower() for token in tokens + camel_parts]
