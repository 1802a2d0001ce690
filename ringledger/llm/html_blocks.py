"""Split HTML into text blocks and classify each block by its enclosing elements.

Like a browser, the parser tolerates malformed markup: unclosed tags, duplicate end tags and tags truncated
at the end of the input. It runs in linear time regardless of nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum
from html import unescape
from itertools import count


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Block-level elements, which delimit text blocks.
_BLOCK_TAGS = _parse_name_set("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""")
_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_CONTAINER_TAGS = _parse_name_set("article div main section")
# Elements without content.
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
# Elements whose content is not parsed as markup, and elements whose content is not readable text.
_RAW_TEXT_TAGS = _parse_name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_IGNORED_TAGS = _parse_name_set(
    "audio button canvas datalist object select svg template video"
)
# Elements implicitly closed by the next start tag with the same name.
_IMPLICITLY_CLOSED_TAGS = _parse_name_set("a dd dt li p td th tr")

# Tags and class, id or role keywords that identify boilerplate or article content.
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer form header menu nav")
_BOILERPLATE_KEYWORDS = _parse_name_set("""
    ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""")
_ARTICLE_TAGS = _parse_name_set("article main")
_ARTICLE_KEYWORDS = _parse_name_set("article articlebody entry post story")

_TAG_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Eight digits already exceed the Unicode range, and thousands would exceed Python's int conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Modifier classes such as "has-sidebar" or "tag-social" describe a property of an element, not its role.
_MODIFIER_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")


class Region(Enum):
    """The type of a page region, inferred from its markup."""

    UNMARKED = "unmarked"
    ARTICLE = "article"
    ARTICLE_HEADER = "article header"
    FURNITURE = "furniture"
    UNREAD = "unread"


@dataclass(frozen=True, slots=True)
class Block:
    """A non-empty run of text between block-level tags, with whitespace collapsed.

    Blocks share a ``container`` id if they have the same nearest div, section, article or main ancestor.
    """

    text: str
    link_density: float
    is_heading: bool
    region: Region
    container: int | None


def split_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in document order, with character references decoded."""
    state, pos = _ParserState(), 0
    while tag := _TAG_PATTERN.search(html, pos):
        state.add_text(html[pos : tag.start()])
        pos = tag.end()
        is_end_tag, name, attributes = tag.groups("")
        name = name.lower()
        if is_end_tag:
            state.close(name)
        elif name in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{name}[\s/>]", re.IGNORECASE).search(html, pos)
            pos = end_tag.start() if end_tag else len(html)
        elif name:
            state.open(name, attributes)
    state.add_text(html[pos:])
    state.end_block()
    return state.blocks


class _ParserState:
    """Tracks the stack of open elements and the current text block during parsing."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open: list[tuple[str, Region]] = [("", Region.UNMARKED)]
        self._open_count: Counter[str] = Counter()
        self._open_blocks = [""]
        self._open_containers: list[int | None] = [None]
        self._container_numbers = count()
        self._runs: list[tuple[str, bool]] = []
        self._region: Region | None = None
        self._follows_break = False

    def add_text(self, text: str) -> None:
        region = self._open[-1][1]
        if not text or region is Region.UNREAD:
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
        if text.strip():
            self._region, self._follows_break = region, False
        self._runs.append((text, self._open_count["a"] > 0))

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            if self._follows_break:
                self.end_block()
            self.add_text(" ")
            self._follows_break = True
        if name in _BLOCK_TAGS:
            self.end_block()
            if self._open_blocks[-1] == "p":
                self.close("p")
        if name in _IMPLICITLY_CLOSED_TAGS and name in ("a", self._open_blocks[-1]):
            self.close(name)
        if name in _VOID_TAGS or (attributes.endswith("/") and name != "a"):
            return
        self._open.append((name, _classify_region(name, attributes, self._open[-1][1])))
        self._open_count[name] += 1
        if name in _BLOCK_TAGS:
            self._open_blocks.append(name)
        if name in _CONTAINER_TAGS:
            self._open_containers.append(next(self._container_numbers))

    def close(self, name: str) -> None:
        if name == "p":
            self.end_block()
        target_count = self._open_count[name] - 1
        while self._open_count[name] > target_count >= 0:
            closed_tag, _ = self._open.pop()
            self._open_count[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
                self._open_blocks.pop()
            if closed_tag in _CONTAINER_TAGS:
                self._open_containers.pop()

    def end_block(self) -> None:
        if self._region:
            words = "".join(text for text, _ in self._runs).split()
            link_words = "".join(
                text for text, is_link in self._runs if is_link
            ).split()
            link_density = (
                sum(map(len, link_words)) / sum(map(len, words)) if link_words else 0.0
            )
            is_heading = self._open_blocks[-1] in _HEADING_TAGS
            container = self._open_containers[-1]
            self.blocks.append(
                Block(
                    " ".join(words), link_density, is_heading, self._region, container
                )
            )
        self._runs, self._region = [], None


def _classify_region(name: str, attributes: str, parent_region: Region) -> Region:
    keywords, is_hidden = (
        _parse_attribute_hints(attributes)
        if attributes and name not in ("html", "body")
        else (frozenset(), False)
    )
    if parent_region is Region.UNREAD or name in _IGNORED_TAGS or is_hidden:
        return Region.UNREAD
    if name == "main":
        return Region.ARTICLE
    if parent_region in (Region.FURNITURE, Region.ARTICLE_HEADER):
        return parent_region
    if (
        boilerplate_hints := keywords & _BOILERPLATE_KEYWORDS
        | {name} & _BOILERPLATE_TAGS
    ):
        if name not in _BLOCK_TAGS:
            return Region.UNREAD
        return (
            Region.ARTICLE_HEADER
            if parent_region is Region.ARTICLE and boilerplate_hints == {"header"}
            else Region.FURNITURE
        )
    is_article = name in _ARTICLE_TAGS or (
        name in ("div", "section") and keywords & _ARTICLE_KEYWORDS
    )
    return Region.ARTICLE if is_article else parent_region


def _parse_attribute_hints(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in an element's class, id, role and itemprop attributes, and whether it is hidden."""
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    hint_text = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return (
        frozenset(re.findall("[a-z]+", _MODIFIER_PATTERN.sub("", hint_text))),
        is_hidden,
    )
