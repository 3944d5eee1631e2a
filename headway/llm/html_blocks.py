"""Split an HTML page into blocks of visible text with a single-pass parser that tolerates malformed markup."""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple

from xxhash import xxh64_intdigest

# HTML tags grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
CODE_TAGS = frozenset("code pre samp".split())

# Keywords in a class, id or role that always indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog newsletter pagination popup promo replies reply subscribe".split()
)
# Keywords that usually indicate boilerplate, but also appear on whole-page wrappers and article sections.
WEAK_BOILERPLATE_KEYWORDS = frozenset(
    "alert banner footer header masthead menu modal nav navbar navigation notice related share sidebar social sponsor"
    " sponsored".split()
)
# Keywords that describe an element's layout rather than its topic.
LAYOUT_KEYWORDS = frozenset(
    "area article articles bar block bottom box button buttons container content icons inline inner item items left"
    " link links list media news panel post posts right section stories this tools top widget wrap wrapper".split()
)

_MARKUP = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
           | !--(?:-?> | .*?(?:--!?> | \Z))
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
# Modifiers like "has-sidebar", "category-social" and "comments-open" describe layout, topic or state, not a component.
_MODIFIER_CLASS = re.compile(
    r"\b(?:has|no|with|without)[-_]\S+ | (?<!\S)(?:category|tag)-\S+ | \bcomments[-_](?:open|closed)\b",
    re.VERBOSE,
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")


class ContentZone(IntEnum):
    """Markup-based classification of a block, ordered from least to most likely to be main text."""

    UNSEEN = 0
    FURNITURE = 1
    FORM = 2
    UNMARKED = 3
    MAIN = 4
    ARTICLE = 5


class Block(NamedTuple):
    """Text between two block-level tags, with its tag path hash and link density.

    `doubts` is the number of enclosing elements that match `WEAK_BOILERPLATE_KEYWORDS`.
    """

    text: str
    path: int
    zone: ContentZone
    doubts: int
    link_share: float


class _Element(NamedTuple):
    tag: str
    path: int
    zone: ContentZone
    doubts: int
    in_link: bool
    in_code: bool


def split_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position, (closing, tag, attributes) = markup.end(), markup.groups()
        if not tag:
            continue
        if closing:
            parser.close(tag.lower())
        elif tag.lower() not in RAW_TAGS:
            parser.open(tag.lower(), attributes)
        elif not attributes.endswith("/"):
            position = _RAW_END_TAG_PATTERNS[tag.lower()].search(page, position).end()
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open elements and accumulates the text of the current block."""

    def __init__(self) -> None:
        self.blocks = []
        self.parts = []
        self.linked_chars = 0
        self.stack = [_Element("", 0, ContentZone.UNMARKED, 0, False, False)]
        self.open_tags = Counter()
        self.owner = self.stack[0]

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag != "br":
                self.close("p")
        if (
            tag == "a"
            or tag in ("dd", "dt", "li", "td", "th")
            and self.stack[-1].tag == tag
        ):
            self.close(tag)
        if tag in VOID_TAGS or tag in NON_TEXT_TAGS and attributes.endswith("/"):
            return
        parent = self.stack[-1]
        path = xxh64_intdigest(tag, parent.path) if tag in BLOCK_TAGS else parent.path
        zone, has_weak_keyword = _classify_element(
            tag, attributes, parent.zone, parent.in_code
        )
        in_link = parent.in_link or tag == "a"
        in_code = parent.in_code or tag in CODE_TAGS
        self.stack.append(
            _Element(
                tag, path, zone, parent.doubts + has_weak_keyword, in_link, in_code
            )
        )
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self.open_tags.get(tag) and closed_tag != tag:
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1

    def add_text(self, raw_text: str) -> None:
        if self.stack[-1].zone != ContentZone.UNSEEN:
            self.owner = self.stack[-1]
            self.parts.append(html.unescape(raw_text))
            self.linked_chars += (
                len(self.parts[-1].strip()) if self.owner.in_link else 0
            )

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            link_density = min(self.linked_chars / len(text), 1)
            self.blocks.append(
                Block(
                    text,
                    self.owner.path,
                    self.owner.zone,
                    self.owner.doubts,
                    link_density,
                )
            )
        self.parts, self.linked_chars = [], 0


@functools.lru_cache(maxsize=1024)
def _classify_element(
    tag: str, attributes: str, around: ContentZone, in_code: bool
) -> tuple[ContentZone, bool]:
    """Return an element's zone and whether it has a weak boilerplate keyword, given its parent's zone `around`."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    role, style, itemprop = (
        attrs.get(name, "").lower() for name in ("role", "style", "itemprop")
    )
    if (
        "hidden" in attrs
        or "display:none" in style.replace(" ", "")
        or around == ContentZone.UNSEEN
        or tag in NON_TEXT_TAGS
    ):
        return ContentZone.UNSEEN, False
    if "main" in (tag, role):
        return max(around, ContentZone.MAIN), False

    # Classes inside a code listing are for syntax highlighting, so ignore them.
    word_sets = (
        [] if in_code or tag in ("html", "body") else _tokenise_attributes(attrs)
    )
    # Keep an article's own header because it contains the title.
    exempt = {"header"} if around == ContentZone.ARTICLE else set()
    is_boilerplate = tag in BOILERPLATE_TAGS - exempt or any(
        words & BOILERPLATE_KEYWORDS for words in word_sets
    )
    # Within an article, a name such as "related-work" is a section topic rather than a sign of boilerplate.
    candidates = [
        words
        for words in word_sets
        if around != ContentZone.ARTICLE
        or words <= WEAK_BOILERPLATE_KEYWORDS | LAYOUT_KEYWORDS
    ]
    has_weak_keyword = any(
        words & WEAK_BOILERPLATE_KEYWORDS - exempt for words in candidates
    )
    if is_boilerplate or has_weak_keyword and tag not in BLOCK_TAGS:
        return ContentZone.FURNITURE if tag in BLOCK_TAGS else ContentZone.UNSEEN, False
    # Some sites wrap the whole page in a form, so an article within a form still counts as an article.
    if tag == "form":
        return min(around, ContentZone.FORM), has_weak_keyword
    is_article = "article" in (tag, role) or itemprop == "articlebody"
    return (
        ContentZone.ARTICLE
        if is_article and around != ContentZone.FURNITURE
        else around
    ), has_weak_keyword


def _tokenise_attributes(attrs: dict[str, str]) -> list[set[str]]:
    """Return one set of words for each of an element's class, id and role names."""
    names = _CAMEL_CASE_BOUNDARY.sub(
        "-", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    ).lower()
    return [
        set(re.findall("[a-z]+", name))
        for name in _MODIFIER_CLASS.sub("", names).split()
    ]
