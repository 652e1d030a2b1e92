"""Split possibly malformed HTML into text blocks and classify each block by its markup."""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple


class Zone(IntEnum):
    """A block's page region, ordered from least to most likely to be article content."""

    HIDDEN = 0
    FURNITURE = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


class Block(NamedTuple):
    """Whitespace-normalised text with its zone and the tag name of its enclosing block element."""

    zone: Zone
    element: str
    text: str


# Outside a marked article, a block with a link density above this threshold is treated as a menu.
MAX_LINK_SHARE = 0.7

# HTML tags grouped by layout or purpose.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = _HEADINGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search"
    " section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCKS,
    "li": {"li"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Words that commonly indicate boilerplate in classes, ids and ARIA roles.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies dialog footer header masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies reply"
    " share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
# Prefixes of modifier classes such as "has-sidebar", which describe the page, not a component.
_MODIFIER_WORDS = frozenset("category has is no tag with".split())

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | [!?][^>]*>?
      | (script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*(?<!/)>.*?(?:</\1[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_WORD_BREAK = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")
_LONGEST_CACHED_TAG = 200


class _Element(NamedTuple):
    name: str
    zone: Zone
    block: str
    # Zone inherited by nested headings. An article's header is boilerplate except for its title.
    heading_zone: Zone
    in_link: bool


def html_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded.

    Unmatched end tags are ignored, and an end tag also closes any unclosed descendants. Outside a
    marked article, blocks with high link density are boilerplate, except for the title.
    """
    blocks = []
    text_parts = []
    link_parts = []
    open_tag_counts = Counter()
    stack = [_Element("", Zone.UNMARKED, "body", Zone.UNMARKED, False)]

    def flush_block() -> None:
        if text := " ".join("".join(text_parts).split()):
            is_menu = link_parts and _is_menu(parent, text, "".join(link_parts))
            blocks.append(
                Block(Zone.FURNITURE if is_menu else parent.zone, parent.block, text)
            )
        text_parts.clear()
        link_parts.clear()

    def close_element(name: str) -> None:
        while open_tag_counts[name]:
            closed_tag = stack.pop().name
            open_tag_counts[closed_tag] -= 1
            if closed_tag == name:
                break

    tokens = iter([*_MARKUP.split(html), None, None, None, None])
    for text, _, slash, name, attributes in zip(*[tokens] * 5, strict=True):
        if text and stack[-1].zone != Zone.HIDDEN:
            parent = stack[-1]
            text_parts.append(_decode_entities(text) if "&" in text else text)
            if parent.in_link:
                link_parts.append(text_parts[-1])
        if name is None:
            continue
        name = name.lower()
        if text_parts and name in _BLOCKS:
            flush_block()
        if slash:
            close_element(name)
        elif name not in _VOID and (name in _BLOCKS or not attributes.endswith("/")):
            if name in _IMPLICITLY_CLOSED_BY.get(stack[-1].block, ()):
                close_element(stack[-1].block)
            open_fn = (
                _open_element_cached
                if len(attributes) <= _LONGEST_CACHED_TAG
                else _open_element
            )
            stack.append(open_fn(stack[-1], name, attributes))
            open_tag_counts[name] += 1
    flush_block()
    return blocks


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))


def _is_menu(element: _Element, text: str, link_text: str) -> bool:
    if element.zone == Zone.ARTICLE or element.block == "h1":
        return False
    return sum(map(str.isalnum, link_text)) > MAX_LINK_SHARE * sum(
        map(str.isalnum, text)
    )


def _open_element(parent: _Element, name: str, attributes: str) -> _Element:
    declared = _declared_zone(name, attributes)
    inherited = parent.heading_zone if name in _HEADINGS else parent.zone
    if declared == Zone.UNMARKED or inherited == Zone.HIDDEN:
        zone = inherited
    elif declared < Zone.UNMARKED:
        zone = declared if name in _BLOCKS else Zone.HIDDEN
    elif inherited == Zone.FURNITURE and declared == Zone.ARTICLE:
        # Teasers and reader comments are often marked up as articles but are still boilerplate.
        zone = inherited
    else:
        zone = max(inherited, declared)
    keeps_title = (
        zone == parent.zone or zone == Zone.FURNITURE and "header" in name + attributes
    )
    heading_zone = (
        parent.heading_zone
        if keeps_title and parent.heading_zone >= Zone.MAIN
        else zone
    )
    if name in _BLOCKS:
        # Reset in_link so an unclosed link doesn't cause later blocks to be classified as menus.
        return _Element(name, zone, name, heading_zone, in_link=False)
    is_link = name == "a" and "href" in attributes.lower()
    return _Element(name, zone, parent.block, heading_zone, parent.in_link or is_link)


_open_element_cached = lru_cache(maxsize=1 << 14)(_open_element)


def _declared_zone(name: str, attributes: str) -> Zone:
    raw_attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    attrs = {key: value.lower() for key, value in raw_attrs.items()}
    if name in ("html", "body"):
        return Zone.UNMARKED
    if (
        name in _NON_PROSE_TAGS
        or "hidden" in attrs
        or _INVISIBLE.search(attrs.get("style", ""))
    ):
        return Zone.HIDDEN
    if "main" in (name, attrs.get("role")):
        return Zone.MAIN
    # Ignore heading ids, which are usually slugs of the heading text.
    label_attrs = ("class", "role") if name in _HEADINGS else ("class", "role", "id")
    labels = (label for key in label_attrs for label in raw_attrs.get(key, "").split())
    if name in _BOILERPLATE_TAGS or any(map(_is_boilerplate_label, labels)):
        return Zone.FURNITURE
    if "article" in (name, attrs.get("role")) or attrs.get("itemprop") == "articlebody":
        return Zone.ARTICLE
    return Zone.UNMARKED


def _is_boilerplate_label(label: str) -> bool:
    words = [word.lower() for word in _WORD_BREAK.split(label.rstrip("0123456789-_"))]
    has_keyword = words[0] in _BOILERPLATE_WORDS or words[-1] in _BOILERPLATE_WORDS
    return has_keyword and _MODIFIER_WORDS.isdisjoint(words)
