"""Extract text lines from HTML and classify each line by its surrounding markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple


class LineRole(IntEnum):
    """Markup-based classification of a line. ``FURNITURE`` denotes boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    ARTICLE = 2


# HTML tags, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Keywords in a class, id or role attribute that indicate menus, notices, ads and comments.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
_STATE_WORDS = frozenset("category has is no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1[^>]*+>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")


class _Element(NamedTuple):
    """An open element. ``zone`` is 2 inside an article, 1 inside the main content, otherwise 0."""

    name: str
    furniture: bool = False
    zone: int = 0
    prose: bool = False
    in_form: bool = False


def extract_text_lines(html: str) -> list[tuple[str, LineRole]]:
    """Return each visible text block and its role, in document order.

    Entities are decoded and whitespace is collapsed. Malformed markup is handled much as in a
    browser: unclosed elements end with their parent, unmatched end tags are ignored, and a ``<``
    that does not start a tag is treated as text.
    """
    stack, open_counts = [_Element("")], Counter()
    blocks: list[tuple[str, _Element]] = []
    fragments: list[str] = []
    block_element = stack[0]

    def flush_block() -> None:
        if line := " ".join("".join(fragments).split()):
            blocks.append((line, block_element))
        fragments.clear()

    parts = iter([*_MARKUP.split(html), None, None, None, None])
    for text, _, slash, tag, attributes in zip(*[parts] * 5):
        if text:
            if fragments and stack[-1].furniture != block_element.furniture:
                flush_block()
            block_element = stack[-1]
            fragments.append(_decode_entities(text))
        if not tag:
            continue
        tag = tag.lower()
        if fragments and tag not in _INLINE_TAGS:
            flush_block()
        if tag in _VOID_TAGS:
            continue
        end_tag = tag if slash else _implied_end_tag(tag, stack, open_counts)
        while open_counts[end_tag]:
            closed_tag = stack.pop().name
            open_counts[closed_tag] -= 1
            if closed_tag == end_tag:
                break
        if (
            not slash
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            stack.append(_open_element(tag, attributes, stack[-1]))
            open_counts[tag] += 1
    flush_block()

    page_zone = max(
        (element.zone for _, element in blocks if not element.furniture), default=0
    )
    return [(line, _infer_role(element, page_zone)) for line, element in blocks]


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric references to stay within Python's integer parsing limit. Nine digits
    # already exceed the maximum code point.
    return unescape(re.sub(r"&#0*([0-9]{1,9})[0-9]*", r"&#\1", text))


def _implied_end_tag(
    tag: str, stack: list[_Element], open_counts: Counter
) -> str | None:
    if open_counts["p"] and tag not in _INLINE_TAGS:
        return "p"
    return tag if tag in _SIBLING_CLOSED_TAGS and stack[-1].name == tag else None


def _open_element(tag: str, attributes: str, parent: _Element) -> _Element:
    zone = 2 if tag == "article" else 1 if tag == "main" else 0
    is_boilerplate = tag in _BOILERPLATE_TAGS or tag == "header" and parent.zone < 2
    if attributes and not parent.furniture and tag not in ("html", "body"):
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        zone = zone or {"article": 2, "main": 1}.get(attrs.get("role"), 0)
        is_boilerplate = is_boilerplate or _has_boilerplate_marker(attrs)
    # Wrappers around <main> and forms around the article are just page layout, so the content
    # does not inherit their boilerplate status.
    is_boilerplate = is_boilerplate or parent.furniture and tag != "main"
    in_form = tag == "form" or parent.in_form and not zone
    is_prose = parent.prose or tag in _PROSE_TAGS
    return _Element(tag, is_boilerplate, max(parent.zone, zone), is_prose, in_form)


def _has_boilerplate_marker(attrs: dict[str, str]) -> bool:
    if (
        "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    ):
        return True
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    for name in names:
        words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        if words & _BOILERPLATE_WORDS and not words & _STATE_WORDS:
            return True
    return False


def _infer_role(element: _Element, page_zone: int) -> LineRole:
    if element.furniture or element.in_form:
        return LineRole.FURNITURE
    if element.zone < page_zone:
        return LineRole.UNMARKED if element.name == "h1" else LineRole.FURNITURE
    return (
        LineRole.ARTICLE if element.zone == 2 and element.prose else LineRole.UNMARKED
    )
