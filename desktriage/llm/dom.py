"""A lenient HTML parser that reduces a page to its layout elements and text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Tags grouped by their effect on text extraction: inline, void (no content), or without visible text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist dialog object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))

# Tags and class, id or role names that mark an element as boilerplate. A name must match in full: one or more
# boilerplate keywords, with an optional position prefix and optional container or position suffixes.
_BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
_COMMENT_KEYWORDS = "comments?|repl(?:y|ies)"
_BOILERPLATE_KEYWORDS = (
    "ads?|adverts?|advertisement|banner|breadcrumbs?|complementary|consent|contentinfo|cookies?|footer|header|masthead|"
    "menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|share|sidebar|social|sponsor|"
    f"sponsored|subscribe|widget|{_COMMENT_KEYWORDS}"
)
_POSITION_KEYWORDS = (
    "bottom|global|left|main|page|post|primary|reader|right|secondary|site|top|user"
)
_CONTAINER_KEYWORDS = (
    "area|articles|bar|block|body|box|buttons?|container|content|form|item|links?|list|posts|section|signup|slot|text|"
    "thread|unit|wrap|wrapper"
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    f"(?:(?:{_POSITION_KEYWORDS})[-_]*)?({_BOILERPLATE_KEYWORDS})"
    f"(?:[-_]*(?:{_BOILERPLATE_KEYWORDS}|{_CONTAINER_KEYWORDS}|{_POSITION_KEYWORDS})){{,3}}[-_0-9]*"
)

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)|(/?)([a-z][^\s/>]*)({_ATTRIBUTE_LIST_PATTERN})>?|[!?][^>]*>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")

# Boilerplate levels. FRAME is boilerplate unless it contains the main article; APART is always boilerplate.
CONTENT, FRAME, APART = range(3)


@dataclass(slots=True)
class Element:
    """All elements of a page with the same path of tags and classes from the root, merged under one ``id``."""

    id: int
    parent: Element | None
    tag: str
    is_styled: bool = False
    surrounding: int = CONTENT
    unseen: bool = False
    layout: list[str] = field(default_factory=list)
    n_chars: int = 0
    n_link_chars: int = 0


class Page(NamedTuple):
    """A parsed page: its elements (parents before children) and its text blocks in document order."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]


def hash_to_long(text: str, seed: int = 0) -> int:
    """Hash text to a value that fits a signed 64-bit column."""
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def parse_page(markup: str, site: int) -> Page:
    """Parse any string as HTML. Unmatched end tags are ignored, and unclosed elements end with the page."""
    root = Element(hash_to_long(str(site)), None, "")
    elements, blocks, text_buffer = {root.id: root}, [], []
    current, open_counts, in_link, in_code, nested_spans = (
        root,
        Counter(),
        False,
        False,
        Counter(),
    )

    def flush_block() -> None:
        if (text := " ".join("".join(text_buffer).split())) and not current.unseen:
            blocks.append((current, text))
            current.n_chars += len(text)
        text_buffer.clear()

    def close_element(tag: str) -> None:
        nonlocal current, in_link, in_code
        flush_block()
        closed_tag, in_link, in_code = None, False, False
        while closed_tag != tag:
            closed_tag, current = current.tag, current.parent
            open_counts[closed_tag] -= 1

    tokens = [None, None, None, None, *_MARKUP_PATTERN.split(markup)]
    for is_end_tag, tag, attributes, text in zip(
        tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5], strict=True
    ):
        tag = tag and tag.lower()
        if tag in (None, "html", "head", "body"):
            pass
        elif tag in _VOID_TAGS:
            text_buffer.append("" if tag in _INLINE_TAGS else " ")
        elif tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif is_end_tag:
            in_code = in_code and tag != "code"
            if nested_spans and nested_spans[current.id, tag]:
                nested_spans[current.id, tag] -= 1
            elif open_counts[tag]:
                close_element(tag)
            elif tag not in _INLINE_TAGS:
                text_buffer.append(" ")
        else:
            signature, boilerplate_level, is_hidden = _classify_element(tag, attributes)
            in_code = in_code or tag == "code"
            if (
                in_code
                or open_counts["pre"]
                or tag in HEADING_TAGS
                or tag == "header"
                and (open_counts["article"] or open_counts["main"])
            ):
                boilerplate_level = CONTENT
            if tag in _INLINE_TAGS and not (boilerplate_level or is_hidden):
                nested_spans[current.id, tag] += bool(open_counts[tag])
            elif not (is_hidden and attributes.endswith("/")):
                is_inline = tag in _INLINE_TAGS or tag in _IGNORED_TAGS
                while not is_inline and (
                    current.tag == "p" or current.tag in _IMPLIED_END_TAGS.get(tag, ())
                ):
                    close_element(current.tag)
                flush_block()
                current.layout.append(signature)
                if (element_id := hash_to_long(signature, current.id)) not in elements:
                    elements[element_id] = Element(
                        element_id,
                        current,
                        tag,
                        signature != tag,
                        boilerplate_level,
                        is_hidden or current.unseen,
                    )
                current = elements[element_id]
                open_counts[tag] += 1
                if tag == "main" or tag == "h1" and open_counts["article"]:
                    _mark_as_content(current)
        if text:
            text_buffer.append(html.unescape(text))
            current.n_link_chars += in_link and len(text_buffer[-1].strip())
    flush_block()
    return Page(list(elements.values()), blocks)


def _classify_element(tag: str, attributes: str) -> tuple[str, int, bool]:
    """Return an element's style signature, its boilerplate level and whether it is hidden."""
    tag_level = (
        FRAME
        if tag in ("form", "header")
        else APART if tag in _BOILERPLATE_TAGS else CONTENT
    )
    if not attributes:
        return tag, tag_level, tag in _IGNORED_TAGS
    attrs = {
        name: "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    # Strip digits from ids and long numbers from classes: they are page-specific and do not distinguish styles.
    names = f"{attrs.get('class', '')} {re.sub('[0-9]+', '', attrs.get('id', ''))} {attrs.get('role', '')}"
    names = sorted(re.sub("[0-9]{3,}", "", _STATE_CLASS_PATTERN.sub("", names)).split())
    keywords = [
        match[1] for match in map(_BOILERPLATE_NAME_PATTERN.fullmatch, names) if match
    ]
    boilerplate_level = max(
        [
            tag_level,
            *(
                APART if re.fullmatch(_COMMENT_KEYWORDS, keyword) else FRAME
                for keyword in keywords
            ),
        ]
    )
    is_hidden = (
        tag in _IGNORED_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    return " ".join([tag, *names]), boilerplate_level, is_hidden


def _mark_as_content(element: Element | None) -> None:
    """Mark a ``<main>`` element or article title and its ancestors as content, stopping at the first ``APART``."""
    while element and element.surrounding != APART:
        element.surrounding, element = CONTENT, element.parent
