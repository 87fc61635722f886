"""Split an HTML page into text blocks, each linked to its containing element. Accepts any string as input."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level tags for text structure and for page layout. Both kinds delimit text blocks.
TEXT_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody td tfoot th "
    "thead tr ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section".split()
)

# Elements whose content is not rendered as text. Opaque elements run to their end tag, matched by a per-tag pattern.
# Embedded content also ends when its parent closes. Some tags of both kinds can nest inside themselves.
_OPAQUE_TAGS = "script style template textarea"
_OPAQUE_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?=[\s/>])([^<>]*+)>?", re.IGNORECASE)
    for tag in _OPAQUE_TAGS.split()
}
_EMBEDDED_CONTENT_TAGS = frozenset(
    "audio canvas datalist iframe noscript object select svg title video".split()
)
_NESTING_TAGS = frozenset("object svg template".split())

# Inline elements whose text belongs to a form.
_CONTROL_TAGS = frozenset("button label legend".split())

# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Class and id keywords that identify ads.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement adverts promo sponsor sponsored".split()
)

# Optional end tags: maps each start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Matches a comment, a tag with its attributes, or a declaration. If unclosed, each runs to the end of the page.
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|"
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""\shidden(?:=|\s*/?$|\s+[\w-]+=)|aria-hidden\s*=\s*["']?true|display\s*:\s*none"""
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """An HTML element with lowercase ``classes``, ``id`` and ``names`` (the classes, id and role combined)."""

    tag: str
    parent: "Element | None"
    classes: str = ""
    id: str = ""
    names: str = ""


class Block(NamedTuple):
    """Decoded, whitespace-normalized text with its nearest block-level element and the length of its link text."""

    text: str
    element: Element
    link_length: int

    @property
    def ends_sentence(self) -> bool:
        return self.text[-1] in ".!?。！？"


def split_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block-level elements, starting with a synthetic body root, and the non-empty text blocks, in order.

    A single ``<br>`` is whitespace, and two in a row end a block. Unmatched end tags are ignored. Text in form
    controls and in inline elements that are hidden or marked as ads is skipped until the element or its block ends.
    A custom element, such as 'site-header', is treated as inline within text and as a layout element elsewhere.
    """
    elements = [Element("body", None)]
    current, open_tags = elements[0], Counter()
    blocks, fragments, link_length = [], [], 0
    in_link = after_break = has_text = False
    ignored_tag, ignored_depth, unclosed_until = "", 0, 0

    def flush_block() -> None:
        nonlocal link_length, has_text
        if text := " ".join("".join(fragments).split()):
            blocks.append(Block(text, current, min(link_length, len(text))))
        fragments.clear()
        link_length, has_text = 0, False

    def close_element() -> str:
        nonlocal current
        tag, current = current.tag, current.parent
        open_tags[tag] -= 1
        return tag

    pos = 0
    while pos < len(html):
        markup = _MARKUP_PATTERN.search(html, pos)
        text, pos = (
            (html[pos : markup.start()], markup.end())
            if markup
            else (html[pos:], len(html))
        )
        if text and not ignored_depth:
            fragments.append(
                unescape(_OVERSIZED_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            link_length += len(fragments[-1].strip()) if in_link else 0
            after_break, has_text = (
                after_break and text.isspace(),
                has_text or not text.isspace(),
            )
        if not markup or not markup[2]:
            continue
        is_end_tag, tag, attributes = markup[1], markup[2].lower(), markup[3]
        in_text = has_text or ignored_depth or current.tag in TEXT_TAGS
        is_custom_block = "-" in tag and (
            open_tags[tag] if is_end_tag else not (in_text or attributes.endswith("/"))
        )
        if tag in TEXT_TAGS or tag in _LAYOUT_TAGS or is_custom_block:
            flush_block()
            ignored_depth = 0
            if is_end_tag:
                in_link = False
                while open_tags[tag] and close_element() != tag:
                    pass
            else:
                while (
                    current.tag == "p"
                    or current.tag in HEADING_TAGS
                    or current.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
                ):
                    close_element()
                current = Element(tag, current, *_parse_name_attributes(attributes))
                elements.append(current)
                open_tags[tag] += 1
        elif tag in _OPAQUE_TAG_PATTERNS:
            pos = (
                pos
                if is_end_tag
                else _find_opaque_end(html, tag, pos, attributes.endswith("/"))
            )
        elif tag in _EMBEDDED_CONTENT_TAGS:
            if not is_end_tag:
                ends = _find_embedded_end(
                    html,
                    tag,
                    pos,
                    attributes.endswith("/"),
                    open_tags,
                    pos < unclosed_until,
                )
                pos, unclosed_until = ends[0], max(unclosed_until, ends[1])
        elif ignored_depth:
            ignored_depth += (tag == ignored_tag) * (-1 if is_end_tag else 1)
        elif not is_end_tag and _is_ignored_element(tag, attributes):
            ignored_tag, ignored_depth = tag, 1
        elif tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "hr" or (tag == "br" and after_break):
            flush_block()
        elif tag == "br":
            fragments.append(" ")
            after_break = True
    flush_block()
    return elements, blocks


def _find_opaque_end(html: str, tag: str, start: int, is_self_closing: bool) -> int:
    """Find the end of the element whose content begins at ``start``. '/>' closes it unless its end tag comes next."""
    matches = _OPAQUE_TAG_PATTERNS[tag].finditer(html, start)
    depth = 1
    if is_self_closing:
        next_match = next(matches, None)
        return next_match.end() if next_match and next_match[1] else start
    for match in matches:
        depth += -1 if match[1] else tag in _NESTING_TAGS and not match[2].endswith("/")
        if not depth:
            return match.end()
    return len(html)


def _find_embedded_end(
    html: str,
    tag: str,
    start: int,
    is_self_closing: bool,
    open_tags: Counter,
    already_scanned: bool,
) -> tuple[int, int]:
    """Return the offsets where parsing resumes and where the scan stopped, for embedded content at ``start``.

    If the element is not closed before its parent, parsing resumes at the first block-level start tag or outer end
    tag inside it. With ``already_scanned``, the scan stops at that recovery point to avoid rescanning the same text.
    """
    inner_tags = Counter({tag: 1})
    recovery_pos = None
    scan_end = len(html)
    for markup in _MARKUP_PATTERN.finditer(html, start):
        is_end_tag = markup[1]
        name = (markup[2] or "").lower()
        can_recover = (
            not inner_tags[name]
            if is_end_tag
            else name in TEXT_TAGS or name in _LAYOUT_TAGS
        )
        is_sibling = (
            name == tag
            and not is_end_tag
            and (is_self_closing or tag not in _NESTING_TAGS)
        )
        if (
            is_sibling
            or (can_recover and already_scanned)
            or (is_end_tag and can_recover and open_tags[name])
        ):
            scan_end = markup.start()
            break
        if can_recover and recovery_pos is None:
            recovery_pos = markup.start()
        if is_end_tag:
            inner_tags[name] -= bool(inner_tags[name])
            if not inner_tags[tag]:
                return markup.end(), start
        elif name:
            inner_tags[name] += name != tag or not markup[3].endswith("/")
    return start if is_self_closing else recovery_pos or scan_end, scan_end


def _parse_name_attributes(attributes: str) -> tuple[str, str, str]:
    """Return the classes, id and combined names in lowercase, converting camelCase to kebab-case."""
    if not attributes:
        return "", "", ""
    values = {
        name.lower(): _CAMEL_CASE_BOUNDARY.sub("-", "".join(groups)).lower()
        for name, *groups in _NAME_ATTRIBUTE_PATTERN.findall(attributes)
    }
    hidden = ["hidden"] if _HIDDEN_ATTRIBUTE_PATTERN.search(attributes.lower()) else []
    return (
        values.get("class", ""),
        values.get("id", ""),
        " ".join([*values.values(), *hidden]),
    )


def _is_ignored_element(tag: str, attributes: str) -> bool:
    if (
        not attributes
        or tag in _VOID_TAGS
        or tag in ("html", "body")
        or attributes.endswith("/")
    ):
        return tag in _CONTROL_TAGS
    names = _parse_name_attributes(attributes)[-1].split()
    return (
        tag in _CONTROL_TAGS
        or "hidden" in names
        or any(name.partition("-")[0] in ADVERT_WORDS for name in names)
    )
