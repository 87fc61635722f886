"""Extract markup hints that distinguish a page's article content from boilerplate.

Semantic HTML tags, such as ``nav``, are trusted. Class names are weaker signals and only lower an element's weight.
"""

import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from filingforge.llm.html_blocks import ADVERT_WORDS, HEADING_TAGS, Block, Element

# Tags and keywords (in classes, ids, roles and custom tags) that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond responses".split()
)
BOILERPLATE_WORDS = (
    ADVERT_WORDS
    | COMMENT_WORDS
    | frozenset(
        "alert banner breadcrumb breadcrumbs byline complementary consent contentinfo cookie cookies copyright dialog foot "
        "footer gdpr header hidden legal login masthead menu modal nav navbar navigation newsletter notice pager "
        "pagination popup recommended related search share sharing side sidebar signup social subscribe toolbar topbar "
        "widget".split()
    )
)

# Weights for names with a boilerplate keyword: HINTED if it is not the last word ('social-impact'); NAMED if it is the
# last word, which identifies the role ('left-sidebar'); FOREIGN if it marks comments or ads, which can be very long.
HINTED, NAMED, FOREIGN = 0.25, 0.01, 0.001

# Tags and keywords that indicate article content.
ARTICLE_WORDS = frozenset("article content entry main post story".split())

# Prefixes and suffixes of names that describe an element's state or topic rather than its role.
_STATE_PREFIXES = frozenset("category has is no overflow tag with without".split())
_STATE_SUFFIXES = frozenset("allowed closed disabled enabled open".split())

_TABLE_HEADER_TAGS = frozenset("th thead tr".split())

# A form, or boilerplate containing the title, is a page wrapper if it has most of the text and exceeds this length.
_WRAPPED_LENGTH = 200
_WORD = re.compile("[a-z]+")


class MarkupHints(NamedTuple):
    """A page's ``elements``, the weights of their suspected boilerplate tags and names, and its article elements."""

    elements: list[Element]
    doubts: dict[Element, dict[str, float]]
    in_article: set[Element]

    def weights(self, harmless: Iterable[Element] = ()) -> dict[Element, float]:
        """Return the minimum weight over each element and its ancestors, ignoring names on ``harmless`` elements."""
        ignored = {
            name for element in harmless for name in self.doubts.get(element, ())
        }
        weights = {None: 1.0}
        for element in self.elements:
            hint_weights = (
                weight
                for name, weight in self.doubts.get(element, {}).items()
                if name not in ignored
            )
            weights[element] = min([weights[element.parent], *hint_weights])
        return weights


def extract_markup_hints(elements: list[Element], blocks: list[Block]) -> MarkupHints:
    """Derive article and boilerplate hints from the tags and names in the output of ``split_blocks``."""
    body, lengths = elements[0], Counter()
    for block in blocks:
        lengths[block.element] += len(block.text) - block.link_length
    for element in reversed(elements[1:]):
        lengths[element.parent] += lengths[element]
    articles = [element for element in elements if element.tag == "article"]
    article_containers = _with_ancestors(articles)
    title_containers = _with_ancestors(
        element for element in elements if element.tag in ("h1", "main")
    )
    heading_containers = _with_ancestors(
        element for element in elements if element.tag in HEADING_TAGS
    )
    anchors = _find_heading_anchors(blocks)
    comments = (
        _find_comment_elements(elements, blocks) - title_containers
        if len(articles) > 1
        else set()
    )
    hints = {element: {"<reply>": 0.0} for element in comments}
    in_article = set()

    def is_false_positive(element: Element, markers: set[str]) -> bool:
        is_content_header = element in heading_containers and (
            element in in_article or element.parent.tag == "section"
        )
        if markers == {"header"} and (
            is_content_header
            or element.tag in _TABLE_HEADER_TAGS
            or element.tag in HEADING_TAGS
        ):
            return True
        wraps_page = lengths[element] > max(_WRAPPED_LENGTH, lengths[body] / 2)
        if markers == {"form"}:
            return wraps_page or (
                element in title_containers and element in article_containers
            )
        wraps_sole_article = (
            not title_containers
            and len(articles) == 1
            and element in article_containers
        )
        return wraps_page and (
            element in title_containers
            or (wraps_sole_article and markers.isdisjoint(COMMENT_WORDS))
        )

    for element in elements[1:]:
        names = [
            name
            for name in element.names.split()
            if name != element.id or element not in anchors
        ]
        roles = _role_words([*names, element.tag] if "-" in element.tag else names)
        words = {word for role in roles.values() for word in role}
        if element.parent in in_article or not ARTICLE_WORDS.isdisjoint(
            [element.tag, *words]
        ):
            in_article.add(element)
        markers = (words & BOILERPLATE_WORDS) | ({element.tag} & BOILERPLATE_TAGS)
        if not markers or element in comments or is_false_positive(element, markers):
            continue
        if (
            markers == {"header"}
            and element in heading_containers
            and element not in title_containers
            and element.parent is not body
        ):
            hints[element] = {"<heading>": HINTED}
        elif element.tag in BOILERPLATE_TAGS or "hidden" in names:
            hints[element] = {f"<{element.tag}>": 0.0}
        else:
            hints[element] = {name: _hint_weight(role) for name, role in roles.items()}

    # Drop generic names: page builders reuse one name, such as 'widget', for the title and all paragraph containers.
    length_by_name = Counter()
    for element, weights in hints.items():
        length_by_name.update(
            dict.fromkeys(
                weights, 0 if element in title_containers else lengths[element]
            )
        )
    title_names = {
        name
        for element in title_containers
        for name, weight in hints.get(element, {}).items()
        if weight > FOREIGN
    }
    generic_names = {
        name for name in title_names if length_by_name[name] > lengths[body] / 2
    }
    filtered_hints = {
        element: {name: weights[name] for name in weights.keys() - generic_names}
        for element, weights in hints.items()
    }
    return MarkupHints(elements, filtered_hints, in_article)


def _role_words(names: Iterable[str]) -> dict[str, list[str]]:
    """Map each name to its words, skipping names that describe a state or topic rather than a role."""
    tokenized = ((name, words) for name in names if (words := _WORD.findall(name)))
    return {
        name: tokens
        for name, tokens in tokenized
        if tokens[0] not in _STATE_PREFIXES and tokens[-1] not in _STATE_SUFFIXES
    }


def _hint_weight(words: list[str]) -> float:
    if not (ADVERT_WORDS.isdisjoint(words) and COMMENT_WORDS.isdisjoint(words)):
        return FOREIGN
    if words[-1] in BOILERPLATE_WORDS:
        return NAMED
    return 1.0 if BOILERPLATE_WORDS.isdisjoint(words) else HINTED


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _find_heading_anchors(blocks: list[Block]) -> set[Element]:
    """Find headings and sections whose id is just an anchor slug of the heading text, such as 'side-effects'."""
    anchors = set()
    for block in blocks:
        if block.element.tag in HEADING_TAGS and COMMENT_WORDS.isdisjoint(
            words := _WORD.findall(block.text.lower())
        ):
            section = block.element.parent
            is_topic = section.tag == "section" and not BOILERPLATE_WORDS.issuperset(
                words
            )
            candidates = [block.element, section] if is_topic else [block.element]
            anchors.update(
                element for element in candidates if _WORD.findall(element.id) == words
            )
    return anchors


def _find_comment_elements(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Find comments (by HTML convention, articles nested in one with its own prose) and comment-only containers."""
    nearest_article = {elements[0]: None}
    for element in elements[1:]:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
    text_blocks = [block for block in blocks if block.element.tag not in HEADING_TAGS]
    prose_articles = {
        nearest_article[block.element] for block in text_blocks if block.ends_sentence
    } - {None}
    comments = {
        element
        for element in elements
        if element.tag == "article"
        and nearest_article[element.parent] in prose_articles
    }
    non_comments = (
        block.element
        for block in text_blocks
        if nearest_article[block.element] not in comments
    )
    return _with_ancestors(comments) - _with_ancestors(non_comments)
