"""Extract the main text of web pages using tag-path ratios (Wu et al., 2013 and 2016).

An article's blocks share a few paths from the DOM root, and those paths contain long, punctuated text.

1. Aggregate text length and punctuation counts per root-to-leaf path. Each path segment is a tag with its classes.
2. Smooth the totals: paths that differ only in text-structure tags, such as headings and lists, are aggregated
   under their common layout path, called their frame.
3. Combine length per container, punctuation per container and length per block into one score, weighted by markup
   hints (see ``html_marks``). A class name alone never excludes a path.
4. Select the blocks whose paths reach a fraction of the best score, within the root element enclosing the best path.
   Other headings, lists and short blocks in that root are also kept; content outside it is dropped.

Pages are processed independently, so extraction runs in the scan stage without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from filingforge.llm.frames import sanitize_utf8
from filingforge.llm.html_blocks import (
    HEADING_TAGS,
    TEXT_TAGS,
    Block,
    Element,
    split_blocks,
)
from filingforge.llm.html_marks import HINTED, NAMED, MarkupHints, extract_markup_hints

PUNCTUATION = ".,;:!?。、！？"

# Score multiplier per article signal: having article markup, following the title, and being the first long text.
PUNCTUATION_WEIGHT = 2.0

# Minimum score (roughly a few words) for a path under a suspected boilerplate name, even if it is the only candidate.
MIN_SUSPECT_SCORE = 5.0

# Within an article, such a path must reach this fraction of the best path's length per block, after weighting. For
# weak boilerplate hints, the reference length is capped at this paragraph length.
DOUBTED_PART_SHARE, _PARAGRAPH_LENGTH = 0.05, 120

# Threshold multiplier for trailing content when the markup does not indicate where the article ends.
PART_THRESHOLD = 0.5

# How far a path's link density may exceed its frame's, for marked-up text and bare text respectively.
_EXTRA_LINKS, _EXTRA_BARE_LINKS = 0.5, 0.1

# Content tags that are often placed in wrapper elements for scrolling or highlighting.
_WRAPPED_TAGS = frozenset("figure pre table".split())


@dataclass(eq=False)
class _Path:
    """A tag path. Its ``frame`` is the path of its last layout element."""

    frame: "_Path | None" = None
    weight: float = 1.0
    in_article: bool = False
    tag: str = "body"


@dataclass
class _Sums:
    """Aggregated block statistics for one path, or for all paths in a frame."""

    blocks: int = 0
    headings: int = 0
    length: int = 0
    link_length: int = 0
    punctuation: int = 0
    containers: set[Element] = field(default_factory=set)

    def add(self, other: "_Sums") -> None:
        self.blocks += other.blocks
        self.headings += other.headings
        self.length += other.length
        self.link_length += other.link_length
        self.punctuation += other.punctuation
        self.containers |= other.containers

    def link_share(self) -> float:
        return self.link_length / max(self.length, 1)

    def length_per_block(self) -> float:
        return (self.length - self.link_length) / max(self.blocks - self.headings, 1)

    def fused_ratios(self) -> float:
        """Return the weighted geometric mean. Per-container ratios stop many short comments outscoring an article."""
        text_length = self.length - self.link_length
        num_containers = len(self.containers)
        return (
            (text_length / num_containers) ** 0.6
            * (text_length / self.blocks) ** 0.2
            * (1 + self.punctuation / num_containers) ** 0.2
        )


class _Page(NamedTuple):
    """A page's blocks in document order, excluding explicit boilerplate, with their paths and path statistics.

    Attributes:
        spans: the block index range of each element that contains blocks.
        by_frame: statistics per frame in document order, excluding paths that are mostly links.
    """

    blocks: list[Block]
    paths: list[_Path]
    spans: dict[Element, range]
    marks: MarkupHints
    by_path: dict[_Path, _Sums]
    by_frame: dict[_Path, _Sums]

    def is_linked(self, index: int) -> bool:
        """Return whether the link density of a block's path is too high for prose."""
        path = self.paths[index]
        frame_density = (
            self.by_frame[path.frame].link_share() if path.frame in self.by_frame else 0
        )
        tolerance = (
            _EXTRA_LINKS
            if path.tag in TEXT_TAGS and path.tag != "td"
            else _EXTRA_BARE_LINKS
        )
        return self.by_path[path].link_share() > frame_density + tolerance

    def is_bare(self, index: int) -> bool:
        """Return whether a block is directly inside a layout element or the only cell of a table row."""
        element = self.blocks[index].element
        return element.tag not in TEXT_TAGS or (
            element.tag == "td" and len(self.spans[element.parent]) == 1
        )


class _ArticleRoot(NamedTuple):
    """An article's root element, its title's block index, and whether the root contains little other content."""

    element: Element
    title: int | None
    is_tight: bool


def extract_main_text(html: Column | str, threshold: float = 0.5) -> Column:
    """Extract a page's article blocks in document order, joined by blank lines, with HTML entities decoded.

    Returns an empty string for pages that are null, empty or contain only boilerplate and links. Malformed HTML is
    parsed on a best-effort basis, and pages are never truncated. Paths with tied scores are all selected.

    Args:
        threshold: the fraction of the best path's score that a path must reach to be selected.
    """

    @arrow_udf("string")
    def extract_text_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py() or "", threshold) for page in pages],
            pages.type,
        )

    return extract_text_udf(sanitize_utf8(html))


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text of a single page. See ``extract_main_text``."""
    page = _parse_page(html)
    scores = _score_frames(page)
    return (
        "\n\n".join(
            page.blocks[index].text
            for index in _select_article_blocks(page, scores, threshold)
        )
        if scores
        else ""
    )


def _parse_page(html: str) -> _Page:
    elements, blocks = split_blocks(html)
    hints = extract_markup_hints(elements, blocks)
    weights = hints.weights()
    blocks = [block for block in blocks if weights[block.element]]
    spans = _compute_block_spans(elements, blocks)
    path_of, container_of = _build_tag_paths(
        [x for x in elements if x in spans], spans, weights, hints.in_article
    )
    paths = [path_of[block.element] for block in blocks]
    by_path = defaultdict(_Sums)
    by_frame = defaultdict(_Sums)
    for block, path in zip(blocks, paths):
        punctuation = sum(map(block.text.count, PUNCTUATION))
        container = container_of[block.element]
        by_path[path].add(
            _Sums(
                1,
                path.tag in HEADING_TAGS,
                len(block.text),
                block.link_length,
                punctuation,
                {container},
            )
        )
    for path, stats in by_path.items():
        if stats.link_share() <= _EXTRA_LINKS:
            by_frame[path.frame].add(stats)
    return _Page(blocks, paths, spans, hints, dict(by_path), dict(by_frame))


def _compute_block_spans(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, range]:
    spans = {}

    def extend_span(element: Element, span: range) -> None:
        current = spans.get(element, span)
        spans[element] = range(
            min(current.start, span.start), max(current.stop, span.stop)
        )

    for index, block in enumerate(blocks):
        extend_span(block.element, range(index, index + 1))
    for element in reversed(elements[1:]):
        if element in spans:
            extend_span(element.parent, spans[element])
    return spans


def _find_wrappers(
    elements: list[Element], spans: dict[Element, range]
) -> set[Element]:
    """Find the ``div`` elements that contain only a single code block, table or figure."""
    wrappers = set()
    for element in reversed(elements[1:]):
        is_only_child = (
            element.parent.tag == "div" and spans[element] == spans[element.parent]
        )
        if is_only_child and (element.tag in _WRAPPED_TAGS or element in wrappers):
            wrappers.add(element.parent)
    return wrappers


def _build_tag_paths(
    elements: list[Element],
    spans: dict[Element, range],
    weights: dict[Element, float],
    in_article: set[Element],
) -> tuple[dict[Element, _Path], dict[Element, Element]]:
    """Map each element to its tag path and its container, the nearest layout element with multiple blocks.

    Containers without classes are distinguished from their siblings by position.
    """
    root = _Path()
    wrappers = _find_wrappers(elements, spans)
    path_cache = {}
    root.frame = root
    path_of = dict.fromkeys(elements[:1], root)
    container_of = {body: body for body in elements[:1]}
    for element in elements[1:]:
        parent_path = path_of[element.parent]
        tag = element.tag
        weight = weights[element]
        is_classless = not element.classes
        is_article_part = parent_path.in_article and (
            (tag == "section" and is_classless) or element in wrappers
        )
        is_text_structure = weight == parent_path.weight and (
            is_article_part or (tag in TEXT_TAGS and tag != "td")
        )
        is_container = len(spans[element]) > 1 and not is_text_structure
        path_key = (
            parent_path,
            tag,
            element.names,
            weight,
            element if is_container and is_classless else None,
        )
        if path_key not in path_cache:
            path_cache[path_key] = _Path(
                parent_path.frame, weight, element in in_article, tag
            )
            can_inherit_frame = is_text_structure or (
                weight == parent_path.weight
                and (tag == "td" or (tag == "div" and is_classless))
            )
            if is_container or not can_inherit_frame:
                path_cache[path_key].frame = path_cache[path_key]
        path_of[element], container_of[element] = path_cache[path_key], (
            element if is_container else container_of[element.parent]
        )
    return path_of, container_of


def _score_frames(page: _Page) -> dict[_Path, float]:
    """Compute the weighted score of each candidate article frame, in document order."""
    frames_after_title, follows_title = set(), False
    for path in page.paths:
        if follows_title:
            frames_after_title.add(path.frame)
        follows_title = path.tag == "h1" or (follows_title and path.weight < 1)
    scores, frames_before_end = {}, {
        path.frame for path in page.paths[: _find_articles_end(page)]
    }
    for frame, stats in page.by_frame.items():
        num_signals = frame.in_article + (frame in frames_after_title)
        weight = (
            HINTED**2 if frame.weight == HINTED and not num_signals else frame.weight
        )
        score = stats.fused_ratios() * weight * PUNCTUATION_WEIGHT**num_signals
        if frame.weight == 1 or score >= MIN_SUSPECT_SCORE:
            scores[frame] = score if frame in frames_before_end else score * NAMED
    body_scores = {
        x: score
        for x, score in scores.items()
        if page.by_frame[x].blocks > page.by_frame[x].headings
    }
    if scores := body_scores or scores:
        max_score = max(scores.values())
        scores[
            next(
                frame
                for frame, score in scores.items()
                if score * PUNCTUATION_WEIGHT >= max_score
            )
        ] *= PUNCTUATION_WEIGHT
    return scores


def _find_articles_end(page: _Page) -> int | None:
    """Return the end index of the last ``article`` with a title and a sentence. Later blocks are likely comments."""
    title_counts = [0, *accumulate(path.tag == "h1" for path in page.paths)]
    prose_flags = (
        path.weight == 1 and path.tag not in HEADING_TAGS for path in page.paths
    )
    sentence_counts = [
        0,
        *accumulate(
            is_prose and block.ends_sentence
            for is_prose, block in zip(prose_flags, page.blocks)
        ),
    ]
    spans = (span for element, span in page.spans.items() if element.tag == "article")
    ends = (
        span.stop
        for span in spans
        if all(
            counts[span.stop] > counts[span.start]
            for counts in (title_counts, sentence_counts)
        )
    )
    return max(ends, default=None)


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_article_root(
    page: _Page, core_indices: list[int], weights: dict[Element, float]
) -> _ArticleRoot:
    """Find the ``article`` enclosing the core blocks, or else their lowest common ancestor with the title."""
    blocks, spans = page.blocks, page.spans
    titles = [
        n
        for n in range(core_indices[0] + 1)
        if page.paths[n].tag == "h1" and weights[blocks[n].element] >= HINTED
    ]
    title = max(titles, default=None)
    ancestors = [
        x
        for x in _iter_ancestors(blocks[core_indices[0]].element)
        if core_indices[-1] in spans[x]
    ]
    ancestors = [x for x in ancestors if x.tag not in TEXT_TAGS or x.tag == "td"]
    if articles := [element for element in ancestors if element.tag == "article"]:
        start = spans[articles[0]].start
        # If a menu separates the title from an article that has its own heading, treat it as the site title.
        is_site_title = (
            titles
            and page.paths[start].tag in HEADING_TAGS
            and any(map(page.is_linked, range(title, start)))
        )
        return _ArticleRoot(
            articles[0],
            None if is_site_title else next((n for n in titles if n >= start), title),
            True,
        )
    root = next(
        (
            element
            for element in ancestors
            if title is not None and title in spans[element]
        ),
        ancestors[-1],
    )
    return _ArticleRoot(root, title, root is ancestors[0] and root.parent is not None)


def _nesting_depths(page: _Page, selected: list[int]) -> dict[Element, int]:
    """Count the block groups enclosing each element after the ``selected`` blocks. User comments have depth two."""
    depths = {}
    for element in (x for x in page.marks.elements if x in page.spans):
        span = page.spans[element]
        if span.start <= selected[-1]:
            depths[element] = 0
        else:
            is_group = 1 < len(span) < len(page.spans[element.parent])
            is_subsection = element.tag == element.parent.tag == "section"
            depths[element] = depths[element.parent] + (
                is_group and element.tag not in TEXT_TAGS and not is_subsection
            )
    return depths


def _select_article_blocks(
    page: _Page, scores: dict[_Path, float], threshold: float
) -> list[int]:
    """Return the indices of the blocks that make up the article."""
    blocks = page.blocks
    paths = page.paths
    best_frame = max(scores, key=scores.get)
    selected_frames = {
        frame
        for frame, score in scores.items()
        if score >= min(threshold, 1) * scores[best_frame]
    }
    prose_indices = [
        index
        for index, path in enumerate(paths)
        if path.frame in selected_frames and not page.is_linked(index)
    ]
    core_indices = [
        index for index in prose_indices if paths[index].frame is best_frame
    ]
    # Names on the best path's ancestors do not indicate boilerplate on this page, so never penalize them.
    weights = page.marks.weights(
        harmless=_iter_ancestors(blocks[core_indices[0]].element)
    )
    root = _find_article_root(page, core_indices, weights)
    span = page.spans[root.element]
    root_has_parent = root.element.parent is not None
    body_indices = [
        index for index in prose_indices if index in span and index >= (root.title or 0)
    ]
    depths = _nesting_depths(page, body_indices)
    best_stats = page.by_frame[best_frame]
    empty_stats = _Sums()
    min_trailing_score = PART_THRESHOLD * threshold * best_stats.fused_ratios()
    frames_with_heading = {
        path.frame
        for (_, prev_path), (block, path) in pairwise(zip(blocks, paths))
        if prev_path.tag in HEADING_TAGS
        and prev_path.frame is path.frame
        and block.ends_sentence
    }

    def is_likely_content(frame: _Path, weight: float) -> bool:
        if weight == 1 or (
            weight >= HINTED and frame.tag == "section" and frame in frames_with_heading
        ):
            return True
        reference_length = (
            min(best_stats.length_per_block(), _PARAGRAPH_LENGTH)
            if weight >= HINTED
            else best_stats.length_per_block()
        )
        return (
            weight * page.by_frame.get(frame, empty_stats).length_per_block()
            >= DOUBTED_PART_SHARE * reference_length
        )

    def should_keep(index: int, next_is_kept: bool) -> bool:
        block = blocks[index]
        tag = paths[index].tag
        frame = paths[index].frame
        weight = weights[block.element]
        is_within_body = body_indices[0] < index < body_indices[-1]
        if tag in HEADING_TAGS:
            if weight == 1:
                return (
                    next_is_kept
                    or is_within_body
                    or (frame in selected_frames and not page.is_linked(index))
                )
            return (
                next_is_kept
                and (root_has_parent or is_within_body)
                and (weight >= HINTED or is_likely_content(frame, weight))
            )
        if not is_likely_content(frame, weight):
            return False
        if page.is_linked(index):
            is_trailing_content = (
                root.is_tight
                and index > body_indices[-1]
                and depths[block.element] <= 1
            )
            return not page.is_bare(index) and (is_within_body or is_trailing_content)
        if frame in selected_frames:
            return True
        if page.is_bare(index) and (block.link_length or not block.ends_sentence):
            return False
        if index < body_indices[0]:
            return root_has_parent and (
                block.ends_sentence or (root.is_tight and tag != "p")
            )
        if is_within_body or not root_has_parent or depths[block.element] > 1:
            return is_within_body
        meets_min_score = (
            page.by_frame.get(frame, empty_stats).fused_ratios() >= min_trailing_score
        )
        is_closing_sentence = (
            frame.in_article and block.ends_sentence and not depths[block.element]
        )
        is_section = (
            frame.tag == best_frame.tag == "section" and frame in frames_with_heading
        )
        return root.is_tight or meets_min_score or is_closing_sentence or is_section

    article_indices, next_is_kept = [], False
    for index in reversed(
        range(
            span.start if root.title is None else max(span.start, root.title + 1),
            span.stop,
        )
    ):
        if next_is_kept := should_keep(index, next_is_kept):
            article_indices.append(index)
    return (
        article_indices[::-1]
        if root.title is None
        else [root.title, *reversed(article_indices)]
    )
