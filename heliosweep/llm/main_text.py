"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Each element is scored by its characters per tag, with a penalty for links. The element with the largest sum of child
densities is the article's main container. The minimum density on its path to the body is the threshold that separates
other article content from link lists. Densities are computed over the whole page: headline and boilerplate hints in
the markup weight the choice of the main container, but never disqualify an element.
"""

import itertools
import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from heliosweep.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    parse,
)
from heliosweep.llm.texts import decode_utf8, map_rows, utf8

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_ADVERT_WORDS = frozenset("ad ads advert adverts advertisement advertising".split())
_COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
# These keywords are unambiguous; the extra ones in _BOILERPLATE_WORDS could also name a section of the article.
_STRONG_BOILERPLATE_WORDS = (
    _ADVERT_WORDS
    | _COMMENT_WORDS
    | frozenset(
        """alertdialog breadcrumb breadcrumbs consent contentinfo cookie cookies footer gdpr masthead navbar newsletter
    pagination popup promo sidebar signup sponsored subscribe toolbar topbar""".split()
    )
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    """alert banner complementary copyright dialog disclaimer discussion foot menu modal nav navigation notice pager
    recommended related responses search share sharing side social sponsor widget""".split()
)
_PARAGRAPH_TAGS = frozenset("blockquote dd li p pre td".split())
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# The element containing the headline is preferred unless another has this many times its density sum.
_HEADLINE_WEIGHT = 4
# Density multiplier for elements flagged as boilerplate.
_BOILERPLATE_WEIGHT = 1 / 4


def extract_main_text(
    pages: DataFrame, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Extract the main ``text`` from each row's full ``html``, with its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined in
    document order with a blank line. Null, empty and link-only pages produce empty text. Malformed HTML is parsed on
    a best-effort basis. Density ties go to the outermost, earliest element.
    """

    def extract(html_bytes: bytes) -> tuple[str, int]:
        text = main_text(decode_utf8(html_bytes))
        return text, len(text)

    return map_rows(pages, keep, [utf8("html")], extract, "text string, n_chars long")


def main_text(html: str) -> str:
    title, body = parse(html)
    _mark_headline(body, title)
    stats = compute_element_stats(body)
    score(stats, stats[body].link_share)
    hints = _find_boilerplate_hints(body, stats)
    container = _find_main_container(body, stats, hints)
    threshold = min(stats[element].density for element in container.path())
    parts = _add_articles_with_headline(
        _select_article_parts(container, stats, threshold, hints), body, stats, hints
    )
    excluded = _find_excluded_elements(parts, container, stats, threshold, hints)
    return "\n\n".join(block for part in parts for block in _blocks(part, excluded))


@dataclass(slots=True)
class ElementStats:
    """Statistics for an element's subtree. ``own_chars`` excludes text inside child elements."""

    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    has_headline: bool = False
    has_article: bool = False
    has_paragraph: bool = False
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def prose_chars(self) -> int:
        return self.chars - self.link_chars

    @property
    def link_share(self) -> float:
        return self.link_chars / max(self.chars, 1)


@dataclass(frozen=True, slots=True)
class BoilerplateHint:
    """A flagged element's density multiplier, and whether it was flagged by its structure or a strong keyword."""

    share: float
    is_structural: bool
    is_clear: bool = False


type Sizes = dict[Element, ElementStats]
type Hints = dict[Element, BoilerplateHint]


def compute_element_stats(body: Element) -> Sizes:
    """Return statistics for every element, ordered with children before their parents."""
    stats = {}
    for element in reversed(body.subtree()):
        elem_stats = stats[element] = ElementStats(
            has_headline=element.tag == "h1", has_article=_is_article_element(element)
        )
        for node in element.content:
            if isinstance(node, str):
                elem_stats.own_chars += len(node.strip())
                continue
            child_stats = stats[node]
            elem_stats.chars += child_stats.chars
            elem_stats.link_chars += child_stats.link_chars
            elem_stats.tags += child_stats.tags + 1
            elem_stats.link_tags += child_stats.link_tags + _is_link(node)
            elem_stats.has_headline |= child_stats.has_headline
            elem_stats.has_article |= child_stats.has_article
            elem_stats.has_paragraph |= child_stats.has_paragraph
        elem_stats.has_paragraph |= element.tag in _PARAGRAPH_TAGS
        elem_stats.chars += elem_stats.own_chars
        if _is_link(element):
            elem_stats.link_chars, elem_stats.own_chars = elem_stats.chars, 0
    return stats


def score(stats: Sizes, page_link_share: float) -> None:
    """Compute ``density`` and ``density_sum`` in place. An element's direct text counts as an additional child."""
    for element, elem_stats in stats.items():
        elem_stats.density = composite_density(elem_stats, page_link_share)
        elem_stats.density_sum += composite_density(
            ElementStats(chars=elem_stats.own_chars), page_link_share
        )
        if element.parent:
            stats[element.parent].density_sum += elem_stats.density


def composite_density(elem_stats: ElementStats, page_link_share: float) -> float:
    """Return characters per tag, scaled by a log factor that decreases as the link text and link tag ratios grow.

    Zero denominators are replaced with 1. The page's link text ratio is floored at 1% so the log base is never 1.
    """
    if not elem_stats.chars:
        return 0.0
    tags = max(elem_stats.tags, 1)
    link_term = (
        elem_stats.chars
        / max(elem_stats.chars - elem_stats.link_chars, 1)
        * elem_stats.link_chars
    )
    base = math.log(link_term + max(page_link_share, 0.01) * elem_stats.chars + math.e)
    return (
        elem_stats.chars
        / tags
        * math.log(
            elem_stats.chars
            / max(elem_stats.link_chars, 1)
            * tags
            / max(elem_stats.link_tags, 1),
            base,
        )
    )


def _is_link(element: Element) -> bool:
    return element.tag == "a" and "href" in element.attributes


def _is_article_element(element: Element) -> bool:
    return element.tag in ("article", "main") or element.attributes.get("role") in (
        "article",
        "main",
    )


def _attribute_words(element: Element) -> set[str]:
    values = " ".join(
        element.attributes.get(name) or "" for name in ("class", "id", "role")
    )
    return {word.lower() for word in _WORD_PATTERN.findall(values)}


def _mark_headline(body: Element, title: str) -> None:
    """If a heading matches most of the page title, retag it as ``h1`` and the others, such as a site name, as ``h2``."""
    headings = {
        element: element.text()
        for element in body.subtree()
        if element.tag in ("h1", "h2", "h3")
    }
    headline = max(
        (text for text in headings.values() if text in title), key=len, default=""
    )
    if 2 * len(headline) > len(title):
        for element, text in headings.items():
            element.tag = "h1" if text == headline else "h2"


def _find_boilerplate_hints(body: Element, stats: Sizes) -> Hints:
    """Flag elements whose tag or attributes suggest boilerplate, except obvious wrappers such as a page-wide form."""

    def get_hint(
        element: Element, attr_words: set[str], in_article: bool, in_comments: bool
    ) -> BoilerplateHint | None:
        elem_stats = stats[element]
        page_stats = stats[body]
        has_most_prose = 2 * elem_stats.prose_chars > page_stats.prose_chars
        if elem_stats.has_headline and (elem_stats.has_article or has_most_prose):
            return None
        if attr_words & _COMMENT_WORDS and not in_comments:
            if (
                n_replies := _count_replies(
                    element,
                    stats,
                    needs_links=elem_stats.has_headline == page_stats.has_headline,
                )
            ) > 1:
                return BoilerplateHint(_BOILERPLATE_WEIGHT / n_replies, True)
        may_be_wrapper = (
            has_most_prose
            and not page_stats.has_headline
            and elem_stats.has_article == page_stats.has_article
        )
        if may_be_wrapper and element.tag not in _BOILERPLATE_TAGS - {"form"}:
            return None
        tag_match = element.tag in _BOILERPLATE_TAGS or (
            element.tag == "header" and not in_article
        )
        attr_match = attr_words & _BOILERPLATE_WORDS or (
            "header" in attr_words and not in_article
        )
        return (
            BoilerplateHint(
                _BOILERPLATE_WEIGHT,
                tag_match,
                bool(attr_words & _STRONG_BOILERPLATE_WORDS),
            )
            if tag_match or attr_match
            else None
        )

    hints, queue = {}, [(body, False, False)]
    for element, in_article, in_comments in queue:
        for child in element.children():
            attr_words = (
                _attribute_words(child)
                if child.attributes and child.tag not in HEADING_TAGS
                else set()
            )
            if hint := get_hint(child, attr_words, in_article, in_comments):
                hints[child] = hint
            is_comment = in_comments or bool(attr_words & _COMMENT_WORDS)
            queue.append((child, in_article or _is_article_element(child), is_comment))
    return hints


def _count_replies(thread: Element, stats: Sizes, needs_links: bool) -> int:
    """Count the replies in a thread as the number of distinct paragraph parents.

    With ``needs_links``, return 0 unless there are at least as many links outside the paragraphs, such as author links.
    """
    paragraphs = [element for element in thread.subtree() if element.tag == "p"]
    n_replies = len({paragraph.parent for paragraph in paragraphs})
    n_links = stats[thread].link_tags - sum(
        stats[paragraph].link_tags for paragraph in paragraphs
    )
    return 0 if needs_links and n_links < n_replies else n_replies


def _find_main_container(body: Element, stats: Sizes, hints: Hints) -> Element:
    """Return the container with the page's largest density sum, weighted by headline and boilerplate hints."""
    article_elements = {
        element
        for article in _find_articles_with_headline(stats)
        for element in article.subtree()
    }
    weights = {}
    for element in reversed(stats):
        weights[element] = weights.get(element.parent, 1) * (
            hints[element].share if element in hints else 1
        )

    def weighted_density(element: Element) -> float:
        elem_stats = stats[element]
        children = element.children()
        has_headline_child = (
            any(child.tag == "h1" for child in children)
            and element is not body
            and elem_stats.tags > 1
        )
        penalty = sum(
            (1 - hints[child].share) * stats[child].density
            for child in children
            if child in hints
        )
        boost = (
            _HEADLINE_WEIGHT if has_headline_child or element in article_elements else 1
        )
        return (elem_stats.density_sum - penalty) * weights[element] * boost

    return next(
        element
        for element in max(weights, key=weighted_density).path()
        if element.tag in CONTAINER_TAGS
    )


def _find_articles_with_headline(stats: Sizes) -> list[Element]:
    return _innermost(
        [
            element
            for element, elem_stats in stats.items()
            if elem_stats.has_headline and _is_article_element(element)
        ]
    )


def _innermost(elements: list[Element]) -> list[Element]:
    ancestors = set()
    for element in elements:
        for ancestor in element.parent.path():
            if ancestor in ancestors:
                break
            ancestors.add(ancestor)
    return [element for element in reversed(elements) if element not in ancestors]


def _select_article_parts(
    container: Element, stats: Sizes, threshold: float, hints: Hints
) -> list[Element]:
    """Return the enclosing article element, or else the container plus its headline and dense text across the page."""
    for element in container.path():
        if element.tag == "article" or element.attributes.get("role") == "article":
            return [element]
    while container.parent and stats[container.parent].chars == stats[container].chars:
        container = container.parent
    css_class = container.attributes.get("class")
    is_fragment = not stats[container].has_headline

    def is_article_sibling(sibling: Element) -> bool:
        sibling_stats = stats[sibling]
        same_tag = sibling.tag == container.tag
        same_tag_and_class = same_tag and sibling.attributes.get("class") == css_class
        in_series = (same_tag_and_class and bool(css_class)) or (
            same_tag and container.tag == "section"
        )
        if sibling in hints and not (in_series or sibling_stats.has_paragraph):
            return False
        if sibling_stats.has_headline:
            return is_fragment and sibling_stats.link_share < 0.5
        return sibling_stats.density >= threshold and (
            in_series
            or (is_fragment and (same_tag_and_class or sibling_stats.has_paragraph))
        )

    def is_body_text(element: Element) -> bool:
        """Check that the element is unflagged and dense, has sibling paragraphs, and is not a comment thread."""
        if element in hints or stats[element].density < threshold:
            return False
        paragraph_counts = Counter(
            paragraph.parent for paragraph in element.subtree() if paragraph.tag == "p"
        )
        return (
            max(paragraph_counts.values(), default=0) > 1
            and _count_replies(element, stats, needs_links=True) < 2
        )

    before, after = [], []
    for child, parent in itertools.pairwise(container.path()):
        preceding = target = []
        article_started = not stats[parent].has_headline
        for sibling in parent.children():
            article_started |= stats[sibling].has_headline
            if sibling is child:
                target = after
            elif sibling in hints and (
                hints[sibling].is_structural or hints[sibling].is_clear
            ):
                continue
            elif (child is container and is_article_sibling(sibling)) or (
                article_started and is_body_text(sibling)
            ):
                target.append(sibling)
        before += reversed(preceding)
    return [*reversed(before), container, *after]


def _add_articles_with_headline(
    parts: list[Element], body: Element, stats: Sizes, hints: Hints
) -> list[Element]:
    """If no part has a headline, add the article elements that do, and return all parts in document order."""
    if any(stats[part].has_headline for part in parts):
        return parts
    candidates = {*parts, *_find_articles_with_headline(stats)}
    wrappers = set(parts[0].path())
    merged, stack = [], [body]
    while stack:
        if (element := stack.pop()) in candidates:
            merged.append(element)
        elif element in wrappers or element not in hints:
            stack += reversed(element.children())
    return merged


def _find_excluded_elements(
    parts: list[Element],
    container: Element,
    stats: Sizes,
    threshold: float,
    hints: Hints,
) -> set[Element]:
    """Return low-density link blocks and small boilerplate elements to exclude from the text.

    The main container and its ancestors are never excluded as boilerplate.
    """
    wrappers = set(container.path())
    total_prose_chars = sum(stats[part].prose_chars for part in parts)
    elements = [element for part in parts for element in part.subtree()]
    paragraph_lengths = [
        stats[element].prose_chars for element in elements if element.tag == "p"
    ]
    mean_length = sum(paragraph_lengths) / max(len(paragraph_lengths), 1)

    def should_exclude(element: Element) -> bool:
        elem_stats = stats[element]
        if (
            elem_stats.link_share > 0.5
            and element.tag in BLOCK_TAGS
            and element.tag not in HEADING_TAGS
        ):
            is_sentence = (
                _has_words(element)
                or elem_stats.chars >= mean_length * _BOILERPLATE_WEIGHT > 0
            )
            if elem_stats.density <= threshold and not (
                element.tag == "p" and elem_stats.link_tags == 1 and is_sentence
            ):
                return True
        if element not in hints or element in wrappers:
            return False
        if hints[element].is_structural:
            return (
                elem_stats.prose_chars * hints[element].share
                <= (total_prose_chars - elem_stats.prose_chars) * _BOILERPLATE_WEIGHT
            )
        if (
            elem_stats.has_headline
            or element.tag not in BLOCK_TAGS
            or 2 * elem_stats.prose_chars > total_prose_chars
        ):
            return False
        is_label = (
            elem_stats.link_tags > 0
            or elem_stats.chars < mean_length * _BOILERPLATE_WEIGHT
        )
        return hints[element].is_clear or (
            is_label and not elem_stats.has_paragraph and elem_stats.density < threshold
        )

    return set(filter(should_exclude, elements))


def _has_words(element: Element) -> bool:
    """Check whether the element's direct text nodes contain any letters."""
    return any(
        char.isalpha()
        for node in element.content
        if isinstance(node, str)
        for char in node
    )


def _blocks(root: Element, excluded: set[Element]) -> list[str]:
    """Return the text of each non-excluded block. One ``<br>`` becomes a space; two in a row end the block."""
    blocks, stack, after_break = [[]], [root], False
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            blocks[-1].append(node)
            after_break &= node.isspace()
        elif node is None or (node.tag == "br" and after_break):
            blocks.append([])
        elif node.tag == "br":
            blocks[-1].append(" ")
            after_break = True
        elif node.tag not in BLOCK_TAGS:
            stack += reversed(node.content)
        elif node in excluded:
            blocks.append([])
        else:
            stack += [None, *reversed(node.content), None]
    return [text for block in blocks if (text := " ".join("".join(block).split()))]
