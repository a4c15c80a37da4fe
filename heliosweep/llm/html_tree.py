"""A lenient element tree for real-world HTML. Parsing and traversal are iterative, so nesting depth is unlimited."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Groups of element names from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        """address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr legend li menu ol p pre
    summary table tbody tfoot th thead tr ul""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Sentinel key that matches any open element in BLOCK_TAGS.
_ANY_BLOCK = ("any block",)
# A start tag implicitly closes an open element in the first group, unless one in the second is open inside it.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, ())),
    "a": ({"a"}, _ANY_BLOCK),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None" = field(default=None, repr=False)
    content: "list[Element | str]" = field(default_factory=list)

    def children(self) -> "list[Element]":
        return [node for node in self.content if not isinstance(node, str)]

    def subtree(self) -> "list[Element]":
        """Return this element and all its descendants in breadth-first order."""
        elements = [self]
        for element in elements:
            elements += element.children()
        return elements

    def text(self) -> str:
        """Return all text in this element's subtree, with whitespace collapsed to single spaces."""
        parts, stack = [], [self]
        while stack:
            if isinstance(node := stack.pop(), str):
                parts.append(node)
            else:
                stack += reversed(node.content)
        return " ".join("".join(parts).split())

    def path(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, up to the body."""
        element = self
        while element:
            yield element
            element = element.parent


def parse(html: str) -> tuple[str, Element]:
    """Parse a page into its title and body, dropping comments, scripts, styles, controls and hidden elements."""
    builder = _TreeBuilder()
    # HTML treats marked sections as comments, but the standard library parser rejects unknown ones.
    builder.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
    builder.close()
    return builder.title.text() if builder.title else "", builder.body


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title, self.body = None, Element("body", {})
        self._current, self._depth = self.body, 0
        # Depths of the open elements, keyed by tag, so that finding the matching start tag needs no search.
        self._open = defaultdict(lambda: [0])

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._close({"p"}, _ANY_BLOCK)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        element = Element(tag, dict(attrs), self._current)
        if tag not in _NON_TEXT_TAGS and not (attrs and _is_hidden(element.attributes)):
            self._current.content.append(element)
        if tag == "title" and not self.title:
            self.title = element
        if tag not in _VOID_TAGS:
            self._current, self._depth = element, self._depth + 1
            for key in _tag_keys(tag):
                self._open[key].append(self._depth)

    def handle_endtag(self, tag):
        can_close_blocks = tag in BLOCK_TAGS or tag in _NON_TEXT_TAGS or tag == "a"
        self._close(
            HEADING_TAGS if tag in HEADING_TAGS else {tag},
            () if can_close_blocks else _ANY_BLOCK,
        )

    def handle_data(self, data):
        self._current.content.append(data)

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> None:
        target_depth = max([self._open[tag][-1] for tag in tags])
        if not target_depth or any(
            self._open[scope_tag][-1] > target_depth for scope_tag in scope_tags
        ):
            return
        while self._depth >= target_depth:
            for key in _tag_keys(self._current.tag):
                self._open[key].pop()
            self._current, self._depth = self._current.parent, self._depth - 1


def _tag_keys(tag: str) -> tuple[str, ...]:
    return (tag, *_ANY_BLOCK) if tag in BLOCK_TAGS else (tag,)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
