"""Split an HTML page into leaf blocks: the runs of text between block-level tags.

An inline element with a boilerplate hint, such as an advert inside a paragraph, becomes a separate
leaf block on the paragraph's line. Elements cache inherited state, so deep nesting adds no cost.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from operator import attrgetter

from shipmeter.llm.html_marks import BoilerplateHint, read_names

# HTML element categories. Any tag not listed as block-level is treated as inline.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li listing main menu"
    " nav ol option p plaintext pre search section summary table tbody td tfoot th thead tr ul"
    " xmp".split()
)
_NON_TEXT_TAGS = frozenset(
    "annotation annotation-xml audio button canvas datalist iframe noembed noframes noscript object"
    " script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Elements that group paragraphs, as opposed to those that make up a paragraph, list or table.
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)

_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """A block element or hinted inline element, with the state inherited from its ancestors.

    `block`, `container` and `marked` are the nearest block, container and hinted element, possibly
    this one. `within` holds the enclosing block tags, and `doubt` sums the boilerplate penalties of
    this element and its ancestors.
    """

    def __init__(
        self,
        tag: str,
        parent: Element | None = None,
        hint: BoilerplateHint | None = None,
        is_content: bool = False,
        label: bool | None = None,
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.mark = hint
        self.label = label
        self.is_named = bool(hint or is_content)
        self.depth = 0
        self.doubt = hint.doubt if hint else 0
        self.within = frozenset()
        self.in_content, self.marked = is_content, self if hint else None
        self.block = self if tag in _BLOCK_TAGS else parent.block
        is_container = tag in _CONTAINER_TAGS or self.is_named and self.block is self
        self.container = self if is_container else parent.container
        if parent:
            self.depth, self.doubt = parent.depth + 1, self.doubt + parent.doubt
            self.in_content = is_content or parent.in_content
            self.marked = self.marked or parent.marked
            self.label = parent.label if label is None else label
            has_parent_tag = parent.block.tag in parent.within
            self.within = (
                parent.within if has_parent_tag else parent.within | {parent.block.tag}
            )

    def lineage(self) -> Iterator[Element]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class LeafBlock:
    """A run of normalised `text`, with its `raw` text, `line` number and link character count."""

    text: str
    raw: str
    line: int
    linked: int
    element: Element


def parse_leaf_blocks(html: str) -> list[LeafBlock]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed.

    Missing and unmatched end tags are tolerated, much as in a browser.
    """
    # Python rejects integers with thousands of digits. Eight keep the code point out of range.
    sanitised = _LONG_REFERENCE.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:8]}", html
    )
    reader = _BlockReader()
    reader.feed(sanitised)
    reader.close()
    return reader.blocks


def blocks_to_text(blocks: Iterable[LeafBlock]) -> str:
    """Join the given blocks of a page into lines of text."""
    lines = (
        "".join(b.raw for b in line) for _, line in groupby(blocks, attrgetter("line"))
    )
    return "\n".join(" ".join(line.split()) for line in lines)


class _BlockReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[LeafBlock] = []
        self._element = Element("body")
        self._open: Counter[str] = Counter()
        self._hiding: Element | None = None
        self._parts: list[str] = []
        self._in_link = False
        self._linked = 0
        self._line = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag == "a":
            self._in_link = "href" in attributes
        if tag == "br":
            self.handle_data(" ")
        elif tag in _BLOCK_TAGS:
            self._end_line()
            self._end_open_siblings(tag)
        if tag not in _VOID_TAGS:
            self._push(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag == "p":
            self._end_line()
        while self._open[tag] and self._pop().tag != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![` as a bogus comment, as browsers do. The base method raises on unknown types."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        while self._hiding:
            self._pop()
        self._end_line()

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        """Open an element. Plain inline ones are tracked only to match end tags correctly."""
        attr_values = (attributes.get(name, "") for name in ("role", "class", "id"))
        hint, is_content = read_names(tag, *attr_values)
        hides_text = tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        if not (
            tag in _BLOCK_TAGS or hint or is_content or hides_text or self._open[tag]
        ):
            return
        if hint:
            self._end_block()
        label = (
            attributes["data-main"] != "false" if "data-main" in attributes else None
        )
        self._element = Element(tag, self._element, hint, is_content, label)
        self._open[tag] += 1
        if hides_text and not self._hiding:
            self._hiding = self._element

    def _pop(self) -> Element:
        closed = self._element
        if closed.block is closed:
            self._end_line()
        elif closed.mark:
            self._end_block()
        self._element = closed.parent
        self._open[closed.tag] -= 1
        if self._hiding is closed:
            self._hiding = None
        return closed

    def _end_open_siblings(self, tag: str) -> None:
        tags_to_close = (
            HEADING_TAGS
            if tag in HEADING_TAGS or tag == "p"
            else _CLOSED_BY_SIBLING.get(tag, ())
        )
        while True:
            innermost = self._element if self._hiding else self._element.block
            if innermost.tag != "p" and innermost.tag not in tags_to_close:
                return
            self._pop()

    def _end_block(self) -> None:
        if self._hiding or not (raw := "".join(self._parts)):
            return
        if text := " ".join(raw.split()):
            link_chars = min(self._linked, len(text))
            self.blocks.append(
                LeafBlock(text, raw, self._line, link_chars, self._element)
            )
        self._parts, self._linked = [" "] if raw[-1].isspace() else [], 0

    def _end_line(self) -> None:
        if not self._hiding:
            self._end_block()
            self._line += 1


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
