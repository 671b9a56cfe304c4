"""Parse possibly malformed HTML into a tree of elements and text blocks."""

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

# Void elements have no content; block elements start a new text block.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose end tag may be omitted, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Every alternative can also terminate at end of input, so unclosed markup is scanned only once.
_MARKUP = re.compile(
    r"""<(?: !-- .*? (?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe) (?=[\s>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*+) (?:>|\Z)
           | [!?/] [^>]* (?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Node:
    """An element, or a text block if ``tag`` is empty. ``parent`` indexes into the node list."""

    tag: str
    parent: int
    attributes: str = ""
    text: str = ""
    linked: int = 0


def parse(page: str, is_excluded: Callable[[str, str], bool]) -> list[Node]:
    """Parse ``page`` into nodes: root first, parents before children, blocks in document order.

    Block text is unescaped and trimmed, with whitespace collapsed; ``linked`` is the number of its
    characters inside links. Comments, scripts, styles and the title are dropped, as is the text of
    any inline element for which ``is_excluded(tag, attributes)`` is true.
    """
    builder, pos = _TreeBuilder(is_excluded), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > pos:
            builder.text(page[pos : markup.start()])
        pos = markup.end()
        _, closing, tag, attributes = markup.groups()
        if tag and closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(page[pos:])
    builder.end_block()
    return builder.nodes


class _TreeBuilder:
    def __init__(self, is_excluded: Callable[[str, str], bool]):
        self.nodes = [Node("body", 0)]
        self._is_unwanted = is_excluded
        # Stack of open elements: (tag, index of nearest block element, whether text is excluded).
        self._open = [("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._line_is_blank = False

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                parent_tag := self.nodes[self._open[-1][1]].tag, ()
            ):
                self.end(parent_tag)
        if tag == "br":
            self._line_break()
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or _is_self_closing(attributes)
        ):
            return
        _, block_idx, excluded = self._open[-1]
        if tag in BLOCK_TAGS:
            self.nodes.append(Node(tag, block_idx, attributes))
            block_idx = len(self.nodes) - 1
        else:
            excluded = excluded or self._is_unwanted(tag, attributes)
        self._open.append((tag, block_idx, excluded))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._open[-1][0] in BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def text(self, text: str) -> None:
        if self._open[-1][2]:
            return
        if "&" in text:
            text = html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text))
        self._parts.append(text)
        self._line_is_blank = self._line_is_blank and text.isspace()
        if self._open_tags["a"]:
            self._linked += len(text.strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_length = min(self._linked, len(text))
                self.nodes.append(
                    Node("", self._open[-1][1], text=text, linked=link_length)
                )
            self._parts, self._linked = [], 0

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and a blank line as the end of the block."""
        if self._line_is_blank:
            self.end_block()
        self._parts.append(" ")
        self._line_is_blank = True


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))
