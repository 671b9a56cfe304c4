"""Extract a web page's main content by scoring its HTML tree.

Boilerplate is removed first. Each remaining paragraph is scored by length and comma count, and the
score propagates to its ancestors with decreasing weight. A container's score is discounted by its
link density. The top-scoring container is kept, along with similar siblings.
"""

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from dustline.llm.batches import apply_text_udf, text_or_empty
from dustline.llm.html_tree import HEADING_TAGS, Node, parse

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav object select svg
    template video""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion
    foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply search share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Words that mark an element as an article container.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Tags that form a single paragraph, and the wider set of tags that make up body text.
PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dd",
    "dt",
    "blockquote",
    "figcaption",
    "caption",
}
PROSE_TAGS = PARAGRAPH_TAGS | {"", "ul", "ol", "dl", "table", "figure"}

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_SCORE_BONUS = 25
CONTENT_NAME_FACTOR = 1.5
HEADLINE_FACTOR = 2
# Minimum fraction of the best score for siblings with similar and dissimilar markup, respectively.
ALIKE_SHARE, UNLIKE_SHARE = 0.25, 0.75
PROSE_LINK_DENSITY = 0.33
MENU_LINK_DENSITY = 0.8

_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify the element's role.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with the article's blocks in document order, joined by two newlines.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, and whitespace within a block is collapsed. Null,
    empty and boilerplate-only pages yield an empty string. Score ties go to the first container.
    Runs in time linear in the page length and does not shuffle.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    text = apply_text_udf(
        pages.sparkSession, extract, text_or_empty(html_col), "string"
    )
    return pages.withColumn("text", text)


def main_text(page: str) -> str:
    """Extract the article text from a single HTML page."""
    nodes = parse(page.removeprefix("\ufeff"), _is_inline_boilerplate)
    _strip_boilerplate(nodes)
    lengths = _subtree_sums(nodes, [len(node.text) for node in nodes])
    link_lengths = _subtree_sums(nodes, [node.linked for node in nodes])
    link_densities = [
        link_length / length if length else 1
        for link_length, length in zip(link_lengths, lengths)
    ]
    direct_scores, total_scores = _score_nodes(nodes)
    scores = [
        score * (1 - density) for score, density in zip(total_scores, link_densities)
    ]
    if not max(scores):
        return ""
    best_idx = _find_article_root(nodes, scores.index(max(scores)), lengths)
    # Score a sibling by its best single container, so many small items are not mistaken for prose.
    max_scores = [
        score * (1 - density) for score, density in zip(direct_scores, link_densities)
    ]
    for idx in range(len(nodes) - 1, 0, -1):
        max_scores[nodes[idx].parent] = max(
            max_scores[nodes[idx].parent], max_scores[idx]
        )

    def should_keep_sibling(idx: int) -> bool:
        node, best_node = nodes[idx], nodes[best_idx]
        same_markup = (node.tag, node.attributes) == (
            best_node.tag,
            best_node.attributes,
        )
        is_continuation = (
            node.tag in PROSE_TAGS
            or same_markup
            and (node.attributes or node.tag == "section")
        )
        min_ratio = ALIKE_SHARE if same_markup or _is_content(node) else UNLIKE_SHARE
        meets_threshold = max_scores[idx] >= min_ratio * max_scores[best_idx]
        return link_densities[idx] < PROSE_LINK_DENSITY and bool(
            is_continuation or meets_threshold
        )

    # An explicit <article> or <main> element is self-contained, so its siblings are skipped.
    skip_siblings = not best_idx or nodes[best_idx].tag in ("article", "main")
    keep_mask = [False] * len(nodes)
    for idx, node in enumerate(nodes):
        if idx == best_idx:
            keep_mask[idx] = True
        elif keep_mask[node.parent]:
            is_menu = link_densities[idx] > MENU_LINK_DENSITY and node.tag in (
                "ul",
                "ol",
                "div",
            )
            keep_mask[idx] = not is_menu
        elif idx and not skip_siblings and node.parent == nodes[best_idx].parent:
            keep_mask[idx] = should_keep_sibling(idx)
    return "\n\n".join(
        node.text for node, keep in zip(nodes, keep_mask) if keep and node.text
    )


def _score_nodes(nodes: list[Node]) -> tuple[list[float], list[float]]:
    """Return each container's direct paragraph score and its total with descendants and markup."""
    direct_scores = [0.0] * len(nodes)
    total_scores = [0.0] * len(nodes)
    h1_containers = set()
    for node in nodes:
        if node.text:
            parent_node = nodes[node.parent]
            idx = (
                parent_node.parent if parent_node.tag in PARAGRAPH_TAGS else node.parent
            )
            commas = sum(map(node.text.count, ",，、،"))
            direct_scores[idx] += (
                min(len(node.text) / 25, 1) + min(len(node.text) / 100, 3) + commas
            )
            if parent_node.tag == "h1":
                h1_containers.add(idx)
    for idx, score in enumerate(direct_scores):
        for weight in ANCESTOR_WEIGHTS if score else ():
            total_scores[idx] += score * weight
            if not idx:
                break
            idx = nodes[idx].parent
    for idx, node in enumerate(nodes):
        if total_scores[idx]:
            total_scores[idx] *= HEADLINE_FACTOR if idx in h1_containers else 1
            total_scores[idx] *= CONTENT_NAME_FACTOR if idx and _is_content(node) else 1
            total_scores[idx] += ARTICLE_SCORE_BONUS if node.tag == "article" else 0
    return direct_scores, total_scores


def _find_article_root(nodes: list[Node], best_idx: int, lengths: list[int]) -> int:
    """Return the index of the enclosing article, or else the outermost wrapper that adds no text."""
    idx = best_idx
    while idx:
        if nodes[idx].tag == "article":
            return idx
        idx = nodes[idx].parent
    while (
        best_idx
        and nodes[best_idx].tag != "main"
        and lengths[nodes[best_idx].parent] == lengths[best_idx]
    ):
        best_idx = nodes[best_idx].parent
    return best_idx


def _strip_boilerplate(nodes: list[Node]) -> None:
    """Clear the text inside boilerplate elements, except for an article's own headline.

    An element with the headline and most of the text is kept as a page wrapper, whatever its name.
    """
    lengths = _subtree_sums(nodes, [len(node.text) - node.linked for node in nodes])
    headline_counts = _subtree_sums(
        nodes, [node.tag in ("h1", "main") for node in nodes]
    )
    drop_mask, in_article, in_header = ([False] * len(nodes) for _ in range(3))
    for idx, node in enumerate(nodes[1:], start=1):
        parent_idx = node.parent
        in_article[idx] = in_article[parent_idx] or node.tag in ("article", "main")
        drop_mask[idx] = drop_mask[parent_idx]
        in_header[idx] = in_header[parent_idx] and node.tag not in HEADING_TAGS
        if node.tag and _is_boilerplate(node.tag, node.attributes):
            is_header = "header" in {node.tag, *_get_attribute_words(node.attributes)}
            wraps_page = (
                headline_counts[idx] and 2 * lengths[idx] > lengths[0] and not is_header
            )
            if is_header and in_article[idx]:
                in_header[idx] = node.tag not in HEADING_TAGS
            elif not wraps_page:
                drop_mask[idx] = True
        if drop_mask[idx] or in_header[idx]:
            node.text, node.linked = "", 0


def _is_content(node: Node) -> bool:
    return not CONTENT_WORDS.isdisjoint(
        {node.tag, *_get_attribute_words(node.attributes)}
    )


def _is_boilerplate(tag: str, attributes: str) -> bool:
    words = _get_attribute_words(attributes)
    return (
        tag in BOILERPLATE_TAGS
        or "hidden" in words
        or not BOILERPLATE_WORDS.isdisjoint(words)
    )


def _is_inline_boilerplate(tag: str, attributes: str) -> bool:
    """Return whether an inline element is boilerplate.

    Uses a shorter word list, since an inline class such as "comment" is usually highlighting.
    """
    blocklist = ("hidden", "ad", "advert", "advertisement", "sponsored")
    return tag in BOILERPLATE_TAGS or not _get_attribute_words(attributes).isdisjoint(
        blocklist
    )


def _get_attribute_words(attributes: str) -> frozenset[str]:
    """Return the words in an element's class, id and role, plus "hidden" if it is not displayed."""
    # Bypass the cache for long attributes such as embedded images: they fill it and never recur.
    return (
        _parse_attribute_words(attributes)
        if len(attributes) > 256
        else _parse_attribute_words_cached(attributes)
    )


def _parse_attribute_words(attributes: str) -> frozenset[str]:
    words = []
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words += _WORD.findall(_MODIFIER_CLASS.sub("", value))
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            words.append("hidden")
    return frozenset(map(str.lower, words))


_parse_attribute_words_cached = lru_cache(maxsize=1 << 14)(_parse_attribute_words)


def _subtree_sums(nodes: list[Node], values: list[int]) -> list[int]:
    for idx in range(len(nodes) - 1, 0, -1):
        values[nodes[idx].parent] += values[idx]
    return values
