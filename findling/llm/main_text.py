"""Extract the main text of web pages by composite text density (Sun, Song and Liao, SIGIR 2011)."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.llm import dom
from findling.llm.arrays import to_struct_array
from findling.llm.frames import sanitize_text, with_derived_columns

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disqus "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Names with these words ("has-sidebar", "tag-cookies") describe the page and are not boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Elements that can be part of an article but never its container.
_FRAGMENT_TAGS = (
    dom.INLINE_TAGS
    | dom.HEADING_TAGS
    | frozenset(
        "blockquote dd dl dt figcaption figure li ol p pre table tbody thead tr ul".split()
    )
)

# Density sum multiplier inside an article or main element that contains the title.
_TITLED_WEIGHT = 4

# Minimum fraction of the best density sum for a non-sibling element to continue the article.
_CONTINUATION_RATIO = 0.5

# An element with multiple links is a menu if they make up at least this fraction of its text.
_MENU_LINK_RATIO = 0.8

_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WHITE_SPACE = re.compile(r"[ \t-\r]{2,}|[\t-\r]")


@dataclass(slots=True)
class _SubtreeStats:
    """Statistics for a node and its descendants, which follow it up to ``end`` (exclusive)."""

    end: int
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    has_title: bool = False
    furniture: bool = False
    density: float = 0.0
    density_sum: float = 0.0


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add each page's main content as an array of ``blocks`` and as their concatenated ``text``.

    Each node gets a text density: characters per tag, adjusted for the fraction of link text.
    Elements marked as boilerplate (menus, ads, forms, comments and so on) count as links and are
    never returned. The article is the subtree with the highest sum of child densities. The minimum
    density on the path from there to the body is the threshold for further content: its siblings,
    and elements elsewhere with the same tag and class, are included only if they and all their
    ancestors meet it. Among the siblings of an article element, only articles and sections qualify.

    Character references are decoded and ASCII whitespace is collapsed. A page that is null, empty
    or all boilerplate yields no blocks and an empty text; malformed HTML is parsed best-effort.
    Rows are processed independently, without a shuffle, so duplicates are preserved. Ties go to the
    first subtree. Existing ``blocks`` and ``text`` columns are replaced and all others are kept.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        blocks = [extract_main_blocks(page) for page in pages.to_pylist()]
        return to_struct_array(blocks=pa.array(blocks, pa.list_(pa.string())))

    extracted = with_derived_columns(
        pages, sanitize_text(column), extract_batch, "blocks array<string>"
    )
    return extracted.withColumn("text", F.array_join("blocks", " "))


def extract_main_blocks(page: str) -> list[str]:
    """Return the text blocks of a page's main content in document order."""
    nodes = dom.parse(page)
    subtrees = _compute_subtree_stats(nodes)
    _mark_boilerplate(nodes, subtrees)
    _add_densities(nodes, subtrees)
    _mark_menus(nodes, subtrees)
    text_nodes = [
        nodes[index]
        for root in _find_content_roots(nodes, subtrees)
        for index in range(root, subtrees[root].end)
        if nodes[index].text and not subtrees[index].furniture
    ]
    raw_blocks = (
        "".join(node.text for node in run)
        for _, run in groupby(text_nodes, lambda n: n.block)
    )
    return [
        block for raw in raw_blocks if (block := _WHITE_SPACE.sub(" ", raw).strip(" "))
    ]


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, body_link_ratio: float
) -> float:
    """Compute characters per tag, adjusted for links.

    ``body_link_ratio`` is the fraction of the body's characters that are link text.
    """
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    link_weight = math.log(
        chars / (chars - link_chars) * link_chars + body_link_ratio * chars + math.e
    )
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    return chars / tags * math.log(inverse_link_ratio + 1, link_weight)


def _compute_subtree_stats(nodes: list[dom.Node]) -> list[_SubtreeStats]:
    subtrees = [
        _SubtreeStats(index + 1, len(node.text.strip()))
        for index, node in enumerate(nodes)
    ]
    for node, tree in zip(nodes[:0:-1], subtrees[:0:-1], strict=True):
        parent = subtrees[node.parent]
        parent.end = max(parent.end, tree.end)
        parent.chars += tree.chars
        parent.tags += tree.tags + bool(node.tag)
        parent.has_title |= tree.has_title or node.tag in ("h1", "main")
    return subtrees


def _mark_boilerplate(nodes: list[dom.Node], subtrees: list[_SubtreeStats]) -> None:
    """Set ``furniture`` on boilerplate nodes, and count both boilerplate and links as link text."""
    link_end = boilerplate_end = article_end = header_end = heading_end = 0
    for index, (node, tree) in enumerate(zip(nodes, subtrees, strict=True)):
        if index >= boilerplate_end and _is_boilerplate(node, tree, subtrees[0]):
            boilerplate_end = tree.end
            if "header" in node.tag + node.attributes and index < article_end:
                header_end = tree.end
        if node.tag in ("article", "main"):
            article_end = max(article_end, tree.end)
        elif node.tag == "a" and "href" in node.attributes.lower():
            link_end = tree.end
        elif node.tag in dom.HEADING_TAGS and index < header_end:
            # A heading in the article's own header is content, not boilerplate.
            heading_end = max(heading_end, tree.end)
        tree.furniture = heading_end <= index < boilerplate_end
        if tree.furniture or index < link_end:
            tree.link_chars = 0 if node.tag else tree.chars
            tree.link_tags = int(bool(node.tag))


def _is_boilerplate(node: dom.Node, tree: _SubtreeStats, body: _SubtreeStats) -> bool:
    has_marker = node.tag in _BOILERPLATE_TAGS
    for name, *value_groups in _ATTRIBUTE.findall(node.attributes):
        name, value = name.lower(), "".join(value_groups)
        if name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            return True
        if name in ("class", "id", "role") and node.tag not in ("h1", "main"):
            has_marker = has_marker or any(map(_is_boilerplate_name, value.split()))
    # Some pages wrap all their content in a form, or in a container named after its sidebar.
    wraps_page = tree.has_title and 2 * tree.chars > body.chars and node.tag != "header"
    return has_marker and not wraps_page


def _is_boilerplate_name(name: str) -> bool:
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    return bool(words & _BOILERPLATE_WORDS) and not words & _MODIFIER_WORDS


def _add_densities(nodes: list[dom.Node], subtrees: list[_SubtreeStats]) -> None:
    body_link_ratio = max(sum(tree.link_chars for tree in subtrees), 1) / max(
        subtrees[0].chars, 1
    )
    for node, tree in zip(reversed(nodes), reversed(subtrees), strict=True):
        tree.density = composite_density(
            tree.chars, tree.tags, tree.link_chars, tree.link_tags, body_link_ratio
        )
        if node.parent >= 0:
            parent = subtrees[node.parent]
            parent.link_chars += tree.link_chars
            parent.link_tags += tree.link_tags
            parent.density_sum += tree.density


def _mark_menus(nodes: list[dom.Node], subtrees: list[_SubtreeStats]) -> None:
    """Mark link lists as boilerplate, even if they have no marker or are inside the article."""
    link_prefix_sums = list(accumulate((node.tag == "a" for node in nodes), initial=0))
    paragraph_prefix_sums = list(
        accumulate(map(_is_plain_paragraph, nodes, subtrees), initial=0)
    )
    menu_end = 0
    for index, (node, tree) in enumerate(zip(nodes, subtrees, strict=True)):
        if (
            link_prefix_sums[tree.end] - link_prefix_sums[index] > 1
            and paragraph_prefix_sums[tree.end] == paragraph_prefix_sums[index]
            and tree.link_chars >= _MENU_LINK_RATIO * tree.chars
            and node.tag not in dom.INLINE_TAGS
            and node.tag not in ("body", "p")
        ):
            menu_end = max(menu_end, tree.end)
        tree.furniture |= index < menu_end


def _is_plain_paragraph(node: dom.Node, tree: _SubtreeStats) -> bool:
    return node.tag in ("p", "h1") and tree.link_chars < tree.chars


def _find_content_roots(
    nodes: list[dom.Node], subtrees: list[_SubtreeStats]
) -> list[int]:
    """Return the roots of the non-overlapping article and title subtrees, in document order."""
    densest = _find_densest_node(nodes, subtrees)
    if not subtrees[densest].density_sum:
        return []
    container = _find_article_containers(nodes)[densest]
    selected = {
        container,
        *_find_continuations(nodes, subtrees, container, subtrees[densest].density_sum),
    }
    if not any(subtrees[root].has_title for root in selected):
        titles = [
            n
            for n in range(container)
            if nodes[n].tag == "h1" and not subtrees[n].furniture
        ]
        selected.update(title for title in titles[-1:] if subtrees[title].density)
    roots: list[int] = []
    for root in sorted(selected):
        if not roots or root >= subtrees[roots[-1]].end:
            roots.append(root)
    return roots


def _find_densest_node(nodes: list[dom.Node], subtrees: list[_SubtreeStats]) -> int:
    scores, titled_end = [], 0
    for index, (node, tree) in enumerate(zip(nodes, subtrees, strict=True)):
        if tree.has_title and node.tag in ("article", "main"):
            titled_end = max(titled_end, tree.end)
        scores.append(tree.density_sum * (_TITLED_WEIGHT if index < titled_end else 1))
    return scores.index(max(scores))


def _find_continuations(
    nodes: list[dom.Node],
    subtrees: list[_SubtreeStats],
    container: int,
    best_sum: float,
) -> Iterator[int]:
    """Yield sibling or similar nodes that meet the minimum density on the path to ``container``."""
    threshold, index = math.inf, container
    while index >= 0:
        threshold = min(threshold, subtrees[index].density)
        index = nodes[index].parent
    tag = nodes[container].tag
    classes = _get_css_classes(nodes[container])
    # Comments and teasers also use article elements, so that tag alone is not enough for a match.
    is_matchable = tag != "article" or bool(classes)
    index = 0
    while index < len(subtrees):
        node, tree = nodes[index], subtrees[index]
        if tree.density < threshold:
            index = tree.end
            continue
        if node.parent == nodes[container].parent:
            is_continuation = tag != "article" or node.tag in ("article", "section")
        else:
            has_enough_content = (
                tree.tags > 1 and tree.density_sum >= _CONTINUATION_RATIO * best_sum
            )
            is_continuation = (
                has_enough_content
                and is_matchable
                and node.tag == tag
                and _get_css_classes(node) == classes
            )
        if is_continuation and not tree.furniture and not index < container < tree.end:
            yield index
        index += 1


def _get_css_classes(node: dom.Node) -> set[str]:
    return {
        css_class
        for name, *value_groups in _ATTRIBUTE.findall(node.attributes)
        if name.lower() == "class"
        for css_class in "".join(value_groups).split()
    }


def _find_article_containers(nodes: list[dom.Node]) -> list[int]:
    """Map each node to its enclosing article element, or else the nearest non-fragment element."""
    containers = [0]
    for index, node in enumerate(nodes[1:], 1):
        parent_container = containers[node.parent]
        is_fragment = (
            not node.tag
            or node.tag in _FRAGMENT_TAGS
            or nodes[parent_container].tag == "article"
        )
        containers.append(parent_container if is_fragment else index)
    return containers
