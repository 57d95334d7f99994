"""A lenient HTML parser that builds a flat node list in linear time at any nesting depth."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# Element categories from the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

# Open elements that each start tag implicitly closes. <p> is omitted because any block closes it.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element, or a text node if ``tag`` is empty. Text within one ``block`` renders inline."""

    parent: int
    tag: str
    attributes: str = ""
    text: str = ""
    block: int = 0


def parse(page: str) -> list[Node]:
    """Return the body and its content nodes in document order, with parents before children."""
    nodes = [Node(-1, "body")]
    open_elements = [0]
    open_blocks = [0]
    open_tag_counts = Counter()
    block_id = 0

    def close_element(tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if open_blocks[-1] == open_elements[-1]:
                open_blocks.pop()
            closed_tag = nodes[open_elements.pop()].tag
            open_tag_counts[closed_tag] -= 1

    for text, is_end_tag, tag, attributes in _tokenize_html(page):
        if text:
            nodes.append(
                Node(open_elements[-1], "", text=_decode_entities(text), block=block_id)
            )
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        is_block = tag not in INLINE_TAGS
        block_id += is_block
        if is_end_tag:
            if open_tag_counts[tag]:
                close_element(tag)
            continue
        if tag == "a" and open_tag_counts[tag]:
            close_element(tag)
        elif is_block and tag not in _VOID_TAGS:
            while (
                inner_tag := nodes[open_blocks[-1]].tag
            ) == "p" or inner_tag in _IMPLIED_END_TAGS.get(tag, ()):
                close_element(inner_tag)
        nodes.append(Node(open_elements[-1], tag, attributes))
        if tag not in _VOID_TAGS and not (
            attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        ):
            open_elements.append(len(nodes) - 1)
            open_tag_counts[tag] += 1
            if is_block:
                open_blocks.append(open_elements[-1])
    return nodes


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments, scripts and similar have an empty tag."""
    position = 0
    while match := _MARKUP.search(page, position):
        text = page[position : match.start()]
        position = match.end()
        is_end_tag = bool(match[1])
        tag = (match[2] or "").lower()
        if tag in _RAW_TEXT_END and not is_end_tag:
            position = _RAW_TEXT_END[tag].search(page, position).end()
            tag = ""
        yield text, is_end_tag, tag, match[3]
    yield page[position:], False, "", ""


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal character references to eight digits.

    Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
    """
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)
