"""Parse HTML into an element tree stored as a flat list, so deep nesting or malformed markup cannot stall a task."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Standard HTML tags, grouped by their role in text layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form main nav section td".split()
)
LIST_TAGS = frozenset("dl menu ol table ul".split())
PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("address blockquote figure header hgroup p pre".split())
)
_BLOCK_PART_TAGS = frozenset(
    "caption dd dt figcaption hr legend li summary tbody tfoot th thead tr".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | PARAGRAPH_TAGS | _BLOCK_PART_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_DOCUMENT_TAGS = frozenset("html head body".split())

# Start tag -> (tags it implicitly closes, scope boundary tags). An element stays open if a boundary is open inside it.
_IMPLIED_END_TAGS = {
    "a": (("a",), ("div", "table")),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =\s*+[^\s>]*+ )*+) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}

# No code point needs this many digits, and Python raises an error when converting very long digit strings to int.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{64,};?")


class Element:
    """A DOM element. Its counts initially cover only its own text and are later summed over its subtree."""

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.block_depth = self.depth if tag in _BLOCK_TAGS else parent.block_depth
        self.in_link = (
            tag == "a"
            and "href" in attributes.lower()
            or parent is not None
            and parent.in_link
        )
        self.own_chars = self.lines = self.chars = self.link_chars = self.tags = (
            self.link_tags
        ) = 0
        self.density = self.density_sum = 0.0


class TextNode(NamedTuple):
    """A decoded text node. Nodes with the same ``block`` number are on the same line."""

    block: int
    element: Element
    value: str


def parse_page(html: str) -> tuple[list[Element], list[TextNode]]:
    """Return elements (body first) and text nodes in document order, skipping scripts, styles, titles and comments."""
    body = current = Element("body", "", None)
    elements, text_nodes, open_depths = [body], [], defaultdict(lambda: [0])
    block, last_text_block, position = 0, None, 0

    def get_innermost_depth(tags: tuple[str, ...] | frozenset[str]) -> int:
        return max(open_depths[tag][-1] for tag in tags)

    def close_elements(depth: int) -> None:
        nonlocal current
        while 0 < depth <= current.depth:
            open_depths[current.tag].pop()
            current = current.parent

    while position < len(html):
        markup = _MARKUP_PATTERN.search(html, position)
        if text := html[position : markup.start() if markup else None]:
            text = (
                unescape(
                    _OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
                if "&" in text
                else text
            )
            text_nodes.append(TextNode(block, current, text))
            if num_chars := len(text.strip()):
                current.own_chars += num_chars
                current.lines += block != last_text_block
                last_text_block = block
        if not markup:
            break
        position, (closing_slash, tag, attributes) = markup.end(), markup.groups()
        if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        is_block = tag in _BLOCK_TAGS
        block += is_block or tag == "br"
        if closing_slash:
            depth = (
                get_innermost_depth(HEADING_TAGS)
                if tag in HEADING_TAGS
                else open_depths[tag][-1]
            )
            if is_block or depth > current.block_depth:
                close_elements(depth)
            continue
        if is_block:
            close_elements(open_depths["p"][-1])
        if (
            (rule := _IMPLIED_END_TAGS.get(tag))
            and (depth := get_innermost_depth(rule[0]))
            and depth > get_innermost_depth(rule[1])
        ):
            close_elements(depth)
        is_self_closing = (
            tag in _VOID_TAGS
            or not is_block
            and attributes.endswith("/")
            and tag != "a"
        )
        if tag in _RAW_TEXT_END_PATTERNS:
            position = (
                position
                if is_self_closing
                else _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            )
            continue
        elements.append(Element(tag, attributes, current))
        if not is_self_closing:
            current = elements[-1]
            open_depths[tag].append(current.depth)
    return elements, text_nodes
