"""Main content extraction from web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalized by its link ratio. Articles have consistently
dense children, so the element with the highest sum of child densities is selected. The minimum density
on its path to the body becomes the page threshold. Sibling content must meet the threshold to be
included, and link lists inside the article are removed if they fall below it.

Elements marked up as boilerplate (menus, ads, notices, comments) count as link text and are always excluded.
"""

import math
import re
import string
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length

from crawlframe.llm.dom import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    Element,
    parse_page,
)

# Tags and class, id and role keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright discussion foot footer
    gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry main post story".split())
_GROUPING_TAGS = CONTAINER_TAGS | LIST_TAGS

_ATTRIBUTE_VALUE_PATTERN = r"""\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)"""
_CLASS_PATTERN = re.compile(
    rf"(?<![\w-])class{_ATTRIBUTE_VALUE_PATTERN}", re.IGNORECASE
)
_LABEL_PATTERN = re.compile(
    rf"(?<![\w-])(?:class|id|role){_ATTRIBUTE_VALUE_PATTERN}", re.IGNORECASE
)
_MODIFIER_LABEL_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|no|tag|category)[-_][\w-]*+", re.IGNORECASE
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]++|[A-Z]++")
_QUOTED_STRING_PATTERN = re.compile(r""" "[^"]*+" | '[^']*+' """, re.VERBOSE)
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(r"\shidden(?![\w-])", re.IGNORECASE)
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*+:\s*+none", re.IGNORECASE)

# Content outside the headline's container must be this many times denser to be selected instead.
_HEADLINE_BOOST = 4


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for every row, without a shuffle."""
    return pages.select(
        "page_id", "url", extract_article_text("html").alias("text")
    ).withColumn("n_chars", length("text").cast("bigint"))


def extract_article_text(html: Column | str) -> Column:
    """Extract a full page's main text: one trimmed line per block, in document order, with whitespace collapsed.

    Returns an empty string for null, empty or boilerplate-only pages. Density ties go to the first element.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page.as_py() or "") for page in pages], pa.string()
        )

    return extract(html)


def extract_main_text(html: str) -> str:
    elements, texts = parse_page(html.removeprefix("\N{BYTE ORDER MARK}"))
    boilerplate = _find_boilerplate(elements)
    _compute_densities(elements, boilerplate)
    main_content = _select_main_content(
        [element for element in elements if element not in boilerplate]
    )
    blocks = groupby(
        (text for text in texts if text.element in main_content), attrgetter("block")
    )
    lines = (
        " ".join("".join(text.value for text in block).split()) for _, block in blocks
    )
    return "\n".join(filter(None, lines))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that penalizes link characters and link tags.

    Tag and link counts of zero are treated as one to avoid division by zero.
    """
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


def _compute_densities(elements: list[Element], boilerplate: set[Element]) -> None:
    """Aggregate counts bottom-up, then set each element's density and the sum of its children's densities."""
    for element in reversed(elements):
        is_link = element.in_link or element in boilerplate
        element.chars += element.own_chars
        element.link_chars += element.own_chars * is_link
        if parent := element.parent:
            parent.chars += element.chars
            parent.lines += element.lines
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.link_tags += element.link_tags + is_link
    link_ratio = max(elements[0].link_chars, 1) / max(elements[0].chars, 1)
    for element in elements:
        element.density = composite_density(
            element.chars,
            element.tags,
            element.link_chars,
            element.link_tags,
            link_ratio,
        )
        if element.density and element.own_chars:
            # Treat an element's direct text as an additional child.
            element.density_sum += composite_density(
                element.own_chars, 1, 0, 0, link_ratio
            )
        if element.parent:
            element.parent.density_sum += element.density


def _select_main_content(elements: list[Element]) -> set[Element]:
    """Select the subtree with the highest density sum, expand it to the full article and prune link lists."""
    headlines = [
        element for element in elements if element.tag == "h1" and element.density
    ]
    headline = max(headlines, key=attrgetter("density"), default=None)
    headline_subtree = (
        _collect_subtrees(elements, [_find_enclosing_container(headline)])
        if headline
        else set()
    )
    densest = max(
        elements,
        key=lambda node: node.density_sum
        * (_HEADLINE_BOOST if node in headline_subtree else 1),
    )
    path = list(_iter_self_and_ancestors(densest))
    threshold = min(element.density for element in path)

    content_root = _find_enclosing_container(densest)
    if (
        headline
        and (article := _find_enclosing_container(headline)).tag == "article"
        and content_root in _iter_self_and_ancestors(article)
    ):
        content_root = article
    elif (
        content_root.tag == "body" and len(path) > 1 and path[-2].tag in CONTAINER_TAGS
    ):
        content_root = path[-2]
    roots = [content_root]
    if content_root.tag != "article":
        roots += [
            *_iter_content_siblings(elements, content_root, threshold),
            *([headline] if content_root in headline_subtree else []),
        ]

    link_lists = {
        element
        for element in elements
        if element.density < threshold
        and 2 * element.link_chars > element.chars
        and element.tag in _GROUPING_TAGS
    }
    return _collect_subtrees(elements, roots, without=link_lists.difference(path))


def _find_enclosing_container(element: Element) -> Element:
    """Return the enclosing ``<article>``, falling back to the nearest multi-line container, then the outermost one."""
    containers = [
        ancestor
        for ancestor in _iter_self_and_ancestors(element)
        if ancestor.tag in CONTAINER_TAGS
    ]
    articles = [container for container in containers if container.tag == "article"]
    return (
        articles
        or [container for container in containers if container.lines > 1]
        or containers[-1:]
    )[0]


def _iter_content_siblings(
    elements: list[Element], content_root: Element, threshold: float
) -> Iterator[Element]:
    """Yield siblings of ``content_root`` and of its ancestors that continue the article.

    These include paragraphs, headings and sections with a matching tag and class.
    """
    path_child_by_parent = {
        element.parent: (element, _CLASS_PATTERN.findall(element.attributes))
        for element in _iter_self_and_ancestors(content_root)
    }
    for element in elements[1:]:
        if element.parent in path_child_by_parent and (
            element.density >= threshold or element.tag in HEADING_TAGS
        ):
            path_child, classes = path_child_by_parent[element.parent]
            is_similar = (
                element.tag == path_child.tag
                and _CLASS_PATTERN.findall(element.attributes) == classes
            )
            is_nested_content = element.parent.tag != "body" and (
                element.tag in PARAGRAPH_TAGS or is_similar and classes
            )
            if element is not path_child and (
                is_nested_content or is_similar and element.tag == "section"
            ):
                yield element


def _find_boilerplate(elements: list[Element]) -> set[Element]:
    """Return hidden or boilerplate-labelled elements and their descendants, excluding page-level wrappers."""
    chars = {element: element.own_chars for element in elements}
    wrappers = set()
    for element in reversed(elements[1:]):
        chars[element.parent] += chars[element]
        if element.tag in ("h1", "main") or element in wrappers:
            wrappers.add(element.parent)
    boilerplate = set()
    in_article = set()
    in_code = set()
    for element in elements[1:]:
        # Labels on headings and inline markup describe the topic of the text, not its role in the page.
        is_heading_or_inline = (
            element.tag in HEADING_TAGS
            or element.depth > element.block_depth
            and element.parent.own_chars
        )
        labels = (
            set()
            if is_heading_or_inline or element.parent in in_code
            else _extract_label_words(element)
        )
        if (
            element.tag in ("article", "main")
            or labels & _ARTICLE_WORDS
            or element.parent in in_article
        ):
            in_article.add(element)
        if element.tag in ("pre", "code") or element.parent in in_code:
            in_code.add(element)
        is_page_header = (
            element.tag == "header" or "header" in labels
        ) and element not in in_article
        has_boilerplate_label = (
            element.tag in _BOILERPLATE_TAGS
            or labels & _BOILERPLATE_WORDS
            or is_page_header
        )
        wraps_page = (
            element in wrappers
            and 2 * chars[element] > chars[elements[0]]
            and not is_page_header
        )
        if (
            element.parent in boilerplate
            or (has_boilerplate_label or _is_hidden(element))
            and not wraps_page
        ):
            boilerplate.add(element)
    return boilerplate


def _extract_label_words(element: Element) -> set[str]:
    """Return the words in an element's class, id and role, ignoring modifiers such as ``has-sidebar``."""
    if not element.attributes:
        return set()
    values = _MODIFIER_LABEL_PATTERN.sub(
        "", " ".join(_LABEL_PATTERN.findall(element.attributes))
    )
    return {
        word.lower().rstrip(string.digits)
        for word in _LABEL_WORD_PATTERN.findall(values)
    }


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    return bool(
        attributes
        and (
            _DISPLAY_NONE_PATTERN.search(attributes)
            or _HIDDEN_ATTRIBUTE_PATTERN.search(
                _QUOTED_STRING_PATTERN.sub("", attributes)
            )
        )
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield an element and its ancestors, up to the body."""
    while element:
        yield element
        element = element.parent


def _collect_subtrees(
    elements: list[Element], roots: Iterable[Element], without: Iterable[Element] = ()
) -> set[Element]:
    collected, without = set(roots), set(without)
    for element in elements:
        if element.parent in collected and element not in without:
            collected.add(element)
    return collected
