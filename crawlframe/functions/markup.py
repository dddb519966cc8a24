"""Extract text, metadata and links from HTML with native expressions. Callers must decode entities.

The patterns tokenize tags as browsers do: ``>`` inside a quoted attribute does not close the tag, and
anything unclosed extends to the end of the input. Repeated groups are possessive, which keeps matching
time linear and stack depth constant on multi-megabyte pages.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    btrim,
    concat,
    endswith,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from crawlframe.functions.once import let

MAIN_ELEMENTS = ("article", "main")
BOILERPLATE_ELEMENTS = ("nav", "header", "footer", "aside")

# ``aggregate`` copies its accumulator at every step, so a page's tags are processed in blocks of this size.
_TAGS_PER_BLOCK = 1024

# Listed explicitly because Java matches a class of literal characters much faster than one containing \s.
_WHITESPACE_CHARS = r" \t\n\f\r"

_NAME_END_PATTERN = rf"(?=[{_WHITESPACE_CHARS}/>])"
_ATTRIBUTES_PATTERN = (
    rf"""(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*'|[^{_WHITESPACE_CHARS}>]*))*+"""
)
_TAG_PATTERN = rf"</?[a-zA-Z]{_ATTRIBUTES_PATTERN}>?+"
_COMMENT_PATTERN = r"<!--(?:-?>|(?:[^-]+|-(?!-!?>))*+(?:--!?>)?+)|<[!?][^>]*+>?+"
_ATTRIBUTE_PATTERN = rf"""[^{_WHITESPACE_CHARS}/>][^{_WHITESPACE_CHARS}/>=]*(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^{_WHITESPACE_CHARS}>]*))?"""
_ATTRIBUTE_VALUE_PATTERN = (
    rf"""(?:\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|[^{_WHITESPACE_CHARS}>]*))?"""
)


def _opening_tag_pattern(element: str) -> str:
    return rf"<{element}{_NAME_END_PATTERN}{_ATTRIBUTES_PATTERN}>?+"


def _raw_text_pattern(element: str) -> str:
    """Build a pattern that matches everything up to the element's closing tag as raw text."""
    return rf"(?:[^<]+|<(?!/{element}{_NAME_END_PATTERN}))*+"


def _skip_to_tag_pattern(target_pattern: str, skipping: str = _TAG_PATTERN) -> str:
    """Build a pattern that skips text and complete tags up to the first tag matching ``target_pattern``."""
    return rf"(?:[^<]+|(?!{target_pattern})(?:{skipping}|<))*+"


def _tag_with_attribute_pattern(element: str, attribute: str) -> str:
    """Build a pattern that matches an opening tag up to and including the given attribute name."""
    name_pattern = rf"{attribute}(?=[{_WHITESPACE_CHARS}/>=])"
    separator = rf"[{_WHITESPACE_CHARS}/]*+"
    return rf"<{element}{_NAME_END_PATTERN}(?:{separator}(?!{name_pattern}){_ATTRIBUTE_PATTERN})*+{separator}{name_pattern}"


def _skip_to_element_pattern(element: str) -> str:
    """Build a pattern that skips text, tags, comments, scripts and styles up to the element's next opening tag."""
    script_or_style = "|".join(
        _opening_tag_pattern(name) + _raw_text_pattern(name)
        for name in ("script", "style")
    )
    return _skip_to_tag_pattern(
        _opening_tag_pattern(element),
        skipping=f"{script_or_style}|{_TAG_PATTERN}|{_COMMENT_PATTERN}",
    )


def title(html: Column | str) -> Column:
    """Return the text of a page's first ``title`` element, or an empty string."""
    return regexp_extract(
        html,
        rf"(?i)\A{_skip_to_element_pattern('title')}{_opening_tag_pattern('title')}({_raw_text_pattern('title')})",
        1,
    )


def extract_meta_charsets(html: Column | str) -> Column:
    """Return the charset declared by each ``meta`` element, with an empty string where none is declared."""
    http_equiv_pattern = (
        _tag_with_attribute_pattern("meta", "http-equiv")
        + r"""\s*+=\s*+["']?\s*+content-type"""
    )

    def extract_charset(tag: Column) -> Column:
        attribute_names = ("charset", "content")
        charset_attr, content_attr = (
            regexp_extract(
                tag,
                rf"(?i)\A{_tag_with_attribute_pattern('meta', name)}{_ATTRIBUTE_VALUE_PATTERN}",
                1,
            )
            for name in attribute_names
        )
        content_charset = regexp_extract(
            content_attr, r"""(?i)charset\s*+=\s*+["']?\s*+([^\s;"']*+)""", 1
        )
        return when(
            (charset_attr == "") & tag.rlike(rf"(?i)\A{http_equiv_pattern}"),
            content_charset,
        ).otherwise(btrim(charset_attr, lit(" /")))

    return transform(
        regexp_extract_all(
            html, lit(rf"(?i)\G{_skip_to_element_pattern('meta')}({_TAG_PATTERN})")
        ),
        extract_charset,
    )


def extract_visible_markup(html: Column | str) -> Column:
    """Strip comments, the doctype and the contents of ``title``, ``script`` and ``style`` from a page.

    Only tags and text remain, and only ``a``, ``base`` and ``meta`` keep their attributes, which
    leaves a fraction of a typical page. The functions below expect their input in this form.
    """
    hidden_element = (
        f"({_opening_tag_pattern('(script|style|title)')})" + _raw_text_pattern(r"\2")
    )
    preserved_tag = f"({_opening_tag_pattern('(?:a|base|meta)')})"
    stripped_tag = rf"(</?[a-z][^{_WHITESPACE_CHARS}/>=]*+){_ATTRIBUTES_PATTERN}(>?)"
    # Escape a stray "<" before a comment so that removing the comment cannot create a new tag.
    escaped = regexp_replace(html, "<(?=/?<[!?])", "&lt;")
    return regexp_replace(
        escaped,
        rf"(?i)(?=<)(?:{hidden_element}|{preserved_tag}|{stripped_tag}|{_COMMENT_PATTERN})",
        "$1$3$4$5",
    )


def text(markup: Column | str) -> Column:
    """Extract all text, replacing each tag with a space."""
    return regexp_replace(markup, _TAG_PATTERN, " ")


def extract_metadata_tags(markup: Column | str) -> Column:
    """Extract only the ``meta`` and ``base`` tags, so the next two functions need not rescan the whole page."""
    pattern = rf"(?i)\G{_skip_to_tag_pattern(f'<(?:meta|base){_NAME_END_PATTERN}')}({_TAG_PATTERN})"
    return array_join(regexp_extract_all(markup, lit(pattern)), "")


def extract_meta_content(markup: Column | str, name: str) -> Column:
    """Return the ``content`` of the first ``meta`` element with the given name, or an empty string."""
    meta_pattern = (
        _tag_with_attribute_pattern("meta", "name")
        + rf"""\s*+=\s*+(?:"{name}"|'{name}'|{name}[\s>])"""
    )
    return regexp_extract(
        markup,
        rf"(?i)\A{_skip_to_tag_pattern(meta_pattern)}{_tag_with_attribute_pattern('meta', 'content')}{_ATTRIBUTE_VALUE_PATTERN}",
        1,
    )


def extract_base_href(markup: Column | str) -> Column:
    """Return the ``href`` of the first ``base`` element that has one, or an empty string."""
    base_pattern = _tag_with_attribute_pattern("base", "href")
    return regexp_extract(
        markup,
        rf"(?i)\A{_skip_to_tag_pattern(base_pattern)}{base_pattern}{_ATTRIBUTE_VALUE_PATTERN}",
        1,
    )


def extract_anchors(markup: Column | str) -> Column:
    """Return ``(href, text)`` structs in page order. Anchor text ends at ``</a>``, the next link or end of input."""
    link_pattern = _tag_with_attribute_pattern("a", "href")
    anchor_pattern = rf"(?i)\G{_skip_to_tag_pattern(link_pattern)}({_TAG_PATTERN}{_skip_to_tag_pattern(f'</a{_NAME_END_PATTERN}|{link_pattern}')})"

    def parse_anchor(anchor: Column) -> Column:
        return struct(
            regexp_extract(
                anchor, rf"(?i)\A{link_pattern}{_ATTRIBUTE_VALUE_PATTERN}", 1
            ).alias("href"),
            text(anchor).alias("text"),
        )

    return transform(regexp_extract_all(markup, lit(anchor_pattern)), parse_anchor)


def extract_main_text(markup: Column | str) -> Column:
    """Extract the text inside ``article`` and ``main``, or all non-boilerplate text if neither is present."""
    main_tag_pattern = f"<(?:{'|'.join(MAIN_ELEMENTS)}){_NAME_END_PATTERN}"
    has_main = regexp_like(
        markup, lit(rf"(?i)\A{_skip_to_tag_pattern(main_tag_pattern)}<")
    )
    main_markup = _extract_sections(markup, MAIN_ELEMENTS, inside=True)
    return text(
        when(has_main, main_markup).otherwise(
            _extract_sections(markup, BOILERPLATE_ELEMENTS, inside=False)
        )
    )


def _extract_sections(
    markup: Column | str, elements: tuple[str, ...], inside: bool
) -> Column:
    """Extract the markup inside (or outside) the given elements, regardless of nesting.

    The page is split before each of their tags. A single pass over the segments tracks the nesting
    depth per element name and flags each segment as inside (1) or outside (0).
    """
    boundary_pattern = f"</?(?:{'|'.join(elements)}){_NAME_END_PATTERN}"
    element_names = array(*map(lit, elements))

    def get_leading_tag(segment: Column) -> Column:
        return lower(regexp_extract(segment, rf"(?i)\A{boundary_pattern}", 0))

    def process_tag(acc: Column, tag: Column) -> Column:
        def update_depth(depth: Column, name: Column) -> Column:
            delta = (
                when(~endswith(tag, name), 0)
                .when(tag.startswith("</"), -1)
                .otherwise(1)
            )
            return greatest(depth + delta, lit(0))

        depths = zip_with(acc["depths"], element_names, update_depth)
        flag = when(array_max(depths) > 0, "1").otherwise("0")
        return struct(depths.alias("depths"), concat(acc["marks"], flag).alias("marks"))

    def filter_segments(segments: Column) -> Column:
        def process_block(acc: Column, start_index: Column) -> Column:
            def merge_block(block: Column) -> Column:
                return block.withField(
                    "marks", array_append(acc["marks"], block["marks"])
                )

            indices = sequence(
                start_index, least(start_index + _TAGS_PER_BLOCK, size(segments)) - 1
            )
            block_acc = struct(acc["depths"].alias("depths"), lit("").alias("marks"))
            tags = transform(
                indices, lambda index: get_leading_tag(get(segments, index))
            )
            return aggregate(tags, block_acc, process_tag, merge_block)

        initial_acc = expr(
            f"struct(array_repeat(0, {len(elements)}) AS depths, array('') AS marks)"
        )
        blocks = aggregate(
            sequence(lit(0), size(segments) - 1, lit(_TAGS_PER_BLOCK)),
            initial_acc,
            process_block,
        )
        flags = split(array_join(blocks["marks"], ""), "")
        target_flag = "1" if inside else "0"
        return array_join(
            zip_with(
                segments,
                flags,
                lambda segment, flag: when(flag == target_flag, segment),
            ),
            "",
        )

    return let(
        regexp_extract_all(
            markup,
            lit(rf"(?i)(?:{_TAG_PATTERN})?+{_skip_to_tag_pattern(boundary_pattern)}"),
            0,
        ),
        filter_segments,
    )
