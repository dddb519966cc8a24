"""Merkle tree fingerprints of texts, using only native Spark expressions.

The root hashes its sections, a section its paragraphs, and a paragraph its sentences. Equal root
hashes mean equal texts, and diffing two trees only requires traversing the branches that differ.

A paragraph is a line. Sections use content-defined chunking: one ends at a blank line or at a paragraph
whose hash is below a threshold (about one in eight), so an insertion affects only the section it is in.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from crawlframe.functions.once import let, with_column_once
from crawlframe.llm.corpus import coalesce_empty
from crawlframe.scaling.joins import join_null_safe

_SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?] )"
_HASH_DIGITS = 64

# A paragraph ends its section if its hex digest sorts below this value.
_SECTION_BOUNDARY_THRESHOLD = "2"


def build_merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a full text, treating null as an empty string.

    Returns ``struct<hash, sections>``. A section is ``(hash, first, paragraphs)``, where ``first`` is the
    zero-based index of its first paragraph. A paragraph is ``(hash, sentences)``, a sentence ``(hash, chars)``.
    """

    def build_sentence(sentence: Column) -> Column:
        return struct(_hash_node("sentence", sentence), length(sentence).alias("chars"))

    def build_paragraph(line: Column) -> Column:
        return _build_node(
            "sentences",
            transform(split(line, _SENTENCE_BOUNDARY_PATTERN), build_sentence),
        )

    return _build_node(
        "sections",
        let(
            transform(split(coalesce_empty(text), "\n"), build_paragraph),
            _build_sections,
        ),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the root hash as ``fingerprint``, and the ``tree`` of each ``text``, without a shuffle."""
    trees = with_column_once(
        docs.select("doc_id", "text"), "tree", build_merkle_tree("text")
    )
    return trees.selectExpr("doc_id", "tree.hash AS fingerprint", "tree")


def tree_similarity(left: Column, right: Column) -> Column:
    """Return 1 for equal root hashes, otherwise the Dice coefficient of the distinct leaves, weighted by length."""

    def compute_dice(left_leaves: Column, right_leaves: Column) -> Column:
        return try_divide(
            2 * _sum_leaf_lengths(array_intersect(left_leaves, right_leaves)),
            _sum_leaf_lengths(left_leaves) + _sum_leaf_lengths(right_leaves),
        )

    similarity = let(
        _distinct_leaves(left),
        lambda x: let(_distinct_leaves(right), lambda y: compute_dice(x, y)),
    )
    return when(left["hash"] == right["hash"], 1.0).otherwise(
        coalesce(similarity, lit(0.0))
    )


def find_first_edit(left: Column, right: Column) -> Column:
    """Return the index of the first differing paragraph, or null for equal texts. Traverses only one branch."""

    def find_in_section(index: Column) -> Column:
        left_section = get(left["sections"], index)
        right_section = get(right["sections"], index)
        offset = coalesce(left_section["first"], right_section["first"])
        return offset + zeroifnull(
            _find_first_difference(
                left_section["paragraphs"], right_section["paragraphs"]
            )
        )

    return when(
        left["hash"] != right["hash"],
        let(
            _find_first_difference(left["sections"], right["sections"]), find_in_section
        ),
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two results of :func:`fingerprint_documents`, returning ``(doc_id, change, section, paragraph)``.

    A paragraph is ``removed`` if it appears only in the old version's changed sections, and ``added``
    if only in the new version's. Indices refer to the version that contains it. Documents with equal
    root hashes and sections present in both versions are skipped. Joins on ``doc_id`` are null-safe.
    """

    def find_changed_paragraphs(left: DataFrame, right: DataFrame) -> DataFrame:
        changed = _anti_join_on_digest(
            find_changed_sections(left, right),
            find_changed_sections(right, left),
            "hash",
        )
        exploded = changed.selectExpr(
            "doc_id", "section", "first", "posexplode(paragraphs) AS (place, hash)"
        )
        return exploded.selectExpr(
            "doc_id", "section", "first + place AS paragraph", "hash"
        )

    def find_changed_sections(left: DataFrame, right: DataFrame) -> DataFrame:
        changed = _anti_join_on_digest(left, right, "fingerprint")
        exploded = changed.selectExpr(
            "doc_id", "posexplode(tree.sections) AS (section, node)"
        )
        return exploded.selectExpr(
            "doc_id",
            "section",
            "node.hash",
            "node.first",
            "node.paragraphs.hash AS paragraphs",
        )

    old = find_changed_paragraphs(before, after)
    new = find_changed_paragraphs(after, before)
    removed = _anti_join_on_digest(old, new, "hash").selectExpr(
        "doc_id", "'removed' AS change", "section", "paragraph"
    )
    return removed.union(
        _anti_join_on_digest(new, old, "hash").selectExpr(
            "doc_id", "'added'", "section", "paragraph"
        )
    )


def _hash_node(level: str, content: Column) -> Column:
    # Prefix the level for domain separation, so that a text cannot collide with a list of child hashes.
    return sha2(concat(lit(f"{level}:"), content), 256).alias("hash")


def _build_node(name: str, children: Column, *fields: Column) -> Column:
    def build_parent(nodes: Column) -> Column:
        return struct(
            _hash_node(name, array_join(nodes["hash"], "")), *fields, nodes.alias(name)
        )

    return let(children, build_parent)


def _build_sections(paragraphs: Column) -> Column:
    def mark_section_end(paragraph: Column, index: Column) -> Column:
        is_blank = paragraph["sentences"][0]["chars"] == 0
        return when(
            is_blank
            | (paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD)
            | (index == size(paragraphs) - 1),
            index,
        )

    def build_section(first: Column, last: Column) -> Column:
        children = transform(sequence(first, last), lambda i: get(paragraphs, i))
        return _build_node("paragraphs", children, first.alias("first"))

    def split_at_boundaries(ends: Column) -> Column:
        return transform(
            ends,
            lambda last, i: build_section(coalesce(get(ends, i - 1) + 1, lit(0)), last),
        )

    return let(
        array_compact(transform(paragraphs, mark_section_end)), split_at_boundaries
    )


def _distinct_leaves(tree: Column) -> Column:
    """Encode distinct leaves as hash + length strings, since Spark intersects strings by hash but structs pairwise."""
    sentences = flatten(flatten(tree["sections"]["paragraphs"])["sentences"])
    return array_distinct(
        transform(
            sentences, lambda leaf: concat(leaf["hash"], leaf["chars"].cast("string"))
        )
    )


def _sum_leaf_lengths(leaves: Column) -> Column:
    def add_length(acc: Column, leaf: Column) -> Column:
        return acc + substr(leaf, lit(_HASH_DIGITS + 1)).cast("bigint")

    return aggregate(leaves, lit(0).cast("bigint"), add_length)


def _find_first_difference(left_nodes: Column, right_nodes: Column) -> Column:
    matches = zip_with(
        left_nodes["hash"], right_nodes["hash"], lambda x, y: x.eqNullSafe(y)
    )
    return (array_position(matches, False) - 1).cast("int")


def _anti_join_on_digest(
    left: DataFrame, right: DataFrame, digest_col: str
) -> DataFrame:
    return join_null_safe(
        left, right.select("doc_id", digest_col), ["doc_id", digest_col], "left_anti"
    )
