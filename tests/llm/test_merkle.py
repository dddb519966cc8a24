import hashlib
import re

import pytest
from pyspark.sql.functions import col

from crawlframe.llm.merkle import (
    fingerprint_documents,
    find_first_edit,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    executed_plan,
    random_text,
    table,
)
from tests.support.compare import rows


def reference_merkle_root(text):
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for line in (text or "").split("\n"):
        paragraph_hash = hash_node(
            "sentences",
            "".join(
                hash_node("sentence", part) for part in re.split(r"(?<=[.!?] )", line)
            ),
        )
        sections[-1] += paragraph_hash
        if not line or paragraph_hash[0] in "01":
            sections.append("")
    return hash_node(
        "sections",
        "".join(hash_node("paragraphs", section) for section in sections if section),
    )


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark, chance):
    long_text = "\n".join(
        f"{random_text(chance, 3)}. {random_text(chance, 2)}" for _ in range(20_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "a b",
        "a. b",
        "a.\nb",
        "a. b",
        long_text,
    ]
    docs = [*enumerate(texts), (None, "x"), (3, "x")]
    result = fingerprint_documents(
        with_conflicting_columns(table(spark, "documents", docs))
    ).select("doc_id", "fingerprint")
    assert rows(result) == rows(
        (doc_id, reference_merkle_root(text)) for doc_id, text in docs
    )
    assert len({reference_merkle_root(text) for text in texts}) == len(
        {text or "" for text in texts}
    )
    assert not re.search("Python|Pandas|Arrow", executed_plan(result))


def test_tree_similarity_and_first_edit(spark, chance):
    lines = [random_text(chance, 5) for _ in range(200)]
    cases = [
        ("same", "same", 1.0, None),
        (None, "", 1.0, None),
        ("", "\n", 0.0, 1),
        ("one", "other", 0.0, 0),
        ("aaa\nbbb\nccc\nddd", "aaa\nbbb\nccc\neee", 0.75, 3),
        ("Aa. Bbbb", "Aa. Cccc", 0.5, 0),
        ("aa\nbb", "aa\nbb\ncccc", 2 / 3, 2),
        ("\n".join(lines), "\n".join([*lines[:150], "", *lines[150:]]), 1.0, 150),
    ]
    pairs = spark.createDataFrame(
        [case[:2] for case in cases], "one string, other string"
    )
    trees = pairs.select(
        build_merkle_tree("one").alias("one"), build_merkle_tree("other").alias("other")
    )
    actual = trees.select(
        tree_similarity(col("one"), col("other")),
        find_first_edit(col("one"), col("other")),
    ).collect()
    assert [tuple(row) for row in actual] == [
        (pytest.approx(similarity), edit) for _, _, similarity, edit in cases
    ]


def test_locates_edits_despite_shifted_lines(spark, chance):
    lines = [random_text(chance, 5) for _ in range(300)]
    edited = [
        "a new opening",
        *lines[:100],
        "a replacement",
        *lines[101:250],
        *lines[251:],
    ]
    before = table(
        spark, "documents", [(1, "\n".join(lines)), (2, "unchanged"), (3, "gone")]
    )
    after = table(
        spark, "documents", [(1, "\n".join(edited)), (2, "unchanged"), (None, "new")]
    )
    edits = locate_edits(
        fingerprint_documents(before), fingerprint_documents(after)
    ).drop("section")
    assert rows(edits) == [
        (1, "added", 0),
        (1, "added", 101),
        (1, "removed", 100),
        (1, "removed", 250),
        (3, "removed", 0),
        (None, "added", 0),
    ]


def test_empty_input(spark):
    empty_df = fingerprint_documents(table(spark, "documents", []))
    assert empty_df.isEmpty() and locate_edits(empty_df, empty_df).isEmpty()
