import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlframe.llm import decontamination
from crawlframe.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from crawlframe.llm.queries import contaminated_documents
from crawlframe.llm.tiling import greedy_string_tiling
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    random_text,
    table,
)
from tests.support.compare import rows


def reference_greedy_tiling(pattern, text, min_match):
    """Compute greedy string tiling by brute force, repeatedly taking the longest match over all offset pairs."""
    pattern, text, tiles = [*pattern, None], [*text, None], []

    def match_length(i, j):
        return next(
            n
            for n in range(len(pattern))
            if pattern[i + n] is None or pattern[i + n] != text[j + n]
        )

    while True:
        matches = (
            (i, j, match_length(i, j))
            for i in range(len(pattern))
            for j in range(len(text))
        )
        pattern_start, text_start, length = max(matches, key=lambda match: match[2])
        if length < min_match:
            return tiles
        tiles.append((pattern_start, text_start, length))
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length


@given(
    st.lists(st.integers(-1, 1), max_size=20),
    st.lists(st.sampled_from([-1, 0, 0, 1, 1, None]), max_size=30),
    st.integers(1, 4),
)
@settings(deadline=None, max_examples=500)
def test_tiling_matches_brute_force(pattern, text, min_match):
    assert greedy_string_tiling(pattern, text, min_match) == reference_greedy_tiling(
        pattern, text, min_match
    )


@pytest.mark.parametrize("filter_words", [decontamination.MAX_FILTER_WORDS, 1])
def test_finds_all_leaks_regardless_of_filter_saturation(
    spark, chance, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    docs = [(i, random_text(chance, chance.randrange(50), 4)) for i in range(60)]
    items = [(i, random_text(chance, chance.randrange(1, 16), 4)) for i in range(25)]
    expected = []
    for doc_id, text in docs:
        for item_id, item in items:
            tiles = reference_greedy_tiling(item.split(), text.split(), 3)
            if (
                coverage := sum(length for _, _, length in tiles) / len(item.split())
            ) >= 0.7:
                expected.append((doc_id, item_id, coverage, tiles))
    leaks = find_leaks(
        table(spark, "documents", docs), table(spark, "benchmark", items), 3, 0.7
    ).collect()
    assert (
        sorted((*leak[:3], list(map(tuple, leak.tiles))) for leak in leaks) == expected
    )
    assert 50 < len(expected) < 750


def test_detects_reordered_and_reformatted_items_among_edge_cases(spark, chance):
    first, second, third = (random_text(chance, 8) for _ in range(3))
    prompt = "choose the best answer below"
    items = [
        (1, f"{first}. {second}. {third}."),
        (2, f"{prompt} {random_text(chance, 20)}"),
        (None, "这是一道测试题"),
    ]
    items += [items[0], (3, None), (4, ""), (5, "x")]
    docs = [
        (
            20,
            f"{third}, {random_text(chance, 30_000)} “{first.upper()}”\n{random_text(chance, 9)} {second}",
        ),
        (21, f"{first} {first} {first} {prompt}"),
        (None, "他说这是一道测试题。"),
        (None, "clean"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(table(spark, "documents", docs))
    benchmark = with_conflicting_columns(table(spark, "benchmark", items))
    flagged = flag_contaminated(docs, benchmark).collect()
    assert len(flagged) == 12
    contaminated = {tuple(row) for row in flagged if row.contaminated}
    assert contaminated == {(20, True, 1, 1.0, 1, 3), (None, True, 1, 1.0, None, 1)}
    assert rows(drop_contaminated(docs, benchmark)) == rows(
        docs.filter("doc_id != 20 OR text = 'clean'")
    )


def test_flags_verbatim_leaks_in_sample_corpus(spark, sample_dir, sample_docs):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = list(
        map(
            normalize,
            pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    texts = {doc["doc_id"]: normalize(doc["text"]) for doc in sample_docs}
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in contaminated_documents(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < len(texts) / 10
    )


def test_empty_tables(spark):
    docs = table(spark, "documents", [(1, "a b c d e")])
    items = table(spark, "benchmark", [(1, "a b c d e")])
    assert rows(drop_contaminated(docs, table(spark, "benchmark", []))) == rows(docs)
    assert flag_contaminated(table(spark, "documents", []), items).collect() == []
