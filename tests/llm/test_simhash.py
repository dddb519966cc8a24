import re
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from crawlframe.llm import components, simhash
from crawlframe.llm.bk_trees import build_forest, search_forest
from crawlframe.llm.components import link_to_roots
from crawlframe.llm.queries import near_duplicate_documents
from crawlframe.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    find_near_duplicate_groups,
)
from crawlframe.llm.words import sizes_to_offsets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    random_text,
    table,
)
from tests.support.compare import rows


def reference_simhash(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0d]+", lowered)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_hamming_groups(values, radius):
    """Map each value to its connected component using brute-force pairwise Hamming distances."""
    groups = {value: {value} for value in values}
    for left in groups:
        for right in groups:
            if ((left ^ right) % 2**64).bit_count() <= radius and groups[
                left
            ] is not groups[right]:
                groups[left] |= groups[right]
                groups.update(dict.fromkeys(groups[right], groups[left]))
    return groups


def reference_components(docs):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    groups = reference_hamming_groups([value for _, value in fingerprints], 3)
    for doc_id, value in fingerprints:
        members = [
            other_id
            for other_id, other in fingerprints
            if other in groups[value] and other_id is not None
        ]
        yield doc_id, f"{value:016x}", min(members, default=None)


def test_sample_matches_brute_force_reference(spark, sample_dir, sample_docs):
    expected = rows(
        reference_components([(doc["doc_id"], doc["text"]) for doc in sample_docs])
    )
    assert rows(near_duplicate_documents(spark, sample_dir)) == expected
    assert len({row[2] for row in expected}) < len(expected)


def test_near_duplicates_are_grouped_transitively(spark, chance):
    words = random_text(chance, 4400).split()
    docs = [
        (start, " ".join(words[start : start + 4000])) for start in range(0, 400, 2)
    ]
    expected = rows(reference_components(docs))
    assert rows(find_near_duplicate_groups(table(spark, "documents", docs))) == expected
    first, *others = [
        int(fingerprint, 16) for _, fingerprint, component in expected if component == 0
    ]
    assert max((first ^ other).bit_count() for other in others) > 3


def test_groups_and_deduplicates_edge_case_rows(spark, chance):
    text = random_text(chance, 3000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "A  B"),
        (21, "a\nb"),
        (22, "É b"),
        (23, "é b"),
    ]
    docs += [(None, "alone"), (None, "apart")]
    docs += [
        (31, text),
        (30, f"{text} more"),
        (30, f"{text} more"),
        (40, "same " * 70_000),
    ]
    docs_df = with_conflicting_columns(table(spark, "documents", docs))
    assert rows(find_near_duplicate_groups(docs_df)) == rows(reference_components(docs))
    expected_df = docs_df.filter(
        "doc_id IS NULL OR doc_id NOT IN (1, 2, 4, 21, 31)"
    ).distinct()
    assert rows(drop_near_duplicates(docs_df)) == rows(expected_df)
    assert drop_near_duplicates(table(spark, "documents", [])).collect() == []


@given(
    st.lists(
        st.lists(st.integers(-40, 40), min_size=1, unique=True), min_size=1, max_size=4
    ),
    st.integers(0, 4),
)
@settings(deadline=None)
def test_bk_tree_search_returns_exactly_the_values_within_radius(trees, radius):
    values = np.concatenate(trees)
    offsets = sizes_to_offsets(np.array(list(map(len, trees))))
    queries = np.arange(-50, 50)
    matches = search_forest(
        values,
        build_forest(values, offsets),
        offsets,
        queries,
        queries % len(trees),
        radius,
    )
    assert sorted(zip(*matches)) == sorted(
        (query, value)
        for query in range(-50, 50)
        for value in trees[query % len(trees)]
        if ((query ^ value) % 2**64).bit_count() <= radius
    )


@pytest.mark.parametrize("shard_size", [20, 4])
def test_splitting_and_sharding_skewed_buckets_preserves_connectivity(
    spark, chance, shard_size
):
    centers = [chance.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in chance.sample(range(64), chance.randrange(6)))
        for _ in range(1000)
    )
    values = {(chance.choice(centers) ^ mask) - 2**63 for mask in flip_masks}
    nodes_df = spark.createDataFrame([(value,) for value in values], "node bigint")
    links_df = find_hamming_links(nodes_df, 3, shard_size)
    roots = {
        value: min(group)
        for value, group in reference_hamming_groups(values, 3).items()
    }
    assert rows(link_to_roots(links_df)) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_bucket_with_all_fingerprints_is_split_to_fit_size_limit(spark):
    nodes_df = spark.range(30_000).selectExpr(
        f"xxhash64(id) | {int('1' * 16, 16)} AS node"
    )
    levels = list(simhash._iter_candidate_buckets(nodes_df, radius=3, limit=100))
    assert len(levels) == 2 and all(
        level.filter("count > 100").isEmpty() for level in levels
    )


def test_long_chain_resolves_to_single_root_with_small_tasks(
    spark, chance, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 2)
    chain = chance.sample(range(2000), 2000)
    pairs = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    links_df = spark.createDataFrame(pairs, "node bigint, parent bigint")
    assert rows(link_to_roots(links_df)) == [(node, 0) for node in range(1, 2000)]
