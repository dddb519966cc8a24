"""Near-duplicate detection with SimHash (Charikar, 2002) and sharded BK-trees.

1. Deduplicate the fingerprints, so exact duplicates add no cost to later steps.
2. Fingerprints within the Hamming radius match on at least one of radius + 1 bit blocks (Manku, Jain
   and Das Sarma, 2007). Bucket by each block and compare fingerprints only within a bucket. Split
   oversized buckets recursively on their remaining bits.
3. Split each bucket into a few shards of bounded size and build a BK-tree per shard.
4. Replicate each tree to the shards of its bucket and query it with their fingerprints. Trees are
   shuffled between executors, so no single machine holds all of them.
5. Reduce the matches of each search to the edges needed for connectivity, then compute connected components.

Buckets are never truncated, so the components are identical to those of an all-pairs comparison.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count_if,
    encode,
    explode,
    expr,
    lit,
    xxhash64,
)
from xxhash import xxh64_intdigest

from crawlframe.llm.bk_trees import build_forest, search_forest
from crawlframe.llm.components import link_to_roots, build_star_links
from crawlframe.llm.corpus import row_key, small_batches, unique_column_name
from crawlframe.llm.words import to_list_array, split_ranges_by_cost, sizes_to_offsets
from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.parallel import get_task_count
from crawlframe.scaling.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 1000

# Buckets that need more shards than this are split, which bounds how often a tree is replicated.
MAX_SHARDS = 8

_SEED = 42
_HASHES_PER_BATCH = 1 << 15

# Trees are searched in batches sized to visit roughly this many nodes in the worst case.
_VISITS_PER_BATCH = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return the ``doc_id``, hexadecimal ``fingerprint`` and ``component_id`` of every row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and each component is
    labelled with its smallest id. Null and empty texts get fingerprint zero and are matched as usual.
    Rows with a null id are matched too, but never supply the label. Duplicate rows are preserved.
    """
    with small_batches(docs.sparkSession):
        hashed = materialize(
            docs.select("doc_id", simhash("text", shingle_words).alias("node"))
        )
    roots = link_to_roots(
        find_hamming_links(hashed.select("node").distinct(), max_distance, shard_size)
    )
    with_roots = lookup_join(hashed, roots, "node").selectExpr(
        "doc_id", "node", "nvl(parent, node) AS root"
    )
    component_ids = with_roots.groupBy("root").agg(expr("min(doc_id) AS component_id"))
    labelled = lookup_join(with_roots, component_ids, "root")
    return labelled.selectExpr(
        "doc_id", "lower(lpad(hex(node), 16, '0')) AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, with all columns, choosing the smallest ``doc_id`` (nulls first)."""
    groups = find_near_duplicate_groups(
        docs.select(row_key().alias("doc_id"), "text"), shingle_words, max_distance
    )
    canonical_keys = materialize(
        groups.filter("doc_id = component_id").groupBy("doc_id").count()
    )
    key = unique_column_name(docs, "key")

    def select_canonical_rows(condition: str) -> DataFrame:
        return docs.join(
            canonical_keys.filter(condition).select(col("doc_id").alias(key)),
            row_key() == col(key),
            "left_semi",
        )

    # Both joins reuse one shuffle of the text, which Spark may split. Each task then emits one copy of a duplicate row.
    deduplicated = (
        select_canonical_rows("count > 1")
        .withColumn(key, xxhash64("text"))
        .dropDuplicates(["doc_id", key])
        .drop(key)
    )
    return select_canonical_rows("count = 1").union(deduplicated)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a ``bigint``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is ASCII-lowercased
    and split on ASCII whitespace. Text shorter than a shingle forms a single shingle, and text with no
    words hashes to zero.
    """

    def compute_fingerprint(encoded: bytes) -> bytes:
        words = encoded.lower().split()
        shingles = zip(
            *[words[offset:] for offset in range(min(shingle_words, len(words)))]
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_fingerprint(text.as_py() or b"") for text in texts),
                "<i8",
            )
        )

    return compute_fingerprints(encode(text, "utf-8"))


def find_hamming_links(
    nodes: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``(node, parent)`` edges between distinct ``node`` values.

    The edges produce the same connected components as linking every pair within Hamming distance ``radius``.
    """
    bucketed = reduce(
        DataFrame.unionByName,
        _iter_candidate_buckets(nodes, radius, MAX_SHARDS * shard_size),
    )
    sharded = bucketed.withColumn("shards", ceil(col("count") / shard_size))
    shards = sharded.groupBy(
        "bucket", "shards", expr("pmod(xxhash64(node), shards) AS shard")
    )
    trees = shards.agg(expr("sort_array(collect_list(node)) AS nodes")).mapInArrow(
        _build_trees,
        "bucket bigint, shards bigint, shard bigint, nodes array<bigint>, parents array<int>",
    )
    replicated_trees = trees.selectExpr(
        "*", "explode(sequence(0, shards - 1)) AS other"
    ).selectExpr(
        "struct(bucket, least(shard, other), greatest(shard, other)) AS meeting",
        "struct(shard, nodes, parents) AS tree",
    )
    # Searches are expensive relative to their input size, so set the partition count explicitly.
    shard_pairs = replicated_trees.repartition(
        get_task_count(nodes.sparkSession), "meeting"
    ).groupBy("meeting")
    searches = shard_pairs.agg(
        expr("min(tree) AS tree"), expr("max(tree).nodes AS queries")
    )
    return searches.select("tree.nodes", "tree.parents", "queries").mapInArrow(
        partial(_search_trees, radius), "node bigint, parent bigint"
    )


def _iter_candidate_buckets(
    nodes: DataFrame, radius: int, limit: int
) -> Iterator[DataFrame]:
    """Yield ``(bucket, node, count)`` DataFrames such that any two nodes within ``radius`` share a bucket.

    Nodes in a bucket match on the masked bits. Buckets with more than ``limit`` nodes are split with refined masks.
    """
    entries = nodes.select(
        "node", explode(lit(_build_initial_masks(radius))).alias("mask")
    )
    for level in count():
        entries = entries.selectExpr(
            "node", "mask", f"xxhash64({level}, mask, node & mask) AS bucket"
        )
        candidate_buckets = (
            entries.groupBy("bucket", "mask").count().filter("count > 1")
        )
        flagged_buckets = candidate_buckets.withColumn(
            "crowded", expr(f"count > {limit} AND bit_count(~mask) > {radius}")
        )
        bucket_sizes, metrics = materialize_with_metrics(
            flagged_buckets, crowded=count_if("crowded")
        )
        members = entries.drop("mask")
        yield lookup_join(
            members,
            bucket_sizes.filter("NOT crowded").select("bucket", "count"),
            "bucket",
            "inner",
        )
        if not metrics["crowded"]:
            return
        refined_masks = bucket_sizes.filter("crowded").select(
            "bucket", explode(_refine_mask("mask", radius)).alias("mask")
        )
        entries = materialize(
            lookup_join(members, refined_masks, "bucket", "inner")
            .select("node", "mask")
            .distinct()
        )


def _build_initial_masks(radius: int) -> np.ndarray:
    blocks = [
        sum(1 << bit for bit in range(block, 64, radius + 1))
        for block in range(radius + 1)
    ]
    return np.array(blocks, np.uint64).view(np.int64)


def _refine_mask(mask: str, radius: int) -> Column:
    """Distribute the mask's unset bits round-robin across ``radius + 1`` copies of the mask.

    Any ``radius`` differing bits leave at least one copy unaffected.
    """
    unset_bits = f"filter(sequence(0, 63), bit -> getbit({mask}, bit) = 0)"
    block_bits = f"filter({unset_bits}, (bit, turn) -> turn % {radius + 1} = block)"
    refined_mask = (
        f"aggregate({block_bits}, {mask}, (bits, bit) -> bits | shiftleft(1L, bit))"
    )
    return expr(f"transform(sequence(0, {radius}), block -> {refined_mask})")


def _flatten_with_offsets(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, offsets = _flatten_with_offsets(batch["nodes"])
        yield batch.append_column(
            "parents", to_list_array(build_forest(values, offsets), offsets)
        )


def _search_trees(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tree_sizes, query_counts = (
            batch[name].value_lengths().to_numpy().astype(np.int64)
            for name in ("nodes", "queries")
        )
        for start, end in split_ranges_by_cost(
            tree_sizes * query_counts, _VISITS_PER_BATCH
        ):
            (values, offsets), (parents, _), (queries, _) = map(
                _flatten_with_offsets, batch[start:end].columns
            )
            tree_indices = np.repeat(np.arange(end - start), query_counts[start:end])
            pairs = search_forest(
                values, parents, offsets, queries, tree_indices, radius
            )
            yield pa.record_batch(list(build_star_links(*pairs)), ["node", "parent"])
