"""Incrementally merge new captures into stored tables, with the same result as a full rebuild.

A merge reads the new captures and the stored tables, never the earlier captures, and writes only
changed rows. Stored tables are looked up by the batch's keys, and stored text is read only for
rows that are rewritten or that tie with a new document. Each merge is idempotent and commits its
tables atomically. Batch size is unbounded, so neither the batch nor the matching stored rows
are broadcast.

Each merge function returns the rows that it inserted or updated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, sha2, struct, to_json, unhex

from crawlframe.functions.suffixes import SuffixRules
from crawlframe.operators.boosts import capture_boosts
from crawlframe.operators.captures import parsed_captures, with_host_and_domain
from crawlframe.operators.dedup import (
    get_candidate_documents,
    collect_capture_dates,
    keep_latest,
    resolve_revisits,
)
from crawlframe.operators.index import index_documents
from crawlframe.operators.inlinks import (
    InlinkCounts,
    get_capture_inlinks,
    domain_inlinks,
    page_inlinks,
)
from crawlframe.operators.links import distinct_domain_pairs, link_graph
from crawlframe.plans.sharded_index import DEFAULT_SHARDS, ShardedIndex
from crawlframe.scaling.joins import join_null_safe
from crawlframe.scaling.parallel import run_concurrently
from crawlframe.scaling.portions import prefer_shuffle_joins
from crawlframe.scaling.scratch import materialize, materialize_with_metrics
from crawlframe.schemas import DOCUMENT_FIELDS
from crawlframe.sources.datasets import Dataset, Layout

_VERSION_KEY = ["url", "digest"]
_DIGEST_LAYOUT = Layout(found_by="digest")

# Compare a new document with the stored one (``held``), following keep_latest's ordering without reading the text.
_MERGE_OUTCOME_SQL = """
    CASE WHEN held IS NULL THEN 'wins'
         WHEN NOT date <=> held.date THEN if(held.date IS NULL OR date > held.date, 'wins', 'loses')
         WHEN NOT url <=> held.url THEN if(held.url IS NULL OR url < held.url, 'wins', 'loses')
         ELSE if(checksum = held.checksum, 'loses', 'ties') END AS standing"""


def merge_parsed_captures(
    captures: DataFrame, rules: SuffixRules, dataset: Dataset
) -> DataFrame:
    """Append the ``(url, digest)`` pairs that are not already in ``parsed_captures``."""
    with dataset.transaction(), prefer_shuffle_joins(dataset.spark):
        return _append_new_rows(
            dataset,
            "parsed_captures",
            parsed_captures(captures, rules),
            ["domain", *_VERSION_KEY],
        )


def merge_link_graph(
    captures: DataFrame, rules: SuffixRules, dataset: Dataset
) -> DataFrame:
    """Append the edges that are not already in ``link_graph``."""
    with dataset.transaction(), prefer_shuffle_joins(dataset.spark):
        return _append_new_rows(
            dataset, "link_graph", link_graph(captures, rules), ["src", "dest"]
        )


def merge_inlink_counts(
    captures: DataFrame, rules: SuffixRules, dataset: Dataset
) -> InlinkCounts:
    """Merge the graph, then increment ``page_inlinks`` for new edges and ``domain_inlinks`` for new domain pairs."""
    with dataset.transaction(), prefer_shuffle_joins(dataset.spark):
        new_edges = merge_link_graph(captures, rules, dataset)

        def increment_page_counts() -> DataFrame:
            return _increment_counts(
                dataset, "page_inlinks", page_inlinks(new_edges), "url"
            )

        def increment_domain_counts() -> DataFrame:
            new_pairs = _append_new_rows(
                dataset,
                "domain_pairs",
                distinct_domain_pairs(new_edges),
                ["src_domain", "dest_domain"],
            )
            return _increment_counts(
                dataset, "domain_inlinks", domain_inlinks(new_pairs), "domain"
            )

        return InlinkCounts(
            *run_concurrently(
                dataset.spark, increment_page_counts, increment_domain_counts
            )
        )


def read_inlink_counts(dataset: Dataset) -> InlinkCounts:
    """Read the page and domain count tables maintained by :func:`merge_inlink_counts`."""
    return InlinkCounts(dataset.read("page_inlinks"), dataset.read("domain_inlinks"))


def merge_capture_boosts(
    captures: DataFrame, rules: SuffixRules, dataset: Dataset
) -> DataFrame:
    """Upsert ``capture_boosts`` for new captures and for existing ones whose page or domain has new inlinks.

    Inlink counts never decrease, so boosts never need to be retracted.
    """
    with dataset.transaction(), prefer_shuffle_joins(dataset.spark):
        is_initial_load = not {"parsed_captures", "link_graph"} & dataset.tables.keys()
        affected, counts = run_concurrently(
            dataset.spark,
            lambda: merge_parsed_captures(captures, rules, dataset),
            lambda: merge_inlink_counts(captures, rules, dataset),
        )
        if not is_initial_load:
            # A domain only gains an inlink when one of its pages does, so the changed pages cover all changed domains.
            candidates = dataset.matching(
                "parsed_captures", with_host_and_domain(counts.pages, rules), ["domain"]
            )
            newly_linked = get_capture_inlinks(candidates, counts).filter(
                "coalesce(page_inlink_count, domain_inlink_count) > 0"
            )
            columns = [*_VERSION_KEY, "domain"]
            affected = materialize(
                affected.select(*columns)
                .union(newly_linked.select(*columns))
                .distinct()
            )
            page_counts = dataset.matching("page_inlinks", affected, ["url"])
            counts = InlinkCounts(
                page_counts, dataset.matching("domain_inlinks", affected, ["domain"])
            )
        boosts = capture_boosts(get_capture_inlinks(affected, counts))
        return dataset.upsert(
            "capture_boosts", boosts, _VERSION_KEY, Layout(found_by="url")
        )


def merge_dedup(captures: DataFrame, dataset: Dataset) -> DataFrame:
    """Upsert ``dedup_captures`` for ``(url, digest)`` pairs with new dates or a new latest document for their digest.

    Also maintains the state tables ``latest_documents`` and ``capture_dates``. These retain records that
    cannot be emitted yet: revisits with no matching document, and documents with no date.
    """
    with dataset.transaction(), prefer_shuffle_joins(dataset.spark):
        is_initial_load = "dedup_captures" not in dataset.tables
        changed_docs, changed_dates = run_concurrently(
            dataset.spark,
            lambda: _merge_latest_documents(captures, dataset),
            lambda: _merge_dates(captures, dataset),
        )
        if is_initial_load:
            return dataset.upsert(
                "dedup_captures",
                resolve_revisits(changed_docs, changed_dates),
                _VERSION_KEY,
            )
        doc_updates = resolve_revisits(
            changed_docs, dataset.matching("capture_dates", changed_docs, ["digest"])
        )
        date_only_digests = (
            changed_dates.select("digest")
            .distinct()
            .join(changed_docs, "digest", "left_anti")
        )
        date_updates = resolve_revisits(
            dataset.matching("latest_documents", date_only_digests, ["digest"]),
            changed_dates,
        )
        return dataset.upsert(
            "dedup_captures", doc_updates.union(date_updates), _VERSION_KEY
        )


def merge_index(
    captures: DataFrame,
    rules: SuffixRules,
    dataset: Dataset,
    collection: str,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Update the index for the ``(url, digest)`` pairs whose deduplicated row or boost changed.

    Returns the result of :meth:`ShardedIndex.upsert`. ``shards`` only applies when the index is first created.
    """
    with dataset.transaction(), prefer_shuffle_joins(dataset.spark):
        is_initial_load = "dedup_captures" not in dataset.tables
        deduped, boosts = run_concurrently(
            dataset.spark,
            lambda: merge_dedup(captures, dataset),
            lambda: merge_capture_boosts(captures, rules, dataset),
        )
        if is_initial_load:
            dataset.note(shards=shards)
        else:
            changed_keys = deduped.select(*_VERSION_KEY).union(
                boosts.select(*_VERSION_KEY)
            )
            boost_only_updates = boosts.join(deduped, _VERSION_KEY, "left_anti")
            capture_dates = materialize(
                dataset.matching("capture_dates", boost_only_updates, _VERSION_KEY)
            )
            documents = dataset.matching("latest_documents", capture_dates, ["digest"])
            deduped = deduped.union(resolve_revisits(documents, capture_dates))
            boosts = dataset.matching("capture_boosts", changed_keys, _VERSION_KEY)
        return ShardedIndex(dataset).upsert(
            index_documents(deduped, boosts, collection)
        )


def _merge_latest_documents(captures: DataFrame, dataset: Dataset) -> DataFrame:
    """Upsert documents that are new or supersede the stored document for their digest. Skip identical ones."""
    checksum = sha2(to_json(struct(*DOCUMENT_FIELDS)), 256)
    latest = keep_latest(get_candidate_documents(captures)).withColumn(
        "checksum", unhex(checksum)
    )
    if "latest_documents" in dataset.tables:
        existing = dataset.matching("latest_documents", captures, ["digest"])
        joined = latest.join(
            existing.selectExpr("digest", "struct(date, url, checksum) AS held"),
            "digest",
            "left",
        )
        candidates = joined.selectExpr(*latest.columns, _MERGE_OUTCOME_SQL).filter(
            "standing != 'loses'"
        )
        latest, metrics = materialize_with_metrics(
            candidates, ties=expr("count_if(standing = 'ties')")
        )
        if metrics["ties"]:
            ties = latest.filter("standing = 'ties'")
            existing_ties = dataset.matching(
                "latest_documents", ties, ["digest"]
            ).withColumn("standing", lit("held"))
            resolved_ties = keep_latest(ties.unionByName(existing_ties)).filter(
                "standing = 'ties'"
            )
            latest = latest.filter("standing = 'wins'").union(resolved_ties)
    return dataset.upsert(
        "latest_documents", latest.drop("standing"), ["digest"], _DIGEST_LAYOUT
    )


def _merge_dates(captures: DataFrame, dataset: Dataset) -> DataFrame:
    """Upsert ``capture_dates`` for the ``(url, digest)`` pairs that have new dates."""
    capture_dates = collect_capture_dates(captures.filter("digest IS NOT NULL"))
    if "capture_dates" in dataset.tables:
        existing = dataset.matching(
            "capture_dates", captures, _VERSION_KEY
        ).withColumnRenamed("dates", "known")
        capture_dates = (
            join_null_safe(capture_dates, existing, _VERSION_KEY, "left")
            .withColumn(
                "dates",
                expr("sort_array(array_union(dates, coalesce(known, array())))"),
            )
            .filter("known IS NULL OR size(dates) > size(known)")
            .drop("known")
        )
    return dataset.upsert("capture_dates", capture_dates, _VERSION_KEY, _DIGEST_LAYOUT)


def _append_new_rows(
    dataset: Dataset, table: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Append the rows whose key is not already in the table. The first key column is the table's lookup column."""
    if table in dataset.tables:
        df = materialize(df)
        df = join_null_safe(
            df,
            dataset.matching(table, df, key_columns).select(*key_columns),
            key_columns,
            "left_anti",
        )
    appended = dataset.append(table, df, Layout(found_by=key_columns[0]))
    dataset.compact(table)
    return appended


def _increment_counts(
    dataset: Dataset, table: str, counts: DataFrame, key: str
) -> DataFrame:
    if table in dataset.tables:
        counts = (
            counts.union(dataset.matching(table, counts, [key]))
            .groupBy(key)
            .agg(expr("sum(num) AS num"))
        )
    return dataset.upsert(table, counts, [key], Layout(found_by=key))
