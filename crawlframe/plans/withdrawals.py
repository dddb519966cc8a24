"""Delete the captures of withdrawn archives from a stored index."""

from pyspark.sql import DataFrame

from crawlframe.functions.suffixes import SuffixRules
from crawlframe.operators.admission import ADMITTED_FOLDER, ARCHIVE_KEY, PARSED_FOLDER
from crawlframe.operators.boosts import capture_boosts
from crawlframe.operators.captures import parsed_captures
from crawlframe.operators.index import build_index_documents_from_captures, join_boosts
from crawlframe.operators.inlinks import get_capture_inlinks, compute_inlink_counts
from crawlframe.operators.links import link_graph
from crawlframe.plans.sharded_index import BOOST_TOLERANCE, ShardedIndex
from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.scratch import materialize


def find_withdrawn_archives(file_listing: DataFrame) -> DataFrame:
    """Return the ``(collection, archive)`` pairs that have parse output but no archive file."""
    parsed, admitted = (
        file_listing.filter(f"folder = '{folder}'")
        for folder in (PARSED_FOLDER, ADMITTED_FOLDER)
    )
    return parsed.join(admitted, ARCHIVE_KEY, "left_anti").selectExpr(
        "collection", "name AS archive"
    )


def withdraw_archives(
    index: ShardedIndex,
    captures: DataFrame,
    archives: DataFrame,
    rules: SuffixRules,
    collection: str,
) -> None:
    """Update the index of ``captures`` in a single upsert to match a rebuild without ``archives``.

    Text and dates are recomputed only for the digests of withdrawn captures. Removing links can lower
    any page's boost, so inlink counts are fully recomputed, but only changed documents are written.
    """
    archives = materialize(archives)
    remaining_captures = lookup_join(
        captures, archives, ["collection", "archive"], "left_anti"
    )
    withdrawn_captures = lookup_join(
        captures, archives, ["collection", "archive"], "left_semi"
    )
    affected_digests = materialize(withdrawn_captures.select("digest").distinct())

    inlink_counts = compute_inlink_counts(
        materialize(link_graph(remaining_captures, rules))
    )
    boosts = materialize(
        capture_boosts(
            get_capture_inlinks(
                parsed_captures(remaining_captures, rules), inlink_counts
            )
        )
    )
    rebuilt_docs = materialize(
        build_index_documents_from_captures(
            lookup_join(remaining_captures, affected_digests, "digest", "left_semi"),
            boosts,
            collection,
        )
    )

    existing_docs = index.documents().selectExpr(
        "collection", "key", "url", "digest", "boost AS stored_boost"
    )
    other_docs = join_boosts(
        lookup_join(existing_docs, affected_digests, "digest", "left_anti"), boosts
    )
    changed_boosts = materialize(
        other_docs.filter(f"abs(boost - stored_boost) > {BOOST_TOLERANCE}").select(
            "key", "boost"
        )
    )
    updated_docs = (
        index.documents(among=changed_boosts)
        .drop("boost", "shard")
        .join(changed_boosts, "key")
    )
    docs_to_delete = lookup_join(
        existing_docs, affected_digests, "digest", "left_semi"
    ).join(rebuilt_docs, "key", "left_anti")
    index.upsert(
        rebuilt_docs.unionByName(updated_docs),
        removed=materialize(docs_to_delete.select("collection", "key")),
    )
