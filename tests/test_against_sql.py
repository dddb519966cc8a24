"""Compare each query that can be expressed in SQL against its DuckDB reference query."""

import pytest

from crawlframe.queries import (
    archives,
    archives_sql,
    builds,
    builds_sql,
    reports,
    reports_sql,
    searches,
    searches_sql,
    stages,
    stages_sql,
    steps,
    steps_sql,
)
from tests.support.compare import assert_matches_sql

REFERENCE_SQL = {
    builds.merge_dedup: builds_sql.MERGED_DEDUP,
    builds.withdraw_archives: builds_sql.INDEX_AFTER_WITHDRAWAL,
    builds.merge_inlink_counts: builds_sql.MERGED_INLINK_COUNTS,
    builds.upsert_index: builds_sql.UPSERTED_INDEX,
    archives.admit_archives: archives_sql.DELIVERY_OUTCOMES,
    archives.pending_archives: archives_sql.PENDING_ARCHIVES,
    archives.archive_counts: archives_sql.ARCHIVE_COUNTS,
    archives.limit_payloads: archives_sql.TRUNCATED_PAYLOADS,
    stages.url_hosts: stages_sql.URL_HOSTS,
    stages.host_domains: stages_sql.HOST_DOMAINS,
    stages.parsed_captures: stages_sql.PARSED_CAPTURES,
    stages.link_graph: stages_sql.LINK_GRAPH,
    stages.inlink_counts: stages_sql.INLINK_COUNTS,
    stages.capture_inlinks: stages_sql.CAPTURE_INLINKS,
    stages.capture_boosts: stages_sql.CAPTURE_BOOSTS,
    stages.capture_dates: stages_sql.CAPTURE_DATES,
    stages.latest_documents: stages_sql.LATEST_DOCUMENTS,
    stages.dedup_captures: stages_sql.DEDUP_CAPTURES,
    stages.index_documents: stages_sql.INDEX_DOCUMENTS,
    stages.index_postings: stages_sql.INDEX_POSTINGS,
    reports.validate_captures: reports_sql.VALIDATION_COUNTS,
    reports.parse_failures: reports_sql.PARSE_FAILURES,
    reports.unindexed_captures: reports_sql.UNINDEXED_CAPTURES,
    reports.link_filter_funnel: reports_sql.LINK_FILTER_FUNNEL,
    reports.top_boosted_pages: reports_sql.TOP_BOOSTED_PAGES,
    reports.domain_link_graph: reports_sql.DOMAIN_LINK_GRAPH,
    reports.domain_profiles: reports_sql.DOMAIN_PROFILES,
    reports.uncrawled_link_targets: reports_sql.UNCRAWLED_LINK_TARGETS,
    reports.anchor_texts: reports_sql.ANCHOR_TEXTS,
    reports.domain_inlinks_by_year: reports_sql.DOMAIN_INLINKS_BY_YEAR,
    reports.url_variant_inlinks: reports_sql.URL_VARIANT_INLINKS,
    reports.private_suffix_inlinks: reports_sql.PRIVATE_SUFFIX_INLINKS,
    reports.crawl_report: reports_sql.CRAWL_REPORT,
    reports.duplicate_content_groups: reports_sql.DUPLICATE_CONTENT_GROUPS,
    reports.dedup_savings: reports_sql.DEDUP_SAVINGS,
    reports.collection_overlap: reports_sql.COLLECTION_OVERLAP,
    reports.mirror_domains: reports_sql.MIRROR_DOMAINS,
    reports.url_version_history: reports_sql.URL_VERSION_HISTORY,
    reports.collection_snapshot: reports_sql.COLLECTION_SNAPSHOT,
    reports.broken_links: reports_sql.BROKEN_LINKS,
    reports.link_target_captures: reports_sql.LINK_TARGET_CAPTURES,
    reports.link_lifetimes: reports_sql.LINK_LIFETIMES,
    searches.term_statistics: searches_sql.TERM_STATISTICS,
    searches.boosted_search: searches_sql.BOOSTED_SEARCH,
    searches.search_stored_index: searches_sql.BOOSTED_SEARCH,
    searches.phrase_search: searches_sql.PHRASE_SEARCH,
    searches.search_facets: searches_sql.SEARCH_FACETS,
    searches.search_quality: searches_sql.SEARCH_QUALITY,
    steps.project_captures: steps_sql.RECORDS_AS_CAPTURES,
    steps.drop_failed: steps_sql.PARSED_FETCHES,
    steps.keep_documents: steps_sql.FETCHES_WITH_TEXT,
    steps.keep_dated: steps_sql.DATED_FETCHES,
    steps.distinct_captures: steps_sql.VERSIONS,
    steps.with_capture_key: steps_sql.KEYED_VERSIONS,
    steps.with_collection: steps_sql.LABELLED_VERSIONS,
    steps.with_host: steps_sql.VERSION_HOSTS,
    steps.drop_hostless: steps_sql.VERSIONS_WITH_HOST,
    steps.with_domain: steps_sql.VERSION_REGISTRABLE_DOMAINS,
    steps.with_domain_fallback: steps_sql.VERSION_DOMAINS,
    steps.outlink_urls: steps_sql.OUTLINK_URLS,
    steps.distinct_outlinks: steps_sql.DISTINCT_OUTLINK_URLS,
    steps.explode_outlinks: steps_sql.ALL_LINKS,
    steps.keep_http_links: steps_sql.HTTP_LINKS,
    steps.drop_same_host: steps_sql.LINKS_LEAVING_HOST,
    steps.drop_same_domain: steps_sql.LINKS_LEAVING_DOMAIN,
    steps.distinct_links: stages_sql.LINK_GRAPH,
    steps.page_inlinks: steps_sql.PAGE_INLINKS,
    steps.domain_inlinks: steps_sql.DOMAIN_INLINKS,
    steps.join_page_inlinks: steps_sql.CAPTURES_WITH_PAGE_INLINKS,
    steps.join_domain_inlinks: steps_sql.CAPTURES_WITH_DOMAIN_INLINKS,
    steps.default_counts: steps_sql.DEFAULTED_COUNTS,
    steps.with_boost: steps_sql.ALL_BOOSTS,
    steps.drop_neutral_boosts: steps_sql.NON_NEUTRAL_BOOSTS,
    steps.truncate_text: steps_sql.TRUNCATED_TEXTS,
    steps.resolve_revisits: stages_sql.DEDUP_CAPTURES,
    steps.merge_boosts: steps_sql.BOOSTED_DEDUP,
    steps.decode_json: steps_sql.DECODED_JSON,
    steps.encode_json: steps_sql.ENCODED_JSON,
    steps.write_table: steps_sql.STORED_CAPTURES,
}

# Queries with the longest operator chains or optimized joins are also tested on realistic sample data.
SAMPLE_DATA_QUERIES = [
    stages.index_documents,
    stages.index_postings,
    reports.mirror_domains,
    reports.link_target_captures,
    searches.boosted_search,
]


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql_on_edge_cases(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", SAMPLE_DATA_QUERIES)
def test_matches_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, REFERENCE_SQL[query])
