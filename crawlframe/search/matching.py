"""Unranked search over all matches: exact phrase queries and facet counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode_outer,
    expr,
    get,
    lit,
    posexplode,
    transform,
)

from crawlframe.functions.fields import media_type, coalesce_unknown
from crawlframe.functions.once import let
from crawlframe.functions.suffixes import SuffixRules
from crawlframe.functions.text import extract_terms
from crawlframe.operators.captures import with_host_and_domain
from crawlframe.operators.dedup import get_latest_documents
from crawlframe.scaling.joins import lookup_join, salted_lookup_join
from crawlframe.search.corpus import Corpus, get_indexable_urls, request_terms


def phrase_search(captures: DataFrame, requests: DataFrame) -> DataFrame:
    """For each multi-term request, return the indexed documents whose content contains the exact phrase.

    Texts and requests are joined on bigrams, which are far more selective than single terms. A phrase
    matches where all its bigrams imply the same start position. Each digest's text is searched once.
    """
    phrases = requests.select("request_id", _bigrams("query_text").alias("pairs"))
    query_bigrams = phrases.selectExpr(
        "request_id", "size(pairs) AS needed", "posexplode(pairs) AS (shift, pair)"
    )
    texts = get_latest_documents(captures, last_field="content")
    text_bigrams = texts.select(
        "digest", posexplode(_bigrams("content")).alias("place", "pair")
    )
    candidates = lookup_join(text_bigrams, query_bigrams, "pair", "inner").groupBy(
        "request_id", "needed", "digest", expr("place - shift + 1L AS start")
    )
    matches = (
        candidates.count()
        .filter("count = needed")
        .groupBy("request_id", "digest")
        .agg(expr("count(*) AS occurrences"), expr("min(start) AS first_position"))
    )
    hits = salted_lookup_join(
        get_indexable_urls(captures), matches, ["digest"], "inner", like=captures
    )
    return hits.select("request_id", "url", "digest", "occurrences", "first_position")


def search_facets(corpus: Corpus, requests: DataFrame, rules: SuffixRules) -> DataFrame:
    """Count the documents that match all terms of each request, by domain, media type and year.

    Documents are pre-aggregated by text and facet, so a hit on a heavily duplicated page does not fan out per URL.
    """
    terms = request_terms(requests)
    by_text = lookup_join(corpus.occurrences(terms), terms, "term", "inner").groupBy(
        "request_id", "wanted_terms", "text_id"
    )
    hits = (
        by_text.count().filter("count = wanted_terms").select("request_id", "text_id")
    )

    columns = {
        "domain": array("domain"),
        "media_type": array(media_type()),
        "year": col("years"),
    }
    facets = (
        with_host_and_domain(corpus.documents, rules)
        .withColumns(columns)
        .unpivot("text_id", list(columns), "facet", "values")
    )
    exploded = facets.withColumn("value", explode_outer("values"))
    facet_counts = exploded.groupBy(
        "text_id", "facet", coalesce_unknown("value").alias("facet_value")
    ).count()
    by_facet = lookup_join(facet_counts, hits, "text_id", "inner").groupBy(
        "request_id", "facet", "facet_value"
    )
    return by_facet.agg(expr("sum(count) AS hits"))


def _bigrams(column: str) -> Column:
    def concat_adjacent(terms: Column) -> Column:
        return array_compact(
            transform(terms, lambda term, i: concat(term, lit(" "), get(terms, i + 1)))
        )

    return let(extract_terms(column), concat_adjacent)
