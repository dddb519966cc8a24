"""BM25 ranking with link boosts, term statistics, and evaluation against relevance judgments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from crawlframe.operators.captures import filter_with_text
from crawlframe.operators.dedup import get_latest_documents
from crawlframe.operators.index import compute_term_frequencies
from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.parallel import run_concurrently, get_task_count
from crawlframe.scaling.scratch import materialize, materialize_with_metrics
from crawlframe.scaling.tops import top_per_group
from crawlframe.search.corpus import Corpus, get_indexable_urls, request_terms

# Standard BM25 parameters for term frequency saturation (K1) and document length normalization (B).
K1 = 1.2
B = 0.75

PAGE_SIZE = 10

# Target number of (request, term, text) matches for one task to aggregate and rank in memory.
HITS_PER_TASK = 250_000

# Scores are compared at this precision, so that floating-point summation order cannot change a ranking.
_SCORE_DECIMALS = 6


def idf(documents: int) -> Column:
    """Compute inverse document frequency from the ``doc_freq`` column and the total number of ``documents``."""
    return expr(f"ln(1 + ({documents} - doc_freq + 0.5D) / (doc_freq + 0.5D))")


def term_statistics(captures: DataFrame) -> DataFrame:
    """Build the index's term dictionary, with frequencies and ``idf`` for each field and term.

    Each digest's text is tokenized once and weighted by the number of URLs that share it.
    """
    url_counts = (
        get_indexable_urls(captures).groupBy("digest").agg(expr("count(*) AS copies"))
    )
    indexed = url_counts.join(
        filter_with_text(captures).select("digest").distinct(), "digest"
    )
    doc_counts, corpus_stats = materialize_with_metrics(
        indexed, documents=expr("nvl(sum(copies), 0)")
    )
    term_freqs = compute_term_frequencies(
        get_latest_documents(captures).join(doc_counts, "digest"), carry=["copies"]
    )
    term_stats = term_freqs.groupBy("field", "term").agg(
        expr("sum(copies) AS doc_freq"),
        expr("count(*) AS digest_freq"),
        expr("sum(tf * copies) AS total_tf"),
        expr("max(tf) AS max_tf"),
    )
    return term_stats.withColumn("idf", idf(corpus_stats["documents"]))


def compute_bm25_scores(
    corpus: Corpus, requests: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Compute the BM25 ``text_score`` and query term ``coverage`` for each request and text matching any term.

    If ``among`` is given, only its ``text_id`` values are scored. IDF is always computed over the whole corpus.
    """
    query_terms = request_terms(requests)
    doc_counts = corpus.documents.groupBy("text_id").agg(expr("count(*) AS copies"))
    text_stats = doc_counts.join(corpus.lengths, "text_id", "left")
    metrics = {
        "documents": expr("nvl(sum(copies), 0)"),
        "tokens": expr("greatest(sum(copies * tokens), 1)"),
    }
    (texts, corpus_stats), occurrences = run_concurrently(
        requests.sparkSession,
        lambda: materialize_with_metrics(text_stats, **metrics),
        lambda: materialize(corpus.occurrences(query_terms)),
    )
    matches = occurrences.join(texts, "text_id")
    doc_freqs = matches.groupBy("term").agg(expr("sum(copies) AS doc_freq"))
    weighted_terms = query_terms.join(doc_freqs, "term").withColumn(
        "idf", idf(corpus_stats["documents"])
    )
    weighted_terms, estimates = materialize_with_metrics(
        weighted_terms, hits=expr("nvl(sum(doc_freq), 0)")
    )
    if estimates["hits"] > HITS_PER_TASK:
        # The join fans out after the shuffle, so Spark cannot account for it when sizing partitions.
        num_partitions = max(
            estimates["hits"] // HITS_PER_TASK + 1,
            get_task_count(requests.sparkSession),
        )
        matches = occurrences.repartition(num_partitions, "text_id").join(
            texts, "text_id"
        )
    if among is not None:
        matches = matches.join(
            among.select("text_id").distinct(), "text_id", "left_semi"
        )
    relative_length = f"tokens / {corpus_stats['tokens']} * {corpus_stats['documents']}"
    saturation = (
        f"({K1}D + 1) * tf / (tf + {K1}D * (1 - {B}D + {B}D * {relative_length}))"
    )
    return (
        lookup_join(matches, weighted_terms, "term", "inner")
        .groupBy("request_id", "text_id")
        .agg(
            expr(f"sum(idf * {saturation}) AS text_score"),
            expr("count(*) / max(wanted_terms) AS coverage"),
        )
    )


def boosted_search(
    corpus: Corpus, requests: DataFrame, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the top ``limit`` documents for each request, ranked by ``score = text_score * boost``."""
    # Documents with the same text and boost tie, so only the first `limit` can appear in any result.
    candidates = top_per_group(
        corpus.documents.drop("type"), ["text_id", "boost"], ["url", "digest"], limit
    )
    # Candidates are joined in the task that scored their text, so only each task's top hits are shuffled.
    matches = candidates.drop("position").join(
        compute_bm25_scores(corpus, requests), "text_id"
    )
    scored = matches.withColumn("score", expr("text_score * boost"))
    ranked = top_per_group(
        scored,
        ["request_id"],
        [desc(F.round("score", _SCORE_DECIMALS)), "url", "digest"],
        limit,
    )
    return ranked.select(
        "request_id", "position", "url", "digest", "text_score", "boost", "score"
    )


def aggregate_judgments(requests: DataFrame, judgments: DataFrame) -> DataFrame:
    """Compute ``mean_grade`` for each graded ``(request_id, url)`` pair, ignoring unknown requests."""
    means = (
        judgments.filter("grade IS NOT NULL")
        .groupBy("request_id", "url")
        .agg(expr("avg(grade) AS mean_grade"))
    )
    return lookup_join(means, requests.select("request_id"), "request_id", "left_semi")


def score_judged(
    corpus: Corpus, requests: DataFrame, judged_pairs: DataFrame
) -> DataFrame:
    """Add ``is_indexed`` and the maximum scores across the URL's versions to each judged pair (0 if unmatched)."""
    documents = corpus.documents.select("url", "text_id", "boost")
    versions = materialize(
        lookup_join(
            documents, judged_pairs.select("url").distinct(), "url", "left_semi"
        )
    )
    matches = lookup_join(
        versions,
        compute_bm25_scores(corpus, requests, among=versions),
        "text_id",
        "inner",
    )
    max_scores = matches.groupBy("request_id", "url").agg(
        expr("max(text_score) AS text_score"),
        expr("max(text_score * boost) AS score"),
        expr("max(coverage) AS coverage"),
    )
    flagged_pairs = lookup_join(
        judged_pairs, versions.selectExpr("url", "true AS is_indexed").distinct(), "url"
    )
    return (
        flagged_pairs.join(max_scores, ["request_id", "url"], "left")
        .fillna(0)
        .fillna(False)
    )


def evaluate_search_quality(
    corpus: Corpus, requests: DataFrame, judgments: DataFrame, depth: int = PAGE_SIZE
) -> DataFrame:
    """Compute NDCG at ``depth`` over each request's judged URLs, with and without link boosts."""
    rankings = score_judged(
        corpus, requests, aggregate_judgments(requests, judgments)
    ).selectExpr(
        "request_id",
        "url",
        "mean_grade",
        f"""stack(3, 'plain', round(text_score, {_SCORE_DECIMALS}),
                     'boosted', round(score, {_SCORE_DECIMALS}),
                     'ideal', mean_grade) AS (ranking, merit)""",
    )
    top_results = top_per_group(
        rankings, ["request_id", "ranking"], [desc("merit"), "url"], depth
    )
    by_ranking = top_results.groupBy("request_id").pivot(
        "ranking", ["plain", "boosted", "ideal"]
    )
    dcg = by_ranking.agg(expr("sum(mean_grade / log2(position + 1))"))
    judged_counts = (
        aggregate_judgments(requests, judgments)
        .groupBy("request_id")
        .agg(expr("count(*) AS judged"))
    )
    return judged_counts.join(dcg, "request_id").selectExpr(
        "request_id",
        "judged",
        "try_divide(plain, ideal) AS ndcg_plain",
        "try_divide(boosted, ideal) AS ndcg_boosted",
    )
