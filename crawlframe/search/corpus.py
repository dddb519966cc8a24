"""The search corpus: documents and their term frequencies."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, collect_set, concat_ws, expr

from crawlframe.functions.fields import capture_year
from crawlframe.functions.text import count_terms, extract_terms
from crawlframe.operators.captures import filter_with_date
from crawlframe.operators.dedup import get_latest_documents
from crawlframe.operators.index import join_boosts
from crawlframe.plans.sharded_index import ShardedIndex
from crawlframe.scaling.joins import lookup_join, salted_lookup_join
from crawlframe.scaling.scratch import materialize
from crawlframe.schemas import TEXT_FIELDS

# Maximum number of terms to push down as a scan filter. Larger sets use a semi join.
MAX_PUSHED_TERMS = 1000


class Corpus(NamedTuple):
    """A searchable corpus. Documents reference their text by ``text_id``, so duplicate pages can share it.

    ``documents`` has ``text_id``, ``url``, ``digest``, ``type``, and ``boost`` for ranking or ``years`` for facets.
    ``postings`` has ``text_id``, ``term`` and ``tf``; a term may have several rows, one per field.
    ``lengths`` has ``text_id`` and ``tokens``; a text without terms may be absent.
    """

    documents: DataFrame
    postings: DataFrame
    lengths: DataFrame

    @classmethod
    def from_index(cls, index: ShardedIndex) -> "Corpus":
        """Build a corpus from a stored index. ``text_id`` uses the document ordinal, which is far shorter than its key."""
        documents, postings = index.numbered()
        text_id = "concat_ws(' ', ordinal, run, collection) AS text_id"
        return cls(
            documents.selectExpr(text_id, "url", "digest", "type", "boost"),
            postings.selectExpr(text_id, "term", "tf"),
            documents.selectExpr(text_id, "tokens"),
        )

    @classmethod
    def from_captures(
        cls, captures: DataFrame, boosts: DataFrame | None = None
    ) -> "Corpus":
        """Build a corpus from captures as if they were indexed. Pass ``boosts`` for ranking; omit it for facets.

        Text is tokenized once per digest, regardless of how many URLs share it.
        """
        combined = get_latest_documents(captures).select(
            "digest", "type", concat_ws(" ", *TEXT_FIELDS).alias("text")
        )
        texts = materialize(
            combined.select(
                "digest", "type", count_terms(extract_terms("text")).alias("counts")
            )
        )
        if boosts is None:
            versions = (
                _filter_indexable(captures)
                .groupBy("url", "digest")
                .agg(collect_set(capture_year()).alias("years"))
            )
        else:
            versions = join_boosts(get_indexable_urls(captures), boosts)
        documents = salted_lookup_join(
            versions, texts.drop("counts"), ["digest"], "inner", like=captures
        )
        return cls(
            materialize(documents).selectExpr("digest AS text_id", "*"),
            texts.selectExpr("digest AS text_id", "inline(counts)"),
            texts.selectExpr(
                "digest AS text_id",
                "aggregate(counts.tf, 0L, (total, tf) -> total + tf) AS tokens",
            ),
        )

    def occurrences(self, terms: DataFrame) -> DataFrame:
        """Return one ``(text_id, term, tf)`` row per text and matching term in ``terms``, summed across fields."""
        terms = terms.select("term").distinct()
        if len(term_rows := terms.take(MAX_PUSHED_TERMS + 1)) <= MAX_PUSHED_TERMS:
            matches = self.postings.filter(
                col("term").isin([row.term for row in term_rows])
            )
        else:
            matches = lookup_join(self.postings, terms, "term", "left_semi")
        return matches.groupBy("text_id", "term").agg(expr("sum(tf) AS tf"))


def request_terms(requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct ``term`` in ``query_text``, with the term count in ``wanted_terms``."""
    tokenized = requests.select(
        "request_id", array_distinct(extract_terms("query_text")).alias("terms")
    )
    return tokenized.selectExpr(
        "request_id", "size(terms) AS wanted_terms", "explode(terms) AS term"
    )


def get_indexable_urls(captures: DataFrame) -> DataFrame:
    """Return the distinct ``(url, digest)`` pairs that are indexed if their digest has a document."""
    return _filter_indexable(captures).select("url", "digest").distinct()


def _filter_indexable(captures: DataFrame) -> DataFrame:
    return filter_with_date(captures).filter("url IS NOT NULL")
