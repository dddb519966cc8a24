"""Bayesian language identification from text content, host and declared language.

    posterior = host prior x likelihood of the text x likelihood of the declared language

- The text likelihood comes from hashed byte trigrams, counted over all labelled texts.
- The prior is hierarchical: corpus, top-level domain (TLD), domain, then host. Each level smooths
  its own language counts with pseudocounts from its parent, and a country-code TLD starts out biased
  towards that country's language. Each text is excluded from its own prior (leave-one-out).
- The confusion matrix of true and declared languages is estimated from the corpus, so a default
  declaration that templates put on every page carries little weight.

The text likelihood dominates for long texts; the host and declaration disambiguate short ones.
"""

import json
import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    exp,
    expr,
    from_json,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from crawlframe.functions.once import let, with_column_once
from crawlframe.functions.urls import extract_host
from crawlframe.llm.corpus import filter_rows, small_batches
from crawlframe.llm.text_density import extract_article_text
from crawlframe.llm.words import pack_texts, segment_sum, slice_text_batches
from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.scratch import materialize

# The ISO 639 code for an undetermined language, modelled as a uniform distribution over trigrams.
UNDETERMINED = "und"

# A model stores one float per language and bucket, so this limit caps its size at 64 MiB.
MAX_LANGUAGES = 255
_BUCKET_BITS = 16

MIN_CONFIDENCE = 0.6

# Country-code TLDs with a single dominant language.
SUFFIX_LANGUAGES = {
    **dict.fromkeys(("at", "de"), "de"),
    **dict.fromkeys(("au", "ie", "nz", "uk", "us"), "en"),
    **dict.fromkeys(("ar", "cl", "es", "mx", "pe"), "es"),
    **dict.fromkeys(("br", "pt"), "pt"),
    **{
        "cn": "zh",
        "fr": "fr",
        "it": "it",
        "jp": "ja",
        "kr": "ko",
        "nl": "nl",
        "pl": "pl",
        "ru": "ru",
        "se": "sv",
    },
}

_PRIOR_PSEUDOCOUNT = 5.0
_UNSEEN_PROBABILITY_MASS = 0.02

# Prior weight given to a declared language or country-code TLD, before corpus counts are added.
_INITIAL_TRUST = 0.8

_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalpha() else 0x20 for byte in range(256)
)
_FIBONACCI_MULTIPLIER = 0x9E3779B1
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\s(?=[^<>]*?(?:content-language|og:locale))[^<>]*?\bcontent\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])""",
)


class LanguageModel(NamedTuple):
    """Per-language log-probabilities of the trigram buckets. The last language is ``UNDETERMINED``."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train a trigram model per ``lang`` on the full ``text``. Rows without a label or letters add no counts."""
    labelled_docs = labelled_docs.select("lang", "text").filter(
        ~col("lang").isin("", UNDETERMINED)
    )
    languages = sorted(
        row.lang
        for row in labelled_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"expected labels of at most {MAX_LANGUAGES} languages")
    num_cells = (len(languages) + 1) << _BUCKET_BITS

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for batch in slice_text_batches(batches):
            buckets, offsets = _hash_trigrams(batch["text"])
            lang_indices = (
                pc.index_in(batch["lang"], pa.array(languages, batch["lang"].type))
                .to_numpy()
                .astype(np.int64)
            )
            np.add.at(
                counts,
                np.repeat(lang_indices << _BUCKET_BITS, np.diff(offsets)) + buckets,
                1,
            )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    by_cell = labelled_docs.mapInArrow(count_trigrams, "cell bigint, n bigint").groupBy(
        "cell"
    )
    with small_batches(labelled_docs.sparkSession):
        totals = by_cell.agg(expr("sum(n) AS n")).toArrow()
    counts = np.bincount(
        totals["cell"].to_numpy(), totals["n"].to_numpy(), num_cells
    ).reshape(-1, 1 << _BUCKET_BITS)
    counts[-1] = 1
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (
        1 - _UNSEEN_PROBABILITY_MASS
    ) * frequencies + _UNSEEN_PROBABILITY_MASS / counts.shape[1]
    return LanguageModel(
        [*languages, UNDETERMINED], np.log(smoothed).astype(np.float32)
    )


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, main ``text``, language ``declared`` in the markup, and ``host``."""
    declared = coalesce(
        *[
            nullif(regexp_extract("html", pattern, 1), lit(""))
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        ]
    )
    evidence = pages.select(
        "page_id", extract_article_text("html"), declared, extract_host("url")
    )
    return evidence.toDF("page_id", "text", "declared", "host")


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``text``, a null ``declared`` language, and ``source`` as ``host``."""
    return docs.selectExpr(
        "doc_id", "text", "CAST(NULL AS string) AS declared", "source AS host"
    )


def identify_languages(
    evidence: DataFrame,
    key_col: str,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
) -> DataFrame:
    """Predict the language of every ``(key_col, text, declared, host)`` row.

    Returns the key, the most probable ``language``, its ``confidence``, an ``accepted`` flag, the
    text-only prediction ``text_language``, and the ``declared`` language. A row is accepted if its
    language is in ``wanted`` (default: all known languages) with at least ``min_confidence``.

    A text that is null, has no letters or resembles no known language is ``UNDETERMINED`` and never
    accepted. Null hosts and null or unknown declarations are ignored. Ties are broken by language
    name. Duplicate rows are counted separately and each produce an output row.
    """
    languages = model.languages
    with small_batches(evidence.sparkSession):
        scored = materialize(_score_texts(evidence, key_col, model))
    votes = with_column_once(
        scored.filter("has_letters"), "votes", _softmax(col("likelihoods"))
    )
    vote_sum = _sum_votes(len(languages))
    # Collect at most one row per known language, plus one for all other declarations.
    known_declared = when(col("declared").isin(languages[:-1]), col("declared"))
    votes_by_declared = dict(votes.groupBy(known_declared).agg(vote_sum).collect())
    corpus_prior = 1 + np.sum(
        [np.zeros(len(languages)), *votes_by_declared.values()], axis=0
    )
    corpus_prior /= corpus_prior.sum()

    hosts = materialize(votes.filter("host != ''").groupBy("host").agg(vote_sum))
    with_priors = lookup_join(
        scored,
        _compute_hierarchical_priors(hosts, languages, corpus_prior, suffix_languages),
        "host",
    )
    prior = coalesce(
        _dirichlet_smooth(col("inherited"), col("votes"), _softmax(col("likelihoods"))),
        _json_literal(corpus_prior),
    )
    declaration_likelihoods = coalesce(
        try_element_at(
            _json_literal(
                _estimate_declaration_likelihoods(languages, votes_by_declared)
            ),
            "declared",
        ),
        _json_literal(np.ones(len(languages))),
    )
    context_log_scores = zip_with(
        prior, declaration_likelihoods, lambda x, y: log(x * y)
    )
    with_posterior = with_column_once(
        with_priors,
        "posterior",
        _softmax(zip_with("likelihoods", context_log_scores, operator.add)),
    )

    def predict_language(scores_col: str) -> Column:
        top_language = element_at(
            lit(languages),
            array_position(scores_col, array_max(scores_col)).cast("int"),
        )
        return when(col("has_letters"), top_language).otherwise(UNDETERMINED)

    language = predict_language("posterior")
    confidence = expr("if(has_letters, array_max(posterior), 0D)")
    allowed_languages = [
        lang for lang in languages[:-1] if wanted is None or lang in wanted
    ]
    return with_posterior.select(
        col("key").alias(key_col),
        language.alias("language"),
        confidence.alias("confidence"),
        (language.isin(allowed_languages) & (confidence >= min_confidence)).alias(
            "accepted"
        ),
        predict_language("likelihoods").alias("text_language"),
        "declared",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`identify_languages` accepts, with all columns unchanged."""

    def find_rejected(df: DataFrame) -> DataFrame:
        predictions = identify_languages(
            extract_document_evidence(df), "doc_id", model, wanted, min_confidence
        )
        return predictions.filter("NOT accepted")

    return filter_rows(docs, find_rejected, keep=False)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and each text's offset into that array."""
    data, starts = pack_texts(pc.utf8_lower(texts))
    data = data.translate(_LETTERS_ONLY_TABLE)
    uint32_windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    trigram_starts = np.flatnonzero(np.frombuffer(data, np.uint8, offset=1) != 0x20)
    buckets = (
        uint32_windows[trigram_starts] << 8
    ) * _FIBONACCI_MULTIPLIER >> 32 - _BUCKET_BITS
    return buckets.astype(np.int64), np.searchsorted(trigram_starts, starts - 1)


def _score_texts(evidence: DataFrame, key_col: str, model: LanguageModel) -> DataFrame:
    """Replace each text with its per-language log-``likelihoods`` and a ``has_letters`` flag."""
    broadcast_log_probs = evidence.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            buckets, offsets = _hash_trigrams(batch["text"])
            # Every letter appears in three trigrams, so divide by 3 to avoid triple-counting it.
            scores = (
                np.column_stack(
                    [
                        segment_sum(log_probs[buckets], offsets)
                        for log_probs in broadcast_log_probs.value
                    ]
                )
                / 3
            )
            scored = batch.drop_columns("text").append_column(
                "likelihoods", pa.array(scores.tolist())
            )
            yield scored.append_column("has_letters", pa.array(np.diff(offsets) > 0))

    declared = nullif(
        lower(regexp_extract("declared", r"\A\s*+([A-Za-z]++)", 1)), lit("")
    )
    texts = evidence.select(
        col(key_col).alias("key"), declared.alias("declared"), "host", "text"
    )
    score_cols = lit(None).cast("array<double>").alias("likelihoods"), lit(None).cast(
        "boolean"
    ).alias("has_letters")
    return texts.mapInArrow(
        score_batches, texts.select("key", "declared", "host", *score_cols).schema
    )


def _compute_hierarchical_priors(
    hosts: DataFrame,
    languages: list[str],
    corpus_prior: np.ndarray,
    suffix_languages: Mapping[str, str],
) -> DataFrame:
    """Return each ``host``, its ``votes``, and the prior ``inherited`` from other hosts in its domain and TLD."""
    country_priors = {
        suffix: (1 - _INITIAL_TRUST) * corpus_prior
        + _INITIAL_TRUST * (np.array(languages) == language)
        for suffix, language in suffix_languages.items()
        if language in languages
    }
    vote_sum = _sum_votes(len(languages))
    hosts = hosts.withColumn(
        "domain", substring_index(rtrim("host", lit(".")), ".", -2)
    )
    domains = (
        hosts.groupBy("domain")
        .agg(vote_sum)
        .withColumn("suffix", substring_index("domain", ".", -1))
    )
    suffixes = (
        domains.groupBy("suffix")
        .agg(vote_sum)
        .selectExpr("suffix", "votes AS suffix_votes")
    )

    base_prior = coalesce(
        try_element_at(_json_literal(country_priors), "suffix"),
        _json_literal(corpus_prior),
    )
    suffix_prior = _dirichlet_smooth(
        base_prior, col("suffix_votes"), col("votes")
    ).alias("by_suffix")
    domains = lookup_join(domains, suffixes, "suffix").select(
        "domain", col("votes").alias("domain_votes"), suffix_prior
    )
    inherited_prior = _dirichlet_smooth(
        col("by_suffix"), col("domain_votes"), col("votes")
    ).alias("inherited")
    return lookup_join(hosts, domains, "domain").select(
        "host", "votes", inherited_prior
    )


def _estimate_declaration_likelihoods(
    languages: list[str], votes_by_declared: dict[str | None, list[float]]
) -> dict[str, np.ndarray]:
    """Estimate P(declared language | true language), keyed by known declared language."""
    known_languages = languages[:-1]
    zero_votes = np.zeros(len(languages))
    prior = _INITIAL_TRUST * np.eye(len(known_languages), len(languages)) + (
        1 - _INITIAL_TRUST
    ) / max(len(known_languages), 1)
    counts = _PRIOR_PSEUDOCOUNT * prior + np.reshape(
        [votes_by_declared.get(lang, zero_votes) for lang in known_languages],
        prior.shape,
    )
    return dict(zip(known_languages, counts / counts.sum(axis=0)))


def _dirichlet_smooth(prior: Column, votes: Column, own_votes: Column) -> Column:
    """Return the distribution of ``votes`` minus ``own_votes``, smoothed with pseudocounts from ``prior``."""
    other_votes = zip_with(
        votes, own_votes, lambda total, own: greatest(total - own, lit(0.0))
    )
    return _normalize(
        zip_with(
            prior, other_votes, lambda prob, count: _PRIOR_PSEUDOCOUNT * prob + count
        )
    )


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_value: transform(values, lambda value: exp(value - max_value)),
        )

    return _normalize(let(logits, exponentiate))


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        sum_expr = aggregate(values, lit(0.0), operator.add)
        return let(
            sum_expr, lambda total: transform(values, lambda value: value / total)
        )

    return let(weights, divide_by_sum)


def _sum_votes(num_languages: int) -> Column:
    return array(*[F.sum(col("votes")[i]) for i in range(num_languages)]).alias("votes")


def _json_literal(value: np.ndarray | dict[str, np.ndarray]) -> Column:
    schema = "map<string,array<double>>" if isinstance(value, dict) else "array<double>"
    return from_json(lit(json.dumps(value, default=np.ndarray.tolist)), schema)
