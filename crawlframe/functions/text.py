"""Tokenization and text normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    collate,
    get,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from crawlframe.functions.once import let

ASCII_WHITESPACE = " \t\n\f\r"

_TERM_PATTERN = r"[\p{L}\p{N}]+"


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` uses the JVM locale, which may map I to a dotless i."""
    return lower(collate(text, "UNICODE")).cast("binary").cast("string")


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse runs of ASCII whitespace to one space and trim. Returns null if the result is empty."""
    collapsed = trim(
        regexp_replace(text, rf"[{ASCII_WHITESPACE}]{{2,}}+|[\t\n\f\r]", " ")
    )
    return let(collapsed, lambda value: when(value != "", value))


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and numbers, preserving order."""
    return transform(regexp_extract_all(text, lit(_TERM_PATTERN), 0), lower_case)


def token_count(text: Column | str) -> Column:
    """Count the terms that :func:`extract_terms` would return."""
    return regexp_count(text, lit(_TERM_PATTERN)).cast("bigint")


def count_terms(terms: Column | str) -> Column:
    """Compute term frequencies for an array of terms, as an array of ``(term, tf)`` sorted by term.

    Run-length encoding each row's sorted terms avoids the shuffle of one row per word that
    ``explode`` and ``groupBy`` would require.
    """

    def run_length_encode(sorted_terms: Column) -> Column:
        end_indices = transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i + 1)), i),
        )
        return let(
            array_compact(end_indices),
            lambda run_ends: compute_run_lengths(sorted_terms, run_ends),
        )

    def compute_run_lengths(sorted_terms: Column, run_ends: Column) -> Column:
        def to_term_frequency(run_end: Column, i: Column) -> Column:
            run_length = run_end - coalesce(get(run_ends, i - 1), lit(-1))
            return struct(
                get(sorted_terms, run_end).alias("term"),
                run_length.cast("bigint").alias("tf"),
            )

        return transform(run_ends, to_term_frequency)

    return let(sort_array(terms), run_length_encode)
