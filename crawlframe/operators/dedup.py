"""Deduplicate captures by digest across URLs, which also resolves revisit records to their text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, expr, substring

from crawlframe.operators.captures import filter_with_date, filter_with_text
from crawlframe.scaling.joins import grouped_lookup_join, salted_lookup_join
from crawlframe.scaling.tops import top_per_group
from crawlframe.schemas import DOCUMENT_FIELDS

# Maximum length, in code points, of each of ``content`` and ``boiled`` in a deduplicated document.
MAX_TEXT_LENGTH = 100_000


def truncate_text(documents: DataFrame, max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Truncate ``content`` and ``boiled`` to ``max_length`` code points."""
    return documents.withColumns(
        {name: substring(name, 1, max_length) for name in ("content", "boiled")}
    )


def get_candidate_documents(captures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the captures eligible to represent their digest, with their text truncated."""
    documents = filter_with_text(captures).filter("digest IS NOT NULL")
    return truncate_text(
        documents.select(*by, "digest", "url", "date", *DOCUMENT_FIELDS)
    )


def keep_latest(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the latest candidate for each digest, comparing dates as strings.

    Ties are broken by URL, then by document fields, both ascending, so task retries are deterministic.
    Even a hot key, such as an error page with a billion copies, shuffles only one row per map task.
    """
    fields = [field for field in DOCUMENT_FIELDS if field in candidates.columns]
    tiebreakers = [asc_nulls_last(column) for column in ("url", *fields)]
    return top_per_group(
        candidates, [*by, "digest"], [desc_nulls_last("date"), *tiebreakers], 1
    ).drop("position")


def get_latest_documents(
    captures: DataFrame, by: Sequence[str] = (), last_field: str = "type"
) -> DataFrame:
    """Return the latest document for each digest across all URLs.

    Set ``last_field`` to the last document field needed. Later fields cannot affect the values of
    earlier ones, so they are pruned from the scan and the shuffle.
    """
    pruned_fields = DOCUMENT_FIELDS[DOCUMENT_FIELDS.index(last_field) + 1 :]
    return keep_latest(get_candidate_documents(captures, by).drop(*pruned_fields), by)


def collect_capture_dates(captures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect the history of each ``(url, digest)``: its distinct ``dates`` in ascending order, including revisits."""
    return (
        filter_with_date(captures)
        .groupBy(*by, "url", "digest")
        .agg(expr("sort_array(collect_set(date)) AS dates"))
    )


def resolve_revisits(
    latest_documents: DataFrame,
    histories: DataFrame,
    by: Sequence[str] = (),
    captures: DataFrame | None = None,
) -> DataFrame:
    """Join each capture history to the latest document for its digest, dropping unmatched histories.

    The URLs of a skewed digest are spread across many tasks. If the two inputs are not materialized,
    pass their source ``captures``: skewed digests are cheaper to detect there, and the text of all other
    digests is joined in the partition where it was deduplicated, which avoids another shuffle.
    """
    documents = latest_documents.select(*by, "digest", *DOCUMENT_FIELDS)
    if captures is None:
        resolved = salted_lookup_join(
            histories, documents, [*by, "digest"], "inner", like=histories
        )
    else:
        resolved = grouped_lookup_join(
            histories, documents, [*by, "digest"], like=captures
        )
    key_cols = [*by, "url", "digest"]
    return resolved.select(
        *key_cols,
        *DOCUMENT_FIELDS,
        *[column for column in histories.columns if column not in key_cols],
    )


def dedup_captures(captures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per dated ``(url, digest)``, with its capture dates and the latest document for its digest."""
    return resolve_revisits(
        get_latest_documents(captures, by),
        collect_capture_dates(captures, by),
        by,
        captures,
    )
