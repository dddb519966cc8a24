"""Compute ranking boosts from inlink counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

NEUTRAL_BOOST = 1.0

# A tenfold increase adds 0.5 to the boost for linking pages and 0.1 for linking domains.
PAGE_DIVISOR = 2.0
DOMAIN_DIVISOR = 10.0

_COUNT_COLUMNS = ("page_inlink_count", "domain_inlink_count")


def inlink_magnitude(count: str) -> Column:
    """Return the base-10 logarithm of an inlink count. Null, 0 and 1 all map to 0."""
    return expr(f"log10(greatest({count}, 1))")


def fill_missing_counts(df: DataFrame) -> DataFrame:
    """Cast both inlink counts to ``bigint`` and fill nulls with 1."""
    return df.withColumns(
        {
            name: expr(f"coalesce(try_cast({name} AS bigint), 1)")
            for name in _COUNT_COLUMNS
        }
    )


def with_boost(df: DataFrame) -> DataFrame:
    """Add a ``boost`` column that grows logarithmically with both inlink counts."""
    page_magnitude, domain_magnitude = map(inlink_magnitude, _COUNT_COLUMNS)
    return df.withColumn(
        "boost",
        NEUTRAL_BOOST
        + page_magnitude / PAGE_DIVISOR
        + domain_magnitude / DOMAIN_DIVISOR,
    )


def drop_neutral_boosts(boosts: DataFrame) -> DataFrame:
    """Drop the boosts that would not change a ranking."""
    return boosts.filter(col("boost") > NEUTRAL_BOOST)


def capture_boosts(capture_inlinks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the sparse ``(url, digest, boost)`` table from captures with inlink counts."""
    return drop_neutral_boosts(with_boost(fill_missing_counts(capture_inlinks))).select(
        *by, "url", "digest", "boost"
    )
