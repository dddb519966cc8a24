"""Evaluate an expensive expression once, no matter how often its result is referenced."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, get, transform


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but downstream filters and join keys read the column instead of recomputing it.

    Catalyst inlines a projected expression into every filter that it pushes down, which would run
    a regular expression a dozen times per link. It cannot push a filter below the generator that
    produces the column, while filters on all other columns still reach the scan.
    """
    return df.withColumn(name, explode(array(value)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once, even inside array lambdas."""
    return get(transform(array(value), body), 0)
