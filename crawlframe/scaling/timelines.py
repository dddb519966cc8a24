"""Running aggregates per URL, without sorting a URL's entire history in a single task."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, greatest, least, substring, zeroifnull

# Null-safe functions for merging two partial results of each aggregate.
_MERGE_FUNCTIONS = {
    "min": least,
    "max": greatest,
    "sum": lambda left, right: zeroifnull(left) + zeroifnull(right),
}


class RunningAggregate(NamedTuple):
    """``min``, ``max`` or ``sum`` of a SQL expression over the rows preceding or following the current row."""

    aggregate: str
    value: str
    looks_back: bool

    def over(self, expr: str, partition_by: list[str], order_by: str) -> Column:
        # Reverse the sort for following rows: Spark evaluates UNBOUNDED FOLLOWING frames in quadratic time.
        window = Window.partitionBy(*partition_by).orderBy(
            asc(order_by) if self.looks_back else desc(order_by)
        )
        return F.expr(f"{self.aggregate}({expr})").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def preceding(aggregate: str, expr: str) -> RunningAggregate:
    """Define an aggregate over rows with the same URL and an earlier date."""
    return RunningAggregate(aggregate, expr, looks_back=True)


def later(aggregate: str, expr: str) -> RunningAggregate:
    """Define an aggregate over rows with the same URL and a later date."""
    return RunningAggregate(aggregate, expr, looks_back=False)


def with_running_aggregates(
    events: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column per aggregate to ``events``, which must have one row per ``url`` and valid ``date``.

    Uses two windows to limit skew: one within each URL and month, and one over each URL's monthly
    aggregates. Even for a home page fetched every second, a window partition holds at most one month
    of rows. Over an empty frame, ``sum`` is 0 and ``min`` and ``max`` are null.
    """
    month_keys = ["url", "_month"]
    events = events.withColumn("_month", substring("date", 1, 6))
    monthly_aggregates = events.groupBy(*month_keys).agg(
        *[
            F.expr(f"{agg.aggregate}({agg.value}) AS {name}")
            for name, agg in aggregates.items()
        ]
    )
    cross_month = monthly_aggregates.select(
        *month_keys,
        *[
            agg.over(name, ["url"], "_month").alias(f"_{name}")
            for name, agg in aggregates.items()
        ],
    )
    columns = {
        name: _MERGE_FUNCTIONS[agg.aggregate](
            agg.over(agg.value, month_keys, "date"), f"_{name}"
        )
        for name, agg in aggregates.items()
    }
    return (
        events.join(cross_month, month_keys)
        .withColumns(columns)
        .drop("_month", *[f"_{name}" for name in aggregates])
    )
