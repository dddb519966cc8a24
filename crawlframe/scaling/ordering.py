"""Range partitioning and running totals over a global ordering, without a single-partition sort."""

import json
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    from_json,
    get,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from crawlframe.functions.once import with_column_once
from crawlframe.scaling.parallel import get_task_count

# Range boundaries are embedded in the query plan as a literal, so their number is capped.
MAX_RANGES = 65_536

# Ranges are hash-partitioned across tasks. Using several per task reduces skew.
_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 16


class KeyRanges:
    """Ranges of a sort key (ascending, nulls first), each holding roughly the same number of keys.

    Unlike with ``repartitionByRange``, the boundaries are computed once, so they are consistent across
    jobs and task retries. They affect only load balancing, never results.
    """

    def __init__(
        self, rows: DataFrame, order_by: Sequence[str], wanted: int | None = None
    ):
        wanted = min(
            wanted or _RANGES_PER_TASK * get_task_count(rows.sparkSession), MAX_RANGES
        )
        self._key = struct(*order_by)
        keys = rows.select(self._key.alias("key"))
        stride = max(1, keys.count() // (wanted * _SAMPLES_PER_RANGE))
        sample = keys.filter(f"pmod(xxhash64(key), {stride}) = 0").selectExpr(
            "sort_array(collect_set(key)) AS keys"
        )
        bounds_expr = (
            f"filter(keys, (key, i) -> i > 0 AND i * {wanted}L % size(keys) < {wanted})"
        )
        bounds_json, num_bounds = sample.selectExpr(
            f"to_json({bounds_expr})", f"size({bounds_expr})"
        ).first()
        self._starts = from_json(
            lit(bounds_json), ArrayType(keys.schema["key"].dataType)
        )
        self.count: int = num_bounds + 1

    def number(self) -> Column:
        """Return the zero-based range ID of the current row, using binary search."""

        def search_step(index: Column, step: Column) -> Column:
            return when(
                get(self._starts, index + step - 1) <= self._key, index + step
            ).otherwise(index)

        steps = [1 << bit for bit in reversed(range(self.count.bit_length()))]
        return aggregate(lit(steps), lit(0), search_step)

    def opens(self, range_id: Column, columns: Sequence[str]) -> Column:
        """Return whether range ``range_id`` has a lower bound that matches the current row on ``columns``."""
        start = get(self._starts, range_id - 1)
        return reduce(
            operator.and_,
            [start[column].eqNullSafe(col(column)) for column in columns],
            start.isNotNull(),
        )


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Add a cumulative sum of each non-null value, including the current row, grouped by ``within``.

    A single group may contain every row: sums are computed per range, then offset by the total of
    the preceding ranges. Only one group can cross each range boundary, so at most ``MAX_RANGES``
    totals are collected to the driver. ``rows`` is scanned several times and should be materialized.
    """
    ranges = KeyRanges(rows, [*within, *order_by])
    bucketed = with_column_once(rows, "_range", ranges.number())
    range_id = col("_range")
    spans_previous = ranges.opens(range_id, within)
    spans_next = ranges.opens(range_id + 1, within)
    sum_exprs = [F.sum(value).alias(name) for name, value in values.items()]
    subtotals = (
        bucketed.filter(spans_next)
        .groupBy("_range")
        .agg(bool_or(spans_previous).alias("_ran_in"), *sum_exprs)
    )
    offsets_by_column = {name: [0] * ranges.count for name in values}
    for subtotal in sorted(subtotals.collect()):
        for name, offsets in offsets_by_column.items():
            offsets[subtotal["_range"] + 1] = (
                subtotal[name] + offsets[subtotal["_range"]] * subtotal["_ran_in"]
            )

    def running_total(name: str) -> Column:
        offsets = from_json(
            lit(json.dumps(offsets_by_column[name])),
            ArrayType(subtotals.schema[name].dataType),
        )
        window = (
            Window.partitionBy("_range", *within)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(values[name]).over(window) + when(
            spans_previous, get(offsets, range_id)
        ).otherwise(0)

    return bucketed.withColumns({name: running_total(name) for name in values}).drop(
        "_range"
    )
