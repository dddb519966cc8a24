"""Subtotals that include the grand total even when the input is empty."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aggregate_with_subtotals(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], *aggs: Column
) -> DataFrame:
    """Aggregate by each grouping set and overall. The first set must list all grouping columns, which must be non-null.

    Unlike standard SQL, Spark returns no grand total for an empty table. As a workaround, this adds a
    padding row of nulls, which ``aggs`` must ignore, and drops the subtotals that contain only that row.
    """
    columns = grouping_sets[0]
    padded = df.unionByName(
        df.sparkSession.sql("SELECT true AS _padding"), allowMissingColumns=True
    )
    keep_group = expr(
        f"count({columns[0]}) > 0 OR bit_count(grouping_id()) = {len(columns)} AS _is_real"
    )
    return (
        padded.groupingSets([*grouping_sets, []], *columns)
        .agg(*aggs, keep_group)
        .filter("_is_real")
        .drop("_is_real")
    )
