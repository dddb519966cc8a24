"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a one-based row number in ``position``.

    For limits below ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so even the largest group shuffles only ``limit`` rows per map task.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {limit}")
