"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from crawlframe.scaling.parallel import get_task_count

# Both the row count above which a key is hot and the target number of rows per salt value.
ROWS_PER_SALT = 1000

# The hot key list is broadcast, so its size is capped. Any remaining keys are joined without salting.
MAX_SALTED_KEYS = 10_000

# Hot keys are estimated from a 1-in-N sample. The estimate affects only load balancing, not the result.
_SAMPLING_FACTOR = 32


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both sides
    come directly from a shuffle and no later step relies on the join's partitioning. A table that
    was just aggregated by the join key breaks the first condition, and a subsequent ``groupBy`` the
    second. Adding the key's hash to the join keys restores both. The hash also sorts faster than URLs,
    which share a common prefix.

    There is no broadcast hint: Spark broadcasts a side only when it is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*join_keys)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, like: DataFrame
) -> DataFrame:
    """Run a salted :func:`lookup_join` of a narrow ``df`` to wide lookup rows, such as whole documents.

    AQE detects skew from a join's input size, but here the cost lies in its output. Hot keys are
    therefore estimated from ``like``, any cheap table with the same skew as ``df``, and salted:
    their rows are distributed across many tasks, and the matching lookup row is replicated to each.
    """
    hot_keys = _find_hot_keys(df, on, like)
    salted = df.join(hot_keys, list(on), "left").selectExpr(
        *df.columns, "pmod(hash(*), nvl(_salts, 1)) AS _salt"
    )
    explode_salts_sql = "explode(sequence(0, nvl(_salts, 1) - 1)) AS _salt"
    replicated = lookup_df.join(hot_keys, list(on), "left").selectExpr(
        *lookup_df.columns, explode_salts_sql
    )
    return lookup_join(salted, replicated, [*on, "_salt"], how).drop("_salt")


def grouped_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], like: DataFrame
) -> DataFrame:
    """Inner join like :func:`salted_lookup_join`, for a wide ``lookup_df`` that was just grouped by ``on``.

    The join reuses the partitioning of that aggregation. Only lookup rows with hot keys are shuffled again.
    """
    hot_keys = _find_hot_keys(df, on, like)
    salted = df.join(hot_keys, list(on), "left").selectExpr(
        *df.columns, "pmod(hash(*), _salts) AS _salt"
    )
    replicated = lookup_df.join(hot_keys, list(on)).selectExpr(
        *lookup_df.columns, "explode(sequence(0, _salts - 1)) AS _salt"
    )
    unsalted_matches = salted.filter("_salt IS NULL").join(
        lookup_df.hint("merge"), list(on)
    )
    return unsalted_matches.unionByName(
        lookup_join(salted, replicated, [*on, "_salt"], "inner")
    ).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join using null-safe equality on the join keys."""
    key_aliases = {key: f"_other_{key}" for key in on}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def matching(stored: DataFrame, batch: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the stored rows whose key occurs in ``batch``. For a small batch they are scanned without a shuffle."""
    return join_null_safe(stored, batch.select(*on).distinct(), on, "left_semi")


def _find_hot_keys(df: DataFrame, on: Sequence[str], like: DataFrame) -> DataFrame:
    """Estimate the most frequent keys in ``like`` and the number of salt values (``_salts``) for each."""
    common_columns = [column for column in df.columns if column in like.columns]
    # Spark propagates this filter across the join. Using one that every join implies keeps the other side's shuffle reusable.
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in on)
    sample = (
        like.filter(xxhash64(*common_columns) % _SAMPLING_FACTOR == 0)
        .select(*on)
        .filter(keys_not_null)
    )
    hot_keys = (
        sample.groupBy(*on)
        .agg(expr(f"count(*) * {_SAMPLING_FACTOR} AS count"))
        .filter(f"count > {ROWS_PER_SALT}")
    )
    num_salts_sql = f"int(least(ceil(count / {ROWS_PER_SALT}), {8 * get_task_count(df.sparkSession)})) AS _salts"
    return broadcast(
        hot_keys.orderBy(desc("count"), *on)
        .limit(MAX_SALTED_KEYS)
        .selectExpr(*on, num_salts_sql)
    )
