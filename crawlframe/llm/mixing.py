"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its documents in random order, repeated once per allowed epoch. A document's
virtual finish time is its source's cumulative size up to that document, divided by the source's target.
Selecting documents in finish-time order until the budget is exhausted samples every source in
proportion to its target. This holds for every prefix of the schedule, not just the full schedule.

Both cumulative sums are range-partitioned, so even a very large source is spread across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from crawlframe.llm.corpus import coalesce_empty, unique_column_name
from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.ordering import with_running_totals
from crawlframe.scaling.scratch import materialize, materialize_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]


def build_fair_schedule(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document and epoch: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``epoch``,
    the virtual ``finish`` time, the cumulative word count ``through`` that row, and a ``selected`` flag.

    Sizes count words split on ASCII whitespace, and the budget is ``budget_share`` times the total size.
    ``weights`` is either a mapping from source to weight (default 0) or a sequence assigned round-robin to the
    sources in ascending order, nulls last. Each target is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed by weight. Finish-time ties are broken by source. The result is deterministic per seed.

    A null source is treated as its own source. A null or empty text has size 0 and is never selected. Rows
    with the same id (including null) and source are treated as one document, and their sizes are summed.
    """
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "weights and the budget may not be negative, and there must be an epoch"
        )
    # Wrap the source in a struct to make the join key null-safe.
    grouped = docs.groupBy("doc_id", struct("source").alias("queue"))
    doc_sizes = grouped.agg(
        F.sum(regexp_count(coalesce_empty("text"), lit(r"\S++"))).alias("size")
    )
    doc_sizes, metrics = materialize_with_metrics(
        doc_sizes.withColumn("lot", xxhash64("doc_id", lit(seed))), size=F.sum("size")
    )
    budget = budget_share * (metrics["size"] or 0)

    sources = doc_sizes.groupBy("queue").agg(expr("sum(size) AS source_size"))
    targets = _allocate_budget(
        _assign_weights(materialize(sources), weights), budget, max_epochs
    )
    queued = with_running_totals(
        doc_sizes, ["lot", "doc_id"], within=["queue"], queued=col("size")
    )
    doc_epochs = lookup_join(queued, targets, "queue").selectExpr(
        "*", f"explode(sequence(0, {max_epochs - 1})) AS epoch"
    )
    finish_expr = "nvl(try_divide(epoch * source_size + queued, target), double('Infinity')) AS finish"
    finish_times = materialize(
        doc_epochs.selectExpr(
            "doc_id",
            "queue.source",
            "size",
            "source_size",
            "target",
            "epoch",
            finish_expr,
        )
    )
    schedule = with_running_totals(
        finish_times, ["finish", "source", "epoch", "doc_id"], through=col("size")
    )
    return schedule.withColumn(
        "selected", (col("through") <= budget) & (col("size") > 0) & (col("target") > 0)
    )


def count_selected_words(schedule: DataFrame) -> DataFrame:
    """Aggregate a schedule to one row per document, with its selected ``copies`` and total words ``taken``."""
    grouped = schedule.groupBy("doc_id", "size", "source_size", "target", "source")
    copy_counts = grouped.agg(expr("count_if(selected) AS copies"))
    return copy_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, with all columns, once for each time :func:`build_fair_schedule` selects it."""
    schedule = build_fair_schedule(docs, weights, budget_share, max_epochs, seed)
    join_key = struct("doc_id", "source")
    key_col = unique_column_name(docs, "selection")
    selected_keys = materialize(
        schedule.filter("selected").select(join_key.alias(key_col))
    )
    return docs.join(selected_keys, join_key == col(key_col)).drop(key_col)


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(col("queue.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    with_null_flag = sources.withColumn("unnamed", isnull("queue.source"))
    ranked = with_running_totals(with_null_flag, ["unnamed", "queue"], rank=lit(1))
    return ranked.select(
        *sources.columns, _cyclic_lookup(weights, col("rank") - 1).alias("weight")
    )


def _cyclic_lookup(values: Sequence[float], index: Column) -> Column:
    return get(
        lit([float(value) for value in values]), (index % len(values)).cast("int")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``min(cap, weight * level)`` for one shared level.

    Sources saturate in order of ``cap / weight``. Each source yields a candidate level by assuming that exactly
    the preceding sources are capped. A wrong assumption underestimates the level, so the maximum is correct.
    """
    with_caps = sources.withColumn(
        "cap", expr(f"if(weight > 0, {max_epochs} * source_size, 0)")
    )
    with_caps = with_caps.withColumn("room", expr("try_divide(cap, weight)"))
    with_caps, metrics = materialize_with_metrics(with_caps, weight=F.sum("weight"))
    running_totals = with_running_totals(
        with_caps, ["room", "queue"], caps=col("cap"), weights=col("weight")
    )
    remaining_weight = greatest(
        lit(metrics["weight"]) - col("weights"), lit(0.0)
    ) + col("weight")
    level = (
        running_totals.filter("weight > 0")
        .select(F.max((budget - col("caps") + col("cap")) / remaining_weight))
        .first()[0]
    )
    return with_caps.select(
        "queue",
        "source_size",
        least("cap", col("weight") * (level or 0.0)).alias("target"),
    )
