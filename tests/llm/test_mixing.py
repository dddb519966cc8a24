from collections import Counter
from itertools import accumulate, cycle

import pytest

from crawlframe.llm.mixing import build_fair_schedule, mix_sources, count_selected_words
from crawlframe.llm.queries import source_mix
from crawlframe.llm.queries_sql import DOCUMENT_AND_SOURCE_SIZES
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    query_corpus,
    random_text,
    table,
)
from tests.support.compare import assert_same_rows, rows


def reference_target_sizes(sizes):
    """Allocate 150% of the total size by cycling weights 5, 2, 1, redistributing any excess over 2x a source's size."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while capped := [
        source
        for source in weights
        if budget * weights[source] / sum(weights.values()) > 2 * sizes[source]
    ]:
        for source in capped:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_valid_mix(mix):
    sizes = {row.source: row.source_size for row in mix}
    targets = reference_target_sizes(sizes)
    assert {row.source: row.target for row in mix} == pytest.approx(targets)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mix)
    for source, target in targets.items():
        source_rows = [row for row in mix if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) + 0.02 * target
        )
    assert (
        0
        <= 1.5 * sum(sizes.values()) - sum(row.taken for row in mix)
        < max(row.size for row in mix)
    )


def test_sample_mix_matches_sql_sizes_and_reference_targets(spark, sample_dir):
    mix = source_mix(spark, sample_dir).collect()
    assert_same_rows(
        [row[:3] for row in mix], query_corpus(sample_dir, DOCUMENT_AND_SOURCE_SIZES)
    )
    assert_valid_mix(mix)


def test_schedule_stays_fair_with_skewed_source(spark, chance):
    sources = ["hot"] * 12 + ["Z", "é", None, "b", "b", "b"]
    docs = [
        (i, random_text(chance, chance.randrange(20)), None, chance.choice(sources))
        for i in range(3000)
    ]
    docs = table(spark, "documents", docs)
    schedule = build_fair_schedule(docs, (5, 2, 1), 1.5, 2)
    assert_valid_mix(count_selected_words(schedule).collect())

    scheduled_rows = schedule.filter("size > 0").orderBy("through").collect()
    assert [row.through for row in scheduled_rows] == list(
        accumulate(row.size for row in scheduled_rows)
    )
    assert [row.finish for row in scheduled_rows] == sorted(
        row.finish for row in scheduled_rows
    )
    cumulative_sizes = Counter()
    for row in scheduled_rows:
        cumulative_sizes[row.source] += row.size
        assert row.finish == pytest.approx(cumulative_sizes[row.source] / row.target)
    assert rows(build_fair_schedule(docs.coalesce(1), (5, 2, 1), 1.5, 2)) == rows(
        schedule
    )


def test_edge_case_rows_and_named_weights(spark):
    weighted_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id", None, "a"),
        (9, "twice", None, "a"),
        (9, "twice", None, "a"),
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            "documents",
            [*weighted_rows, (9, "unweighted", None, "b"), (10, "", None, "c")],
        )
    )
    mixed = mix_sources(docs, {None: 1, "a": 3, "c": 1}, budget_share=5, max_epochs=2)
    eligible_rows = rows(docs.filter(r"text RLIKE '\\S' AND text != 'unweighted'"))
    assert mixed.columns == docs.columns and rows(mixed) == rows(eligible_rows * 2)


def test_empty_input(spark):
    assert mix_sources(table(spark, "documents", []), (1,)).collect() == []
