"""Incrementally built tables must match a full batch recompute, regardless of batch boundaries or restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from crawlframe.operators.captures import project_captures
from crawlframe.operators.dedup import dedup_captures
from crawlframe.plans import merges
from crawlframe.queries import stages_sql, streams, streams_sql
from crawlframe.queries.exchange_sql import DECODED_CAPTURES
from crawlframe.sources import datasets
from crawlframe.sources.datasets import Dataset
from crawlframe.sources.tables import read_input
from crawlframe.streaming.batches import read_table_stream
from tests.support.compare import assert_matches_sql, assert_same_rows, rows, sql_rows
from tests.support.crawls import RULES, arrow_table, make_capture, table

STREAMS = {
    "link_graph": (
        lambda df, path: streams.link_graph(df, RULES, path),
        stages_sql.LINK_GRAPH,
    ),
    "capture_boosts": (
        lambda df, path: streams.capture_boosts(df, RULES, path),
        stages_sql.CAPTURE_BOOSTS,
    ),
    "dedup_captures": (streams.dedup_captures, streams_sql.STREAMED_DEDUP),
    "crawl_activity": (streams.crawl_activity, streams_sql.CRAWL_ACTIVITY),
    "host_visits": (streams.host_visits, streams_sql.HOST_VISITS),
}


def run_with_batch_replay(spark, data_dir, table_name, run_stream, work_dir):
    """Stream half of a table, delete the checkpoint commits to force a batch replay, then stream the rest."""
    source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    input_dir = work_dir / "arrivals"
    output_dir = work_dir / "output"
    input_dir.mkdir()
    pq.write_table(source_table[len(source_table) // 2 :], input_dir / "first.parquet")
    run_stream(read_table_stream(spark, str(input_dir), table_name), str(output_dir))
    for commit in (output_dir / "_checkpoint" / "commits").iterdir():
        commit.unlink()
    pq.write_table(source_table[: len(source_table) // 2], input_dir / "second.parquet")
    return run_stream(
        read_table_stream(spark, str(input_dir), table_name), str(output_dir)
    )


@pytest.mark.parametrize("name", STREAMS)
def test_capture_streams_match_sql_after_replay(spark, odd_dir, tmp_path, name):
    run_stream, expected_sql = STREAMS[name]
    assert_matches_sql(
        run_with_batch_replay(spark, odd_dir, "captures", run_stream, tmp_path),
        odd_dir,
        expected_sql,
    )


def test_keyed_json_stream_matches_sql_and_quarantines_corrupt_records(
    spark, odd_dir, tmp_path
):
    def run_stream(json_df, path):
        return streams.json_captures(json_df, RULES, path)

    actual_df = run_with_batch_replay(
        spark, odd_dir, "capture_json", run_stream, tmp_path
    )
    assert_matches_sql(actual_df, odd_dir, streams_sql.JSON_CAPTURES)
    quarantined = rows(
        Dataset(spark, str(tmp_path / "output")).read("quarantine").select("value")
    )
    assert [(len(quarantined),)] == sql_rows(
        odd_dir, f"SELECT count(*) FROM ({DECODED_CAPTURES}) WHERE corrupt"
    )
    assert ("{} x",) in quarantined


def test_stream_fails_on_stale_checkpoint(spark, tmp_path):
    table(spark, "captures", [make_capture("http://a.com/", "d")]).write.parquet(
        str(tmp_path / "in")
    )
    with Dataset(spark, str(tmp_path / "out")).transaction() as dataset:
        dataset.note(batch_id=5)
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        streams.host_visits(
            read_table_stream(spark, str(tmp_path / "in"), "captures"), dataset.path
        )


def test_late_arriving_capture_merges_two_visits(spark, tmp_path):
    (tmp_path / "in").mkdir()

    def ingest_and_get_visits(*times):
        captures = [
            make_capture("http://a.com/", "d", f"20200101{time}") for time in times
        ]
        pq.write_table(
            arrow_table("captures", captures), tmp_path / "in" / f"{times[0]}.parquet"
        )
        visits_df = streams.host_visits(
            read_table_stream(spark, str(tmp_path / "in"), "captures"),
            str(tmp_path / "out"),
        )
        return rows(
            visits_df.selectExpr(
                "right(first_date, 6)", "right(last_date, 6)", "capture_rows"
            )
        )

    assert len(ingest_and_get_visits("100000", "110000", "113001")) == 3
    assert ingest_and_get_visits("103000") == [
        ("100000", "110000", 3),
        ("113001", "113001", 1),
    ]
    assert (
        spark.read.parquet(
            Dataset(spark, str(tmp_path / "out")).folders("host_visits")[-1]
        ).count()
        == 2
    )


def test_merge_writes_only_changed_rows(spark, tmp_path):
    batches = [
        [
            make_capture("http://a/", "d", "2001"),
            make_capture("http://z/", "z", "2001", content="apart"),
        ],
        [make_capture("http://b/", "d", None, content="undated")],
        [make_capture(None, "d", "2003", content="newest")],
        [make_capture("http://b/", "d", "2002", content="late but older")],
    ]
    dataset = Dataset(spark, str(tmp_path))
    all_captures = sum(batches, [])
    changes_per_batch = [
        merges.merge_dedup(table(spark, "captures", batch), dataset)
        for batch in [*batches, all_captures]
    ]
    assert [
        rows(changes_df.select("url", "content")) for changes_df in changes_per_batch
    ] == [
        [("http://z/", "apart")],
        [("http://a/", "undated")],
        [("http://a/", "newest"), (None, "newest")],
        [("http://b/", "newest")],
        [],
    ]
    assert_same_rows(
        dataset.read("dedup_captures"),
        dedup_captures(table(spark, "captures", all_captures)),
    )


def test_repeated_small_merges_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(datasets, "MAX_LAYERS", 2)
    dataset = Dataset(spark, str(tmp_path))
    targets = [f"http://{name}.org/" for name in "xyz"]
    for link_count in (1, 2, 3):
        page = make_capture("http://a.com/", "d", links=targets[:link_count])
        merges.merge_link_graph(table(spark, "captures", [page]), RULES, dataset)
    assert len(dataset.folders("link_graph")) == 1
    assert rows(dataset.read("link_graph").select("dest")) == [
        (target,) for target in targets
    ]


def test_merge_index_is_idempotent(spark, odd_dir, tmp_path):
    captures_df = read_input(spark, odd_dir, "captures")
    dataset = Dataset(spark, str(tmp_path))
    merges.merge_index(captures_df, RULES, dataset, "all", shards=2)
    assert merges.merge_index(captures_df, RULES, dataset, "all").isEmpty()
    assert Dataset(spark, str(tmp_path)).version == 1
    assert_matches_sql(
        merges.read_inlink_counts(dataset).stacked(), odd_dir, stages_sql.INLINK_COUNTS
    )


def test_merge_breaks_ties_with_stored_document_by_content(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    batches = [
        table(spark, "captures", [make_capture("http://a/", "d", content=text)])
        for text in "bcab"
    ]
    assert [
        rows(merges.merge_dedup(batch_df, dataset).select("content"))
        for batch_df in batches
    ] == [[("b",)], [], [("a",)], []]


def test_small_merge_reads_and_shuffles_small_fraction_of_stored_data(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def generate_captures(ids_df, date, has_text_expr):
        text_expr = "array_join(transform(sequence(1, 100), word -> md5(concat(id, ' ', word))), ' ')"
        captures_df = ids_df.selectExpr(
            "id AS url",
            "md5(string(id)) AS digest",
            f"if({has_text_expr}, {text_expr}, NULL) AS content",
        )
        return project_captures(captures_df.selectExpr("*", f"{date} AS date"))

    def get_io_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        executor_summary = context.statusStore().executorList(True).head()
        return executor_summary.totalInputBytes(), executor_summary.totalShuffleWrite()

    initial_df = generate_captures(spark.range(20_000), 2020, "true")
    batch_df = generate_captures(spark.range(19_900, 20_100), 2021, "id >= 19950")
    dataset = Dataset(spark, str(tmp_path))
    merges.merge_dedup(initial_df, dataset)
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    baseline_io = get_io_bytes()
    merges.merge_dedup(batch_df, dataset)
    assert all(
        after - before < stored_bytes / 10
        for after, before in zip(get_io_bytes(), baseline_io)
    )
    assert (
        dataset.read("dedup_captures")
        .exceptAll(dedup_captures(initial_df.union(batch_df)))
        .isEmpty()
    )
    assert dataset.read("dedup_captures").count() == 20_100
