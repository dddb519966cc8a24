"""Tests for reading and writing SequenceFiles with JSON values. The corrupt values are synthetic."""

import json
import random
from pathlib import Path

import pytest

from crawlframe.plans.json_exchange import JsonStages, export_captures, import_captures
from crawlframe.queries import exchange
from crawlframe.queries.exchange_sql import DECODED_CAPTURES, VALID_CAPTURES
from crawlframe.queries.stages_sql import (
    CAPTURE_BOOSTS,
    DEDUP_CAPTURES,
    INDEX_DOCUMENTS,
    POSTING_TOTALS,
    substitute_captures,
)
from crawlframe.schemas import CAPTURE_FIELDS
from crawlframe.sources.datasets import Dataset
from crawlframe.sources.keyed_json import (
    decode_captures,
    read_keyed_json,
    get_valid_captures,
)
from crawlframe.sources.sequence_files import write_pairs
from crawlframe.sources.tables import read_input
from tests.support.compare import assert_matches_sql, assert_same_rows, rows, sql_rows
from tests.support.crawls import RULES, make_capture, table

KEY_EXPR = "coalesce(url || ' ' || digest, '')"


@pytest.fixture(scope="module")
def source(spark, odd_dir, tmp_path_factory):
    source_dir = str(tmp_path_factory.mktemp("json") / "files")
    write_pairs(read_input(spark, odd_dir, "capture_json"), source_dir)
    return source_dir


def test_corrupt_rows_are_flagged_and_quarantined(spark, odd_dir, source, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    assert_matches_sql(
        import_captures(source, dataset).drop("value"), odd_dir, DECODED_CAPTURES
    )
    quarantined = {value for _, value in rows(dataset.read("quarantine"))}
    assert {
        "",
        "null",
        "{} x",
        "{},{}",
        "{}]",
        '{"date": ["2020"]}',
        '{"outlinks": [1, {}]}',
    } <= quarantined
    assert not {"{}", '{"outlinks": [null]}'} & quarantined


def test_corrupt_flag_matches_python_reference_on_fuzzed_json(spark):
    def is_valid(value):
        try:
            parsed = json.loads(value)
            scalars = [parsed.get(name) for name in ("url", "code")]
            links = parsed.get("outlinks")
        except (ValueError, AttributeError):
            return False
        links_valid = (
            links is None
            or isinstance(links, list)
            and all(isinstance(x, dict | None) for x in links)
        )
        return links_valid and not any(
            isinstance(scalar, dict | list) for scalar in scalars
        )

    rng = random.Random(0)
    original = '{"url": "a\\n", "code": 10, "outlinks": [{"url": "b"}, null], "x": [1]}'
    values = set()
    for _ in range(4000):
        start = rng.randrange(len(original) + 1)
        insert = rng.choices('{}[]",:\\/ \t0-+.e', k=rng.randrange(3))
        values.add(
            original[:start] + "".join(insert) + original[start + rng.randrange(6) :]
        )
    decoded = decode_captures(
        spark.createDataFrame(
            [(value, value) for value in values], "key string, value string"
        )
    )
    assert dict(rows(decoded.select("key", "corrupt"))) == {
        value: not is_valid(value) for value in values
    }


def test_size_and_nesting_depth_do_not_affect_corrupt_flag(spark):
    nested = "[" * 50_000 + '"]"' + "]" * 50_000
    cases = {
        '{"outlinks": [{"url": "a", "rel": 1, "rel": 2}]}': (False, None, ["a"]),
        f'{{"length": {"1234567890" * 4}}}': (False, "1234567890" * 4, None),
        f'{{"x": {nested}, "length": true}}': (False, "true", None),
        f'{{"x": {nested[:50_000]},{nested[50_000:]}}}': (True, None, None),
        f'{{"length": {nested}}}': (True, None, None),
        '{"x": NaN}': (True, None, None),
    }
    decoded = decode_captures(
        spark.createDataFrame(list(enumerate(cases)), "key int, value string")
    )
    assert [
        row[1:]
        for row in rows(decoded.select("key", "corrupt", "length", "outlinks.url"))
    ] == [*cases.values()]


def test_very_long_text_round_trips(spark, tmp_path):
    captures = table(
        spark,
        "captures",
        [make_capture("http://a.com/", "d", content="é" * 21_000_000)],
    )
    captures.write.parquet(str(tmp_path / "captures.parquet"))
    assert rows(
        exchange.write_keyed_json(spark, str(tmp_path)).select("content_chars")
    ) == [(21_000_000,)]


def test_import_files_reports_outlink_counts_and_urls(spark, tmp_path):
    values = [
        '{"outlinks": [{"url": "a"}, null, {"text": "t"}, {"url": "b"}]}',
        '{"outlinks": []}',
        "{}",
        "{",
    ]
    write_pairs(
        spark.createDataFrame(list(zip("1234", values)), "key string, value string"),
        str(tmp_path / "in"),
    )
    actual = exchange.import_files(spark, str(tmp_path / "in")).select(
        "key", "corrupt", "outlink_count", "outlink_urls"
    )
    expected = [
        ("1", False, 4, "a b"),
        ("2", False, 0, ""),
        ("3", False, None, None),
        ("4", True, None, None),
    ]
    assert rows(actual) == expected


def test_build_resumes_from_any_persisted_stage(spark, odd_dir, source, tmp_path):
    first_run = Dataset(spark, str(tmp_path / "first"))
    JsonStages(first_run, {"captures": source}, RULES).produce(
        "dedup_captures", "capture_boosts"
    )
    write_pairs(
        spark.sql("""SELECT '' AS key, '{"url": "u", "num": "7"}' AS value"""),
        str(tmp_path / "damaged"),
    )
    expected = f"""
        SELECT collection, key, url, digest, title, code, type, dates, boost, posting_count, token_count
        FROM ({INDEX_DOCUMENTS}) JOIN ({POSTING_TOTALS}) USING (url, digest)"""
    inlink_stages = ["parsed_captures", "page_inlinks", "domain_inlinks"]
    for input_stages in (
        ["parsed_captures", "link_graph"],
        ["capture_boosts"],
        inlink_stages,
    ):
        stage_paths = {
            name: first_run.folders(name)[0]
            for name in ["dedup_captures", *input_stages]
        }
        if "page_inlinks" in stage_paths:
            stage_paths["page_inlinks"] += f",{tmp_path / 'damaged'}"
        actual = exchange.index_files(
            spark, stage_paths, RULES, str(tmp_path / input_stages[-1]), shards=3
        )
        assert_matches_sql(
            actual.drop("shard"), odd_dir, substitute_captures(VALID_CAPTURES, expected)
        )
        second_run = Dataset(spark, str(tmp_path / input_stages[-1]))
        assert not stage_paths.keys() & second_run.tables.keys()
    assert second_run.read("quarantine_page_inlinks").count() == 1


@pytest.mark.parametrize("keyed", [True, False])
def test_export_import_round_trip_is_lossless(spark, odd_dir, tmp_path, keyed):
    captures = read_input(spark, odd_dir, "captures")
    dataset = Dataset(spark, str(tmp_path))
    export_dir = export_captures(captures, dataset, keyed)
    decoded = import_captures(export_dir, dataset)
    assert_same_rows(get_valid_captures(decoded), captures.select(*CAPTURE_FIELDS))
    assert decoded.filter(f"key != {KEY_EXPR if keyed else repr('')}").isEmpty()
    header = next(Path(export_dir.removeprefix("file:")).glob("part-*")).read_bytes()[
        :200
    ]
    assert (
        header.startswith(b"SEQ")
        and header.count(b"io.Text") == 2
        and b"DefaultCodec" in header
    )


def test_sequence_files_are_compatible_with_pyspark_rdd_api(spark, tmp_path):
    pairs = [("", "{}"), ("é 🌿", "line\nbreak")]
    spark.sparkContext.parallelize(pairs, 1).saveAsSequenceFile(
        str(tmp_path / "theirs")
    )
    write_pairs(
        read_keyed_json(spark, str(tmp_path / "theirs")), str(tmp_path / "ours")
    )
    assert (
        sorted(spark.sparkContext.sequenceFile(str(tmp_path / "ours")).collect())
        == pairs
    )


def test_export_overwrites_previous_export(spark, odd_dir, tmp_path):
    exchange.write_keyed_json(spark, odd_dir, str(tmp_path))
    actual = exchange.write_keyed_json(spark, odd_dir, str(tmp_path))
    expected = f"SELECT {KEY_EXPR}, url, digest, date, error_message, length(content), len(outlinks) FROM captures"
    assert_same_rows(actual.drop("value"), sql_rows(odd_dir, expected))
    for value, error in rows(actual.select("value", "error_message")):
        assert json.loads(value).get("errorMessage") == error


def test_dedup_files_end_to_end(spark, odd_dir, source, tmp_path):
    expected = f"SELECT {KEY_EXPR} AS key, * FROM ({substitute_captures(VALID_CAPTURES, DEDUP_CAPTURES)})"
    assert_matches_sql(
        exchange.dedup_files(spark, source, str(tmp_path)), odd_dir, expected
    )
    [output_dir] = Dataset(spark, str(tmp_path)).folders("dedup_captures")
    assert isinstance(
        json.loads(read_keyed_json(spark, output_dir).first().value)["date"], list
    )


def test_boost_files_end_to_end(spark, odd_dir, source):
    expected = f"SELECT {KEY_EXPR} AS key, * FROM ({substitute_captures(VALID_CAPTURES, CAPTURE_BOOSTS)})"
    assert_matches_sql(exchange.boost_files(spark, source, RULES), odd_dir, expected)
