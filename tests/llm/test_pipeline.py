import runpy

import pytest

import corpus_pipeline
from crawlframe.llm.corpus import read_corpus
from crawlframe.scaling.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, table
from tests.support.compare import rows


def test_stages_drop_expected_rows_and_preserve_columns(spark, sample_dir, sample_docs):
    # Reversing the word order preserves a sample document's language but avoids matching any benchmark item.
    text_a, text_b, text_c = [
        " ".join(reversed(doc["text"].split()))
        for doc in sample_docs
        if doc["n_chars"] > 9000
    ][:3]
    item = read_corpus(spark, sample_dir, "benchmark").first().text
    test_rows = [
        (10, text_a),
        (10, text_a),
        (11, text_a),
        (12, f"{text_a} the"),
        (13, f"{text_b} {item}"),
        (None, text_c),
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            "documents",
            [*enumerate(EDGE_CASE_TEXTS[:3]), (5, "漢字" * 100_000), *test_rows],
        )
    )
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_dir))
        assert docs.columns == columns or name == "token_output"
        ids_by_stage.append([doc_id for (doc_id,) in rows(docs.select("doc_id"))])
    assert ids_by_stage[:3] == [[10, 10, 11, 12, 13, None], [10, 13, None], [10, None]]
    assert set(ids_by_stage[3]) == {10, None} and ids_by_stage[4] == ids_by_stage[3]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input(spark, sample_dir, stage):
    assert stage(spark, table(spark, "documents", []), sample_dir).collect() == []


def test_pipeline_writes_contiguous_token_stream(spark, sample_dir, sample_docs):
    written = corpus_pipeline.run(spark, sample_dir).orderBy("start").collect()
    assert [row.start for row in written] == [
        0,
        *[row.start + row.n_tokens for row in written[:-1]],
    ]
    texts = {doc["doc_id"]: doc["text"] for doc in sample_docs}
    output_ids = {row.doc_id for row in written}
    assert (
        len({texts[doc_id] for doc_id in output_ids})
        == len(output_ids)
        > len(texts) / 2
    )


def test_cli_persists_token_files(spark, sample_dir, tmp_path, monkeypatch, settings):
    settings({"spark.sql.session.timeZone": "UTC"})
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", sample_dir, str(tmp_path)])
    runpy.run_module("corpus_pipeline", run_name="__main__")
    files, doc_index = (
        spark.read.parquet(str(tmp_path / name)).collect()
        for name in ("manifest", "documents")
    )
    assert sorted(file.path for file in files) == sorted(
        map(str, tmp_path.glob("tokens-*.arrow"))
    )
    assert (
        sum(file.tokens for file in files) == sum(row.n_tokens for row in doc_index) > 0
    )
