import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from crawlframe.llm.corpus import read_corpus
from crawlframe.llm.languages import (
    extract_document_evidence,
    identify_languages,
    filter_by_language,
    extract_page_evidence,
    train_language_model,
)
from crawlframe.llm.queries import corpus_languages
from tests.llm.corpora import with_conflicting_columns, table
from tests.support.compare import rows

# Two synthetic vocabularies of equal size. The one shared word carries no language signal.
GERMAN = "und der nicht"
FRENCH = "les que avoir"
SHARED = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        (1, f"{GERMAN} {SHARED}", "de"),
        (2, f"{FRENCH} {SHARED}", "fr"),
        (3, None, "de"),
        (4, "none", None),
    ]
    return train_language_model(
        with_conflicting_columns(table(spark, "documents", labelled))
    )


def test_held_out_accuracy(spark, sample_dir):
    docs = read_corpus(spark, sample_dir, "documents")
    held_out = pmod(xxhash64("text"), lit(2)) == 0
    trained_model = train_language_model(docs.filter(~held_out))
    predictions = identify_languages(
        extract_document_evidence(docs.filter(held_out)), "doc_id", trained_model
    )
    assert (
        predictions.join(docs, "doc_id")
        .selectExpr("avg(int(accepted AND language = lang))")
        .first()[0]
        > 0.98
    )


def test_classifies_every_sample_document_and_page(spark, sample_dir):
    predictions = corpus_languages(spark, sample_dir)
    metrics = predictions.selectExpr(
        "count(doc_id)", "count(page_id)", "avg(int(text_language = declared))"
    ).first()
    assert metrics[:2] == tuple(
        read_corpus(spark, sample_dir, name).count() for name in ("documents", "pages")
    )
    assert metrics[2] > 0.95


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    known = [
        ("known", GERMAN, None, "a.site.com"),
        ("known", FRENCH, None, "b.place.org"),
    ] * 20
    cases = {
        "declared": (SHARED, "FR-ca", None, "fr"),
        "country": (SHARED, None, "new.fr", "fr"),
        "other country": (SHARED, None, "new.at", "de"),
        "host": (SHARED, None, "b.place.org", "fr"),
        "domain": (SHARED, None, "c.place.org", "fr"),
        "suffix": (SHARED, None, "elsewhere.org", "fr"),
        "other host": (SHARED, "xx", "a.site.com", "de"),
        "clear": (FRENCH, "de", "a.site.com", "fr"),
    }
    evidence = [
        *known,
        ("none", SHARED, None, None),
        *[(name, *case[:3]) for name, case in cases.items()],
    ]
    evidence = spark.createDataFrame(
        evidence, "name string, text string, declared string, host string"
    )
    predictions = {
        row.name: row for row in identify_languages(evidence, "name", model).collect()
    }
    for name, (*_, language) in cases.items():
        assert (predictions[name].language, predictions[name].accepted) == (
            language,
            True,
        ), name
    assert (
        predictions["none"].confidence == pytest.approx(0.5, abs=0.05)
        and not predictions["none"].accepted
    )


def test_ignores_language_declared_by_every_page(spark, model):
    evidence = [
        (text, text, "de", None) for text in [GERMAN, FRENCH, FRENCH] * 50 + [SHARED]
    ]
    evidence = spark.createDataFrame(
        evidence, "id string, text string, declared string, host string"
    )
    assert (
        identify_languages(evidence, "id", model)
        .filter(col("id") == SHARED)
        .first()
        .language
        == "fr"
    )


def test_extracts_declared_language_and_host_from_pages(spark):
    pages = [
        (1, "http://A.example.de/x", "<HTML class=a LANG='de-AT'><p>x"),
        (
            2,
            "dns:a",
            '<html data-lang=en><meta content="fr" http-equiv="Content-Language">y',
        ),
        (3, None, None),
    ]
    expected = [
        (1, "x", "de", "a.example.de"),
        (2, "y", "fr", None),
        (3, "", None, None),
    ]
    assert (
        rows(
            extract_page_evidence(
                with_conflicting_columns(table(spark, "pages", pages))
            )
        )
        == expected
    )


def test_edge_case_rows(spark, model):
    accepted = [
        (1, GERMAN),
        (1, GERMAN),
        (None, FRENCH),
        (2, f"{FRENCH} " * 100_000, "de", ""),
    ]
    rejected = [
        (1, None),
        (None, ""),
        (3, "12 + 34"),
        (4, "совсем другой язык"),
        (5, "zzz"),
    ]
    docs = with_conflicting_columns(table(spark, "documents", accepted + rejected))
    assert rows(filter_by_language(docs, model)) == rows(
        with_conflicting_columns(table(spark, "documents", accepted))
    )
    assert (
        rows(filter_by_language(docs, model, wanted=["de"]).select("text"))
        == [(GERMAN,)] * 2
    )


def test_empty_tables(spark, model):
    empty_df = table(spark, "documents", [])
    assert filter_by_language(empty_df, model).collect() == []
    assert (
        filter_by_language(
            table(spark, "documents", [(1, GERMAN)]), train_language_model(empty_df)
        ).collect()
        == []
    )
