"""Queries that run each operator over a full corpus table with production settings.

Every query takes a SparkSession and a directory containing the tables in ``corpus.CORPUS_TABLES``. Queries
that write files use ``output`` if given, otherwise a scratch directory kept for the application's lifetime.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from crawlframe.llm import languages, mixing
from crawlframe.llm.capture_index import build_capture_histories, merge_capture_index
from crawlframe.llm.corpus import read_corpus, write_and_reload
from crawlframe.llm.decontamination import flag_contaminated
from crawlframe.llm.importance import importance_resample, select_target_documents
from crawlframe.llm.repeated_passages import remove_repeated_passages
from crawlframe.llm.simhash import find_near_duplicate_groups
from crawlframe.llm.text_density import extract_articles
from crawlframe.llm.token_files import read_token_files, write_token_files
from crawlframe.llm.warc_files import read_warc, write_warc
from crawlframe.scaling.scratch import new_scratch_path

# Resolved relative to the directory in the TOKENIZER_DIR environment variable.
TOKENIZER_FILE = "byte_bpe_50k.json"

MIX_CONFIG = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}
QUALITY_SAMPLE_FRACTION = 0.8


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, read them back, and return the records as ordered capture histories."""
    output = output or new_scratch_path(spark, "warc")
    records = read_warc(write_warc(read_corpus(spark, data_dir, "pages"), output))
    index = write_and_reload(
        merge_capture_index(records.drop("payload")), f"{output}/index"
    )
    record_fields = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    history_cols = ("url_key", "timestamp", "position", "capture_number")
    return build_capture_histories(index).select(
        *[f"capture.{name}" for name in record_fields], *history_cols
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_articles(read_corpus(spark, data_dir, "pages"))


def tokenized_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token files, and read back each document's offset, length and checksum."""
    return tokenize_and_verify(read_corpus(spark, data_dir, "documents"), output)


def tokenize_and_verify(
    docs: DataFrame, output: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files, and read back each one's ``start``, ``n_tokens`` and CRC-32 of its token ids."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    manifest = write_token_files(
        docs, output or new_scratch_path(docs.sparkSession, "tokens"), tokenizer_file
    )
    return read_token_files(manifest).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return flag_contaminated(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, returning each document's total and removed word counts and its cleaned text's digest."""
    cleaned = remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page, using a model trained on the labelled documents.

    Each row has either a ``doc_id`` or a ``page_id``. Markup and URL evidence is only available for pages.
    """
    docs = read_corpus(spark, data_dir, "documents")
    pages = read_corpus(spark, data_dir, "pages")
    model = languages.train_language_model(docs)
    doc_languages = languages.identify_languages(
        languages.extract_document_evidence(docs), "doc_id", model
    )
    page_languages = languages.identify_languages(
        languages.extract_page_evidence(pages), "page_id", model
    )
    return doc_languages.unionByName(page_languages, allowMissingColumns=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return mixing.count_selected_words(
        mixing.build_fair_schedule(
            read_corpus(spark, data_dir, "documents"), **MIX_CONFIG
        )
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and sampling flag, targeting text labelled high-quality and non-toxic."""
    docs = read_corpus(spark, data_dir, "documents")
    target_labels = read_corpus(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return importance_resample(
        docs, select_target_documents(docs, target_labels), QUALITY_SAMPLE_FRACTION
    )
