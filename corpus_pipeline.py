"""Convert raw documents into token files for language model training.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage takes a session, the
previous stage's output and that directory. All but the last return the documents for the next stage.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crawlframe.llm.corpus import read_corpus, write_and_reload
from crawlframe.llm.decontamination import drop_contaminated
from crawlframe.llm.languages import filter_by_language, train_language_model
from crawlframe.llm.mixing import mix_sources
from crawlframe.llm.queries import MIX_CONFIG, tokenize_and_verify
from crawlframe.llm.simhash import drop_near_duplicates
from crawlframe.scaling.scratch import materialize
from crawlframe.session import get_cluster_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as a labeled corpus language. Drops null, empty and letterless texts."""
    return filter_by_language(
        docs, train_language_model(read_corpus(spark, sf_dir, "documents"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id. Also removes exact duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain half of a benchmark item, in any order. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mix. Drops texts without words."""
    return mix_sources(docs, **MIX_CONFIG)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return their locations. Null text counts as empty."""
    return tokenize_and_verify(docs, output)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Stage]] | None = None
) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in stages or STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn documents into token files.")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    to_output = [
        *STAGES[:-1],
        ("token_output", partial(tokenize, output=arguments.output)),
    ]
    write_and_reload(
        run(get_cluster_session(), arguments.data_dir, to_output),
        f"{arguments.output}/documents",
    )
