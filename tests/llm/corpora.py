"""Helpers for building small test tables. All text here is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crawlframe.llm.corpus import CORPUS_TABLES

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """accepted block bucket chosen confidence copy count coverage date digest epoch fingerprint host key
    language line n_words node parent payload position queue range rank root row run seed selected selection shard size
    start target tokens tree votes weight _range _key_hash""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\n\n",
    "é 漢字 🙂\x00 a\xa0b",
    "w" * 300_000,
    "again " * 30_000,
]


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a corpus table with three partitions, padding omitted trailing columns with nulls."""
    num_columns = CORPUS_TABLES[name].count(",") + 1
    padded = [(*row, *[None] * (num_columns - len(row))) for row in rows]
    return spark.createDataFrame(padded, CORPUS_TABLES[name]).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def random_text(rng: random.Random, num_words: int, vocab_size: int = 100_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def query_corpus(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
