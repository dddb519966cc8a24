"""Read the input tables from Parquet with their fixed schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from crawlframe.functions.text import lower_case
from crawlframe.schemas import INPUT_TABLES


def read_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<folder>/<table_name>.parquet``, which can be a file or a folder. Missing columns are null."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Parse a Public Suffix List file (a few hundred kilobytes) into ``(rule, section)`` rows."""
    sections_df = spark.read.text(path, wholetext=True).selectExpr(
        "posexplode(split(value, '// ===BEGIN PRIVATE DOMAINS===', 2)) AS (place, text)"
    )
    return sections_df.withColumn("text", lower_case("text")).selectExpr(
        r"explode(regexp_extract_all(text, r'(?m)^(?!//)(\S+)')) AS rule",
        "if(place = 0, 'icann', 'private') AS section",
    )


def versions_by_collection(df: DataFrame, collections: Sequence[str]) -> dict[str, str]:
    """Return a change-detection checksum for each of the given collections that has rows.

    For a plain file scan, only file paths, sizes and modification times are hashed. Otherwise, full rows are hashed.
    """
    is_plain_scan = (
        df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
        and df.inputFiles()
    )
    metadata_columns = [
        f"_metadata.{field}"
        for field in ("file_path", "file_size", "file_modification_time")
    ]
    hash_input_df = (
        df.select("collection", *metadata_columns).distinct() if is_plain_scan else df
    )
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38)")).cast("string")
    return dict(
        hash_input_df.filter(col("collection").isin(list(collections)))
        .groupBy("collection")
        .agg(checksum)
        .collect()
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    row_type = (
        schema.simpleString() if isinstance(schema, StructType) else f"struct<{schema}>"
    )
    return spark.sql(f"SELECT inline(CAST(NULL AS array<{row_type}>)) LIMIT 0")
