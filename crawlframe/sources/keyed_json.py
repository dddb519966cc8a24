"""Read and write keyed JSON, the crawl tools' exchange format: Hadoop SequenceFiles of text keys and JSON objects."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct, to_json

from crawlframe.functions.json_values import with_json_object
from crawlframe.schemas import CAPTURE_FIELDS
from crawlframe.sources.datasets import Dataset, TableEntry
from crawlframe.sources.sequence_files import read_pairs, write_pairs

# The only capture field whose JSON name differs from its column name.
JSON_FIELD_NAMES = {"error_message": "errorMessage"}


def encode_json(df: DataFrame, key: Column | None = None) -> DataFrame:
    """Serialize each row to a ``key`` and a JSON object ``value``. A null or omitted key becomes an empty string."""
    value = to_json(struct("*"), {"ignoreNullFields": "true"})
    return df.select(coalesce(lit(key), lit("")).alias("key"), value.alias("value"))


def decode_json(pairs_df: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Parse untrusted key-value pairs into ``key``, a ``corrupt`` flag and the columns in ``field_types``.

    A value is corrupt unless it is exactly one JSON object whose known fields have the expected
    structure. Corrupt rows keep their raw ``value`` and have null fields.
    """
    json_types = {
        JSON_FIELD_NAMES.get(field, field): data_type
        for field, data_type in field_types.items()
    }
    return with_json_object(pairs_df, "_object", json_types).selectExpr(
        "key",
        "_object IS NULL AS corrupt",
        "if(_object IS NULL, value, NULL) AS value",
        *[
            f"_object.{json_name} AS {field}"
            for field, json_name in zip(field_types, json_types)
        ],
    )


def decode_captures(pairs_df: DataFrame) -> DataFrame:
    """Apply :func:`decode_json` with the capture schema. Numbers and booleans are read as strings."""
    return decode_json(pairs_df, CAPTURE_FIELDS)


def get_corrupt_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the raw ``key`` and ``value`` of the rows that :func:`decode_json` could not parse."""
    return decoded_df.filter("corrupt").select("key", "value")


def get_valid_captures(decoded_df: DataFrame) -> DataFrame:
    """Return the captures that :func:`decode_captures` parsed successfully."""
    return decoded_df.filter("NOT corrupt").select(*CAPTURE_FIELDS)


def read_keyed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read raw ``(key, value)`` rows from a folder or glob."""
    return read_pairs(spark, path)


def write_keyed_json(
    df: DataFrame, dataset: Dataset, table_name: str, key: Column | None = None
) -> str:
    """Overwrite a dataset table with ``df`` as keyed JSON, and return the output folder.

    Omit ``key`` to write the value-only format.
    """
    with dataset.transaction():
        dataset.tables[table_name] = TableEntry([dataset.new_folder(table_name)])
        [folder] = dataset.folders(table_name)
        write_pairs(encode_json(df, key), folder)
    return folder
