"""Access to the input tables and the derived DataFrames that most jobs share."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr

from crawlframe.functions.suffixes import SuffixRules
from crawlframe.graph.arcs import build_domain_arcs
from crawlframe.operators.boosts import capture_boosts
from crawlframe.operators.captures import parsed_captures
from crawlframe.operators.index import build_index_documents_from_captures
from crawlframe.operators.inlinks import (
    InlinkCounts,
    get_capture_inlinks,
    compute_inlink_counts,
)
from crawlframe.operators.links import extract_cross_domain_links, link_graph
from crawlframe.scaling.portions import small_python_batches
from crawlframe.scaling.scratch import materialize, new_scratch_path
from crawlframe.sources.datasets import Dataset, write_table
from crawlframe.sources.tables import read_input

# Collection label for an index that spans all collections.
ALL_COLLECTIONS = "all"


class Crawl:
    """Input tables and derived DataFrames for all collections in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self._data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self._data_dir, name)

    @cached_property
    def captures(self) -> DataFrame:
        return self.table("captures")

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.table("incoming_files").withColumn(
            "size_bytes", expr("bigint(octet_length(content))")
        )

    @cached_property
    def rules(self) -> SuffixRules:
        return SuffixRules.from_table(self.table("suffix_rules"))

    @cached_property
    def parsed(self) -> DataFrame:
        return parsed_captures(self.captures, self.rules)

    @cached_property
    def edges(self) -> DataFrame:
        return link_graph(self.captures, self.rules)

    @cached_property
    def stored_edges(self) -> DataFrame:
        """The materialized link graph, for jobs that read it more than once."""
        return materialize(self.edges)

    @cached_property
    def stored_domain_arcs(self) -> DataFrame:
        """The materialized domain graph, built directly from the links to avoid shuffling the page graph."""
        return materialize(
            build_domain_arcs(extract_cross_domain_links(self.captures, self.rules))
        )

    @cached_property
    def counts(self) -> InlinkCounts:
        return compute_inlink_counts(self.stored_edges)

    @cached_property
    def counted(self) -> DataFrame:
        return get_capture_inlinks(self.parsed, self.counts)

    @cached_property
    def boosts(self) -> DataFrame:
        return capture_boosts(self.counted)

    @cached_property
    def documents(self) -> DataFrame:
        return build_index_documents_from_captures(
            self.captures, self.boosts, ALL_COLLECTIONS
        )


def output_dataset(spark: SparkSession, output: str | None) -> Dataset:
    """Return the dataset at ``output``, defaulting to a new one in the scratch directory."""
    return Dataset(spark, output or new_scratch_path(spark, "output"))


def publish_table(df: DataFrame, output: str | None) -> DataFrame:
    """Overwrite the table at ``output`` with ``df`` and return the written table."""
    with small_python_batches(df.sparkSession):
        return write_table(df, output or new_scratch_path(df.sparkSession, "output"))


def with_joined_dates(df: DataFrame) -> DataFrame:
    """Convert the ``dates`` array column to a comma-separated string."""
    return df.withColumn("dates", array_join("dates", ","))
