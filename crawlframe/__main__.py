"""Command-line entry point. Run ``python -m crawlframe --help``, or pass this file to ``spark-submit``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from crawlframe.functions.suffixes import SuffixRules
from crawlframe.operators.extraction import PAYLOAD_LIMITS
from crawlframe.plans.archive_store import Parsing
from crawlframe.plans.collection_build import (
    UnknownCollection,
    build_collections,
    open_index,
    find_unreferenced_folders,
)
from crawlframe.plans.leases import UpdateInProgress
from crawlframe.plans.sharded_index import DEFAULT_SHARDS
from crawlframe.queries import (
    archives,
    builds,
    estimates,
    exchange,
    graphs,
    models,
    reports,
    searches,
    stages,
    steps,
)
from crawlframe.search.corpus import Corpus
from crawlframe.search.ranking import boosted_search
from crawlframe.session import get_cluster_session, get_local_session
from crawlframe.sources.datasets import write_table
from crawlframe.sources.drop_folders import drop_folders, scan_archives
from crawlframe.sources.tables import read_suffix_list
from crawlframe.streaming.ingest import ingest_to_index


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in :mod:`crawlframe.queries` that take a ``data_dir``, keyed by name."""
    return {
        name: function
        for module in (
            archives,
            builds,
            estimates,
            exchange,
            graphs,
            models,
            reports,
            searches,
            stages,
            steps,
        )
        for name, function in getmembers(module, isfunction)
        if not name.startswith("_") and "data_dir" in signature(function).parameters
    }


def build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest, parse and index the archives in ROOT/incoming/COLLECTION. A file named noindex there skips indexing."""
    incoming_dir = f"{options.root}/incoming"
    catalog = drop_folders(spark, incoming_dir)
    rules = SuffixRules.from_table(read_suffix_list(spark, options.suffix_list))
    parse_options = Parsing(
        PAYLOAD_LIMITS | dict(options.limit), options.pdf, options.as_sent
    )
    settings = {"parsing": parse_options, "shards": options.shards}
    if options.collections:
        archive_files = scan_archives(spark, incoming_dir)
        build_collections(
            options.root,
            catalog,
            archive_files,
            rules,
            names=options.collections,
            **settings,
        )
    else:
        ingest_to_index(incoming_dir, options.root, catalog, rules, **settings)


def search(spark: SparkSession, options: argparse.Namespace) -> None:
    """Search a collection's index and print the top ten documents."""
    corpus = Corpus.from_index(open_index(spark, options.root, options.collection))
    request = spark.sql(
        "SELECT 1L AS request_id, :text AS query_text", {"text": options.text}
    )
    for hit in boosted_search(corpus, request).orderBy("position").collect():
        print(f"{hit.score:.4f}\t{hit.url}\t{hit.digest}")


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables and publish its result."""
    write_table(
        discover_queries()[options.name](spark, options.data_dir), options.output
    )


def unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the data folders under ROOT that no current version references."""
    for folder in find_unreferenced_folders(spark, options.root):
        print(folder)


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("crawlframe").setLevel(logging.INFO)
    try:
        options.run(
            (
                get_local_session(options.local)
                if options.local
                else get_cluster_session()
            ),
            options,
        )
    except (UnknownCollection, UpdateInProgress) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crawlframe")
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    subparsers = parser.add_subparsers(required=True)
    commands = {
        handler: subparsers.add_parser(handler.__name__, help=handler.__doc__)
        for handler in (build, search, query, unused)
    }
    for handler, command in commands.items():
        command.set_defaults(run=handler)

    commands[build].add_argument("root")
    commands[build].add_argument(
        "collections", nargs="*", help="by default, all that have a drop folder"
    )
    commands[build].add_argument(
        "--suffix-list", required=True, help="a copy of the public suffix list"
    )
    commands[build].add_argument("--shards", type=int, default=DEFAULT_SHARDS)
    commands[build].add_argument(
        "--limit",
        type=_payload_limit,
        action="append",
        default=[],
        metavar="TYPE=BYTES",
    )
    commands[build].add_argument(
        "--pdf", action="store_true", help="index the text of PDF files too"
    )
    commands[build].add_argument(
        "--as-sent",
        action="store_true",
        help="read compressed bodies and inner charsets",
    )
    commands[unused].add_argument("root")
    for name in ("root", "collection", "text"):
        commands[search].add_argument(name)
    commands[query].add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    for name in ("data_dir", "output"):
        commands[query].add_argument(name)
    return parser


def _payload_limit(argument: str) -> tuple[str, int]:
    media_type, _, size = argument.partition("=")
    return media_type.lower(), int(size)


if __name__ == "__main__":
    sys.exit(main())
