"""Determine which delivered archives to admit and which admitted archives still need parsing.

An archive is keyed by its collection and name only. A listing has one row per stored file,
where ``folder`` is ``warcs`` for an admitted archive and ``parsed`` for its parse output.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline

from crawlframe.scaling.joins import lookup_join

ARCHIVE_KEY = ["collection", "name"]
ADMITTED_FOLDER = "warcs"
PARSED_FOLDER = "parsed"

IS_ARCHIVE = "endswith(name, '.gz')"


def filter_archives_in_folder(listing: DataFrame, folder: str) -> DataFrame:
    """Filter a listing to the archives in ``folder``, excluding checksums and other non-archive files."""
    return listing.filter(col("folder") == folder).filter(IS_ARCHIVE)


def get_earliest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the ``delivery_id`` of each archive's earliest delivery, without reading file contents."""
    earliest_id = expr(
        "min(struct(delivered_at, delivery_id)).delivery_id AS delivery_id"
    )
    return deliveries.filter(IS_ARCHIVE).groupBy(*ARCHIVE_KEY).agg(earliest_id)


def classify_deliveries(deliveries: DataFrame, listing: DataFrame) -> DataFrame:
    """Assign each delivery an ``outcome``: ``ignored``, ``already_stored``, ``admitted`` or ``repeat``."""
    earliest_deliveries = get_earliest_deliveries(deliveries).withColumnRenamed(
        "delivery_id", "first_id"
    )
    stored = (
        filter_archives_in_folder(listing, ADMITTED_FOLDER)
        .selectExpr(*ARCHIVE_KEY, "true AS stored")
        .distinct()
    )
    archives = earliest_deliveries.join(stored, ARCHIVE_KEY, "left")
    return lookup_join(
        deliveries.select("delivery_id", *ARCHIVE_KEY), archives, ARCHIVE_KEY
    ).selectExpr(
        "delivery_id",
        *ARCHIVE_KEY,
        f"""CASE WHEN NOT {IS_ARCHIVE} THEN 'ignored'
                 WHEN stored THEN 'already_stored'
                 WHEN delivery_id = first_id THEN 'admitted'
                 ELSE 'repeat' END AS outcome""",
    )


def pending_archives(listing: DataFrame) -> DataFrame:
    """Return the admitted archives that have no parse output and must be processed after a restart."""
    pending = filter_archives_in_folder(listing, ADMITTED_FOLDER).join(
        filter_archives_in_folder(listing, PARSED_FOLDER), ARCHIVE_KEY, "left_anti"
    )
    return pending.select(*ARCHIVE_KEY, "size_bytes")


def count_archives(
    collections: DataFrame, deliveries: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return the count and total bytes of ``incoming``, ``admitted`` and ``parsed`` archives per known collection."""
    files = (
        listing.select(*ARCHIVE_KEY, "size_bytes", "folder")
        .union(deliveries.selectExpr(*ARCHIVE_KEY, "size_bytes", "NULL AS folder"))
        .unionByName(collections.select("collection"), allowMissingColumns=True)
    )
    stage_conditions = {
        "incoming": f"{IS_ARCHIVE} AND folder IS NULL",
        "admitted": f"{IS_ARCHIVE} AND folder = '{ADMITTED_FOLDER}'",
        "parsed": f"{IS_ARCHIVE} AND folder = '{PARSED_FOLDER}'",
    }
    totals = [
        expr(
            f"struct('{stage}' AS stage, count_if({cond}) AS num, sum(if({cond}, size_bytes, 0)) AS total_bytes)"
        )
        for stage, cond in stage_conditions.items()
    ]
    return (
        files.groupBy("collection")
        .agg(array(*totals).alias("totals"))
        .select("collection", inline("totals"))
    )
