"""Python worker memory usage must not grow with task input size. Uses synthetic pages."""

import gzip

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, lit, struct

from crawlframe.operators import extraction
from crawlframe.plans.archive_store import ArchiveStore
from crawlframe.queries.archives import parse_encoded_bodies
from crawlframe.sources.datasets import Dataset
from tests.support.archive_files import archive, http_response, warc_record
from tests.support.crawls import make_delivery, table

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BODY = b"fig " * 10_000


def measure_batch_bytes(payload):
    """Return a string column with the total payload size, in bytes, of each row's Arrow batch."""

    def measure(bodies: pa.Array) -> pa.Array:
        return pa.array([str(bodies.nbytes)] * len(bodies))

    return arrow_udf(measure, "string")(payload)


def test_archive_parsing_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        extraction, "decode_text", lambda payload, _: measure_batch_bytes(payload)
    )
    content = archive(
        *[
            warc_record(f"http://a.com/{n}", http_response(BODY, "text/plain"))
            for n in range(150)
        ]
    )
    deliveries_df = table(
        spark, "incoming_files", [make_delivery(1, "main", "a.warc.gz", content)]
    )
    store = ArchiveStore.inside(Dataset(spark, str(tmp_path)))
    original_limit = spark.conf.get(BATCH_BYTES_CONF_KEY)
    store.admit(
        deliveries_df.selectExpr("*", "bigint(octet_length(content)) AS size_bytes")
    )
    store.parse_pending()
    batch_sizes = [int(row.content) for row in store.read("captures").collect()]
    assert len(batch_sizes) == 150 and max(batch_sizes) < 1_200_000
    assert spark.conf.get(BATCH_BYTES_CONF_KEY) == original_limit


def test_decoding_decompressed_bodies_limits_arrow_batch_size(
    spark, tmp_path, monkeypatch
):
    def fake_decode_declared(payload, *_):
        return struct(
            measure_batch_bytes(payload).alias("text"),
            lit("default").alias("charset_from"),
        )

    monkeypatch.setattr(extraction, "decode_declared", fake_decode_declared)
    base_record = {
        "archive": "a.warc.gz",
        "type": "text/plain",
        "payload": gzip.compress(BODY),
        "content_encoding": "gzip",
    }
    records_df = table(
        spark, "donated_records", [{"record_id": n, **base_record} for n in range(150)]
    )
    records_df.coalesce(1).write.parquet(str(tmp_path / "donated_records.parquet"))
    batch_sizes = [
        int(row.content) for row in parse_encoded_bodies(spark, str(tmp_path)).collect()
    ]
    assert len(batch_sizes) == 150 and max(batch_sizes) < 1_200_000
