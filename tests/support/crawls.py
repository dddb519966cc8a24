"""Builders for synthetic captures and crawl datasets. All URLs, credentials and text are fictitious."""

import json
import os
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crawlframe.functions.suffixes import SuffixRules
from crawlframe.schemas import CAPTURE_FIELDS, INPUT_TABLES, OUTLINKS
from tests.support.archive_files import archive, page_record, sha1_digest

ICANN_RULES = ["com", "org", "net", "uk", "co.uk", "*.ck", "!www.ck", "örq.net"]
RULES = SuffixRules(ICANN_RULES)
NEW_YEAR = datetime(2023, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    OUTLINKS: pa.list_(pa.struct([("url", pa.string()), ("text", pa.string())])),
}

_HOSTS = [
    *(
        "a.com",
        "www.a.com",
        "WWW.A.com:8080",
        "user:made-up@b.org",
        "b.org",
        "c.co.uk",
        "d.co.uk",
        "co.uk",
    ),
    *(
        "x.y.ck",
        "y.ck",
        "a.www.ck",
        "10.0.0.1",
        "[::1]:80",
        "localhost",
        "a.com.",
        "É.örq.net",
        "a_b.net",
    ),
    *("one.pages.com", "two.pages.com", "e.nosuchtld"),
]
_URL_SUFFIXES = ["", "/", "//", "/p", "/P/", "/p#top", "?q=1", "/a b"]
_EDGE_CASE_URLS = [
    None,
    "",
    "dns:a.com",
    "http:///x",
    "/relative",
    "mailto:x@b.org",
    "ftp://b.org/",
]
_EDGE_CASE_URLS += ["http://b.org/\n", " http://a.com"]
_EDGE_CASE_DATES = [None, "", "2021", "2021-03-04T05:06:07Z"]
_EDGE_CASE_DATES += [
    "20210229000000",
    "00000101000000",
    "20161231235960",
    "２0210101000000",
]
_WORDS = "apple Apple pear plum fig ÜBER straße слово 字句 42 a_b it's 🌿 e\N{COMBINING ACUTE ACCENT}".split()


def arrow_table(name: str, records: list[dict]) -> pa.Table:
    columns = [column.split(" ") for column in INPUT_TABLES[name].split(", ")]
    return pa.Table.from_pylist(
        records, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def table(spark, name: str, records: list[dict]):
    """Create a DataFrame with the named input table's schema. Missing fields default to null."""
    return spark.createDataFrame(arrow_table(name, records), INPUT_TABLES[name])


def make_capture(url, digest, date="20200101000000", links=None, **fields) -> dict:
    outlinks = (
        None if links is None else [{"url": link, "text": "link"} for link in links]
    )
    provenance = {
        "collection": "main",
        "archive": "main.warc.gz",
        "parsed_at": NEW_YEAR,
    }
    return {
        "url": url,
        "digest": digest,
        "date": date,
        "outlinks": outlinks,
        **provenance,
        **fields,
    }


def make_delivery(
    delivery_id: int,
    collection: str,
    name: str,
    content: bytes,
    minute: int | None = None,
) -> dict:
    delivered_at = NEW_YEAR + timedelta(
        minutes=delivery_id if minute is None else minute
    )
    timestamps = {
        "delivered_at": delivered_at,
        "modified_at": NEW_YEAR - timedelta(days=400 * delivery_id, microseconds=7),
    }
    return {
        "delivery_id": delivery_id,
        "collection": collection,
        "name": name,
        "content": content,
        **timestamps,
    }


def write_delivery_file(path: str, delivery: dict) -> None:
    Path(path).parent.mkdir(parents=True)
    Path(path).write_bytes(delivery["content"])
    os.utime(path, (delivery["modified_at"].timestamp(),) * 2)


def make_stored_file(collection: str, folder: str, name: str) -> dict:
    return {
        "collection": collection,
        "folder": folder,
        "name": name,
        "size_bytes": 1 << 33,
        "modified_at": NEW_YEAR,
    }


def write_edge_case_crawl(output_dir: Path, seed: int = 1) -> None:
    """Write all input tables, sampling low-cardinality values so that duplicates, ties and nulls are common."""
    rng = random.Random(seed)
    captures = make_edge_case_captures(rng)
    urls = sorted({row["url"] for row in captures if row["url"] is not None})
    queries = [
        None,
        "",
        " ?! ",
        "absent",
        "apple apple",
        "APPLE, pear",
        "pear apple",
        "über 42 fig",
        "a b",
        "字句",
    ]
    tables = {
        "captures": captures,
        "capture_json": [
            {"key": "", "value": value} for value in _make_edge_case_json(captures)
        ],
        "incoming_files": _make_edge_case_deliveries(),
        "archive_records": _make_edge_case_records(),
        "donated_records": _make_edge_case_records()[2:],
        "stored_files": [
            *[
                make_stored_file("main", "warcs", name)
                for name in ("done.warc.gz", "stopped.warc.gz", "done.warc.gz.sha1")
            ],
            *[
                make_stored_file("main", "parsed", name)
                for name in ("done.warc.gz", "stopped.warc.gz.tmp", "gone.warc.gz")
            ],
            make_stored_file("retired", "parsed", "stopped.warc.gz"),
            *[
                make_stored_file(collection, "parsed", name)
                for collection in ("main", "dark")
                for name in "ab"
            ],
            make_stored_file("dark", "warcs", "a"),
        ],
        "crawl_collections": [
            {"collection": name, "noindex": name == "dark"}
            for name in ("main", "ü/x", "dark", "new")
        ],
        "suffix_rules": [{"rule": rule, "section": "icann"} for rule in ICANN_RULES]
        + [{"rule": "pages.com", "section": "private"}],
        "start_urls": [
            {"url": url, "collection": "main"}
            for url in [None, "a.com", *rng.sample(urls, 4) * 2]
        ],
        "search_requests": [
            {"request_id": n, "query_text": text}
            for n, text in enumerate(queries + queries[-3:])
        ],
        "search_judgments": [
            {
                "request_id": rng.randrange(14),
                "url": rng.choice(urls),
                "grade": rng.choice([None, 0, 0, 1, 2, 3]),
            }
            for _ in range(300)
        ],
        "domain_reviews": [
            {
                "domain": domain,
                "is_spam": is_spam,
                "reviewed_at": NEW_YEAR + timedelta(days=days),
            }
            for domain, is_spam, days in [
                *(
                    ("a.com", False, -9),
                    ("a.com", None, 5),
                    ("b.org", False, -1),
                    ("b.org", True, -1),
                ),
                *(
                    ("c.co.uk", True, -3),
                    ("c.co.uk", False, 0),
                    ("never.com", True, -1),
                ),
            ]
        ],
    }
    for name, records in tables.items():
        pq.write_table(arrow_table(name, records), output_dir / f"{name}.parquet")


def make_edge_case_captures(rng: random.Random, count: int = 500) -> list[dict]:
    choice = rng.choice
    urls = [
        f"{choice(['http', 'http', 'HTTPS'])}://{choice(_HOSTS)}{choice(_URL_SUFFIXES)}"
        for _ in range(60)
    ] + _EDGE_CASE_URLS
    # Start near a DST transition, a month end and a year end, with gaps below, at and above 30 minutes.
    start_times = [
        datetime(2021, 3, 14, 1, 30),
        datetime(2021, 6, 30, 23, 30),
        datetime(2022, 12, 31, 23, 30),
    ]
    offsets = [
        timedelta(seconds=seconds)
        for seconds in (0, 900, 1800, 3600, 5401, 40 * 86_400)
    ]
    dates = [
        f"{start + offset:%Y%m%d%H%M%S}" for start in start_times for offset in offsets
    ] * 2 + _EDGE_CASE_DATES
    digests = [None, "", *["stock"] * 12, *[f"d{i}" for i in range(30)]]

    def make_text(max_words: int) -> str | None:
        return choice(
            [
                None,
                "",
                " ",
                *[" ".join(rng.choices(_WORDS, k=rng.randint(1, max_words)))] * 4,
            ]
        )

    def make_outlinks() -> list | None:
        links = [
            {"url": choice(urls), "text": choice([make_text(1), " Fig\n\ttree "])}
            for _ in range(rng.randrange(4))
        ]
        return choice([None, links, links, links + links + [None]])

    def make_provenance() -> dict:
        parsed_at = NEW_YEAR + choice(
            [timedelta(0), timedelta(microseconds=-1), timedelta(30), timedelta(-700)]
        )
        return {
            "collection": choice(["main", "main", "ü/x", "dark"]),
            "archive": choice("abc"),
            "parsed_at": parsed_at,
        }

    captures = [
        make_capture(
            choice(urls),
            choice(digests),
            choice(dates),
            **{
                "title": make_text(2),
                "keywords": make_text(2),
                "description": make_text(3),
                "content": make_text(25),
                "boiled": make_text(5),
            },
            length=choice(
                [
                    None,
                    "",
                    "7",
                    "007",
                    "5000000000",
                    "1234567890123",
                    "-1",
                    " 7",
                    "7\n",
                    "٧",
                ]
            ),
            code=choice(
                [
                    None,
                    "",
                    "200",
                    "200",
                    "200",
                    "301",
                    "302",
                    "404",
                    "404",
                    "503",
                    "200 OK",
                ]
            ),
            type=choice(
                [
                    None,
                    "",
                    " ; x",
                    "text/html",
                    " Text/HTML ; charset=utf-8",
                    "text/plain",
                ]
            ),
            error_message=choice([None] * 12 + ["", "boom\n\tat depth 3"]),
            outlinks=make_outlinks(),
            **make_provenance(),
        )
        for _ in range(count)
    ]
    long_text = "🌿 pear apple " * 7_700
    return [
        *captures,
        *rng.sample(captures, count // 10),
        *[
            make_capture(f"http://{host}/{n}", f"m{n}", content="copy")
            for host in ("m1.com", "m2.com")
            for n in range(3)
        ],
        *[
            make_capture(
                "http://long.com/",
                "long",
                content=long_text + suffix,
                boiled=long_text,
                type=suffix,
            )
            for suffix in "ba"
        ],
        make_capture(
            "http://b.org/",
            "orphan",
            links=["http://a.com/uncrawled", "http://uncrawled.net/"],
        ),
        make_capture("http://b.org/", "undated", date=None, content="fig"),
    ]


def _make_edge_case_json(captures: list[dict]) -> list[str]:
    values = []
    for i, row in enumerate(captures):
        fields = {
            name.replace("error_message", "errorMessage"): row.get(name)
            for name in CAPTURE_FIELDS
        }
        if i % 3 == 0:
            fields = {
                name: value for name, value in fields.items() if value is not None
            } | {"extra": {"url": []}}
        values.append(json.dumps(fields, ensure_ascii=i % 2 == 0))
    # Deliberately corrupt or unusual values.
    values += ["", "null", "7", '"text"', "[{}]", "{}", " {} "]
    values += ["{} x", "{}{}", "{},{}", "{}]", "{'url': 'a'}", values[0][:-9]]
    values += [
        '{"length": 5000000000, "code": true}',
        '{"URL": "x", "title": "[not a list]"}',
        '{"date": ["2020"]}',
    ]
    values += [
        '{"title": {}}',
        *[
            f'{{"outlinks": {links}}}'
            for links in ('"none"', "{}", "[1, {}]", "[null]")
        ],
    ]
    return values


def _make_edge_case_deliveries() -> list[dict]:
    def make_archive(name: str) -> bytes:
        return archive(
            page_record(f"http://{name}.com/", name, "http://b.org/", "/next")
        )

    return [
        make_delivery(1, "main", "new.warc.gz", make_archive("later"), minute=2),
        make_delivery(2, "main", "new.warc.gz", make_archive("first"), minute=1),
        make_delivery(3, "main", "new.warc.gz", make_archive("tied"), minute=1),
        make_delivery(4, "main", "empty.arc.gz", b""),
        make_delivery(5, "main", "done.warc.gz", make_archive("done")),
        make_delivery(6, "main", "stopped.warc.gz", make_archive("stopped")),
        make_delivery(7, "main", "gone.warc.gz", make_archive("gone")),
        make_delivery(8, "main", "new.warc.GZ", make_archive("upper")),
        make_delivery(
            9, "main", "_a b:c%20/../é*.gz", make_archive("awkward") + b"not gzip"
        ),
        make_delivery(10, "ü/x", "new.warc.gz", make_archive("elsewhere")),
        make_delivery(11, "dark", "new.warc.gz", make_archive("dark")),
        make_delivery(12, "unlisted", "new.warc.gz", make_archive("unlisted")),
        make_delivery(13, "main", "empty.arc.gz", make_archive("refilled")),
    ]


def _make_edge_case_records() -> list[dict]:
    large_payload = "é".encode() * 5_000_001
    records = [
        {
            "type": " Text/Plain ; charset=utf-8",
            "payload": b"x" + large_payload,
            "length": "7",
        },
        {
            "type": "text/csv",
            "payload": large_payload,
            "length": str(len(large_payload)),
            "digest": sha1_digest(large_payload),
        },
        {
            "type": "text/plain",
            "payload": b"",
            "length": "000",
            "digest": sha1_digest(b"").lower(),
        },
        {"type": ";", "payload": b"\xff", "digest": "", "error_message": ""},
        {"type": "text/plain", "digest": "stock"},
    ]
    return [
        {"record_id": record_id, "archive": "a", **record}
        for record_id, record in enumerate(records)
    ]
