"""Tests for extracting text and links from payloads. All pages and PDF files defined here are synthetic."""

import base64
import gzip
import random
import time
import zlib

import pytest

from crawlframe.functions import decoding
from crawlframe.operators import extraction
from crawlframe.queries import archives, reports
from crawlframe.queries.stages_sql import MEDIA_TYPE
from tests.support.archive_files import sha1_digest
from tests.support.compare import assert_same_rows, rows, sql_rows
from tests.support.crawls import table
from tests.support.pdf_files import pdf, revision, stream
from tests.support.plain_html import ReferencePageParser, collapse_whitespace, decode

URL = "http://a.com/dir/page?x=1"
FIELDS = ("title", "keywords", "description", "content", "boiled", "outlinks")

HTML_FRAGMENTS = [
    *("word", " é\n", "1 < 2 > 0", "&amp;lt; &copy &#x41;&#10;&nbsp;&bogus;"),
    *("<p>", "</P >", "<br/>", "<!DOCTYPE html>"),
    *(
        "<nav>",
        "</NAV>",
        "<header id=x>",
        "</header>",
        "<aside>",
        "</aside>",
        "<footer>",
        "<navy>",
        "<main-menu>",
    ),
    *("<article>", "</article>", "</article>", "<MAIN>", "</main>", "</main>"),
    *(
        '<a href=" ../x?a=1&amp;b=2&c=3 ">',
        "<A class=\"href=no\" HREF='#f'>",
        "<a href=//b.org/ title=x>",
        "<a href>",
    ),
    *(
        "</a>",
        "<a name=end>",
        '<a data-href="no">',
        '<abbr href="no">',
        '<img alt="<a href=no> <nav> <!--">',
    ),
    *(
        "<!-- <a href=no><title>no</title> -->",
        "<script>s='</p><a href=no><title>'</script>",
        "<STYLE>p>b{}</style>",
    ),
    *("<title> First &lt;b&gt;\n</title>", "<TITLE lang=x></TITLE>"),
    *('<base href="https://c.net/b/">', "<base target=x>"),
    *(
        '<meta name="Keywords" content="a,  b &gt; c">',
        "<META content='x>y' name=description />",
    ),
    *(
        "<meta name=keywords>",
        "<a href=/s?q='x>",
        '<p title=a="b>',
        "it's",
        "x <<!-- c -->b",
    ),
]


@pytest.fixture
def extract(spark):
    def run(bodies, operator=extraction.extract_documents, **fields):
        records = [
            {
                "record_id": record_id,
                "url": URL,
                "type": content_type,
                "payload": payload,
                **fields,
            }
            for record_id, (content_type, payload) in enumerate(bodies)
        ]
        results = (
            operator(table(spark, "archive_records", records))
            .drop("payload")
            .toArrow()
            .to_pylist()
        )
        return sorted(results, key=lambda row: row["record_id"])

    return run


def test_malformed_html_matches_reference_parser(extract):
    rng = random.Random(0)
    pages = ["".join(rng.choices(HTML_FRAGMENTS, k=size % 25)) for size in range(1500)]
    for html, actual in zip(
        pages, extract([("text/html", page.encode()) for page in pages]), strict=True
    ):
        expected = ReferencePageParser(html, URL)
        assert [actual[field] for field in FIELDS] == [
            getattr(expected, field) for field in FIELDS
        ], html


def test_unclosed_markup_extends_to_end_of_document(extract):
    pages = [b"a<script>b<p>c", b"a<!-- b<p>c", b"a<title>b", b"a<p class='b"]
    assert [
        row["content"] for row in extract([("text/html", page) for page in pages])
    ] == ["a"] * 4


def test_query_parameters_are_not_decoded_as_html_entities(extract):
    [actual] = extract([("text/html", b'<a href="/?a=1&copy=2&region=3">&copy=2</a>')])
    assert actual["outlinks"] == [
        {"url": "http://a.com/?a=1&copy=2&region=3", "text": "©=2"}
    ]


def test_charset_decoding(extract):
    cases = {
        ('text/plain;Charset="ISO-8859-1"', b"\xe9\x80"): "é\x80",
        ("TEXT/PLAIN; charset=koi8-r", "да".encode("koi8-r")): "да",
        ("text/plain; charset=x-none", "é &amp; <b>".encode()): "é &amp; <b>",
        ("text/plain; charset=unicode_escape", rb"\n"): r"\n",
        (
            "text/plain",
            b"a\xff\xe6\xa3b\xed\xa0\x80",
        ): b"a\xff\xe6\xa3b\xed\xa0\x80".decode(errors="replace"),
        ("text/html", b"&#" + b"9" * 5000 + b";"): "\N{REPLACEMENT CHARACTER}",
        **dict.fromkeys(
            [
                ("text/plain", b" "),
                ("text/html", None),
                ("image/png", b"text"),
                (None, b"text"),
            ]
        ),
    }
    assert [row["content"] for row in extract(cases)] == list(cases.values())


def test_failed_record_yields_null_fields(extract):
    [actual] = extract(
        [("text/html", b"<title>t</title><a href=x>y</a>")], error_message=""
    )
    assert [actual[field] for field in FIELDS] == [None] * len(FIELDS)


def test_large_and_pathological_pages_are_fully_parsed(extract):
    pages = [
        "<nav>x</nav><p><a href=y>word</a>" * 30_000,
        "<p " + "a='b' " * 200_000 + ">word<!--" + "-" * 1_000_000,
        "<" * 500_000 + " " * 500_000 + "word",
    ]
    many_links, long_tag, brackets = extract(
        [("text/html", page.encode()) for page in pages]
    )
    assert (len(many_links["outlinks"]), many_links["boiled"]) == (
        30_000,
        " ".join(["word"] * 30_000),
    )
    assert (long_tag["content"], brackets["content"]) == (
        "word",
        "<" * 500_000 + " word",
    )


def test_main_text_extraction_runs_in_linear_time(extract):
    def time_extraction(element_count):
        started = time.perf_counter()
        page = [("text/html", b"<nav>x</nav>y" * element_count)]
        [actual] = extract(
            page, lambda records: extraction.extract_documents(records, ["boiled"])
        )
        assert actual["boiled"] == " ".join("y" * element_count)
        return time.perf_counter() - started

    assert 16 * time_extraction(50_000) > time_extraction(400_000)


def test_parse_encoded_bodies(spark, tmp_path):
    def make_page(head="", charset="utf-8"):
        return f"{head}<title>да</title><a href=x>y</a>".encode(charset)

    html = "text/html"
    gzipped = gzip.compress(make_page())
    ignored_meta = "<!-- <meta charset=gbk> --><script>'<meta charset=gbk>'</script><meta content='charset=gbk'>"
    decodable = [
        (html, "GZIP", gzipped, "default"),
        (
            html,
            "x-gzip",
            gzip.compress(make_page()[:9]) + gzip.compress(make_page()[9:]),
            "default",
        ),
        (
            html,
            " deflate , identity,gzip",
            gzip.compress(zlib.compress(make_page())),
            "default",
        ),
        (html, "deflate", zlib.compress(make_page(ignored_meta), wbits=-15), "default"),
        (f"{html};charset=koi8-r", "", make_page(charset="utf-16"), "bom"),
        (
            f"{html};charset=koi8-r",
            None,
            make_page("<meta charset=gbk>", "koi8-r"),
            "header",
        ),
        (
            f"{html};charset=x-none",
            None,
            make_page(f"{ignored_meta}<META CHARSET='KOI8-R'/>", "koi8-r"),
            "meta",
        ),
        (
            html,
            None,
            make_page(
                "<meta content='text/html; charset=koi8-r' http-equiv=Content-Type>",
                "koi8-r",
            ),
            "meta",
        ),
    ]
    corrupt = [
        ("gzip", gzipped[:-1]),
        ("gzip", gzipped[:-8] + bytes(8)),
        ("gzip", make_page()),
        ("br", make_page()),
    ]
    cases = [
        (*case, ("ok", source, "да", "y", "http://a.com/x"))
        for *case, source in decodable
    ]
    cases += [
        (html, encoding, body, ("undecodable", *[None] * 4))
        for encoding, body in corrupt
    ]
    cases += [
        (mime, "br", body, ("skipped", *[None] * 4))
        for mime, body in [(html, b""), (html, None), ("a/b", b"x")]
    ]
    cases += [
        (
            "text/plain",
            "gzip",
            gzip.compress(b"x" * 10_000_001),
            ("ok", "default", None, "x" * 10_000_000, None),
        )
    ]
    records = [
        {
            "record_id": record_id,
            "url": "<http://a.com/>",
            "type": mime,
            "content_encoding": encoding,
            "payload": body,
        }
        for record_id, (mime, encoding, body, _) in enumerate(cases)
    ]
    table(spark, "donated_records", records).write.parquet(
        str(tmp_path / "donated_records.parquet")
    )
    expected = [
        (record_id, "http://a.com/", *case[-1]) for record_id, case in enumerate(cases)
    ]
    assert rows(archives.parse_encoded_bodies(spark, str(tmp_path))) == expected


def test_inflate_rejects_output_over_max_payload(monkeypatch):
    monkeypatch.setattr(decoding, "MAX_PAYLOAD", 1000)
    with pytest.raises(ValueError, match="beyond"):
        decoding.inflate(zlib.compress(bytes(1001)), zlib.MAX_WBITS)


def test_fuzzed_payloads_do_not_fail_the_job(extract):
    rng = random.Random(0)
    tokens = rb"< > </ <! -- = / . ' & # ; ( ) \ 7 F a href main title meta obj endstream BT ET /Title /Filter".split()
    tokens += [b" ", b"\n", b'"', b"\0", b"\xfe\xff", b"<a href=", b" obj stream\n BT "]
    types = [
        "application/pdf",
        *[f"text/html;charset={name}" for name in ("", "utf-7", "utf-16", "hex", "\0")],
    ]
    bodies = [
        (content_type, b"%PDF-" + b"".join(rng.choices(tokens, k=60)) + b"%%EOF")
        for content_type in types * 300
    ]
    valid = pdf(
        stream(b"BT /F1 9 Tf [(a) 5 <62>] TJ ET"),
        more={5: b"<</Title(t)>>"},
        trailer=b"/Info 5 0 R",
    )
    for start in [*range(len(valid))] * 5:
        bodies.append(
            (
                "application/pdf",
                valid[:start] + rng.choice(tokens) + valid[start + rng.randrange(4) :],
            )
        )
    actual = extract(
        bodies,
        lambda records: extraction.extract_pdf_text(
            extraction.extract_documents(records)
        ),
    )
    assert len(actual) == len(bodies)


def test_truncate_payloads_is_idempotent(spark):
    records = table(
        spark,
        "archive_records",
        [{"type": mime, "payload": "ééé".encode()} for mime in ("a/b", "c/d")],
    )
    truncated = extraction.truncate_payloads(records, {"a/b": 3})
    expected = [("a/b", b"\xc3\xa9\xc3"), ("c/d", "ééé".encode())]
    assert rows(truncated.select("type", "payload")) == expected
    assert (
        rows(
            extraction.truncate_payloads(truncated, {"a/b": 3}).select(
                "type", "payload"
            )
        )
        == expected
    )


def test_extract_pdf_text(extract):
    def text_object(text):
        return b"BT /F1 9 Tf (%s) Tj ET" % text

    content = rb"BT /F1 9 Tf (a \(b\) (((((c))))) ET \351) Tj 0 9 Td [(ker) -20 (ned) -300 <776F7264>] TJ (next) ' ET"
    objects = {
        5: b"<</Title <FEFF00C90074>>>",
        6: b"<</Title (Mark)/Parent 7 0 R>>",
        7: stream(text_object(b"pixels")),
    }
    update = revision(
        {10: stream(text_object(b"new")), 5: rb"<</Title(\223ne)>>"}, b"/Info 5 0 R"
    )
    readable = {
        pdf(
            stream(b"% (remark) Tj\n" + content), more=objects, trailer=b"/Info 5 0 R"
        ): (
            "Ét",
            "a (b) (((((c))))) ET é kerned word next",
        ),
        pdf(
            stream(
                zlib.compress(text_object(b"one endstream")), b"/Filter/FlateDecode"
            ),
            stream(
                base64.a85encode(zlib.compress(text_object(b"two"))) + b"~>",
                b"/Filter[/ASCII85Decode/FlateDecode]",
            ),
            stream(
                text_object(b"three").hex().encode() + b">", b"/Filter/ASCIIHexDecode"
            ),
        ): (None, "one endstream two three"),
        pdf(stream(text_object(b"old"))) + update: ("ﬁne", "new"),
        pdf(stream(text_object(b"it's endstream \xfb")), font=b"<</Subtype/Type1>>"): (
            None,
            "it’s endstream ß",
        ),
        pdf(stream(b"q Q")): (None, None),
    }
    unreadable = [
        *(
            b"",
            content,
            pdf(stream(content))[:-9],
            pdf(stream(content), trailer=b"/Encrypt 9 0 R"),
        ),
        pdf(
            stream(content), stream(zlib.compress(content)[:-2], b"/Filter/FlateDecode")
        ),
        pdf(
            stream(b"BT /F1 9 Tf <002B0048> Tj ET"),
            font=b"<</Subtype/Type0/Encoding/Identity-H>>",
        ),
        pdf(stream(content), more={3: b"<</Kids[2 0 R]>>"}),
    ]
    actual = extract(
        [("Application/PDF", file) for file in [*readable, *unreadable]],
        extraction.extract_pdf_text,
    )
    expected = [(*texts, False) for texts in readable.values()] + [
        (None, None, True)
    ] * len(unreadable)
    assert [
        (row["title"], row["content"], bool(row["error_message"])) for row in actual
    ] == expected


def test_sample_records_match_reference_parser(spark, sample_dir):
    documents, main_texts, links = [], [], []
    query = f"""SELECT record_id, url, type, {MEDIA_TYPE}, if(error_message IS NULL, payload, NULL)
                    FROM archive_records"""
    for record_id, url, content_type, media_type, payload in sql_rows(
        sample_dir, query
    ):
        if payload is not None and media_type == "text/html":
            page = ReferencePageParser(decode(payload, content_type), url)
            documents.append(
                (record_id, page.title, page.keywords, page.description, page.content)
            )
            main_texts.append((record_id, page.boiled))
            links += [
                (record_id, position, link["url"], link["text"])
                for position, link in enumerate(page.outlinks, 1)
            ]
        else:
            text = (
                decode(payload[:10_000_000], content_type)
                if payload and media_type == "text/plain"
                else None
            )
            documents.append((record_id, None, None, None, collapse_whitespace(text)))
    assert_same_rows(archives.extract_documents(spark, sample_dir), documents)
    assert_same_rows(archives.extract_main_text(spark, sample_dir), main_texts)
    assert_same_rows(archives.extract_outlinks(spark, sample_dir), links)


def test_extracts_text_from_sample_pdfs(spark, sample_dir):
    query = rf"""SELECT record_id, regexp_extract(decode(payload), '\((.*)\) Tj', 1) FROM archive_records
                 WHERE {MEDIA_TYPE} = 'application/pdf' AND payload IS NOT NULL AND error_message IS NULL"""
    actual = archives.extract_pdf_text(spark, sample_dir)
    archive_texts = actual.filter("source = 'archive_records'").select(
        "record_id", "content"
    )
    assert_same_rows(archive_texts, sql_rows(sample_dir, query))
    assert 0.7 < actual.selectExpr("avg(int(status = 'ok'))").first()[0] < 1


def test_verify_payloads(spark, odd_dir):
    bodies = sql_rows(
        odd_dir,
        "SELECT record_id, payload FROM archive_records WHERE payload IS NOT NULL",
    )
    statuses = [
        ("undeclared", "mismatch"),
        ("match", "match"),
        ("mismatch", "match"),
        ("undeclared", "undeclared"),
    ]
    expected = [
        (record_id, len(body), sha1_digest(body), *statuses[record_id])
        for record_id, body in bodies
    ]
    assert_same_rows(reports.verify_payloads(spark, odd_dir), expected)
