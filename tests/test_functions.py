"""Unit tests for column expressions. All URLs and credentials here are synthetic."""

import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import array, col, lower

from crawlframe.functions import fields, suffixes, urls
from crawlframe.functions.digests import payload_digest
from crawlframe.functions.suffixes import SuffixRules
from crawlframe.functions.text import collapse_whitespace, count_terms, extract_terms
from tests.support.archive_files import sha1_digest
from tests.support.crawls import RULES
from tests.support.plain_html import resolve


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on the ``value`` column and maps each input to its result."""

    def run(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return dict(zip(values, [row[0] for row in df.select(expression).collect()]))

    return run


def test_lowercasing_is_locale_independent(spark, evaluate):
    locale_class = spark._jvm.com.ibm.icu.util.ULocale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        actual = evaluate(
            array(
                lower("value"), urls.extract_host("value"), extract_terms("value")[1]
            ),
            ["http://WIKIÉ.com/"],
        )
    finally:
        locale_class.setDefault(original_locale)
    assert list(actual.values()) == [["http://wıkıé.com/", "wikié.com", "wikié"]]


def test_extract_host(evaluate):
    hosts = {
        "HTTP://WWW.A.com/x": "www.a.com",
        "http://u:p@q@a.com:80/x@y": "a.com",
        "http://a.com/a b\n": "a.com",
        "svn+ssh://A_É.com.?x": "a_é.com.",
        "http://[::1]:80/": "[::1]",
        "http://[::1/]": "[",
        "http://a.com #x": "a.com ",
        **dict.fromkeys(
            [
                "http:///x",
                "http://u@:80",
                "dns:a.com",
                " http://a.com",
                "1a://a.com",
                "",
                None,
            ]
        ),
    }
    assert evaluate(urls.extract_host("value"), hosts) == hosts


def test_is_http_url_accepts_only_single_line_absolute_http_urls(evaluate):
    multiline_urls = [
        f"http://a.com/{line_break}"
        for line_break in "\n\r\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
    ]
    non_http_urls = [
        "ftp://a.com",
        " http://a.com",
        "http\N{LATIN SMALL LETTER LONG S}://a.com",
    ]
    expected = dict.fromkeys(multiline_urls + non_http_urls, False)
    expected |= {"hTTps://a.com/\t ": True}
    assert evaluate(urls.is_http_url("value"), expected) == expected


def test_extracts_registrable_domain(evaluate):
    domains = {
        "www.b.co.uk": "b.co.uk",
        "a.uk": "a.uk",
        "a.b.c.ck": "b.c.ck",
        "www.ck": "www.ck",
        "a.www.ck": "www.ck",
    }
    domains |= {"a..com": ".com", "x.é.örq.net": "é.örq.net"}
    domains |= dict.fromkeys(
        [
            "co.uk",
            "c.ck",
            "ck",
            "com",
            "localhost",
            "10.0.0.1",
            "x.nosuchtld",
            "a.com.",
            None,
        ]
    )
    assert evaluate(RULES.domain_of("value"), domains) == domains


def test_suffix_rules_support_wildcards_in_any_position(evaluate):
    rules = SuffixRules(["*", "a.*.z", "!keep.*.y", "it's.z"])
    domains = {
        "m.n.a.any.z": "n.a.any.z",
        "m.b.any.z": "any.z",
        "m.keep.any.y": "keep.any.y",
        "m.it's.z": "m.it's.z",
    }
    assert evaluate(rules.domain_of("value"), domains) == domains
    assert evaluate(SuffixRules([]).domain_of("value"), ["a.com"]) == {"a.com": None}


def test_rejects_oversized_suffix_list(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "MAX_RULES", 3)
    with pytest.raises(ValueError, match="at most 3"):
        SuffixRules.from_table(
            spark.range(4).selectExpr("string(id) AS rule", "'icann' AS section")
        )


def test_capture_epoch_seconds_parses_only_valid_utc_timestamps(evaluate):
    valid = [
        "00010101000000",
        "15821010000000",
        "20000229235959",
        "20210314023000",
        "99991231235959",
    ]
    seconds = {
        date: int(
            datetime.strptime(date, "%Y%m%d%H%M%S").replace(tzinfo=UTC).timestamp()
        )
        for date in valid
    }
    seconds |= dict.fromkeys(
        [
            "00000101000000",
            "19000229000000",
            "20161231235960",
            "20200101240000",
            "20201301000000",
        ]
    )
    seconds |= dict.fromkeys(["20200101000000\n", "2020", "+2020101000000", "", None])
    assert evaluate(fields.capture_epoch_seconds("value"), seconds) == seconds


def test_extract_terms_tokenizes_before_lowercasing(evaluate):
    expected = {"İz_x2 ΟΔΟΣ'A": ["i\N{COMBINING DOT ABOVE}z", "x2", "οδος", "a"]}
    expected |= {"½ 字🌿句": ["½", "字", "句"], "?": [], None: None}
    assert evaluate(extract_terms("value"), expected) == expected


def test_counts_term_frequencies_per_row(evaluate):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcde", k=size)) for size in range(30)]
    for text, counts in evaluate(count_terms(extract_terms("value")), texts).items():
        assert [tuple(count) for count in counts] == sorted(
            Counter(text.split()).items()
        )


def test_collapses_only_ascii_whitespace(evaluate):
    expected = {
        " a \t\r\n\fb\tc ": "a b c",
        "\xa0a\xa0": "\xa0a\xa0",
        " \n": None,
        None: None,
    }
    assert evaluate(collapse_whitespace("value"), expected) == expected


def test_payload_digests(evaluate):
    digests = {
        body: sha1_digest(body)
        for body in [b"", *[str(i).encode() for i in range(300)]]
    }
    assert evaluate(payload_digest("value"), digests, "binary") == digests


def test_resolve_url_follows_rfc_3986(spark):
    rng = random.Random(0)
    bases = [
        "http://a/b/c/d;p?q",
        "HTTP://A",
        "http://a?q#f",
        "http://a/b/../c/",
        "dns:a",
        "http:///x",
        "",
        None,
    ]
    links = [
        "".join(rng.choices(["/", "/", ".", "..", "g", "?y", "#s", "é ", ":"], k=n % 7))
        for n in range(700)
    ]
    pairs = spark.createDataFrame(
        [(base, link) for base in bases for link in links], "base string, link string"
    )
    resolved = urls.resolve_url(urls.parse_base_url(col("base")), col("link"))
    for base, link, actual in pairs.select("*", resolved).collect():
        assert actual == resolve(base, link), (base, link)
    rfc_examples = {
        "../../../g": "http://a/g",
        "g/./h": "http://a/b/c/g/h",
        "..": "http://a/b/",
    }
    rfc_examples |= {
        "?y": "http://a/b/c/d;p?y",
        "//g": "http://g",
        "": "http://a/b/c/d;p?q",
    }
    assert {link: resolve(bases[0], link) for link in rfc_examples} == rfc_examples
