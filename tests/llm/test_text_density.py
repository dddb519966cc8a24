import math
import re
import time
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlframe.llm.queries import page_articles
from crawlframe.llm.text_density import (
    composite_density,
    extract_articles,
    extract_main_text,
)
from tests.llm.corpora import with_conflicting_columns, table
from tests.support.compare import rows

# All pages, notices and reader comments in this module are synthetic.
ONE, TWO, THREE = (
    f"{word} paragraph of the story, which runs on for a good while. " * 4 + "End."
    for word in "ABC"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Title\n{ONE}\nShort.\n{TWO}"
NAV_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section {number}</a></li>' for number in range(8)
    )
    + "</ul>"
)
COOKIE_NOTICE = "We use cookies to improve this site. By staying you agree to that."
COMMENTS_HTML = (
    f'<div><a href="/u">reader</a><p>{"I have a great deal to say about this. " * 12}</p></div>'
    * 5
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <article> <h1> </h2> <li> <td> <nav> <b> </b> x < <!-- &#9".split()


def extract_expected_article(html):
    """Return the ground-truth text from a sample page's ``<article>`` element."""
    blocks = re.split(
        r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(unescape(re.sub("</?b>", "", block)).split())
                for block in blocks
            ),
        )
    )


def test_extracts_expected_articles_from_sample(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_expected_article(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert rows(page_articles(spark, sample_dir)) == rows(expected)


def test_text_density_finds_articles_without_semantic_markup(large_dir):
    pages = pq.read_table(f"{large_dir}/pages.parquet")["html"].to_pylist()
    stripped_pages = [
        re.sub(r"<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", html)
        for html in pages
    ]
    assert sum(
        extract_main_text(stripped) == extract_expected_article(html)
        for stripped, html in zip(stripped_pages, pages)
    ) > 0.97 * len(pages)


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{NAV_HTML}</div><div>{COOKIE_NOTICE}</div><div>{ARTICLE_HTML}</div><div>{NAV_HTML}</div><div>© 2020 Someone</div>",
        f"<table><tr><td>{NAV_HTML}<td>{ARTICLE_HTML}<td>{COOKIE_NOTICE}<tr><td>© 2020 Someone</table>",
        f"<header><h1>Site</h1>{NAV_HTML}</header><main><article>{ARTICLE_HTML}</article><section>{COMMENTS_HTML}</section></main>",
        f"<div id=header><h1>Site</h1></div><div class='post has-comments'>{ARTICLE_HTML}<div id=commentList>{COMMENTS_HTML}",
        f"<form id=page><div class=sidebar-layout><div>{ARTICLE_HTML}</div><div class=sidebar>{THREE}</div></div></form>",
        f"<div>{ARTICLE_HTML}<div>{NAV_HTML}</div><form><p>{COOKIE_NOTICE}</form><p hidden>{COOKIE_NOTICE}<aside>{THREE}</aside></div>",
        f"<div><h1>Title</h1><div class=text><p>{ONE}<p>Short.<p>{TWO}</div><div>{NAV_HTML}</div></div>",
        f"{NAV_HTML}<div><h1>Title</h1><section><p>{ONE}<p>Short.</section><section><p>{TWO}</section></div>",
        f"<div>{NAV_HTML}</div><div><h2>Title</h2>{ONE}<br><br>Short.<br><br>{TWO}</div><div>{COOKIE_NOTICE}</div>",
        f"<article><header><h1>Title</h1></header><div><p>{ONE}</div><div class=ad>Buy</div><p>Short.<p>{TWO}",
        f"<div><div class=c1>{COOKIE_NOTICE}</div><div class=c2 id=x3ad9>{ARTICLE_HTML}</div><div class=c3>{THREE}</div>{NAV_HTML}",
        f"<div class=box>{COOKIE_NOTICE}</div><div class=box>{ARTICLE_HTML}</div><div class=box>{NAV_HTML}</div>",
        f"<div><h1>Me</h1>{NAV_HTML}</div><div><h1>Title</h1></div><div><p>{ONE}<p>Short.<p>{TWO}</div>",
        f"{NAV_HTML}<div><div>Title</div><div>{ONE}<img><img><img></div><div>Short.</div><div>{TWO}<img><img><img></div>",
        f"{NAV_HTML}<div><h1>Title</h1><p>{ONE}<p>Sh<span class=notice>or</span>t.<p>{TWO}<p><a class=share>Share</a>",
        f"<title>T</title><style>p{{}}</style><script>'<p>no</p>'</script><!-- <p>no -->{ARTICLE_HTML}<nav>{NAV_HTML}",
    ],
)
def test_extracts_main_text_across_layouts(page):
    assert extract_main_text(page) == ARTICLE_TEXT


def test_handles_block_elements_entities_and_whitespace():
    page = "<P>a <b>b</b>c &lt;i&gt; &amp;amp;\n\t&#x1F642;&nbsp;1 < 2<ul><li>x<li><a href=/s?q='y>it's</a> linked</ul>"
    assert extract_main_text(page) == "a bc <i> &amp; 🙂 1 < 2\nx\nit's linked"


def test_composite_density_matches_formula():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 1, 0.25) == pytest.approx(
        25 * math.log(5 * 4) / math.log(base)
    )
    assert (
        composite_density(100, 4, 100, 4, 0.25)
        == composite_density(0, 0, 0, 0, 0.25)
        == 0
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in extract_main_text("".join(fragments)).splitlines()
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<b>x</i>", "<section><p>x</section>", "<a b='", "<!--", "<", "&#99"],
)
def test_pathological_html_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    extract_main_text(piece * 100_000 + "&#" + "9" * 5000)
    assert time.process_time() - start_time < 10


def test_extract_articles_handles_edge_case_rows(spark):
    pages = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (None, "u", "plain"),
        (3, "u", f"<nav>{NAV_HTML}"),
    ]
    pages += [(4, "u", "🙂" * 10**6)]
    assert rows(
        extract_articles(with_conflicting_columns(table(spark, "pages", pages)))
    ) == [
        (1, None, "", 0),
        (2, "u", "", 0),
        (2, "u", "", 0),
        (3, "u", "", 0),
        (4, "u", "🙂" * 10**6, 10**6),
        (None, "u", "plain", 5),
    ]
    assert extract_articles(table(spark, "pages", [])).collect() == []
