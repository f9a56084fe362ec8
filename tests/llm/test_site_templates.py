"""Tests for extracting the main text of web pages. All sites, articles and reader comments are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from storemart.llm import queries
from storemart.llm.html_article import extract_article_blocks
from storemart.llm.html_tree import Page
from storemart.llm.site_templates import (
    extract_main_text,
    extract_host,
    learn_templates,
)
from storemart.session import create_local_df
from tests.llm.corpora import (
    LONG_TEXT,
    generate_text,
    deterministic_settings,
    with_conflicting_columns,
)
from tests.support import query_duckdb, rows_of

PAGES_SCHEMA = "page_id long, url string, html string"


def _extract_text_by_markup(source):
    return " ".join(block.text for block in extract_article_blocks(Page(source)))


def _extract_texts(spark, rows, **options):
    pages = with_conflicting_columns(
        create_local_df(spark, rows, PAGES_SCHEMA).coalesce(2)
    )
    return [
        row[1]
        for row in rows_of(
            extract_main_text(pages, learn_templates(pages), **options),
            "page_id",
            "text",
        )
    ]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p>a&amp;b &lt;p&gt;\n &#233;&nbsp;<b>c</b>d<br>e</p><p>f",
            "a&b <p> é cd e f",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<header><h1>Site</h1></header><nav>m</nav><div>story</div><form>f</form><footer>c</footer>",
            "story",
        ),
        (
            "<p>teaser<article><header><h1>Title</h1></header><p>one<aside>x</aside><p>two</article>",
            "Title one two",
        ),
        (
            '<div class="cookieNotice">c</div><div class="loaded">story</div><div id="ad-1">buy</div>',
            "story",
        ),
        (
            '<main><p>story <span hidden>x</span></p></main><div class="comments"><article>hi</article></div>',
            "story",
        ),
        (
            '<form><div class="has-sidebar"><h1>Title</h1><p>story</p></div></form>',
            "Title story",
        ),
        (
            '<div><a href="/">Home</a> | <a href="/a">About</a></div><p>a long story, <a href="/">see</a>',
            "a long story, see",
        ),
        ("<h1>Title</h1><p>story</p><h3>2 Comments</h3><p>first!</p>", "Title story"),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></div></article>",
            "a b c d e",
        ),
        (
            "<div class=a><h1>Title</h1><div class=b><p>the story</div></div><div class=c><p>nice!",
            "Title the story",
        ),
        (
            "<section><h1>Title</h1><p>part one</section><section><p>two</section><div>x</div>",
            "Title part one two",
        ),
        (
            "<div class=a>lead</div><div class=b><p>a story without a headline",
            "lead a story without a headline",
        ),
        (
            "<div><h1>Title</h1><p>the whole story</div><div class=c><article>teaser</article>",
            "Title the whole story",
        ),
        (
            "<article><h1>Title</h1></article><div><article>a long remark by a reader</article>",
            "Title",
        ),
        (
            "<div><h3>Comments</h3><p>latest remark</div><div class=b>story</div>",
            "story",
        ),
        ("plain text", "plain text"),
    ],
)
def test_extracts_main_text_using_markup_only(source, text):
    assert _extract_text_by_markup(source) == text


@deterministic_settings
@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<div",
                ">",
                "</div>",
                "<!--",
                '="',
                "<a href>",
                "&#x0;",
                "x",
                " ",
                "<li>",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    text = _extract_text_by_markup("".join(parts))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<p>x</i>",
        "<",
        "<a b='",
        "<!--",
        "<div class=a ",
        "&#1",
        "<div>x</p>",
        "<div><h2>Comments</h2>",
    ],
)
def test_parses_adversarial_pages_in_linear_time(unit):
    start_time = time.process_time()
    _extract_text_by_markup(unit * 40_000 + "&#" + "1" * 5_000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 0])
def test_removes_recurring_subtrees_only_within_the_same_host(
    spark, max_broadcast_bytes
):
    def build_page(page_id):
        quote = "<p>A sentence that some articles share.</p>" * (page_id % 5 == 0)
        return (
            f'<div class="a"><div>Home</div><div>News</div></div><div class="b">Offer {page_id % 7}</div>'
            f'<div class="c"><p>{generate_text(page_id, 20)}</p>{quote}<p>Follow us!</p></div>'
        )

    rows = [
        (n, f"https://{'WWW.' * (n % 2)}one.example:80/{n}", build_page(n))
        for n in range(40)
    ]
    actual = _extract_texts(
        spark,
        [*rows, (41, "http://two.example/", build_page(41))],
        use_markup=False,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert actual[:40] == [
        generate_text(n, 20) + " A sentence that some articles share." * (n % 5 == 0)
        for n in range(40)
    ]
    assert actual[40] == f"Home News Offer 6 {generate_text(41, 20)} Follow us!"


def test_keeps_frequently_duplicated_article_but_removes_sitewide_notice(spark):
    articles = [generate_text(max(n, 20), 20) for n in range(30)]
    pages = [
        f"<div>Ad {n}</div><article><p>{article}</p><p>Subscribe.</p></article>"
        for n, article in enumerate(articles)
    ]
    assert (
        _extract_texts(
            spark, [(n, "http://one.example/", page) for n, page in enumerate(pages)]
        )
        == articles
    )


def test_removes_reader_comments_when_their_heading_is_part_of_the_template(spark):
    articles = [generate_text(n, 20) for n in range(10)]
    pages = [
        f"<div>Menu</div><p>{article}</p><h3>Comments</h3><p>Remark {n}</p>"
        for n, article in enumerate(articles)
    ]
    assert (
        _extract_texts(
            spark, [(n, "http://one.example/", page) for n, page in enumerate(pages)]
        )
        == articles
    )


def test_extracts_normalized_host_from_url(spark):
    urls = [
        "HTTPS://www.A.example:8/x",
        "//u:p@a.example?q",
        "a.example/x",
        "a.example:80",
        "/path",
        "",
        None,
    ]
    hosts = create_local_df(spark, list(enumerate(urls)), "n int, url string").select(
        "n", extract_host("url")
    )
    assert [host for _, host in rows_of(hosts)] == ["a.example"] * 4 + [None] * 3


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "http://a/", None),
        (2, None, "<p>x"),
        (3, "", ""),
        *[(4, "http://a/", "<p>y")] * 3,
        (None, "::", LONG_TEXT),
    ]
    assert _extract_texts(spark, rows) == [
        "",
        "x",
        "",
        "y",
        "y",
        "y",
        LONG_TEXT.replace("\n", " "),
    ]
    assert _extract_texts(spark, []) == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, source in query_duckdb(
        sample_dir, "SELECT page_id, url, html FROM pages ORDER BY 1"
    ):
        article = re.search("<article>(.*)</article>", source, re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert (
        rows_of(queries.page_texts(spark, sample_dir).drop("n_template_blocks"))
        == expected
    )
