"""Tests for main-text extraction, using synthetic pages and hosts."""

import html
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywire.llm.html_blocks import extract_blocks
from tallywire.llm.queries import page_main_text, read_corpus_table
from tallywire.llm.site_templates import extract_main_text
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import with_conflicting_columns


def extract(spark, rows):
    pages_df = make_df(spark, "page_id bigint, url string, html string", rows)
    return extract_main_text(with_conflicting_columns(pages_df))


def extract_by_markup(page):
    return [block.text for block in extract_blocks(page) if not block.furniture]


def make_unmarked_page(body):
    """Build a page whose boilerplate is detectable only by repetition across pages."""
    return f"<div><div>Welcome to the site</div><div>{body}</div><div>Printed here</div></div>"


def test_removes_repeated_subtrees_per_host(spark_at_scale):
    story = "The long story of page number {}, told in full."
    urls = [
        "https://a.example/",
        "HTTP://user@A.example:80/x",
        "//a.example?q",
        "b.example",
        None,
    ]
    rows = [
        (n, url, make_unmarked_page(f"<p>{story.format(n)}</p>"))
        for n, url in enumerate(urls)
    ]
    assert_rows(
        extract(spark_at_scale, rows).select("page_id", "text", "template_blocks"),
        [(n, story.format(n), 2) for n in range(3)]
        + [
            (n, f"Welcome to the site\n{story.format(n)}\nPrinted here", 0)
            for n in (3, 4)
        ],
    )


def test_removes_article_blocks_only_if_on_nearly_every_page(spark):
    def make_article(n):
        quote = "<p>Often quoted</p>" * (n % 2)
        return f"<article><p>Story {n}</p>{quote}<p>Please support us</p></article>"

    rows = [(n, "http://a.example", make_article(n)) for n in range(12)]
    expected = [(n, f"Story {n}" + "\nOften quoted" * (n % 2)) for n in range(12)]
    assert_rows(extract(spark, rows).select("page_id", "text"), expected)


def test_preserves_duplicate_page_text_and_handles_edge_case_rows(spark):
    page_template = (
        "<div class='ad'>Advert {}</div><article><p>Same story 😀</p></article>"
    )
    duplicates = [
        (1, "http://a.example", page_template.format(n // 2)) for n in range(12)
    ]
    long_page = "<div>" * 20_000 + "word " * 200_000
    rows = [*duplicates, (None, None, None), (2, "", ""), (3, "::", long_page)]
    assert_rows(
        extract(spark, rows).select("page_id", "url", "n_chars"),
        [(1, "http://a.example", 12)] * 12
        + [(None, None, 0), (2, "", 0), (3, "::", 999_999)],
    )
    assert_rows(extract(spark, []), [])


def test_page_main_text_returns_each_article(spark, medium_tables):
    def extract_article(page):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_corpus_table(spark, medium_tables, "pages").collect()
    assert_rows(
        page_main_text(spark, medium_tables).select(
            "page_id", "url", "text", "n_chars"
        ),
        [
            (page_id, url, extract_article(page), len(extract_article(page)))
            for page_id, url, page in pages
        ],
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a&amp;lt;\n\tb&nbsp;<b>c</b>d &#x1F600;<p>e<br>f",
            ["a&lt; b cd 😀", "e", "f"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a < b",
            ["a < b"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        ("<div>a<p>b</span></p>c<p>b</div>", list("abcb")),
        (
            "<header>a</header><nav>b</nav><p>c</p><aside>d</aside><footer>e</footer>",
            ["c"],
        ),
        (
            "<p>story<span class='share-bar'>x</span></p><form><p>Sign up<input></form>",
            ["story"],
        ),
        (
            "<p hidden>a</p><p style='display: none'>b</p><p role=navigation>c</p><p>d",
            ["d"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div><div><p>Story</div>",
            ["Story"],
        ),
        (
            "<p>Other<article><header><h1>A</h1></header><p><a>Link</a></article>",
            ["A", "Link"],
        ),
        (
            "<article>a</article><div id='userComments'><article>long remark</article></div>",
            ["a"],
        ),
        (
            "<form><div class='has-sidebar'><h1>Title</h1><p>Story</div></form>",
            ["Title", "Story"],
        ),
        (f"<![bogus]>a&#{'9' * 5000};", ["a\ufffd"]),
    ],
    ids=itertools.count(),
)
def test_extracts_visible_main_text_from_markup(page, expected):
    assert extract_by_markup(page) == expected


HTML_FRAGMENTS = "<p> </p> <li> <td> <tr> <div> </div> <b> </b> <article> <nav> <svg/> < > & x".split()


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3)))
def test_malformed_html_yields_nonempty_whitespace_normalized_blocks(fragments):
    for block in extract_blocks("".join(fragments)):
        assert block.text and block.text == " ".join(block.text.split())
