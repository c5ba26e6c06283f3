import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from countersign.llm import jobs
from countersign.llm.html_extraction import extract_main_text, html_to_main_text
from tests.llm.corpus import make_df, prose

# All pages in this module are synthetic test data.
ONE, TWO, THREE, OTHER = (f"{prose(n, 14)}, {prose(-n - 1, 14)}." for n in range(4))
STORY = f"<p>{ONE}<p>{TWO}</p><p>Short.</p>"
EXPECTED = f"{ONE}\n{TWO}\nShort."
MENU_HTML = "<ul>" + "<li><a href='/x'>Some other page, and more</a>" * 9 + "</ul>"
BOILERPLATE_HTML = (
    f"<header><h1>Site</h1><p>{OTHER}</p></header><nav>{MENU_HTML}</nav><div class='cookie-notice'>{OTHER}</div>"
    f"<aside><p>{OTHER}</p></aside><div id=topAd>{OTHER}</div><form><p>{OTHER}<input></form>"
    f"<script>var p = '<p>{OTHER}</p>'</script><style>p {{}}</style><!-- <p>{OTHER} --><p hidden>{OTHER}</p>"
    f"<section class=comments>{f'<article><p>{OTHER}</p></article>' * 9}</section><footer>{OTHER}</footer>"
)


@pytest.mark.parametrize(
    "page",
    [
        STORY,
        f"<html><head><title>A <b></title></head><body>{BOILERPLATE_HTML}<article>{STORY}</article>{BOILERPLATE_HTML}",
        f"<article><p>{ONE}</p>{BOILERPLATE_HTML.replace('h1', 'b')}<p>{TWO}</p>{MENU_HTML}<p>Short.</article>",
        f"<div>{MENU_HTML}</div><div><div>{STORY}</div></div><div>Imprint</div>",
        f"<table><tr><td>{MENU_HTML}<td>{STORY}<tr><td>Imprint</table>",
        f"<div class=a><p>{ONE}</p></div><div>{MENU_HTML}</div><div class=a><p>{TWO}</p><p>Short.</p></div>",
        f"<form><div class=sidebar-layout><main>{STORY}</main><div class=sidebar>Elsewhere</div></div></form>",
        f"<div class='page has-sidebar'><DIV>{ONE}<br>\n<br>{TWO}<br/><br/>Short.</DIV>{MENU_HTML}</div>",
        f"<article class=comments-open>{STORY}<p class=comments-closed>No more replies.</p></article>{BOILERPLATE_HTML}",
        f"<main><div class='post comments_enabled ads-off'>{STORY}</div><div class=comments>{OTHER}</div></main>",
        f"<div class=post-body>{STORY}</div><div><p>{OTHER}</p></div>",
        f"<div id=main><div class=x1>{STORY}</div><div class=x2>{f'<div><p>{OTHER}</div>' * 2}</div></div>",
        f"<div>{STORY}</div><div id=sitefooter><p>{OTHER}</div><div id=commentlist><p>{OTHER}</div>",
        f"<article><section><p>{ONE}</section><blockquote><p>{TWO}</blockquote><ul><li>Short.</ul></article>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert html_to_main_text(page) == EXPECTED


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&amp;b &lt;i&gt; &#233;&#x41;&nbsp;\n\t&amp;amp; </p>",
            "a&b <i> éA &amp;",
        ),
        (
            "<p>un<b>bro</b>ken <a href='x>y'>link</a> in 1 < 2<br>lines",
            "unbroken link in 1 < 2 lines",
        ),
        (
            "<article><header><h1>A <i>title</i></h1>Share</header>x</article>",
            "A title\nx",
        ),
        (
            "<pre>a = 1 <span class=comment># one</span></pre><h2 id=related-work>More</h2>",
            "a = 1 # one\nMore",
        ),
        (
            "<div class=post><div class=post-header><h1>Title</h1></div><div class=text>Some text",
            "Title\nSome text",
        ),
        (
            "<p>a<script src=//x.example/>code()</script><b class=ad data-to=/x/>Buy</b><svg id='x'/>b",
            "ab",
        ),
        ("<p>one</br>two<label>Email</label>", "one two"),
        (
            "<article>a<div role='navigation region'>Home</div><div role=Banner>Site</div>b",
            "a\nb",
        ),
        (
            "<article><table><tr class=header><th>Name<tr><td>Value</table>",
            "Name\nValue",
        ),
        (BOILERPLATE_HTML + MENU_HTML, ""),
        ("<p>cut off <a href='", "cut off"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("<p>long</p>" * 20_000, "\n".join(["long"] * 20_000)),
    ],
    ids=range(14),
)
def test_parses_markup_like_a_browser(page, text):
    assert html_to_main_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\"& x", *re.findall("<[^>]*>", BOILERPLATE_HTML), "<td>", "<main>"]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in html_to_main_text("".join(fragments)).splitlines()
    )


def test_populates_text_column_for_every_row(spark):
    rows = [(None, None, "old"), (1, "", None), (2, "<p>a", "old"), (2, "<p>a", "old")]
    result_df = extract_main_text(
        make_df(spark, "page_id long, html string, text string", rows)
    )
    assert result_df.collect() == [
        (None, None, ""),
        (1, "", ""),
        (2, "<p>a", "a"),
        (2, "<p>a", "a"),
    ]


def test_extracts_full_article_from_sample_pages(spark, large_sample_estate):
    pages_df = jobs.read_table(spark, large_sample_estate, "pages").select(
        "page_id", "html"
    )
    for row in (
        jobs.page_texts(spark, large_sample_estate)
        .join(pages_df, "page_id", "right")
        .collect()
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert (row.text, row.n_chars) == (
            "\n".join(filter(None, lines)),
            len(row.text),
        )
