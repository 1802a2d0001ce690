import html
import re

import pytest

from ringledger.llm import queries
from ringledger.llm.extraction import extract_main_text, extract_page_text
from tests.llm.texts import collect_sorted_by_id

# These pages and their text are synthetic test data.
LONG_PARAGRAPH = " ".join(
    ["The river runs to the sea, and it is wide at the mouth of the bay."] * 4
)
OTHER_PARAGRAPH = " ".join(
    ["A miller and his wife had a house on the bank for all of their days."] * 4
)
NAV_LINKS_HTML = "<ul><li><a href='/a'>Home</a><li><a href='/b'>News and more</a></ul>"


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"<p>{LONG_PARAGRAPH}<p>Short.<p>{OTHER_PARAGRAPH}",
            [LONG_PARAGRAPH, "Short.", OTHER_PARAGRAPH],
        ),
        (
            f"{NAV_LINKS_HTML}<p>Short.</p>{NAV_LINKS_HTML}<p>{LONG_PARAGRAPH}<p>Copyright 2020",
            [LONG_PARAGRAPH],
        ),
        (
            f"{NAV_LINKS_HTML}<h1>Title</h1><p>{LONG_PARAGRAPH}</p><h2>More</h2>{NAV_LINKS_HTML}",
            ["Title", LONG_PARAGRAPH],
        ),
        (
            f"<p>{LONG_PARAGRAPH}</p><div>{'cheap shoes boots sandals ' * 20}</div>",
            [LONG_PARAGRAPH],
        ),
        (
            f"<p>{LONG_PARAGRAPH}<p>{OTHER_PARAGRAPH[:100]}{NAV_LINKS_HTML}<p>{LONG_PARAGRAPH[:100]}{NAV_LINKS_HTML}",
            [LONG_PARAGRAPH, OTHER_PARAGRAPH[:100]],
        ),
        (f"{NAV_LINKS_HTML}<p>{OTHER_PARAGRAPH[:100]}</p>", [OTHER_PARAGRAPH[:100]]),
        (
            f"<p><a href=x>{OTHER_PARAGRAPH}</a><p>{LONG_PARAGRAPH} <a href=x>See</a>",
            [LONG_PARAGRAPH + " See"],
        ),
        (
            f"<div>Log in</div><div><p>First.<p>{LONG_PARAGRAPH}<p>Last.</div><div>Contact</div>",
            ["First.", LONG_PARAGRAPH, "Last."],
        ),
        (f"<form><p>{OTHER_PARAGRAPH}<main><p>Short.</main></form>", ["Short."]),
        (NAV_LINKS_HTML, []),
    ],
)
def test_classifies_blocks_by_heuristics_and_context_without_markup_hints(page, blocks):
    assert extract_page_text(page) == "\n\n".join(blocks)


def test_removes_boilerplate_that_resembles_prose():
    page = f"""<body class="has-sidebar comments-open"><header><h1>Site</h1></header><p>{OTHER_PARAGRAPH}</p>
        <div id="cookie-notice">{OTHER_PARAGRAPH}</div><main><article class="post tag-social">
        <header><h1>Title</h1><p>By someone</p></header><p>{LONG_PARAGRAPH}</p><div class='ad'>{OTHER_PARAGRAPH}</div><p>Short.
        <aside>{OTHER_PARAGRAPH}</aside><p hidden>{OTHER_PARAGRAPH}</p><table><tr><td>1<td>2</table><p>{"x7 " * 40}</p>{NAV_LINKS_HTML}
        <form><p>{OTHER_PARAGRAPH}</form></article><section class="comments"><article>{OTHER_PARAGRAPH}</article></section></main>
        <footer>{OTHER_PARAGRAPH}</footer>"""
    assert extract_page_text(page).split("\n\n") == [
        "Title",
        LONG_PARAGRAPH,
        "Short.",
        "1",
        "2",
        ("x7 " * 40).strip(),
    ]


@pytest.mark.parametrize(
    ("inner", "text"),
    [
        ("<p> a \n\t b&nbsp;c </p><P>d<b>e</b><br>f<br> <br>g", "a b c\n\nde f\n\ng"),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F642; &nosuch; 1 < 2",
            "<p> &amp; é🙂 &nosuch; 1 < 2",
        ),
        (
            "a<script>var t='</p><p>x';</SCRIPT>b<!-- <p>x -->c<style>p{}</style><svg><text>x</svg>",
            "abc",
        ),
        ('<p title=\'a > b\'>a</div></span>b<img alt="x>y"><a href="cut', "ab"),
        ("a<!-- never closed <p>b", "a"),
        ("a&#" + "9" * 5000 + ";b&#" + "0" * 5000 + "99;", "a�bc"),
    ],
    ids=range(6),
)
def test_strips_markup_and_decodes_html_entities(inner, text):
    assert extract_page_text(f"<article>{inner}") == text


def test_parses_long_and_deeply_nested_pages_without_truncation():
    assert extract_page_text(
        "<article>" + f"<div><b>{LONG_PARAGRAPH}</i>" * 20_000
    ) == "\n\n".join([LONG_PARAGRAPH] * 20_000)
    assert extract_page_text("<a b='" * 50_000) == ""


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (None, None, None, 0),
        (1, "u", "", 0),
        (2, "v", LONG_PARAGRAPH, 0),
        (2, "v", LONG_PARAGRAPH, 0),
    ]
    df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string, text int"
    )
    assert collect_sorted_by_id(extract_main_text(df), "page_id") == [
        (page_id, url, text or "") for page_id, url, text, _ in rows
    ]
    assert extract_main_text(df.limit(0)).collect() == []


def test_query_extracts_full_articles_from_sample_pages(spark, sample_tables):
    expected = []
    for page in collect_sorted_by_id(
        spark.read.parquet(f"{sample_tables}/pages.parquet"), "page_id"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert (
        collect_sorted_by_id(queries.page_texts(spark, sample_tables), "page_id")
        == expected
    )
