"""Tests for main text extraction from synthetic HTML pages."""

import pytest

from moorline.llm.html_text import extract_main_text, main_text
from tests.comparing import assert_same_rows
from tests.llm.conftest import prose, with_conflicting_columns

FIRST, SECOND, ASIDE = (
    " ".join(prose(n, num_words).split()) for n, num_words in enumerate([80, 60, 10])
)
LINK_LIST_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(9)) + "</ul>"
)


def test_finds_article_by_density_without_semantic_markup():
    page = f"""<body><div class=a>{LINK_LIST_HTML}</div><div class=b>{ASIDE}</div>
        <div class=c><h1>Title</h1><div class=d><p>{FIRST}<h2>Next</h2>
        <ul><li>one<li>two</ul><p>{SECOND}<p>Short.</div></div>
        <div class=e>{f"<div class=f><p>{ASIDE}</p></div>" * 6}</div><div>© 2025</div>"""
    assert main_text(page) == f"Title {FIRST} Next one two {SECOND} Short."


@pytest.mark.parametrize(
    "layout",
    [
        "<div id=c1><p>Lead.<div id=c2>{}</div></div><div id=c3><div>{}</div></div>",
        "<table><tr><td class=c1><p>Lead.{}<td class=c2>{}</table>",
        "<article class='post tag-social'><p>Lead.{}</article><section>{}</section>",
    ],
)
def test_removes_unmarked_boilerplate_next_to_article(layout):
    page = layout.format(f"<p>{FIRST}<p>{SECOND}", f"<p>{ASIDE} {ASIDE}" * 3)
    assert main_text(page) == f"Lead. {FIRST} {SECOND}"


@pytest.mark.parametrize(
    "furniture",
    [
        *[
            f"<{tag}><p>{FIRST}</p></{tag}>"
            for tag in "nav aside footer form script style".split()
        ],
        *[
            f"<div class='x {name}'><p>{FIRST}</div>"
            for name in ("ad", "cookie-bar", "comments")
        ],
        f"<p hidden>{FIRST}</p>",
        f"<!-- <p>{FIRST} -->",
    ],
    ids=lambda markup: markup[:18],
)
def test_removes_marked_boilerplate_regardless_of_length(furniture):
    header = f"<header>{FIRST}</header>"
    assert (
        main_text(f"{header}{furniture}<article><p>Hi</p>{furniture}</article>") == "Hi"
    )
    assert main_text(f"{header}<article></article>{furniture}") == ""


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form id=page>",
        "<div class=content-sidebar-wrap>",
        "<form><div class='widget blog'>",
    ],
)
def test_keeps_content_inside_page_level_form_or_layout_wrapper(wrapper):
    article = f"<div><h1>Title</h1><p>{FIRST}<form><p>{ASIDE}</form><p>{SECOND}</div>"
    page = f"{wrapper}<nav>{LINK_LIST_HTML}</nav>{article}<div class=sidebar><p>{ASIDE}</div>"
    assert main_text(page) == f"Title {FIRST} {SECOND}"
    assert main_text(f"<article><p>Hi</article>{page}") == "Hi"
    assert main_text(f"<aside>{page}") == ""


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a&amp;lt; &#233;&#xE9;&eacute;\n\t b&nbsp;c", "a&lt; ééé b c"),
        ("<p><b>un<i>broken<br>line<p>next</b></div></p>", "unbroken line next"),
        ("<P title='a>b'>1 < 2<script>'</p>'</script> > 0", "1 < 2 > 0"),
        (
            "<p>see <a href=x>this</a> for more<span class=ad>Buy</span>",
            "see this for more",
        ),
        (
            "<header><h1>Title</h1></header><table><tr><td>a<td>b<tr><td>c</table>",
            "Title a b c",
        ),
        ("<p>cut off<a href='", "cut off"),
    ],
)
def test_parses_markup_like_a_browser(markup, text):
    assert main_text(f"<title>No</title><article>{markup}") == text


@pytest.mark.parametrize("around", ["<main>", "<div class=story>", "<body>"])
@pytest.mark.parametrize(
    "section", ["<div id=s{}>{}</div>", "<div id=s{}><div>{}</div></div>"]
)
def test_keeps_sibling_sections_of_unequal_length(around, section):
    parts = [
        f"<p>{FIRST}" * 20,
        f"<h2>Next</h2><p>{FIRST}<p>{SECOND}",
        LINK_LIST_HTML,
        f"<p>{FIRST}",
    ]
    page = around + "".join(section.format(*part) for part in enumerate(parts))
    assert main_text(page) == " ".join([*[FIRST] * 20, "Next", FIRST, SECOND, FIRST])


def test_keeps_short_paragraphs_anywhere_in_main_element():
    sections = (
        f"<div id=s1>{f'<p>{FIRST}' * 6}</div><section><div><p>The end.</div></section>"
    )
    page = f"<main>{sections}</main><div><p>{SECOND}</div>"
    assert main_text(page) == " ".join([*[FIRST] * 6, "The end."])


def test_parses_pathological_pages_in_linear_time():
    assert main_text("<div>" * 50_000 + "deep" + "</b>" * 50_000) == "deep"
    assert main_text("x" + "<a b='" * 50_000) == main_text("x" + "<!--" * 50_000) == "x"
    assert main_text("x&#" + "9" * 50_000) == "x�"


def test_extracts_text_for_every_row(spark):
    long_html = f"<p>{FIRST}" * 5_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        *[(None, "v", "<p>😀")] * 2,
        (3, "w", long_html),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    expected_texts = ["", "", "😀", "😀", " ".join([FIRST] * 5_000)]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)]
    assert_same_rows(extract_main_text(pages_df), expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
