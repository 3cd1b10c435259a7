"""Tests for HTML text extraction, using synthetic and often deliberately malformed pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fondsmith.llm import extract_text, queries
from fondsmith.llm.html_text import render
from tests.archives import read_stored_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)

LAYOUT_CASES = {
    "<h1>Top</h1><p>one\n  <b>two </b> three<p>four<br>five": "Top\n\none two three\n\nfour\nfive",
    "<div>a</div> <div><div>b</div></div>c<span>d</span>": "a\nb\ncd",
    "<div><p>a</p></div><section><p>b</p></section>": "a\n\nb",
    "a</p>b</br>c": "a\n\nb\nc",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "<b><p>a</b>b</p>c": "ab\n\nc",
    "<pre>\n  x = 1\n\n\ty</pre>after": "  x = 1\n\n\ty\n\nafter",
    "<blockquote>said<p>more</blockquote>": "  said\n\n  more",
    "<dl><dt>term<dd>sense<dt>next</dl>": "term\n  sense\nnext",
    "<span style='display: block'>a</span>b<div style=display:inline>c</div>": "a\nbc",
    "1 < 2 &amp; 3 &gt; 2&nbsp;&nbsp;&#x1F600; &copy": "1 < 2 & 3 > 2  😀 ©",
    "<a title='a > b' href=x>link</a><img alt=none>": "link",
    "<ul><li>a<li>b<ul><li>c<br>d</ul><li>e</ul>f": "- a\n- b\n  - c\n    d\n- e\n\nf",
    "<ol start=9><li>a<li>b<br>c<li value=3>d<li>e</ol>": "9. a\n10. b\n    c\n3. d\n4. e",
    "<ol reversed><li>a<li hidden>x<li>b</ol>": "2. a\n1. b",
    "<table><tr><th>Name<th>N<tr><td>Al<td>12</table>": "Name  N\nAl    12",
    "<table><td>漢字<td>a<tr><td>x<td>b<tr><td><td>c": "漢字  a\nx     b\n      c",
    "<table><tr><td colspan=2>a wide one<td>z<tr><td>a<td>b<td>c": "a wide one  z\na  b        c",
    "<table><tr><td rowspan=2>tall<td>a<tr><td>b<tr><td>c<td>d": "tall  a\n      b\nc     d",
    "<table><caption>Cap<tfoot><tr><td>f<tbody><tr><td>a<br>b<td>c": "Cap\na  c\nb\nf",
    "<table>stray<tr><td><table><tr><td>a<td>b</table><td>c</table>": "stray\na  b  c",
    "<td>no</td><td>table</td>": "notable",
}
HIDDEN_CONTENT_CASES = [
    "<script>if (a<b) x = '</p>x'</script><style>p{}</style><!-- <p>x --><?x?><![x[x]]>",
    "<head><title>x</title><meta charset=x></head>",
    "<p hidden>x<b>x</p>",
    "<p hidden>x<p>",
    "<span hidden><div>x</span>",
    "<div style='color:red; DISPLAY : none !important'><p style=display:block>x</div>",
    "<i style='visibility:hidden'>x</i>",
    "<template><p>x<td></template><noscript><p>x</noscript><dialog>x</dialog>",
    "<details><p>x</p>x</details>",
    "<svg><title>x</title><desc>x</desc><defs/></svg>",
]
# Maps each stylesheet to whether <p id=one class="a b md:c"> is treated as visible.
STYLESHEET_CASES = {
    "P { color: red; DISPLAY : none }": False,
    "@import 'x}'; h1, .a.b, h2 {display:none}": False,
    "#one{display:none} p.a.b{display:block}": False,
    ".a{display:none!important;display:block} #one{display:block}": False,
    ".a{display:none} .other{display:block} /* .a{display:block} */": False,
    ".A{display:none} .a.other{display:none} div.a{display:none} .a{x-display:none}": True,
    ".a{display:none} .b{display:flex}": True,
    ".a.b{display:block} .a{display:none}": True,
    "nav .a, .a:hover, p[lang], :is(b, p, i), :not(:is(b), p, i) {display:none}": True,
    "@media print { .a{display:none} }": True,
    "#one{display:none} main > .a:hover{display:block}": True,
    r".a{display:none} @media (min-width: 40em) { .md\:c{display:block} }": True,
    "html, body {display:none}": True,
}
FRAGMENTS = """
    <p> </p> <b> </b> <li> </li> <ul> </ul> <ol> <table> </table> <tr> </tr> <td> </td> <tbody>
    <caption> <form> <pre> </pre> <h1> </div> <div> <dd> <br> <select> <option> </body> w w w
""".split() + ["<td colspan=3>", "<td rowspan=2>", "<td rowspan=0 colspan=-1>"]


@pytest.mark.parametrize("page", LAYOUT_CASES)
def test_preserves_layout(page):
    assert render(page)[1] == LAYOUT_CASES[page]


@pytest.mark.parametrize("hidden", HIDDEN_CONTENT_CASES)
def test_omits_only_hidden_content(hidden):
    assert render(f"{hidden}seen")[1] == "seen"


def test_keeps_visible_children_of_hidden_elements():
    assert (
        render("<p style=visibility:hidden>x<b style=visibility:visible>a</b>")[1]
        == "a"
    )
    assert (
        render("<details><summary>a</summary>x</details><details open>b")[1] == "a\nb"
    )


@pytest.mark.parametrize("sheet", STYLESHEET_CASES)
def test_stylesheet_removes_only_unconditionally_hidden_elements(sheet):
    page = f"<style>{sheet}</style><html><body><p id=one class='a b md:c'>x</p>seen"
    assert render(page)[1] == ("x\n\nseen" if STYLESHEET_CASES[sheet] else "seen")


def test_ignores_inline_overridden_and_inapplicable_stylesheets():
    assert (
        render("<style>p{display:none}</style><p style=display:block>a<p>x")[1] == "a"
    )
    assert render("<style media=print>p{display:none}</style><p>a")[1] == "a"
    assert render("<template><style>p{display:none}</style></template><p>a")[1] == "a"


@pytest.mark.parametrize(
    "broken", ["{", "}", "/*", "(", "[", "'", "; ", "\\", "a,", ".a "]
)
def test_large_malformed_stylesheet_does_not_hang(broken):
    assert (
        render(f"<style>{broken * 100_000}{{display:none}}</style><p>seen")[1] == "seen"
    )


def test_extracts_page_title_and_ignores_svg_title():
    assert render("<svg><title>icon</title></svg><title> A &amp;\nB </title>") == (
        "A & B",
        "",
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40))
def test_random_tag_sequences_do_not_drop_or_duplicate_text(fragments):
    assert render("".join(fragments))[1].count("w") == fragments.count("w")


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><tr><td>", "</i><dd>"]
)
def test_deep_nesting_preserves_text(opening):
    assert render(f"{opening}w " * 5_000 + "<p hidden>w")[1].count("w") == 5_000


@pytest.mark.parametrize(
    "broken", ["<a ", "<a b='", "<!--", "<script>", "&#" + "9" * 5000]
)
def test_large_malformed_markup_does_not_hang(broken):
    assert render("seen " + broken * (500_000 // len(broken)))[1].startswith("seen")


def test_extract_text_handles_edge_cases_and_empty_input(spark):
    pages = with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    rows = assert_columns_preserved(extract_text(pages, html_col="text"), pages, "page")
    assert [tuple(row.page) for row in rows] == [
        render(text or "") for _, text in edge_case_rows()
    ]
    assert tuple(rows[0].page) == (None, "")
    assert extract_text(pages.limit(0), html_col="text").collect() == []


def test_page_texts_query_preserves_visible_words_in_order(spark, sample_archive):
    texts = {
        row.page_id: row.text
        for row in queries.page_texts(spark, sample_archive).collect()
    }
    pages = read_stored_rows(sample_archive, "pages")
    find_words = re.compile(r"\w+").findall
    assert len(texts) == len(pages)
    for page in pages:
        visible = re.sub(
            r"(?s)<(script|style|title)>.*?</\1>|<!--.*?-->|<[^>]*>", " ", page["html"]
        )
        assert find_words(texts[page["page_id"]]) == find_words(html.unescape(visible))
