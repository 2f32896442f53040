"""Tests for HTML-to-text rendering on synthetic pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm import queries
from curbline.llm.html_text import extract_text, render_html
from tests.helpers import make_df, collect_rows

LAYOUT_CASES = {
    "<h1>Title</h1><p>One <b>bo</b>ld\n  word<p>Two<br>lines<div>a</div><div>b</div>": (
        "Title\n\nOne bold word\n\nTwo\nlines\n\na\nb"
    ),
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=2>f</ol><li>g</ul>h": (
        "* a\n* b\n  9. c\n     d\n  10. e\n  2. f\n* g\n\nh"
    ),
    "<dl><dt>term<dd>meaning<dt>other</dl><blockquote><p>a<p>b": "term\n    meaning\nother\n\n    a\n\n    b",
    "x<pre>\n a  b\n\n\tc</pre>y  z": "x\n\n a  b\n\n\tc\n\ny z",
    "<table><caption>Fruit<tr><th>Name<th>Kg<tr><td>Blueberry<td>1<tr><td><td>22</table>": (
        "Fruit\nName       Kg\nBlueberry  1\n           22"
    ),
    "<table><td rowspan=2>a<td colspan=2>a wide cell<td>e<tr><td>b<br>bb<td>c<td>d</table>": (
        "a  a wide cell  e\n   b   c        d\n   bb"
    ),
    "<table><tfoot><tr><td>sum<td>3<tbody><tr><td>漢字<td><table><td>1<td>2</table></table>": "漢字  1  2\nsum   3",
    "<table>stray<tr><td>cell</table>after</p>last": "stray\ncell\n\nafter\n\nlast",
    "a &amp; b&nbsp;&copy; &#x41; 1 < 2 &bogus;": "a & b © A 1 < 2 &bogus;",
    "<span style='display:block'>a</span>b<div style='display: inline'>c</div>": "a\nbc",
}
HIDDEN_CONTENT_CASES = [
    "<head><title>no</title><style>no</style></head>yes<script>if (a<b) '</p>no'</script><!-- no -->",
    "<p hidden>no<p>yes",
    "<div style='color:red; DISPLAY : none'><div>no</div>no</div>yes",
    "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b><i>no</i></div>",
    "<details><summary>yes</summary>no<p>no</details><dialog>no</dialog>",
    "<template><p>no</template><svg><title>no</title><path/></svg><input type=hidden value=no>yes",
    "<table><tr hidden><td>no<tr><td hidden>no<td>yes</table>",
    "<![if no]>yes<![odd[",
]


@pytest.mark.parametrize("markup", LAYOUT_CASES)
def test_layout(markup):
    assert render_html(markup)[1] == LAYOUT_CASES[markup]


@pytest.mark.parametrize("markup", HIDDEN_CONTENT_CASES)
def test_excludes_hidden_text(markup):
    assert render_html(markup)[1] == "yes"


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>"]
)
def test_deep_nesting_preserves_text(opening):
    assert render_html(f"{opening}x" * 3000)[1].count("x") == 3000


_TAGS = "p div li ul ol table tr td th tbody tfoot caption pre b a h1 dl dd br select option".split()
_HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in _TAGS for slash in ("", "/")]
_HTML_FRAGMENTS += ["<td colspan=3 rowspan=x>", " ", "\n", *"X" * 9]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=60).map("".join))
def test_malformed_html_preserves_text(markup):
    assert render_html(markup)[1].count("X") == markup.count("X")


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        *[(None, "<title> A  b </title>c", "old")] * 2,
    ]
    result = extract_text(
        make_df(spark, "page_id long, html string, text string", rows)
    )
    expected = [(None, "A b", "c"), (None, "A b", "c"), (1, None, None), (2, None, "")]
    assert collect_rows(result, "page_id", "title", "text") == expected


def test_query_preserves_visible_text_of_sample_pages(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    pages = collect_rows(queries.read(spark, data_dir, "pages"), "page_id", "html")
    rendered = collect_rows(queries.page_texts(spark, data_dir), "page_id", "text")
    for (_, markup), (_, text) in zip(pages, rendered, strict=True):
        stripped_text = re.sub(
            r"(?s)<(script|style|title)\b.*?</\1>|<!--.*?-->|<[^>]*>", "", markup
        )
        assert re.sub(r"[\s*]", "", text) == re.sub(
            r"[\s*]", "", html.unescape(stripped_text)
        )
