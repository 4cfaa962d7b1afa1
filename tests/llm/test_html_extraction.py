"""Test main text extraction on synthetic page layouts and on the sample pages."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cuadre.llm import queries
from cuadre.llm.html_extraction import extract_main_text
from cuadre.llm.markup import extract_page_lines
from tests.llm.support import generate_text, read_sample_rows
from tests.support.compare import assert_same_rows, collect_rows

ONE, TWO, THREE, ASIDE = generate_text(0, 160).split("\n")
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>{THREE}</p><p>End.</p>"
EXPECTED_TEXT = f"Title\n{ONE}\nShort.\n{TWO}\n{THREE}\nEnd."
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(12))
READ_MORE_LINKS = '<p><a href="/more">Read more</a></p>' * 3

PAGES = {
    "semantic": (
        f"<header><p>{ASIDE}</p></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
        f'<section id="comments"><article><p>{ASIDE * 9}</p></article></section></main><footer>{ASIDE}</footer>',
        EXPECTED_TEXT,
    ),
    "class names": (
        f'<body class="nav-open"><div class="cookieNotice">{ASIDE}</div><div class="page has-sidebar">{BODY}'
        f'<div class="sidebar">{ASIDE}</div></div><form><label>{ASIDE}</label></form>',
        EXPECTED_TEXT,
    ),
    "no hints at all": (
        f"<div><ul>{LINKS}</ul></div><div>We use biscuits.</div><div>{BODY}</div>"
        f"<div><p>{ASIDE}</p></div><div>© Us</div>",
        EXPECTED_TEXT,
    ),
    "flat": (
        f"<p>Welcome</p><ul>{LINKS}</ul>{BODY}<ul>{LINKS}</ul><p>© Us</p>",
        EXPECTED_TEXT,
    ),
    "interrupted": (
        f'<article><header><h1><a href="/">Title</a></h1></header><div><div><p>{ONE}</p></div></div>'
        f'<div class="ad">Buy</div><aside>{ASIDE}</aside><p hidden>no</p>'
        '<p style="display: none">no</p><div><p>End.</p></div></article>',
        f"Title\n{ONE}\nEnd.",
    ),
    "boxes as paragraphs": (
        f"<div><div>{ONE}</div><div><i>Short.</i></div><div>{TWO}</div></div>",
        f"{ONE}\nShort.\n{TWO}",
    ),
    "two halves": (
        f"<div><p>{ONE}</p></div><ul>{LINKS}</ul><div><p>{TWO}</p></div>",
        f"{ONE}\n{TWO}",
    ),
    "light end of an article": (
        f"<article>{BODY}{READ_MORE_LINKS}<p>{ONE}</p></article>",
        f"{EXPECTED_TEXT}\n{ONE}",
    ),
    "light start of the main part": (
        f"<main><p>{ONE}</p>{READ_MORE_LINKS}{BODY}</main>",
        f"{ONE}\n{EXPECTED_TEXT}",
    ),
    "light end of a flat page": (
        f"{BODY}{READ_MORE_LINKS}<p>{ONE}</p>",
        f"{EXPECTED_TEXT}\n{ONE}",
    ),
    "light end of a box": (
        f"<div>{BODY}{READ_MORE_LINKS}<p>{ONE}</p></div><div><p>{ASIDE}</p></div>",
        f"{EXPECTED_TEXT}\n{ONE}",
    ),
    "light sibling sections": (
        f"<div><div><p>{ONE}</p></div><div>{BODY}</div><div><div><p>{TWO}</p></div></div></div><div><p>{ASIDE}</div>",
        f"{ONE}\n{EXPECTED_TEXT}\n{TWO}",
    ),
    "light section left open": (
        f"<div><div>{BODY}</div><div><p>{ONE}",
        f"{EXPECTED_TEXT}\n{ONE}",
    ),
    "light end of a second article": (
        f"<article>{BODY}</article><article>{BODY}{READ_MORE_LINKS}<p>{ONE}</p></article>",
        f"{EXPECTED_TEXT}\n{EXPECTED_TEXT}\n{ONE}",
    ),
    "teaser beside the article": (
        f"<main><article>{BODY}</article><article><p>{ASIDE}</p></article></main>",
        EXPECTED_TEXT,
    ),
    "short article": (
        f'<div class="ad">{ASIDE}</div><article><p>Hi.</p></article><div>{ASIDE}</div>',
        "Hi.",
    ),
    "inline": (
        '<P title="a>b">caf&eacute; &amp;lt; <b>bo</b>ld\n\t&#x1F382;&nbsp; 1 < 2 <a href=x>link</a><br>next<p>last',
        "café &lt; bold 🎂 1 < 2 link\nnext\nlast",
    ),
    "scripts": (
        '<title>T</title><script>a="</p><p>no"</script><!-- <p>no --><style>p{}</style><p>Yes<script>no',
        "Yes",
    ),
    "overlong reference": (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A �"),
    "plain text": ("just words", "just words"),
    "deep": ("<div>" * 50_000 + "Deep." + "</span>" * 50_000, "Deep."),
    "long": (f"<p>{ONE}</p>" * 20_000, "\n".join([ONE] * 20_000)),
    "unfinished": ("<p>Text" + '<a b="' * 50_000, "Text"),
    "page in a form": (
        f"<form><p>Search</p><article>{BODY}<form>Reply</form></article></form>",
        EXPECTED_TEXT,
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td><p>{ASIDE}<tr><td>© Us</table>",
        EXPECTED_TEXT,
    ),
    "data table": (
        f"<p>{ONE}<table><tr><td>1<td><b>2</b><tr><td>3</table><p>End.",
        f"{ONE}\n1\n2\n3\nEnd.",
    ),
    "links in the article": (
        f"<article><p>{ONE}</p><ul>{LINKS}</ul><p>End.</p></article>",
        f"{ONE}\nEnd.",
    ),
    "menu only": (f"<ul>{LINKS}</ul>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, html, "old", None) for name, (html, _) in PAGES.items()]
    result_df = extract_main_text(
        spark.createDataFrame(
            rows * 2, "row string, html string, text string, lines int"
        )
    )
    assert result_df.columns == ["row", "lines", "text"]
    return collect_rows(result_df, "row", "text")


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert [text for page, text in extracted if page == name] == [PAGES[name][1]] * 2


def test_extracts_only_article_text_from_sample_pages(spark, sample_snapshot):
    expected = []
    for page_id, url, html in read_sample_rows(
        sample_snapshot, "pages", ("page_id", "url", "html")
    ):
        blocks = re.split(
            "<[^>]*>", html.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.html_extraction(spark, sample_snapshot), expected)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ /> <p> <div </div> <a <li> <script> <!-- --> <![ = \" ' &# 9 x article".split()
        )
    )
)
def test_malformed_markup_yields_whitespace_normalized_lines(fragments):
    assert all(
        line.text == " ".join(line.text.split())
        for line in extract_page_lines("".join(fragments), blanks_per_box=2)
    )
