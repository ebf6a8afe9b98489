"""Tests for main-text extraction, using synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.main_text import extract, with_main_text
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import generate_text

PARAGRAPHS = [generate_text(1, 60), "No.", generate_text(2, 90), generate_text(3, 25)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE = " ".join(["Headline", *PARAGRAPHS])
STORY = f"<h1>Headline</h1>{BODY}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
NOTICE = generate_text(4, 20)
LONG_COMMENT = f"<p>{generate_text(5, 400)}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{STORY}</article>"
    f"<aside>{LONG_COMMENT}</aside></main><form><p>{NOTICE}</p><input></form><footer>{NOTICE}</footer>",
    "named": f'<div id="cookieNotice">{NOTICE}</div><div class="post">{STORY}</div>'
    f'<div class="comments"><article>{LONG_COMMENT}</article></div>',
    "nameless": f"<div>{LINKS}</div><div>{NOTICE}</div><div><div>{STORY}</div><div>{LINKS}<p>{NOTICE}</p></div></div>",
    "nameless comments": f"<div>{LINKS}</div><div>{STORY}</div><div><div><b>Ann</b>{LONG_COMMENT}</div></div>",
    "titled comments": f"<div>{LINKS}</div><div>{STORY}<div><h3>1 Comment</h3>{LONG_COMMENT}</div></div>",
    "blog": f'<div class="post"><div class="post-header"><h1>Headline</h1></div>{BODY}</div><div>{LINKS}</div>',
    "tagged": f'<article class="tag-ads">{STORY}</article><div id="comments">{LONG_COMMENT}</div>',
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>{NOTICE}</table>",
    "line breaks": f"<div>{LINKS}</div><div><b>Headline</b><br>{'<br><br>'.join(PARAGRAPHS)}</div><div>{NOTICE}</div>",
    "headline apart": f"<div>{LINKS}</div><div><h1>Headline</h1><div>{BODY}</div></div><p>{NOTICE}</p>",
    "wrapped paragraphs": f"<div>{LINKS}</div><div><h1>Headline</h1>"
    + "".join(f"<div><p>{paragraph}</p></div>" for paragraph in PARAGRAPHS)
    + "</div>",
    "two parts": f'<div>{LINKS}</div><div class="x"><h1>Headline</h1><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}<p>'
    f'{PARAGRAPHS[2]}</div><div>{LINKS}</div><div class="x"><p>{PARAGRAPHS[3]}</div>',
    "furniture inside": f'<article><header><h1>Headline</h1></header><div class="ad-slot">{NOTICE}</div>{BODY}'
    f'{LINKS}<p style="display: none">{NOTICE}</p><footer>{NOTICE}</footer></article>',
    "all in a form": f'<form><div class="page has-sidebar"><div>{STORY}</div><div>{LINKS}</div></div></form>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<head><title>Title</title><style>p{}</style><script>var end="</p><p>no";</script></head>'
    assert (
        extract(f"<!DOCTYPE html><html>{head}<body><!-- <p>no</p> -->{LAYOUTS[layout]}")
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F525; &copy &unknown;",
            "a&b <i> é🔥 © &unknown;",
        ),
        (
            "<p> in<b>line</b>\n\t mark<i>up<p>next<br>line</p>after",
            "inline markup next line after",
        ),
        (
            '<article><p>See <a href="/">this</a>.<p><a href="/">A link alone</a></article>',
            "See this. A link alone",
        ),
        (f"<nav>{LINKS}</nav><article></article><footer>{NOTICE}</footer>", ""),
        (
            f"<article><h1>A</h1><ul><li>{NOTICE}<li>{NOTICE}</ul><p>z</article>",
            f"A {NOTICE} {NOTICE} z",
        ),
        (
            f"<div>{NOTICE}</div><div><h1>A</h1><p>{PARAGRAPHS[3]}</div><div>Bye</div>",
            f"A {PARAGRAPHS[3]}",
        ),
        ("no markup < at all", "no markup < at all"),
        ("<![broken <p>a</p><p>b &#" + "9" * 5000 + ";</div></b>", "a b �"),
        ("<div><h2>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_markup_edge_cases(html, text):
    assert extract(html) == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a href> </a> <li> <td> <nav> <h1> <article> < & x".split()
        )
    )
)
def test_malformed_html_does_not_raise_or_add_text(parts):
    assert extract("".join(parts)).count("x") <= parts.count("x")


def test_preserves_rows_and_columns_without_shuffle(spark):
    long_article = "<article>" + "<p>word</p>" * 250_000
    rows = [
        (1, None, "old"),
        (None, "", None),
        (2, STORY, "x"),
        (2, STORY, "x"),
        (3, long_article, ""),
    ]
    pages = create_dataframe(spark, "`page.id` int, html string, Text string", rows)
    result = with_main_text(pages).drop("html")
    assert_same_rows(
        result,
        [
            (1, ""),
            (None, ""),
            (2, ARTICLE),
            (2, ARTICLE),
            (3, " ".join(["word"] * 250_000)),
        ],
    )
    assert "Exchange" not in get_physical_plan(result)
    assert_same_rows(with_main_text(pages.limit(0)), [])
