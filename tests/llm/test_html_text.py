import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pixelvet.llm import queries
from pixelvet.llm.html_text import extract_main_text, main_text
from pixelvet.runtime import create_literal_df
from tests.llm.corpus import collect_sorted, generate_text
from tests.support.compare import assert_same, read_table_rows

# All pages, including their ads and reader comments, are synthetic.
FIRST, SECOND, THIRD, NOISE = (
    f"{generate_text(seed, 12)}, {generate_text(-seed - 9, 14)}." for seed in range(4)
)
LINKS = "".join(f'<li><a href="/{index}">{NOISE}</a>' for index in range(5))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
BOILERPLATE_HTML = f"<p>{NOISE}</p>" * 9

LAYOUTS = {
    "tags": f"<header><h1>Site</h1></header><nav>{NOISE}</nav><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE_HTML}</aside>",
    "no hints": f"<div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div><div>{NOISE}</div>",
    "long comments": f'<div class="post">{ARTICLE_HTML}</div><div id="readerComments"><article>{BOILERPLATE_HTML}</article></div>',
    "comments without hints": f"<div>{ARTICLE_HTML}</div><div>{f'<div><b>Ann</b><p>{NOISE}</div>' * 6}</div>",
    "comments under a heading": f"<div>{ARTICLE_HTML}</div><div><h3>9 Comments</h3>{BOILERPLATE_HTML}</div>",
    "misleading names": (
        f'<div class="content-sidebar-wrap"><div class="post"><div class="post-header"><h1>Title</h1></div>'
        f'<div class="post-body"><p>{FIRST}<span class="ad">Buy</span><p>{SECOND}<p>{THIRD}</div></div></div>'
    ),
    "teasers": f'<article class="a">{ARTICLE_HTML}</article><article class="a"><h2>Next</h2><p>{NOISE}</article>',
    "clutter inside": (
        f'<main><h1>Title</h1><p>{FIRST}<div class="ad-slot">{NOISE}</div><p>{SECOND}<p hidden>{NOISE}<ul>{LINKS}</ul>'
        f'<form><p>{NOISE}</form><p class="cookie-notice">{NOISE}<p>{THIRD}<script>"</p><p>"</script></main>'
    ),
    "siblings": f'<h1>Title</h1><div class="a"><p>{FIRST}<p>{SECOND}</div><div class="a"><p>{THIRD}</div><div>x</div>',
    "sections": (
        f"<article><header><h1>Title</h1></header><section><p>{FIRST}<p>{SECOND}</section>"
        f"<section><div>{THIRD}</div></section><footer>{NOISE}</footer></article>"
    ),
    "wrapped in a form": f'<body class="has-sidebar"><form><div>{ARTICLE_HTML}</div><div class="sidebar">{NOISE}</div></form>',
    "table and line breaks": (
        f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h2>{FIRST}<br><br>{SECOND}<br/> <br/>{THIRD}</table><!-- cut"
    ),
    "very deep": "<div>" * 5_000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert main_text(LAYOUTS[layout]) == f"Title\n{FIRST}\n{SECOND}\n{THIRD}"


def test_decodes_entities_and_normalizes_whitespace():
    page = '<title>a <b> c</title><p> Fish\n &amp;\t<b>ch</b>ips<br>&#8364;5 &lt;p&gt; <a href="/">here</a> </p><p></p>'
    assert main_text(page) == "Fish & chips €5 <p> here"


@given(
    st.lists(
        st.sampled_from(
            [*"< > </ <![x <!-- &# p <li> </html>".split(), "<a href>", "9" * 5_000]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NOISE}</nav><article></article>", ""),
        ("🙂", "🙂"),
        ("🙂", "🙂"),
    ]
    cases += [(f"<p>{FIRST}" * 9_000, "\n".join([FIRST] * 9_000))]
    rows = [(page_id, page, "clash") for page_id, (page, _) in enumerate(cases)]
    pages = create_literal_df(spark, rows, "page_id INT, html STRING, text STRING")
    actual = collect_sorted(extract_main_text(pages), "page_id")
    assert [(row["text"], row["n_chars"]) for row in actual] == [
        (text, len(text)) for _, text in cases
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = (
            (page.pop("html") or "")
            .partition("<article>")[2]
            .partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append(page | {"text": text, "n_chars": len(text)})
    assert_same(queries.page_texts(spark, sample_dir), expected, ["page_id"])
