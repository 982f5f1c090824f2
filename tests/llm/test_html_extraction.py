import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from homeworth.llm.html_extraction import extract_main_text, extract_text_from_html
from homeworth.llm.jobs import extract_page_texts
from tests.helpers import read_arrow
from tests.llm.documents import collect_multiset, generate_text

# All pages in this module are synthetic.
FIRST, SECOND, OTHER = (" ".join(generate_text(seed, 60).split()) for seed in range(3))
NAV_LINKS_HTML = "<ul>" + "<li><a href='/'>Section</a></li>" * 8 + "</ul>"
FRAGMENTS = "< > </ <! <![ --> & ; p li td a nav script svg article x \n".split(" ")


def test_extracts_full_article_element_without_boilerplate():
    page = f"""<html><head><title>Site</title><style>p {{ margin: 0 }}</style>
        <script>var end = "</p>";</script></head><body class="has-sidebar">
        <header><h1>Site name</h1></header><nav>{NAV_LINKS_HTML}</nav>
        <div id="cookieNotice">{OTHER}</div>
        <article><header><h1>A &amp; B</h1></header><p>{FIRST}<p>Short.
          <div class="ad-slot">{OTHER}</div><aside>{OTHER}</aside>
          <ul><li>one<li>t<b>w</b>o</ul><p hidden>{OTHER}</p>
          <table><tr><td>left<td>right</table>
          <p>x&nbsp;&lt;\n  y<br>&#x263A; <span class="share">Share</span></p><p>{SECOND}</p>
          <section class="comments"><article><p>{OTHER}</p></article></section>
        </article><form><label>Mail</label><button>Go</button></form>
        <div>{OTHER}</div><footer>{OTHER}</footer></body></html>"""
    expected = [
        "A & B",
        FIRST,
        "Short.",
        "one",
        "two",
        "left",
        "right",
        "x < y ☺",
        SECOND,
    ]
    assert extract_text_from_html(page) == "\n\n".join(expected)


@pytest.mark.parametrize("box", ["div", "td"])
def test_text_density_finds_content_without_semantic_markup(box):
    parts = [
        f"{NAV_LINKS_HTML}<i>Log</i> <i>in</i>",
        f"<h2>Title</h2><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>",
        f"{NAV_LINKS_HTML}<span>Buy</span> <b>now</b>",
        "<small>&copy; 2024</small> <a href='/'>Terms</a>",
    ]
    page = "".join(f"<{box}>{part}</{box}>" for part in parts)
    assert extract_text_from_html(page) == f"Title\n\n{FIRST}\n\nYes.\n\n{SECOND}"


@pytest.mark.parametrize(
    "article",
    [
        "<div class=a><h1>{}</h1><p>{}</p><p>{}</p><p>{}</p></div>",
        "<div class=a><h1>{}</h1><div>{}</div><div>{}</div><div>{}</div></div>",
        "<div class=a><h1>{}</h1><div class=b><p>{}<p>{}<p>{}</div></div>",
        "<div class=a><h1>{}</h1>{}<br><br>{}<br>\n<br>{}</div>",
        "<main><header><h1>{}</h1></header><section><p>{}</section><section><p>{}<p>{}</main>",
        "<article><h1><a href=/>{}</a></h1><p>{}<p><a href=/>{}</a><p>{}"
        + NAV_LINKS_HTML
        + "</article>",
    ],
)
def test_excludes_boilerplate_without_descriptive_class_names(article):
    blocks = ["Title", FIRST, "Yes.", SECOND]
    comment = f"<div class=z><b><a href=/>Ann</a></b><p>{OTHER}</p></div>"
    page = f"""<body><div class=u>{OTHER}</div><div class=v>{NAV_LINKS_HTML}</div>{article.format(*blocks)}
        <div class=w>{comment * 4}</div><div class=x><h3>More</h3><p>{OTHER}</p>{NAV_LINKS_HTML}</div>
        <div class=y>All rights reserved.</div></body>"""
    assert extract_text_from_html(page) == "\n\n".join(blocks)


@pytest.mark.parametrize("n_paragraphs", [2, 80])
@pytest.mark.parametrize(
    "opening",
    [
        "<article><h1>Title</h1><p>{}<p>{}</article>",
        "<h1>Title</h1><div class=lead><p>{}<p>{}</div>",
        "<h1>Title</h1><div class=lead><p>{}<p>{}</div><div class=ad>Buy now</div>",
    ],
)
def test_extracts_both_lead_and_body(opening, n_paragraphs):
    body = [
        " ".join(generate_text(10 + seed, 60).split()) for seed in range(n_paragraphs)
    ]
    page = f"""<div>{NAV_LINKS_HTML}</div>{opening.format(FIRST, SECOND)}
        <div class=body><p>{"<p>".join(body)}</div><div>{NAV_LINKS_HTML}</div><div class=x>{OTHER}</div>"""
    assert extract_text_from_html(page) == "\n\n".join(["Title", FIRST, SECOND, *body])


def test_low_density_article_element_does_not_exclude_body():
    page = f"<article><h1>Title</h1><p>Lead.</article><div><p>{FIRST}<p>{SECOND}</div>{NAV_LINKS_HTML}"
    assert extract_text_from_html(page) == "\n\n".join(
        ["Title", "Lead.", FIRST, SECOND]
    )


def test_extracts_article_without_container_element():
    page = f"<div>{NAV_LINKS_HTML}</div><h1>Title</h1><p>{FIRST}<p>Yes.<div><i>Top</i> <i>2024</i></div>"
    assert extract_text_from_html(page) == f"Title\n\n{FIRST}\n\nYes."


def test_smoothing_excludes_isolated_dense_line_among_links():
    teaser = "A line of about the length of a short paragraph"
    page = f"<div><p>{FIRST}</p><p>{SECOND}</p></div><div>{NAV_LINKS_HTML}<p>{teaser}</p>{NAV_LINKS_HTML}</div>"
    assert teaser not in extract_text_from_html(page)
    assert teaser in extract_text_from_html(page, smoothing=0.1)


def test_long_deeply_nested_page_is_not_truncated():
    page = "<article>" + "<div><b>word word word" * 20_000
    assert extract_text_from_html(page) == "\n\n".join(["word word word"] * 20_000)


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_never_raises(parts):
    assert isinstance(extract_text_from_html("".join(parts)), str)


def test_handles_edge_case_pages(spark):
    schema = "page_id long, url string, html string, text int, n_chars string"
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "bare 🙂")] * 2,
        (3, "u", NAV_LINKS_HTML),
    ]
    pages = spark.createDataFrame([(*row, 0, "x") for row in rows], schema)
    assert collect_multiset(extract_main_text(pages)) == {
        (1, None, "", 0): 1,
        (None, "u", "", 0): 1,
        (2, "u", "bare 🙂", 6): 2,
        (3, "u", "", 0): 1,
    }
    assert extract_main_text(pages.limit(0)).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark, larger_sample_dir):
    text_by_page_id = dict(
        extract_page_texts(spark, larger_sample_dir).select("page_id", "text").collect()
    )
    for page in read_arrow(larger_sample_dir, "pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert text_by_page_id[page["page_id"]] == "\n\n".join(filter(None, blocks))
