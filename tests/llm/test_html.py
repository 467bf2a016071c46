"""Main-text extraction: stored pages against a plain reading of their markup, and made-up layouts."""

from __future__ import annotations

import html
import re
import time

import pytest

from starloom.llm.html import extract_text, main_text

LONG = ("It was the first of the long winters that they had in the valley, and it is said that all of the "
        "people who lived there were not afraid of it.")
TITLE = "The winter"
BODY = [LONG, "It snowed.", LONG.replace("valley", "city & <town>"), "The end."]


def paragraphs(texts=BODY):
    return "".join(f"<p>{html.escape(t)}</p>" for t in texts)


MENU = '<ul><li><a href="/a">Home</a><li><a href="/b">News</a><li><a href="/c">All about the weather of today</a></ul>'
NOTICE = "We use cookies to make this site work for you and to see how it is used by the people who visit it."
LAYOUTS = {
    "declared": f"<header>Daily</header><nav>{MENU}</nav><article><h1>{TITLE}</h1>{paragraphs()}</article>"
                f"<footer>{LONG}</footer>",
    "main with parts": f"<main><header><h1>{TITLE}</h1></header>{paragraphs()}<aside>{LONG}</aside>"
                       f'<div class="comment-list"><article>{LONG}</article></div></main>',
    "plain blocks": f'<div>{MENU}</div><div><h1>{TITLE}</h1>{paragraphs()}</div><div class="site-footer">{LONG}</div>',
    "one form around all": f'<form><div class="has-sidebar"><h1>{TITLE}</h1>{paragraphs()}</div>'
                           f'<div id="sideBar" class="sidebar">{LONG}</div></form>',
    "notice outside": f"<div>{NOTICE}</div><article><h1>{TITLE}</h1>{paragraphs()}</article><div>{NOTICE}</div>",
    "comments by heading": f"<article><h1>{TITLE}</h1>{paragraphs()}<section><h2>3 Comments</h2><p>{LONG}</p>"
                           f"</section></article>",
    "sloppy": f'<script>var a = "</p><p>";</script><!-- <p>no</p> --><nav>{MENU}</nav><article class=story><h1>{TITLE}'
              f"</h1><p><b>{html.escape(BODY[0])}<p title='a>b'>{BODY[1]}<br><p>{html.escape(BODY[2])}</span>"
              f"<p>The\n <i>e</i>nd.&nbsp;<script>late()",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    assert main_text(f"<!doctype html><html><head><title>x</title></head><body>{LAYOUTS[layout]}") == "\n\n".join(
        [TITLE, *BODY])


def test_odd_pages():
    for page in ("", " ", "<", "<p", "<!--", "</p></div>", "<article></article>", "<script>", "<p>&#0;<a href='", "<>"):
        main_text(page)
    assert main_text(f"<p>{LONG}") == LONG
    assert main_text(f"<p>{'слово ' * 30}</p>") == ("слово " * 30).strip()


@pytest.mark.parametrize("piece", ['<a "', "<a href='", "<p>", "<div>", "</div>", "<!-", "<script", "<a =\"'", "<li>",
                                   "<td>x", "&amp", "<", "<nav>", "<div><ul>", "<li><div>"])
def test_time_grows_with_length_only(piece):
    started = time.perf_counter()
    main_text(piece * 40_000 + "</section><li>" * 40_000)
    assert time.perf_counter() - started < 5


def plain(page):
    """Blocks of the article when tags that can stand there are known."""
    inside = re.search(r"<article>(.*)</article>", page, re.S)[1]
    parts = (" ".join(html.unescape(re.sub("<[^>]*>", " ", p)).split()) for p in re.split("</?(?:p|h1)>", inside))
    return "\n\n".join(p for p in parts if p)


def test_stored_pages(spark, mid_dir):
    pages = spark.read.parquet(f"{mid_dir}/pages.parquet")
    got = {r.page_id: r for r in extract_text(pages).collect()}
    for r in pages.collect():
        assert got[r.page_id].text == plain(r.html)
        assert (got[r.page_id].url, got[r.page_id].n_chars) == (r.url, len(got[r.page_id].text))


def test_rows_stay(spark):
    rows = [(1, "u", None, 1), (1, "u", None, 1), (2, None, "", 2), (None, "v", f"<p>{LONG}", 3)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")
    assert sorted(map(tuple, extract_text(pages).collect()), key=repr) == sorted(
        [(1, "u", "", 0), (1, "u", "", 0), (2, None, "", 0), (None, "v", LONG, len(LONG))], key=repr)
    assert extract_text(pages.limit(0)).count() == 0
