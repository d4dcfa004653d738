"""Main-text extraction on small made-up pages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.llm.main_text import EXAMPLES, extract_main_text, keeps, main_text, page_text, train

TREE = train(EXAMPLES)
PROSE = "This paragraph holds a good number of plain words so that it reads like the body of an article, and it goes on for a while."

PAGES = {
    f"<nav><a href='/'>Home</a></nav><article><h1>Head &amp; line</h1><p>{PROSE}<p>Short.</article><footer>&copy; us</footer>": f"Head & line {PROSE} Short.",
    f"<div class='ad'>Buy now, dear reader</div><article><p>A <b>bold</b> wo<i>rd</i>\n\n here&nbsp;ends.<br>Next</p></article>": "A bold word here ends. Next",
    f"<body><div id=sidebar><p>{PROSE}</p></div><div><p>{PROSE}</p><p>{PROSE}</p></div><section class='user comments'><p>{PROSE}</p></section></body>": f"{PROSE} {PROSE}",
    f"<article><p>{PROSE}</p><div class='cookie-notice'>We use cookies</div><form><label>Name</label></form><script>var a='</p>';</script><style>p{{}}</style><p>End.</p></article>": f"{PROSE} End.",
    f"<header><p>{PROSE}</p></header><main><p>{PROSE}</p><ul><li><a href=x>one</a><li><a href=y>two</a><li><a>three</a></ul></main>": PROSE,
    "<article><p>1 < 2 &lt;b&gt; &#233;&eacute;</p><!-- hidden <p>x</p> --></article>": "1 < 2 <b> éé",
    f"<article><p>One <span class='share'>Share</span>, two.</p><p>{PROSE}</p></article>": f"One , two. {PROSE}",
    f"<article><p>An icon<i class='fa-share'></i>, then <b>more</b>.</p><p>{PROSE}</p></article>": f"An icon, then more. {PROSE}",
    f"<article><p class='byline'>By <b>Ann</b> Other</p><p>One <span class='share'>never closed</p><p>{PROSE}</p></article>": f"One {PROSE}",
    f"<article><p>One<span class='share'><span>a</span> b<br>c</span> two</p><p>{PROSE}</p></article>": f"One two {PROSE}",
    f"<div class='content has-sidebar'><p>{PROSE}</p><div class='sidebar'><p>{PROSE}</p></div></div>": PROSE,
    f"<div class='no-sidebar'><h1>Title</h1><p>{PROSE}</p></div>": f"Title {PROSE}",
    f"<div class='content-sidebar-wrap'><article><p>{PROSE}</p></article><div class='left-sidebar'><p>{PROSE}</p></div></div>": PROSE,
    f"<form id='page'><div class='header'><main><p>{PROSE}</p></main></div></form>": PROSE,
    f"<article><p>{PROSE}</p></article><div class='related-posts'><article><p>{PROSE}</p></article></div>": PROSE,
    f"<head><title>Site</title><script>'<body>'</script><meta name=a><body><article><p>{PROSE}</p></article>": PROSE,
    f"<!doctype html><head><title>Site</title><style>p{{}}</style><article><p>{PROSE}</p></article>": PROSE,
    f"<html><head><title/><script src='a.js'/></head><body><article><p>{PROSE}</p></article><script>1</script></body></html>": PROSE,
    f"<article><p>{PROSE}</p></article><ul><li class='comment'><p>{PROSE}</p><p>{PROSE}</p></li><li class=comment><div>{PROSE}</div></ul>": PROSE,
    f"<table><tr><td class='sidebar'><div>{PROSE}</div><table><tr><td>{PROSE}</td></tr></table>{PROSE}</td><td><article><p>{PROSE}</p></article></td></tr></table>": PROSE,
    f"<dl><dd class='ad'><div>{PROSE}</div><p>{PROSE}<dt>{PROSE}<dd>{PROSE}</dl>": f"{PROSE} {PROSE}",
    f"<table><tr class='footer'><td><p>{PROSE}</p><tr><td><p>{PROSE}</table><p>{PROSE}": f"{PROSE} {PROSE}",
    f"<article><p>{PROSE}</p><ul><li><a href=x>one</a><li><a href=y>two</a><li><a>three</a></ul><ul class='share'><li><a>post</a></ul></article>": f"{PROSE} one two three",
    f"<article><ul><li>a<ul class='tags'><li>b</li><li>c</li></ul>d</li><li>e</ul><p>{PROSE}</p></article>": f"a d e {PROSE}",
    "": "",
    "<p>": "",
    "just words": "just words",
    "<article><p>never closed <b>tag": "never closed tag",
    "<article><p>" + "long " * 100_000 + "</p></article>": ("long " * 100_000).strip(),
}


@pytest.mark.parametrize("html", PAGES, ids=lambda html: html[:40])
def test_pages_give_their_article(html):
    assert main_text(html, TREE) == PAGES[html]


def test_the_tree_learns_its_examples():
    assert all(keeps(TREE, row[:-1]) == bool(row[-1]) for row in EXAMPLES)


def test_every_row_gives_a_row(spark, sf001):
    pages = spark.createDataFrame([(1, None, None, 3), (1, None, None, 3), (2, "u", "", 3), (3, "u", "<p>a</p>", 3)], "page_id long, url string, html string, text int")
    assert sorted((r.page_id, r.text) for r in extract_main_text(pages).collect()) == [(1, ""), (1, ""), (2, ""), (3, "a")]
    assert extract_main_text(pages.where(F.lit(False))).count() == 0
    out = page_text(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/pages.parquet").count()


def test_sample_pages_hold_the_text_of_their_article_element(spark, sf001):
    import html as entities
    import re

    for row in spark.read.parquet(f"{sf001}/pages.parquet").join(page_text(spark, sf001), "page_id").collect():
        article = re.search(r"<article>(.*)</article>", row.html, re.S)
        if article:
            text = re.sub(r"</?b>", "", article[1])
            assert row.text == " ".join(entities.unescape(re.sub(r"<[^>]+>", " ", text)).split())
