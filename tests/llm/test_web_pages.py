from __future__ import annotations

import pytest

from leaklens.llm.web_pages import page_texts


@pytest.fixture(scope="module")
def read(spark):
    """Texts of pages given as (url, html); the last column clashes with a name that the operator uses itself."""

    def read(pages, **options):
        rows = [(i, url, html, f"h{i}") for i, (url, html) in enumerate(pages)]
        df = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string")
        out = page_texts(df, **options).collect()
        assert all(r.host == f"h{r.page_id}" for r in out)
        return [r.text for r in sorted(out, key=lambda r: r.page_id)]

    return read


def text_of(read, html):
    return read([("https://one.example/", html)])[0]


def test_article_without_furniture(read):
    html = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p><article>";</script></head><body class="with-sidebar">
    <header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="ad">Buy</div>
    <article><header><h1>Head &amp; <i>tail</i></h1></header><p>One<br>two&nbsp; three<p><b>Open <p>Next&#33; <!-- gone --> 1 &lt; 2
    <div class="share-box">Share</div><form>Mail <input></form><aside>Side</aside>last
    <section id="comments"><article><p>First!</article></section></article><p>After</p><footer>&copy;</footer>"""
    assert text_of(read, html) == "Head & tail\nOne two three\nOpen\nNext! 1 < 2\nlast"


@pytest.mark.parametrize("html", [None, "", " ", "<", "</p>", "<p", "<!--", "<script>x", "<article></article>", "<nav>a</nav>"])
def test_pages_without_text(read, html):
    assert text_of(read, html) in ("", "<")


def test_plain_text_and_very_long_pages(read):
    assert text_of(read, "a &amp b &am") == "a & b &am"
    assert text_of(read, "<div>" * 3000 + "deep" + "<p>x y </p>" * 50_000) == "deep" + "\nx y" * 50_000


def test_what_recurs_on_a_host_goes(read):
    # Made-up sites: boxes without telling names; only their recurrence gives them away.
    def page(i):
        return (
            f"<div><i>Offer {i}</i></div><article><h1>Title {i}</h1><p>Licence</p><p>Text {i}</p>"
            f"<div>Write to us</div><div>Own note {i}</div></article>"
        )

    def loose(i):
        return f"<div><div>We keep data</div><p>Story {i}</p><p>Licence</p></div>"

    pages = [("http://a.example/x", page(i)) for i in range(8)] + [("http://B.example:80/", loose(i)) for i in range(8)]
    got = read(pages)
    assert got[:8] == [f"Title {i}\nLicence\nText {i}\nOwn note {i}" for i in range(8)]
    assert got[8:] == [f"Story {i}\nLicence" for i in range(8)]
    # On hosts with few pages, and where all pages are copies, nothing can be told from recurrence.
    assert read([("http://c.example", loose(1))] * 20 + [(None, loose(2))]) == ["We keep data\nStory 1\nLicence"] * 20 + ["We keep data\nStory 2\nLicence"]
    assert read([("http://a.example/x", page(1))]) == ["Title 1\nLicence\nText 1\nWrite to us\nOwn note 1"]


def test_a_table_without_rows(spark):
    assert page_texts(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []
