"""Article extraction from pages made up for the tests, and from all pages of the table."""

import html as html_lib
import re
import time

import pytest
from pyspark.sql import functions as F

from lakekit.llm import html_text, queries

PAGES = [
    # Without landmarks: the paragraphs' path decides, and their heading comes along.
    ('<body><div class="top"><a href=1>Home</a> <a>News</a></div><h1>Big title</h1><div><p>First para, long '
     'enough; it has punctuation. Yes.</p><p>Short.<br>Two</p><ul><li>item one, text<li>two</ul></div>'
     '<div id="comments"><p>I like this, a lot. Really, truly.</p></div><div><a>More</a><a>Links</a></div>',
     "Big title\nFirst para, long enough; it has punctuation. Yes.\nShort. Two\nitem one, text\ntwo"),
    ("<header>Site</header><main><h1>T</h1><p>a &lt; b &amp;&nbsp;c</p><form><p>mail</p></form>"
     "<table><tr><td>x<td>y</table></main><footer>f</footer>", "T\na < b & c\nx\ny"),
    ('<article><p><b>Open tags.<br><p>Next <a href="#">link</a> here.<div class="cookie-notice">We use '
     "cookies.</div></article>", "Open tags.\nNext link here."),
    ('<script>var t = "</p><article>";</script><p>only text</p>', "only text"),
    ('<article></article><div class="ad">ad</div>', ""), ("plain text only", "plain text only"),
    ("<p>", ""), ("", ""), (None, ""), ("<p>" * 3000 + "deep", "deep"),
]


PARAGRAPH = "A sentence with a comma, and more of it to read. " * 4
ITEM = "One long entry, with many marks; and so on. " * 11
ARTICLE = "\n".join([PARAGRAPH.strip()] * 3)
PAGES += [
    ("<p>a, b.</p><![foo[x]]><p>c, d.</p><![endif]>", "a, b.\nc, d."), ("<p>a, b.</p><!-- never closed <p>c", "a, b."),
    (f'<div class="text">{f"<p>{PARAGRAPH}</p>" * 3}</div><div class="comments"><article><p>Nice, I think.</p></article></div>', ARTICLE),
    (f'<div class="has-sidebar"><article>{f"<p>{PARAGRAPH}</p>" * 3}</article><div class="sidebar-left">x, y.</div></div>', ARTICLE),
    (f"<article></article><div>{f'<p>{PARAGRAPH}</p>' * 3}</div>", ARTICLE),
    (f"<div>{f'<p>{PARAGRAPH}</p>' * 10}</div><ul>{f'<li>{ITEM}</li>' * 5}</ul>",
     "\n".join([PARAGRAPH.strip()] * 10 + [ITEM.strip()] * 5)),
]


@pytest.mark.parametrize("page,text", PAGES)
def test_pages(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("tag", ["<span>", "<div>", "<a>", "</b>", "<p><i>", "<ul><li>"])
def test_time_grows_with_the_length(tag):
    def seconds(count):
        page = f"{tag}word, " * count
        start = time.process_time()
        assert html_text.main_text(page) or tag == "<a>"
        return time.process_time() - start

    seconds(100)
    assert min(seconds(40_000) for _ in range(2)) < 40 * max(0.01, min(seconds(4_000) for _ in range(3)))


def test_column_keeps_rows_and_clashing_names(spark):
    pages = spark.createDataFrame([(1, "x", p) for p, _ in PAGES] * 2, "page_id long, text string, html string")
    out = pages.withColumn("text", html_text.article_text(F.col("html"))).collect()
    assert [r.text for r in out] == [text for _, text in PAGES] * 2
    assert pages.limit(0).select(html_text.article_text(F.col("html"))).count() == 0


def test_all_pages(spark, sf01):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    out = queries.page_texts(spark, sf01).collect()
    assert len(out) == len(pages)
    for r in out:  # these pages hold headings and paragraphs in one article element
        article = re.search(r"<article>(.*?)(?:</article>|$)", pages[r.page_id] or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", article[1] if article else "")
        lines = [" ".join(html_lib.unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in blocks]
        assert r.text == "\n".join(line for line in lines if line)
        assert r.n_chars == len(r.text)
