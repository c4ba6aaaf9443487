import time

from pyspark.sql import functions as F
from vaultweave.llm import extract

LONG = "This is a sentence of the kind that an article is made of, and it goes on for a while with all the words that one would expect."


def page(body):
    return f"<html><head><title>Site &amp; Title</title><style>p {{}}</style></head><body>{body}</body></html>"


def test_article_without_what_surrounds_it():
    body = f"""<header><h2>The site of all the news that you would ever want to read, and more of it than you can</h2></header>
    <nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">{LONG}</div><div id='cookie-notice'>{LONG}</div>
    <article><header><h1>A&nbsp;<i>ti</i>tle</h1></header><!-- {LONG} --><p>Short.<p><b>{LONG}<br>Next
       line &lt;b&gt;</p><script>var t = "</p>{LONG}";</script><ul class=tags><li><a href=x>tag one</a><li><a href=y>tag two</a></ul>
    <form><p>{LONG}</p><button>Send</button></form><aside>{LONG}</aside>End.</article>
    <section class="comments"><article><p>{LONG}</p></article></section><footer>&copy; {LONG}</footer>"""
    assert extract.main_text(page(body)) == f"A title Short. {LONG} Next line <b> End."


def test_page_without_article_element():
    body = f"""<div class="has-sidebar"><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li><li>All topics</li></ul>
    <div><h1>Heading</h1><p>{LONG}</p><p>Short one.</p><p>{LONG}</p></div>
    <ul><li>More</li><li><a href="/c">Three</a></li></ul></div>"""
    assert extract.main_text(page(body)) == f"Heading {LONG} Short one. {LONG}"
    assert extract.main_text("just text") == "just text"


def test_teasers_are_not_the_article():
    body = f"<div><p>{LONG}</p><p>{LONG}</p></div><div><article><a href=x>More to read</a></article><article><p>Soon.</p></article></div>"
    assert extract.main_text(page(body)) == f"{LONG} {LONG}"


def test_broken_markup_takes_time_in_proportion():
    started = time.monotonic()
    for part in ('<a b="', "<script ", "<script>", "<!--", "<a b='\"", "<div>", "<", "</p", "<nav><a ", "<p class=", "<article>", "&#", "<div class='"):
        extract.main_text(part * (2_000_000 // len(part)))
    extract.main_text("<div>" * 100_000 + "</span></nav></div>" * 100_000)
    assert time.monotonic() - started < 60


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "<article><p>Text</article>"), (3, "<article><p>Text</article>"), (4, "<p>" + "word " * 200_000)]
    frame = spark.createDataFrame(pages, "page_id long, html string").withColumn("text", F.lit("odd"))
    found = sorted((r["row"]["page_id"], r["row"]["text"], len(r["text"])) for r in extract.extracted(frame).collect())
    assert found == [(1, "odd", 0), (2, "odd", 0), (3, "odd", 4), (3, "odd", 4), (4, "odd", 999_999)]
    assert extract.extracted(frame.limit(0)).count() == 0
