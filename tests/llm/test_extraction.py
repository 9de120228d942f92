"""Main text of made-up pages with the usual surroundings."""

from pyspark.sql import functions as F

from panelcast.llm.extraction import extract, main_text

LONG = "A sentence, with commas, that goes on for a while, as prose in articles does, and then some more of it."
MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"


def blocks(html):
    return main_text(html).split("\n\n")


def test_article_without_its_surroundings():
    html = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <header>Site name</header>{MENU}<!-- note --><div class="ad">{LONG}</div><div class="cookie-notice">We use cookies</div>
    <article><h1>Head &amp; line</h1><p><b>First   bit<br>goes on.<p>{LONG}</p><p>Short.</p>
    <form><input><label>Mail</label><button>Go</button></form><ul><li>One<li>Two</ul>
    <div class="comments"><p>{LONG} A reader.</p></div></article>
    <aside><p>{LONG}</p></aside><footer>&copy; us</footer></body></html>"""
    assert blocks(html) == ["Head & line", "First bit goes on.", LONG, "Short.", "One", "Two"]


def test_container_without_an_article_element():
    html = f"""<body><div id="menu"><a href=1>{LONG}</a></div><div class="page"><h1>Title</h1><div class="body"><p>{LONG}</p>
    <p>{LONG}</p><p>End</p></div><div class="related"><p>{LONG}</p></div></div><div id=footer><p>Imprint</p></div></body>"""
    assert blocks(html) == ["Title", LONG, LONG, "End"]


def test_names_that_tell_of_the_layout():
    side = f"<div class='sidebar'><p>{LONG}</p></div><div id='comments'><p>{LONG} A reader.</p></div>"
    article = f"<header class='entry-header'><h1>Title</h1></header><p>{LONG}</p><p>{LONG}</p>"
    assert blocks(f"<body><div class='content has-sidebar'><article>{article}</article>{side}</div></body>") == ["Title", LONG, LONG]
    assert blocks(f"<div class='content has-sidebar'><div><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div>{side}</div>") == [LONG] * 3


def test_head_without_an_end_tag():
    for start in ("<body>", "", "<div>"):
        assert blocks(f"<html><head><title>T</title><meta charset=utf-8>{start}<p>{LONG}</p>") == [LONG]
    assert blocks(f"<head><title>T</title>{LONG}") == [LONG]


def test_odd_pages(spark):
    assert main_text(None) == main_text("") == main_text("<p> </p>") == main_text("<script>x") == ""
    assert main_text("plain text") == "plain text"
    assert main_text("<div>" * 3000 + LONG) == LONG
    pages = spark.createDataFrame([(None, 1), ("<p>a&eacute;</p>", 2)], "html string, text int")
    assert [r[0] for r in pages.select(extract(F.col("html"))).collect()] == ["", "aé"]


def test_inline_text_of_an_article_stays():
    code = "<code>x = 1 <span class='hljs-comment'># one</span></code>"
    link = "see <a class='related-link' href='/a'>the other part</a>"
    html = f"<article><p>{LONG}</p><p>{code} and {link}<span class='ad'>Buy now</span>.</p><p>{LONG}</p></article>"
    assert blocks(html) == [LONG, "x = 1 # one and see the other part.", LONG]
