"""Main text of made-up pages with every kind of clutter."""

import os
import re
from html import unescape

import pytest

from tarmac.llm.html_text import extract_text, main_text
from tarmac.llm.tables import read_table

LONG = "The ship went out to the sea and it was late in the day when the wind came from the north."
ITALIAN = "La nave uscì verso il mare aperto quando ormai era tardi e il vento soffiava forte da nord."
RUSSIAN = "Корабль вышел в открытое море поздно вечером, когда с севера подул сильный ветер и начался дождь."
CHINESE = "傍晚时分,船驶向大海,北方吹来强风,天空下起了大雨,船员们都回到了船舱里休息。"
CLUTTER = """<nav><a href="/">Home</a> the news</nav><header>Site of the day</header>
<div class="cookie-notice">We use cookies for the good of the site and this is a long text in the bar.</div>
<aside>Also in the news of the day it is warm and the sun is out for all to see.</aside><form>Name <input> <button>Go</button></form>
<div id="comments"><p>I liked the text and it was good to read for a while in the sun.</p></div>
<div class="ad">Buy the best of the shoes that are on the market for this and that.</div><footer>&copy; the site</footer>"""


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("plain", ""),
        (f"<body>{CLUTTER}<article><h1>Out &amp; back</h1><p>{LONG}<p>Late.<br>Very&nbsp;late.</article>{CLUTTER}</body>", f"Out & back {LONG} Late. Very late."),
        (f"<body>{CLUTTER}<div><h1>Title</h1>\n<p>{LONG}</p><p>So <b>it</b> w<i>as</i>.</p></div>{CLUTTER}", f"Title {LONG} So it was."),
        *((f"<body>{CLUTTER}<div><h1>A</h1><p>{t}</p><p>{t}</p></div>{CLUTTER}", f"A {t} {t}") for t in (ITALIAN, RUSSIAN, CHINESE)),
        (f"<body>{CLUTTER}<p>It rained all day.</p><p>We stayed at home.</p><p>Then the sun came out.</p>{CLUTTER}", "It rained all day. We stayed at home. Then the sun came out."),
        ("<article><p>Hm.</p></article>", "Hm."),
        (f"<article>{LONG} a < b <script>var t='</p>';</script><style>p{{}}</style><!-- {LONG} --> end", f"{LONG} a < b end"),
        (f'<ul><li><a title="a > b" href=x>One of the links</a></li></ul><p>{LONG}</p>', LONG),
        (f"<article><p>{LONG}</p><div class='comment'>{LONG}</div></article>", LONG),
        (f"<body><form action=/>{CLUTTER}<article><p>{LONG}</p></article>{CLUTTER}</form>", LONG),
        (f"<body><form action=/>{CLUTTER}<div><p>{LONG}</p><p>{LONG}</p></div></form>", f"{LONG} {LONG}"),
        *((f"<body><div class='{c}'>{CLUTTER}<div><p>{LONG}</p><p>{LONG}</p></div></div>", f"{LONG} {LONG}") for c in ("has-sidebar", "wide no-comments", "page with-sidebar", "sidebar-right")),
        (f"<body><div class='sidebar'><p>{LONG}</p><p>{LONG}</p></div><article>Short.</article>", "Short."),
    ],
)
def test_pages(html, text):
    assert main_text(html) == text


def test_null_long_and_empty(spark):
    df = spark.createDataFrame([(1, None, "c"), (2, "<article>" + "<p>word</p>" * 50_000, "c"), (2, "<" * 20_000 + "<a b='", None)], "page_id long, html string, text string")
    got = [(r.page_id, len(r.text)) for r in extract_text(df).collect()]
    assert got[:2] == [(1, 0), (2, 50_000 * 5 - 1)]
    assert extract_text(df.limit(0)).count() == 0


def test_whole_articles_are_found(spark):
    pages = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "pages")
    html = {r.page_id: r.html for r in pages.collect()}
    for r in extract_text(pages).collect():
        article = re.search("<article>(.*)</article>", html[r.page_id], re.S)[1]
        assert r.text == " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
