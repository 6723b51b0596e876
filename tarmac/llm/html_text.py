"""Main text of web pages by two-pass block rules.

A page is cut into blocks at its block-level tags. The first pass decides the
blocks that are clear: link lists and anything inside menus, headers, footers,
side bars, notices, adverts, forms or reader comments are clutter; long blocks
with few links and running text (a fair share of stop words) are content. Short
or unclear blocks then take the label of the nearest decided block of their
section; a section without any decided block is content if it is an article.
A form, or a division with such a name, that holds most of the page's running
text is a wrapper around the page and no clutter itself.
On a page with neither an article nor running text in a language of the stop
words, length and links alone decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import read_table

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """the of and to in a is that it for on was be with as this by at are from or an not
    der die das und ist ein eine zu den von mit auf für im des dem nicht sich
    le la les de et un une du est que pour dans en sur pas au avec qui
    el los las y es por con una se del no su al lo como""".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select
    summary table tbody td tfoot th thead title tr ul""".split()
)
#: Elements whose text is never shown or never belongs to the article.
HIDDEN_TAGS = frozenset("head script style noscript template textarea select button iframe object svg canvas".split())
CLUTTER_TAGS = frozenset("nav footer aside form header menu dialog".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Names that say what a page has or lacks, such as has-sidebar or no-comments, are left out.
CLUTTER_NAMES = re.compile(
    r"(?:^|(?<!\bhas)(?<!\bno)(?<!\bwith)(?<!\bwithout)[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav\w*|"
    r"newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.I,
)
#: Names whose elements are clutter even where they hold more text than the article.
FOREIGN_NAMES = re.compile(r"comment|disqus|repl(?:y|ies)|cookie|consent|popup|related|newsletter", re.I)
CLUTTER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title)\b(?P<rawattr>[^>]*)>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attr>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>"
    r"|[^<]+|<",
    re.S | re.I,
)
#: Characters of scripts that put no spaces between words (Thai to Khmer, Japanese, Chinese); about two make a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")
_NAMES = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)


@dataclass
class Block:
    """Text between two block-level tags; ``inside`` numbers the wrappers it lies in that may be clutter."""

    section: int
    clutter: bool
    inside: tuple[int, ...] = ()
    text: list[str] = field(default_factory=list)
    linked: int = 0


def _clutter(tag: str, attributes: str, in_article: bool) -> str:
    """``yes``, ``no``, or ``maybe`` for an element that is clutter unless the page lies in it."""
    found = "no"
    if tag == "form":
        found = "maybe"
    elif tag in CLUTTER_TAGS and not (tag == "header" and in_article):
        return "yes"
    for name, *values in _NAMES.findall(attributes) if attributes else ():
        value, name = next((v for v in values if v), ""), name.lower()
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return "yes"
        if name == "role" and value.lower() in CLUTTER_ROLES:
            if value.lower() != "form":
                return "yes"
            found = "maybe"
        if name in ("class", "id") and tag not in ("html", "body", "article", "main") and CLUTTER_NAMES.search(value):
            if tag not in ("div", "section", "form", "td") or FOREIGN_NAMES.search(value):
                return "yes"
            found = "maybe"
    return found


def page_blocks(html: str) -> tuple[list[Block], set[int]]:
    """The blocks of a page in order, and the numbers of the sections that are articles."""
    stack: list[tuple[str, bool, bool, int, tuple[int, ...]]] = []  # tag, hidden, clutter, section, wrappers
    blocks, articles, sections, links, wrappers = [Block(0, False)], set(), 0, 0, 0
    for token in _TOKEN.finditer(html):
        tag = token["tag"]
        hidden, clutter, section, inside = stack[-1][1:] if stack else (False, False, 0, ())
        if tag is None:
            part = token[0]
            if part[0] == "<" and len(part) > 1 or hidden:
                continue
            part = unescape(part)
            blocks[-1].text.append(part)
            if links:
                blocks[-1].linked += len(part.strip())
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if token["end"] else 1
        elif tag == "br":
            blocks[-1].text.append(" ")
        if token["end"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID_TAGS and tag not in ("p", "li", "a", "b", "i", "em", "strong", "span") or _NAMES.search(token["attr"]) and tag not in VOID_TAGS:
            if tag in ("p", "li") and stack and stack[-1][0] == tag:
                stack.pop()
                hidden, clutter, section, inside = stack[-1][1:] if stack else (False, False, 0, ())
            if tag in ARTICLE_TAGS:
                sections += 1
                section = sections
                articles.add(section)
            found = _clutter(tag, token["attr"], section in articles)
            if found == "maybe" and section not in articles and len(inside) < 8:  # what lies deeper is no wrapper of the page
                wrappers += 1
                inside = (*inside, wrappers)
            clutter = clutter or found == "yes" or found == "maybe" and wrappers not in inside
            stack.append((tag, hidden or tag in HIDDEN_TAGS, clutter, section, inside))
        if tag in BLOCK_TAGS:
            links = 0
            _, _, clutter, section, inside = stack[-1] if stack else ("", False, False, 0, ())
            if blocks[-1].text:
                blocks.append(Block(section, clutter, inside))
            else:
                blocks[-1] = Block(section, clutter, inside)
    _settle_wrappers(blocks, articles)
    return blocks, articles


def _settle_wrappers(blocks: list[Block], articles: set[int], long_words: int = 12) -> None:
    """Mark the blocks in forms and named divisions as clutter, unless these hold every article and most of the running text."""
    if not any(b.inside for b in blocks):
        return
    total, held, articles_held, n_articles = 0, Counter(), Counter(), 0
    for b in blocks:
        text = "".join(b.text)
        words = len(text.split()) + len(_UNSPACED.findall(text)) // 2
        if not b.clutter and words >= long_words and 2 * b.linked <= len(text):
            total += words
            held.update(dict.fromkeys(b.inside, words))
        if b.section in articles and words and not b.clutter:
            n_articles += 1
            articles_held.update(b.inside)
    for b in blocks:
        b.clutter = b.clutter or any(2 * held[k] <= total or articles_held[k] < n_articles for k in b.inside)


def main_text(html: str, long_words: int = 12, stop_share: float = 0.15, link_share: float = 0.5) -> str:
    """The content blocks of a page, each with single spaces, joined by one space."""
    blocks, articles = page_blocks(html)
    kept: list[tuple[int, str]] = []
    labels: list[bool | None] = []
    for block in blocks:
        words = "".join(block.text).split()
        if not words:
            continue
        text = " ".join(words)
        if block.clutter or block.linked > link_share * len(text) and block.section not in articles:
            label = False
        elif len(words) >= long_words and sum(w.lower() in STOP_WORDS for w in words) >= stop_share * len(words):
            label = True
        else:
            label = None
        kept.append((-1 if block.clutter else block.section, text))
        labels.append(label)
    if True not in labels and not any(section in articles for section, _ in kept):
        sizes = {i: len(text.split()) + len(_UNSPACED.findall(text)) // 2 for i, (_, text) in enumerate(kept) if labels[i] is None}
        long = [i for i, n in sizes.items() if n >= long_words]
        for i in long or (sizes if sum(sizes.values()) >= long_words else ()):
            labels[i] = True
    return " ".join(text for (_, text), good in zip(kept, _settled(kept, labels, articles)) if good)


def _settled(blocks: list[tuple[int, str]], labels: list[bool | None], articles: set[int]) -> list[bool]:
    """Give undecided blocks the label of the nearest decided one of their section; content wins a tie."""
    nearest: list[list[tuple[int, bool] | None]] = []
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        seen: dict[int, tuple[int, bool]] = {}
        side: list[tuple[int, bool] | None] = [None] * len(labels)
        for i in order:
            if labels[i] is not None:
                seen[blocks[i][0]] = (i, labels[i])
            side[i] = seen.get(blocks[i][0])
        nearest.append(side)
    out = []
    for i, (before, after) in enumerate(zip(*nearest)):
        near = [x for x in (before, after) if x]
        if not near:
            out.append(blocks[i][0] in articles)
            continue
        gap = min(abs(x[0] - i) for x in near)
        out.append(any(x[1] for x in near if abs(x[0] - i) == gap))
    return out


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Add the main text of every page as ``text`` to its id and url.

    One row per page: ``page_id, url, text``. Null or empty html, and pages
    without content, give the empty text; broken or unclosed markup is read as
    far as it goes. Rows may repeat; other columns are ignored.
    """
    url = F.col("url").cast("string") if "url" in pages.columns else F.lit(None).cast("string")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), url.alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(text, pa.string())], ["page_id", "url", "text"])

    return rows.mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages`` with its length in characters."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
