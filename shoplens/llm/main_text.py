"""The main text of web pages, without what surrounds it.

Elements that by their name, class, id or role hold menus, adverts, notices, forms or comments are
left out. If a page marks its article, all other text of the article is taken. If it does not, the
site's other pages decide: a text that nearly all of them hold is the site's template, the rest is content.

Every text is counted by site, and tasks add up what they count before anything is sent. So a site
may have any number of pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import arrow_schema, map_batches, slices, table
from shoplens.sources.sinks import saved

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|(?P<text>[^<]+|<)", re.DOTALL | re.IGNORECASE)
_LABEL = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements that stay inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
#: Elements, and words in class, id and role, that hold something other than the article.
OTHER_ELEMENTS = frozenset("aside button dialog footer form head header menu nav select".split())
OTHER_LABELS = frozenset(
    "ad ads advert adverts advertisement alertdialog banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice notices popup promo promotion related reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
#: Before such a word these say how a page is laid out, not what an element holds.
_LAYOUT = frozenset("has no with without".split())
#: Next to such a word these can mean either: a left sidebar, or a page that has its sidebar on the left.
_STATES = frozenset("active closed collapsed disabled enabled expanded fixed hidden left off on open right sticky top visible".split())
#: Inside an article, the id of these is made from their title.
_TITLED = frozenset("h1 h2 h3 h4 h5 h6 section".split())
#: Elements that hold sentences. Whatever stands inside a line of theirs belongs to the sentence.
_SENTENCES = frozenset("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
#: How sure it is that an element holds something other than the article.
NO, MAYBE, YES = range(3)
#: A text is template if at least this share of the site's pages hold it.
TEMPLATE_SHARE = 0.9
_COUNTED_AT_ONCE = 400_000


@dataclass
class Block:
    """A block of text; ``main`` if it lies in the page's article, ``doubtful`` if perhaps in a menu or the like."""
    text: str
    main: bool
    doubtful: bool = False


def _holds_other(name: str, attributes: str, in_main: bool) -> int:
    if name in ("html", "body", "main") or name in MAIN and not attributes:
        return NO
    if name in OTHER_ELEMENTS and not (name == "header" and in_main):
        return YES
    found = NO
    for kind, *values in _LABEL.findall(attributes) if attributes else ():
        is_id = kind.lower() == "id"
        if is_id and (name in MAIN or in_main and name in _TITLED):
            continue
        for label in "".join(values).lower().split():
            if label in OTHER_LABELS:
                return YES
            words = re.split(r"[-_]+", label)
            if not OTHER_LABELS & {words[0], words[-1]} or _LAYOUT & set(words):
                continue
            if in_main and (is_id or words[-1] == "header"):  # made from a title, or the head of the article
                continue
            if not _STATES & set(words):
                return YES
            found = NO if name in MAIN else MAYBE
    return found


def read_page(html: str) -> list[Block]:
    """The blocks of a page outside menus and the like.

    Elements that are never closed end with the element around them, a paragraph also where the
    next block begins.
    """
    blocks: list[Block] = []
    line: list[str] = []
    open_elements: list[tuple[str, int, bool]] = []  # name, inside something else, inside the article
    other, main = NO, False

    def end_block() -> None:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text and other != YES:
            blocks.append(Block(text, main, other == MAYBE))

    for token in _TOKEN.finditer(html):
        if token["text"]:
            line.append(token["text"])
            continue
        if not token["name"]:
            continue
        name, attributes = token["name"].lower(), token["attributes"]
        if name in INLINE and (token["end"] or not attributes or any(x.strip() for x in line)
                               or open_elements and open_elements[-1][0] in _SENTENCES
                               or not _holds_other(name, attributes, main)):
            if name == "br":
                line.append(" ")
            if not (token["end"] and any(name == x[0] for x in open_elements)):
                continue
        end_block()
        if token["end"]:
            at = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == name), None)
            if at is not None:
                del open_elements[at:]
        else:
            if open_elements and open_elements[-1][0] == "p":
                open_elements.pop()
            other, main = open_elements[-1][1:] if open_elements else (NO, False)
            if name not in VOID and not attributes.endswith("/"):
                own = _holds_other(name, attributes, main)
                if name in MAIN and own == NO and other == MAYBE:
                    other = NO  # what is around the article is its page
                other = max(other, own)
                open_elements.append((name, other, main or name in MAIN and other == NO))
        other, main = open_elements[-1][1:] if open_elements else (NO, False)
    end_block()
    return blocks


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one a line. Without a marked article: all blocks not in ``template``, or
    all blocks if nothing else is left. Doubtful blocks count only where there are no others."""
    blocks = read_page(html)
    blocks = [b for b in blocks if not b.doubtful] or blocks
    found = [b for b in blocks if b.main] or [b for b in blocks if digest(b.text) not in template] or blocks
    return "\n".join(b.text for b in found)


def site_templates(pages: DataFrame) -> DataFrame:
    """``site`` and ``template``: digests of the texts that nearly all of the site's pages hold.

    A site with fewer other texts than such ones holds copies of one page; it has no template.
    """
    schema = arrow_schema("site string, text long, n long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            sites, texts = zip(*counts)
            return pa.RecordBatch.from_arrays([pa.array(sites, pa.string()), pa.array(texts, pa.int64()),
                                               pa.array(counts.values(), pa.int64())], schema=schema)
        counts: Counter[tuple[str, int | None]] = Counter()
        for batch in slices(batches, "html"):
            for site, html in zip(batch["site"].to_pylist(), batch["html"].to_pylist()):
                counts[site, None] += 1  # the page itself
                counts.update({(site, digest(b.text)) for b in read_page(html)})
            if len(counts) > _COUNTED_AT_ONCE:
                yield rows()
                counts = Counter()
        if counts:
            yield rows()

    counted = saved(pages.select("site", "html").mapInArrow(count, "site string, text long, n long")
                    .groupBy("site", "text").agg(F.sum("n").alias("n")), "page-texts")
    sites = counted.groupBy("site").agg(F.max(F.when(F.col("text").isNull(), F.col("n"))).alias("pages"),
                                        F.count("text").alias("texts"))
    return (counted.filter("text IS NOT NULL AND n > 1").join(sites.filter("pages > 1"), "site")
            .filter(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
            .groupBy("site").agg(F.collect_list("text").alias("template"), F.max("texts").alias("texts"))
            .filter(F.col("texts") >= 2 * F.size("template")).select("site", "template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    White space inside a block becomes one space; blocks are joined by a line break. Null html gives
    an empty text. Pages without a host in their ``url`` count as one site.
    """
    site = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("text"), site.alias("site"))
    found = saved(site_templates(rows.withColumnRenamed("text", "html")), "site-templates")

    def each(batch: pa.RecordBatch) -> dict:
        texts = [main_text(html, frozenset(template or ()))
                 for html, template in zip(batch["text"].to_pylist(), batch["template"].to_pylist())]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]}

    return map_batches(rows.join(found, "site", "left").select("page_id", "url", "text", "template"),
                       "page_id long, url string, text string, n_chars long", each)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of the ``pages`` table."""
    return extract_main_text(table(spark, folder, "pages"))
