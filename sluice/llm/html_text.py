"""Main text of web pages, without the template of their site.

Menus, notices and other template parts look the same on many pages of a host, whatever
they are called.  Every element's subtree is hashed, and Spark counts for each host on how
many different pages a subtree occurs; subtrees that recur on a large share of them are deleted.  Elements whose
name or class says that they are no article text (navigation, forms, comments, adverts,
headers outside an article) go as well.  Prose inside an article, such as a quoted passage, stays even if it recurs.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.storage import saved

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PROSE = frozenset("address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
BLOCKS = PROSE | frozenset("article aside body details div dl fieldset figure footer form header hr html main nav ol section summary table tbody tfoot thead tr ul".split())
NO_TEXT = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
#: A class, id or role marks a part outside the article if all its words are among these and the plain ones below.
NO_TEXT_WORDS = frozenset("""
ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies disclaimer discussion disqus footer gdpr menu modal nav navbar navigation newsletter notice popup promo
promoted recommendations related replies reply search share sharing sidebar signup social sponsor sponsored subscribe
toolbar widget widgets
""".split())
PLAIN_WORDS = frozenset("area bar block bottom box container global items left links list main page primary right secondary section site slot top wrapper".split())
#: Start tags that end open items of the same kind; every block ends an open paragraph.
CLOSES = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p")}
MASK = (1 << 63) - 1


def outside_article(name: str) -> bool:
    """Whether a class, id or role such as ``site-nav`` names a part outside the article; ``has-sidebar`` doesn't."""
    words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
    return not words.isdisjoint(NO_TEXT_WORDS) and words <= NO_TEXT_WORDS | PLAIN_WORDS


class _Hidden:
    """An element whose text isn't part of the article, unless it turns out to hold the article."""

    __slots__ = ("above", "form", "holds_article", "shut")

    def __init__(self, above: _Hidden | None, form: bool):
        self.above, self.form, self.holds_article, self.shut = above, form, False, True


class _Element:
    __slots__ = ("tag", "key", "hash", "hidden", "article", "first", "plain")

    def __init__(self, tag: str, key: str, hidden: _Hidden | None, article: bool, first: int):
        self.tag, self.key, self.hidden, self.article, self.first = tag, key, hidden, article, first
        self.hash, self.plain = 7, True


class _Block:
    __slots__ = ("text", "hidden", "article", "unlinked")

    def __init__(self, text: str, hidden: _Hidden | None, article: bool, unlinked: int):
        self.text, self.hidden, self.article, self.unlinked = text, hidden, article, unlinked


class PageParser(HTMLParser):
    """Collects text blocks in page order and the hash and span of every element's subtree.

    Tags are closed by looking up where their kind is open, so that pages of many unclosed tags take no longer than others.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", "", None, False, 0)]
        self.depths: dict[str, list[int]] = {}  # where each tag is open
        self.open_blocks = [0]
        self.hidden: list[_Hidden] = []
        self.blocks: list[_Block] = []
        self.subtrees: list[tuple[int, int, int]] = []  # hash, first block, end block
        self.parts: list[str] = []
        self.unlinked = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            top = self.open[-1]
            self.blocks.append(_Block(text, top.hidden, top.article, self.unlinked))
        self.parts, self.unlinked = [], 0

    def _pop(self) -> None:
        done = self.open[-1]
        above = self.open[-2]
        if done.tag in BLOCKS or done.hidden is not above.hidden:
            self._end_block()
        self.open.pop()
        self.depths[done.tag].pop()
        if done.tag in BLOCKS:
            self.open_blocks.pop()
        if done.hidden is not above.hidden and above.hidden and done.hidden.holds_article:
            above.hidden.holds_article = True
        value = zlib.crc32(f"{done.tag} {done.key}".encode("utf-8", "replace"), done.hash & 0xFFFFFFFF) | (done.hash & ~0xFFFFFFFF)
        above.hash = (above.hash * 1_000_003 + value) & MASK
        if done.tag in BLOCKS:
            above.plain = False
        prose = done.article and (done.tag in PROSE or (done.plain and not done.key))
        if done.tag in BLOCKS and done.tag not in ("html", "body", "main", "article") and not prose and len(self.blocks) > done.first:
            self.subtrees.append((value, done.first, len(self.blocks)))

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            self._pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            if tag != "wbr":
                self.parts.append(" ")
            return
        if tag in BLOCKS:
            ends = CLOSES.get(tag, ("p",))
            while self.open[self.open_blocks[-1]].tag in ends:
                self._close(self.open_blocks[-1])
        if tag in BLOCKS or tag in NO_TEXT:
            self._end_block()
        above = self.open[-1]
        names = [name for k, v in attrs if k in ("class", "id", "role") and v for name in v.split()]
        in_code = self.depths.get("pre") or self.depths.get("code")
        marked = tag not in ("html", "body", "main") and not in_code and (any(map(outside_article, names)) or any(k == "hidden" for k, _ in attrs))
        hidden = above.hidden
        if tag in NO_TEXT or marked or (tag == "header" and not above.article):
            self._end_block()
            hidden = _Hidden(above.hidden, tag == "form" and not marked)
            self.hidden.append(hidden)
        if tag in ("article", "main") and hidden:
            hidden.holds_article = True
        if tag in BLOCKS:
            self.open_blocks.append(len(self.open))
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append(_Element(tag, " ".join(names), hidden, above.article or tag in ("article", "main"), len(self.blocks)))

    def handle_endtag(self, tag: str) -> None:
        depths = self.depths.get(tag)
        # a stray end tag doesn't close blocks around it
        if depths and (tag in BLOCKS or depths[-1] > self.open_blocks[-1]):
            self._close(depths[-1])

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if not self.depths.get("a"):
            self.unlinked += len(data)
        top = self.open[-1]
        top.hash = (top.hash * 1_000_003 + zlib.crc32(data.encode("utf-8", "replace"))) & MASK

    def finish(self, html: str) -> PageParser:
        self.feed(html)
        self.close()
        self._close(1)
        self._end_block()
        return self

    def main_blocks(self, template: set[int] = frozenset()) -> list[bool]:
        """Which blocks are article text, given the hashes of the subtrees that are the site's template.

        Hidden parts that hold the page's only article, and a form around most of its text, are
        no longer hidden.  Articles are preferred to the text around them unless most of it, links aside, lies outside.
        """
        changes = [0] * (len(self.blocks) + 1)
        for value, first, end in self.subtrees:
            if value in template:
                changes[first] += 1
                changes[end] -= 1
        here = [not covered for covered in accumulate(changes[:-1])]

        def visible() -> list[bool]:
            return [kept and not (block.hidden and block.hidden.shut) for kept, block in zip(here, self.blocks)]

        def size(kept: list[bool], article: bool) -> int:
            return sum(block.unlinked for block, k in zip(self.blocks, kept) if k and block.article == article)

        def opened(unlock) -> list[bool]:
            for part in self.hidden:  # outer ones come first
                part.shut = not unlock(part) or (part.above is not None and part.above.shut)
            return visible()

        shown = visible()
        if not any(k and block.article for k, block in zip(shown, self.blocks)):
            if any(part.holds_article for part in self.hidden):
                shown = opened(lambda part: part.holds_article)
            elif any(part.form for part in self.hidden):
                with_forms = opened(lambda part: part.form)
                if size(with_forms, False) > 2 * size(shown, False):
                    shown = with_forms
        inside = size(shown, True)
        return [k and block.article for k, block in zip(shown, self.blocks)] if inside and inside >= size(shown, False) else shown


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every page's subtrees, whether they hold article text, and a hash of its whole article text; a null subtree stands for the page."""
    for batch in batches:
        rows = []
        for page, host, html in zip(*(c.to_pylist() for c in batch.columns)):
            parser = PageParser().finish(html or "")
            main = parser.main_blocks()
            text = "\n".join(b.text for b, kept in zip(parser.blocks, main) if kept)
            before = [0, *accumulate(main)]
            content = zlib.crc32(text.encode("utf-8", "replace")) << 31 ^ len(text)
            rows.append((page, host, content, None, False))
            rows += [(page, host, content, value, before[end] > before[first]) for value, first, end in dict.fromkeys(parser.subtrees)]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], batch.schema.field(0).type), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.bool_())],
            ["page", "host", "content", "subtree", "shown"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            parser = PageParser().finish(html or "")
            kept = parser.main_blocks(set(template or ()))
            texts.append("\n".join(b.text for b, keep in zip(parser.blocks, kept) if keep))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page", "url", "text"])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_pages: int = 10, min_share: float = 0.25) -> DataFrame:
    """The id and URL columns, ``text`` and ``n_chars`` (its code points) for every page.

    White space inside a block becomes one space; blocks are joined by a line break.  A
    subtree counts as template when it occurs on at least ``min_pages`` pages of a host and on
    at least ``min_share`` of them, so what a few pages of a large host share stays; pages with
    the same article text count once.  Null and empty pages have an empty text; pages with a null or odd URL share
    one host.  Rows that repeat an id lose the templates of all of them.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col).cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"), host.alias("host"))
    page_type = rows.schema["page"]
    schema = T.StructType([page_type, T.StructField("host", T.StringType()), T.StructField("content", T.LongType()), T.StructField("subtree", T.LongType()), T.StructField("shown", T.BooleanType())])
    subtrees = saved(rows.select("page", "host", "html").mapInArrow(_subtrees, schema), "subtrees")
    hosts = subtrees.where(F.col("subtree").isNull()).select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    recurring = subtrees.where(F.col("subtree").isNotNull()).select("host", "subtree", "content").distinct().groupBy("host", "subtree").count().where(F.col("count") >= min_pages)
    recurring = recurring.join(hosts, "host").where(F.col("count") >= F.col("pages") * min_share).select("host", "subtree")
    on_page = saved(
        subtrees.where("shown").join(recurring, ["host", "subtree"]).groupBy("page").agg(F.collect_set("subtree").alias("template")), "templates")
    out = T.StructType([page_type, rows.schema["url"], T.StructField("text", T.StringType())])
    texts = rows.join(on_page, "page", "left").select("page", "url", "html", "template").mapInArrow(_texts, out)
    return texts.select(F.col("page").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
