"""Main text of web pages by wrapper induction.

Pages of one host share a template. Each page is aligned with a guide page of its host by simple tree matching; a host
with very many pages is dealt out in slices, each with its own guide. Texts that most pages have in common with their guide belong
to the template, unless many pages have other texts in the same place; places where texts vary are slots, and the slots hold
the content. So an article that a host shows on half of its pages is still content. Slots in elements made for other ends (menus, footers, forms, adverts, reader
comments and the like) are left out, unless such an element holds the article or most of the text that varies. Where marked
articles hold most of the slots' text, only slots in them count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.dom import Node, align, parse
from lakeshelf.llm.text import small_batches
from lakeshelf.session import materialize

ASIDE_TAGS = frozenset("nav footer aside form dialog menu button select fieldset head".split())
# Names of elements made for other ends, alone or with a word for what they look like; "related-work" may head a section of an article.
ASIDE_NAMES = re.compile(r"(?:^|\s)(?:(?:site|page|main|top|left|right|post|entry|has|no)[_-])?"
                         r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|contentinfo|cookies?|disqus|footer|masthead|menu|nav\w*|newsletter|notices?|popup|"
                         r"promo\w*|related|search|share|sharing|sidebar|site-header|social|sponsor\w*|subscribe|toolbar|widget)"
                         r"(?:[_-](?:area|articles?|banner|bar|big|block|box|buttons?|container|content|form|inner|items?|left|links?|list|main|menu|notice|open|panel|"
                         r"posts?|right|section|small|stories|thread|top|widget|wrap(?:per)?|\d+))*(?=$|\s)")
LEAST_PAGES = 3
SAME_TEXT = 0.75
SLICE_PAGES = 256


class Element(NamedTuple):
    """An element of a page: the range of its texts, whether it marks an article, and whether it looks made for other ends."""

    start: int
    end: int
    article: bool
    aside: bool


def _read(node: Node, path: str, inside: bool, texts: list[tuple[str, str]], elements: list[Element]) -> None:
    """Add the texts below a node, with their paths, and the elements that hold them."""
    for child in node.children:
        if child.tag == "#":
            texts.append((path, child.text))
            continue
        start, article = len(texts), child.tag in ("article", "main") or child.names == "main"
        aside = child.tag in ASIDE_TAGS or (child.tag == "header" and not inside) or bool(child.names and ASIDE_NAMES.search(child.names))
        _read(child, f"{path}/{child.label}", inside or article, texts, elements)
        if len(texts) > start:
            elements.append(Element(start, len(texts), article, aside))


def main_text(page: str, template: frozenset[str]) -> str:
    """The content of a page, a line for each block. ``template`` has the paths and texts that its host repeats."""
    texts: list[tuple[str, str]] = []
    elements: list[Element] = []
    _read(parse(page), "", False, texts, elements)
    marked = {i for e in elements if e.article for i in range(e.start, e.end)}
    varies = [f"{path}\t{text}" not in template for path, text in texts]
    if not any(varies):  # the same page many times over: its article is content all the same
        varies = [i in marked for i in range(len(texts))]
    size = [0, *accumulate(len(text) * v for (_, text), v in zip(texts, varies, strict=True))]
    held = lambda e: size[e.end] - size[e.start]
    article = max((e for e in elements if e.article), key=held, default=None)

    # Tags and names such as "no-sidebar" may speak of the layout: they exclude neither the article nor most of what varies.
    off: set[int] = set()
    for e in elements:
        if e.aside and 2 * held(e) <= size[-1] and not (article and held(article) and e.start <= article.start and article.end <= e.end):
            off.update(range(e.start, e.end))
    slots = [i for i, v in enumerate(varies) if v and i not in off]
    # Marked articles come first if they hold most of the slots' text; teasers do not.
    first = [i for i in slots if i in marked]
    if 2 * sum(len(texts[i][1]) for i in first) >= sum(len(texts[i][1]) for i in slots):
        slots = first
    return "\n".join(texts[i][1] for i in slots)


def _host(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _dealt_by_host(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with their ``slice``, those of one host and slice together, and ``host, pages, slices`` for each host.

    Only a host with more than a ten-thousandth of all pages has several slices. There are at most ten thousand such
    hosts, so their list can go to all workers.
    """
    most = max(SLICE_PAGES, rows.count() // 10_000)
    hosts = rows.groupBy("host").agg(F.count("*").alias("pages")).withColumn("slices", F.ceil(F.col("pages") / most))
    large = F.broadcast(hosts.where(F.col("slices") > 1).select("host", "slices"))
    piece = F.coalesce(F.pmod(F.xxhash64("page_id", "html"), "slices"), F.lit(0))
    return rows.join(large, "host", "left").select(*rows.columns, piece.alias("slice")).repartition("host", "slice"), hosts


def _shared_texts(dealt: DataFrame, hosts: DataFrame) -> DataFrame:
    """``host, slice, template``: the texts with their paths that at least half of a host's pages (and three) share with the
    guide page of their slice, and nearly all pages that have a text in such a place."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tree = None, None
        for batch in small_batches(batches, "html"):
            votes: Counter = Counter()
            for host, piece, page in zip(*(batch[c].to_pylist() for c in ("host", "slice", "html")), strict=True):
                parsed = parse(page)
                if (host, piece) != last:
                    last, tree = (host, piece), parsed
                paths: dict[int, str] = {}
                for a, b in align(tree, parsed):
                    path = paths.setdefault(id(a), "")
                    for child in a.children:
                        paths[id(child)] = path if child.tag == "#" else f"{path}/{child.label}"
                    if a.text and a.text == b.text:
                        votes[host, path, a.text] += 1
                texts: list[tuple[str, str]] = []
                _read(parsed, "", False, texts, [])
                votes.update((host, path, None) for path in {path for path, _ in texts})
            hosts, paths, texts = zip(*votes, strict=True) if votes else ((), (), ())
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in (hosts, paths, texts)), pa.array(votes.values(), pa.int64())],
                                             names=["host", "path", "text", "n"])

    # All columns go along, so that Spark deals out the pages once for this and for the extraction.
    votes = dealt.sortWithinPartitions("host", "slice", "page_id").mapInArrow(vote, "host string, path string, text string, n long")
    votes = materialize(votes.groupBy("host", "path", "text").agg(F.sum("n").alias("n")), "votes")
    with_path = votes.where("text is null").select("host", "path", F.col("n").alias("with_path"))
    shared = (votes.where(F.col("text").isNotNull() & (F.col("n") >= LEAST_PAGES)).join(hosts, "host").where("2 * n >= pages")
              .join(with_path, ["host", "path"]).where(F.col("n") >= SAME_TEXT * F.col("with_path"))
              .select("host", "slices", F.concat_ws("\t", "path", "text").alias("place")))
    return (shared.groupBy("host", "slices").agg(F.collect_list("place").alias("template"))
            .select("host", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"), "template"))


def extract_main_text(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: ``page_id, url, text``.

    White space inside a block becomes one space, and blocks are joined by line breaks. Pages without content, and null
    or empty ones, have an empty text. Pages without a readable host share one template. Repeated rows and null
    identifiers get a row each; an empty table gives an empty result; further columns are ignored.
    """
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.coalesce(html_column, F.lit("")).alias("html"),
                        _host(url_column).alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            texts = [main_text(page, frozenset(template or ())) for page, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    dealt, hosts = _dealt_by_host(rows)
    return (dealt.join(_shared_texts(dealt, hosts), ["host", "slice"], "left").select("page_id", "url", "html", "template")
            .mapInArrow(extract, rows.select("page_id", "url").schema.add("text", "string")))
