"""Main text of web pages, by comparing each page with its nearest neighbour.

Pages of one site repeat their frame: menus, notices, footers.  Every page is
paired with the page of the same host whose URL path is nearest, passing over
copies of the same article under other URLs.  The two pages' text lines are aligned by their longest common subsequence, and lines that both
share are taken as frame and deleted.

Markup settles the lines about which it speaks plainly.  Lines inside an
``article`` or ``main`` element are text even where another page quotes them, and
elements that can only be frame (menus, footers, forms, adverts, comments) are
left out on every page, since their words may differ from page to page.  All
other lines are decided by the comparison.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.common import PAGES, shuffle_partitions
from tonality.sources.tables import read_table

# Elements whose content is never shown as text.
HIDDEN = {"script", "style", "head", "template", "noscript", "svg", "iframe", "object", "canvas"}
# Elements that may stand in a head; any other closes it.
HEAD_CONTENT = {"title", "meta", "link", "base", "script", "style", "template", "noscript"}
# Elements that hold a page's frame or controls.  Forms do too, unless one holds the page's text.
FRAME = {"nav", "footer", "aside", "button", "select", "menu", "dialog"}
# Words in class, id or role that mark an element as frame.
FRAME_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "contentinfo", "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation",
               "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social",
               "sponsored", "subscribe"}
MAIN = {"article", "main"}
# Elements that run on within a line; any other element begins and ends one.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Pages that share this part of their text are copies of one article.
COPY_SHARE = 0.9
TEXT_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])
_WORDS = regex.compile(r"[a-z]+")


class LineParser(HTMLParser):
    """Collects (line, inside main text) for all lines that are not plainly frame."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, bool, int]] = []
        self.forms = 0
        self.text_forms = {0}
        self.open: list[tuple[str, str]] = []
        self.inside = {"hidden": 0, "main": 0, "form": 0, "": 0}
        self.pieces: list[str] = []

    def end_line(self) -> None:
        line = " ".join("".join(self.pieces).split())
        if line:
            self.found.append((line, self.inside["main"] > 0, self.forms if self.inside["form"] else 0))
        self.pieces = []

    def lines(self) -> list[tuple[str, bool]]:
        """All lines but those of forms, unless a form holds the main element or most of the text."""
        sizes = Counter()
        for line, _, form in self.found:
            sizes[form] += len(line)
        kept = self.text_forms | {form for form, size in sizes.items() if 2 * size > sizes.total()}
        return [(line, main) for line, main, form in self.found if form in kept]

    def close_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_CONTENT:
            self.close_head()
        if tag not in INLINE:
            self.end_line()
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        named = {word for name, value in attrs if name in ("class", "id", "role")
                 for word in _WORDS.findall((value or "").lower())}
        in_main = self.inside["main"] > 0
        # Headings and sections of a text have names of their own, such as "related-work".
        frame_names = {word for name, value in attrs if name in ("class", "role")
                       for word in (value or "").lower().split()} if in_main else named
        if tag in HIDDEN or tag in FRAME or tag == "header" and not in_main \
                or tag not in MAIN and tag not in ("html", "body") and frame_names & FRAME_WORDS:
            kind = "hidden"
        elif tag in MAIN or "main" in named:
            kind = "main"
            if self.inside["form"]:
                self.text_forms.add(self.forms)
        elif tag == "form":
            kind = "form"
            self.forms += not self.inside["form"]
        else:
            kind = ""
        self.open.append((tag, kind))
        self.inside[kind] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        if any(tag == name for name, _ in self.open):
            while True:
                name, kind = self.open.pop()
                self.inside[kind] -= 1
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.close_head()
        if not self.inside["hidden"]:
            self.pieces.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """Text lines of a page in order, each with whether it lies in the main element."""
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines()


def _common_lengths(lines: np.ndarray, others: np.ndarray) -> np.ndarray:
    # Length of the longest common subsequence of all lines and each start of others.
    lengths = np.zeros(len(others) + 1, dtype=np.int32)
    for line in lines:
        lengths[1:] = np.maximum.accumulate(np.maximum(lengths[1:], lengths[:-1] + (others == line)))
    return lengths


def shared_lines(lines: np.ndarray, others: np.ndarray) -> list[int]:
    """Positions in ``lines`` of a longest common subsequence with ``others``, in linear memory."""
    if not len(lines) or not len(others):
        return []
    if len(lines) == 1:
        return [0] if (others == lines[0]).any() else []
    half = len(lines) // 2
    cut = int((_common_lengths(lines[:half], others)
               + _common_lengths(lines[half:][::-1], others[::-1])[::-1]).argmax())
    return shared_lines(lines[:half], others[:cut]) + [half + i for i in shared_lines(lines[half:], others[cut:])]


def main_text(lines: list[tuple[str, bool]], neighbour: list[tuple[str, bool]]) -> str:
    """Lines in the main element, and other lines that the neighbour doesn't share."""
    doubtful = [i for i, (_, main) in enumerate(lines) if not main]
    ours = np.array([hash(lines[i][0]) for i in doubtful], dtype=np.int64)
    theirs = np.array([hash(line) for line, main in neighbour if not main], dtype=np.int64)
    frame = {doubtful[k] for k in shared_lines(ours, theirs)}
    return "\n".join(line for i, (line, _) in enumerate(lines) if i not in frame)


def url_host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1), F.lit(""))


def are_copies(lines: list[tuple[str, bool]], others: list[tuple[str, bool]]) -> bool:
    """Whether two pages hold the same article: nearly all text of both stands in shared lines."""
    if lines == others:
        return True
    ours, theirs = Counter(line for line, _ in lines), Counter(line for line, _ in others)
    sizes = [sum(len(line) * n for line, n in bag.items()) for bag in (ours & theirs, ours, theirs)]
    return sizes[0] >= COPY_SHARE * max(sizes[1:])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Pages arrive in URL order.  Copies that follow each other wait together until
    # a page with another article, or another host, is known.
    def nearness(page: dict, other: dict | None) -> int:
        if other is None or other["host"] != page["host"] or are_copies(page["lines"], other["lines"]):
            return -1
        return len(os.path.commonprefix([page["path"], other["path"]]))

    def finish(before: dict | None, page: dict, after: dict | None) -> dict:
        to_before, to_after = nearness(page, before), nearness(page, after)
        near = before if to_before >= to_after else after
        neighbour = near["lines"] if max(to_before, to_after) >= 0 else []
        return {"page_id": page["page_id"], "url": page["url"], "text": main_text(page["lines"], neighbour)}

    before, copies = None, []
    for batch in batches:
        done = []
        for page in batch.to_pylist():
            page["lines"] = page_lines(page.pop("html"))
            if copies and page["lines"] == copies[0]["lines"]:
                page["lines"] = copies[0]["lines"]  # held once, however many copies wait
            if copies and (page["host"] != copies[0]["host"] or not are_copies(page["lines"], copies[0]["lines"])):
                done.extend(finish(before, copy, page) for copy in copies)
                before, copies = copies[-1], []
            copies.append(page)
        yield pa.RecordBatch.from_pylist(done, TEXT_SCHEMA)
    yield pa.RecordBatch.from_pylist([finish(before, copy, None) for copy in copies], TEXT_SCHEMA)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the main text of each page, its blocks joined by line ends.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored.  A null or
    empty page has empty text.  White space inside a block becomes one space.
    Pages without a URL count as one host.  A page whose host has no other
    article has no neighbour and loses no line to the comparison.  Pages are sorted by URL over
    all tasks, so a host of any size is spread; the first and last page of a task
    are compared with their neighbour inside it.  An empty table gives an empty
    result.
    """
    return (pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
            .repartitionByRange(shuffle_partitions(pages.sparkSession), "host", "path", "page_id")
            .sortWithinPartitions("host", "path", "page_id")
            .mapInArrow(_extract, "page_id bigint, url string, text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    return extract_text(read_table(spark, data_dir, PAGES)).withColumn("n_chars", F.length("text").cast("long"))
