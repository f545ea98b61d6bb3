"""The main text of web pages, by what the pages of one host have in common.

Pages of a host come from a few templates.  The most frequent layout of a host
serves as its wrapper; the document tree of every page is aligned with it by
simple tree matching, so that each block of text has a place in the wrapper.  A
text that stands at the same place on most pages is part of the template; what
varies is content.

Menus, adverts or comments can vary from page to page too.  Elements whose name,
role or class says that they are not the article are therefore left out as well,
and where a page has an article element, only that counts.

Rules for odd rows: a null or empty page has no text; a page without a host is
compared with the others that have none; copies of a page count once, so that a
page that is often repeated does not become a template; hosts with fewer than
``MIN_PAGES`` different pages are judged by names alone; an empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import chunks
from tidewater.llm.storage import stored

MIN_PAGES = 8
TEMPLATE_SHARE = 0.8
LINK_SHARE = 0.5
MAX_DEPTH = 100

# Elements without content of their own.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line of text; all others begin and end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# Elements that never belong to an article's text.
_OTHER = frozenset(
    "aside button canvas datalist dialog embed footer form iframe menu nav noscript object script select style svg template textarea title".split()
)
# Words in a class, id or role that say the same.
_OTHER_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "footer login menu modal nav navbar navigation newsletter notice notices popup promo related search share sharing sidebar social sponsored subscribe".split()
)
# Classes that only say what a page has or allows, as in "has-sidebar" or "comments-open".
_STATES = re.compile(r"\b(has|with|without|no)-[\w-]+|[\w-]+-(open|closed|enabled|disabled)\b")
_ARTICLE = frozenset(["article", "main"])
# An open element on the left ends where one on the right begins.
_ENDED_BY = {
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
    "head": frozenset(["body"]),
}


class _Element:
    __slots__ = ("children", "inside", "label", "left_out", "number", "tag")

    def __init__(self, tag: str, label: str, inside: bool, left_out: bool):
        self.tag, self.label, self.inside, self.left_out = tag, label, inside, left_out
        self.children: dict[str, _Element] = {}
        self.number = 0


class PageBlocks(HTMLParser):
    """A page's tree of elements and its blocks of text, unclosed elements closed as browsers do.

    Sibling elements with the same name and class share a node of the tree, as
    the paragraphs of an article or the rows of a table do.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = _Element("", "", False, False)
        self.blocks: list[tuple[_Element, str, int]] = []
        self._open, self._text, self._links, self._linked = [self.root], [], 0, 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[-1], text, self._linked))
        self._text, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag == "a":
            self._links = 1
        names = re.split(r"[^a-z]+", _STATES.sub(" ", " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()))
        other = tag in _OTHER or (tag not in ("html", "body", "main") and not _OTHER_NAMES.isdisjoint(names))
        if tag in _VOID or (tag in _INLINE and not other and not self._open[-1].left_out):
            return
        self._end_block()
        if tag not in _INLINE:
            while self._open[-1].tag == "p" or tag in _ENDED_BY.get(self._open[-1].tag, ()):
                self._open.pop()
        above = self._open[-1]
        inside = above.inside or tag in _ARTICLE
        other = other or above.left_out or (not inside and (tag == "header" or "header" in names))
        label = " ".join([tag, *sorted({re.sub(r"[\d|]+", "", c) for k, v in attrs if k == "class" and v for c in v.split()})])
        parent = above if len(self._open) < MAX_DEPTH else self._open[MAX_DEPTH - 1]
        node = parent.children.get(label)
        if node is None or (node.inside, node.left_out) != (inside, other):
            node = parent.children[label] = _Element(tag, label, inside, other)
        self._open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = 0
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                self._end_block()
                del self._open[depth:]
                return
        if tag not in _INLINE:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].left_out:
            self._text.append(data)
            if self._links:
                self._linked += len(data)

    def layout(self) -> str:
        """The tree in one line per node: its depth and label; nodes are numbered in that order."""
        lines, stack = [], [(self.root, 0)]
        while stack:
            node, depth = stack.pop()
            node.number = len(lines)
            lines.append(f"{depth}|{node.label}")
            stack.extend((child, depth + 1) for child in reversed(node.children.values()))
        return "\n".join(lines)


def _tree(layout: str) -> list[tuple[str, list[int]]]:
    """Label and children of each node of a layout."""
    nodes: list[tuple[str, list[int]]] = []
    path: list[int] = []
    for number, line in enumerate(layout.split("\n")):
        depth, label = line.split("|", 1)
        del path[int(depth) :]
        if path:
            nodes[path[-1]][1].append(number)
        path.append(number)
        nodes.append((label, []))
    return nodes


@lru_cache(maxsize=4096)
def places(layout: str, wrapper: str) -> tuple[str, ...]:
    """For each node of a layout, its place in the wrapper by simple tree matching.

    Two trees match in their roots and in the largest set of matching children
    that keeps their order.  A node without a partner has a place below the one
    of its parent.
    """
    page, model = _tree(layout), _tree(wrapper)
    known: dict[tuple[int, int], int] = {}

    def comparable(a: int, b: int) -> tuple[list[int], list[int]]:
        """The children that have a namesake on the other side."""
        common = {page[x][0] for x in page[a][1]} & {model[y][0] for y in model[b][1]}
        return [x for x in page[a][1] if page[x][0] in common], [y for y in model[b][1] if model[y][0] in common]

    def table(mine: list[int], theirs: list[int]) -> list[list[int]]:
        best = [[0] * (len(theirs) + 1) for _ in range(len(mine) + 1)]
        for i, x in enumerate(mine):
            for j, y in enumerate(theirs):
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + size(x, y))
        return best

    def size(a: int, b: int) -> int:
        if page[a][0] != model[b][0]:
            return 0
        if (a, b) not in known:
            known[a, b] = 1 + table(*comparable(a, b))[-1][-1]
        return known[a, b]

    found = [""] * len(page)
    pairs: list[tuple[int, int | None]] = [(0, 0)]
    while pairs:
        a, b = pairs.pop()
        if b is not None:
            found[a] = str(b)
        partner: dict[int, int] = {}
        if b is not None:
            mine, theirs = comparable(a, b)
            best, i, j = table(mine, theirs), len(mine), len(theirs)
            while i and j:
                if best[i][j] == best[i - 1][j]:
                    i -= 1
                elif best[i][j] == best[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    partner[mine[i]] = theirs[j]
        for child in page[a][1]:
            found[child] = f"{found[a]}/{page[child][0]}"
            pairs.append((child, partner.get(child)))
    return tuple(found)


def _key(place: str, text: str) -> bytes:
    return xxhash.xxh3_128_digest(f"{place}\n{text}")


_BLOCK = pa.struct([("node", pa.int32()), ("inside", pa.bool_()), ("linked", pa.bool_()), ("text", pa.string())])


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "html"):
        layouts, blocks = [], []
        for html in chunk.column("html").to_pylist():
            page = PageBlocks(html or "")
            layouts.append(page.layout())
            blocks.append(
                [
                    {"node": node.number, "inside": node.inside, "linked": linked > LINK_SHARE * len(text), "text": text}
                    for node, text, linked in page.blocks
                ]
            )
        yield pa.RecordBatch.from_arrays(
            [chunk.column("id"), chunk.column("url"), chunk.column("host"), pa.array(layouts, pa.string()), pa.array(blocks, pa.list_(_BLOCK))],
            names=["id", "url", "host", "layout", "blocks"],
        )


def _rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """The rows of a batch one by one, as they may hold much text."""
    return zip(*[(value.as_py() for value in batch.column(c)) for c in columns], strict=True)


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text at its place, and one with an empty key for the page itself."""
    for batch in batches:
        hosts, keys, pages = [], [], []
        for host, layout, wrapper, blocks in _rows(batch, "host", "layout", "wrapper", "blocks"):
            at = places(layout, wrapper)
            page = xxhash.xxh3_128_digest("\n".join(b["text"] for b in blocks))
            found = {b"", *(_key(at[b["node"]], b["text"]) for b in blocks)}
            hosts += [host] * len(found)
            pages += [page] * len(found)
            keys += found
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(keys, pa.binary()), pa.array(pages, pa.binary())], names=["host", "key", "page"])


def _main_text(blocks: list[dict], at: tuple[str, ...], template: set[bytes]) -> str:
    if any(b["inside"] for b in blocks):
        blocks = [b for b in blocks if b["inside"]]
    else:
        blocks = [b for b in blocks if not b["linked"]]
    if template:
        blocks = [b for b in blocks if _key(at[b["node"]], b["text"]) not in template]
    return "\n".join(b["text"] for b in blocks)


def host_of(url: Column) -> Column:
    """The host of a web address in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def templates(parsed: DataFrame, min_pages: int = MIN_PAGES, share: float = TEMPLATE_SHARE) -> DataFrame:
    """Each host's wrapper, and the texts that stand at the same place on at least ``share`` of its different pages."""
    layouts = parsed.groupBy("host", "layout").agg(F.count(F.lit(1)).alias("n"))
    wrappers = layouts.groupBy("host").agg(F.min(F.struct((-F.col("n")).alias("less"), "layout"))["layout"].alias("wrapper"))
    wrappers = stored(wrappers, "web-wrappers")
    seen = parsed.select("host", "layout", "blocks").join(wrappers, "host").mapInArrow(_evidence, "host string, key binary, page binary")
    counts = stored(seen.distinct().groupBy("host", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages), "web-evidence")
    pages = counts.where(F.length("key") == 0).select("host", F.col("n").alias("pages"))
    constant = counts.where(F.length("key") > 0).join(pages, "host").where(F.col("n") >= share * F.col("pages"))
    # Written, so that its size is known before the pages are joined with it: few hosts are sent to all tasks.
    return stored(wrappers.join(constant.groupBy("host").agg(F.collect_list("key").alias("template")), "host", "left"), "web-templates")


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``id_col``, ``url_col`` and ``text``, its blocks in order, one to a line."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    id_kind = pages.schema[id_col].dataType.simpleString()
    kinds = f"id {id_kind}, url string, host string, layout string, blocks array<struct<node: int, inside: boolean, linked: boolean, text: string>>"
    parsed = stored(rows.mapInArrow(_parsed, kinds), "web-blocks")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                _main_text(blocks, places(layout, wrapper), set(template or ()))
                for blocks, layout, wrapper, template in _rows(batch, "blocks", "layout", "wrapper", "template")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])

    found = parsed.join(templates(parsed), "host").select("id", "url", "layout", "blocks", "wrapper", "template")
    found = found.mapInArrow(extract, f"id {id_kind}, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
