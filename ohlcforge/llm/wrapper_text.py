"""Main text of web pages, found by aligning the element trees of each host's pages.

Pages of one host share a template. A few pages of the host are merged by simple tree matching into
a wrapper, a tree with a slot for every element that one of them has. Then all pages of the host are
matched with it. Text that most pages have in the same slot is constant and belongs to the template;
slots whose text varies hold content.

Before that, elements that hold mostly links, or that their tag or name marks as navigation, adverts,
notices, forms or comments, are left out. Pages that mark their main part have their content there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructType

from ohlcforge.llm.redirects import url_host
from ohlcforge.llm.staging import stage
from ohlcforge.llm.tree_matching import Shapes, Wrapper
from ohlcforge.llm.words import sliced
from ohlcforge.sources.tables import table

#: Pages of a host that are merged into its wrapper. An element that half of the host's pages have is
#: missing from it once in 256 hosts. What is constant is counted over all pages.
WRAPPER_PAGES = 8

_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
              "sub sup time tt u var wbr br img".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_NEVER = set("head script style noscript template nav header footer aside form button select textarea iframe svg "
             "object dialog menu".split())
_MAIN = {"article", "main"}
_WHOLE = {"page", "html", "body"}
_MARKED = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|newsletter|"
    r"nav|navbar|navigation|menu|breadcrumbs?|sidebar|widget|related|share|social|footer|comments?|replies|disqus)"
    r"(?:[^a-z]|$)"
)
_SPACE = re.compile(r"[ \t-\r]+")
#: An element whose start ends an open one that has no end tag.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}


class _Node:
    """A block element. ``size``, ``links`` and ``main`` count its characters, and those of them in
    links and in main elements."""

    __slots__ = ("above", "below", "depth", "in_main", "kept", "links", "main", "name", "size", "tag")

    def __init__(self, tag: str, name: str = "", above: _Node | None = None):
        self.tag, self.name, self.above, self.below = tag, name, above, []
        self.size = self.links = self.main = self.depth = 0
        self.kept = self.in_main = False


class _Page(HTMLParser):
    """The block elements of a page in page order, and its text: each piece with the element that it
    is in and the number of the block that it is part of. Inline elements only add their text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes, self.pieces, self.block, self.in_link = [_Node("page")], [], 0, False
        self.open, self.open_tags = [self.nodes[0]], Counter()
        self.feed(html)
        self.close()

    def _end(self) -> str:
        tag = self.open.pop().tag
        self.open_tags[tag] -= 1
        self.block += 1
        return tag

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _INLINE:
            if tag == "a":
                self.in_link = True
            elif tag == "br":
                self.handle_data(" ")
            return
        if self.open[-1].tag == "p" or self.open[-1].tag in _ENDS.get(tag, ()):
            self._end()
        self.block += 1
        if tag in _VOID:
            return
        name = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        node = _Node(tag, name, self.open[-1])
        self.open[-1].below.append(node)
        self.nodes.append(node)
        self.open.append(node)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in _INLINE and self.open_tags[tag]:
            while self._end() != tag:
                pass

    def handle_data(self, data: str) -> None:
        node = self.open[-1]
        self.pieces.append((node, self.block, data))
        node.size += len(data)
        if self.in_link:
            node.links += len(data)


class Element(NamedTuple):
    """A content element, or text beside elements: its kind, its depth in the tree, its text's hash,
    and which blocks of the page it holds."""

    label: int
    depth: int
    text: int
    start: int
    end: int


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=7).digest(), "little")


@lru_cache(10_000)
def _label(tag: str, name: str) -> int:
    """The kind of an element. Numbers in names count pages, so they are left out."""
    return _hash(f"{tag} {re.sub(r'[0-9]+', '', name)}") & 0x7FFFFFFF


def _is_marked(node: _Node, main: int) -> bool:
    """Whether tag or name say that an element is no content. Names of page-wide elements and of
    those around most of the page's ``main`` characters tell about the layout instead."""
    if node.tag in _NEVER:
        return True
    return node.tag not in _WHOLE and 2 * node.main <= main and bool(node.name and _MARKED.search(node.name))


def _linked(node: _Node) -> Iterator[_Node]:
    """The child elements that hold mostly links. Neighbours of the same kind count as one."""
    runs: list[list[_Node]] = []
    for child in node.below:
        if not runs or (child.tag, child.name) != (runs[-1][0].tag, runs[-1][0].name):
            runs.append([])
        runs[-1].append(child)
    for run in runs:
        if run[0].tag not in _WHOLE and 2 * sum(c.links for c in run) > sum(c.size for c in run):
            yield from run


def _choose(nodes: list[_Node]) -> None:
    """Mark the elements that may hold content as kept."""
    for node in reversed(nodes):
        if node.tag in _NEVER:
            node.main = 0
        elif node.tag in _MAIN:
            node.main = node.size
        if node.above:
            node.above.size += node.size
            node.above.links += node.links
            node.above.main += node.main
    marked, has_main = set(), False
    for node in nodes:
        if node.above in marked or _is_marked(node, nodes[0].main):
            marked.add(node)
            continue
        node.in_main = node.tag in _MAIN or (node.above is not None and node.above.in_main)
        has_main |= node.in_main
    linked = set()
    for node in nodes:
        if node in marked or node in linked or node.above in linked:
            linked.add(node)
            continue
        node.kept = node.in_main or not has_main
        if not node.in_main and not has_main:
            linked.update(_linked(node))
        if node.tag not in _WHOLE:
            node.depth = 1 + (node.above.depth if node.above.kept else 0)


_PRIME, _BASE = 2**61 - 1, 0x1B873593CC9E2D51


def page_elements(html: str) -> tuple[list[str], list[Element]]:
    """The text blocks of a page that may be content, and the tree of elements that hold them, in
    page order."""
    page = _Page(html)
    _choose(page.nodes)
    blocks, owners, parts, last = [], [], [], None
    for node, block, data in [*page.pieces, (None, -1, "")]:
        if block != last:
            if text := _SPACE.sub(" ", "".join(parts)).strip(" "):
                blocks.append(text)
                owners.append(owner)
            parts, last, owner = [], block, node
        if node is not None and node.kept:
            parts.append(data)

    # With hashes of all beginnings, that of any range of blocks takes one step.
    hashes = [0]
    for text in blocks:
        hashes.append((hashes[-1] * _BASE + _hash(text) + 1) % _PRIME)

    def element(label: int, depth: int, start: int, end: int) -> Element:
        text = (hashes[end] - hashes[start] * pow(_BASE, end - start, _PRIME)) % _PRIME
        return Element(label, depth, text, start, end)

    spans: dict[_Node, list[int]] = {}
    own: dict[_Node, list[int]] = {}
    for i, node in enumerate(owners):
        own.setdefault(node, []).append(i)
    for node in reversed(page.nodes):
        span = spans.get(node)
        if node in own:
            first, end = own[node][0], own[node][-1] + 1
            span = spans[node] = [min(span[0], first), max(span[1], end)] if span else [first, end]
        if span and node.above:
            above = spans.setdefault(node.above, list(span))
            above[0], above[1] = min(above[0], span[0]), max(above[1], span[1])
    found = []
    for node in page.nodes:
        if node in spans and node.kept:
            start, end = spans[node]
            if node.tag not in _WHOLE:
                found.append(element(_label(node.tag, node.name), node.depth, start, end))
            if node.tag in _WHOLE or end - start > 1:
                found += [element(_label("text", ""), node.depth + 1, i, i + 1) for i in own.get(node, ())]
    # An element begins before what it holds.
    return blocks, sorted(found, key=lambda e: (e.start, e.depth))


def is_template(same: int, pages: int) -> bool:
    """Whether a text on ``same`` of the ``pages`` that have its slot belongs to the template."""
    return pages >= 5 and 5 * same >= 4 * pages


def _content(blocks: list[str], elements: list[Element], slots: list[int | None], constant: set) -> str:
    """The blocks outside constant elements."""
    out, at = [], 0
    for e, slot in zip(elements, slots, strict=True):
        if e.start >= at and (slot, e.text) in constant:
            out += blocks[at : e.start]
            at = e.end
    return "\n".join(out + blocks[at:])


def main_texts(pages: list[str]) -> list[str]:
    """The main text of each of these pages of one host."""
    found = [page_elements(html) for html in pages]
    distinct = list({tuple(blocks): elements for blocks, elements in found}.values())
    shapes = Shapes()
    wrapper = Wrapper.merge(shapes, distinct[:WRAPPER_PAGES])
    slots, texts = Counter(), Counter()
    for elements in distinct:
        fitted = {(s, e.text) for s, e in zip(wrapper.slots(shapes, elements), elements, strict=True) if s is not None}
        texts.update(fitted)
        slots.update({slot for slot, _ in fitted})
    constant = {key for key, n in texts.items() if is_template(n, slots[key[0]])}
    return [_content(blocks, elements, wrapper.slots(shapes, elements), constant) for blocks, elements in found]


_ELEMENTS = "array<struct<label:int,depth:int,text:bigint,start:int,end:int>>"
_ELEMENT = pa.struct([("label", pa.int32()), ("depth", pa.int32()), ("text", pa.int64()), ("start", pa.int32()),
                      ("end", pa.int32())])
_TEXT = pa.struct([("slot", pa.int32()), ("text", pa.int64())])


def _elements(column: pa.Array) -> Iterator[list[Element]]:
    """The elements of each page, none for null."""
    for page in column:
        values = page.values
        fields = [] if values is None else [values.field(i).to_pylist() for i in range(5)]
        yield [Element(*e) for e in zip(*fields, strict=True)]


@F.arrow_udf(BinaryType())
def _merged(samples: pa.Array) -> pa.Array:
    """The wrapper of each list of pages."""
    out = []
    for pages in samples:
        out.append(Wrapper.merge(Shapes(), list(_elements(pages.values))).to_bytes())
    return pa.array(out, pa.binary())


@F.arrow_udf(ArrayType(StructType().add("slot", IntegerType()).add("text", LongType())))
def _slot_texts(elements: pa.Array, wrappers: pa.Array) -> pa.Array:
    """The slots that each page has, and the texts in them. A slot's own row has a null text."""
    shapes, out = Shapes(), []
    for page, wrapper in zip(_elements(elements), wrappers.to_pylist(), strict=True):
        slots = shapes.wrapper(wrapper).slots(shapes, page)
        found = {(slot, e.text) for slot, e in zip(slots, page, strict=True) if slot is not None}
        found |= {(slot, None) for slot, _ in found}
        out.append([{"slot": slot, "text": text} for slot, text in found])
    return pa.array(out, pa.list_(_TEXT))


@F.arrow_udf(StringType())
def _without_template(blocks: pa.Array, elements: pa.Array, wrappers: pa.Array, constants: pa.Array) -> pa.Array:
    """Each page's text outside constant elements; null for a page without a wrapper."""
    shapes, out = Shapes(), []
    for text, page, wrapper, constant in zip(blocks, _elements(elements), wrappers.to_pylist(), constants, strict=True):
        if wrapper is None:
            out.append(None)
            continue
        known = set(zip(*(constant.values.field(i).to_pylist() for i in range(2)), strict=True))
        out.append(_content(text.as_py(), page, shapes.wrapper(wrapper).slots(shapes, page), known))
    return pa.array(out, pa.string())


def host_templates(trees: DataFrame) -> DataFrame:
    """(host, wrapper, constants) of each host whose pages have constant text, from distinct pages
    (host, page, elements). ``constants`` holds the slots with such text, and its hash."""
    first = Window.partitionBy("host").orderBy("page")
    sample = trees.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= WRAPPER_PAGES)
    sample = sample.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("page", "elements"))).alias("pages"))
    wrappers = sample.where(F.size("pages") >= 5).select("host", _merged("pages.elements").alias("wrapper"))

    fitted = trees.join(wrappers, "host").select("host", F.inline(_slot_texts("elements", "wrapper")))
    counts = fitted.groupBy("host", "slot", "text").agg(F.count("*").alias("n"))
    slots = counts.where("text is null and n >= 5").select("host", "slot", F.col("n").alias("pages"))
    constants = counts.where("text is not null and n >= 4").join(slots, ["host", "slot"]).where("5 * n >= 4 * pages")
    constants = constants.groupBy("host").agg(F.collect_list(F.struct("slot", "text")).alias("constants"))
    return wrappers.join(constants, "host")


def extract_main_text(pages: DataFrame, into: str = "text", keep_html: bool = True) -> DataFrame:
    """``pages`` (with columns url and html) with each page's main text in a new column.

    Character references are decoded, white space within a block is one space, and blocks are
    joined by line ends. Null and empty html give an empty text; pages without a host are compared
    with each other. Equal pages of a host count once. Repeated rows stay; a column named like
    ``into`` is replaced, all other names are free. Without ``keep_html`` the result has no column
    html.
    """
    pages = pages.drop(into)
    kept = [c for c in pages.columns if keep_html or c != "html"]
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), url_host(F.col("url")).alias("host"), "html"
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 2):
            found = [page_elements(html or "") for html in batch.column(2).to_pylist()]
            blocks = pa.array([blocks for blocks, _ in found], pa.list_(pa.string()))
            elements = pa.array([[e._asdict() for e in elements] for _, elements in found], pa.list_(_ELEMENT))
            keys = pa.array([_hash("\n".join(blocks)) for blocks, _ in found], pa.int64())
            columns = [batch.column(0), batch.column(1), keys, blocks, elements]
            yield pa.RecordBatch.from_arrays(columns, ["row", "host", "page", "blocks", "elements"])

    schema = rows.select(
        "row", "host", F.lit(0).cast("long").alias("page"), F.array().cast("array<string>").alias("blocks"),
        F.array().cast(_ELEMENTS).alias("elements"),
    ).schema
    parsed = stage(rows.mapInArrow(parse, schema), "page-blocks")
    trees = parsed.select("host", "page", "elements").dropDuplicates(["host", "page"])
    # Spark sees the size of a written table, so pages move only if the templates are too many to send.
    found = parsed.join(stage(host_templates(trees), "host-templates"), "host", "left")
    has_template = F.col("wrapper").isNotNull()
    cleaned = _without_template(
        F.when(has_template, F.col("blocks")), F.when(has_template, F.col("elements")), "wrapper", "constants"
    )
    text = F.coalesce(cleaned, F.array_join("blocks", "\n"))
    return found.select(*[F.col(f"row.`{c}`") for c in kept], text.alias(into))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"), keep_html=False)
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
