"""Lenient HTML tokenizer: the one step that runs Python on executors.

Each page becomes one row with two arrays:

* ``frags``  the visible text fragments in document order, each stripped of
  whitespace, empty ones dropped (the text of the whole page, pre-split);
* ``nodes``  every element and visible text node in document order, with
  ``pos`` equal to its index in the array (the document root is node 0).

An element's descendants are the nodes in ``(pos, end_pos]`` and its visible
text is ``frags[flo:fhi]``, so element text is an index range and no text is
repeated per nesting level. ``brk`` numbers the line segments of text nodes:
it changes at every ``br`` and at the start and end of every block element.

Parsing rules: tag names ignore case; void elements close at once; an end tag
closes every element opened since its matching start tag; unmatched end tags
are ignored; character references are decoded; script, style and comment text
is not visible. Every extraction rule runs afterwards as a Spark expression
over these arrays (``operators.pages``).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from html.parser import HTMLParser
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Elements without content, closed as soon as they open.
VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "meta",
                       "param", "source", "track", "wbr"})
# Elements whose text is never shown.
HIDDEN_TAGS = frozenset({"script", "style"})
# Block-level elements: their start and end break text into lines.
BLOCK_TAGS = frozenset({"address", "article", "aside", "blockquote", "body", "dd", "details", "dialog", "div", "dl",
                        "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5",
                        "h6", "header", "hgroup", "hr", "li", "main", "nav", "ol", "p", "pre", "section",
                        "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"})

ROOT_TAG = "#document"

NODE_TYPE = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("end_pos", T.IntegerType()),
    T.StructField("parent", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("text", T.StringType()),
    T.StructField("flo", T.IntegerType()),
    T.StructField("fhi", T.IntegerType()),
    T.StructField("brk", T.IntegerType()),
])


class _Reader(HTMLParser):
    """Reads tags and text as browsers do."""

    def parse_marked_section(self, i, report=1):
        """Browsers read marked sections outside of SVG and MathML as comments."""
        return self.parse_bogus_comment(i, report)


class _LinkReader(_Reader):
    """Collects the addresses of a page's links, without building its tree."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.hrefs += [value or "" for name, value in dict(attrs).items() if name == "href"]


class _TreeBuilder(_Reader):
    """Builds the node and fragment lists of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[dict] = [self._element(0, None, ROOT_TAG, {})]
        self.frags: list[str] = []
        self.stack: list[int] = [0]
        self.open = Counter()  # open elements by tag, so that a stray end tag needs no search
        self.brk = 0
        self.buf: list[str] = []

    def _element(self, pos, parent, tag, attrs):
        return {"pos": pos, "end_pos": pos, "parent": parent, "kind": "element", "tag": tag,
                "attrs": list(attrs.items()), "text": None, "flo": len(getattr(self, "frags", ())),
                "fhi": len(getattr(self, "frags", ())), "brk": getattr(self, "brk", 0)}

    # -- text -------------------------------------------------------------
    def handle_data(self, data: str) -> None:
        self.buf.append(data)

    def _flush(self) -> None:
        if not self.buf:
            return
        data = "".join(self.buf)
        self.buf = []
        parent = self.stack[-1]
        if self.nodes[parent]["tag"] in HIDDEN_TAGS:
            return
        stripped = data.strip()
        fi = -1
        if stripped:
            fi = len(self.frags)
            self.frags.append(stripped)
        pos = len(self.nodes)
        self.nodes.append({"pos": pos, "end_pos": pos, "parent": parent, "kind": "text", "tag": None,
                           "attrs": None, "text": data, "flo": fi, "fhi": fi + 1 if fi >= 0 else fi,
                           "brk": self.brk})

    # -- elements ---------------------------------------------------------
    def _open(self, tag: str, attrs, closed: bool) -> None:
        self._flush()
        values = {}
        for k, v in attrs:
            values[k] = "" if v is None else v
        pos = len(self.nodes)
        self.nodes.append(self._element(pos, self.stack[-1], tag, values))
        if tag in BLOCK_TAGS or tag == "br":
            self.brk += 1
        if closed:
            if tag in BLOCK_TAGS:
                self.brk += 1
        else:
            self.stack.append(pos)
            self.open[tag] += 1

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, tag in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, True)

    def _close(self, idx: int) -> None:
        node = self.nodes[idx]
        self.open[node["tag"]] -= 1
        node["end_pos"] = len(self.nodes) - 1
        node["fhi"] = len(self.frags)
        if node["tag"] in BLOCK_TAGS:
            self.brk += 1

    def handle_endtag(self, tag):
        self._flush()
        if not self.open[tag]:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.nodes[self.stack[i]]["tag"] == tag:
                for j in reversed(self.stack[i:]):
                    self._close(j)
                del self.stack[i:]
                return

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    def finish(self) -> tuple[list[str], list[dict]]:
        self.close()
        self._flush()
        for j in reversed(self.stack):
            self._close(j)
        self.stack = []
        return self.frags, self.nodes


def parse_html(html: str) -> tuple[list[str], list[dict]]:
    """Fragments and nodes of one page (see the module docstring)."""
    builder = _TreeBuilder()
    builder.feed(html)
    return builder.finish()


def link_addresses(html: str) -> list[str]:
    """The ``href`` of every link of one page, in document order."""
    reader = _LinkReader()
    reader.feed(html)
    reader.close()
    return reader.hrefs


NODE_ARROW = pa.struct([
    ("pos", pa.int32()), ("end_pos", pa.int32()), ("parent", pa.int32()), ("kind", pa.string()),
    ("tag", pa.string()), ("attrs", pa.map_(pa.string(), pa.string())), ("text", pa.string()),
    ("flo", pa.int32()), ("fhi", pa.int32()), ("brk", pa.int32())])
PARSE_TASKS = "spark.hoefslag.parseTasks"
TASKS_PER_CORE = 3  # so that no core is idle for long while the last pages are read
PART_BYTES = 1 << 18  # html whose nodes a task holds at once, unless a single page is longer


def _parts(batch: pa.RecordBatch, html_col: str) -> Iterator[pa.RecordBatch]:
    """Consecutive pages of a batch, about ``PART_BYTES`` of html at a time."""
    sizes = pc.fill_null(pc.binary_length(batch.column(html_col)), 0).to_numpy(zero_copy_only=False)
    edges = [*np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PART_BYTES, prepend=-1)).tolist(), batch.num_rows]
    for start, stop in pairwise(edges):
        yield batch.slice(start, stop - start)


def _read_pages(pages: DataFrame, read: Callable[[str], Sequence], fields: list[tuple[str, pa.DataType, T.DataType]],
                html_col: str) -> DataFrame:
    """Replace the html of each page by what ``read`` finds in it, in Arrow batches.

    Reading a page takes far longer than moving it, so pages are first dealt out evenly:
    a file with one row group would otherwise keep a single core busy."""
    from hoefslag.session import ship_package

    spark = pages.sparkSession
    ship_package(spark)
    keep = [c for c in pages.columns if c != html_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in _parts(batch, html_col)):
            found = [read(html) if html is not None else [None] * len(fields)
                     for html in part.column(html_col).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in keep), *(pa.array(values, kind) for values, (_, kind, _) in zip(
                    zip(*found, strict=True), fields, strict=True))],
                names=[*keep, *(name for name, _, _ in fields)])

    schema = T.StructType([f for f in pages.schema.fields if f.name != html_col]
                          + [T.StructField(name, kind) for name, _, kind in fields])
    tasks = int(spark.conf.get(PARSE_TASKS, None) or TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    return pages.select(*keep, html_col).repartition(tasks).mapInArrow(run, schema)


def parse_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the ``html`` column of a page table by ``frags`` and ``nodes``.

    All other columns pass through. Pages with null html get null arrays. Filter
    pages before calling it, since Catalyst cannot push filters through it. Pages are
    shared by three tasks for each core, or by as many as ``spark.hoefslag.parseTasks`` says.
    """
    return _read_pages(pages, parse_html, [
        ("frags", pa.list_(pa.string()), T.ArrayType(T.StringType())),
        ("nodes", pa.list_(NODE_ARROW), T.ArrayType(NODE_TYPE))], html_col)


def scan_links(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the ``html`` column of a page table by ``hrefs``, the addresses of its
    links in document order. Much faster than ``parse_pages``."""
    return _read_pages(pages, lambda html: [link_addresses(html)],
                       [("hrefs", pa.list_(pa.string()), T.ArrayType(T.StringType()))], html_col)


def explode_nodes(parsed: DataFrame) -> DataFrame:
    """One row per node: the flattened form of a parsed page table."""
    from pyspark.sql import functions as F

    keep = [c for c in parsed.columns if c not in ("frags", "nodes")]
    return parsed.select(*keep, "frags", F.explode("nodes").alias("n")).select(
        *keep, "n.pos", "n.end_pos", "n.parent", "n.kind", "n.tag", "n.attrs", "n.text",
        F.when(F.col("n.kind") == "element",
               F.array_join(F.slice("frags", F.col("n.flo") + 1, F.col("n.fhi") - F.col("n.flo")), " "))
        .alias("element_text"), "n.brk")
