"""Extraction rules over parsed pages, as native Spark expressions.

A parsed page (``operators.html_nodes.parse_pages``) holds ``frags`` and
``nodes`` arrays. Every rule here is a column expression over those arrays
built from higher-order functions (``filter``, ``transform``, ``slice``,
``array_position``), so it is evaluated per row, in the JVM, with no shuffle:
a page's rules never need rows of another page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoefslag.functions.text import collapse_ws, title_case, utrim
from hoefslag.functions.urls import url_path
from hoefslag.operators.dedupe import latest_per_key



def nodes_col() -> Column:
    return F.col("nodes")


def frags_col() -> Column:
    return F.col("frags")

# Patterns of the page rules. Digits are ASCII; whitespace and word boundaries
# follow Unicode, as in the pages' own text.
PC_TEXT = r"(?U)\b([0-9]{4})\s?([A-Z]{2})\b"
PC_PLACE = r"(?U)\b([0-9]{4})\s?([A-Z]{2})\b\s+(.+)"
PC_LINE = r"(?U)\b([0-9]{4})\s*([A-Z]{2})\b"
PHONE = r"(?U)(?:\+31|0031|0)[1-9][0-9](?:[\s-]?[0-9]){7,8}\b"
KVK = r"(?iU)kvk\s*nummer[:\s]*([0-9]{6,10})"
# Street and number ending right before a postcode, e.g. "Dorpsweg 12 a".
STREET_CHARS = "A-Za-zÀ-ÖØ-öø-ÿ' .-"
# The same pattern read backwards, anchored at the start of the reversed text:
# one anchored attempt instead of a search from every start position.
STREET_REVERSED = rf"^([A-Za-z0-9\- ]*[0-9]+[{STREET_CHARS}]+)"
PLACE_AFTER_TE = rf"(?iU)\bte\s+([{STREET_CHARS}]+)"

# Main-branch heading that introduces the address section of a company page.
SECTION_ANCHOR = r"(?iU)^\s*hoofdvestiging\s"
SECTION_ANCHOR_LOOSE = r"(?iU)^\s*hoofdvestiging\b"
# Section headings after the address lines: the address ends before them.
SECTION_STOP = (r"(?i)^(Geregistreerde handelsnamen|Opgegeven bedrijfsactiviteit|KVK inschrijving|Uittreksel"
                r"|Eigenareninformatie|Download|Telefoon)")
SECTION_WINDOW = 12
SECTION_MAX_LINES = 6
# A name heading that is a contact prompt, not a business name.
NOT_A_NAME = "telefonisch contact"
LINE_BREAK = "\u0000"


def shown(text: Column) -> Column:
    """Text as a browser shows it: runs of spaces, tabs and line breaks are one space."""
    return F.regexp_replace(text, r"[ \t\r\n]+", " ")


# --------------------------------------------------------------------------- page selection

def successful(pages: DataFrame) -> DataFrame:
    """Fetches that returned a page: status 200 and html present."""
    return pages.filter((F.col("status_code") == 200) & F.col("html").isNotNull())


def latest_fetch_ids(pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """``url`` and the columns ``keep`` of the latest successful fetch of every url, ties
    broken by the highest page_id. Only narrow columns are shuffled and compared."""
    ok = successful(pages).select("url", "fetched_at", "page_id", *(c for c in keep if c not in ("fetched_at", "page_id")))
    return latest_per_key(ok, ["url"], [F.col("fetched_at"), F.col("page_id")], keep=keep)


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """The latest successful fetch of every url (ties: highest page_id); urls
    whose every fetch failed are absent, and a later failure never hides an
    earlier success. The winners are chosen on narrow columns. Jobs that only need
    what a page holds parse all pages and choose afterwards, so that html never
    leaves the task that reads it."""
    return successful(pages).join(latest_fetch_ids(pages).select("page_id"), "page_id", "left_semi")


# --------------------------------------------------------------------------- node helpers

def first_node(pred) -> Column:
    """The first node satisfying ``pred`` (a function of a node), or null."""
    return F.get(F.filter(nodes_col(), pred), 0)


def let(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` evaluated once (bound as a lambda variable)."""
    return F.get(F.transform(F.array(value), fn), 0)


def text_of(e: Column, sep: str) -> Column:
    """Visible text of element ``e``: its stripped fragments joined by ``sep``."""
    return let(e, lambda x: F.array_join(F.slice(frags_col(), F.greatest(x["flo"] + 1, F.lit(1)),
                                                  F.greatest(x["fhi"] - x["flo"], F.lit(0))), sep))


def raw_text_of(e: Column) -> Column:
    """Concatenated raw text of element ``e``'s visible text nodes."""
    def raw(x):
        inside = F.slice(nodes_col(), x["pos"] + 2, x["end_pos"] - x["pos"])
        return F.array_join(F.transform(F.filter(inside, lambda y: y["kind"] == "text"), lambda y: y["text"]), "")
    return let(e, raw)


def texts() -> Column:
    return F.filter(nodes_col(), lambda n: n["kind"] == "text")


def has_class(n: Column, name: str) -> Column:
    return F.array_contains(F.split(F.coalesce(n["attrs"]["class"], F.lit("")), r"(?U)\s+"), name)


def page_text() -> Column:
    """Visible text of the page: fragments joined with a space."""
    return F.coalesce(F.array_join(frags_col(), " "), F.lit(""))


# --------------------------------------------------------------------------- names

def slug_name(url: Column) -> Column:
    """Business name derived from the URL: the path's last segment with '-'
    and '_' runs as spaces, title-cased; null if empty."""
    segs = F.split(F.regexp_replace(url_path(url), r"^/+|/+$", ""), "/")
    words = utrim(F.regexp_replace(F.element_at(segs, -1), r"[-_]+", " "))
    return F.nullif(title_case(words), F.lit(""))


def add_name(df: DataFrame, url: str = "url", out: str = "name") -> DataFrame:
    """Add the page's business name: its heading (first h1, else first h2 when
    there is no h1), else the first strong or b, else the URL slug when the
    text is still empty or a contact prompt."""
    heading = F.coalesce(first_node(lambda n: n["tag"].eqNullSafe("h1")), first_node(lambda n: n["tag"].eqNullSafe("h2")))
    df = df.withColumn("_t1", text_of(heading, ""))
    emph = text_of(first_node(lambda n: F.coalesce(n["tag"].isin("strong", "b"), F.lit(False))), "")
    df = df.withColumn("_t2", F.when(F.coalesce(F.col("_t1"), F.lit("")) == "", emph).otherwise(F.col("_t1")))
    t2 = F.col("_t2")
    bad = (F.coalesce(t2, F.lit("")) == "") | (F.lower(utrim(t2)) == NOT_A_NAME)
    return df.withColumn(out, F.when(bad, slug_name(F.col(url))).otherwise(t2)).drop("_t1", "_t2")


# --------------------------------------------------------------------------- section address

def add_texts(df: DataFrame) -> DataFrame:
    """Add ``_texts``, the page's visible text nodes, so several rules share one
    pass over the node array."""
    return df.withColumn("_texts", texts())


def _texts_of(df: DataFrame) -> Column:
    return F.col("_texts") if "_texts" in df.columns else texts()


def add_section_lines(df: DataFrame, out: str = "_lines") -> DataFrame:
    """Add the address lines after the main-branch heading: the 12 visible
    text nodes from the heading's parent on, whitespace-collapsed, blanks
    skipped, up to six lines, stopping before a known next-section heading;
    null without a heading.

    The heading followed by whitespace is preferred over the heading at a
    word boundary; every node of the first kind is also of the second, so
    one pattern pass finds the candidates and the stricter one picks among
    them."""
    txt = _texts_of(df)
    df = df.withColumn("_anchors", F.filter(txt, lambda t: t["text"].rlike(SECTION_ANCHOR_LOOSE)))
    cands = F.col("_anchors")
    anchor = F.coalesce(F.get(F.filter(cands, lambda t: t["text"].rlike(SECTION_ANCHOR)), 0), F.get(cands, 0))
    df = df.withColumn("_anchor_parent", anchor["parent"])
    parent = F.col("_anchor_parent")
    window = F.slice(F.filter(txt, lambda t: t["pos"] > parent), 1, SECTION_WINDOW)
    df = df.withColumn("_cand", F.when(parent.isNotNull(),
                                       F.filter(F.transform(window, lambda t: collapse_ws(t["text"])),
                                                lambda s: s != "")))
    lines = F.col("_cand")
    stop = F.array_position(F.transform(lines, lambda s: s.rlike(SECTION_STOP)), True)
    n = F.least(F.when(stop == 0, F.size(lines)).otherwise(stop - 1), F.lit(SECTION_MAX_LINES))
    return df.withColumn(out, F.slice(lines, 1, n)).drop("_anchors", "_anchor_parent", "_cand")


def add_section_address(df: DataFrame, lines: str, prefix: str = "") -> DataFrame:
    """Add (pc6, street, place) from section lines: the first line with a
    postcode; a postcode followed by more text gives pc6 and place; the line
    before it is the street."""
    zi = F.array_position(F.transform(F.col(lines), lambda s: s.rlike(PC_TEXT)), True)
    df = df.withColumn("_zi", zi.cast("int"))
    df = df.withColumn("_zl", F.when(F.col("_zi") > 0, F.get(F.col(lines), F.col("_zi") - 1)))
    line = F.col("_zl")
    has_place = line.rlike(PC_PLACE)
    return df.select(
        "*",
        F.when(has_place, F.concat(F.regexp_extract(line, PC_PLACE, 1), F.regexp_extract(line, PC_PLACE, 2)))
        .alias(prefix + "pc6"),
        F.when(F.col("_zi") > 1, F.get(F.col(lines), F.col("_zi") - 2)).alias(prefix + "street"),
        F.when(has_place, collapse_ws(F.regexp_extract(line, PC_PLACE, 3))).alias(prefix + "place"),
    ).drop("_zi", "_zl")


# --------------------------------------------------------------------------- prose address

def prose_intro() -> Column:
    """First paragraph longer than 30 characters (space-joined, collapsed),
    else the page text. Collapsing never lengthens a text, so the raw length
    is checked first and only longer paragraphs are collapsed."""
    paragraphs = F.transform(F.filter(nodes_col(), lambda n: n["tag"].eqNullSafe("p")), lambda n: text_of(n, " "))
    long_enough = F.filter(paragraphs, lambda t: (F.length(t) > 30) & (F.length(collapse_ws(t)) > 30))
    return F.coalesce(collapse_ws(F.get(long_enough, 0)), page_text())


def cut_at(df: DataFrame, text: str, pattern: str) -> DataFrame:
    """Cut column ``text`` at the first match of ``pattern`` into ``_match`` and the
    text ``_left`` and ``_right`` of it; all three are null if nothing matches."""
    match = F.regexp_substr(F.col(text), F.lit(pattern))
    sides = F.when(match.isNotNull(), F.split(F.col(text), pattern, 2))
    return df.withColumns({"_match": match, "_left": F.get(sides, 0), "_right": F.get(sides, 1)})


def add_prose_address(df: DataFrame, intro: str, prefix: str = "") -> DataFrame:
    """Add (pc6, street, place) from an introductory sentence: the first
    postcode; the street and number right before it; the first word after
    ' te ' behind it."""
    df = cut_at(df, intro, PC_TEXT)
    m = F.col("_match")
    found = m.isNotNull()
    df = df.withColumns({"_before": collapse_ws("_left"), "_after": collapse_ws("_right")})
    te = F.regexp_extract(F.col("_after"), PLACE_AFTER_TE, 1)
    df = df.withColumn("_te", F.when(found & (te != ""), te))
    street_rev = F.regexp_extract(F.reverse(F.col("_before")), STREET_REVERSED, 1)
    return df.select(
        "*",
        F.when(found, F.concat(F.regexp_extract(m, PC_TEXT, 1), F.regexp_extract(m, PC_TEXT, 2))).alias(prefix + "pc6"),
        F.nullif(collapse_ws(F.reverse(street_rev)), F.lit("")).alias(prefix + "street"),
        F.nullif(collapse_ws(F.get(F.split(utrim(F.col("_te")), r"(?U)\s+"), 0)), F.lit("")).alias(prefix + "place"),
    ).drop("_match", "_left", "_right", "_before", "_after", "_te")


# --------------------------------------------------------------------------- contacts

def phone_of_section(texts_col: Column | None = None) -> Column:
    """Phone in the parent element of the first text node mentioning
    'telefoonnummer' in any (ASCII) case; comments never count."""
    txt = texts_col if texts_col is not None else texts()
    t = F.get(F.filter(txt, lambda x: F.lower(x["text"]).contains("telefoonnummer")), 0)
    parent = F.get(nodes_col(), t["parent"])
    return F.regexp_substr(text_of(parent, " "), F.lit(PHONE))


def kvk_of_text(text: Column) -> Column:
    return F.nullif(F.regexp_extract(text, KVK, 1), F.lit(""))


# --------------------------------------------------------------------------- directory detail pages

def address_lines() -> Column:
    """Lines of the address block (first ``address`` or ``.fnrs-bedrijf__adres``
    element, else ``body``, else the page): text broken at ``br`` and block
    elements, each line trimmed, empty lines dropped."""
    block = F.coalesce(
        first_node(lambda n: (n["tag"].eqNullSafe("address")) | has_class(n, "fnrs-bedrijf__adres")),
        first_node(lambda n: n["tag"].eqNullSafe("body")), F.get(nodes_col(), 0))
    inside = F.filter(F.slice(nodes_col(), block["pos"] + 2, block["end_pos"] - block["pos"]),
                      lambda x: x["kind"] == "text")
    pieces = F.transform(inside, lambda x, i: F.concat(
        F.when((i > 0) & (x["brk"] != F.get(inside, i - 1)["brk"]), F.lit(LINE_BREAK)).otherwise(F.lit("")),
        x["text"]))
    return F.filter(F.transform(F.split(shown(F.array_join(pieces, "")), LINE_BREAK), lambda s: utrim(s)),
                    lambda s: s != "")


def add_line_address(df: DataFrame, lines: str) -> DataFrame:
    """Add (pc6, street, place) from address lines: the first postcode in a
    line; the previous line is the street; the last word after the postcode
    on its line is the town."""
    zi = F.array_position(F.transform(F.col(lines), lambda s: s.rlike(PC_LINE)), True)
    df = df.withColumn("_zi", zi.cast("int"))
    df = df.withColumn("_zl", F.when(F.col("_zi") > 0, F.get(F.col(lines), F.col("_zi") - 1)))
    df = cut_at(df, "_zl", PC_LINE)
    m = F.col("_match")
    df = df.withColumn("_after", utrim(F.col("_right")))
    return df.select(
        "*",
        F.when(F.col("_zi") > 0, F.concat(F.regexp_extract(m, PC_LINE, 1), F.regexp_extract(m, PC_LINE, 2)))
        .alias("pc6"),
        F.when(F.col("_zi") > 1, F.get(F.col(lines), F.col("_zi") - 2)).alias("street"),
        F.when((F.col("_zi") > 0) & (F.col("_after") != ""), F.element_at(F.split(F.col("_after"), r"(?U)\s+"), -1))
        .alias("place"),
    ).drop("_zi", "_zl", "_match", "_left", "_right", "_after")


def first_link(pred) -> Column:
    return first_node(lambda n: (n["tag"].eqNullSafe("a")) & n["attrs"]["href"].isNotNull() & pred(n["attrs"]["href"]))


def links() -> Column:
    """Every ``a`` element with an href, in document order."""
    return F.filter(nodes_col(), lambda n: (n["tag"].eqNullSafe("a")) & n["attrs"]["href"].isNotNull())
