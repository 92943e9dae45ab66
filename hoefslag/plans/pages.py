"""Jobs over the stored page crawls: node tables, page text and record extraction.

Pages are selected and deduplicated first (filters cannot pass the Python
tokenizer), parsed once, and every rule is then a per-row expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoefslag.functions.postcodes import normalize_postcode
from hoefslag.functions.regions import parse_province_list
from hoefslag.functions.text import collapse_ws, utrim
from hoefslag.functions.urls import resolve_href, url_path
from hoefslag.operators import pages as P
from hoefslag.operators.dedupe import first_per_key, latest_per_key
from hoefslag.operators.html_nodes import explode_nodes, parse_pages
from hoefslag.sources import tables

# Site of the second directory; its links are resolved against this root.
DIRECTORY_SITE = "https://www.stallenwijzer.example"
DIRECTORY_DETAIL_PATH = "/fnrs-bedrijven/"
NO_RESULTS_TEXT = "Geen bedrijven gevonden"


def _with_html(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("html").isNotNull())


# --------------------------------------------------------------------------- nodes and text

def page_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both page crawls flattened into ordered element and text-node rows with
    nesting (``pos``, ``end_pos``, ``parent``), reused by every extraction."""
    reg = tables.register_pages(spark, data_dir).select("page_id", "url", "html", F.lit("register").alias("source"))
    dirp = tables.directory_pages(spark, data_dir).select("page_id", "url", "html",
                                                          F.lit("directory").alias("source"))
    return explode_nodes(parse_pages(_with_html(reg.unionByName(dirp))))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every stored page of the first directory."""
    parsed = parse_pages(_with_html(tables.register_pages(spark, data_dir)).select("page_id", "url", "html"))
    return parsed.select("page_id", "url", P.page_text().alias("text"))


def latest_page_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable stored copy of every fetched URL: its latest successful fetch."""
    return P.latest_page_per_url(tables.register_pages(spark, data_dir)).select(
        "page_id", "url", "fetched_at", "html")


# --------------------------------------------------------------------------- company page rules

def company_fields(parsed: DataFrame) -> DataFrame:
    """All company-page rules on a parsed page table: name; section address
    (sec_*), prose address (prose_*); phone, kvk and contact."""
    df = P.add_texts(P.add_name(parsed))
    df = P.add_section_address(P.add_section_lines(df), "_lines", prefix="sec_")
    df = P.add_prose_address(df.withColumn("_intro", P.prose_intro()), "_intro", prefix="prose_")
    df = df.withColumn("phone", P.phone_of_section(F.col("_texts"))).withColumn("kvk", P.kvk_of_text(P.page_text()))
    return df.withColumn("contact", F.coalesce("phone", "kvk")).drop("_lines", "_intro", "_texts", "frags", "nodes")


def _register_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_pages(_with_html(tables.register_pages(spark, data_dir)).select("page_id", "url", "html"))


def extract_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business name of each stored page: heading, else emphasised text, else
    a title-cased name derived from the URL."""
    return P.add_name(_register_parsed(spark, data_dir)).select("page_id", "url", "name")


def extract_section_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street, postcode and town from the lines after a main-branch heading."""
    parsed = P.add_section_address(P.add_section_lines(_register_parsed(spark, data_dir)), "_lines")
    return parsed.select("page_id", "pc6", "street", "place")


def extract_prose_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street, postcode and town from an introductory 'gevestigd op ... te'
    sentence."""
    parsed = _register_parsed(spark, data_dir).withColumn("_intro", P.prose_intro())
    return P.add_prose_address(parsed, "_intro").select("page_id", "pc6", "street", "place")


def extract_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone from the telephone section, KvK number from the page text, and
    the combined contact value."""
    parsed = _register_parsed(spark, data_dir)
    out = parsed.select("page_id", P.phone_of_section().alias("phone"), P.kvk_of_text(P.page_text()).alias("kvk"))
    return out.withColumn("contact", F.coalesce("phone", "kvk"))


def is_company_url(url) -> F.Column:
    """Company pages have exactly two non-empty path segments."""
    return F.size(F.filter(F.split(url_path(url), "/"), lambda s: s != "")) == 2


def company_records(register_pages: DataFrame) -> DataFrame:
    """One business record per company URL, from its latest successful fetch:
    section address with prose fallback per field, and contacts."""
    companies = register_pages.filter(is_company_url(F.col("url")))
    rec = company_fields(parse_pages(P.successful(companies).select("page_id", "url", "html")))
    latest = P.latest_fetch_ids(companies).select("page_id")
    return rec.join(latest, "page_id", "left_semi").select(
        "page_id", "url", "name",
        F.coalesce("sec_pc6", "prose_pc6").alias("pc6"),
        F.coalesce("sec_street", "prose_street").alias("street"),
        F.coalesce("sec_place", "prose_place").alias("place"),
        "phone", "kvk", "contact")


def company_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One business record per stored company page."""
    return company_records(tables.register_pages(spark, data_dir))


# --------------------------------------------------------------------------- second directory

def detail_fields(parsed: DataFrame) -> DataFrame:
    """Add the detail-page fields to parsed directory pages: h1_count, name
    (trimmed text of the first h1), pc6, street and place from the address
    lines, phone (text of the first 'tel:' link)."""
    df = P.add_line_address(parsed.withColumn("_lines", P.address_lines()), "_lines")
    h1 = P.first_node(lambda n: n["tag"].eqNullSafe("h1"))
    tel = P.first_link(lambda h: h.startswith("tel:"))
    return (df.withColumn("h1_count", F.size(F.filter(P.nodes_col(), lambda n: n["tag"].eqNullSafe("h1"))).cast("int"))
            .withColumn("name", F.when(h1.isNotNull(), utrim(P.shown(P.raw_text_of(h1)))))
            .withColumn("phone", F.when(tel.isNotNull(), utrim(P.shown(P.raw_text_of(tel)))))
            .drop("_lines"))


def search_fields(parsed: DataFrame) -> DataFrame:
    """Add the search-page fields: not_found (the page says no business was
    found), n_hits (links to detail pages, repeats counted) and first_hit_url
    (the first of them, resolved against the site)."""
    hits = F.filter(P.links(), lambda n: n["attrs"]["href"].contains(DIRECTORY_DETAIL_PATH))
    df = parsed.withColumn("_hits", F.transform(hits, lambda n: n["attrs"]["href"]))
    return (df.withColumn("not_found", P.page_text().contains(NO_RESULTS_TEXT))
            .withColumn("n_hits", F.size("_hits").cast("long"))
            .withColumn("first_hit_url", F.when(F.size("_hits") > 0,
                                                resolve_href(F.get(F.col("_hits"), 0), DIRECTORY_SITE)))
            .drop("_hits"))


def is_detail_url(url) -> F.Column:
    return url_path(url).startswith(DIRECTORY_DETAIL_PATH)


def directory_records(directory_pages: DataFrame) -> DataFrame:
    """Business record of each detail page (latest successful fetch per url
    under the detail path): h1 count and name, address lines, phone link."""
    details = directory_pages.filter(is_detail_url(F.col("url")))
    out = detail_fields(parse_pages(P.successful(details).select("page_id", "url", "html")))
    return out.join(P.latest_fetch_ids(details).select("page_id"), "page_id", "left_semi").select("page_id", "url", "h1_count", "name", "pc6", "street", "place", "phone")


def directory_detail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business record from each stored detail page of the second directory."""
    return directory_records(tables.directory_pages(spark, data_dir))


def latest_search_ids(directory_pages: DataFrame) -> DataFrame:
    """(key, page_id) of the latest successful search page per searched key
    (query postcode without whitespace, upper-cased), on narrow columns."""
    search = P.successful(directory_pages).filter(F.col("query_postcode").isNotNull())
    search = search.select(normalize_postcode("query_postcode").alias("key"), "fetched_at", "page_id")
    return latest_per_key(search, ["key"], [F.col("fetched_at"), F.col("page_id")], keep=["page_id"])


def search_hits(directory_pages: DataFrame) -> DataFrame:
    """Per searched postcode key: its latest successful search page, whether it
    found nothing, how many detail links it lists and the first one."""
    pages = P.successful(directory_pages).filter(F.col("query_postcode").isNotNull())
    out = search_fields(parse_pages(pages.select("page_id", "html")))
    return out.join(latest_search_ids(directory_pages), "page_id").select("key", "page_id", "not_found", "n_hits", "first_hit_url")


def parse_directory(directory_pages: DataFrame) -> DataFrame:
    """Parse successful directory pages once into search fields (search pages)
    and detail fields (detail pages); each depends on its page alone."""
    parsed = parse_pages(P.successful(directory_pages).select("page_id", "url", "query_postcode", "html"))
    out = detail_fields(search_fields(parsed))
    search = F.col("query_postcode").isNotNull()
    detail = is_detail_url(F.col("url"))
    return out.select(
        "page_id", "url",
        *[F.when(search, F.col(c)).alias(c) for c in ["not_found", "n_hits", "first_hit_url"]],
        *[F.when(detail, F.col(c)).alias(c) for c in ["h1_count", "name", "pc6", "street", "place", "phone"]])


def search_first_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per searched postcode: nothing found, number of hits, first detail link."""
    return search_hits(tables.directory_pages(spark, data_dir))


# --------------------------------------------------------------------------- listing blocks

BLOCK_GROUPS = [  # candidate containers, in priority order
    ("div.bedrijf", lambda n: (n["tag"].eqNullSafe("div")) & P.has_class(n, "bedrijf")),
    ("article", lambda n: n["tag"].eqNullSafe("article")),
    ("li", lambda n: n["tag"].eqNullSafe("li")),
    ("div", lambda n: n["tag"].eqNullSafe("div")),
]
NAME_TAGS = ["h1", "h2", "h3", "strong", "b"]
KEY_CHARS = 160
EDGE_CHARS = r"^[ ,;\-]+|[ ,;\-]+\z"


def _block_struct(b, with_fields: bool):
    text = P.text_of(b, "")
    fields = [b["pos"].alias("pos"), b["tag"].alias("tag"), text.alias("text"),
              F.coalesce(F.nullif(b["attrs"]["id"], F.lit("")), F.substring(text, 1, KEY_CHARS)).alias("block_key")]
    if with_fields:
        inside = F.slice(P.nodes_col(), b["pos"] + 2, b["end_pos"] - b["pos"])

        def first_text(tag):
            return F.nullif(P.text_of(F.get(F.filter(inside, lambda x: x["tag"].eqNullSafe(tag)), 0), ""), F.lit(""))

        flat = collapse_ws(P.text_of(b, " "))
        fields += [F.coalesce(*[first_text(t) for t in ["a", *NAME_TAGS]]).alias("name"), flat.alias("flat")]
    return F.struct(*fields)


def blocks(parsed: DataFrame, with_fields: bool = False) -> DataFrame:
    """Candidate blocks of each page, deduplicated by block key (first in
    group-then-document order), numbered per page."""
    groups = [F.transform(F.filter(P.nodes_col(), pred), lambda b: _block_struct(b, with_fields)) for _, pred in BLOCK_GROUPS]
    cand = parsed.select("page_id", F.posexplode(F.concat(*groups)).alias("ord", "c"))
    cand = cand.filter(F.col("c.text") != "").select("page_id", "ord", "c.*")
    keep = [c for c in cand.columns if c not in ("page_id", "block_key")]
    first = first_per_key(cand, ["page_id", "block_key"], [F.col("ord")], keep=keep)
    w = Window.partitionBy("page_id").orderBy("ord")
    return first.withColumn("block_no", F.row_number().over(w).cast("int"))


def listing_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate business blocks on listing pages, deduplicated by id or
    leading text."""
    return blocks(_register_parsed(spark, data_dir)).select("page_id", "block_no", "tag", "block_key", "text")


def listing_block_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, street, postcode, town and phone read from each listing block."""
    return block_fields(_register_parsed(spark, data_dir))


def block_fields(parsed: DataFrame) -> DataFrame:
    """Fields of every listing block of parsed pages: name (first link text,
    else first non-empty h1, h2, h3, strong, b), street (text before the
    first postcode), pc6, place (first word after it) and phone."""
    b = blocks(parsed, with_fields=True)
    b = P.cut_at(b, "flat", P.PC_TEXT)
    m = F.col("_match")
    found = m.isNotNull()
    before, after = (F.regexp_replace(side, EDGE_CHARS, "") for side in ("_left", "_right"))
    b = b.withColumn("_after", F.when(found, after))
    token = F.regexp_replace(F.get(F.split(F.col("_after"), " "), 0), r"^,+|,+\z", "")
    return b.select(
        "page_id", "block_no", "name",
        F.when(found, F.nullif(utrim(before), F.lit(""))).alias("street"),
        F.when(found, F.concat(F.regexp_extract(m, P.PC_TEXT, 1), F.regexp_extract(m, P.PC_TEXT, 2))).alias("pc6"),
        F.when(F.col("_after") != "", token).alias("place"),
        F.regexp_substr(F.col("flat"), F.lit(P.PHONE)).alias("phone"))


# --------------------------------------------------------------------------- region filter

WANTED_REGIONS = "Zuid-Holland, Utrecht, Brabant"


def pages_in_regions(parsed: DataFrame, wanted: str) -> DataFrame:
    """Pages whose lower-cased url or text contains an alias of a wanted
    province (an unknown item is its own alias)."""
    aliases = [a for _, al in parse_province_list(wanted) for a in al]
    url = F.lower(F.col("url"))
    text = F.lower(P.page_text())
    cond = F.lit(False)
    for a in aliases:
        cond = cond | url.contains(a) | text.contains(a)
    return parsed.filter(cond)


def filter_pages_by_region(spark: SparkSession, data_dir: str, wanted: str = WANTED_REGIONS) -> DataFrame:
    """Stored pages that belong to the wanted provinces."""
    return pages_in_regions(_register_parsed(spark, data_dir), wanted).select("page_id", "url")
