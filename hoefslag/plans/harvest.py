"""Harvest the first directory's register from its stored crawl.

The crawl is followed as data: index pages give place links (labelled with the
province heading above each link, an as-of match within the page), place pages
give company links, company pages give records. Visit order is carried as
columns (``index_no``, ``place_no``, ``company_no``), so "first" means the
smallest visit position, never arrival order. Records are filtered on the
locations' allowlist, deduplicated per postcode and name, and written as
register rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoefslag.functions.postcodes import PLACEHOLDER, normalize_postcode
from hoefslag.functions.regions import canonical_province, parse_province_list
from hoefslag.functions.urls import resolve_rooted, url_host, url_path
from hoefslag.operators import pages as P
from hoefslag.operators.dedupe import first_per_key, latest_per_key
from hoefslag.operators.html_nodes import parse_pages, scan_links
from hoefslag.operators.linking import without_null
from hoefslag.operators.numbering import number_rows
from hoefslag.plans.enrich import allowed_postcodes_of
from hoefslag.plans.reports import business_name_key
from hoefslag.session import shared_dir, work_folder
from hoefslag.sources import tables

# The category index of the first directory, its site and domain.
INDEX_URL = "https://www.paardenbedrijven.example/fokken-en-houden-van-paarden"
SITE_ROOT = "https://www.paardenbedrijven.example"
SITE_DOMAIN = "paardenbedrijven.example"
HEADING_TAGS = ["h2", "h3", "h4", "strong", "b"]
REGISTER_COLUMNS = ["postcode", "naam_manege", "straat_en_huisnummer", "plaats", "telefoonnummer"]


# --------------------------------------------------------------------------- index pages

def _is_link(n):
    return n["tag"].eqNullSafe("a") & n["attrs"]["href"].isNotNull()


def _is_heading(n):
    return F.coalesce(n["tag"].isin(*HEADING_TAGS), F.lit(False))


def index_items() -> F.Column:
    """Links and heading elements of a parsed page in document order, as
    (pos, is_link, href, heading text)."""
    def item(n):
        return F.struct(n["pos"].alias("pos"), _is_link(n).alias("is_link"), n["attrs"]["href"].alias("href"),
                        F.when(_is_heading(n), P.text_of(n, "")).alias("heading"))

    return F.transform(F.filter(P.nodes_col(), lambda n: _is_link(n) | _is_heading(n)), item)


def own_company_links(url: Column, hrefs: Column, site_root: str = SITE_ROOT) -> Column:
    """Links of a page whose lower-cased path contains '/<slug>/', the
    slug being the last segment of the page's own URL path: rooted hrefs
    resolved against the site, first occurrences in document order."""
    slug = F.lower(F.element_at(F.split(F.regexp_replace(url_path(url), r"^/+|/+$", ""), "/"), -1))
    needle = F.concat(F.lit("/"), slug, F.lit("/"))
    resolved = F.transform(hrefs, lambda href: resolve_rooted(href, site_root))
    return F.array_distinct(F.filter(resolved, lambda h: F.lower(url_path(h)).contains(needle)))


def place_links_from(index_rows: DataFrame, index_url: str = INDEX_URL, domain: str = SITE_DOMAIN) -> DataFrame:
    """Place links from index pages' ``items``: each link gets the text of the
    nearest heading element starting before it, carried forward by a window
    over the page (an as-of match) and canonicalised after carrying, so a
    non-province heading resets the label to null."""
    rows = index_rows.select("index_no", "page_id", F.explode("items").alias("i")).select(
        "index_no", "page_id", "i.*")
    w = Window.partitionBy("page_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (rows.withColumn("link_no", F.sum(F.col("is_link").cast("int")).over(w).cast("int"))
            .withColumn("label", F.last("heading", ignorenulls=True).over(w)))
    links = rows.filter("is_link").withColumn("place_url", resolve_rooted(F.col("href"), index_url))
    links = links.filter(url_host("place_url").contains(domain) & (F.col("place_url") != index_url))
    return links.select("index_no", "link_no", "place_url", canonical_province("label").alias("province"))


def place_province_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place links on the category index pages, labelled with the province
    heading above each. Only index pages are parsed."""
    pages = tables.register_pages(spark, data_dir).filter(F.col("url").rlike(INDEX_PATTERN))
    return Crawl(pages, parse_index).place_links()


# --------------------------------------------------------------------------- place pages

def detail_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company detail links on each stored place page, in link order."""
    return Crawl(tables.register_pages(spark, data_dir), parse_links).detail_links()


# --------------------------------------------------------------------------- the crawl, parsed once

INDEX_PATTERN = rf"^{re.escape(INDEX_URL)}(\?pagina=[0-9]+)?$"
RECORD_COLUMNS = ["name", "pc6", "street", "place", "phone", "kvk", "contact"]


def index_number(url: str) -> Column:
    """Number of an index page. One too large for an integer names no page of the index."""
    return F.when(F.col(url) == INDEX_URL, F.lit(1)).otherwise(
        F.regexp_extract(url, r"\?pagina=([0-9]+)$", 1).try_cast("int"))


def parse_crawl(pages: DataFrame) -> DataFrame:
    """Parse every successful fetch once into all a harvest needs from it:
    ``items`` (links and headings, index pages only), ``company_links`` (links
    under the page's own slug, as on a place page) and the company record
    (company pages only: two path segments). Each output depends on its page
    alone, so pages can be parsed as they arrive and their outputs kept by
    page_id."""
    from hoefslag.plans.pages import company_fields, is_company_url

    parsed = parse_pages(P.successful(pages).select("page_id", "url", "html"))
    parsed = (parsed.withColumn("items", F.when(F.col("url").rlike(INDEX_PATTERN), index_items()))
              .withColumn("company_links", own_company_links(
                  F.col("url"), F.transform(P.links(), lambda n: n["attrs"]["href"]))))
    rec = company_fields(parsed)
    company = is_company_url(F.col("url"))
    fields = {"name": F.col("name"), "pc6": F.coalesce("sec_pc6", "prose_pc6"),
              "street": F.coalesce("sec_street", "prose_street"), "place": F.coalesce("sec_place", "prose_place"),
              "phone": F.col("phone"), "kvk": F.col("kvk"), "contact": F.col("contact")}
    return rec.select("page_id", "url", "items", "company_links", company.alias("is_company"),
                      *[F.when(company, v).alias(k) for k, v in fields.items()])


def parse_index(pages: DataFrame) -> DataFrame:
    """``items`` of the index pages alone."""
    index = P.successful(pages).filter(F.col("url").rlike(INDEX_PATTERN)).select("page_id", "url", "html")
    return parse_pages(index).select("page_id", "url", index_items().alias("items"))


def parse_links(pages: DataFrame) -> DataFrame:
    """What a job needs that only follows links: ``items`` of index pages, and the company
    links of all pages from a scan that builds no tree."""
    links = scan_links(P.successful(pages).select("page_id", "url", "html")) \
        .select("page_id", "url", own_company_links(F.col("url"), F.col("hrefs")).alias("company_links"))
    return links.unionByName(parse_index(pages), allowMissingColumns=True)


class Crawl:
    """The stored crawl of the first directory, prepared once per job.

    Every successful fetch is parsed once, by ``parse``, into narrow outputs. The latest
    successful fetch of every url is chosen on narrow columns, and every branch of a
    job reads the same parsed outputs and small link tables.
    """

    def __init__(self, register_pages: DataFrame, parse: Callable[[DataFrame], DataFrame] = parse_crawl):
        shared_dir(register_pages.sparkSession)
        self.ids = P.latest_fetch_ids(register_pages).checkpoint(eager=True)
        self.parsed = parse(register_pages).join(self.ids.select("page_id"), "page_id", "left_semi").checkpoint(eager=True)
        self._places: DataFrame | None = None
        self._links: DataFrame | None = None

    def require_index(self) -> None:
        if self.ids.filter(F.col("url").rlike(INDEX_PATTERN)).isEmpty():
            raise RuntimeError("no index page of the directory has a successful fetch")

    def place_links(self) -> DataFrame:
        """All place links of the index pages with their province labels."""
        if self._places is None:
            idx = self.parsed.filter(F.col("items").isNotNull()).withColumn("index_no", index_number("url")) \
                .dropna(subset="index_no")
            self._places = place_links_from(idx).checkpoint(eager=True)
        return self._places

    def available(self, places: DataFrame) -> DataFrame:
        """Place links whose page has a successful fetch."""
        return places.join(self.ids.select(F.col("url").alias("place_url")), "place_url", "left_semi")

    def detail_links(self) -> DataFrame:
        """Company links of every available place page (place_url, link_no, company_url)."""
        if self._links is None:
            places = self.available(self.place_links()).select("place_url").distinct()
            pages = self.parsed.join(places, self.parsed["url"] == places["place_url"], "inner")
            out = pages.select("place_url", F.posexplode("company_links").alias("i", "company_url"))
            self._links = out.select("place_url", (F.col("i") + 1).cast("int").alias("link_no"),
                                     "company_url").checkpoint(eager=True)
        return self._links

    def records(self, company_urls: DataFrame) -> DataFrame:
        """Company records of the given URLs (column ``company_url``)."""
        rec = self.parsed.filter("is_company").join(
            company_urls.select(F.col("company_url").alias("url")).distinct(), "url", "left_semi")
        return rec.select(F.col("url").alias("company_url"), "page_id", *RECORD_COLUMNS)


def visits(crawl: Crawl, provinces: str | None = None, max_places: int = 0) -> DataFrame:
    """Every company visit in harvest order with its record, at the first visit of each place.

    Columns: index_no, place_no, place_url, province, company_no, company_url
    and the record (name, pc6, street, place, phone, kvk, contact).
    Unavailable place and company pages are skipped; with ``provinces`` only
    links under wanted headings are followed, and with ``max_places`` only the
    first that many available place pages.
    """
    crawl.require_index()
    places = crawl.available(crawl.place_links())
    if provinces:
        wanted = [key for key, _ in parse_province_list(provinces)]
        places = places.filter(F.col("province").isin(wanted))
    if max_places:
        places = places.orderBy("index_no", "link_no").limit(max_places)
    # A company counts where it is visited first, so a place listed again adds nothing.
    places = first_per_key(places, ["place_url"], [F.col("index_no"), F.col("link_no")], keep=["index_no", "link_no", "province"])
    places = places.withColumnRenamed("link_no", "place_no")
    links = crawl.detail_links().join(places.select("place_url").distinct(), "place_url", "left_semi")
    links = links.withColumnRenamed("link_no", "company_no")
    records = crawl.records(links)
    return places.join(links, "place_url").join(records, "company_url")


def register_values(kept: DataFrame, extra: Sequence[Column | str] = ()) -> DataFrame:
    """Company records as register rows: missing and empty values become 'n.v.t.'."""
    def ph(c):
        return F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(PLACEHOLDER))

    return kept.select(ph("pc6").alias("postcode"), ph("name").alias("naam_manege"),
                       ph("street").alias("straat_en_huisnummer"), ph("place").alias("plaats"),
                       ph("contact").alias("telefoonnummer"), "place_url", "company_url", *extra)


VISIT_COLUMNS = ["index_no", "place_no", "company_no"]


def visit_order() -> list:
    """Harvest visit order: index page, place link, company link."""
    return [F.col(c) for c in VISIT_COLUMNS]


def harvest(register_pages: DataFrame | Crawl, locations: DataFrame, provinces: str | None = None,
            max_places: int = 0, filter_allowed: bool = True) -> DataFrame:
    """Harvested register rows: records with a postcode, kept when it is in the
    locations' allowlist (or all, tagged, with ``filter_allowed=False``), the
    first per postcode and trimmed lower-cased name in visit order, missing
    values as 'n.v.t.'. Also returns the visit columns, province and tag."""
    crawl = register_pages if isinstance(register_pages, Crawl) else Crawl(register_pages)
    v = visits(crawl, provinces, max_places).filter(F.col("pc6").isNotNull())
    allowed = allowed_postcodes_of(locations).select("pc6", F.lit(True).alias("_allowed"))
    v = v.join(allowed, "pc6", "left")
    if filter_allowed:
        v = v.filter(F.col("_allowed").isNotNull())
    v = v.withColumn("_name_key", business_name_key("name"))
    keep = [*VISIT_COLUMNS, "place_url", "company_url", "province", "name", "street", "place", "contact", "_allowed"]
    first = first_per_key(v, ["pc6", "_name_key"], visit_order(), keep=keep)
    tag = F.when(F.col("_allowed").isNotNull(), F.lit("IN-DATASET")).otherwise(F.lit("NOT-IN-DATASET")).alias("tag")
    return register_values(first, ["province", *VISIT_COLUMNS, tag])


def harvest_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest the first directory from stored pages into register rows for the
    locations' postcodes."""
    out = harvest(tables.register_pages(spark, data_dir), tables.locations(spark, data_dir))
    return out.select(*REGISTER_COLUMNS, "place_url", "company_url")


PROVINCES_OPTION = "Noord-Brabant, fryslân, Zeeland"
MAX_PLACES_OPTION = 25


def harvest_register_for_provinces(spark: SparkSession, data_dir: str, provinces: str = PROVINCES_OPTION,
                                   max_places: int = MAX_PLACES_OPTION) -> DataFrame:
    """Harvest only places listed under the wanted province headings, up to
    ``max_places`` available place pages, labelled with the province."""
    out = harvest(tables.register_pages(spark, data_dir), tables.locations(spark, data_dir), provinces, max_places)
    return out.select(*REGISTER_COLUMNS, "place_url", "company_url", "province")


def harvest_register_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest every business with a postcode, tagged by whether the postcode
    occurs in the locations."""
    out = harvest(tables.register_pages(spark, data_dir), tables.locations(spark, data_dir), filter_allowed=False)
    return out.select(*REGISTER_COLUMNS, "place_url", "company_url", "tag")


# --------------------------------------------------------------------------- coverage and summary

def coverage(crawl: Crawl, locations: DataFrame) -> DataFrame:
    """Per visited place link: company links, fetched, with postcode, kept."""
    visited = crawl.available(crawl.place_links())
    links = crawl.detail_links()
    fetched = crawl.ids.select(F.col("url").alias("company_url"), F.lit(True).alias("_fetched"))
    records = crawl.records(links).select("company_url", "pc6")
    allowed = allowed_postcodes_of(locations).select(F.col("pc6").alias("_pc6"), F.lit(True).alias("_allowed"))
    per_link = (links.join(fetched, "company_url", "left").join(records, "company_url", "left")
                .withColumn("_pc6", without_null("pc6", "company_url")).join(allowed, "_pc6", "left"))
    per_place = per_link.groupBy("place_url").agg(
        F.count(F.lit(1)).alias("company_links"),
        F.count("_fetched").alias("fetched"),
        F.count("pc6").alias("with_postcode"),
        F.count("_allowed").alias("kept"))
    out = visited.join(per_place, "place_url", "left")
    return out.select("index_no", "link_no", "place_url",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ["company_links", "fetched", "with_postcode", "kept"]])


def place_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visited place page: company links, how many were fetched, had a
    postcode and were kept."""
    return coverage(Crawl(tables.register_pages(spark, data_dir)), tables.locations(spark, data_dir))


def harvest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of a harvest run."""
    crawl = Crawl(tables.register_pages(spark, data_dir))
    loc = tables.locations(spark, data_dir)
    cov = coverage(crawl, loc).checkpoint(eager=True)
    sums = cov.agg(*[F.sum(c).alias(c) for c in ["company_links", "with_postcode", "kept"]])
    return spark.range(1).select(
        loc.select(F.count(F.lit(1))).scalar().alias("input_rows"),
        allowed_postcodes_of(loc).select(F.count(F.lit(1))).scalar().alias("distinct_keys"),
        crawl.place_links().select(F.count(F.lit(1))).scalar().alias("place_links"),
        cov.select(F.count(F.lit(1))).scalar().alias("places_visited"),
        sums.select(F.coalesce("company_links", F.lit(0))).scalar().cast("long").alias("company_links"),
        sums.select(F.coalesce("with_postcode", F.lit(0))).scalar().cast("long").alias("records_with_postcode"),
        sums.select(F.coalesce("kept", F.lit(0))).scalar().cast("long").alias("records_kept"),
        harvest(crawl, loc).select(F.count(F.lit(1))).scalar().alias("output_rows"))


def missing_linked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked place and company URLs without a usable stored copy: the list
    to fetch again."""
    pages = tables.register_pages(spark, data_dir)
    crawl = Crawl(pages, parse_links)
    places = crawl.place_links()
    companies = crawl.detail_links()
    cands = (places.select(F.col("place_url").alias("url"), F.lit(1).alias("_is_place"))
             .unionByName(companies.select(F.col("company_url").alias("url"), F.lit(0).alias("_is_place"))))
    per_url = cands.groupBy("url").agg(F.count(F.lit(1)).alias("times_linked"), F.max("_is_place").alias("_p"))
    missing = per_url.join(crawl.ids.select("url"), "url", "left_anti")
    fetches = pages.select("url", "fetched_at", "page_id", "status_code").join(missing.select("url"), "url",
                                                                              "left_semi")
    last = latest_per_key(fetches, ["url"], [F.col("fetched_at"), F.col("page_id")], keep=["status_code"])
    out = missing.join(last, "url", "left")
    return out.select("url", F.when(F.col("_p") == 1, "place").otherwise("company").alias("kind"),
                      "times_linked", F.col("status_code").alias("last_status"))


# --------------------------------------------------------------------------- register maintenance

def _business_key(df: DataFrame, postcode: str, name: str) -> DataFrame:
    return df.withColumn("_pc", normalize_postcode(postcode)).withColumn("_nm", business_name_key(name))


def merge_into_register(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Existing register rows unchanged, then each new record whose business
    key (normalised postcode, trimmed lower-cased name) no existing row has,
    first per key in visit order, numbered after the largest existing seq and
    marked with source_file 'harvest'. Re-merging adds nothing."""
    ex_keys = _business_key(existing, "postcode", "naam_manege").select("_pc", "_nm").distinct()
    fresh = _business_key(new, "postcode", "naam_manege").join(ex_keys, ["_pc", "_nm"], "left_anti")
    fresh = first_per_key(fresh, ["_pc", "_nm"], visit_order(),
                          keep=[*REGISTER_COLUMNS, "index_no", "place_no", "company_no"])
    start = existing.select(F.coalesce(F.max("seq"), F.lit(0))).scalar() + 1
    numbered = number_rows(fresh, visit_order(), start, out="seq")
    added = numbered.select("seq", F.lit("harvest").alias("source_file"), *REGISTER_COLUMNS)
    return existing.select("seq", "source_file", *REGISTER_COLUMNS).unionByName(added)


def register_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge a fresh harvest into the existing register rows, adding unseen
    businesses and never changing existing rows. The merged register is written
    as a table to ``target``, which must not exist yet (by default a new folder
    in the shared one), and returned as read from there."""
    new = harvest(tables.register_pages(spark, data_dir), tables.locations(spark, data_dir))
    target = target or work_folder(spark, "register")
    merge_into_register(tables.register_rows(spark, data_dir), new).write.parquet(target)
    return spark.read.parquet(target)


def diff_register(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare register rows (old, lowest seq per business key) with a harvest
    (new, first per key in visit order): new, gone, changed or same."""
    o = first_per_key(_business_key(old, "postcode", "naam_manege"), ["_pc", "_nm"], [F.col("seq")],
                      keep=["seq", "straat_en_huisnummer", "plaats", "telefoonnummer"])
    n = first_per_key(_business_key(new, "postcode", "naam_manege"), ["_pc", "_nm"], visit_order(),
                      keep=["company_url", "straat_en_huisnummer", "plaats", "telefoonnummer"])
    o = o.select("_pc", "_nm", F.col("seq").alias("old_seq"),
                 *[F.col(c).alias("o_" + c) for c in ["straat_en_huisnummer", "plaats", "telefoonnummer"]])
    n = n.select("_pc", "_nm", F.col("company_url").alias("new_company_url"),
                 *[F.col(c).alias("n_" + c) for c in ["straat_en_huisnummer", "plaats", "telefoonnummer"]])
    j = o.join(n, ["_pc", "_nm"], "full")
    same = F.lit(True)
    for c in ["straat_en_huisnummer", "plaats", "telefoonnummer"]:
        same = same & F.col("o_" + c).eqNullSafe(F.col("n_" + c))
    change = (F.when(F.col("old_seq").isNull(), "new").when(F.col("new_company_url").isNull(), "gone")
              .when(same, "same").otherwise("changed"))
    return j.select(F.col("_pc").alias("pc6"), F.col("_nm").alias("name_key"), change.alias("change"),
                    "old_seq", "new_company_url")


def harvest_register_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a fresh harvest with the existing register."""
    new = harvest(tables.register_pages(spark, data_dir), tables.locations(spark, data_dir))
    return diff_register(tables.register_rows(spark, data_dir), new)
