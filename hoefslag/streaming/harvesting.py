"""Keep the harvested register current while crawled pages keep arriving.

A batch parses its own pages and passes their changes along the link graph, from index
pages to places to companies to register rows. Each step is a stored table
(``streaming.changes``), of which a batch reads only the rows that it affects:

* ``pages``: what the latest successful fetch of each url holds;
* ``place_visits``: where an index page first links a place;
* ``company_visits``: where a place page links a company;
* ``candidates``: companies with a wanted postcode, ranked by their first visit at
  each postcode and name. When the first one goes, the next one moves up;
* ``register``: the first candidates as register rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoefslag.operators import pages as P
from hoefslag.operators.dedupe import first_per_key
from hoefslag.plans.enrich import allowed_postcodes_of
from hoefslag.plans.harvest import (RECORD_COLUMNS, REGISTER_COLUMNS, index_number, parse_crawl,
                                    place_links_from, register_values)
from hoefslag.plans.reports import business_name_key
from hoefslag.session import shared_dir, work_folder
from hoefslag.sources import tables
from hoefslag.streaming.changes import ChangeTable, differences, newer_pages

VISIT = ["index_no", "place_no", "company_no"]
RANKED = [*VISIT, "place_url", "name", "street", "place", "contact"]
TEXT = "{} string".format


class HarvestStore:
    """The tables of a harvest at ``folder``, which only this job writes."""

    def __init__(self, spark: SparkSession, folder: str):
        table = lambda name, key, schema: ChangeTable(spark, f"{folder}/{name}", key, schema)
        self.pages = table("pages", ["url"], "url string, fetched_at timestamp, page_id bigint, "
                           "places array<struct<place_url: string, index_no: int, place_no: int>>, companies array<string>, "
                           f"is_company boolean, {', '.join(map(TEXT, RECORD_COLUMNS))}")
        self.place_visits = table("place_visits", ["place_url", "index_url"],
                                  "place_url string, index_url string, index_no int, place_no int")
        self.company_visits = table("company_visits", ["company_url", "place_url"],
                                    "company_url string, place_url string, company_no int")
        self.candidates = table("candidates", ["pc6", "name_key", "company_url"],
                                "pc6 string, name_key string, company_url string, index_no int, place_no int, company_no int, "
                                "place_url string, name string, street string, place string, contact string")
        self.register = table("register", ["company_url"], ", ".join(map(TEXT, ["company_url", *REGISTER_COLUMNS, "place_url"])))

    def harvested(self, number: int | None = None) -> DataFrame:
        """The register after batch ``number`` (by default the last one)."""
        return self.register.after(self.register.last() if number is None else number).select(*REGISTER_COLUMNS, "place_url", "company_url")


def parsed_pages(batch: DataFrame) -> DataFrame:
    """What each url of a batch holds by its latest successful fetch there."""
    latest = P.latest_fetch_ids(batch, ["fetched_at", "page_id"]).select("page_id", "fetched_at")
    parsed = parse_crawl(batch).join(latest, "page_id").checkpoint()
    index = parsed.filter(F.col("items").isNotNull()).withColumn("index_no", index_number("url")).dropna(subset="index_no")
    links = place_links_from(index).join(index.select("index_no", "page_id"), "index_no")
    first = links.groupBy("page_id", "place_url", "index_no").agg(F.min("link_no").alias("place_no")) \
        .groupBy("page_id").agg(F.collect_list(F.struct("place_url", "index_no", "place_no")).alias("places"))
    return parsed.withColumnRenamed("company_links", "companies").join(first, "page_id", "left")


def _place_visits(pages: DataFrame) -> DataFrame:
    return pages.select(F.col("url").alias("index_url"), F.explode("places").alias("p")).select(
        "p.place_url", "index_url", "p.index_no", "p.place_no")


def _company_visits(pages: DataFrame) -> DataFrame:
    found = pages.select(F.col("url").alias("place_url"), F.posexplode("companies").alias("i", "company_url"))
    return found.select("company_url", "place_url", (F.col("i") + 1).alias("company_no"))


def ranked(store: HarvestStore, number: int, companies: DataFrame, allowed: DataFrame) -> DataFrame:
    """Candidates among ``companies`` (company_url), each with its first visit."""
    visits = store.company_visits.after(number, companies).checkpoint()
    places = store.place_visits.after(number, visits.select("place_url"))
    places = first_per_key(places, ["place_url"], [F.col("index_no"), F.col("place_no")], keep=["index_no", "place_no"])
    first = first_per_key(visits.join(places, "place_url"), ["company_url"], [F.col(c) for c in VISIT], keep=[*VISIT, "place_url"])
    records = store.pages.after(number, companies.select(F.col("company_url").alias("url"))).filter("is_company AND pc6 IS NOT NULL")
    met = first.join(records.withColumnRenamed("url", "company_url"), "company_url").join(allowed, "pc6", "left_semi")
    return met.select("pc6", business_name_key("name").alias("name_key"), "company_url", *RANKED)


def winners(candidates: DataFrame) -> DataFrame:
    """Register rows of the first candidates by visit at each postcode and name."""
    first = first_per_key(candidates, ["pc6", "name_key"], [F.col(c) for c in VISIT], keep=["company_url", *RANKED])
    return register_values(first).select("company_url", *REGISTER_COLUMNS, "place_url")


def harvest_batch(spark: SparkSession, store: HarvestStore, batch: DataFrame, locations: DataFrame, number: int) -> DataFrame:
    """Take in the pages of one batch. Returns its changes to the register: company_url, the
    register columns, place_url and ``gone``. Running a batch again gives the same."""
    shared_dir(spark)
    pages, old = newer_pages(store.pages, number, parsed_pages(batch))
    place_changes = store.place_visits.write(number, differences(
        _place_visits(old), _place_visits(pages), ["place_url", "index_url"]))
    company_changes = store.company_visits.write(number, differences(
        _company_visits(old), _company_visits(pages), ["company_url", "place_url"]))

    moved = store.company_visits.after(number, place_changes.select("place_url"))
    companies = moved.select("company_url").union(company_changes.select("company_url")) \
        .union(pages.filter("is_company").select("url")).distinct().checkpoint()
    candidate_changes = store.candidates.write(number, differences(
        store.candidates.before(number, companies), ranked(store, number, companies, allowed_postcodes_of(locations)),
        store.candidates.key))

    keys = candidate_changes.select("pc6", "name_key").distinct()
    return store.register.write(number, differences(
        winners(store.candidates.before(number, keys)), winners(store.candidates.after(number, keys)), ["company_url"]))


def harvest_register_incremental(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Harvest the stored crawl month by month (UTC, by fetch time), and list what each
    month added to, removed from or changed in the register.

    The tables behind it are kept at ``folder``, by default a new one in the shared folder.
    """
    pages, locations = tables.register_pages(spark, data_dir), tables.locations(spark, data_dir)
    month = F.trunc("fetched_at", "month")
    months = [row.month for row in pages.select(month.alias("month")).distinct().orderBy("month").collect()]
    store = HarvestStore(spark, folder or work_folder(spark, "harvest"))
    values = [*REGISTER_COLUMNS, "place_url"]
    found = spark.createDataFrame([], "batch date, company_url string, change string, " + ", ".join(map(TEXT, values)))
    for number, start in enumerate(months):
        changes = harvest_batch(spark, store, pages.filter(month == F.lit(start)), locations, number)
        before = store.register.before(number, changes.select("company_url")).select("company_url", F.lit(True).alias("_known"))
        change = F.when(F.col("gone"), "removed").when(F.col("_known"), "changed").otherwise("added")
        found = found.union(changes.join(before, "company_url", "left").select(
            F.lit(start).alias("batch"), "company_url", change.alias("change"),
            *(F.when(~F.col("gone"), F.col(c)).alias(c) for c in values)))
    return found
