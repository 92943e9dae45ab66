"""Keep the answers to postcode lookups current while pages of the second directory arrive.

The tables (``streaming.changes``), of which a batch merges and writes only the rows
that it affects:

* ``pages``: what the latest successful fetch of each url holds. A search page has the
  postcode it was asked for and its first hit, so a detail page that arrives late finds
  the postcodes it answers;
* ``answers``: the outcome of each searched postcode. All requests for a postcode have the
  same outcome, so it is stored once and joined to the requests when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoefslag.functions.postcodes import normalize_postcode
from hoefslag.operators import pages as P
from hoefslag.operators.dedupe import latest_per_key
from hoefslag.plans.lookup import FIELDS, answer, outcomes_of, requests_of
from hoefslag.plans.pages import is_detail_url, parse_directory
from hoefslag.session import shared_dir
from hoefslag.streaming.changes import ChangeTable, differences


class LookupStore:
    """The tables of a lookup at ``folder``, which only this job writes."""

    def __init__(self, spark: SparkSession, folder: str):
        text = lambda columns: ", ".join(f"{c} string" for c in columns)
        self.pages = ChangeTable(
            spark, f"{folder}/pages", ["url"], "url string, fetched_at timestamp, page_id bigint, key string, not_found boolean, "
            f"n_hits bigint, first_hit_url string, h1_count int, {text(['pc6', *FIELDS])}", recency=["fetched_at", "page_id"])
        self.answers = ChangeTable(spark, f"{folder}/answers", ["key"], text(["key", "status", "reason", *FIELDS]))

    def lookup(self, locations: DataFrame, number: int | None = None) -> DataFrame:
        """One row per request of the locations, by the answers after batch ``number`` (by default the last one)."""
        return answer(requests_of(locations), self.answers.after(self.answers.last() if number is None else number))


def affected_keys(store: LookupStore, number: int, fetched: DataFrame) -> DataFrame:
    """Postcodes whose answer may depend on the pages ``fetched`` (url): those that such a page was
    asked for, now or before, and those whose search page has it as first hit."""
    asked = store.pages.versions(number).filter("key IS NOT NULL")
    return asked.select("key", F.explode(F.array("url", "first_hit_url")).alias("url")) \
        .join(fetched, "url", "left_semi").select("key").distinct()


def chosen_searches(store: LookupStore, number: int, keys: DataFrame) -> DataFrame:
    """The latest search page of each of ``keys``, among the latest fetches of every url."""
    urls = store.pages.versions(number).join(keys, "key", "left_semi").select("url")
    searches = store.pages.after(number, urls).join(keys, "key", "left_semi")
    return latest_per_key(searches, ["key"], [F.col("fetched_at"), F.col("page_id")], keep=["not_found", "n_hits", "first_hit_url"])


def lookup_batch(spark: SparkSession, store: LookupStore, batch: DataFrame, number: int) -> DataFrame:
    """Take in the pages of one batch. Returns the answers it changes. Running a batch
    again gives the same."""
    shared_dir(spark)
    latest = P.latest_fetch_ids(batch, ["fetched_at", "page_id", "query_postcode"])
    fresh = parse_directory(batch).drop("url").join(latest, "page_id").withColumn("key", normalize_postcode("query_postcode"))
    pages = store.pages.write(number, fresh.withColumn("gone", F.lit(False)))

    keys = affected_keys(store, number, pages.select("url")).checkpoint()
    hits = chosen_searches(store, number, keys).checkpoint()
    details = store.pages.after(number, hits.select(F.col("first_hit_url").alias("url"))).filter(is_detail_url(F.col("url")))
    return store.answers.write(number, differences(store.answers.before(number, keys), outcomes_of(hits, details), ["key"]))
