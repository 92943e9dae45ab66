"""Look location postcodes up in the second directory's stored crawl.

Each distinct request key is resolved once: its latest successful search page,
the first detail link, that detail page's record and a postcode check give an
outcome status. The per-key outcomes (bounded by the number of distinct
postcodes) are then joined back to every request, so a hot postcode costs one
resolution, never a group of its requests in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoefslag.functions.postcodes import (
    STATUS_ERROR, STATUS_MISMATCH, STATUS_NO_LINK, STATUS_NOT_FOUND, normalize_postcode,
)
from hoefslag.functions.text import strip_ws, utrim
from hoefslag.operators.dedupe import latest_per_key
from hoefslag.operators.linking import left_join_unique, without_null
from hoefslag.plans.columns import column_at
from hoefslag.operators import pages as P
from hoefslag.plans.pages import is_detail_url, parse_directory
from hoefslag.session import shared_dir
from hoefslag.sources import tables

STATUSES = ["matched", "mismatch", "no_link", "not_found", "error"]
# Status texts of the legacy lookup files, written in the name field.
LEGACY_NAME = {"not_found": STATUS_NOT_FOUND, "no_link": STATUS_NO_LINK, "mismatch": STATUS_MISMATCH,
               "error": STATUS_ERROR}
FIELDS = ["name", "street", "place", "phone"]


def requests_of(locations: DataFrame) -> DataFrame:
    """One request per location row with a postcode in its second column:
    trimmed and upper-cased (inner spaces stay); ``key`` drops all whitespace."""
    pc = column_at(locations.columns, 1)
    req = locations.filter(F.col(pc).isNotNull()).select("location_id", F.upper(utrim(pc)).alias("request"))
    return req.withColumn("key", strip_ws("request"))


def outcomes_of(hits: DataFrame, details: DataFrame) -> DataFrame:
    """One outcome per searched key: status, the reason of an error, and the matched
    record's fields. ``hits`` has the search page of each key (key, not_found, n_hits,
    first_hit_url) and ``details`` the record of each detail page by ``url``."""
    record = details.select(F.col("url").alias("_hit"), "h1_count", *(F.col(c).alias("d_" + c) for c in ["pc6", *FIELDS]),
                            F.lit(True).alias("_detail"))
    j = hits.withColumn("_hit", without_null("first_hit_url", "key")).join(record, "_hit", "left")
    status = (F.when(F.col("not_found"), "not_found")
              .when(F.col("n_hits") == 0, "no_link")
              .when(F.col("_detail").isNull() | (F.col("h1_count") != 1), "error")
              .when(F.col("d_pc6").isNull() | (F.col("d_pc6") != F.col("key")), "mismatch")
              .otherwise("matched"))
    reason = (F.when(F.col("not_found") | (F.col("n_hits") == 0), F.lit(None))
              .when(F.col("_detail").isNull(), "detail_unavailable")
              .when(F.col("h1_count") != 1, "bad_heading"))
    j = j.withColumn("status", status).withColumn("reason", F.when(F.col("status") == "error", reason))
    matched = F.col("status") == "matched"
    return j.select("key", "status", "reason", *[F.when(matched, F.col("d_" + f)).alias(f) for f in FIELDS])


def outcomes(directory_pages: DataFrame) -> DataFrame:
    """One outcome per searched key from the stored crawl. Every successful fetch is
    parsed once; of each url the latest one counts, and of those the latest for each key."""
    shared_dir(directory_pages.sparkSession)
    latest = P.latest_fetch_ids(directory_pages, ["fetched_at", "page_id", "query_postcode"]).checkpoint()
    parsed = parse_directory(directory_pages).join(latest.select("page_id"), "page_id", "left_semi").checkpoint()
    searched = latest.filter(F.col("query_postcode").isNotNull()).withColumn("key", normalize_postcode("query_postcode"))
    chosen = latest_per_key(searched, ["key"], [F.col("fetched_at"), F.col("page_id")], keep=["page_id"])
    hits = chosen.join(parsed.select("page_id", "not_found", "n_hits", "first_hit_url"), "page_id")
    return outcomes_of(hits, parsed.filter(is_detail_url(F.col("url"))))


def answer(requests: DataFrame, found: DataFrame) -> DataFrame:
    """``requests`` with the outcome of their key. Those whose key has none end as 'error'."""
    out = left_join_unique(requests, found.withColumnRenamed("key", "_k"), F.col("key"), "_k", ["status", "reason", *FIELDS])
    return (out.withColumn("reason", F.when(F.col("status").isNull(), F.lit("no_search_page"))
                           .otherwise(F.col("reason")))
            .withColumn("status", F.coalesce(F.col("status"), F.lit("error"))))


def lookup(locations: DataFrame, directory_pages: DataFrame) -> DataFrame:
    """One row per request: location_id, request, key, status, reason and the
    matched fields."""
    return answer(requests_of(locations), outcomes(directory_pages))


def answered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each requested key with ``n_requests``: requests are counted before
    they are answered."""
    counts = requests_of(tables.locations(spark, data_dir)).groupBy("key").agg(F.count(F.lit(1)).alias("n_requests"))
    return answer(counts, outcomes(tables.directory_pages(spark, data_dir)))


def lookup_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look every location postcode up in the stored second directory, with an
    outcome status per request."""
    out = lookup(tables.locations(spark, data_dir), tables.directory_pages(spark, data_dir))
    return out.select("location_id", "request", "status", *FIELDS)


def lookup_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts per status over requests and distinct postcodes."""
    return answered_keys(spark, data_dir).groupBy("status").agg(
        F.sum("n_requests").alias("n_requests"), F.count(F.lit(1)).alias("n_keys"))


def lookup_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcodes whose lookup failed for technical reasons, with the reason and
    the HTTP status of the latest search fetch: the list to fetch again."""
    pages = tables.directory_pages(spark, data_dir)
    per_key = answered_keys(spark, data_dir).filter(F.col("status") == "error")
    search = pages.filter(F.col("query_postcode").isNotNull()).withColumn("key", normalize_postcode("query_postcode"))
    last = latest_per_key(search, ["key"], [F.col("fetched_at"), F.col("page_id")], keep=["status_code"])
    j = per_key.join(last, "key", "left")
    return j.select("key", "reason", "n_requests", F.col("status_code").alias("last_search_status"))


def legacy_rows(lookup_rows: DataFrame) -> DataFrame:
    """Lookup outcomes in the legacy file layout: the request as postcode,
    status texts in the name field, empty strings for missing values."""
    name = F.col("name")
    for status, text in LEGACY_NAME.items():
        name = F.when(F.col("status") == status, F.lit(text)).otherwise(name)
    return lookup_rows.select(
        F.col("request").alias("postcode"), F.coalesce(name, F.lit("")).alias("naam_manege"),
        *[F.coalesce(F.col(c), F.lit("")).alias(o) for c, o in
          [("street", "straat_en_huisnummer"), ("place", "plaats"), ("phone", "telefoonnummer")]])


def lookup_legacy_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup outcomes in the second directory's legacy file layout."""
    return legacy_rows(lookup(tables.locations(spark, data_dir), tables.directory_pages(spark, data_dir)))
