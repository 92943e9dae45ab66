"""One consolidated list of businesses from all sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoefslag.functions.postcodes import PLACEHOLDER, kvk_number, normalize_postcode, valid_pc6
from hoefslag.functions.text import collapse_ws, is_blank, utrim
from hoefslag.plans.pages import company_page_records, directory_detail_records
from hoefslag.session import shared_dir, work_folder
from hoefslag.sources import tables

FIELDS = ["name", "street", "place", "phone", "kvk"]


def known(c: str) -> Column:
    """The value as stored, or null if it is blank or 'n.v.t.'."""
    return F.when(~is_blank(c) & (F.lower(utrim(c)) != PLACEHOLDER), F.col(c))


def consolidate(register: DataFrame, companies: DataFrame, details: DataFrame) -> DataFrame:
    """One row per valid postcode and compared name (trimmed, white space collapsed,
    lower case).

    Each field separately takes the first known value: from the register by ``seq``,
    then from company pages and at last from directory pages, both by ``url``. A
    register phone that has the form of a KvK number counts as one. Records without a
    valid postcode or a known name are left out.
    """
    number = kvk_number("telefoonnummer")
    records = register.select(
        F.lit(1).alias("source"), F.col("seq").cast("long").alias("seq"), F.lit("").alias("url"),
        F.col("postcode").alias("pc6"), F.col("naam_manege").alias("name"), F.col("straat_en_huisnummer").alias("street"),
        F.col("plaats").alias("place"), F.when(number.isNull(), F.col("telefoonnummer")).alias("phone"), number.alias("kvk"))
    for source, pages in ((2, companies), (3, details.withColumn("kvk", F.lit(None).cast("string")))):
        records = records.unionByName(pages.select(F.lit(source).alias("source"), F.lit(0).cast("long").alias("seq"),
                                                   "url", "pc6", *FIELDS))
    records = records.withColumn("pc6", valid_pc6(normalize_postcode("pc6"))) \
        .withColumns({c: known(c) for c in FIELDS}).filter(F.col("pc6").isNotNull() & F.col("name").isNotNull())
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("source", "seq", "url", c)))[c].alias(c)
    counts = [F.count_if(F.col("source") == n).alias(c) for n, c in enumerate(["n_register", "n_pages", "n_directory"], 1)]
    return records.groupBy("pc6", F.lower(collapse_ws("name")).alias("name_key")).agg(*map(first, FIELDS), *counts)


def business_master(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The consolidated business list, written as a table to ``target``, which must
    not exist yet (by default a new folder in the shared one), and read from there."""
    target = target or work_folder(spark, "businesses")
    shared_dir(spark)
    # Stored first: Spark would put the page rules in each place that uses one of their results.
    pages = [records(spark, data_dir).checkpoint() for records in (company_page_records, directory_detail_records)]
    consolidate(tables.register_rows(spark, data_dir), *pages).write.parquet(target)
    return spark.read.parquet(target)
