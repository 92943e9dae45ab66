"""Parquet tables of a data folder: one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The inputs the jobs read.
LOCATIONS = "locations"                # transport records, keyed by loading postcode
REGISTER_ROWS = "register_rows"        # harvested business register files, with seq
LOOKUP_RESULTS = "lookup_results"      # one row per postcode request to the second directory
REGISTER_PAGES = "register_pages"      # stored crawl of the first directory
DIRECTORY_PAGES = "directory_pages"    # stored crawl of the second directory


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOCATIONS)


def register_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTER_ROWS)


def lookup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOOKUP_RESULTS)


def register_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTER_PAGES)


def directory_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DIRECTORY_PAGES)
