"""The whole chain from stored pages to enriched locations in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoefslag.functions.postcodes import normalize_postcode, valid_pc6
from hoefslag.operators.dedupe import first_per_key
from hoefslag.operators.linking import fill_blanks, left_join_unique
from hoefslag.plans.columns import find_column
from hoefslag.plans.harvest import harvest
from hoefslag.plans.lookup import FIELDS, outcomes
from hoefslag.sources import csv_io, tables

REGISTER = {"name": "naam_manege", "street": "straat_en_huisnummer", "place": "plaats", "kvk": "telefoonnummer"}


def enrich_with_pages(locations: DataFrame, register_pages: DataFrame, directory_pages: DataFrame) -> DataFrame:
    """Locations with the business harvested at their postcode, and blank fields filled from
    the second directory, each by itself.

    Of several businesses at a postcode the one with the lowest name counts, then the
    lowest url. Both crawls are reduced to one row per postcode and combined, so the
    locations are joined once. It is an error if no index page was fetched.
    """
    register = first_per_key(harvest(register_pages, locations), ["postcode"], [F.col("naam_manege"), F.col("company_url")],
                             keep=list(REGISTER.values()))
    register = register.select(F.col("postcode").alias("key"), *(F.col(c).alias(n) for n, c in REGISTER.items()))
    found = outcomes(directory_pages).filter(F.col("status") == "matched") \
        .select("key", *(F.col(c).alias(f"found_{c}") for c in FIELDS))
    right = register.join(found, "key", "full")
    key = normalize_postcode(find_column(locations.columns, "postcode"))
    rows = locations.withColumns({"pc6": valid_pc6(key), "phone": F.col(find_column(locations.columns, "tel"))})
    joined = left_join_unique(rows, right, key, "key", [*REGISTER, *(f"found_{c}" for c in FIELDS)])
    return fill_blanks(joined, {c: f"found_{c}" for c in FIELDS}).drop(*(f"found_{c}" for c in FIELDS))


def enrich_from_pages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Enrich the locations from the stored pages of both directories alone. With ``target``
    the result is also written there, as ';' CSV with a byte-order mark."""
    out = enrich_with_pages(tables.locations(spark, data_dir), tables.register_pages(spark, data_dir),
                            tables.directory_pages(spark, data_dir))
    out = out.select("location_id", "loaded_at", "postcode_laden", "pc6", "name", "street", "place", "phone", "kvk")
    if target:
        csv_io.write_locations_csv(out, target, bom=True)
    return out
