"""Identify the business behind a location record from all that the record says."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoefslag.functions.postcodes import kvk_number, normalize_postcode, valid_pc6
from hoefslag.functions.text import collapse_ws
from hoefslag.operators.linking import left_join_unique
from hoefslag.plans.columns import find_column
from hoefslag.plans.master import FIELDS, business_master, known
from hoefslag.sources import tables

RULES = ["kvk", "phone", "name", "postcode"]  # the most telling evidence first


def phone_key(c: str) -> Column:
    """Digits of a phone number in national form; null if it has none."""
    number = F.regexp_replace(F.regexp_replace(c, "[^0-9+]", ""), r"^(\+31|0031)", "0")
    return F.when(F.col(c).rlike("[0-9]"), number)


def evidence(kvk: str, phone: str, name_key: Column, pc6: Column) -> dict[str, Column]:
    """What each rule compares; null matches nothing."""
    return {"kvk": kvk_number(kvk).cast("long").cast("string"), "phone": phone_key(phone),
            "name": F.concat(pc6, F.lit(" "), name_key), "postcode": pc6}


def identify(locations: DataFrame, businesses: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Every location row with the business that it points to, and by which rule.

    The rules are tried in the order of ``RULES``; one decides if exactly one business
    has the row's value. ``n_at_postcode`` counts the businesses at the row's postcode.
    ``keep`` names the columns of ``locations`` to return (default: all). Only they and
    the compared values go through the joins.
    """
    columns = list(keep or locations.columns)
    postcode, name, phone, kvk = (find_column(locations.columns, c) for c in ["postcode", "naam", "tel", "kvk"])
    keys = evidence(kvk, phone, F.lower(collapse_ws(known(name))), valid_pc6(normalize_postcode(postcode)))
    compared = locations.select(*(F.col(f"`{c}`") for c in columns), *(key.alias(f"_{rule}") for rule, key in keys.items()))
    business = F.struct(F.col("pc6").alias("biz_pc6"), *FIELDS)
    out = compared.withColumns({"_found": F.lit(None).cast(businesses.select(business.alias("b")).schema["b"].dataType),
                                "_rule": F.lit(None).cast("string")})
    for rule, key in evidence("kvk", "phone", F.col("name_key"), F.col("pc6")).items():
        met = businesses.select(key.alias("key"), business.alias("b")).filter(F.col("key").isNotNull()) \
            .groupBy("key").agg(F.count(F.lit(1)).alias("_n"), F.min("b").alias("b")) \
            .withColumn("_by", F.when(F.col("_n") == 1, F.col("b")))
        out = left_join_unique(out.drop("_n"), met, F.col(f"_{rule}"), "key", ["_n", "_by"], keys_in=compared)
        decides = F.col("_found").isNull() & F.col("_by").isNotNull()
        out = out.withColumns({"_found": F.coalesce("_found", "_by"), "_rule": F.when(decides, rule).otherwise(F.col("_rule"))}) \
            .drop("_by", f"_{rule}")
    return out.select(*(F.col(f"`{c}`") for c in columns), F.col("_rule").alias("matched_by"),
                      *(F.col("_found")[c].alias(c) for c in ["biz_pc6", *FIELDS]),
                      F.coalesce("_n", F.lit(0)).cast("long").alias("n_at_postcode"))


def identify_location_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business behind every location record, from its KvK number, phone, name and
    postcode, where exactly one known business fits."""
    return identify(tables.locations(spark, data_dir), business_master(spark, data_dir),
                    keep=["location_id", "loaded_at", "postcode_laden"])
