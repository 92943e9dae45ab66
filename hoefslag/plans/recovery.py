"""Propose postcodes for location records that lack a usable one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoefslag.functions.postcodes import PLACEHOLDER, normalize_postcode, valid_pc6
from hoefslag.functions.text import collapse_ws
from hoefslag.operators.linking import left_join_unique
from hoefslag.plans import sqlbits as q
from hoefslag.plans.columns import find_column
from hoefslag.plans.enrich import conform_locations, register_side
from hoefslag.sources import tables


def address_key(street: str, place: str) -> Column:
    """Street with house number and town in a compared form; null if either is missing."""
    parts = [F.lower(collapse_ws(c)) for c in (street, place)]
    known = [F.when(~part.isin("", PLACEHOLDER), part) for part in parts]
    return F.concat(known[0], F.lit("\n"), known[1])


def recover_postcodes(locations: DataFrame, register: DataFrame) -> DataFrame:
    """Location rows whose postcode has no usable form, with the number of valid
    postcodes known at their address, that postcode if there is only one, and the
    register business there."""
    columns = locations.columns
    postcode, street, place = (find_column(columns, part) for part in ("postcode", "straat", "plaats"))
    known = locations.select(address_key(street, place).alias("address"), F.col(postcode).alias("postcode")).unionByName(
        register.select(address_key("straat_en_huisnummer", "plaats").alias("address"), "postcode"))
    known = known.select("address", valid_pc6(normalize_postcode("postcode")).alias("pc6")) \
        .filter(F.col("address").isNotNull() & F.col("pc6").isNotNull()).distinct()
    found = known.groupBy("address").agg(F.count(F.lit(1)).alias("_n"), F.min("pc6").alias("pc6")) \
        .withColumn("pc6", F.when(F.col("_n") == 1, F.col("pc6"))) \
        .join(register_side(register).select("pc6", "reg_name"), "pc6", "left") \
        .withColumnRenamed("pc6", "proposed_pc6")
    lost = conform_locations(locations).filter(F.col("kind").isNull()).select(*columns)
    out = left_join_unique(lost, found, address_key(street, place), "address", ["_n", "proposed_pc6", "reg_name"])
    return out.withColumn("n_candidates", F.coalesce("_n", F.lit(0).cast("long"))).drop("_n")


def recover_missing_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a postcode for every location record without a usable one, from other
    records and register businesses at the same address."""
    out = recover_postcodes(tables.locations(spark, data_dir), tables.register_rows(spark, data_dir))
    return out.select("location_id", "loaded_at", "postcode_laden", "straat_huisnummer", "plaats", "n_candidates",
                      "proposed_pc6", "reg_name")


def _address_sql(street: str, place: str) -> str:
    parts = [f"nullif(nullif(lower({q.collapse(c)}), ''), 'n.v.t.')" for c in (street, place)]
    return f"{parts[0]} || chr(10) || {parts[1]}"


RECOVER_MISSING_POSTCODES_SQL = f"""
WITH known AS (
  SELECT {_address_sql('straat_huisnummer', 'plaats')} AS address, {q.pc6('postcode_laden')} AS pc6 FROM locations
  UNION
  SELECT {_address_sql('straat_en_huisnummer', 'plaats')}, {q.pc6('postcode')} FROM register_rows),
found AS (
  SELECT address, count(*) AS n, CASE WHEN count(*) = 1 THEN min(pc6) END AS proposed_pc6
  FROM known WHERE address IS NOT NULL AND pc6 IS NOT NULL GROUP BY address),
best AS (
  SELECT {q.pc6('postcode')} AS pc6, naam_manege AS reg_name FROM register_rows
  QUALIFY row_number() OVER (PARTITION BY {q.norm('postcode')} ORDER BY naam_manege ASC NULLS LAST, seq) = 1)
SELECT location_id, loaded_at, postcode_laden, straat_huisnummer, plaats, coalesce(n, 0) AS n_candidates,
       proposed_pc6, reg_name
FROM locations l LEFT JOIN found ON {_address_sql('l.straat_huisnummer', 'l.plaats')} = found.address
LEFT JOIN best ON proposed_pc6 = best.pc6
WHERE NOT coalesce(regexp_full_match({q.norm('postcode_laden')}, '[0-9]{{4}}[A-Z]{{2}}|[0-9]{{4,5}}'), false)
"""
