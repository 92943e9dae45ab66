"""The register business at the nearest postcode, for postcodes without one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoefslag.functions.postcodes import valid_pc6
from hoefslag.plans import sqlbits as q
from hoefslag.plans.enrich import BEST_REGISTER_PER_POSTCODE_SQL, allowed_postcodes_of, register_side
from hoefslag.sources import tables


def digits(pc6: str) -> Column:
    return F.substring(pc6, 1, 4).cast("int")


def letters(pc6: str) -> Column:
    """The letter pair as a number from 0 (AA) to 675 (ZZ)."""
    return (F.ascii(F.substring(pc6, 5, 1)) - 65) * 26 + F.ascii(F.substring(pc6, 6, 1)) - 65


def neighbours(asked: DataFrame, known: DataFrame, value: str, within: list[str]) -> DataFrame:
    """For each row of ``asked`` the nearest ``value`` of ``known`` at or below its own and at or
    above it, as ``near``; both have the columns ``within`` and ``value``, without repeats."""
    both = asked.withColumn("is_known", F.lit(False)).unionByName(known.withColumn("is_known", F.lit(True)))
    order = Window.partitionBy(*within).orderBy(value)
    known_value = F.when(F.col("is_known"), F.col(value))
    below = F.last(known_value, ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.first(known_value, ignorenulls=True).over(order.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    near = both.withColumn("near", F.array_distinct(F.array_compact(F.array(below, above))))
    return near.filter(~F.col("is_known")).select(*within, value, F.explode("near").alias("near"))


def nearest_business(locations: DataFrame, register: DataFrame) -> DataFrame:
    """One row for each valid location postcode that the register lacks, with the business
    that enrichment attaches at the nearest register postcode.

    The smallest difference of the numbers decides, then that of the letter pairs, then
    the lower postcode. First the nearest numbers are found, among at most 10,000, and then the
    nearest letters at each of them, among at most 676, so no window grows with the data.
    """
    business = register_side(register).filter(valid_pc6("pc6").isNotNull())
    known = business.select(F.col("pc6").alias("near_pc6"), digits("pc6").alias("number"), letters("pc6").alias("letters"))
    missing = allowed_postcodes_of(locations).join(business, "pc6", "left_anti") \
        .withColumns({"own_number": digits("pc6"), "own_letters": letters("pc6")})

    asked = missing.select(F.col("own_number").alias("number")).distinct()
    numbers = neighbours(asked, known.select("number").distinct(), "number", []) \
        .select(F.col("number").alias("own_number"), F.col("near").alias("number"))
    reach = missing.select("pc6", "n_rows", "own_number", "own_letters").join(numbers, "own_number", "left")
    asked = reach.filter(F.col("number").isNotNull()).select("number", F.col("own_letters").alias("letters")).distinct()
    pairs = neighbours(asked, known.select("number", "letters"), "letters", ["number"]) \
        .select("number", F.col("letters").alias("own_letters"), F.col("near").alias("letters"))

    near = reach.join(pairs, ["number", "own_letters"], "left").join(known, ["number", "letters"], "left")
    best = F.min(F.struct(F.abs(F.col("number") - F.col("own_number")).alias("digit_gap"),
                          F.abs(F.col("letters") - F.col("own_letters")).alias("letter_gap"), "near_pc6"))
    near = near.groupBy("pc6", "n_rows").agg(best.alias("best")).select("pc6", "n_rows", "best.*")
    names = business.select(F.col("pc6").alias("near_pc6"), F.col("reg_name").alias("near_name"),
                            F.col("reg_street").alias("near_street"), F.col("reg_place").alias("near_place"))
    return near.join(names, "near_pc6", "left").select(
        "pc6", "n_rows", "near_pc6", "digit_gap", "letter_gap", "near_name", "near_street", "near_place")


def nearest_register_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """A candidate for each location postcode that the register doesn't cover."""
    return nearest_business(tables.locations(spark, data_dir), tables.register_rows(spark, data_dir))


def _letters_sql(pc6: str) -> str:
    return f"((ascii({pc6}[5]) - 65) * 26 + ascii({pc6}[6]) - 65)"


NEAREST_REGISTER_BUSINESS_SQL = f"""
WITH best AS ({BEST_REGISTER_PER_POSTCODE_SQL}),
known AS (SELECT * FROM best WHERE regexp_full_match(pc6, '[0-9]{{4}}[A-Z]{{2}}')),
missing AS (
  SELECT {q.pc6('postcode_laden')} AS pc6, count(*) AS n_rows FROM locations
  WHERE {q.pc6('postcode_laden')} NOT IN (SELECT pc6 FROM known) GROUP BY 1)
SELECT m.pc6, n_rows, k.pc6 AS near_pc6, abs(m.pc6[:4]::INT - k.pc6[:4]::INT) AS digit_gap,
       abs({_letters_sql('m.pc6')} - {_letters_sql('k.pc6')}) AS letter_gap,
       naam_manege AS near_name, straat_en_huisnummer AS near_street, plaats AS near_place
FROM missing m LEFT JOIN known k ON true
QUALIFY row_number() OVER (PARTITION BY m.pc6 ORDER BY digit_gap, letter_gap, near_pc6) = 1
"""
