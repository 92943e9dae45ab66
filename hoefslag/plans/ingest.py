"""Load exported files into typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoefslag.functions.postcodes import normalize_postcode, valid_pc6
from hoefslag.plans.columns import find_column
from hoefslag.sources.csv_io import write_csv
from hoefslag.sources.csv_records import UNREADABLE, fields, read_large_csv, read_records

# Columns of the locations export that aren't text.
LOCATION_TYPES = {"location_id": "bigint", "afvoer_datum": "date", "gewicht_kg": "double", "loaded_at": "timestamp"}
ID = "location_id"
WRONG_FIELDS = "fields"


def typed(column: str, kind: str) -> Column:
    """The text as a value of that type, or null if it can't be read as one. Dates must be
    whole: a year alone isn't taken for its first day."""
    value = F.col(column).try_cast(kind)
    return F.when(F.col(column).rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), value) if kind in ("date", "timestamp") else value


def check_locations(rows: DataFrame) -> DataFrame:
    """Records of the export with their types, and the ``problem`` of those that can't be
    read: ``fields`` if their number is wrong, which leaves only the id, else the first
    column whose text doesn't fit its type. ``record`` keeps the text as it was read."""
    columns = [c for c in rows.columns if c != UNREADABLE]
    types = {c: LOCATION_TYPES[c] for c in columns if c in LOCATION_TYPES}
    rows = rows.select(*(F.nullif(F.col(c), F.lit("")).alias(c) for c in columns), UNREADABLE)
    broken = F.col(UNREADABLE).isNotNull()
    unfit = [F.when(F.col(c).isNotNull() & typed(c, kind).isNull(), F.lit(c)) for c, kind in types.items()]
    problem = F.when(broken, F.lit(WRONG_FIELDS)).otherwise(F.coalesce(*unfit, F.lit(None).cast("string")))
    values = {c: typed(c, types[c]) if c in types else F.col(c) for c in columns}
    record = F.coalesce(UNREADABLE, F.to_json(F.struct(*columns)))
    return rows.select(*(value.alias(c) if c == ID else F.when(~broken, value).alias(c) for c, value in values.items()),
                       problem.alias("problem"), F.when(problem.isNotNull(), record).alias("record"))


def load_locations(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load the ';' locations export into a typed table at ``target``, a new folder.

    Sound records go to its part ``quarantined=false``, those with a problem to
    ``quarantined=true``, with the problem and their text. The export must have a
    column whose name contains 'postcode'.
    """
    rows = read_large_csv(spark, path, sep=";", unreadable=True)
    find_column(rows.columns, "postcode")
    checked = check_locations(rows)
    checked.withColumn("quarantined", F.col("problem").isNotNull()).write.partitionBy("quarantined").parquet(target)
    return spark.read.schema(checked.schema).parquet(target)


def listed_postcodes(spark: SparkSession, path: str) -> DataFrame:
    """Valid postcodes of a plain list with the number of lines that hold them. The header is
    the first line that contains 'postcode' in any case; titles above it are skipped."""
    place = F.struct("block", "number")
    records = read_records(spark, path).select("path", place.alias("place"), "record")
    headers = records.filter(F.lower("record").contains("postcode")).groupBy("path").agg(F.min("place").alias("header"))
    if headers.isEmpty():
        raise ValueError(f"{path} has no line that contains 'postcode'")
    lines = records.join(headers, "path").filter(F.col("place") > F.col("header"))
    pc6 = valid_pc6(normalize_postcode(fields("record", 1)["f0"]))
    return lines.select(pc6.alias("pc6")).filter(F.col("pc6").isNotNull()).groupBy("pc6").agg(F.count(F.lit(1)).alias("n_lines"))


def answer_postcode_list(spark: SparkSession, path: str, businesses: DataFrame, target: str) -> DataFrame:
    """Every business at each postcode of a list, or one row without a business, written to
    ``target`` as headed CSV."""
    known = businesses.select("pc6", "name_key", "name", "street", "place", "phone", "kvk")
    answers = listed_postcodes(spark, path).join(known, "pc6", "left")
    write_csv(answers, target)
    return answers
