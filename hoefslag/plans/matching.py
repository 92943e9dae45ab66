"""Compare the names that location records carry with the register's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoefslag.functions.postcodes import PLACEHOLDER, normalize_postcode, valid_pc6
from hoefslag.functions.text import utrim
from hoefslag.operators.linking import left_join_unique
from hoefslag.plans import sqlbits as q
from hoefslag.plans.columns import find_column
from hoefslag.plans.enrich import register_side
from hoefslag.sources import tables


def name_words(name: str) -> Column:
    """Distinct lower-cased words (runs of letters and digits) of a name, sorted;
    null if the name is unknown: null, 'n.v.t.' or without a word."""
    runs = F.regexp_extract_all(F.col(name), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    words = F.array_sort(F.array_distinct(F.transform(runs, lambda w: F.lower(w))))
    return F.when((F.size(words) > 0) & (F.lower(utrim(name)) != PLACEHOLDER), words)


def most_similar(names: DataFrame, register: DataFrame) -> DataFrame:
    """For each ``pc6`` and ``words`` of ``names`` the register business there that has
    the greatest share of words in common, if any has one.

    Both sides are reduced to different sets of words per postcode before they meet
    on a shared word. A pair is scored where it meets and only the best one goes on, so
    no pairs are shuffled. A score is one number, the similarity above the place of the business
    in the order of names. It tells similarities apart for names with up to 32,000 words.
    """
    candidates = register.select(valid_pc6(normalize_postcode("postcode")).alias("pc6"),
                                 name_words("naam_manege").alias("reg_words"), "naam_manege", "seq")
    candidates = candidates.filter(F.col("pc6").isNotNull() & F.col("reg_words").isNotNull()) \
        .groupBy("pc6", "reg_words").agg(F.min(F.struct("naam_manege", "seq")).alias("reg")) \
        .withColumn("place", F.row_number().over(Window.partitionBy("pc6").orderBy("reg")).cast("long"))
    shared = F.size(F.array_intersect("words", "reg_words"))
    either = F.size("words") + F.size("reg_words") - shared
    score = F.floor(F.lit(1 << 30).cast("long") * shared / either) * F.lit(1 << 32) - F.col("place")
    best = names.select("pc6", "words").distinct().withColumn("word", F.explode("words")) \
        .join(candidates.select("pc6", "reg_words", "place", F.explode("reg_words").alias("word")), ["pc6", "word"]) \
        .groupBy("pc6", "words").agg(F.max(score).alias("score")) \
        .select("pc6", "words", F.pmod(-F.col("score"), F.lit(1 << 32)).alias("place"))
    return best.join(candidates, ["pc6", "place"]).select(
        "pc6", "words", F.col("reg.naam_manege").alias("reg_name"), F.col("reg.seq").alias("reg_seq"),
        (shared / either).alias("similarity"))


def match_names(locations: DataFrame, register: DataFrame) -> DataFrame:
    """Location rows with a valid postcode and a known name, with the most similarly
    named register business at the postcode and whether enrichment attaches another."""
    columns = locations.columns
    named = locations.withColumn("pc6", valid_pc6(normalize_postcode(find_column(columns, "postcode")))) \
        .withColumn("words", name_words(find_column(columns, "naam"))) \
        .filter(F.col("pc6").isNotNull() & F.col("words").isNotNull())
    attached = register_side(register, "seq").select("pc6", F.col("seq").alias("attached_seq"))
    key = F.concat_ws(" ", "pc6", "words")
    best = most_similar(named, register).join(attached, "pc6").withColumn("key", key) \
        .withColumn("differs", F.col("reg_seq") != F.col("attached_seq"))
    return left_join_unique(named, best, key, "key", ["reg_seq", "reg_name", "similarity", "differs"]).drop("words")


def match_known_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check of the attached businesses: for every location record that carries a
    name itself, the most similarly named register business at its postcode."""
    out = match_names(tables.locations(spark, data_dir), tables.register_rows(spark, data_dir))
    return out.select("location_id", "loaded_at", "pc6", "naam_stal", "reg_seq", "reg_name", "similarity", "differs")


def _words_sql(name: str) -> str:
    return (f"CASE WHEN lower({q.utrim(name)}) <> 'n.v.t.' THEN "
            f"list_distinct(regexp_extract_all(lower({name}), '[\\p{{L}}\\p{{Nd}}]+')) END")


MATCH_KNOWN_NAMES_SQL = f"""
WITH l AS (
  SELECT row_number() OVER () AS row_no, location_id, loaded_at, {q.pc6('postcode_laden')} AS pc6, naam_stal,
         {_words_sql('naam_stal')} AS words
  FROM locations),
r AS (
  SELECT {q.pc6('postcode')} AS pc6, seq, naam_manege, {_words_sql('naam_manege')} AS reg_words,
         first_value(seq) OVER (PARTITION BY {q.norm('postcode')} ORDER BY naam_manege ASC NULLS LAST, seq) AS attached
  FROM register_rows),
pairs AS (
  SELECT row_no, seq, naam_manege, attached, len(list_intersect(words, reg_words)) AS shared,
         shared / (len(words) + len(reg_words) - shared) AS similarity
  FROM l JOIN r USING (pc6) WHERE len(list_intersect(words, reg_words)) > 0),
best AS (
  SELECT * FROM pairs
  QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY similarity DESC, naam_manege, seq) = 1)
SELECT location_id, loaded_at, pc6, naam_stal, seq AS reg_seq, naam_manege AS reg_name, similarity,
       seq <> attached AS differs
FROM l LEFT JOIN best USING (row_no) WHERE pc6 IS NOT NULL AND len(words) > 0
"""
