"""Data-quality and audit reports over locations, register and lookup results.

Each report reduces its inputs by key first (partial aggregation on the map
side) and joins only the reduced tables, so the large locations table is
shuffled once, as per-postcode partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoefslag.functions.postcodes import (
    PLACEHOLDER, is_success_name, kvk_number, normalize_postcode, postcode_kind, valid_pc6,
)
from hoefslag.functions.regions import canonical_province
from hoefslag.functions.text import collapse_ws, utrim
from hoefslag.operators.dedupe import asc_nulls_last, first_per_key
from hoefslag.operators.linking import left_join_unique
from hoefslag.plans import sqlbits as q
from hoefslag.plans.enrich import register_side
from hoefslag.sources import tables


def _register_keys(register: DataFrame) -> DataFrame:
    """Distinct valid PC6 keys of the register, flagged for joining."""
    return (register.select(valid_pc6(normalize_postcode("postcode")).alias("pc6"))
            .filter(F.col("pc6").isNotNull()).distinct().withColumn("_hit", F.lit(True)))


def _lookup_success_keys(lookup: DataFrame) -> DataFrame:
    return (lookup.filter(is_success_name("naam_manege"))
            .select(valid_pc6(normalize_postcode("postcode")).alias("pc6"))
            .filter(F.col("pc6").isNotNull()).distinct())


# --------------------------------------------------------------------------- match rate

def match_rate_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of location records the register enriches, per canonical province."""
    loc = tables.locations(spark, data_dir).select(
        canonical_province("provincie").alias("province"),
        valid_pc6(normalize_postcode("postcode_laden")).alias("pc6"))
    # Reduce to (province, pc6) counts before joining the register keys.
    per_key = loc.groupBy("province", "pc6").agg(F.count(F.lit(1)).alias("n"))
    hits = left_join_unique(per_key, _register_keys(tables.register_rows(spark, data_dir)),
                            F.col("pc6"), "pc6", ["_hit"])
    return hits.groupBy("province").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("pc6").isNotNull(), F.col("n")).otherwise(0)).alias("n_valid"),
        F.sum(F.when(F.col("_hit"), F.col("n")).otherwise(0)).alias("n_matched"),
    ).withColumn("match_rate", (F.col("n_matched") / F.col("n_rows")).cast("double"))


MATCH_RATE_BY_PROVINCE_SQL = f"""
WITH k AS (SELECT DISTINCT {q.norm('postcode')} AS k FROM register_rows),
l AS (SELECT {q.province('provincie')} AS province, {q.pc6('postcode_laden')} AS pc6 FROM locations)
SELECT province, count(*) AS n_rows, count(pc6) AS n_valid,
       count(*) FILTER (WHERE pc6 IS NOT NULL AND pc6 IN (SELECT k FROM k)) AS n_matched,
       (count(*) FILTER (WHERE pc6 IS NOT NULL AND pc6 IN (SELECT k FROM k)))::DOUBLE / count(*) AS match_rate
FROM l GROUP BY province
"""


# --------------------------------------------------------------------------- unmatched

def unmatched_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid location postcodes that neither the register nor a successful
    lookup covers, with their load counts: the work still to do."""
    loc = tables.locations(spark, data_dir).select(
        valid_pc6(normalize_postcode("postcode_laden")).alias("pc6"), "afvoer_datum").filter(F.col("pc6").isNotNull())
    per_key = loc.groupBy("pc6").agg(F.count(F.lit(1)).alias("n_rows"), F.min("afvoer_datum").alias("first_afvoer"),
                                     F.max("afvoer_datum").alias("last_afvoer"))
    covered_reg = _register_keys(tables.register_rows(spark, data_dir)).select("pc6")
    covered_lk = _lookup_success_keys(tables.lookup_results(spark, data_dir))
    return per_key.join(covered_reg, "pc6", "left_anti").join(covered_lk, "pc6", "left_anti")


UNMATCHED_POSTCODES_SQL = f"""
WITH l AS (SELECT {q.pc6('postcode_laden')} AS pc6, afvoer_datum FROM locations),
r AS (SELECT DISTINCT {q.norm('postcode')} AS k FROM register_rows),
s AS (SELECT DISTINCT {q.norm('postcode')} AS k FROM lookup_results
      WHERE naam_manege IS NOT NULL AND NOT {q.failure('naam_manege')})
SELECT pc6, count(*) AS n_rows, min(afvoer_datum) AS first_afvoer, max(afvoer_datum) AS last_afvoer
FROM l WHERE pc6 IS NOT NULL AND pc6 NOT IN (SELECT k FROM r WHERE k IS NOT NULL)
  AND pc6 NOT IN (SELECT k FROM s WHERE k IS NOT NULL)
GROUP BY pc6
"""


# --------------------------------------------------------------------------- conflicts

def postcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcodes where the register holds several different businesses, so the
    single chosen record may be wrong; for manual review."""
    reg = tables.register_rows(spark, data_dir)
    reg = reg.withColumn("pc6", valid_pc6(normalize_postcode("postcode"))).filter(F.col("pc6").isNotNull())
    compared = F.lower(collapse_ws("naam_manege"))
    reg = reg.withColumn("_cmp", F.when(compared != PLACEHOLDER, compared))
    best = F.min(F.struct(*[t.alias(f"o{i}") for i, t in enumerate(asc_nulls_last("naam_manege"))],
                          F.col("seq").alias("s"), F.col("naam_manege").alias("name")))
    out = reg.groupBy("pc6").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("_cmp").alias("n_names"),
                                 best.alias("_best"))
    return out.filter(F.col("n_names") >= 2).select("pc6", "n_rows", "n_names", F.col("_best.name").alias("chosen_name"))


POSTCODE_CONFLICTS_SQL = f"""
WITH r AS (SELECT {q.pc6('postcode')} AS pc6, naam_manege, seq,
                  lower({q.collapse('naam_manege')}) AS c FROM register_rows),
g AS (SELECT pc6, count(*) AS n_rows, count(DISTINCT CASE WHEN c <> 'n.v.t.' THEN c END) AS n_names,
             arg_min(naam_manege, (naam_manege IS NULL, naam_manege, seq)) AS chosen_name
      FROM r WHERE pc6 IS NOT NULL GROUP BY pc6)
SELECT * FROM g WHERE n_names >= 2
"""


# --------------------------------------------------------------------------- duplicates

DUP_FIELDS = ["postcode", "naam_manege", "straat_en_huisnummer", "plaats", "telefoonnummer"]


def register_duplicates_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register records appearing more than once (null equal to null), with the
    files they appear in."""
    reg = tables.register_rows(spark, data_dir)
    g = reg.groupBy(*DUP_FIELDS).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_file").alias("n_files"),
        F.array_join(F.array_sort(F.collect_set("source_file")), ",").alias("files"),
        F.min("seq").alias("first_seq"))
    return g.filter(F.col("n_rows") >= 2)


REGISTER_DUPLICATES_ACROSS_FILES_SQL = """
SELECT postcode, naam_manege, straat_en_huisnummer, plaats, telefoonnummer, count(*) AS n_rows,
       count(DISTINCT source_file) AS n_files, string_agg(DISTINCT source_file, ',' ORDER BY source_file) AS files,
       min(seq) AS first_seq
FROM register_rows GROUP BY ALL HAVING count(*) >= 2
"""


# --------------------------------------------------------------------------- shared KvK

def business_name_key(c) -> F.Column:
    """Name part of a business key: trimmed, lower-cased, null as empty."""
    return F.lower(F.coalesce(utrim(c), F.lit("")))


def kvk_shared_by_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """KvK numbers carried by several distinct register businesses."""
    reg = tables.register_rows(spark, data_dir).select(
        kvk_number("telefoonnummer").alias("kvk"), normalize_postcode("postcode").alias("pc"),
        business_name_key("naam_manege").alias("nm")).filter(F.col("kvk").isNotNull())
    g = reg.groupBy("kvk").agg(
        F.count_distinct(F.struct("pc", "nm")).alias("n_businesses"), F.count(F.lit(1)).alias("n_rows"),
        F.array_join(F.array_sort(F.collect_set("pc")), ",").alias("postcodes"))
    return g.filter(F.col("n_businesses") >= 2)


KVK_SHARED_BY_BUSINESSES_SQL = f"""
WITH r AS (SELECT {q.clean_id('telefoonnummer')} AS kvk, {q.norm('postcode')} AS pc,
                  lower(coalesce({q.utrim('naam_manege')}, '')) AS nm FROM register_rows)
SELECT kvk, count(DISTINCT (pc, nm)) AS n_businesses, count(*) AS n_rows,
       string_agg(DISTINCT pc, ',' ORDER BY pc) AS postcodes
FROM r WHERE regexp_full_match(kvk, '[0-9]{{6,10}}') GROUP BY kvk HAVING count(DISTINCT (pc, nm)) >= 2
"""


# --------------------------------------------------------------------------- top postcodes

def top_postcodes_by_locations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` loading postcodes with the most location records and their
    share of all records (a top-k report: the limit is the feature)."""
    loc = tables.locations(spark, data_dir)
    total = loc.select(F.count(F.lit(1))).scalar()
    counts = (loc.select(valid_pc6(normalize_postcode("postcode_laden")).alias("pc6"))
              .filter(F.col("pc6").isNotNull()).groupBy("pc6").agg(F.count(F.lit(1)).alias("n_rows")))
    top = counts.orderBy(F.desc("n_rows"), F.asc("pc6")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("pc6"))))
    return ranked.select(F.col("rank").cast("int"), "pc6", "n_rows",
                         (F.col("n_rows") / total).cast("double").alias("share"))


TOP_POSTCODES_BY_LOCATIONS_SQL = f"""
WITH c AS (SELECT {q.pc6('postcode_laden')} AS pc6, count(*) AS n_rows FROM locations GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, pc6) AS INTEGER) AS rank, pc6, n_rows,
       n_rows::DOUBLE / (SELECT count(*) FROM locations) AS share
FROM c WHERE pc6 IS NOT NULL ORDER BY n_rows DESC, pc6 LIMIT 20
"""


# --------------------------------------------------------------------------- per business

def locations_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location records and weight each chosen register business receives
    through enrichment. Locations are reduced per PC6 before the join."""
    loc = tables.locations(spark, data_dir).withColumn("pc6", valid_pc6(normalize_postcode("postcode_laden")))
    per_key = loc.filter(F.col("pc6").isNotNull()).groupBy("pc6").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("location_id").alias("n_locations"),
        F.sum("gewicht_kg").alias("total_kg"), F.min("afvoer_datum").alias("first_afvoer"),
        F.max("afvoer_datum").alias("last_afvoer"))
    reg = register_side(tables.register_rows(spark, data_dir)).select("pc6", "reg_name")
    return per_key.join(reg, "pc6", "inner").select("pc6", "reg_name", "n_rows", "n_locations", "total_kg",
                                                    "first_afvoer", "last_afvoer")


LOCATIONS_PER_BUSINESS_SQL = f"""
WITH r AS (SELECT {q.norm('postcode')} AS k, naam_manege,
                  row_number() OVER (PARTITION BY {q.norm('postcode')} ORDER BY naam_manege ASC NULLS LAST, seq) AS rn
           FROM register_rows),
l AS (SELECT *, {q.pc6('postcode_laden')} AS pc6 FROM locations)
SELECT l.pc6, r.naam_manege AS reg_name, count(*) AS n_rows, count(DISTINCT l.location_id) AS n_locations,
       sum(l.gewicht_kg) AS total_kg, min(l.afvoer_datum) AS first_afvoer, max(l.afvoer_datum) AS last_afvoer
FROM l JOIN r ON l.pc6 = r.k AND r.rn = 1 GROUP BY l.pc6, r.naam_manege
"""


# --------------------------------------------------------------------------- approximate coverage

def approx_postcode_coverage(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact row counts and approximate (HyperLogLog++) distinct counts of valid
    postcodes per source; ``rsd`` is the sketch's relative standard deviation."""
    def one(name: str, df: DataFrame, col: str) -> DataFrame:
        k = df.select(valid_pc6(normalize_postcode(col)).alias("k")).filter(F.col("k").isNotNull())
        return k.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.approx_count_distinct("k", rsd).cast("double").alias("distinct_keys")) \
            .select(F.lit(name).alias("source"), "n_rows", "distinct_keys")

    lk = tables.lookup_results(spark, data_dir).filter(is_success_name("naam_manege"))
    return (one("locations", tables.locations(spark, data_dir), "postcode_laden")
            .unionByName(one("register", tables.register_rows(spark, data_dir), "postcode"))
            .unionByName(one("lookup", lk, "postcode")))


APPROX_POSTCODE_COVERAGE_EXACT_SQL = f"""
SELECT 'locations' AS source, count(*) AS n_rows, count(DISTINCT k)::DOUBLE AS distinct_keys
FROM (SELECT {q.pc6('postcode_laden')} AS k FROM locations) WHERE k IS NOT NULL
UNION ALL
SELECT 'register', count(*), count(DISTINCT k)::DOUBLE
FROM (SELECT {q.pc6('postcode')} AS k FROM register_rows) WHERE k IS NOT NULL
UNION ALL
SELECT 'lookup', count(*), count(DISTINCT k)::DOUBLE
FROM (SELECT {q.pc6('postcode')} AS k FROM lookup_results
      WHERE naam_manege IS NOT NULL AND NOT {q.failure('naam_manege')}) WHERE k IS NOT NULL
"""


# --------------------------------------------------------------------------- postcode kinds

def postcode_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location postcodes by detected kind, counting rows and distinct keys."""
    loc = tables.locations(spark, data_dir).select(normalize_postcode("postcode_laden").alias("pc_clean"))
    loc = loc.withColumn("kind", postcode_kind("pc_clean"))
    per = loc.groupBy("kind", "pc_clean").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("kind").agg(F.sum("n").alias("n_rows"), F.count("pc_clean").alias("n_keys"))


POSTCODE_KIND_COUNTS_SQL = f"""
WITH l AS (SELECT {q.norm('postcode_laden')} AS c FROM locations),
k AS (SELECT c, CASE WHEN regexp_full_match(c, '[0-9]{{4}}[A-Z]{{2}}') THEN 'NL6'
                     WHEN regexp_full_match(c, '[0-9]{{4}}') THEN 'BE'
                     WHEN regexp_full_match(c, '[0-9]{{5}}') THEN 'DE' END AS kind FROM l)
SELECT kind, count(*) AS n_rows, count(DISTINCT c) AS n_keys FROM k GROUP BY kind
"""


# --------------------------------------------------------------------------- pending lookups

def pending_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location postcodes not yet answered by earlier lookups, or answered only
    with an error: the next lookup batch."""
    loc = tables.locations(spark, data_dir).select(normalize_postcode("postcode_laden").alias("key"))
    per_key = loc.filter(F.col("key").isNotNull() & (F.col("key") != "")).groupBy("key") \
        .agg(F.count(F.lit(1)).alias("n_rows"))
    lk = tables.lookup_results(spark, data_dir).select(
        normalize_postcode("postcode").alias("key"),
        F.coalesce(F.col("naam_manege") == "Fout", F.lit(False)).alias("is_error"))
    answered = lk.groupBy("key").agg(F.bool_and("is_error").alias("only_errors"))
    j = per_key.join(answered, "key", "left")
    reason = F.when(F.col("only_errors").isNull(), F.lit("never")).when(F.col("only_errors"), F.lit("failed"))
    return j.select("key", reason.alias("reason"), "n_rows").filter(F.col("reason").isNotNull())


PENDING_LOOKUP_REQUESTS_SQL = f"""
WITH l AS (SELECT {q.norm('postcode_laden')} AS key, count(*) AS n_rows FROM locations GROUP BY 1),
a AS (SELECT {q.norm('postcode')} AS key, bool_and(coalesce(naam_manege = 'Fout', false)) AS only_errors
      FROM lookup_results GROUP BY 1)
SELECT l.key, CASE WHEN a.key IS NULL THEN 'never' ELSE 'failed' END AS reason, l.n_rows
FROM l LEFT JOIN a ON l.key = a.key
WHERE l.key IS NOT NULL AND l.key <> '' AND (a.key IS NULL OR a.only_errors)
"""


# --------------------------------------------------------------------------- register vs lookup

def _cmp(c) -> F.Column:
    return F.lower(collapse_ws(c))


def register_vs_lookup_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the register and the second directory both know a postcode,
    compare their business names and towns."""
    reg = register_side(tables.register_rows(spark, data_dir)).filter(valid_pc6("pc6").isNotNull())
    lk = tables.lookup_results(spark, data_dir).filter(is_success_name("naam_manege"))
    lk = lk.withColumn("pc6", valid_pc6(normalize_postcode("postcode"))).filter(F.col("pc6").isNotNull())
    lk = first_per_key(lk, ["pc6"], [F.col("seq")], keep=["naam_manege", "plaats"])
    j = reg.join(lk, "pc6", "inner")
    last_word = F.element_at(F.split(collapse_ws("reg_place"), " "), -1)
    return j.select(
        "pc6", "reg_name", F.col("naam_manege").alias("lookup_name"), "reg_place",
        F.col("plaats").alias("lookup_place"),
        F.coalesce(_cmp("reg_name") == _cmp("naam_manege"), F.lit(False)).alias("name_agrees"),
        F.coalesce(F.lower(last_word) == _cmp("plaats"), F.lit(False)).alias("place_agrees"))


REGISTER_VS_LOOKUP_AGREEMENT_SQL = f"""
WITH r AS (SELECT {q.pc6('postcode')} AS pc6, naam_manege, plaats,
                  row_number() OVER (PARTITION BY {q.norm('postcode')} ORDER BY naam_manege ASC NULLS LAST, seq) AS rn
           FROM register_rows),
k AS (SELECT {q.pc6('postcode')} AS pc6, naam_manege, plaats,
             row_number() OVER (PARTITION BY {q.pc6('postcode')} ORDER BY seq) AS rn
      FROM lookup_results WHERE naam_manege IS NOT NULL AND NOT {q.failure('naam_manege')})
SELECT r.pc6, r.naam_manege AS reg_name, k.naam_manege AS lookup_name, r.plaats AS reg_place,
       k.plaats AS lookup_place,
       coalesce(lower({q.collapse('r.naam_manege')}) = lower({q.collapse('k.naam_manege')}), false) AS name_agrees,
       coalesce(lower(string_split({q.collapse('r.plaats')}, ' ')[-1]) = lower({q.collapse('k.plaats')}), false)
         AS place_agrees
FROM r JOIN k ON r.pc6 = k.pc6 AND r.rn = 1 AND k.rn = 1
WHERE r.pc6 IS NOT NULL
"""


# --------------------------------------------------------------------------- coverage over time

def match_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of location records the register enriches, per disposal month,
    to follow the enrichment's coverage through the year."""
    loc = tables.locations(spark, data_dir).select(
        F.trunc("afvoer_datum", "month").alias("month"),
        valid_pc6(normalize_postcode("postcode_laden")).alias("pc6"))
    per_key = loc.groupBy("month", "pc6").agg(F.count(F.lit(1)).alias("n"))
    hits = left_join_unique(per_key, _register_keys(tables.register_rows(spark, data_dir)),
                            F.col("pc6"), "pc6", ["_hit"])
    return hits.groupBy("month").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("pc6").isNotNull(), F.col("n")).otherwise(0)).alias("n_valid"),
        F.sum(F.when(F.col("_hit"), F.col("n")).otherwise(0)).alias("n_matched"),
    ).withColumn("match_rate", (F.col("n_matched") / F.col("n_rows")).cast("double"))


MATCH_RATE_BY_MONTH_SQL = f"""
WITH k AS (SELECT DISTINCT {q.norm('postcode')} AS k FROM register_rows),
l AS (SELECT CAST(date_trunc('month', afvoer_datum) AS DATE) AS month, {q.pc6('postcode_laden')} AS pc6
      FROM locations)
SELECT month, count(*) AS n_rows, count(pc6) AS n_valid,
       count(*) FILTER (WHERE pc6 IS NOT NULL AND pc6 IN (SELECT k FROM k)) AS n_matched,
       (count(*) FILTER (WHERE pc6 IS NOT NULL AND pc6 IN (SELECT k FROM k)))::DOUBLE / count(*) AS match_rate
FROM l GROUP BY month
"""


LATE_AFTER_DAYS = 30


def late_location_records(spark: SparkSession, data_dir: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per disposal month: records, records that reached the export more than
    ``days`` days after the disposal (UTC date of loaded_at), and the longest
    delay in days; late records are what an incremental load must still merge."""
    loc = tables.locations(spark, data_dir)
    # UTC calendar date of the load, independent of the session's time zone.
    loaded_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    delay = F.datediff(loaded_day, F.col("afvoer_datum"))
    out = loc.select(F.trunc("afvoer_datum", "month").alias("month"), delay.alias("delay"))
    return out.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("delay") > days, True)).alias("n_late"),
        F.max("delay").cast("int").alias("max_delay_days"))


LATE_LOCATION_RECORDS_SQL = """
WITH l AS (SELECT CAST(date_trunc('month', afvoer_datum) AS DATE) AS month,
                  date_diff('day', afvoer_datum, CAST(timezone('UTC', loaded_at) AS DATE)) AS delay
           FROM locations)
SELECT month, count(*) AS n_rows, count(*) FILTER (WHERE delay > 30) AS n_late,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM l GROUP BY month
"""


def postcode_changes_in_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location ids whose re-sent versions carry different loading postcodes
    (after normalising), so their enrichment depends on which version is
    current: distinct versions, distinct postcodes and the postcodes."""
    loc = tables.locations(spark, data_dir)
    keyed = loc.repartition("location_id").select(
        "location_id", F.struct(*[F.col(c) for c in loc.columns]).alias("_row"),
        normalize_postcode("postcode_laden").alias("pc"))
    g = keyed.groupBy("location_id").agg(
        F.count_distinct("_row").alias("n_versions"), F.count_distinct("pc").alias("n_postcodes"),
        F.array_join(F.array_sort(F.collect_set("pc")), ",").alias("postcodes"))
    return g.filter(F.col("n_postcodes") >= 2)


POSTCODE_CHANGES_IN_RESENDS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM locations)
SELECT location_id, count(*) AS n_versions, count(DISTINCT {q.norm('postcode_laden')}) AS n_postcodes,
       string_agg(DISTINCT {q.norm('postcode_laden')}, ',' ORDER BY {q.norm('postcode_laden')}) AS postcodes
FROM d GROUP BY location_id HAVING count(DISTINCT {q.norm('postcode_laden')}) >= 2
"""
