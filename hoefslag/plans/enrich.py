"""Enrichment jobs: attach register businesses and lookup results to locations.

* the register is reduced to one deterministic record per postcode (lowest
  name in code-point order, nulls last, then lowest ``seq``);
* locations are left-joined to it on their validated PC6, keeping every row;
* blank name, street, town and phone fields are then filled, field by field,
  from the second directory's lookup results.

Every join is many-to-one on a postcode key, and the one-row-per-key side is
broadcast when its measured size allows (then a hot postcode costs nothing);
invalid (null) keys are spread over partitions in ``operators.linking``, and
per-key reductions aggregate map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoefslag.functions.postcodes import (
    clean_identifier, is_failure_name, normalize_postcode, postcode_kind, valid_pc6,
)
from hoefslag.functions.regions import canonical_province
from hoefslag.functions.text import is_blank
from hoefslag.operators.dedupe import asc_nulls_last, first_per_key, nulls_lowest
from hoefslag.operators.linking import fill_blanks, left_join_unique
from hoefslag.plans import sqlbits as q
from hoefslag.plans.columns import find_column
from hoefslag.sources import tables

REGISTER_FIELDS = ["naam_manege", "straat_en_huisnummer", "plaats", "telefoonnummer"]
REG_OUT = ["reg_name", "reg_street", "reg_place", "reg_kvk"]


# --------------------------------------------------------------------------- register side

def best_register(register: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One register row per normalised (not validated) postcode key ``pc6``.

    The winner has the lowest ``naam_manege`` in code-point order, nulls last,
    then the lowest ``seq``; without a ``seq`` column (register files read from
    CSV) ties are broken on the remaining fields. ``kvk`` is the cleaned
    ``telefoonnummer``; ``n_candidates`` counts the rows at the key.
    """
    reg = register.withColumn("pc6", normalize_postcode("postcode"))
    order = asc_nulls_last("naam_manege")
    if "seq" in reg.columns:
        order.append(F.col("seq"))
    order += [term for c in ["straat_en_huisnummer", "plaats", "telefoonnummer", "source_file", "postcode"]
              if c in reg.columns for term in asc_nulls_last(c)]
    wanted = keep if keep is not None else ["seq", "source_file", *REGISTER_FIELDS[:3], "telefoonnummer"]
    keep = [c for c in wanted if c in reg.columns]
    best = first_per_key(reg, ["pc6"], order, count_as="n_candidates", keep=keep)
    return best.withColumn("kvk", clean_identifier("telefoonnummer")).drop("telefoonnummer")


def best_register_per_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register reduced to one deterministic record per postcode: the right
    side of every enrichment join."""
    best = best_register(tables.register_rows(spark, data_dir))
    return best.select("pc6", "seq", "source_file", "naam_manege", "straat_en_huisnummer", "plaats",
                       "kvk", "n_candidates")


BEST_REGISTER_PER_POSTCODE_SQL = f"""
WITH r AS (
  SELECT *, {q.norm('postcode')} AS pc6,
         row_number() OVER (PARTITION BY {q.norm('postcode')} ORDER BY naam_manege ASC NULLS LAST, seq) AS rn,
         count(*) OVER (PARTITION BY {q.norm('postcode')}) AS n_candidates
  FROM register_rows)
SELECT pc6, seq, source_file, naam_manege, straat_en_huisnummer, plaats,
       {q.clean_id('telefoonnummer')} AS kvk, n_candidates
FROM r WHERE rn = 1
"""


def register_side(register: DataFrame, *also: str) -> DataFrame:
    """Register winners renamed for enrichment: pc6, the four reg_ columns and ``also``."""
    return best_register(register, keep=[*REGISTER_FIELDS, *also]).select(
        "pc6", F.col("naam_manege").alias("reg_name"), F.col("straat_en_huisnummer").alias("reg_street"),
        F.col("plaats").alias("reg_place"), F.col("kvk").alias("reg_kvk"), *also)


# --------------------------------------------------------------------------- enrichment

def enrich(locations: DataFrame, register: DataFrame) -> DataFrame:
    """Every location row, unchanged, plus ``pc6`` (validated key of its first
    postcode column) and the winning register row's name, street, town and KvK."""
    pc_col = find_column(locations.columns, "postcode")
    loc = locations.withColumn("pc6", valid_pc6(normalize_postcode(pc_col)))
    # Register keys that are not valid PC6 can never match a validated key.
    right = register_side(register).filter(valid_pc6("pc6").isNotNull())
    return left_join_unique(loc, right, F.col("pc6"), "pc6", REG_OUT)


def enrich_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach one register business to every location record by its validated
    loading postcode, keeping all location rows."""
    return enrich(tables.locations(spark, data_dir), tables.register_rows(spark, data_dir))


ENRICH_LOCATIONS_SQL = f"""
WITH r AS (
  SELECT *, {q.norm('postcode')} AS k,
         row_number() OVER (PARTITION BY {q.norm('postcode')} ORDER BY naam_manege ASC NULLS LAST, seq) AS rn
  FROM register_rows),
best AS (
  SELECT k, naam_manege AS reg_name, straat_en_huisnummer AS reg_street, plaats AS reg_place,
         {q.clean_id('telefoonnummer')} AS reg_kvk
  FROM r WHERE rn = 1),
loc AS (SELECT *, {q.pc6('postcode_laden')} AS pc6 FROM locations)
SELECT loc.*, best.reg_name, best.reg_street, best.reg_place, best.reg_kvk
FROM loc LEFT JOIN best ON loc.pc6 = best.k
"""


# --------------------------------------------------------------------------- lookup side

def lookup_side(lookup: DataFrame) -> DataFrame:
    """Usable lookup rows, one per normalised postcode ``key``: rows whose name
    holds a failure status are dropped (a null name stays), then the lowest
    ``seq`` per key is kept; without one, the lowest name, street, town and phone,
    nulls last."""
    kept = lookup.filter(~is_failure_name("naam_manege")).withColumn("key", normalize_postcode("postcode"))
    kept = kept.filter(F.col("key").isNotNull())
    order = [F.col("seq")] if "seq" in kept.columns else [t for c in REGISTER_FIELDS for t in asc_nulls_last(c)]
    best = first_per_key(kept, ["key"], order, keep=REGISTER_FIELDS)
    return best.select("key", F.col("naam_manege").alias("lk_name"), F.col("straat_en_huisnummer").alias("lk_street"),
                       F.col("plaats").alias("lk_place"), F.col("telefoonnummer").alias("lk_phone"))


def backfill(locations: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fill blank name, street, town and phone fields of ``locations`` from the
    lookup row of their postcode, each field separately; the columns are found
    by name fragment. A trailing '.0' is dropped from the KvK column."""
    cols = locations.columns
    pc, name, street, place, tel = (find_column(cols, f) for f in ["postcode", "naam", "straat", "plaats", "tel"])
    joined = left_join_unique(locations.withColumn("_key", normalize_postcode(pc)), lookup_side(lookup),
                              F.col("_key"), "key", ["lk_name", "lk_street", "lk_place", "lk_phone"])
    filled = fill_blanks(joined, {name: "lk_name", street: "lk_street", place: "lk_place", tel: "lk_phone"})
    kvk = next((c for c in cols if "kvk" in c.lower()), None)
    if kvk:
        filled = filled.withColumn(kvk, F.regexp_replace(F.col(kvk), r"\.0\z", ""))
    return filled.select(*cols)


def backfill_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank fields of location records from the second directory's lookup
    results, field by field, by postcode."""
    return backfill(tables.locations(spark, data_dir), tables.lookup_results(spark, data_dir))


_LOOKUP_BEST_SQL = f"""
lk AS (
  SELECT * FROM (
    SELECT *, {q.norm('postcode')} AS k, row_number() OVER (PARTITION BY {q.norm('postcode')} ORDER BY seq) AS rn
    FROM lookup_results WHERE NOT {q.failure('naam_manege')}) WHERE rn = 1)"""

BACKFILL_LOCATIONS_SQL = f"""
WITH {_LOOKUP_BEST_SQL}
SELECT l.location_id, l.postcode_laden, l.postcode_lossen,
       CASE WHEN {q.blank('l.naam_stal')} THEN lk.naam_manege ELSE l.naam_stal END AS naam_stal,
       CASE WHEN {q.blank('l.straat_huisnummer')} THEN lk.straat_en_huisnummer ELSE l.straat_huisnummer END
         AS straat_huisnummer,
       CASE WHEN {q.blank('l.plaats')} THEN lk.plaats ELSE l.plaats END AS plaats,
       CASE WHEN {q.blank('l.tel_nummer')} THEN lk.telefoonnummer ELSE l.tel_nummer END AS tel_nummer,
       regexp_replace(l.kvk_nummer, '\\.0$', '') AS kvk_nummer,
       l.provincie, l.afvoer_datum, l.gewicht_kg, l.loaded_at
FROM locations l LEFT JOIN lk ON {q.norm('l.postcode_laden')} = lk.k
"""


# --------------------------------------------------------------------------- whole chain

def enrich_then_backfill(locations: DataFrame, register: DataFrame, lookup: DataFrame) -> DataFrame:
    """Enrichment followed by gap filling, as one plan with one shuffle of the
    locations: the register and lookup sides are first combined into a single
    table keyed by normalised postcode, then joined once.

    Register values apply only where the key is a valid PC6 (enrichment joins on
    the validated key); the lookup applies to any non-null key. Output carries
    ``reg_*`` and ``lk_*`` columns besides the filled ``name``, ``street``,
    ``place``, ``phone`` and ``kvk``.
    """
    pc = find_column(locations.columns, "postcode")
    tel = find_column(locations.columns, "tel")
    right = register_side(register).withColumnRenamed("pc6", "key").join(lookup_side(lookup), "key", "full")
    loc = (locations.withColumn("_key", normalize_postcode(pc))
           .withColumn("pc6", valid_pc6("_key")))
    j = left_join_unique(loc, right, F.col("_key"), "key", REG_OUT + ["lk_name", "lk_street", "lk_place", "lk_phone"])
    valid = F.col("pc6").isNotNull()
    for c in REG_OUT:
        j = j.withColumn(c, F.when(valid, F.col(c)))
    j = (j.withColumn("name", F.col("reg_name")).withColumn("street", F.col("reg_street"))
         .withColumn("place", F.col("reg_place")).withColumn("phone", F.col(tel))
         .withColumn("kvk", F.col("reg_kvk")))
    return fill_blanks(j, {"name": "lk_name", "street": "lk_street", "place": "lk_place", "phone": "lk_phone"})


def enrich_and_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole chain: enrich locations from the register, then fill the remaining
    blanks from the lookup results, with an explicit column mapping."""
    out = enrich_then_backfill(tables.locations(spark, data_dir), tables.register_rows(spark, data_dir),
                               tables.lookup_results(spark, data_dir))
    return out.select("location_id", "loaded_at", "postcode_laden", "pc6", "name", "street", "place", "phone", "kvk")


_ENRICHED_SQL = f"""
e AS ({ENRICH_LOCATIONS_SQL}),
{_LOOKUP_BEST_SQL},
f AS (
  SELECT e.*, lk.naam_manege AS lk_name, lk.straat_en_huisnummer AS lk_street, lk.plaats AS lk_place,
         lk.telefoonnummer AS lk_phone
  FROM e LEFT JOIN lk ON {q.norm('e.postcode_laden')} = lk.k)"""

ENRICH_AND_BACKFILL_SQL = f"""
WITH {_ENRICHED_SQL}
SELECT location_id, loaded_at, postcode_laden, pc6,
       CASE WHEN {q.blank('reg_name')} THEN lk_name ELSE reg_name END AS name,
       CASE WHEN {q.blank('reg_street')} THEN lk_street ELSE reg_street END AS street,
       CASE WHEN {q.blank('reg_place')} THEN lk_place ELSE reg_place END AS place,
       CASE WHEN {q.blank('tel_nummer')} THEN lk_phone ELSE tel_nummer END AS phone,
       reg_kvk AS kvk
FROM f
"""


def backfill_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the whole chain: for each mix of sources, how many location rows
    got their name, street, town and phone from the register (or the location
    itself for phone), the lookup, or nowhere."""
    out = enrich_then_backfill(tables.locations(spark, data_dir), tables.register_rows(spark, data_dir),
                               tables.lookup_results(spark, data_dir))
    tel = find_column(out.columns, "tel")

    def src(first: str, first_label: str, filled: str):
        return (F.when(~is_blank(first), F.lit(first_label))
                .when(~is_blank(filled), F.lit("lookup")).otherwise(F.lit("none")))

    mix = out.select(src("reg_name", "register", "name").alias("name_src"),
                     src("reg_street", "register", "street").alias("street_src"),
                     src("reg_place", "register", "place").alias("place_src"),
                     src(tel, "location", "phone").alias("phone_src"))
    return mix.groupBy("name_src", "street_src", "place_src", "phone_src").agg(F.count(F.lit(1)).alias("n_rows"))


def _src_sql(first: str, label: str, filled_from: str) -> str:
    return (f"CASE WHEN NOT {q.blank(first)} THEN '{label}' "
            f"WHEN NOT {q.blank(filled_from)} THEN 'lookup' ELSE 'none' END")


BACKFILL_SOURCE_MIX_SQL = f"""
WITH {_ENRICHED_SQL},
m AS (
  SELECT {_src_sql('reg_name', 'register', 'lk_name')} AS name_src,
         {_src_sql('reg_street', 'register', 'lk_street')} AS street_src,
         {_src_sql('reg_place', 'register', 'lk_place')} AS place_src,
         {_src_sql('tel_nummer', 'location', 'lk_phone')} AS phone_src
  FROM f)
SELECT name_src, street_src, place_src, phone_src, count(*) AS n_rows FROM m GROUP BY ALL
"""


# --------------------------------------------------------------------------- conformed locations

def conform_locations(locations: DataFrame) -> DataFrame:
    """Normalised and classified postcode, validated PC6, cleaned KvK number
    and canonical province for every location row."""
    pc = find_column(locations.columns, "postcode")
    clean = normalize_postcode(pc)
    return (locations.withColumn("pc_clean", clean)
            .withColumn("kind", postcode_kind("pc_clean"))
            .withColumn("pc6", F.when(F.col("kind") == "NL6", F.col("pc_clean")))
            .withColumn("kvk", clean_identifier("kvk_nummer"))
            .withColumn("province", canonical_province("provincie")))


def clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the raw locations export, one row per record."""
    return conform_locations(tables.locations(spark, data_dir)).select(
        "location_id", "loaded_at", "postcode_laden", "pc_clean", "kind", "pc6", "kvk", "province")


CLEAN_LOCATIONS_SQL = f"""
SELECT location_id, loaded_at, postcode_laden, {q.norm('postcode_laden')} AS pc_clean,
  CASE WHEN regexp_full_match({q.norm('postcode_laden')}, '[0-9]{{4}}[A-Z]{{2}}') THEN 'NL6'
       WHEN regexp_full_match({q.norm('postcode_laden')}, '[0-9]{{4}}') THEN 'BE'
       WHEN regexp_full_match({q.norm('postcode_laden')}, '[0-9]{{5}}') THEN 'DE' END AS kind,
  {q.pc6('postcode_laden')} AS pc6, {q.clean_id('kvk_nummer')} AS kvk, {q.province('provincie')} AS province
FROM locations
"""


def allowed_postcodes_of(locations: DataFrame) -> DataFrame:
    """Distinct valid PC6 of the first postcode column, with row counts."""
    pc = find_column(locations.columns, "postcode")
    keyed = locations.select(valid_pc6(normalize_postcode(pc)).alias("pc6")).filter(F.col("pc6").isNotNull())
    return keyed.groupBy("pc6").agg(F.count(F.lit(1)).alias("n_rows"))


def allowed_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct valid loading postcodes of the locations: the allowlist the
    harvest filters on."""
    return allowed_postcodes_of(tables.locations(spark, data_dir))


ALLOWED_POSTCODES_SQL = f"""
SELECT {q.pc6('postcode_laden')} AS pc6, count(*) AS n_rows FROM locations
WHERE {q.pc6('postcode_laden')} IS NOT NULL GROUP BY 1
"""


# --------------------------------------------------------------------------- versions

RANK_TERMS = ["loaded_at", "postcode_laden", "gewicht_kg"]


def version_rank(df: DataFrame) -> list:
    """Recency of a location version: latest loaded_at, then greatest
    postcode_laden, then greatest gewicht_kg (nulls lowest); the whole row
    breaks any remaining tie so the choice never depends on row order."""
    terms = []
    for c in RANK_TERMS:
        terms += nulls_lowest(c)
    terms.append(F.struct(*[F.col(c) for c in df.columns]))
    return terms


def current_versions(locations: DataFrame) -> DataFrame:
    """The highest-ranked version of every location_id, plus ``n_versions``
    (distinct rows of that id).

    The rows are hash-partitioned by location_id once; both the distinct count
    and the choice of the version then run inside those partitions, so all
    rows cross the network once (an id has only a few versions, so no
    partition is hot)."""
    cols = locations.columns
    rank = F.struct(*[t.alias(f"o{i}") for i, t in enumerate(version_rank(locations))],
                    F.struct(*[F.col(c) for c in cols if c != "location_id"]).alias("row"))
    agg = locations.repartition("location_id").groupBy("location_id").agg(
        F.max(rank).alias("_best"),
        F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("n_versions"))
    return agg.select("location_id", *[F.col(f"_best.row.{c}").alias(c) for c in cols if c != "location_id"],
                      "n_versions")


def current_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every location record: re-sent copies and corrections
    collapse to the latest version per location_id."""
    return current_versions(tables.locations(spark, data_dir))


CURRENT_LOCATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM locations),
r AS (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY loaded_at DESC NULLS LAST,
        postcode_laden DESC NULLS LAST, gewicht_kg DESC NULLS LAST, postcode_lossen DESC NULLS LAST,
        naam_stal DESC NULLS LAST, straat_huisnummer DESC NULLS LAST, plaats DESC NULLS LAST,
        tel_nummer DESC NULLS LAST, kvk_nummer DESC NULLS LAST, provincie DESC NULLS LAST,
        afvoer_datum DESC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY location_id) AS n_versions FROM d)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""


# --------------------------------------------------------------------------- all names

def enrich_all_names(locations: DataFrame, register: DataFrame) -> DataFrame:
    """Every location row with all distinct register names at its PC6, sorted
    and joined with ' | ', and the number of register rows there."""
    pc = find_column(locations.columns, "postcode")
    reg = register.withColumn("pc6", valid_pc6(normalize_postcode("postcode"))).filter(F.col("pc6").isNotNull())
    per_key = reg.groupBy("pc6").agg(F.collect_set("naam_manege").alias("_names"), F.count(F.lit(1)).alias("_n"))
    per_key = per_key.select("pc6", F.when(F.size("_names") > 0, F.array_join(F.array_sort("_names"), " | "))
                             .alias("names"), "_n")
    loc = locations.withColumn("pc6", valid_pc6(normalize_postcode(pc)))
    out = left_join_unique(loc, per_key, F.col("pc6"), "pc6", ["names", "_n"])
    return out.withColumn("n_rows", F.coalesce(F.col("_n"), F.lit(0)).cast("long")).drop("_n")


def enrich_locations_all_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach every distinct register business name found at a location's
    postcode, with the number of register rows there."""
    out = enrich_all_names(tables.locations(spark, data_dir), tables.register_rows(spark, data_dir))
    return out.select("location_id", "loaded_at", "postcode_laden", "pc6", "names", "n_rows")


ENRICH_LOCATIONS_ALL_NAMES_SQL = f"""
WITH r AS (SELECT {q.pc6('postcode')} AS pc6, naam_manege FROM register_rows),
k AS (SELECT pc6, string_agg(DISTINCT naam_manege, ' | ' ORDER BY naam_manege) AS names, count(*) AS n
      FROM r WHERE pc6 IS NOT NULL GROUP BY pc6),
l AS (SELECT location_id, loaded_at, postcode_laden, {q.pc6('postcode_laden')} AS pc6 FROM locations)
SELECT l.location_id, l.loaded_at, l.postcode_laden, l.pc6, k.names, coalesce(k.n, 0) AS n_rows
FROM l LEFT JOIN k ON l.pc6 = k.pc6
"""


# --------------------------------------------------------------------------- enrichment of generic inputs

def attach_best_by_name(locations: DataFrame, register: DataFrame, loc_postcode: str,
                        reg_postcode: str, name: str, seq: str) -> DataFrame:
    """Enrich any location table from any register table: the validated PC6 of
    ``loc_postcode`` joined to the register row with the lowest ``name``
    (nulls last, then lowest ``seq``) at the same normalised postcode. Adds
    ``pc6``, ``seq`` and ``name`` of the winner."""
    reg = register.withColumn("_k", normalize_postcode(reg_postcode))
    best = first_per_key(reg, ["_k"], asc_nulls_last(name) + [F.col(seq)], keep=[seq, name])
    best = best.filter(valid_pc6("_k").isNotNull())
    loc = locations.withColumn("pc6", valid_pc6(normalize_postcode(loc_postcode)))
    return left_join_unique(loc, best.withColumnRenamed(seq, "_seq").withColumnRenamed(name, "_name"),
                            F.col("pc6"), "_k", ["_seq", "_name"]).withColumnRenamed("_seq", "seq") \
        .withColumnRenamed("_name", "name")


ENRICHED_CURRENT_LOCATIONS_SQL = f"""
WITH cur AS ({CURRENT_LOCATIONS_SQL}),
r AS (
  SELECT *, {q.norm('postcode')} AS k,
         row_number() OVER (PARTITION BY {q.norm('postcode')} ORDER BY naam_manege ASC NULLS LAST, seq) AS rn
  FROM register_rows),
best AS (
  SELECT k, naam_manege AS reg_name, straat_en_huisnummer AS reg_street, plaats AS reg_place,
         {q.clean_id('telefoonnummer')} AS reg_kvk
  FROM r WHERE rn = 1),
loc AS (SELECT * EXCLUDE (n_versions), {q.pc6('postcode_laden')} AS pc6 FROM cur)
SELECT loc.*, best.reg_name, best.reg_street, best.reg_place, best.reg_kvk
FROM loc LEFT JOIN best ON loc.pc6 = best.k
"""
