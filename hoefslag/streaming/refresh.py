"""Keep a stored table of enriched locations current as the register changes.

The table is split into hash buckets of the postcode, and rows without a valid
postcode, which no register change can reach, into one more. A refresh writes new
copies of the buckets that hold a changed postcode and puts them into use together,
in the way of ``streaming.upsert``. Rows stay in the tasks that read them, so a
postcode with very many rows needs no shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoefslag.functions.postcodes import normalize_postcode
from hoefslag.operators.linking import left_join_unique
from hoefslag.plans.enrich import REG_OUT, enrich, register_side
from hoefslag.plans.harvest import register_merge
from hoefslag.session import work_folder
from hoefslag.sources import tables
from hoefslag.streaming.upsert import BUCKETS, bucket_of, commit, committed, read_buckets

FILES_PER_BUCKET = 16  # at most, when the table is first written


def postcode_bucket(buckets: int) -> Column:
    return F.when(F.col("pc6").isNull(), buckets).otherwise(bucket_of("pc6", buckets)).alias("bucket")


def write_buckets(rows: DataFrame, target: str) -> None:
    """Write rows with a ``bucket`` column as new copies of their buckets, then use them."""
    spark = rows.sparkSession
    number = max((int(v[1:11]) for v in committed(spark, target).values()), default=0) + 1
    version = f"v{number:010d}-{uuid.uuid4().hex[:8]}"
    folder = f"{target}/data/version={version}"
    rows.write.partitionBy("bucket").parquet(folder)
    written = spark.read.parquet(folder).select("bucket").distinct().collect()  # at most the number of buckets
    commit(spark, target, version, [row.bucket for row in written])


def store_enriched(locations: DataFrame, register: DataFrame, target: str, buckets: int = BUCKETS) -> None:
    """Write the enriched locations as a new table at ``target``."""
    rows = enrich(locations, register).withColumn("bucket", postcode_bucket(buckets))
    part = F.pmod(F.xxhash64(*locations.columns), F.lit(FILES_PER_BUCKET))
    write_buckets(rows.repartition("bucket", part), target)


def changed_postcodes(stored: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Postcodes of the stored table to which the new register attaches other values."""
    per_postcode = stored.filter(F.col("pc6").isNotNull()).groupBy("pc6").agg(
        F.min(F.struct(*REG_OUT)).alias("before"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("location_id").alias("n_locations"))
    after = register_side(new, "seq").select("pc6", F.struct(*REG_OUT).alias("after"), F.col("seq").alias("new_seq"))
    before = old.select(normalize_postcode("postcode").alias("pc6"), F.lit(True).alias("matched")).distinct()
    same = [F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")) for c in REG_OUT]
    return per_postcode.join(after, "pc6", "left").filter(~(same[0] & same[1] & same[2] & same[3])) \
        .join(before, "pc6", "left").select(
            "pc6", F.col("before.reg_name").alias("old_name"), F.col("after.reg_name").alias("new_name"),
            F.coalesce("matched", F.lit(False)).alias("matched_before"), "new_seq", "n_rows", "n_locations", "after")


def refresh(spark: SparkSession, target: str, old: DataFrame, new: DataFrame, report: str,
            buckets: int = BUCKETS) -> DataFrame:
    """Bring the table at ``target``, enriched from the register ``old``, in line with
    ``new``. Returns the changed postcodes, as written to the folder ``report``.

    Values are compared with those stored, so a second run finds nothing to change.
    ``buckets`` must be as in ``store_enriched``.
    """
    versions = committed(spark, target)
    changed_postcodes(read_buckets(spark, target, versions), old, new).write.parquet(report)
    changes = spark.read.parquet(report)
    touched = [row.bucket for row in changes.select(postcode_bucket(buckets)).distinct().collect()]
    if touched:
        rows = read_buckets(spark, target, {bucket: versions[bucket] for bucket in touched})
        values = changes.select(F.col("pc6").alias("changed"), F.col("after").alias("_after"), F.lit(True).alias("_change"))
        met = left_join_unique(rows, values, F.col("pc6"), "changed", ["_after", "_change"])
        write_buckets(met.withColumns({c: F.when(F.col("_change"), F.col(f"_after.{c}")).otherwise(F.col(c))
                                       for c in REG_OUT}).select(*rows.columns), target)
    return changes.drop("after")


def refresh_enriched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a fresh harvest into the register, update the stored enriched locations
    where their business changes, and report those postcodes."""
    folder = work_folder(spark, "refresh")
    register = tables.register_rows(spark, data_dir)
    store_enriched(tables.locations(spark, data_dir), register, f"{folder}/enriched")
    return refresh(spark, f"{folder}/enriched", register, register_merge(spark, data_dir), f"{folder}/changes")
