"""A postcode holding a third of all location rows: the enrichment stays
complete when the register side is too large to broadcast (sort-merge join
with the hot partition), and a small register side is broadcast to the
locations (broadcast hash join)."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from hoefslag.operators.linking import left_join_unique
from hoefslag.plans.enrich import enrich, enrich_all_names

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _frames(spark):
    # Made-up rows: 30,000 locations, a third of them at one postcode, a tenth without one.
    n = 30000
    pc = (F.when(F.col("id") % 3 == 0, F.lit("1234 ab"))
          .when(F.col("id") % 10 == 1, F.lit(None))
          .otherwise(F.format_string("%04d%s", (F.col("id") % 9000 + 1000).cast("int"), F.lit("ZZ"))))
    locations = spark.range(n).select(F.col("id").alias("location_id"), pc.alias("postcode_laden"))
    register = spark.range(2000).select(
        F.col("id").alias("seq"), F.lit("x_manege.csv").alias("source_file"),
        F.when(F.col("id") == 0, F.lit("1234AB"))
        .otherwise(F.format_string("%04d%s", (F.col("id") % 9000 + 1000).cast("int"), F.lit("ZZ"))).alias("postcode"),
        F.format_string("Stal %d", F.col("id")).alias("naam_manege"), F.lit("Weg 1").alias("straat_en_huisnummer"),
        F.lit("Ruinen").alias("plaats"), F.lit("01234567").alias("telefoonnummer"))
    return locations, register


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_hot_postcode_without_broadcast_is_complete(spark):
    n = 30000
    locations, register = _frames(spark)
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        out = enrich(locations, register)
        stats = out.agg(F.count(F.lit(1)).alias("rows"), F.count("reg_name").alias("matched"),
                        F.count_distinct("location_id").alias("ids"))
        row = stats.collect()[0]
        plan = _plan(stats)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert (row.rows, row.ids) == (n, n)
    keys = {"1234AB"} | {f"{i % 9000 + 1000:04d}ZZ" for i in range(1, 2000)}

    def key(i):
        if i % 3 == 0:
            return "1234AB"
        if i % 10 == 1:
            return None
        return f"{i % 9000 + 1000:04d}ZZ"

    assert row.matched == sum(1 for i in range(n) if key(i) in keys)
    assert "SortMergeJoin" in plan


def test_long_values_of_hot_postcodes_are_attached_after_the_shuffle(spark):
    locations, register = _frames(spark)
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        out = enrich_all_names(locations, register)
        plan = _plan(out)
        assert out.filter("pc6 = '1234AB' AND names = 'Stal 0' AND n_rows = 1").count() == 10000
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert re.findall("BroadcastHashJoin|SortMergeJoin", plan)[0] == "BroadcastHashJoin"


def test_small_register_side_is_broadcast(spark):
    locations, register = _frames(spark)
    out = enrich(locations, register)
    out.agg(F.count(F.lit(1))).collect()
    plan = _plan(out)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_filter_on_enriched_rows_reaches_the_scan(spark, sf001):
    from hoefslag.plans.enrich import enrich_locations

    plan = _plan(enrich_locations(spark, sf001).filter("provincie = 'Utrecht'"))
    assert "EqualTo(provincie,Utrecht)" in plan


def test_hot_postcode_is_not_gathered_in_one_task(spark):
    locations, register = _frames(spark)
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        rows = enrich(locations, register).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    # A third of all rows share one postcode; spread evenly, no partition comes near that.
    assert max(row["count"] for row in rows) < 30000 / 4


def test_hot_postcode_is_spread_by_the_shuffle_itself(spark):
    locations, register = _frames(spark)
    conf = SKEW_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"}  # no partition is split afterwards
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        rows = enrich(locations, register).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert max(row["count"] for row in rows) < 30000 / 4


def test_rows_of_one_large_file_are_shared_out_after_the_join(spark):
    """Even if the register is small enough to be broadcast, one task must not go on with all that one scan task read."""
    left = spark.range(0, 40_000, 1, 1).union(spark.range(0, 16, 1, 16)).withColumn("code", F.concat(F.lit("c"), F.col("id") % 5_000))
    right = spark.range(5_000).groupBy(F.concat(F.lit("c"), "id").alias("code")).agg(F.min("id").alias("value"))
    joined = left_join_unique(left, right, F.col("code"), "code", ["value"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        shares = [row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(shares) == 40_016
    assert max(shares) < 20_000
