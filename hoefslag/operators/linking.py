"""Joins that attach the values of one row per key to many rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoefslag.functions.text import is_blank

HOT_KEYS = 200


def left_join_unique(left: DataFrame, right: DataFrame, left_key: Column, right_key: str,
                     right_cols: Sequence[str], keys_in: DataFrame | None = None) -> DataFrame:
    """Many-to-one left equi-join: every left row once, with the right row of its
    key (``right`` holds at most one row per key) or nulls.

    The ``HOT_KEYS`` most frequent keys are counted first. Their rows need no partner
    in the shuffle: they, and those without a key, are dealt out by a hash of their own
    columns, so a key that holds a third of all rows never gathers in one task. Their
    right rows, at most that many, are broadcast after it, so that long values aren't
    shuffled once for each row. That hash is a fixed value of the row, so filters on
    the result still reach the scan below. They are dealt out even if ``right`` turns out
    small enough to be broadcast: otherwise each task would go on with all rows of one
    task of the scan, as many as its file happens to hold. Keys of a stream can't be counted ahead; its
    micro-batches are joined as they are.
    Where ``left`` is itself a join, ``keys_in`` names the rows to count keys in, so that
    the join isn't computed for it.
    """
    keyed = left.withColumn("_key", left_key)
    unique = right.select(F.col(right_key).alias("_right_key"), F.struct(*right_cols).alias("_right"))
    if left.isStreaming:
        met = keyed.join(unique, F.col("_key") == F.col("_right_key"), "left")
        return met.select(*(F.col(f"`{c}`") for c in left.columns), *(F.col("_right")[c].alias(c) for c in right_cols))
    counted = keyed if keys_in is None else keys_in.withColumn("_key", left_key)
    hot = (counted.filter(F.col("_key").isNotNull()).groupBy("_key").agg(F.count(F.lit(1)).alias("_rows"))
           .orderBy(F.desc("_rows"), "_key").limit(HOT_KEYS).select(F.col("_key").alias("_hot_key")))
    met = keyed.join(F.broadcast(hot), F.col("_key") == F.col("_hot_key"), "left")
    alone = F.col("_hot_key").isNotNull() | F.col("_key").isNull()
    # Both sides compute their spread: a constant on the right would be taken out of the join's keys.
    met = met.withColumn("_spread", F.xxhash64(F.when(alone, F.xxhash64(*(F.col(f"`{c}`") for c in left.columns))), "_key")) \
        .withColumn("_key", F.when(~alone, F.col("_key"))).repartition("_key", "_spread")
    spread = unique.withColumn("_right_spread", F.xxhash64(F.lit(None).cast("long"), "_right_key"))
    joined = met.join(spread, (F.col("_key") == F.col("_right_key")) & (F.col("_spread") == F.col("_right_spread")), "left")
    hot_right = hot.join(unique, F.col("_hot_key") == F.col("_right_key")) \
        .select(F.col("_hot_key").alias("_met_key"), F.col("_right").alias("_hot_right"))
    joined = joined.join(F.broadcast(hot_right), F.col("_hot_key") == F.col("_met_key"), "left")
    value = F.coalesce("_hot_right", "_right")
    return joined.select(*(F.col(f"`{c}`") for c in left.columns), *(value[c].alias(c) for c in right_cols))


def without_null(key: str, other: str) -> Column:
    """``key`` to join on, where a null becomes a text that matches nothing and differs
    with ``other``, so that rows without a key don't meet in one task."""
    return F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.col(other).cast("string")))


def fill_blanks(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """For each ``target: source`` pair separately, a blank target (null or
    whitespace only) takes the source value; non-blank targets never change."""
    cols = []
    for c in df.columns:
        if c in mapping:
            cols.append(F.when(is_blank(c), F.col(mapping[c])).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
