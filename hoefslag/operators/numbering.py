"""Consecutive numbering of rows in a global order, without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoefslag.session import shared_dir


def number_rows(df: DataFrame, order: Sequence[Column], start: Column, out: str = "n") -> DataFrame:
    """Add ``out`` = start, start+1, ... in ``order`` (which must be total).

    The rows are range-partitioned and sorted by ``order`` and the result is
    checkpointed to the session's checkpoint folder, which fixes each row's
    partition. Every partition then numbers its own rows, and the offset of a
    partition is the running total of the row counts of the partitions before
    it: a table with one row per partition, the only thing broadcast.
    """
    shared_dir(df.sparkSession)
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    ranged = ranged.withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).select("_part", "_offset")
    out_df = local.join(F.broadcast(offsets), "_part")
    return out_df.withColumn(out, start + F.col("_offset") + F.col("_local") - 1).drop("_part", "_local", "_offset")
