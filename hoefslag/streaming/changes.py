"""Tables kept current by small files of changes, merged when they are read.

Every batch writes only the rows that it changes, into a folder of its own. A
reader merges the folders: the newest row of a key counts, and a row marked as
gone removes it. So that reading doesn't slow down, every ``MERGE_EVERY`` batches the
merged table is written as well, and earlier folders are no longer read.

Batches are numbered from 0 without gaps, and a batch reads only what earlier ones
wrote. One that runs again after a stop therefore finds the same state, replaces
its own folders and changes nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGE_EVERY = 16


class ChangeTable:
    """A table at ``folder`` with one current row for each value of ``key``, whose
    columns are never null; ``schema`` is a DDL string. The newest row is that of the
    last batch, or with ``recency`` the one with the greatest values of those columns."""

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str], schema: str, merge_every: int = MERGE_EVERY,
                 *, recency: Sequence[str] = ("_batch",)):
        self.spark, self.folder, self.key, self.merge_every = spark, folder, list(key), merge_every
        self.recency = list(recency)
        self.schema = T.StructType.fromDDL(schema)
        self.columns = self.schema.names

    def _read(self, folder: str, numbers: Sequence[int]) -> DataFrame:
        """The folders of several batches, in one scan. Their names give the column ``_batch``."""
        schema = T.StructType([*self.schema, T.StructField("gone", T.BooleanType())])
        rows = self.spark.read.schema(schema).option("basePath", f"{self.folder}/{folder}").parquet(
            *(f"{self.folder}/{folder}/batch={i}" for i in numbers))
        return rows.withColumnRenamed("batch", "_batch")

    def _versions(self, merged: int, stop: int) -> DataFrame | None:
        """The rows stored by the batches before ``stop``, those before ``merged`` in merged form."""
        parts = [self._read("merged", [merged - 1])] if merged else []
        parts += [self._read("changes", range(merged, stop))] if stop > merged else []
        return reduce(DataFrame.union, parts) if parts else None

    def versions(self, number: int) -> DataFrame:
        """Every row that is still read after batch ``number``: the current ones, and some that newer ones replaced."""
        return self._versions(number - number % self.merge_every, number + 1).select(*self.columns)

    def _current(self, rows: DataFrame | None, only: DataFrame | None) -> DataFrame:
        if rows is None:  # known to be empty before anything runs, so that joins with it cost nothing
            return self.spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema)).filter(F.lit(False))
        if only is not None:
            rows = rows.join(only.distinct(), only.columns, "left_semi")
        others = [c for c in self.columns if c not in self.key]
        newest = rows.groupBy(*self.key).agg(F.max_by(F.struct("gone", *others), F.struct(*self.recency)).alias("_row"))
        return newest.filter("NOT _row.gone").select(*(F.col(c) if c in self.key else F.col(f"_row.{c}") for c in self.columns))

    def before(self, number: int, only: DataFrame | None = None) -> DataFrame:
        """The table as the batches before ``number`` left it; with ``only``, the rows
        whose values of its columns (some of the key) it has. Other rows are
        dropped before the merge."""
        return self._current(self._versions(number - number % self.merge_every, number), only)

    def after(self, number: int, only: DataFrame | None = None) -> DataFrame:
        """The table as batch ``number``, which must have been written, left it."""
        return self._current(self._versions(number - number % self.merge_every, number + 1), only)

    def last(self) -> int:
        """Number of the last batch. It comes from the folders' names, as a batch may have no rows."""
        files = self.spark.read.schema(self.schema).parquet(f"{self.folder}/changes").inputFiles()
        return max(int(re.search(r"/batch=([0-9]+)/", path)[1]) for path in files)

    def write(self, number: int, rows: DataFrame) -> DataFrame:
        """Write the changes of a batch: new versions of rows, with ``gone`` set for keys to
        remove. Returns them as stored."""
        rows.select(*(F.col(f.name).cast(f.dataType) for f in self.schema), F.coalesce("gone", F.lit(False)).alias("gone")) \
            .write.mode("overwrite").parquet(f"{self.folder}/changes/batch={number}")
        if (number + 1) % self.merge_every == 0:
            self.after(number).withColumn("gone", F.lit(False)).write.mode("overwrite").parquet(
                f"{self.folder}/merged/batch={number}")
        return self._read("changes", [number]).drop("_batch")


def differences(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of ``new`` that ``old`` doesn't have in the same form, and with ``gone`` set the rows
    of ``old`` whose key ``new`` lacks. Both have one row for each key and the same columns."""
    others = [c for c in new.columns if c not in key]
    side = lambda rows, name: rows.select(*key, F.struct(F.lit(True).alias("there"), *others).alias(name))
    both = side(old, "_old").join(side(new, "_new"), list(key), "full").filter(~F.col("_old").eqNullSafe(F.col("_new")))
    value = lambda c: F.when(F.col("_new").isNull(), F.col(f"_old.{c}")).otherwise(F.col(f"_new.{c}")).alias(c)
    return both.select(*(F.col(c) if c in key else value(c) for c in new.columns), F.col("_new").isNull().alias("gone"))


def newer_pages(table: ChangeTable, number: int, fresh: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store the pages of a batch (one for each url) that were fetched after the stored
    page of their url. Returns them, and the pages that they replace."""
    fresh = fresh.select(*table.columns).checkpoint()
    stored = table.before(number, fresh.select("url")).checkpoint()
    known = stored.select("url", F.struct("fetched_at", "page_id").alias("_known"))
    newer = fresh.join(known, "url", "left").filter(
        F.col("_known").isNull() | (F.struct("fetched_at", "page_id") > F.col("_known")))
    pages = table.write(number, newer.withColumn("gone", F.lit(False)))
    return pages, stored.join(pages.select("url"), "url", "left_semi")
