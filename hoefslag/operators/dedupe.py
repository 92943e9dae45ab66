"""Deterministic one-row-per-key reductions.

Spark has no implicit row order, so "first" always means the smallest value of
explicit ordering columns. The reductions are hash-partitioned aggregations of
``min(struct(order..., row))``: each map task reduces its rows to one per key
before the shuffle, so a key holding a third of all rows costs one row per
task in the exchange, never a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc_nulls_last(c: Column | str) -> list[Column]:
    """Ordering terms for ascending order with nulls after every value."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def nulls_lowest(c: Column | str) -> list[Column]:
    """Ordering terms for ``latest_per_key``: greatest value first, null lowest."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNotNull(), c]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  count_as: str | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is smallest.

    ``order`` must end in a unique column (or the rows tied on it must be
    identical) for the result to be deterministic. ``keep`` limits the row
    columns carried (default: all non-key columns). ``count_as`` adds the
    number of rows at the key.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    best = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)],
                    F.struct(*keep).alias("row"))
    aggs = [F.min(best).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_best.row.{c}").alias(c) for c in keep]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def latest_per_key(df: DataFrame, keys: Sequence[str], recency: Sequence[Column],
                   keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``recency`` tuple is greatest."""
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    best = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(recency)],
                    F.struct(*keep).alias("row"))
    out = df.groupBy(*keys).agg(F.max(best).alias("_best"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_best.row.{c}").alias(c) for c in keep])
