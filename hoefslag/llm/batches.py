"""Shared helpers: reading documents and applying text functions in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from hoefslag.session import ship_package


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder; the package reaches the executors with it."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def per_text(function: Callable[[str], Sequence], schema: str) -> Callable[[Column], Column]:
    """A Spark function that gives each text of a column a struct of values.

    ``function`` takes one text (null arrives as the empty string) and returns
    the values of the fields of ``schema`` (a DDL string) in their order. Texts
    travel in Arrow batches, next to any other columns of the row, so no join
    or shuffle is needed to attach the result.
    """
    struct = T.StructType.fromDDL(schema)
    fields = [(f.name, to_arrow_type(f.dataType)) for f in struct.fields]

    @F.arrow_udf(struct)
    def apply(texts: pa.Array) -> pa.Array:
        rows = [function(text.as_py() or "") for text in texts]
        columns = list(zip(*rows, strict=True)) or [[] for _ in fields]
        return pa.StructArray.from_arrays(
            [pa.array(values, kind) for values, (_, kind) in zip(columns, fields, strict=True)],
            fields=[pa.field(name, kind) for name, kind in fields])

    return apply


def attach(docs: DataFrame, text_col: str, function: Callable[[str], Sequence], schema: str,
           out: str = "_found") -> DataFrame:
    """``docs`` with the struct column ``out`` holding ``function`` of the text column."""
    ship_package(docs.sparkSession)
    return docs.withColumn(out, per_text(function, schema)(F.col(text_col).cast("string")))
