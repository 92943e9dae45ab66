"""Structured Streaming jobs: enrichment, harvest and lookup as data arrives.

Each job reads arriving files as a stream, checkpoints its progress, and writes
idempotently per micro-batch, so a restart after a stop neither loses nor
duplicates rows:

* enrichment is a stream-static left join appended to a parquet sink (the file
  sink's commit log makes it exactly-once);
* harvest and lookup keep tables of what the pages so far hold, and each
  micro-batch writes the rows that its pages change, under its batch id, so that
  running it again changes nothing (``streaming.harvesting``, ``streaming.answering``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hoefslag.plans.enrich import enrich
from hoefslag.streaming.answering import LookupStore, lookup_batch
from hoefslag.streaming.harvesting import HarvestStore, harvest_batch


FILES_PER_BATCH = 1000


def stream_files(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Parquet files arriving in ``source``, in arrival order.

    A batch takes what has arrived since the last one, up to ``files_per_batch`` files. Each batch
    takes seconds however small it is, so the time mustn't depend on how many files hold the rows.
    """
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def enrich_stream(spark: SparkSession, source: str, schema: StructType, register: DataFrame, sink: str,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Enrich location rows as they arrive and append them to ``sink``.

    No row is dropped for lateness: the join needs no watermark because the
    register side is static."""
    enriched = enrich(stream_files(spark, source, schema), register)
    writer = enriched.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def _each_batch(source: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def harvest_stream(spark: SparkSession, source: str, schema: StructType, locations: DataFrame, store: str,
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the harvested register current while crawled pages arrive in any order.
    Its tables are at ``store``; read the register with ``HarvestStore(spark, store).harvested()``."""
    tables = HarvestStore(spark, store)
    return _each_batch(stream_files(spark, source, schema),
                       lambda batch, number: harvest_batch(spark, tables, batch, locations, number) and None,
                       checkpoint, available_now)


def lookup_stream(spark: SparkSession, source: str, schema: StructType, store: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Answer postcode lookups while search and detail pages arrive in any order. The
    answers are at ``store``; ``LookupStore(spark, store).lookup(locations)`` gives one row per request."""
    tables = LookupStore(spark, store)
    return _each_batch(stream_files(spark, source, schema),
                       lambda batch, number: lookup_batch(spark, tables, batch, number) and None, checkpoint, available_now)
