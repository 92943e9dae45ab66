"""Keep an enriched locations table current as location batches arrive.

The target holds one row per location_id: its highest-ranked version so far
(latest loaded_at, then greatest postcode, then greatest weight), enriched
from the register. It is split into hash buckets of location_id, and a batch
writes new copies of the buckets it touches into a folder of its own:

* ``data/version=V/bucket=B``: rows of a bucket as one batch left them;
* ``commits``: a row for each bucket that a finished batch has replaced.

Readers take the newest committed copy of each bucket. A stop at any moment
leaves the earlier copies in use, and the batch can run again. Merging keeps the
maximum version, so re-running a batch changes nothing, and the final table does
not depend on batch boundaries. Replaced copies stay for readers that still use
them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoefslag.plans.enrich import enrich, version_rank
from hoefslag.session import shared_dir

BUCKETS = 64  # choose more for a larger table: a batch rewrites whole buckets


def bucket_of(c: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(c)), F.lit(buckets)).cast("int")


def committed(spark: SparkSession, target: str) -> dict[int, str]:
    """Version of the newest finished copy of each bucket; none before the first batch."""
    try:
        commits = spark.read.schema("bucket int, version string").parquet(f"{target}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r.bucket: r.version for r in commits.groupBy("bucket").agg(F.max("version").alias("version")).collect()}


def read_buckets(spark: SparkSession, target: str, versions: dict[int, str]) -> DataFrame:
    data = f"{target}/data"
    folders = [f"{data}/version={version}/bucket={bucket}" for bucket, version in sorted(versions.items())]
    return spark.read.option("basePath", data).parquet(*folders).drop("version")


def commit(spark: SparkSession, target: str, version: str, buckets: list[int]) -> None:
    """Put new copies of buckets into use, all at once: their rows are one file."""
    rows = spark.createDataFrame([(bucket, version) for bucket in buckets], "bucket int, version string")
    rows.coalesce(1).write.mode("append").parquet(f"{target}/commits")


def newest_versions(rows: DataFrame, ranked: list[str]) -> DataFrame:
    """The highest-ranked version of each location by its columns ``ranked``, dealt out by bucket
    as it is written. The row itself breaks ties, so it is shuffled once and in one copy."""
    terms = [term.alias(f"o{i}") for i, term in enumerate(version_rank(rows)[:-1])]
    row = F.struct(*ranked, *(c for c in rows.columns if c not in ranked)).alias("row")
    return rows.repartition("bucket").groupBy("bucket", "location_id").agg(F.max(F.struct(*terms, row)).alias("newest")) \
        .select("newest.row.*")


def upsert_batch(spark: SparkSession, batch: DataFrame, register: DataFrame, target: str,
                 buckets: int = BUCKETS) -> None:
    """Merge one batch of location rows into the enriched target table. An empty
    batch changes nothing. All batches of a target need the same ``buckets``."""
    shared_dir(spark)
    incoming = enrich(batch, register).withColumn("bucket", bucket_of("location_id", buckets))
    touched = [r.bucket for r in batch.select(bucket_of("location_id", buckets).alias("bucket")).distinct().collect()]
    if not touched:
        return
    versions = committed(spark, target)
    existing = {bucket: versions[bucket] for bucket in touched if bucket in versions}
    rows = read_buckets(spark, target, existing).unionByName(incoming) if existing else incoming
    merged = newest_versions(rows, batch.columns)
    number = max((int(version[1:11]) for version in versions.values()), default=0) + 1
    version = f"v{number:010d}-{uuid.uuid4().hex[:8]}"
    merged.select(*incoming.columns).write.partitionBy("bucket").parquet(f"{target}/data/version={version}")
    commit(spark, target, version, touched)


def current_table(spark: SparkSession, target: str) -> DataFrame:
    """The target as its last finished batch left it. There must have been one with rows."""
    return read_buckets(spark, target, committed(spark, target)).drop("bucket")
