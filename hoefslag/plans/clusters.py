"""Business entities: register rows that describe the same business."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoefslag.functions.postcodes import PLACEHOLDER, kvk_number, normalize_postcode
from hoefslag.functions.text import collapse_ws
from hoefslag.operators.components import connected_components
from hoefslag.plans import sqlbits as q
from hoefslag.sources import tables


def entity_clusters(register: DataFrame) -> DataFrame:
    """Cluster register rows linked by a shared business key (normalised
    postcode plus collapsed lower-cased name, both present and not 'n.v.t.')
    or a shared KvK number (6-10 digits), transitively. One row per register
    row: seq, cluster_id (smallest seq of its cluster) and cluster_size."""
    pc = normalize_postcode("postcode")
    nm = F.lower(collapse_ws("naam_manege"))
    bkey = F.when(pc.isNotNull() & nm.isNotNull() & (F.lower(pc) != PLACEHOLDER) & (nm != PLACEHOLDER),
                  F.concat(F.lit("b:"), pc, F.lit("|"), nm))
    kkey = F.concat(F.lit("k:"), kvk_number("telefoonnummer"))
    links = register.select("seq", F.explode(F.array(bkey, kkey)).alias("key"))
    labels = connected_components(register.select(F.col("seq").alias("node")),
                                  links.withColumnRenamed("seq", "node"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("seq"), F.col("label").alias("cluster_id"),
                                              "cluster_size")


def business_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group register rows describing the same business, linked by shared KvK
    number or shared postcode and name, transitively."""
    return entity_clusters(tables.register_rows(spark, data_dir))


_BKEY = (f"CASE WHEN postcode IS NOT NULL AND naam_manege IS NOT NULL AND lower({q.norm('postcode')}) <> 'n.v.t.' "
         f"AND lower({q.collapse('naam_manege')}) <> 'n.v.t.' "
         f"THEN {q.norm('postcode')} || '|' || lower({q.collapse('naam_manege')}) END")
_KVK = f"{q.clean_id('telefoonnummer')}"

BUSINESS_ENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE r AS (
  SELECT seq, {_BKEY} AS bk,
         CASE WHEN regexp_full_match({_KVK}, '[0-9]{{6,10}}') THEN {_KVK} END AS kvk
  FROM register_rows),
e AS (SELECT a.seq AS s, b.seq AS t FROM r a JOIN r b ON a.bk = b.bk
      UNION SELECT a.seq, b.seq FROM r a JOIN r b ON a.kvk = b.kvk),
reach(s, t) AS (SELECT seq, seq FROM r UNION SELECT reach.s, e.t FROM reach JOIN e ON reach.t = e.s),
c AS (SELECT s AS seq, min(t) AS cluster_id FROM reach GROUP BY s)
SELECT seq, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
"""
