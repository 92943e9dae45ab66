"""Connected components of linked records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoefslag.operators.linking import left_join_unique
from hoefslag.session import shared_dir


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the least v of each u as ``m``."""
    least = edges.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("m"))
    return left_join_unique(edges, least, F.col("u"), "_u", ["m"])


def component_labels(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``label`` (the smallest node of its component) for every node
    of the links ``a``-``b``.

    Two steps take turns until nothing changes. First every node hands its least
    neighbour to its larger neighbours; then every node links its smaller
    neighbours to the least of them. Paths shrink by a constant factor each
    time, so a chain of n nodes needs a number of rounds in the order of log n.
    Every round is checkpointed to the folder the cluster shares.
    """
    shared_dir(edges.sparkSession)
    pair = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    now = edges.filter(F.col(a) != F.col(b)).select(*pair).distinct().checkpoint()
    state = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least_neighbour(both).filter("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        small = _least_neighbour(large.distinct()).select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
            .alias("e")).select("e.u", "e.v").filter("u <> v")
        now = small.distinct().checkpoint()
        before, state = state, now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("label")).union(roots)


def connected_components(nodes: DataFrame, links: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has the node ids; ``links`` pairs nodes with keys, and nodes
    sharing a key are connected, transitively. Each node is linked to the least
    node of its key, never to all others, so a key shared by a third of all nodes
    gives one link per node.
    """
    pairs = links.select(F.col(node).alias("n"), F.col(key).alias("k")).filter(F.col("k").isNotNull())
    least = pairs.groupBy(F.col("k").alias("_k")).agg(F.min("n").alias("first"))
    labels = component_labels(left_join_unique(pairs, least, F.col("k"), "_k", ["first"]), "n", "first")
    return nodes.select(F.col(node)).distinct().join(labels.withColumnRenamed("node", node), node, "left") \
        .select(node, F.coalesce("label", node).alias("label"))
