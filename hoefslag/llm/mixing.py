"""Mixing sources to target weights by budgets in a tree.

Documents belong to the leaves of a tree, here domain, language and source. A
token budget is handed down from the root by weight. A node that has too little
text passes its shortage to its siblings, and only what they can't take goes up
to the siblings of its parent. A leaf fills its budget with whole epochs of its
documents and a prefix of one more epoch, in an order drawn anew for each epoch.

Budgets are handed down level by level as Spark joins, so a tree may have as many
leaves as there are documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoefslag.llm.batches import documents

LEVELS = ("domain", "lang", "source")
DAMPING = 0.7  # a node weighs its number of tokens to this power, times its given weight
MOST_EPOCHS = 4
BROADCAST_LEAVES = 100_000  # at most; documents of smaller leaves are shuffled to theirs
BUCKETS = 4096  # of a leaf's order; only one of them is sorted
SEED = 17


def given_weight(level: str, name: Column, weights: Mapping[str, Mapping[str, float]]) -> Column:
    """The weight given to a node of a level by its name, 1 if none is."""
    named = [F.lit(value) for pair in weights.get(level, {}).items() for value in pair]
    return F.coalesce(F.try_element_at(F.create_map(*named), name), F.lit(1.0)) if named else F.lit(1.0)


def leaf_budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], share: float = 1.0,
                 epochs: int = MOST_EPOCHS) -> DataFrame:
    """``leaves`` (``_leaf``: names from the root down, ``n``: tokens) with their ``budget``.

    ``weights`` gives weights by level and name; nodes of weight 0 get nothing. Siblings
    share their parent's budget by weight, and what one can't use goes to the others by
    the same weights: each gets the lesser of its room and ``level`` times its weight,
    with one ``level`` for all siblings. Siblings of equal room for their weight are
    summed first, so their order has far fewer rows than the parent has children.
    """
    names = [F.col("_leaf")[depth] for depth in range(len(LEVELS))]
    wanted = [given_weight(level, name, weights) for level, name in zip(LEVELS, names, strict=True)]
    room = F.when(F.least(*wanted) > 0, F.col("n") * epochs).otherwise(0)
    rooms = leaves.withColumn("room", room)
    budgets = rooms.agg(F.least(share * F.sum("n"), F.sum("room").cast("double")).alias("budget")) \
        .select(F.array().cast("array<string>").alias("parent"), "budget")
    for depth, level in enumerate(LEVELS):
        weight = given_weight(level, F.col("node")[depth], weights) * F.pow(F.col("room") / epochs, F.lit(DAMPING))
        nodes = rooms.groupBy(F.slice("_leaf", 1, depth + 1).alias("node")).agg(F.sum("room").alias("room")) \
            .filter("room > 0").withColumn("parent", F.slice("node", 1, depth)).withColumn("weight", weight)
        behind = Window.partitionBy("parent").orderBy(F.desc("full_at"))
        levels = nodes.groupBy("parent", (F.col("room") / F.col("weight")).alias("full_at")) \
            .agg(F.sum("room").alias("room"), F.sum("weight").alias("weight")) \
            .withColumn("open", F.sum("weight").over(behind)) \
            .withColumn("full", F.sum("room").over(Window.partitionBy("parent").orderBy("full_at")) - F.col("room")) \
            .join(budgets, "parent").groupBy("parent") \
            .agg(F.max((F.col("budget") - F.col("full")) / F.col("open")).alias("level"))
        budgets = nodes.join(levels, "parent").select(
            F.col("node").alias("parent"), F.least(F.col("room"), F.col("level") * F.col("weight")).alias("budget"))
    return leaves.join(budgets.withColumnRenamed("parent", "_leaf"), "_leaf", "left").fillna(0.0, ["budget"])


def with_leaf(rows: DataFrame, leaves: DataFrame, n_leaves: int, tokens: int) -> DataFrame:
    """``rows`` joined with their leaf's row (``_in_leaf``: its tokens). If there are more leaves than may be broadcast,
    only those with a fair share of all tokens are, and no other leaf has many rows."""
    if n_leaves <= BROADCAST_LEAVES:
        return rows.join(F.broadcast(leaves), "_leaf")
    large = F.col("_in_leaf") * BROADCAST_LEAVES >= tokens
    names = F.broadcast(leaves.filter(large).select("_leaf"))
    return rows.join(F.broadcast(leaves.filter(large)), "_leaf").union(
        rows.join(names, "_leaf", "left_anti").join(leaves.filter(~large), "_leaf"))


def length_domain(text_col: str = "text") -> Column:
    """Short notes, articles or long documents, by characters."""
    chars = F.coalesce(F.length(text_col), F.lit(0))
    return F.when(chars < 1000, "short").when(chars < 10_000, "article").otherwise("long")


def mix(docs: DataFrame, domain: Column, weights: Mapping[str, Mapping[str, float]], share: float = 1.0,
        id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """``docs`` with ``_mix``: domain, n_tokens and epochs (how often the document is taken).

    The budget is ``share`` of all tokens; a token is taken to be four bytes, and a
    text has one at least. ``weights`` gives weights by level (``LEVELS``) and name.
    Null languages and sources are nodes of their own, without a name. Rows
    of equal id in a leaf are taken or left together. Texts never move: each leaf
    ends in one number, up to which the hashes of its documents are taken.
    """
    leaf = F.array(*(column.cast("string") for column in (domain, F.col("lang"), F.col("source"))))
    tokens = F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text_col), F.lit(0)) / 4)).cast("long")
    marked = docs.withColumn("_leaf", leaf).withColumn("_n_tokens", tokens)
    narrow = marked.select(F.col(id_col).alias("id"), "_leaf", "_n_tokens").checkpoint()
    leaves = narrow.groupBy("_leaf").agg(F.sum("_n_tokens").alias("n")).checkpoint()
    n_leaves, total = leaves.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    budgets = leaf_budgets(leaves, weights, share).select(
        "_leaf", F.col("n").alias("_in_leaf"), F.floor(F.col("budget") / F.col("n")).cast("int").alias("_whole"),
        (F.col("budget") % F.col("n")).alias("_rest")).checkpoint()

    # The prefix ends in one bucket of the hash order, found by sums; only that bucket is put in order.
    place = lambda key: F.xxhash64(F.lit(seed), "_whole", key)
    bucket = F.shiftright("_place", 64 - BUCKETS.bit_length() + 1)
    placed = with_leaf(narrow, budgets, n_leaves, total).drop("_in_leaf").withColumn("_place", place("id")).withColumn("_bucket", bucket)
    sums = placed.groupBy("_leaf", "_rest", "_bucket").agg(F.sum("_n_tokens").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("_leaf").orderBy("_bucket")) - F.col("n")
    last = sums.withColumn("_before", so_far).filter("_before < _rest") \
        .groupBy("_leaf").agg(F.max_by(F.struct("_bucket", "_before"), "_bucket").alias("last")) \
        .select("_leaf", "last.*")
    inside = Window.partitionBy("_leaf", "_bucket").orderBy("_place").rangeBetween(Window.unboundedPreceding, -1)
    ends = with_leaf(placed, last.join(budgets.select("_leaf", "_in_leaf"), "_leaf").withColumnRenamed("_bucket", "_last"), n_leaves, total) \
        .filter("_bucket = _last") \
        .withColumn("_before", F.col("_before") + F.coalesce(F.sum("_n_tokens").over(inside), F.lit(0))) \
        .filter("_before < _rest").groupBy("_leaf").agg(F.max("_place").alias("_end"))
    decided = budgets.join(ends, "_leaf", "left")  # a row for each leaf
    epochs = F.col("_whole") + F.coalesce((place(id_col) <= F.col("_end")).cast("int"), F.lit(0))
    return with_leaf(marked, decided, n_leaves, total).select(*(F.col(f"`{c}`") for c in docs.columns), F.struct(
        domain.alias("domain"), F.col("_n_tokens").alias("n_tokens"), epochs.alias("epochs")).alias("_mix"))


# Long documents count half as much again as their size gives them, short notes half.
WEIGHTS = {"domain": {"long": 1.5, "article": 1.0, "short": 0.5}}


def mixed(docs: DataFrame) -> DataFrame:
    """The training mix of ``docs``: each document as often as it is taken."""
    taken = mix(docs, length_domain(), WEIGHTS).filter("_mix.epochs > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_mix.epochs")))).select(
        *(F.col(f"`{c}`") for c in docs.columns))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters the training mix."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    return mix(docs, length_domain(), WEIGHTS).select("doc_id", "lang", "source", "_mix.*")
