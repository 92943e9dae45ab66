"""A manifest of a dataset as a tree of digests, with a short proof for every document.

The documents of a group (here a source) are the leaves of a tree, in ascending
order of id; every three nodes in a row are digested into their parent until one
is left. The groups' tops, in order of name, are the leaves of the same kind of
tree, whose top stands for the whole dataset. A document's proof holds the
digests next to its path, so that its text can be checked against that one digest.

Leaves are never sorted. The ids of a group form a bitmap, of which only 64-bit
words with a bit are kept, and a directory tells how many ids come before each
word. The bits below an id in its word give the rest of its place. From places,
nodes go to the slots of arrays that each cover a part of a tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from hoefslag.llm.batches import ship_package
from hoefslag.operators.linking import left_join_unique
from hoefslag.operators.numbering import number_rows
from hoefslag.session import shared_dir

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 3
SLOTS = FAN ** 6  # of an array: six levels of a tree
DIRECTORY_BITS = 15  # of a word's number, for each level of the directory
STEPS = T.ArrayType(T.StructType([T.StructField("before", T.BinaryType()), T.StructField("after", T.BinaryType())]))


def leaf_digest(columns: Sequence[str] = COLUMNS) -> Column:
    """SHA-256 of a row: each value as text behind its number of bytes and a colon, a null as '-'."""
    values = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values)), 256)


def group_name(column: str) -> Column:
    """A group's name as a key that is never null and keeps the order of names, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(f"`{column}`").cast("string")), F.lit(""))


def with_places(leaves: DataFrame) -> DataFrame:
    """Distinct (tree, key) rows with ``place``, the number of smaller keys in the
    tree, and ``size``, the number of all."""
    shifted = lambda bits: F.call_function("shiftleft", F.lit(bits).cast("long"), F.col("key").bitwiseAND(63).cast("int"))
    word = F.shiftright("key", 6)
    words = leaves.groupBy("tree", word.alias("word")).agg(F.bit_or(shifted(1)).alias("bits")).checkpoint()
    counts = [words.select("tree", "word", "bits", F.bit_count("bits").cast("long").alias("n"))]
    widest = words.select(F.max(F.greatest("word", F.bitwise_not("word")))).first()[0] or 0
    upper = F.shiftright("word", DIRECTORY_BITS).alias("upper")
    while widest >> DIRECTORY_BITS:
        widest >>= DIRECTORY_BITS
        counts.append(counts[-1].groupBy("tree", upper).agg(F.sum("n").alias("n")).withColumnRenamed("upper", "word"))

    # From the top of the directory down: how many ids lie before each word.
    whole = Window.partitionBy("tree")
    so_far = lambda window: F.sum("n").over(window.orderBy("word")) - F.col("n")
    found = counts.pop().withColumns({"before": so_far(whole), "size": F.sum("n").over(whole)})
    while counts:
        above = found.select("tree", F.col("word").alias("upper"), F.col("before").alias("start"), "size")
        found = counts.pop().withColumn("upper", upper).join(above, ["tree", "upper"]) \
            .withColumn("before", F.col("start") + so_far(Window.partitionBy("tree", "upper")))
    below = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(shifted(-1))))
    return leaves.withColumn("word", word).join(found.select("tree", "word", "bits", "before", "size"), ["tree", "word"]) \
        .select(*leaves.columns, (F.col("before") + below).alias("place"), "size")


def levels(slots: Sequence[int], digests: Sequence[bytes], size: int) -> list[list[bytes]]:
    """The nodes of one array, level by level; ``size`` is that of its whole tree."""
    nodes = [b""] * len(slots)
    for slot, digest in zip(slots, digests, strict=True):
        nodes[slot] = digest
    found, height = [nodes], 1
    while size > 1 and height < SLOTS:
        nodes = [hashlib.sha256(b"".join(nodes[i:i + FAN]).hex().encode()).digest() for i in range(0, len(nodes), FAN)]
        found.append(nodes)
        size, height = -(-size // FAN), height * FAN
    return found


@F.arrow_udf(T.BinaryType())
def top_of(slots: pa.Array, digests: pa.Array, sizes: pa.Array) -> pa.Array:
    rows = zip(slots.to_pylist(), digests.to_pylist(), sizes.to_pylist(), strict=True)
    return pa.array([levels(*row)[-1][0] for row in rows], pa.binary())


@F.arrow_udf(T.ArrayType(STEPS))
def steps_of(slots: pa.Array, digests: pa.Array, sizes: pa.Array) -> pa.Array:
    """For each node of an array, the digests next to its path to the top, level by level."""
    def steps(slot: int, found: list[list[bytes]]) -> list[dict[str, bytes]]:
        out = []
        for nodes in found[:-1]:
            first = slot - slot % FAN
            out.append({"before": b"".join(nodes[first:slot]), "after": b"".join(nodes[slot + 1:first + FAN])})
            slot //= FAN
        return out

    rows = zip(slots.to_pylist(), digests.to_pylist(), sizes.to_pylist(), strict=True)
    return pa.array([[steps(slot, found) for slot in row[0]] for row in rows for found in [levels(*row)]],
                    to_arrow_type(T.ArrayType(STEPS)))


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Digest the trees of ``nodes`` (tree, key, place, size, digest) up to their tops.
    Returns the arrays on the way and one row for each tree."""
    arrays = []
    widest = nodes.select(F.max("size")).first()[0] or 0
    while True:
        slot = F.struct(F.pmod("place", F.lit(SLOTS)).cast("int").alias("slot"), "key", "digest")
        held = nodes.groupBy("tree", F.floor(F.col("place") / SLOTS).alias("part")).agg(
            F.collect_list(slot).alias("slots"), F.first("size").alias("size")).checkpoint()
        arrays.append(held)
        nodes = held.select("tree", F.col("part").alias("key"), F.col("part").alias("place"),
                            F.ceil(F.col("size") / SLOTS).alias("size"), top_of("slots.slot", "slots.digest", "size").alias("digest"))
        widest = -(-widest // SLOTS)
        if widest <= 1:
            return arrays, nodes.select("tree", "digest").checkpoint()


def descend(arrays: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand the proofs of the trees' tops (tree, proof and further columns) down to
    the nodes that ``climb`` started from."""
    carried = [c for c in tops.columns if c not in ("tree", "proof")]
    found = tops.withColumn("key", F.lit(0).cast("long"))
    for held in reversed(arrays):
        above = found.withColumnRenamed("key", "part")
        steps = F.explode(F.arrays_zip("slots", steps_of("slots.slot", "slots.digest", "size").alias("steps"))).alias("node")
        found = held.join(above, ["tree", "part"]).select("tree", "proof", *carried, steps).select(
            "tree", "node.slots.key", F.col("node.slots.digest").alias("digest"), *carried,
            F.concat("node.steps", "proof").alias("proof"))
        found = found.drop("digest") if held is not arrays[0] else found
    return found


def manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, id_col: str = "doc_id",
             group_col: str = "source") -> DataFrame:
    """One row for each group and id: ``tree`` (see ``group_name``), ``key`` (the id), ``leaf``,
    ``subroot`` and ``root`` as hexadecimal text, and ``proof``, the digests before
    and after each node of the path from the leaf to the root.

    Nulls have a digest and a group of their own. A row without an id has no place
    and isn't part of the manifest. Repeated rows are one leaf; if rows of one group
    share an id but differ, the least digest is the leaf, so that the others don't
    match the manifest. An empty table has an empty manifest.
    """
    ship_package(docs.sparkSession)
    shared_dir(docs.sparkSession)
    rows = docs.select(group_name(group_col).alias("tree"), F.col(f"`{id_col}`").cast("long").alias("key"),
                       F.unhex(leaf_digest(columns)).alias("digest")).filter("key IS NOT NULL")
    leaves = rows.groupBy("tree", "key").agg(F.min("digest").alias("digest")).checkpoint()
    arrays, subroots = climb(with_places(leaves))
    n_trees = subroots.count()
    trees = number_rows(subroots, [F.col("tree")], F.lit(0), "place").select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), "place", F.lit(n_trees).alias("size"), "digest")
    upper, root = climb(trees)
    no_steps = F.array().cast(STEPS).alias("proof")
    tops = descend(upper, root.select("tree", F.col("digest").alias("root"), no_steps)).select(
        F.col("key").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    text = lambda c: F.lower(F.hex(c)).alias("leaf" if c == "digest" else c)
    return descend(arrays, tops).select("tree", "key", text("digest"), text("subroot"), text("root"), "proof")


def siblings(step: Column) -> Column:
    """The digests of one level of a proof, as text."""
    return F.lower(F.concat(F.hex(step["before"]), F.hex(step["after"])))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    text = lambda part: F.lower(F.hex(part))
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(text(step["before"]), node, text(step["after"])), 256))


def verify(docs: DataFrame, known: DataFrame, columns: Sequence[str] = COLUMNS, id_col: str = "doc_id",
           group_col: str = "source") -> DataFrame:
    """Check a copy of the documents against a manifest: one row for each row of
    ``docs`` with its id and group, the manifest's ``leaf``, ``subroot``, ``root`` and ``proof``,
    ``folded_root``, which follows from the row as it is now, and ``verified``.

    A row whose group and id the manifest doesn't have gets nulls and isn't verified.
    """
    fresh = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{group_col}`").alias(group_col),
                        leaf_digest(columns).alias("_fresh"))
    place = F.when(F.col(id_col).isNotNull(), F.struct(group_name(group_col).alias("tree"), F.col(id_col).cast("long").alias("key")))
    met = left_join_unique(fresh, known.withColumn("_place", F.struct("tree", "key")), place, "_place",
                           ["leaf", "subroot", "root", "proof"])
    return met.withColumn("folded_root", F.when(F.col("root").isNotNull(), folded(F.col("_fresh"), F.col("proof")))) \
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("_fresh")
