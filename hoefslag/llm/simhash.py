"""Near-duplicate documents by SimHash and fuzzy keys from the Golay code.

A fingerprint has 64 bits. Documents are linked when their fingerprints differ
in few bits. To find such fingerprints without comparing all, each is cut into
three segments; of up to two wrong bits, one segment has none, and the next one
has at most two. The key is the faultless segment as it is, together with the
next segment decoded by the binary Golay code of length 23: the code words next
to it and next to its 23 neighbours. Two segments at most two bits apart always
share one of these (one or six) code words.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoefslag.llm.batches import attach, documents
from hoefslag.operators.components import component_labels
from hoefslag.operators.linking import left_join_unique
from hoefslag.session import shared_dir

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0b110001110101  # of the Golay code, as a polynomial over bits
LARGEST_BUCKET = 64


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number: a bit is set if it is set in
    over half of the hashes of all word shingles. A text without words has 0."""
    words = text.encode().lower().split()  # bytes change case and split by ASCII alone
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def _remainders() -> np.ndarray:
    """What each of 23 bits leaves when divided by the generator."""
    rest = [1]
    for _ in range(22):
        doubled = rest[-1] << 1
        rest.append(doubled ^ GENERATOR if doubled >> 11 else doubled)
    return np.array(rest, np.int64)


REMAINDERS = _remainders()
# The wrong bits (three at most) behind each of the 2,048 remainders.
ERRORS = np.zeros(2048, np.int64)
for _wrong in (bits for n in range(4) for bits in combinations(range(23), n)):
    ERRORS[np.bitwise_xor.reduce(REMAINDERS[list(_wrong)], initial=0)] = sum(1 << b for b in _wrong)


def code_words(segments: np.ndarray) -> np.ndarray:
    """Numbers (12 bits) of the code words nearest to each 23-bit segment and to
    its neighbours, 24 columns with repeats."""
    rest = np.zeros(len(segments), np.int64)
    for bit in range(23):
        rest ^= np.where(segments >> bit & 1, REMAINDERS[bit], 0)
    flips, shifts = np.append(0, 1 << np.arange(23)), np.append(0, REMAINDERS)
    return (segments[:, None] ^ flips ^ ERRORS[rest[:, None] ^ shifts]) >> 11


def fuzzy_keys(prints: np.ndarray) -> list[np.ndarray]:
    """The keys of each fingerprint; any two at most two bits apart share one."""
    parts = [(prints >> low) & ((1 << width) - 1) for low, width in SEGMENTS]
    keys = [((i << 22 | parts[i])[:, None] << 12) | code_words(parts[(i + 1) % 3]) for i in range(3)]
    return list(map(np.unique, np.concatenate(keys, axis=1)))


@F.arrow_udf(T.ArrayType(T.LongType()))
def keys_of(prints: pa.Array) -> pa.Array:
    return pa.array(fuzzy_keys(prints.to_numpy()), pa.list_(pa.int64()))


def near(a: str, b: str) -> Column:
    """Whether two fingerprints differ in few enough bits."""
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MOST_BITS


def links(prints: DataFrame) -> DataFrame:
    """Links a-b that connect all distinct fingerprints (column ``print``) near
    each other, directly or over others.

    Fingerprints with a common key are joined and verified. Where a key has more
    than ``LARGEST_BUCKET`` of them, pairs would grow with its square, so each
    fingerprint there names itself and its 64 one-bit neighbours instead: two are
    at most two bits apart exactly if they name a common one, and all that name
    it (65 at most) are linked to the least of them.
    """
    keyed = prints.select("print", F.explode(keys_of("print")).alias("key"))
    shared = keyed.groupBy(F.col("key").alias("_k")).agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    keyed = left_join_unique(keyed, shared, F.col("key"), "_k", ["held"]).filter("held > 1").checkpoint()
    small = keyed.filter(F.col("held") <= LARGEST_BUCKET)
    pairs = small.select("key", F.col("print").alias("a")).join(small.select("key", F.col("print").alias("b")), "key") \
        .filter((F.col("a") > F.col("b")) & near("a", "b")).select("a", "b")
    named = F.concat(F.array("print"), F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("print").bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), i))))
    large = keyed.filter(F.col("held") > LARGEST_BUCKET).select("print").distinct() \
        .select("print", F.explode(named).alias("name")) \
        .groupBy("name").agg(F.collect_set("print").alias("all")).filter(F.size("all") > 1) \
        .select(F.explode("all").alias("a"), F.array_min("all").alias("b")).filter("a <> b")
    return pairs.union(large).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``print`` and ``component_id``, the smallest
    id reachable over links.

    Null and empty texts have fingerprint 0 and are linked like all others. A
    null id gets the smallest id of its component, null if there is none.
    """
    shared_dir(docs.sparkSession)
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = attach(narrow, "text", lambda text: (fingerprint(text),), "print long") \
        .select("id", "_found.print").checkpoint()
    firsts = prints.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    labels = component_labels(links(firsts.select("print")))
    groups = firsts.join(labels.withColumnRenamed("node", "print"), "print", "left") \
        .withColumn("label", F.coalesce("label", "print"))
    least = groups.groupBy(F.col("label").alias("_l")).agg(F.min("first").alias("component_id"))
    groups = left_join_unique(groups, least, F.col("label"), "_l", ["component_id"]) \
        .select(F.col("print").alias("_p"), "component_id")
    return left_join_unique(prints, groups, F.col("print"), "_p", ["component_id"]).withColumnRenamed("id", id_col)


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest id. Rows
    without an id come after all others, and of rows that share an id any one may stay.

    A row is known by its id and the digest of its text, so texts aren't stored on the way. Only
    rows that are chosen and still occur more than once are shuffled.
    """
    id_ = F.col(f"`{id_col}`")
    digest = F.unhex(F.md5(F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary")))
    rows = docs.withColumn("_order", F.struct(id_.isNull().alias("nameless"), id_.alias("id"), digest.alias("digest")))
    found = near_duplicates(rows.select("_order", F.col(f"`{text_col}`").alias("text")), "_order", "text") \
        .groupBy("_order").agg(F.min("component_id").alias("first"), F.count(F.lit(1)).alias("n"))
    decided = found.select(F.col("_order").alias("_row"), (F.col("_order") != F.col("first")).alias("_other"), "n") \
        .filter("_other OR n > 1").select("_row", "_other").checkpoint()
    same = rows["_order"].eqNullSafe(decided["_row"])
    once = rows.join(decided, same, "left_anti").drop("_order")
    repeated = rows.join(decided.filter("NOT _other"), same, "left_semi").groupBy("_order") \
        .agg(F.first(F.struct(*(F.col(f"`{c}`") for c in docs.columns))).alias("_kept"))
    return once.unionByName(repeated.select("_kept.*"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
