"""Document fingerprints by one-permutation MinHash, in Spark functions alone.

Each run of five words is hashed once. The top bits of a hash name one of 128
bins and every bin keeps its least hash. An empty bin copies a bin that is drawn
by hashes of its own number, so that equal sets fill it alike and all filled
bins are equally likely. The lowest eight bits of each bin make the fingerprint.
Two fingerprints agree by chance in one of 256 bins, which is taken off again
when their likeness is estimated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoefslag.llm.batches import documents

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
KEPT_BITS = 8
DRAWS = 4  # bins an empty one tries by number before it ranks all filled ones
ROWS_PER_BLOCK = 2000
MOST_BLOCKS = 10_000


def held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one run, an empty one has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\u000b\f\r", "     ")
    words = F.array_remove(F.split(spaced, " "), "")
    runs = lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS)))).otherwise(F.array().cast("array<bigint>"))
    return held(words, runs)


def bin_of(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")


def fingerprint(text: Column) -> Column:
    """The kept bits of each bin as an array; empty for a text without words."""
    changes = lambda h: F.filter(h, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(h, i - 1))))
    every = F.sequence(F.lit(0), F.lit(BINS - 1))
    spread = lambda least: held(F.transform(least, bin_of), lambda bins: F.transform(
        every, lambda b: F.get(least, F.array_position(bins, b).cast("int") - 1)))
    draw = lambda bins, b, n: F.get(bins, F.pmod(F.xxhash64(b, F.lit(n)), F.lit(BINS)).cast("int"))
    ranked = lambda least, b: F.array_min(F.transform(
        least, lambda x: F.struct(F.xxhash64(b, bin_of(x)).alias("rank"), x.alias("value"))))["value"]
    fill = lambda least: held(spread(least), lambda bins: F.transform(every, lambda b: F.coalesce(
        F.get(bins, b), *(draw(bins, b, n) for n in range(DRAWS)), ranked(least, b))
        .bitwiseAND(F.lit((1 << KEPT_BITS) - 1)).cast("short")))
    some = lambda least: F.when(F.size(least) > 0, fill(least)).otherwise(F.array().cast("array<smallint>"))
    return held(held(F.sort_array(shingle_hashes(text)), changes), some)


def packed(bins: Column) -> Column:
    """A fingerprint as hex digits, two for each bin; zeros for a text without words."""
    digits = F.array_join(F.transform(bins, lambda b: F.lpad(F.hex(b), 2, "0")), "")
    return F.when(F.size(bins) > 0, F.lower(digits)).otherwise("0" * 2 * BINS)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles. Texts without words are alike."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / BINS
    chance = 1 / (1 << KEPT_BITS)
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")) \
        .otherwise(F.greatest(F.lit(0.0), (same - chance) / (1 - chance)))


def with_next(docs: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next``, a struct of ``columns`` of the row that follows in
    descending ``order``; the first row follows the last.

    Rows are dealt to blocks of neighbouring ids, so no task orders all rows. The
    first row of each block is also sent to the block before, as the one to follow.
    Rows with equal ids follow each other by the columns.
    """
    key = F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63)))
    rows = docs.count()
    blocks = min(MOST_BLOCKS, max(1, rows // ROWS_PER_BLOCK))
    cuts = docs.select(key.alias("k")).agg(F.percentile_approx(
        "k", [i / blocks for i in range(1, blocks)], 20 * blocks)).first()[0] if blocks > 1 else []
    cuts = sorted(set(cuts))
    step = max(1, round(len(cuts) ** 0.5))
    coarse, fine = cuts[::step], [cuts[i:i + step] for i in range(0, len(cuts), step)]
    # Cuts at or below the key: first those of the coarse steps, then within one step.
    below = lambda values, k: F.size(F.filter(values, lambda c: c <= k))
    block = F.lit(0) if not cuts else held(below(F.lit(coarse), key), lambda c: F.when(c == 0, 0).otherwise(
        (c - 1) * step + below(F.get(F.array(*map(F.lit, fine)), c - 1), key)))
    dealt = docs.withColumn("_key", key).withColumn("_block", block)
    firsts = sorted(tuple(row) for row in dealt.groupBy("_block").agg(F.max("_key")).collect())  # a row for each block
    spark = docs.sparkSession
    targets = [(first, firsts[(i + 1) % len(firsts)][0]) for i, (_, first) in enumerate(firsts)]
    guests = F.broadcast(spark.createDataFrame(targets, "_first long, _to int"))
    dealt = dealt.join(guests, F.col("_key") == F.col("_first"), "left").withColumn("_at", F.explode(F.when(
        F.col("_to").isNull(), F.array(F.struct(F.col("_block").alias("b"), F.lit(False).alias("guest"))))
        .otherwise(F.array(F.struct(F.col("_block").alias("b"), F.lit(False).alias("guest")),
                           F.struct(F.col("_to").alias("b"), F.lit(True).alias("guest"))))))
    down = Window.partitionBy("_at.b").orderBy("_at.guest", F.desc("_key"), *columns)
    return dealt.withColumn("next", F.lead(F.struct(*columns)).over(down)).filter(~F.col("_at.guest")) \
        .select(*docs.columns, "next")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, whose second half is
    replaced by the beginning of the next document, with their likeness."""
    docs = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("bins", fingerprint(F.col("text")))
    size, half = F.length("text"), (F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next.text", F.lit(1), half))
    both = with_next(docs, "doc_id", ["text", "bins"]).select(
        "doc_id", size.cast("long").alias("n_chars"), "bins", F.col("next.bins").alias("next_bins"), edited.alias("edited"))
    both = both.withColumn("edited_bins", fingerprint(F.col("edited")))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), packed(F.col("bins")).alias("fingerprint"),
        packed(F.col("edited_bins")).alias("edited_fingerprint"),
        likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
        likeness(F.col("bins"), F.col("next_bins")).alias("near_next"))
