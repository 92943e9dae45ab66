"""Language-model scores from a hashed maximum-entropy model.

Every word has a path of classes: the most frequent words are classes of their own,
all others share classes by hash, and each shared class is divided again, as often
as the corpus needs. The probability of a word is that of its classes, given the
words before it, times that of the word within its last class, given the same words.
Features are the word before and the one before that (a skip feature), hashed.

Classes follow from a softmax whose weights all tasks learn together. Within a last
class, words are told apart by a binary tree of maximum-entropy decisions. All tokens
of such a class meet in one task, which sums their counts by feature; the number of
classes follows the corpus, so a task's share of tokens and features stays the same.

Texts are read once and kept as blocks of numbered words. Word counts are summed
over all blocks by word and handed back to each block that has the word, so no
task or driver ever holds the whole vocabulary.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoefslag.llm.batches import documents
from hoefslag.session import ship_package, work_folder

BLOCK_TOKENS = 1 << 21
BLOCKS_A_CLASS = 2  # of tokens in a last class, at most on average
OWN = 16  # classes of one word on each level; the very first one is the end of a text
SHARED_BITS = 4
CLASSES = OWN + (1 << SHARED_BITS)
FEATURE_BITS = 12  # for features of each kind on the first level; one more on each further level
CONTEXT_BITS = 20  # of a hashed word before, as sent to the task of a last class
PRIOR = 4.0  # tokens' worth of trust in a decision without a feature
ROUNDS = 4  # between which the tasks' weights are averaged; each learns from other blocks
BATCH = 1 << 15
ROWS_A_PART = 256  # of the weights that are averaged together
RATE = 0.3
ADDED = 0.1  # to each count

BLOCKS = ("block long, doc_ids array<long>, held_out array<boolean>, sizes binary, tokens binary, words binary, "
          "times binary, ends long, n_tokens long")


def packed(values: np.ndarray) -> bytes:
    """Numbers, compressed by byte place."""
    return zstandard.compress(values.view("u1").reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), "u1").reshape(np.dtype(kind).itemsize, -1)
    return np.frombuffer(planes.T.tobytes(), kind)


def joined(words: Iterable[bytes]) -> bytes:
    """Words in one compressed piece."""
    return zstandard.compress(b" ".join(words), 1)


def parted(data: bytes) -> list[bytes]:
    return zstandard.decompress(data).split()


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as word numbers. Number 0 is the end of a text; ``times`` counts
    each word in texts to learn from."""
    made = 0

    def block() -> pa.RecordBatch:
        nonlocal made
        ids = np.concatenate(tokens)
        learnt = np.repeat(~np.array(held_out, bool), sizes)
        times = np.bincount(ids[learnt], minlength=len(known) + 1).astype("<i8")
        row = ((TaskContext.get().partitionId() << 24) + made, doc_ids, held_out, np.array(sizes, "<i4").tobytes(),
               packed(ids), joined(known), packed(times), int(times[0]),
               len(ids))
        made += 1
        names = [part.split()[0] for part in BLOCKS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, (
            pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), *[pa.binary()] * 4, pa.int64(), pa.int64()), strict=True)], names)

    doc_ids, held_out, sizes, tokens, known, held_tokens = [], [], [], [], {}, 0
    for batch in batches:
        for doc_id, text, held in zip(*batch.columns, strict=True):
            words = (text.as_py() or "").encode().lower().split()
            for word in words:
                if word not in known:
                    known[word] = len(known) + 1
            tokens.append(np.fromiter(map(known.__getitem__, words), "<i4", len(words)))
            tokens.append(np.zeros(1, "<i4"))
            doc_ids.append(doc_id.as_py())
            held_out.append(held.as_py())
            sizes.append(len(words) + 1)
            held_tokens += sizes[-1]
            if held_tokens > BLOCK_TOKENS:
                yield block()
                doc_ids, held_out, sizes, tokens, known, held_tokens = [], [], [], [], {}, 0
    if sizes:
        yield block()


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def paths(hashed: np.ndarray) -> np.ndarray:
    """Shared classes of hashed words on all levels, four bits each from the highest."""
    return hashed * np.uint32(0x9E3779B1)


def last_class(hashed: np.ndarray, levels: int) -> np.ndarray:
    return (paths(hashed) >> np.uint32(32 - SHARED_BITS * levels)).astype(np.int64)


def feature_rows(context: np.ndarray, place: np.ndarray, bits: int) -> np.ndarray:
    """Row of the feature that a hashed context makes at a place in the tree."""
    mixed = (context ^ place.astype(np.uint32) * np.uint32(0x27D4EB2F)) * np.uint32(0x85EBCA6B)
    return ((mixed ^ mixed >> np.uint32(15)) * np.uint32(0xC2B2AE35) >> np.uint32(32 - bits)).astype(np.int64)


def summed(table: pa.Table, levels: int) -> pa.Table:
    """Sum the counts of the words of one last class; give each block the sums of its words,
    and under block -1 the totals and the most frequent words."""
    rows, total = table.to_pylist(), defaultdict(int)
    for row in rows:
        row["words"] = parted(row["words"])
        for word, n in zip(row["words"], unpacked(row["times"], "<i8").tolist(), strict=True):
            total[word] += n
    out = [(r["block"], r["places"], packed(np.array([total[w] for w in r["words"]], "<i8")), b"") for r in rows]
    learnt = {word: n for word, n in total.items() if n}
    top = sorted(learnt, key=lambda w: (-learnt[w], w))[:OWN * levels]
    sums = np.array([sum(learnt.values()), len(learnt), *(learnt[w] for w in top)], "<i8")
    out.append((-1, b"", sums.tobytes(), joined(top)))
    return pa.table(dict(zip(("block", "places", "times", "words"), map(list, zip(*out, strict=True)), strict=True)))


def own_classes(top: dict[bytes, int], levels: int) -> dict[bytes, tuple[int, int]]:
    """Level and class of the words that are classes of their own: on each level the
    most frequent ones of every shared class above it."""
    left, own = sorted(top, key=lambda w: (-top[w], w)), {}
    for level in range(levels):
        used = defaultdict(int, {0: 1} if level == 0 else {})
        for word, above in zip(left, last_class(hashes(left), level).tolist() if level else [0] * len(left), strict=True):
            if used[above] < OWN:
                own[word] = level, used[above]
                used[above] += 1
        left = [word for word in left if word not in own]
    return own


@dataclass
class Model:
    """Sums over all texts to learn from, and the weights of the class features."""

    tokens: int  # in all texts to learn from
    distinct: int
    levels: int
    own: dict[bytes, tuple[int, int]]  # level and class of words that are classes of their own
    weights: list[np.ndarray] = field(default_factory=list)  # for each level

    def __post_init__(self) -> None:
        self.weights = [np.zeros(((2 << FEATURE_BITS + level) + (1 << SHARED_BITS * level), CLASSES), np.float32)
                        for level in range(self.levels)]

    def classes(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Level on which each numbered word is a class of its own (``levels`` if on none),
        that class, and the word's hash; the end comes first."""
        found = [(0, 0), *(self.own.get(word, (self.levels, 0)) for word in words)]
        level, own = np.array(found, np.int64).T
        return level, own, np.append(np.uint32(0), hashes(words))


def contexts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word and the one before that. An end of text also stands
    before the first word, and nothing reaches across it."""
    before = np.append(0, ids[:-1])
    return before, np.where(before == 0, 0, np.append(0, before[:-1]))


def decisions(model: Model, ids: np.ndarray, words: list[bytes], use: np.ndarray | None = None) -> Iterator[tuple]:
    """Batches of class decisions: (level, places, weight rows by kind of feature, right classes)."""
    ends, own, hashed = model.classes(words)
    before, skipped = (hashed[context] for context in contexts(ids))
    for level in range(model.levels):
        above = last_class(hashed, level) if level else np.zeros(len(hashed), np.int64)
        shared = OWN + (last_class(hashed, level + 1) & (1 << SHARED_BITS) - 1)
        right, bits = np.where(ends == level, own, shared), FEATURE_BITS + level
        decided = ends[ids] >= level
        places = np.flatnonzero(decided if use is None else decided & use)
        for at in range(0, len(places), BATCH):
            part = places[at:at + BATCH]
            node = above[ids[part]]
            yield level, part, (feature_rows(before[part], node, bits),
                                feature_rows(~skipped[part], node, bits) + (1 << bits), node + (2 << bits)), right[ids[part]]


def chances(weights: np.ndarray, rows: tuple[np.ndarray, ...]) -> np.ndarray:
    """Probability of each class at each word."""
    values = weights.take(rows[0], 0)
    for others in rows[1:]:
        values += weights.take(others, 0)
    values -= values.max(1, keepdims=True)
    np.exp(values, out=values)
    values /= (values @ np.ones(values.shape[1], np.float32))[:, None]
    return values


def opened(row: dict) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Word numbers, text sizes and words of a block."""
    ids = unpacked(row["tokens"], "<i4")
    return ids, np.frombuffer(row["sizes"], "<i4"), parted(row["words"])


def trained(weights: list[np.ndarray], model: Model, row: dict, seen: list[np.ndarray]) -> None:
    """Gradient steps over the texts of a block that are not held out, in small batches."""
    ids, sizes, words = opened(row)
    use = np.repeat(~np.array(row["held_out"], bool), sizes)
    for level, part, kinds, right in decisions(model, ids, words, use):
        error = chances(weights[level], kinds)
        error[np.arange(len(part)), right] -= 1
        for rows in kinds:
            order = np.argsort(rows.astype(np.uint16) if len(weights[level]) < 1 << 16 else rows, kind="stable")  # far faster
            first = np.flatnonzero(np.diff(rows[order], prepend=-1))
            pairs = error.take(order, 0).view(np.complex64)  # sums two columns at a time
            which, slope = rows[order[first]], np.add.reduceat(pairs, first, axis=0).view(np.float32)
            seen[level][which] += slope * slope  # steps shrink with the slopes seen so far
            weights[level][which] -= RATE * slope / np.sqrt(seen[level][which] + 1e-6)


def by_class(model: Model, row: dict) -> Iterator[dict]:
    """The tokens of a block that share a last class, one row for each class."""
    ids, sizes, words = opened(row)
    ends, _, hashed = model.classes(words)
    of = last_class(hashed, model.levels)
    members = np.flatnonzero(ends == model.levels)
    members = members[np.argsort(of[members], kind="stable")]
    begins = np.flatnonzero(np.diff(of[members], prepend=-1))
    number = np.zeros(len(of), np.int32)  # of each word among those of its class
    number[members] = np.arange(len(members)) - np.repeat(begins, np.diff(np.append(begins, len(members))))
    before, skipped = contexts(ids)
    text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    places = np.flatnonzero(ends[ids] == model.levels)
    kind = of[ids[places]]
    places = places[np.argsort(kind.astype(np.uint16) if model.levels <= 4 else kind, kind="stable")]
    kind = of[ids[places]]
    for own, part in zip(np.split(members, begins[1:]), np.split(places, np.flatnonzero(np.diff(kind)) + 1), strict=True):
        if len(part):
            yield {"class": int(of[own[0]]), "block": row["block"], "words": joined([words[i - 1] for i in own.tolist()]),
                   "held_out": np.array(row["held_out"], bool)[text[part]].tobytes(),
                   "tokens": packed(number[ids[part]]), "before": packed(hashed[before[part]] >> np.uint32(32 - CONTEXT_BITS)),
                   "skipped": packed(hashed[skipped[part]] >> np.uint32(32 - CONTEXT_BITS)), "texts": packed(np.diff(text[part], prepend=np.int32(0)))}


def within(words: np.ndarray, before: np.ndarray, skipped: np.ndarray, learnt: int, times: np.ndarray) -> np.ndarray:
    """log10 probability of each token in its last class, given the words before it.

    ``words`` are numbers into ``times``, the words' counts among the first ``learnt``
    tokens. A tree halves the words by their counts until each stands alone. Each
    decision starts from the counts of its two sides; then every feature gets the weight
    that brings the expected count of its tokens to the true one, the skip feature last.
    """
    known, total = np.flatnonzero(times), times.sum()
    rest = ADDED / (total + ADDED * (len(known) + 1))  # for all words not learnt
    out = np.where(times[words] > 0, np.log(1 - rest) if len(known) else 0.0, np.log(rest))
    place = np.zeros(len(times), np.int64)
    place[known] = np.arange(len(known))
    sums = np.append(0, np.cumsum(times[known]))
    low, high = np.zeros(len(known), np.int64), np.full(len(known), len(known))
    at = np.flatnonzero(times[words] > 0)
    word, near, far, learnt = place[words[at]], before[at], ~skipped[at], int(np.searchsorted(at, learnt))
    while len(at):
        open_ = (high - low > 1)[word]
        if not open_.all():
            learnt = int(np.count_nonzero(open_[:learnt]))
            at, word, near, far = at[open_], word[open_], near[open_], far[open_]
            if not len(at):
                break
        bits = max(10, learnt.bit_length() - 1)  # the features of each level follow its tokens
        middle = np.searchsorted(sums, (sums[low] + sums[high]) / 2)
        middle = np.maximum(np.minimum(middle, high - 1), low + 1)
        middle = np.where(high - low > 1, middle, high)
        right = np.arange(len(known)) >= middle
        with np.errstate(divide="ignore"):
            start = np.log(sums[high] - sums[middle]) - np.log(sums[middle] - sums[low])
        value, side, node = start.astype(np.float32)[word], right[word], low.astype(np.uint32)[word]
        for context in (near, far):
            rows = feature_rows(context, node, bits)
            own = rows[:learnt]
            every = np.bincount(own, minlength=1 << bits).astype(np.float32)
            true = np.bincount(own[side[:learnt]], minlength=1 << bits).astype(np.float32)
            hoped = np.bincount(own, 1 / (1 + np.exp(-value[:learnt])), 1 << bits).astype(np.float32)
            share = np.clip(hoped / np.maximum(every, 1), 1e-6, 1 - 1e-6)
            odds = share / (1 - share)
            weights = np.log((true + PRIOR * share) / ((every - true + PRIOR * (1 - share)) * odds))
            value += np.where(every > 0, weights, np.float32(0))[rows]
        out[at] -= np.log1p(np.exp(np.minimum(np.where(side, -value, value), 80)))
        low, high = np.where(right, middle, low), np.where(right, high, middle)
    return out / np.log(10)


def class_scores(table: pa.Table) -> pa.Table:
    """Learn to tell the words of one last class apart; sum the log10 probabilities by text."""
    rows, number, parts = table.to_pylist(), {}, []
    for row in rows:
        own = np.array([number.setdefault(word, len(number)) for word in parted(row["words"])], np.int64)
        parts.append((own[unpacked(row["tokens"], "<i4")], unpacked(row["before"], "<u4"),
                      unpacked(row["skipped"], "<u4"), np.frombuffer(row["held_out"], bool)))
    words, before, skipped, held = map(np.concatenate, zip(*parts, strict=True))
    names = list(number)
    place = np.empty(len(names), np.int64)
    place[sorted(range(len(names)), key=names.__getitem__)] = np.arange(len(names))  # like words stand together
    words, order = place[words], np.argsort(held, kind="stable")
    times, learnt = np.bincount(words[~held], minlength=len(names)), int(np.count_nonzero(~held))
    values = np.empty(len(words))
    values[order] = within(words[order], before[order], skipped[order], learnt, times)
    out, done = [], 0
    for row, part in zip(rows, parts, strict=True):
        steps = unpacked(row["texts"], "<i4")
        first = np.flatnonzero(np.append(1, steps[1:]))
        sums = np.add.reduceat(values[done:done + len(steps)], first).astype("<f4")
        out.append((row["block"], packed(np.cumsum(steps)[first].astype("<i4")), packed(sums)))
        done += len(part[0])
    return pa.table(dict(zip(("block", "texts", "sums"), map(list, zip(*out, strict=True)), strict=True)))


def mean_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of one part of the weights over the tasks that have learned each row."""
    total, tasks = np.zeros((ROWS_A_PART, CLASSES)), np.zeros((ROWS_A_PART, 1))
    level = part = None
    for batch in batches:
        for row in batch.to_pylist():
            level, part, used = row["level"], row["part"], np.frombuffer(row["used"], bool)
            total[used] += np.frombuffer(row["weights"], np.float32).reshape(-1, CLASSES)
            tasks[used] += 1
    used = tasks[:, 0] > 0
    yield pa.RecordBatch.from_pydict({"level": [level], "part": [part], "used": [used.tobytes()],
                                      "weights": [(total[used] / tasks[used]).astype(np.float32).tobytes()]})


def train(blocks: DataFrame, model: Model, columns: list[str]) -> None:
    """Distributed training: in each round tasks start from common weights and learn
    from their blocks; the mean of their weights starts the next round."""
    spark = blocks.sparkSession
    parts = "level long, part long, used binary, weights binary"
    for number in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, weights = shared.value, None
            for batch in batches:
                for row in batch.to_pylist():
                    if weights is None:
                        weights, seen = [w.copy() for w in own.weights], [np.zeros_like(w) for w in own.weights]
                    trained(weights, own, row, seen)
            for level, values in enumerate(weights or ()):
                for at in range(0, len(values), ROWS_A_PART):
                    used = np.zeros(ROWS_A_PART, bool)
                    used[:len(values) - at] = seen[level][at:at + ROWS_A_PART].any(1)
                    if used.any():
                        yield pa.RecordBatch.from_pydict({
                            "level": [level], "part": [at // ROWS_A_PART], "used": [used.tobytes()],
                            "weights": [values[at + np.flatnonzero(used)].tobytes()]})

        means = blocks.filter(F.pmod(F.xxhash64("block"), F.lit(ROUNDS)) == number).select(*columns) \
            .mapInArrow(learn, parts).groupBy("level", "part").applyInArrow(mean_weights, parts) \
            .collect()  # follows the classes, not the texts
        for row in means:
            used = row.part * ROWS_A_PART + np.flatnonzero(np.frombuffer(row.used, bool))
            model.weights[row.level][used] = np.frombuffer(row.weights, np.float32).reshape(-1, CLASSES)


def score_texts(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the texts whose column ``held_out`` is false and score all.

    One row per document: id, held_out, n_tokens (words and an end), n_known (tokens
    seen in learning), train_tokens, base_score (log10 probability by smoothed word
    frequencies) and score (by the model). Words are runs of anything but ASCII white
    space, with A-Z in lower case; a null or empty text is an end alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_folder(spark, "language-model")
    docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                F.coalesce(held_out, F.lit(False)).alias("held_out")) \
        .mapInArrow(numbered, BLOCKS).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    ends, tokens = blocks.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("ends", "n_tokens"))).first()
    levels = 1
    while tokens > BLOCKS_A_CLASS * BLOCK_TOKENS << SHARED_BITS * levels:
        levels += 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            words, times = parted(row["words"]), unpacked(row["times"], "<i8")
            share = last_class(hashes(words), levels)
            order = np.argsort(share, kind="stable")
            for places in np.split(order, np.flatnonzero(np.diff(share[order])) + 1):
                if len(places):
                    yield pa.RecordBatch.from_pydict({
                        "share": [int(share[places[0]])], "block": [row["block"]],
                        "places": [packed((places + 1).astype("<i4"))],
                        "words": [joined([words[i] for i in places.tolist()])],
                        "times": [packed(times[places + 1])]})

    blocks.select("block", "words", "times") \
        .mapInArrow(split, "share long, block long, places binary, words binary, times binary") \
        .groupBy("share").applyInArrow(lambda table: summed(table, levels), "block long, places binary, times binary, words binary") \
        .write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    learnt, distinct, top = ends, int(ends > 0), {}
    for row in counts.filter("block = -1").select("times", "words").toLocalIterator():  # a small row for each class
        sums = np.frombuffer(row.times, "<i8").tolist()
        learnt, distinct = learnt + sums[0], distinct + sums[1]
        top |= dict(zip(parted(row.words), sums[2:], strict=True))
    model = Model(learnt, distinct, levels, own_classes(top, levels))
    train(blocks, model, ["block", "sizes", "tokens", "words", "held_out"])
    shared = spark.sparkContext.broadcast(model)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for part in by_class(shared.value, row):
                yield pa.RecordBatch.from_pylist([part])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, sizes, words = opened(row)
            times = np.zeros(len(words) + 1)
            times[0] = ends
            for part in row["sums"] or ():
                times[unpacked(part["places"], "<i4")] = unpacked(part["times"], "<i8")
            values = np.zeros(len(ids))
            for level, part, kinds, right in decisions(own, ids, words):
                chance = chances(own.weights[level], kinds)
                values[part] += np.log10(np.maximum(chance[np.arange(len(chance)), right], 1e-30))
            begins = np.cumsum(sizes) - sizes
            scores = np.add.reduceat(values, begins)
            for part in row["inner"] or ():
                scores[unpacked(part["texts"], "<i4")] += unpacked(part["sums"], "<f4")
            base = np.log10((times + ADDED) / (own.tokens + ADDED * (own.distinct + 1)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()),
                "n_tokens": sizes.astype(np.int64), "n_known": np.add.reduceat((times > 0)[ids].astype(np.int64), begins),
                "train_tokens": np.full(len(sizes), own.tokens), "base_score": np.add.reduceat(base[ids], begins),
                "score": scores})

    gathered = counts.filter("block >= 0").groupBy("block").agg(F.collect_list(F.struct("places", "times")).alias("sums"))
    inner = blocks.select("block", "sizes", "tokens", "words", "held_out") \
        .mapInArrow(deal, "class long, block long, words binary, held_out binary, tokens binary, before binary, "
                          "skipped binary, texts binary") \
        .groupBy("class").applyInArrow(class_scores, "block long, texts binary, sums binary") \
        .groupBy("block").agg(F.collect_list(F.struct("texts", "sums")).alias("inner"))
    return blocks.drop("times", "ends", "n_tokens").join(gathered, "block", "left").join(inner, "block", "left").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document. A tenth of them, told by a checksum of
    their id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(documents(spark, data_dir).select("doc_id", "text", held_out.alias("held_out")), "held_out")
