"""Removing passages that occur earlier in the corpus, by suffix arrays.

A byte goes if a string of 100 bytes covers it that also starts earlier: in a
document of smaller id, or before in the same one. No suffix array could hold the
corpus, so texts are first cut where equal strings are sure to meet. Of all
32-byte strings inside a 100-byte window the one of least hash is the window's
anchor; equal windows have equal anchors. Windows in a row with one anchor form a
segment. Equal segments are settled by their first occurrence. Where one anchor
has different segments, their texts meet in a suffix array, which brings equal
windows next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoefslag.llm.batches import documents
from hoefslag.llm.suffix_array import suffix_array
from hoefslag.session import ship_package, work_folder

WINDOW = 100
ANCHOR = 32
REACH = WINDOW - ANCHOR + 1  # anchors to choose from in a window
DOCS_PER_SHARE = 500
WAITING = 1 << 20  # segments a task gathers before it passes them on
MOST_SEGMENTS = 32  # different ones of an anchor in one suffix array
ARRAY_BYTES = 1 << 14  # about as much text goes into one suffix array; short ones stay in the processor's cache

SEGMENT = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("size", "<u2"),
                    ("at", "<u2")])  # at: the anchor, counted from the start
ANCHOR_BITS = np.uint64(2**48 - 1)  # two anchors alike in these only cost a comparison
FOUND = "doc long, start long, stop long, cluster long"  # cluster null: bytes to remove
BYTE_HASH = np.random.default_rng(100).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments of a text: hash and place of their anchor, start and stop."""
    values, factor, width = BYTE_HASH[np.frombuffer(data, np.uint8)], 0x9E3779B97F4A7C15, 1
    while width < ANCHOR:
        values = values[:-width] * np.uint64(factor) + values[width:]
        factor, width = factor * factor % 2**64, 2 * width
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    least, width = values & np.uint64(0xFFFFFFFF << 32) | np.arange(len(values), dtype=np.uint64), 1
    while 2 * width <= REACH:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:len(least) - (REACH - width)], least[REACH - width:])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.diff(place, prepend=-1))
    return values[place[start]] & ANCHOR_BITS, place[start], start, np.append(start[1:], len(place)) + WINDOW - 1


def packed(segments: np.ndarray) -> bytes:
    """Segments for the way to other tasks: the first bytes of all, then the second ones, and so on.
    Most of them compress well like that, unlike whole segments, which are mostly hashes."""
    return pa.compress(segments.view(np.uint8).reshape(-1, SEGMENT.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpacked(table: pa.Table) -> np.ndarray:
    """The segments of all rows (their number ``n``, and ``segments`` as packed)."""
    parts = [np.frombuffer(pa.decompress(data.as_py(), n.as_py() * SEGMENT.itemsize, "zstd", asbytes=True), np.uint8)
             for n, data in zip(table["n"], table["segments"], strict=True)]
    return np.concatenate([part.reshape(SEGMENT.itemsize, -1).T.copy().view(SEGMENT)[:, 0] for part in parts])


def rows(doc: np.ndarray, start: np.ndarray, stop: np.ndarray, cluster: np.ndarray | None = None) -> dict:
    """Columns of ``FOUND``."""
    return {"doc": doc.astype(np.int64), "start": start.astype(np.int64), "stop": stop.astype(np.int64),
            "cluster": pa.nulls(len(doc), pa.int64()) if cluster is None else cluster.astype(np.int64)}


def firsts(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first occurrence of each segment, and all later ones. One place in one
    document counts once, however often its row is repeated."""
    found = found[np.lexsort((found["start"], found["doc"], found["content"], found["anchor"]))]
    new = np.ones(len(found), bool)
    new[1:] = (found["anchor"][1:] != found["anchor"][:-1]) | (found["content"][1:] != found["content"][:-1])
    first = found[new][np.cumsum(new) - 1]
    later = (found["doc"] != first["doc"]) | (found["start"] != first["start"])
    return found[new], found[later]


def clustered(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segments whose anchor has others too, and a cluster for each: one number for
    all anchors at which the same documents meet in the same alignment, and -1
    where there are too many for one suffix array."""
    begins = np.flatnonzero(np.diff(segments["anchor"], prepend=~segments["anchor"][:1]))
    count = np.diff(begins, append=len(segments))
    place = segments["start"].astype(np.int64) + segments["at"]
    shift = (place - np.repeat(place[begins], count)).astype(np.uint64)
    mix = (segments["doc"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + shift) * np.uint64(0xBF58476D1CE4E5B9)
    mix = (mix ^ (mix >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    cluster = (np.add.reduceat(mix, begins) >> np.uint64(1)).astype(np.int64)
    cluster[count > MOST_SEGMENTS] = -1
    shared = np.repeat(count > 1, count)
    return segments[shared], np.repeat(cluster, count)[shared]


def repeated_windows(parts: list[tuple[int, int, bytes]]) -> dict:
    """Windows that occur before among these stretches of text (document, start, bytes)."""
    data = np.frombuffer(b"".join(part for _, _, part in parts), np.uint8)
    sizes = np.array([len(part) for _, _, part in parts])
    begins = np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = np.arange(len(data)) - begins
    order = suffix_array(data.tobytes())
    order = order[inside[order] + WINDOW <= np.repeat(sizes, sizes)[order]]
    doc, start = (np.repeat([part[i] for part in parts], sizes)[order] for i in (0, 1))
    start = start + inside[order]
    windows, new = np.lib.stride_tricks.sliding_window_view(data, WINDOW), np.ones(len(order), bool)
    for at in range(1, len(order), 1 << 14):  # equal windows are neighbours
        here = order[at - 1:at + (1 << 14)]
        new[at:at + len(here) - 1] = (windows[here[1:]] != windows[here[:-1]]).any(1)
    run = np.cumsum(new)
    by = np.lexsort((start, doc, run))
    run, doc, start = run[by], doc[by], start[by]
    first = np.searchsorted(run, run)
    later = (doc != doc[first]) | (start != start[first])
    doc, start = doc[later], start[later]
    by = np.lexsort((start, doc))
    doc, start = doc[by], start[by]
    cut = np.flatnonzero((np.diff(doc, prepend=0) != 0) | (np.diff(start, prepend=-9) > 1)) if len(doc) else by
    return rows(doc[cut], start[cut], start[np.append(cut[1:], len(start)) - 1] + WINDOW if len(doc) else start)


def joined(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[list[int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return out


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Bytes to remove from documents (id, text): doc, start, stop; spans may overlap."""
    spark = docs.sparkSession
    shares = max(32, docs.count() // DOCS_PER_SHARE)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def passed_on() -> Iterator[pa.RecordBatch]:
            if not waiting:
                return
            first, later = firsts(np.concatenate(waiting))
            share = (first["anchor"] % np.uint64(shares)).astype(np.int64)
            order = np.argsort(share, kind="stable")
            first, share = first[order], share[order]
            edges = np.flatnonzero(np.diff(share, prepend=-1)).tolist()
            out = [(int(share[a]), b - a, packed(first[a:b])) for a, b in zip(edges, [*edges[1:], len(first)], strict=True)]
            if len(later):
                out.append((-1, len(later), packed(later)))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], ["share", "n", "segments"])

        for batch in batches:
            for doc, text in zip(*batch.columns, strict=True):
                data = text.as_py().encode()
                if len(data) < WINDOW:
                    continue
                values, place, start, stop = anchors(data)
                own = np.empty(len(start), SEGMENT)
                own["anchor"], own["doc"], own["start"], own["size"], own["at"] = \
                    values, doc.as_py(), start, stop - start, place - start
                own["content"] = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
                waiting.append(own)
                held += len(own)
                if held > WAITING:
                    yield from passed_on()
                    waiting, held = [], 0
        yield from passed_on()

    def settle(table: pa.Table) -> pa.Table:
        if table["share"][0].as_py() < 0:
            later = unpacked(table)
            return pa.table(rows(later["doc"], later["start"], later["start"].astype(np.int64) + later["size"]))
        first, later = firsts(unpacked(table))
        open_, cluster = clustered(first)
        both = np.concatenate((later, open_))
        known = rows(both["doc"], both["start"], both["start"].astype(np.int64) + both["size"])
        known["cluster"] = pa.concat_arrays([pa.nulls(len(later), pa.int64()), pa.array(cluster, pa.int64())])
        return pa.table(known)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The stretches of text of each cluster."""
        for doc in (doc for batch in batches for doc in batch.to_pylist()):
            data, spans = doc["text"].encode(), {}
            for span in doc["spans"]:
                spans.setdefault(span["cluster"], []).append((span["start"], span["stop"]))
            out = [(cluster, doc["id"], start, data[start:stop]) for cluster, own in spans.items() for start, stop in joined(own)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], ["cluster", "doc", "start", "part"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Suffix arrays over whole clusters, several small ones at a time."""
        parts, size, last = [], 0, None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["cluster"] != last and size > ARRAY_BYTES:
                yield pa.RecordBatch.from_pydict(repeated_windows(parts))
                parts, size = [], 0
            last = row["cluster"]
            parts.append((row["doc"], row["start"], row["part"]))
            size += len(row["part"])
        if parts:
            yield pa.RecordBatch.from_pydict(repeated_windows(parts))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each different window once, at its first place in this task, and the stretches of
        those that came up here before (window null), which are settled."""
        first: dict[bytes, tuple[int, int]] = {}
        later: list[tuple[int, int]] = []

        def passed_on() -> pa.RecordBatch:
            spans: list[list[int]] = []
            for doc, start in sorted(later):
                if spans and spans[-1][0] == doc and start <= spans[-1][2]:
                    spans[-1][2] = start + WINDOW
                else:
                    spans.append([doc, start, start + WINDOW])
            found = [(None, *span) for span in spans] + [(key, doc, at, at + WINDOW) for key, (doc, at) in first.items()]
            return pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(
                    zip(*found, strict=True) if found else [[]] * 4, [pa.binary(), *[pa.int64()] * 3], strict=True)],
                ["window", "doc", "start", "stop"])

        for row in (row for batch in batches for row in batch.to_pylist()):
            part, doc, start = row["part"], row["doc"], row["start"]
            for i in range(len(part) - WINDOW + 1):
                key, place = xxhash.xxh3_128_digest(part[i:i + WINDOW]), (doc, start + i)
                known = first.setdefault(key, place)
                if place < known:
                    first[key], place, known = place, known, place
                if place != known:
                    later.append(place)
            if len(first) + len(later) > WAITING:
                yield passed_on()
                first.clear()
                later.clear()
        yield passed_on()

    folder = work_folder(spark, "repeats")
    docs.mapInArrow(cut, "share long, n long, segments binary") \
        .withColumn("spread", F.when(F.col("share") < 0, F.xxhash64("segments"))) \
        .groupBy("share", "spread").applyInArrow(settle, FOUND).write.option("compression", "zstd").parquet(f"{folder}/segments")
    found = spark.read.parquet(f"{folder}/segments")
    wanted = found.filter("cluster is not null").groupBy(F.col("doc").alias("id")) \
        .agg(F.collect_list(F.struct("cluster", "start", "stop")).alias("spans"))
    docs.join(wanted, "id").select("id", "text", "spans") \
        .mapInArrow(texts, "cluster long, doc long, start long, part binary").write.option("compression", "zstd").parquet(f"{folder}/texts")
    met = spark.read.parquet(f"{folder}/texts")
    compared = met.filter("cluster >= 0").repartition("cluster").sortWithinPartitions("cluster").mapInArrow(compare, FOUND)
    # An anchor with too many segments lies in a string that is common by itself: its windows are counted one by one.
    met.filter("cluster < 0").mapInArrow(windows, "window binary, doc long, start long, stop long").write.option("compression", "zstd").parquet(f"{folder}/common")
    common = spark.read.parquet(f"{folder}/common")
    places = common.filter("window is not null")
    # Few of them are alike, as each task passes a window on once, so one shuffle brings them together.
    first = F.min(F.struct("doc", "start")).over(Window.partitionBy("window"))
    later = places.withColumn("first", first).filter(F.struct("doc", "start") != F.col("first"))
    removed = found.filter("cluster is null").select("doc", "start", "stop")
    for more in (compared, common.filter("window is null"), later):
        removed = removed.union(more.select("doc", "start", "stop"))
    return removed


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``data`` (its bytes without the repeated ones), n_bytes,
    n_removed and n_spans (removed runs).

    A null text is empty. Rows that repeat an id and its text are one document. A text
    without an id stays whole, and nothing counts as a repeat of it.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    spans = repeated_spans(texts.filter("id is not null")).groupBy(F.col("doc").alias("id")) \
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, spans in zip(*batch.columns, strict=True):
                data = text.as_py().encode()
                gone = joined([(s["start"], s["stop"]) for s in spans.as_py() or ()])
                edges = [0, *(edge for span in gone for edge in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((doc.as_py(), kept, len(data), len(data) - len(kept), len(gone)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), (
                    pa.int64(), pa.binary(), *[pa.int64()] * 3), strict=True)], ["id", "data", "n_bytes", "n_removed", "n_spans"])

    return texts.join(spans, "id", "left").select("id", "text", "spans") \
        .mapInArrow(keep, "id long, data binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("id", id_col)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages takes from every document."""
    return without_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("data", 256).alias("kept_sha256"))
