"""Token ids in raw binary files, with a minimal perfect hash index for keyed access.

A folder holds pairs of files. ``part-N.ids`` is nothing but token ids (unsigned
16- or 32-bit, little-endian), each document closed by an end id, documents in
ascending id order over all files. ``part-N.npz`` is its index: where documents
begin, and a minimal perfect hash from document ids to documents, with a stored
fingerprint for each key so that ids which aren't there are recognised.
"""

from __future__ import annotations

import io
import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hoefslag.llm.batches import documents
from hoefslag.llm.words import KEPT, UNEVEN_SPACE
from hoefslag.session import ship_package, work_folder

END_ID = 0
SLOTS_PER_KEY = 2
READ_IDS = 1 << 22  # ids fetched at once when a file is read through


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit integers scrambled one to one, differently for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    """Numbers n distinct 64-bit keys from 0 to n-1 in about four bits a key.

    On each level the remaining keys fall into slots; those alone in their slot
    are settled and set its bit, the others go on to the next level. A key's
    number is the count of bits set before its own.
    """

    slots: np.ndarray  # slots of each level, a multiple of 64
    bits: np.ndarray  # all levels' slots, 64 to a word
    before: np.ndarray  # bits set before each word

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        slots, words = [], []
        while len(keys):
            size = -(-SLOTS_PER_KEY * len(keys) // 64) * 64
            at = (mixed(keys, len(slots)) % np.uint64(size)).astype(np.int64)
            held = np.bincount(at, minlength=size)
            slots.append(size)
            words.append(np.packbits(held == 1, bitorder="little").view("<u8"))
            keys = keys[held[at] > 1]
        bits = np.concatenate(words) if words else np.zeros(0, np.uint64)
        before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
        return cls(np.array(slots, np.int64), bits, before)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; -1, or any number, for a key that isn't there."""
        found = np.full(len(keys), -1, np.int64)
        base, left = 0, np.arange(len(keys))
        for level, size in enumerate(self.slots.tolist()):
            at = (mixed(keys[left], level) % np.uint64(size)).astype(np.int64) + base
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (self.before[at >> 6] + lower)[here]
            left, base = left[~here], base + size
        return found


class Index:
    """Finds the documents of one file by id. Documents of equal id lie side by side."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.begins = arrays["begins"]  # first id of each document, then the number of all ids
        self.hash = PerfectHash(arrays["slots"], arrays["bits"], arrays["before"])

    @classmethod
    def of(cls, doc_ids: np.ndarray, begins: np.ndarray) -> Index:
        """For documents in ascending id order."""
        keys, first, count = np.unique(doc_ids, return_index=True, return_counts=True)
        number = PerfectHash.of(keys)
        place = number(keys)
        by_number = lambda values: values[np.argsort(place)]
        return cls({"doc_ids": doc_ids, "begins": begins, "slots": number.slots, "bits": number.bits,
                    "before": number.before, "first": by_number(first), "count": by_number(count),
                    "prints": by_number(mixed(keys, -2) >> np.uint64(32)).astype(np.uint32)})

    def find(self, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each id the first of its documents and how many there are (0: none)."""
        doc_ids = np.asarray(doc_ids, np.int64)
        number = self.hash(doc_ids)
        if not len(self.arrays["prints"]):
            return number, np.zeros(len(doc_ids), np.int64)
        same = (number >= 0) & (self.arrays["prints"][number] == (mixed(doc_ids, -2) >> np.uint64(32)))
        return np.where(same, self.arrays["first"][number], -1), np.where(same, self.arrays["count"][number], 0)


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI. URIs of Spark
    may have one slash where pyarrow wants three."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    Pieces of the common split pattern never reach over a single space or line feed,
    so the words between those have ids of their own. The new words of a text are
    encoded together and parted at the tokens that begin with such a character.
    """

    def __init__(self, tokenizer_json: str, kind: str, kept: int = KEPT):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.kind, self.kept = Tokenizer.from_str(tokenizer_json), np.dtype(kind), kept
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[n for token, n in vocabulary.items() if token[0] in "\u0120\u010a"]] = True  # space, line feed
        self.words: dict[str, bytes] = {}  # by the word without its space, or with its line feed

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def encode(self, text: str) -> bytes:
        if UNEVEN_SPACE.search(text):
            return self.ids(text).tobytes()
        first, *words = text.replace("\n", " \n").split(" ")
        if len(self.words) > self.kept:
            self.words.clear()
        if new := list(set(words).difference(self.words)):
            ids = self.ids("".join([w if w[0] == "\n" else " " + w for w in new]))
            data, cuts = ids.tobytes(), (np.flatnonzero(self.begins[ids]) * self.kind.itemsize).tolist()
            self.words.update(zip(new, [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)], strict=True)], strict=True))
        return (self.ids(first).tobytes() if first else b"") + b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str, kind: str) -> WordEncoder:
    """The encoder of a tokenizer file's content, built once in each Python worker.
    Its split pattern must be the common one."""
    return WordEncoder(tokenizer_json, kind)


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> list[Row]:
    """Encode all documents into a new folder and return one row for each file.

    Rows hold part, docs, ids (numbers of both), kind (numpy name of the ids) and
    start (ids in all files before). A null or empty text is an end id alone;
    documents of equal id follow each other, ordered by text; a document without
    an id cannot be found by one and stops the job. The folder must be reachable
    from all executors. Each file appears by a rename when it is complete, so a
    task that runs again leaves the same files.
    """
    ship_package(docs.sparkSession)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        source = f.read()
    model = json.loads(source)
    largest = max([*model["model"]["vocab"].values(), *(t["id"] for t in model["added_tokens"])])
    kind = "<u2" if largest < 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(source)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        store, root = opened(folder)
        store.create_dir(root, recursive=True)
        target, draft = f"{root}/part-{part:06d}", f"{root}/draft-{attempt}"
        encoder, end = text_encoder(shared.value, kind), np.array([END_ID], kind).tobytes()
        doc_ids, sizes = [np.zeros(0, np.int64)], [0]
        with store.open_output_stream(f"{draft}.ids") as out:
            for batch in batches:
                doc_ids.append(batch.column(0).to_numpy())
                for text in batch.column(1):
                    ids = encoder.encode(text.as_py() or "")
                    out.write(ids)
                    out.write(end)
                    sizes.append((len(ids) + len(end)) // len(end))
        index = Index.of(np.concatenate(doc_ids), np.cumsum(sizes))
        np.savez(packed := io.BytesIO(), **index.arrays)
        with store.open_output_stream(f"{draft}.npz") as out:
            out.write(packed.getvalue())
        for ending in (".ids", ".npz"):
            store.move(draft + ending, target + ending)
        yield pa.RecordBatch.from_pydict({"part": [part], "docs": [len(sizes) - 1], "ids": [int(sum(sizes))]})

    keyed = docs.select(F.coalesce(F.col(id_col).cast("long"), F.raise_error(F.lit("a document has no id")).cast("long"))
                        .alias("id"), F.col(text_col).cast("string").alias("text"))
    parts = keyed.repartitionByRange("id").sortWithinPartitions("id", "text") \
        .mapInArrow(write, "part long, docs long, ids long").collect()
    rows, start = [], 0
    for row in sorted(parts, key=lambda row: row.part):  # one for each file
        rows.append(Row(**row.asDict(), kind=kind, start=start))
        start += row.ids
    return rows


def read_tokens(spark: SparkSession, folder: str, parts: list[Row]) -> DataFrame:
    """Every document of the files: doc_id, start (ids before it), ids (binary, as stored)."""
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = opened(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_stream(f"{root}/part-{part['part']:06d}.npz") as f:
                index = Index(dict(np.load(io.BytesIO(f.read()))))
            doc_ids, begins, width = index.arrays["doc_ids"], index.begins, np.dtype(part["kind"]).itemsize
            first, count = index.find(doc_ids)
            # Of several documents with one id, each takes its own place in the run.
            at = first + np.arange(len(doc_ids)) - np.searchsorted(doc_ids, doc_ids)
            assert (count > 0).all(), "an id is missing from the index"
            with store.open_input_file(f"{root}/part-{part['part']:06d}.ids") as f:
                low = 0
                while low < len(at):
                    high = max(low + 1, int(np.searchsorted(begins, begins[low] + READ_IDS, "right")) - 1)
                    block = f.read_at(int(begins[high] - begins[low]) * width, int(begins[low]) * width)
                    cut = (begins[low:high + 1] - begins[low]) * width
                    here = at[low:high] - low
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": doc_ids[low:high], "start": begins[at[low:high]] + part["start"],
                        "ids": pa.array([block[cut[i]:cut[i + 1]] for i in here.tolist()], pa.binary())})
                    low = high

    files = spark.createDataFrame(parts, "part long, docs long, ids long, kind string, start long")
    return files.mapInArrow(read, "doc_id long, start long, ids binary")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in the shared folder, read them back, and
    report where each one lies, its number of ids and their checksum."""
    folder = work_folder(spark, "tokens")
    parts = write_tokens(documents(spark, data_dir), folder)
    width = 2 if parts and parts[0].kind == "<u2" else 4

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(np.frombuffer(i.as_py(), f"<u{width}").astype("<u4")) for i in ids], pa.int64())

    return read_tokens(spark, folder, parts).select(
        "doc_id", "start", (F.length("ids") / width).cast("long").alias("n_tokens"), checksum("ids").alias("ids_crc32"))
