"""Language identification by Bloom filters that answer for all languages at once.

The frequent character sequences (four bytes) of every language go into one
Bloom filter per language. The filters lie side by side: slot i holds bit i of
all of them in one integer for every 64 languages, so a few reads and an AND tell
which languages know a sequence. A text's language is the one that knows most of its sequences, after
taking off the hits that the fill of its filter gives by chance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoefslag.llm.batches import attach, documents
from hoefslag.session import ship_package

SLOT_BITS = 20
HASHES = 3
MASK_BITS = 64
LEAST_SHARE = 2e-5  # of a language's sequences; so at most 50,000 of each language are kept
LEAST_OF_BEST = 0.2  # of the greatest share any language has: less is a trace of foreign words
UNKNOWN = "und"


def sequences(text: str) -> np.ndarray:
    """All four-byte sequences of the text between spaces, A-Z in lower case."""
    data = np.frombuffer(b" " + text.encode().lower() + b"  ", np.uint8).astype(np.uint32)
    return data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24


def slots(found: np.ndarray) -> Iterator[np.ndarray]:
    """The slots of each sequence in the filters."""
    for factor in (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)[:HASHES]:
        yield (found * np.uint32(factor)) >> np.uint32(32 - SLOT_BITS)


@dataclass
class LanguageFilters:
    languages: list[str]
    masks: list[np.ndarray]  # for every 64 languages: an integer for each slot, a bit in it for each language
    chance: np.ndarray  # share of unknown sequences that each filter takes for known

    @classmethod
    def of(cls, languages: list[str], known: dict[str, np.ndarray]) -> LanguageFilters:
        masks, fill = [], []
        for at in range(0, len(languages), MASK_BITS):
            group = languages[at:at + MASK_BITS]
            mask = np.zeros(1 << SLOT_BITS, np.min_scalar_type((1 << len(group)) - 1))
            for bit, language in enumerate(group):
                for slot in slots(known[language]):
                    mask[slot] |= mask.dtype.type(1 << bit)
            fill += [np.count_nonzero(mask & mask.dtype.type(1 << bit)) / len(mask) for bit in range(len(group))]
            masks.append(mask)
        return cls(languages, masks, np.array(fill, float) ** HASHES)

    def predict(self, text: str) -> tuple[str, float]:
        """The language and the share of the text's sequences that it knows."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        found = sequences(text)
        first, *others = slots(found)
        hits = []
        for mask in self.masks:
            held = mask[first]
            for at in others:
                held &= mask[at]
            hits += [np.count_nonzero(held & held.dtype.type(1 << bit))
                     for bit in range(min(MASK_BITS, len(self.languages) - len(hits)))]
        hits = np.array(hits)
        shares = (hits / len(found) - self.chance) / np.maximum(1 - self.chance, 1e-9)
        best = int(np.argmax(shares))
        return self.languages[best], float(np.clip(shares[best], 0, 1))


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Filters from all rows that have a text and a language.

    Sequences are counted over all these texts. What reaches the driver follows the
    number of languages: at most 50,000 sequences of each, by the least share.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = defaultdict(list), 0
        totals = {}

        def settle() -> None:
            for lang, parts in waiting.items():
                seen, times = np.unique(np.concatenate(parts), return_counts=True)
                if lang in totals:
                    old, before = totals[lang]
                    both, at = np.unique(np.concatenate((old, seen)), return_inverse=True)
                    seen, times = both, np.bincount(at, np.concatenate((before, times))).astype(np.int64)
                totals[lang] = seen, times
            waiting.clear()

        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                waiting[lang.as_py()].append(found := sequences(text.as_py()))
                held += len(found)
                if held > 1 << 23:
                    settle()
                    held = 0
        settle()
        for lang, (seen, times) in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()),
                                              "found": seen.astype(np.int64), "times": times.astype(np.int64)})

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = labelled.mapInArrow(count, "lang string, found long, times long") \
        .groupBy("lang", "found").agg(F.sum("times").alias("times")).checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("times").alias("total")).toPandas().sort_values("lang")
    languages = totals["lang"].tolist()
    numbers = docs.sparkSession.createDataFrame(
        list(zip(languages, range(len(languages)), totals["total"].tolist(), strict=True)), "lang string, number int, total long")
    kept = counts.join(F.broadcast(numbers), "lang").withColumn("share", F.col("times") / F.col("total")) \
        .filter(F.col("share") >= LEAST_SHARE) \
        .withColumn("best", F.max("share").over(Window.partitionBy("found"))) \
        .filter(F.col("share") >= LEAST_OF_BEST * F.col("best")).select("number", "found").toPandas().sort_values("number")
    ends = np.searchsorted(kept["number"], np.arange(1, len(languages)))
    parts = np.split(kept["found"].to_numpy().astype(np.uint32), ends)
    return LanguageFilters.of(languages, dict(zip(languages, parts, strict=False)))


def predicted(docs: DataFrame, filters: LanguageFilters, text_col: str = "text", out: str = "_language") -> DataFrame:
    """``docs`` with a struct of ``lang_pred`` and ``score`` (0 to 1). A text that is
    null or has no letter is ``und`` with score 0; of equal languages the first wins."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    return attach(docs, text_col, lambda text: shared.value.predict(text), "lang_pred string, score double", out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A third of the documents, told by a
    checksum of their id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", held_out.alias("held_out"))
    filters = learn(docs.filter(~F.col("held_out")))
    return predicted(docs.select("doc_id", "text", "held_out"), filters).select("doc_id", "held_out", "_language.*")
