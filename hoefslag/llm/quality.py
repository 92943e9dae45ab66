"""Quality rules by compression bands.

Text that repeats itself compresses far better than prose, and random strings
hardly compress at all. Each document is compressed with zstandard as a whole
and in chunks of one size, the last of which ends with the text; ratios (compressed bytes over bytes) outside the limits of
its length band reject it. A few word counts give a first, plainer verdict.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoefslag.llm.batches import attach, documents

WHITE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"

# Smallest length in bytes, least and greatest ratio of the whole document. The
# shorter a text, the less there is to repeat and the more the frame weighs.
BANDS = (
    (0, 0.25, 9.0),
    (128, 0.35, 1.05),
    (256, 0.32, 0.90),
    (512, 0.28, 0.80),
    (1024, 0.22, 0.74),
    (4096, 0.18, 0.72),
    (16384, 0.14, 0.70),
)
CHUNK_BYTES = 2048
CHUNK_LIMITS = (0.20, 0.78)
BAD_CHUNK_SHARE = 0.25

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, ratio double, n_chunks long, n_bad_chunks long")


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, write_content_size=False)


def repeated_window_words(words: Sequence[bytes]) -> int:
    """Words inside a window of three words that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    total = covered_to = 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            total += at + 3 - max(at, covered_to)
            covered_to = at + 3
    return total


def compression(data: bytes, chunk_bytes: int = CHUNK_BYTES,
                chunk_limits: tuple[float, float] = CHUNK_LIMITS) -> tuple[float, int, int]:
    """Ratio of the whole text, number of chunks, and how many lie outside the limits.

    All chunks are full. The last one ends with the text, so it may overlap the one
    before; a text shorter than a chunk has none.
    """
    if not data:
        return 1.0, 0, 0
    size = lambda part: len(_compressor().compress(part))
    starts = [*range(0, len(data) - chunk_bytes + 1, chunk_bytes)]
    if starts and len(data) % chunk_bytes:
        starts.append(len(data) - chunk_bytes)
    least, most = (limit * chunk_bytes for limit in chunk_limits)
    bad = sum(not least <= size(data[a:a + chunk_bytes]) <= most for a in starts)
    return size(data) / len(data), len(starts), bad


def measure(text: str, bands: Sequence[tuple[int, float, float]] = BANDS) -> tuple:
    """The values of ``SCHEMA`` for one text."""
    data = text.encode()
    words = data.split()
    spaces = len(data) - len(data.translate(None, WHITE))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats = repeated_window_words(words)
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    ratio, chunks, bad = compression(data)
    _, least, most = bands[bisect_right([band[0] for band in bands], len(data)) - 1]
    kept = not failed and least <= ratio <= most and bad <= BAD_CHUNK_SHARE * chunks
    return (len(words), len(text) - spaces, len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeats, failed, kept, ratio, chunks, bad)


def measured(docs: DataFrame, text_col: str = "text", out: str = "_quality") -> DataFrame:
    """``docs`` with a struct column of the measures and the verdict ``kept``.

    Words are runs of anything but ASCII white space. A null or empty text has
    no words, so it fails; every other column may hold nulls.
    """
    return attach(docs, text_col, measure, SCHEMA, out)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with unchanged columns."""
    return measured(docs, text_col).filter(F.col("_quality.kept")).select(*(docs[c] for c in docs.columns))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return measured(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "_quality.*")
