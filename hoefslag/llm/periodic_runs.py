"""Runs of words that repeat with a fixed period, found in one pass over a text.

A run is a stretch of words in which every word equals the one ``period`` words
before it, for at least four periods and six words, and which no neighbouring
word extends. Comparing a text with itself shifted by a lag, a run of that period
is a stretch of matches on one diagonal. The pass keeps the diagonals that match
at the current word. Each word opens new ones through its earlier occurrences,
and a diagonal that stops matching gives its run at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoefslag.llm.batches import attach

LEAST_WORDS = 6
LEAST_PERIODS = 4
SCHEMA = "runs array<struct<start: long, length: long, period: long>>, text string"


def find_runs(words: Sequence) -> list[tuple[int, int, int]]:
    """Runs as (start, length, smallest period), by start and period.

    A word looks back over a distance that depends on its number: word 8m + 4 over
    less than 8 words, say. A run of period q has 3q matches, so at least three of
    them are at multiples of the largest power of two within q, where q is in
    reach. All words together look back over n log n occurrences at most, even if
    they are all equal.
    """
    latest: dict = {}  # number of the last word of each kind
    earlier: list[int] = []  # and, for each word, of the one like it before
    diagonals: dict[int, int] = {}  # start of the stretch by lag, for all that match so far
    runs: dict[tuple[int, int], int] = {}

    def end(lag: int, at: int) -> None:
        start = diagonals.pop(lag)
        if at - start >= max(LEAST_WORDS, LEAST_PERIODS * lag):
            # Multiples of a period match over the same words; the smallest one counts.
            runs[start, at - start] = min(lag, runs.get((start, at - start), lag))

    for i, word in enumerate(words):
        for lag in [lag for lag in diagonals if words[i - lag] != word]:
            end(lag, i)
        at = latest.get(word, -1)
        earlier.append(at)
        latest[word] = i
        reach = i - 2 * (i & -i)
        while at > reach and at >= 0:
            lag = i - at
            if lag not in diagonals and not any(lag > p and at >= start + p for p, start in diagonals.items()):
                open_diagonal(words, diagonals, i, lag)
            at = earlier[at]
    for lag in list(diagonals):
        end(lag, len(words))
    return sorted((start, length, period) for (start, length), period in runs.items())


def open_diagonal(words: Sequence, diagonals: dict[int, int], i: int, lag: int) -> None:
    """Follow ``lag`` from word ``i`` on, if it has matched for as many words as the
    largest power of two within it. A run is in reach of three words that far apart,
    so it still opens at the second or third. Pieces of doubling length are compared,
    as most lags differ nearby."""
    block = 1 << lag.bit_length() - 1
    if i - block - lag < 0:
        return
    size = 1
    while size <= block:
        low, high = i - size, i - size // 2
        if words[low:high] != words[low - lag:high - lag]:
            return
        size *= 2
    first = i - block - lag
    while first > 0 and words[first - 1] == words[first - 1 + lag]:
        first -= 1
    diagonals[lag] = first


def collapse(words: Sequence, runs: Sequence[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats: of each run, its first period stays
    unless another run drops it."""
    kept, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:max(start, done)]
        done = max(done, end)
    return kept + list(words[done:])


def runs_and_rest(text: str) -> tuple[list[dict], str]:
    """The values of ``SCHEMA`` for one text."""
    words = text.encode().split()  # bytes are split by ASCII white space alone
    runs = find_runs(words)
    found = [{"start": start, "length": length, "period": period} for start, length, period in runs]
    return found, b" ".join(collapse(words, runs)).decode()


def periodic_runs(docs: DataFrame, text_col: str = "text", out: str = "_runs") -> DataFrame:
    """``docs`` with the struct ``out``: ``runs`` (start and length in words, smallest
    period) and ``text``, its words joined by one space without the repeats.

    Null and empty texts have no runs and the empty text; all rows and columns stay.
    """
    return attach(docs, text_col, runs_and_rest, SCHEMA, out)
