"""Secrets in texts: passwords and keys by pattern, random strings by their tokens.

Assignments to names such as ``password``, cloud access keys and long hexadecimal
strings are reported by pattern. Other keys have no common form, but they are random,
and a tokenizer's vocabulary has no long tokens for random characters: such strings
get under two characters from each token, words mostly over three. Digests of
files and identifiers look alike without being secret and are left out.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame, SparkSession

from hoefslag.llm.batches import attach, documents
from hoefslag.llm.bpe import read_ranks
from hoefslag.llm.pii import accounts
from hoefslag.llm.words import PATTERN

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
LEAST_VALUE = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# A candidate is a long string with letters and digits.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")
MOST_CHARS_PER_TOKEN = 1.8
# Hexadecimal digests by their number of digits (MD5, SHA-1 and SHA-2), and digests as web pages and lock files give them.
DIGEST = re.compile(r"(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                    r"|sha(?:1|256|384|512)-[a-z0-9+/]+=*)")
# UUIDs, and words and short numbers joined by signs, as in names of variables, files and versions.
IDENTIFIER = re.compile(r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
                        r"|[+/_=-]*(?:[a-z]+[0-9]{0,4}|[0-9]{1,8})(?:[+/_=-]+(?:[a-z]+[0-9]{0,4}|[0-9]{1,8}))*[+/_=-]*")

SCHEMA = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


@lru_cache(maxsize=1)
def vocabulary(rank_file: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once in each Python worker."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("secrets", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def known(candidate: str) -> bool:
    """Whether a random-looking string is a digest, an identifier or a bank account's number."""
    return bool(DIGEST.fullmatch(candidate) or IDENTIFIER.fullmatch(candidate)) or any(True for _ in accounts(candidate))


def by_pattern(text: str) -> Iterator[tuple[int, int, str]]:
    """Spans of the base kinds as (start, end, kind)."""
    for m in ASSIGN.finditer(text):
        if len(m[1]) >= LEAST_VALUE:
            yield *m.span(), "assign"
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            yield *m.span(), kind


def find(text: str, encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """Secrets in a text as (kind, start, end), by start and kind, offsets in characters.
    A random string that touches a span of another kind isn't reported again."""
    found = sorted(by_pattern(text), key=lambda f: (f[0], KINDS.index(f[2])))
    random = []
    for m in CANDIDATE.finditer(text):
        if len(m[0]) <= MOST_CHARS_PER_TOKEN * len(encoding.encode_ordinary(m[0])) and not known(m[0]) \
                and all(end <= m.start() or start >= m.end() for start, end, _ in found):
            random.append((*m.span(), "random"))
    return [(kind, start, end) for start, end, kind in sorted(found + random, key=lambda f: (f[0], KINDS.index(f[2])))]


def report(text: str, encoding: tiktoken.Encoding) -> tuple:
    """The values of ``SCHEMA`` for one text."""
    found = find(text, encoding)
    line = lambda kinds: ",".join(f"{kind}:{start}:{end}" for kind, start, end in found if kind in kinds)
    counts = (sum(f[0] == kind for f in found) for kind in BASE_KINDS)
    return *counts, hashlib.sha256(line(BASE_KINDS).encode()).hexdigest(), line(KINDS)


def with_secrets(docs: DataFrame, text_col: str = "text", ranks_path: str | None = None, out: str = "_secrets") -> DataFrame:
    """``docs`` with a struct: the number of spans of each base kind, a digest of those
    spans, and all spans as text (``kind:start:end``, by start and kind, end exclusive).

    The rank file (under 1 MB; by default byte_bpe_50k.tiktoken in TOKENIZER_DIR) is
    sent along, so workers need no copy. A null or empty text has no secrets.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    return attach(docs, text_col, lambda text: report(text, vocabulary(shared.value)), SCHEMA, out)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of secrets in every document."""
    return with_secrets(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "_secrets.*")
