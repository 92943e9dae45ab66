"""Byte-level BPE by dynamic programming over prefixes.

The encoding of a byte string ends, for every prefix, in exactly one token that
fits the token before it. Storing that last token for each prefix gives the
encoding by walking back, lets a string grow without starting over, and after
an edit only the prefixes behind it are worked out anew.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hoefslag.llm.batches import attach, documents
from hoefslag.llm.words import PATTERN, TextEncoder

SHORT_PIECE = 40  # bytes
KEPT_PREFIXES = 100_000
KEPT_WORDS = 200_000  # and as many pieces; a worker keeps them while it runs other steps
START = -1  # stands for the token before the first one
NEVER = 1 << 62  # later than any merge

SCHEMA = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class Vocabulary:
    """Tokens with their ranks, and which tokens may follow each other."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        # Every ending of a token, with its own rank or -1 if it is no token itself.
        self.endings = {end: self.ranks.get(end, -1) for token in self.ranks for i in range(len(token))
                        for end in (token[i:],)}
        self._halves: dict[int, tuple[int, int] | None] = {}
        self.follows: dict[int, dict[int, bool]] = defaultdict(dict)

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for single bytes and
        for tokens that merging never reaches."""
        if token not in self._halves:
            text = self.tokens[token]
            found = None
            for cut in range(1, len(text)):
                left, right = self.ranks.get(text[:cut]), self.ranks.get(text[cut:])
                if (left is not None and right is not None and max(left, right) < token
                        and self.reached(left) and self.reached(right) and self.apart(left, right, token)):
                    found = left, right
                    break
            self._halves[token] = found
        return self._halves[token]

    def reached(self, token: int) -> bool:
        """Whether merging the token's own bytes ends in the token."""
        return len(self.tokens[token]) == 1 or self.halves(token) is not None

    def follow(self, before: int, token: int) -> bool:
        """Whether ``token`` may come right after ``before`` (or first, after START)."""
        fine = self.reached(token) and (before == START or self.apart(before, token, NEVER))
        self.follows[before][token] = fine
        return fine

    def apart(self, left: int, right: int, until: int) -> bool:
        """Whether two tokens stay apart when their joined bytes are merged up to
        the rank ``until``.

        Merges are undone from the latest back. At each stage the tokens that
        touch at the border must not form a token that would have been merged
        before the merge just undone; equal ranks merge from the left.
        """
        a, b, limit = left, right, until
        while True:
            joined = self.ranks.get(self.tokens[a] + self.tokens[b])
            if joined is not None and joined < limit:
                return False
            parts_a, parts_b = self.halves(a), self.halves(b)
            if parts_a and (a > b or not parts_b):
                limit, a = a, parts_a[1]
            elif parts_b:
                limit, b = b + 1, parts_b[0]
            else:
                return True


class Encoding:
    """A byte string and the last token of each of its prefixes, the empty one first."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"", last: Sequence[int | None] = (START,)):
        """``last`` may hold what is known of the first prefixes of ``data``."""
        self.vocabulary, self.last = vocabulary, list(last)
        self.data = data[:len(self.last) - 1]
        self.append(data[len(self.data):])

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored for earlier prefixes stays."""
        known, last, old = self.vocabulary, self.last, len(self.data)
        endings, follows = known.endings, known.follows
        self.data = data = self.data + more
        for end in range(old + 1, len(data) + 1):
            start, found = end - 1, None
            while start >= 0 and (token := endings.get(data[start:end])) is not None:
                if token >= 0 and (before := last[start]) is not None:
                    fine = follows[before].get(token)
                    if fine if fine is not None else known.follow(before, token):
                        found = token
                        break
                start -= 1
            last.append(found)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of a range; only prefixes behind ``start`` are redone."""
        rest = new + self.data[end:]
        self.data, self.last = self.data[:start], self.last[:start + 1]
        self.append(rest)

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class Tokenizer:
    """Encodes and decodes texts with a vocabulary and its split pattern.

    Many pieces begin alike, so the prefixes of short pieces are kept, and a new
    piece is appended to the longest one known.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = PATTERN):
        self.vocabulary = Vocabulary(ranks)
        self.prefixes: dict[bytes, tuple[int | None, ...]] = {}
        self.texts = TextEncoder(lambda pieces: [self.encode_piece(p.encode()) for p in pieces], pattern, KEPT_WORDS)

    def encode_piece(self, piece: bytes) -> bytes:
        """Ids of a piece as bytes. A piece that is a token itself is taken whole."""
        whole = self.vocabulary.ranks.get(piece)
        return array("I", [whole] if whole is not None else self.prefixes_of(piece).ids()).tobytes()

    def prefixes_of(self, piece: bytes) -> Encoding:
        if len(piece) > SHORT_PIECE:
            return Encoding(self.vocabulary, piece)
        kept, end = self.prefixes, len(piece)
        if len(kept) > KEPT_PREFIXES:
            kept.clear()
        while end and (last := kept.get(piece[:end])) is None:
            end -= 1
        found = Encoding(self.vocabulary, piece, last[:end + 1] if end else (START,))
        last = tuple(found.last)  # unlike lists, tuples of numbers are no work for the garbage collector
        for size in range(end + 1, len(piece) + 1):
            kept[piece[:size]] = last
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids as little-endian unsigned 32-bit integers."""
        return np.frombuffer(self.texts.encode(text), "=u4").astype("<u4", copy=False)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default byte_bpe_50k.tiktoken in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def tokenizer(rank_file: bytes) -> Tokenizer:
    """The tokenizer of a rank file's content, built once in each Python worker."""
    return Tokenizer({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())})


def encoded(docs: DataFrame, text_col: str = "text", ranks_path: str | None = None, out: str = "_tokens") -> DataFrame:
    """``docs`` with a struct: ids (binary, little-endian unsigned 32-bit) and their number.

    The rank file (under 1 MB) is read on the driver and sent along, so workers
    need no copy. A null or empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(text: str) -> tuple:
        ids = tokenizer(shared.value).encode(text)
        return ids.tobytes(), len(ids)

    return attach(docs, text_col, encode, "ids binary, n_tokens long", out)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of tokens and digests of the ids and of the bytes
    decoded from them."""
    shared = spark.sparkContext.broadcast(read_ranks())

    def digest(text: str) -> tuple:
        own = tokenizer(shared.value)
        ids = own.encode(text)
        return len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()

    return attach(documents(spark, data_dir).select("doc_id", "text"), "text", digest, SCHEMA).select(
        "doc_id", "_found.*")
