"""Encoding texts from the ids of their words and pieces, with recent ones kept.

Byte-level tokenizers first cut a text into pieces by a pattern and then encode
each piece alone. A cut always lies before a single space and before a single
line feed, so the words between those can be reused as well, without searching
them for the pattern again.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

# The split pattern published with the vocabularies; white space is spelled out,
# as regular expression libraries differ on a few control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + SPACE + r"\p{L}\p{N}]+|["
           + SPACE + r"]+(?![^" + SPACE + r"])|[" + SPACE + r"]+")

# Where white space meets white space or the end, cuts depend on what follows.
UNEVEN_SPACE = re.compile(r"\s(?=\s|\Z)")
KEPT = 400_000  # words, and as many pieces


class TextEncoder:
    """Ids of texts as bytes, given ``encode`` for a list of pieces."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], pattern: str = PATTERN, kept: int = KEPT):
        self.encode_pieces, self.split, self.kept = encode, regex.compile(pattern).findall, kept
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}  # by the word without its space, or with its line feed

    def joined(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, by way of its pieces."""
        cut = list(map(self.split, texts))
        if len(self.pieces) > self.kept:
            self.pieces.clear()
        if new := list({piece for pieces in cut for piece in pieces}.difference(self.pieces)):
            self.pieces.update(zip(new, self.encode_pieces(new), strict=True))
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in cut]

    def encode(self, text: str) -> bytes:
        if UNEVEN_SPACE.search(text):
            return self.joined([text])[0]
        first, *words = text.replace("\n", " \n").split(" ")
        if len(self.words) > self.kept:
            self.words.clear()
        new = list(set(words).difference(self.words))
        found = self.joined([first, *(w if w[0] == "\n" else " " + w for w in new)])
        self.words.update(zip(new, found[1:], strict=True))
        return found[0] + b"".join(map(self.words.__getitem__, words))
