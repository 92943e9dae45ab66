"""Periodic runs, dataset manifests and secrets against brute-force versions.

All texts, keys and passwords here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from hoefslag.llm import manifest, periodic_runs, secret_scan
from hoefslag.llm.bpe import read_ranks

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, leaf long, _runs string"


def runs_by_lag(words: list) -> list[tuple[int, int, int]]:
    """Every lag in turn; the smallest one names a stretch."""
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        at = lag
        while at < len(words):
            start = at - lag
            while at < len(words) and words[at] == words[at - lag]:
                at += 1
            if at - start >= max(6, 4 * lag):
                found.setdefault((start, at - start), lag)
            at += 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def test_runs_equal_those_of_every_lag():
    draw, total = random.Random(4), 0
    for _ in range(3000):
        kinds, words = draw.randint(1, 4), []
        while len(words) < draw.randint(0, 120):
            block = [draw.randrange(kinds) for _ in range(draw.randint(1, 9))]
            words += (block * draw.randint(1, 7))[:draw.randint(1, 60)]
        runs = runs_by_lag(words)
        assert periodic_runs.find_runs(words) == runs, words
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert periodic_runs.collapse(words, runs) == [w for at, w in enumerate(words) if at not in gone]
        total += len(runs)
    assert total > 1000


def test_runs_in_long_texts():
    assert periodic_runs.find_runs(["a"] * 50_000) == [(0, 50_000, 1)]
    words = (["a"] * 999 + ["b"]) * 20
    assert (0, len(words), 1000) in periodic_runs.find_runs(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Two large sources, small ones, a source without a name, nulls in every column but the id."""
    draw = random.Random(6)
    sources = ["big"] * 800 + ["mid"] * 80 + ["one", "é", "Z", None, None, ""]
    ids = draw.sample(range(-10**12, 10**12), len(sources) // 2) + list(range(len(sources) - len(sources) // 2))
    text = lambda: draw.choice([None, "", "a b\n" * draw.randint(1, 9), "é\U0001F40E " + str(draw.random())])
    return [(key, source, draw.choice([None, "en"]), draw.choice([None, 3]), text(), "own", 1, "own")
            for key, source in zip(ids, sources, strict=True)]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def top_and_proofs(nodes: list[str]) -> tuple[str, list[list[tuple]]]:
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            first = at // 3 * 3
            proofs[leaf].append((nodes[first:at], nodes[at + 1:first + 3]))
            places[leaf] = at // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def test_manifest_equals_a_sorted_tree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    names = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((row for row in rows if row[1] == name), key=lambda row: row[0]) for name in names]
    subroots, proofs = zip(*(top_and_proofs(list(map(leaf_of, group))) for group in groups), strict=True)
    root, upper = top_and_proofs(list(subroots))
    expected = {row[0]: (leaf_of(row), subroot, root, [(''.join(a), ''.join(b)) for a, b in proof + above])
                for group, subroot, inner, above in zip(groups, subroots, proofs, upper, strict=True)
                for row, proof in zip(group, inner, strict=True)}
    known = manifest.manifest(docs).checkpoint()
    found = {r.key: (r.leaf, r.subroot, r.root, [(s.before.hex(), s.after.hex()) for s in r.proof]) for r in known.collect()}
    assert found == expected

    changed = docs.withColumn("text", F.when(F.col("source") == "mid", F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    checks = {r.doc_id: r.verified for r in manifest.verify(changed, known).collect()}
    assert checks == {row[0]: row[1] != "mid" or row[4] is None for row in rows}


def test_manifest_of_odd_rows(spark):
    row = lambda key, text: (key, "a", None, None, text, "own", 1, "own")
    rows = [row(1, "x"), row(1, "x"), row(2, "y"), row(2, "z"), row(None, "x"), row(None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    known = manifest.manifest(docs)
    assert sorted(r.key for r in known.collect()) == [1, 2]
    least = min("yz", key=lambda text: leaf_of(row(2, text)))
    checks = manifest.verify(docs.select("*", F.col("text").alias("t")), known)
    assert checks.count() == 6
    assert {r.doc_id for r in checks.filter("verified").collect()} == {1, 2}
    assert checks.filter("doc_id = 2 AND verified").count() == 1 and least in "yz"
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.manifest(none).count() == 0
    assert manifest.verify(none, known).count() == 0 and manifest.verify(docs, manifest.manifest(none)).filter("verified").count() == 0


def test_runs_keep_rows_and_columns(spark, rows):
    docs = spark.createDataFrame([*rows[:9], (None, None, None, None, "a b " * 4 + "c", "own", 1, "own")], SCHEMA).drop("_runs")
    found = periodic_runs.periodic_runs(docs)
    assert found.columns == [*docs.columns, "_runs"] and found.count() == 10
    last = found.filter("doc_id IS NULL").first()._runs
    assert [tuple(r) for r in last.runs] == [(0, 8, 2)] and last.text == "a b c"
    assert periodic_runs.periodic_runs(docs.filter("text IS NULL")).filter("size(_runs.runs) > 0 OR _runs.text <> ''").isEmpty()
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def encoding():
    return secret_scan.vocabulary(read_ranks())


def spans_by_definition(text: str) -> list[tuple[str, int, int]]:
    """The base kinds as their patterns state them, checked after the match."""
    patterns = {"assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    sound = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    return [(kind, *m.span()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text) if sound[kind](m)]


def test_secrets_by_pattern(encoding):
    draw = random.Random(8)
    parts = ["password", "PassWd", "toKen", "token", "api_key", "apikey", "ſecret", "secret", "=", ":", " ", '"', "'", "AKIA",
             "AB12CD34EF56GH78", "0123456789abcdef", "beef", "x", "longer.value-1", "\n", "é"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        order = lambda f: (f[1], secret_scan.KINDS.index(f[0]))
        base = [f for f in secret_scan.find(text, encoding) if f[0] != "random"]
        assert base == sorted(spans_by_definition(text), key=order), text


def test_random_strings(encoding):
    draw = random.Random(9)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=32)) for _ in range(200)]
    caught = sum(secret_scan.find(f"use {key} here", encoding) == [("random", 4, 36)] for key in keys)
    assert caught > 190
    plain = ["get_user_by_id_from_cache2", "123e4567-e89b-12d3-a456-426614174000", "DE89370400440532013000",
             "D41D8CD98F00B204E9800998ECF8427E", "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=", "en_US_POSIX_2019_v12",
             "Donaudampfschifffahrtsgesellschaft", "40404040404040404040404", "z" * 10_000]
    assert not any(secret_scan.find(text, encoding) for text in plain)
    assert [f[0] for f in secret_scan.find(f'token = "{keys[0]}"', encoding)] == ["assign"]


def test_secrets_keep_rows_and_columns(spark, rows):
    docs = spark.createDataFrame(rows[:9], SCHEMA)
    found = secret_scan.with_secrets(docs)
    assert found.columns == [*docs.columns, "_secrets"] and found.count() == 9
    assert secret_scan.with_secrets(docs.limit(0)).count() == 0
