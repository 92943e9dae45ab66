"""Corpus operators against brute-force versions, on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hoefslag.llm import bpe, language, language_model, minhash, mixing, pii, quality, repeats, simhash, token_files
from hoefslag.llm.suffix_array import suffix_array


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _found string"


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Invented texts: prose, copies and near copies, repeated lines, odd white space,
    null, empty and one long text."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeéñ") for _ in range(draw.randint(1, 7))) for _ in range(300)]
    prose = [" ".join(draw.choice(words) for _ in range(draw.randint(60, 160))) for _ in range(30)]
    near = [text.replace(" ", " new ", 1) for text in prose[:8]]
    odd = [None, "", " ", "\n\t", "a", "A b", "  two  spaces\n\n x ", "1 2 3", "\U0001F40E" * 40, "line one\n" * 40,
           "new\nlines it's\nhere, isn't\xa0it <|endoftext|> 12\n3 !?"]
    return [*prose, *prose[:5], *near, *odd, " ".join(prose * 3)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with nulls in every other column and a column whose name
    the operators use themselves."""
    rows = [(3 * i, text, [None, "en", "fr"][i % 3], [None, "a", "b", "b"][i % 4], None, "own") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_fuzzy_keys_meet_within_two_bits():
    draw = random.Random(1)
    for bits in (0, 1, 2):
        pairs = [(x := draw.getrandbits(63), x ^ sum(1 << b for b in draw.sample(range(63), bits))) for _ in range(500)]
        left, right = (simhash.fuzzy_keys(np.array(side, np.int64)) for side in zip(*pairs, strict=True))
        assert all(np.intersect1d(a, b).size for a, b in zip(left, right, strict=True))


@pytest.mark.parametrize("largest", [64, 1])  # joined pairs, and linked neighbours
def test_near_duplicates(docs, texts, none, monkeypatch, largest):
    monkeypatch.setattr(simhash, "LARGEST_BUCKET", largest)
    prints = [simhash.fingerprint(text or "") & (1 << 64) - 1 for text in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            label[i] = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    found = by_id(simhash.near_duplicates(docs))
    assert [found[3 * i].component_id for i in range(len(texts))] == [3 * x for x in label]
    assert sorted(row.doc_id for row in simhash.keep_first(docs).collect()) == sorted({3 * x for x in label})
    assert simhash.near_duplicates(none).count() == 0


def test_one_row_of_each_group_stays(spark):
    draw = random.Random(12)
    one, two, three = (" ".join(draw.choices("abcdefgh", k=50)) for _ in range(3))
    rows = [(2, one), (2, one), (None, one), (None, two), (None, two), (None, three), (5, None), (None, None)]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(2, one), (None, two), (None, three), (5, None)]))


def test_suffix_array_order():
    draw = random.Random(2)
    for _ in range(500):
        data = bytes(draw.choice(b"abc"[:draw.randint(1, 3)]) for _ in range(draw.randint(0, 40)))
        assert suffix_array(data).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


@pytest.mark.parametrize("most", [32, 1])  # suffix arrays, and common windows counted one by one
def test_repeated_passages(docs, texts, none, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_SEGMENTS", most)
    found, seen = by_id(repeats.without_repeats(docs)), set()
    for i, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                gone.update(range(at, at + 100))
            seen.add(window)
        assert found[3 * i].data == bytes(b for at, b in enumerate(data) if at not in gone)
        assert found[3 * i].n_spans == sum(at - 1 not in gone for at in gone)
    assert repeats.without_repeats(none).count() == 0


def test_segments_travel_packed():
    draw = np.random.default_rng(2)
    segments = np.zeros(5000, repeats.SEGMENT)
    segments["anchor"] = np.sort(draw.integers(0, 1 << 63, 5000, np.uint64) & repeats.ANCHOR_BITS)
    segments["content"] = draw.integers(0, 1 << 63, 5000, np.uint64)
    segments["doc"], segments["start"] = draw.integers(10**9, 10**9 + 5000, 5000), draw.integers(0, 4000, 5000)
    segments["size"], segments["at"] = draw.integers(100, 169, 5000), draw.integers(0, 69, 5000)
    halves = [segments[:2000], segments[2000:]]
    data = [repeats.packed(half) for half in halves]
    assert (repeats.unpacked(pa.table({"n": [2000, 3000], "segments": data})) == segments).all()
    assert sum(map(len, data)) < 20 * len(segments)  # of 32 bytes each


def test_quality_rules(docs, texts, none):
    prose, line = texts[0], "the same words again and again\n"
    assert quality.measure(prose)[5:7] == (False, True)
    assert not quality.measure(line * 200)[6]
    noise = " ".join(hashlib.sha512(str(i).encode()).hexdigest()[:9] for i in range(9))
    assert quality.measure(noise)[5:7] == (True, False)
    assert quality.measure("a b c\nx\na b c\n \n")[:6] == (7, 7, 0, 1, 6, True)
    assert all((row.text or "").strip() for row in quality.keep_good(docs).collect())
    assert quality.keep_good(docs).columns == docs.columns and quality.keep_good(none).count() == 0


def test_repeated_lines_count_anywhere():
    own = random.Random(3)  # made-up prose, and one line again and again
    prose = " ".join("".join(own.choices("etaoinshrdlu", k=own.randint(2, 9))) for _ in range(600))[:2100]
    junk = ("terms-and-conditions-apply-to-everything-here\n" * 100)[:1900]
    assert quality.measure(prose)[6]
    assert not quality.measure(junk + "\n" + prose)[6] and not quality.measure(prose + "\n" + junk)[6]


def test_language_held_out(spark, none):
    draw = random.Random(3)  # two invented languages that share half of their letters
    text = lambda letters: " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(40))
    rows = [(i, text(letters), lang) for i in range(60) for letters, lang in [(("ab", "cd", "e"), "x"), (("ba", "dc", "f"), "y")]]
    table = spark.createDataFrame([*rows, (99, None, "x"), (98, "12 3", None)], "doc_id long, text string, lang string")
    filters = language.learn(table.filter("doc_id < 40"))
    out = language.predicted(table.filter("doc_id >= 40"), filters).select("*", "_language.*").collect()
    assert all(row.lang_pred == (row.lang if row.doc_id < 90 else "und") and 0 <= row.score <= 1 for row in out)
    assert language.learn(none).predict("abc") == ("und", 0.0)


def test_more_than_64_languages(spark):
    draw = random.Random(4)  # invented languages of six words each
    words = {f"l{i}": ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(6)] for i in range(100)}
    rows = [(lang, " ".join(draw.choices(own, k=30))) for lang, own in words.items() for _ in range(3)]
    filters = language.learn(spark.createDataFrame(rows, "lang string, text string"))
    assert len(filters.languages) == 100
    assert all(filters.predict(" ".join(own))[0] == lang for lang, own in words.items())


def test_personal_data(docs, none):
    # All addresses and numbers are made up; the card and account numbers are published test numbers.
    text = ("\U0001F40E a.b@c.example, x@y 300.1.1.1 10.0.0.1.5 card 4111 1111 1111 1111 or 4111 1111 1111 1112 "
            "+1 (555) 555-0100 iban GB82 WEST 1234 5698 7654 32")
    spans = [(kind, text[start:end]) for kind, start, end, _ in pii.find(text)]
    assert spans == [("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 555-0100"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert pii.redact("mail a@b.example now") == "mail <email> now"
    assert pii.redacted(docs).columns == docs.columns and pii.redacted(docs).filter("text is null").count() == 1
    assert pii.redacted(none).count() == 0


@pytest.mark.parametrize("behind", ["", " BIC ABNANL2A", " EUR 500", " 2024", " DE89370400440532013000", " DE89 3704 0044 0532 0130 00 EUR"])
def test_account_ends_by_country(behind):
    text = "NL91ABNA0417164300" + behind  # published example accounts
    accounts = [text[start:end].replace(" ", "") for kind, start, end, _ in pii.find(text) if kind == "iban"]
    assert accounts == ["NL91ABNA0417164300", "DE89370400440532013000"][:1 + ("DE89" in behind)]


def test_tokens_match_the_library(texts):
    import tiktoken

    own = bpe.tokenizer(bpe.read_ranks())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=own.vocabulary.ranks, special_tokens={})
    for text in filter(None, [*texts, "a" * 500, "it's \x1c\x85 don't!!  \r\n end "]):
        assert own.encode(text).tolist() == library.encode_ordinary(text)
        assert own.decode(own.encode(text)) == text.encode()
    grown = bpe.Encoding(own.vocabulary, b"abcabd")
    grown.append(b"thing")
    grown.replace(2, 5, b"ers")
    assert grown.ids() == bpe.Encoding(own.vocabulary, b"abersdthing").ids()


def test_a_tokenizer_keeps_little():
    draw = random.Random(3)
    own = bpe.Tokenizer(bpe.tokenizer(bpe.read_ranks()).vocabulary.ranks)
    for _ in range(500):
        own.encode(" ".join("".join(draw.choices("abcdefgh", k=8)) for _ in range(500)))
    assert len(own.prefixes) < 110_000
    assert max(len(own.texts.words), len(own.texts.pieces)) < 210_000


def shared_out(budget: float, rooms: dict, weights: dict) -> dict:
    """Budgets of siblings, handing on what the full ones leave again and again."""
    out, open_ = {}, dict(rooms)
    while open_:
        total = sum(weights[name] for name in open_)
        part = {name: budget * weights[name] / total for name in open_}
        full = [name for name in open_ if part[name] >= open_[name]]
        for name in full or list(open_):
            out[name] = min(part[name], open_.pop(name))
        budget -= sum(out[name] for name in full)
    return out


@pytest.mark.parametrize("share", [0.3, 1.0, 2.5, 9.0])
def test_budgets_match_repeated_sharing(spark, share):
    draw = random.Random(7)
    leaves = {(a, b, c): draw.choice([1, 50, 50, draw.randint(1, 10**5)])
              for a in ("long", "x", None) for b in ("long", None, "") for c in ("long", "s", "t", None) if draw.random() < 0.9}
    given = {"domain": {"long": 3.0}, "source": {"s": 0.2}}  # one name on all levels, weighted on one
    expected = {(): min(share, 4) * sum(leaves.values())}
    for depth, level in enumerate(mixing.LEVELS):
        for parent in {leaf[:depth] for leaf in leaves}:
            sizes = Counter()
            for leaf, n in leaves.items():
                if leaf[:depth] == parent:
                    sizes[leaf[:depth + 1]] += n
            expected |= shared_out(expected[parent], {k: 4 * n for k, n in sizes.items()}, {
                k: given.get(level, {}).get(k[-1], 1.0) * n ** mixing.DAMPING for k, n in sizes.items()})
    table = spark.createDataFrame([(list(leaf), n) for leaf, n in leaves.items()], "_leaf array<string>, n long")
    found = {tuple(row._leaf): row.budget for row in mixing.leaf_budgets(table, given, share).collect()}
    assert found == {leaf: pytest.approx(expected[leaf]) for leaf in leaves}


def test_nothing_for_weight_zero(spark):
    table = spark.createDataFrame([(["a", "b", "c"], 10), (["a", "b", "d"], 10)], "_leaf array<string>, n long")
    found = mixing.leaf_budgets(table, {"source": {"c": 0.0}}).collect()
    assert {row._leaf[2]: row.budget for row in found} == {"c": 0.0, "d": pytest.approx(20)}


def test_mix_fills_each_leaf(docs, none):
    mixed = [mixing.mix(docs, F.lit("all"), {"source": {"b": weight}}).select("source", "_mix.*").collect() for weight in (0.2, 5.0)]
    less, more = (sum(row.epochs * row.n_tokens for row in rows if row.source == "b") for rows in mixed)
    assert less < more and all(len(rows) == docs.count() for rows in mixed)
    assert max(row.epochs for rows in mixed for row in rows) <= mixing.MOST_EPOCHS
    assert mixing.mixed(docs).columns == docs.columns and mixing.mixed(none).count() == 0


def test_more_leaves_than_are_broadcast(docs, monkeypatch):
    table = docs.withColumn("n", F.lit(1))
    mixed = lambda: sorted(map(str, mixing.mix(table, mixing.length_domain(), mixing.WEIGHTS, 0.7).select("doc_id", "n", "_mix").collect()))
    expected = mixed()
    monkeypatch.setattr(mixing, "BROADCAST_LEAVES", 5)
    assert mixed() == expected and len(expected) == docs.count()


def test_language_model_base_score(docs, texts, none):
    held = lambda i: i % 5 == 0
    words = [[*(text or "").encode().lower().split(), b""] for text in texts]
    count = Counter(word for i, own in enumerate(words) if not held(i) for word in own)
    total = sum(count.values())
    found = by_id(language_model.score_texts(docs.withColumn("held", F.col("doc_id") % 15 == 0), "held"))
    for i, own in enumerate(words):
        row = found[3 * i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in count for w in own), total)
        assert row.base_score == pytest.approx(sum(log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own))
        assert row.score < 0
    assert language_model.score_texts(none.withColumn("held", F.lit(False)), "held").count() == 0


@pytest.mark.parametrize("block_tokens", [1 << 21, 500])  # one level of shared classes, and two
def test_language_model_tells_order_of_rare_words(spark, monkeypatch, block_tokens):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", block_tokens)
    words = [f"w{i}" for i in range(600)]  # made-up texts in which each word has one successor
    rows = [(i, " ".join(words[(37 * i + j) % 600] for j in range(100)), i % 10 == 0) for i in range(300)]
    mixed = random.Random(1)
    rows += [(1000 + i, " ".join(mixed.sample(text.split(), 100)), True) for i, text, held in rows if held]
    found = by_id(language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held boolean"), "held"))
    for i in range(0, 300, 10):
        assert found[i].score > -100 > -250 > found[1000 + i].score


def test_token_files_round_trip(spark, docs, texts, none, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True  # names of special tokens in a text are ordinary text
    parts = token_files.write_tokens(docs, str(tmp_path / "tokens"))
    found, start = by_id(token_files.read_tokens(spark, str(tmp_path / "tokens"), parts)), 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[3 * i].start == start and np.frombuffer(found[3 * i].ids, "<u2").tolist() == ids
        start += len(ids)
    keys = np.arange(0, 900, 3)
    index = token_files.Index.of(keys, np.arange(301))
    assert (index.find(keys)[0] == np.arange(300)).all() and not index.find(keys + 1)[1].any()
    empty = token_files.write_tokens(none, str(tmp_path / "none"))
    assert sum(part.docs for part in empty) == 0


def test_fingerprints_estimate_likeness(docs, texts):
    found = by_id(docs.select("doc_id", minhash.fingerprint(F.coalesce("text", F.lit(""))).alias("bins")))
    shingles = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    for i in range(30):
        for j in range(35, 43):
            a, b = found[3 * i].bins, found[3 * j].bins
            likeness = (np.mean(np.array(a) == np.array(b)) - 1 / 256) / (1 - 1 / 256)
            assert abs(likeness - len(shingles[i] & shingles[j]) / len(shingles[i] | shingles[j])) < 0.2
    assert found[0].bins == found[90].bins


def test_next_document_across_blocks(spark, docs, monkeypatch):
    monkeypatch.setattr(minhash, "ROWS_PER_BLOCK", 7)
    table = docs.select("doc_id", F.col("doc_id").alias("own"))
    found = by_id(minhash.with_next(table, "doc_id", ["own"]))
    assert len(found) == docs.count()
    assert all(row.next.own == (doc_id - 3) % (3 * len(found)) for doc_id, row in found.items())
