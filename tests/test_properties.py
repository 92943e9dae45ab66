"""Properties of the building blocks on generated rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hoefslag.functions.postcodes import normalize_postcode, postcode_kind, valid_pc6
from hoefslag.functions.text import title_case
from hoefslag.operators.dedupe import asc_nulls_last, first_per_key
from hoefslag.operators.linking import fill_blanks, left_join_unique

postcodes = st.one_of(
    st.none(),
    st.from_regex(r"\A\s?[0-9]{4}[ \t ]?[A-Za-z]{2}\s?\Z"),
    st.from_regex(r"\A[0-9]{4,5}\Z"),
    st.text(alphabet="0123456789ABab \t -１", max_size=8),
)
SETTINGS = settings(max_examples=8, deadline=None)


@SETTINGS
@given(st.lists(postcodes, min_size=1, max_size=60))
def test_normalising_is_idempotent_and_kind_is_consistent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    out = df.select(normalize_postcode("p").alias("n")).select(
        "n", normalize_postcode("n").alias("nn"), postcode_kind("n").alias("k"), valid_pc6("n").alias("v")).collect()
    for r in out:
        assert r.n == r.nn
        assert (r.k == "NL6") == (r.v is not None)
        if r.v is not None:
            assert len(r.v) == 6 and r.v[:4].isascii() and r.v[:4].isdigit()


names = st.one_of(st.none(), st.sampled_from(["", "  ", "Stal A", "stal a", "Zon", "n.v.t."]))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["1234AB", "1234 ab", "9999ZZ"]), names), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=7))
def test_first_per_key_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(i, pc, nm) for i, (pc, nm) in enumerate(rows)], "seq long, pc string, name string")
    order = asc_nulls_last("name") + [F.col("seq")]
    a = sorted(first_per_key(df, ["pc"], order).collect())
    b = sorted(first_per_key(df.repartition(parts), ["pc"], order).collect())
    assert a == b
    for r in a:
        group = [(nm, i) for i, (pc, nm) in enumerate(rows) if pc == r.pc]
        best = min(group, key=lambda t: (t[0] is None, t[0] or "", t[1]))
        assert (r.name, r.seq) == best


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["A", "B", "C"])), names), min_size=1, max_size=40))
def test_fill_keeps_rows_and_non_blank_values(spark, rows):
    left = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "id long, k string, v string")
    right = spark.createDataFrame([("A", "from A"), ("B", None)], "k string, fill string")
    joined = left_join_unique(left, right, F.col("k"), "k", ["fill"])
    out = {r.id: r for r in fill_blanks(joined, {"v": "fill"}).collect()}
    assert len(out) == len(rows)
    for i, (k, v) in enumerate(rows):
        if v is not None and v.strip():
            assert out[i].v == v
        else:
            assert out[i].v == {"A": "from A"}.get(k)


@SETTINGS
@given(st.lists(st.from_regex(r"\A[a-z0-9 ]{0,12}\Z"), min_size=1, max_size=30))
def test_title_case_matches_python(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "w string")
    out = [r.t for r in df.select(title_case("w").alias("t")).collect()]
    assert out == [w.title() for w in words]


segment = st.from_regex(r"\A[a-zA-Z0-9_\-]{1,8}\Z")
hosts = st.sampled_from(["www.paardenbedrijven.example", "cdn.paardenbedrijven.example", "Elders.Example"])


@st.composite
def urls(draw):
    scheme = draw(st.sampled_from(["http", "https"]))
    path = "/" + "/".join(draw(st.lists(segment, max_size=3)))
    query = draw(st.sampled_from(["", "?pagina=2", "?q=a/b"]))
    frag = draw(st.sampled_from(["", "#top"]))
    return f"{scheme}://{draw(hosts)}{path}{query}{frag}"


@SETTINGS
@given(st.lists(urls(), min_size=1, max_size=30), st.lists(segment, min_size=1, max_size=30))
def test_url_rules_match_urllib(spark, full, rooted):
    from urllib.parse import urljoin, urlparse

    from hoefslag.functions.urls import resolve_rooted, url_host, url_path

    base = "https://www.paardenbedrijven.example/fokken-en-houden-van-paarden"
    hrefs = full + ["/" + s for s in rooted] + ["//cdn.paardenbedrijven.example/" + s for s in rooted]
    df = spark.createDataFrame([(h,) for h in hrefs], "h string")
    rows = df.select("h", url_path("h").alias("p"), url_host("h").alias("host"),
                     resolve_rooted("h", base).alias("r")).collect()
    for r in rows:
        want = urljoin(base, r.h) if r.h.startswith("/") else r.h
        assert r.r == want
        assert r.p == urlparse(r.h).path
        if "://" in r.h:
            assert r.host == urlparse(r.h).hostname
