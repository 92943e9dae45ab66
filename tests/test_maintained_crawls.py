"""Maintained registers and lookups against full runs over all pages so far, on made-up crawls
whose pages arrive late, repeated, failed or changed."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from hoefslag.operators.html_nodes import link_addresses, parse_html
from hoefslag.plans import harvest, lookup
from hoefslag.streaming import answering, changes, harvesting
from hoefslag.streaming.changes import ChangeTable, differences

SITE, DIRECTORY = harvest.SITE_ROOT, "https://www.stallenwijzer.example"
CODES = ["1234AB", "1234AC", "9999ZZ", "5678CD"]
COLUMNS = [*harvest.REGISTER_COLUMNS, "place_url", "company_url"]


def arrivals(spark, fetch, batches: int, pages: int, draw: random.Random) -> list:
    """Batches of stored pages, with fetch times in any order."""
    rows = []
    for page_id in range(batches * pages):
        url, postcode, html = fetch()
        ok = draw.random() < 0.85
        rows.append((page_id, url, postcode, dt.datetime(2026, 2, 1) + dt.timedelta(hours=draw.randrange(500)),
                     200 if ok else 503, html if ok else None))
    folder = tempfile.mkdtemp(prefix="arrivals-")
    for i in range(batches):
        spark.createDataFrame(rows[i::batches], SCHEMA).coalesce(1).write.parquet(f"{folder}/{i}")
    return [spark.read.parquet(f"{folder}/{i}") for i in range(batches)]


@pytest.fixture
def locations(spark):
    return spark.createDataFrame([(i, code) for i, code in enumerate([*CODES[:3], "1234 ab", None, "0000XX"])],
                                 "location_id long, postcode_laden string")


@pytest.fixture
def merge_often(monkeypatch):
    monkeypatch.setattr(ChangeTable.__init__, "__defaults__", (2,))


SCHEMA = "page_id long, url string, query_postcode string, fetched_at timestamp, status_code int, html string"


def test_harvest_in_batches(spark, locations, merge_often, monkeypatch):
    draw = random.Random(3)
    places = [f"/plaats-{i}" for i in range(4)]

    def fetch():
        kind, place = draw.random(), draw.choice(places)
        if kind < 0.2:
            links = "".join(f"<a href='{p}'>x</a>" for p in draw.sample(places, 3))
            return harvest.INDEX_URL + draw.choice(["", "?pagina=2"]), None, f"<h2>Drenthe</h2>{links}"
        if kind < 0.5:
            return SITE + place, None, "".join(f"<a href='{place}/stal-{draw.randrange(5)}'>x</a>" for _ in range(4))
        name, code = draw.choice(["Stal A", "stal a ", "Stal B"]), draw.choice(CODES)
        return f"{SITE}{place}/stal-{draw.randrange(5)}", None, \
            f"<h1>{name}</h1><p>Gevestigd op het adres: Weg {draw.randrange(3)} {code} te Ruinen.</p>"

    batches = arrivals(spark, fetch, 3, 60, draw)
    store = harvesting.HarvestStore(spark, f"{tempfile.mkdtemp(prefix='harvest-')}/store")
    seen, sizes = None, []
    for number, batch in enumerate(batches):
        seen = batch if seen is None else seen.union(batch)
        if number == 1:  # a stop before the register is written, then the same batch again
            def stop(*_):
                raise KeyboardInterrupt
            with monkeypatch.context() as stopped:
                stopped.setattr(harvesting, "winners", stop)
                with pytest.raises(KeyboardInterrupt):
                    harvesting.harvest_batch(spark, store, batch, locations, number)
        first = {tuple(r) for r in harvesting.harvest_batch(spark, store, batch, locations, number).collect()}
        full = sorted(tuple(r) for r in harvest.harvest(seen, locations).select(*COLUMNS).collect())
        assert sorted(tuple(r) for r in store.harvested(number).collect()) == full
        sizes.append(len(full))
        if number == 2:
            assert {tuple(r) for r in harvesting.harvest_batch(spark, store, batch, locations, number).collect()} == first
            assert sorted(tuple(r) for r in store.harvested().collect()) == full
    assert max(sizes) > 3


def test_lookups_in_batches(spark, locations, merge_often):
    draw = random.Random(7)

    def fetch():
        number = draw.randrange(4)
        detail, code = f"/fnrs-bedrijven/stal-{number}", draw.choice([CODES[number]] * 3 + CODES[:1])
        if draw.random() < 0.5:
            link = f"<a href='{detail}'>x</a>"
            return (f"{DIRECTORY}/fnrs-bedrijven?postcode={draw.randrange(5)}", code.lower(),
                    draw.choice(["Geen bedrijven gevonden", "<p>x</p>", link, link, link]))
        return DIRECTORY + detail, None, (f"<h1>Stal {draw.randrange(9)}</h1><address>Weg 1<br>{code} Ruinen<br>Nederland</address>"
                                          + draw.choice(["", "", "", "<h1>x</h1>"]))

    store = answering.LookupStore(spark, f"{tempfile.mkdtemp(prefix='lookup-')}/store")
    seen, statuses = None, set()
    for number, batch in enumerate(arrivals(spark, fetch, 3, 20, draw)):
        seen = batch if seen is None else seen.union(batch)
        answering.lookup_batch(spark, store, batch, number)
        got = sorted(map(str, store.lookup(locations).collect()))
        assert got == sorted(map(str, lookup.lookup(locations, seen).collect()))
        statuses |= {r.status for r in store.answers.after(number).collect()}
    assert {"matched", "not_found"} <= statuses


def test_latest_fetch_of_a_url_counts_before_that_of_a_postcode(spark):
    """A search address that was later used for another postcode no longer answers the first one."""
    url = f"{DIRECTORY}/fnrs-bedrijven?x"
    rows = [(1, url, "1234AB", dt.datetime(2026, 2, 1), 200, "Geen bedrijven gevonden"),
            (2, url, "9999ZZ", dt.datetime(2026, 2, 2), 200, "Geen bedrijven gevonden")]
    assert [r.key for r in lookup.outcomes(spark.createDataFrame(rows, SCHEMA)).collect()] == ["9999ZZ"]


def test_change_table_keeps_the_newest_rows(spark):
    table = ChangeTable(spark, f"{tempfile.mkdtemp(prefix='changes-')}/t", ["a", "b"], "a int, b int, c string", merge_every=3)
    draw, state = random.Random(5), {}
    for number in range(7):
        rows = {(draw.randrange(3), draw.randrange(4)): draw.choice([None, "x", "y", "gone"]) for _ in range(number and 5)}
        table.write(number, spark.createDataFrame([(*k, v, v == "gone") for k, v in rows.items()],
                                                  "a int, b int, c string, gone boolean"))
        before, state = state, {k: v for k, v in (state | rows).items() if v != "gone"}
        only = spark.createDataFrame([(1,)], "a int")
        for read, expected in ((table.before, before), (table.after, state)):
            assert {(r.a, r.b): r.c for r in read(number).collect()} == expected
            assert {(r.a, r.b): r.c for r in read(number, only).collect()} == {k: v for k, v in expected.items() if k[0] == 1}
    assert table.last() == 6
    old, new = (spark.createDataFrame(rows, "a int, c string") for rows in ([(1, None), (2, "x"), (3, "x")], [(1, None), (2, "y"), (4, None)]))
    assert sorted(map(tuple, differences(old, new, ["a"]).collect())) == [(2, "y", False), (3, "x", True), (4, None, False)]


def test_changes_of_many_batches_are_read_in_one_scan(spark, capsys):
    """A batch must not take longer because more of them came before it."""
    table = ChangeTable(spark, f"{tempfile.mkdtemp(prefix='changes-')}/t", ["a"], "a int, b int", recency=["b"])
    for number, b in enumerate([2, 3, 1]):
        table.write(number, spark.createDataFrame([(1, b, False), (number + 2, b, False)], "a int, b int, gone boolean"))
    current = table.after(2)
    current.explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1
    assert sorted(map(tuple, current.collect())) == [(1, 3), (2, 2), (3, 3), (4, 1)]
    assert table.versions(2).count() == 6


def test_stray_end_tags_and_links_without_a_tree():
    html = "<div>" * 80_000 + "</section>" * 2_000 + "<A HREF='/x?a=1&amp;b'>1</a><script><a href='no'></script><a name=y>2<a href>3"
    start = dt.datetime.now()
    _, nodes = parse_html(html)
    assert (dt.datetime.now() - start).total_seconds() < 5
    assert link_addresses(html) == [dict(n["attrs"])["href"] for n in nodes if n["tag"] == "a" and "href" in dict(n["attrs"])] \
        == ["/x?a=1&b", ""]
