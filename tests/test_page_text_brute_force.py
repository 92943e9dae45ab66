"""page_text against a brute-force visible-text extraction on every stored page.

The brute force walks each page with the standard library parser on the
driver: text runs between tags and comments, outside script and style, each
stripped, empty ones dropped, joined by a space.
"""

from __future__ import annotations

import os
from html.parser import HTMLParser

import duckdb
import pytest

from conftest import data_root
from hoefslag.plans import pages


class _Runs(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.runs, self.buf, self.hrefs = [], [], []

    def _flush(self):
        if self.buf and not self.cdata_elem:
            text = "".join(self.buf).strip()
            if text:
                self.runs.append(text)
        self.buf = []

    def handle_data(self, data):
        if self.cdata_elem:
            return
        self.buf.append(data)

    def handle_starttag(self, tag, attrs):
        self._flush()
        href = dict(attrs).get("href")
        if tag == "a" and href is not None:
            self.hrefs.append(href)

    def handle_startendtag(self, tag, attrs):
        self._flush()

    def handle_endtag(self, tag):
        self._flush()

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()


def brute_force(html: str) -> tuple[str, list[str]]:
    p = _Runs()
    try:
        p.feed(html)
        p.close()
    except Exception:
        pass
    p._flush()
    return " ".join(p.runs), p.hrefs


def brute_force_text(html: str) -> str:
    return brute_force(html)[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_text_matches_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = duckdb.connect().execute(
        f"SELECT page_id, html FROM read_parquet('{data_dir}/register_pages.parquet') WHERE html IS NOT NULL"
    ).fetchall()
    expected = {pid: brute_force_text(html) for pid, html in rows}
    got = {r.page_id: r.text for r in pages.page_text(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    wrong = [pid for pid in expected if got[pid] != expected[pid]]
    assert not wrong, (len(wrong), wrong[:3], got[wrong[0]][:200], expected[wrong[0]][:200])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_hits_match_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = duckdb.connect().execute(f"""
        SELECT key, page_id, html FROM (
          SELECT upper(regexp_replace(query_postcode, '[\\s\\x0b\\x85\\p{{Z}}]+', '', 'g')) AS key, page_id, html,
                 row_number() OVER (PARTITION BY upper(regexp_replace(query_postcode,
                   '[\\s\\x0b\\x85\\p{{Z}}]+', '', 'g')) ORDER BY fetched_at DESC, page_id DESC) AS rn
          FROM read_parquet('{data_dir}/directory_pages.parquet')
          WHERE query_postcode IS NOT NULL AND status_code = 200 AND html IS NOT NULL) WHERE rn = 1
    """).fetchall()
    site = "https://www.stallenwijzer.example"
    expected = {}
    for key, pid, html in rows:
        text, hrefs = brute_force(html)
        hits = [h for h in hrefs if "/fnrs-bedrijven/" in h]
        first = None
        if hits:
            h = hits[0]
            if h.startswith(("http://", "https://")):
                first = h
            elif h.startswith("//"):
                first = "https:" + h
            elif h.startswith("/"):
                first = site + h
            else:
                first = site + "/" + h
        expected[key] = (pid, "Geen bedrijven gevonden" in text, len(hits), first)
    got = {r.key: (r.page_id, r.not_found, r.n_hits, r.first_hit_url)
           for r in pages.search_first_hits(spark, data_dir).collect()}
    assert got == expected
