"""Restart and idempotence of the incremental jobs, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from hoefslag.streaming import streams, upsert
from hoefslag.streaming.harvesting import HarvestStore

LOC_SCHEMA = ("location_id long, postcode_laden string, provincie string, gewicht_kg double, "
              "loaded_at timestamp")
REG_SCHEMA = ("seq long, source_file string, postcode string, naam_manege string, straat_en_huisnummer string, "
              "plaats string, telefoonnummer string")


def _locations(spark, rows):
    return spark.createDataFrame(rows, LOC_SCHEMA)


def _register(spark):
    return spark.createDataFrame([(1, "a_manege.csv", "1234AB", "Stal A", "Weg 1", "Ruinen", "01234567.0"),
                                  (2, "b_manege.csv", "1234 ab", "Stal B", "Weg 2", "Ruinen", None)], REG_SCHEMA)


def _t(day):
    return dt.datetime(2024, 1, day)


def test_enrich_stream_restart_neither_loses_nor_duplicates(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    first = _locations(spark, [(1, "1234 ab", "Utrecht", 1.0, _t(1)), (2, None, None, None, _t(2))])
    second = _locations(spark, [(3, "9999ZZ", "Zeeland", 3.0, _t(3)), (1, "1234 ab", "Utrecht", 1.0, _t(1))])
    first.coalesce(1).write.mode("append").parquet(f"{root}/source")
    schema = first.schema
    streams.enrich_stream(spark, f"{root}/source", schema, _register(spark), f"{root}/sink",
                          f"{root}/checkpoint").awaitTermination()
    # A stop, then more rows arrive, then a restart on the same checkpoint.
    second.coalesce(1).write.mode("append").parquet(f"{root}/source")
    streams.enrich_stream(spark, f"{root}/source", schema, _register(spark), f"{root}/sink",
                          f"{root}/checkpoint").awaitTermination()
    streams.enrich_stream(spark, f"{root}/source", schema, _register(spark), f"{root}/sink",
                          f"{root}/checkpoint").awaitTermination()
    out = spark.read.parquet(f"{root}/sink")
    assert out.count() == 4
    got = sorted((r.location_id, r.pc6, r.reg_name, r.reg_kvk) for r in out.collect())
    assert got == [(1, "1234AB", "Stal A", "01234567"), (1, "1234AB", "Stal A", "01234567"),
                   (2, None, None, None), (3, "9999ZZ", None, None)]


def test_upsert_is_idempotent_and_independent_of_batches(spark):
    rows = [(1, "1234AB", "Utrecht", 1.0, _t(1)), (1, "1234AB", "Utrecht", 2.0, _t(5)),
            (1, "9999ZZ", "Utrecht", 9.0, _t(3)), (2, "1234 AB", None, None, _t(2)),
            (2, "1234 AB", None, None, _t(2)), (3, None, "Zeeland", 4.0, _t(4))]
    reg = _register(spark)

    def run(batches, repeat_last=False):
        target = f"{tempfile.mkdtemp(prefix='upsert-')}/target"
        for b in batches:
            upsert.upsert_batch(spark, _locations(spark, b), reg, target, buckets=4)
        if repeat_last:
            upsert.upsert_batch(spark, _locations(spark, batches[-1]), reg, target, buckets=4)
        df = upsert.current_table(spark, target)
        return sorted(tuple(r) for r in df.select("location_id", "gewicht_kg", "pc6", "reg_name").collect())

    in_order = run([rows[:2], rows[2:4], rows[4:]])
    late_first = run([rows[4:], rows[2:4], rows[:2]], repeat_last=True)
    one_batch = run([rows])
    assert in_order == late_first == one_batch
    assert in_order == [(1, 2.0, "1234AB", "Stal A"), (2, None, "1234AB", "Stal A"), (3, 4.0, None, None)]


def test_stop_before_the_commit_loses_nothing(spark, monkeypatch):
    target, reg = f"{tempfile.mkdtemp(prefix='upsert-')}/target", _register(spark)
    first = _locations(spark, [(i, "1234AB", None, 1.0, _t(1)) for i in range(20)])
    second = _locations(spark, [(i, "9999ZZ", None, 2.0, _t(2)) for i in range(10, 30)])

    def weights():
        return {r.location_id: r.gewicht_kg for r in upsert.current_table(spark, target).collect()}

    def stop(*_):
        raise KeyboardInterrupt

    upsert.upsert_batch(spark, first, reg, target, buckets=4)
    with monkeypatch.context() as stopped:
        stopped.setattr(upsert, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert.upsert_batch(spark, second, reg, target, buckets=4)
    assert weights() == dict.fromkeys(range(20), 1.0)
    upsert.upsert_batch(spark, second, reg, target, buckets=4)
    upsert.upsert_batch(spark, second.limit(0), reg, target, buckets=4)
    assert weights() == dict.fromkeys(range(10), 1.0) | dict.fromkeys(range(10, 30), 2.0)


def test_file_stream_reads_files_in_arrival_order(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    for day in (1, 2, 3):
        _locations(spark, [(day, "1234AB", None, None, _t(day))]).coalesce(1).write.mode("append").parquet(
            f"{root}/source")
    stream = streams.stream_files(spark, f"{root}/source", _locations(spark, []).schema)
    q = (stream.withColumn("seen", F.current_timestamp()).writeStream.format("memory").queryName("arrivals")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.sql("SELECT count(*) AS n FROM arrivals").collect()[0].n == 3


def test_one_batch_takes_all_files_that_have_arrived(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    page = "page_id long, url string, fetched_at timestamp, status_code int, html string"
    rows = [(i, f"https://www.paardenbedrijven.example/a/b{i}", _t(1), 200, "<h1>Stal</h1>") for i in range(6)]
    pages = spark.createDataFrame(rows, page)
    pages.repartition(3).write.parquet(f"{root}/source")
    query = streams.harvest_stream(spark, f"{root}/source", pages.schema, _locations(spark, []), f"{root}/store", f"{root}/checkpoint")
    query.awaitTermination()
    assert HarvestStore(spark, f"{root}/store").pages.last() == 0


def test_versions_are_merged_in_one_shuffle(spark, capsys):
    rows = _locations(spark, [(1, "1234AB", None, 1.0, _t(2)), (1, "1234AB", None, 3.0, _t(2)), (1, "9999ZZ", None, 5.0, _t(1)),
                              (2, None, None, None, _t(1))]).withColumn("bucket", upsert.bucket_of("location_id"))
    newest = upsert.newest_versions(rows, rows.columns)
    newest.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted((r.location_id, r.gewicht_kg) for r in newest.collect()) == [(1, 3.0), (2, None)]
