"""File-to-file jobs on small CSV files written here (all rows made up)."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import rows_of
from hoefslag.plans import files
from hoefslag.sources import csv_io


def _write(path: str, lines: list[str], bom: bool = False) -> None:
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(("\ufeff" if bom else "") + "\r\n".join(lines) + "\r\n")


def test_enrich_and_backfill_job(spark):
    root = tempfile.mkdtemp(prefix="files-")
    _write(os.path.join(root, "locations.csv"), [
        "location_id;postcode_laden;naam_stal;straat_huisnummer;plaats;tel_nummer;kvk_nummer;loaded_at",
        "1; 1234 ab ;;;;;12345678.0;2024-01-01 00:00:00",
        "2;9999ZZ;Eigen Naam;  ;n.v.t.;;;2024-01-02 00:00:00",
        "3;;;;;;;2024-01-03 00:00:00",
        "4;onbekend;;;;;;2024-01-04 00:00:00",
    ])
    reg = os.path.join(root, "register")
    os.makedirs(reg)
    header = ",".join(csv_io.REGISTER_HEADER)
    _write(os.path.join(reg, "utrecht_manege.csv"), [header, '1234AB,Stal B,Weg 1,Ruinen,"01234567.0"',
                                                      "1234 AB,Stal A,Weg 2,Ruinen,n.v.t."])
    _write(os.path.join(reg, "zeeland_manege.csv"), [header, "ONBEKEND,Niet Geldig,Weg 3,Nergens,1"])
    _write(os.path.join(root, "lookup.csv"), [header, "9999ZZ,Fout,,,", "9999 zz,Stal Z,Dijk 9,Goes,0201234567",
                                              "ONBEKEND,Stal O,Pad 4,Elders,"], bom=True)
    out = files.enrich_and_backfill_job(spark, os.path.join(root, "locations.csv"), reg,
                                        os.path.join(root, "lookup.csv"), os.path.join(root, "final"))
    raw = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert any(open(os.path.join(out, f), "rb").read().startswith("\ufeff".encode()) for f in raw)
    rows = {r["location_id"]: r for r in files.read_final(spark, out).collect()}
    assert len(rows) == 4
    r1 = rows["1"]
    assert (r1["pc6"], r1["name"], r1["street"], r1["kvk"]) == ("1234AB", "Stal A", "Weg 2", "n.v.t.")
    r2 = rows["2"]
    assert (r2["pc6"], r2["name"], r2["street"], r2["place"], r2["phone"]) == (
        "9999ZZ", "Stal Z", "Dijk 9", "Goes", "0201234567")
    assert rows["3"]["pc6"] is None and rows["3"]["name"] is None
    r4 = rows["4"]
    assert (r4["pc6"], r4["name"], r4["kvk"]) == (None, "Stal O", None)


def test_harvest_and_lookup_jobs_write_their_files(spark, sf001):
    from hoefslag.plans import harvest, lookup
    from hoefslag.sources import tables

    root = tempfile.mkdtemp(prefix="files-")
    locations_csv = os.path.join(root, "locations_csv")
    csv_io.write_locations_csv(tables.locations(spark, sf001), locations_csv)

    written = files.harvest_job(spark, tables.register_pages(spark, sf001), locations_csv,
                                os.path.join(root, "register"), "Noord-Brabant, fryslân, Zeeland", max_places=25)
    assert [os.path.basename(p) for p in written] == ["noord_brabant_manege.csv", "friesland_manege.csv",
                                                      "zeeland_manege.csv"]
    back = csv_io.read_register_files(spark, os.path.join(root, "register"))
    want = harvest.harvest_register_for_provinces(spark, sf001)
    assert back.count() == want.count()
    assert sorted(r.postcode for r in back.collect()) == sorted(r.postcode for r in want.collect())

    out = files.lookup_job(spark, locations_csv, tables.directory_pages(spark, sf001), os.path.join(root, "lookup"))
    raw = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert all(open(os.path.join(out, f), "rb").read().startswith("﻿Postcode".encode()) for f in raw)
    legacy = files.read_lookup(spark, out)
    assert legacy.count() == lookup.lookup_legacy_export(spark, sf001).count()


def test_one_large_file_is_read_by_several_tasks(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="files-"), "locations.csv")
    _write(path, ["location_id;postcode_laden;naam_stal",
                  *(f'{i};1234AB;"Stal ""{i}""\nachterom"' if i % 3 else f'{i};;""' for i in range(600))], bom=True)
    whole = files.read_locations(spark, path)
    monkeypatch.setattr(files, "ONE_TASK_BYTES", 1000)
    saved = {k: spark.conf.get(k) for k in ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]}
    try:
        for key in saved:
            spark.conf.set(key, "2000")
        shared = files.read_locations(spark, path)
        tasks = shared.select(F.spark_partition_id().alias("task")).distinct().count()
        assert rows_of(shared) == rows_of(whole)
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    assert tasks > 1


def test_written_files_have_few_enough_rows_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(csv_io, "RECORDS_PER_FILE", 100)
    out = os.path.join(tempfile.mkdtemp(prefix="files-"), "locations")
    csv_io.write_locations_csv(spark.range(0, 250, 1, 1), out)
    assert len([name for name in os.listdir(out) if name.endswith(".csv")]) == 3
    assert files.read_locations(spark, out).distinct().count() == 250
