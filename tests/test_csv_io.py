"""CSV dialects round-trip exactly, and register folders are validated."""

from __future__ import annotations

import os
import tempfile

import pytest

from hoefslag.sources import csv_io

# Made-up values covering leading zeros, float damage, quotes, separators,
# outer spaces, non-ASCII text, an empty string and a null.
ROWS = [
    ("01174280", "32155343.0", 'Stal "De Hoef", Ruinen', " Fryslân ", ""),
    ("1234 AB", None, "a;b", "n.v.t.", "x"),
]
SCHEMA = "a string, b string, c string, d string, e string"


@pytest.mark.parametrize("sep,bom,crlf", [(",", False, True), (",", True, False), (";", False, False),
                                          (";", True, False)])
def test_round_trip(spark, sep, bom, crlf):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    csv_io.write_csv(df.coalesce(1), path, sep=sep, bom=bom, crlf=crlf)
    back = csv_io.read_csv(spark, path, sep=sep)
    assert back.columns == df.columns
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    raw = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], "rb").read()
    assert raw.startswith("\ufeffa".encode()) == bom
    assert (b"\r\n" in raw) == crlf


def _write(folder, name, header, rows):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(header) + "\r\n")
        for r in rows:
            fh.write(",".join(r) + "\r\n")


def test_register_folder_matches_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="reg-")
    h = csv_io.REGISTER_HEADER
    _write(folder, "utrecht_manege.csv", h, [["1234AB", "Stal A", "Weg 1", "Ruinen", "01234567"]])
    _write(folder, "zeeland_manege.csv", ["Extra", h[4], h[3], h[2], h[1], h[0]],
           [["x", "0123", "Goes", "Dijk 2", "Stal B", "4321 ZZ"]])
    _write(folder, "notes.csv", ["whatever"], [["1"]])
    out = sorted(tuple(r) for r in csv_io.read_register_files(spark, folder).collect())
    assert out == [("utrecht_manege.csv", "1234AB", "Stal A", "Weg 1", "Ruinen", "01234567"),
                   ("zeeland_manege.csv", "4321 ZZ", "Stal B", "Dijk 2", "Goes", "0123")]


def test_register_folder_errors(spark):
    empty = tempfile.mkdtemp(prefix="reg-")
    _write(empty, "notes.csv", ["whatever"], [["1"]])
    with pytest.raises(FileNotFoundError):
        csv_io.read_register_files(spark, empty)
    bad = tempfile.mkdtemp(prefix="reg-")
    _write(bad, "drenthe_manege.csv", csv_io.REGISTER_HEADER[:4], [["1234AB", "Stal A", "Weg 1", "Ruinen"]])
    with pytest.raises(ValueError):
        csv_io.read_register_files(spark, bad)
