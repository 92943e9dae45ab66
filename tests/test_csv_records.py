"""Large CSV files are read by several tasks, whatever their fields hold. All
values are made up for the tests."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from hoefslag.sources.csv_records import read_large_csv, read_records


@pytest.fixture
def small_blocks(spark):
    saved = {k: spark.conf.get(k) for k in ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]}
    for key in saved:
        spark.conf.set(key, "700")
    yield
    for key, value in saved.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_line_breaks_in_fields_across_blocks(spark, small_blocks, end):
    rng = random.Random(7)
    parts = ["a", ";", '"', "\n", "\r\n", " ", "é", "0", "\n\n", "lang " * 3]
    rows = [[str(i), *("".join(rng.choices(parts, k=rng.choice([0, 1, 4, 9]))) for _ in range(3))] for i in range(600)]
    rows[200][2] = "regel\n" * 500  # covers several blocks
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "large.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        writer = csv.writer(fh, delimiter=";", lineterminator=end)
        writer.writerow(["﻿id", "b", "c\nd", "e"])
        writer.writerows(rows)
    assert read_records(spark, path).select("block").distinct().count() > 10
    back = read_large_csv(spark, path, sep=";")
    assert back.columns == ["id", "b", "c\nd", "e"]
    got = sorted(([v or "" for v in r] for r in back.collect()), key=lambda r: int(r[0]))
    assert got == rows


def test_records_with_a_wrong_number_of_fields_keep_their_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, lines in {"1.csv": "a,b\n1,2\n3\n\n", "2.csv": 'a,b\n4,"5\n5",6\n"",\n'}.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(lines)
    rows = read_large_csv(spark, folder, unreadable=True)
    assert {tuple(r) for r in rows.collect()} == {("1", "2", None), ("3", None, "3"), ("4", "5\n5", '4,"5\n5",6'), ("", None, None)}
    assert rows.filter(F.col("_record").isNotNull()).count() == 2
    assert [r.b for r in rows.select("b").filter("b = '2'").collect()] == ["2"]
