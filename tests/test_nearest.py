"""Nearest register postcodes. The small rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_root
from hoefslag.plans import nearest

REGISTER = "seq long, postcode string, naam_manege string, straat_en_huisnummer string, plaats string, telefoonnummer string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_a_comparison_of_all_postcodes(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(nearest.nearest_register_business(spark, data_dir), data_dir, nearest.NEAREST_REGISTER_BUSINESS_SQL)


def test_number_then_letters_then_lower_postcode(spark):
    register = spark.createDataFrame([(i, pc, pc, "", "", "") for i, pc in enumerate(
        ["1000AA", "1000 az", "1004AC", "1004AE", "9999ZZ", "BE"])], REGISTER)
    locations = spark.createDataFrame([(p,) for p in ["1001ZZ", "1002AD", "1002ad", "1004AD", "1000AA", "x", None]], "postcode string")
    got = {tuple(r)[:6] for r in nearest.nearest_business(locations, register).collect()}
    assert got == {("1001ZZ", 1, "1000AZ", 1, 650, "1000 az"), ("1002AD", 2, "1004AC", 2, 1, "1004AC"),
                   ("1004AD", 1, "1004AC", 0, 1, "1004AC")}
    got = nearest.nearest_business(locations, register.filter("postcode = 'BE'")).collect()
    assert {tuple(r)[:5] for r in got} == {(p, n, None, None, None) for p, n in
                                           [("1000AA", 1), ("1001ZZ", 1), ("1002AD", 2), ("1004AD", 1)]}
