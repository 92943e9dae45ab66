"""Register merge and diff on small made-up registers and harvests."""

from __future__ import annotations

from hoefslag.plans.harvest import diff_register, merge_into_register

REG = "seq long, source_file string, postcode string, naam_manege string, straat_en_huisnummer string, " \
      "plaats string, telefoonnummer string"
NEW = "postcode string, naam_manege string, straat_en_huisnummer string, plaats string, telefoonnummer string, " \
      "place_url string, company_url string, index_no int, place_no int, company_no int"


def _existing(spark):
    return spark.createDataFrame([
        (5, "a_manege.csv", "1234 ab", " Stal A ", "Weg 1", "Ruinen", "01234567"),
        (9, "b_manege.csv", "5678CD", None, "Weg 2", "Goes", "n.v.t."),
        (7, "b_manege.csv", "1234AB", "stal a", "Weg 9", "Ruinen", "01234567"),
        (3, "c_manege.csv", "4321XY", "Stal X", "Pad 1", "Tholen", None),
    ], REG)


def _harvest(spark):
    return spark.createDataFrame([
        ("1234AB", "Stal A", "Weg 1", "Ruinen", "01234567", "p1", "c1", 1, 1, 1),      # same business
        ("9999ZZ", "Stal Z", "Dijk 3", "Zierikzee", "07654321", "p1", "c3", 1, 1, 3),  # new, visited later
        ("8888YY", "Stal Y", "Dijk 2", "Yerseke", "n.v.t.", "p1", "c2", 1, 1, 2),      # new, visited first
        ("9999ZZ", "stal z ", "Dijk 4", "Zierikzee", "n.v.t.", "p2", "c4", 1, 2, 1),   # same key, later visit
        ("5678CD", "", "Weg 3", "Goes", "n.v.t.", "p2", "c5", 1, 2, 2),                # null name equals empty
    ], NEW)


def test_merge_appends_unseen_businesses_in_visit_order(spark):
    existing = _existing(spark)
    merged = merge_into_register(existing, _harvest(spark))
    rows = sorted(tuple(r) for r in merged.collect())
    assert rows[:4] == sorted(tuple(r) for r in existing.collect())
    assert rows[4:] == [(10, "harvest", "8888YY", "Stal Y", "Dijk 2", "Yerseke", "n.v.t."),
                        (11, "harvest", "9999ZZ", "Stal Z", "Dijk 3", "Zierikzee", "07654321")]
    again = merge_into_register(merged, _harvest(spark))
    assert again.count() == merged.count()


def test_diff_marks_new_gone_changed_and_same(spark):
    out = {(r.pc6, r.name_key): (r.change, r.old_seq, r.new_company_url)
           for r in diff_register(_existing(spark), _harvest(spark)).collect()}
    assert out[("1234AB", "stal a")] == ("same", 5, "c1")
    assert out[("5678CD", "")] == ("changed", 9, "c5")
    assert out[("8888YY", "stal y")] == ("new", None, "c2")
    assert out[("9999ZZ", "stal z")] == ("new", None, "c3")
    assert out[("4321XY", "stal x")] == ("gone", 3, None)
    assert len(out) == 5
