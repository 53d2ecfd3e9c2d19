"""Name resolution, id lookups and tier decisions on small made-up tables."""

from __future__ import annotations

import payload_rows as pr
from listing_analytics.operators import catalogue
from listing_analytics.schemas import CATALOGUE, TIER_PAIRS, WANTED_NAMES

S1 = pr.t(1, 3, 11)
S2 = pr.t(2, 3, 11)


def catalogue_rows(spark):
    rows = [
        (100, {"en_US": "Mana Lily"}, '{"type": "RARE"}', 10),
        (101, {"en_US": "mana lily"}, None, None),
        (102, {"de_DE": "Manalilie"}, None, None),
    ]
    rows += [(200 + i, {"en_US": f"Iron Bar Mark {i}"}, None, 1) for i in range(7)]
    # An exact name that only the 51st-highest id carries.
    rows += [(300 + i, {"en_US": f"Copper Ore Vein {i}"}, None, 1) for i in range(60)]
    rows += [(299, {"en_US": "Copper Ore"}, None, 1)]
    return spark.createDataFrame(rows, CATALOGUE)


def test_name_statuses(spark):
    wanted = spark.createDataFrame(
        [("MANA LILY",), ("iron bar",), ("green sprocket",), ("Copper Ore",), ("MANA LILY",)], WANTED_NAMES
    )
    out = {r.name: r for r in catalogue.name_resolve(wanted, catalogue_rows(spark)).collect()}
    assert len(out) == 4
    assert (out["MANA LILY"].status, out["MANA LILY"].item_id, out["MANA LILY"].candidates) == ("MATCH", 101, None)
    iron = out["iron bar"]
    assert iron.status == "UNSURE" and iron.item_id is None
    assert [c.item_id for c in iron.candidates] == [206, 205, 204, 203, 202]
    assert iron.candidates[0].name == "Iron Bar Mark 6"
    assert out["green sprocket"].status == "MISS"
    assert out["Copper Ore"].status == "UNSURE"
    basket = catalogue.basket_build(catalogue.name_resolve(wanted, catalogue_rows(spark))).collect()
    assert [(r.name, r.item_id) for r in basket] == [("MANA LILY", 101)]


def test_unknown_id_gives_a_not_found_row(spark):
    ids = spark.createDataFrame([(100,), (102,), (999,)], "item_id int")
    out = {r.item_id: r for r in catalogue.item_detail_lookup(ids, catalogue_rows(spark)).collect()}
    assert (out[100].found, out[100].name, out[100].level) == (True, "Mana Lily", 10)
    assert (out[102].found, out[102].name) == (True, None)
    assert (out[999].found, out[999].name, out[999].quality) == (False, None, None)


def pairs(spark):
    return spark.createDataFrame(
        [("Lily", 1, 2), ("Ore", 3, 4), ("Hide", 5, 6)], TIER_PAIRS
    )
