"""Polls that land as text are ingested like parsed documents. All texts are made up for the tests."""

from __future__ import annotations

import json
import os
from urllib.parse import quote

import payload_rows as pr

from listing_analytics.operators import payloads as pl


def put(folder, name, fetched, landed, header, text, payload_id=None):
    """Write one response as a collector would: the text in a file, the rest in the folders around it."""
    beside = {"fetched_at": fetched.strftime("%Y-%m-%d %H:%M:%S"), "landed_at": landed.strftime("%Y-%m-%d %H:%M:%S"), "last_modified": header}
    if payload_id is not None:
        beside["payload_id"] = payload_id
    parts = [f"{k}={quote(str(v), safe=' ,') if v else '__HIVE_DEFAULT_PARTITION__'}" for k, v in beside.items()]
    path = os.path.join(folder, *parts)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w") as file:
        file.write(text)


def listing(aid, item, qty=1, price=100, **more):
    return {"id": aid, "item": {"id": item}, "quantity": qty, "unit_price": price, "time_left": "LONG", **more}


GOOD = [listing(1, 1), listing(2, 2, 5, 700), listing(3, 9)]


def land_documents(folder):
    h = pr.header(pr.t(1, 3))
    put(folder, "a.json", pr.t(1, 10), pr.t(1, 11), h, json.dumps({"auctions": GOOD, "connected": {"x": [1]}}, indent=1), 1)
    put(folder, "b.json", pr.t(1, 10), pr.t(1, 12), h, json.dumps({"auctions": [listing(4, 1, extra={"a": 1}), listing(1, 1, 9, 9)]}), 2)
    # One piece of this poll is cut off, so the other doesn't count either.
    put(folder, "c.json", pr.t(2, 10), pr.t(2, 11), None, json.dumps({"auctions": GOOD}), 3)
    put(folder, "d.json", pr.t(2, 10), pr.t(2, 12), None, json.dumps({"auctions": GOOD})[:-1], 4)
    put(folder, "e.json", pr.t(3, 10), pr.t(3, 11), None, json.dumps({"auctions": [listing(1, 1, "many")]}), 5)
    put(folder, "f.json", pr.t(4, 10), pr.t(4, 11), None, "{}", 6)
    put(folder, "g.json", pr.t(5, 10), pr.t(5, 11), None, json.dumps({"auctions": [listing(1, 1, None, None)]}), 7)


def found(df):
    return sorted((r.snapshot_timestamp.hour, r.auction_id, r.item_id, r.quantity, r.unit_price) for r in df.collect())


WANT = [(1, 1, 1, 1, 100), (1, 2, 2, 5, 700), (1, 4, 1, 1, 100), (5, 1, 1, None, None), (9, 1, 1, 1, 1)]


def test_parsed_documents_are_never_broken(spark):
    docs = pr.payloads(spark, [pr.document(1, pr.t(1), pr.t(1), None, [pr.auction(1, 1)])])
    assert pl.rejected_polls(docs, pr.basket(spark)).count() == 0
